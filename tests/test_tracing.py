"""Audits of single messages and source rows, with expected fates written by
hand. All payments are made up for the tests."""

import json

import scenarios as sc
from paytrail import session
from paytrail.plans import tracing
from paytrail.plans.flow import PaymentRun
from paytrail.sources import cdc


def run_over(spark, raw, **kw):
    return PaymentRun(spark, raw, sc.fx_df(spark), sc.merchants_df(spark), **kw)


def test_the_fate_of_every_message_across_chunks(spark):
    later = sc.T0 + sc.HOUR
    events = [
        sc.event(event_id="a"), sc.event(event_id="a"), sc.event(event_id="b"),
        sc.event(event_id="c", status="DONE", event_ts=later, ingestion_ts=later), sc.event(event_id="d", currency="???", ingestion_ts=later),
        sc.event(event_id="e", status="DONE", ingestion_ts=later), sc.event(event_id="c", status="DONE", ingestion_ts=later),
        sc.event(event_id="f", ingestion_ts=later),
    ]
    run = run_over(spark, sc.raw_df(spark, sc.messages(events, raw_values=[b"{"])), chunk_bits=1)
    found = tracing.trace_messages(run).orderBy("offset").collect()
    assert [(r.event_id, r.outcome, r.version) for r in found] == [
        ("a", "version", 1), ("a", "duplicate_event", 1), ("b", "duplicate_content", 1), ("c", "version", 2),
        ("d", "rejected", None), ("e", "duplicate_content", 2), ("c", "duplicate_event", 2), ("f", "version", 3), (None, "rejected", None),
    ]
    assert [r.is_late for r in found] == [False, False, False, False, None, True, True, True, None]
    assert all((r.error_code is None) == (r.outcome != "rejected") for r in found)


def change(op, lsn, payment, event_id, **changes):
    """A change record; created rows show an earlier state as `before` only when deleted."""
    row = {k: v for k, v in sc.event(payment_id=payment, event_id=event_id, **changes).items() if k != "ingestion_ts"}
    before, after = (row, None) if op == "d" else (None, row)
    return json.dumps({"op": op, "ts_ms": sc.T0 + lsn, "before": before, "after": after, "source": {"lsn": lsn}}).encode()


def test_source_rows_that_the_history_does_not_show(spark):
    values = [
        change("c", 1, "same", "s1"), change("u", 2, "same", "s2", status="DONE"), change("u", 2, "same", "s2", status="DONE"),
        change("c", 3, "gone", "g1"), change("d", 4, "gone", "g1"), None,
        change("c", 5, "bad", "b1"), change("u", 6, "bad", "b2", currency="???"),
        change("c", 7, "reused", "r1"), change("u", 8, "reused", "r1", status="DONE"),
        change("c", 9, None, "n1"),
    ]
    changes = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    latest = cdc.latest_rows(changes)
    judged = run_over(spark, session.written(cdc.payment_topic(latest.filter("op <> 'd'")), "latest"))
    history = run_over(spark, session.written(cdc.payment_topic(cdc.unwrap(changes)), "topic")).versions
    found = {r.payment_id: (r.verdict, r.version) for r in tracing.reconcile_source(latest, judged, history).collect()}
    assert found == {"same": ("agrees", 2), "gone": ("deleted", 1), "bad": ("rejected", 1), "reused": ("stale", 1)}
