"""Hand-written cases of the payment job on small made-up inputs."""

import base64
import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import model
import scenarios as sc
from paytrail.operators import decode, late, scd2, validate
from paytrail.plans import serving
from paytrail.plans.flow import PaymentRun


def run_of(spark, events, raw_values=(), **kw):
    raw = sc.raw_df(spark, sc.messages(events, raw_values=raw_values))
    return PaymentRun(spark, raw, sc.fx_df(spark), sc.merchants_df(spark), **kw)


def versions_of(run):
    return sorted(
        (r.payment_id, r.source_system, r.version, r.event_id, r.event_ts, r.effective_to)
        for r in run.versions.collect()
    )


def codes(run):
    return [(r.error_code, r.error_message) for r in run.verdicts.orderBy("offset").collect()]


def test_new_payment_converts_at_table_rate(spark):
    run = run_of(spark, [sc.event()])
    (v,) = run.versions.collect()
    assert v.version == 1 and v.effective_to is None
    assert v.amount_rub == Decimal("3123.7500")
    assert v.status_normalized == "PENDING" and v.merchant_name is None


def test_status_change_closes_previous_version(spark):
    e1 = sc.event(event_id="a", status="NEW")
    e2 = sc.event(event_id="b", status="PROCESSING", event_ts=sc.T0 + 3000, ingestion_ts=sc.T0 + 3000)
    run = run_of(spark, [e1, e2])
    vs = versions_of(run)
    assert [v[2] for v in vs] == [1, 2]
    assert vs[0][5] == sc.T0 + 3000 and vs[1][5] is None
    assert run.changelog.count() == 3


def test_redelivery_gives_one_row(spark):
    e = sc.event()
    assert len(versions_of(run_of(spark, [e, e]))) == 1


def test_content_duplicate_under_new_id_is_dropped(spark):
    a = sc.event(event_id="1", status="NEW")
    b1 = sc.event(event_id="2", status="PROCESSING", event_ts=sc.T0 + 1)
    b2 = sc.event(event_id="3", status="PROCESSING", event_ts=sc.T0 + 2)
    assert len(versions_of(run_of(spark, [a, b1, b2]))) == 2


def test_only_neighbours_count(spark):
    a1 = sc.event(event_id="1", status="A")
    b = sc.event(event_id="2", status="B", event_ts=sc.T0 + 1)
    a2 = sc.event(event_id="3", status="A", event_ts=sc.T0 + 2)
    assert len(versions_of(run_of(spark, [a1, b, a2]))) == 3


def test_event_id_memory_lasts_24_hours_from_the_kept_copy(spark):
    h = sc.HOUR
    e0 = sc.event(event_id="x", status="A", ingestion_ts=sc.T0, event_ts=sc.T0)
    e20 = sc.event(event_id="x", status="B", ingestion_ts=sc.T0 + 20 * h, event_ts=sc.T0 + 20 * h)
    e30 = sc.event(event_id="x", status="C", ingestion_ts=sc.T0 + 30 * h, event_ts=sc.T0 + 30 * h)
    run = run_of(spark, [e0, e20, e30])
    statuses = [r.status_normalized for r in run.versions.orderBy("version").collect()]
    assert statuses == ["A", "C"]


def test_party_change_alone_is_no_new_version(spark):
    a = sc.event(event_id="1")
    b = sc.event(event_id="2", payer_id="usr-other", event_ts=sc.T0 + 1)
    assert len(versions_of(run_of(spark, [a, b]))) == 1


def test_one_payment_id_from_two_sources_has_two_histories(spark):
    a = sc.event(event_id="1", source_system="MOBILE_APP")
    b = sc.event(event_id="2", source_system="ACQUIRING", status="NEW")
    vs = versions_of(run_of(spark, [a, b]))
    assert {(v[1], v[2]) for v in vs} == {("MOBILE_APP", 1), ("ACQUIRING", 1)}


def test_validation_rules_in_order(spark):
    cases = [
        sc.event(currency="ZZZ"),
        sc.event(amount="-1.0"),
        sc.event(amount="0.0"),
        sc.event(amount="abc"),
        sc.event(payment_id=None),
        sc.event(source_system="UNKNOWN_SYS"),
        {k: v for k, v in sc.event().items() if k != "event_type"},
        sc.event(source_system="NOPE", currency="ZZZ"),
        sc.event(payment_id="\t"),
        sc.event(event_ts=sc.T0 + 60_000),
        sc.event(event_ts=sc.T0 + 60_001),
        sc.event(event_ts=sc.T0 - 30 * 24 * sc.HOUR),
        sc.event(event_ts=sc.T0 - 30 * 24 * sc.HOUR - 1),
        sc.event(status=None),
        sc.event(payer_id=""),
    ]
    got = codes(run_of(spark, cases, raw_values=[b'{"event_id": "tr', b""]))
    assert [c for c, _ in got] == [
        "E003", "E001", "E001", "E001", "E002", "E004", "E001", "E004", "E002", None, "E001",
        None, "E001", "E002", None, "E001", "E001",
    ]
    assert got[0][1] == "Unknown currency: 'ZZZ'"
    assert got[1][1] == "amount must be > 0, got '-1.0'"
    assert got[3][1] == "amount is not a valid decimal: 'abc'"
    assert got[4][1] == "Required field 'payment_id' is null or empty"
    assert got[8][1] == "payment_id is blank"
    assert got[10][1] == f"event_ts is too far in future: {sc.T0 + 60_001}"


def test_half_up_conversion(spark):
    run = run_of(spark, [sc.event(currency="CNY", amount="1.0005")])
    (r,) = run.enriched.collect()
    assert r.amount_original == Decimal("1.0005") and r.amount_rub == Decimal("12.5063")


def test_amount_number_keeps_its_literal_text(spark):
    raw = json.dumps(sc.event(amount=0)).replace('"amount": 0', '"amount": 180.00').encode()
    run = run_of(spark, [], raw_values=[raw])
    (d,) = decode.decoded_view(run.decoded).collect()
    assert d.amount == "180.00"


def test_merchant_id_is_matched_after_stripping(spark):
    run = run_of(spark, [sc.event(merchant_id="MCH-0001\t"), sc.event(event_id="2", merchant_id="mch-0001")])
    rows = {r.merchant_id: r for r in run.enriched.collect()}
    assert rows["MCH-0001\t"].merchant_name == "Лавка у дома"
    assert rows["mch-0001"].merchant_name is None


def test_dead_letter_payload_round_trips(spark):
    bad = b'{"event_id": "\xff\xfe broken'
    run = run_of(spark, [], raw_values=[bad])
    (dl,) = run.dead_letter_feed.collect()
    assert base64.b64decode(dl.original_payload_b64) == bad
    (row,) = run.dead_letter_rows.collect()
    assert row.payload.startswith('{"event_id": "') and "�" in row.payload and row.event_id == ""


def test_out_of_order_inverts_in_arrival_order_but_not_in_event_time(spark):
    auth = sc.event(event_id="a", status="AUTHORIZED", event_ts=sc.T0 + 3000)
    created = sc.event(event_id="c", status="CREATED", event_ts=sc.T0)
    cleared = sc.event(event_id="l", status="CLEARED", event_ts=sc.T0 + 300_000)
    run = run_of(spark, [auth, created, cleared])
    arrival = run.versions.orderBy("version").collect()
    assert arrival[0].status_normalized == "AUTHORIZED"
    assert arrival[0].effective_to < arrival[0].effective_from
    event_time = run.event_time_versions.orderBy("version").collect()
    assert event_time[0].status_normalized == "CREATED"
    assert all(r.effective_to is None or r.effective_to >= r.effective_from for r in event_time)


def test_late_event_goes_to_the_late_output(spark):
    now = sc.T0 + 13 * sc.HOUR
    on_time = sc.event(event_id="1", status="A", event_ts=sc.T0 + 15 * 60_000 + 12 * sc.HOUR,
                       ingestion_ts=now)
    late_one = sc.event(event_id="2", status="B", event_ts=sc.T0 + 11 * sc.HOUR + 55 * 60_000,
                        ingestion_ts=now)
    rows = sc.messages([on_time, late_one])
    rows = [r[:5] + (dt.datetime.fromtimestamp((sc.T0 + 13 * sc.HOUR + i) / 1000, dt.timezone.utc),)
            for i, r in enumerate(rows)]
    run = PaymentRun(spark, sc.raw_df(spark, rows), sc.fx_df(spark), sc.merchants_df(spark))
    flagged = late.route_late(late.watermarks(run.valid)).orderBy("offset").collect()
    assert [f.is_late for f in flagged] == [False, True]
    assert flagged[0].watermark_ts is None


def test_point_in_time_at_a_version_start(spark):
    starts = [sc.T0, sc.T0 + 3000, sc.T0 + 300_000, sc.T0 + 5_400_000]
    evs = [sc.event(event_id=str(i), status=f"S{i}", event_ts=t, ingestion_ts=t) for i, t in enumerate(starts)]
    run = run_of(spark, evs)
    from paytrail.sinks import tables as sinks

    hist = sinks.history_rows(run.changelog)
    at = dt.datetime.fromtimestamp(starts[2] / 1000, dt.timezone.utc)
    (r,) = serving.point_in_time(hist, at).collect()
    assert r.version == 3


def test_small_chunks_equal_the_row_model(spark):
    """Random sequences per key, versioned with chunks of 4 offsets, against
    the row-by-row model. The ids, contents and clocks are made up."""
    rnd = random.Random(7)
    events = []
    for k in range(60):
        clock = sc.T0
        for _ in range(rnd.randint(1, 40)):
            clock += rnd.choice([0, 1000, 3 * sc.HOUR, 13 * sc.HOUR])
            events.append(sc.event(
                payment_id=f"PAY-{k}", event_id=f"e{rnd.randint(0, 6)}", status=rnd.choice("ABC"),
                ingestion_ts=clock, event_ts=clock - rnd.randint(0, 5000),
            ))
    rnd.shuffle(events)
    rows = sc.messages(events)
    run = PaymentRun(spark, sc.raw_df(spark, rows), sc.fx_df(spark), sc.merchants_df(spark), chunk_bits=2)
    enriched = [r.asDict() for r in run.enriched.collect()]
    for e in enriched:
        e["currency"] = e["currency_original"]
    want = sorted((v["payment_id"], v["version"], v["event_id"], v["event_ts"], v["effective_to"])
                  for v in model.versions(enriched))
    got = sorted((r.payment_id, r.version, r.event_id, r.event_ts, r.effective_to)
                 for r in run.versions.collect())
    assert got == want


def test_a_dominant_payment_is_cut_by_rows_in_event_time(spark):
    """Most events belong to one payment and fall into one hour, many at the
    same moment. The events are made up."""
    rnd = random.Random(3)
    events = [
        sc.event(payment_id="PAY-HOT" if rnd.random() < 0.8 else f"PAY-{i % 7}", event_id=f"e{i}", status=rnd.choice("AB"),
                 ingestion_ts=sc.T0 + sc.HOUR, event_ts=sc.T0 + 60_000 * rnd.randint(0, 20))
        for i in range(1000)
    ]
    enriched = run_of(spark, events).enriched.persist()
    sizes = scd2.event_time_chunks(enriched, parts=10).groupBy("payment_id", "_chunk").count().filter("payment_id = 'PAY-HOT'").collect()
    assert len(sizes) >= 8 and max(r["count"] for r in sizes) <= 200
    want = sorted((v["payment_id"], v["version"], v["event_id"], v["effective_to"])
                  for v in model.versions([r.asDict() for r in enriched.collect()], event_time=True))
    found = scd2.scd2_versions(enriched, event_time_order=True, event_time_parts=10).collect()
    assert sorted((r.payment_id, r.version, r.event_id, r.effective_to) for r in found) == want


def test_continuing_a_stored_history_matches_one_run(spark):
    """Splitting the input in two and continuing the stored history gives the
    same versions as one run, including an id redelivered after a content
    duplicate (A id1, A id2, B id3, then id2 again)."""
    a1 = sc.event(event_id="1", status="A")
    a2 = sc.event(event_id="2", status="A", event_ts=sc.T0 + 1)
    b3 = sc.event(event_id="3", status="B", event_ts=sc.T0 + 2)
    again = sc.event(event_id="2", status="A", event_ts=sc.T0 + 1, ingestion_ts=sc.T0 + 5)
    other = [sc.event(payment_id="PAY-T2", event_id=f"o{i}", status=s, event_ts=sc.T0 + i)
             for i, s in enumerate("XYZ")]
    all_rows = sc.messages([a1, a2, b3] + other[:2] + [again] + other[2:])
    whole = PaymentRun(spark, sc.raw_df(spark, all_rows), sc.fx_df(spark), sc.merchants_df(spark))
    first = PaymentRun(spark, sc.raw_df(spark, all_rows[:5]), sc.fx_df(spark), sc.merchants_df(spark))
    second = PaymentRun(spark, sc.raw_df(spark, all_rows[5:]), sc.fx_df(spark), sc.merchants_df(spark))
    from paytrail.sinks import tables as sinks

    stored = sinks.history_rows(first.changelog)
    seen = first.enriched.join(scd2.id_drop_list(first.enriched), [*scd2.KEY, *scd2.ARRIVAL], "left_anti") \
        .select(*scd2.KEY, "event_id", "clock_ms")
    new, closed = scd2.continue_versions(second.enriched, stored, remembered=seen)
    got = sorted(
        [(r.payment_id, r.version, r.event_id) for r in first.versions.collect()]
        + [(r.payment_id, r.version, r.event_id) for r in new.collect()]
    )
    want = sorted((r.payment_id, r.version, r.event_id) for r in whole.versions.collect())
    assert got == want
    assert [(r.payment_id, r.version) for r in closed.collect()] == [("PAY-T2", 2)]
    assert len([g for g in got if g[0] == "PAY-T1"]) == 2
