"""The Spark payment job against the row-by-row model on whole tables."""

import datetime as dt

import pytest

import model
from folders import data_dir
from paytrail import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = data_dir(request.param)
    return folder, model.run(folder)


def ms(ts):
    return None if ts is None else int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) \
        if ts.tzinfo is None else int(ts.timestamp() * 1000)


def test_verdicts(spark, case):
    folder, (verdicts, _, _) = case
    got = {(r.partition, r.offset): (r.error_code, r.error_message)
           for r in jobs.validate_events(spark, folder).collect()}
    assert set(got) == set(verdicts)
    for k, (code, msg) in verdicts.items():
        assert got[k][0] == code, (k, got[k], code, msg)
        if msg is not None:
            assert got[k][1] == msg, (k, got[k], msg)


def test_enrichment(spark, case):
    folder, (_, enriched, _) = case
    got = {(r.partition, r.offset): r for r in jobs.enrich_events(spark, folder).collect()}
    assert len(got) == len(enriched)
    for e in enriched:
        r = got[(e["partition"], e["offset"])]
        assert r.status_normalized == e["status_normalized"]
        assert r.amount_original == e["amount_original"]
        assert r.exchange_rate == e["exchange_rate"], (r.currency_original, r.exchange_rate)
        assert r.amount_rub == e["amount_rub"]
        assert (r.merchant_name, r.merchant_category) == (e["merchant_name"], e["merchant_category"])
        assert r.processed_ts == e["ingestion_ts"]


def test_content_hash(spark, case):
    folder, (_, enriched, _) = case
    got = {(r.partition, r.offset): r.field_hash for r in jobs.content_hash(spark, folder).collect()}
    assert got == {(e["partition"], e["offset"]): e["field_hash"] for e in enriched}


def _version_rows(rows):
    return sorted(
        (r["payment_id"], r["source_system"], r["version"], r["event_id"], r["event_ts"],
         r["effective_to"], r["field_hash"])
        for r in rows
    )


def test_scd2_history(spark, case):
    folder, (_, _, versions) = case
    got = [dict(payment_id=r.payment_id, source_system=r.source_system, version=r.version,
                event_id=r.event_id, event_ts=ms(r.event_ts), effective_to=ms(r.effective_to),
                field_hash=r.field_hash)
           for r in jobs.scd2_history(spark, folder).collect()]
    assert _version_rows(got) == _version_rows(versions)


def test_scd2_event_time(spark, case):
    folder, (_, enriched, _) = case
    want = model.versions(enriched, event_time=True)
    got = [dict(payment_id=r.payment_id, source_system=r.source_system, version=r.version,
                event_id=r.event_id, event_ts=ms(r.event_ts), effective_to=ms(r.effective_to),
                field_hash=r.field_hash)
           for r in jobs.scd2_event_time(spark, folder).collect()]
    assert _version_rows(got) == _version_rows(want)
    assert all(r["effective_to"] is None or r["effective_to"] >= r["event_ts"] for r in got)


def test_changelog_has_two_n_minus_one_rows(spark, case):
    folder, (_, _, versions) = case
    keys = {(v["payment_id"], v["source_system"]) for v in versions}
    rows = jobs.scd2_changelog(spark, folder)
    assert rows.count() == 2 * len(versions) - len(keys)
    assert rows.filter("is_current = 1").count() == len(versions)


def test_stream_equals_batch(spark, case):
    folder, (_, _, versions) = case
    hist = jobs.stream_payment_history(spark, folder)
    got = [dict(payment_id=r.payment_id, source_system=r.source_system, version=r.version,
                event_id=r.event_id, event_ts=ms(r.event_ts), effective_to=ms(r.effective_to),
                field_hash=r.field_hash)
           for r in hist.collect()]
    assert _version_rows(got) == _version_rows(versions)


def test_watermark_is_the_running_maximum_in_arrival_order(spark, case):
    folder, (_, enriched, _) = case
    raw = {(r["partition"], r["offset"]): r["timestamp"] for r in model.load(folder, "raw_messages")}
    order = sorted(enriched, key=lambda e: (raw[(e["partition"], e["offset"])], e["partition"], e["offset"]))
    want, top = {}, None
    for e in order:
        want[(e["partition"], e["offset"])] = None if top is None else top - 10 * 60 * 1000
        top = e["event_ts"] if top is None else max(top, e["event_ts"])
    got = {(r.partition, r.offset): ms(r.watermark_ts) for r in jobs.event_time_watermark(spark, folder).collect()}
    assert got == want
