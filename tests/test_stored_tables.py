"""Jobs that rewrite stored tables or read change records, on the tables and on small cases made up for the tests."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

import scenarios as sc
from folders import data_dir
from paytrail import jobs
from paytrail.operators import late
from paytrail.operators.decode import schema_drift
from paytrail.plans import maintenance
from paytrail.plans.flow import PaymentRun
from paytrail.sinks import tables as sinks


def test_a_fully_expired_month_goes(spark, tmp_path):
    days = [(1, "2020-01-10"), (2, "2021-03-01"), (3, "2021-03-02"), (4, "2023-05-05"), (5, None)]
    log = spark.createDataFrame(days, "id int, day string").select("id", F.to_timestamp("day").alias("event_ts"))
    kept = maintenance.retain_history(log, dt.date(2024, 3, 1), str(tmp_path / "kept"))
    assert sorted(r.id for r in kept.collect()) == [3, 4]
    assert [p.name for p in (tmp_path / "kept").glob("kept_month=*")] == ["kept_month=2021-03"]


def test_only_late_payments_are_rewritten(spark, tmp_path):
    events = [sc.event(event_id="1", status="B", event_ts=sc.T0 + sc.HOUR), sc.event(event_id="2", status="A"),
              sc.event(event_id="3", payment_id="PAY-T2", event_ts=sc.T0 + sc.HOUR)]
    run = PaymentRun(spark, sc.raw_df(spark, sc.messages([e | {"ingestion_ts": sc.T0 + sc.HOUR} for e in events])), sc.fx_df(spark), sc.merchants_df(spark),
                     stage_dir=str(tmp_path))
    late.late_keys(run.enriched).write.parquet(str(tmp_path / "late"))
    late.late_correction(run, spark.read.parquet(str(tmp_path / "late"))).write.parquet(str(tmp_path / "corrected"))
    corrected = spark.read.parquet(str(tmp_path / "corrected"))
    assert sorted((r.payment_id, r.version, r.event_id, r.corrected) for r in corrected.collect()) == [
        ("PAY-T1", 1, "2", True), ("PAY-T1", 2, "1", True), ("PAY-T2", 1, "3", False)]
    stored = sinks.history_rows(run.changelog, F.timestamp_millis(F.lit(sc.T0)))
    rewritten = late.rewrite_affected(stored, corrected).collect()
    assert sorted((r.payment_id, r.version, r.event_id, r.is_current) for r in rewritten) == [
        ("PAY-T1", 1, "2", 0), ("PAY-T1", 2, "1", 1), ("PAY-T2", 1, "3", 1)]


def test_replayed_dead_letters_leave_the_table(spark, tmp_path):
    good, bad = json.dumps(sc.event(currency="UZS")), json.dumps(sc.event(currency="ZZZ"))
    letters = spark.createDataFrame([("evt-1", good, "E003"), ("evt-1", good, "E003"), ("evt-1", bad, "E003"), ("", "{", "E001")],
                                    "event_id string, payload string, error_code string")
    replayed = maintenance.dlq_replay(letters)
    assert sorted(r.payload for r in maintenance.still_failing(letters, replayed).collect()) == sorted([bad, "{"])
    run = PaymentRun(spark, maintenance.replay_messages(replayed), sc.fx_df(spark), sc.merchants_df(spark), currencies=("UZS",),
                     stage_dir=str(tmp_path))
    assert [r.event_id for r in run.versions.collect()] == ["evt-1"]


def test_replay_job_runs(spark):
    assert jobs.dlq_replay(spark, data_dir("odd")).columns[-1] == "new_error_code"


def test_history_of_change_records(spark):
    """Versions follow the order of changes: neighbours with equal content make one."""
    path = data_dir("sf0.01")
    changes = jobs.cdc_unwrap(spark, path).toPandas().sort_values(["lsn", "partition", "offset"])
    topic = jobs._payment_topic(spark, path).select("offset", "value").toPandas().sort_values("offset")
    assert [json.loads(v)["event_id"] for v in topic.value] == changes.event_id.tolist()
    versions = jobs.cdc_payment_history(spark, path).toPandas()
    assert len(versions) and set(versions.event_id) <= set(changes.event_id)
    assert (versions.groupby(["payment_id", "source_system"]).version.max() == versions.groupby(["payment_id", "source_system"]).size()).all()


def _kind(value) -> str:
    kinds = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    return kinds.get(type(value), "number")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_drift_equals_a_count_by_hand(spark, folder):
    raw = jobs.tables.raw_messages(spark, data_dir(folder))
    mandatory = "event_id payment_id source_system event_type amount currency status event_ts ingestion_ts".split()
    want = Counter()
    for row in raw.select("value").collect():
        try:
            event = json.loads(bytes(row.value or b""))
        except ValueError:
            continue
        if isinstance(event, dict):
            source = event.get("source_system")
            source = source if isinstance(source, str) else None
            want.update((source, k, _kind(v)) for k, v in event.items())
            want.update((source, k, "missing") for k in mandatory if k not in event)
    got = schema_drift(raw).collect()
    assert {(r.source_system, r.field, r.json_type): r.messages for r in got} == dict(want)
    agreed = {(r.field, r.json_type) for r in got if r.agreed}
    assert ("amount", "string") in agreed and ("metadata", "object") in agreed and ("amount", "number") not in agreed
