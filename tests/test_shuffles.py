"""How often the history jobs move the rows of events."""

import datetime as dt

from pyspark.sql import functions as F

from scenarios import event, fx_df, merchants_df, messages, raw_df
from paytrail import jobs, session
from paytrail.operators import scd2
from paytrail.plans import activity
from paytrail.plans.flow import PaymentRun
from paytrail.session import ROWS_PER_TASK, dealt
from paytrail.sinks import tables as sinks


def payment_versions(spark, folder):
    """Two versions of each of four payments."""
    events = [event(payment_id=f"PAY-{i}", event_id=f"{i}-{s}", status=s) for i in range(4) for s in ("NEW", "SETTLED")]
    run = PaymentRun(spark, raw_df(spark, messages(events)), fx_df(spark), merchants_df(spark), stage_dir=folder)
    return scd2.scd2_versions(run.enriched)


def test_events_of_small_payments_are_shuffled_once(spark, tmp_path):
    versions = payment_versions(spark, str(tmp_path))
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert versions.count() == 8


def test_both_changelog_rows_of_a_version_are_shuffled_as_one(spark, tmp_path):
    versions = payment_versions(spark, str(tmp_path))
    sinks.write_changelog(sinks.history_rows(versions), str(tmp_path / "history"))
    columns = ["payment_id", "version", "event_id", "effective_to", "is_current"]
    found = sinks.read_partitioned(spark, str(tmp_path / "history")).select(*columns)
    want = sinks.history_rows(scd2.changelog(versions)).select(*columns)
    assert sorted(found.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert found.count() == 12


def test_tasks_of_a_shuffle_follow_from_the_rows(spark):
    rows = spark.range(10).withColumn("k", F.lit("key"))
    assert dealt(rows, 40 * ROWS_PER_TASK + 1, "id", "k").rdd.getNumPartitions() == 41
    assert dealt(rows, 10, "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_versions_with_repeats_take_two_sorts(spark, tmp_path):
    events = [event(event_id=str(i), status=s) for i, s in enumerate(("NEW", "NEW", "SETTLED", "SETTLED"))]
    run = PaymentRun(spark, raw_df(spark, messages(events)), fx_df(spark), merchants_df(spark), stage_dir=str(tmp_path))
    judged = scd2.judged_events(run.enriched, with_repeats=True)
    assert judged._jdf.queryExecution().executedPlan().toString().count("Sort [") == 2
    found = [(r.version, r.effective_to) for r in judged.orderBy("offset").collect()]
    start = run.enriched.where("offset = 2").first().event_ts
    assert found == [(1, start), (None, None), (2, None), (None, None)]


def test_payer_activity_stores_only_the_columns_it_reads(spark, monkeypatch, tmp_path):
    stored = {}
    events = [event(payment_id=f"PAY-{i}", event_id=f"{i}-{s}", status=s, payer_id="usr-1") for i in range(4) for s in ("NEW", "SETTLED")]
    made = {"raw_messages": raw_df(spark, messages(events)), "fx_rates": fx_df(spark), "merchant_dict": merchants_df(spark)}
    for name, df in made.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(session, "written", lambda df, name, write=session.written: stored.setdefault(name, write(df, name)))
    assert jobs.payer_activity(spark, str(tmp_path)).count() == 4
    assert set(stored["enriched"].columns) == set(activity.EVENT_COLUMNS)
    assert stored["new_payments"].count() == 4
