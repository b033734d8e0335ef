"""Changes of stored history and current tables, with expected rows written by hand."""

import os

import pytest
import scenarios as sc
from pyspark.sql import functions as F

from paytrail import jobs
from paytrail.plans.flow import PaymentRun
from paytrail.sinks import tables as sinks
from paytrail.sinks.stored import StoredTables
from paytrail.sources import tables


def write_folder(spark, path, stored, arriving):
    """A table folder: a stored history of some events, and newly arriving ones."""
    run = PaymentRun(spark, sc.raw_df(spark, sc.messages(stored)), sc.fx_df(spark), sc.merchants_df(spark))
    history = sinks.history_rows(run.changelog)
    found = {
        "history_log": history, "current_log": sinks.current_rows(history), "fx_rates": sc.fx_df(spark), "merchant_dict": sc.merchants_df(spark),
        "raw_messages": sc.raw_df(spark, sc.messages(arriving, start_offset=100)),
    }
    for name, df in found.items():
        df.write.parquet(tables.table_path(path, name))
    return path


def store_of(spark, monkeypatch):
    """The stored tables that the next job makes."""
    made = []

    class Seen(StoredTables):
        def __init__(self, *args):
            super().__init__(*args)
            made.append(self)

    monkeypatch.setattr(jobs, "StoredTables", Seen)
    return made


def test_new_events_are_appended_to_both_tables(spark, tmp_path, monkeypatch):
    first = sc.event(event_id="a")
    second = sc.event(event_id="b", status="AUTH_OK", event_ts=sc.T0 + 1000)
    folder = write_folder(spark, str(tmp_path), [first], [first, second])
    made = store_of(spark, monkeypatch)
    found = jobs.continue_stored_history(spark, folder)
    assert sorted((r.version, r.event_id, r.is_current) for r in found.collect()) == [(1, "a", 0), (2, "b", 1)]
    history = made[0].read("history", tables.HISTORY_COLUMNS).collect()
    assert sorted((r.version, r.is_current, r.status_normalized) for r in history) == [(1, 0, "PENDING"), (1, 1, "PENDING"), (2, 1, "AUTHORIZED")]
    current = made[0].read("current", tables.CURRENT_COLUMNS).collect()
    assert sorted((r.version, r.status_normalized) for r in current) == [(1, "PENDING"), (2, "AUTHORIZED")]


def test_a_late_event_is_spliced_into_the_stored_history(spark, tmp_path, monkeypatch):
    late = sc.event(event_id="late", ingestion_ts=sc.T0 + sc.HOUR)
    newer = sc.event(event_id="newer", status="SETTLED", event_ts=sc.T0 + sc.HOUR, ingestion_ts=sc.T0 + sc.HOUR)
    other = newer | {"event_id": "other", "payment_id": "PAY-T2"}
    folder = write_folder(spark, str(tmp_path), [], [newer, late, other])
    made = store_of(spark, monkeypatch)
    found = jobs.late_correction(spark, folder).collect()
    assert sorted((r.payment_id, r.version, r.event_id, r.corrected) for r in found) == [
        ("PAY-T1", 1, "late", True), ("PAY-T1", 2, "newer", True), ("PAY-T2", 1, "other", False)]
    history = made[0].read("history", tables.HISTORY_COLUMNS).collect()
    assert sorted((r.payment_id, r.version, r.event_id, r.is_current) for r in history) == [
        ("PAY-T1", 1, "late", 0), ("PAY-T1", 2, "newer", 1), ("PAY-T2", 1, "other", 1)]
    assert sorted((r.payment_id, r.version) for r in made[0].read("current", tables.CURRENT_COLUMNS).collect()) == [("PAY-T1", 2), ("PAY-T2", 1)]


def test_a_job_that_stops_before_the_switch_changes_nothing(spark, tmp_path, monkeypatch):
    folder = write_folder(spark, str(tmp_path / "in"), [sc.event(event_id="a")], [])
    store = StoredTables(spark, str(tmp_path / "store"))
    store.switch(history=[tables.table_path(folder, "history_log")], current=[tables.table_path(folder, "current_log")])
    more = store.read("history", tables.HISTORY_COLUMNS).withColumn("version", F.lit(2).cast("bigint"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "switch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs._append_changes(store, more)
    assert os.listdir(tmp_path / "store" / "history")
    assert [store.read(t, ("version",)).count() for t in ("history", "current")] == [1, 1]
    jobs._append_changes(store, more)
    assert [store.read(t, ("version",)).count() for t in ("history", "current")] == [2, 2]
