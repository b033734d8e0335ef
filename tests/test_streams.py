"""Streams against the batch plan: any split into micro-batches, and a
restart from the checkpoint, give the batch changelog."""

import os

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from scenarios import HOUR, T0, event, fx_df, merchants_df, messages, raw_df
from paytrail import jobs
from paytrail.sources import tables
from paytrail.streaming import stateful
from paytrail.streaming.job import file_raw_stream

COLS = ["payment_id", "source_system", "version", "event_id", "effective_to", "is_current", "field_hash"]


def split_input(spark, folder, out, slices):
    raw = tables.raw_messages(spark, folder)
    top = raw.agg(F.max("offset")).first()[0]
    step = top // slices + 1
    for k in range(slices):
        raw.filter((F.col("offset") >= k * step) & (F.col("offset") < (k + 1) * step)).coalesce(1) \
            .write.parquet(os.path.join(out, f"slice{k:03d}"))
        os.utime(out)
    return out


def test_keyed_state_stream_over_several_batches_with_restart(spark, tmp_path):
    folder = data_dir("sf0.001")
    inputs = split_input(spark, folder, str(tmp_path / "input"), 4)
    out = str(tmp_path / "out")
    fx, merchants = tables.fx_rates(spark, folder), tables.merchant_dict(spark, folder)
    # First run: the first two slices only, then stop; the restart resumes
    # from the checkpoint with the keyed state of the first run.
    first = file_raw_stream(spark, os.path.join(inputs, "slice00[01]"), max_files_per_trigger=1)
    stateful.run_changelog_stream(spark, first, fx, merchants, out)
    rest = file_raw_stream(spark, os.path.join(inputs, "slice*"), max_files_per_trigger=1)
    stateful.run_changelog_stream(spark, rest, fx, merchants, out)
    got = sorted(stateful.read_changelog(spark, out).select(*COLS).collect(), key=repr)
    want = sorted(jobs.scd2_changelog(spark, folder).select(*COLS).collect(), key=repr)
    assert got == want


def test_keyed_state_stream_on_odd_rows(spark):
    folder = data_dir("odd")
    got = sorted(jobs.stream_scd2(spark, folder).select(*COLS).collect(), key=repr)
    want = sorted(jobs.scd2_changelog(spark, folder).select(*COLS).collect(), key=repr)
    assert got == want


def test_a_batch_versions_all_its_payments_without_a_state_function(spark, tmp_path):
    raw_df(spark, messages([event(payment_id=f"PAY-{i}") for i in range(9)])).write.parquet(str(tmp_path / "input"))
    stream, out = file_raw_stream(spark, str(tmp_path / "input")), str(tmp_path / "out")
    query = stateful.run_changelog_stream(spark, stream, fx_df(spark), merchants_df(spark), out)
    assert query.lastProgress["numInputRows"] > 0 and query.lastProgress["stateOperators"] == []
    assert stateful.read_changelog(spark, out).count() == 9


@pytest.mark.parametrize("batches", [[3], [2, 1], [1, 1, 1]])
def test_an_event_id_is_remembered_whatever_clocks_run_ahead(spark, tmp_path, batches):
    """Event a comes again unchanged after event b, whose clock is 49 hours ahead."""
    a = event(event_id="a", status="NEW", event_ts=T0, ingestion_ts=T0)
    b = event(event_id="b", status="SETTLED", event_ts=T0 + 1000, ingestion_ts=T0 + 49 * HOUR)
    rows, out, at = messages([a, b, a]), str(tmp_path / "out"), 0
    for i, n in enumerate(batches):
        raw_df(spark, rows[at : at + n]).coalesce(1).write.parquet(str(tmp_path / "input" / f"batch{i}"))
        at += n
        # Each run is a restart from the checkpoint with one more batch of input.
        stream = file_raw_stream(spark, str(tmp_path / "input" / "*"))
        stateful.run_changelog_stream(spark, stream, fx_df(spark), merchants_df(spark), out)
    found = stateful.read_changelog(spark, out).orderBy("version", F.desc("is_current")).collect()
    assert [(r.version, r.event_id, r.is_current) for r in found] == [(1, "a", 1), (1, "a", 0), (2, "b", 1)]
