"""The streaming job continues its own state: several micro-batches, merged
state and a repeated batch give what one batch over all input gives."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from folders import data_dir
from scenarios import event, fx_df, merchants_df, messages, raw_df
from paytrail import jobs
from paytrail.operators import resolve
from paytrail.sources import tables
from paytrail.session import matching
from paytrail.streaming.job import PaymentStreamJob, file_raw_stream, read_committed

VERSION = ["payment_id", "source_system", "version", "event_id", "effective_to", "merchant_category", "field_hash"]


def rows(df, columns=None):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_continued_batches_equal_one_batch(spark, tmp_path):
    folder = data_dir("odd")
    raw = tables.raw_messages(spark, folder)
    job = PaymentStreamJob(spark, str(tmp_path), tables.table_path(folder, tables.FX_RATES), tables.table_path(folder, tables.MERCHANT_DICT))
    job.state.merge_every, job.state.buckets = 2, 4
    top = raw.agg(F.max("offset")).first()[0]
    cuts = [-1, top // 3, top // 2, 2 * top // 3, top]
    for batch_id, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = raw.filter((F.col("offset") > low) & (F.col("offset") <= high))
        job.process_batch(part, batch_id)
        if batch_id == 2:  # stopped before its offsets were committed, and tried again
            job.process_batch(part, batch_id)
    assert job.state._complete("ids", "base") == [2]
    expected = jobs.history_sink(spark, folder)
    assert rows(job.history(), VERSION) == rows(resolve.history_final(expected), VERSION)
    assert rows(job.feed()) == rows(jobs.processed_feed(spark, folder))
    current = ["payment_id", "source_system", "version", "amount_rub"]
    assert rows(job.current(), current) == rows(resolve.current_final(jobs.current_sink(spark, folder)), current)
    totals = ["events", "validation_errors", "id_duplicates", "content_duplicates", "new_versions"]
    assert job.counters().count() == 4
    assert rows(job.counters().agg(*[F.sum(c) for c in totals])) == rows(jobs.job_counters(spark, folder), totals)
    assert job.dead_letters().count() == jobs.dead_letter_table(spark, folder).count()


def test_a_batch_reads_only_the_buckets_of_its_payments(spark, tmp_path):
    folder = data_dir("sf0.001")
    job = PaymentStreamJob(spark, str(tmp_path), tables.table_path(folder, tables.FX_RATES), tables.table_path(folder, tables.MERCHANT_DICT))
    raw = tables.raw_messages(spark, folder)
    job.process_batch(raw, 0)
    job.state.merge(1)
    one = read_committed(spark, job.paths.history).select("payment_id", "source_system").limit(1)
    versions, ids = job.state.before(1, one)
    assert one.join(versions, ["payment_id", "source_system"]).count() == 1
    assert len(versions.inputFiles()) == len(ids.inputFiles()) > 1  # before partitions are pruned
    plan = ids._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan


def test_changed_rates_reach_the_next_batch_but_not_a_repeated_one(spark, tmp_path):
    places = [str(tmp_path / name) for name in ("out", "rates", "merchants")]
    merchants_df(spark).write.parquet(places[2])

    def run(batch_id, rate):
        """A batch with one new payment, by a job that starts anew."""
        fx_df(spark, [("CNY", rate)]).write.mode("overwrite").parquet(places[1])
        job = PaymentStreamJob(spark, *places)
        job.process_batch(raw_df(spark, messages([event(payment_id=f"PAY-{batch_id}")], start_offset=batch_id)), batch_id)
        return {r.payment_id: r.exchange_rate for r in job.history().collect()}

    assert run(0, 12.0) == {"PAY-0": "12.000000"}
    assert run(1, 13.0) == {"PAY-0": "12.000000", "PAY-1": "13.000000"}
    assert run(1, 14.0) == {"PAY-0": "12.000000", "PAY-1": "13.000000"}


def test_a_stopped_batch_goes_on_from_its_completed_steps(spark, tmp_path):
    class StoppingJob(PaymentStreamJob):
        stopped = False

        def write_history(self, versions, batch_id):
            if not self.stopped:
                self.stopped = True
                raise RuntimeError("stopped at the history write")
            super().write_history(versions, batch_id)

    folder = data_dir("sf0.001")
    job = StoppingJob(spark, str(tmp_path), tables.table_path(folder, tables.FX_RATES), tables.table_path(folder, tables.MERCHANT_DICT))
    stream = file_raw_stream(spark, tables.table_path(folder, tables.RAW_MESSAGES))

    def staged():
        return {f.getPath().toString() for f in matching(spark, f"{job.paths.staged}/*/part-*")}

    with pytest.raises(StreamingQueryException):
        job.run_available(stream)
    first = staged()
    job.run_available(stream)
    assert first and staged() == first
    assert rows(job.history(), VERSION) == rows(resolve.history_final(jobs.history_sink(spark, folder)), VERSION)
    totals = ["events", "validation_errors", "id_duplicates", "content_duplicates", "new_versions"]
    assert rows(job.counters(), totals) == rows(jobs.job_counters(spark, folder), totals)
