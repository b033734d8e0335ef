"""The payment changelog as a stream with keyed state.

For each payment the state holds the current version, which never expires, and
the event ids admitted so far, each with the clock of its admission. An id is
compared only with its own earlier copies and never forgotten, so the result
doesn't depend on how the input is split into micro-batches, nor on other
events' clocks. Late events are versioned like any other.

A micro-batch continues the state that earlier batches left in hash buckets
(:class:`paytrail.streaming.state.PaymentState`) and versions all of its
payments together in Spark's own operators. Its rows and its state are written
under the batch's id before the query's checkpoint counts the batch as done. A
restart resumes from that checkpoint and replaces what a stopped batch left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytrail.operators import scd2
from paytrail.plans.flow import PaymentRun, version_report
from paytrail.session import make_folder, overwritten
from paytrail.sources import tables
from paytrail.streaming.state import PaymentState
from paytrail.vocab import EVENT_ID_MEMORY_MS

CHANGELOG_SCHEMA = (
    "payment_id string, source_system string, version long, event_id string, event_type string, "
    "status_normalized string, event_ts timestamp, effective_from timestamp, effective_to timestamp, "
    "processed_ts timestamp, amount_rub decimal(18,4), merchant_id string, field_hash string, is_current int"
)

# What versioning and the changelog read of an enriched event.
EVENT_FIELDS = (
    "partition", "offset", "payment_id", "source_system", "event_id", "event_type", "status_normalized",
    "event_ts", "processed_ts", "amount_rub", "merchant_id", "field_hash", "clock_ms",
)


class ChangelogStream:
    """Appends the changelog of a raw-topic stream under ``out_root/changelog``."""

    def __init__(self, spark: SparkSession, fx_rates: DataFrame, merchant_dict: DataFrame, out_root: str,
                 memory_ms: int = EVENT_ID_MEMORY_MS):
        self.spark, self.out_root, self.memory_ms = spark, out_root, memory_ms
        self.fx_rates, self.merchant_dict = fx_rates, merchant_dict
        self.state = PaymentState(spark, os.path.join(out_root, "state"))

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        return overwritten(df, os.path.join(self.out_root, "staged", name))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        run = PaymentRun(self.spark, tables.spread(batch), self.fx_rates, self.merchant_dict)
        events = self.stage(run.enriched_plan.select(*EVENT_FIELDS), "enriched")
        current, seen = self.state.before(batch_id, events)
        versions, closed, admitted = scd2.continue_versions(
            events, current, memory_ms=self.memory_ms, remembered=seen,
            stage=lambda judged: self.stage(judged, "judged"),
        )
        rows = version_report(scd2.changelog(versions), ("is_current",))
        if closed is not None:
            rows = rows.unionByName(closed.withColumns({
                "effective_to": F.timestamp_millis("_new_effective_to"), "is_current": F.lit(0),
            }).select(*rows.columns))
        rows.write.mode("overwrite").parquet(os.path.join(self.out_root, "changelog", f"batch_id={batch_id}"))
        # A payment's newest version is the one that no event of the batch closes.
        self.state.write(batch_id, version_report(versions.filter("effective_to is null")), admitted)


def run_changelog_stream(spark: SparkSession, raw_stream: DataFrame, fx_rates: DataFrame,
                         merchant_dict: DataFrame, out_root: str, available_now: bool = True) -> StreamingQuery:
    """Start the query, or resume it from the checkpoint and state under
    ``out_root``. With ``available_now`` it ends after the input that is there."""
    make_folder(spark, os.path.join(out_root, "changelog"))
    stream = ChangelogStream(spark, fx_rates, merchant_dict, out_root)
    writer = raw_stream.writeStream.foreachBatch(stream.process_batch).option(
        "checkpointLocation", os.path.join(out_root, "checkpoint")
    )
    query = writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "5 seconds"})).start()
    if available_now:
        query.awaitTermination()
    return query


def read_changelog(spark: SparkSession, out_root: str) -> DataFrame:
    """Every changelog row that the stream has appended."""
    rows = spark.read.schema(CHANGELOG_SCHEMA).parquet(os.path.join(out_root, "changelog"))
    return rows.drop("batch_id")
