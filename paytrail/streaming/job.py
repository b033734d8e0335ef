"""The payment job as a Structured Streaming query.

One source (the raw topic), four outputs (history, current state, processed
feed, dead letters). Each micro-batch runs the batch operators inside
``foreachBatch``:

* the batch is read, decoded, validated and enriched in one pass, whose result
  is staged as files; a batch that is tried again goes on from the staged
  results that its earlier try completed;
* dimensions are re-read when older than ``refresh_seconds`` (an hour by
  default), so rate and merchant changes arrive without a restart;
* outcomes are counted while the outputs are written, one row per batch;
* new events continue the stored history: each key's current version and
  remembered event ids come from the state that *earlier* batches left, so a
  retried batch never sees its own half-written output. A batch reads only the
  hash buckets of its own payments (see :mod:`paytrail.streaming.state`), not
  the history;
* every output is written under ``batch_id=<id>`` with overwrite, history
  before current; a retry replaces, never duplicates, and the engine commits
  the batch's offsets only after the function returns.

Progress and offsets live in the checkpoint, the keyed state in files beside
the tables.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paytrail.operators import late, resolve, scd2, validate
from paytrail.plans.flow import CHECK_COLUMNS, VERDICT_COLUMNS, PaymentRun
from paytrail.session import make_folder, matching, overwritten
from paytrail.sinks import tables as sinks
from paytrail.sources import tables
from paytrail.sources.tables import HISTORY_COLUMNS
from paytrail.streaming.state import PaymentState
from paytrail.vocab import EVENT_ID_MEMORY_MS, RAW_TOPIC

# The Kafka source's envelope, as the job reads it.
RAW_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def kafka_raw_stream(spark: SparkSession, bootstrap_servers: str, topic: str = RAW_TOPIC,
                     starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The raw topic from Kafka (needs the Kafka connector), from the earliest
    or the latest offset."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in RAW_SCHEMA.fields])


def file_raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw-topic snapshot stored as Parquet with the Kafka envelope columns,
    read as a stream. ``path`` is one file, a folder of files or a pattern of
    folders; in a folder each new file is new input."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = matching(spark, path)
    if len(files) == 1 and files[0].isFile():
        # A file source watches folders, so a single file is picked out of its own.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


@dataclass
class OutputPaths:
    """Locations of the job's outputs under one root."""

    root: str
    history: str = field(init=False)
    current: str = field(init=False)
    feed: str = field(init=False)
    dead_letters: str = field(init=False)
    dlq_feed: str = field(init=False)
    state: str = field(init=False)
    dimensions: str = field(init=False)
    counters: str = field(init=False)
    staged: str = field(init=False)
    checkpoint: str = field(init=False)

    def __post_init__(self):
        for name in ("history", "current", "feed", "dead_letters", "dlq_feed", "state", "dimensions", "counters", "staged", "checkpoint"):
            setattr(self, name, os.path.join(self.root, name))

    def batch(self, table: str, batch_id: int) -> str:
        return os.path.join(getattr(self, table), f"batch_id={batch_id}")


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether any batch has committed a data file: a batch without rows, or
    one that stopped during its first write, leaves none."""
    return any(matching(spark, os.path.join(path, "batch_id=*", part)) for part in ("part-*", "*_month=*/part-*"))


def read_committed(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame | None:
    """Rows of a batch-partitioned output, optionally only of earlier
    batches; None while nothing has been written."""
    if not _has_data(spark, path):
        return None
    df = spark.read.option("basePath", path).parquet(path)
    if before_batch is not None:
        df = df.filter(F.col("batch_id") < before_batch)
    drop = [c for c in ("batch_id", "event_month", "received_month") if c in df.columns]
    return df.drop(*drop)


class PaymentStreamJob:
    """The streaming payment job writing under one output root."""

    def __init__(self, spark: SparkSession, out_root: str, fx_path: str, merchant_path: str,
                 refresh_seconds: float = 3600.0, memory_ms: int = EVENT_ID_MEMORY_MS):
        self.spark = spark
        self.paths = OutputPaths(out_root)
        self.fx_path = fx_path
        self.merchant_path = merchant_path
        self.refresh_seconds = refresh_seconds
        self.memory_ms = memory_ms
        self.state = PaymentState(spark, self.paths.state)
        self._dims: tuple[float, int, DataFrame, DataFrame] | None = None

    # --- dimensions -------------------------------------------------------

    def dimensions(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The rate and merchant tables for a batch: a snapshot, taken anew once
        it is older than ``refresh_seconds``. Which snapshot a batch uses is
        noted first, so a retried batch finds the rates of its first try."""
        noted = matching(self.spark, os.path.join(self.paths.dimensions, "used", f"{batch_id}=*"))
        if noted:
            number = int(noted[0].getPath().getName().split("=")[1])
        elif self._dims is None or time.monotonic() - self._dims[0] >= self.refresh_seconds:
            number = batch_id
        else:
            number = self._dims[1]
        paths = [os.path.join(self.paths.dimensions, f"snapshot={number}", name) for name in ("rates", "merchants")]
        if not noted and number == batch_id:
            for source, path in zip((self.fx_path, self.merchant_path), paths):
                self.spark.read.parquet(source).write.mode("overwrite").parquet(path)
        if not noted:
            make_folder(self.spark, os.path.join(self.paths.dimensions, "used", f"{batch_id}={number}"))
        if self._dims is None or self._dims[1] != number:
            for old in self._dims[2:] if self._dims else ():
                old.unpersist()
            # An older snapshot, found by a retry, serves that batch only.
            taken = time.monotonic() if number == batch_id else float("-inf")
            self._dims = (taken, number, *[self.spark.read.parquet(path).cache() for path in paths])
        return self._dims[2:]

    # --- one micro-batch ----------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        fx, merchants = self.dimensions(batch_id)
        run = PaymentRun(self.spark, tables.spread(batch), fx, merchants, memory_ms=self.memory_ms)
        messages = self.stage(run.enriched_verdicts, "messages", batch_id)
        valid, invalid = validate.split_valid(messages)
        self.write_dead_letters(invalid, batch_id)
        enriched = valid.drop(*CHECK_COLUMNS, *VERDICT_COLUMNS)
        admitted, versions = self.write_versions(enriched, batch_id)
        n_valid, n_invalid = messages.agg(F.count_if(F.col("error_code").isNull()), F.count("error_code")).first()
        self.write_counters(batch_id, n_invalid, n_valid, *[seen.get["n"] for seen in (admitted, versions)])

    def stage(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write an intermediate result of the running batch over that of the
        one before and read it back. Later steps then plan over a plain table,
        which for a small batch takes less time than planning from the start.

        A complete result is marked with its query and batch, so a batch that
        stopped later goes on from it when it is tried again. The mark lies in
        the result's folder and goes with it when the next batch writes there."""
        path = os.path.join(self.paths.staged, name)
        query = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        mark = os.path.join(path, f"_complete-{query}-{batch_id}")
        if query and matching(self.spark, mark):
            return self.spark.read.schema(df.schema).parquet(path)
        staged = overwritten(df, path)
        if query:
            make_folder(self.spark, mark)
        return staged

    def write_dead_letters(self, invalid: DataFrame, batch_id: int) -> None:
        sinks.write_dead_letters(validate.dead_letter_rows(invalid), self.paths.batch("dead_letters", batch_id),
                                 mode="overwrite")
        validate.dead_letter_feed(invalid).write.mode("overwrite").json(self.paths.batch("dlq_feed", batch_id))

    def write_versions(self, enriched: DataFrame, batch_id: int) -> tuple[Observation, Observation]:
        """Write the batch's versions and state; counts the events that the
        event-id rule admitted and the new versions, each of which has one open row."""
        ids, opened = Observation(), Observation()
        stored, seen = self.state.before(batch_id, enriched)
        new_versions, closed, admitted = scd2.continue_versions(
            enriched, stored, "clock_ms", memory_ms=self.memory_ms, remembered=seen,
            stage=lambda judged: self.stage(judged, "judged", batch_id),
        )
        if closed is not None:
            closed = self.stage(closed, "closed", batch_id)
        changes = late.continued_rows(new_versions, closed, F.current_timestamp())
        opening = sinks.history_rows(new_versions)
        self.write_history(opening, batch_id)
        if closed is not None:
            # A retry overwrites the folder first, so these rows never come twice.
            ended = sinks.empty_when_absent(late.closing_rows(closed, F.current_timestamp()))
            sinks.write_history(ended, self.paths.batch("history", batch_id))
        self.write_current(scd2.changelog(opening), batch_id)
        self.write_feed(changes.observe(opened, F.count_if(F.col("is_current") == 1).alias("n")), batch_id)
        # A payment's newest version is the one that no event of the batch closes.
        newest = sinks.typed_rows(new_versions.filter("effective_to is null"))
        self.state.write(batch_id, newest, admitted.observe(ids, F.count(F.lit(1)).alias("n")))
        return ids, opened

    def write_counters(self, batch_id: int, invalid: int, valid: int, admitted: int, versions: int) -> None:
        counts = {
            "events": invalid + valid, "validation_errors": invalid, "id_duplicates": valid - admitted,
            "content_duplicates": admitted - versions, "new_versions": versions,
        }
        row = self.spark.range(1).select(*[F.lit(n).cast("long").alias(name) for name, n in counts.items()])
        row.write.mode("overwrite").parquet(self.paths.batch("counters", batch_id))

    def write_history(self, versions: DataFrame, batch_id: int) -> None:
        sinks.write_changelog(versions, self.paths.batch("history", batch_id), mode="overwrite", placed=True)

    def write_current(self, history: DataFrame, batch_id: int) -> None:
        sinks.write_current(sinks.current_rows(history), self.paths.batch("current", batch_id),
                            mode="overwrite", placed=True)

    def write_feed(self, changes: DataFrame, batch_id: int) -> None:
        """Publish the batch's changelog rows, in which unknown categories are null."""
        amount = F.col("amount_rub").try_cast("decimal(18,4)")
        feed = sinks.processed_feed_json(sinks.feed_epoch_columns(changes.withColumn("amount_rub", amount)))
        feed.select(F.col("value").cast("string").alias("value")).write.mode("overwrite").option("compression", "gzip").text(
            self.paths.batch("feed", batch_id)
        )

    # --- running ------------------------------------------------------------

    def start(self, raw_stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the query; ``trigger`` defaults to a 5-second processing time."""
        writer = (
            raw_stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.paths.checkpoint)
        )
        writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
        return writer.start()

    def run_available(self, raw_stream: DataFrame) -> None:
        """Process everything available now, in as many batches as the source
        allows, then stop."""
        q = self.start(raw_stream, {"availableNow": True})
        q.awaitTermination()

    # --- reading the outputs --------------------------------------------

    def history(self) -> DataFrame:
        hist = read_committed(self.spark, self.paths.history)
        if hist is None:
            return self.spark.createDataFrame([], enriched_history_schema())
        return resolve.history_final(hist).select(*HISTORY_COLUMNS)

    def current(self) -> DataFrame:
        return resolve.current_final(read_committed(self.spark, self.paths.current))

    def dead_letters(self) -> DataFrame:
        return read_committed(self.spark, self.paths.dead_letters)

    def counters(self) -> DataFrame:
        """Outcomes of each micro-batch; their sums are the totals of the job."""
        return self.spark.read.option("basePath", self.paths.counters).parquet(self.paths.counters)

    def feed(self) -> DataFrame:
        path = self.paths.feed
        if not matching(self.spark, path):
            return self.spark.createDataFrame([], sinks.FEED_SCHEMA)
        text = self.spark.read.option("basePath", path).text(path).drop("batch_id")
        return sinks.parse_feed(text.select(F.col("value").cast("binary").alias("value")))


def enriched_history_schema() -> str:
    """Schema of an empty stored history."""
    return (
        "payment_id string, version bigint, event_id string, source_system string, "
        "event_type string, status_normalized string, event_ts timestamp, "
        "effective_from timestamp, effective_to timestamp, processed_ts timestamp, "
        "amount_original string, currency_original string, amount_rub string, "
        "exchange_rate string, payer_id string, payee_id string, merchant_id string, "
        "merchant_name string, merchant_category string, card_token string, is_current int, "
        "field_hash string, processed_at timestamp"
    )
