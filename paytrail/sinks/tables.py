"""Output records of the payment job and their writers.

* the history table: every changelog row, amounts as text, '' for absent
  strings, partitioned by event month and sorted by key and version;
* the current-state table: open rows only, cut to the current columns;
* the processed feed: ten-field JSON per changelog row, explicit nulls;
* the dead-letter table, partitioned by month of receipt.

Writers append into a batch folder named by the caller (a micro-batch id or
a run id) and overwrite that folder on retry, so a repeated batch never
duplicates rows and readers resolve the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paytrail.functions import decimal_text, epoch_ms
from paytrail.operators.scd2 import changelog
from paytrail.sources.tables import CURRENT_COLUMNS, HISTORY_COLUMNS

# Optional strings written as '' when absent.
EMPTY_WHEN_ABSENT = (
    "payer_id", "payee_id", "merchant_id", "merchant_name", "merchant_category", "card_token",
)

FEED_COLUMNS = (
    "payment_id", "source_system", "version", "event_type", "status_normalized", "event_ts",
    "effective_from", "effective_to", "amount_rub", "merchant_category",
)


def empty_when_absent(history: DataFrame) -> DataFrame:
    """History rows with '' for absent strings, as they are stored."""
    return history.fillna("", list(EMPTY_WHEN_ABSENT))


def history_rows(rows: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Changelog rows or versions (epoch-ms times, decimal amounts) in the stored history
    format. ``processed_at`` is the insert time, ``current_timestamp()`` by
    default."""
    return empty_when_absent(typed_rows(rows, processed_at))


def typed_rows(rows: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """As :func:`history_rows`, with absent strings still null."""
    inserted = F.current_timestamp() if processed_at is None else processed_at
    exprs = {
        "event_ts": F.timestamp_millis("event_ts"),
        "effective_from": F.timestamp_millis("effective_from"),
        "effective_to": F.timestamp_millis("effective_to"),
        "processed_ts": F.timestamp_millis("processed_ts"),
        "amount_original": decimal_text("amount_original"),
        "amount_rub": decimal_text("amount_rub"),
        "exchange_rate": decimal_text("exchange_rate"),
        "is_current": F.when(F.col("effective_to").isNull(), 1).otherwise(0).cast("int"),
        "processed_at": inserted,
    }
    return rows.select(*[exprs.get(c, F.col(c)).alias(c) for c in HISTORY_COLUMNS])


def current_rows(history: DataFrame) -> DataFrame:
    """Open history rows cut to the current-state columns."""
    return history.filter(F.col("effective_to").isNull()).select(
        *[F.lit(1).cast("int").alias(c) if c == "is_current" else F.col(c) for c in CURRENT_COLUMNS]
    )


def processed_feed_json(changelog: DataFrame) -> DataFrame:
    """Feed messages: null key; the value holds exactly the ten feed fields,
    every one present even when null. Times are epoch ms; ``amount_rub`` is
    text with four decimals."""
    return json_messages(changelog.withColumn("amount_rub", decimal_text("amount_rub")).select(*FEED_COLUMNS))


def json_messages(rows: DataFrame) -> DataFrame:
    """Rows as topic messages: a null key and a JSON value with explicit nulls."""
    return rows.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


FEED_SCHEMA = (
    "payment_id string, source_system string, version bigint, event_type string, "
    "status_normalized string, event_ts bigint, effective_from bigint, effective_to bigint, "
    "amount_rub string, merchant_category string"
)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Feed messages parsed back into their fields."""
    return feed.select(F.from_json(F.col("value").cast("string"), FEED_SCHEMA).alias("m")).select("m.*")


def with_event_month(df: DataFrame, ts: str = "event_ts") -> DataFrame:
    return df.withColumn("event_month", F.date_format(ts, "yyyy-MM"))


def write_changelog(versions: DataFrame, path: str, mode: str = "append", placed: bool = False) -> None:
    """Append the changelog of versions in the stored history format. Both rows
    of a version have the same place in the table, so it is shuffled once."""
    write_history(versions, path, mode, changelog, placed)


def write_history(history: DataFrame, path: str, mode: str = "append",
                  unfold: Callable[[DataFrame], DataFrame] | None = None, placed: bool = False) -> None:
    """Append history rows partitioned by event month, sorted by key and
    version within files (min/max statistics then skip files for key
    lookups), with a Bloom filter on ``payment_id``. Range partitioning on
    the full sort key splits a payment with many versions over several files.
    ``unfold`` turns each sorted row into the rows to write. Rows that are
    ``placed`` come from a stored table in key order and stay in their tasks."""
    by = ("event_month", "payment_id", "source_system", "version")
    rows = with_event_month(history)
    rows = (rows if placed else rows.repartitionByRange(*by)).sortWithinPartitions(*by)
    (
        (unfold(rows) if unfold else rows)
        .write.mode(mode)
        .option("compression", "zstd")
        .option("parquet.bloom.filter.enabled#payment_id", "true")
        .partitionBy("event_month")
        .parquet(path)
    )


def write_current(current: DataFrame, path: str, mode: str = "append", placed: bool = False) -> None:
    """Append current-state rows, unpartitioned (a key's versions may fall in
    different months), sorted by key. ``placed`` as in :func:`write_history`."""
    by = ("payment_id", "source_system", "version")
    (
        (current if placed else current.repartitionByRange(*by))
        .sortWithinPartitions(*by)
        .write.mode(mode)
        .option("compression", "zstd")
        .option("parquet.bloom.filter.enabled#payment_id", "true")
        .parquet(path)
    )


def write_dead_letters(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Dead-letter rows partitioned by month of receipt."""
    (
        rows.withColumn("received_month", F.date_format("received_at", "yyyy-MM"))
        .write.mode(mode)
        .partitionBy("received_month")
        .parquet(path)
    )


def read_partitioned(spark, path: str, drop: tuple[str, ...] = ("event_month", "received_month"),
                     schema: StructType | None = None) -> DataFrame:
    """Read a table written by these writers, without its partition column.
    With ``schema``, a table to which no row was written reads as empty."""
    df = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    return df.drop(*[c for c in drop if c in df.columns])


def ndjson_lines(history: DataFrame) -> DataFrame:
    """One JSON object per history row: timestamps as UTC text
    ``yyyy-MM-dd HH:mm:ss.SSS``, null ``effective_to`` written as null,
    integers as numbers."""
    fmt = "yyyy-MM-dd HH:mm:ss.SSS"
    ts_cols = {f.name for f in history.schema.fields if f.dataType.typeName().startswith("timestamp")}
    body = F.struct(
        *[F.date_format(c, fmt).alias(c) if c in ts_cols else F.col(c) for c in history.columns]
    )
    return history.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("line"))


def write_ndjson(lines: DataFrame, path: str, max_lines_per_file: int = 1_000_000) -> None:
    """Newline-delimited JSON files of at most ``max_lines_per_file`` lines."""
    lines.write.mode("overwrite").option("maxRecordsPerFile", max_lines_per_file).text(path)


def feed_epoch_columns(changelog: DataFrame) -> DataFrame:
    """Changelog with timestamp columns turned into epoch ms (for feeds built
    from stored rows)."""
    out = changelog
    for c in ("event_ts", "effective_from", "effective_to"):
        out = out.withColumn(c, epoch_ms(c))
    return out
