"""Readers for the stored tables and dimensions of the payment job.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory). Readers only name the table; Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_MESSAGES = "raw_messages"
CDC_CHANGES = "cdc_changes"
HISTORY_LOG = "history_log"
CURRENT_LOG = "current_log"
DEAD_LETTERS = "dead_letters"
METRIC_SAMPLES = "metric_samples"
FX_RATES = "fx_rates"
MERCHANT_DICT = "merchant_dict"

# Columns of the stored history table, in their stored order.
HISTORY_COLUMNS = (
    "payment_id", "version", "event_id", "source_system", "event_type", "status_normalized",
    "event_ts", "effective_from", "effective_to", "processed_ts", "amount_original",
    "currency_original", "amount_rub", "exchange_rate", "payer_id", "payee_id", "merchant_id",
    "merchant_name", "merchant_category", "card_token", "is_current", "field_hash", "processed_at",
)

# Columns of the stored current-state table, in their stored order.
CURRENT_COLUMNS = (
    "payment_id", "version", "source_system", "event_type", "status_normalized", "event_ts",
    "processed_ts", "amount_original", "currency_original", "amount_rub", "exchange_rate",
    "payer_id", "payee_id", "merchant_id", "merchant_name", "merchant_category", "card_token",
    "is_current",
)

# Columns of the stored dead-letter table.
DEAD_LETTER_COLUMNS = (
    "event_id", "payload", "error_code", "error_message", "source_topic", "received_at",
)


def table_path(folder: str, name: str) -> str:
    """Location of a table inside a table folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of a table folder. Dates and months of all jobs
    are in UTC, whatever zone the session had."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(folder, name))


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_MESSAGES)


def cdc_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CDC_CHANGES)


def history_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HISTORY_LOG)


def current_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CURRENT_LOG)


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DEAD_LETTERS)


def metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METRIC_SAMPLES)


def fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FX_RATES)


def merchant_dict(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MERCHANT_DICT)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (the default
    parallelism) before CPU-heavy row work such as JSON decoding. A large
    input already has enough splits and is returned unchanged; only a scan of
    a few unsplittable files pays for a round-robin shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
