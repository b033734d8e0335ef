"""Resolution of the append-only stored tables.

The history and current-state tables only ever receive inserts; a repeated
write appends the same version again. Readers resolve on read. Every
resolution is a top-1 per group, which Catalyst plans as a window group
limit with a partial limit before the shuffle, so a group with many copies
contributes one row per map task.

Filters on status, ``effective_to`` or ``is_current`` must come after
resolution, or a superseded row would come back; key filters are safe before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("payment_id", "source_system")


def _top1(df: DataFrame, partition, order) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def history_final(history_log: DataFrame) -> DataFrame:
    """One row per ``(KEY, version)``: the last inserted (greatest
    ``processed_at``); on a tie a closing row beats an open one."""
    return _top1(
        history_log,
        [*KEY, "version"],
        [F.col("processed_at").desc(), F.col("effective_to").isNull().asc()],
    )


def current_final(current_log: DataFrame) -> DataFrame:
    """One row per KEY: the highest version; then the greatest ``processed_ts``."""
    return _top1(current_log, list(KEY), [F.col("version").desc(), F.col("processed_ts").desc()])


def latest_per_key(df: DataFrame) -> DataFrame:
    """Each KEY's row with the greatest version."""
    return _top1(df, list(KEY), [F.col("version").desc()])


def max_version_per_key(history: DataFrame) -> DataFrame:
    """``(KEY, max_version)`` with partial aggregation before the shuffle."""
    return history.groupBy(*KEY).agg(F.max("version").alias("max_version"))


def logical_history(history_log: DataFrame) -> DataFrame:
    """The unresolved log read as a history: every closing row, plus the rows
    of each key's highest version. The per-key maximum is aggregated first and
    joined back, so a payment with many versions is not one window task."""
    top = max_version_per_key(history_log)
    return (
        history_log.join(top, list(KEY), "left")
        .filter(F.col("effective_to").isNotNull() | (F.col("version") == F.col("max_version")))
        .select(*history_log.columns)
    )


# Oracle SQL (DuckDB) over the stored tables, as a test of the jobs above.
HISTORY_FINAL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY payment_id, source_system, version
    ORDER BY processed_at DESC, (effective_to IS NULL) ASC) AS rn
  FROM history_log) WHERE rn = 1
"""

CURRENT_FINAL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY payment_id, source_system ORDER BY version DESC, processed_ts DESC) AS rn
  FROM current_log) WHERE rn = 1
"""

LOGICAL_HISTORY_SQL = """
SELECT h.* FROM history_log h
JOIN (SELECT payment_id, source_system, max(version) AS mv FROM history_log GROUP BY ALL) m
  USING (payment_id, source_system)
WHERE h.effective_to IS NOT NULL OR h.version = m.mv
"""
