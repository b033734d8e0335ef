"""Maintenance jobs of the stored tables: compaction, retention, tiering,
dead-letter replay and the acceptance summary of a rebuild.

Rewrites go to a new location; the old table stays readable until the new
one is complete, and only then may readers switch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytrail.operators import decode, resolve, validate
from paytrail.session import written
from paytrail.sinks import tables as sinks
from paytrail.sources.tables import CURRENT_COLUMNS, HISTORY_COLUMNS
from paytrail.vocab import ALLOWED_CURRENCIES, ALLOWED_SOURCES, E_CURRENCY, E_SOURCE, RAW_TOPIC

# Vocabulary additions the replay accepts by default.
REPLAY_EXTRA_CURRENCIES = ("UZS", "BYN")
REPLAY_EXTRA_SOURCES = ("PARTNER_API",)


def compact_history(spark: SparkSession, history_log: DataFrame, path: str) -> DataFrame:
    """Write the resolved history to ``path``, partitioned by event month and
    sorted by key and version, and return it as read back."""
    sinks.write_history(resolve.history_final(history_log), path, mode="errorifexists")
    return sinks.read_partitioned(spark, path).select(*HISTORY_COLUMNS)


def compact_current(spark: SparkSession, current_log: DataFrame, path: str) -> DataFrame:
    """Write one row per payment (its highest version) to ``path``."""
    sinks.write_current(resolve.current_final(current_log), path, mode="errorifexists")
    return spark.read.parquet(path).select(*CURRENT_COLUMNS)


def _as_date(value) -> F.Column:
    return F.lit(value).cast("date") if not hasattr(value, "_jc") else value


def _rewrite_months(table: DataFrame, keep, month, path: str) -> DataFrame:
    """The rows of ``table`` that pass ``keep``. Only months that lose rows are
    written anew, under ``path``; a fully expired month leaves nothing there,
    and the other months are read from where they are."""
    dated = table.withColumn("kept_month", F.coalesce(month, F.lit("")))
    expired = ~F.coalesce(keep, F.lit(False))
    months = [r.kept_month for r in dated.filter(expired).select("kept_month").distinct().collect()]
    touched = F.col("kept_month").isin(months)
    dated.filter(touched & ~expired).write.partitionBy("kept_month").parquet(path)
    rewritten = table.sparkSession.read.schema(table.schema).parquet(path)
    return dated.filter(~touched).select(*table.columns).unionByName(rewritten.select(*table.columns))


def retain_history(history_log: DataFrame, as_of, path: str) -> DataFrame:
    """Rows kept three calendar years after the UTC date of their event
    (29 February plus three years is 28 February)."""
    keep = F.add_months(F.to_date("event_ts"), 36) > _as_date(as_of)
    return _rewrite_months(history_log, keep, F.date_format("event_ts", "yyyy-MM"), path)


def retain_dead_letters(dead_letters: DataFrame, as_of, path: str) -> DataFrame:
    """Dead letters kept 30 days after the UTC date they were received."""
    keep = F.date_add(F.to_date("received_at"), 30) > _as_date(as_of)
    return _rewrite_months(dead_letters, keep, F.date_format("received_at", "yyyy-MM"), path)


def repair_history(history_log: DataFrame) -> DataFrame:
    """The resolved history with versions numbered anew in event-time order
    (ties: the stored version), closed intervals and one open version per
    payment. Contents stay as stored.

    A payment is numbered day by day and the days are then added up, so that
    no task holds all versions of a busy payment."""
    chunk = [*resolve.KEY, "_day"]
    first_day = F.lit("0001-01-01").cast("date")
    final = resolve.history_final(history_log).withColumn("_day", F.coalesce(F.to_date("event_ts"), first_day))
    by_day = Window.partitionBy(*resolve.KEY).orderBy("_day")
    days = final.groupBy(*chunk).agg(F.count("*").alias("_n"), F.min("event_ts").alias("_start")).select(
        *[F.col(c).alias(f"_of_{c}") for c in chunk],
        (F.sum("_n").over(by_day) - F.col("_n")).alias("_before"), F.lead("_start").over(by_day).alias("_next"),
    )
    within = Window.partitionBy(*chunk).orderBy("event_ts", "version")
    same_day = [final[c].eqNullSafe(days[f"_of_{c}"]) for c in chunk]
    placed = final.withColumns({"_at": F.row_number().over(within), "_end": F.lead("event_ts").over(within)}).join(days, same_day)
    end = F.coalesce("_end", "_next")
    return placed.withColumns({
        "version": (F.col("_before") + F.col("_at")).cast("long"), "effective_from": F.col("event_ts"), "effective_to": end,
        "is_current": end.isNull().cast("int"), "processed_at": F.current_timestamp(),
    }).select(*HISTORY_COLUMNS)


def tier_of(as_of) -> F.Column:
    """'hot' within 3 calendar months of ``as_of``, 'warm' within 12, 'cold'
    within 36, else 'archive'. Months keep the day, clamped to month end."""
    t = F.lit(as_of).cast("timestamp") if not hasattr(as_of, "_jc") else as_of

    def months_back(n: int):
        return F.timestamp_add("MONTH", F.lit(-n), t)

    ts = F.col("event_ts")
    return (
        F.when(ts >= months_back(3), "hot")
        .when(ts >= months_back(12), "warm")
        .when(ts >= months_back(36), "cold")
        .otherwise("archive")
    )


def tier_and_archive(spark: SparkSession, history_log: DataFrame, as_of: dt.datetime, path: str) -> DataFrame:
    """Tag every row with its tier and write the rows partitioned by tier
    (the 'archive' partition is the Parquet archive); return them as read back."""
    tagged = history_log.withColumn("tier", tier_of(as_of))
    tagged.write.mode("errorifexists").partitionBy("tier").parquet(path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS, "tier")


def dlq_replay(
    dead_letters: DataFrame,
    currencies: tuple[str, ...] = ALLOWED_CURRENCIES + REPLAY_EXTRA_CURRENCIES,
    sources: tuple[str, ...] = ALLOWED_SOURCES + REPLAY_EXTRA_SOURCES,
) -> DataFrame:
    """Re-validate currency and source dead letters under new vocabularies,
    once per distinct ``(event_id, payload)``. ``new_error_code`` is null for
    events that are now valid; those go back through the history job, the
    others stay dead letters. Replaying twice changes nothing."""
    failed = (
        dead_letters.filter(F.col("error_code").isin(E_CURRENCY, E_SOURCE))
        .select(F.col("event_id").alias("_dl_event_id"), F.col("payload").alias("_dl_payload"))
        .distinct()
        .withColumn("value", F.col("_dl_payload").cast("binary"))
    )
    verdicts = validate.with_verdict(
        decode.decode_events(failed), sources=tuple(sources), currencies=tuple(currencies)
    )
    return verdicts.select(
        F.col("_dl_event_id").alias("event_id"), F.col("_dl_payload").alias("payload"),
        "payment_id", "source_system", "currency", F.col("error_code").alias("new_error_code"),
    )


def replay_messages(replayed: DataFrame) -> DataFrame:
    """Raw-topic records of the dead letters that are now valid, in the order
    of their ingestion, to send back through the history job; the event-id
    memory and resolution keep a second replay from changing the history."""
    sent = F.get_json_object("payload", "$.ingestion_ts").try_cast("long")
    valid = replayed.filter(F.col("new_error_code").isNull()).withColumn("_sent", sent)
    return valid.repartitionByRange("_sent", "event_id", "payload").sortWithinPartitions("_sent", "event_id", "payload").select(
        F.col("payment_id").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.lit(RAW_TOPIC).alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.timestamp_millis("_sent").alias("timestamp"),
    )


def still_failing(dead_letters: DataFrame, replayed: DataFrame) -> DataFrame:
    """The dead letters without those that a replay found valid."""
    valid = replayed.filter(F.col("new_error_code").isNull()).select("event_id", "payload")
    met = [dead_letters[c].eqNullSafe(valid[c]) for c in valid.columns]
    retried = dead_letters["error_code"].isin(E_CURRENCY, E_SOURCE)
    return dead_letters.join(valid, [retried, *met], "left_anti")


def rebuild_summary(run) -> DataFrame:
    """Acceptance figures of a rebuild, in one row: messages, dead letters
    by code, events kept by the id rule, versions, payments, highest version,
    inverted intervals and the rouble total of the open versions."""
    from paytrail.operators import scd2

    verdicts = run.verdicts.agg(
        F.count(F.lit(1)).alias("raw_messages"),
        F.count_if(F.col("error_code").isNotNull()).alias("dead_letters"),
        *[F.count_if(F.col("error_code") == f"E00{i}").alias(f"e00{i}") for i in range(1, 5)],
    )
    drops = scd2.id_drop_list(run.enriched, "clock_ms", scd2.KEY, run.memory_ms).agg(
        F.count(F.lit(1)).alias("_dropped")
    )
    valid = run.enriched.agg(F.count(F.lit(1)).alias("_valid"))
    versions = run.versions.agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("payment_id", "source_system").alias("payments"),
        F.max("version").alias("highest_version"),
        F.count_if(F.col("effective_to") < F.col("effective_from")).alias("inverted_intervals"),
        F.coalesce(F.sum(F.when(F.col("effective_to").isNull(), F.col("amount_rub"))), F.lit(0))
        .cast("decimal(28,4)").alias("rub_open"),
    )
    parts = [verdicts, drops, valid, versions]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    figures = merged.agg(*[F.max(c).alias(c) for c in merged.columns])
    return figures.select(
        F.col("raw_messages").cast("long"), F.col("dead_letters").cast("long"),
        *[F.col(f"e00{i}").cast("long") for i in range(1, 5)],
        (F.col("_valid") - F.col("_dropped")).cast("long").alias("valid_after_id_dedup"),
        F.col("versions").cast("long"), F.col("payments").cast("long"),
        F.col("highest_version").cast("long"), F.col("inverted_intervals").cast("long"),
        F.col("rub_open").cast("decimal(28,4)"),
    )


def rebuild_tables(spark: SparkSession, run, root: str) -> DataFrame:
    """Rebuild every output of the payment job from the whole raw log with
    empty state, into new locations under ``root`` (readers switch once all
    are written): history, then current state, the processed feed and the
    dead letters. Returns the rebuilt history, resolved."""
    import os

    paths = {n: os.path.join(root, n) for n in ("history", "current", "feed", "dead_letters")}
    run.versions = written(run.versions, "versions")
    sinks.write_changelog(sinks.history_rows(run.versions), paths["history"], mode="errorifexists")
    history = sinks.read_partitioned(spark, paths["history"])
    sinks.write_current(sinks.current_rows(history), paths["current"], mode="errorifexists", placed=True)
    sinks.processed_feed_json(run.changelog).select(F.col("value").cast("string")).write.mode(
        "errorifexists"
    ).option("compression", "gzip").text(paths["feed"])
    sinks.write_dead_letters(run.dead_letter_rows, paths["dead_letters"], mode="errorifexists")
    return resolve.history_final(history).select(*HISTORY_COLUMNS)


# Oracle SQL (DuckDB) of the registered retention jobs (as of 2024-03-01).
RETAIN_HISTORY_SQL = """
SELECT * FROM history_log
WHERE CAST(event_ts AT TIME ZONE 'UTC' AS DATE) + INTERVAL 3 YEAR > DATE '2024-03-01'
"""

RETAIN_DEAD_LETTERS_SQL = """
SELECT * FROM dead_letters
WHERE CAST(received_at AT TIME ZONE 'UTC' AS DATE) + INTERVAL 30 DAY > DATE '2024-03-01'
"""

# Reference SQL (DuckDB) of the repaired history, without the time of the rewrite.
REPAIR_HISTORY_SQL = """
WITH f AS (
  SELECT * FROM history_log QUALIFY row_number() OVER (
    PARTITION BY payment_id, source_system, version
    ORDER BY processed_at DESC, (effective_to IS NULL) ASC) = 1)
SELECT * EXCLUDE (processed_at) REPLACE (
  row_number() OVER w AS version, event_ts AS effective_from,
  lead(event_ts IGNORE NULLS) OVER w AS effective_to,
  CAST(lead(event_ts IGNORE NULLS) OVER w IS NULL AS INTEGER) AS is_current)
FROM f WINDOW w AS (PARTITION BY payment_id, source_system ORDER BY event_ts NULLS FIRST, version)
"""
