"""Serving queries over the stored payment tables.

Every query resolves first (``history_final`` / ``current_final``) and filters
after, except for key filters, which are safe before resolution and reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.functions import parse_amount
from paytrail.operators import resolve
from paytrail.vocab import FINISHED_STATUSES

KEY = resolve.KEY
SUM_TYPE = "decimal(28,4)"


def _ts(value):
    return F.lit(value).cast("timestamp") if not hasattr(value, "_jc") else value


def point_in_time(history_log: DataFrame, at, payment_id: str | None = None,
                  source_system: str | None = None) -> DataFrame:
    """State of every payment (or of one) at ``at``: among resolved versions
    with ``effective_from <= at`` and ``effective_to`` null or after ``at``,
    the highest version. Inverted intervals are never candidates."""
    log = history_log
    if payment_id is not None:
        log = log.filter(F.col("payment_id") == payment_id)
    if source_system is not None:
        log = log.filter(F.col("source_system") == source_system)
    t = _ts(at)
    cand = resolve.history_final(log).filter(
        (F.col("effective_from") <= t) & (F.col("effective_to").isNull() | (F.col("effective_to") > t))
    )
    return resolve.latest_per_key(cand).select(
        "payment_id", "source_system", "version", "status_normalized", "amount_rub", "merchant_id",
        "effective_from", "effective_to",
    )


def latest_version(history_log: DataFrame) -> DataFrame:
    """The newest version of every payment, from the history alone."""
    return resolve.latest_per_key(resolve.history_final(history_log)).select(
        "payment_id", "source_system", "version", "status_normalized", "event_ts", "effective_to"
    )


def current_by_status(current_log: DataFrame, since, status: str = "COMPLETED") -> DataFrame:
    """Payments whose current version has ``status`` and happened since ``since``."""
    cur = resolve.current_final(current_log)
    return cur.filter((F.col("status_normalized") == status) & (F.col("event_ts") >= _ts(since))).select(
        "payment_id", "source_system", "version", "event_ts", "amount_rub", "merchant_id"
    )


def payment_durations(history_log: DataFrame, ends: tuple[str, ...] = ("COMPLETED", "FAILED")) -> DataFrame:
    """Per source and UTC day of a payment's first version: how many payments
    reached one of the ``ends`` and the exact percentiles of the seconds until
    then. Payments that end before they start are left out.

    Equal durations are counted first; ranks then come from running counts."""
    moment = F.struct("version", F.unix_micros("event_ts").alias("at"))
    payments = resolve.history_final(history_log).groupBy(*KEY).agg(
        F.min(moment).alias("start"), F.min(F.when(F.col("status_normalized").isin(*ends), moment)).alias("end")
    )
    group = ["source_system", "day"]
    counted = payments.select(
        "source_system", F.to_date(F.timestamp_micros("start.at")).alias("day"), (F.col("end.at") - F.col("start.at")).alias("micros")
    ).filter("micros >= 0").groupBy(*group, "micros").agg(F.count("*").alias("n"))
    ranked = counted.withColumns({
        "upto": F.sum("n").over(Window.partitionBy(*group).orderBy("micros")), "total": F.sum("n").over(Window.partitionBy(*group)),
    })

    def at(rank: str):
        return F.max(F.expr(f"if({rank} > upto - n and {rank} <= upto, micros / 1e6D, null)"))

    return ranked.groupBy(*group).agg(
        F.max("total").alias("payments"), ((at("(total + 1) div 2") + at("total div 2 + 1")) / 2).alias("p50_s"),
        at("(95 * total + 99) div 100").alias("p95_s"), at("(99 * total + 99) div 100").alias("p99_s"),
    )


def merchant_totals(history_log: DataFrame, start, end, status: str = "COMPLETED") -> DataFrame:
    """Per known merchant: payments whose newest version has ``status`` and an
    event time in ``[start, end)``, and the sum of their rouble amounts (text
    that is not a plain decimal adds nothing but still counts)."""
    top = resolve.latest_per_key(resolve.history_final(history_log))
    kept = top.filter(
        (F.col("status_normalized") == status)
        & (F.col("event_ts") >= _ts(start))
        & (F.col("event_ts") < _ts(end))
        & (F.col("merchant_name") != "")
    )
    return kept.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum(parse_amount("amount_rub")), F.lit(0)).cast(SUM_TYPE).alias("amount_rub"),
    )


def audit_trail(history_log: DataFrame, payment_id: str, source_system: str) -> DataFrame:
    """All resolved versions of one payment, by version. The key filter runs
    before resolution and is pushed into the scan."""
    one = history_log.filter(
        (F.col("payment_id") == payment_id) & (F.col("source_system") == source_system)
    )
    return (
        resolve.history_final(one)
        .select(
            "version", "event_id", "event_type", "status_normalized", "effective_from",
            "effective_to", "amount_rub", "processed_at",
        )
        .orderBy("version")
    )


def dlq_search(dead_letters: DataFrame, needle: str) -> DataFrame:
    """Dead letters whose payload contains ``needle`` as a plain substring."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    return dead_letters.filter(F.col("payload").contains(needle))


def dlq_by_error_code(dead_letters: DataFrame) -> DataFrame:
    """Dead letters per error code, most common first."""
    return (
        dead_letters.groupBy("error_code")
        .agg(F.count(F.lit(1)).alias("dead_letters"))
        .orderBy(F.col("dead_letters").desc(), F.col("error_code").asc())
    )


def category_month_totals(history_log: DataFrame, statuses=FINISHED_STATUSES) -> DataFrame:
    """Finished payments (newest version in ``statuses``) per event month and
    merchant category, with rouble totals."""
    top = resolve.latest_per_key(resolve.history_final(history_log))
    kept = top.filter(F.col("status_normalized").isin(*statuses))
    return kept.groupBy(
        F.date_format("event_ts", "yyyy-MM").alias("month"), F.col("merchant_category")
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum(parse_amount("amount_rub")), F.lit(0)).cast(SUM_TYPE).alias("amount_rub"),
    )


def report_view(history_log: DataFrame, statuses=FINISHED_STATUSES) -> DataFrame:
    """The resolved history restricted to the given statuses."""
    return resolve.history_final(history_log).filter(F.col("status_normalized").isin(*statuses))


def reconcile_delivery(history_log: DataFrame, current_log: DataFrame) -> DataFrame:
    """Versions present in the current-state log but absent from the history
    log, with status and event time of their newest current row."""
    cur = current_log.groupBy(*KEY, "version").agg(
        F.max_by(F.struct("status_normalized", "event_ts"), "processed_ts").alias("c")
    )
    hist = history_log.select(*KEY, "version").distinct()
    return cur.join(hist, [*KEY, "version"], "left_anti").select(
        *KEY, "version", F.col("c.status_normalized").alias("status_normalized"),
        F.col("c.event_ts").alias("event_ts"),
    )


def status_transitions(history_log: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive resolved versions, per
    source system and month of the later version: ``(from_status,
    to_status)``. The pairing joins on ``(KEY, version + 1)``, so a payment
    with many versions is spread over many join groups."""
    final = resolve.history_final(history_log)
    before = final.select(*KEY, (F.col("version") + 1).alias("version"),
                          F.col("status_normalized").alias("from_status"))
    after = final.select(*KEY, "version", F.col("status_normalized").alias("to_status"), "event_ts")
    return (
        before.join(after, [*KEY, "version"], "inner")
        .groupBy(
            "source_system", F.date_format("event_ts", "yyyy-MM").alias("month"), "from_status", "to_status"
        )
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def table_profile(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Row count, oldest and newest time and bytes on disk per table.
    ``tables`` maps a name to (file-backed DataFrame, time column). Figures
    are first aggregated per data file, which also yields each file's size."""
    out = None
    for name, (df, ts) in tables.items():
        per_file = df.groupBy("_metadata.file_path").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(ts).alias("oldest"),
            F.max(ts).alias("newest"),
            F.max("_metadata.file_size").alias("file_size"),
        )
        one = per_file.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
            F.min("oldest").alias("oldest"),
            F.max("newest").alias("newest"),
            F.coalesce(F.sum("file_size"), F.lit(0)).cast("long").alias("bytes"),
        ).select(F.lit(name).alias("table_name"), "rows", "oldest", "newest", "bytes")
        out = one if out is None else out.unionByName(one)
    return out


# Oracle SQL (DuckDB) of the registered reports, as tests of the jobs
# above. ``{final}`` is the resolved history, ``{current}`` the resolved
# current table; the parameters are those of the registered jobs.
_FINAL = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY payment_id, source_system, version
    ORDER BY processed_at DESC, (effective_to IS NULL) ASC) AS rn FROM history_log) WHERE rn = 1)"""
_TOP = f"""(SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (
    PARTITION BY payment_id, source_system ORDER BY version DESC) AS rk FROM {_FINAL}) WHERE rk = 1)"""
_CURRENT = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY payment_id, source_system ORDER BY version DESC, processed_ts DESC) AS rn
    FROM current_log) WHERE rn = 1)"""
_AMOUNT = ("CASE WHEN regexp_full_match(amount_rub, '[+-]?[0-9]+(\\.[0-9]+)?') "
           "THEN TRY_CAST(amount_rub AS DECIMAL(18,4)) END")

POINT_IN_TIME_SQL = f"""
SELECT payment_id, source_system, version, status_normalized, amount_rub, merchant_id,
       effective_from, effective_to
FROM (SELECT *, row_number() OVER (PARTITION BY payment_id, source_system ORDER BY version DESC) r
      FROM {_FINAL}
      WHERE effective_from <= TIMESTAMPTZ '2024-01-15 12:00:00+00'
        AND (effective_to IS NULL OR effective_to > TIMESTAMPTZ '2024-01-15 12:00:00+00'))
WHERE r = 1
"""

LATEST_VERSION_SQL = f"""
SELECT payment_id, source_system, version, status_normalized, event_ts, effective_to FROM {_TOP}
"""

CURRENT_BY_STATUS_SQL = f"""
SELECT payment_id, source_system, version, event_ts, amount_rub, merchant_id FROM {_CURRENT}
WHERE status_normalized = 'COMPLETED' AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""

MERCHANT_TOTALS_SQL = f"""
SELECT merchant_id, count(*) AS payments,
       CAST(coalesce(sum({_AMOUNT}), 0) AS DECIMAL(28,4)) AS amount_rub
FROM {_TOP}
WHERE status_normalized = 'COMPLETED' AND merchant_name <> ''
  AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2024-02-01 00:00:00+00'
GROUP BY merchant_id
"""

AUDIT_TRAIL_SQL = f"""
WITH k AS (SELECT payment_id, source_system FROM history_log GROUP BY ALL
           ORDER BY count(DISTINCT version) DESC, payment_id, source_system LIMIT 1)
SELECT version, event_id, event_type, status_normalized, effective_from, effective_to,
       amount_rub, processed_at
FROM {_FINAL} f JOIN k USING (payment_id, source_system) ORDER BY version
"""

DLQ_SEARCH_SQL = "SELECT * FROM dead_letters WHERE contains(payload, 'XXX')"

DLQ_BY_ERROR_CODE_SQL = """
SELECT error_code, count(*) AS dead_letters FROM dead_letters GROUP BY error_code
ORDER BY dead_letters DESC, error_code
"""

CATEGORY_MONTH_TOTALS_SQL = f"""
SELECT strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') AS month, merchant_category,
       count(*) AS payments, CAST(coalesce(sum({_AMOUNT}), 0) AS DECIMAL(28,4)) AS amount_rub
FROM {_TOP} WHERE status_normalized IN ('COMPLETED', 'REFUNDED') GROUP BY ALL
"""

REPORT_VIEW_SQL = f"SELECT * FROM {_FINAL} WHERE status_normalized IN ('COMPLETED', 'REFUNDED')"

RECONCILE_DELIVERY_SQL = """
SELECT c.payment_id, c.source_system, c.version,
       arg_max(c.status_normalized, c.processed_ts) AS status_normalized,
       arg_max(c.event_ts, c.processed_ts) AS event_ts
FROM current_log c
WHERE NOT EXISTS (SELECT 1 FROM history_log h WHERE h.payment_id = c.payment_id
                  AND h.source_system = c.source_system AND h.version = c.version)
GROUP BY ALL
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT b.source_system, strftime(b.event_ts AT TIME ZONE 'UTC', '%Y-%m') AS month,
       a.status_normalized AS from_status, b.status_normalized AS to_status, count(*) AS transitions
FROM {_FINAL} a JOIN {_FINAL} b
  ON a.payment_id = b.payment_id AND a.source_system = b.source_system AND b.version = a.version + 1
GROUP BY ALL
"""

PAYMENT_DURATIONS_SQL = """
WITH f AS (
  SELECT * FROM history_log QUALIFY row_number() OVER (
    PARTITION BY payment_id, source_system, version
    ORDER BY processed_at DESC, (effective_to IS NULL) ASC) = 1),
p AS (
  SELECT source_system, arg_min(event_ts, version) AS start,
         arg_min(event_ts, version) FILTER (status_normalized IN ('COMPLETED', 'FAILED')) AS finish
  FROM f GROUP BY payment_id, source_system),
d AS (
  SELECT source_system, CAST(start AT TIME ZONE 'UTC' AS DATE) AS day,
         (epoch_us(finish) - epoch_us(start)) / 1e6 AS s
  FROM p WHERE finish >= start)
SELECT source_system, day, count(*) AS payments, median(s) AS p50_s,
       quantile_disc(s, 0.95) AS p95_s, quantile_disc(s, 0.99) AS p99_s
FROM d GROUP BY ALL
"""
