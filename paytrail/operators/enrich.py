"""Enrichment of valid events: normalised status, rouble amount and merchant.

Lookups never drop an event. The exchange-rate side is bounded by the
currency vocabulary (one row per allowed currency) and is broadcast. The
merchant side is broadcast only after its row count is checked; beyond the
limit the planner's shuffle join takes over (with AQE splitting hot merchants).
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytrail.functions import amount_col, parse_amount, rate_col
from paytrail.vocab import (
    ALLOWED_CURRENCIES,
    BASE_CURRENCY,
    FALLBACK_RATES,
    RATE_PRECISION,
    RATE_SCALE,
    STATUS_MAP,
)

RATE_TYPE = f"decimal({RATE_PRECISION},{RATE_SCALE})"

# Characters kept from a merchant id before lookup.
MERCHANT_ID_STRIP = r"[^\p{L}\p{N}_-]"


def status_map_column(status_map: dict = STATUS_MAP) -> Column:
    """The status vocabulary as a literal map of maps: source -> word -> status."""
    inner = [
        F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in words.items()))
        for words in status_map.values()
    ]
    return F.create_map(*chain.from_iterable(zip((F.lit(s) for s in status_map), inner)))


def normalize_status(events: DataFrame, status_map: dict = STATUS_MAP) -> DataFrame:
    """Add ``status_normalized`` and ``mapped``: the map's status for the exact
    (source, word) pair, else the word upper-cased with white space kept."""
    hit = F.try_element_at(F.try_element_at(status_map_column(status_map), F.col("source_system")),
                           F.col("status"))
    return events.withColumn("mapped", hit.isNotNull()).withColumn(
        "status_normalized", F.coalesce(hit, F.upper(F.col("status")))
    )


def latest_rates(
    spark: SparkSession,
    fx_rates: DataFrame,
    currencies: tuple[str, ...] = ALLOWED_CURRENCIES,
    fallback: dict = FALLBACK_RATES,
) -> DataFrame:
    """The rate the job applies to each allowed currency (roubles per unit).

    RUB is 1 ('base'). Otherwise the row with the greatest ``valid_from``
    (ties: the largest rate), whatever its date or value ('table'); without
    rows the fixed fallback, else 1 ('fallback'). One row per currency.
    """
    vocab = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in currencies])).alias("currency"))
    table = (
        fx_rates.filter(F.col("currency").isin(*currencies))
        .groupBy("currency")
        .agg(F.max_by("rate_to_rub", F.struct("valid_from", "rate_to_rub")).alias("table_rate"))
    )
    fallback_rate = fallback_rate_column(F.col("currency"), fallback)
    return (
        vocab.join(F.broadcast(table), "currency", "left")
        .select(
            "currency",
            F.when(F.col("currency") == BASE_CURRENCY, F.lit(1).cast(RATE_TYPE))
            .when(F.col("table_rate").isNotNull(), rate_col("table_rate"))
            .otherwise(fallback_rate)
            .alias("rate"),
            F.when(F.col("currency") == BASE_CURRENCY, "base")
            .when(F.col("table_rate").isNotNull(), "table")
            .otherwise("fallback")
            .alias("rate_source"),
        )
    )


def fallback_rate_column(currency: Column, fallback: dict = FALLBACK_RATES) -> Column:
    """The fixed fallback rate of a currency: the listed ones, else 1."""
    out = F.lit("1").cast(RATE_TYPE)
    for cur, rate in fallback.items():
        out = F.when(currency == cur, F.lit(rate).cast(RATE_TYPE)).otherwise(out)
    return out


def convert_amount(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``amount_original``, ``exchange_rate``, ``rate_source`` and
    ``amount_rub``: the amount rounded half-up to 4 places, times the rate,
    computed exactly and rounded half-up to 4 places. RUB passes through."""
    r = rates.select(
        F.col("currency").alias("_fx_currency"),
        F.col("rate").alias("exchange_rate"),
        "rate_source",
    )
    joined = events.join(F.broadcast(r), F.col("currency") == F.col("_fx_currency"), "left").drop(
        "_fx_currency"
    )
    return _apply_rate(joined)


def _apply_rate(df: DataFrame) -> DataFrame:
    amount = parse_amount("amount")
    is_base = F.col("currency") == BASE_CURRENCY
    rate = F.when(is_base, F.lit(1).cast(RATE_TYPE)).otherwise(F.col("exchange_rate"))
    return (
        df.withColumn("amount_original", amount)
        .withColumn("exchange_rate", rate)
        .withColumn(
            "amount_rub",
            F.when(is_base, F.col("amount_original")).otherwise(
                amount_col(F.col("amount_original") * F.col("exchange_rate"))
            ),
        )
    )


def rate_intervals(fx_rates: DataFrame, currencies: tuple[str, ...] = ALLOWED_CURRENCIES) -> DataFrame:
    """Rate rows as validity intervals: a row is in force from its
    ``valid_from`` until the next greater ``valid_from`` of its currency (ties
    on ``valid_from``: the largest rate). ``valid_to`` is ignored.

    An interval comes once for each ``month`` it touches, up to the month of
    the table's last rate, so that a lookup meets the rates of one month only."""
    per_start = (
        fx_rates.filter(F.col("currency").isin(*currencies) & (F.col("currency") != BASE_CURRENCY))
        .groupBy("currency", "valid_from")
        .agg(F.max("rate_to_rub").alias("rate_to_rub"))
    )
    w = Window.partitionBy("currency").orderBy("valid_from")
    intervals = per_start.select(
        "currency",
        F.col("valid_from").alias("in_force_from"),
        F.lead("valid_from").over(w).alias("in_force_to"),
        rate_col("rate_to_rub").alias("as_of_rate"),
    )
    until = F.coalesce("in_force_to", per_start.agg(F.max("valid_from")).scalar())
    months = F.sequence(F.trunc("in_force_from", "month"), F.trunc("_until", "month"), F.expr("interval 1 month"))
    return intervals.withColumn("_until", until).select(*intervals.columns, F.explode(months).alias("month"))


def as_of_rate(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``as_of_rate``, the rate of ``currency`` in force at ``event_ts``
    (epoch ms), null with none. ``intervals`` is the output of
    :func:`rate_intervals`. Events meet the intervals on currency and month, so
    the work per event does not grow with the years that the rate table covers."""
    iv = intervals.withColumnRenamed("currency", "_iv_currency")
    ts = F.timestamp_millis(F.col("event_ts"))
    last_month = intervals.agg(F.max("month")).scalar()
    cond = (
        (F.col("currency") == F.col("_iv_currency"))
        & (F.col("_month") == F.col("month"))
        & (F.col("in_force_from") <= ts)
        & (F.col("in_force_to").isNull() | (ts < F.col("in_force_to")))
    )
    dated = events.withColumn("_month", F.least(F.trunc(ts, "month"), last_month))
    return dated.join(iv, cond, "left").drop("_iv_currency", "in_force_from", "in_force_to", "month", "_month")


def convert_as_of(events: DataFrame, intervals: DataFrame, fallback: dict = FALLBACK_RATES) -> DataFrame:
    """Convert at the rate in force at ``event_ts`` instead of the latest one;
    without a rate at or before the event, the fixed fallback rate applies."""
    rate = F.coalesce(F.col("as_of_rate"), fallback_rate_column(F.col("currency"), fallback))
    return _apply_rate(as_of_rate(events, intervals).withColumn("exchange_rate", rate).drop("as_of_rate"))


def latest_merchants(merchant_dict: DataFrame) -> DataFrame:
    """One row per merchant id: the greatest ``valid_from`` wins, even if in the
    future; ties go to the greatest (name, category)."""
    best = F.max_by(
        F.struct("merchant_name", "merchant_category"),
        F.struct("valid_from", "merchant_name", "merchant_category"),
    )
    return (
        merchant_dict.groupBy("merchant_id")
        .agg(best.alias("m"))
        .select(
            F.col("merchant_id").alias("_dim_merchant_id"),
            F.col("m.merchant_name").alias("merchant_name"),
            F.col("m.merchant_category").alias("merchant_category"),
        )
    )


def lookup_id(merchant_id: str) -> Column:
    """A merchant id without stray characters; null when nothing is left."""
    kept = F.regexp_replace(F.col(merchant_id), MERCHANT_ID_STRIP, "")
    return F.when(kept != "", kept)


def merchant_lookup(events: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``merchant_name`` and ``merchant_category``. The id is matched after
    removing every character other than letters, digits, '-' and '_'; the
    original id is kept. Null, empty or unknown ids give nulls."""
    staged = events.withColumn("_lookup_id", lookup_id("merchant_id"))
    return staged.join(merchants, F.col("_lookup_id") == F.col("_dim_merchant_id"), "left").drop(
        "_lookup_id", "_dim_merchant_id"
    )


# Columns of the enriched event, in output order.
ENRICHED_COLUMNS = (
    "partition", "offset", "event_id", "payment_id", "source_system", "event_type",
    "status_normalized", "event_ts", "ingestion_ts", "processed_ts", "amount_original",
    "currency_original", "amount_rub", "exchange_rate", "payer_id", "payee_id", "merchant_id",
    "merchant_name", "merchant_category", "card_token",
)


def enrich_events(
    valid: DataFrame,
    rates: DataFrame,
    merchants: DataFrame,
    clock: Column | None = None,
    status_map: dict = STATUS_MAP,
) -> DataFrame:
    """The enriched event of every valid message: status, rouble amount,
    merchant data and ``processed_ts`` (the clock, ``ingestion_ts`` by
    default, epoch ms). Raw status and metadata are carried only as helper
    columns for quality checks; select :data:`ENRICHED_COLUMNS` for the record."""
    processed = F.col("ingestion_ts") if clock is None else clock
    out = normalize_status(valid, status_map)
    out = convert_amount(out, rates)
    out = merchant_lookup(out, merchants)
    return out.withColumn("processed_ts", processed).withColumn(
        "currency_original", F.col("currency")
    )


# Oracle SQL (DuckDB) of the latest-rate table, as a test of latest_rates.
FX_LATEST_RATE_SQL = """
WITH cur(currency) AS (VALUES ('RUB'), ('USD'), ('EUR'), ('CNY'), ('GBP'), ('CHF'), ('JPY'),
                              ('AED'), ('TRY'), ('KZT')),
     t AS (SELECT currency, arg_max(rate_to_rub, (valid_from, rate_to_rub)) AS r
           FROM fx_rates GROUP BY currency)
SELECT cur.currency,
       CASE WHEN cur.currency = 'RUB' THEN CAST(1 AS DECIMAL(18,6))
            WHEN t.r IS NOT NULL THEN CAST(round(CAST(t.r AS DECIMAL(38,18)), 6) AS DECIMAL(18,6))
            WHEN cur.currency = 'USD' THEN 90 WHEN cur.currency = 'EUR' THEN 97
            WHEN cur.currency = 'CNY' THEN 12.5 WHEN cur.currency = 'GBP' THEN 113
            ELSE 1 END :: DECIMAL(18,6) AS rate,
       CASE WHEN cur.currency = 'RUB' THEN 'base' WHEN t.r IS NOT NULL THEN 'table'
            ELSE 'fallback' END AS rate_source
FROM cur LEFT JOIN t USING (currency)
"""
