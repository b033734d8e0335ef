"""Restating a stored history after its dimensions were corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.functions import amount_col, decimal_text, parse_amount, parse_plain_decimal, rate_col
from paytrail.operators import enrich, resolve, scd2
from paytrail.sinks.tables import empty_when_absent
from paytrail.sources.tables import HISTORY_COLUMNS
from paytrail.vocab import BASE_CURRENCY, RATE_PRECISION, RATE_SCALE

RESTATED = ("exchange_rate", "amount_rub", "merchant_name", "merchant_category", "field_hash")


def reenrich_history(history_log: DataFrame, fx_rates: DataFrame, merchant_dict: DataFrame) -> DataFrame:
    """The resolved history with today's dimensions: roubles at the rate in
    force at each version's event time, and the merchant's latest data.

    Rates of zero or less are passed over. Where no rate was in force the
    stored one stays, or the fixed fallback if that is none either. Amounts
    that are no plain decimals or grow too large stay as stored, and so do
    data of unknown merchants. ``changed`` marks rows in which any of
    :data:`RESTATED` differs; versions keep their numbers."""
    stored = resolve.history_final(history_log).select(*HISTORY_COLUMNS)
    old = stored.withColumns({f"_{c}": F.col(c) for c in RESTATED} | {
        "_event_ts": F.col("event_ts"), "event_ts": F.unix_millis("event_ts"), "currency": F.col("currency_original"),
        "merchant_id": F.nullif("merchant_id", F.lit("")), "_lookup_id": enrich.lookup_id("merchant_id"),
    }).drop("merchant_name", "merchant_category")
    rated = enrich.as_of_rate(old, enrich.rate_intervals(fx_rates.filter(rate_col("rate_to_rub") > 0)))
    known = parse_plain_decimal("_exchange_rate", RATE_PRECISION, RATE_SCALE)
    rate = F.when(F.col("currency") == BASE_CURRENCY, F.lit(1).cast(enrich.RATE_TYPE)).otherwise(
        F.coalesce("as_of_rate", F.when(known > 0, known), enrich.fallback_rate_column(F.col("currency")))
    )
    priced = rated.withColumn("exchange_rate", rate).withColumn("amount_rub", amount_col(parse_amount("amount_original") * F.col("exchange_rate")))
    hashed = scd2.content_hash(priced)
    found = hashed.join(enrich.latest_merchants(merchant_dict), F.col("_lookup_id") == F.col("_dim_merchant_id"), "left")

    def merchant(name):
        return F.when(F.col("_dim_merchant_id").isNull(), F.col(f"_{name}")).otherwise(F.col(name))

    new = found.withColumns({
        "event_ts": F.col("_event_ts"), "exchange_rate": decimal_text("exchange_rate"),
        "field_hash": F.when(F.col("amount_rub").isNull(), F.col("_field_hash")).otherwise(F.col("field_hash")),
        "amount_rub": F.coalesce(decimal_text("amount_rub"), "_amount_rub"),
        "merchant_name": merchant("merchant_name"), "merchant_category": merchant("merchant_category"),
    })
    changed = F.exists(F.array(*[~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RESTATED]), lambda differs: differs)
    return empty_when_absent(new).withColumn("changed", changed).select(*HISTORY_COLUMNS, "changed")
