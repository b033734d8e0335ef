"""Daily balances: how many payments stood in each status at the end of a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrail.functions import parse_amount
from paytrail.operators import resolve
from paytrail.plans.serving import KEY, SUM_TYPE

DAY_MICROS = 86_400_000_000


def _day(moment: str) -> Column:
    """Days from 1970 to the UTC day of a timestamp column."""
    return F.floor(F.unix_micros(moment) / DAY_MICROS).cast("int")


def _states(spans: DataFrame) -> DataFrame:
    """(KEY, day, until, state): the state of the highest version in force, from `day` to before `until`.

    `spans` holds versions with their first and last day in force. Stored
    intervals may overlap, so each payment's time is cut wherever one of them
    starts or ends. A payment has at most as many cuts as there are days.
    """
    spans = spans.groupBy(*KEY, "first", "last").agg(F.max_by("state", "version").alias("state"), F.max("version").alias("version"))
    cuts = spans.select(*KEY, F.explode(F.array("first", F.col("last") + 1)).alias("day")).distinct()
    pieces = cuts.withColumn("until", F.lead("day").over(Window.partitionBy(*KEY).orderBy("day")))
    return (
        pieces.join(spans, list(KEY)).where("day between first and last")
        .groupBy(*KEY, "day", "until").agg(F.max_by("state", "version").alias("state"))
    )


def daily_status_balance(history_log: DataFrame) -> DataFrame:
    """Payments and their rouble total per UTC day, source system and status.

    A payment counts in the status it has at the last microsecond of the day,
    finished ones too. Days run from the first to the last event of the
    resolved history, quiet ones included; an empty history gives no rows.
    Amounts that are not plain decimals add nothing.

    Payments are not repeated for every day: each adds to a status on the day
    it enters and takes away on the day it leaves, and running totals over
    these daily sums give the balances.
    """
    final = resolve.history_final(history_log)
    start, end = final.agg(F.min(_day("event_ts")), F.max(_day("event_ts"))).first()
    start, end = F.lit(start).cast("int"), F.lit(end).cast("int")
    spans = final.where("effective_from is not null").select(
        *KEY, "version", F.struct("status_normalized", parse_amount("amount_rub").alias("amount")).alias("state"),
        F.greatest(_day("effective_from"), start).alias("first"), F.least(_day("effective_to") - 1, end).alias("last"),
    ).where("first <= last")
    group = ["source_system", "status_normalized"]
    moves = _states(spans).select("source_system", "state.*", F.expr("stack(2, day, 1, until, -1) as (day, sign)"))
    totals = moves.groupBy(*group, "day").agg(
        F.sum("sign").alias("payments"), F.sum(F.coalesce("amount", F.lit(0)) * F.col("sign")).alias("amount_rub")
    )
    days = Window.partitionBy(*group).orderBy("day")
    balances = totals.select(
        *group, "day", F.lead("day").over(days).alias("until"),
        F.sum("payments").over(days).alias("payments"), F.sum("amount_rub").over(days).cast(SUM_TYPE).alias("amount_rub"),
    )
    return balances.where("payments > 0").select(
        F.explode(F.sequence("day", F.col("until") - 1)).alias("day"), *group, "payments", "amount_rub"
    ).withColumn("day", F.date_from_unix_date("day"))


# The same balances from every payment's state on every day, as a test of the running totals.
DAILY_STATUS_BALANCE_SQL = f"""
WITH final AS ({resolve.HISTORY_FINAL_SQL}),
days AS (SELECT unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM final),
states AS (
  SELECT day, final.*, row_number() OVER (PARTITION BY day, payment_id, source_system ORDER BY version DESC) AS place
  FROM days JOIN final ON effective_from < day + INTERVAL 1 DAY AND (effective_to IS NULL OR effective_to >= day + INTERVAL 1 DAY))
SELECT day, source_system, status_normalized, count(*) AS payments,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(amount_rub, '[+-]?[0-9]+([.][0-9]+)?')
                              THEN TRY_CAST(amount_rub AS DECIMAL(18,4)) END), 0) AS DECIMAL(28,4)) AS amount_rub
FROM states WHERE place = 1 GROUP BY ALL
"""
