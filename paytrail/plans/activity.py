"""Recent activity of payers, for scoring new payments against fraud.

Everything is a running total. A payment adds to its payer's counts just after
its own moment and takes away again when it leaves the window; a merchant
counts from a payment until the payer's next payment there or the end of the
window, so that distinct merchants need no sets. Totals run within short slots
of time first and over the slots of a payer second. A slot has a bounded
number of milliseconds, so no task holds all payments of a busy payer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.operators.enrich import lookup_id
from paytrail.plans.serving import SUM_TYPE

HOUR_MS = 3_600_000
SLOT_MS = 600_000

_COUNTS = ("short", "long", "amount", "merchants")
_CHANGE = f"(at, {', '.join(_COUNTS)}, paid_at)"
_NOTHING = f"cast(0 as {SUM_TYPE})"


# What versioning and the activity of payers read of an enriched event.
EVENT_COLUMNS = (
    "partition", "offset", "payment_id", "source_system", "event_id", "event_ts", "clock_ms", "field_hash",
    "payer_id", "merchant_id", "amount_rub",
)


def new_payments(versions: DataFrame) -> DataFrame:
    """The first version of each payment that has a payer, as :func:`payer_activity` reads it."""
    return versions.where("version = 1 and payer_id <> ''").select(
        "payment_id", "source_system", "version", "payer_id", "merchant_id", "event_ts", "amount_rub"
    )


def _with_slot(moments: DataFrame, slot_ms: int) -> DataFrame:
    return moments.withColumn("slot", F.floor(F.col("at") / slot_ms))


def _merchant_changes(payments: DataFrame, long_ms: int, slot_ms: int) -> DataFrame:
    """One more merchant from each payment on, one less from the payer's next payment there or the window's end."""
    visits = _with_slot(payments.select("payer_id", lookup_id("merchant_id").alias("merchant"), "at").where("merchant is not null").distinct(), slot_ms)
    place = ["payer_id", "merchant"]
    within = visits.withColumn("next", F.lead("at").over(Window.partitionBy(*place, "slot").orderBy("at"))).where("next is not null")
    slots = visits.groupBy(*place, "slot").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    across = slots.withColumn("next", F.lead("first").over(Window.partitionBy(*place).orderBy("slot")))
    spans = within.select("payer_id", "at", "next").unionByName(across.select("payer_id", "at", "next"))
    end = f"least(next, at + {long_ms})"
    none = "cast(null as bigint)"
    return spans.selectExpr("payer_id", f"stack(2, at, 0L, 0L, {_NOTHING}, 1L, {none}, {end}, 0L, 0L, {_NOTHING}, -1L, {none}) as {_CHANGE}")


def _payment_changes(payments: DataFrame, short_ms: int, long_ms: int) -> DataFrame:
    """Counts and amounts that enter with each payment and leave at the end of either window."""
    amount = F.coalesce(F.sum("amount_rub"), F.lit(0)).cast(SUM_TYPE)
    return payments.groupBy("payer_id", "at").agg(F.count("*").alias("n"), amount.alias("paid")).selectExpr(
        "payer_id",
        f"""stack(3, at, n, n, paid, 0L, at,
                  at + {short_ms}, -n, 0L, {_NOTHING}, 0L, cast(null as bigint),
                  at + {long_ms}, 0L, -n, cast(-paid as {SUM_TYPE}), 0L, cast(null as bigint)) as {_CHANGE}""",
    )


def payer_activity(versions: DataFrame, short_ms: int = HOUR_MS, long_ms: int = 24 * HOUR_MS, slot_ms: int = SLOT_MS) -> DataFrame:
    """Each new payment with what its payer did before it.

    `versions` are payment versions with times in epoch milliseconds; the
    first version of a payment is the new payment. Payments without a payer
    are left out. Earlier payments are those of the same payer with a smaller
    event time, from any source and in any order of arrival; windows include
    both bounds. Columns are named for windows of 1 and 24 hours.
    """
    payments = new_payments(versions).withColumn("at", F.col("event_ts"))
    changes = _payment_changes(payments, short_ms, long_ms).unionByName(_merchant_changes(payments, long_ms, slot_ms))
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    moments = _with_slot(changes.groupBy("payer_id", "at").agg(*sums, F.max("paid_at").alias("paid_at")), slot_ms)
    slots = moments.groupBy("payer_id", "slot").agg(*sums, F.max("paid_at").alias("paid_at"))

    def before(rows: DataFrame, group: list[str], order: str, prefix: str) -> DataFrame:
        earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns({prefix + c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in _COUNTS} | {prefix + "last": F.max("paid_at").over(earlier)})

    inner = before(moments, ["payer_id", "slot"], "at", "in_").where("paid_at is not null").drop(*_COUNTS, "paid_at")
    outer = before(slots, ["payer_id"], "slot", "out_").drop(*_COUNTS, "paid_at")
    known = inner.join(outer, ["payer_id", "slot"])
    total = {c: F.col("in_" + c) + F.col("out_" + c) for c in _COUNTS}
    return payments.join(known, ["payer_id", "at"]).select(
        "payment_id", "source_system", "payer_id", F.timestamp_millis("event_ts").alias("event_ts"),
        total["short"].alias("payments_1h"), total["long"].alias("payments_24h"), total["amount"].cast(SUM_TYPE).alias("amount_rub_24h"),
        total["merchants"].alias("merchants_24h"), ((F.col("at") - F.coalesce("in_last", "out_last")) / 1000).alias("since_last_s"),
    )
