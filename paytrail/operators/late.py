"""Event-time watermark, late-event routing and history correction.

The watermark at a message is the greatest ``event_ts`` of valid messages
strictly earlier in arrival order ``(timestamp, partition, offset)``, minus a
delay. A global running maximum must not become one unpartitioned window:
the maximum is taken per arrival bucket, accumulated over the small bucket
table (bounded by the time span, not by the data), broadcast back and
finished within each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrail.operators import scd2
from paytrail.session import written
from paytrail.sinks.tables import history_rows, typed_rows
from paytrail.sources.tables import HISTORY_COLUMNS
from paytrail.vocab import WATERMARK_DELAY_MS

ARRIVAL_ORDER = ("timestamp", "partition", "offset")

# Width of an arrival bucket, in seconds of broker time.
BUCKET_SECONDS = 10


def watermarks(valid: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``watermark_ts`` (timestamp): the greatest ``event_ts`` (epoch ms) of
    valid messages strictly earlier in arrival order, minus ``delay_ms``;
    null for the first message. It never decreases in arrival order."""
    bucket = F.floor(F.unix_micros("timestamp") / (bucket_seconds * 1_000_000)).cast("long")
    rows = valid.withColumn("_bucket", bucket)
    per_bucket = rows.groupBy("_bucket").agg(F.max("event_ts").alias("_bucket_max"))
    # One row per bucket of broker time: a single ordered window is bounded.
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select("_bucket", F.max("_bucket_max").over(wb).alias("_before"))
    w = Window.partitionBy("_bucket").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(before, "_bucket", "left")
    running = F.greatest(F.col("_before"), F.max("event_ts").over(w))
    return joined.withColumn(
        "watermark_ts", F.timestamp_millis(running - F.lit(delay_ms))
    ).drop("_bucket", "_before")


def route_late(with_watermark: DataFrame) -> DataFrame:
    """Add ``is_late``: the event is strictly before a known watermark. An
    event exactly at the watermark is on time."""
    late = F.col("watermark_ts").isNotNull() & (F.timestamp_millis("event_ts") < F.col("watermark_ts"))
    return with_watermark.withColumn("is_late", F.coalesce(late, F.lit(False)))


def split_late(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(on-time events for the history, late events for the late output)."""
    return flagged.filter(~F.col("is_late")), flagged.filter(F.col("is_late"))


def late_keys(enriched: DataFrame) -> DataFrame:
    """The payments with any late event."""
    return route_late(watermarks(enriched)).filter("is_late").select(*scd2.KEY).distinct()


def late_correction(run, affected: DataFrame) -> DataFrame:
    """The corrected history: ``affected`` payments take their versions from
    the event-time history over all their events; the others keep their
    arrival-order versions. ``corrected`` marks the former.

    ``run`` is a :class:`paytrail.plans.flow.PaymentRun`. Its versions in arrival
    order serve the others as they are; only affected payments are versioned anew."""
    events = written(run.enriched.join(affected, list(scd2.KEY), "left_semi"), "affected_events")
    corrected = scd2.scd2_versions(events, "clock_ms", scd2.KEY, run.memory_ms, run.chunk_bits, event_time_order=True)
    others = run.versions.join(affected, list(scd2.KEY), "left_anti")
    return others.withColumn("corrected", F.lit(False)).unionByName(corrected.withColumn("corrected", F.lit(True)))


def rewrite_affected(stored: DataFrame, corrected: DataFrame) -> DataFrame:
    """A stored history in which only the corrected payments' rows are
    replaced, by one row per version; the other rows pass through untouched."""
    fixed = history_rows(corrected.filter("corrected"))
    untouched = stored.join(fixed.select(*scd2.KEY).distinct(), list(scd2.KEY), "left_anti")
    return untouched.select(*fixed.columns).unionByName(fixed)


def continued_rows(new_versions: DataFrame, closed: DataFrame | None, inserted: Column) -> DataFrame:
    """Stored-format rows that continue a history, absent strings still null:
    the new versions' changelog and the closing rows of the stored versions
    they supersede, as :func:`paytrail.operators.scd2.continue_versions` gives them."""
    rows = typed_rows(scd2.changelog(new_versions), inserted)
    if closed is None:
        return rows
    return rows.unionByName(closing_rows(closed, inserted))


def closing_rows(closed: DataFrame, inserted: Column) -> DataFrame:
    """The closing rows of stored versions that new ones supersede."""
    return closed.withColumns({
        "effective_to": F.timestamp_millis("_new_effective_to"), "is_current": F.lit(0), "processed_at": inserted,
    }).select(*HISTORY_COLUMNS)


def route_and_version(run, flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(versions of on-time events only, late events for the late output).
    ``run`` is a :class:`paytrail.plans.flow.PaymentRun`; ``flagged`` holds its
    enriched events with ``is_late``, stored because they are read repeatedly."""
    on_time, late_events = split_late(flagged)
    versions = scd2.scd2_versions(
        on_time.drop("watermark_ts", "is_late"), "clock_ms", scd2.KEY, run.memory_ms, run.chunk_bits
    )
    return versions, late_events
