"""Audits that follow single records through the payment job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.operators import late, scd2


def trace_messages(run) -> DataFrame:
    """What became of every raw message: ``outcome`` is 'rejected' (with its
    ``error_code``), 'duplicate_event', 'duplicate_content' or 'version', and
    ``version`` the payment's newest version right after the message.

    ``run`` is a :class:`paytrail.plans.flow.PaymentRun`. A payment's messages
    are numbered in the same chunks of offsets as its versions, and only each
    chunk's last version is carried on, so a busy payment is no single task."""
    place = [*scd2.KEY, *scd2.ARRIVAL]
    repeated = scd2.id_drop_list(run.enriched, memory_ms=run.memory_ms).select(*place, F.lit(True).alias("repeated"))
    opened = scd2.version_index(run.enriched, memory_ms=run.memory_ms, chunk_bits=run.chunk_bits).select(*place, F.col("version").alias("opened"))
    chunk = [*scd2.KEY, "chunk"]
    earlier = Window.partitionBy(*scd2.KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        opened.groupBy(*scd2.KEY, F.shiftright("offset", run.chunk_bits).alias("chunk")).agg(F.max("opened").alias("last"))
    )
    events = late.route_late(late.watermarks(run.enriched)).select(*place, "event_id", "is_late")
    chunks = events.select(*scd2.KEY, F.shiftright("offset", run.chunk_bits).alias("chunk")).distinct()
    before = chunks.join(carried, chunk, "left").select(*chunk, F.max("last").over(earlier).alias("before"))
    so_far = F.max("opened").over(Window.partitionBy(*chunk).orderBy(*scd2.ARRIVAL))
    valid = (
        events.join(repeated, place, "left").join(opened, place, "left")
        .withColumn("chunk", F.shiftright("offset", run.chunk_bits)).join(before, chunk)
        .select(
            "partition", "offset", "event_id", *scd2.KEY,
            F.when(F.col("opened").isNotNull(), "version").when(F.col("repeated"), "duplicate_event").otherwise("duplicate_content").alias("outcome"),
            F.lit(None).cast("string").alias("error_code"), F.coalesce(so_far, "before").alias("version"), "is_late",
        )
    )
    rejected = run.invalid.select(
        "partition", "offset", "event_id", *scd2.KEY, F.lit("rejected").alias("outcome"), "error_code",
        F.lit(None).cast("long").alias("version"), F.lit(None).cast("boolean").alias("is_late"),
    )
    return valid.unionByName(rejected)


def reconcile_source(latest: DataFrame, judged, versions: DataFrame) -> DataFrame:
    """Whether the history shows each payment as its source table last had it.

    ``latest`` has each payment's newest change record
    (:func:`paytrail.sources.cdc.latest_rows`), ``judged`` is the payment job
    over just those records and ``versions`` the history to check. The verdict
    is 'deleted', 'rejected' (with ``error_code``), 'agrees' or 'stale'."""
    hashes = judged.enriched.select("payment_id", F.lit(None).cast("string").alias("error_code"), F.col("field_hash").alias("row_hash"))
    errors = judged.invalid.select(F.col("key").cast("string").alias("payment_id"), "error_code", F.lit(None).cast("string").alias("row_hash"))
    newest = versions.groupBy(*scd2.KEY).agg(F.max("version").alias("version"), F.max_by("field_hash", "version").alias("field_hash"))
    verdict = (
        F.when(F.col("op") == "d", "deleted").when(F.col("error_code").isNotNull(), "rejected")
        .when(F.col("row_hash") == F.col("field_hash"), "agrees").otherwise("stale")
    )
    found = latest.select(*scd2.KEY, "op").join(hashes.unionByName(errors), "payment_id", "left").join(newest, list(scd2.KEY), "left")
    return found.select(*scd2.KEY, "version", verdict.alias("verdict"), "error_code")
