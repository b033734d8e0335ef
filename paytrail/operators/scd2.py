"""Deduplication and the SCD Type 2 history of payments.

Per payment key ``KEY = (payment_id, source_system)`` and in arrival order:

1. an event whose ``event_id`` was remembered for the key less than 24 hours
   earlier (by the clock) is dropped; a drop does not renew the memory;
2. an event whose content hash equals the current version's is dropped (its
   id is remembered);
3. any other event opens version ``n + 1``; the previous version closes at its
   ``event_ts``.

Scale design. Most payments have few events. Their rows are shuffled once, by
payment, and all three rules are windows inside that partitioning
(:func:`judged_events`). One payment may hold a large share of all messages, so
payments from groups with many events go another way, which puts no whole key
into one task:

* Rule 1 works on narrow rows grouped by ``(KEY, event_id)`` with partial
  aggregation; only ids seen more than once are joined back (AQE splits a hot
  group of copies), and the result is a drop list of ``(KEY, offset,
  partition)``.
* Rules 2 and 3 cut each key's arrival sequence into chunks of at most
  ``2**chunk_bits`` consecutive offsets (a Kafka partition gives every message
  its own offset, so a chunk is bounded by construction). Windows run per
  ``(KEY, chunk)``; a one-row-per-chunk summary, windowed per key, carries the
  previous hash, the version base and the next start across chunk borders.
* In event-time order offsets bound nothing, so chunks are the parts of a range
  partitioning by ``(KEY, event_ts, arrival)``: Spark samples the boundaries,
  and a payment with many events spans as many parts as its rows fill.
* All of this reads only narrow columns. The wide event rows of these payments
  are shuffled once, to meet the narrow version index on ``(KEY, offset, partition)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.session import dealt, written
from paytrail.vocab import EVENT_ID_MEMORY_MS

KEY = ("payment_id", "source_system")
ARRIVAL = ("offset", "partition")

# Offsets per chunk of a key's arrival sequence, as a power of two.
DEFAULT_CHUNK_BITS = 20

# Payments are counted in this many groups by hash; the payments of a group with
# more than GROUP_EVENTS events are versioned in chunks.
KEY_GROUPS = 1 << 16
GROUP_EVENTS = 1 << 16

# Columns hashed into the content fingerprint, in order.
HASH_FIELDS = (
    "payment_id", "status_normalized", "event_type", "amount_rub", "merchant_id",
    "currency_original",
)


def content_hash(df: DataFrame, out: str = "field_hash") -> DataFrame:
    """Lower-case hex SHA-256 of the hash fields joined by '|'; the amount has
    exactly four decimals and a null is written ``None``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("None")) for c in HASH_FIELDS]
    return df.withColumn(out, F.sha2(F.concat_ws("|", *parts), 256))


# ---------------------------------------------------------------------------
# Rule 1: event-id memory
# ---------------------------------------------------------------------------


def _repeats(copies: str, first_clock, memory_ms: int):
    """The ``(offset, partition)`` of those ``copies`` (an array in arrival order)
    whose clock is less than ``memory_ms`` after that of the last kept copy."""
    return F.aggregate(
        copies,
        F.struct(
            first_clock.alias("last"),
            F.array().cast("array<struct<offset:bigint,partition:int>>").alias("dropped"),
        ),
        lambda acc, x: F.when(
            x["_clock"] - acc["last"] >= memory_ms,
            F.struct(x["_clock"].alias("last"), acc["dropped"].alias("dropped")),
        ).otherwise(
            F.struct(
                acc["last"].alias("last"),
                F.concat(
                    acc["dropped"],
                    F.array(F.struct(x["offset"].alias("offset"), x["partition"].alias("partition"))),
                ).alias("dropped"),
            )
        ),
    )["dropped"]


def id_drop_list(
    events: DataFrame,
    clock: str = "clock_ms",
    key=KEY,
    memory_ms: int = EVENT_ID_MEMORY_MS,
) -> DataFrame:
    """``(KEY, partition, offset)`` of events dropped by the event-id rule.

    The first arrival of an id is kept. A later copy is kept only when its
    clock is at least ``memory_ms`` after the last kept copy's. Ids seen once
    never reach the join. Copies within ``memory_ms`` of the first copy are
    dropped outright; the rare groups with copies further apart are folded in
    arrival order over just those later copies.
    """
    # Arrival position packed into one long, (offset, partition) order, so the
    # aggregate buffers stay fixed-width and hash aggregation applies.
    arrival = F.shiftleft(F.col("offset"), 16) + F.col("partition").cast("long")
    narrow = events.select(
        *key, "event_id", *ARRIVAL, F.col(clock).alias("_clock"), arrival.alias("_arr")
    )
    groups = (
        narrow.groupBy(*key, "event_id")
        .agg(
            F.count(F.lit(1)).alias("_copies"),
            F.min("_arr").alias("_first_arr"),
            F.min_by("_clock", "_arr").alias("_first_clock"),
            F.max("_clock").alias("_max_clock"),
        )
        .filter(F.col("_copies") > 1)
        .select(
            *key,
            "event_id",
            "_first_arr",
            "_first_clock",
            (F.col("_max_clock") - F.col("_first_clock") >= memory_ms).alias("_spread"),
        )
    )
    copies = narrow.join(groups, [*key, "event_id"], "inner").filter(
        F.col("_arr") != F.col("_first_arr")
    )
    near = copies.filter(F.col("_clock") - F.col("_first_clock") < memory_ms).select(
        *key, *ARRIVAL
    )
    # Copies at least memory_ms after the first: fold them in arrival order.
    far = copies.filter(F.col("_spread") & (F.col("_clock") - F.col("_first_clock") >= memory_ms))
    folded = (
        far.groupBy(*key, "event_id", "_first_clock")
        .agg(F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ARRIVAL], "_clock"))).alias("_seq"))
        .select(
            *key,
            _repeats("_seq", F.col("_first_clock"), memory_ms).alias("_dropped"),
        )
        .select(*key, F.explode("_dropped").alias("_d"))
        .select(*key, F.col("_d.offset").alias("offset"), F.col("_d.partition").alias("partition"))
    )
    return near.unionByName(folded)


# ---------------------------------------------------------------------------
# Rules 2 and 3: content changes and version numbering, chunked per key
# ---------------------------------------------------------------------------


def _versions_in_chunks(
    kept: DataFrame,
    key,
    order,
    chunk: str,
    hash_col: str,
    ts_col: str,
) -> DataFrame:
    """Number the content changes of each key along ``order``.

    ``kept`` must have a ``chunk`` column that is non-decreasing along
    ``order`` within a key. Returns the rows that open a version, with
    ``version`` (from 1) and ``_next_ts`` (the next version's ``ts_col``, null
    for the newest). Per-chunk figures are whole-frame window aggregates, so
    the summary is one row per chunk without any aggregate over strings."""
    part = [*key, chunk]
    w = Window.partitionBy(*part).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = kept.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_local_new",
        (F.col("_rn") == 1) | ~F.col(hash_col).eqNullSafe(F.lag(hash_col).over(w)),
    )
    later_new = F.col("_local_new") & (F.col("_rn") > 1)
    local = (
        local.withColumn("_last_hash", F.last(hash_col).over(whole))
        .withColumn(
            "_second_new_ts",
            F.first(F.when(later_new, F.col(ts_col)), ignorenulls=True).over(whole),
        )
        .withColumn("_n_local", F.sum(F.col("_local_new").cast("long")).over(whole))
    )
    wk = Window.partitionBy(*key).orderBy(chunk)
    wk_before = wk.rowsBetween(Window.unboundedPreceding, -1)
    wk_after = Window.partitionBy(*key).orderBy(F.col(chunk).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = (
        local.filter(F.col("_rn") == 1)
        .select(
            *part,
            F.col(hash_col).alias("_first_hash"),
            F.col(ts_col).alias("_first_ts"),
            "_last_hash",
            "_second_new_ts",
            "_n_local",
        )
        .withColumn("_prev_last", F.lag("_last_hash").over(wk))
        .withColumn(
            "_first_new",
            F.col("_prev_last").isNull() | ~F.col("_first_hash").eqNullSafe(F.col("_prev_last")),
        )
        .withColumn("_n_new", F.col("_n_local") - F.when(F.col("_first_new"), 0).otherwise(1))
        .withColumn(
            "_first_new_ts",
            F.when(F.col("_first_new"), F.col("_first_ts")).otherwise(F.col("_second_new_ts")),
        )
        .withColumn("_base", F.coalesce(F.sum("_n_new").over(wk_before), F.lit(0)))
        .withColumn("_after_ts", F.last("_first_new_ts", ignorenulls=True).over(wk_after))
        .select(*part, "_first_new", "_base", "_after_ts")
    )
    opened = (
        local.select(*part, *[c for c in order if c != ts_col], ts_col, "_rn", "_local_new")
        .join(summary, part, "inner")
        .filter(F.col("_local_new") & ((F.col("_rn") > 1) | F.col("_first_new")))
    )
    w2 = Window.partitionBy(*part).orderBy(*order)
    return opened.select(
        *part,
        *[c for c in order if c != ts_col],
        ts_col,
        (F.col("_base") + F.row_number().over(w2)).cast("long").alias("version"),
        F.coalesce(F.lead(ts_col).over(w2), F.col("_after_ts")).alias("_next_ts"),
    )


def event_time_chunks(kept: DataFrame, key=KEY, parts: int | None = None) -> DataFrame:
    """Add ``_chunk``, which cuts each key's events into runs of similar size
    in event-time order. ``parts`` is the number of runs over all keys, by
    default as many as the session's shuffles have. The result is written
    first, since sampled boundaries could differ if they were computed again."""
    by = [*key, "event_ts", *ARRIVAL]
    ranged = kept.repartitionByRange(parts, *by) if parts else kept.repartitionByRange(*by)
    return written(ranged.withColumn("_chunk", F.spark_partition_id().cast("long")), "event_time_chunks")


def version_index(
    events: DataFrame,
    clock: str = "clock_ms",
    key=KEY,
    memory_ms: int = EVENT_ID_MEMORY_MS,
    chunk_bits: int = DEFAULT_CHUNK_BITS,
    hash_col: str = "field_hash",
    event_time_order: bool = False,
    event_time_parts: int | None = None,
    remembered: DataFrame | None = None,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Narrow result of versioning: ``(KEY, offset, partition, version,
    effective_to)`` for every event that opens a version.

    Only narrow columns of ``events`` are read here, so when ``events`` is a
    stored table each pass is a column-pruned scan. ``remembered`` (ids
    remembered from earlier runs: ``KEY, event_id, clock``) and ``prior`` (the
    current version of earlier runs: ``KEY, hash, event_ts``) continue an
    existing history; both sort before every new event."""
    id_rows = events.select(*key, "event_id", *ARRIVAL, clock)
    if remembered is not None:
        id_rows = id_rows.unionByName(
            remembered.select(*key, "event_id", F.lit(-1).cast("long").alias("offset"),
                              F.lit(0).alias("partition"), F.col(clock))
        )
    drops = id_drop_list(id_rows, clock, key, memory_ms)
    narrow = events.select(*key, *ARRIVAL, hash_col, "event_ts")
    kept = narrow.join(drops, [*key, *ARRIVAL], "left_anti")
    if prior is not None:
        kept = kept.unionByName(
            prior.select(*key, F.lit(-1).cast("long").alias("offset"), F.lit(0).alias("partition"),
                         hash_col, "event_ts")
        )
    if event_time_order:
        kept = event_time_chunks(kept, key, event_time_parts)
        order = ("event_ts", *ARRIVAL)
    else:
        kept = kept.withColumn("_chunk", F.shiftright(F.col("offset"), chunk_bits))
        order = ARRIVAL
    opened = _versions_in_chunks(kept, key, order, "_chunk", hash_col, "event_ts")
    return opened.select(*key, *ARRIVAL, "version", F.col("_next_ts").alias("effective_to"))


def _group(key):
    return F.pmod(F.xxhash64(*key), F.lit(KEY_GROUPS))


def _judged_within_keys(rows: DataFrame, n_events: int, clock: str, key, memory_ms: int, hash_col: str, order,
                        with_repeats: bool) -> DataFrame:
    """:func:`judged_events` for keys that a task can hold: one shuffle by key,
    then one sort for the event ids and one for the versions."""
    place = F.struct(*ARRIVAL)
    copies = Window.partitionBy(*key, "event_id").orderBy(*ARRIVAL).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    far = F.col(clock) - F.col("_first._clock") >= memory_ms
    copy = F.struct(*ARRIVAL, F.col(clock).alias("_clock"))
    admitted = (place == F.struct("_first.offset", "_first.partition")) | F.when(
        far, ~F.array_contains(_repeats("_far", F.col("_first._clock"), memory_ms), place)
    ).otherwise(False)
    kept = (
        dealt(rows, n_events, *key)
        .withColumn("_first", F.first(copy).over(copies))
        .withColumn("_far", F.array_sort(F.collect_set(F.when(far, copy)).over(copies)))
        .filter((F.col("_kind") == "prior") | ((F.col("_kind") == "event") & admitted))
        .drop("_first", "_far")
    )
    along = Window.partitionBy(*key).orderBy(*order)
    opens = (F.row_number().over(along) == 1) | ~F.col(hash_col).eqNullSafe(F.lag(hash_col).over(along))
    numbered = kept.withColumn("_opens", opens).withColumn(
        "version", F.sum(F.col("_opens").cast("long")).over(along.rowsBetween(Window.unboundedPreceding, 0))
        + F.coalesce(F.first("_base").over(along.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)),
    )
    next_start = F.expr(
        f"lead(if(_opens, event_ts, null)) ignore nulls over (partition by {', '.join(key)} order by {', '.join(order)})"
    )
    closed = numbered.withColumn("_next", next_start)
    return (closed if with_repeats else closed.filter("_opens")).withColumns({
        "effective_to": F.when(F.col("_opens"), F.col("_next")),
        "version": F.when(F.col("_opens"), F.col("version")),
    }).drop("_opens", "_next")


def judged_events(
    events: DataFrame,
    clock: str = "clock_ms",
    key=KEY,
    memory_ms: int = EVENT_ID_MEMORY_MS,
    chunk_bits: int = DEFAULT_CHUNK_BITS,
    hash_col: str = "field_hash",
    event_time_order: bool = False,
    event_time_parts: int | None = None,
    remembered: DataFrame | None = None,
    prior: DataFrame | None = None,
    with_repeats: bool = False,
) -> DataFrame:
    """The events that open a version, with ``version`` and ``effective_to``
    (epoch ms). ``with_repeats`` adds the events that the event-id rule admits
    but that repeat their payment's content; their ``version`` is null.

    ``remembered`` and ``prior`` continue a history as in :func:`version_index`.
    A prior row also has ``_base``, its stored version less one, and comes back
    at offset -1. ``events`` is read more than once, so it should be a stored
    table."""
    order = ("event_ts", *ARRIVAL) if event_time_order else ARRIVAL
    most = 0 if event_time_parts else min(GROUP_EVENTS, 1 << chunk_bits)
    counts = events.groupBy(_group(key).alias("_group")).count()
    # At most one number for each GROUP_EVENTS events comes to the driver.
    n_events, busy = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.collect_list(F.when(F.col("count") > most, F.col("_group")))
    ).first()

    def part(df: DataFrame | None, chunked: bool) -> DataFrame | None:
        if df is None or not busy:
            return df
        inside = _group(key).isin(busy)
        return df.filter(inside if chunked else ~inside)

    rows = part(events, False).withColumns({"_kind": F.lit("event"), "_base": F.lit(None).cast("long")})
    before = F.lit(-1).cast("long").alias("offset"), F.lit(0).alias("partition")
    if remembered is not None:
        ids = part(remembered, False).select(*key, "event_id", clock, *before, F.lit("id").alias("_kind"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    if prior is not None:
        current = part(prior, False).select(*key, hash_col, "event_ts", "_base", *before, F.lit("prior").alias("_kind"))
        rows = rows.unionByName(current, allowMissingColumns=True)
    judged = _judged_within_keys(rows, n_events, clock, key, memory_ms, hash_col, order, with_repeats).drop("_kind", "_base")
    if not busy:
        return judged
    events, remembered, prior = part(events, True), part(remembered, True), part(prior, True)
    index = version_index(events, clock, key, memory_ms, chunk_bits, hash_col, event_time_order, event_time_parts,
                          remembered, prior)
    if prior is not None:
        index = index.join(prior.select(*key, "_base"), list(key), "left").withColumn(
            "version", F.col("version") + F.coalesce("_base", F.lit(0))
        ).drop("_base")
    found = events
    if with_repeats:
        id_rows = events.select(*key, "event_id", *ARRIVAL, clock)
        if remembered is not None:
            id_rows = id_rows.unionByName(remembered.select(*key, "event_id", clock, *before))
        found = events.join(id_drop_list(id_rows, clock, key, memory_ms), [*key, *ARRIVAL], "left_anti")
    judged = judged.unionByName(found.join(index, [*key, *ARRIVAL], "left" if with_repeats else "inner"))
    return judged if prior is None else judged.unionByName(index.filter("offset < 0"), allowMissingColumns=True)


def continue_versions(
    events: DataFrame,
    stored: DataFrame | None,
    clock: str = "clock_ms",
    key=KEY,
    memory_ms: int = EVENT_ID_MEMORY_MS,
    chunk_bits: int = DEFAULT_CHUNK_BITS,
    remembered: DataFrame | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
):
    """Continue a stored history with new events.

    ``stored`` is the resolved stored history (``history_final``). Per key,
    its highest version is the current state and its event ids count as
    remembered at their ``processed_ts``; ``remembered`` adds ids admitted
    earlier that never became versions (content duplicates), as ``(KEY,
    event_id, clock)``. Returns ``(new_versions, closed_stored)``: the new
    versions numbered on from the stored highest (epoch-ms times, as
    :func:`scd2_versions`), and, for each stored current version that a new
    version supersedes, that stored row with ``_new_effective_to`` (epoch
    ms). ``stage`` writes the judged events and reads them back, since all
    results come from them; with it, the ids that the new events leave
    remembered are returned too.

    Only stored rows of keys present in ``events`` are read. With ``stored``
    None (no history yet) this is :func:`scd2_versions` from empty state.
    """
    ids = prior = current = None
    if stored is not None:
        keys = events.select(*key).distinct()
        mine = stored.join(keys, list(key), "left_semi")
        ids = mine.select(*key, "event_id", F.unix_millis("processed_ts").alias(clock))
        if remembered is not None:
            ids = ids.unionByName(remembered.join(keys, list(key), "left_semi").select(*key, "event_id", clock))
        ids = ids.groupBy(*key, "event_id").agg(F.max(clock).alias(clock))
        w = Window.partitionBy(*key).orderBy(F.col("version").desc())
        current = mine.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
        prior = current.select(*key, "field_hash", F.unix_millis("event_ts").alias("event_ts"),
                               (F.col("version") - 1).cast("long").alias("_base"))
    judged = judged_events(events, clock, key, memory_ms, chunk_bits, remembered=ids, prior=prior,
                           with_repeats=stage is not None)
    if stage is not None:
        judged = stage(judged)
    new_versions = judged.filter("offset >= 0 and version is not null").withColumn("effective_from", F.col("event_ts"))
    closed_stored = None
    if stored is not None:
        closing = judged.filter("offset < 0 and effective_to is not null").select(
            *key, F.col("effective_to").alias("_new_effective_to")
        )
        closed_stored = current.join(closing, list(key), "inner")
    if stage is None:
        return new_versions, closed_stored
    return new_versions, closed_stored, judged.filter("offset >= 0").select(*key, "event_id", clock)


def scd2_versions(
    events: DataFrame,
    clock: str = "clock_ms",
    key=KEY,
    memory_ms: int = EVENT_ID_MEMORY_MS,
    chunk_bits: int = DEFAULT_CHUNK_BITS,
    hash_col: str = "field_hash",
    event_time_order: bool = False,
    event_time_parts: int | None = None,
) -> DataFrame:
    """One row per version of every key: the opening event's columns plus
    ``version`` and epoch-ms ``effective_from``/``effective_to``.

    ``events`` are enriched events with ``offset``, ``partition``, the key,
    ``event_id``, epoch-ms ``event_ts``, the clock column and ``hash_col``.
    With ``event_time_order`` the id rule still runs in arrival order, but the
    kept events are then ordered by ``(event_ts, arrival)`` for the content
    rule and the numbering, so intervals never invert; ``event_time_parts`` is
    then the number of chunks over all keys (:func:`event_time_chunks`).
    """
    return judged_events(
        events, clock, key, memory_ms, chunk_bits, hash_col, event_time_order, event_time_parts
    ).withColumn("effective_from", F.col("event_ts"))


def changelog(versions: DataFrame) -> DataFrame:
    """The append-only changelog: an open row per version (``effective_to``
    null, ``is_current`` 1) and, for every superseded version, a closing row
    (``effective_to`` set, ``is_current`` 0). ``2n - 1`` rows for n versions."""
    flags = F.when(F.col("effective_to").isNull(), F.array(F.lit(1))).otherwise(
        F.array(F.lit(1), F.lit(0))
    )
    return (
        versions.withColumn("is_current", F.explode(flags))
        .withColumn(
            "effective_to", F.when(F.col("is_current") == 1, F.lit(None)).otherwise(F.col("effective_to"))
        )
    )


def outcome_counts(events: DataFrame, versions: DataFrame, clock: str = "clock_ms", key=KEY,
                   memory_ms: int = EVENT_ID_MEMORY_MS) -> DataFrame:
    """One row: valid events, id duplicates, content duplicates and new
    versions, from one union of tagged narrow rows and a single aggregate."""
    tagged = (
        events.select(F.lit("valid").alias("_kind"))
        .unionByName(id_drop_list(events, clock, key, memory_ms).select(F.lit("id").alias("_kind")))
        .unionByName(versions.select(F.lit("new").alias("_kind")))
    )
    return tagged.agg(
        F.count_if(F.col("_kind") == "valid").alias("valid"),
        F.count_if(F.col("_kind") == "id").alias("id_duplicates"),
        F.count_if(F.col("_kind") == "new").alias("new_versions"),
    ).withColumn(
        "content_duplicates", F.col("valid") - F.col("id_duplicates") - F.col("new_versions")
    )
