"""Near-duplicate documents by one-permutation MinHash.

Each document's word shingles are hashed once. The hash range is cut into
equal bins and the smallest hash of each bin is kept; an empty bin borrows
from a filled one that a fixed random order of the bins names (optimal
densification). Bands of bins give buckets. Within a bucket documents are
not paired with each other: each is a candidate for the bucket's most central
member only, the one that shares most buckets with others. A group of edited
copies thus gives one candidate for each copy, around the text they derive
from. Candidates are confirmed on their full shingle sets. Members that the
links so far do not connect with a centre form the next round's buckets, until
a round confirms no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.components import components
from paytrail.llm.store import stored
from paytrail.llm.text import Words, blocks, mix, split_words

WORDS = 5
BANDS, ROWS = 25, 5
BINS = BANDS * ROWS

_EDGES = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
_ORDER = np.array([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])
_ROW_SALTS = np.random.default_rng(5).integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)
_BAND_SALTS = np.random.default_rng(6).integers(1, 2**63, BANDS, dtype=np.uint64)


def shingle_sets(words: Words) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's 5-word shingles; a shorter text is one shingle, an empty one none."""
    windows = words.windows(WORDS)
    first = words.first
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < WORDS))
    whole = dict(zip(short.tolist(), words.runs(first[short], first[short + 1]), strict=True))
    return [
        np.array([whole[i]], np.uint64) if i in whole else np.unique(windows[a : max(a, b - WORDS + 1)])
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
    ]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a non-empty, sorted shingle set."""
    at = np.searchsorted(shingles, _EDGES)
    ends = np.append(at[1:], len(shingles))
    filled = at < ends
    donors = _ORDER[np.arange(BINS), np.argmax(filled[_ORDER], axis=1)]
    bins = np.where(filled, np.arange(BINS), donors)
    values = mix(shingles[at[bins]]).reshape(BANDS, ROWS)
    return mix((values * _ROW_SALTS).sum(axis=1, dtype=np.uint64) ^ _BAND_SALTS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch):
            sets = shingle_sets(split_words(block.column("text"), lower=True))
            keys = [np.array([mix(s).sum(dtype=np.uint64), mix(s ^ _BAND_SALTS[0]).sum(dtype=np.uint64)]).tobytes() for s in sets]
            bands = [band_keys(s).view(np.int64) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "same", "bands"],
            )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch):
            sets = shingle_sets(split_words(block.column("text"), lower=True))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["id", "shingles"]
            )


def _stars(members: DataFrame) -> DataFrame:
    """(id, size, bucket, hub, hub_size): each member with the member of its bucket that shares most buckets with others."""
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    weight = members.join(shared, "bucket").groupBy("id").agg(F.sum("n").alias("weight"))
    centres = (
        members.join(shared, "bucket", "left_semi").join(weight, "id")
        .groupBy("bucket").agg(F.min(F.struct(-F.col("weight"), "id", "size")).alias("first"))
        .select("bucket", F.col("first.id").alias("hub"), F.col("first.size").alias("hub_size"))
    )
    return members.join(centres, "bucket")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (id, hub) whose full shingle sets are alike enough."""
    hubs = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    return (
        pairs.join(sets, "id").join(hubs, "hub")
        .select("id", "hub", common.alias("common"), (F.size("shingles") + F.size("hub_shingles") - common).alias("all"))
        .where(F.expr(f"100 * common >= {percent} * all")).select("id", "hub")
    )


def _with_components(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the components of both texts of each pair (id, hub); a text without links is its own."""
    theirs = roots.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    joined = pairs.join(roots.withColumnRenamed("node", "id"), "id", "left").join(theirs, "hub", "left")
    return joined.withColumns({"component": F.coalesce("component", "id"), "hub_component": F.coalesce("hub_component", "hub")})


def _unexplained(compared: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (id, hub) of unconnected texts around one centre that may be alike though no centre links them.

    All texts around a centre are read in one order, the shingles that fewest
    of them hold first. Two texts that are alike enough then share a shingle
    near the front of both, and that shingle is rare, so that copies edited
    from a common pool of edits seldom meet.
    """
    placed = _with_components(compared, roots)
    loose = placed.where("component <> hub_component").select("hub").distinct()
    around = stored(placed.join(loose, "hub", "left_semi").join(sets, "id").select("hub", "id", "component", "shingles"), "around")
    held = around.select("hub", "id", "component", F.explode("shingles").alias("shingle"))
    holders = held.groupBy("hub", "shingle").agg(F.count("*").alias("holders"))
    ordered = F.sort_array(F.collect_list(F.struct("holders", "shingle")))
    front = F.slice("ordered", 1, F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1)
    fronts = stored(
        held.join(holders, ["hub", "shingle"]).groupBy("hub", "id", "component").agg(ordered.alias("ordered"))
        .withColumn("size", F.size("ordered"))
        .select("hub", "id", "size", "component", F.posexplode(front).alias("at", "first"))
        .select("hub", "id", "size", "component", "at", F.col("first.shingle").alias("shingle")), "fronts",
    )
    mixed = fronts.groupBy("hub", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    fronts = fronts.join(mixed.select("hub", "shingle"), ["hub", "shingle"], "left_semi")
    left, right = fronts.alias("l"), fronts.alias("r")
    alike = f"{100 + percent} * least(l.size - l.at, r.size - r.at) >= {percent} * (l.size + r.size)"
    met = F.expr(f"l.hub = r.hub and l.shingle = r.shingle and l.component < r.component and {alike}")
    return left.join(right, met).select(F.col("l.id").alias("id"), F.col("r.id").alias("hub")).distinct()


def _roots(links: DataFrame) -> DataFrame:
    return stored(components(links.select(F.col("id").alias("a"), F.col("hub").alias("b"))), "components")


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents whose 5-word shingle sets have a Jaccard similarity of `percent` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether the document is that one). A to Z count as
    a to z. A text of fewer than five words is one shingle; a null, empty or
    blank text has none and is linked with nothing, not even with its like.
    Rows that repeat a doc_id count as one document and give a row each; a
    row without a doc_id is linked with nothing, has no component and is
    kept. Other columns are ignored.
    """
    texts = documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, same binary, bands array<bigint>"), "sketches")
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    groups = linkable.groupBy("same").agg(F.min("doc_id").alias("id"))
    heads = linkable.join(groups.withColumnRenamed("id", "doc_id"), ["same", "doc_id"], "left_semi")
    members = heads.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket", "left_semi"), "members")
    ends = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(texts.join(ends, "doc_id", "left_semi").mapInArrow(_shingles, "id bigint, shingles array<bigint>"), "shingles")
    starred = stored(_stars(members), "stars")
    compared = starred.where("id <> hub").select("id", "size", "hub").distinct()
    roots = sketches.sparkSession.createDataFrame([], "node bigint, component bigint")
    links = sketches.sparkSession.createDataFrame([], "id bigint, hub bigint")
    close = f"100 * least(size, hub_size) >= {percent} * greatest(size, hub_size)"
    while True:
        pairs = _with_components(starred.where(close), roots).where("component <> hub_component").select("id", "hub").distinct()
        found = stored(_confirmed(pairs, sets, percent), "confirmed")
        if found.isEmpty():
            break
        links = links.unionByName(found)
        roots = _roots(links)
        starred = stored(_stars(_with_components(starred, roots).where("component <> hub_component").select("id", "size", "bucket")), "stars")
    found = stored(_confirmed(_unexplained(compared, roots, sets, percent), sets, percent), "confirmed")
    if not found.isEmpty():
        roots = _roots(links.unionByName(found))
    roots = roots.withColumnRenamed("node", "id")
    groups = groups.join(roots, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketches.join(groups, "same", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
