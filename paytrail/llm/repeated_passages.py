"""Removal of passages that repeat, word for word, in an earlier document.

Every document is cut into non-overlapping blocks of words, the anchors. Any
repeat of a full window holds at least one whole anchor of the earlier
document, so all windows of block length of every document, at every offset,
are looked up among the anchors. Around the hits the repeats are extended to
their full length: windows of the full size are compared by a 128-bit hash,
and the smallest document that holds each one is found by aggregation. No
pair of documents is ever formed, however many share a passage. Exact copies
of a whole text repeat all of it, which a digest shows; they take no part in
the search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.store import stored
from paytrail.llm.text import Words, blocks, split_words

SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string"


#: Bits dropped from the hashes of anchors. A false hit costs a comparison and changes no result, so 40 bits do.
SPARE_BITS = np.uint64(24)


def _anchor_hashes(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    return (words.runs(at, at + size) >> SPARE_BITS).view(np.int64)


def _within(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and row of each window of `size` words that lies in one text."""
    row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.first))
    at = np.arange(max(0, len(row) - size + 1))
    at = at[row[at] == row[at + size - 1]]
    return at, row[at]


def _hashed(size: int, step: int):
    """A function that gives the hash of every `step`-th window of `size` words of each document."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = split_words(block.column("text"))
                at, row = _within(words, size)
                if step > 1:
                    own = (at - words.first[row]) % step == 0
                    at, row = at[own], row[own]
                ids = block.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array(_anchor_hashes(words, at, size)), pa.array(ids[row], pa.int64())], names=["block", "id"])

    return emit


def _covered(at: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of `total` words lie in a window of `size` words that begins at one of `at`."""
    change = np.zeros(total + size + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change)[:total] > 0


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Each document without the words of any `window`-word run that also starts in a document with a smaller doc_id.

    Returns n_words, n_removed, the kept words joined by one space, and their
    SHA-256 digest. Runs are judged on the input, not on what other removals
    leave. A null text has no words. Rows that repeat a doc_id are one
    document and lose the same words; rows without doc_id are kept whole and
    take nothing from others. Other columns are ignored.
    """
    size = (window + 1) // 2
    texts = documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
    known = texts.where("doc_id is not null")
    digests = known.select(F.col("doc_id").alias("id"), F.md5("text").alias("digest"))
    earliest = digests.groupBy("digest").agg(F.min("id").alias("first"))
    # A document with several texts is a copy only if each of them is; otherwise the search finds what repeats.
    copies = stored(digests.join(earliest, "digest").groupBy("id").agg(F.bool_and(F.col("id") > F.col("first")).alias("copy")).where("copy").select("id"), "exact-copies")
    anchors = known.mapInArrow(_hashed(size, size), "block bigint, id bigint")
    index = anchors.groupBy("block").agg(F.min("id").alias("first"))
    probes = known.mapInArrow(_hashed(size, 1), "block bigint, id bigint")
    hits = stored(probes.join(index.hint("shuffle_hash"), "block").where("id > first").select("block", "id").distinct().join(copies, "id", "left_anti"), "anchor-hits")
    lenders = anchors.join(hits.select("block").distinct(), "block", "left_semi")
    marks = hits.unionByName(lenders.join(copies, "id", "left_anti")).groupBy(F.col("id").alias("doc_id")).agg(F.collect_set("block").alias("marks"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = split_words(block.column("text"))
                marks = block.column("marks")
                ids = block.column("doc_id").to_numpy(zero_copy_only=False)
                short, row = _within(words, size)
                hashes, wanted = _anchor_hashes(words, short, size), np.zeros(len(short), bool)
                edges = np.searchsorted(row, np.arange(len(ids) + 1))
                for i in range(len(ids)):
                    wanted[edges[i] : edges[i + 1]] = np.isin(hashes[edges[i] : edges[i + 1]], marks[i].values.to_numpy())
                at, row = _within(words, window)
                near = _covered(np.maximum(short[wanted] - (window - size), 0), window - size + 1, len(words.hashes))
                at, row = at[near[at]], row[near[at]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.runs(at, at + window).view(np.int64)), pa.array(words.runs(at, at + window, second=True).view(np.int64)), pa.array(ids[row], pa.int64())],
                    names=["run", "check", "id"],
                )

    runs = stored(known.join(marks, "doc_id").mapInArrow(extend, "run bigint, check bigint, id bigint"), "long-runs")
    earliest = runs.groupBy("run", "check").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeats = runs.join(earliest, ["run", "check"]).where("id > first").groupBy(F.col("id").alias("_id")).agg(F.collect_set("run").alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = split_words(block.column("text"))
                at, row = _within(words, window)
                repeated, removed = block.column("repeats"), np.zeros(len(words.hashes), bool)
                for i in np.flatnonzero(block.column("copy").to_numpy(zero_copy_only=False) & (np.diff(words.first) >= window)):
                    removed[words.first[i] : words.first[i + 1]] = True
                edges = np.searchsorted(row, np.arange(len(block) + 1))
                for i in np.flatnonzero(np.asarray(repeated.is_valid())):
                    own = at[edges[i] : edges[i + 1]]
                    found = own[np.isin(words.runs(own, own + window).view(np.int64), repeated[int(i)].values.to_numpy())]
                    begin, end = words.first[i], words.first[i + 1]
                    removed[begin:end] = _covered(found - begin, window, end - begin)
                body, kept = words.raw.tobytes(), []
                for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    stay = begin + np.flatnonzero(~removed[begin:end])
                    kept.append(b" ".join([body[a:b] for a, b in zip(words.starts[stay].tolist(), words.ends[stay].tolist(), strict=True)]))
                gone = np.concatenate([[0], np.cumsum(removed)])
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.array(gone[words.first[1:]] - gone[words.first[:-1]], pa.int64()),
                     pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array([k.decode() for k in kept], pa.string())],
                    names=[c.split()[0] for c in SCHEMA.split(", ")],
                )

    found = repeats.join(copies.select(F.col("id").alias("_id"), F.lit(True).alias("copy")), "_id", "full")
    return (
        texts.join(found, F.col("doc_id") == F.col("_id"), "left")
        .select("doc_id", "text", "repeats", F.coalesce("copy", F.lit(False)).alias("copy")).mapInArrow(cut, SCHEMA)
    )
