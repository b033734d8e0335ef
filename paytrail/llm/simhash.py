"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into two halves. Two fingerprints that differ in three
bits or fewer differ in at most one bit of one half, so every fingerprint is
looked up, by each half and by the halves one bit away, in a table of halves;
whole fingerprints are then compared. Of two halves one bit apart only the
one that lacks the bit looks for the other.

Edited copies of one text crowd into few halves, where comparing all with all
would grow with the square of their number. Fingerprints that meet a crowded
half are linked through midpoints instead: two fingerprints are three bits or
fewer apart just when some value lies within one bit of one of them and is
reached from the other by setting two bits or fewer. All that reach a value
are linked with one that is next to it, so the work grows with their number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.llm.components import components
from paytrail.llm.store import stored

WORDS = 3
SEED = 42
#: Fingerprints with this many differing bits or fewer are linked. The halves and midpoints are made for this number.
DISTANCE = 3
#: A half shared by more fingerprints than this is crowded.
CROWDED = 64
#: Bytes of text and shingles hashed at a time.
PIECE_BYTES, PIECE_SHINGLES = 1 << 20, 1 << 16

_SPACE = re.compile(rb"[\x09-\x0D\x20]")
_BITS = np.array([1 << i for i in range(64)], np.uint64)
_PAIRS = np.array([(1 << i) | (1 << j) for i in range(64) for j in range(i)], np.uint64)


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, A to Z as a to z, about PIECE_BYTES of text at a time."""
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + PIECE_BYTES)
        stop = gap.start() if gap else len(text)
        yield text[start:stop].lower().split()
        start = stop


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's 3-word shingles, repeats included: a bit is set if more than half of their hashes have it."""
    total, counts, carried = 0, np.zeros(64, np.int64), []
    for words in _words(text):
        words = carried + words
        for begin in range(0, len(words) - WORDS + 1, PIECE_SHINGLES):
            part = words[begin : begin + PIECE_SHINGLES + WORDS - 1]
            hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), SEED) for shingle in zip(part, part[1:], part[2:])]
            total += len(hashes)
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.int64)
        carried = words[-(WORDS - 1) :] if len(words) >= WORDS else words
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED) if carried else 0
    return int(_BITS[2 * counts > total].sum(dtype=np.uint64))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint((t.as_py() or "").encode()) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "print"])


def _halves(prints: Column) -> list[Column]:
    return [F.shiftrightunsigned(prints, 32), prints.bitwiseAND(F.lit(0xFFFFFFFF))]


def _midpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(point, print, next): values within one bit of a fingerprint (next), or reached from it by setting two bits."""
    for batch in batches:
        values, next_to, far = batch.column("print").to_numpy().view(np.uint64), [], []
        for value in values:
            next_to.append(np.append(value, value ^ _BITS))
            far.append(value | _PAIRS[_PAIRS & value == 0])
        for near, found in ((True, next_to), (False, far)):
            if found:
                prints = np.repeat(values, [len(f) for f in found]).view(np.int64)
                points = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(points), pa.array(prints), pa.array(np.full(len(points), near))], names=["point", "print", "next"])


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect just those distinct fingerprints (column print) that DISTANCE bits or fewer connect."""
    own = F.col("print")
    table = stored(prints.select("print", F.posexplode(F.array(*_halves(own))).alias("part", "half")), "halves")
    crowded = table.groupBy("part", "half").count().where(F.col("count") > CROWDED).drop("count")
    missing = F.filter(F.array(*[F.lit(1 << i) for i in range(32)]), lambda bit: bit.cast("bigint").bitwiseAND(F.col("half")) == 0)
    ball = F.concat(F.array("half"), F.transform(missing, lambda bit: bit.bitwiseOR(F.col("half"))))
    probes = table.select("print", "part", F.explode(ball).alias("half"), F.col("half").alias("from"))
    calm = table.join(crowded, ["part", "half"], "left_anti").withColumnRenamed("print", "other")
    met = probes.join(calm, ["part", "half"]).where((F.col("from") != F.col("half")) | (own < F.col("other")))
    near = met.where(F.bit_count(own.bitwiseXOR(F.col("other"))) <= DISTANCE).select(own.alias("a"), F.col("other").alias("b"))
    busy = stored(probes.join(crowded, ["part", "half"], "left_semi").select("print").distinct(), "crowded")
    points = busy.mapInArrow(_midpoints, "point bigint, print bigint, next boolean")
    centres = points.groupBy("point").agg(F.min(F.when(F.col("next"), own)).alias("centre"), F.collect_set("print").alias("around"))
    through = centres.where("centre is not null and size(around) > 1").select(F.col("centre").alias("a"), F.explode("around").alias("b")).where("a <> b")
    return near.unionByName(through).distinct()


def similar_documents(documents: DataFrame) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits or fewer.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable over links. A to Z count as a to z. A text of fewer than
    three words is one shingle; a null, empty or blank text has fingerprint
    zero, which is linked like any other. Rows that repeat a doc_id are judged
    each by its own text. Rows without a doc_id link others but never name a
    group; a group of such rows only has no component_id. Other columns are
    ignored.
    """
    texts = documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
    found = stored(texts.mapInArrow(_fingerprints, "doc_id bigint, print bigint"), "fingerprints")
    prints = stored(found.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(links(prints)).withColumnRenamed("node", "print")
    placed = stored(prints.join(roots, "print", "left").withColumn("component", F.coalesce("component", "print")), "groups")
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = placed.join(least, "component").select("print", "component_id")
    return found.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
