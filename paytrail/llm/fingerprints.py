"""Document fingerprints from content-defined chunks.

A text is split where a rolling hash of its bytes says so, and its
fingerprint is the set of its chunks' digests with their lengths. An edit
changes the chunks around it and no others, so the share of text that two
documents have in common, measured on their fingerprints by length, survives
insertions, deletions and moved passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.chunking import boundaries
from paytrail.llm.text import blocks

#: Least, normal and most bytes of a chunk.
SIZES = (16, 64, 512)
SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
#: Bytes of text that one range of neighbouring documents holds.
RANGE_BYTES = 1 << 26

Chunks = dict[str, int]


def chunk_digests(texts: list[str]) -> list[Chunks]:
    """For each text the digests of its chunks and their lengths in bytes."""
    data = [t.encode() for t in texts]
    rows = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)
    body = b"".join(data)
    found = []
    for start, ends in zip(rows.tolist(), boundaries(np.frombuffer(body, np.uint8), rows, *SIZES), strict=False):
        chunks: Chunks = {}
        for end in ends:
            chunks[hashlib.blake2b(body[start:end], digest_size=5).hexdigest()] = end - start
            start = end
        found.append(chunks)
    return found


def written(chunks: Chunks) -> str:
    """A fingerprint as text: digest:length of each distinct chunk, by digest."""
    return ",".join(f"{digest}:{length}" for digest, length in sorted(chunks.items()))


def containment(a: Chunks, b: Chunks) -> float:
    """The share of the smaller text's distinct chunks, by length, that the other one holds too; 1 for two empty texts, 0 for one."""
    if not a or not b:
        return float(a == b)
    return sum(a[d] for d in a.keys() & b.keys()) / min(sum(a.values()), sum(b.values()))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of the next one."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ranges in order; the last rows of each range are the next range's first and only lend their text."""
    last = None  # part, id, text, chunks, whether lent
    for batch in batches:
        for block in blocks(batch):
            ids, parts = block.column("doc_id").to_pylist(), block.column("part").to_pylist()
            texts = [t or "" for t in block.column("text").to_pylist()]
            row = ([last] if last else []) + list(zip(parts, ids, texts, chunk_digests(texts), block.column("lent").to_pylist(), strict=True))
            pairs = [(a, b) for a, b in zip(row, row[1:], strict=False) if a[0] == b[0] and not a[4]]
            changed = [edited(a[2], b[2]) for a, b in pairs]
            prints = chunk_digests(changed)
            last = row[-1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([a[1] for a, _ in pairs], pa.int64()), pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                    pa.array([written(a[3]) for a, _ in pairs], pa.string()), pa.array([written(p) for p in prints], pa.string()),
                    pa.array([containment(a[3], p) for (a, _), p in zip(pairs, prints, strict=True)], pa.float64()),
                    pa.array([containment(a[3], b[3]) for a, b in pairs], pa.float64()),
                ],
                names=[c.split()[0] for c in SCHEMA.split(", ")],
            )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are to each other and to the next document.

    Documents are taken in ascending doc_id (rows without one first, equal
    ids by text); after the last comes the first. They are dealt to ranges of
    ids, and the first document of each range is also lent to the range
    before it, so neighbours meet without ordering the table in one place. A
    null text counts as empty. Repeated rows are documents of their own.
    Other columns are ignored.
    """
    rows = documents.selectExpr("cast(doc_id as bigint) doc_id", "text", "coalesce(cast(doc_id as bigint), -9223372036854775808) place")
    held = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.min("place")).first()
    first = held[1]
    parts = max(1, min(10_000, held[0] // RANGE_BYTES + 1), documents.sparkSession.sparkContext.defaultParallelism)
    shares = [i / parts for i in range(1, parts)] or [0.5]
    found = rows.agg(F.percentile_approx("place", shares, 100 * parts)).first()[0] or []
    starts = np.array(sorted({first, *found} - {None}) or [0], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy(zero_copy_only=False)
            part = np.searchsorted(starts, place, "right") - 1
            lent = np.flatnonzero(starts[part] == place)
            own = pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int32()), pa.array(np.zeros(len(part)), pa.int32())], names=["doc_id", "text", "place", "part", "lent"])
            yield own
            before = (part[lent] - 1) % len(starts)
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(lent)) for c in batch.columns), pa.array(before, pa.int32()), pa.array(np.ones(len(lent)), pa.int32())], names=own.schema.names)

    dealt = rows.mapInArrow(deal, "doc_id bigint, text string, place bigint, part int, lent int")
    ordered = dealt.repartitionById(len(starts), "part").sortWithinPartitions("part", "lent", "place", "text")
    return ordered.select("part", "lent", "doc_id", "text").mapInArrow(_compare, SCHEMA)
