"""Alignment of two tokenizers' tokens over the same texts.

For each text both tokenizers' cumulative token ends are put into dictionaries
from end to token index. The ends they share, in order, slice both id lists
into groups that cover the same bytes, and every token of a group is linked
with every token of the other side. Over the whole corpus it is then counted
in how many documents each pair of ids is linked, and each document's links
are rated by these counts.

The counts may be too large for one machine. They are dealt by the first
tokenizer's ids into parts; a document's links go to the parts in packed
arrays, at most one for each part, so a pair that nearly every document holds
weighs no more than others.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.bpe import codec
from paytrail.llm.store import stored

#: Parts that the first tokenizer's ids are dealt into.
PARTS = 16
#: Characters encoded at a time.
PIECE_CHARS = 1 << 18
#: Groups with more links than this are counted by distinct ids instead of link by link.
WIDE = 4096

ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "slices array<struct<part: int, pairs: array<bigint>, times: array<bigint>>>"
)

#: A space after another character. Neither tokenizer has a token that goes on over such a place.
_GAP = re.compile(r"[^\s▁] ")


class Aligner:
    """Aligns a byte-level BPE tokenizer (.json) with a SentencePiece one (.model)."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self.first = codec(byte_level)
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        size = self.second.get_piece_size()
        names = [self.second.id_to_piece(i) for i in range(size)]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{pieces} has tokens that go on over a space")
        self.bytes = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.lengths = np.array([len(b) for b in self.bytes])
        names = [str(i) for i in range(max(size, len(self.first.lengths)))]
        self.named = {after: np.array([n + after for n in names], object) for after in ",|;"}
        self.size = size
        self.stride = -(-len(self.first.lengths) // PARTS)

    def tokens(self, text: str) -> Iterator[tuple[list[int], list[int]] | None]:
        """Ids of a space and the text by both tokenizers, piece by piece; None where their bytes are not those of the text."""
        start = 0
        while start < len(text):
            gap = _GAP.search(text, start + PIECE_CHARS)
            stop = gap.start() + 1 if gap and gap.end() < len(text) else len(text)
            piece = " " + text[start:stop]
            a, b = self.first.encode_plain(piece), self.second.encode(piece[1:])
            data = piece.encode()
            yield (a, b) if self.first.decode(a) == data == b"".join([self.bytes[i] for i in b]) else None
            start = stop + 1  # the next piece's space is the one that both tokenizers put before it

    def cuts(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token indexes on both sides at which groups begin and end."""
        ends_a = dict(zip(accumulate(self.first.lengths[a].tolist()), count(1)))
        ends_b = dict(zip(accumulate(self.lengths[b].tolist()), count(1)))
        shared = sorted(ends_a.keys() & ends_b.keys())
        return tuple(np.array([0, *map(ends.__getitem__, shared)]) for ends in (ends_a, ends_b))

    def described(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        """The ids of all groups as `a1,a2|b1;a3|b2,b3;`."""
        text = np.empty(len(a) + len(b), object)
        for ids, place, ends, last in (
            (a, np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a)), cuts_a, "|"),
            (b, np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b)), cuts_b, ";"),
        ):
            text[place] = self.named[","][ids]
            text[place[ends[1:] - 1]] = self.named[last][ids[ends[1:] - 1]]
        return "".join(text.tolist())

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for a pair of ids; those of one part, and in it those of one first id, follow each other."""
        return (a % PARTS * self.stride + a // PARTS) * self.size + b

    def links(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of a text, with repeats, and how often each counts."""
        wide_a, wide_b = np.diff(cuts_a), np.diff(cuts_b)
        pairs, times = [], []
        for g in np.flatnonzero(wide_a * wide_b > WIDE):
            left, right = (np.unique(ids[cuts[g] : cuts[g + 1]], return_counts=True) for ids, cuts in ((a, cuts_a), (b, cuts_b)))
            pairs.append(self.pair(left[0][:, None], right[0]).ravel())
            times.append((left[1][:, None] * right[1]).ravel())
        partners = np.repeat(np.where(wide_a * wide_b > WIDE, 0, wide_b), wide_a)
        begins = np.repeat(cuts_b[:-1], wide_a)
        place = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        pairs.append(self.pair(np.repeat(a, partners), b[np.repeat(begins, partners) + place]))
        times.append(np.ones(len(place), np.int64))
        return np.concatenate(pairs), np.concatenate(times)

    def align(self, text: str) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """n_a, n_b, n_groups, n_links, the groups' digest, and the linked pairs with their numbers of links."""
        digest, sizes = hashlib.sha256(), Counter()
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for found in self.tokens(text):
            if found is None:
                return self.align("")
            a, b = (np.array(ids) for ids in found)
            cuts = self.cuts(a, b)
            digest.update(((";" if sizes["a"] else "") + self.described(a, b, *cuts)[:-1]).encode())
            new, n = self.links(a, b, *cuts)
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            times = np.bincount(at, np.concatenate([times, n]), len(pairs)).astype(np.int64)
            sizes.update(a=len(a), b=len(b), groups=len(cuts[0]) - 1, links=int(n.sum()))
        return sizes["a"], sizes["b"], sizes["groups"], sizes["links"], digest.hexdigest() if sizes["a"] else "", pairs, times


@lru_cache(maxsize=2)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner for each process and pair of files."""
    return Aligner(byte_level, pieces)


def _lists(values: np.ndarray, ends: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(values))


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, n_best, count_sum) of each slice of links, from rows in which the counts of a part come before its slices."""
    known, counts, part = [], None, None
    for batch in batches:
        places = np.stack([batch.column(c).to_numpy() for c in ("part", "copy", "kind")], axis=1)
        edges = [0, *(np.flatnonzero(np.any(places[1:] != places[:-1], axis=1)) + 1).tolist(), len(batch)]
        for start, stop in zip(edges, edges[1:]):
            if start == stop:
                continue
            *here, kind = places[start]
            rows = batch.slice(start, stop - start)
            pairs, times = (rows.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            sizes = rows.column("pairs").value_lengths().to_numpy()
            begins = np.cumsum(sizes) - sizes
            if kind == 0:
                if here != part:
                    known, part = [], here
                best = times == np.repeat(np.maximum.reduceat(times, begins), sizes)
                known.append((pairs.copy(), times.copy(), best))
                counts = None
                continue
            if counts is None:
                counts = [np.concatenate(c) for c in zip(*known)]
                order = np.argsort(counts[0])
                counts = [c[order] for c in counts]
            at = np.searchsorted(counts[0], pairs)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array(np.add.reduceat(times * counts[2][at], begins)), pa.array(np.add.reduceat(times * counts[1][at], begins))],
                names=["row", "n_best", "count_sum"],
            )


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, rated over the corpus.

    `byte_level` is the path of a byte-level BPE .json file, `pieces` that of a
    SentencePiece .model file, on every machine. Both encode a space and the
    text without special tokens; special strings inside a text are ordinary
    text. Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose pair of ids is linked in as many documents as any pair with
    the same first id), count_sum (over links, in how many documents their
    pair is linked), and groups_sha256 (of `a1,a2|b1;a3|b2,b3`, the ids of
    each group). A null or empty text, or one whose bytes a tokenizer does not
    give back, has no tokens: zeros and an empty digest. Every row counts as a
    document, also if it repeats a doc_id or has none; other columns are
    ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_level, pieces)
        for batch in batches:
            for start in range(0, len(batch), 256):
                block = batch.slice(start, 256)
                found = [own.align(t.as_py() or "") for t in block.column("text")]
                part_ends, rows, parts, ends, done = np.arange(1, PARTS + 1) * own.stride * own.size, [], [], [], 0
                for *_, pairs, _ in found:
                    upto = np.searchsorted(pairs, part_ends)
                    filled = np.flatnonzero(np.diff(upto, prepend=0))
                    parts += filled.tolist()
                    ends += (done + upto[filled]).tolist()
                    done += len(pairs)
                    rows.append(len(parts))
                slices = pa.StructArray.from_arrays(
                    [pa.array(parts, pa.int32()), *(_lists(np.concatenate([f[i] for f in found]), ends) for i in (5, 6))], names=["part", "pairs", "times"]
                )
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), *(pa.array([f[i] for f in found], pa.int64()) for i in range(4)), pa.array([f[4] for f in found], pa.string()),
                     pa.ListArray.from_arrays(pa.array([0, *rows], pa.int32()), slices)],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "slices"],
                )

    spark = documents.sparkSession
    texts = documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
    aligned = stored(texts.mapInArrow(align, ALIGNED).withColumn("row", F.monotonically_increasing_id()), "aligned")
    slices = aligned.select("row", F.inline("slices"))
    # All pairs of one first id make one row, at most as many as the second tokenizer has ids.
    size = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    pairs = slices.select("part", F.explode("pairs").alias("pair")).groupBy("part", "pair").count()
    counts = pairs.groupBy("part", F.expr(f"pair div {size}").alias("id")).agg(F.collect_list(F.struct("pair", "count")).alias("all"))
    copies = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // PARTS)
    known = counts.select(
        "part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("row"),
        F.col("all.pair").alias("pairs"), F.col("all.count").alias("times"),
    )
    wanted = slices.select("part", F.expr(f"cast(pmod(hash(row), {copies}) as int)").alias("copy"), F.lit(1).alias("kind"), "row", "pairs", "times")
    order = ["part", "copy", "kind"]
    rated = known.unionByName(wanted).repartition("part", "copy").sortWithinPartitions(*order).mapInArrow(_rated, "row bigint, n_best bigint, count_sum bigint")
    sums = rated.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("bigint")
    return aligned.drop("slices").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )
