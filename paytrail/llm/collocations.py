"""Phrases whose words belong together, by sorting suffixes.

Every word of the corpus begins a suffix, of which the first three words
count. Suffixes are dealt over the cluster by their two leading words, so all
that begin alike meet in one group. A multikey three-way quicksort sorts each
group word by word: the part equal to the pivot is one phrase, its size is the
phrase's count, and only that part is sorted by the next word. Parts below the
least count are given up at once. Equal suffixes of one block of text travel
as one, so a line that every other document repeats weighs little.

Phrases are then scored against the counts of the parts they can be cut into.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrail.llm.store import stored
from paytrail.llm.text import blocks, mix

#: Words of the longest phrase.
LONGEST = 3
#: Word occurrences that one sorted group holds on average, at most.
GROUP = 1 << 21
#: Text bytes whose pieces are split into words at a time, and words whose suffixes are combined before they travel.
PIECE_BYTES, COMBINED = 1 << 20, 1 << 20

#: Stands for the end of a piece in place of a word.
END = np.uint64(0)


def _words(pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The words of pieces of text, and the piece of each."""
    split = pc.split_pattern(pc.replace_substring(pieces, "\t", " "), " ")
    words, piece = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(words, "")
    return words.filter(filled), piece.filter(filled)


def _coded(texts: pa.Array, langs: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(distinct words, each word's place among them, its piece, its language) for blocks of whole pieces of the texts."""
    split = pc.split_pattern_regex(pc.fill_null(texts, "").cast(pa.large_string()), r"[.,;:!?\n\x0b\x0c\r]")
    # ascii_lower gives wrong results for slices of an array, which the texts may be and the pieces are not.
    pieces, row = pc.ascii_lower(pc.list_flatten(split)), pc.list_parent_indices(split).to_numpy()
    upto = np.cumsum(pc.binary_length(pieces).to_numpy())
    start = 0
    while start < len(pieces):
        stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + PIECE_BYTES, "right")))
        words, piece = _words(pieces.slice(start, stop - start))
        coded, piece = words.dictionary_encode(), piece.to_numpy()
        yield coded.dictionary, coded.indices.to_numpy(), piece, langs[row[start:stop]][piece]
        start = stop


def _hashes(words: pa.Array) -> np.ndarray:
    """A hash other than END of each word."""
    return np.array([xxhash.xxh3_64_intdigest(w) or 1 for w in words.to_pylist()], np.uint64)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]]:
    for batch in batches:
        for block in blocks(batch):
            langs = block.column("lang").dictionary_encode()
            for coded in _coded(block.column("text"), langs.indices.to_numpy()):
                yield langs.dictionary.to_pylist(), coded


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, code, n): how often each block of text has each word."""
    for names, (words, at, _, lang) in _batches(batches):
        both, n = np.unique(lang.astype(np.int64) * max(1, len(words)) + at, return_counts=True)
        lang, at = np.divmod(both, max(1, len(words)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()).take(pa.array(lang)), words.take(pa.array(at)).cast(pa.string()), pa.array(_hashes(words).view(np.int64)[at]), pa.array(n)],
            names=["lang", "word", "code", "n"],
        )


def suffixes(codes: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """The first LONGEST words from each word on, one row for each place; END where the piece has ended."""
    found = np.full((LONGEST, len(codes)), END)
    found[0] = codes
    for k in range(1, min(LONGEST, len(codes))):
        found[k, :-k] = np.where(piece[k:] == piece[:-k], codes[k:], END)
    return found


def _combined(words: np.ndarray, lang: np.ndarray, groups: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(lang, group, suffixes, times): equal suffixes as one, dealt by their two leading words."""
    words, lang = words[:, words[1] != END], lang[words[1] != END]
    group = (mix(words[0] * np.uint64(3) + words[1]) % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((*words[::-1], group, lang))
    words, place = words[:, order], lang[order] * groups + group[order]
    new = np.ones(len(order), bool)
    new[1:] = np.any(words[:, 1:] != words[:, :-1], axis=0) | (place[1:] != place[:-1])
    at = np.flatnonzero(new)
    words, place, times = words[:, at], place[at], np.diff(at, append=len(order))
    edges = np.flatnonzero(np.diff(place, prepend=-1, append=-1)) if len(place) else []
    for start, stop in zip(edges, edges[1:]):
        yield *divmod(int(place[start]), groups), words[:, start:stop], times[start:stop]


def frequent(words: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[list[int], int]]:
    """(phrase, count) of each phrase of two words or more that `words` hold `least` times, by multikey three-way quicksort.

    `words` has a row for each place and a column for each suffix, `times` how often each suffix counts.
    """
    waiting = [(np.arange(len(times)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        keys = words[depth, rows]
        pivot = keys[len(keys) // 2]
        for part, deeper in ((rows[keys < pivot], 0), (rows[keys == pivot], 1), (rows[keys > pivot], 0)):
            n = int(times[part].sum()) if len(part) else 0
            if n < least or (deeper and pivot == END):
                continue
            if deeper and depth:
                yield words[: depth + 1, part[0]].tolist(), n
            if depth + deeper < len(words):
                waiting.append((part, depth + deeper))


def _phrases(least: int):
    """A function that sorts the suffixes of each group; the rows of a group follow each other."""

    def found(lang: str, parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        *words, times = [np.concatenate(p) for p in parts]
        phrases = list(frequent(np.stack(words).view(np.uint64), times, least))
        codes = [np.array(p, np.uint64).view(np.int64) for p, _ in phrases]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(phrases), pa.string()), pa.array(codes, pa.list_(pa.int64())), pa.array([n for _, n in phrases], pa.int64())], names=["lang", "codes", "a"]
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts = None, []
        for batch in batches:
            langs, groups = batch.column("lang").to_pylist(), batch.column("part").to_pylist()
            columns = [batch.column(c) for c in (*(f"w{k}" for k in range(LONGEST)), "times")]
            for i, here in enumerate(zip(langs, groups)):
                if here != place and parts:
                    yield found(place[0], parts)
                    parts = []
                place, parts = here, parts or [[] for _ in columns]
                for part, column in zip(parts, columns):
                    part.append(column[i].values.to_numpy().copy())
        if parts:
            yield found(place[0], parts)

    return sort


def _score(a: Column, left: Column, right: Column) -> Column:
    """1,000,000 * a^2 / (left * right), rounded down, without rounding on the way."""
    whole = [c.cast("decimal(16,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (whole[0] * whole[0]), whole[1] * whole[2])


def collocations(documents: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of two or three words that are most tightly bound, for each language.

    Texts are cut into pieces at `. , ; : ! ?` and line breaks, and pieces at
    spaces and tabs into words; A to Z count as a to z. A phrase lies within a
    piece and occurs `least` times or more. Of the ways to cut it in two, the
    one with the lowest score counts: score = 1,000,000 * a^2 / (l * r),
    rounded down, where a, l and r count the phrase and both parts. A phrase
    is left out if a longer one that holds it occurs at least `covered`
    percent as often.

    Returns lang, rank (from 1 to `top`, by score, then a, then the phrase's
    bytes), phrase, a, l, r, n (words of the language) and score. A null
    language counts as `und`, a null text as empty. Every row counts, also if
    it repeats another; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(
        texts.mapInArrow(_counted, "lang string, word string, code bigint, n bigint").groupBy("lang", "word", "code").agg(F.sum("n").alias("n")), "words"
    )
    sizes = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "language-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // GROUP))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def combined() -> pa.RecordBatch:
            every = list(_combined(np.concatenate([w for w, _ in held], axis=1), np.concatenate([x for _, x in held]), groups))
            ends = np.cumsum([0, *(len(t) for *_, t in every)])
            lists = [np.concatenate([w[k] for _, _, w, _ in every] or [np.zeros(0, np.uint64)]).view(np.int64) for k in range(LONGEST)]
            lists.append(np.concatenate([t for *_, t in every] or [np.zeros(0, np.int64)]))
            known = list(names)
            return pa.RecordBatch.from_arrays(
                [pa.array([known[x] for x, *_ in every], pa.string()), pa.array([g for _, g, *_ in every], pa.int64()),
                 *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in lists)],
                names=["lang", "part", *(f"w{k}" for k in range(LONGEST)), "times"],
            )

        for own, (distinct, at, piece, lang) in _batches(batches):
            ids = np.array([names.setdefault(x, len(names)) for x in own], np.int64)
            held.append((suffixes(_hashes(distinct)[at], piece), ids[lang]))
            if sum(len(x) for _, x in held) >= COMBINED:
                yield combined()
                held.clear()
        if held:
            yield combined()

    packed = ", ".join(f"w{k} array<bigint>" for k in range(LONGEST))
    dealt = texts.mapInArrow(deal, f"lang string, part bigint, {packed}, times array<bigint>")
    together = dealt.repartition("lang", "part").sortWithinPartitions("lang", "part")
    phrases = stored(together.mapInArrow(_phrases(least), "lang string, codes array<bigint>, a bigint"), "phrases")

    # Parts of a frequent phrase are frequent too, so their counts and texts are at hand.
    known = {1: words.where(F.col("n") >= least).select("lang", F.array("code").alias("codes"), F.col("word").alias("phrase"), F.col("n").alias("a"))}
    for size in range(2, LONGEST + 1):
        scored = phrases.where(F.size("codes") == size)
        cuts = []
        for k in range(1, size):
            left = known[k].select("lang", F.col("codes").alias("_left"), F.col("phrase").alias(f"_head{k}"), F.col("a").alias(f"_l{k}"))
            right = known[size - k].select("lang", F.col("codes").alias("_right"), F.col("phrase").alias(f"_tail{k}"), F.col("a").alias(f"_r{k}"))
            scored = scored.withColumns({"_left": F.slice("codes", 1, k), "_right": F.slice("codes", k + 1, size - k)})
            scored = scored.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).drop("_left", "_right")
            l, r = F.col(f"_l{k}"), F.col(f"_r{k}")
            cuts.append(F.struct(_score(F.col("a"), l, r).alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
        best = cuts[0] if size == 2 else F.least(*cuts)
        known[size] = stored(scored.select("lang", "codes", F.concat_ws(" ", "_head1", "_tail1").alias("phrase"), "a", best.alias("cut")), f"phrases-{size}")

    kept = []
    for size in range(2, LONGEST + 1):
        rest = known[size]
        for longer in range(size + 1, LONGEST + 1):
            inside = F.explode(F.transform(F.sequence(F.lit(1), F.lit(longer - size + 1)), lambda i: F.slice("codes", i, size)))
            holders = known[longer].select("lang", F.col("a").alias("_longer"), inside.alias("codes")).groupBy("lang", "codes").agg(F.max("_longer").alias("_longer"))
            rest = rest.join(holders, ["lang", "codes"], "left").where(F.coalesce(100 * F.col("_longer") < covered * F.col("a"), F.lit(True))).drop("_longer")
        kept.append(rest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    every = kept[0]
    for more in kept[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = every.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
