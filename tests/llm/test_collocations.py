"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from paytrail.llm import collocations, text

SCHEMA = "doc_id bigint, text string, lang string, phrase string, codes string, part string, n string"


def plain(rows, least, covered, top):
    found = []
    for lang in {r[1] or "und" for r in rows}:
        counts = Counter()
        for value, own in rows:
            if (own or "und") == lang:
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), value or "")):
                    w = re.findall(r"[^\x20\x09]+", piece)
                    counts.update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        scored = []
        for p, a in counts.items():
            holders = [c for q, c in counts.items() if len(q) > len(p) > 1 and p in (q[:-1], q[1:]) and c >= least]
            if len(p) == 1 or a < least or any(100 * c >= covered * a for c in holders):
                continue
            cuts = [(1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        scored.sort()
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(scored[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("seed, least, top, small", [(1, 10, 2000, False), (2, 3, 25, True), (3, 2, 2000, True)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, seed, least, top, small):
    if small:  # several blocks and groups, also from few rows
        monkeypatch.setattr(collocations, "PIECE_BYTES", 200)
        monkeypatch.setattr(collocations, "COMBINED", 50)
        monkeypatch.setattr(text, "BLOCK_BYTES", 900)
    r = random.Random(seed)
    words = ["pay", "Pay", "the", "fee", "é", "中文", "to", "x\x1fy", "a-b", "now", "bank", "of"]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", ":", " "]
    rows = [(None, "en"), ("", None), (" \t", "en"), ("...", "de"), ("one", "fr")]
    line = "every page ends with this very line"
    for _ in range(120):
        value = "".join(r.choice(words) + r.choice(ends) for _ in range(r.randint(0, 60)))
        rows.append((value + r.choice(["", "\n" + line]), r.choice(["en", "en", "de", None])))
    table = spark.createDataFrame([(i, t, x, "a", "b", "c", "d") for i, (t, x) in enumerate(rows)], SCHEMA).repartition(4)
    found = sorted(tuple(row) for row in collocations.collocations(table, least, top=top).collect())
    assert found == plain(rows, least, 50, top)
    assert len(found) > 20


def test_sorting_counts_each_frequent_phrase():
    r = np.random.default_rng(1)
    words = r.integers(1, 6, (3, 2000)).astype(np.uint64)
    words[1:, ::7] = 0
    words[2, ::5] = 0
    times = r.integers(1, 4, 2000)
    counts = Counter()
    for column, n in zip(words.T.tolist(), times.tolist()):
        for k in (2, 3):
            if 0 not in column[:k]:
                counts[tuple(column[:k])] += n
    found = {tuple(p): n for p, n in collocations.frequent(words, times, 20)}
    assert found == {p: n for p, n in counts.items() if n >= 20}


def test_large_counts_are_scored_exactly(spark):
    a, l, r = 10**12 - 1, 10**12 + 7, 3 * 10**12 + 1
    row = spark.range(1).select(collocations._score(*(collocations.F.lit(x) for x in (a, l, r))).alias("s")).first()
    assert row.s == 1_000_000 * a * a // (l * r)


def test_no_rows_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id bigint, text string, lang string")).collect() == []
