"""SimHash groups against all pairs of fingerprints."""

import random
import re

import pytest
import xxhash

from paytrail.llm import simhash
from paytrail.llm.components import components

SCHEMA = "doc_id bigint, text string, print string, component string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The place of the first fingerprint reachable from each, by comparing all pairs."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_groups_equal_all_pairs(spark):
    r = random.Random(1)
    words = ["".join(r.choice("abcdé中") for _ in range(4)) for _ in range(300)]
    texts = [None, "", " \n\t", "One", "one", "a b", "a b c", "a\x0bb\x0cc\x1fd"]
    for _ in range(25):
        base = r.choices(words, k=r.randint(3, 400))
        texts.append(" ".join(base))
        for _ in range(r.randint(0, 5)):
            base[r.randrange(len(base))] = r.choice(words)
            texts.append("\n".join(base))
    rows = [(2 * i, t, "x", "y") for i, t in enumerate(texts)]
    r.shuffle(rows)
    found = {row.doc_id: row for row in simhash.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    roots = groups(prints)
    assert len(set(roots)) < len(texts)
    for i in range(len(texts)):
        assert (found[2 * i].fingerprint, found[2 * i].component_id) == (f"{prints[i]:016x}", 2 * roots[i])


@pytest.mark.parametrize("crowded", [0, 3, 64])
def test_crowded_halves_lose_no_link(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    r = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for spread in (2, 4, 6, 9):
        centre = r.getrandbits(64)
        for _ in range(60):
            flipped = centre
            for _ in range(r.randint(0, spread)):
                flipped ^= 1 << r.randrange(64)
            prints.add(flipped)
    prints = sorted(prints, key=signed)
    table = spark.createDataFrame([(signed(p),) for p in prints], "print bigint")
    found = dict(components(simhash.links(table)).collect())
    assert [found.get(signed(p), signed(p)) for p in prints] == [signed(prints[i]) for i in groups(prints)]


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    r = random.Random(3)
    text = " ".join("".join(r.choice("abc") for _ in range(r.randint(1, 9))) for _ in range(3000))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "PIECE_BYTES", 50)
    monkeypatch.setattr(simhash, "PIECE_SHINGLES", 7)
    assert simhash.fingerprint(text.encode()) == whole == plain_fingerprint(text)


def test_missing_ids_repeated_ids_and_no_rows(spark):
    rows = [(None, "left alone here now"), (7, "same words in both"), (7, "other words than those"), (None, "Same words in both")]
    found = simhash.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.similar_documents(empty).collect() == []
