"""Token alignment against a plain version that compares all tokens of a text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from paytrail.llm import alignment

SCHEMA = "doc_id bigint, text string, row string, part string, pairs string"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, files):
    """The expected rows, by byte ranges of all tokens."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    found = []
    for text in texts:
        own = " " + (text or "")
        ids_a, ids_b = a.encode(own, add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [len(a.decode([i]).encode()) if "�" not in a.decode([i]) else None for i in ids_a]
        if None in bytes_a:  # tokens inside a character: their letters stand for one byte each
            bytes_a = [len(a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        joined = b"".join(bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces))
        if not text or joined != own.encode():
            found.append(([], [], []))
            continue
        ends_a = [sum(bytes_a[: i + 1]) for i in range(len(ids_a))]
        lengths = [1 if b.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in zip(ids_b, pieces)]
        ends_b = [sum(lengths[: i + 1]) for i in range(len(ids_b))]
        groups, low = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(([i for i, e in zip(ids_a, ends_a) if low < e <= end], [i for i, e in zip(ids_b, ends_b) if low < e <= end]))
            low = end
        found.append((ids_a, ids_b, groups))
    links = [[(x, y) for left, right in groups for x in left for y in right] for _, _, groups in found]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for (ids_a, ids_b, groups), pairs in zip(found, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (len(ids_a), len(ids_b), len(groups), len(pairs), sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs),
               hashlib.sha256(text.encode()).hexdigest() if ids_a else "")


def odd_texts(seed, size=40):
    r = random.Random(seed)
    parts = ["the ", "payment", " ", "  ", "\n", "é", "中文", "🙂", "<s>", "<|endoftext|>", "</s>", "1234", "Straße ", "\t", ".", "zqxj", "\x00", "aaaaaaaaaaaa"]
    texts = [None, "", " ", "a", " a ", "has▁one", "same words", "same words", "\n\n", "x" * 500]
    return texts + ["".join(r.choice(parts) for _ in range(r.randint(1, 60))) for _ in range(size)]


@pytest.mark.parametrize("piece, wide", [(1 << 18, 4096), (9, 2)])
def test_alignment_equals_the_plain_version(spark, files, monkeypatch, piece, wide):
    texts = odd_texts(1)
    own = alignment.Aligner(*files)
    monkeypatch.setattr(alignment, "PIECE_CHARS", piece)
    monkeypatch.setattr(alignment, "WIDE", wide)
    for text, want in zip(texts, plain(texts, files)):
        found = own.align(text or "")
        assert (*found[:4], found[4]) == (*want[:4], want[6])
        assert found[6].sum() == want[3]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(5), *files).collect()}
    assert got == dict(enumerate(plain(texts, files)))


def test_rows_without_or_with_equal_ids_and_no_rows(spark, files):
    table = spark.createDataFrame([(None, "one two"), (3, "one"), (3, "one two three")], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in alignment.align_tokenizers(table, *files).collect())
    assert found == [(0, 2, 5), (3, 1, 3), (3, 3, 6)]
    assert alignment.align_tokenizers(table.limit(0), *files).collect() == []
