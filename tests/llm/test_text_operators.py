"""Corpus operators against plain versions that treat one text at a time."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from string import ascii_letters, digits

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from paytrail.llm import fingerprints, line_labels, line_spread, mixing, near_duplicates, repeated_passages, secrets, token_counts, token_reuse, toxicity
from paytrail.llm.bpe import codec

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, _id string, block string, epoch string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def invented_texts(seed: int, size: int = 60) -> list[str | None]:
    """Invented texts: empty, blank, one word, odd characters, shared passages, edited copies and exact copies."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdeé中") for _ in range(r.randint(1, 7))) for _ in range(300)]
    sentence = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    shared = [sentence(n) for n in (49, 50, 51, 80, 140)]
    texts = [None, "", " \n\t ", "one", "a b c", "a B c", "x y   z\x1f", "<|endoftext|>", " <|endoftext|> <|endof", "é" * 3000, "\n" * 400]
    while len(texts) < size:
        parts = [r.choice([sentence(r.randint(1, 60)), r.choice(shared), "\n", "  "]) for _ in range(r.randint(1, 8))]
        texts.append(" ".join(parts))
        if r.random() < 0.3:
            words = texts[-1].split(" ")
            words[r.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
        if r.random() < 0.2:
            texts.append(r.choice(texts))
    return texts


def table(spark, texts):
    """The texts with clashing extra columns, over several partitions, in no order."""
    rows = [(i * 3, t, "en", f"s{i % 7}", "x", "y", "z") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_tokens_equal_the_tokenizers_library(spark, tokenizer):
    texts = invented_texts(1)
    own = Tokenizer.from_file(tokenizer)
    counts = by_id(token_counts.count_tokens(table(spark, texts), tokenizer, limit=50, chunk=200, overlap=20))
    digests = by_id(token_reuse.encode_documents(table(spark, texts), tokenizer))
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids
        row = counts[i * 3]
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (len(ids), len((text or "").encode()), len(ids) > 50)
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        decoded = own.decode(ids, skip_special_tokens=False)
        assert (digests[i * 3].ids_sha256, digests[i * 3].decoded_sha256) == (hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_any_chunking_gives_the_same_tokens(tokenizer):
    own, r = codec(tokenizer), random.Random(2)
    pieces = ["a", "b", " ", "  ", "\n", "é", "中", "。", "'s", "'", "23", "<|endoftext|>", "<|endof", "text|>", "!", "🙂", "the "]
    for _ in range(400):
        text = "".join(r.choice(pieces[: r.randint(2, len(pieces))]) for _ in range(r.randint(0, 200)))
        whole = own.encode(text)
        assert [i for part in token_counts.spliced_tokens(own, text, 64, 16) for i in part] == whole
        data = text.encode()
        ends = sorted({token_counts.char_start(data, r.randint(0, len(data))) for _ in range(8)} - {0} | {len(data)} - {0})
        assert token_reuse.ChunkEncoder(own, 3000).encode(data, ends).tolist() == whole


def test_kept_chunks_stay_within_memory(tokenizer):
    own, r = codec(tokenizer), random.Random(4)
    encoder = token_reuse.ChunkEncoder(own, 100_000)
    data = " ".join("".join(r.choice(ascii_letters) for _ in range(6)) for _ in range(60_000)).encode()
    tracemalloc.start()
    ids = encoder.encode(data, [*range(2_000, len(data), 2_000), len(data)])
    size = ids.nbytes
    del ids
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert size > 5 * encoder.memory and encoder.held <= encoder.memory and held < 2 * encoder.memory


def test_a_run_without_a_cut_is_encoded_in_linear_time(tokenizer):
    """A stretch of letters without a break, as in a DNA sequence, made up at random."""
    own, r = codec(tokenizer), random.Random(5)
    text = "".join(r.choice("ACGT") for _ in range(300_000))
    encoded = []
    encoder = token_reuse.ChunkEncoder(own, 1 << 20)
    plain = encoder._plain
    encoder._plain = lambda piece: encoded.append(len(piece)) or plain(piece)
    assert encoder.encode(text.encode(), [*range(2_000, len(text), 2_000), len(text)]).tolist() == own.encode(text)
    assert sum(encoded) <= 2 * len(text)


def test_near_duplicates_equal_all_pairs(spark):
    texts = invented_texts(3, 150)
    shingles = []
    for t in texts:
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        shingles.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 85 * len(shingles[i] | shingles[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if x in (a, b) else x for x in root]
    found = by_id(near_duplicates.near_duplicates(table(spark, texts)))
    assert {i: (found[i * 3].n_shingles, found[i * 3].component_id, found[i * 3].kept) for i in range(len(texts))} == {
        i: (len(shingles[i]), root[i] * 3, root[i] == i) for i in range(len(texts))
    }


def test_the_pipeline_drops_duplicates_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(200)]
    edited = ["edited" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]
    docs = table(spark, [" ".join(words), " ".join(edited)])  # 176 of 216 shingles are common, 0.81
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 2
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]


def test_rows_that_repeat_an_id_leave_the_same_text_in_any_order(spark):
    rows = [(1, "first text of one id"), (1, "second text of this id"), (2, "a text of its own")]
    kept = [
        sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(order, "doc_id long, text string").coalesce(1), "").collect()))
        for order in (rows, rows[::-1])
    ]
    assert kept[0] == kept[1] and [doc for doc, _ in kept[0]] == [1, 2]


def test_links_that_no_centre_explains_are_found(spark):
    """Text 2 was edited from text 1, which was edited from the centre 0; text 3 from the centre, elsewhere."""
    centre = set(range(1, 101))
    once = centre - set(range(1, 8)) | set(range(201, 208))
    twice = once - set(range(8, 14)) | set(range(208, 214))
    apart = centre - set(range(20, 34)) | set(range(301, 315))
    sets = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate([centre, once, twice, apart])], "id bigint, shingles array<bigint>")
    compared = spark.createDataFrame([(i, 100, 0) for i in (1, 2, 3)], "id bigint, size bigint, hub bigint")
    roots = spark.createDataFrame([(0, 0), (1, 0)], "node bigint, component bigint")
    assert near_duplicates._unexplained(compared, roots, sets, 85).collect() == [(1, 2)]


def test_repeated_passages_equal_all_windows(spark):
    texts = invented_texts(4, 120)
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w = WORDS.findall(t or "")
        runs = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(50)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i * 3] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
        seen.update(runs)
    assert any(x[1] for x in want.values())
    assert {i: tuple(r)[1:] for i, r in by_id(repeated_passages.remove_repeats(table(spark, texts))).items()} == want


def test_a_copy_does_not_take_other_texts_of_its_document_along(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    docs = spark.createDataFrame([(1, first), (2, first), (2, second), (3, f"before {second} after")], "doc_id bigint, text string")
    found = repeated_passages.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept_text) for r in found) == [(1, 0, first), (2, 0, second), (2, 60, ""), (3, 60, "before after")]


def test_fingerprints_follow_the_next_document(spark):
    texts = [t or "" for t in invented_texts(5, 80)]
    found = by_id(fingerprints.fingerprint_documents(table(spark, texts)))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        n, row = len(text) // 4, found[i * 3]
        changed = text[: len(text) - n] + texts[(i + 1) % len(texts)][:n]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        own, new, after = fingerprints.chunk_digests([text, changed, texts[(i + 1) % len(texts)]])
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprints.written(own), fingerprints.written(new))
        assert (row.near_edited, row.near_next) == (fingerprints.containment(own, new), fingerprints.containment(own, after))


def test_fingerprints_withstand_an_insertion():
    r = random.Random(6)
    text = " ".join(str(r.random()) for _ in range(1000))
    a, b, c = fingerprints.chunk_digests([text, text[:3000] + "inserted" + text[3000:], text[::-1]])
    assert fingerprints.containment(a, b) > 0.95 and fingerprints.containment(a, c) < 0.05
    assert fingerprints.containment({}, {}) == 1 and fingerprints.containment(a, {}) == 0


def test_text_statistics_equal_plain_counts(spark):
    texts = [*invented_texts(7), "a b c d e f a b c d e f", "x $$ #\n\nx $$ #\n x $$ #"]
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    found = by_id(line_labels.rate_documents(table(spark, texts), labels))
    for i, text in enumerate(texts):
        w = WORDS.findall(text or "")
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        again = {k + j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        row = found[i * 3]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), len(w) < 10 or 100 * len(again) > 20 * len(w))
        assert tuple(row)[1:7] == want
        assert not (row.kept and row.base_failed)


def test_line_labels_tell_content_from_boilerplate(spark):
    r = random.Random(8)
    prose = lambda: "\n".join(" ".join(r.choice(["tree", "river", "walks", "slowly", "under", "a"]) for _ in range(14)) + "." for _ in range(5))
    junk = lambda: "\n".join(" ".join(r.choice(["BUY", "NOW", "$$$", "CLICK"]) + "!!" for _ in range(12)) for _ in range(5))
    texts = [junk() if i % 3 == 0 else prose() for i in range(120)]
    labels = spark.createDataFrame([(i * 3, int(i % 3 != 0), 0) for i in range(60)], "doc_id bigint, quality int, toxic int")
    found = by_id(line_labels.rate_documents(table(spark, texts), labels))
    shares = [found[i * 3].content_share for i in range(60, 120)]
    assert all((share > 0.5) == (i % 3 != 0) for i, share in zip(range(60, 120), shares, strict=True))


def test_line_labels_learn_from_the_end_of_long_texts(spark):
    r = random.Random(15)
    prose = lambda n: "\n".join(" ".join(r.choice(["tree", "river", "walks", "slowly", "under", "a"]) for _ in range(14)) + "." for _ in range(n))
    junk = lambda n: "\n".join(" ".join(r.choice(["BUY", "NOW", "$$$", "CLICK"]) + "!!" for _ in range(12)) for _ in range(n))
    texts = [f"{prose(64)}\n{junk(70) if i % 2 else prose(70)}" for i in range(40)] + [junk(5) if i % 2 else prose(5) for i in range(20)]
    labels = spark.createDataFrame([(i * 3, int(i % 2 == 0), 0) for i in range(40)], "doc_id bigint, quality int, toxic int")
    found = by_id(line_labels.rate_documents(table(spark, texts), labels))
    assert [found[i * 3].content_share > 0.5 for i in range(40, 60)] == [i % 2 == 0 for i in range(40, 60)]


def test_secrets_and_random_strings(spark, tokenizer):
    # All credentials here are made up for the test.
    key, random_text = "AKIA" + "Q7" * 8, "xK9fT2qLw8ZrB4vN6mJ1cY5h"
    texts = [
        f'API_KEY = "{random_text}" end', f"é {key} {key[:15]}", "0123456789abcdef01234567 token=abc", f"see {random_text} here",
        "id 9f86d081-884c-4d65-9a2f-eaa0c55ad015 and Some_long_variable_name_for_tests", None,
    ]
    found = by_id(secrets.find_secrets(table(spark, texts), tokenizer))
    assert [found[i * 3].spans for i in range(6)] == ["assign:0:35", "access:2:22", "hex:0:24", "random:4:28", "", ""]
    assert found[6].base_sha256 == hashlib.sha256(b"hex:0:24").hexdigest() and found[15].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_random_keys_are_found_inside_paths(tokenizer):
    # The keys are made up for the test.
    own, r = codec(tokenizer), random.Random(13)
    before, after = "see /users/account/settings/password/reset/confirm/", "/summary/information/overview"
    for alphabet in (ascii_letters + digits, ascii_letters + digits + "-_"):
        found = 0
        for _ in range(200):
            key = "".join(r.choice(alphabet) for _ in range(24))
            spans = secrets.random_spans(before + key + after, own)
            found += any(start < len(before) + 3 and end > len(before) + 21 for start, _, end in spans)
        assert found >= 180
    assert secrets.random_spans("/archive/articles/2024/01/15/government-announces-new-policy-3a", own) == []
    assert secrets.random_spans("/download/documents/reports/quarterly/attachments/information/9f86d081-884c-4d65-9a2f-eaa0c55ad015/summary/overview/download", own) == []


def test_random_keys_without_digits_are_found(tokenizer):
    # The keys are made up for the test.
    own, r = codec(tokenizer), random.Random(14)
    keys = ["".join(r.choice(ascii_letters) for _ in range(24)) for _ in range(200)]
    assert sum(secrets.random_spans(f"see {key} here", own) == [(4, 3, 28)] for key in keys) >= 190
    for name in ("getElementsByTagNameAndAttributeValue", "Some-Long_NAME/of_several-Words", "AbstractApplicationContextFactory"):
        assert secrets.random_spans(name, own) == []


def test_toxicity_on_held_out_documents(spark):
    r = random.Random(9)
    plain = ["".join(r.choice("aeioumnrst") for _ in range(r.randint(2, 8))) for _ in range(400)]
    # The insults are invented word stems with varying endings.
    bad = lambda: r.choice(["grobb", "vexik"]) + r.choice(["a", "ing", "el", "omat", "us"])
    texts, toxic = [], []
    for i in range(600):
        words = [r.choice(plain) for _ in range(r.randint(20, 120))]
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            words[5:5] = [bad(), bad()]
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i * 3, 1, t) for i, t in enumerate(toxic)], "doc_id bigint, quality int, toxic int")
    found = by_id(toxicity.score_documents(table(spark, [*texts, None, ""]), labels))
    held = [(found[i * 3].predicted, t) for i, t in enumerate(toxic) if found[i * 3].held_out]
    assert len(held) > 50 and sum(p == t for p, t in held) >= 0.97 * len(held)
    assert found[1800].score == found[1803].score < 0.3
    none = spark.createDataFrame([], labels.schema)
    assert {r.predicted for r in toxicity.score_documents(table(spark, texts[:5]), none).collect()} == {0}


def test_maximal_segments_equal_the_recursive_definition():
    import numpy as np

    def plain(values, start=0):
        best = max(((sum(values[i:j]), -(j - i), -i) for i in range(len(values)) for j in range(i + 1, len(values) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        i, j = -best[2], -best[2] - best[1]
        return plain(values[:i], start) + [(start + i, start + j, best[0])] + plain(values[j:], start + j)

    r = random.Random(10)
    for _ in range(300):
        values = [r.randint(-9, 9) + r.random() / 1000 for _ in range(r.randint(0, 14))]
        assert [(a, b, pytest.approx(x)) for a, b, x in plain(values)] == toxicity.segments(np.array(values))


def test_boilerplate_goes_and_copied_documents_stay(spark):
    r = random.Random(11)
    unique = lambda: " ".join(str(r.randrange(10**6)) for _ in range(6))
    copied = "\n".join(unique() for _ in range(6))
    texts = [f"{unique()}\n All rights reserved. \n{unique()}" for _ in range(30)] + [copied] * 30 + [None, "", "\n"]
    found = by_id(line_spread.remove_widespread_lines(table(spark, texts), sites=7))
    for i, text in enumerate(texts):
        want = "\n".join(x for x in text.split("\n") if "rights" not in x) if text else text
        assert (found[i * 3].text, found[i * 3].n_removed_lines) == (want, int(i < 30))
    assert {r.n_removed_lines for r in line_spread.remove_widespread_lines(table(spark, texts), sites=8).collect()} == {0}


def test_fixed_blocks_go_however_often_a_document_with_them_was_copied(spark):
    r = random.Random(12)
    unique = lambda: " ".join(str(r.randrange(10**6)) for _ in range(6))
    footer = "Contact us\nTerms of use\nAll rights reserved."
    bodies = [f"{unique()}\n{unique()}" for _ in range(14)]
    bodies += [bodies[0]] * 60
    found = by_id(line_spread.remove_widespread_lines(table(spark, [f"{body}\n{footer}" for body in bodies]), sites=7))
    assert [(found[i * 3].text, found[i * 3].n_removed_lines) for i in range(len(bodies))] == [(body, 3) for body in bodies]


def test_mix_meets_budgets(spark):
    from pyspark.sql import functions as F

    texts = ["x" * 40] * 1000 + [None]
    group = F.when(F.col("doc_id") < 300, "small").when(F.col("doc_id") < 1500, "middle").otherwise("large")
    docs = table(spark, texts)
    levels = {"top": F.when(F.col("doc_id") < 1500, "a").otherwise("b"), "group": group}
    mixed = mixing.mix(docs, levels, {"group": {"small": 3.0}}, share=0.8, passes=2)
    assert mixed.columns == [*docs.columns]
    counts = {r["g"]: r["n"] for r in mixed.where("text is not null").groupBy(group.alias("g")).agg(F.count("*").alias("n")).collect()}
    # 400 for each top group; small would take 300 of them and holds 2 * 100, its sibling takes the rest.
    assert {k: round(v, -1) for k, v in counts.items()} == {"small": 200, "middle": 200, "large": 400}
    again = mixing.mix(docs.repartition(2), levels, {"group": {"small": 3.0}}, share=0.8, passes=2)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None, None), (None, "a b c d e f", None, None, None, None, None), (4, "same text", "en", "s", "", "", ""), (4, "same text", "en", "s", "", "", "")]])
def test_empty_tables_nulls_and_repeated_rows(spark, tokenizer, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(None, None, None), (4, None, 1), (4, 1, None)] if rows else [], "doc_id bigint, quality int, toxic int")
    results = [
        token_counts.count_tokens(docs, tokenizer), token_reuse.encode_documents(docs, tokenizer), near_duplicates.near_duplicates(docs),
        repeated_passages.remove_repeats(docs), fingerprints.fingerprint_documents(docs), line_labels.rate_documents(docs, labels),
        secrets.find_secrets(docs, tokenizer), toxicity.score_documents(docs, labels), line_spread.remove_widespread_lines(docs),
    ]
    assert [len(r.collect()) for r in results] == [len(rows)] * 9
    mixing.mix(docs, {"source": docs["source"]}, {}).collect()
