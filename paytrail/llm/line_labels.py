"""Content and boilerplate lines by a linear-chain conditional random field.

Each line gets a few yes-or-no features of its form. A chain model weighs
them together with the step from one line's label to the next, and Viterbi
decoding gives the likeliest labelling of the whole document. A document is
kept when enough of its words stand in content lines and it passes plain
rules on length and repetition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.text import blocks, mix, split_words

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, content_share double"
)
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
_SYMBOL = re.compile(r"[#*$%&|<>]")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
FEATURES = 14
#: Lines of one learning sequence; longer labelled documents are cut into several.
SEQUENCE = 64


def features(lines: list[str]) -> np.ndarray:
    """Yes-or-no features of each line: always, length, symbols, capitals, digits, marks, ending, repetition."""
    seen: set[str] = set()
    rows = []
    for line in lines:
        words = line.split()
        n, size = len(words), max(1, len(line))
        symbols, capitals = len(_SYMBOL.findall(line)) / max(1, n), sum(w.isupper() and len(w) > 1 for w in words) / max(1, n)
        rows.append((
            True, n == 0, n < 4, n > 12, symbols > 0.05, symbols > 0.5, capitals > 0.2, capitals > 0.7,
            sum(map(line.count, "0123456789")) / size > 0.1, line.count("!") > 0.2 * n, line.rstrip().endswith((".", "?", "。")),
            n > 0 and line in seen, n > 5 and len(set(words)) < 0.5 * n, size / max(1, n) > 15,
        ))
        seen.add(line)
    return np.array(rows, float).reshape(-1, FEATURES)


def viterbi(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best label (0 or 1) of each row, for label scores and the scores of steps between labels."""
    n = len(scores)
    back = []
    (s00, s01), (s10, s11) = steps.tolist()
    a, b = scores[0].tolist() if n else (0.0, 0.0)
    for x, y in scores[1:].tolist():
        from_a, from_b = a + s00 < b + s10, a + s01 < b + s11
        back.append((from_a, from_b))
        a, b = x + (b + s10 if from_a else a + s00), y + (b + s11 if from_b else a + s01)
    label = int(b > a)
    labels = [label]
    for choice in reversed(back):
        label = int(choice[label])
        labels.append(label)
    return np.array(labels[::-1][:n], int)


def fit(sequences: list[np.ndarray], labels: list[int], rounds: int = 80) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights of each label and step scores by gradient ascent on the conditional likelihood.

    A sequence's label stands for all its lines. Classes weigh the same.
    Without both classes every line is content.
    """
    if len(set(labels)) < 2:
        return np.zeros((FEATURES, 2)) + [0.0, 1.0], np.zeros((2, 2))
    n, width = len(sequences), max(map(len, sequences))
    x, there = np.zeros((n, width, FEATURES)), np.zeros((n, width), bool)
    for i, s in enumerate(sequences):
        x[i, : len(s)], there[i, : len(s)] = s, True
    y = np.array(labels)
    share = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    truth = np.eye(2)[y][:, None, :] * there[..., None]
    weights, steps = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    pairs = np.zeros((n, 2, 2))
    pairs[np.arange(n), y, y] = there.sum(1) - 1
    speed = [np.zeros((FEATURES, 2)), np.zeros((2, 2))]
    for _ in range(rounds):
        local = (x @ weights) * there[..., None]
        ahead, behind = np.zeros((n, width, 2)), np.zeros((n, width, 2))
        ahead[:, 0] = local[:, 0]
        for t in range(1, width):
            moved = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + local[:, t]
            ahead[:, t] = np.where(there[:, t, None], moved, ahead[:, t - 1])
        for t in range(width - 2, -1, -1):
            moved = np.logaddexp.reduce(steps + (local[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(there[:, t + 1, None], moved, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        single = np.exp(ahead + behind - total[:, None, None]) * there[..., None]
        double = np.exp(ahead[:, :-1, :, None] + steps + (local + behind)[:, 1:, None, :] - total[:, None, None, None]) * there[:, 1:, None, None]
        slopes = [np.tensordot(x, (truth - single) * share[:, None, None], 2 * [[0, 1]]) - 1e-3 * weights, ((pairs - double.sum(1)) * share[:, None, None]).sum(0) - 1e-3 * steps]
        speed = [0.9 * v + g for v, g in zip(speed, slopes, strict=True)]
        weights, steps = weights + 0.05 * speed[0], steps + 0.02 * speed[1]
    return weights, steps


def content_share(text: str, weights: np.ndarray, steps: np.ndarray) -> float:
    """The share of words that stand in lines labelled as content; 0 without words."""
    lines = text.split("\n")
    words = np.array([len(line.split()) for line in lines])
    return float(words @ viterbi(features(lines) @ weights, steps) / words.sum()) if words.sum() else 0.0


def rate_documents(documents: DataFrame, labels: DataFrame, sample: int = 2000, least: float = 0.5) -> DataFrame:
    """Text statistics of each document and whether it is kept.

    n_repeat_words counts the words that stand in a run of five words found
    twice or more in the text. base_failed: fewer than 10 words, or over a
    fifth of them repeated so. kept: not base_failed and at least `least` of
    the words in content lines. The model learns from at most `sample`
    labelled documents (quality 1 content, 0 boilerplate), half of each class
    if there are enough. A null text counts as empty and is dropped; repeated
    rows and rows without doc_id are rated like others; other columns are
    ignored.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = known.where("quality = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2).unionByName(
        known.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
    )
    learnt = documents.join(F.broadcast(chosen), "doc_id").select(
        "quality", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines")
    )

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            qualities, rows = [], []
            for quality, lines in zip(batch.column("quality").to_pylist(), batch.column("lines").to_pylist(), strict=True):
                whole = features(lines).astype(np.uint8)
                rows += [whole[at : at + SEQUENCE].tobytes() for at in range(0, len(whole), SEQUENCE)]
                qualities += [quality] * (len(rows) - len(qualities))
            yield pa.RecordBatch.from_arrays([pa.array(qualities, pa.int32()), pa.array(rows, pa.binary())], names=["quality", "features"])

    rows = learnt.mapInArrow(described, "quality int, features binary").collect()
    weights, steps = fit([np.frombuffer(r["features"], np.uint8).reshape(-1, FEATURES) for r in rows], [r["quality"] for r in rows])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = split_words(block.column("text"))
                first = words.first
                counts = np.diff(first)
                characters = np.concatenate([[0], np.cumsum(words.raw & 0xC0 != 0x80)])
                in_words = np.concatenate([[0], np.cumsum(characters[words.ends] - characters[words.starts])])
                symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[words.raw])])
                row = np.repeat(np.arange(len(counts)), counts)
                runs = words.windows(5)
                own = np.flatnonzero(row[: len(runs)] == row[4:]) if len(runs) else np.zeros(0, int)
                _, back, times = np.unique(mix(runs[own] ^ mix(row[own].astype(np.uint64))), return_inverse=True, return_counts=True)
                change = np.zeros(len(row) + 6, int)
                np.add.at(change, own[times[back] > 1], 1)
                np.add.at(change, own[times[back] > 1] + 5, -1)
                repeated = np.concatenate([[0], np.cumsum(np.cumsum(change)[: len(row)] > 0)])
                texts = [t or "" for t in block.column("text").to_pylist()]
                copies, shares = [], []
                for text in texts:
                    lines = [x for x in text.split("\n") if x.strip(SPACES)]
                    copies.append(len(lines) - len(set(lines)))
                    shares.append(content_share(text, weights, steps))
                repeats = repeated[first[1:]] - repeated[first[:-1]]
                failed = (counts < 10) | (100 * repeats > 20 * counts)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(in_words[first[1:]] - in_words[first[:-1]], pa.int64()),
                     pa.array(symbols[words.rows[1:]] - symbols[words.rows[:-1]], pa.int64()), pa.array(copies, pa.int64()), pa.array(repeats, pa.int64()),
                     pa.array(failed), pa.array(~failed & (np.array(shares) >= least)), pa.array(shares, pa.float64())],
                    names=[c.split()[0] for c in SCHEMA.split(", ")],
                )

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(rate, SCHEMA)
