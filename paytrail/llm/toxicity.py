"""Toxic passages by maximum-scoring segments over word log-odds.

A word counts by the prefix of it (or the whole word) that most surely marks
toxic documents, so that inflected and compounded insults count like their
stem. The value of a prefix is its log-odds between toxic and clean documents
under a Dirichlet prior, less its uncertainty; any other word costs a little.
One linear scan finds every maximal segment of positive total. Extreme-value
statistics say how many segments of that total a clean text of that length
would hold by chance; the surprise of all significant segments is summed and
turned into a probability by a logistic curve fitted on documents that did
not shape the word values.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are looked up besides whole words.
PREFIXES = range(3, 10)
#: Cost of a word that marks nothing.
GAP = 0.5
#: Weight of the prior, in documents.
PRIOR = 10.0
#: Standard errors by which a stem's log-odds must exceed 0.
SURE = 3.0
#: A text is called toxic from this score on.
THRESHOLD = 0.3


def _stems(word: str) -> list[str]:
    return [word[:n] for n in PREFIXES if n < len(word)] + [word + "."]


def segments(values: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, total), in linear time."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, nearest one with a lower sum before
    for at in np.flatnonzero(values > 0).tolist():
        start, end, low, high = at, at + 1, float(sums[at]), float(sums[at + 1])
        while True:
            back = len(found) - 1
            while back >= 0 and found[back][2] >= low:
                back = found[back][4]
            if back < 0 or found[back][3] >= high:
                break
            start, low = found[back][0], found[back][2]
            del found[back:]
        found.append((start, end, low, high, back))
    return [(start, end, high - low) for start, end, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Values of word beginnings and whole words (these end in a dot), and the fitted calibration."""

    values: dict[str, float]
    decay: float = 1.0
    slope: float = 1.0
    offset: float = -4.0
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def _value(self, word: str) -> float:
        value = self._known.get(word)
        if value is None:
            if len(self._known) > 500_000:
                self._known.clear()
            value = self._known[word] = max((self.values.get(s, -GAP) for s in _stems(word)), default=-GAP)
        return value

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """Significant segments as (first character, end, surprise in nats)."""
        places = list(WORD.finditer(text.lower()))
        values = np.array([self._value(m[0]) for m in places])
        chance = math.log(max(1, len(places)))
        rated = ((a, b, self.decay * total - chance) for a, b, total in segments(values))
        return [(places[a].start(), places[b - 1].end(), x) for a, b, x in rated if x > 0]

    def read(self, text: str) -> np.ndarray:
        """The value of each word."""
        words = WORD.findall(text.lower())
        return np.fromiter(map(self._value, words), float, len(words))

    def evidence(self, values: np.ndarray) -> float:
        """Summed surprise of the significant segments, on a logarithmic scale."""
        chance = math.log(max(1, len(values)))
        return math.log1p(sum(max(0.0, self.decay * total - chance) for _, _, total in segments(values)))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.offset + self.slope * self.evidence(self.read(text or ""))))))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class that hold a stem, summed within the task."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
            words = set(WORD.findall((text.as_py() or "").lower()))
            counts[toxic.as_py()].update({s for w in words for s in _stems(w)})
    stems = [*(counts[0].keys() | counts[1].keys())]
    for at in range(0, len(stems), 50_000):
        part = stems[at : at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.string()), *(pa.array([c[s] for s in part], pa.int64()) for c in counts)], names=["stem", "clean", "toxic"]
        )


def _decay(values: np.ndarray) -> float:
    """The rate at which chance segments of a clean text thin out with their total: the positive root of mean(exp(rate * value)) = 1."""
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if np.exp(np.minimum(middle * values, 600)).mean() < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton steps, with targets drawn in and a weak prior so that separable classes stay finite."""
    target = np.where(toxic == 1, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((toxic == 0).sum() + 2))
    design, weights, prior = np.stack([x, np.ones_like(x)], 1), np.array([0.5, -2.0]), np.array([1.0, -4.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slopes = design.T @ (target - p) - 0.1 * (weights - prior)
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slopes)
        weights = weights + step / max(1.0, np.abs(step).max())
    return max(0.05, float(weights[0])), float(weights[1])


def fold(doc_id: str = "doc_id") -> F.Column:
    """One of four folds of the documents; number 2 is held out from learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 4


def fit(documents: DataFrame, labels: DataFrame, sample: int = 20_000, stems: int = 50_000) -> ToxicityModel:
    """Learn from labelled documents outside the held-out fold.

    At most `sample` labelled documents are used, the same ones for the same
    ids, and the `stems` surest stems. Two folds give the word values, the
    third fits the calibration. Labels without id or value are left out; an
    id labelled twice counts as toxic if either says so. Without labels, no
    word has a value and every text scores low.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.where(fold() != 2).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    totals = {r["toxic"]: r["count"] for r in chosen.where(fold() != 3).groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return ToxicityModel({})
    prior = F.lit(PRIOR) * (F.col("toxic") + F.col("clean")) / (bad + good)
    odds = lambda n, total: F.log((n + prior) / (total + PRIOR - n))
    sure = (
        rows.where(fold() != 3).select("text", "toxic").mapInArrow(_counted, "stem string, clean bigint, toxic bigint")
        .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 1")
        .select("stem", (odds(F.col("toxic"), bad) - odds(F.col("clean"), good)).alias("odds"),
                F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("error"))
        .where(f"odds > {SURE} * error").orderBy(F.desc(F.col("odds") / F.col("error")), "stem").limit(stems)
    )
    model = ToxicityModel({r["stem"]: r["odds"] - r["error"] for r in sure.collect()})
    if not model.values:
        return model

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [model.read(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(values, pa.list_(pa.float64()))], names=["toxic", "values"])

    seen = [(r["toxic"], np.array(r["values"])) for r in rows.where(fold() == 3).select("text", "toxic").mapInArrow(read, "toxic int, values array<double>").toLocalIterator()]
    clean = np.concatenate([v for toxic, v in seen if not toxic] + [[float(np.median(list(model.values.values()))), -GAP]])
    model.decay = _decay(clean)
    model.slope, model.offset = _logistic(np.array([model.evidence(v) for _, v in seen]), np.array([toxic for toxic, _ in seen]))
    return model


def toxicity(model: ToxicityModel) -> F.Column:
    """The probability that `text` is toxic, as a column; null and empty texts get the score of a text without evidence."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score("text")


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from THRESHOLD on) for every row.

    Only the text decides a score. A row without doc_id is scored and not
    held out; repeated rows get equal scores; other columns are ignored.
    """
    scored = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), toxicity(fit(documents, labels)).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(fold() == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
