"""Secrets in documents: known forms, and random strings that a tokenizer cannot compress.

Words of a language fall into few tokens of a vocabulary learnt on text,
random characters into many. A string of mixed characters with few characters
for each token is reported, unless it is a digest or an identifier of known
form. In a path or an address, where readable parts surround it, the parts
that together have too many tokens for their length are looked for.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paytrail.llm.bpe import Codec, codec
from paytrail.llm.toxicity import segments

SCHEMA = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_random bigint"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words one of which every assignment holds.
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")

#: Strings of 20 characters or more that may be random.
LEAST_LENGTH = 20
LONG = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
#: At least two of: a digit, a capital after a small letter, a small letter after a digit.
MIXED = re.compile(r"(?=.*\d)(?=.*[A-Za-z])|[a-z][A-Z].*[a-z][A-Z]")
#: Digests (32 to 128 hexadecimal digits of the usual lengths) and UUIDs.
DIGEST = (
    r"(?i:[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?![A-Za-z0-9])"
)
#: A small, capital or capitalised word, or a number.
WORD = r"(?:[A-Z]?[a-z]+|[A-Z]+|\d+)"
#: Digests, UUIDs, and names made of words joined by marks.
KNOWN = re.compile(rf"{DIGEST}|[-_=/+]*{WORD}(?:[-_=/+]+{WORD})*[-_=/+]*")
#: Parts of a string, each with the marks after it; digests and UUIDs are one part.
PART = re.compile(rf"(?:({DIGEST})|([A-Za-z0-9]+))[-_=/+]*")
#: Fewer characters for each token than this are not language.
LEAST_RATIO = 2.2

Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """(start, kind, end) of passwords and tokens assigned to a name, access keys and long hexadecimal strings."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found)


def _is_random(string: str, own: Codec, ratio: float) -> bool:
    return bool(MIXED.search(string)) and not KNOWN.fullmatch(string) and len(string) < ratio * len(own.encode(string))


def _random_parts(string: str, own: Codec, ratio: float) -> Iterator[tuple[int, int]]:
    """(start, end) of neighbouring parts of a string that are random together, though the whole is not."""
    parts = list(PART.finditer(string))
    # A part counts for as much as its tokens exceed what its length allows; digests and UUIDs only separate.
    excess = np.array([ratio * len(own.encode(p[2] or "")) - len(p[0]) for p in parts])
    for first, last, _ in segments(excess):
        start, end = parts[first].start(), max(parts[last - 1].end(1), parts[last - 1].end(2))
        if end - start >= LEAST_LENGTH and _is_random(string[start:end], own, ratio):
            yield start, end


def random_spans(text: str, own: Codec, ratio: float = LEAST_RATIO) -> list[Span]:
    """(start, kind, end) of strings with few characters for each token, also where they are part of a longer one."""
    found = []
    for m in LONG.finditer(text):
        if _is_random(m[0], own, ratio):
            found.append((m.start(), 3, m.end()))
        elif MIXED.search(m[0]) and not KNOWN.fullmatch(m[0]):
            found += [(m.start() + start, 3, m.start() + end) for start, end in _random_parts(m[0], own, ratio)]
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Secrets of each document's whole text, as spans of code points.

    `spans` lists kind:start:end by start; `base_sha256` digests those of the
    three plain kinds. Random strings inside another finding are not listed
    again. `tokenizer` is the path of a byte-level BPE .json file on every
    machine. A null text counts as empty: no spans. Repeated rows and rows
    without doc_id are scanned like others; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                base = base_spans(text)
                more = [s for s in random_spans(text, own) if not any(b[0] < s[2] and s[0] < b[2] for b in base)]
                kinds = [kind for _, kind, _ in base]
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(sorted(base + more)), len(more)))
            columns = [list(c) for c in zip(*rows, strict=True)] or [[] for _ in range(6)]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], names=[c.split()[0] for c in SCHEMA.split(", ")]
            )

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(scan, SCHEMA)
