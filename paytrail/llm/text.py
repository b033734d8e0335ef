"""Words of whole Arrow columns of text, as numpy arrays.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.
Words are found and hashed for a block of texts at once, without a Python
object per word: hashes come from prefix sums of a polynomial modulo 2^64, so
that the hash of any run of bytes (or of words) is one subtraction and one
product. Equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in blocks of about this many bytes (a longer text is a block of its own).
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i up to size."""
    inverse = pow(base, -1, 1 << 64)
    up, down = np.full(size + 1, base, np.uint64), np.full(size + 1, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each pair, the same wherever the run stands."""
    up, down = _powers(base, 1 << max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of a block of texts: byte ranges in `raw`, hashes, and for each text its first word."""

    raw: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def runs(self, starts: np.ndarray, ends: np.ndarray, second: bool = False) -> np.ndarray:
        """A hash of words[start:end] for each pair; `second` gives another one, for 128 bits in all."""
        return _run_hashes(self.hashes, starts, ends, _BASES[1 if second else 0])

    def windows(self, size: int) -> np.ndarray:
        """A hash of each run of `size` words, by its first word; runs may cross from one text into the next."""
        at = np.arange(max(0, len(self.hashes) - size + 1))
        return self.runs(at, at + size)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and where each begins (null: empty)."""
    data = pc.fill_null(texts.cast(pa.large_binary()), b"")
    rows = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    body = data.buffers()[2]
    raw = np.frombuffer(body, np.uint8)[rows[0] : rows[-1]] if body is not None and body.size else np.zeros(0, np.uint8)
    return raw, rows - rows[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a block of texts; with `lower`, A to Z count as a to z."""
    raw, rows = raw_bytes(texts)
    if lower:
        raw = _LOWER[raw]
    inside = ~_SPACE[raw]
    before, after = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = rows[(rows > 0) & (rows < len(raw))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = _run_hashes(_BYTE_VALUES[raw], starts, ends, _BASES[0])
    return Words(raw, rows, starts, ends, hashes, np.searchsorted(starts, rows))


def blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about BLOCK_BYTES, at least one row each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop
