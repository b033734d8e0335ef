"""Content-defined chunk boundaries by a normalised gear hash.

A boundary depends only on the bytes just before it, so an insertion moves
the boundaries near it and leaves the others on the same content. Before a
chunk reaches its normal size a stricter test applies, beyond it a looser
one, which draws chunk sizes towards the normal size.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

#: Bytes that the hash looks back on.
REACH = 16

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def gear(raw: np.ndarray) -> np.ndarray:
    """Gear hash of the REACH bytes up to each position: sum of value(byte k back) * 4^k, by doubling."""
    h = _GEAR[raw]
    back = 1
    while back < REACH:
        h[back:] = h[back:] + (h[:-back] << np.uint32(2 * back))
        back *= 2
    return h


def boundaries(raw: np.ndarray, rows: np.ndarray, least: int, normal: int, most: int) -> list[list[int]]:
    """Chunk ends within each text; text i is raw[rows[i]:rows[i + 1]].

    `least` must be REACH or more, so that a text's boundaries never depend
    on the text before it. Every text ends with a boundary; empty ones have
    none.
    """
    if least < REACH:
        raise ValueError(f"chunks need at least {REACH} bytes")
    top = gear(raw) >> np.uint32(8)
    bits = max(1, normal.bit_length() - 1)
    loose = np.flatnonzero(top & np.uint32((1 << max(1, bits - 2)) - 1) == 0) + 1
    strict = (loose[top[loose - 1] & np.uint32((1 << (bits + 2)) - 1) == 0]).tolist()
    loose = loose.tolist()
    found = []
    for start, stop in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        ends, at = [], start
        while at < stop:
            i = bisect_left(strict, at + least)
            end = strict[i] if i < len(strict) else stop
            if end >= at + normal:
                i = bisect_left(loose, at + normal)
                end = min(loose[i] if i < len(loose) else stop, at + most)
            at = min(end, stop)
            ends.append(at)
        found.append(ends)
    return found
