"""BPE encoding and decoding that encodes repeated content once.

Texts are split into content-defined chunks, so that passages shared by
documents give equal chunks wherever they stand. A chunk's tokens are kept
and reused; only the joins between chunks are encoded again, from a place in
the left chunk to one in the right chunk where the text provably separates
tokens and where both chunks begin a token. The window widens until both
ends agree, so the ids equal those of the text encoded at once.
"""

from __future__ import annotations

import hashlib
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paytrail.llm.bpe import Codec, char_start, codec
from paytrail.llm.chunking import boundaries
from paytrail.llm.text import blocks, raw_bytes

SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
#: Chunk sizes in bytes: least, normal and most.
SIZES = (256, 2048, 16384)


class ChunkEncoder:
    """Encodes texts chunk by chunk, keeping chunks seen and their tokens in up to `memory` bytes."""

    #: Bytes that a kept chunk takes besides its text and ids.
    OVERHEAD = 400

    def __init__(self, own: Codec, memory: int) -> None:
        self.own, self.memory, self.held = own, memory, 0
        self.seen: OrderedDict[bytes, np.ndarray] = OrderedDict()
        self.reused = 0

    def _chunk(self, piece: bytes) -> np.ndarray:
        ids = self.seen.get(piece)
        if ids is not None:
            self.reused += 1
            self.seen.move_to_end(piece)
            return ids
        ids = self._plain(piece)
        self.seen[piece] = ids
        self.held += len(piece) + ids.nbytes + self.OVERHEAD
        while self.held > self.memory:
            old, dropped = self.seen.popitem(last=False)
            self.held -= len(old) + dropped.nbytes + self.OVERHEAD
        return ids

    def _plain(self, piece: bytes) -> np.ndarray:
        return np.array(self.own.encode(piece.decode()), "<u4")

    def _agreed(self, data: bytes, base: int, starts: np.ndarray, tokens: range) -> int | None:
        """The first of `tokens` that begins where the text may be cut."""
        return next((i for i in tokens if self.own.is_cut(data, base + int(starts[i]))), None)

    def encode(self, data: bytes, ends: list[int]) -> np.ndarray:
        """Token ids of a text whose chunks end at `ends`.

        A join that finds no place to end in the next chunk stays open until
        a later chunk has one, so that no stretch is encoded more than twice.
        """
        parts: list[np.ndarray] = []
        at, begin, starts = 0, 0, np.zeros(1, np.int64)  # the last part's tokens begin at begin + starts
        window = None  # where the open join begins
        for end in ends:
            ids = self._chunk(data[at:end])
            places = self.own.starts(ids)
            if window is None and not self.own.is_cut(data, at):
                left = self._agreed(data, begin, starts, range(len(starts) - 2, -1, -1)) or 0
                window = begin + int(starts[left])
                parts[-1] = parts[-1][:left]
            if window is not None:
                right = self._agreed(data, at, places, range(len(places) - 1))
                if right is None and end < len(data):
                    at = end
                    continue
                right = len(ids) if right is None else right
                parts.append(self._plain(data[window : at + int(places[right])]))
                ids, window = ids[right:], None
                at += int(places[right])
                places = places[right:] - places[right]
            parts.append(ids)
            at, begin, starts = end, at, places
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def encode_documents(documents: DataFrame, tokenizer: str, memory: int = 1 << 25) -> DataFrame:
    """Token ids of each document's whole text and the text decoded from them, as SHA-256 digests.

    `tokenizer` is the path of a byte-level BPE .json file on every machine.
    Ids are digested as little-endian unsigned 32-bit integers, decoded texts
    as UTF-8. No special tokens are added; special strings inside a text are
    encoded as the token they stand for. A null text counts as empty. Repeated
    rows give repeated results, null ids are kept, other columns are ignored.
    `memory` bounds the chunks and tokens that a task keeps for reuse; chunks
    that were dropped are encoded again, which never changes a result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        encoder = ChunkEncoder(own, memory)
        for batch in batches:
            for block in blocks(batch):
                raw, rows = raw_bytes(block.column("text"))
                counts, digests, decoded = [], [], []
                for row, ends in enumerate(boundaries(raw, rows, *SIZES)):
                    begin = int(rows[row])
                    data = raw[begin : int(rows[row + 1])].tobytes()
                    cuts = dict.fromkeys(char_start(data, end - begin) for end in ends)
                    ids = encoder.encode(data, list(cuts))
                    counts.append(len(ids))
                    digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                    decoded.append(hashlib.sha256(own.decode(ids.tolist())).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(encode, SCHEMA)
