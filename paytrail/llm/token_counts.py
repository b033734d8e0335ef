"""Token counts of whole documents, also of texts too long to encode in one piece.

A long text is encoded in overlapping chunks. Each chunk's tokens carry their
byte offsets; two neighbours are spliced at a byte where both begin a token
and where the text provably separates tokens (`Codec.is_cut`). When an
overlap holds no such place it is widened, back to the last splice if need
be, so the count always equals that of the text encoded at once. Memory is
bounded by the chunk, not by the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paytrail.llm.bpe import Codec, char_start, codec

SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, n_chunks int"


def _common_cut(own: Codec, data: bytes, left: np.ndarray, right: np.ndarray) -> int | None:
    """The last byte at which both token sequences begin a token and the text may be cut."""
    shared = np.intersect1d(left[:-1], right[:-1], assume_unique=True)
    return next((int(at) for at in shared[::-1] if at > right[0] and own.is_cut(data, int(at))), None)


def spliced_tokens(own: Codec, text: str, chunk: int, overlap: int) -> Iterator[list[int]]:
    """Token ids of `text`, in pieces, from chunks of `chunk` bytes that overlap by `overlap` bytes or more."""
    data = text.encode()
    begin, end = 0, char_start(data, min(chunk, len(data)))
    held = own.encode(data[:end].decode())
    while end < len(data):
        width, cut = overlap, None
        left = begin + own.starts(held)
        upto = char_start(data, min(end + chunk, len(data)))
        while True:
            start = char_start(data, max(begin, end - width))
            following = own.encode(data[start:upto].decode())
            if start == begin:
                break
            right = start + own.starts(following)
            cut = _common_cut(own, data, left, right)
            if cut is not None:
                break
            width *= 4
        if cut is not None:
            yield held[: int(np.searchsorted(left, cut))]
            following = following[int(np.searchsorted(right, cut)) :]
            begin = cut
        held, end = following, upto
    yield held


def count_tokens(
    documents: DataFrame, tokenizer: str, limit: int = 512, chunk: int = 1 << 16, overlap: int = 256
) -> DataFrame:
    """Bytes and tokens of each document's whole text.

    `tokenizer` is the path of a byte-level BPE .json file on every machine.
    Counts are without added special tokens; special strings inside a text
    count as the one token they stand for. A null text counts as empty: no
    bytes, no tokens. Repeated rows are counted each, null ids are kept, and
    other columns are ignored. `chunk` and `overlap` are in bytes and never
    change a count; the overlap must exceed the longest special string.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            sizes, tokens, chunks = [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                size = len(text.encode())
                lengths = [len(x) for x in spliced_tokens(own, text, chunk, overlap)] if size > chunk else [len(own.encode(text))]
                sizes.append(size)
                tokens.append(sum(lengths))
                chunks.append(len(lengths))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_()), pa.array(chunks, pa.int32())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "n_chunks"],
            )

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(count, SCHEMA)
