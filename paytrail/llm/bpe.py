"""Byte-level BPE from a tokenizer's .json file, with places where a text may be cut.

The vocabulary, the special tokens and the merge order all come from the
file. Encoding runs on tiktoken, which gives the same ids as the tokenizers
library for such files and is several times faster.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: How byte-level BPE splits a text before merging (the published pattern of this kind of tokenizer).
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Two characters between which SPLIT always starts a new match: white space
#: after anything else, and a mark, digit or space after a letter. No
#: alternative of the pattern spans such a pair, and none looks back.
_CUT = regex.compile(r"\S\s|\p{L}[\s\p{P}\p{N}]")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such vocabularies: printable bytes for themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes as the tokenizers library does without added special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kind = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        letters = _byte_letters()
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in specials}
        self._specials = [s.encode() for s in specials]
        self._encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=specials)
        self.lengths = np.zeros(self._encoding.n_vocab, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in specials.items())]:
            self.lengths[i] = len(token)

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all")

    def encode_plain(self, text: str) -> list[int]:
        """Token ids when special strings inside the text are ordinary text."""
        return self._encoding.encode_ordinary(text)

    def decode(self, ids: list[int]) -> bytes:
        return self._encoding.decode_bytes(ids)

    def starts(self, ids: list[int] | np.ndarray) -> np.ndarray:
        """Byte at which each token begins, and where the last one ends."""
        return np.concatenate([[0], np.cumsum(self.lengths[np.asarray(ids, np.int64)])])

    def is_cut(self, data: bytes, at: int) -> bool:
        """Whether the text's tokens never span byte `at`, so that both sides can be encoded apart."""
        if at <= 0 or at >= len(data):
            return True
        if data[at] & 0xC0 == 0x80:
            return False
        around = data[max(0, at - 4) : at].decode("utf-8", "ignore")[-1:] + data[at : at + 4].decode("utf-8", "ignore")[:1]
        if not _CUT.fullmatch(around):
            return False
        for special in self._specials:
            found = data.find(special, max(0, at - len(special) + 1), at + len(special) - 1)
            if found != -1 and found < at:
                return False
        return True


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec for each process and file."""
    return Codec(path)


def char_start(data: bytes, at: int) -> int:
    """The first byte of the character that holds byte `at`."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at
