"""Byte-level byte-pair encoding of whole texts from a ``tokenizers`` file."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level encoders cut a text into the pieces that they encode one by one.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space in a row from which on the faster library's matcher runs out of stack.
LONG_GAP = re.compile(r"\s{50000}")


def _letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if it can be printed, else one from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteEncoder:
    """Encodes with a byte-level tokenizer file, the same as the ``tokenizers`` library.

    ``special`` says whether the strings of special tokens inside a text become those tokens
    or are plain text. ``tiktoken`` does the work, as it needs a fifth of the time.
    """

    def __init__(self, path: str, special: bool):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters = _letters()
        marked = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in described["model"]["vocab"].items() if token not in marked}
        self.fast = tiktoken.Encoding(path, pat_str=PIECES, special_tokens=marked, mergeable_ranks={b: i for i, b in self.bytes_of.items()})
        self.allowed = set(marked) if special else set()
        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = not special
        self.slow.no_truncation()
        self.slow.no_padding()

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text as unsigned 32-bit integers."""
        if len(text) >= 50_000 and LONG_GAP.search(text):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, "<u4")
        return self.fast.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())


@functools.lru_cache(maxsize=2)
def byte_encoder(path: str, special: bool) -> ByteEncoder:
    """The encoder of a file, loaded once by each worker."""
    return ByteEncoder(path, special)
