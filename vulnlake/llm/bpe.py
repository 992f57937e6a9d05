"""Byte-pair encoding and decoding of documents by tree concatenation.

White space always separates tokens, so each piece between white space is encoded by itself
and remembered. A long piece without white space is cut into halves until they are short,
the halves are encoded in parallel, and neighbours are joined up the tree: a window around
the join is encoded anew, and grows until its tokens agree with both sides. This is exact: a
sequence of byte-pair tokens is the encoding of its text if each two neighbours are, and
after the agreement each two neighbours come from one encoding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from vulnlake.llm.common import read_table

#: Characters of a piece that are encoded at once; longer pieces are halved.
LEAF = 512
#: Characters on each side of a join that its first window covers, and tokens that must agree.
WINDOW, AGREE = 32, 3
#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Characters of decoded text after which a worker hands on its rows.
FLUSH = 8_000_000

Token = tuple[int, int, int]


class TreeEncoder:
    """Encodes and decodes with a tokenizer file whose tokens never span ASCII white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, tuple[bytes, str]] = {}

    def _tokens(self, texts: list[str]) -> list[list[Token]]:
        return [[(a, b, i) for i, (a, b) in zip(e.ids, e.offsets)] for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def tree(self, text: str) -> list[int]:
        """Token ids of one text, however long it is."""
        cuts = [0, len(text)]
        while cuts[1] > LEAF:
            cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
        parts = [[(a + x, a + y, i) for x, y, i in part] for a, part in zip(cuts, self._tokens([text[a:b] for a, b in zip(cuts, cuts[1:])]))]
        while len(parts) > 1:
            parts = [self._join(text, parts[k], parts[k + 1], cuts[k], cuts[k + 1], cuts[k + 2]) for k in range(0, len(parts), 2)]
            cuts = cuts[::2]
        return [i for _, _, i in parts[0]]

    def _join(self, text: str, left: list[Token], right: list[Token], start: int, cut: int, end: int) -> list[Token]:
        reach = WINDOW
        while True:
            a, b = max(start, cut - reach), min(end, cut + reach)
            a = max((x for x, _, _ in left if x <= a), default=start) if a > start else start
            middle = [(a + x, a + y, i) for x, y, i in self._tokens([text[a:b]])[0]]
            head = 0 if a == start else self._meet(left, middle, a, cut, False)
            tail = len(middle) if b == end else self._meet(right, middle, cut, b, True)
            if head is not None and tail is not None:
                before = [] if a == start else left[:left.index(middle[head])]
                after = [] if b == end else right[right.index(middle[tail]):]
                return before + middle[head:tail] + after
            reach *= 2

    @staticmethod
    def _meet(side: list[Token], middle: list[Token], low: int, high: int, last: bool) -> int | None:
        """Where ``AGREE`` tokens in a row are the same in a side and the window; none may touch its ends."""
        rows = {side[k:k + AGREE][0]: side[k:k + AGREE] for k in range(len(side) - AGREE + 1) if low <= side[k][0] < high}
        places = [k for k in range(1, len(middle) - AGREE) if low <= middle[k][0] < middle[k + AGREE - 1][1] <= high
                  and len({x for x, _, _ in middle[k - 1:k + AGREE + 1]}) == AGREE + 2 and rows.get(middle[k]) == middle[k:k + AGREE]]
        return (places[-1] if last else places[0]) if places else None

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """The token ids of a text as little-endian unsigned 32-bit integers, and the text they decode to."""
        pieces = (text or "").encode("utf-8", "surrogatepass").split()
        missing = [p for p in dict.fromkeys(pieces) if p not in self.known]
        if missing:
            if len(self.known) > REMEMBERED:
                self.known, missing = {}, list(dict.fromkeys(pieces))
            words = [p.decode("utf-8", "replace") for p in missing]
            short = iter(self.tokenizer.encode_batch_fast([w for w in words if len(w) <= LEAF], add_special_tokens=False))
            for piece, word in zip(missing, words):
                ids = next(short).ids if len(word) <= LEAF else self.tree(word)
                self.known[piece] = np.array(ids, "<u4").tobytes(), self.tokenizer.decode(ids, skip_special_tokens=False)
        found = [self.known[p] for p in pieces]
        return b"".join([ids for ids, _ in found]), " ".join([words for ids, words in found if ids])


def encode_documents(docs: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode and decode each row of ``docs`` (``doc_id, text``) with a tokenizer file.

    Returns ``doc_id``, ``token_ids`` (binary: little-endian unsigned 32-bit integers, without
    added special tokens) and ``decoded`` (the tokens' text, which keeps special tokens), after the
    columns named in ``keep``. A null or empty text has no tokens. Repeated rows are each encoded.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        encoder = TreeEncoder(tokenizer_path)
        for rows in batches:
            made, held, start = [], 0, 0
            for end, text in enumerate(rows["text"], 1):
                made.append(encoder.encode(text))
                held += len(made[-1][1])
                if held > FLUSH or end == len(rows):
                    ids, decoded = zip(*made)
                    yield rows.drop(columns="text").iloc[start:end].assign(token_ids=ids, decoded=decoded)
                    made, held, start = [], 0, end

    rows = docs.select(F.col("doc_id").cast("long"), *keep, F.col("text").cast("string"))
    return rows.mapInPandas(encode, StructType([*rows.drop("text").schema, StructField("token_ids", BinaryType()), StructField("decoded", StringType())]))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode the whole ``documents`` table and return token counts and digests.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
