"""Alignment of two tokenizers over a corpus: which of their tokens stand for the same text.

A document's tokens are cut into groups wherever a token of each tokenizer ends at the same
byte; all pairs inside a group are linked. An inverted index keeps, for each pair of tokens and
block of documents, compressed bitmaps of the documents that hold it: one bitmap per binary
digit of how often a document does. Merged and counted, they say in how many documents of the
corpus a pair is linked; the postings then carry these scores back to each document.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vulnlake.llm.byte_tokens import byte_encoder
from vulnlake.llm.common import read_table, stored

#: Documents that one block of bitmaps can number, and linked pairs after which it closes earlier.
BLOCK_DOCS, BLOCK_PAIRS = 1 << 16, 4_000_000
#: From this many documents on, a bitmap has a bit per document of its block, not a list of numbers.
DENSE = 4096
#: Links from which on a group's pairs are counted by distinct token, not listed.
LARGE_GROUP = 4096

#: One row per document (``pair_a`` is null) or per bitmap.
_INDEX = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("pair_a", pa.int32()),
    ("pair_b", pa.int32()), ("digit", pa.int32()), ("holders", pa.int64()), ("bitmap", pa.binary())])
_INDEX_DDL = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pair_a int, pair_b int, digit int, holders long, bitmap binary")


class Alignment:
    """One text's tokens ``a`` and ``b``, each with the number of its group, which count from 0."""

    def __init__(self, a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray):
        self.a, self.b = a, b
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        self.group_a, self.group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        self.size_a, self.size_b = np.bincount(self.group_a, minlength=len(both)), np.bincount(self.group_b, minlength=len(both))
        self.n_links = int(self.size_a @ self.size_b)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Linked pairs, token A in the bits from 40 on and B from 16 on, and how often each is linked."""
        a, b = self.a.astype("<u8") << np.uint64(40), self.b.astype("<u8") << np.uint64(16)
        start_b = np.cumsum(self.size_b) - self.size_b
        large = self.size_a * self.size_b >= LARGE_GROUP
        partners = np.where(large, 0, self.size_b)[self.group_a]
        first = np.cumsum(partners) - partners
        other = np.arange(partners.sum()) + np.repeat(start_b[self.group_a] - first, partners)
        keys, times = [np.repeat(a, partners) | b[other]], [np.ones(len(other), "<i8")]
        for group in np.flatnonzero(large):
            (some_a, n_a), (some_b, n_b) = (np.unique(x[g == group], return_counts=True) for x, g in ((a, self.group_a), (b, self.group_b)))
            keys.append((some_a[:, None] | some_b).ravel())
            times.append((n_a[:, None] * n_b).ravel())
        return np.concatenate(keys), np.concatenate(times)


class Aligner:
    """Aligns a byte-level tokenizer file (A) with a SentencePiece model (B) on one text after another."""

    def __init__(self, path_a: str, path_b: str):
        self.a = byte_encoder(path_a, False)
        self.b = SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_a = np.array([len(self.a.bytes_of.get(i, b"")) for i in range(max(self.a.bytes_of) + 1)])
        self.length_b = np.array([len(b) for b in self.bytes_b])
        # Each id as text with what can follow it: a token of its group, or the group's other half or end.
        self.text_a, self.text_b = (np.array([[f"{i}," for i in range(n)], [f"{i}{end}" for i in range(n)]], object)
                                    for n, end in ((len(self.length_a), "|"), (len(pieces), ";")))

    def align(self, text: str | None) -> Alignment | None:
        """Align a whole text; nothing if it is empty or a tokenizer doesn't give its bytes back."""
        if not text:
            return None
        a, b, raw = self.a.encode(" " + text), self.b.encode(text), (" " + text).encode("utf-8", "replace")
        ends_a = np.cumsum(self.length_a[a])
        if ends_a[-1] != len(raw) or b"".join([self.bytes_b[i] for i in b]) != raw:
            return None
        b = np.array(b)
        return Alignment(a, ends_a, b, np.cumsum(self.length_b[b]))

    def groups(self, found: Alignment | None) -> str:
        """The groups as text: ids of A and B, as in ``a1,a2|b1;a3|b2,b3``."""
        if found is None:
            return ""
        texts = np.empty(len(found.a) + len(found.b), object)
        last_a, last_b = (np.r_[g[1:] != g[:-1], True].astype(int) for g in (found.group_a, found.group_b))
        texts[np.arange(len(found.a)) + (np.cumsum(found.size_b) - found.size_b)[found.group_a]] = self.text_a[last_a, found.a]
        texts[np.arange(len(found.b)) + np.cumsum(found.size_a)[found.group_b]] = self.text_b[last_b, found.b]
        return "".join(texts.tolist())[:-1]


@functools.lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def aligned_groups(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The groups of each row of ``docs`` (``doc_id, text``) as text: ``a1,a2|b1;a3|b2,b3``.

    ``path_a`` is a byte-level ``tokenizers`` file, ``path_b`` a SentencePiece model that puts a
    space before a text. A text that is null or empty, or whose bytes a tokenizer loses, has ''.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for rows in batches:
            groups = [aligner.groups(aligner.align(text)) for text in rows["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(groups, pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, "doc_id long, groups string")


def _bitmap(places: np.ndarray) -> bytes:
    if len(places) < DENSE:
        return places.tobytes()
    bits = np.zeros(BLOCK_DOCS, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def _places(bitmaps: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The documents of all bitmaps in a row, and for each the number of its bitmap."""
    lists = [np.flatnonzero(np.unpackbits(np.frombuffer(b, "u1"))).astype("<u2").tobytes() if len(b) == BLOCK_DOCS // 8 else b for b in bitmaps]
    return np.frombuffer(b"".join(lists), "<u2"), np.repeat(np.arange(len(lists)), [len(b) // 2 for b in lists])


def _postings(block: int, keys: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The bitmaps of a block, from keys that hold token A, token B and the document's place."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    times, keys = np.add.reduceat(times[order], starts), keys[starts]
    digit = 0
    while len(keys):
        held = (times >> digit) & 1 == 1
        pairs, places = keys[held] >> 16, (keys[held] & 0xFFFF).astype("<u2")
        if len(pairs):
            starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
            # A document counts in the lowest digit that it has, so it counts once per pair.
            lowest = (times[held] & ((1 << digit) - 1)) == 0
            made = {"block": np.full(len(starts), block), "pair_a": (pairs[starts] >> 24).astype("i4"), "pair_b": (pairs[starts] & 0xFFFFFF).astype("i4"),
                    "digit": np.full(len(starts), digit, "i4"), "holders": np.add.reduceat(lowest.astype("i8"), starts),
                    "bitmap": [_bitmap(places[a:b]) for a, b in zip(starts, [*starts[1:], len(places)])]}
            yield _batch(made, len(starts))
        digit += 1
        keys, times = keys[times >> digit > 0], times[times >> digit > 0]


def _batch(columns: dict, size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _INDEX], schema=_INDEX)


def pair_index(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align each row of ``docs`` once and build the inverted index of linked pairs.

    Rows are documents with their counts, or bitmaps of the documents that link ``pair_a`` with
    ``pair_b``: a document is in the bitmap of ``digit`` d if bit d of its number of links is set.
    ``holders`` sums to the number of documents per pair. Blocks hold a bounded number of pairs.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner = _aligner(path_a, path_b)
        block = TaskContext.get().partitionId() << 32
        made, keys, times, size = [], [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            names = ["place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
            yield _batch({"block": np.full(len(made), block)} | dict(zip(names, zip(*made))), len(made))
            if keys:
                yield from _postings(block, np.concatenate(keys), np.concatenate(times))

        for rows in batches:
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                found = aligner.align(text)
                if found is None:
                    made.append((len(made), doc_id, 0, 0, 0, 0, ""))
                else:
                    pairs, counts = found.links()
                    keys.append(pairs | np.uint64(len(made)))
                    times.append(counts)
                    size += len(pairs)
                    digest = hashlib.sha256(aligner.groups(found).encode()).hexdigest()
                    made.append((len(made), doc_id, len(found.a), len(found.b), len(found.size_a), found.n_links, digest))
                if size >= BLOCK_PAIRS or len(made) == BLOCK_DOCS:
                    yield from close()
                    block, made, keys, times, size = block + 1, [], [], [], 0
        if made:
            yield from close()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(build, _INDEX_DDL)


def pair_scores(index: DataFrame) -> DataFrame:
    """For each linked pair of token ids ``n_docs``, how many documents link it, and ``is_best``.

    ``is_best`` is 1 if no other pair with the same ``pair_a`` is in more documents.
    """
    counts = index.where("pair_a is not null").groupBy("pair_a", "pair_b").agg(F.sum("holders").alias("n_docs"))
    most = counts.groupBy("pair_a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "pair_a").select("pair_a", "pair_b", "n_docs", (F.col("n_docs") == F.col("most")).cast("long").alias("is_best"))


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align each row of ``docs`` (``doc_id, text``) and rate its links by the whole corpus.

    Returns ``doc_id``, the numbers of tokens, groups and links, ``n_best`` (links to the partner
    that most documents share), ``count_sum`` (documents per linked pair, summed over links) and
    the digest of :func:`aligned_groups`, '' without tokens. Texts that are null, empty or not
    given back by a tokenizer have zeros. Repeated rows count as documents of their own.
    """
    index = stored(pair_index(docs, path_a, path_b), "pair-index")

    def score(rows: pa.Table) -> pa.Table:
        places, owner = _places(rows["bitmap"].to_pylist())
        links = np.left_shift(1, rows["digit"].to_numpy().astype("i8"))
        best, total = np.zeros(BLOCK_DOCS, "i8"), np.zeros(BLOCK_DOCS, "i8")
        np.add.at(best, places, (links * rows["is_best"].to_numpy())[owner])
        np.add.at(total, places, (links * rows["n_docs"].to_numpy())[owner])
        held = np.flatnonzero(total)
        return pa.table({"block": np.full(len(held), rows["block"][0].as_py()), "place": held.astype("i4"), "n_best": best[held], "count_sum": total[held]})

    postings = index.where("pair_a is not null").select("block", "pair_a", "pair_b", "digit", "bitmap")
    rated = postings.join(pair_scores(index), ["pair_a", "pair_b"]).drop("pair_a", "pair_b")
    scores = rated.groupBy("block").applyInArrow(score, "block long, place int, n_best long, count_sum long")
    return index.where("pair_a is null").join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level with a SentencePiece tokenizer on the whole ``documents`` table.

    Their files, ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, are in the folder that
    ``TOKENIZER_DIR`` names unless another is given.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
