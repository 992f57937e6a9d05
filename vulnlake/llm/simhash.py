"""SimHash near-duplicates, searched with vantage-point trees over Hamming space.

A document's fingerprint holds, per bit, the majority among the hashes of its word
shingles; near copies differ in few bits. Distinct fingerprints are split over shards by
their Hamming distance from vantage points, close pairs are found within each shard by a
deeper tree, and linked documents are gathered into groups.

The trees of the first level measure distance on one block of bits each. Of two
fingerprints within ``max_distance`` bits, some block differs in at most
``max_distance // blocks`` bits, so that this smaller radius is enough to decide which
shards a boundary makes overlap. With one block more than ``max_distance`` the radius is
zero and each fingerprint goes to one shard per block, however many shards there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.common import connected_groups, read_table, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
HASH_SEED = 42
#: Fingerprints that a shard should hold, and the most shards that a block is split into.
SHARD_ROWS, MAX_SHARDS = 20_000, 4096
#: Sampled fingerprints per shard from which vantage points and boundaries are chosen.
SAMPLE_PER_SHARD = 16
#: A tree node of at most this many fingerprints is compared directly.
LEAF = 48


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; zero if it has no words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[min(words, len(tokens)) - 1:].tolist())), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, 65536):
        ones += np.unpackbits(hashes[part:part + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for each row of ``docs``; ``fp`` holds the 64 bits as a signed long."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = np.array([fingerprint(t, words) for t in rows["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "fp": made.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(sketch, "doc_id long, fp long")


class VantageTree:
    """Splits points by their distance from vantage points, on the bits of one mask.

    Built from a sample, it names for any point the leaves in which it has to be looked up
    to meet every point within ``radius``: both sides of a node if the boundary is so near.
    """

    def __init__(self, sample: np.ndarray, mask: int, radius: int, depth: int):
        self.mask, self.radius = np.uint64(mask), radius
        self.nodes: dict[int, tuple[np.uint64, int]] = {}
        self._build(np.unique(sample & self.mask), 1, depth)

    def _build(self, points: np.ndarray, node: int, depth: int) -> None:
        if not depth or len(points) < 2:
            return
        vantage = points[len(points) // 2]
        distance = np.bitwise_count(points ^ vantage)
        bound = int(np.sort(distance)[(len(points) - 1) // 2])
        inner = distance <= bound
        if inner.all():
            return
        self.nodes[node] = (vantage, bound)
        self._build(points[inner], 2 * node, depth - 1)
        self._build(points[~inner], 2 * node + 1, depth - 1)

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of ``points`` and the leaf of each; a row comes once per leaf that it needs."""
        rows, leaf, todo = [], [], [(1, np.arange(len(points)))]
        while todo:
            node, at = todo.pop()
            if node not in self.nodes:
                rows.append(at)
                leaf.append(np.full(len(at), node))
                continue
            vantage, bound = self.nodes[node]
            distance = np.bitwise_count((points[at] & self.mask) ^ vantage).astype(np.int64)
            todo.append((2 * node, at[distance <= bound]))
            todo.append((2 * node + 1, at[distance > bound - self.radius]))
        return np.concatenate(rows), np.concatenate(leaf)


def near_links(points: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Pairs of row numbers within ``max_distance`` bits that connect whatever such pairs connect.

    The points are split around vantage points until few are left. A point less than
    ``max_distance`` beyond a boundary is searched on both sides. In a leaf, each point is
    compared with those not yet reached, so that a group of n near copies gives n - 1 pairs.
    """
    todo = [np.arange(len(points))]
    while todo:
        at = todo.pop()
        if len(at) > LEAF:
            distance = np.bitwise_count(points[at] ^ points[at[len(at) // 2]]).astype(np.int64)
            bound = int(np.sort(distance)[len(at) // 2])
            inner, outer = at[distance <= bound], at[distance > bound - max_distance]
            if max(len(inner), len(outer)) <= 0.85 * len(at):
                todo += [inner, outer]
                continue
        rest = at
        reached: list[int] = []
        while len(rest) or reached:
            if reached:
                one = reached.pop()
            else:
                one, rest = int(rest[0]), rest[1:]
            if len(rest):
                close = np.bitwise_count(points[rest] ^ points[one]) <= max_distance
                if close.any():
                    found = rest[close].tolist()
                    rest = rest[~close]
                    reached += found
                    yield from ((one, other) for other in found)


def _block_masks(blocks: int) -> list[int]:
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def close_pairs(points: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a, b`` of ids of fingerprints within ``max_distance`` bits.

    ``points`` has the columns ``id, fp``, each fingerprint once. The pairs connect all
    fingerprints that a chain of such pairs connects; those they imply are left out.
    """
    count = points.count()
    depth = min(MAX_SHARDS, max(1, count // SHARD_ROWS)).bit_length()
    # The sample only places the boundaries; its size is bounded by MAX_SHARDS.
    picked = points.orderBy(F.xxhash64("fp")).limit(SAMPLE_PER_SHARD << depth).select("fp").toPandas()
    sample = picked["fp"].to_numpy(np.int64).view(np.uint64)
    blocks = max_distance + 1
    trees = [VantageTree(sample, mask, max_distance // blocks, depth) for mask in _block_masks(blocks)]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            fps = rows["fp"].to_numpy(np.int64).view(np.uint64)
            for block, tree in enumerate(trees):
                at, leaf = tree.leaves(fps)
                yield pd.DataFrame({"block": block, "leaf": leaf, "id": rows["id"].to_numpy()[at], "fp": rows["fp"].to_numpy()[at]})

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        fps, ids = rows["fp"].to_numpy(np.int64).view(np.uint64), rows["id"].to_numpy()
        mask = np.uint64(_block_masks(blocks)[key[0]])
        links = [link for group in _same_block(fps & mask, max_distance // blocks)
                 for link in ((group[a], group[b]) for a, b in near_links(fps[group], max_distance))]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    return (points.mapInPandas(route, "block int, leaf long, id long, fp long")
            .groupBy("block", "leaf").applyInPandas(search, "a long, b long").distinct())


def _same_block(part: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Row numbers that can be close on a block: all if its radius isn't zero, else those of each value."""
    if radius:
        yield np.arange(len(part))
        return
    order = np.argsort(part, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(group) > 1:
            yield group


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id, text``) whose fingerprints are linked.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that a chain of links of at most ``max_distance`` bits reaches. Null and
    empty texts have the fingerprint zero and are linked like any other. Rows with the same
    fingerprint are represented by one of them during the search. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    points = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("id")).where("id is not null"), "distinct-fingerprints")
    groups = connected_groups(close_pairs(points, max_distance))
    named = points.join(groups, points["id"] == groups["node"], "left").select("fp", F.coalesce("root", "id").alias("component_id"))
    return marked.join(named, "fp", "left").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near copies keeps its smallest ``doc_id``.

    Rows that share a ``doc_id`` stay or go together; exact deduplication removes repeated rows. Rows
    without a ``doc_id`` stay. An empty table stays empty.
    """
    gone = near_duplicates(docs, words, max_distance).where("doc_id <> component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near copies in the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
