"""Packing documents into sequences of a fixed number of tokens by swap-based local search.

Documents are encoded, ended by an end token and, only if they are longer than a sequence, cut.
Every piece starts in a sequence of its own. Then underfull sequences exchange pieces: the
fullest one takes a piece, swaps one for one, two for one or one for two, always so that the
sum of squared fills grows, until it is full or no exchange helps. Others empty and vanish.
Tasks search in bounded groups of sequences; what is still underfull then meets in fewer groups.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.byte_tokens import byte_encoder
from vulnlake.llm.common import read_table, stored

#: Tokens that a sequence holds.
CAPACITY = 2048
#: Pieces that one task searches through.
GROUP_PIECES = 100_000
#: Token bytes after which a worker hands on its rows.
FLUSH = 8_000_000


class _Levels:
    """Things kept by a size from 1 to ``capacity``, with a bit per size in use, also in reverse."""

    def __init__(self, capacity: int):
        self.capacity, self.bits, self.mirror = capacity, 0, 0
        self.at: list[dict[int, None]] = [{} for _ in range(capacity + 1)]

    def add(self, size: int, thing: int) -> None:
        if not self.at[size]:
            self.bits |= 1 << size
            self.mirror |= 1 << (self.capacity - size)
        self.at[size][thing] = None

    def remove(self, size: int, thing: int) -> None:
        del self.at[size][thing]
        if not self.at[size]:
            self.bits ^= 1 << size
            self.mirror ^= 1 << (self.capacity - size)

    def largest(self, limit: int) -> int:
        """The largest size in use up to a limit, or -1."""
        return (self.bits & ((2 << limit) - 1)).bit_length() - 1

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two sizes in use that sum to a total."""
        found = self.bits & (self.mirror >> (self.capacity - total))
        while found:
            size = found.bit_length() - 1
            if 2 * size != total or len(self.at[size]) > 1:
                return size, total - size
            found ^= 1 << size
        return None


def swap_search(lengths: list[int], homes: list[int], capacity: int = CAPACITY) -> list[int]:
    """Improve a packing: ``homes[i]`` names the bin of piece ``i``; returns the new homes.

    Bins are settled from the fullest down. All partners of an exchange are at most as full as
    the bin that gains, so each exchange increases the sum of squared fills.
    """
    homes = list(homes)
    held: dict[int, set[int]] = {}
    fill: dict[int, int] = {}
    for piece, home in enumerate(homes):
        held.setdefault(home, set()).add(piece)
        fill[home] = fill.get(home, 0) + lengths[piece]
    bins, pieces = _Levels(capacity), _Levels(capacity)
    for home, size in fill.items():
        bins.add(size, home)
    for piece, size in enumerate(lengths):
        pieces.add(size, piece)

    def resize(home: int, by: int) -> None:
        bins.remove(fill[home], home)
        fill[home] += by
        if fill[home]:
            bins.add(fill[home], home)

    while bins.bits:
        top = next(iter(bins.at[bins.bits.bit_length() - 1]))
        bins.remove(fill[top], top)
        for piece in held[top]:
            pieces.remove(lengths[piece], piece)
        while fill[top] < capacity and pieces.bits:
            change = _exchange(held[top], lengths, capacity - fill[top], pieces, homes, fill)
            if change is None:
                break
            given, taken = change
            partner = homes[taken[0]]
            for piece in taken:
                pieces.remove(lengths[piece], piece)
                held[homes[piece]].discard(piece)
                resize(homes[piece], -lengths[piece])
                homes[piece] = top
            if given:
                back = sum(lengths[piece] for piece in given)
                if fill[partner]:
                    resize(partner, back)
                else:
                    fill[partner] = back
                    bins.add(back, partner)
            for piece in given:
                pieces.add(lengths[piece], piece)
                held[top].discard(piece)
                held[partner].add(piece)
                homes[piece] = partner
            held[top].update(taken)
            fill[top] += sum(lengths[piece] for piece in taken) - sum(lengths[piece] for piece in given)
    return homes


def _exchange(own: set[int], lengths: list[int], gap: int, pieces: _Levels, homes: list[int],
              fill: dict[int, int]) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    """What a bin gives and takes to close as much of its gap as one exchange can."""
    def any_of(size: int) -> int:
        return next(iter(pieces.at[size]))

    best, change = 0, None
    distinct = list({lengths[piece]: piece for piece in sorted(own)}.values())
    ordered = sorted(own)
    offers = [()] + [(piece,) for piece in distinct]
    offers += [(a, b) for k, a in enumerate(ordered) for b in ordered[k + 1:]] if len(ordered) <= 8 else []
    for given in offers:
        back = sum(lengths[piece] for piece in given)
        size = pieces.largest(back + gap)
        if size - back > best:
            best, change = size - back, (given, (any_of(size),))
            if best == gap:
                return change
    for given in offers[:len(distinct) + 1]:
        back = sum(lengths[piece] for piece in given)
        sizes = pieces.pair(back + gap)
        if sizes is None:
            continue
        first = any_of(sizes[0])
        second = any_of(sizes[1]) if sizes[0] != sizes[1] else list(pieces.at[sizes[0]])[1]
        if not given or homes[first] == homes[second]:
            return given, (first, second)
        for one, two in ((first, second), (second, first)):
            # The partner that gets the piece back must not grow, or squares could shrink.
            if back <= lengths[one]:
                return given, (one, two)
    return change


def token_pieces(docs: DataFrame, tokenizer_path: str, end_token: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Encode each row of ``docs`` (``doc_id, text``) and cut what is longer than a sequence.

    Returns ``doc_id, piece, start, length, token_ids`` (binary: little-endian unsigned 32-bit
    integers). Pieces count from 0; all but the first hold ``capacity`` tokens. The strings of
    special tokens become those tokens. A null text is empty and has its end token only.
    Repeated rows each give their own pieces; an empty table gives none.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, made, size = byte_encoder(tokenizer_path, True), [], 0
        end = end_token.to_bytes(4, "little")
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = encoder.encode(text or "").tobytes() + end
                count = len(ids) // 4
                cuts = [0, *range(count % capacity or capacity, count + 1, capacity)] if count > capacity else [0, count]
                made += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                size += len(ids)
                if size > FLUSH:
                    yield pd.DataFrame(made, columns=columns)
                    made, size = [], 0
        yield pd.DataFrame(made, columns=columns)

    columns = ["doc_id", "piece", "start", "length", "token_ids"]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInPandas(encode, "doc_id long, piece int, start long, length long, token_ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Put pieces (``length`` from 1 to ``capacity``, and any other columns) into few sequences.

    Adds ``sequence_id`` and ``offset``, the piece's place in its sequence, without gaps. Rounds of
    :func:`swap_search` end when one group held all underfull sequences, or when a round saves
    less than one sequence in a thousand. An empty table gives an empty result.
    """
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "fill": F.lit(0).cast("long")}).schema

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="group").sort_values("sequence_id", kind="stable", ignore_index=True)
        rows["sequence_id"] = swap_search(rows["length"].tolist(), rows["sequence_id"].tolist(), capacity)
        lengths = rows.groupby("sequence_id")["length"]
        rows["offset"] = lengths.cumsum() - rows["length"]
        rows["fill"] = lengths.transform("sum")
        return rows[schema.names]

    start = stored(pieces, "pieces").withColumns({
        "sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "fill": F.col("length").cast("long")})
    done, underfull = start.where(F.col("fill") >= capacity), start.where(F.col("fill") < capacity)
    count, before = underfull.agg(F.count("*"), F.countDistinct("sequence_id")).first()
    while count:
        groups = -(-count // group_pieces)
        group = F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("group")
        packed = stored(underfull.select("*", group).groupBy("group").applyInPandas(search, schema), "packed")
        underfull = packed.where(F.col("fill") < capacity)
        count, after, all_after = packed.agg(
            F.count_if(F.col("fill") < capacity), F.countDistinct(F.when(F.col("fill") < capacity, F.col("sequence_id"))),
            F.countDistinct("sequence_id")).first()
        if groups == 1 or before - all_after < before / 1000:
            done = done.union(packed)
            break
        done, before = done.union(packed.where(F.col("fill") >= capacity)), after
    return done.drop("fill")


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2,048 tokens.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), path)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
