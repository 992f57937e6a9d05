"""Packing, held against the tokenizer library and an exhaustive search. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from vulnlake.llm import packing
from vulnlake.llm.byte_tokens import ByteEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "\n\n a", "a<|endoftext|>b <|endoftext|>  c", "it's  12é x　\x1cy\x85 ", "word " * 3000, "x" * 20000, "漢字かな" * 900,
             " " * 60000 + "end", "<0x41>\x00\t| ▁ 😀👩‍👧"]


def fewest(lengths, capacity):
    """The fewest bins for a few lengths, by trying all places for each."""
    best = len(lengths)

    def place(rest, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + rest[0] <= capacity:
                place(rest[1:], bins[:k] + [bins[k] + rest[0]] + bins[k + 1:])
        place(rest[1:], bins + [rest[0]])
    place(sorted(lengths, reverse=True), [])
    return best


def test_search_comes_close_to_the_fewest_bins():
    rng = random.Random(5)
    extra = 0
    for _ in range(150):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        homes = packing.swap_search(lengths, list(range(len(lengths))), 20)
        fill = {h: sum(n for n, g in zip(lengths, homes) if g == h) for h in homes}
        assert max(fill.values(), default=0) <= 20
        extra += len(fill) - fewest(lengths, 20)
    assert extra <= 15
    lengths = [int(min(2047, rng.lognormvariate(6.4, 0.8))) + 1 for _ in range(5000)]
    assert len(set(packing.swap_search(lengths, list(range(5000)), 2048))) <= -(-sum(lengths) // 2048) + 3


def test_encoder_equals_the_library():
    for special in (True, False):
        plain, own = Tokenizer.from_file(PATH), ByteEncoder(PATH, special)
        plain.encode_special_tokens = not special
        for text in ODD_TEXTS[1:]:
            assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_pieces_and_their_places(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + [" ".join(rng.choices(["one", "two", "Grün", "b,c"], k=rng.randint(1, 1500))) for _ in range(150)]
    rows = [(k, t, 7) for k, t in enumerate(texts)] + [(3, texts[3], 7), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")  # a column name that the result uses
    pieces = packing.token_pieces(docs, PATH)
    tokenizer = Tokenizer.from_file(PATH)
    want = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t, _ in rows}
    for group_pieces in (packing.GROUP_PIECES, 40):
        got = packing.pack(pieces, group_pieces=group_pieces).collect()
        assert len(got) == sum(-(-len(want[i]) // 2048) for i, _, _ in rows)
        ends = {}
        for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends.get(r.sequence_id, 0) and r.length <= 2048 and (r.piece == 0 or r.length == 2048)
            assert zlib.crc32(r.token_ids) == zlib.crc32(want[r.doc_id][r.start:r.start + r.length].tobytes())
            ends[r.sequence_id] = r.offset + r.length
        assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(ends.values()) // 2048) + 3
    assert packing.pack(packing.token_pieces(docs.limit(0), PATH)).count() == 0
