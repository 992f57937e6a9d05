"""Token alignment, held against a plain version of its rules. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vulnlake.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "  two  spaces ", "tab\t x \n\n  y", "<|endoftext|> <s> </s>", "▁lost", "naïve déjà 漢字 😀", "nul\x00 \x1c  z　 q", "aaaa" * 700,
             "end \n"]


def plain_groups(text, a, b):
    """Ids of both tokenizers, cut where tokens of both end."""
    if not text:
        return []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    letters = {a.id_to_token(i): i for i in ids_a.ids}
    raw_a = [alignment.byte_encoder(PATHS[0], False).bytes_of[letters[t]] for t in ids_a.tokens]
    raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum([len(r) for r in raw_a]), np.cumsum([len(r) for r in raw_b])
    groups, start = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(tuple([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((ids_a.ids, ends_a), (ids_b, ends_b))))
        start = end
    return groups


def test_alignment_equals_the_plain_version(spark):
    rng = random.Random(8)
    words = ["the", "unbelievable", "Straße", "x1y2,", "\n", "supercali", "ing.", "=====", "été"]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(5, texts[12], "x")] * 2 + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string")  # a column name that the index uses
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    groups = [plain_groups(t, a, b) for _, t, _ in rows]
    links = [Counter((x, y) for ga, gb in g for x in ga for y in gb) for g in groups]
    held = Counter(pair for row in links for pair in row)
    most = {x: max(n for (z, _), n in held.items() if z == x) for x, _ in held}
    text = [";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in g) for g in groups]
    want = Counter((i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), row.total(), sum(n for p, n in row.items() if held[p] == most[p[0]]),
                    sum(n * held[p] for p, n in row.items()), t and hashlib.sha256(t.encode()).hexdigest()) for (i, _, _), g, row, t in zip(rows, groups, links, text))
    assert Counter(map(tuple, alignment.align_tokenizers(docs, *PATHS).collect())) == want
    assert Counter(map(tuple, alignment.aligned_groups(docs, *PATHS).collect())) == Counter((i, t) for (i, _, _), t in zip(rows, text))
    assert alignment.align_tokenizers(docs.limit(0), *PATHS).count() == 0


def test_bitmaps_come_back():
    rng = np.random.default_rng(3)
    sets = [np.sort(rng.choice(alignment.BLOCK_DOCS, n, replace=False)).astype("<u2") for n in (0, 1, alignment.DENSE - 1, alignment.DENSE, 50000)]
    maps = [alignment._bitmap(s) for s in sets]
    assert max(map(len, maps)) == alignment.BLOCK_DOCS // 8
    places, owner = alignment._places(maps)
    assert all((places[owner == k] == s).all() for k, s in enumerate(sets))
