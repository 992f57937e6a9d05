"""Leaked benchmark passages and byte-pair tokens, on rows made up for the tests."""

import os
import random
from itertools import combinations

import numpy as np
import pytest

from vulnlake.llm import bpe, decontaminate

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_finds_items_with_replaced_words_and_leaves_others(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=5))
    items = [[word() for _ in range(n)] for n in (13, 30, 60, 4)]
    bench = [(k, " ".join(w)) for k, w in enumerate(items)] + [(0, " ".join(items[0])), (8, None), (9, "")]
    noise = lambda n: [word() for _ in range(n)]
    changed = [w if k % 6 else word() for k, w in enumerate(items[1])]
    rows = [
        (1, " ".join(noise(50) + items[0] + noise(9)), {0}),
        (2, ", ".join(noise(5) + changed).upper(), {1}),
        (3, " ".join(items[2][30:]), {2}),
        (4, " ".join(noise(20) + items[2][:12] + noise(20)), set()),
        (5, " ".join(noise(3000)), set()), (6, None, set()), (7, "", set()), (8, "?!", set()),
        (9, " ".join(w if k % 2 else word() for k, w in enumerate(items[2])), set()),
        (10, " ".join(items[0] + noise(2000) + items[1] + items[1]), {0, 1}),
    ]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t, _ in rows], "doc_id long, text string, id int, words string")
    found = decontaminate.leaked_passages(docs, spark.createDataFrame(bench, "item_id long, text string"))
    pairs = [(r.doc_id, r.item_id) for r in found.collect()]
    assert sorted(pairs) == sorted((i, k) for i, _, want in rows for k in want)
    clean = decontaminate.drop_leaked(docs, spark.createDataFrame(bench, "item_id long, text string"))
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, _, want in rows if not want}


def test_finds_items_of_few_words_when_asked(spark):
    docs = spark.createDataFrame([(1, "x One two, three y"), (2, "one two other three"), (3, "three"), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(3, "one two three"), (1, "three"), (0, "")], "item_id long, text string")
    found = lambda **asked: {(r.doc_id, r.item_id) for r in decontaminate.leaked_passages(docs, bench, **asked).collect()}
    assert found() == set() and found(least_words=3) == {(1, 3)}
    assert found(least_words=1) == {(1, 3), (1, 1), (2, 1), (3, 1)}


def test_finds_short_items_whichever_words_are_replaced(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=6))
    items = {n: [word() for _ in range(n)] for n in (5, 8, 10, 15)}
    rows = [(n, " ".join([word(), *(word() if k in gone else w for k, w in enumerate(item)), word()]))
            for n, item in items.items() for gone in [(), *combinations(range(n), n // 5)]]
    # Random characters, made up for the test.
    han = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n))
    items[20], items[6] = [han(20)], [han(6)]
    rows += [(20, han(30) + items[20][0][:9] + han(2) + items[20][0][11:] + han(30)), (6, han(8) + items[6][0] + han(8)), (0, han(500))]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaked_passages(docs, bench).collect()}
    assert found == {(k, n) for k, (n, _) in enumerate(rows) if n}


def made_up_texts():
    rng = random.Random(4)
    letters = "abcdethnins'stßéÉΣ 's12 ́!?-. \x1c\n漢字😀"
    texts = ["", " \n", "a", "<|endoftext|> x<|startoftext|>y", "It's WE'RE ''s", "a" * 5000, "ab'" * 2000, "é" * 3000, "é" * 1500]
    for n in (10, 100, 3000):
        texts += ["".join(rng.choices(letters, k=n)) for _ in range(20)]
    texts += ["".join(rng.choices(kind, k=n)) for kind in ("theinonationer", "abc'sret12", "漢字é😀xyz", "!?'-.s") for n in (513, 1500, 9000)]
    return texts + ["x" * 700 + "<|endoftext|>" * 60 + "the" * 400]


def test_tree_concatenation_equals_the_library():
    encoder = bpe.TreeEncoder(TOKENIZER)
    for text in made_up_texts():
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        ids, decoded = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == encoder.tokenizer.decode(want, skip_special_tokens=False)


def test_encodes_every_row(spark):
    rows = [(1, "The CAT", 0), (2, None, 0), (2, "", 0), (3, "cat " * 9, 0)]
    got = bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string, decoded int"), TOKENIZER).collect()
    assert [(r.doc_id, len(r.token_ids) // 4, r.decoded) for r in got] == [
        (1, 2, "the</w> cat</w>"), (2, 0, ""), (2, 0, ""), (3, 9, " ".join(["cat</w>"] * 9))]


@pytest.mark.parametrize("job", [bpe.encode_documents, lambda d, _: decontaminate.leaked_passages(d, d.selectExpr("doc_id item_id", "text"))])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
