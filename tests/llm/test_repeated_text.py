"""Suffix arrays and the removal of repeated text, on made-up strings."""

import random

import pytest

from vulnlake.llm import repeated_text
from vulnlake.llm.suffix_array import common_prefixes, suffix_array


def test_suffix_array_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(1500):
        kinds = rng.choice((1, 2, 3, 200))
        text = bytes(rng.randrange(kinds) for _ in range(rng.randrange(50)))
        array = suffix_array(text)
        assert suffix_array(list(text)) == array
        assert array == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(text, array)
        for a, b in zip(array, array[1:]):
            n = shared[b]
            assert text[a:a + n] == text[b:b + n] and text[a + n:a + n + 1] != text[b + n:b + n + 1]


def plain_removal(rows, window):
    """Marks each window that was seen before, in order of id."""
    seen, result = set(), {}
    for doc_id, data in sorted({(i, (t or "").encode()) for i, t in rows}, key=lambda r: r[0]):
        gone = bytearray(len(data))
        for k in range(len(data) - window + 1):
            piece = data[k:k + window]
            if piece in seen:
                gone[k:k + window] = b"\1" * window
            seen.add(piece)
        runs = [r for r in "".join(map(str, gone)).split("0") if r]
        result[doc_id] = len(data), sum(gone), len(runs), bytes(b for b, g in zip(data, gone) if not g)
    return result


@pytest.mark.parametrize("window", [100, 12])
def test_removal_equals_brute_force(spark, window):
    rng = random.Random(window)
    prose = lambda n: " ".join("".join(rng.choices("abcdeñ", k=rng.randrange(1, 9))) for _ in range(n))
    passages = [prose(rng.choice((3, 20, 60))) for _ in range(8)]
    texts = [None, "", "a" * 50, "a" * 700, "ab" * 300, "b" + "ab" * 200, passages[0], "x" * 99 + passages[3], "no\n" * 90]
    for _ in range(50):
        parts = [rng.choice(passages) if rng.random() < 0.5 else prose(rng.choice((1, 9, 40))) for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice(("", " ")).join(parts))
    texts += [t.replace("a", "e", 1) for t in texts[20:40]] + texts[30:45]
    ids = rng.sample(range(-100, 5000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows + rows[:30:3]], "doc_id long, text string, version string, id int").repartition(5)
    got = repeated_text.remove_repeats(docs, window).collect()
    want = plain_removal(rows, window)
    assert len(got) == len(rows) + 10
    for r in got:
        assert (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) == want[r.doc_id]


def test_a_phrase_in_very_many_texts_is_not_sorted_at_once(spark, monkeypatch):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    short, long = letters(70), letters(130)
    rows = [(k, letters(90) + (long if k % 3 else short) + letters(90)) for k in range(9000)]
    sort = repeated_text.shared_windows

    def limited(texts, window):
        assert sum(map(len, texts)) < 500_000
        return sort(texts, window)

    monkeypatch.setattr(repeated_text, "shared_windows", limited)
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = plain_removal(rows, 100)
    assert len(got) == len(rows) and all(bytes(r.kept) == want[r.doc_id][3] for r in got)


@pytest.mark.parametrize("window", [100, 12])
def test_halved_stretches_give_the_same_result(spark, monkeypatch, window):
    monkeypatch.setattr(repeated_text, "COMMON", 3)
    test_removal_equals_brute_force(spark, window)


def test_missing_ids_come_last_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(None, "q" * 30 + "r" * 100), (5, "r" * 100)], "doc_id long, text string")
    assert {r.doc_id: len(r.kept) for r in repeated_text.remove_repeats(docs).collect()} == {None: 30, 5: 100}
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0
