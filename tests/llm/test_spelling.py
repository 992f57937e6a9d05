"""Spelling variants, held against a comparison of all words. All words are made up for the tests."""

import random
from collections import Counter

from vulnlake.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def made_up_words(rng):
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(500)}
    long = "".join(rng.choices("abcdefgh", k=150))
    return sorted(words | {long, long[1:], long[:-1], long[:70] + "x" + long[71:], long[:80] + long[81:], "z" * 99, "z" * 100, "z" * 101})


def test_near_words_equal_all_comparisons(spark):
    words = made_up_words(random.Random(1))
    got = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_variants_take_the_most_frequent_neighbour(spark):
    rng = random.Random(4)
    counts = {w: rng.choice((1, 2, 2, 3, 25, 40, 400)) for w in made_up_words(rng) if len(w) > 3}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("abc", 1)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int"), min_letters=4).collect()
    kept = {w: n for w, n in counts.items() if n > 1}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    first = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 10 * kept[w] else None for w, v in first.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    assert Counter(map(tuple, got)) == Counter((w, form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items())
    assert sum(v is not None for v in form.values()) > 20 and any(root(w) != (form[w] or w) for w in kept)


def test_words_of_documents(spark):
    rows = [(1, "Straße ÉTÉ-Abcdefg abcdefgh1ABCDEFG"), (2, None), (3, ""), (1, "x" * 100000)]
    words = spelling.document_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(r.word for r in words.collect()) == Counter({"abcdefg": 2, "abcdefgh": 1, "x" * 100000: 1})
    assert spelling.spelling_variants(words.limit(0)).count() == 0
