"""Language, toxicity and language-model scores, on texts made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest

from vulnlake.llm import language_id, ngram_model, toxicity

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ver", "ung"], "cc": ["ño", "que", "ción", "la"]}


def made_up_prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 2, 3)))) for _ in range(words))


def test_language_is_found_and_others_are_rejected(spark):
    rng = random.Random(1)
    learn = [(made_up_prose(rng, lang, 80), lang, 1) for lang in SYLLABLES for _ in range(60)] + [(None, "aa", 1), ("x", None, 1)]
    models = language_id.learn(spark.createDataFrame(learn, "text string, lang string, gram int"))
    asked = [(k, made_up_prose(rng, lang, 30), lang) for k, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(100, None), (101, ""), (102, "12 !?"), (103, "東京都庁" * 40), (104, "KA LO mi tu!! " * 3000)]
    rows = [(i, t, "x") for i, t, *_ in asked + odd]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, score string"), models).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in asked)
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0, True) for i in (100, 101, 102))
    assert got[103].rejected and got[104].lang_pred == "aa" and all(0 <= r.score <= 1 for r in got.values())


def test_character_model_sums_to_one():
    counts = Counter(g for w in ("abcab", "bcbca") for g in (w[k:k + 3] for k in range(3)))
    models = language_id.LanguageModels({"x": counts}, 3)
    probabilities, weights = language_id.smoothed(counts, 3, 4)
    one = lambda c: probabilities[0].get(c, weights[0][""] / 4)
    two = lambda h, c: probabilities[1].get(h + c) or weights[1].get(h, 1) * one(c)
    assert math.isclose(sum(one(c) for c in "abc?"), 1) and math.isclose(sum(two("b", c) for c in "abc?"), 1)
    assert models.order == 3 and models.languages == ["x"]


def test_toxicity_is_learned_from_documents_and_located(spark):
    rng = random.Random(3)
    fine = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(80)]
    def text(toxic):
        lines = [" ".join(rng.choices(fine, k=8)) for _ in range(rng.choice((1, 4, 12)))]
        if toxic:
            lines[rng.randrange(len(lines))] += rng.choice((" grumbul", " snarkadon", " snarkadella"))
        return ". ".join(lines)
    rows = [(k, text(k % 4 == 0), k % 4 == 0) for k in range(600)]
    docs = spark.createDataFrame([(i, t, 9) for i, t, _ in rows] + [(900, None, 1), (901, "", 1), (902, fine[0] + " snarkadissimo. " + fine[1], 1)],
                                 "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(y), "x") for i, _, y in rows if i < 400] + [(1, None, "x"), (None, 1, "x")], "doc_id long, toxic int, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).collect()}
    assert sum((got[i].score >= 0.5) == y for i, _, y in rows if i >= 400) >= 198
    assert got[900].score == got[901].score < 0.5 and not got[900].offending
    assert [(s.start, s.end) for s in got[902].offending] == [(0, len(fine[0] + " snarkadissimo."))]
    only_clean = toxicity.learn(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, only_clean).where("score >= 0.5").count() == 0


def plain_scores(train, asked, order):
    """Interpolated modified Kneser-Ney over word n-grams, straight from its definition."""
    words = lambda t: [*(t or "").lower().split(), "</s>"]
    def grams(t):
        padded = ["<s>"] * (order - 1) + words(t)
        return [tuple(padded[k:k + order]) for k in range(len(words(t)))]
    seen = Counter(w for t in train for w in words(t))
    whole = {n: Counter(g[order - n:] for t in train for g in grams(t)) for n in range(1, order + 1)}
    counts = {order: whole[order]}
    for n in range(order - 1, 0, -1):
        before = Counter(g[1:] for g in whole[n + 1])
        counts[n] = {g: whole[n][g] if g[0] == "<s>" else k for g, k in before.items()}
    cuts = {n: ngram_model._discounts([sum(c == k for c in counts[n].values()) for k in (1, 2, 3, 4)]) for n in counts}
    after = defaultdict(list)
    for n in counts:
        for g, k in counts[n].items():
            after[g[:-1]].append(k)
    total, size = sum(seen.values()), len(seen)
    def chance(g):
        low = chance(g[1:]) if len(g) > 1 else 1 / (size + 1)
        if g[:-1] not in after:
            return low
        k, cut, others = counts[len(g)].get(g, 0), cuts[len(g)], after[g[:-1]]
        return (k - cut[min(k, 3)] + sum(cut[min(o, 3)] for o in others) * low) / sum(others)
    for t in asked:
        w = words(t)
        yield (len(w), sum(seen[x] > 0 for x in w), sum(math.log10((seen[x] + 0.5) / (total + 0.5 * (size + 1))) for x in w),
               sum(math.log10(chance(g)) for g in grams(t)))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_its_definition(spark, order):
    rng = random.Random(8)
    vocabulary = [f"v{k}" for k in range(60)]
    prose = lambda n: " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=n))
    train = [prose(rng.choice((1, 5, 40))) for _ in range(80)] + [None, "", "V0 v1\tv0 "] + ["rare words stand here once"]
    asked = [prose(9), None, "", "unseen words here v0", "V1 V1 v1", "rare words stand here", prose(3000)]
    model = ngram_model.learn(spark.createDataFrame([(t, 1) for t in train], "text string, owner int"), order)
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(asked)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in ngram_model.score_texts(docs, model).collect()}
    assert model.tokens == sum(len((t or "").split()) + 1 for t in train)
    for k, (n, known, base, score) in enumerate(plain_scores(train, asked, order)):
        assert (got[k].n_tokens, got[k].n_known) == (n, known)
        assert got[k].base_score == pytest.approx(base) and got[k].score == pytest.approx(score)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = ngram_model.learn(docs, 3)
    assert ngram_model.score_texts(docs, model).count() == 0
    assert ngram_model.score_texts(spark.createDataFrame([(1, "a b")], docs.schema), model).first().n_known == 0
    assert toxicity.score_toxicity(docs, toxicity.NoisyOr({}, -1.0)).count() == 0
    labelled = "doc_id long, text string, lang string"
    assert language_id.drop_unidentified(spark.createDataFrame([], labelled)).count() == 0
    unlabelled = spark.createDataFrame([(1, "some words", None), (2, "12 .", None), (3, None, "en")], labelled)
    assert [r.doc_id for r in language_id.drop_unidentified(unlabelled).collect()] == [1]
    without_letters = spark.createDataFrame([(1, "12", "en"), (2, "--", "fr")], labelled)
    assert language_id.drop_unidentified(without_letters).count() == 0
    few = spark.createDataFrame([(k, f"one text {k}", "en") for k in range(3)] + [(9, "un texte", "fr")], labelled)
    assert {r.lang_pred for r in language_id.identify_languages(few, language_id.learn(few)).collect()} == {"en", "fr"}
