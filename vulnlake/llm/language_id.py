"""Language identification with a character model per language.

Each language has an interpolated Kneser-Ney model over characters, counted in Spark. The
models share sorted arrays of n-gram hashes, with one column of log probabilities per
language, so that one search serves all of them. A text gets the language with the lowest
cross-entropy per character, and is rejected if that is far above what texts of the
language and length show, mixed and noisy ones included.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.common import read_table

ORDER = 4
#: Labelled documents per language that the models learn from, on average over samples.
LEARN_DOCS = 2000
#: One of so many sampled documents is kept for calibration.
CALIBRATE_ONE_IN = 5
DISCOUNT = 0.75
#: Deviations above a language's highest known cross-entropy at which a text is rejected.
REJECT_DEVIATIONS = 8.0
#: Characters of evidence that the confidence score stands for.
SCORE_CHARS = 40
_PRIME = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    return np.array([k if chr(k).isalpha() else 32 for k in range(0x110000)], np.uint32)


def letters(text: str | None) -> np.ndarray:
    """Lower-case letters of a text, with one space for all else between, before and after them."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[32], _letters()[codes], [32]]).astype(np.uint32)
    return codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` code points."""
    n = len(codes) - size + 1
    mixed = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        mixed = (mixed ^ codes[k:k + n]) * _PRIME
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _gram_hashes(grams: list[str]) -> np.ndarray:
    if not grams or not grams[0]:
        return np.zeros(len(grams), np.uint64)
    codes = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(grams), -1)
    return np.concatenate([_hashes(row, codes.shape[1]) for row in codes]) if len(codes) < 2 else _column_hashes(codes)


def _column_hashes(codes: np.ndarray) -> np.ndarray:
    mixed = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        mixed = (mixed ^ column) * _PRIME
        mixed ^= mixed >> np.uint64(29)
    return mixed


def smoothed(counts: dict[str, int], order: int, alphabet: int) -> tuple[list[dict[str, float]], list[dict[str, float]]]:
    """Kneser-Ney probabilities and back-off weights of one language, from its highest-order counts.

    Item n - 1 of each list is for n-grams, and for contexts of n - 1 characters. Below the
    highest order, an n-gram counts once per character seen before it.
    """
    by_order = [counts]
    for _ in range(order - 1):
        by_order.insert(0, Counter(gram[1:] for gram in by_order[0]))
    probabilities: list[dict[str, float]] = []
    weights: list[dict[str, float]] = []
    for grams in by_order:
        total, kinds = Counter(), Counter(gram[:-1] for gram in grams)
        for gram, n in grams.items():
            total[gram[:-1]] += n
        weights.append({h: DISCOUNT * kinds[h] / total[h] for h in total})
        lower = probabilities[-1] if probabilities else None
        probabilities.append({g: (n - DISCOUNT) / total[g[:-1]] + weights[-1][g[:-1]] * (lower[g[1:]] if lower else 1 / alphabet)
                              for g, n in grams.items()})
    return probabilities, weights


class LanguageModels:
    """The models of all languages in sorted hash arrays, ready to score texts."""

    def __init__(self, counts: dict[str, dict[str, int]], order: int = ORDER):
        self.languages, self.order = sorted(counts), order
        if not counts:
            return
        alphabet = len({c for grams in counts.values() for g in grams for c in g}) + 1
        models = [smoothed(counts[name], order, alphabet) for name in self.languages]
        self.floor = -np.log(alphabet)
        self.grams, self.contexts = [], []
        values: dict[str, np.ndarray] = {}
        for n in range(order):
            weight = self._table(sorted({h for _, w in models for h in w[n]}), lambda h: [w[n].get(h, 1.0) for _, w in models])
            names = sorted({g for p, _ in models for g in p[n]})
            def row(g: str) -> list[float]:
                below = values[g[1:]] if n else [1 / alphabet] * len(models)
                return [p[n].get(g) or w[n].get(g[:-1], 1.0) * b for (p, w), b in zip(models, below)]
            values = {g: row(g) for g in names}
            self.contexts.append(weight)
            self.grams.append(self._table(names, values.__getitem__))
        self.usual = np.zeros((len(self.languages), 3))

    @staticmethod
    def _table(names: list[str], row) -> tuple[np.ndarray, np.ndarray]:
        keys = _gram_hashes(names)
        order = np.argsort(keys)
        return keys[order], np.log(np.array([row(g) for g in names], np.float32))[order]

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(keys, wanted)
        at[at == len(keys)] = 0
        return at, keys[at] == wanted

    def cross_entropy(self, text: str | None) -> tuple[np.ndarray, int]:
        """Nats per character in each language, and the number of characters; none if no letter."""
        codes = letters(text)
        if len(codes) < 2 or not self.languages:
            return np.zeros(len(self.languages)), max(0, len(codes) - 1)
        codes = np.concatenate([np.full(self.order - 2, 32, np.uint32), codes]) if self.order > 2 else codes
        total = np.zeros(len(self.languages))
        ends = np.arange(self.order - 1, len(codes))
        for n in range(self.order, 0, -1):
            at, seen = self._find(self.grams[n - 1][0], _hashes(codes, n)[ends - n + 1])
            total += self.grams[n - 1][1][at[seen]].sum(axis=0, dtype=np.float64)
            ends = ends[~seen]
            if not len(ends):
                break
            before = _hashes(codes, n - 1)[ends - n + 1] if n > 1 else np.zeros(len(ends), np.uint64)
            at, seen = self._find(self.contexts[n - 1][0], before)
            total += self.contexts[n - 1][1][at[seen]].sum(axis=0, dtype=np.float64)
        length = len(codes) - self.order + 1
        return -(total + len(ends) * self.floor) / length, length

    def calibrate(self, texts: list[tuple[str, str]]) -> None:
        """Learn how far texts of each language stray from its usual cross-entropy, by length."""
        for k, name in enumerate(self.languages):
            seen = [(e[k], n) for e, n in (self.cross_entropy(t) for lang, t in texts if lang == name) if n]
            if seen:
                entropy, length = np.array(seen).T
                away = (entropy - np.median(entropy)) ** 2
                self.usual[k] = entropy.max(), np.median(away), np.median(away * length)
            else:
                self.usual[k] = np.inf, 0, 0

    def identify(self, text: str | None) -> tuple[str, float, float, bool]:
        """Language, confidence from 0 to 1, nats per character, and whether it is rejected."""
        entropy, length = self.cross_entropy(text)
        if not length:
            return "und", 0.0, 0.0, True
        if not self.languages:
            return "und", 0.0, 0.0, False
        best = int(entropy.argmin())
        odds = np.exp((entropy[best] - entropy) * min(length, SCORE_CHARS))
        highest, between, within = self.usual[best]
        limit = highest + REJECT_DEVIATIONS * np.sqrt(between + within / length)
        return self.languages[best], float(1 / odds.sum()), float(entropy[best]), bool(entropy[best] > limit)


def learn(labelled: DataFrame, learn_docs: int = LEARN_DOCS, order: int = ORDER) -> LanguageModels:
    """Fit the models to the rows of ``labelled`` (``text, lang``) that have both.

    About ``learn_docs`` whole documents per language are used, picked by the hash of their text; their
    n-grams are counted in Spark. What reaches the driver is bounded by that number. A tenth or so of
    them calibrate the rejection; a language that would have none left to learn from isn't calibrated
    and never rejects. Without any labelled text, or an empty table, the models know no language.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModels({}, order)
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, learn_docs / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    picked = rows.where(place < share[F.col("lang")]).withColumn("check", F.pmod(F.hash("text"), F.lit(CALIBRATE_ONE_IN)) == 0)
    unlearned = [r.lang for r in picked.groupBy("lang").agg(F.min("check").alias("all")).where("all").collect()]
    picked = picked.withColumn("check", F.col("check") & ~F.col("lang").isin(unlearned))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                line = " " * (order - 2) + letters(text).tobytes().decode("utf-32-le", "surrogatepass")
                found.setdefault(lang, Counter()).update(line[k:k + order] for k in range(len(line) - order + 1))
        for lang, grams in found.items():
            if not grams:
                continue
            yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})

    grams = picked.where("not check").select("text", "lang").mapInPandas(count, "lang string, gram string, n long")
    counts: dict[str, dict[str, int]] = {}
    for lang, gram, n in grams.groupBy("lang", "gram").agg(F.sum("n")).toPandas().itertuples(index=False):
        counts.setdefault(lang, {})[gram] = int(n)
    models = LanguageModels(counts, order)
    models.calibrate([(r.lang, r.text) for r in picked.where("check").select("lang", "text").toLocalIterator()])
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of each row of ``docs`` (``doc_id, text``) from its whole text.

    Returns ``doc_id, lang_pred, score, cross_entropy, rejected``. A null text, or one without a
    letter, is ``und`` with score 0 and rejected. If the models know no language, other texts are
    ``und`` too, but not rejected. Other columns are ignored, and equal texts get
    equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)  # its size is bounded by learn_docs

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = pd.DataFrame([shared.value.identify(t) for t in rows["text"]], columns=["lang_pred", "score", "cross_entropy", "rejected"])
            yield made.assign(doc_id=rows["doc_id"].to_numpy())

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        predict, "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text, lang``) whose text is in one of their languages.

    Where no row has a language, all texts with letters stay.
    """
    gone = identify_languages(docs, learn(docs)).where("rejected").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of the whole ``documents`` table; a third of it is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify_languages(docs, learn(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
