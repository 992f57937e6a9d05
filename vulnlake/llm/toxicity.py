"""Toxicity by multiple-instance learning.

Only documents are labelled, but single sentences make them toxic. A sentence's score is a
logistic function of its words, and a document's score is the noisy-or of its sentences: the
chance that at least one is toxic. The weights are fitted to the documents' labels through
the noisy-or, after which the sentence scores tell where the offence is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.common import Known, read_table

#: Labelled documents that the model learns from at most.
LEARN_DOCS = 20_000
#: Words and word beginnings that the model weighs: those that tell most about the label.
VOCABULARY = 1000
#: Letters of the word beginnings, which serve languages that inflect their words.
BEGINNINGS = (4, 5, 6)
#: Documents that a word or beginning must occur in to be weighed.
LEAST_DOCS = 5
PENALTY, STEPS, RATE = 1e-4, 400, 0.1
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"[^\W\d_]+")


def sentences(text: str | None) -> list[tuple[int, int]]:
    """Where each sentence of a text starts and ends."""
    return [m.span() for m in _SENTENCE.finditer(text or "")]


def traits(word: str) -> list[str]:
    """What is weighed of a word: itself and its beginnings, marked by a hyphen."""
    return [word, *[word[:n] + "-" for n in BEGINNINGS if len(word) >= n]]


class NoisyOr:
    """Weights of words and their beginnings, and a bias; scores sentences and documents."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def of_words(self) -> Known:
        """The weight of any word."""
        return Known(lambda word: sum(self.weights.get(t, 0.0) for t in traits(word)))

    def score(self, text: str | None, weight: Known) -> tuple[float, list[tuple[int, int, float]]]:
        """The chance that a text is toxic, and the sentences that are toxic more likely than not."""
        clean, found, text = 0.0, [], text or ""
        spans = sentences(text) or [(0, 0)]
        for start, end in spans:
            words = set(_WORD.findall(text[start:end].lower()))
            logit = self.bias + sum(map(weight.__getitem__, words))
            clean -= np.logaddexp(0.0, logit) if logit > -30 else 0.0
            if logit >= 0:
                found.append((start, end, float(1 / (1 + np.exp(-logit)))))
        return float(-np.expm1(clean)), found


def fit(bags: list[list[list[int]]], labels: np.ndarray, words: int) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the labels' likelihood under the noisy-or.

    ``bags`` holds, per document, the numbers of the weighed words in each of its sentences.
    """
    spot = [(d, s) for d, bag in enumerate(bags) for s in range(len(bag))]
    doc = np.array([d for d, _ in spot])
    row = np.repeat(np.arange(len(spot)), [len(bags[d][s]) for d, s in spot])
    column = np.array([w for d, s in spot for w in bags[d][s]], np.int64)
    weights, bias = np.zeros(words), -4.0
    first, second = np.zeros(words + 1), np.zeros(words + 1)
    for step in range(1, STEPS + 1):
        logit = bias + np.bincount(row, weights[column], len(spot))
        chance = 1 / (1 + np.exp(-logit))
        clean = np.bincount(doc, -np.logaddexp(0, logit), len(bags))
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        pull = np.where(labels == 1, np.exp(clean) / toxic, -1.0)[doc] * chance / len(bags)
        slope = np.append(np.bincount(column, pull[row], words) - PENALTY * weights, pull.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        move = RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    return weights, float(bias)


def learn(docs: DataFrame, labels: DataFrame, learn_docs: int = LEARN_DOCS) -> NoisyOr:
    """Fit the model to ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    At most ``learn_docs`` labelled documents are used, picked by the hash of their id. Executors
    cut them into sentences of known words; only word numbers reach the driver.
    """
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = F.broadcast(marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(learn_docs))  # bounded by learn_docs
    texts = docs.select("doc_id", "text").join(picked, "doc_id").select("text", F.col("toxic").cast("int"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {0: Counter(), 1: Counter()}
        for rows in batches:
            for text, toxic in zip(rows["text"], rows["toxic"]):
                found[int(toxic == 1)].update({"", *(t for w in set(_WORD.findall((text or "").lower())) for t in traits(w))})
        words = list(found[0] | found[1])
        if not words:
            return
        yield pd.DataFrame({"word": words, "clean": [found[0][w] for w in words], "toxic": [found[1][w] for w in words]})

    seen = texts.mapInPandas(count, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    every = seen.where("word = ''").first()
    if every is None or not every.clean or not every.toxic:
        share = (every.toxic + 1) / (every.toxic + every.clean + 2) if every else 0.5
        return NoisyOr({}, float(np.log(share / (1 - share))))
    # The chi-square statistic of word and label, without its constant factors.
    both = F.col("clean") + F.col("toxic")
    tells = F.pow(F.col("toxic") * every.clean - F.col("clean") * every.toxic, 2) / (both * (every.clean + every.toxic + 1 - both))
    names = [r.word for r in seen.where((both >= LEAST_DOCS) & (F.col("word") != "")).orderBy(tells.desc(), "word").limit(VOCABULARY).collect()]
    number = {w: k for k, w in enumerate(names)}

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = Known(lambda word: [number[t] for t in traits(word) if t in number])
        for rows in batches:
            bags = [[[k for w in set(_WORD.findall(text[a:b].lower())) for k in numbers[w]] for a, b in sentences(text) or [(0, 0)]]
                    for text in rows["text"].fillna("")]
            yield pd.DataFrame({"bag": bags, "toxic": rows["toxic"]})

    made = texts.mapInPandas(cut, "bag array<array<int>>, toxic int").collect()
    weights, bias = fit([r.bag for r in made], np.array([r.toxic for r in made]), len(names))
    return NoisyOr(dict(zip(names, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, model: NoisyOr) -> DataFrame:
    """Score each whole text of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, ``score`` from 0 to 1, and ``offending``: start, end and score of each
    sentence that is toxic more likely than not. A null or empty text is scored as one sentence
    without words. Other columns are ignored, and equal texts get equal scores.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight = model.of_words()
        for rows in batches:
            made = [model.score(t, weight) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": [s for s, _ in made], "offending": [
                [{"start": a, "end": b, "score": s} for a, b, s in found] for _, found in made]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        score, "doc_id long, score double, offending array<struct<start: int, end: int, score: double>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a fifth of the labels is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, learn(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
