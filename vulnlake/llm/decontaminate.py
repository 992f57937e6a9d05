"""Benchmark decontamination with spaced seeds.

A passage of a benchmark item can reach a corpus with some words replaced. A spaced seed is
a fixed mask over neighbouring words that ignores some positions: where a replaced word
falls on an ignored position, the hash of the others still matches. Matching hashes only
name the places to look at; a passage counts as leaked when enough of its words agree one
by one. All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.common import read_table, stored

#: Positions marked 1 have to agree. Of 12 to 25 words a fifth can be replaced, whichever they are: one of the masks
#: still fits somewhere.
MASKS = ("11111", "1100111")
#: Masks for items with fewer words than ``SHORT``, down to ``LEAST_WORDS``. Some five neighbours have at most one word replaced, and these meet them.
SHORT_MASKS, SHORT, LEAST_WORDS = ("1111", "10111", "11011", "11101"), 12, 5
#: Words compared at a time; a shorter item is compared as a whole.
STRETCH = 25
#: Share of the compared words that must agree.
SIMILARITY = 0.8


#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def _words(text: str) -> Column:
    spaced = F.regexp_replace(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), _UNSPACED, " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _placed(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """``id, at, seed``: the hash of each mask laid over ``words`` from each position.

    Words become numbers first and each mask gets a branch of its own. Both keep the generated code
    of a branch short enough for the JVM to compile.
    """
    numbers = rows.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("numbers"))

    def laid(mask: str) -> DataFrame:
        seed = F.xxhash64(F.lit(mask), *[F.get("numbers", F.col("at") + i) for i, c in enumerate(mask) if c == "1"])
        places = numbers.select("id", "numbers", F.posexplode("numbers").alias("at", "number"))
        return places.where(F.col("at") + len(mask) <= F.size("numbers")).select("id", "at", seed.alias("seed"))

    return reduce(DataFrame.union, [laid(mask) for mask in masks])


def leaked_passages(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, stretch: int = STRETCH,
                    similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find the passages of ``benchmark`` (``item_id, text``) in ``docs`` (``doc_id, text``).

    Words are runs of letters and digits in lower case; in scripts without spaces, each character is one. Returns one row per document and item:
    ``doc_id, item_id``, ``matched`` (most words of the item that agree at one alignment) and
    ``first_word`` (where the item's first word falls in the document; negative if only its
    later part is there). Null and empty texts, and items of fewer than ``least_words`` words, match nothing.
    Where that is set below five, items of one to four words match where they stand unchanged, however common they are.
    Repeated rows count once. Other columns are ignored.

    Seeds and hits are written before they are joined, so that Spark knows their size: it
    broadcasts them while they are small, and else sorts both sides. Text isn't carried through
    the join of the seeds; the documents that have a hit are read again.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select("item_id", _words("text").alias("item")).distinct().withColumn("item_key", F.xxhash64("item_id", "item"))
    keyed = items.select(F.col("item_key").alias("id"), F.col("item").alias("words"))
    placed = _placed(keyed.where(F.size("words") >= max(SHORT, least_words)), masks)
    whole = [(n, n, ("1" * n,)) for n in range(max(1, least_words), LEAST_WORDS)]
    for least, most, fitting in [*whole, (max(least_words, LEAST_WORDS), SHORT - 1, SHORT_MASKS)]:
        short = keyed.where(F.size("words").between(least, most))
        if not short.isEmpty():  # else no text could meet their masks
            placed, masks = placed.union(_placed(short, fitting)), tuple(dict.fromkeys((*masks, *fitting)))
    seeds = placed.select(
        F.col("id").alias("item_key"), F.col("at").alias("item_at"), "seed")
    known = stored(seeds.select("seed").distinct(), "benchmark-seeds")
    met = _placed(texts.select("id", _words("text").alias("words")), masks).join(known, "seed", "left_semi")
    hits = met.join(seeds, "seed").select(
        "id", "item_key", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    # The words beside the item are taken outside of any lambda, in which the text would be split for each word.
    before = F.greatest(-F.col("shift"), F.lit(0))
    beside = F.concat(F.array_repeat(F.lit(None).cast("string"), before), F.slice(
        _words("text"), F.greatest(F.col("shift"), F.lit(0)) + 1, F.greatest(F.size("item") - before, F.lit(0))))
    aligned = texts.join(stored(hits, "seed-hits"), "id").join(items, "item_key").withColumn(
        "agree", F.zip_with("item", beside, lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0))))
    width = F.least(F.lit(stretch), F.size("item"))
    total = F.aggregate("agree", F.lit(0), lambda a, x: a + x)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("item") - width + 1), lambda start: F.aggregate(
        F.slice("agree", start, width), F.lit(0), lambda a, x: a + x)))
    found = aligned.select("id", "item_id", "shift", total.alias("matched"), (best >= width * similarity).alias("leaked")).where("leaked")
    top = F.max(F.struct("matched", "shift"))
    return found.groupBy(F.col("id").alias("doc_id"), "item_id").agg(top.alias("top")).select(
        "doc_id", "item_id", "top.matched", F.col("top.shift").alias("first_word"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no passage of the benchmark was found."""
    leaked = leaked_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages of the whole ``benchmark`` table in the whole ``documents`` table."""
    return leaked_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
