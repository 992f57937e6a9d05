"""Groups spelling variants: rare words next to a far more common word that is one edit away.

Neighbours are found by walking a trie that is a distributed table of edges. The frontier holds
states (word, position, node, edits); each level is one join of all states with the edges that
leave their nodes. A state may spend one edit, and those that reach the end of a word having
spent it are neighbours. Two words one edit apart share their first or their last half, so words
go in forwards and backwards, and each walk starts in the middle, where few paths branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.common import stored

#: Joins that the longest word takes. Edges hold one letter, and more in words of over 64 letters.
LEVELS = 32


def document_words(docs: DataFrame, min_letters: int = 7) -> DataFrame:
    """The Latin words of ``docs`` (``doc_id, text``) with at least ``min_letters``, as ``doc_id, word``.

    Only A-Z become lower case. A null text has no words; repeated rows give their words again.
    """
    run = f"[A-Za-z\\u00C0-\\u00FF]{{{min_letters},}}"
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(run), F.lit(0))).alias("word"))
    return words.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _stride(size: Column) -> Column:
    """Letters on each edge of the trie of words with ``size`` letters."""
    return F.ceil((size - F.floor(size / 2)) / LEVELS).cast("int")


def _part(text: Column, start: Column, length: Column) -> Column:
    return F.substring(text, start + 1, length)


def _both_ways(words: DataFrame) -> DataFrame:
    ways = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("text")),
                   F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text")))
    return words.select(F.inline(ways))


def trie_edges(words: DataFrame) -> DataFrame:
    """The lower half of a trie for each word length and direction, one row per edge.

    Columns: ``level, node, label, child``, ``word`` on the edges that end one, and ``ahead``, a bit
    per letter (by its code modulo 64) that can follow. Nodes are hashes of what leads to them.
    """
    text, size = F.col("text"), F.char_length("text")
    half, step = F.floor(size / 2).cast("int"), F.col("step")
    start = half + F.col("level") * step
    end = F.least(start + step, size)
    steps = _both_ways(words).withColumn("step", _stride(size)).select(
        "*", F.explode(F.sequence(F.lit(0), (F.ceil((size - half) / step) - 1).cast("int"))).alias("level"))
    edges = steps.select(
        "level", F.xxhash64("back", size, _part(text, F.lit(0), start)).alias("node"), _part(text, start, step).alias("label"),
        F.xxhash64("back", size, _part(text, F.lit(0), end)).alias("child"),
        F.when(end == size, F.when(F.col("back"), F.reverse("text")).otherwise(text)).alias("word"),
        F.expr("shiftleft(1L, ascii(substring(text, least(char_length(text) div 2 + (level + 1) * step, char_length(text)) + 1, 1)) % 64)").alias("next"))
    return edges.groupBy("level", "node", "label", "child").agg(F.max("word").alias("word"), F.bit_or("next").alias("ahead"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words (``word``, distinct and not null) that are one edit apart.

    An edit inserts, deletes or replaces one code point. Returns ``word, near``, each pair both
    ways. Words of over 64 letters share edges of several letters; results are the same.
    """
    edges = stored(trie_edges(words), "trie")
    starts = _both_ways(words).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("shorter"))
    size = F.char_length("text") - F.col("shorter")
    frontier = starts.where(size > 0).select(
        "text", "back", "shorter", F.xxhash64("back", size, _part(F.col("text"), F.lit(0), F.floor(size / 2).cast("int"))).alias("node"),
        F.lit(0).alias("edits"))
    found = None
    for level in range(LEVELS):
        walked = stored(_next_level(frontier, edges.where(F.col("level") == level).drop("level"), level), "frontier")
        ends = walked.where("word is not null").select(F.when(F.col("back"), F.reverse("text")).otherwise(F.col("text")).alias("a"), F.col("word").alias("b"))
        found = ends if found is None else found.union(ends)
        frontier = walked.where("word is null").drop("word")
        if frontier.isEmpty():
            break
    pairs = found.distinct().where(F.levenshtein("a", "b", 1) == 1)  # nodes are hashes, so compare the words
    return pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).union(pairs.select("b", "a"))


def _next_level(frontier: DataFrame, edges: DataFrame, level: int) -> DataFrame:
    """Move every state along the edges of its node that it can pay for.

    States with ``shorter`` 1 look for words with one letter less, so their edit skips a letter.
    The others replace a letter, and only by a smaller one, since each pair is wanted once.
    """
    text, edits, shorter, step, start = (F.col(name) for name in ("text", "edits", "shorter", "step", "start"))
    size = F.char_length("text") - shorter

    def bit(place: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(_part(text, place, F.lit(1))) % 64)

    # All that a state compares with its edges is worked out once per state, before the join.
    states = frontier.withColumns({"step": _stride(size), "start": F.floor(size / 2).cast("int")}).withColumn("start", start + F.lit(level) * step)
    states = states.withColumns({
        "own": _part(text, start + edits * shorter, step), "wider": _part(text, start, step + shorter), "second": _part(text, start + 1, F.lit(1)),
        "after": F.when(edits == 0, F.lit(-1).cast("long")).otherwise(bit(start + step + shorter)), "after_edit": bit(start + step + shorter)}).drop("start")
    same = F.col("label") == F.col("own")
    one_letter = F.when(shorter == 1, F.col("label") == F.col("second")).otherwise(F.col("label") < F.col("own"))
    several = (F.levenshtein("label", "wider", 1) == 1) & ((shorter == 1) | (F.col("label") < F.col("own")))
    edited = (edits == 0) & F.when(step == 1, one_letter).otherwise(several)
    open_end = F.col("word").isNull() & (F.col("ahead").bitwiseAND(F.when(same, F.col("after")).otherwise(F.col("after_edit"))) != 0)
    at_end = F.col("word").isNotNull() & (~same | (edits + shorter > 0))
    moved = states.join(edges, "node").where((same | edited) & (open_end | at_end))
    return moved.select("text", "back", "shorter", F.col("child").alias("node"), F.when(same, edits).otherwise(1).alias("edits"), "word")


def spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Link each word to the common word that it is probably a misspelling of.

    ``words`` has one row per occurrence (``word``). Words with at least ``min_letters`` and
    ``min_count`` occurrences are returned with ``n``, their count, and ``n_near``, the number of
    words one edit away. ``form`` is the most frequent of these (of equals the first in code-point
    order) if it occurs at least ``ratio`` times as often, else null; ``form_n`` is its count.
    ``root`` is where a chain of forms ends, or the word itself. Null words are ignored, and an
    empty table gives an empty result.
    """
    counts = stored(words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= min_count), "words")
    near = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    linked = stored(counts.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = _chain_ends(linked.where("form is not null").select("word", F.col("form").alias("root")))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``word -> root`` links to their ends; each round doubles the length followed."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        links = longer.drop("further")
        if longer.where("further is not null").isEmpty():
            return links
