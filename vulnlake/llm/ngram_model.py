"""Language-model scores from word n-grams, with interpolated modified Kneser-Ney smoothing.

All training documents are counted in Spark: tasks count the n-grams of what they read, and
owners of a hash range add them up. Each shorter order is counted from the longer one: an n-gram's
count is then the number of different words before it, or how often it opens a text. The model stays in files of sorted hash arrays in the
shared folder. Workers map those files into memory and read only the places they look up, so
that no task or driver ever holds the model, which grows with the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.common import WHITE_SPACE, Known, new_shared_path, read_table, stored

#: Words are known by 48 bits of their hash; these two stand for a text's start and end.
WORD_BITS, START, END = 48, 1, 2
#: Words of the longest n-grams, unless a caller asks for others.
ORDER = 2
#: Characters of training text per file, which sets the number of owner tasks.
CHARS_PER_FILE = 12_000_000
#: N-grams that a task counts, or scores, at once.
COUNT_AT_ONCE, SCORE_AT_ONCE = 4_000_000, 500_000
#: The most common words of some sampled documents: what follows them is spread over all owners.
HOT_WORDS, HOT_DOCS = 200, 500
#: Columns of the word arrays: times seen, distinct words before it, times followed, and distinct
#: followers seen once, twice, three times, four times and more often.
_COLUMNS = ("seen", "before", "followed", "once", "twice", "thrice", "four", "more")
#: N-grams on their way to an owner: contexts, followers of each, last words, counts, and times seen if that differs.
_GRAMS = "owner int, context binary, followers binary, last binary, times binary, seen binary"


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) >> (64 - WORD_BITS)


def _mix(first: np.ndarray, second: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _short(values: np.ndarray) -> bytes:
    """Word hashes in six bytes each."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _grams(texts: Iterator[str | None], order: int, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """N-grams of whole texts, many at a time: a row of contexts per word of them, last words, words per text."""
    known = Known(_hash)
    last, sizes = [], []

    def made() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, lengths = np.array(last, np.uint64), np.array(sizes)
        at = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return np.stack([np.where(at >= back, np.roll(words, back), np.uint64(START)) for back in range(order - 1, 0, -1)]), words, lengths

    for text in texts:
        before = len(last)
        last += [known[w] for w in (text or "").encode("utf-8", "surrogatepass").lower().split()]
        last.append(END)
        sizes.append(len(last) - before)
        if len(last) >= at_once:
            yield made()
            last, sizes = [], []
    if sizes:
        yield made()


def _one(context: np.ndarray) -> np.ndarray:
    """One number for the words of each context."""
    return reduce(_mix, context)


def _discounts(kinds: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from how many have 1 to 4."""
    one, two, three, four = (max(float(k), 0.5) for k in kinds)
    share = one / (one + 2 * two)
    made = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.array([0.0, *(float(np.clip(d, 0.1, k + 0.9)) for k, d in enumerate(made))])


@dataclass
class NgramModel:
    """Where a model's files are, and its totals."""

    path: str
    order: int
    files: int
    hot: np.ndarray
    tokens: int = 0
    distinct: int = 0
    pairs: int = 0
    discounts: dict[int, np.ndarray] = field(default_factory=dict)
    before_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    before_kept: float = 1.0

    def spread(self, context: np.ndarray) -> np.ndarray:
        """Whether a context is so common that its n-grams are spread over all files."""
        return np.isin(context, self.hot).all(axis=0)

    def owner(self, context: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The file of each n-gram: by its context, or by its last word too if the context is spread."""
        return self.home(_one(context), np.where(self.spread(context), last, np.uint64(0)))

    def home(self, key: np.ndarray, last: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
        return (_mix(key, last) % np.uint64(self.files)).astype(np.int64)

    def packed(self, context: np.ndarray, last: np.ndarray, times: np.ndarray, seen: np.ndarray | None = None) -> list[tuple]:
        """Add up equal n-grams and pack them into a row per owner, as in ``_GRAMS``."""
        owner = self.owner(context, last)
        order = np.lexsort((last, *context[::-1], owner))
        owner, context, last = owner[order], context[:, order], last[order]
        at = _runs(owner, *context, last)
        times = np.add.reduceat(times[order], at).astype("<u4")
        seen = None if seen is None else np.add.reduceat(seen[order], at).astype("<u4")
        owner, context, last = owner[at], context[:, at], last[at]
        cuts, rows = np.append(_runs(owner), len(owner)), []
        for a, b in zip(cuts, cuts[1:]):
            heads = _runs(*context[:, a:b])
            rows.append((owner[a], _short(context[:, a:b][:, heads].ravel()), np.diff(np.append(heads, b - a)).astype("<u4").tobytes(),
                         _short(last[a:b]), times[a:b].tobytes(), b"" if seen is None else seen[a:b].tobytes()))
        return rows

    def save_counts(self, level: int, number: int, keys: np.ndarray, times: np.ndarray) -> None:
        """Write an owner's n-grams; those counted once need no count."""
        single = times == 1
        self.save(f"single{level}", number, np.sort(keys[single])[None])
        order = np.argsort(keys[~single])
        self.save(f"several{level}", number, np.stack([keys[~single][order], times[~single][order].astype(np.uint64)]))

    def save(self, kind: str, number: int, arrays: np.ndarray) -> None:
        """Write a file under a passing name first, so that a repeated task can't leave half of one."""
        name = f"{self.path}/{kind}-{number}.npy"
        passing = f"{name}.{os.getpid()}-{os.urandom(4).hex()}"
        with open(passing, "wb") as out:
            np.save(out, arrays)
        os.replace(passing, name)


class MappedModel:
    """A model's files, mapped into a worker's memory as they are first needed."""

    def __init__(self, model: NgramModel):
        self.model, self.maps = model, {}

    def _map(self, kind: str, number: int, rows: int) -> np.ndarray:
        if (kind, number) not in self.maps:
            name = f"{self.model.path}/{kind}-{number}.npy"
            self.maps[kind, number] = np.load(name, mmap_mode="r") if os.path.exists(name) else np.zeros((rows, 0), np.uint64)
        return self.maps[kind, number]

    def _look_up(self, kind: str, owner: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        """The values stored under each key, or zeros."""
        found = np.zeros((width, len(keys)), np.int64)
        order = np.lexsort((keys, owner))
        for part in np.split(order, _runs(owner[order])[1:]) if len(order) else []:
            table = self._map(kind, int(owner[part[0]]), width + 1)
            if table.shape[1]:
                at = np.minimum(np.searchsorted(table[0], keys[part]), table.shape[1] - 1)
                hit = table[0][at] == keys[part]
                found[:, part[hit]] = table[1:, at[hit]]
        return found

    def score(self, context: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each last word after its context, and how often training saw it."""
        model, first = self.model, context[-1]
        words, place = np.unique(np.concatenate([first, last]), return_inverse=True)
        known = self._look_up("words", model.home(words), words, len(_COLUMNS))
        seen, before = known[:2, place[len(first):]]
        followed, once, twice, *more = known[2:, place[:len(first)]]
        chance = (before - model.before_discounts[np.minimum(before, 3)]) / max(model.pairs, 1) + model.before_kept / (model.distinct + 1)
        if model.tokens:
            chance = self._longer(2, context[-1:], last, (followed, once, twice, sum(more)), chance)
            for level in range(3, model.order + 1):
                longer = context[1 - level:]
                chance = self._longer(level, longer, last, self._followers(level, _one(longer)), chance)
        return np.log10(chance), seen

    def _longer(self, level: int, context: np.ndarray, last: np.ndarray, after: tuple | np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Chances by n-grams of ``level`` words, given what follows each context and the chances by shorter ones."""
        owner, keys = self.model.owner(context, last), _mix(_one(context), last)
        times = self._look_up(f"several{level}", owner, keys, 1)[0]
        missing = np.flatnonzero(times == 0)
        times[missing] = self._single(f"single{level}", owner[missing], keys[missing])
        cut, (followed, once, twice, more) = self.model.discounts[level], after
        kept = cut[1] * once + cut[2] * twice + cut[3] * more
        return np.where(followed > 0, (times - cut[np.minimum(times, 3)] + kept * lower) / np.maximum(followed, 1), lower)

    def _followers(self, level: int, keys: np.ndarray) -> np.ndarray:
        """For contexts of two words or more: times followed, and followers counted once, twice and more often."""
        home = self.model.home(keys)
        after = self._look_up(f"contexts{level}", home, keys, 4) + self._look_up(f"spread{level}", home, keys, 4)
        missing = np.flatnonzero(after[0] == 0)
        after[:2, missing] = self._single(f"lone{level}", home[missing], keys[missing])
        return after

    def _single(self, kind: str, owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """One for each key in files that hold keys only, else zero."""
        found = np.zeros(len(keys), np.int64)
        order = np.lexsort((keys, owner))
        for part in np.split(order, _runs(owner[order])[1:]) if len(order) else []:
            table = self._map(kind, int(owner[part[0]]), 1)[0]
            if len(table):
                found[part] = table[np.minimum(np.searchsorted(table, keys[part]), len(table) - 1)] == keys[part]
        return found


def _shared_folder(spark: SparkSession) -> str:
    """A new folder for a model's files that driver and executors reach by the same path."""
    place = urlparse(new_shared_path(spark, "ngram-model"))
    if place.scheme not in ("", "file"):
        raise ValueError("memory mapping needs spark.checkpoint.dir to be a mounted folder")
    os.makedirs(place.path)
    return place.path


def _merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An owner's n-grams from all tasks: contexts, last words, counts and times seen, sorted."""
    follow = [np.frombuffer(n, "<u4") for n in rows["followers"]]
    context = np.concatenate([np.repeat(_long(c).reshape(-1, len(n)), n, axis=1) for c, n in zip(rows["context"], follow)], axis=1)
    last = np.concatenate([_long(w) for w in rows["last"]])
    times = np.concatenate([np.frombuffer(t, "<u4") for t in rows["times"]]).astype(np.int64)
    seen = np.concatenate([np.frombuffer(s or t, "<u4") for s, t in zip(rows["seen"], rows["times"])]).astype(np.int64)
    order = np.lexsort((last, *context[::-1]))
    context, last = context[:, order], last[order]
    at = _runs(*context, last)
    return context[:, at], last[at], np.add.reduceat(times[order], at), np.add.reduceat(seen[order], at)


def _shorten(counted: DataFrame, model: NgramModel, level: int) -> DataFrame:
    """Write the n-grams of ``level`` words, three or more, and return those that are a word shorter."""
    def own(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        context, last, times, seen = _merged(rows)
        model.save_counts(level, key[0], _mix(_one(context), last), times)
        heads = _runs(*context)
        after = np.stack([np.add.reduceat(v.astype(np.int64), heads) for v in (times, times == 1, times == 2, times > 2)])
        keys, spread = _one(context[:, heads]), model.spread(context[:, heads])
        lone = ~spread & (after[0] == 1)
        model.save(f"lone{level}", key[0], np.sort(keys[lone])[None])
        several = np.flatnonzero(~spread & ~lone)
        several = several[np.argsort(keys[several])]
        model.save(f"contexts{level}", key[0], np.concatenate([keys[None, several], after[:, several].astype(np.uint64)]))
        shorter = model.packed(context[1:], last, np.where(context[1] == START, seen, 1), seen)
        made = [(*row, "grams", None) for row in shorter]
        keys, after = keys[spread], after[:, spread]
        home = model.home(keys)
        order = np.argsort(home, kind="stable")
        made += [(home[part[0]], keys[part].tobytes(), None, None, after[:, part].astype("<u4").tobytes(), None, "contexts", None)
                 for part in (np.split(order, _runs(home[order])[1:]) if len(order) else [])]
        made.append((key[0], None, None, None, None, None, "kinds", [int((times == k).sum()) for k in (1, 2, 3, 4)]))
        return pd.DataFrame(made, columns=["owner", "context", "followers", "last", "times", "seen", "part", "kinds"])

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.frombuffer(c, "<u8") for c in rows["context"]])
        after = np.concatenate([np.frombuffer(t, "<u4").reshape(4, -1) for t in rows["times"]], axis=1).astype(np.uint64)
        order = np.argsort(keys)
        at = _runs(keys[order])
        model.save(f"spread{level}", key[0], np.concatenate([keys[order][at][None], np.add.reduceat(after[:, order], at, axis=1)]))
        return pd.DataFrame({"contexts": [len(at)]})

    made = stored(counted.groupBy("owner").applyInPandas(own, _GRAMS + ", part string, kinds array<long>"), "shorter-grams")
    made.where("part = 'contexts'").groupBy("owner").applyInPandas(join, "contexts long").agg(F.sum("contexts")).collect()
    kinds = made.where("part = 'kinds'").agg(*[F.sum(F.get("kinds", F.lit(k))) for k in range(4)]).first()
    model.discounts[level] = _discounts([k or 0 for k in kinds])
    return made.where("part = 'grams'").drop("part", "kinds")


def _hot_words(texts: DataFrame, rows: int) -> np.ndarray:
    """The start of a text, and the most common words of a sample."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    some = texts.sample(min(1.0, HOT_DOCS / max(rows, 1)), seed=1).select(F.explode(F.split(lower, WHITE_SPACE + "+")).alias("word"))
    common = some.where("word <> ''").groupBy("word").count().orderBy(F.desc("count"), "word").limit(HOT_WORDS)
    return np.array([START, *(_hash(r.word.encode("utf-8", "surrogatepass")) for r in common.collect())], np.uint64)


def learn(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Count all rows of ``docs`` (``text``) and write the model to the shared folder.

    ``order`` is the number of words in the longest n-grams, two or more. Each further word adds
    about as much counting and disk use as the pairs take. Repeated rows count each time.
    """
    if order < 2:
        raise ValueError("order must be two or more")
    texts = docs.select(F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.length("text")), F.count("*")).first()
    model = NgramModel(_shared_folder(docs.sparkSession), order, max(8, (size[0] or 0) // CHARS_PER_FILE), _hot_words(texts, size[1]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for context, last, _ in _grams((t for rows in batches for t in rows["text"]), order, COUNT_AT_ONCE):
            yield pd.DataFrame(model.packed(context, last, np.ones(len(last), np.int64)),
                               columns=["owner", "context", "followers", "last", "times", "seen"])

    def own(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        (first,), second, times, seen = _merged(rows)
        model.save_counts(2, key[0], _mix(first, second), times)
        heads = _runs(first)
        after = [np.add.reduceat(v, heads) for v in (times, *((times == k).astype(np.int64) for k in (1, 2, 3, 4)), (times > 4).astype(np.int64))]
        order = np.argsort(second)
        tails = _runs(second[order])
        told = np.zeros((len(_COLUMNS), len(heads) + len(tails)), np.int64)
        told[2:, :len(heads)] = after
        told[0, len(heads):] = np.add.reduceat(seen[order], tails)
        told[1, len(heads):] = np.diff(np.append(tails, len(second)))
        words = np.concatenate([first[heads], second[order][tails]])
        owner = model.home(words)
        order = np.argsort(owner, kind="stable")
        return pd.DataFrame([(owner[part[0]], _short(words[part]), told[:, part].astype("<u4").tobytes())
                             for part in np.split(order, _runs(owner[order])[1:])], columns=["owner", "words", "told"])

    def know(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words = np.concatenate([_long(w) for w in rows["words"]])
        told = np.concatenate([np.frombuffer(t, "<u4").reshape(len(_COLUMNS), -1) for t in rows["told"]], axis=1).astype(np.int64)
        order = np.argsort(words)
        words, told = words[order], told[:, order]
        at = _runs(words)
        words, told = words[at], np.add.reduceat(told, at, axis=1)
        model.save("words", key[0], np.concatenate([words[None], told.astype(np.uint64)]))
        before = told[1]
        sums = [told[0].sum(), (told[0] > 0).sum(), before.sum(), *told[3:7].sum(axis=1), *((before == k).sum() for k in (1, 2, 3, 4)), (before > 2).sum()]
        return pd.DataFrame({"name": range(len(sums)), "value": np.array(sums, np.int64)})

    counted = texts.mapInPandas(count, _GRAMS)
    for level in range(order, 2, -1):
        counted = _shorten(counted, model, level)
    told = counted.groupBy("owner").applyInPandas(own, "owner int, words binary, told binary")
    sums = dict(told.groupBy("owner").applyInPandas(know, "name int, value long").groupBy("name").agg(F.sum("value")).collect())
    if sums:
        model.tokens, model.distinct, model.pairs = sums[0], sums[1], sums[2]
        model.discounts[2] = _discounts([sums[k] for k in (3, 4, 5, 6)])
        model.before_discounts = _discounts([sums[k] for k in (7, 8, 9, 10)])
        model.before_kept = float(model.before_discounts[1:] @ [sums[7], sums[8], sums[11]]) / model.pairs
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each whole text of ``docs`` (``doc_id, text``).

    Words are split at ASCII white space, with A to Z in lower case; an end token follows the
    last. Returns ``doc_id, n_tokens, n_known`` (tokens that training saw), ``base_score`` (log10
    probability by single words with half a count added to each), ``score`` (log10 probability
    by the model) and ``perplexity``. A null or empty text has the end token only. Without
    training text all words are unknown. Repeated rows are scored
    each. Other columns are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mapped, ids = MappedModel(model), []

        def texts() -> Iterator[str | None]:
            for rows in batches:
                for doc_id, text in zip(rows["doc_id"], rows["text"]):
                    ids.append(doc_id)
                    yield text

        for context, last, sizes in _grams(texts(), model.order, SCORE_AT_ONCE):
            logs, seen = mapped.score(context, last)
            starts = np.append(0, np.cumsum(sizes)[:-1])
            base = np.log10((seen + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
            total = np.add.reduceat(logs, starts)
            yield pd.DataFrame({"doc_id": ids[:len(sizes)], "n_tokens": sizes, "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
                                "base_score": np.add.reduceat(base, starts), "score": total, "perplexity": 10 ** np.minimum(-total / sizes, 300)})
            del ids[:len(sizes)]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 1


def document_scores(spark: SparkSession, data_dir: str, order: int = ORDER) -> DataFrame:
    """Score the whole ``documents`` table; a fifth of it is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(~_held_out()), order)
    return score_texts(docs, model).select("doc_id", _held_out().alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
