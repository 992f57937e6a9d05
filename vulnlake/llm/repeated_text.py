"""Removal of long byte strings that occur earlier in the corpus, by suffix arrays.

A suffix array of a whole corpus fits into no task, so the corpus is cut into stretches that
can be sorted apart. Every ``window`` bytes of text have an anchor: the run of ``ANCHOR`` bytes
with the lowest hash. Equal windows have equal anchors, so all windows with one anchor form a
stretch, and only stretches with the same anchor can share a window. Stretches that are equal
throughout are combined where they are read. The others are sorted in shards by a suffix array,
whose common prefixes show the windows that they share.

A common phrase gives one anchor to very many different stretches. Such a stretch is halved: windows
that reach further ahead of the anchor go by the bytes that they all have there, the others by those
behind it. Halves that are still common are halved again, at last into single windows, which are
combined if they are equal. Equal windows always go the same way, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.common import read_table, stored
from vulnlake.llm.suffix_array import common_prefixes, suffix_array

WINDOW = 100
ANCHOR = 40
#: Bytes of text that are hashed at once.
HASH_AT_ONCE = 1 << 20
#: Characters of text per group of anchors, which sets the number of owner tasks.
CHARS_PER_OWNER = 16_000_000
#: Bytes of stretches that are sorted in one suffix array, unless one anchor has more.
SHARD_BYTES = 1 << 16
#: Different stretches from which on an anchor is common, and the part of the text in which they are counted.
COMMON = 2000
SAMPLE_CHARS, SAMPLE_SHARE = 5_000_000, 0.002

_BASE = 0x9E3779B97F4A7C15
_ROWS = "owner int, docs binary, anchor binary, content binary, doc binary, start binary, size binary"


def _powers(base: int, count: int) -> np.ndarray:
    made = np.full(count, base, np.uint64)
    made[0] = 1
    return np.multiply.accumulate(made)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Stretches:
    """Cuts texts into stretches of windows with one anchor, and those with a common anchor further."""

    def __init__(self, window: int = WINDOW, common: np.ndarray | None = None):
        self.window, self.anchor = window, min(ANCHOR, window)
        self.common = np.zeros(0, np.uint64) if common is None else common
        self.bytes = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
        self._grow(HASH_AT_ONCE * 2)

    def _grow(self, size: int) -> None:
        self.up, self.down = _powers(_BASE, size + 1), _powers(pow(_BASE, -1, 1 << 64), size + 1)

    def cut(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Text number, start, bytes, anchor hash and content hash of each stretch, in text order."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        size, window = len(data), self.window
        if size < window:
            return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
        if size >= len(self.up):
            self._grow(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.bytes[data] * self.up[:size], out=sums[1:])
        count = size - self.anchor + 1
        hashes = _mix((sums[self.anchor:] - sums[:count]) * self.down[:count])
        # The low half says where the run is, so that of equal runs the last one in a window is its anchor.
        lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(0xFFFFFFFF, 0xFFFFFFFF - count, -1, np.int64).astype(np.uint64)
        width, reach = 1, window - self.anchor + 1
        while width < reach:
            step = min(width, reach - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        ends = np.cumsum([len(t) for t in texts])
        within = np.ones(len(lowest) + window, bool)
        for end in ends[:-1].tolist():
            within[max(0, end - window + 1):end] = False
        within = within[:len(lowest)]
        new = np.append(True, lowest[1:] != lowest[:-1])
        first = np.flatnonzero(within & (new | ~np.append(False, within[:-1])))
        last = np.flatnonzero(within & (np.append(new[1:], True) | ~np.append(within[1:], False)))
        spot = np.int64(0xFFFFFFFF) - (lowest[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first, last, anchor = self._halve(sums, first, last, spot, hashes[spot])
        text = np.searchsorted(ends, first, "right")
        content = _mix((sums[last + window] - sums[first]) * self.down[first] + (last - first).astype(np.uint64))
        return text, first - (ends - [len(t) for t in texts])[text], last - first + window, anchor, content

    def _halve(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray, spot: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
        """First and last window and anchor of each stretch, with no common anchor left except for single windows."""
        if not len(self.common):
            return first, last, anchor
        done = []
        # Windows start at least ``low`` and at most ``high`` bytes ahead of the anchor's run.
        low, high = np.zeros(len(first), np.int64), np.full(len(first), self.window - self.anchor)
        while len(first):
            split = np.isin(anchor, self.common) & (low < high)
            done.append((first[~split], last[~split], anchor[~split]))
            first, last, spot, low, high = (v[split] for v in (first, last, spot, low, high))
            middle = (low + high) // 2
            first, last = np.concatenate([np.maximum(first, spot - middle), first]), np.concatenate([last, np.minimum(last, spot - middle - 1)])
            low, high, spot = np.concatenate([low, middle + 1]), np.concatenate([middle, high]), np.tile(spot, 2)
            some = first <= last
            first, last, spot, low, high = (v[some] for v in (first, last, spot, low, high))
            # All windows of a half hold these bytes.
            begin, end = spot - low, spot - high + self.window
            anchor = _mix((sums[end] - sums[begin]) * self.down[begin] + low.astype(np.uint64))
        first, last, anchor = (np.concatenate(column) for column in zip(*done))
        order = np.argsort(first)
        return first[order], last[order], anchor[order]


def _groups(*columns: np.ndarray) -> np.ndarray:
    """A number for each combination of values in sorted columns."""
    new = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new)


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _stretches(rows: pd.DataFrame, cutter: Stretches) -> tuple[np.ndarray, ...]:
    """Ids and text hashes of the documents in order, and number, start, bytes, anchor and content of their stretches."""
    rows = rows.drop_duplicates(["id", "version"]).sort_values(["id", "version"])
    made, texts, held, done = [], [], 0, 0
    for number, text in enumerate(rows["text"], 1):
        texts.append(_encoded(text))
        held += len(texts[-1])
        if held > HASH_AT_ONCE or number == len(rows):
            doc, *more = cutter.cut(texts)
            made.append((doc + done, *more))
            texts, held, done = [], 0, number
    return rows[["id", "version"]].to_numpy(np.int64).T, *(np.concatenate(column) for column in zip(*made))


def shared_windows(texts: list[bytes], window: int) -> Iterator[tuple[int, int, int]]:
    """Text number, start and end of each span whose windows all occur in an earlier text or place."""
    data = b"".join(texts)
    array = suffix_array(data)
    shared = np.array(common_prefixes(data, array))
    order = np.array(array)
    ends = np.cumsum([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    whole = np.arange(len(data)) + window <= ends[text]
    starts = np.flatnonzero(np.append(True, shared[order[1:]] < window))
    earliest = np.minimum.reduceat(np.where(whole[order], order, len(data)), starts)
    repeated = np.zeros(len(data), bool)
    repeated[order] = whole[order] & (order != np.repeat(earliest, np.diff(np.append(starts, len(data)))))
    at = np.flatnonzero(repeated)
    if len(at):
        new = np.append(True, (np.diff(at) > 1) | (np.diff(text[at]) > 0))
        first, last = at[new], at[np.append(new[1:], True)]
        begin = ends[text[first]] - [len(texts[k]) for k in text[first]]
        yield from zip(text[first].tolist(), (first - begin).tolist(), (last - begin + window).tolist())


def _spans_frame(docs: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray, **more: np.ndarray) -> pd.DataFrame:
    """One row per document with the starts and ends of its spans; ``docs`` has its id and text hash."""
    order = np.lexsort((start, doc))
    doc = doc[order]
    cuts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])) if len(doc) else np.zeros(0, np.int64)
    parts = {name: np.split(values[order], cuts[1:]) for name, values in {"start": start.astype("<u4"), "end": end.astype("<u4"), **more}.items()}
    return pd.DataFrame({"id": docs[0][doc[cuts]], "version": docs[1][doc[cuts]],
                         **{name: [v.tobytes() for v in values[:len(cuts)]] for name, values in parts.items()}})


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents are told apart by id and text hash; a missing id comes after all others."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))


def common_anchors(keyed: DataFrame, window: int, chars: int) -> np.ndarray:
    """Anchors that too many different stretches share, and those of their halves, judged by a random part of the texts.

    What is found only decides how stretches are cut, never the result.
    """
    share = min(1.0, max(SAMPLE_SHARE, SAMPLE_CHARS / max(chars, 1)))
    part = stored(keyed.select("id", "version", "text").sample(share, 7), "anchor-sample")
    common = np.zeros(0, np.uint64)
    while True:
        def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            cutter = Stretches(window, common)
            for rows in batches:
                anchor, content = _stretches(rows, cutter)[4:] if len(rows) else (np.zeros(0, np.uint64),) * 2
                yield pd.DataFrame({"anchor": anchor.view(np.int64), "content": content.view(np.int64)})

        often = part.mapInPandas(kinds, "anchor long, content long").distinct().groupBy("anchor").count().where(F.col("count") >= max(3, COMMON * share))
        found = np.setdiff1d(np.array([r.anchor for r in often.select("anchor").collect()], np.int64).view(np.uint64), common)
        if not len(found):
            return common
        common = np.union1d(common, found)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans of text that are covered by ``window`` bytes which also start earlier.

    Returns ``id, version, start, end``: binary arrays of unsigned 32-bit positions per document, possibly several
    rows for one. Spans may overlap.
    """
    keyed = _keyed(docs)
    chars = keyed.agg(F.sum(F.length("text"))).first()[0] or 0
    owners = max(8, chars // CHARS_PER_OWNER)
    common = common_anchors(keyed, window, chars)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = Stretches(window, common)
        for rows in batches:
            docs, doc, start, size, anchor, content = _stretches(rows, cutter)
            if not len(doc):
                continue
            # Rows are in order of id and position, so the first of equal stretches is the earliest.
            _, first = np.unique(content, return_index=True)
            again = np.ones(len(content), bool)
            again[first] = False
            owner = (anchor % np.uint64(owners)).astype(np.int64)
            if again.any():  # settled here; rows without anchors only pass through
                spans = _spans_frame(docs, doc[again], start[again], (start + size)[again])
                yield pd.DataFrame({"owner": spans["id"].to_numpy() % owners, "docs": [np.array(x, "<i8").tobytes() for x in zip(spans["id"], spans["version"])],
                                    "anchor": b"", "content": b"", "doc": b"", "start": spans["start"], "size": spans["end"]})
            order = first[np.lexsort((first, owner[first]))]
            for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
                if len(part):
                    used, number = np.unique(doc[part], return_inverse=True)
                    yield pd.DataFrame({"owner": [owner[part[0]]], "docs": [docs[:, used].tobytes()], "anchor": [(anchor[part] >> np.uint64(32)).astype("<u4").tobytes()],
                                        "content": [content[part].tobytes()], "doc": [number.astype("<u4").tobytes()], "start": [start[part].astype("<u4").tobytes()],
                                        "size": [size[part].astype("<u2").tobytes()]})

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        settled = rows["anchor"].str.len() == 0
        known = rows[settled]
        ids = np.frombuffer(b"".join(known["docs"]), "<i8").reshape(-1, 2)
        made = [pd.DataFrame({"id": ids[:, 0], "version": ids[:, 1], "start": known["start"].to_numpy(), "end": known["size"].to_numpy(), "anchor": None})]
        rows = rows[~settled]
        if len(rows):
            tables = [np.frombuffer(d, "<i8").reshape(2, -1) for d in rows["docs"]]
            base = np.cumsum([0, *(t.shape[1] for t in tables)])
            docs = np.concatenate(tables, axis=1)
            joined = lambda name, kind: np.concatenate([np.frombuffer(v, kind) for v in rows[name]])
            anchor, content, start, size = joined("anchor", "<u4"), joined("content", "<u8"), joined("start", "<u4").astype(np.int64), joined("size", "<u2")
            doc = np.concatenate([np.frombuffer(v, "<u4") + b for v, b in zip(rows["doc"], base)]).astype(np.int64)
            order = np.lexsort((start, docs[1][doc], docs[0][doc], content, anchor))
            anchor, content, start, size, doc = anchor[order], content[order], start[order], size[order], doc[order]
            same = _groups(anchor, content)
            first = np.append(True, same[1:] != same[:-1])
            one = np.flatnonzero(first)[same]  # the earliest of each kind
            repeat = ~first & ~((docs[0][doc] == docs[0][doc[one]]) & (docs[1][doc] == docs[1][doc[one]]) & (start == start[one]))
            made.append(_spans_frame(docs, doc[repeat], start[repeat], (start + size)[repeat]).assign(anchor=None))
            kinds = np.bincount(_groups(anchor)[first])
            rival = first & (kinds[_groups(anchor)] > 1)
            full = (anchor.astype(np.uint64) * np.uint64(owners) + np.uint64(key[0])).astype("<u8")
            made.append(_spans_frame(docs, doc[rival], start[rival], (start + size)[rival], anchor=full[rival]))
        return pd.concat(made, ignore_index=True)

    spans = "id long, version long, start binary, end binary"
    compared = stored(keyed.select("id", "version", "text").mapInPandas(combine, _ROWS).groupBy("owner").applyInPandas(compare, spans + ", anchor binary"), "stretches")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made: list[tuple] = []
            for doc_id, version, text, asked in zip(rows["id"], rows["version"], rows["text"], rows["asked"]):
                data = _encoded(text)
                anchor, start, end = (np.frombuffer(b"".join([a[name] for a in asked]), kind).tolist() for name, kind in (("anchor", "<i8"), ("start", "<u4"), ("end", "<u4")))
                made += [(x % (owners * 4), x, doc_id, version, a, data[a:b]) for x, a, b in zip(anchor, start, end)]
            yield pd.DataFrame(made, columns=["shard", "anchor", "id", "version", "start", "text"])

    def sort(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["anchor", "id", "version", "start"]).sort_values(["anchor", "id", "version", "start"], ignore_index=True)
        sizes = rows["text"].str.len().to_numpy()
        group = _groups(rows["anchor"].to_numpy())
        shard = (np.cumsum(sizes) // SHARD_BYTES)[np.searchsorted(group, group)]  # shards end between anchors
        cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])).tolist()
        found = [(a + k, start, end) for a, b in zip(cuts, [*cuts[1:], len(rows)])
                 for k, start, end in shared_windows(rows["text"].iloc[a:b].tolist(), window)]
        at, start, end = np.array(found, np.int64).reshape(-1, 3).T
        begin, doc = rows["start"].to_numpy()[at], rows.groupby(["id", "version"], sort=False).ngroup().to_numpy()[at]
        return _spans_frame(rows[["id", "version"]].drop_duplicates().to_numpy(np.int64).T, doc, begin + start, begin + end)

    asked = compared.where("anchor is not null").groupBy("id", "version").agg(F.collect_list(F.struct("anchor", "start", "end")).alias("asked"))
    fetched = keyed.select("id", "version", "text").join(asked, ["id", "version"]).mapInPandas(fetch, "shard long, anchor long, id long, version long, start long, text binary")
    return compared.where("anchor is null").drop("anchor").union(fetched.groupBy("shard").applyInPandas(sort, spans))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut from each text of ``docs`` (``doc_id, text``) what ``window`` bytes of it repeat.

    Texts are UTF-8 bytes. A byte goes if it is covered by ``window`` bytes that also start earlier:
    in a document with a smaller ``doc_id``, or further up in the same one. Returns ``doc_id, n_bytes``,
    ``spans`` (start and end of each removed run) and ``kept`` (the other bytes, joined). Null texts
    are empty. Missing ids come last. Rows that repeat an id and text count as one document and
    get the same result. Other columns are ignored.
    """
    spans = repeated_spans(docs, window).groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = []
            for text, spans in zip(rows["text"], rows["spans"]):
                data = _encoded(text)
                runs = merged([] if spans is None else spans)
                edges = [0, *(x for run in runs for x in run), len(data)]
                made.append((len(data), [{"start": a, "end": b} for a, b in runs], b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            yield pd.DataFrame(made, columns=["n_bytes", "spans", "kept"]).assign(id=rows["id"].to_numpy())

    keyed = _keyed(docs)
    cut_rows = keyed.drop("doc_id").join(spans, ["id", "version"], "left").select("id", "text", "spans").mapInPandas(
        cut, "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return cut_rows.select(F.expr(f"nullif(id, {(1 << 63) - 1})").alias("doc_id"), "n_bytes", "spans", "kept")


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans from binary arrays of starts and ends, with those that touch joined."""
    pairs = sorted(pair for s in spans for pair in zip(np.frombuffer(s["start"], "<u4").tolist(), np.frombuffer(s["end"], "<u4").tolist()))
    runs: list[tuple[int, int]] = []
    for a, b in pairs:
        if runs and a <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(b, runs[-1][1])
        else:
            runs.append((a, b))
    return runs


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from the whole ``documents`` table what 100 bytes or more repeat."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"]), F.lit(0)).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
