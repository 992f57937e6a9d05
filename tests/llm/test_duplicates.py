"""Exact and near copies, held against brute force over small rows made up for the tests."""

import hashlib
import random
import re

import xxhash

from vulnlake.llm import hash_index, simhash
from vulnlake.llm.common import connected_groups

SCHEMA = "doc_id long, text string, key string, bare int"


def made_up_docs(seed=3, n=60):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(40)]
    texts = [None, "", " \t\n", "x", "x ", " x", "é" * 50] + [" ".join(rng.choices(words, k=rng.choice((1, 2, 30, 400)))) for _ in range(n)]
    texts += [t + " " for t in texts[20:40] if t] + [t.replace("w1 ", "v1 ", 1) for t in texts[20:60]] + texts[5:15]
    return [(k * 3 % 10007, t, "clash", 1) for k, t in enumerate(texts)]


def test_exact_duplicates_equal_brute_force(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, SCHEMA)
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t, *_ in rows}
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(bare[i], []).append((-len(t or ""), i))
    want = {(i, min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(b.encode()).hexdigest()) for b, g in groups.items() for _, i in g}
    for small in (hash_index.BUCKET_ENTRIES, 4):  # with four entries a bucket the directory doubles
        got = hash_index.exact_duplicates(docs, small)
        assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert set(map(tuple, got.collect())) == want
    kept = hash_index.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {w[0] for w in want if w[3]}


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (2, "a b"), (1, "other"), (3, None), (3, None), (None, "c"), (None, "c"), (4, "d")]
    docs = spark.createDataFrame([(i, t, {"k": 1}) for i, t in rows], "doc_id long, text string, copies map<string,int>")
    kept = hash_index.drop_exact_duplicates(docs)
    got = sorted((r.doc_id or 0, (r.text or "").replace(" ", "")) for r in kept.collect())
    assert kept.columns == docs.columns and got == [(0, "c"), (1, "ab"), (1, "other"), (3, ""), (4, "d")]


def test_directory_doubles_only_overfull_buckets(spark):
    entries = spark.createDataFrame([(k,) for k in [*range(10), *(range(-(1 << 62), -(1 << 62) + 3))]], "key long")
    got = {r.slot: r.bucket for r in hash_index.directory(entries, 5, 4).collect()}
    assert got == {0: "04_00000", 12: "01_00001"}


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(ids, linked):
    root = {i: i for i in ids}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_docs(5)
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    want = roots(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == set(want.values()) and kept.columns == docs.columns


def test_vantage_search_finds_every_link_for_any_distance(spark, monkeypatch):
    rng = random.Random(7)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(500):
        p = rng.choice(prints)
        for _ in range(rng.choice((1, 2, 3, 4))):
            p ^= 1 << rng.randrange(64)
        prints.append(p)
    prints = sorted(set(prints))
    monkeypatch.setattr(simhash, "SHARD_ROWS", 50)
    monkeypatch.setattr(simhash, "LEAF", 8)
    signed = [(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)]
    for distance in (0, 3):
        pairs = simhash.close_pairs(spark.createDataFrame(signed, "id long, fp long"), distance).collect()
        assert all((prints[a] ^ prints[b]).bit_count() <= distance for a, b in pairs)
        ids, held = range(len(prints)), {frozenset(p) for p in pairs}
        assert roots(ids, lambda a, b: frozenset((a, b)) in held) == roots(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert hash_index.exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0


def test_connected_groups_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)}
