"""Fingerprints bit by bit, and groups against a search over all pairs."""

import random
from itertools import combinations

import numpy as np
import xxhash

from cantus.llm.near_duplicates import connected, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, limit=3):
    """Smallest reachable value for each, by comparing all pairs."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(root, 2):
        if (a ^ b).bit_count() <= limit:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {v: find(v) for v in root}


def test_fingerprints():
    texts = ["", None, "one", "One two", "a b c", "A b C d e f", "Ünï Ç ß x y z " * 40, "w " * 40000]
    assert [fingerprint(t and t.encode()) % 2**64 for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(25)]
    values = {0, 2**64 - 1}
    for c in centres:
        for _ in range(30):
            values.add(c)
            c ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
    dense = rng.getrandbits(64)
    values |= {dense ^ x for x in range(256)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    want = {}
    for v, r in groups_of(values).items():
        want.setdefault(r, set()).add(v)
    for size in (100_000, 20):
        table = spark.createDataFrame([(v,) for v in signed], "fp long")
        got = {v: {v} for v in values}
        for r in connected(fingerprint_links(table, slice_size=size)).collect():
            got.setdefault(("root", r.root % 2**64), {r.root % 2**64}).add(r.fp % 2**64)
        found = {frozenset(g) for k, g in got.items() if isinstance(k, tuple)}
        assert found == {frozenset(g) for g in want.values() if len(g) > 1}


def test_groups_and_survivors(spark, docs):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(7, base), (3, base.upper()), (9, base + " end"), (4, "something else"), (None, "something else"), (4, "something else"),
            (5, None), (6, ""), (8, " \n"), (None, "only null ids"), (None, "only null ids")]
    table = docs(rows).withColumnRenamed("lang", "row_key")
    got = sorted((str(r.id), str(r.group_id)) for r in near_duplicate_groups(table).collect())
    fps = {t: plain_fingerprint(t) for _, t in rows}
    near = groups_of(set(fps.values()))
    first = {}
    for i, t in rows:
        g = near[fps[t]]
        first[g] = i if first.get(g) is None else first[g] if i is None else min(i, first[g])
    assert got == sorted((str(i), str(first[near[fps[t]]])) for i, t in rows)
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i in first.values())


def test_empty_table(docs):
    assert near_duplicate_groups(docs([])).count() == 0 and drop_near_duplicates(docs([])).count() == 0
