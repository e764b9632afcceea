"""Exact search against all products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cantus.llm import vector_search


def expected(rows, k, scale=64):
    good = {i: [math.floor(scale * c) for c in v] for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)}
    out = {}
    for q in good:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def found(spark, rows, k):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.best_matches(df, F.col("vec_id") % 20 == 0, k).collect()
    assert len({(r.query_id, r.rank) for r in got}) == len(got)
    return {(r.query_id, r.rank): (r.vec_id, r.score) for r in got}


@pytest.mark.parametrize("size", [1.0, 1e7])
def test_all_products(spark, monkeypatch, size):
    """In several shards and query parts, with copies, zero vectors, bad rows, and numbers beyond double precision."""
    for name, value in (("SHARD", 250), ("QUERIES", 20), ("LEAF", 16)):
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (size * (centres[i % 5] + 0.2 * rng.normal(size=6))).tolist()) for i in range(700)]
    rows += [(700 + i, rows[20][1]) for i in range(300)] + [(1000 + i, [0.0] * 6) for i in range(80)]
    rows += [(1100, None), (1120, []), (1140, [math.nan] * 6), (1160, [math.inf] + [0.0] * 5), (1180, [None] + [0.0] * 5), (1200, [1.0, 2.0]), (1201, [3.0, -2.0])]
    assert found(spark, rows, 7) == expected(rows, 7)


def test_few_rows(spark):
    rows = [(0, [1.0]), (1, [2.0]), (1, [2.0]), (20, [0.5])]
    assert found(spark, rows, 20) == expected(rows, 20)
    assert found(spark, [], 20) == {}


def test_leaves_are_pruned():
    """Most leaves lie too low for the best scores."""
    x = np.random.default_rng(3).integers(-1000, 1000, (4000, 2)).astype(float)
    tree = vector_search.Tree(np.arange(len(x)), x)
    least = np.partition(x[:1] @ x.T, -20, 1)[:, -20]
    bounds = tree.bounds(x[:1], least)
    assert 0 < (bounds > -np.inf).sum() <= len(tree.leaves) / 4
