"""Ranking by blocks: long queries stay where they are, and each one's best items leave one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cantus.operators import search


def _vectors(spark, name: str, n: int, terms: int):
    """Made-up vectors of about ``terms`` terms each, the same in each run."""
    drawn = spark.range(n * terms).select(
        F.concat(F.lit(name), (F.col("id") / terms).cast("int").cast("string")).alias(name),
        F.pmod(F.xxhash64("id", F.lit(name)), F.lit(200)).cast("int").alias("term_id"),
        (F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(1000)) / 1000 + 0.1).alias("weight"),
    ).groupBy(name, "term_id").agg(F.max("weight").alias("weight"))
    norms = drawn.groupBy(name).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return drawn.join(norms, name).persist()


@pytest.mark.parametrize("sent_terms", [search.SENT_TERMS, 5_000])
def test_long_queries_are_ranked_exactly(spark, monkeypatch, sent_terms):
    queries, items = _vectors(spark, "asked", 300, 120), _vectors(spark, "item_id", 3_000, 5)
    best = lambda: {(r.asked, r.item_id): (r["rank"], round(r.score, 6)) for r in search.top_scores(queries, items, 10, ["asked"]).collect()}
    want = best()
    monkeypatch.setattr(search, "MATRIX_MIN_PAIRS", 0)
    monkeypatch.setattr(search, "SENT_TERMS", sent_terms)
    assert best() == want


def test_one_task_finds_the_best_of_a_long_query(spark):
    _, q, p = search._scoring_inputs(_vectors(spark, "asked", 300, 120), _vectors(spark, "item_id", 3_000, 5), ["asked"])
    found = search._best_by_blocks(q, search.pack_items(p, 3_000), 300, 10)
    assert found.select("_qid", F.spark_partition_id()).distinct().count() == 300
