"""Intermediate tables: how much room they take, and that streams leave none behind."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from cantus.operators.common import store, temporary_tables
from cantus.session import shared_dir


def _files(spark) -> dict[str, int]:
    folder = Path(shared_dir(spark).removeprefix("file:"))
    return {str(p): p.stat().st_size for p in folder.rglob("*") if p.is_file()}


def test_stored_postings_take_few_bytes_a_row(spark):
    rows = spark.range(200_000).select(
        F.concat(F.lit("TR"), F.lpad((F.col("id") / 40).cast("int").cast("string"), 16, "0")).alias("item_id"),
        (F.col("id") % 40).cast("int").alias("term_id"), (F.col("id") % 7 / 7).alias("weight"),
    )
    before = _files(spark)
    kept = store(rows)
    assert sum(size for path, size in _files(spark).items() if path not in before) < 8 * 200_000
    assert kept.schema.simpleString() == rows.schema.simpleString()
    assert kept.exceptAll(rows).isEmpty() and rows.exceptAll(kept).isEmpty()


def test_temporary_tables_go_and_others_stay(spark):
    outside = store(spark.range(5))
    before = _files(spark)
    with temporary_tables(spark):
        assert store(spark.range(7)).count() == 7
        assert _files(spark).keys() > before.keys()
    assert _files(spark).keys() == before.keys()
    assert outside.count() == 5
