"""Plan helpers shared by the operators: checked broadcasts and dense ordinals."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest lookup table broadcast to every executor, in rows.
BROADCAST_ROWS = 2_000_000
# Catalog items, and rows of item terms, that one task sorts or groups at most on average.
ITEMS_PER_TASK = 25_000
ROWS_PER_TASK = 1_000_000


def within_rows(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; the answer is kept on ``df`` for reuse."""
    known = getattr(df, "_cantus_rows_within", None)
    if known is not None and known[0] == max_rows:
        return known[1]
    ok = df.limit(max_rows + 1).count() <= max_rows
    object.__setattr__(df, "_cantus_rows_within", (max_rows, ok))
    return ok


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, checked: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking that it has at most ``max_rows`` rows.

    ``checked`` may name the table ``df`` was projected from, whose size
    bounds it. Beyond the bound the plain DataFrame is returned and Spark
    shuffles both sides (AQE may still broadcast it from runtime statistics).
    """
    return F.broadcast(df) if within_rows(checked if checked is not None else df, max_rows) else df


def tasks_for(spark: SparkSession, n: int, per_task: int) -> int:
    """The session's shuffle partitions, or more if ``n`` rows would give them over ``per_task`` each."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / per_task))


def deal_out(df: DataFrame, key: str, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with its rows dealt out by ``key``, so that no later step by ``key`` needs more memory for a larger table.

    Tables that the session's shuffle partitions suffice for are left as they are.
    """
    parts = tasks_for(df.sparkSession, df.count(), per_task)
    return df.repartition(parts, key) if parts > tasks_for(df.sparkSession, 0, 1) else df


def same_rows(a: DataFrame, b: DataFrame, key: str) -> bool:
    """Whether both tables hold the same rows equally often; each is read once and dealt out by ``key``."""
    signed = a.withColumn("_n", F.lit(1)).unionByName(b.withColumn("_n", F.lit(-1)))
    parts = tasks_for(a.sparkSession, 2 * a.count(), ROWS_PER_TASK)
    return signed.repartition(parts, key).groupBy(*a.columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0").isEmpty()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, storing it in the shared checkpoint folder.

    Used for intermediate tables that later steps both size-check and join, so
    their inputs are not read twice. Rows stay in the partitions where they are, in
    the form that Spark computes with. The stored copy survives the loss of an executor.
    """
    from cantus.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_scope = threading.local()


def store(df: DataFrame) -> DataFrame:
    """:func:`materialize` for tables of many narrow rows: compressed columns take a fraction of the space.

    How rows are dealt out is not kept. The files stay, unless :func:`temporary_tables` removes them.
    """
    from cantus.session import run_dir

    path = run_dir(df.sparkSession, "stored")
    getattr(_scope, "paths", []).append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes at its end what :func:`store` wrote inside, so that a stream does not fill the shared folder."""
    outer, _scope.paths = getattr(_scope, "paths", []), []
    try:
        yield
    finally:
        made, _scope.paths = _scope.paths, outer
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def dense_index(df: DataFrame, order_col: str, out_col: str = "seq", bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in ``order_col`` order.

    ``order_col`` must be a unique integer column. Instead of one global window
    (a single task), rows are cut into ranges of ``bucket_width`` values; a small
    aggregate gives the rows before each range, and each range is numbered in
    its own task.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)).cast("long"))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    within = Window.partitionBy("_bucket").orderBy(order_col)
    return (
        bucketed.join(offsets, "_bucket")  # the numbering needs each range in one task anyway
        .withColumn(out_col, (F.col("_start") + F.row_number().over(within) - 1).cast("long"))
        .drop("_bucket", "_start")
    )
