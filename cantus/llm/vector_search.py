"""Exact search for the vectors of highest inner product, by k-d trees.

Vectors are dealt into shards, and each shard is split at medians into a k-d tree
whose nodes keep tight bounding boxes. A query's product with any vector of a box
is at most its product with the box's best corner. Queries go down the tree while
that bound reaches their k-th best score, then visit leaves from the best bound on.

The first shard is searched before the others. Its k-th best scores are passed on,
so that most queries enter the other shards with a bound already.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cantus.operators.common import materialize

TOP = 20
# Vectors of a shard, and queries that meet it in one task.
SHARD, QUERIES = 8_192, 8_192
LEAF = 128
# Queries that go through a tree together.
TOGETHER = 256
# Largest sum that double precision adds exactly.
EXACT = 1 << 53


def split(vectors: np.ndarray) -> list[np.ndarray]:
    """The rows of each leaf: halves at the median of the widest component, down to ``LEAF`` rows.

    All leaves are at one depth, and neighbours in the list have the same parent.
    """
    leaves = [np.arange(len(vectors))]
    for _ in range(max(0, math.ceil(math.log2(max(1, len(vectors)) / LEAF)))):
        halves = []
        for rows in leaves:
            part = vectors[rows]
            widest = np.argmax(part.max(0) - part.min(0))
            order = np.argpartition(part[:, widest], middle := len(rows) // 2)
            halves += [rows[order[:middle]], rows[order[middle:]]]
        leaves = halves
    return leaves


class Tree:
    """A k-d tree over the rows of one shard, in ascending order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, slack: float = 0.0):
        """``slack`` is how far a bound may be out where numbers are too large to be exact."""
        self.slack = slack
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.leaves = [np.sort(rows) for rows in split(self.vectors)]
        low = np.array([self.vectors[rows].min(0) for rows in self.leaves])
        high = np.array([self.vectors[rows].max(0) for rows in self.leaves])
        self.levels = [(low, high)]  # boxes from the leaves up
        while len(low) > 1:
            low, high = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])
            self.levels.append((low, high))

    def bounds(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each query and leaf, a bound on all products, or minus infinity where a node above is ruled out."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        open_ = np.ones((len(queries), 1), bool)
        for low, high in reversed(self.levels):
            if len(low) > 1:
                open_ = np.repeat(open_, 2, 1)
            nodes = np.flatnonzero(open_.any(0))
            bound = np.full(open_.shape, -np.inf)
            bound[:, nodes] = up @ high[nodes].T + down @ low[nodes].T
            open_ &= bound >= least[:, None]
        return np.where(open_, bound, -np.inf)

    def best(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of each query's ``k`` best rows that reach its ``least``; ties go to smaller ids."""
        least = least - self.slack
        bounds = self.bounds(queries.astype(np.float64), least)
        order = np.argsort(-bounds, 1, kind="stable")
        query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries.dtype)
        first, width = 0, 1
        # Each step visits as many leaves as all before it, best ones first.
        while first < len(self.leaves):
            wanted = np.zeros(bounds.shape, bool)
            np.put_along_axis(wanted, order[:, first : first + width], True, 1)
            wanted &= (bounds >= least[:, None]) & (bounds > -np.inf)
            if not wanted.any():
                break
            found = [(query, row, score)]
            for leaf in np.flatnonzero(wanted.any(0)):
                who, rows = np.flatnonzero(wanted[:, leaf]), self.leaves[leaf]
                scores = queries[who] @ self.vectors[rows].T
                good = (scores >= least[who, None]) & (self.ids[rows] != ids[who, None])
                for i in np.flatnonzero(good.sum(1) > k):
                    # Rows are in the order of their ids, which a stable sort keeps for equal scores.
                    at = np.flatnonzero(good[i])
                    good[i, at[np.argsort(-scores[i, at], kind="stable")[k:]]] = False
                i, j = np.nonzero(good)
                found.append((who[i], rows[j], scores[i, j]))
            query, row, score = (np.concatenate(x) for x in zip(*found, strict=True))
            order_ = np.lexsort((row, -score, query))
            query, row, score = query[order_], row[order_], score[order_]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            last = rank == k - 1
            least[query[last]] = np.maximum(least[query[last]], score[last] - self.slack)
            query, row, score = (x[rank < k] for x in (query, row, score))
            first += width
            width = first
        return query, row, score


def _search(vectors: DataFrame, queries: DataFrame, k: int, first: int, last: int, parts: int) -> DataFrame:
    """(query_id, vec_id, score): each query's best rows in each shard from ``first`` to ``last``."""

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        if len(rows) and len(asked):
            x, q = (np.array(column.to_list(), np.int64) for column in (rows["x"], asked["q"]))
            largest = float(abs(x).max()) * float(abs(q).max()) * x.shape[1]
            if largest < EXACT:  # matrix products are much faster in double precision
                x, q = x.astype(np.float64), q.astype(np.float64)
            tree = Tree(rows["vec_id"].to_numpy(), x, 0.0 if largest < EXACT else largest * x.shape[1] * 1e-15)
            ids, least = asked["query_id"].to_numpy(), asked["least"].fillna(-np.inf).to_numpy(np.float64)
            for i in range(0, len(q), TOGETHER):
                part = slice(i, i + TOGETHER)
                query, row, score = tree.best(ids[part], q[part], least[part], k)
                out.append(pd.DataFrame({"query_id": ids[part][query], "vec_id": tree.ids[row], "score": score.astype(np.int64)}))
        return pd.concat(out)

    met = vectors.filter(F.col("shard").between(first, last)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return met.groupBy("dims", "shard", "part").cogroup(asked.groupBy("length", "shard", "part")).applyInPandas(search, "query_id long, vec_id long, score long")


def best_matches(vectors: DataFrame, is_query: Column, k: int = TOP, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``is_query`` selects, the ``k`` other rows of highest inner product.

    Components count as the whole numbers ``floor(scale * x)``, so scores are
    exact and equal scores go to the smaller id. Vectors that are null or empty or
    hold a null or non-finite component take no part, nor do rows without an id.
    Of several vectors of one id, the greatest counts. Only vectors of the same length meet.
    """
    x = F.transform(vectors[vector_col], lambda v: F.floor(v.cast("double") * F.lit(float(scale))))
    sound = F.forall(vectors[vector_col], lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.filter(sound & (F.size(vectors[vector_col]) > 0) & vectors[id_col].isNotNull())
    rows = rows.select(vectors[id_col].cast("long").alias("vec_id"), x.alias("x"), is_query.alias("asks"))
    rows = materialize(rows.groupBy("vec_id").agg(F.max("x").alias("x"), F.max("asks").alias("asks")).withColumn("dims", F.size("x")))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    shards, parts = max(1, -(-size["rows"] // SHARD)), max(1, -(-size["queries"] // QUERIES))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    # Names of their own tell the queries from the rows that they come from.
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int")
    queries = rows.filter("asks").select(F.col("vec_id").alias("query_id"), F.col("x").alias("q"), F.col("dims").alias("length"), part.alias("part"))
    found = materialize(_search(dealt, queries.withColumn("least", F.lit(None).cast("long")), k, 0, 0, parts))
    if shards > 1:
        least = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
        bounded = queries.join(least, "query_id", "left")
        found = found.union(_search(dealt, bounded, k, 1, shards - 1, parts))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
