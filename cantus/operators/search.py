"""Cosine scoring of query vectors against the catalog postings, and top-k ranking.

Scoring is a sparse matrix product written as an equi-join on ``term_id``
followed by a sum per (query, item): only shared terms are ever touched.

Two physical shapes, chosen from the checked size of the query side:

* **broadcast** - the query vectors (bounded: a micro-batch has at most
  themes x vocabulary rows) go to every executor; the postings stay where
  they are, and when they are hash-partitioned by ``item_id`` the per-item sum
  needs no shuffle at all;
* **chunked** - many queries (a backfill over all batches, or per-user
  profiles): queries are cut into chunks of about ``broadcast_rows`` rows, and
  each chunk is one broadcast join against the same item-partitioned postings;
  with more than ``MAX_BROADCAST_CHUNKS`` chunks, postings are cut into item
  blocks too and each (block, chunk) cell is one co-partitioned join and sum.
  Neither the partial products nor a frequent term's postings are ever
  shuffled by term.

Ranking many queries needs no score of most pairs. Items and queries are then packed
into blocks. The side with fewer terms is broadcast to the other, which stays where it
is, a bounded part at a time, and only each query's best leave a task. Neither side is
copied in a shuffle. Pairs are first estimated in single precision, and those that may
be among a query's best are then scored exactly.

Ranking keeps ties with ``rank()`` on scores rounded to 6 places; Spark plans
``rank() <= k`` as a partial per-partition limit before the shuffle
(``WindowGroupLimit``), so only about k rows per group and partition move.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantus.operators.common import BROADCAST_ROWS, bounded_broadcast, materialize
from cantus.operators.weights import QUERY_KEYS

# Digits kept when comparing scores for ranking, so summation order never splits a tie.
RANK_DIGITS = 6
# Default size of a ranked list.
TOP_K = 10


# Most (query, item) sums held by one aggregation task; sets the item partition count.
GROUPS_PER_TASK = 2_000_000
# Query-item pairs above which queries are ranked by blocks of dense vectors.
MATRIX_MIN_PAIRS = 5_000_000
# Scores estimated at once, about, and how many queries they belong to.
MATRIX_CELLS = 1 << 23
CHUNK_QUERIES = 1024
# Terms of packed vectors that are broadcast at once, about; each takes 16 bytes.
SENT_TERMS = 4_000_000
# Fewest items that are made a block of their own to keep all cores busy.
BLOCK_ITEMS = 256
# Terms that a larger share of a block's items has are multiplied as a dense matrix, others item by item.
DENSE_SHARE = 0.05
# The same for terms that a larger share of all pairs of an item and a query have in common.
DENSE_PAIRS = 0.0005
# Terms of fewer items than this share are added item by item even if most queries have them.
ROW_SHARE = 0.02
# Most query chunks scored as separate broadcast joins; beyond it, replicated (item block x chunk) cells.
MAX_BROADCAST_CHUNKS = 64
# Vectors that queries are blended with in one pass.
OTHERS_AT_ONCE = 64
# Spare room per chunk, as query sizes vary between chunks.
CHUNK_HEADROOM = 1.5


def _scoring_inputs(query: DataFrame, postings: DataFrame, keys: Sequence[str]):
    """Unit-length query and item weights keyed by a numeric query id.

    Returns (groups, q, p): ``groups`` maps each query (``*keys``) to ``_qid``
    (small, stored once); ``q`` is (_qid, term_id, qw) and ``p`` is (item_id,
    term_id, dw), both divided by their norms so a dot product is the cosine.
    Zero-norm vectors are skipped.
    """
    live = query.filter(F.col("norm") > 0)
    groups = materialize(live.select(*keys).distinct().withColumn("_qid", F.monotonically_increasing_id()))
    q = live.join(bounded_broadcast(groups), list(keys)).select(
        "_qid", "term_id", (F.col("weight") / F.col("norm")).alias("qw")
    )
    p = postings.filter(F.col("norm") > 0).select(
        "item_id", "term_id", (F.col("weight") / F.col("norm")).alias("dw")
    )
    return groups, q, p


def _dot(q: DataFrame, p: DataFrame, n_queries: int, n_items: int, broadcast_rows: int,
         item_blocks: int | None) -> DataFrame:
    """(_qid, item_id, score): the sparse product of unit query and item vectors."""
    spark = q.sparkSession
    floor_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_q_rows = q.limit(broadcast_rows + 1).count()
    if n_q_rows <= broadcast_rows:
        parts = item_blocks or max(floor_parts, math.ceil(n_items * n_queries / GROUPS_PER_TASK))
        pairs = p.repartition(parts, "item_id").join(F.broadcast(q), "term_id")
        return pairs.groupBy("_qid", "item_id").agg(
            F.least(F.sum(F.col("qw") * F.col("dw")), F.lit(1.0)).alias("score")
        )
    n_rows = q.count()
    chunks = math.ceil(CHUNK_HEADROOM * n_rows / broadcast_rows)
    if chunks <= MAX_BROADCAST_CHUNKS:
        # One broadcast join per query chunk, all against the same item-partitioned postings
        # (Spark reuses that one exchange); each chunk's sum stays local to its item partition.
        per_chunk = math.ceil(n_queries / chunks)
        parts = item_blocks or max(floor_parts, math.ceil(n_items * per_chunk / GROUPS_PER_TASK))
        by_item = p.repartition(parts, "item_id")
        pieces = [
            by_item.join(F.broadcast(q.filter(F.pmod(F.col("_qid"), F.lit(chunks)) == c)), "term_id")
            .groupBy("_qid", "item_id")
            .agg(F.least(F.sum(F.col("qw") * F.col("dw")), F.lit(1.0)).alias("score"))
            for c in range(chunks)
        ]
        return reduce(DataFrame.unionByName, pieces)
    blocks = item_blocks or floor_parts
    qx = q.withColumn("_c", F.pmod(F.col("_qid"), F.lit(chunks))).withColumn(
        "_b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    px = p.withColumn("_b", F.pmod(F.hash("item_id"), F.lit(blocks))).withColumn(
        "_c", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    )
    cells = blocks * chunks
    pairs = px.repartition(cells, "_b", "_c").join(qx.repartition(cells, "_b", "_c"), ["_b", "_c", "term_id"])
    return pairs.groupBy("_b", "_c", "_qid", "item_id").agg(
        F.least(F.sum(F.col("qw") * F.col("dw")), F.lit(1.0)).alias("score")
    ).drop("_b", "_c")


def cosine_scores(query: DataFrame, postings: DataFrame, keys: Sequence[str] = QUERY_KEYS,
                  include_zero: bool = False, broadcast_rows: int = BROADCAST_ROWS,
                  item_blocks: int | None = None) -> DataFrame:
    """(``*keys``, item_id, score) for every query and item sharing a term.

    ``query`` is (``*keys``, term_id, weight, norm) and ``postings`` is
    (item_id, term_id, weight, norm). Zero-norm vectors are skipped. With
    ``include_zero`` every item also gets a zero row for each query.
    """
    groups, q, p = _scoring_inputs(query, postings, keys)
    n_items = p.select("item_id").distinct().count()
    scores = _dot(q, p, groups.count(), n_items, broadcast_rows, item_blocks).filter(F.col("score") > 0)
    labelled = scores.join(bounded_broadcast(groups), "_qid").select(*keys, "item_id", "score")
    if not include_zero:
        return labelled
    everything = p.select("item_id").distinct().join(bounded_broadcast(groups.select(*keys)), how="inner")
    return everything.join(labelled, [*keys, "item_id"], "left").select(
        *keys, "item_id", F.coalesce("score", F.lit(0.0)).alias("score")
    )


def fair_size(spark: SparkSession, n: int, most: int) -> int:
    """How many of ``n`` vectors make a block: several blocks for each core, as far as they aren't small."""
    return min(max(1, most), max(BLOCK_ITEMS, n // (4 * spark.sparkContext.defaultParallelism)))


def pack_vectors(vectors: DataFrame, name: str, weight: str, n: int, size: int) -> DataFrame:
    """(part, ids, row, term, weight): about ``size`` of the ``n`` vectors in each row, stored once.

    ``vectors`` is (``name``, term_id, ``weight``) with each term once per vector. The last three columns
    are arrays in binary form, in term order; ``row`` is a vector's place in ``ids``.
    """
    parts = max(1, math.ceil(n / size))
    id_type = vectors.schema[name].dataType.simpleString()

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("term_id")
        row, ids = pd.factorize(rows["id"])
        return pd.DataFrame({
            "part": [int(rows["part"].iloc[0])], "ids": [ids.tolist()], "row": [row.astype(np.int32).tobytes()],
            "term": [rows["term_id"].to_numpy(np.int32).tobytes()], "weight": [rows["weight"].to_numpy(float).tobytes()],
        })

    spread = vectors.select(
        F.pmod(F.xxhash64(name), F.lit(parts)).cast("int").alias("part"), F.col(name).alias("id"), "term_id", F.col(weight).alias("weight"),
    )
    # Ranges of parts, as hashing few of them would leave some tasks without any.
    tasks = min(parts, max(4 * vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(parts / 8)))
    packed = spread.repartitionByRange(tasks, "part").groupBy("part").applyInPandas(
        pack, f"part int, ids array<{id_type}>, row binary, term binary, weight binary"
    )
    return materialize(packed)


def pack_items(p: DataFrame, n_items: int) -> DataFrame:
    """Unit item vectors in blocks."""
    return pack_vectors(p, "item_id", "dw", n_items, fair_size(p.sparkSession, n_items, MATRIX_CELLS // CHUNK_QUERIES))


class Block:
    """Sparse vectors, to be multiplied with others."""

    def __init__(self, n: int, row: bytes, term: bytes, weight: bytes):
        self.n = n
        self.row, self.term, self.weight = np.frombuffer(row, np.int32), np.frombuffer(term, np.int32), np.frombuffer(weight, float)
        self.terms, starts = np.unique(self.term, return_index=True)
        self.bounds = np.append(starts, len(self.row))
        self.common = np.diff(self.bounds) > DENSE_SHARE * n

    def dense(self, terms: np.ndarray, kind: type) -> np.ndarray:
        """(terms x vectors) of weights for some ascending ``terms``."""
        out = np.zeros((len(terms), self.n), kind)
        if len(terms):
            place = np.minimum(np.searchsorted(terms, self.term), len(terms) - 1)
            own = terms[place] == self.term
            out[place[own], self.row[own]] = self.weight[own]
        return out

    def product(self, terms: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """(items x vectors) of dot products; ``vectors`` has a row for each of the ascending ``terms``."""
        _, own, theirs = np.intersect1d(self.terms, terms, assume_unique=True, return_indices=True)
        common = self.common[own]
        dense = np.zeros((self.n, int(common.sum())))
        for column, i in enumerate(own[common].tolist()):
            part = slice(self.bounds[i], self.bounds[i + 1])
            dense[self.row[part], column] = self.weight[part]
        out = dense @ vectors[theirs[common]]
        for i, j in zip(own[~common].tolist(), theirs[~common].tolist(), strict=True):
            part = slice(self.bounds[i], self.bounds[i + 1])
            out[self.row[part]] += self.weight[part, None] * vectors[j]
        return out


def _estimates(items: Block, queries: Block) -> np.ndarray:
    """(items x queries) of dot products in single precision; terms that few pairs share cost those pairs only."""
    terms, a, b = np.intersect1d(items.terms, queries.terms, assume_unique=True, return_indices=True)
    pairs = np.diff(items.bounds)[a] * np.diff(queries.bounds)[b]
    many = pairs > DENSE_PAIRS * items.n * queries.n
    common = many & (np.diff(items.bounds)[a] > ROW_SHARE * items.n)
    out = items.dense(terms[common], np.float32).T @ queries.dense(terms[common], np.float32)
    item_weight, query_weight = items.weight.astype(np.float32), queries.weight.astype(np.float32)
    # Few items have these terms, but many queries do: whole rows are added for those items.
    for i, weights in zip(a[many & ~common].tolist(), queries.dense(terms[many & ~common], np.float32), strict=True):
        rows = slice(items.bounds[i], items.bounds[i + 1])
        out[items.row[rows]] += item_weight[rows, None] * weights
    for i, j in zip(a[~many].tolist(), b[~many].tolist(), strict=True):
        rows, columns = slice(items.bounds[i], items.bounds[i + 1]), slice(queries.bounds[j], queries.bounds[j + 1])
        out[items.row[rows, None], queries.row[columns]] += item_weight[rows, None] * query_weight[columns]
    return out


def _exact(items: Block, queries: Block) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the dot products of some pairs, named by their places in ``items`` and ``queries``."""
    order = np.argsort(items.row, kind="stable")
    starts = np.searchsorted(items.row[order], np.arange(items.n + 1))
    term, own = items.term[order], items.weight[order]
    # Terms that no query has meet a last column of zeros.
    weights = np.zeros((queries.n, len(queries.terms) + 1))
    weights[queries.row, np.searchsorted(queries.terms, queries.term)] = queries.weight
    place = np.where(np.isin(term, queries.terms), np.searchsorted(queries.terms, term), len(queries.terms))

    def products(item: np.ndarray, query: np.ndarray) -> np.ndarray:
        n = starts[item + 1] - starts[item]
        pair = np.repeat(np.arange(len(item)), n)
        entry = np.arange(len(pair)) + np.repeat(starts[item] - np.cumsum(n) + n, n)
        return np.bincount(pair, own[entry] * weights[query[pair], place[entry]], len(item))

    return products


def _may_be_best(estimates: np.ndarray, least: np.ndarray, k: int, error: float) -> tuple[np.ndarray, np.ndarray]:
    """Places, by column, of the scores above 0 that may reach ``least`` and be among their column's ``k`` best, ties included.

    ``error`` is how far the estimates may be off.
    """
    if len(estimates) > k:
        # Each part's highest score belongs to another item, so the k-th of them isn't above the k-th of all.
        parts = min(len(estimates), 8 * k)
        size = len(estimates) // parts
        highest = estimates[: parts * size].reshape(parts, size, -1).max(1)
        least = np.maximum(least, np.partition(highest, -k, axis=0)[-k] - error)
    lowest = np.maximum(least - error - 2 * 10**-RANK_DIGITS, np.finfo(np.float32).tiny).astype(np.float32)
    item, column = np.divmod(np.flatnonzero(estimates >= lowest), estimates.shape[1])
    order = np.argsort(column, kind="stable")
    return item[order], column[order]


def _best(scores: np.ndarray, column: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """Which ``scores`` above 0 are among the ``k`` best of their ``column`` and reach ``least``, which is raised to the k-th best.

    Scores that may round to that of the k-th best stay.
    """
    order = np.lexsort((-scores, column))
    kth = np.searchsorted(column[order], np.arange(len(least))) + k - 1
    full = np.flatnonzero(kth < np.searchsorted(column[order], np.arange(len(least)), "right"))
    least[full] = np.maximum(least[full], scores[order[kth[full]]] - 1.5 * 10**-RANK_DIGITS)
    return np.flatnonzero((scores > 0) & (scores >= least[column]))


def _best_by_blocks(q: DataFrame, items: DataFrame, n_queries: int, k: int,
                    blends: list[tuple[float, dict[int, float]]] = ()) -> DataFrame:
    """(_qid, blend, item_id, score) with every query's ``k`` best of all ``items``, ties included, and some that follow.

    ``items`` are packed. Queries with fewer terms than they go to all items, in parts of about ``SENT_TERMS``
    terms. Otherwise the items go to the queries, and one task finds the best of all items that it gets.

    Each blend is a share and a unit vector: queries are then ranked once for each
    blend, by that share of their own score and the rest of the vector's score.
    """
    blends = list(blends) or [(1.0, {})]
    shares = [share for share, _ in blends]
    other_terms = np.array(sorted({t for _, vector in blends for t in vector}), np.int32)
    others = np.array([[vector.get(t, 0.0) for _, vector in blends] for t in other_terms.tolist()]).reshape(-1, len(blends))

    n_terms = q.count()
    n_item_terms = items.agg(F.sum(F.length("term") / 4)).first()[0] or 0
    send_items = n_item_terms < n_terms
    size = fair_size(q.sparkSession, n_queries, CHUNK_QUERIES) if send_items else CHUNK_QUERIES

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached: dict = {}
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            here = (row.part, row.ids, row.row, row.term, row.weight)
            for there in zip(row.parts, row.all_ids, row.rows, row.terms, row.weights, strict=True):
                (_, ids, *item_data), (chunk, q_ids, *query_data) = (there, here) if send_items else (here, there)
                items, queries = Block(len(ids), *item_data), Block(len(q_ids), *query_data)
                added = np.minimum(items.product(other_terms, others), 1.0)
                item_ids, query_ids = np.asarray(ids, object), np.asarray(q_ids)
                cosines, exact = _estimates(items, queries), _exact(items, queries)
                # Each term that a pair shares adds one rounding at most, and so do the weights.
                error = (np.bincount(items.row).max() + 4) * float(np.finfo(np.float32).eps)
                for number, share in enumerate(shares):
                    rest = (1 - share) * added[:, number]
                    scores = cosines if share == 1 else np.float32(share) * cosines + rest[:, None].astype(np.float32)
                    least = reached.setdefault((chunk, number), np.zeros(len(query_ids)))
                    item, column = _may_be_best(scores, least, k, error)
                    found = share * np.minimum(exact(item, column), 1.0) + rest[item]
                    kept = _best(found, column, least, k)
                    yield pd.DataFrame({"_qid": query_ids[column[kept]], "blend": number, "item_id": item_ids[item[kept]], "score": found[kept]})

    chunks = pack_vectors(q, "_qid", "qw", n_queries, size)
    stay, sent = (chunks, items) if send_items else (items, chunks)
    n_sent = min(n_terms, n_item_terms)
    passes = max(1, min(sent.count(), math.ceil(n_sent / SENT_TERMS)))
    found = []
    for i in range(passes):
        # One row, so that what stays is joined and handed over once, and not with each block.
        some = sent.filter(F.col("part") % passes == i).agg(F.collect_list(F.struct("*")).alias("s")).select(
            *(F.col("s")[c].alias(name) for c, name in (("part", "parts"), ("ids", "all_ids"), ("row", "rows"), ("term", "terms"), ("weight", "weights")))
        )
        pairs = stay.crossJoin(F.broadcast(some))
        cells = pairs.mapInPandas(best, "_qid long, blend int, item_id string, score double")
        # One after the other, so that one part of what is sent is in memory at a time.
        found.append(cells if passes == 1 else materialize(rank_within(cells, ["_qid", "blend"], "score", k).drop("rank")))
    return reduce(DataFrame.unionByName, found)


def top_scores(query: DataFrame, postings: DataFrame, k: int = 10, keys: Sequence[str] = QUERY_KEYS,
               strict: bool = False, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """(``*keys``, item_id, score, rank): the ranked best items of every query, exactly.

    Few queries are scored by a join; many by blocks of dense vectors, which
    gives the same rows without storing a score for each pair.
    """
    groups, q, p = _scoring_inputs(query, postings, keys)
    n_items = p.select("item_id").distinct().count()
    n_queries = groups.count()
    if n_items * n_queries > MATRIX_MIN_PAIRS:
        scores = _best_by_blocks(q, pack_items(p, n_items), n_queries, k).drop("blend")
    else:
        scores = _dot(q, p, n_queries, n_items, broadcast_rows, None).filter(F.col("score") > 0)
    ranked = rank_within(scores, ["_qid"], "score", k, "item_id" if strict else None)
    return ranked.join(bounded_broadcast(groups), "_qid").select(*keys, "item_id", "score", "rank")


def similar_items(postings: DataFrame, k: int = TOP_K) -> DataFrame:
    """(item_id, similar_id, rank, score): for each item, the other items of highest cosine, ties kept."""
    items = postings.withColumnRenamed("item_id", "asked")
    # An item is among its own k + 1 best, so that k others are left.
    best = top_scores(items, postings, k + 1, ["asked"]).filter(F.col("asked") != F.col("item_id")).drop("rank")
    ranked = rank_within(best, ["asked"], "score", k)
    return ranked.select(F.col("asked").alias("item_id"), F.col("item_id").alias("similar_id"), F.col("rank").cast("int"), "score")


def top_blends(query: DataFrame, others: DataFrame, postings: DataFrame, share: float, k: int = TOP_K,
               keys: Sequence[str] = QUERY_KEYS, label: str = "theme") -> DataFrame:
    """(``*keys``, ``label``, item_id, score, rank): for each query and each of a few ``others``, the best items of both.

    The score is ``share`` times the query's cosine plus the rest of the other
    vector's; a vector that has no term in common with an item counts 0. ``others``
    is (``label``, term_id, weight, norm). They go to every task, ``OTHERS_AT_ONCE`` at a time.
    """
    groups, q, p = _scoring_inputs(query, postings, keys)
    n_items, n_queries = p.select("item_id").distinct().count(), groups.count()
    labels = [r[0] for r in others.filter("norm > 0").select(label).distinct().sort(label).collect()]
    parts = []
    items = pack_items(p, n_items)
    for first in range(0, len(labels), OTHERS_AT_ONCE):
        some = labels[first : first + OTHERS_AT_ONCE]
        vectors: dict = {name: {} for name in some}
        for r in others.filter(F.col(label).isin(some)).collect():
            vectors[r[label]][r["term_id"]] = r["weight"] / r["norm"]
        names = F.array(*(F.lit(name) for name in some))
        best = _best_by_blocks(q, items, n_queries, k, [(share, vectors[name]) for name in some])
        parts.append(best.select("_qid", F.get(names, F.col("blend")).alias(label), "item_id", "score"))
    if not parts:
        nothing = groups.crossJoin(others.select(label).limit(0))
        return nothing.select(*keys, label, F.lit("").alias("item_id"), F.lit(0.0).alias("score"), F.lit(0).alias("rank"))
    ranked = rank_within(reduce(DataFrame.unionByName, parts), ["_qid", label], "score", k)
    return ranked.join(bounded_broadcast(groups), "_qid").select(*keys, label, "item_id", "score", "rank")


def rank_within(df: DataFrame, keys: Sequence[str], value: str, k: int, strict_tiebreak: str | None = None) -> DataFrame:
    """Rows whose rank on ``value`` (rounded, descending) is at most ``k`` within ``keys``.

    Ties are kept (``rank()``), unless ``strict_tiebreak`` names a column: then
    the order is completed by that column ascending and exactly the first ``k``
    rows (``row_number()``) are kept.
    """
    rounded = F.round(F.col(value), RANK_DIGITS)
    if strict_tiebreak is None:
        w = Window.partitionBy(*keys).orderBy(rounded.desc())
        fn = F.rank()
    else:
        w = Window.partitionBy(*keys).orderBy(rounded.desc(), F.col(strict_tiebreak).asc())
        fn = F.row_number()
    return df.withColumn("rank", fn.over(w)).filter(F.col("rank") <= k)


def top_items(scores: DataFrame, metadata: DataFrame, k: int = TOP_K, keys: Sequence[str] = QUERY_KEYS,
              strict: bool = False, ranked: bool = False) -> DataFrame:
    """Best items per group with artist and title: (``*keys``, rank, item_id, artist, title, score).

    ``scores`` are all scores, or (with ``ranked``) rows already ranked by
    :func:`top_scores`. Metadata is attached after ranking, to the few
    surviving rows only.
    """
    if not ranked:
        scores = rank_within(scores.filter(F.col("score") > 0), keys, "score", k, "item_id" if strict else None)
    return scores.join(metadata.select("item_id", "artist", "title"), "item_id").select(
        *keys, F.col("rank").cast("int"), "item_id", "artist", "title", "score"
    )


def top_terms(query: DataFrame, vocabulary: DataFrame, k: int = TOP_K, keys: Sequence[str] = QUERY_KEYS) -> DataFrame:
    """Heaviest query terms per group, ties kept: (``*keys``, rank, term_id, term, display, weight)."""
    ranked = rank_within(query.select(*keys, "term_id", "weight"), keys, "weight", k)
    lookup = bounded_broadcast(vocabulary.select("term_id", "term", "display"))
    return ranked.join(lookup, "term_id").select(
        *keys, F.col("rank").cast("int"), "term_id", "term", "display", "weight"
    )


def latest_rows(df: DataFrame, group: str = "theme", order: str = "batch") -> DataFrame:
    """The rows of each group's latest ``order`` value (one small aggregate, then a semi join)."""
    latest = df.groupBy(group).agg(F.max(order).alias(order))
    return df.join(latest, [group, order], "left_semi")
