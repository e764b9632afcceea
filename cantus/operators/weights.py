"""Term weighting: maximum-tf normalisation, inverse frequencies, norms and vectors.

Item-level steps group by ``item_id``; when the counts arrive hash-partitioned
by that key (as the catalog merge leaves them) these windows and aggregates run
without another shuffle. Query-side steps group by the batch and theme columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantus.functions.text import NTF_FLOOR, augmented_tf as ntf_expr, smoothed_idf as idf_expr
from cantus.operators.vocabulary import vocabulary_lookup

QUERY_KEYS = ("batch", "theme")


def normalise_counts(counts: DataFrame, keys: Sequence[str], floor: float = NTF_FLOOR, out: str = "ntf") -> DataFrame:
    """Add ``out = floor + (1 - floor) * tf / max tf of the group`` to rows with tf > 0."""
    w = Window.partitionBy(*keys)
    return counts.filter(F.col("tf") > 0).withColumn(out, ntf_expr(F.col("tf"), F.max("tf").over(w), floor))


def with_norm(weights: DataFrame, keys: Sequence[str], weight: str = "weight") -> DataFrame:
    """Add ``norm``, the Euclidean norm of each group's weights, to every row."""
    w = Window.partitionBy(*keys)
    return weights.withColumn("norm", F.sqrt(F.sum(F.col(weight) * F.col(weight)).over(w)))


# ----- catalog side -------------------------------------------------------------------------


def augmented_tf(item_counts: DataFrame, floor: float = NTF_FLOOR) -> DataFrame:
    """(item_id, term_id, ntf) from vocabulary-only counts (item_id, term_id, tf)."""
    return normalise_counts(item_counts, ["item_id"], floor).select("item_id", "term_id", "ntf")


def document_frequency(item_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per vocabulary term, the number of distinct items having it (0 when none)."""
    df = (
        item_counts.filter(F.col("tf") >= 1)
        .select("item_id", "term_id")
        .distinct()
        .groupBy("term_id")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    return (
        vocabulary.select("term_id")
        .join(df, "term_id", "left")
        .select("term_id", F.coalesce("df", F.lit(0)).cast("long").alias("df"))
    )


def smoothed_idf(doc_freq: DataFrame, n_items: int) -> DataFrame:
    """(term_id, idf) with ``idf = max(ln(1 + n / (1 + df)), 0)``."""
    return doc_freq.select("term_id", idf_expr(F.lit(n_items), F.col("df")).alias("idf"))


def item_weights(ntf: DataFrame, idf: DataFrame) -> DataFrame:
    """Postings (item_id, term_id, weight, norm) with ``weight = ntf * idf``."""
    lookup = vocabulary_lookup(idf, "term_id", "idf")
    weighted = ntf.join(lookup, "term_id").select(
        "item_id", "term_id", (F.col("ntf") * F.col("idf")).alias("weight")
    )
    return with_norm(weighted, ["item_id"]).select("item_id", "term_id", "weight", "norm")


def l2_norms(postings: DataFrame) -> DataFrame:
    """(item_id, norm): the Euclidean norm of each item's weights."""
    return postings.groupBy("item_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))


def sparse_vectors(postings: DataFrame, dimension: int) -> DataFrame:
    """One sparse vector per item: (item_id, size, indices, values), indices ascending."""
    packed = postings.groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("v")
    )
    return packed.select(
        "item_id",
        F.lit(dimension).cast("int").alias("size"),
        F.transform("v", lambda x: x["term_id"]).alias("indices"),
        F.transform("v", lambda x: x["weight"]).alias("values"),
    )


# ----- message side -------------------------------------------------------------------------


def term_counts(routed_terms: DataFrame, keys: Sequence[str] = QUERY_KEYS) -> DataFrame:
    """Sum term occurrences per group: (``*keys``, term_id, term, tf).

    ``routed_terms`` holds one row per message, group and term with the term's
    count in that message (``tf``).
    """
    return routed_terms.groupBy(*keys, "term_id", "term").agg(F.sum("tf").cast("long").alias("tf"))


def query_vectors(counts: DataFrame, keys: Sequence[str] = QUERY_KEYS, floor: float = NTF_FLOOR) -> DataFrame:
    """Query vectors: (``*keys``, term_id, term, weight, norm), maximum-tf normalised, no IDF."""
    weighted = normalise_counts(counts, keys, floor, out="weight")
    return with_norm(weighted, keys).select(*keys, "term_id", "term", "weight", "norm")


def block_frequency(line_terms: DataFrame, n_lines: int, vocabulary: DataFrame, size: int = 10_000) -> DataFrame:
    """Per vocabulary term, the number of full blocks of ``size`` lines containing it.

    ``line_terms`` has (seq, term_id): the dense line position and the terms of
    that line's message. Lines of the trailing partial block are ignored.
    """
    n_blocks = n_lines // size
    full = line_terms.filter(F.col("seq") < F.lit(n_blocks * size))
    per_term = (
        full.select((F.col("seq") / F.lit(size)).cast("long").alias("block"), "term_id")
        .distinct()
        .groupBy("term_id")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    return (
        vocabulary.select("term_id", "term")
        .join(per_term, "term_id", "left")
        .select(
            "term_id",
            "term",
            F.coalesce("df", F.lit(0)).cast("long").alias("df"),
            F.lit(n_blocks).cast("long").alias("n_blocks"),
        )
    )


def query_idf_weights(query: DataFrame, block_freq: DataFrame, keys: Sequence[str] = QUERY_KEYS) -> DataFrame:
    """Reweight query vectors by ``max(ln(1 + n_blocks / (1 + df)), 0)``; norms recomputed."""
    lookup = vocabulary_lookup(block_freq, "term_id", "df", "n_blocks")
    reweighted = query.join(lookup, "term_id").select(
        *keys, "term_id", (F.col("weight") * idf_expr(F.col("n_blocks"), F.col("df"))).alias("weight")
    )
    return with_norm(reweighted, keys).select(*keys, "term_id", "weight", "norm")
