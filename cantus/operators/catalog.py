"""Catalog operators: merging the two bag-of-words files, exclusions and item metadata.

Every item-level step is keyed by the track id. The merge shuffles the raw lines
once on that key; later per-item steps reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.operators.common import ITEMS_PER_TASK, bounded_broadcast, deal_out
from cantus.operators.vocabulary import vocabulary_lookup
from cantus.sources.catalog_files import parse_pairs


def winning_lines(bow_rows: DataFrame) -> DataFrame:
    """Each track's line with the greatest line_no: (track_id, line_no, split, pairs).

    All lines of the first file precede those of the second, so the later file
    wins, and within a file the later line.
    """
    return deal_out(bow_rows, "track_id", ITEMS_PER_TASK).groupBy("track_id").agg(
        F.max_by(F.struct("line_no", "split", "pairs"), "line_no").alias("w")
    ).select("track_id", "w.line_no", "w.split", "w.pairs")


def union_splits(bow_rows: DataFrame) -> DataFrame:
    """(track_id, orig_id, tf) of each track's winning line only; losing lines never merge in."""
    return parse_pairs(winning_lines(bow_rows), ["track_id"])


def drop_excluded_items(counts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Counts of tracks not in the exclusion list (exact, case-sensitive ids)."""
    return counts.join(bounded_broadcast(excluded.select("track_id")), "track_id", "left_anti")


def remap_counts(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map 1-based header positions to vocabulary indices, dropping removed terms.

    Returns (item_id, term_id, tf).
    """
    lookup = vocabulary_lookup(vocabulary, "orig_id", "term_id")
    return counts.join(lookup, "orig_id").select(
        F.col("track_id").alias("item_id"), "term_id", "tf"
    )


def unusable_items(bow_rows: DataFrame, merged: DataFrame, vocabulary: DataFrame, metadata: DataFrame) -> DataFrame:
    """Catalog tracks that cannot be indexed.

    A track is unusable when its winning line has no vocabulary term (an empty
    line included) or it has no complete metadata line. The exclusion list is
    not consulted.
    """
    tracks = bow_rows.select(F.col("track_id").alias("item_id")).distinct()
    with_terms = remap_counts(merged, vocabulary).select("item_id").distinct()
    no_terms = tracks.join(with_terms, "item_id", "left_anti")
    no_metadata = tracks.join(metadata.select("item_id"), "item_id", "left_anti")
    return no_terms.unionByName(no_metadata).distinct()


def index_counts(bow_rows: DataFrame, excluded: DataFrame, metadata: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(item_id, term_id, tf) of the index items, in one pass over the item lines.

    These are the tracks with complete metadata that aren't listed as excluded and
    whose winning line has a vocabulary term. Whole lines are dropped before they
    are taken apart, and both joins keep the lines where the merge has put them.
    """
    lines = drop_excluded_items(winning_lines(bow_rows), excluded)
    known = lines.join(metadata.select(F.col("item_id").alias("track_id")), "track_id", "left_semi")
    return remap_counts(parse_pairs(known, ["track_id"]), vocabulary)


def attach_metadata(items: DataFrame, metadata: DataFrame) -> DataFrame:
    """Artist and title of every index item, and only of index items."""
    return metadata.join(items.select("item_id"), "item_id", "left_semi").select("item_id", "artist", "title")


def cap_catalog(postings: DataFrame, n: int, parts: int = 64) -> DataFrame:
    """Postings of the ``n`` index items with the smallest item_id (string order).

    Weights and norms are kept as they are. The ids are range-partitioned, a
    per-range summary (first id, last id, count) locates the range holding the
    n-th id, and only that one range is sorted; no task sees all ids.
    """
    ids = postings.select("item_id").distinct()
    ranges = (
        ids.repartitionByRange(parts, "item_id")
        .groupBy(F.spark_partition_id().alias("_part"))
        .agg(F.min("item_id").alias("lo"), F.max("item_id").alias("hi"), F.count(F.lit(1)).alias("cnt"))
        .orderBy("lo")
        .collect()
    )
    before, cut_hi, rest = 0, None, None
    for r in ranges:
        if before + r["cnt"] <= n:
            before += r["cnt"]
            cut_hi = r["hi"]
            continue
        rest = (r["lo"], r["hi"], n - before)
        break
    kept = ids.filter(F.lit(False))
    if cut_hi is not None:
        kept = ids.filter(F.col("item_id") <= F.lit(cut_hi))
    if rest is not None and rest[2] > 0:
        lo, hi, m = rest
        inside = ids.filter((F.col("item_id") >= F.lit(lo)) & (F.col("item_id") <= F.lit(hi)))
        kept = kept.unionByName(inside.orderBy("item_id").limit(m))
    return postings.join(kept, "item_id", "left_semi")


__all__ = [
    "winning_lines",
    "union_splits",
    "drop_excluded_items",
    "remap_counts",
    "unusable_items",
    "index_counts",
    "attach_metadata",
    "cap_catalog",
]


# ----- reference SQL (DuckDB) ---------------------------------------------------------------

UNION_SPLITS_SQL = r"""
WITH winning AS (SELECT track_id, arg_max(pairs, line_no) AS pairs FROM bow_rows GROUP BY track_id),
pieces AS (SELECT track_id, unnest(string_split(pairs, ',')) AS piece FROM winning)
SELECT track_id, TRY_CAST(split_part(piece, ':', 1) AS INTEGER) AS orig_id,
       SUM(TRY_CAST(split_part(piece, ':', 2) AS BIGINT)) AS tf
FROM pieces WHERE regexp_full_match(piece, '[0-9]+:[0-9]+')
GROUP BY track_id, orig_id
"""

DROP_EXCLUDED_ITEMS_SQL = f"""
WITH merged AS ({UNION_SPLITS_SQL})
SELECT * FROM merged
WHERE track_id NOT IN (SELECT regexp_replace(track_id, '[\\r\\n]', '', 'g') FROM excluded_ids)
"""
