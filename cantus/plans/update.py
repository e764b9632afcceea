"""Takes later catalog files into a stored index.

Beside the index itself, the term counts and line numbers of all tracks are stored.
An update replaces the tracks that it brings newer lines for, and weights are then
computed from the stored counts: the number of items and the document frequencies
change with every track, and all weights with them. Earlier catalog files aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantus.operators import catalog as cat
from cantus.operators import weights as wt
from cantus.operators.common import deal_out
from cantus.plans.index import VOCABULARY_SCHEMA, Index, save_index
from cantus.sources.catalog_files import parse_pairs

LINES = "item_id STRING, line_no LONG"
COUNTS = "item_id STRING, term_id INT, tf LONG"


def _store(spark: SparkSession, path: str, lines: DataFrame, counts: DataFrame, vocabulary: DataFrame, metadata: DataFrame) -> None:
    """Write the tables that updates start from, then the index that follows from them."""
    lines.write.parquet(f"{path}/lines")
    counts.write.parquet(f"{path}/counts")
    stored = deal_out(spark.read.schema(COUNTS).parquet(f"{path}/counts"), "item_id")
    known = stored.join(metadata.select("item_id"), "item_id", "left_semi")
    n_items = known.agg(F.count_distinct("item_id")).first()[0]
    idf = wt.smoothed_idf(wt.document_frequency(known, vocabulary), n_items)
    items = cat.attach_metadata(known.select("item_id").distinct(), metadata)
    save_index(Index(vocabulary, wt.item_weights(wt.augmented_tf(known), idf), items), path)


def _parsed(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return cat.remap_counts(parse_pairs(lines, ["track_id"]), vocabulary)


def start_index(spark: SparkSession, path: str, bow_rows: DataFrame, vocabulary: DataFrame, excluded: DataFrame, metadata: DataFrame) -> None:
    """Store an index of the catalog's first file at ``path``, a new folder, such that it can be updated."""
    lines = cat.drop_excluded_items(cat.winning_lines(bow_rows), excluded)
    _store(spark, path, lines.select(F.col("track_id").alias("item_id"), "line_no"), _parsed(lines, vocabulary), vocabulary, metadata)


def update_index(spark: SparkSession, old: str, new: str, bow_rows: DataFrame, excluded: DataFrame, metadata: DataFrame) -> None:
    """Store the index at ``old`` with further item lines at ``new``, a new folder; ``old`` stays readable.

    A track takes its line of the greatest line_no, so lines that come late or
    twice change nothing. One whose new line has no vocabulary term leaves the index.
    """
    vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{old}/vocabulary")
    known = spark.read.schema(LINES).parquet(f"{old}/lines")
    came = cat.drop_excluded_items(cat.winning_lines(bow_rows), excluded)
    before = known.select(F.col("item_id").alias("track_id"), F.col("line_no").alias("before"))
    newer = came.join(before, "track_id", "left").filter(F.col("before").isNull() | (F.col("line_no") > F.col("before"))).drop("before").persist()
    changed = newer.select(F.col("track_id").alias("item_id"), "line_no")
    counts = spark.read.schema(COUNTS).parquet(f"{old}/counts").join(changed, "item_id", "left_anti")
    _store(spark, new, known.join(changed, "item_id", "left_anti").unionByName(changed), counts.unionByName(_parsed(newer, vocabulary)), vocabulary, metadata)
    newer.unpersist()
