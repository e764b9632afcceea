"""The offline index build and its storage.

``CatalogBuild`` declares the whole catalog pipeline over the six catalog
inputs; its attributes are the intermediate tables (each one a query of its
own). The plan shuffles the raw item lines once by track id; the vocabulary,
exclusion list and IDF are small and broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cantus.functions.text import NTF_FLOOR
from cantus.operators import catalog as cat
from cantus.operators import vocabulary as voc
from cantus.operators import weights as wt
from cantus.operators.common import ITEMS_PER_TASK, deal_out, materialize, store, tasks_for
from cantus.sources import catalog_files as src


@dataclass
class Index:
    """A built or loaded index: vocabulary, postings and item metadata."""

    vocabulary: DataFrame  # term_id INT, orig_id INT, term STRING, display STRING
    postings: DataFrame  # item_id STRING, term_id INT, weight DOUBLE, norm DOUBLE
    items: DataFrame  # item_id STRING, artist STRING, title STRING


VOCABULARY_SCHEMA = "term_id INT, orig_id INT, term STRING, display STRING"
POSTINGS_SCHEMA = "item_id STRING, term_id INT, weight DOUBLE, norm DOUBLE"
ITEMS_SCHEMA = "item_id STRING, artist STRING, title STRING"


class CatalogBuild:
    """Every table of the index build, from the catalog's line tables.

    ``idf`` may be a supplied (term_id, idf) table; otherwise the smoothed IDF
    over the index items is used.
    """

    def __init__(self, header: DataFrame, stem_lines: DataFrame, stop_lines: DataFrame, bow_rows: DataFrame,
                 track_lines: DataFrame, excluded_lines: DataFrame, idf: DataFrame | None = None,
                 floor: float = NTF_FLOOR):
        self.header = src.read_bow_header(header)
        self.stopwords = src.read_stopwords(stop_lines)
        self.mapping = src.read_stem_mapping(stem_lines)
        self.clean_terms = voc.filter_clean_terms(stem_lines, "stem")
        self.usable_terms = voc.drop_stopwords(self.mapping, self.stopwords)
        self.vocabulary = materialize(voc.build_vocabulary(self.header, self.usable_terms))
        self.bow_rows = bow_rows.select("line_no", "split", "track_id", "pairs")
        self.excluded = src.read_excluded_ids(excluded_lines)
        self.merged = cat.union_splits(self.bow_rows)
        self.kept_counts = cat.drop_excluded_items(self.merged, self.excluded)
        self.metadata = src.read_item_metadata(track_lines)
        self.unusable = cat.unusable_items(self.bow_rows, self.merged, self.vocabulary, self.metadata)
        self.remapped = cat.remap_counts(self.kept_counts, self.vocabulary)
        self.counts = store(cat.index_counts(self.bow_rows, self.excluded, self.metadata, self.vocabulary))
        self.index_ids = store(self.counts.select("item_id").distinct())
        self.n_items = self.index_ids.count()
        self.items = cat.attach_metadata(self.index_ids, self.metadata)
        by_item = deal_out(self.counts, "item_id")
        self.ntf = wt.augmented_tf(by_item, floor)
        self.doc_freq = wt.document_frequency(by_item, self.vocabulary)
        self.idf = idf if idf is not None else wt.smoothed_idf(self.doc_freq, self.n_items)
        self.postings = wt.item_weights(self.ntf, self.idf)

    @property
    def dimension(self) -> int:
        return self.vocabulary.count()

    def index(self) -> Index:
        return Index(self.vocabulary, self.postings, self.items)


def build_from_tables(tables, idf: DataFrame | None = None) -> CatalogBuild:
    """The index build over a :class:`cantus.sources.tables.Tables` folder."""
    return CatalogBuild(tables.bow_header, tables.stem_map, tables.stop_lines, tables.bow_rows,
                        tables.track_lines, tables.excluded_ids, idf)


@dataclass
class CatalogFiles:
    """Paths of the catalog's text files. The header is the first bag-of-words file's line that starts with %."""

    test: str
    train: str
    stems: str
    tracks: str
    stopwords: str
    excluded: str
    idf: str | None = None


def build_from_files(spark: SparkSession, files: CatalogFiles) -> CatalogBuild:
    """The index build from text files; a track in both bag-of-words files keeps its train vector."""
    return CatalogBuild(
        src.header_from_text(spark, files.test), src.stem_lines_from_text(spark, files.stems),
        src.word_lines_from_text(spark, files.stopwords, "word"), src.bow_rows_from_files(spark, files.test, files.train),
        src.track_lines_from_text(spark, files.tracks), src.word_lines_from_text(spark, files.excluded, "track_id"),
        src.read_idf(spark, files.idf) if files.idf else None,
    )


def save_index(index: Index, path: str) -> None:
    """Write the index as three Parquet tables under ``path``, replacing an earlier one.

    Postings are written clustered by item so that each item's terms stay in one
    file, which keeps the per-item sums of scoring local to a task.
    """
    index.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
    index.items.write.mode("overwrite").parquet(f"{path}/items")
    spark = index.postings.sparkSession
    n_items = spark.read.schema(ITEMS_SCHEMA).parquet(f"{path}/items").count()
    (
        index.postings.repartition(tasks_for(spark, n_items, ITEMS_PER_TASK), "item_id")
        .sortWithinPartitions("item_id", "term_id")
        .write.mode("overwrite")
        .parquet(f"{path}/postings")
    )


def load_index(spark: SparkSession, path: str) -> Index:
    """Read a stored index back with declared schemas; scoring deals the postings out as it needs them."""
    vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
    postings = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings")
    items = spark.read.schema(ITEMS_SCHEMA).parquet(f"{path}/items")
    return Index(vocabulary, postings, items)

