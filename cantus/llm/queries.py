"""Corpus jobs over a folder of input tables: one function of (spark, folder) per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cantus.llm import archives, contamination, lexical_search, mixing, near_duplicates, private_data, quality, repeated_bytes, repeated_lines
from cantus.llm import suffix_tree, token_files, vector_search
from cantus.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is worth keeping."""
    return quality.quality_report(_table(spark, folder, "documents"))


def near_duplicates_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document; a group is named by its smallest id."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("group_id").alias("component_id"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items found, and whether it is contaminated."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    marked, found = contamination.find_contamination(docs, _table(spark, folder, "benchmark"))
    items = F.col(found)["items"]
    return marked.select(
        "doc_id",
        F.col(found)["n_words"].alias("n_words"),
        contamination.hit_words(F.col(found)["spans"]).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col(found)).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents, with small sources repeated towards even weights."""
    return mixing.mixture(_table(spark, folder, "documents"))


def token_report(files: DataFrame) -> DataFrame:
    """Start, length and CRC-32 of each document's ids."""
    return files.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from all texts."""
    return token_report(token_files.token_files(_table(spark, folder, "documents")))


def repeated_lines_and_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every line or sentence to remove from a document, and the document that has it first."""
    found = repeated_lines.repeated_units(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "start", "end", F.col("first_id").alias("first_doc_id"), "first_start")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What archives written from all pages hold for each page: payload size, digest, and the page it repeats."""
    pages = archives.archived_pages(_table(spark, folder, "pages"))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places of addresses and numbers, and of words that disclose them."""
    found = private_data.find_private(_table(spark, folder, "documents"))
    kinds = [kind for kind, *_ in private_data.KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("id").alias("doc_id"),
        *(count(k).alias(f"n_{k}") for k in kinds),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is to a suffix tree grown from six sevenths of them, next to single word frequencies."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return suffix_tree.score_texts(_table(spark, folder, "documents"), held_out)


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without the 50-byte strings that earlier documents have."""
    return repeated_bytes.byte_report(repeated_bytes.remove_repeated_bytes(_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product with every twentieth vector."""
    return vector_search.best_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item's words best."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
