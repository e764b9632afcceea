"""Declared schemas of the input tables and a reader for a folder of Parquet files.

The catalog files arrive already split into lines (one row per line or per
header term); the message feed arrives as the records of one topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # catalog: header terms, in header order, numbered from 1
    "bow_header": "orig_id INT, term STRING",
    # catalog: stem<SEP>word mapping lines
    "stem_map": "line_no INT, stem STRING, word STRING",
    # stopword file lines
    "stop_lines": "line_no INT, word STRING",
    # theme names and the substring that routes a message to them
    "theme_words": "theme STRING, needle STRING",
    # catalog item lines of both bag-of-words files
    "bow_rows": "line_no BIGINT, split STRING, track_id STRING, mxm_id BIGINT, pairs STRING",
    # track metadata lines
    "track_lines": "track_id STRING, song_id STRING, artist STRING, title STRING",
    # ids to leave out of the index
    "excluded_ids": "track_id STRING",
    # records of the message topic
    "feed_records": (
        "record_id BIGINT, topic STRING, kafka_partition INT, kafka_offset BIGINT, "
        "arrived_at TIMESTAMP, key BINARY, value STRING"
    ),
    # records of all topics of a broker, with the columns of a Kafka source
    "topic_log": (
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT, key BINARY, value BINARY"
    ),
    # a recorded message file, one row per line
    "archive_lines": "line_no BIGINT, line STRING",
    # who follows whom
    "follows": "follower_id BIGINT, followee_id BIGINT, followed_at TIMESTAMP",
}

CATALOG_TABLES = ("bow_header", "stem_map", "stop_lines", "bow_rows", "track_lines", "excluded_ids")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
