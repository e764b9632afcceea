"""The message topic: reading its records, replaying a recorded file into it, reading archives.

A topic is either a Kafka topic (``format("kafka")``; the connector must be on
the classpath) or a recorded topic: a folder of Parquet files with the same
record columns, which Spark reads as a file stream. Both give the same
normalised record table, so every job downstream is the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantus.operators.common import dense_index
from cantus.sources.tables import SCHEMAS

# Columns every record table carries after normalisation.
RECORD_COLUMNS = ("record_id", "kafka_partition", "kafka_offset", "arrived_at", "value")
# Trailing carriage return of a line read from a CRLF file.
TRAILING_CR = r"\r\z"


@dataclass
class KafkaTopic:
    """A Kafka topic on a broker list."""

    brokers: str
    topic: str


def normalise_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows → (record_id, kafka_partition, kafka_offset, arrived_at, value).

    A record's id holds its partition above the 48 bits of its offset.
    """
    return raw.select(
        (F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")).alias("record_id"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, source: KafkaTopic | str, topic: str | None = None,
               streaming: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of one topic, every record kept, value decoded as UTF-8 text.

    ``source`` is a :class:`KafkaTopic` or the path of a recorded topic (Parquet
    files with the ``feed_records`` columns); ``topic`` then selects its records.
    Kafka reading starts from the earliest offset.
    """
    if isinstance(source, KafkaTopic):
        reader = spark.readStream if streaming else spark.read
        raw = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", source.brokers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .load()
        )
        return normalise_kafka(raw)
    if streaming:
        raw = stream_table(spark, source, "feed_records", max_files_per_trigger)
    else:
        raw = spark.read.schema(SCHEMAS["feed_records"]).parquet(source)
    if topic is not None:
        raw = raw.filter(F.col("topic") == F.lit(topic))
    return raw.select(*RECORD_COLUMNS)


def stream_table(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A recorded table, one file or a folder that grows, as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _split_file_path(spark, path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _split_file_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file name) when ``path`` is a single file, else (path, None).

    A file stream source watches folders, so a single recorded file is read as
    its folder filtered to that file name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def read_archive(lines: DataFrame) -> DataFrame:
    """(seq, value): lines of a recorded file in line_no order, seq dense from 0.

    One trailing carriage return is removed; nothing else changes.
    """
    numbered = dense_index(lines.select("line_no", "line"), "line_no", "seq")
    return numbered.select("seq", F.regexp_replace("line", TRAILING_CR, "").alias("value"))


def archive_from_text(spark: SparkSession, path: str) -> DataFrame:
    """A recorded message file as ``archive_lines`` (line_no increasing in file order)."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Recorded message files as a stream of lines, a few files per micro-batch."""
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(path)


def _next_offset(spark: SparkSession, path: str) -> int:
    """The offset after the last one of a recorded topic, 0 for a new one."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return 0
    last = spark.read.schema(SCHEMAS["feed_records"]).parquet(path).agg(F.max("kafka_offset")).first()[0]
    return 0 if last is None else last + 1


def publish_messages(archive: DataFrame, target: KafkaTopic | str, topic: str = "msgs.geo",
                     loops: int = 1, start: str = "2026-01-01 00:00:00", pace_seconds: float = 0.0) -> DataFrame:
    """Replay ``archive`` (seq, value) into the topic ``loops`` times, skipping empty lines.

    Records carry no key. ``seq`` is the 0-based send order over all passes;
    within a pass each task sends one contiguous range of the file in order.
    Tasks run side by side, so only the records of one task keep their order in
    Kafka. A recorded topic gets Parquet files with a broker time
    ``pace_seconds`` apart and offsets in ``seq`` order, which go on from those
    that it has. Returns the records sent (seq, value).
    """
    nonempty = archive.filter(F.length("value") > 0)
    numbered = dense_index(nonempty.select(F.col("seq").alias("line"), "value"), "line", "pos")
    n = numbered.count()
    passes = numbered.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(loops - 1))))
    sent = passes.select(
        (F.col("pass") * F.lit(n) + F.col("pos")).cast("long").alias("seq"), "value"
    ).repartitionByRange("seq").sortWithinPartitions("seq")
    if isinstance(target, KafkaTopic):
        (
            sent.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.brokers)
            .option("topic", target.topic)
            .save()
        )
        return sent
    position = F.col("seq") + F.lit(_next_offset(archive.sparkSession, target))
    base = F.unix_micros(F.to_timestamp(F.lit(start)))
    step = F.lit(int(pace_seconds * 1_000_000))
    records = sent.select(
        position.alias("record_id"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("kafka_partition"),
        position.alias("kafka_offset"),
        F.timestamp_micros(base + position * step).alias("arrived_at"),
        F.lit(None).cast("binary").alias("key"),
        "value",
    )
    records.write.mode("append").parquet(target)
    return sent


# ----- reference SQL (DuckDB) ---------------------------------------------------------------

READ_TOPIC_SQL = r"""
SELECT kafka_partition, kafka_offset, arrived_at, value FROM feed_records WHERE topic = 'msgs.geo'
"""

READ_ARCHIVE_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT) AS seq, regexp_replace(line, '\r$', '') AS value
FROM archive_lines
"""

PUBLISH_ONCE_SQL = f"""
WITH lines AS ({READ_ARCHIVE_SQL})
SELECT CAST(row_number() OVER (ORDER BY seq) - 1 AS BIGINT) AS seq, value FROM lines WHERE length(value) > 0
"""
