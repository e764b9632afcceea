"""Message decoding, location filtering, theme routing and arrival batches.

All of these are narrow (per-row) transformations, valid on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.operators.common import bounded_broadcast

# Continental US box of the live feed: west, south, east, north.
US_BOX = (-125.00, 24.94, -66.93, 49.59)
# Length of one arrival batch.
BATCH_SECONDS = 240
# Follows the value in an array that both are parsed in. It is the second element
# only if the value is one whole JSON document with nothing after it.
END_MARK = "end of record"
# Creation time after the weekday: "Mar 02 13:08:45 +0000 2026".
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def extract_text(records: DataFrame, value: str = "value", keep: tuple[str, ...] = ("record_id", "arrived_at")) -> DataFrame:
    """Messages of raw topic records: those whose value is a JSON object with a string ``text``.

    Empty values, broken JSON, notices, a null or numeric ``text`` and a ``text``
    only inside a nested object are dropped. Returns ``*keep`` plus msg_id,
    user_id, created_at, lon, lat and text; each of the decoded fields is null
    when absent, null or of the wrong type.
    """
    both = F.concat(F.lit("["), F.col(value).cast("string"), F.lit(f',"{END_MARK}"]'))
    parsed = records.select(*keep, F.try_parse_json(both).alias("j"))
    messages = parsed.filter(
        (F.expr("try_variant_get(j, '$[1]', 'string')") == F.lit(END_MARK))
        & (F.expr("schema_of_variant(try_variant_get(j, '$[0].text', 'variant'))") == F.lit("STRING"))
    )
    created = F.expr("try_variant_get(j, '$[0].created_at', 'string')")
    return messages.select(
        *keep,
        F.expr("try_variant_get(j, '$[0].id', 'bigint')").alias("msg_id"),
        F.expr("try_variant_get(j, '$[0].user.id', 'bigint')").alias("user_id"),
        F.try_to_timestamp(F.regexp_replace(created, r"^\S+\s+", ""), F.lit(CREATED_AT_FORMAT)).alias("created_at"),
        F.expr("try_variant_get(j, '$[0].coordinates.coordinates[0]', 'double')").alias("lon"),
        F.expr("try_variant_get(j, '$[0].coordinates.coordinates[1]', 'double')").alias("lat"),
        F.expr("variant_get(j, '$[0].text', 'string')").alias("text"),
    )


def deleted_ids(records: DataFrame, value: str = "value") -> DataFrame:
    """(msg_id): the messages that delete notices name, once each.

    A notice is a JSON object with a number at ``delete.status.id``.
    """
    both = F.concat(F.lit("["), F.col(value).cast("string"), F.lit(f',"{END_MARK}"]'))
    found = records.select(F.try_parse_json(both).alias("j")).select(
        F.expr("try_variant_get(j, '$[1]', 'string')").alias("end"),
        F.expr("schema_of_variant(try_variant_get(j, '$[0].delete.status.id', 'variant'))").alias("kind"),
        F.expr("try_variant_get(j, '$[0].delete.status.id', 'long')").alias("msg_id"),
    )
    number = F.col("kind").rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return found.filter((F.col("end") == F.lit(END_MARK)) & number & F.col("msg_id").isNotNull()).select("msg_id").distinct()


def retained_messages(records: DataFrame) -> DataFrame:
    """Each message once, without those that their senders have deleted.

    Of several copies the first to arrive stays, taken whole (on equal times that of
    the smallest record_id). A deletion also holds for copies that arrive after it.
    Messages without a msg_id can't be matched, so each stays.
    """
    messages = extract_text(records)
    copies = messages.filter("msg_id is not null").join(deleted_ids(records), "msg_id", "left_anti")
    whole = F.struct(*(c for c in messages.columns if c != "msg_id"))
    first = copies.groupBy("msg_id").agg(F.min_by(whole, F.struct("arrived_at", "record_id")).alias("m")).select("msg_id", "m.*")
    return messages.filter("msg_id is null").unionByName(first.select(*messages.columns))


def filter_bbox(messages: DataFrame, west: float = US_BOX[0], south: float = US_BOX[1],
                east: float = US_BOX[2], north: float = US_BOX[3]) -> DataFrame:
    """Messages whose point lies in the closed box; a null coordinate drops the message."""
    return messages.filter(
        F.col("lon").between(F.lit(west), F.lit(east)) & F.col("lat").between(F.lit(south), F.lit(north))
    )


def route_themes(messages: DataFrame, themes: DataFrame, text: str = "text") -> DataFrame:
    """One row per message and theme whose needle is a substring of the raw text.

    Matching is literal and case-sensitive; the empty needle (theme ``all``)
    takes every message. The match is a per-row ``contains``
    against each needle; the theme table is broadcast while it is small.
    """
    needles = bounded_broadcast(themes.select("theme", "needle"))
    return messages.join(needles, F.col(text).contains(F.col("needle"))).drop("needle")


def arrival_batch(ts: str = "arrived_at", seconds: int = BATCH_SECONDS) -> F.Column:
    """Start of the ``seconds``-long interval (counted from the epoch) holding ``ts``."""
    micros = F.unix_micros(F.col(ts))
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


# ----- reference SQL (DuckDB) ---------------------------------------------------------------

MESSAGES_SQL = r"""
WITH parsed AS (
  SELECT record_id, arrived_at, value AS v FROM feed_records WHERE topic = 'msgs.geo'
), objects AS (
  SELECT * FROM parsed WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.text') = 'VARCHAR'
)
SELECT record_id, arrived_at,
  CASE WHEN json_type(v, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS msg_id,
  CASE WHEN json_type(v, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.user.id') AS BIGINT) END AS user_id,
  try_strptime(regexp_replace(json_extract_string(v, '$.created_at'), '^[^ ]+ +', ''), '%b %d %H:%M:%S %z %Y') AS created_at,
  CASE WHEN json_type(v, '$.coordinates.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(v, '$.coordinates.coordinates[0]') AS DOUBLE) END AS lon,
  CASE WHEN json_type(v, '$.coordinates.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(v, '$.coordinates.coordinates[1]') AS DOUBLE) END AS lat,
  json_extract_string(v, '$.text') AS text
FROM objects
"""

BBOX_SQL = f"""
WITH messages AS ({MESSAGES_SQL})
SELECT record_id, lon, lat, text FROM messages
WHERE lon BETWEEN -125.00 AND -66.93 AND lat BETWEEN 24.94 AND 49.59
"""

ROUTE_THEMES_SQL = f"""
WITH messages AS ({MESSAGES_SQL})
SELECT record_id, theme FROM messages JOIN theme_words ON contains(text, needle)
"""
