"""Readers for the catalog's input files.

Each reader takes the file's lines as a DataFrame (as the ``*_lines`` tables
hold them) and returns a typed table. ``*_from_text`` variants build the same
line tables from raw text files with ``spark.read.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Line breaks removed from word-list lines and titles.
LINE_BREAKS = r"[\r\n]"
# One catalog count: 1-based header position, colon, count.
PAIR_PATTERN = r"^[0-9]+:[0-9]+\z"
# Field separator of the metadata and stem mapping files.
SEP = "<SEP>"


def _lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with an increasing (not dense) position in file order."""
    return spark.read.text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


# ----- word lists ---------------------------------------------------------------------------


def read_word_list(lines: DataFrame, col: str, out: str) -> DataFrame:
    """One row per distinct line with every CR and LF removed; repeated lines collapse."""
    return lines.select(F.regexp_replace(F.col(col), LINE_BREAKS, "").alias(out)).distinct()


def read_stopwords(stop_lines: DataFrame) -> DataFrame:
    """Stopword set: ``word`` per distinct line."""
    return read_word_list(stop_lines, "word", "word")


def read_excluded_ids(excluded_lines: DataFrame) -> DataFrame:
    """Excluded track ids: ``track_id`` per distinct line."""
    return read_word_list(excluded_lines, "track_id", "track_id")


def word_lines_from_text(spark: SparkSession, path: str, col: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias(col))


# ----- stem mapping -------------------------------------------------------------------------


def read_stem_mapping(stem_lines: DataFrame) -> DataFrame:
    """One display word per stem: the word of the stem's last line wins."""
    return stem_lines.groupBy(F.col("stem").alias("term")).agg(
        F.max_by("word", "line_no").alias("display")
    )


def stem_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``stem<SEP>word`` lines as (line_no, stem, word); lines without a separator are skipped."""
    lines = _lines_in_order(spark, path)
    pattern = r"^([^<]+)<SEP>(.+)$"
    return lines.filter(F.col("line").rlike(pattern) & ~F.col("line").startswith("#")).select(
        "line_no",
        F.regexp_extract("line", pattern, 1).alias("stem"),
        F.regexp_replace(F.regexp_extract("line", pattern, 2), LINE_BREAKS, "").alias("word"),
    )


# ----- item metadata ------------------------------------------------------------------------


def read_item_metadata(track_lines: DataFrame) -> DataFrame:
    """Artist and title per track that has a complete line (all four fields non-empty).

    Carriage returns and line feeds are removed from the title; white space alone
    counts as non-empty. Of several complete lines of one track, one whole line
    is kept.
    """
    cleaned = track_lines.select(
        "track_id", "song_id", "artist", F.regexp_replace("title", LINE_BREAKS, "").alias("title")
    )
    complete = cleaned.filter(
        (F.length("track_id") > 0)
        & (F.length("song_id") > 0)
        & (F.length("artist") > 0)
        & (F.length("title") > 0)
    )
    return complete.groupBy(F.col("track_id").alias("item_id")).agg(
        F.min(F.struct("artist", "title")).alias("m")
    ).select("item_id", "m.artist", "m.title")


def track_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``track<SEP>song<SEP>artist<SEP>title`` lines; lines with fewer fields are skipped."""
    parts = F.split(F.col("value"), SEP, 4)
    return (
        spark.read.text(path, lineSep="\n")
        .select(parts.alias("p"))
        .filter(F.size("p") == 4)
        .select(
            F.col("p")[0].alias("track_id"),
            F.col("p")[1].alias("song_id"),
            F.col("p")[2].alias("artist"),
            F.col("p")[3].alias("title"),
        )
    )


# ----- bag-of-words files -------------------------------------------------------------------


def read_bow_header(header: DataFrame) -> DataFrame:
    """Header terms with their 1-based positions, every position kept."""
    return header.select(F.col("orig_id").cast("int"), "term")


def header_from_text(spark: SparkSession, path: str) -> DataFrame:
    """The ``%term,term,...`` line of a bag-of-words file as (orig_id, term)."""
    line = spark.read.text(path, lineSep="\n").filter(F.col("value").startswith("%"))
    terms = F.split(F.regexp_replace(F.expr("substring(value, 2)"), LINE_BREAKS, ""), ",")
    return line.select(F.posexplode(terms).alias("pos", "term")).select(
        (F.col("pos") + 1).cast("int").alias("orig_id"), "term"
    )


def bow_rows_from_text(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Item lines (starting with ``T``) of one bag-of-words file as ``bow_rows``."""
    lines = _lines_in_order(spark, path).filter(F.col("line").startswith("T"))
    fields = F.split(F.regexp_replace("line", LINE_BREAKS, ""), ",", 3)
    return lines.select(
        "line_no",
        F.lit(split).alias("split"),
        fields[0].alias("track_id"),
        F.expr("try_cast(get(split(line, ',', 3), 1) as bigint)").alias("mxm_id"),
        F.coalesce(F.get(fields, 2), F.lit("")).alias("pairs"),
    )


def bow_rows_from_files(spark: SparkSession, test: str, train: str) -> DataFrame:
    """Item lines of both bag-of-words files, those of the later file numbered after the others."""
    first, later = bow_rows_from_text(spark, test, "test"), bow_rows_from_text(spark, train, "train")
    return first.unionByName(later.withColumn("line_no", F.col("line_no") + F.lit(1 << 62)))


def parse_pairs(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Explode ``pairs`` into (``*keys``, orig_id, tf), adding up positions that a line repeats.

    Pieces that are not ``digits:digits`` give nothing. ``keys`` tell the lines
    apart, so each line is summed by itself, without a shuffle or a table of sums.
    """
    pieces = F.filter(F.split("pairs", ","), lambda x: x.rlike(PAIR_PATTERN))
    read = F.transform(pieces, lambda x: F.struct(
        F.substring_index(x, ":", 1).try_cast("int").alias("orig_id"), F.substring_index(x, ":", -1).try_cast("bigint").alias("tf"),
    ))
    valid = lines.select(*keys, F.filter(read, lambda x: x["orig_id"].isNotNull() & x["tf"].isNotNull()).alias("_all"))
    known = valid.select(*keys, "_all", F.array_distinct(F.col("_all.orig_id")).alias("_ids"))
    summed = F.transform("_ids", lambda i: F.struct(
        i.alias("orig_id"),
        F.aggregate(F.filter("_all", lambda x: x["orig_id"] == i), F.lit(0).cast("bigint"), lambda n, x: n + x["tf"]).alias("tf"),
    ))
    return known.select(*keys, F.inline(F.when(F.size("_ids") == F.size("_all"), F.col("_all")).otherwise(summed)))


def read_bow_counts(bow_rows: DataFrame) -> DataFrame:
    """One count per line and original term position: (line_no, split, track_id, orig_id, tf)."""
    return parse_pairs(bow_rows, ["line_no", "split", "track_id"])


# ----- supplied item IDF ----------------------------------------------------------------------


def read_idf(spark: SparkSession, path: str) -> DataFrame:
    """(term_id, idf) from a file of one float per line; the 0-based line number is the term id.

    The file is vocabulary-sized, so it is read whole and split into lines,
    which keeps line order exact. CR/LF endings are accepted; a final empty
    line is ignored; a line that is not a number gives a null idf.
    """
    text = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace(F.regexp_replace("value", "\r", ""), "\n$", ""), "\n")
    return text.select(F.posexplode(lines).alias("term_id", "line")).select(
        F.col("term_id").cast("int"), F.expr("try_cast(trim(line) as double)").alias("idf")
    )


def write_idf(idf: DataFrame, path: str) -> None:
    """Write (term_id, idf) as one float per line in term_id order, as :func:`read_idf` reads it."""
    (
        idf.orderBy("term_id")
        .select(F.format_string("%.17g", F.col("idf")).alias("value"))
        .coalesce(1)
        .write.mode("overwrite")
        .text(path)
    )


# ----- reference SQL (DuckDB) for the readers -------------------------------------------------

READ_STOPWORDS_SQL = r"""
SELECT DISTINCT regexp_replace(word, '[\r\n]', '', 'g') AS word FROM stop_lines
"""

READ_EXCLUDED_IDS_SQL = r"""
SELECT DISTINCT regexp_replace(track_id, '[\r\n]', '', 'g') AS track_id FROM excluded_ids
"""

READ_STEM_MAPPING_SQL = r"""
SELECT stem AS term, arg_max(word, line_no) AS display FROM stem_map GROUP BY stem
"""

READ_BOW_HEADER_SQL = r"""
SELECT orig_id, term FROM bow_header
"""

READ_ITEM_METADATA_SQL = r"""
WITH cleaned AS (
  SELECT track_id, song_id, artist, regexp_replace(title, '[\r\n]', '', 'g') AS title FROM track_lines
)
SELECT track_id AS item_id, min({'artist': artist, 'title': title}).artist AS artist,
       min({'artist': artist, 'title': title}).title AS title
FROM cleaned
WHERE length(track_id) > 0 AND length(song_id) > 0 AND length(artist) > 0 AND length(title) > 0
GROUP BY track_id
"""

READ_BOW_COUNTS_SQL = r"""
WITH pieces AS (SELECT line_no, split, track_id, unnest(string_split(pairs, ',')) AS piece FROM bow_rows)
SELECT line_no, split, track_id, TRY_CAST(split_part(piece, ':', 1) AS INTEGER) AS orig_id,
       SUM(TRY_CAST(split_part(piece, ':', 2) AS BIGINT)) AS tf
FROM pieces WHERE regexp_full_match(piece, '[0-9]+:[0-9]+')
GROUP BY line_no, split, track_id, orig_id
"""
