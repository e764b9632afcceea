"""Removes lines and sentences that an earlier document, or the same one, already has.

Neighbouring short lines, as in verse or lists, are taken together. Each unit is
hashed in a normal form. Among equal units the first stays, ranked by document id
and position. The others are cut where enough of them stand in a row, as single
sentences repeat by chance. What remains of a text keeps its original offsets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cantus.llm.text import free_name, text_or_empty
from cantus.operators.common import materialize

LINE = re.compile(r"[^\n]+")
SENTENCE = re.compile(r"\S.*?(?:[.!?](?=\s)|$)")
# Shorter units aren't looked up.
MIN_WORDS = 6
# Words that repeated units in a row must have together to be cut.
MIN_RUN = 25


def _passages(lines: list[tuple[int, int, list[str]]], min_words: int) -> Iterator[tuple[bytes, int, int, int, bool]]:
    """The units of neighbouring short lines: all of them together, and each paragraph if there are more."""
    paragraphs: list[list[tuple[int, int, list[str]]]] = []
    for line in lines:
        if paragraphs and line[0] == paragraphs[-1][-1][1] + 1:
            paragraphs[-1].append(line)
        else:
            paragraphs.append([line])
    for part in [lines, *(paragraphs if len(paragraphs) > 1 else ())]:
        words = [w for *_, own in part for w in own]
        if len(words) >= min_words:
            yield xxhash.xxh3_128_digest(" ".join(words)), part[0][0], part[-1][1], lines[0][0], part is lines


def units_of(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[bytes, int, int, int, bool]]:
    """Digest, start, end, the line's start and "is a line" of each line, and of each sentence inside a longer one.

    Short lines in a row count as one line, and their paragraphs as its sentences.
    """
    short: list[tuple[int, int, list[str]]] = []
    for line in LINE.finditer(text):
        own, start = line[0], line.start()
        words = own.lower().split()
        if len(words) < min_words:
            if words:
                short.append((start, line.end(), words))
            continue
        yield from _passages(short, min_words)
        short = []
        yield xxhash.xxh3_128_digest(" ".join(words)), start, line.end(), start, True
        sentences = list(SENTENCE.finditer(own))
        for s in sentences if len(sentences) > 1 else ():
            words = s[0].lower().split()
            if len(words) >= min_words:
                yield xxhash.xxh3_128_digest(" ".join(words)), start + s.start(), start + s.end(), start, False
    yield from _passages(short, min_words)


def placed_units(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[bytes, int, int, int, bool, int, int]]:
    """The units of a text with their number of words and the start of the next unit."""
    units = list(units_of(text, min_words))
    starts = sorted({start for _, start, *_ in units})
    for unit in units:
        _, start, end, *_ = unit
        after = bisect_left(starts, end)
        yield *unit, len(text[start:end].split()), starts[after] if after < len(starts) else len(text)


def _row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    return F.xxhash64(docs[id_col], docs[text_col].cast("string"))


def repeated_units(
    docs: DataFrame, min_words: int = MIN_WORDS, min_run: int = MIN_RUN, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """A row for each unit to remove: its document, offsets in characters, and the first unit equal to it.

    Units are removed where those in a row have ``min_run`` words together. Sentences of a removed line aren't listed again. Null texts have no units.
    Documents without an id rank last; rows equal in id and text are one document.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["row_key"]
            found = [(key, *unit) for key, text in zip(keys, batch["text"], strict=True) for unit in placed_units(text, min_words)]
            yield pd.DataFrame(found, columns=["row_key", "digest", "start", "end", "line", "whole", "words", "next"])

    rows = docs.select(_row_key(docs, id_col, text_col).alias("row_key"), text_or_empty(docs, text_col).alias("text"))
    units = materialize(rows.mapInPandas(cut, "row_key long, digest binary, start int, end int, line int, whole boolean, words int, next int"))
    ids = docs.select(_row_key(docs, id_col, text_col).alias("row_key"), F.col(id_col).cast(id_type).alias("id")).distinct()
    rank = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key", "start")
    # Units that occur once leave before anything is joined.
    shared = units.groupBy("digest").count().filter("count > 1").select("digest")
    named = materialize(units.join(shared, "digest").join(ids, "row_key"))
    first = named.groupBy("digest").agg(F.min(rank).alias("first"))
    repeated = named.join(first, "digest").filter(
        (F.col("row_key") != F.col("first.row_key")) | (F.col("start") != F.col("first.start"))
    )
    removed_lines = repeated.filter("whole").select("row_key", "line", F.lit(True).alias("gone")).distinct()
    outer = (
        repeated.join(removed_lines, ["row_key", "line"], "left")
        .filter("whole or gone is null")
        .select("id", "row_key", "start", "end", F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start"), "words", "next")
        .distinct()
    )
    in_text = Window.partitionBy("row_key").orderBy("start")
    new_run = F.coalesce(F.lag("next").over(in_text) != F.col("start"), F.lit(True)).cast("int")
    runs = outer.withColumn("new_run", new_run).withColumn("run", F.sum("new_run").over(in_text))
    length = F.sum("words").over(Window.partitionBy("row_key", "run"))
    return runs.withColumn("length", length).filter(F.col("length") >= min_run).drop("words", "next", "new_run", "run", "length")


def drop_repeated_units(
    docs: DataFrame, min_words: int = MIN_WORDS, min_run: int = MIN_RUN, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``docs`` with repeated lines and sentences cut from the text, and one more column ``kept_from``.

    It lists the start in the original text of each part that the text now consists of.
    """
    key, spans, kept = (free_name(docs, c) for c in ("row_key", "cuts", "kept_from"))
    cuts = repeated_units(docs, min_words, min_run, id_col, text_col).groupBy(F.col("row_key").alias(key)).agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias(spans)
    )

    @F.pandas_udf("text string, kept_from array<int>")
    def without(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, c) for t, c in zip(texts, cuts, strict=True)], columns=["text", "kept_from"])

    done = free_name(docs, "done")
    out = docs.withColumn(key, _row_key(docs, id_col, text_col)).join(cuts, key, "left")
    out = out.withColumn(done, without(F.col(text_col).cast("string"), spans))
    return out.withColumn(text_col, F.col(done)["text"]).withColumn(kept, F.col(done)["kept_from"]).drop(key, spans, done)


def _without(text: str | None, cuts: list[list[int]] | None) -> tuple[str | None, list[int]]:
    if text is None:
        return None, []
    parts, at = [], 0
    for start, end in [*(cuts if cuts is not None else ()), (len(text), len(text))]:
        if start > at:
            parts.append((at, start))
        at = max(at, end)
    return "".join(text[a:b] for a, b in parts), [a for a, _ in parts]
