"""Finds personal data, and the words that give its owner away.

Addresses and numbers are found by pattern. Words can disclose them as well: a word
that the corpus uses almost only in texts with one address tells whose address was cut.
How much a word ``t`` tells about an entity ``e`` is their pointwise mutual
information over all documents, as a share of what naming ``e`` itself would tell:

    disclosure = ln(N * df(e, t) / (df(e) * df(t))) / ln(N / df(e))

Words at or above a threshold are generalised to a placeholder wherever they stand,
those that say it all are removed. Everything here is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantus.llm.text import free_name, text_or_empty
from cantus.operators.common import bounded_broadcast, materialize

# A match starts where the one before ended or a run of such characters starts, and
# takes whole runs ("++"): the same matches as without, in time linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Names may be short, as "Kim" or "田中".
WORD = r"(?<=\P{L})\p{L}{2,}+(?=\P{L})"
# Values that are summed in one go.
PART = 500
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(values: Column) -> Column:
    """The sums of ``values`` up to each index."""

    def sums(part: Column) -> Column:  # copies what it has for each value, so parts are short
        start = F.struct(F.lit(0).alias("n"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(part, start, lambda a, v: F.struct(
            (a["n"] + v).alias("n"), F.concat(a["out"], F.array(a["n"] + v)).alias("out"),
        ), lambda a: a["out"])

    parts = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / PART).cast("int")), lambda k: sums(F.slice(values, k * PART + 1, F.lit(PART)))
    )
    joined = _let(parts, lambda own: _let(sums(F.transform(own, F.array_max)), lambda before: F.flatten(
        F.transform(own, lambda part, k: F.transform(part, lambda x: x + F.coalesce(F.get(before, k - 1), F.lit(0))))
    )))
    return F.when(F.size(values) <= PART, sums(values)).otherwise(joined)


def matches(text: Column, pattern: str) -> Column:
    """Start, end (in characters) and value of each match, leftmost first."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def placed(values: Column) -> Column:
        lengths = _let(between, lambda gaps: F.transform(values, lambda v, i: F.length(F.get(gaps, i)) + F.length(v)))
        return _let(lengths, lambda own: _let(_running_sums(own), lambda ends: F.transform(values, lambda v, i: F.struct(
            (F.get(ends, i) - F.length(v)).alias("start"), F.get(ends, i).alias("end"), v.alias("value"),
        ))))

    return _let(found, lambda values: F.when(F.size(values) > 0, placed(values)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    def doubled(digit: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    return F.aggregate(F.transform(digits, doubled), F.lit(0), lambda a, b: a + b) % 10 == 0


# Kind, pattern, a character that every match has, and the test that a match must pass.
KINDS: tuple[tuple[str, str, str, Callable[[Column], Column]], ...] = (
    ("email", EMAIL, "@", lambda v: F.lit(True)),
    ("ip", IP, ".", lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    ("card", CARD, "", lambda v: F.when(F.length(_digits(v)).between(12, 19), _luhn(v)).otherwise(False)),
    ("phone", PHONE, "+", lambda v: F.length(_digits(v)).between(9, 15)),
)


def base_spans(text: Column) -> Column:
    """All addresses and numbers in a text, by start and then kind."""
    empty = F.array().cast(f"array<{SPAN}>")

    def of_kind(rank: int, kind: str, pattern: str, char: str, valid: Callable[[Column], Column]) -> Column:
        spans = F.transform(F.filter(matches(text, pattern), lambda m: valid(m["value"])), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"),
        ))
        likely = text.contains(char) if char else text.rlike("[0-9][ -]?[0-9]")
        return F.coalesce(F.when(likely, spans), empty)

    return F.array_sort(F.concat(*(of_kind(i, *kind) for i, kind in enumerate(KINDS))))


def _padded(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _distinct_words(text: Column) -> Column:
    """The different words of a text, those in addresses too."""
    return F.array_distinct(F.transform(F.regexp_extract_all(_padded(text), F.lit(WORD), F.lit(0)), F.lower))


def _words(text: Column, spans: Column) -> Column:
    """Start, end and value of each word outside all spans."""
    found = F.coalesce(matches(_padded(text), WORD), F.array().cast("array<struct<start:int,end:int,value:string>>"))
    placed = F.transform(found, lambda w: F.struct(
        (w["start"] - 1).alias("start"), (w["end"] - 1).alias("end"), F.lower(w["value"]).alias("value"),
    ))
    return _let(spans, lambda own: F.filter(placed, lambda w: ~F.exists(own, lambda s: (w["start"] < s["end"]) & (s["start"] < w["end"]))))


def find_private(
    docs: DataFrame, threshold: float = 0.8, min_texts: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``id``, ``row_key`` and ``spans`` (start, rank, end, kind, value) of every row.

    Words that disclose an entity have kind ``term`` (to generalise) or ``unique`` (to
    remove), in all texts. They must occur together with it in ``min_texts`` different
    texts. Null texts have no spans; repeated rows each keep a row.
    """
    text = text_or_empty(docs, text_col)
    key = F.xxhash64(docs[id_col], docs[text_col].cast("string"))
    texts = docs.select(docs[id_col].alias("id"), key.alias("row_key"), text.alias("text"))
    found = materialize(texts.select("id", "row_key", F.xxhash64("text").alias("text_hash"), base_spans(F.col("text")).alias("spans")))
    total = F.lit(found.count())
    named = found.select("row_key", "text_hash", F.explode("spans").alias("s")).select(
        "row_key", "text_hash", F.concat_ws(":", "s.kind", F.lower("s.value")).alias("entity"),
    ).distinct()
    # A word can't reach the threshold if more documents have it than ``most``.
    entities = (
        named.groupBy("entity").agg(F.count("*").alias("df_entity"), F.countDistinct("text_hash").alias("texts"))
        .filter(F.col("texts") >= min_texts).drop("texts")
        .withColumn("most", total * F.pow(F.col("df_entity") / total, F.lit(threshold)) * (1 + 1e-9))
    )
    named = materialize(named.join(entities, "entity"))
    with_entity = named.select("row_key").distinct()
    used = (
        texts.join(bounded_broadcast(with_entity, checked=named), "row_key", "left_semi").dropDuplicates(["row_key"])
        .select("row_key", F.explode(F.array_distinct(F.transform(_words(F.col("text"), base_spans(F.col("text"))), lambda w: w["value"]))).alias("word"))
    )
    used = materialize(used)
    # Document frequencies over the whole corpus, of the words in question.
    # Counted before they are looked up: what is joined then grows with the vocabulary, not with the text.
    words = texts.select("row_key", F.explode(_distinct_words(F.col("text"))).alias("word"))
    asked = materialize(used.select("word").distinct())
    df_word = words.groupBy("word").agg(F.count("*").alias("df_word")).join(bounded_broadcast(asked), "word")
    pairs = (
        used.join(df_word, "word").join(named, "row_key").filter("df_word <= most")
        .groupBy("entity", "word", "df_entity", "df_word").agg(F.countDistinct("text_hash").alias("texts"), F.count("*").alias("both"))
        .filter(F.col("texts") >= min_texts)
    )
    tells = F.log(total * F.col("both") / (F.col("df_entity") * F.col("df_word"))) / F.nullif(F.log(total / F.col("df_entity")), F.lit(0.0))
    kind = F.when(F.max("tells") >= 1 - 1e-9, F.lit("unique")).otherwise(F.lit("term"))
    telling = materialize(pairs.select("word", tells.alias("tells")).filter(F.col("tells") >= threshold).groupBy("word").agg(kind.alias("kind")))
    told = materialize(
        words.join(bounded_broadcast(telling), "word").groupBy("row_key")
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "kind"))).alias("kinds"))
    )
    marked = F.filter(_words(F.col("text"), base_spans(F.col("text"))), lambda w: F.map_contains_key("kinds", w["value"]))
    more = texts.join(bounded_broadcast(told), "row_key").dropDuplicates(["row_key"]).select("row_key", F.transform(marked, lambda w: F.struct(
        w["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), w["end"].alias("end"), F.col("kinds")[w["value"]].alias("kind"), w["value"].alias("value"),
    )).alias("more"))
    return found.join(more, "row_key", "left").select(
        "id", "row_key", F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(f"array<{SPAN}>")))).alias("spans"),
    )


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind, as ``[EMAIL]``, and telling words cut."""
    key, spans = free_name(docs, "row_key"), free_name(docs, "spans")
    found = find_private(docs, id_col=id_col, text_col=text_col, **options)
    found = found.filter(F.size("spans") > 0).dropDuplicates(["row_key"]).select(F.col("row_key").alias(key), F.col("spans").alias(spans))
    text = F.col(text_col).cast("string")

    def step(done: Column, span: Column) -> Column:
        tag = F.when(span["kind"] == "unique", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        gap = text.substr(done["upto"] + 1, F.greatest(span["start"] - done["upto"], F.lit(0)))
        return F.struct(
            F.greatest(done["upto"], span["end"]).alias("upto"),
            F.when(span["start"] < done["upto"], done["out"]).otherwise(F.concat(done["out"], gap, tag)).alias("out"),
        )

    start = F.struct(F.lit(0).alias("upto"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, step, lambda d: F.concat(d["out"], text.substr(d["upto"] + 1, F.length(text))))
    keyed = docs.withColumn(key, F.xxhash64(docs[id_col], docs[text_col].cast("string"))).join(found, key, "left")
    return keyed.withColumn(text_col, F.when(F.col(spans).isNull(), text).otherwise(clean)).drop(key, spans)
