"""The term vocabulary: which catalog terms can be matched, their indices and display words.

The vocabulary is bounded by the catalog header (a few thousand terms), so it is
broadcast to every join that needs it, after a checked count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.functions.stemming import porter2
from cantus.functions.text import is_clean_term
from cantus.operators.common import bounded_broadcast, dense_index


def filter_clean_terms(mapping: DataFrame, col: str = "term") -> DataFrame:
    """Distinct terms made only of ASCII letters, apostrophes, hyphens and white space."""
    return mapping.select(F.col(col).alias("term")).distinct().filter(is_clean_term(F.col("term")))


def stemmed_stopwords(stopwords: DataFrame) -> DataFrame:
    """Porter2 stem of each stopword, as written."""
    return stopwords.select(porter2(F.col("word")).alias("term")).distinct()


def drop_stopwords(mapping: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Mapping terms that pass the clean-character test and equal no stemmed stopword.

    ``mapping`` is (term, display) as ``read_stem_mapping`` gives it; the result
    is the term set the vocabulary may use, with display words.
    """
    clean = mapping.filter(is_clean_term(F.col("term")))
    return clean.join(F.broadcast(stemmed_stopwords(stopwords)), "term", "left_anti").select("term", "display")


def build_vocabulary(header: DataFrame, usable: DataFrame) -> DataFrame:
    """Header terms that are usable, renumbered from 0 in header order.

    A term listed at several header positions counts at its first one. The
    result is (term_id, orig_id, term, display); its row count is the vector
    dimension.
    """
    first = header.groupBy("term").agg(F.min("orig_id").alias("orig_id"))
    kept = first.join(usable, "term")
    return dense_index(kept, "orig_id", "term_id").select(
        F.col("term_id").cast("int"), F.col("orig_id").cast("int"), "term", "display"
    )


def vocabulary_lookup(vocabulary: DataFrame, *cols: str) -> DataFrame:
    """The vocabulary narrowed to ``cols``, broadcast after a size check (done once per table)."""
    return bounded_broadcast(vocabulary.select(*cols), checked=vocabulary)


def keep_vocabulary(tokens: DataFrame, dictionary: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Token occurrences whose stem is a vocabulary term: (record_id, pos, term)."""
    matched = dictionary.join(vocabulary_lookup(vocabulary, "term"), "term", "left_semi")
    return tokens.join(bounded_broadcast(matched), "token").select("record_id", "pos", "term")


def encode_terms(kept: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace kept terms by their 0-based vocabulary index: (record_id, pos, term_id)."""
    return kept.join(vocabulary_lookup(vocabulary, "term", "term_id"), "term").select(
        "record_id", "pos", "term_id"
    )


def unstem_terms(message_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Vocabulary terms seen in at least one message, with display words."""
    seen = message_terms.select("term_id").distinct()
    return seen.join(vocabulary_lookup(vocabulary, "term_id", "term", "display"), "term_id").select(
        "term_id", "term", "display"
    )


# Reference SQL (DuckDB): distinct mapping stems made only of clean characters.
CLEAN_TERMS_SQL = r"""
SELECT DISTINCT stem AS term FROM stem_map WHERE NOT regexp_matches(stem, '[^a-zA-Z''\- \t\n\r\f\v]')
"""
