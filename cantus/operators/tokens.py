"""From message text to vocabulary terms.

Text cleaning and splitting are built-in expressions. Stemming is the one
Python step: it runs on the *distinct* tokens of the job only (a map-side
combined aggregate), and the resulting token → term dictionary, filtered to
vocabulary terms and size-checked, is joined back in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.functions.stemming import porter2
from cantus.functions.text import clean_tokens, has_whitespace, split_tokens
from cantus.functions.text import strip_links as strip_links_expr
from cantus.functions.text import strip_non_letters as strip_non_letters_expr
from cantus.operators.common import bounded_broadcast, materialize, store
from cantus.operators.vocabulary import vocabulary_lookup


def strip_links(messages: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by the text without links."""
    return messages.withColumn(text, strip_links_expr(F.col(text)))


def strip_non_letters(messages: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its ASCII letters, apostrophes, hyphens and white space."""
    return messages.withColumn(text, strip_non_letters_expr(F.col(text)))


def tokenize(cleaned: DataFrame, key: str = "record_id", text: str = "text", delimiter: str = " ") -> DataFrame:
    """(``key``, pos, token) for cleaned text split on single delimiters, lower-cased."""
    return cleaned.select(key, F.posexplode(split_tokens(F.col(text), delimiter)).alias("pos", "token")).select(
        key, F.col("pos").cast("int"), "token"
    )


def message_tokens(messages: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """Token occurrences of raw message texts: (``*keys``, token), links and non-letters removed."""
    return messages.select(*keys, F.explode(clean_tokens(F.col(text))).alias("token"))


def stem_dictionary(tokens: DataFrame, stopwords: DataFrame | None = None, col: str = "token") -> DataFrame:
    """(token, term): each distinct token (and stopword) with its Porter2 stem, stemmed once.

    Tokens containing ASCII white space are left out: they can never match a term.
    """
    distinct = tokens.select(F.col(col).alias("token"))
    if stopwords is not None:
        distinct = distinct.unionByName(stopwords.select(F.col("word").alias("token")))
    distinct = distinct.distinct().filter(~has_whitespace(F.col("token")))
    return distinct.select("token", porter2(F.col("token")).alias("term"))


def term_dictionary(tokens: DataFrame, vocabulary: DataFrame, col: str = "token") -> DataFrame:
    """(token, term_id, term) for the distinct tokens whose stem is a vocabulary term.

    This is what the message side joins against; it is as small as the number of
    surface forms of vocabulary terms, and broadcast after a checked count.
    """
    stems = stem_dictionary(tokens, None, col)
    return stems.join(vocabulary_lookup(vocabulary, "term", "term_id"), "term").select("token", "term_id", "term")


def count_terms(tokens: DataFrame, keys: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """(``*keys``, term_id, term, tf) from token occurrences (``*keys``, token).

    Tokens are first counted per group (partial aggregation shrinks them before
    any shuffle), then mapped to terms (:func:`terms_from_token_counts`).
    """
    token_counts = tokens.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))
    return terms_from_token_counts(token_counts, keys, vocabulary)


def terms_from_token_counts(token_counts: DataFrame, keys: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """(``*keys``, term_id, term, tf) from token counts (``*keys``, token, n).

    Tokens are mapped to terms through the stemmed dictionary and summed again,
    as several tokens can share a stem. The token counts and the dictionary are
    stored once, so the messages are decoded and the tokens stemmed once.
    """
    token_counts = store(token_counts.select(*keys, "token", "n"))
    dictionary = bounded_broadcast(materialize(term_dictionary(token_counts, vocabulary)))
    return (
        token_counts.join(dictionary, "token")
        .groupBy(*keys, "term_id", "term")
        .agg(F.sum("n").cast("long").alias("tf"))
    )


def message_terms(messages: DataFrame, vocabulary: DataFrame, key: str = "record_id") -> DataFrame:
    """(record_id, term_id, term, tf): each message's vocabulary terms with counts."""
    return count_terms(message_tokens(messages, [key]), [key], vocabulary)


# ----- reference SQL (DuckDB) ---------------------------------------------------------------

STRIP_LINKS_SQL = r"""
SELECT record_id, regexp_replace(text, 'http[^ \t\n\r\f\v]+', '', 'g') AS text FROM messages
"""
STRIP_NON_LETTERS_SQL = r"""
SELECT record_id,
       regexp_replace(regexp_replace(text, 'http[^ \t\n\r\f\v]+', '', 'g'), '[^a-zA-Z''\- \t\n\r\f\v]', '', 'g') AS text
FROM messages
"""
TOKENIZE_SQL = r"""
SELECT record_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token
FROM (
  SELECT record_id, list_filter(string_split(lower(
    regexp_replace(regexp_replace(text, 'http[^ \t\n\r\f\v]+', '', 'g'), '[^a-zA-Z''\- \t\n\r\f\v]', '', 'g')), ' '),
    lambda x: x <> '') AS tokens FROM messages
) AS cleaned
"""


def with_messages(sql: str) -> str:
    """Prefix one of the SQL texts above with the decoded messages as a CTE."""
    from cantus.operators.messages import MESSAGES_SQL

    return f"WITH messages AS ({MESSAGES_SQL}) {sql}"
