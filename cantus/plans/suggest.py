"""The flagship matching job: messages of each batch and theme → query vectors → top items.

One DataFrame plan covers every batch and theme: decode the records, route
each message to its themes, count tokens per (batch, theme) with map-side
combining, map tokens to vocabulary terms through the stemmed dictionary,
weight, score against the postings and rank. Metadata is attached to the
ranked rows only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.functions.text import clean_tokens
from cantus.operators import languages as lang
from cantus.operators import messages as msg
from cantus.operators import search
from cantus.operators import weights as wt
from cantus.operators.common import store
from cantus.operators.tokens import count_terms, message_tokens
from cantus.plans.index import Index

KEYS = ("batch", "theme")


@dataclass
class Suggestions:
    """Outputs of one matching run."""

    term_counts: DataFrame  # batch, theme, term_id, term, tf
    query: DataFrame  # batch, theme, term_id, term, weight, norm
    scoring_query: DataFrame  # the query vectors used for scoring (reweighted or not)
    top_items: DataFrame  # batch, theme, rank, item_id, artist, title, score
    top_terms: DataFrame  # batch, theme, rank, term_id, term, display, weight


def routed_tokens(messages: DataFrame, themes: DataFrame, batch: F.Column) -> DataFrame:
    """(batch, theme, token) for every token of every message, once per matching theme.

    Each message is cleaned and split once; the theme match uses the raw text.
    """
    prepared = messages.select(batch.alias("batch"), "text", clean_tokens(F.col("text")).alias("tokens"))
    routed = msg.route_themes(prepared, themes)
    return routed.select("batch", "theme", F.explode("tokens").alias("token"))


def batch_term_counts(records: DataFrame, themes: DataFrame, vocabulary: DataFrame,
                      batch: F.Column | None = None,
                      message_filter: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """(batch, theme, term_id, term, tf) from raw topic records.

    ``batch`` defaults to the 240-second arrival interval of each record.
    """
    messages = msg.extract_text(records, keep=("record_id", "arrived_at"))
    if message_filter is not None:
        messages = message_filter(messages)
    batch = batch if batch is not None else msg.arrival_batch("arrived_at")
    return count_terms(routed_tokens(messages, themes, batch), KEYS, vocabulary)


def suggest_from_counts(counts: DataFrame, index: Index, k: int = search.TOP_K,
                        reweight: Callable[[DataFrame], DataFrame] | None = None,
                        broadcast_rows: int | None = None) -> Suggestions:
    """Weight, score and rank term counts against an index."""
    query = store(wt.query_vectors(counts, KEYS))
    scoring_query = reweight(query) if reweight is not None else query
    options = {} if broadcast_rows is None else {"broadcast_rows": broadcast_rows}
    best = search.top_scores(scoring_query, index.postings, k, KEYS, **options)
    return Suggestions(
        term_counts=counts,
        query=query,
        scoring_query=scoring_query,
        top_items=search.top_items(best, index.items, k, KEYS, ranked=True),
        top_terms=search.top_terms(query, index.vocabulary, k, KEYS),
    )


def suggest(records: DataFrame, index: Index, themes: DataFrame, k: int = search.TOP_K,
            batch: F.Column | None = None,
            message_filter: Callable[[DataFrame], DataFrame] | None = None,
            reweight: Callable[[DataFrame], DataFrame] | None = None,
            broadcast_rows: int | None = None) -> Suggestions:
    """Top items and top terms for every batch and theme of ``records``."""
    counts = batch_term_counts(records, themes, index.vocabulary, batch, message_filter)
    return suggest_from_counts(counts, index, k, reweight, broadcast_rows)


def suggest_by_language(records: DataFrame, index: Index, themes: DataFrame, k: int = search.TOP_K) -> DataFrame:
    """(batch, theme, language, rank, item_id, artist, title, score): top items among the songs of each query's language.

    Songs are told apart by the terms of the messages whose language is known.
    """
    named = records.withColumn("language", lang.message_language(F.col("value")))
    messages = store(msg.extract_text(named, keep=("arrived_at", "language")).select("arrived_at", "language", "text"))
    spoken = count_terms(message_tokens(messages, ["language"]), ["language"], index.vocabulary)
    members = store(lang.item_languages(index.postings, store(lang.term_evidence(spoken))))
    batch = F.struct(msg.arrival_batch("arrived_at").alias("start"), "language")
    routed = routed_tokens(messages, themes, batch).select(F.col("batch.start").alias("batch"), "theme", "batch.language", "token")
    counts = store(count_terms(routed, [*KEYS, "language"], index.vocabulary))
    query = wt.query_vectors(counts.groupBy(*KEYS, "term_id", "term").agg(F.sum("tf").alias("tf")), KEYS)
    best = lang.top_scores_by_language(query, lang.query_languages(counts, KEYS), index.postings, members, k, KEYS)
    return search.top_items(best, index.items, k, [*KEYS, "language"], ranked=True)
