"""Ranks all documents for each query text by the terms they share, with whole numbers only.

The terms are dealt to a few owners, rarest first. Documents are packed into
blocks, and each block's queries go from owner to owner: at every stage they bring
the scores so far of the documents that may still win, and the owner's postings
add to them. A document is dropped once even the most that the later owners could
add leaves it behind the k-th best, which later stages know from all blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantus.operators.common import materialize

TOP = 10
# A term: a run of letters, digits and anything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Documents in a block, and query texts scored together.
BLOCK, BUNDLE = 4_096, 256
# Bytes of query texts ranked in one pass over the documents.
PASS_BYTES = 32 << 20
# Share of the highest possible score that each owner can add.
OWNERS = (0.5, 0.3, 0.2)
# Highest factor of a term's weight, reached by a document that repeats it without end.
MOST = 1_000_000


def terms_of(text: str | None) -> list[str]:
    """All terms of a text, with only A-Z lower-cased."""
    text = text or ""
    # translate() is fast for ASCII texts only.
    return re.findall(TERM, text.translate(LOWER) if text.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def _postings(docs: DataFrame, known: dict[str, int]) -> DataFrame:
    """Blocks of documents: ids, lengths, and (term, document, count) of the known terms, as packed integers in term order."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, number = shared.value, TaskContext.get().partitionId() << 32
        ids, lengths, term, doc, tf = [], [], [], [], []

        def block() -> pd.DataFrame:
            order = np.argsort(term, kind="stable")
            packed = [np.array(ids, np.int64), np.array(lengths, np.int64), *(np.array(x, np.int32)[order] for x in (term, doc, tf))]
            return pd.DataFrame([[number, *(x.tobytes() for x in packed)]], columns=["block", "ids", "lengths", "term", "doc", "tf"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                counts = Counter(terms_of(text))
                if not counts:
                    continue
                for t in counts.keys() & known.keys():
                    term.append(known[t])
                    doc.append(len(ids))
                    tf.append(counts[t])
                ids.append(doc_id)
                lengths.append(counts.total())
                if len(ids) == BLOCK:
                    yield block()
                    number += 1
                    ids, lengths, term, doc, tf = [], [], [], [], []
        if ids:
            yield block()

    return docs.mapInPandas(scan, "block long, ids binary, lengths binary, term binary, doc binary, tf binary")


def _statistics(blocks: DataFrame) -> tuple[int, int, dict[int, int]]:
    """Documents with terms, their terms, and the documents of each known term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lengths, term in zip(batch["lengths"], batch["term"], strict=True):
                n = np.frombuffer(lengths, np.int64)
                found, df = np.unique(np.frombuffer(term, np.int32), return_counts=True)
                yield pd.DataFrame({"key": np.concatenate([[-2, -1], found]), "n": np.concatenate([[len(n), n.sum()], df])})

    counts = {r.key: r.n for r in blocks.select("lengths", "term").mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()}
    return counts.pop(-2, 0), counts.pop(-1, 0), counts


class Plan:
    """What every task knows of the queries: their terms with weights, each term's owner, and what later owners can add."""

    def __init__(self, queries: list[Counter], weights: np.ndarray):
        rows = [(t, q, c) for q, counts in enumerate(queries) for t, c in counts.items() if weights[t] > 0]
        self.term, self.query, self.times = np.array(sorted(rows), np.int64).reshape(-1, 3).T
        self.weights, self.n_queries = weights, len(queries)
        most = np.bincount(self.term, self.times * weights[self.term] * float(MOST), len(weights))
        order = np.argsort(-weights, kind="stable")
        share = np.cumsum(most[order]) / max(most.sum(), 1)
        self.owner = np.zeros(len(weights), np.int64)
        self.owner[order] = np.minimum(np.searchsorted(np.cumsum(OWNERS), share - 1e-9), len(OWNERS) - 1)
        gain = self.times * weights[self.term] * MOST
        self.later = np.zeros((len(OWNERS), len(queries)), np.int64)  # what owners after each one can add
        for stage in range(len(OWNERS)):
            after = self.owner[self.term] > stage
            np.add.at(self.later[stage], self.query[after], gain[after])


def _stage(plan: Plan, stage: int, n_docs: int, n_terms: int, least: np.ndarray, k: int):
    """The function that adds one owner's postings to the scores that a block's queries bring."""

    def add(postings: pd.DataFrame, brought: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(postings):
            row = postings.iloc[0]
            ids, lengths = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths"))
            term, doc, tf = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("term", "doc", "tf"))
            m = 25 + 75 * lengths * n_docs // n_terms
            value = plan.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
            # Both sides are in term order: each query term meets a range of postings.
            start, end = np.searchsorted(term, plan.term), np.searchsorted(term, plan.term, "right")
            earlier = {b: rows for b, rows in brought.groupby("bundle")}
            for bundle, first in enumerate(range(0, plan.n_queries, BUNDLE)):
                size = min(BUNDLE, plan.n_queries - first)
                scores = np.zeros((size, len(ids)), np.int64)
                if bundle in earlier:
                    held = earlier[bundle].iloc[0]
                    scores[np.frombuffer(held["query"], np.int32), np.frombuffer(held["at"], np.int32)] = np.frombuffer(held["score"], np.int64)
                for i in np.flatnonzero((plan.query >= first) & (plan.query < first + size) & (end > start)):
                    part = slice(start[i], end[i])
                    scores[plan.query[i] - first, doc[part]] += plan.times[i] * value[part]
                floor = np.maximum(least[first : first + size], 1)
                if len(ids) > k:
                    floor = np.maximum(floor, np.partition(scores, -k, 1)[:, -k])
                query, at = np.nonzero((scores > 0) & (scores + plan.later[stage][first : first + size, None] >= floor[:, None]))
                out.append((row["block"], bundle, query.astype(np.int32).tobytes(), at.astype(np.int32).tobytes(), scores[query, at].tobytes(), ids[at].tobytes()))
        return pd.DataFrame(out, columns=["block", "bundle", "query", "at", "score", "ids"])

    return add


HELD = "block long, bundle int, query binary, at binary, score binary, ids binary"


def _best(held: DataFrame, k: int) -> DataFrame:
    """(query, rank, doc_id, score): the ``k`` highest scores that the queries bring from all blocks; ties go to smaller ids."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query, score, ids = np.frombuffer(row.query, np.int32), np.frombuffer(row.score, np.int64), np.frombuffer(row.ids, np.int64)
                order = np.lexsort((ids, -score, query))
                query, score, ids = query[order], score[order], ids[order]
                few = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield pd.DataFrame({"query": query[few].astype(np.int64) + row.bundle * BUNDLE, "doc_id": ids[few], "score": score[few]})

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    rows = held.select("bundle", "query", "score", "ids").mapInPandas(unpack, "query long, doc_id long, score long")
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def _ranked(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """One pass: the ranking of query texts that fit the driver."""
    rows = items.collect()
    known: dict[str, int] = {}
    queries = [Counter(known.setdefault(t, len(known)) for t in terms_of(r.text)) for r in rows]
    blocks = materialize(_postings(docs, known))
    n_docs, n_terms, df = _statistics(blocks)
    weights = np.zeros(len(known), np.int64)
    for t, n in df.items():
        weights[t] = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * n + 1)))
    plan = Plan(queries, np.maximum(weights, 0))
    spark = docs.sparkSession
    owner = plan.owner

    def owned(stage: int):
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i, packed in enumerate(batch["term"]):
                    mine = owner[np.frombuffer(packed, np.int32)] == stage
                    row = batch.iloc[i : i + 1]
                    yield row.assign(**{c: [np.frombuffer(row[c].iloc[0], np.int32)[mine].tobytes()] for c in ("term", "doc", "tf")})

        return part

    held = spark.createDataFrame([], HELD)
    least = np.zeros(len(queries), np.int64)
    for stage in range(len(OWNERS)):
        postings = blocks.mapInPandas(owned(stage), blocks.schema)
        brought = held.withColumnRenamed("block", "of_block")
        step = _stage(plan, stage, n_docs, max(n_terms, 1), least, k)
        held = materialize(postings.groupBy("block").cogroup(brought.groupBy("of_block")).applyInPandas(step, HELD))
        if stage < len(OWNERS) - 1:
            for r in _best(held, k).filter(F.col("rank") == k).collect():
                least[r["query"]] = r["score"]
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return _best(held, k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that fit each item's text best, with a score above 0.

    A document gains for each term of the item, repeats included, the more the
    rarer the term is and the larger its share of the document. Equal scores go to
    the smaller id. Null texts have no terms; rows without an id, and repeated
    item rows, are left out. More query texts than fit one pass take several.
    """
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")).filter("doc_id is not null")
    items = items.select(items[item_col].alias("item_id"), items[item_text_col].cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.union, [_ranked(docs, items.filter(part == i), k) for i in range(passes)])
