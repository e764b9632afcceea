"""Scores texts with a probabilistic suffix tree over words.

A state of the tree is a context of up to ``DEPTH`` words. What follows it is stored
if it was seen ``MIN_COUNT`` times, whatever the size of the corpus, and the state is
kept if that differs enough from what follows its longest kept suffix. A word's
probability comes from the longest context in the tree that ends before it; words
not stored there share what is left, in proportion to their probability in the
next shorter one. At the root stands the add-one frequency of single words.

The tree is a distributed table. It holds for each sequence of words what one
occurrence adds to the log probability of a text, so a text's score is a sum over its
sequences. Only frequent entries, each a fixed share of all text, and a bitmap of
fixed size are broadcast: they spare most lookups and leave the result as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantus.llm.bitmaps import PACKED, bitmap, maybe, packed
from cantus.operators.common import store

DEPTH = 2
# Occurrences that a sequence needs to be stored.
MIN_COUNT = 5
# Least share of all tokens for a word or sequence that is broadcast.
BROADCAST_SHARE = 2e-6
# Pseudo-count of all words that were never seen after a context.
ESCAPE = 1.0
# Natural log likelihood that a context must gain for each word stored with it.
GAIN = 4.0
CHUNK_TOKENS = 250_000
# The token that ends a text; no word is empty.
END = b""
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tokens_of(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words, and the end of the text."""
    return [*(text or b"").lower().split(), END]


class _Keys(dict):
    """The 64-bit key of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        key = self[word] = xxhash.xxh3_64_intdigest(word)
        return key


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows of a bounded number of tokens, the keys of their tokens in a row, and each text's length; one long text may exceed it."""
    for batch in batches:
        keys, texts, first, size = _Keys(), [], 0, 0
        for i, text in enumerate(batch["text"]):
            tokens = tokens_of(text)
            texts.append(np.fromiter(map(keys.__getitem__, tokens), np.uint64, len(tokens)))
            size += len(tokens)
            if size >= CHUNK_TOKENS or i == len(batch) - 1:
                yield batch.iloc[first : i + 1], np.concatenate(texts), np.array([len(t) for t in texts])
                keys, texts, first, size = _Keys(), [], i + 1, 0


def sequence_keys(words: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``depth`` + 1 words: the key of those that end at each place, and whether they are in one text."""
    ends = words == np.uint64(xxhash.xxh3_64_intdigest(END))
    keys, whole = words, np.ones(len(words), bool)
    yield keys, whole
    for _ in range(depth):
        keys = np.concatenate([words[:1], keys[:-1] * FACTOR + words[1:]])
        whole = np.concatenate([[False], whole[:-1] & ~ends[:-1]])
        yield keys, whole


def _counted(texts: DataFrame) -> DataFrame:
    """``key`` and ``n`` of all words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words, _ in _chunks(batches):
            found, n = np.unique(words, return_counts=True)
            yield pd.DataFrame({"key": found.view(np.int64), "n": n})

    return texts.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _stored(texts: DataFrame, depth: int, n_tokens: int) -> DataFrame:
    """All sequences of two or more words seen ``MIN_COUNT`` times, with the keys of all but the last word and all but the first.

    A sequence is as frequent as its rarest pair at most. So pairs are counted
    first, as bits of their keys, then longer sequences of frequent pairs, and only
    what may be frequent is counted exactly.
    """
    share = texts.sparkSession.sparkContext.broadcast

    def likely(words: np.ndarray, *filters: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """For each length from 2 on: where sequences end that pass the filters of pairs and of longer ones."""
        levels = list(sequence_keys(words, depth if filters else 1))
        keys = [keys for keys, _ in levels]
        frequent = levels[1][1] & maybe(filters[0], keys[1]) if filters else levels[1][1]
        ends = frequent
        for length in range(2, len(keys) + 1):
            if length > 2:
                ends = np.concatenate([[False], ends[:-1]]) & frequent
            places = np.flatnonzero(ends)
            if length > 2 and len(filters) > 1:
                places = places[maybe(filters[1], keys[length - 1][places])]
            yield length, places, keys

    def bits_of(least_length: int, *filters) -> np.ndarray:
        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for _, words, _ in _chunks(batches):
                for length, places, keys in likely(words, *(f.value for f in filters)):
                    if length >= least_length:
                        found, n = np.unique(keys[length - 1][places], return_counts=True)
                        yield packed(np.repeat(found, np.minimum(n, MIN_COUNT)), n_tokens)  # more tell nothing new

        return bitmap(texts.mapInPandas(pack, PACKED), MIN_COUNT)

    pairs = share(bits_of(2))
    longer = share(bits_of(3, pairs))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words, _ in _chunks(batches):
            for length, places, keys in likely(words, pairs.value, longer.value):
                _, first, n = np.unique(keys[length - 1][places], return_index=True, return_counts=True)
                places = places[first]
                # The suffix of a pair is its last word.
                suffix = keys[length - 2][places].view(np.int64) if length > 2 else 0
                yield pd.DataFrame({"length": length, "context": keys[length - 2][places - 1].view(np.int64), "last": words[places].view(np.int64), "suffix": suffix, "n": n})

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            context, last = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("context", "last"))
            yield rows.assign(key=(context * FACTOR + last).view(np.int64), suffix=rows["suffix"].where(rows["length"] > 2, rows["last"])).drop(columns="last")

    found = texts.mapInPandas(count, "length int, context long, last long, suffix long, n long")
    frequent = found.groupBy("length", "context", "last", "suffix").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)
    return frequent.mapInPandas(named, "length int, context long, suffix long, n long, key long")


def _grow(sequences: DataFrame, shorter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next level of the tree from the one before: ``key``, ``n``, ``p`` and ``adds`` of its sequences; ``key`` and ``escape`` of its states."""
    seen = store(
        sequences.join(shorter.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
        .join(shorter.select(F.col("key").alias("suffix"), F.col("p").alias("before")), "suffix")
    )
    rest = F.first("total") - F.sum("n")
    left = seen.groupBy("context").agg(rest.alias("rest"), ((rest + ESCAPE) / (F.first("total") + ESCAPE)).alias("left"))
    after = F.col("n") / (F.col("total") + ESCAPE) + F.col("left") * F.col("before")
    seen = seen.join(left, "context").withColumn("after", after)
    gain = F.sum(F.col("n") * F.log(F.col("after") / F.col("before"))) + F.first("rest") * F.log(F.first("left"))
    states = store(
        seen.groupBy("context").agg(gain.alias("gain"), F.count("*").alias("words"), F.first("left").alias("left"))
        .filter(F.col("gain") > GAIN * F.col("words")).select("context", F.log10("left").alias("escape"))
    )
    adds = F.log10(F.col("after") / F.col("before")) - F.col("escape")
    level = seen.join(states, "context", "left").select(
        "key", "n", F.when(F.col("escape").isNull(), F.col("before")).otherwise(F.col("after")).alias("p"), F.coalesce(adds, F.lit(0.0)).alias("adds"),
    )
    return store(level), states.select(F.col("context").alias("key"), "escape")


def train(docs: DataFrame, text_col: str = "text", depth: int = DEPTH) -> tuple[DataFrame, int, int]:
    """The tree, the number of tokens and of distinct ones.

    The tree has ``key``, ``n`` and ``word`` (whether it is one) of each word and stored sequence, and what
    an occurrence adds to the log10 probability that single words give: ``adds`` to that
    of its last word, ``escape`` to that of the word after it.
    """
    texts = docs.select(docs[text_col].cast("string").cast("binary").alias("text"))
    words = store(_counted(texts))
    n_tokens, n_words = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    level = words.withColumn("p", (F.col("n") + 1) / F.lit(float(n_tokens + n_words + 1)))
    parts = [words.withColumns({"word": F.lit(True), "adds": F.lit(0.0), "escape": F.lit(0.0)})]
    stored = store(_stored(texts, depth, n_tokens))
    for length in range(2, depth + 2):
        level, states = _grow(stored.filter(F.col("length") == length).drop("length"), level)
        parts += [level.select("key", "n", "adds"), states]
    tree = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
    return store(tree.groupBy("key").agg(
        F.max("n").alias("n"), F.coalesce(F.max("word"), F.lit(False)).alias("word"), total("adds"), total("escape"),
    )), n_tokens, n_words


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH,
) -> DataFrame:
    """Learn from the rows of ``docs`` that aren't ``held_out`` and score all of them.

    Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (with the root alone) and ``score``,
    both log10 probabilities. Null texts are empty; repeated rows each get a row.
    """
    context = docs.sparkSession.sparkContext
    tree, n_tokens, n_words = train(docs.filter(~held_out), text_col, depth)
    tree = tree.select("key", "n", F.col("word").alias("single"), (F.col("adds") + F.col("escape")).alias("adds")).filter("single or adds != 0")
    unseen = float(n_tokens + n_words + 1)
    frequent = tree.filter(F.col("n") >= max(1, BROADCAST_SHARE * n_tokens)).toPandas()
    keys = frequent["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    root, adds = np.log10((frequent["n"].to_numpy(float) + 1) / unseen), frequent["adds"].to_numpy(float)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield packed(batch["key"].to_numpy(np.int64).view(np.uint64), n_tokens)

    stored = bitmap(tree.filter("not single").select("key").mapInPandas(pack, PACKED), 1)
    shared = context.broadcast((keys[order], root[order], adds[order], stored))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, root, adds, stored = shared.value
        for rows, words, lengths in _chunks(batches):
            ids, starts = rows["row"].to_numpy(), np.cumsum(lengths) - lengths
            row, own = np.repeat(ids, lengths), np.zeros(len(words))
            for length, (keys, whole) in enumerate(sequence_keys(words, depth), 1):
                places = np.flatnonzero(whole if length == 1 else whole & maybe(stored, keys))
                at = np.searchsorted(known, keys[places])
                there = np.append(known, np.uint64(0))[at] == keys[places]
                there &= at < len(known)
                found, at = places[there], at[there]
                own[found] += adds[at]
                if length == 1:
                    base, n_known = np.zeros(len(words)), np.zeros(len(words), np.int64)
                    base[found], n_known[found] = root[at], 1
                asked = places[~there]
                yield pd.DataFrame({"row": row[asked], "key": keys[asked].view(np.int64), "word": length == 1, "times": 1, "head": None})
            sums = lambda values: np.add.reduceat(values, starts).tolist()
            heads = zip(rows["id"], rows["held_out"], lengths.tolist(), sums(n_known), sums(base), sums(base + own), strict=True)
            yield pd.DataFrame({
                # A key of its own for each row: it finds nothing, and spreads the rows.
                "row": ids, "key": (ids.astype(np.uint64) * FACTOR).view(np.int64), "word": False, "times": 0,
                "head": [dict(zip(("id", "held_out", "n_tokens", "n_known", "base", "own"), head, strict=True)) for head in heads],
            })

    parts = docs.select(
        F.monotonically_increasing_id().alias("row"), docs[id_col].cast("string").alias("id"), held_out.alias("held_out"),
        docs[text_col].cast("string").cast("binary").alias("text"),
    ).mapInPandas(score, (
        "row long, key long, word boolean, times int, "
        "head struct<id:string,held_out:boolean,n_tokens:long,n_known:long,base:double,own:double>"
    ))
    rare = F.when(F.col("word"), F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(unseen)) * F.col("times")).otherwise(0.0)
    head = lambda name: F.coalesce(F.col("head")[name], F.lit(0))
    return (
        parts.join(tree, "key", "left").groupBy("row").agg(
            F.max("head.id").cast(docs.schema[id_col].dataType).alias(id_col),
            F.max("head.held_out").alias("held_out"),
            F.sum(head("n_tokens")).alias("n_tokens"),
            F.sum(head("n_known") + F.when(F.col("word") & (F.col("n") > 0), F.col("times")).otherwise(0)).alias("n_known"),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            F.sum(head("base") + rare).alias("base_score"),
            F.sum(head("own") + rare + F.coalesce("adds", F.lit(0.0)) * F.col("times")).alias("score"),
        ).drop("row")
    )
