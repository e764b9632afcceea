"""Groups spelling variants: words one character apart, each led to its most frequent form.

Every word tries all its one-character changes against Bloom filters of the
vocabulary. There is one filter for each word length, cut into shards of a fixed
size, and only as many shards as fit a set size are broadcast at once. Changes
that a filter knows go to a join with the vocabulary, which removes the false ones.

Nearness is mutual, so a word tries only deletions and replacements by later
characters: the other word of the pair finds the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.operators.common import materialize

# Characters of a word, as a regular expression's set: ASCII letters and Latin-1 ones from À to ÿ.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 5, 3
# A form is this many times as frequent as its variant.
DOMINANCE = 2
# Words in a shard, and its 64-bit blocks. Each word sets up to five bits of one block.
SHARD_WORDS, SHARD_BLOCKS = 1 << 20, 3 << 17
BITS = 5
# Bytes of filters broadcast at once.
BROADCAST_BYTES = 96 << 20
# Characters of words that are changed at once.
CHUNK = 1 << 17

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def word_counts(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): words of all texts with their number of occurrences.

    Only A-Z are lower-cased. Null texts have no words. Shorter and rarer words are left out.
    """
    text = F.translate(docs[text_col].cast("string"), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(text, F.lit(f"([{letters}]{{{min_length},}})"))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= min_count)


# ----- filters --------------------------------------------------------------------------------


def characters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.array(words, f"<U{length}").view("<u4").reshape(len(words), length).astype(np.uint64)


def powers(length: int) -> np.ndarray:
    out = np.full(length, FACTOR, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def places(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, counted over all shards of its length, and the hash's bits in that block."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    blocks = ((mixed >> np.uint64(32)) * np.uint64(shards * SHARD_BLOCKS)) >> np.uint64(32)
    bits = np.zeros_like(mixed)
    for i in range(BITS):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return blocks, bits


def _filters(words: DataFrame, shards: dict[int, int]) -> DataFrame:
    """(length, shard, letters, blocks): the filter of each shard and the characters of its words."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby("length"):
                for i in range(0, len(rows), step := max(1, CHUNK // length)):
                    chars = characters(rows["word"].iloc[i : i + step].tolist(), length)
                    blocks, bits = places((chars * powers(length)).sum(1, dtype=np.uint64), shards[length])
                    yield pd.DataFrame({
                        "length": length, "shard": (blocks // SHARD_BLOCKS).astype(np.int32), "block": (blocks % SHARD_BLOCKS).astype(np.int32),
                        "bits": bits.view(np.int64), "letters": [np.unique(row).astype(np.int32) for row in chars],
                    })

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        blocks = np.zeros(SHARD_BLOCKS, np.uint64)
        np.bitwise_or.at(blocks, rows["block"].to_numpy(), rows["bits"].to_numpy().view(np.uint64))
        letters = np.unique(np.concatenate(rows["letters"].to_list()))
        return pd.DataFrame({"length": rows["length"].iloc[:1], "shard": rows["shard"].iloc[:1], "letters": [letters], "blocks": [blocks.tobytes()]})

    dealt = words.select("word", "length").mapInPandas(deal, "length int, shard int, block int, bits long, letters array<int>")
    return dealt.groupBy("length", "shard").applyInPandas(build, "length int, shard int, letters array<int>, blocks binary")


def changed_words(words: list[str], length: int, known: dict[int, tuple[int, dict[int, np.ndarray]]], letters: np.ndarray) -> Iterator[tuple[int, str]]:
    """(index, changed word) for each deletion and replacement that a filter knows.

    ``known`` has the number of shards of a length and those at hand; ``letters`` are what to replace by.
    """
    chars, power = characters(words, length), powers(length)
    parts = chars * power
    before = np.cumsum(parts, 1, dtype=np.uint64)
    hashes = before[:, -1]

    def found(hashes: np.ndarray, size: int) -> np.ndarray:
        count, filters = known[size]
        blocks, bits = places(hashes, count)
        hit = np.zeros(len(hashes), bool)
        shard, block = blocks // np.uint64(SHARD_BLOCKS), blocks % np.uint64(SHARD_BLOCKS)
        for number, content in filters.items():
            at = slice(None) if count == 1 else np.flatnonzero(shard == number)
            hit[at] = content[block[at]] & bits[at] == bits[at]
        return np.flatnonzero(hit)

    if length - 1 in known:
        for i in range(length):
            # Either of two equal neighbours leaves the same word.
            rows = np.flatnonzero(chars[:, i] != chars[:, i - 1]) if i else np.arange(len(words))
            left = before[rows, i] - parts[rows, i] + (hashes[rows] - before[rows, i]) * np.uint64(INVERSE)
            for row in rows[found(left, length - 1)]:
                yield row, words[row][:i] + words[row][i + 1 :]
    if length in known:
        for i in range(length):
            order = np.argsort(chars[:, i], kind="stable")
            own = chars[order, i]
            for letter, end in zip(letters, np.searchsorted(own, letters), strict=True):
                rows = order[:end]
                if end:
                    for row in rows[found(hashes[rows] + (letter - own[:end]) * power[i], length)]:
                        yield row, words[row][:i] + chr(letter) + words[row][i + 1 :]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each pair of words that differ by one inserted, deleted or replaced character, both ways.

    ``words`` is (word, n) with each word once.
    """
    # Small rows with much work each: a set number of parts, so that Spark doesn't merge them by size.
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = materialize(words.select("word", "n", F.length("word").alias("length")).repartition(parts, "word"))
    shards = {r.length: -(-r["count"] // SHARD_WORDS) for r in words.groupBy("length").count().collect()}
    filters = materialize(_filters(words, shards))
    letters: dict[int, np.ndarray] = {}
    for r in filters.select("length", "letters").toLocalIterator():
        letters[r.length] = np.union1d(letters.get(r.length, np.zeros(0, np.uint64)), r.letters).astype(np.uint64)
    parts = [(length, shard) for length, count in sorted(shards.items()) for shard in range(count)]
    at_once = max(1, BROADCAST_BYTES // (8 * SHARD_BLOCKS))
    pairs = words.select("word", "n", F.lit("").alias("near")).limit(0)
    for i in range(0, len(parts), at_once):
        part = parts[i : i + at_once]
        # ``part`` is a range of shards, so two bounds select it.
        inside = F.struct("length", "shard").between(*(F.struct(F.lit(a).alias("length"), F.lit(b).alias("shard")) for a, b in (part[0], part[-1])))
        known: dict[int, tuple[int, dict[int, np.ndarray]]] = {}
        for r in filters.filter(inside).select("length", "shard", "blocks").collect():
            known.setdefault(r.length, (shards[r.length], {}))[1][r.shard] = np.frombuffer(r.blocks, np.uint64)
        shared = words.sparkSession.sparkContext.broadcast(known)

        def tried(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for length, rows in batch.groupby("length"):
                    for i in range(0, len(rows), step := max(1, CHUNK // length)):
                        some = rows.iloc[i : i + step]
                        hits = list(changed_words(some["word"].tolist(), length, shared.value, letters[length]))
                        if hits:
                            at, near = zip(*hits, strict=True)
                            yield pd.DataFrame({"word": some["word"].to_numpy()[list(at)], "n": some["n"].to_numpy()[list(at)], "near": near})

        pairs = pairs.union(words.mapInPandas(tried, "word string, n long, near string"))
    exact = pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    ways = F.array(*(F.struct(F.col(a).alias("word"), F.col(b).alias("n"), F.col(c).alias("near"), F.col(d).alias("near_n"))
                     for a, b, c, d in (("word", "n", "near", "near_n"), ("near", "near_n", "word", "n"))))
    return exact.select(F.explode(ways).alias("pair")).select("pair.*")


# ----- forms ----------------------------------------------------------------------------------


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) ends. Every step doubles the distance looked ahead."""
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every word of (word, n).

    A word's form is its most frequent near word (ties: the first in code-point
    order) if that is at least ``dominance`` times as frequent, else null. The
    root is the last word reached from form to form, or the word itself.
    """
    words = materialize(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    led = -F.col("best.less") >= dominance * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(led, F.col("best.near")).alias("form"), F.when(led, -F.col("best.less")).alias("form_n"),
    ))
    roots = last_forms(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
