"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Each text gets a 64-bit fingerprint of its word shingles. Two fingerprints link
if few of their bits differ; documents that links connect form one group.

The join walks pairs of trie nodes together, from the top bit down. A pair
carries the number of bits that differ so far and is dropped once that exceeds
the limit. Work is dealt out by pigeonhole: with the bits cut into ``limit + 2``
blocks, two linked fingerprints agree on at least two whole blocks, so each pair
of blocks spans a forest of small tries that share those bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantus.llm.text import free_name
from cantus.operators.common import materialize

BITS = 64
SEED = 42
# Fingerprints of one trie that a task takes at most; larger ones are cut into slices that meet pairwise.
SLICE = 100_000
# Node pairs that are walked at once.
WALK = 1 << 20


# ----- fingerprints ---------------------------------------------------------------------------


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer; 0 if it has no words.

    ASCII letters are lower-cased. A bit is set if it is set in more than half of
    the shingle hashes, repeats included. A text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    ones, n = np.zeros(BITS, np.int64), 0
    while part := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 1 << 14)]:
        ones += np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text.cast("string").cast("binary"))


# ----- trie self-join -------------------------------------------------------------------------


def _connect(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group numbers after joining the groups of ``a[i]`` and ``b[i]``; each is its smallest member."""
    while True:
        x, y = group[a], group[b]
        if (x == y).all():
            return group
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group != group[group]).any():
            group = group[group]


def _walk(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, limit: int, group: np.ndarray) -> np.ndarray:
    """Join the groups of all linked values within the tries ``values[lo:hi]`` (each sorted).

    A node is a range of values that share their upper bits. Node pairs whose
    values are all in one group already can't add anything and are dropped.
    """
    changes = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
    ones = {}
    stack = [(BITS - 1, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    while stack:
        bit, al, ah, bl, bh, diff = stack.pop()
        keep = (al < ah) & (bl < bh) & (diff <= limit) & ((al != bl) | (ah - al > 1))
        al, ah, bl, bh, diff = (x[keep] for x in (al, ah, bl, bh, diff))
        one_group = (changes[ah - 1] == changes[al]) & (changes[bh - 1] == changes[bl]) & (group[al] == group[bl])
        al, ah, bl, bh, diff = (x[~one_group] for x in (al, ah, bl, bh, diff))
        if not len(al):
            continue
        if bit < 0:
            group = _connect(group, al, bl)
            changes = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
            continue
        if len(al) > WALK:
            half = len(al) // 2
            stack += [(bit, al[s], ah[s], bl[s], bh[s], diff[s]) for s in (slice(half), slice(half, None))]
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        up = ones[bit]
        am, bm = ah - (up[ah] - up[al]), bh - (up[bh] - up[bl])
        other = al != bl  # a node paired with itself has one mixed child pair, not two
        stack.append((
            bit - 1,
            np.concatenate([al, am, al, am[other]]), np.concatenate([am, ah, am, ah[other]]),
            np.concatenate([bl, bm, bm, bl[other]]), np.concatenate([bm, bh, bh, bm[other]]),
            np.concatenate([diff, diff, diff + 1, diff[other] + 1]),
        ))
    return group


def linked_in_tries(tries: np.ndarray, values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``limit`` bits of each other, trie by trie.

    They form a forest, so their number is below that of the values however
    dense a group is. Small limits go first: what they connect needs no second look.
    """
    order = np.lexsort((values, tries))
    tries, values = tries[order], values[order]
    starts = np.flatnonzero(np.concatenate([[True], tries[1:] != tries[:-1]]))
    ends = np.append(starts[1:], len(tries))
    group = np.arange(len(values))
    for bits in range(1, limit + 1):
        group = _walk(values, starts, ends, bits, group)
    linked = group != np.arange(len(values))
    return values[linked], values[group[linked]]


def _blocks(limit: int) -> list[int]:
    """One mask for each pair of the ``limit + 2`` blocks of bits, as signed 64-bit integers."""
    edges = np.linspace(0, BITS, limit + 3).astype(int)
    blocks = [(1 << int(hi)) - (1 << int(lo)) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in (a | b for a, b in combinations(blocks, 2))]


def fingerprint_links(fingerprints: DataFrame, limit: int = 3, slice_size: int = SLICE) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``fp`` differing in at most ``limit`` bits."""
    keyed = fingerprints.select(
        "fp",
        F.explode(F.array(*(
            F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("shared"))
            for i, m in enumerate(_blocks(limit))
        ))).alias("k"),
    ).select("fp", "k.*")
    sizes = keyed.groupBy("mask", "shared").count().filter("count > 1")
    # Slices of a large trie meet pairwise, each pair in a task of its own.
    slices = F.ceil(F.col("count") / slice_size).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    dealt = (
        keyed.join(sizes.withColumn("slices", slices), ["mask", "shared"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("fp", F.xxhash64("mask", "shared", F.least("own", "other"), F.greatest("own", "other")).alias("trie"))
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            a, b = linked_in_tries(rows["trie"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), limit)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:  # sorted by trie: all but the last one are complete
            if not len(batch):
                continue
            last = batch["trie"].iloc[-1]
            if held and held[-1]["trie"].iloc[-1] == last and batch["trie"].iloc[0] == last:
                held.append(batch)
                continue
            rows = pd.concat([*held, batch])
            open_ = rows["trie"] == last
            held = [rows[open_]]
            yield links(rows[~open_])
        if held:
            yield links(pd.concat(held))

    return dealt.repartition("trie").sortWithinPartitions("trie").mapInPandas(join, "a long, b long").distinct()


# ----- groups ---------------------------------------------------------------------------------


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(links: DataFrame) -> DataFrame:
    """For each value in a link, the smallest value (``root``) that links connect it with.

    Alternates two steps until nothing changes: every value passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones. Links stay as
    many as they are and soon form stars around the roots.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b"))
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        step = materialize(small.union(low.select("a", F.col("m").alias("b"))).distinct())
        seen, links = links, step
        if _digest(seen) == _digest(links):
            return links.select(F.col("a").alias("fp"), F.col("b").alias("root"))


def _row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text, as ids may be null or repeated."""
    return F.xxhash64(docs[id_col], docs[text_col].cast("string"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, limit: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``id``, ``row_key``, fingerprint ``fp``, ``group`` and ``group_id`` (its smallest id) of every row.

    Texts without words, null included, share fingerprint 0. A null id names a
    group only if all its ids are null. Repeated rows each keep a row.
    """
    prints = materialize(docs.select(
        docs[id_col].alias("id"), _row_key(docs, id_col, text_col).alias("row_key"),
        fingerprint_column(docs[text_col], shingle_words).alias("fp"),
    ))
    distinct = materialize(prints.groupBy("fp").agg(F.min("id").alias("first_id")))
    roots = connected(fingerprint_links(distinct.select("fp"), limit))
    rooted = distinct.join(roots, "fp", "left").withColumn("group", F.coalesce("root", "fp"))
    groups = rooted.groupBy("group").agg(F.min("first_id").alias("group_id"))
    return prints.join(rooted.join(groups, "group").select("fp", "group", "group_id"), "fp")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, limit: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row of ``docs`` for each group, that with the smallest id, with all its columns."""
    first = F.min(F.struct(F.col("id").isNull(), "id", "row_key"))
    key = free_name(docs, "row_key")
    keepers = near_duplicate_groups(docs, shingle_words, limit, id_col, text_col).groupBy("group").agg(first.alias("k"))
    return (
        docs.withColumn(key, _row_key(docs, id_col, text_col))
        .join(keepers.select(F.col("k.row_key").alias(key)), key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )
