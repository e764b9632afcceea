"""Removes every byte string of 50 bytes or more that an earlier document has too.

A text's anchors are the smallest hashes among any 19 neighbouring 32-byte strings,
so equal 50-byte strings share an anchor at the same place. A first pass over the
texts finds out which anchors repeat, as a bitmap of a fixed size; a second one
takes the surroundings of those only. Around each anchor, the 50-byte strings are
compared by a suffix array of all its different surroundings.

Whole texts that an earlier document has are removed beforehand: they have no
string that the earlier one hasn't.

The suffix array is built by groups: suffixes with the same Lyndon prefix (the
longest one smaller than all its own suffixes) form a group, and within a group
their order is that of the next smaller suffixes. Reading the array from its
start, each suffix passes its place on along the previous-smaller pointers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.llm.bitmaps import PACKED, bitmap, maybe, packed
from cantus.operators.common import bounded_broadcast, materialize

LENGTH, ANCHOR = 50, 32
NEIGHBOURS = LENGTH - ANCHOR + 1
# No UTF-8 text has this byte.
BREAK = b"\xff"
SCAN_BYTES = 4 << 20
FACTOR = 0x9E3779B97F4A7C15
NO_ID = (1 << 63) - 1


def suffix_array(text: bytes) -> list[int]:
    """Starts of the suffixes of ``text`` in order."""
    n = len(text)
    length, smaller = [1] * n, [-1] * n  # of the Lyndon prefix; the previous smaller suffix
    for i in range(n - 1, -1, -1):
        end = i + 1
        while end < n and text[i:end] < text[end : end + length[end]]:
            smaller[end] = i
            end += length[end]
        length[i] = end - i
    prefixes = [text[i : i + k] for i, k in enumerate(length)]
    sizes: dict[bytes, int] = {}
    for p in prefixes:
        sizes[p] = sizes.get(p, 0) + 1
    place, at = {}, n
    for p in sorted(sizes, reverse=True):
        at -= sizes[p]
        place[p] = at
    order = [0] * n
    for rank in range(-1, n):
        suffix = order[rank] if rank >= 0 else n
        i = suffix - 1
        while i >= 0 and i + length[i] == suffix:
            order[place[prefixes[i]]] = i
            place[prefixes[i]] += 1
            i = smaller[i]
    return order


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the anchors in a row of texts, each followed by a break."""
    hashes, factor = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9), FACTOR
    width = 1
    while width < ANCHOR:
        hashes = hashes[:-width] + hashes[width:] * np.uint64(factor)
        factor = factor * factor % (1 << 64)
        width *= 2
    if len(hashes) < NEIGHBOURS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = hashes ^ (hashes >> np.uint64(29))
    hashes *= np.uint64(0x94D049BB133111EB)
    least = _sliding(hashes, np.minimum)
    # A hash is the smallest of some neighbours if it is the greatest of the minima around it.
    edge = np.zeros(NEIGHBOURS - 1, np.uint64)
    chosen = hashes == _sliding(np.concatenate([edge, least, edge]), np.maximum)
    breaks = np.concatenate([[0], np.cumsum(text == BREAK[0])])
    starts = np.flatnonzero(chosen & (breaks[ANCHOR:] == breaks[:-ANCHOR]))
    starts = _thinned(hashes[starts], starts)
    # Chosen hashes are small ones; this spreads them evenly again.
    return (hashes[starts] * np.uint64(FACTOR)).view(np.int64), starts


def _thinned(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Fewer of equal anchors in a row, as long lines of dashes have: the first, the last, and some at most 18 bytes apart."""
    if not len(starts):
        return starts
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    first = starts[new][np.cumsum(new) - 1]
    step = (starts - first) // (NEIGHBOURS // 2 + 1)
    return starts[new | np.append(new[1:], True) | np.concatenate([[True], step[1:] != step[:-1]])]


def _sliding(values: np.ndarray, least: np.ufunc) -> np.ndarray:
    """The least (or greatest) of each ``NEIGHBOURS`` values in a row."""
    width = 1
    while 2 * width <= NEIGHBOURS:
        values = least(values[:-width], values[width:])
        width *= 2
    rest = NEIGHBOURS - width
    return least(values[:-rest], values[rest:]) if rest else values


def _anchored(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of a bounded size together, and their anchors: hash, row and start within the text."""
    for batch in batches:
        first, size = 0, 0
        for i, text in enumerate(batch["text"]):
            size += len(text)
            if size >= SCAN_BYTES or i == len(batch) - 1:
                rows = batch.iloc[first : i + 1]
                hashes, at = anchors(np.frombuffer(BREAK.join([*rows["text"], b""]), np.uint8))
                starts = np.cumsum([0, *(len(t) + 1 for t in rows["text"])])
                doc = np.searchsorted(starts, at, "right") - 1
                yield rows, hashes, doc, at - starts[doc]
                first, size = i + 1, 0


def earliest(around: dict[bytes, int]) -> dict[bytes, list[int]]:
    """For each start of a 50-byte string in each surrounding, the smallest id that has the string.

    ``around`` has the smallest id of each surrounding.
    """
    if len(around) == 1:
        return {text: [first] * (len(text) - LENGTH + 1) for text, first in around.items()}
    texts = list(around)
    row = BREAK.join([*texts, b""])
    owner = [i for i, t in enumerate(texts) for _ in range(len(t) + 1)]
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)]).tolist()
    out = {t: [0] * max(0, len(t) - LENGTH + 1) for t in texts}
    full = (s for s in suffix_array(row) if s + LENGTH < starts[owner[s] + 1])
    for _, same in groupby(full, lambda s: row[s : s + LENGTH]):
        same = list(same)
        first = min(around[texts[owner[s]]] for s in same)
        for s in same:
            out[texts[owner[s]]][s - starts[owner[s]]] = first
    return out


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The removed ranges around each anchor, from rows in order of their anchors."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch["anchor"].iloc[-1]
        if held and held[-1]["anchor"].iloc[-1] == last == batch["anchor"].iloc[0]:
            held.append(batch)
            continue
        rows = pd.concat([*held, batch])
        ended = (rows["anchor"] != last).to_numpy()  # the last anchor may go on in the next batch
        held = [rows[~ended]]
        if ended.any():
            yield _removed(rows[ended])
    if held:
        yield _removed(pd.concat(held))


def _removed(rows: pd.DataFrame) -> pd.DataFrame:
    anchor, ids, keys, start = (rows[c].to_numpy() for c in ("anchor", "id", "row_key", "start"))
    around = rows["around"].to_numpy()
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    sizes = np.diff(np.append(first, len(rows)))
    # Mostly all surroundings of an anchor are equal: then all but the earliest go whole.
    alike = np.logical_and.reduceat(around == np.repeat(around[first], sizes), first)
    length = np.fromiter(map(len, around), np.int32, len(around))
    later = np.repeat(alike, sizes) & (ids > np.repeat(np.minimum.reduceat(ids, first), sizes)) & (length >= LENGTH)
    found: list[tuple[int, int, int]] = []
    for at, size in zip(first[~alike].tolist(), sizes[~alike].tolist(), strict=True):
        members = range(at, at + size)
        least: dict[bytes, int] = {}
        for i in members:
            if length[i] >= LENGTH:
                least[around[i]] = min(ids[i], least.get(around[i], ids[i]))
        firsts = earliest(least) if least else {}
        for i in members:
            hits = [start[i] + j for j, d in enumerate(firsts.get(around[i], ())) if d < ids[i]]
            if hits:
                found += _runs(keys[i], hits)
    whole = pd.DataFrame({"row_key": keys[later], "start": start[later], "end": start[later] + length[later]})
    return pd.concat([whole, pd.DataFrame(found, columns=["row_key", "start", "end"]).astype(whole.dtypes)])


def _runs(key: int, hits: list[int]) -> Iterator[tuple[int, int, int]]:
    start = end = hits[0]
    for hit in hits[1:]:
        if hit > end + LENGTH:
            yield key, start, end + LENGTH
            start = hit
        end = hit
    yield key, start, end + LENGTH


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, the removed ranges ``spans`` (byte offsets) and the remaining bytes ``kept`` of every row.

    Null texts are empty. Rows with the same id don't take text from each other,
    and rows without an id come after all others.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(
        docs[id_col].alias("own_id"), F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(docs[id_col], text).alias("row_key"), text.cast("binary").alias("text"),
    )
    size = F.length("text")
    known = materialize(rows.select("row_key", "id", size.alias("size"), F.xxhash64("text").alias("a"), F.hash("text").alias("b")))
    first = known.groupBy("a", "b", "size").agg(F.min("id").alias("first"))
    copies = materialize(known.join(first, ["a", "b", "size"]).filter((F.col("id") > F.col("first")) & (F.col("size") >= LENGTH)).select("row_key").distinct())
    texts = rows.filter(size >= LENGTH).join(bounded_broadcast(copies), "row_key", "left_anti").select("id", "row_key", "text")
    n_anchors = (known.agg(F.sum("size")).first()[0] or 0) // (NEIGHBOURS // 2)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, hashes, _, _ in _anchored(batches):
            yield packed(hashes.view(np.uint64), n_anchors)

    repeated = docs.sparkSession.sparkContext.broadcast(bitmap(texts.mapInPandas(hashed, PACKED), 2))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found, hashes, doc, at in _anchored(batches):
            again = np.flatnonzero(maybe(repeated.value, hashes.view(np.uint64)))
            doc, start = doc[again], np.maximum(at[again] - NEIGHBOURS + 1, 0)
            texts = found["text"].to_numpy()
            yield pd.DataFrame({
                "anchor": hashes[again], "id": found["id"].to_numpy()[doc], "row_key": found["row_key"].to_numpy()[doc], "start": start.astype(np.int32),
                "around": [texts[d][a : b + LENGTH] for d, a, b in zip(doc.tolist(), start.tolist(), at[again].tolist(), strict=True)],
            })

    around = texts.mapInPandas(surroundings, "anchor long, id long, row_key long, start int, around binary")
    repeats = around.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_repeats, "row_key long, start int, end int")
    spans = repeats.groupBy("row_key").agg(F.array_sort(F.collect_set(F.array("start", "end"))).alias("found"))
    whole = copies.select("row_key", F.array(F.array(F.lit(0), F.lit((1 << 31) - 1))).alias("found"))

    @F.pandas_udf("spans array<array<int>>, kept binary")
    def without(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, f) for t, f in zip(texts, found, strict=True)], columns=["spans", "kept"])

    done = rows.join(spans.unionByName(whole), "row_key", "left").select("own_id", size.alias("n_bytes"), without("text", "found").alias("d"))
    return done.select(F.col("own_id").alias("id"), "n_bytes", "d.spans", "d.kept")


def _without(text: bytes, found: list[list[int]] | None) -> tuple[list[list[int]], bytes]:
    spans: list[list[int]] = []
    for start, end in found if found is not None else ():
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(min(int(end), len(text)), spans[-1][1])
        else:
            spans.append([int(start), min(int(end), len(text))])
    edges = [0, *(x for s in spans for x in s), len(text)]
    return spans, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def byte_report(done: DataFrame) -> DataFrame:
    """Sizes, removed bytes and runs, and the SHA-256 of what is left."""
    removed = F.col("n_bytes") - F.length("kept")
    return done.select(
        F.col("id").alias("doc_id"), F.col("n_bytes").cast("long").alias("n_bytes"), removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
