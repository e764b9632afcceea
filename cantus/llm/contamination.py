"""Benchmark text in training documents: broadcast word windows of the test items, scan, verify.

A benchmark item stands for its windows of consecutive words. A document word is
hit if it lies inside an occurrence of any window. The windows are broadcast in
parts of a bounded size; a benchmark beyond one part takes one pass per part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantus.llm.text import free_name
from cantus.operators.common import materialize

WINDOW_WORDS = 13
# Bytes of benchmark words broadcast at once.
PART_BYTES = 4 << 20
# Bytes of document text scanned at once.
SCAN_BYTES = 4 << 20

# Lower-cases A-Z and blanks all other ASCII characters but digits and letters.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def normal_words(text: bytes | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or b"").translate(NORMAL).split()


class WindowIndex:
    """The distinct windows of some benchmark items, by length, and the items of each."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int = WINDOW_WORDS):
        self.ids: dict[bytes, int] = {}
        self.names: list[str | None] = []
        rows: dict[int, list[tuple[np.ndarray, int]]] = {}
        for name, text in items:
            words = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in text.split()], np.int32)
            if len(words):
                length = min(window, len(words))
                rows.setdefault(length, []).append((sliding_window_view(words, length), len(self.names)))
                self.names.append(name)
        self.by_length = {}
        for length, found in rows.items():
            of_item = np.repeat([i for _, i in found], [len(w) for w, _ in found])
            windows, which = np.unique(np.concatenate([w for w, _ in found]), axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            starts = np.searchsorted(which.ravel()[order], np.arange(len(windows) + 1))
            self.by_length[length] = self._hashed(windows) + (of_item[order], starts)

    @staticmethod
    def _hashed(windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Multipliers that give each window its own hash, the hashes in order, and the windows by hash."""
        seed = 0
        while True:
            factors = np.random.default_rng(seed).integers(1, 1 << 63, windows.shape[1], np.uint64) | np.uint64(1)
            hashes = (windows.astype(np.uint64) * factors).sum(1, dtype=np.uint64)
            order = np.argsort(hashes)
            if (np.diff(hashes[order]) > 0).all():
                return factors, hashes[order], windows[order], order
            seed += 1

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """For each window length: where windows start in ``words`` (0: not a benchmark word), and their items."""
        unknown = np.concatenate([[0], np.cumsum(words == 0)])
        for length, (factors, hashes, windows, order, of_item, starts) in self.by_length.items():
            if len(words) < length:
                continue
            at = np.flatnonzero(unknown[length:] == unknown[:-length])
            own = np.zeros(len(at), np.uint64)
            for j, factor in enumerate(factors):
                own += words[at + j].astype(np.uint64) * factor
            place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            same = hashes[place] == own
            at, place = at[same], place[same]
            exact = (sliding_window_view(words, length)[at] == windows[place]).all(1)
            at, place = at[exact], order[place[exact]]
            yield length, at, [of_item[starts[w] : starts[w + 1]] for w in place]


def _scan(index: WindowIndex, texts: list[bytes | None]) -> pd.DataFrame:
    """Words, hit word ranges and items with occurring windows of each text."""
    split = [normal_words(t) for t in texts]
    # One unknown word between texts keeps windows from crossing them.
    ends = np.cumsum([len(w) + 1 for w in split])
    get = index.ids.get
    words = np.fromiter((i for doc in split for i in (*map(get, doc, repeat(0)), 0)), np.int32, ends[-1])
    hits = np.zeros(len(words) + 1, np.int64)
    items: dict[int, set[int]] = {}
    for length, at, found in index.occurrences(words):
        np.add.at(hits, at, 1)
        np.add.at(hits, at + length, -1)
        for doc, of in zip(np.searchsorted(ends, at, "right"), found, strict=True):
            items.setdefault(int(doc), set()).update(of.tolist())
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hits)[:-1] > 0, [0]]).astype(np.int8)))
    spans: list[list[list[int]]] = [[] for _ in texts]
    for lo, hi in zip(edges[::2], edges[1::2], strict=True):
        doc = int(np.searchsorted(ends, lo, "right"))
        start = int(ends[doc]) - len(split[doc]) - 1
        spans[doc].append([int(lo) - start, int(hi) - start])
    names = [sorted({n for i in items.get(d, ()) if (n := index.names[i]) is not None}) for d in range(len(texts))]
    return pd.DataFrame({"n_words": [len(w) for w in split], "spans": spans, "items": names})


def _slices(texts: pd.Series) -> Iterator[list[bytes | None]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or b"")
        if size >= SCAN_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _scanner(index: Broadcast) -> Column:
    @F.pandas_udf("n_words long, spans array<array<int>>, items array<string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if len(texts):
                yield pd.concat([_scan(index.value, part) for part in _slices(texts)], ignore_index=True)
            else:
                yield _scan(index.value, [None]).iloc[:0]

    return scan


def _benchmark_pieces(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """The items' words in pieces of a bounded size that share all but one word of a window."""
    step = 10_000

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = []
            for name, text in zip(batch["item"], batch["text"], strict=True):
                words = normal_words(text)
                starts = range(0, max(1, len(words) - window + 1), step)
                pieces += [(name, b" ".join(words[s : s + step + window - 1])) for s in starts if words]
            yield pd.DataFrame(pieces, columns=["item", "words"])

    columns = (benchmark[id_col].cast("string").alias("item"), benchmark[text_col].cast("string").cast("binary").alias("text"))
    return benchmark.select(*columns).mapInPandas(cut, "item string, words binary")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", part_bytes: int = PART_BYTES,
) -> tuple[DataFrame, str]:
    """``docs`` with one more column, whose name is returned too.

    The column holds ``n_words``; ``spans``, the hit ranges of word positions
    (end exclusive); and ``items``, the ids of items with occurring windows.
    Null texts have no words. Items without an id count as hits but aren't named.
    """
    pieces = materialize(_benchmark_pieces(benchmark, item_col, item_text_col, window))
    size = pieces.agg(F.sum(F.length("words"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    out, text = free_name(docs, "contamination"), docs[text_col].cast("string").cast("binary")
    for part in range(parts):
        rows = pieces.filter(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).collect()
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex(((r.item, bytes(r.words)) for r in rows), window))
        found = _scanner(index)(text)
        if part:
            more = free_name(docs, "more")
            docs = docs.withColumn(more, found).withColumn(out, F.struct(
                F.col(out)["n_words"].alias("n_words"),
                F.concat(F.col(out)["spans"], F.col(more)["spans"]).alias("spans"),
                F.array_distinct(F.concat(F.col(out)["items"], F.col(more)["items"])).alias("items"),
            )).drop(more)
        else:
            docs = docs.withColumn(out, found)
        if part < parts - 1:  # each pass holds one part of the benchmark only
            docs = materialize(docs)
            text = docs[text_col].cast("string").cast("binary")
    return docs, out


def hit_words(spans: Column) -> Column:
    """Words that ranges cover together, overlaps once."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))

    def add(seen: Column, span: Column) -> Column:
        upto = F.greatest(seen["upto"], span[1])
        return F.struct(upto.alias("upto"), (seen["n"] + upto - F.greatest(seen["upto"], F.least(span[0], upto))).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["n"]).cast("long")


def is_contaminated(found: Column, percent: int = 5) -> Column:
    """Whether hit words make up at least ``percent`` of a document's words."""
    n = hit_words(found["spans"])
    return (n > 0) & (100 * n >= percent * found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 5, **options) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with their own columns."""
    marked, found = find_contamination(docs, benchmark, **options)
    return marked.filter(~is_contaminated(F.col(found), percent)).drop(found)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every hit passage cut from the text, from its first word to its last."""
    marked, found = find_contamination(docs, benchmark, text_col=text_col, **options)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    text = F.col(text_col).cast("string")
    clean = F.when(F.size(F.col(found)["spans"]) == 0, text).otherwise(cut(text.cast("binary"), F.col(found)["spans"]))
    return marked.withColumn(text_col, clean).drop(found)


def _without(text: bytes | None, spans: list[list[int]]) -> str | None:
    if text is None:
        return None
    letters = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[0], letters, [0]]).astype(np.int8)))
    keep = np.ones(len(text), bool)
    for first, end in spans:
        keep[edges[2 * first] : edges[2 * end - 1]] = False
    return np.frombuffer(text, np.uint8)[keep].tobytes().decode()
