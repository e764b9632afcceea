"""Spelling variants against a comparison of all words with all."""

import random

import numpy as np
import pytest

from cantus.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict) -> dict:
    out = {}
    for w, n in counts.items():
        around = [(-counts[v], v) for v in counts if near(v, w)]
        best = min(around, default=(0, None))
        out[w] = (n, len(around), *((best[1], -best[0]) if best[1] and -best[0] >= 2 * n else (None, None)))
    for w in counts:
        root = w
        while out[root][2]:
            root = out[root][2]
        out[w] += (root,)
    return out


def rows(df) -> dict:
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in df.collect()}


@pytest.mark.parametrize("broadcast", [spelling.BROADCAST_BYTES, 1])
def test_all_pairs(spark, monkeypatch, broadcast):
    """Also with one shard of the filters at a time."""
    monkeypatch.setattr(spelling, "BROADCAST_BYTES", broadcast)
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 7))) for _ in range(300)} | {"x" * 40, "x" * 41, "x" * 39 + "y", "lonely"}
    counts = {w: rng.choice([3, 4, 5, 8, 16, 40]) for w in words}
    got = rows(spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")))
    assert got == expected(counts)


def test_shards_of_one_length(monkeypatch):
    """Blocks of several shards together hold every word."""
    words = [f"word{i:04}" for i in range(2000)]
    hashes = (spelling.characters(words, 8) * spelling.powers(8)).sum(1, dtype=np.uint64)
    blocks, bits = spelling.places(hashes, 3)
    filters = {s: np.zeros(spelling.SHARD_BLOCKS, np.uint64) for s in range(3)}
    for b, x in zip(blocks.tolist(), bits, strict=True):
        filters[b // spelling.SHARD_BLOCKS][b % spelling.SHARD_BLOCKS] |= x
    assert len({b // spelling.SHARD_BLOCKS for b in blocks.tolist()}) == 3
    letters = np.unique(spelling.characters(words, 8))
    found = set(spelling.changed_words(["word0000"], 8, {8: (3, filters)}, letters))
    assert {w for _, w in found} >= {f"word{'0' * i}{d}{'0' * (3 - i)}" for i in range(2) for d in "1"}


def test_words_of_texts(spark):
    texts = [("Straße STRASSE straSSe strasse, x-strasse",), (None,), ("",), ("ÀBCDE àbcde Àbcde Àbcde",), ("word " * 20_000,), ("wörds" * 3_000,)]
    got = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame(texts, "text string")).collect()}
    assert got == {"strasse": 4, "Àbcde": 3}
    got = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame(texts, "text string"), min_length=4).collect()}
    assert got == {"strasse": 4, "Àbcde": 3, "word": 20_000}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
