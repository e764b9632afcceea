"""Removed bytes against a table of all 50-byte strings, and the suffix array against sorting."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cantus.llm import bitmaps, repeated_bytes
from cantus.llm.repeated_bytes import remove_repeated_bytes, suffix_array


@given(st.lists(st.sampled_from(b"ab\xff"), max_size=40) | st.lists(st.integers(0, 255), max_size=40))
def test_suffix_array(values):
    text = bytes(values)
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def plain(rows):
    rank = lambda i: (i is None, i or 0)
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for s in range(len(b) - 49):
            first[b[s : s + 50]] = min(rank(i), first.get(b[s : s + 50], rank(i)))
    out = []
    for i, t in rows:
        b = (t or "").encode()
        gone = {x for s in range(len(b) - 49) if first[b[s : s + 50]] < rank(i) for x in range(s, s + 50)}
        runs = sum(x - 1 not in gone for x in gone)
        out.append((str(i), len(b), runs, bytes(c for x, c in enumerate(b) if x not in gone)))
    return sorted(out)


def test_matches_all_strings(docs):
    rng = random.Random(4)
    text = lambda n, letters="abcdé 日": "".join(rng.choice(letters) for _ in range(n))
    shared = [text(n) for n in (49, 50, 51, 60, 90, 300, 2000)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "a" * 300), (4, "a" * 120 + "b"), (5, "ab" * 200), (6, "b" + "ab" * 50), (None, shared[4]), (None, shared[4])]
    for i in range(10, 70):
        parts = [text(rng.randint(0, 80)) for _ in range(3)] + rng.choices(shared, k=2)
        cut = rng.choice(shared)
        parts.append(cut[rng.randint(0, 30) : rng.randint(30, len(cut))])
        rng.shuffle(parts)
        rows.append((i, "".join(parts)))
    rows += [(11, rows[-1][1]), rows[20], rows[20], (200, rows[30][1])]
    table = docs(rows).withColumnRenamed("lang", "row_key")
    got = sorted((str(r.id), r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeated_bytes(table).collect())
    assert got == plain(rows)


def test_long_rules(docs, monkeypatch):
    """Long runs of few bytes have few anchors, and give up the same strings; anchors are counted in several parts."""
    monkeypatch.setattr(bitmaps, "KEYS_TOGETHER", 1_000)
    lines = ["-" * 100_000, "- " * 900]
    few = [len(repeated_bytes.anchors(np.frombuffer(t.encode() + b"\xff", np.uint8))[0]) for t in lines]
    assert few[0] < 12_000 and few[1] < 300
    rows = [(i, f"start {i} " + rule[: 40 + 7 * i] + f" and then {i * i}" + "=" * (45 + i)) for i in range(30) for rule in lines[i % 2 :]]
    got = sorted((str(r.id), r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeated_bytes(docs(rows)).collect())
    assert got == plain(rows)


def test_empty_table(docs):
    assert remove_repeated_bytes(docs([])).count() == 0
