"""Mixtures: target weights, limits and budgets, checked on the rows they deal out."""

import math
from collections import Counter, defaultdict

import pytest

from cantus.llm.mixing import mix_documents, mixture

SIZES = {"big": 400, "mid": 60, "small": 12}


@pytest.fixture
def corpus(docs):
    rows = [(f"{s}{i}", s) for s, n in SIZES.items() for i in range(n)]
    return docs([(i, f"{name} " * (5 + i % 7), source) for i, (name, source) in enumerate(rows)])


def by_source(rows):
    tokens = defaultdict(int)
    for r in rows:
        tokens[r.source] += r.n_tokens
    return {s: n / sum(tokens.values()) for s, n in tokens.items()}


def test_weights_meet_the_entropy_and_take_every_document(corpus):
    rows = mixture(corpus, entropy=0.7, max_repeats=50, block_tokens=500).collect()
    shares = by_source(rows)
    entropy = -sum(p * math.log(p) for p in shares.values()) / math.log(3)
    assert abs(entropy - 0.7) < 0.02
    assert all(abs(shares[r.source] - r.weight) < 0.01 for r in rows)
    copies = Counter(r.doc_id for r in rows)
    assert len(copies) == sum(SIZES.values())
    passes = defaultdict(set)
    for r in corpus.collect():
        passes[r.source].add(copies[r.doc_id])
    assert all(max(n) - min(n) <= 1 for n in passes.values())
    blocks = defaultdict(int)
    for r in rows:
        blocks[r.block] += r.n_tokens
    assert len(blocks) > 5 and max(blocks.values()) < 1000


def test_repetition_limit_and_budget(corpus):
    rows = mixture(corpus, entropy=1.0, max_repeats=3).collect()
    assert max(Counter(r.doc_id for r in rows).values()) == 3
    total = sum(r.n_tokens for r in mixture(corpus, entropy=0.7, budget=900.0).collect())
    assert abs(total - 900) < 60


def test_odd_rows(docs):
    rows = [(None, "a b", None), (1, None, "x"), (2, "", "x"), (3, "one two", "y"), (3, "one two", "y"), (4, "w " * 3000, "y")]
    table = docs(rows).withColumnRenamed("lang", "mix_place")
    mixed = mix_documents(table, max_repeats=2)
    assert mixed.columns == table.columns
    assert {str(r.doc_id) for r in mixed.collect()} == {"None", "1", "2", "3", "4"}
    clashing = table.withColumnRenamed("n_chars", "mix_source_repeats").withColumnRenamed("mix_place", "Mix_Source")
    assert mix_documents(clashing, max_repeats=2).columns == clashing.columns and mix_documents(clashing, max_repeats=2).count() == mixed.count()
    assert mix_documents(docs([])).count() == 0 and mixture(docs([])).count() == 0
