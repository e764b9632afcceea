"""Ranked search against scores added document by document."""

import math
import random
import re
from collections import Counter

import pytest

from cantus.llm import lexical_search


def terms(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[a-z0-9\u0080-\U0010FFFF]+", text)


def expected(docs, items, k):
    bags = {i: Counter(terms(t)) for i, t in docs if i is not None and terms(t)}
    n_docs, n_terms = len(bags), sum(b.total() for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    out = {}
    for item, text in set(items):
        scores = Counter()
        for t in terms(text):
            for i, b in bags.items():
                if b[t]:
                    m = 100 - 75 + 75 * b.total() * n_docs // n_terms
                    scores[i] += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


def found(spark, docs, items, k):
    got = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k
    ).collect()
    assert len({(r.item_id, r.rank) for r in got}) == len(got)
    return {(r.item_id, r.rank): (r.doc_id, r.score) for r in got}


@pytest.mark.parametrize("pass_bytes", [lexical_search.PASS_BYTES, 4000])
def test_all_documents(spark, monkeypatch, pass_bytes):
    """With copies, common and rare words, odd texts, and several blocks, bundles and passes."""
    for name, value in (("BLOCK", 64), ("BUNDLE", 8), ("PASS_BYTES", pass_bytes)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["Éa", "the", "THE", "n0"]
    prose = lambda n: " ".join(words[min(int(rng.paretovariate(0.4)), len(words)) - 1] for _ in range(n))
    docs = [(i, prose(rng.randint(1, 60))) for i in range(600)]
    docs += [(600 + i, docs[7][1]) for i in range(200)] + [(900, None), (901, ""), (902, "--- \n"), (903, "w3 " * 30_000), (None, "w3")]
    items = [(i, prose(40)) for i in range(20)] + [(20, docs[7][1]), (20, docs[7][1]), (21, None), (22, "nowhere"), (23, "w250 w250 w251")]
    assert found(spark, docs, items, 10) == expected(docs, items, 10)


def test_no_rows(spark):
    assert found(spark, [], [(1, "a")], 10) == {}
    assert found(spark, [(1, "a")], [], 10) == {}
