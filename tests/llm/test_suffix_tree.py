"""The suffix tree: proper distributions, exact base scores, and a gain on texts held out."""

import math
import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cantus.llm.suffix_tree import score_texts, sequence_keys, tokens_of, train


def corpus(n, seed):
    """Texts with habits: "new" is mostly followed by "york", and that by "city"."""
    rng = random.Random(seed)
    after = {"new": ["york"] * 9 + ["day"], "york": ["city"] * 4 + ["state"]}
    for _ in range(n):
        words = [rng.choice("new york city day state a b c d e f".split())]
        while len(words) < 60:
            words.append(rng.choice(after.get(words[-1]) or "new york city day state a b c d e f".split()))
        yield " ".join(words) + (" Unseen%d" % rng.randrange(1000) if rng.random() < 0.3 else "")


def test_each_state_has_a_distribution(docs):
    texts = list(corpus(150, 1))
    tree, n, v = train(docs([*enumerate(texts)]))
    rows = {r.key: r for r in tree.collect()}
    vocabulary = {w for text in texts for w in tokens_of(text.encode())}
    key = lambda words: [*sequence_keys(np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64), len(words) - 1)][-1][0].view(np.int64)[-1]
    assert sum(r.escape < 0 for r in rows.values()) >= 2
    for context in ([], [b"a"], [b"new"], [b"new", b"york"], [b"york", b"city"], [b"c", b"new"]):
        suffixes = [context[i:] for i in range(len(context))]
        left = sum(rows[key(s)].escape for s in suffixes if key(s) in rows)
        total = sum(
            (rows[key([w])].n + 1) / (n + v + 1) * 10 ** (left + sum(rows[k].adds for s in suffixes if (k := key([*s, w])) in rows))
            for w in vocabulary
        )
        assert total < 1 and abs(total - 1) < 0.02  # the rest is for words never seen


def test_contexts_stay_as_the_corpus_grows(docs):
    # "rare" is always followed by "pair", in a share of all text that shrinks.
    habit, rest = [(i, "rare pair") for i in range(20)], " ".join(f"w{i % 5000}" for i in range(1_000_000))
    for more in ([], [(100 + i, rest) for i in range(5)]):
        rows = score_texts(docs([*habit, *more]), F.lit(False)).filter("doc_id = 0").collect()
        assert rows[0].score > rows[0].base_score + 0.5


def test_scores(docs):
    texts = [*corpus(150, 1), None, "", "NEW york", "never seen"]
    table = docs([*enumerate(texts), (None, "a b"), (5, texts[5])]).withColumnRenamed("lang", "word")
    held_out = F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))
    rows = score_texts(table, held_out).collect()
    assert len(rows) == len(texts) + 2
    train = Counter(w for i, t in [*enumerate(texts), (None, "a b"), (5, texts[5])] if i is None or i % 7 != 2 for w in tokens_of(t and t.encode()))
    n, v = sum(train.values()), len(train)
    for r in rows:
        own = tokens_of((texts[r.doc_id] if r.doc_id is not None else "a b" or "").encode() if r.doc_id is None or texts[r.doc_id] else None)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in train for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((train[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert r.held_out == (r.doc_id is not None and r.doc_id % 7 == 2)
    tested = [r for r in rows if r.held_out]
    assert np.sum([r.score for r in tested]) > 0.9 * np.sum([r.base_score for r in tested])


def test_empty_table(docs):
    assert score_texts(docs([]), F.lit(False)).count() == 0
