"""Contaminated words and items against a search at every position."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cantus.llm.contamination import cut_passages, drop_contaminated, find_contamination, hit_words, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(13, len(item))
        for window in {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else ():
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) == window:
                    hit.update(range(i, i + n))
                    found |= {str(name)} if name is not None else set()
    return len(own), len(hit), sorted(found)


@pytest.fixture
def benchmark(spark):
    rng = random.Random(1)
    item = lambda n: " ".join(rng.choice("aa bb cc dd é 日本 x1".split()) for _ in range(n))
    rows = [(i, item(rng.randint(1, 40))) for i in range(20)] + [(3, item(30)), (None, item(20)), (50, None), (51, "?!"), (52, "Solo")]
    return rows, spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_matches_plain_search(docs, benchmark, part_bytes):
    items, table = benchmark
    rng = random.Random(2)
    texts = [None, "", "...", "SOLO!", "so lo"] + [items[i][1] for i in range(22)]
    for _ in range(40):
        parts = [" ".join(rng.choice("aa bb cc dd zz".split()) for _ in range(rng.randint(0, 30)))]
        parts += [rng.choice(items)[1] or "", "Filler, words; " * rng.randint(0, 20)]
        rng.shuffle(parts)
        texts.append(" - ".join(parts))
    marked, found = find_contamination(docs(list(enumerate(texts))).withColumnRenamed("lang", "contamination"), table, part_bytes=part_bytes)
    rows = marked.select("doc_id", F.col(found)["n_words"], hit_words(F.col(found)["spans"]), F.array_sort(F.col(found)["items"]), is_contaminated(F.col(found)))
    got = {r[0]: tuple(r)[1:] for r in rows.collect()}
    for i, text in enumerate(texts):
        n, hit, names = plain(text, items)
        assert got[i] == (n, hit, names, hit > 0 and 20 * hit >= n), text


def test_remove_documents_or_passages(docs, benchmark):
    _, table = benchmark
    table = table.filter("item_id = 52")
    rows = [(1, "Solo, then more"), (2, "clean text"), (2, "clean text"), (None, None), (3, "solo " + "word " * 30)]
    kept = drop_contaminated(docs(rows), table)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "2", "3", "None"]
    assert sorted(str(r.text) for r in cut_passages(docs(rows[:4]), table).collect()) == [", then more", "None", "clean text", "clean text"]
    assert drop_contaminated(docs([]), table).count() == 0
    assert drop_contaminated(docs(rows), table.limit(0)).count() == 5
