"""Jobs that keep stored results up to date: cut into several micro-batches and stopped on the way, against plain calculations."""

import pytest
from pyspark.sql import functions as F

from cantus.operators import search
from cantus.operators.intervals import compare_intervals
from cantus.operators.messages import retained_messages
from cantus.plans import index as idx
from cantus.plans import jobs
from cantus.plans import update as upd
from cantus.session import run_dir
from cantus.sources import catalog_files as src
from cantus.sources.tables import Tables
from helpers import close, collect, data_dir
from model import Model, batch_of, decode, rows, user_profiles


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="module")
def model(folder):
    return Model(folder)


@pytest.fixture(scope="module")
def index(spark, folder):
    return jobs._stored_index(spark, folder)


def cut(df, order, path, parts=3):
    """Write the rows in order as ``parts`` files, one micro-batch each."""
    df = df.withColumn("part", F.ntile(parts).over(search.Window.orderBy(*order))).persist()
    for i in range(parts):
        df.filter(F.col("part") == i + 1).drop("part").coalesce(1).write.mode("append").parquet(path)


def test_update_index(spark, folder, index):
    """Item lines that come in portions, late or twice give the index of all lines."""
    t, out = Tables(spark, folder), run_dir(spark, "test")
    excluded, metadata = src.read_excluded_ids(t.excluded_ids), src.read_item_metadata(t.track_lines)
    train = t.bow_rows.filter("split = 'train'")
    upd.start_index(spark, f"{out}/0", t.bow_rows.filter("split = 'test'"), jobs._vocabulary(spark, folder), excluded, metadata)
    portions = [train.filter("line_no % 2 = 0"), train.filter("line_no % 3 > 0"), train.filter("line_no % 2 = 0"), train]
    for i, portion in enumerate(portions):
        upd.update_index(spark, f"{out}/{i}", f"{out}/{i + 1}", portion, excluded, metadata)
    got, want = idx.load_index(spark, f"{out}/4"), index
    a, b = (collect(x.postings, "item_id", "term_id") for x in (got, want))
    assert set(a) == set(b) and all(close(v[c], b[k][c]) for k, v in a.items() for c in v)
    assert sorted(map(tuple, got.items.collect())) == sorted(map(tuple, want.items.collect()))


def test_emptied_track_leaves_the_index(spark):
    vocabulary = spark.createDataFrame([(0, 1, "a", "a")], "term_id int, orig_id int, term string, display string")
    line = lambda no, track, pairs: spark.createDataFrame([(no, "test", track, pairs)], "line_no long, split string, track_id string, pairs string")
    excluded = spark.createDataFrame([], "track_id string")
    metadata = spark.createDataFrame([("T", "x", "y"), ("U", "x", "y")], "item_id string, artist string, title string")
    out = run_dir(spark, "test")
    upd.start_index(spark, f"{out}/0", line(1, "T", "1:2").union(line(2, "U", "1:1")), vocabulary, excluded, metadata)
    upd.update_index(spark, f"{out}/0", f"{out}/1", line(5, "T", ""), excluded, metadata)
    upd.update_index(spark, f"{out}/1", f"{out}/2", line(3, "T", "1:9"), excluded, metadata)
    assert [r.item_id for r in idx.load_index(spark, f"{out}/2").items.collect()] == ["U"]


def test_retained_messages(spark):
    # Made-up messages: copies, a deletion before and after its message, close ids, and broken notices.
    big = 1_900_000_000_000_000_001
    values = [
        (5, 9, f'{{"id":{big},"text":"copy"}}'), (6, 1, f'{{"id":{big},"text":"first"}}'), (7, 1, f'{{"id":{big},"text":"tie"}}'),
        (8, 2, f'{{"id":{big + 1},"text":"gone"}}'), (1, 1, f'{{"delete":{{"status":{{"id":{big + 1}}}}}}}'), (9, 3, f'{{"id":{big + 1},"text":"late"}}'),
        (10, 3, '{"text":"nameless"}'), (11, 3, '{"text":"nameless"}'), (12, 3, '{"id":7,"text":"kept"}'),
        (13, 3, '{"delete":{"status":{"id":"7"}}}'), (14, 3, '{"delete":{"status":{"id":7}}} x'), (15, 3, '{"delete":{"status":{"id":99}}}'),
    ]
    records = spark.createDataFrame(values, "record_id long, at long, value string").select("record_id", F.timestamp_seconds("at").alias("arrived_at"), "value")
    assert sorted((r.record_id, r.text) for r in retained_messages(records).collect()) == [(6, "first"), (10, "nameless"), (11, "nameless"), (12, "kept")]


def test_compare_intervals(spark, folder, model):
    got = collect(jobs.compare_intervals(spark, folder), "seconds", "theme")
    whole = model.query_vectors(model.term_counts(batch="one"))
    queries = model.query_vectors(model.term_counts())
    themes = {r["theme"] for r in rows(folder, "theme_words")}
    assert set(got) == {(s, t) for s in (60, 120, 180, 240, 480, 960) for t in themes}
    for theme in themes:
        mine = [v for (_, t), v in queries.items() if t == theme]
        all_, norm = whole.get(("one", theme), ({}, 1))
        cosines = [sum(w * all_[i] for i, w in ws.items()) / n / norm for ws, n in mine]
        row = got[240, theme]
        assert row["batches"] == len({batch_of(m["arrived_at"]) for m in model.messages.values()}) and row["answered"] == len(mine)
        assert row["similarity"] is None if not mine else close(row["similarity"], sum(cosines) / len(cosines))
    nothing = compare_intervals(jobs._messages(spark, folder).limit(0), Tables(spark, folder).theme_words, jobs._vocabulary(spark, folder))
    assert {(r.batches, r.answered, r.similarity) for r in nothing.collect()} == {(0, 0, None)}


def test_similar_items(spark, index, model):
    want = model.top_items({(a, b): s for (a, b), s in model.cosine({t: (ws, model.norms[t]) for t, ws in model.weights.items()}).items() if a != b})
    got = collect(search.similar_items(index.postings), "item_id", "similar_id")
    assert {k: v["rank"] for k, v in got.items()} == {k: rank for k, (rank, _) in want.items()}
