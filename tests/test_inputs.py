"""Edge cases of the inputs: broken records, line ends, repeated tracks, Kafka rows, later publishes."""

import pytest

from cantus.operators import catalog as cat
from cantus.operators.common import same_rows
from cantus.operators.messages import extract_text, route_themes
from cantus.operators.search import top_scores
from cantus.plans import jobs
from cantus.plans.index import CatalogFiles, build_from_files
from cantus.session import run_dir
from cantus.sources import catalog_files as src
from cantus.sources import topic as tp
from helpers import data_dir


def test_only_whole_json_objects_are_messages(spark):
    # Record values made up for the test.
    values = ['{"text":"ok"}', ' {"text":"padded"} ', '{"text":"trail"} xyz', '{"text":"a"}{"text":"b"}', "{'text':'single'}", '{"text":"a"},0',
              '{"text":1}', '{"text":null}', '[{"text":"x"}]', '{"text":"cut"', "", '{"limit":{"text":"n"}}', None]
    records = spark.createDataFrame(list(enumerate(values)), "record_id long, value string")
    assert [r.text for r in extract_text(records, keep=("record_id",)).collect()] == ["ok", "padded"]


def test_one_carriage_return_goes(spark):
    lines = spark.createDataFrame([(0, "a\r\r"), (1, "b\r"), (2, "c\r ")], "line_no long, line string")
    assert [r.value for r in tp.read_archive(lines).orderBy("seq").collect()] == ["a\r", "b", "c\r "]


def test_counts_are_digits_only(spark):
    rows = spark.createDataFrame([(0, "test", "T", "5:3\r,6:1,7:x")], "line_no long, split string, track_id string, pairs string")
    assert [(r.orig_id, r.tf) for r in src.read_bow_counts(rows).collect()] == [(6, 1)]


def test_each_line_is_summed_by_itself(spark):
    """Repeated positions add up, and lines are neither shuffled nor held in a table of sums."""
    rows = spark.createDataFrame([(0, "test", "T", "5:3,6:1,5:4"), (1, "test", "T", "5:1"), (2, "test", "U", None)],
                                 "line_no long, split string, track_id string, pairs string")
    counts = src.read_bow_counts(rows)
    assert sorted((r.line_no, r.orig_id, r.tf) for r in counts.collect()) == [(0, 5, 7), (0, 6, 1), (1, 5, 1)]
    assert "Aggregate" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_grow_in_number_and_not_in_size(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "test", f"T{i % 40}", f"{i % 7}:1") for i in range(80)], "line_no long, split string, track_id string, pairs string")
    monkeypatch.setattr(cat, "ITEMS_PER_TASK", 5)
    merged = cat.union_splits(rows)
    assert merged.rdd.getNumPartitions() == 16
    assert {(r.track_id, r.orig_id) for r in merged.collect()} == {(f"T{i % 40}", i % 7) for i in range(40, 80)}


def test_excluded_items_need_no_table_of_sums(spark):
    """Lines are grouped once, to find each track's last one; nothing after that holds many terms at a time."""
    rows = spark.createDataFrame([(0, "test", "T", "5:3"), (1, "train", "T", "6:1,6:1"), (2, "test", "U", "5:1")],
                                 "line_no long, split string, track_id string, pairs string")
    kept = cat.drop_excluded_items(cat.union_splits(rows), spark.createDataFrame([("U",)], "track_id string"))
    assert [tuple(r) for r in kept.collect()] == [("T", 6, 2)]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1


def test_tables_with_other_rows_or_copies_differ(spark):
    a = spark.createDataFrame([(1, 2.0), (1, 2.0), (2, None)], "k int, x double")
    assert same_rows(a, a.orderBy("x"), "k")
    assert not same_rows(a, a.distinct(), "k") and not same_rows(a.filter("k = 1"), a, "k")


def test_index_from_text_files(spark, tmp_path):
    files = {
        "test": "# comment\n%love,day,the\nTA,1,1:2,2:1\nTB,2,1:1\n", "train": "TA,1,2:4\nTC,3,3:9\n", "stems": "love<SEP>love\nday<SEP>days\nthe<SEP>the\n",
        "tracks": "TA<SEP>S<SEP>Ann<SEP>One\nTB<SEP>S<SEP>Bob<SEP>Two\nTC<SEP>S<SEP>Cy<SEP>Three\n", "stopwords": "the\r\nof", "excluded": "TX\r\n", "idf": "1.5\r\n2.0\r\n9",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    build = build_from_files(spark, CatalogFiles(**{name: f"{tmp_path}/{name}" for name in files}))
    got = sorted((r.item_id, r.term_id, r.weight) for r in build.postings.collect())
    assert got == [("TA", 1, 2.0), ("TB", 0, 1.5)]


def test_kafka_rows_and_later_publishes(spark):
    kafka = spark.sql("select * from values (0, 5L, now(), cast('x' as binary)), (1, 5L, now(), cast('y' as binary)) as t(partition, offset, timestamp, value)")
    assert len({r.record_id for r in tp.normalise_kafka(kafka).collect()}) == 2
    path = f"{run_dir(spark, 'publish')}/topic"
    archive = spark.createDataFrame([(0, "a"), (1, ""), (2, "b")], "seq long, value string")
    for _ in range(2):
        tp.publish_messages(archive, path)
    stored = tp.read_topic(spark, path, "msgs.geo", streaming=False).orderBy("kafka_offset").collect()
    assert [(r.kafka_offset, r.value) for r in stored] == [(0, "a"), (1, "b"), (2, "a"), (3, "b")]


def test_ranking_by_blocks_keeps_ties(spark, monkeypatch):
    """Dense blocks must give the rows of the join, ties at rank k included."""
    from cantus.operators import search

    postings = spark.range(400).selectExpr("concat('T', id) item_id", "cast(id % 7 as int) term_id", "1.0D weight", "double(1 + id % 5) norm")
    query = spark.sql("""
        select 'b' batch, string(q.id) theme, cast(t.id as int) term_id, double(1 + (t.id + q.id) % 9) weight, 9.0D norm
        from range(350) q, range(7) t where (t.id + q.id) % 3 > 0
    """)
    rows = lambda: sorted((r.theme, r.item_id, r.rank, round(r.score, 9)) for r in top_scores(query, postings, 5).collect())
    whole = rows()
    monkeypatch.setattr(search, "MATRIX_MIN_PAIRS", 0)
    monkeypatch.setattr(search, "MATRIX_CELLS", 700)
    assert rows() == whole and len(whole) > 5 * 350


def test_ranking_many_queries_copies_neither_side(spark, monkeypatch):
    """No row of a query or an item is repeated for a shuffle, and queries that come in parts give the same rows."""
    from cantus.operators import search

    postings = spark.range(300).selectExpr("concat('T', id) item_id", "cast(id % 7 as int) term_id", "1.0D weight", "double(1 + id % 5) norm")
    query = spark.range(3000).selectExpr("'b' batch", "string(id) theme", "cast(id % 9 as int) term_id", "1.0D weight", "1.0D norm")
    monkeypatch.setattr(search, "MATRIX_MIN_PAIRS", 0)
    best = top_scores(query, postings, 5)
    assert "Generate explode" not in best._jdf.queryExecution().toString()
    whole = sorted(map(tuple, best.collect()))
    monkeypatch.setattr(search, "BROADCAST_ROWS", 1000)
    assert sorted(map(tuple, top_scores(query, postings, 5).collect())) == whole and len(whole) > 5 * 2000


def test_few_pairs_are_scored_exactly():
    """Estimates must leave over few pairs, all of the best among them, and exact scores must be those of dense vectors."""
    import numpy as np
    from cantus.operators import search

    rng = np.random.default_rng(5)

    def vectors(n, share):
        dense = rng.random((n, 300)) * (rng.random((n, 300)) < share * np.linspace(2, 0.01, 300))
        dense /= np.maximum(np.sqrt((dense**2).sum(1, keepdims=True)), 1e-9)
        term, row = np.nonzero(dense.T)
        return dense, search.Block(n, row.astype(np.int32).tobytes(), term.astype(np.int32).tobytes(), dense[row, term].tobytes())

    (a, items), (b, queries) = vectors(3000, 0.1), vectors(40, 0.3)
    scores, k = a @ b.T, 10
    estimates = search._estimates(items, queries)
    assert np.abs(estimates - scores).max() < 1e-6
    least = np.zeros(40)
    item, column = search._may_be_best(estimates, least, k, 1e-6)
    assert len(item) < 0.02 * scores.size
    found = search._exact(items, queries)(item, column)
    assert np.abs(found - scores[item, column]).max() < 1e-12
    kept = search._best(found, column, least, k)
    best = np.argwhere((scores >= np.sort(scores, axis=0)[-k]) & (scores > 0))
    assert {tuple(x) for x in best.tolist()} <= set(zip(item[kept].tolist(), column[kept].tolist(), strict=True))
    assert len(kept) < 1.1 * len(best)


@pytest.mark.parametrize("size", ["sf0.001"])
def test_trending_terms_and_theme_candidates(spark, size):
    folder = f"{data_dir()}/{size}"
    weights = {(r.batch, r.theme, r.term_id): r.weight for r in jobs.query_vectors(spark, folder).collect()}
    got = {(r.batch, r.theme, r.term_id): (r.weight, r.previous_weight) for r in jobs.trending_terms_history(spark, folder).collect()}
    batches = {}
    for b, t, _ in weights:
        batches.setdefault(t, set()).add(b)
    for (b, t, i), w in weights.items():
        before = max((x for x in batches[t] if x < b), default=None)
        assert got.pop((b, t, i)) == (w, None if before is None else weights.get((before, t, i), 0.0))
    assert not got
