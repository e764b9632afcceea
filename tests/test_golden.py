"""The small worked example: a six-term catalog and one batch of messages, built in the test."""

import math

import pytest

from cantus.operators import search
from cantus.plans.index import CatalogBuild
from cantus.plans.suggest import suggest

# Made-up catalog lines and messages for the test.
HEADER = "i,the,love,night,babi,danc,food,shop,2,qué".split(",")
LINES = [
    (0, "test", "TRA", "1:9,3:4,4:2,5:1"),
    (1, "test", "TRB", "4:1,6:3,9:7"),
    (2, "test", "TRC", "3:1,7:2"),
    (3, "train", "TRD", "3:1,7:2,10:1"),
    (4, "train", "TRE", "8:5"),
    (5, "train", "TRF", "1:2,2:3"),
    (6, "train", "TRG", "3:8"),
]
MESSAGES = [
    '{"text": "I loved the food, love #food"}',
    '{"text": "lost my glove at night"}',
    '{"text": "LOVE dancing all night http://t.co/shop"}',
    '{"text": "baby\\nbaby"}',
    '{"limit": {"track": 3}}',
]


@pytest.fixture(scope="module")
def build(spark):
    header = spark.createDataFrame([(i + 1, t) for i, t in enumerate(HEADER)], "orig_id INT, term STRING")
    mapping = [(i + 1, t, {"babi": "baby", "danc": "dance"}.get(t, t)) for i, t in enumerate(HEADER)]
    stem_lines = spark.createDataFrame(mapping, "line_no INT, stem STRING, word STRING")
    stop_lines = spark.createDataFrame([(1, "i\r"), (2, "the")], "line_no INT, word STRING")
    bow = spark.createDataFrame(LINES, "line_no BIGINT, split STRING, track_id STRING, pairs STRING")
    tracks = spark.createDataFrame(
        [(t, "SO" + t, "artist " + t, "" if t == "TRG" else "title " + t) for t in "TRA TRB TRC TRD TRE TRF TRG".split()],
        "track_id STRING, song_id STRING, artist STRING, title STRING",
    )
    excluded = spark.createDataFrame([], "track_id STRING")
    return CatalogBuild(header, stem_lines, stop_lines, bow, tracks, excluded)


def test_vocabulary_and_weights(build):
    vocab = {r["term"]: r["term_id"] for r in build.vocabulary.collect()}
    assert vocab == {"love": 0, "night": 1, "babi": 2, "danc": 3, "food": 4, "shop": 5}
    assert {r["item_id"] for r in build.unusable.collect()} == {"TRF", "TRG"}
    idf = {r["term_id"]: r["idf"] for r in build.idf.collect()}
    assert math.isclose(idf[0], 0.810930, abs_tol=1e-6) and math.isclose(idf[2], 1.252763, abs_tol=1e-6)
    norms = {r["item_id"]: r["norm"] for r in build.postings.collect()}
    assert math.isclose(norms["TRA"], 1.266392, abs_tol=1e-6)
    assert math.isclose(norms["TRC"], 1.133249, abs_tol=1e-6)


def test_batch_scores(spark, build):
    records = spark.createDataFrame(
        [(i, v) for i, v in enumerate(MESSAGES)], "record_id BIGINT, value STRING"
    ).selectExpr("record_id", "timestamp'2026-03-02 00:00:00' AS arrived_at", "value")
    themes = spark.createDataFrame([("all", ""), ("food", "food"), ("love", "love"), ("shop", "shop"),
                                    ("sport", "sport")], "theme STRING, needle STRING")
    result = suggest(records, build.index(), themes)
    scores = {(r["theme"], r["item_id"]): r["score"]
              for r in search.cosine_scores(result.query, build.postings).collect()}
    expected = {("all", "TRA"): 0.661045, ("all", "TRB"): 0.543579, ("all", "TRC"): 0.734430,
                ("food", "TRA"): 0.452794, ("food", "TRC"): 0.966196,
                ("love", "TRA"): 0.646307, ("love", "TRB"): 0.188614, ("love", "TRC"): 0.865926,
                ("shop", "TRA"): 0.682718, ("shop", "TRB"): 0.768044, ("shop", "TRC"): 0.289198}
    for key, value in expected.items():
        assert math.isclose(scores[key], value, abs_tol=1e-6), key
    assert not any(t == "sport" for t, _ in scores)
    top = {(r["theme"], r["item_id"]): r["rank"] for r in result.top_items.collect() if r["theme"] == "all"}
    assert top[("all", "TRC")] == 1 and top[("all", "TRD")] == 1
