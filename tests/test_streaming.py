"""Restart and replay guarantees of the micro-batch suggestion stream."""

import pytest

from cantus.operators.messages import arrival_batch
from cantus.plans import jobs
from cantus.plans.suggest import suggest
from cantus.session import run_dir
from cantus.sources import topic as tp
from cantus.sources.tables import Tables
from helpers import close, data_dir


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_results_equal_the_batch_job(spark):
    folder = f"{data_dir()}/sf0.001"
    got = {(r.theme, r.item_id): (r.rank, r.score) for r in jobs.replay_stream_suggest(spark, folder, pace_seconds=6.0).collect()}
    topic = f"{run_dir(spark, 'replay-test')}/topic"
    tp.publish_messages(jobs.read_archive(spark, folder), topic, pace_seconds=6.0)
    records = tp.read_topic(spark, topic, "msgs.geo", streaming=False)
    items = suggest(records, jobs._index(spark, folder), Tables(spark, folder).theme_words, batch=arrival_batch()).top_items.collect()
    assert len({r.batch for r in items}) == 3
    latest = {}
    for r in items:
        latest[r.theme] = max(r.batch, latest.get(r.theme, r.batch))
    want = {(r.theme, r.item_id): (r.rank, r.score) for r in items if r.batch == latest[r.theme]}
    assert got.keys() == want.keys() and all(got[k][0] == want[k][0] and close(got[k][1], want[k][1]) for k in want)
