"""Approximate search: all clusters probed give the exact rows, few clusters most of them."""
from cantus.plans import jobs
from helpers import data_dir


def test_recall(spark):
    folder = f"{data_dir()}/sf0.001"
    key = lambda r: (r.batch, r.theme, r.item_id)
    exact = {key(r) for r in jobs.suggest(spark, folder).collect()}
    everywhere = {key(r) for r in jobs.clustered_search(spark, folder, clusters=4, rounds=3, probes=4).collect()}
    assert everywhere == exact
    usual = {key(r) for r in jobs.clustered_search(spark, folder).collect()}
    assert len(usual & exact) >= 0.9 * len(exact)
    near = {key(r) for r in jobs.clustered_search(spark, folder, clusters=4, rounds=3, probes=2).collect()}
    assert len(near & exact) >= 0.5 * len(exact)
