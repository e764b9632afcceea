"""Songs told apart by language, and search among those of the query's language."""

import pytest
from cantus.plans import jobs
from helpers import collect


def test_suggest_by_language_finds_the_best_songs(spark, folder, model):
    """At least nine of ten songs of the full search, each with its own score."""
    want = model.top_items(model.cosine(model.query_vectors(model.term_counts())))
    got = collect(jobs.suggest_by_language(spark, folder), "batch", "theme", "item_id")
    found = {((b, th), t) for b, th, t in got}
    assert {g for g, _ in found} == {g for g, _ in want}
    assert len(found & set(want)) >= 0.9 * len(want)
    assert all(abs(got[(*g, t)]["score"] - want[(g, t)][1]) < 1e-9 for g, t in found & set(want))
