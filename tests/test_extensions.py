"""Profiles, personal and blended suggestions, clusters, archive blocks, sinks and windows against the model."""

import math
from collections import defaultdict
from datetime import timedelta

from cantus.plans import jobs
from helpers import close, collect
from model import archive_blocks, batch_of, decode, kmeans, micros, rows, user_profiles


def test_user_profiles(spark, folder, model):
    want = user_profiles(model)
    got = collect(jobs.user_profiles(spark, folder), "user_id", "term_id")
    assert set(got) == {(u, i) for u, (ws, n) in want.items() for i in ws}
    for (u, i), v in got.items():
        ws, n = want[u]
        assert close(v["weight"], ws[i]) and close(v["norm"], n)


def test_user_suggest(spark, folder, model):
    profiles = user_profiles(model)
    want = model.top_items(model.cosine(profiles))
    got = collect(jobs.user_suggest(spark, folder), "user_id", "item_id")
    assert {k: v["rank"] for k, v in got.items()} == {(u, t): rk for (u, t), (rk, s) in want.items()}


def test_blended_scores(spark, folder, model):
    alpha = 0.5
    profiles = user_profiles(model)
    user_cos = model.cosine(profiles)
    themes = model.query_vectors(model.term_counts(batch="one"))
    theme_cos = model.cosine(themes)
    per_group = defaultdict(dict)
    for u in profiles:
        for (_, theme) in themes:
            for t in model.weights:
                s = alpha * user_cos.get((u, t), 0.0) + (1 - alpha) * theme_cos.get((("one", theme), t), 0.0)
                if s > 0:
                    per_group[(u, theme)][t] = s
    want = model.top_items({(g, t): s for g, items in per_group.items() for t, s in items.items()})
    got = collect(jobs.blended_scores(spark, folder), "user_id", "theme", "item_id")
    assert {k: v["rank"] for k, v in got.items()} == {(g[0], g[1], t): rk for (g, t), (rk, s) in want.items()}
    for (u, th, t), v in got.items():
        assert close(v["score"], want[((u, th), t)][1])


def test_catalog_clusters(spark, folder, model):
    k = 4
    want = kmeans(model, k, 20)
    got = {r["item_id"]: r["cluster"] for r in jobs.catalog_clusters(spark, folder, k=k).collect()}
    assert set(got) == set(want)
    assert got == want


def test_block_frequency(spark, folder, model):
    size = 25
    want = archive_blocks(model, size)
    got = collect(jobs.block_frequency(spark, folder, size=size), "term_id")
    assert {k[0]: (v["df"], v["n_blocks"]) for k, v in got.items()} == want


def test_read_archive_and_publish(spark, folder):
    lines = sorted(rows(folder, "archive_lines"), key=lambda r: r["line_no"])
    values = [r["line"][:-1] if r["line"].endswith("\r") else r["line"] for r in lines]
    got = collect(jobs.read_archive(spark, folder), "seq")
    assert got == {(i,): {"value": v} for i, v in enumerate(values)}
    sent = [v for v in values if v != ""]
    published = collect(jobs.publish_messages(spark, folder, loops=2), "seq")
    assert published == {(i,): {"value": v} for i, v in enumerate(sent + sent)}


def test_sinks_and_report(spark, folder, model):
    _, queries = (lambda c: (c, model.query_vectors(c)))(model.term_counts())
    top = model.top_items(model.cosine(queries))
    latest = {}
    for (b, th), t in top:
        latest[th] = max(latest.get(th, b), b)
    items = collect(jobs.sink_top_items(spark, folder), "theme", "item_id")
    assert set(items) == {(th, t) for (b, th), t in top if b == latest[th]}
    last = max(batch_of(r["arrived_at"]) for r in model.records)
    terms = model.top_terms(queries)
    got_terms = collect(jobs.sink_top_terms(spark, folder), "theme", "term_id")
    assert set(got_terms) == {(th, i) for (b, th), i in terms if b == last}
    report = jobs.theme_report(spark, folder, name="  ALL ").collect()
    assert len(report) == 1 and report[0]["theme"] == "all"
    ordered = sorted(((rk, t) for ((b, th), t), (rk, s) in top.items() if th == "all" and b == latest.get("all")))
    assert len(report[0]["titles"]) == len(ordered)
    words = sorted((rk, model.term_of[i], model.display_of[i]) for ((b, th), i), (rk, w) in terms.items()
                   if th == "all" and b == last)
    assert report[0]["words"] == [d for _, _, d in words][:10]


def test_stream_window_terms(spark, folder, model):
    width = 240 * 1_000_000
    created = [m["created_at"] for m in model.messages.values() if m["created_at"] is not None]
    cutoff = micros(max(created)) - 10 * 60 * 1_000_000
    dated = {rid: m for rid, m in model.messages.items() if m["created_at"] is not None}
    counts = defaultdict(lambda: defaultdict(int))
    for rid, theme in model.routed(dated):
        m = dated[rid]
        start = micros(m["created_at"]) - micros(m["created_at"]) % width
        if start + width <= cutoff:
            for i in model.terms(m["text"]):
                counts[(start, theme)][i] += 1
    want = model.top_terms(model.query_vectors(counts))
    got = collect(jobs.stream_window_terms(spark, folder), "window_start", "theme", "term_id")
    got_keys = {(micros(k[0]), k[1], k[2]) for k in got}
    assert got_keys == {(g[0], g[1], i) for (g, i) in want}


def test_decode_made_up_records():
    # Records below are made up for the test: a broken value, a notice and a nested text.
    assert decode('{"text": "abc", "user": {"id": 3') is None
    assert decode('{"limit": {"track": 3}}') is None
    assert decode('{"retweeted_status": {"text": "x"}}') is None
    assert decode('{"text": 5}') is None
    assert decode('{"text": "ok"}')["text"] == "ok"
    assert math.isclose(1.0, 1.0) and timedelta(0) == timedelta(0)
