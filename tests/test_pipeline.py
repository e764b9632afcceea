"""Every job against the plain-Python model, on the small and the odd tables."""

import pytest

from cantus.plans import jobs
from helpers import close, collect, data_dir
from model import batch_of, in_box, r6


def test_vocabulary(spark, folder, model):
    got = collect(jobs.build_vocabulary(spark, folder), "term_id")
    want = {(i,): {"orig_id": o, "term": t, "display": d} for t, (i, o, d) in model.vocab.items()}
    assert got == want


def test_readers(spark, folder, model):
    assert {r["word"] for r in jobs.read_stopwords(spark, folder).collect()} == model.stopwords
    assert {r["track_id"] for r in jobs.read_excluded_ids(spark, folder).collect()} == model.excluded
    mapping = collect(jobs.read_stem_mapping(spark, folder), "term")
    assert mapping == {(t,): {"display": d} for t, d in model.mapping.items()}
    meta = collect(jobs.read_item_metadata(spark, folder), "item_id")
    assert set(meta) == {(t,) for t in model.metadata}
    for (t,), v in meta.items():
        assert (v["artist"], v["title"]) in model.metadata[t]
    counts = collect(jobs.read_bow_counts(spark, folder), "line_no", "orig_id")
    want = {(ln, o): {"split": s, "track_id": t, "tf": c}
            for ln, (s, t, cs) in model.bow_counts.items() for o, c in cs.items()}
    assert counts == want


def test_catalog(spark, folder, model):
    union = collect(jobs.union_splits(spark, folder), "track_id", "orig_id")
    assert union == {(t, o): {"tf": c} for t, cs in model.union.items() for o, c in cs.items()}
    remapped = collect(jobs.remap_counts(spark, folder), "item_id", "term_id")
    assert remapped == {(t, i): {"tf": c} for t, cs in model.remapped.items() for i, c in cs.items()}
    assert {r["item_id"] for r in jobs.unusable_items(spark, folder).collect()} == model.unusable
    items = collect(jobs.attach_metadata(spark, folder), "item_id")
    assert set(items) == {(t,) for t in model.index_ids}


def test_weights(spark, folder, model):
    ntf = collect(jobs.augmented_tf(spark, folder), "item_id", "term_id")
    assert set(ntf) == set(model.ntf)
    assert all(close(v["ntf"], model.ntf[k]) for k, v in ntf.items())
    df = collect(jobs.document_frequency(spark, folder), "term_id")
    assert df == {(i,): {"df": d} for i, d in model.df.items()}
    postings = collect(jobs.item_weights(spark, folder), "item_id", "term_id")
    want = {(t, i): (w, model.norms[t]) for t, ws in model.weights.items() for i, w in ws.items()}
    assert set(postings) == set(want)
    for k, v in postings.items():
        assert close(v["weight"], want[k][0]) and close(v["norm"], want[k][1])


def test_messages(spark, folder, model):
    got = collect(jobs.extract_text(spark, folder), "record_id")
    assert set(got) == {(r,) for r in model.messages}
    for (rid,), v in got.items():
        m = model.messages[rid]
        assert v["text"] == m["text"]
        assert v["msg_id"] == m["msg_id"] and v["user_id"] == m["user_id"]
        assert v["lon"] == m["lon"] and v["lat"] == m["lat"]
        assert v["created_at"] == m["created_at"]
    boxed = {r["record_id"] for r in jobs.filter_bbox(spark, folder).collect()}
    assert boxed == {rid for rid, m in model.messages.items() if in_box(m)}
    routed = {(r["record_id"], r["theme"]) for r in jobs.route_themes(spark, folder).collect()}
    assert routed == set(model.routed())
    tokens = collect(jobs.tokenize(spark, folder), "record_id", "pos")
    want = {(rid, p): {"token": t} for rid, m in model.messages.items() for p, t in enumerate(model.tokens(m["text"]))}
    assert tokens == want


def _query_model(model, **kw):
    counts = model.term_counts(**kw)
    return counts, model.query_vectors(counts)


def test_term_counts_and_query(spark, folder, model):
    counts, queries = _query_model(model)
    got = collect(jobs.term_counts(spark, folder), "batch", "theme", "term_id")
    assert got == {(b, th, i): {"term": model.term_of[i], "tf": c} for (b, th), cs in counts.items() for i, c in cs.items()}
    qv = collect(jobs.query_vectors(spark, folder), "batch", "theme", "term_id")
    assert set(qv) == {(b, th, i) for (b, th), (ws, n) in queries.items() for i in ws}
    for (b, th, i), v in qv.items():
        ws, n = queries[(b, th)]
        assert close(v["weight"], ws[i]) and close(v["norm"], n)


def test_suggest(spark, folder, model):
    _, queries = _query_model(model)
    scores = model.cosine(queries)
    want = model.top_items(scores)
    got = collect(jobs.suggest(spark, folder), "batch", "theme", "item_id")
    assert set(got) == {(g[0], g[1], t) for (g, t) in want}
    for (b, th, t), v in got.items():
        rank, score = want[((b, th), t)]
        assert v["rank"] == rank and close(v["score"], score)
        assert (v["artist"], v["title"]) in model.metadata[t]


def test_top_items_strict(spark, folder, model):
    _, queries = _query_model(model)
    want = model.top_items(model.cosine(queries), strict=True)
    got = collect(jobs.top_items_strict(spark, folder), "batch", "theme", "rank")
    assert {k: v["item_id"] for k, v in got.items()} == {(g[0], g[1], rk): t for (g, t), (rk, s) in want.items()}


def test_top_terms(spark, folder, model):
    _, queries = _query_model(model)
    want = model.top_terms(queries)
    got = collect(jobs.top_terms(spark, folder), "batch", "theme", "term_id")
    assert {k: v["rank"] for k, v in got.items()} == {(g[0], g[1], i): rk for (g, i), (rk, w) in want.items()}
    for (b, th, i), v in got.items():
        assert v["display"] == model.display_of[i]


def test_bbox_suggest(spark, folder, model):
    boxed = {rid: m for rid, m in model.messages.items() if in_box(m)}
    counts = model.term_counts(messages=boxed)
    want = model.top_items(model.cosine(model.query_vectors(counts)))
    got = collect(jobs.bbox_suggest(spark, folder), "batch", "theme", "item_id")
    assert set(got) == {(g[0], g[1], t) for (g, t) in want}


@pytest.mark.parametrize("name", ["stream_suggest"])
def test_stream_equals_one_batch(spark, folder, model, name):
    """Consumed in one micro-batch, the stream gives suggest over one batch of every record."""
    counts = model.term_counts(batch="one")
    want = model.top_items(model.cosine(model.query_vectors(counts)))
    got = collect(jobs.stream_suggest(spark, folder), "theme", "item_id")
    assert {k: v["rank"] for k, v in got.items()} == {(g[1], t): rk for (g, t), (rk, s) in want.items()}


def test_batches_are_arrival_intervals(model):
    for m in list(model.messages.values())[:20]:
        b = batch_of(m["arrived_at"])
        assert b <= m["arrived_at"] and (m["arrived_at"] - b).total_seconds() < 240
        assert r6(0.5) == 0.5


def test_scoring_paths_agree(spark):
    """Broadcast, chunked and blocked scoring plans give the same ranked rows."""
    from cantus.operators import search
    from cantus.operators import weights as wt
    from cantus.plans import suggest as sug
    from cantus.sources.tables import Tables

    folder = f"{data_dir()}/sf0.001"
    index = jobs._index(spark, folder)
    counts = sug.batch_term_counts(jobs._records(spark, folder), Tables(spark, folder).theme_words, index.vocabulary)
    query = wt.query_vectors(counts).persist()
    n_rows = query.count()

    def ranked(bound):
        rows = search.top_scores(query, index.postings, 10, broadcast_rows=bound).collect()
        return sorted((r["batch"], r["theme"], r["item_id"], r["rank"], round(r["score"], 9)) for r in rows)

    whole = ranked(search.BROADCAST_ROWS)
    assert ranked(max(1, n_rows // 5)) == whole
    assert ranked(max(1, n_rows // 200)) == whole
