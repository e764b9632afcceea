"""Runnable jobs over a folder of input tables: one function per result, each ``(spark, folder)``.

Each function reads the tables it needs from ``folder`` (``<name>.parquet``),
runs the job and returns its result as a DataFrame. Jobs that store tables
(index, sinks, streams) write them into a fresh run folder inside the shared
checkpoint folder of the session and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantus.operators import catalog as cat
from cantus.operators import clusters as cl
from cantus.operators import intervals
from cantus.operators import messages as msg
from cantus.operators import personalize as per
from cantus.operators import search, themes
from cantus.operators import tokens as tok
from cantus.operators import vocabulary as voc
from cantus.operators import weights as wt
from cantus.operators.common import bounded_broadcast, materialize, same_rows, store
from cantus.plans import index as idx
from cantus.plans import suggest as sug
from cantus.plans import update as upd
from cantus.plans.report import theme_report as report_theme
from cantus.session import run_dir
from cantus.sources import catalog_files as src
from cantus.sources import sinks
from cantus.sources import topic as tp
from cantus.sources.tables import Tables, table_path

# The message topic of the feed.
TOPIC = "msgs.geo"
# Most catalog items loaded for scoring by default.
CATALOG_CAP = 237_642
# Lines per block of the message archive statistics.
BLOCK_LINES = 10_000


def _catalog(spark: SparkSession, folder: str) -> idx.CatalogBuild:
    return idx.build_from_tables(Tables(spark, folder))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tp.read_topic(spark, table_path(folder, "feed_records"), TOPIC, streaming=False)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.extract_text(_records(spark, folder))


# ----- catalog readers ------------------------------------------------------------------------


def read_bow_header(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_bow_header(Tables(spark, folder).bow_header)


def read_stem_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_stem_mapping(Tables(spark, folder).stem_map)


def read_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_stopwords(Tables(spark, folder).stop_lines)


def read_excluded_ids(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_excluded_ids(Tables(spark, folder).excluded_ids)


def read_item_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_item_metadata(Tables(spark, folder).track_lines)


def read_bow_counts(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_bow_counts(Tables(spark, folder).bow_rows)


# ----- vocabulary -----------------------------------------------------------------------------


def filter_clean_terms(spark: SparkSession, folder: str) -> DataFrame:
    return voc.filter_clean_terms(Tables(spark, folder).stem_map, "stem")


def drop_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return voc.drop_stopwords(src.read_stem_mapping(t.stem_map), src.read_stopwords(t.stop_lines))


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    usable = voc.drop_stopwords(src.read_stem_mapping(t.stem_map), src.read_stopwords(t.stop_lines))
    return voc.build_vocabulary(src.read_bow_header(t.bow_header), usable)


def _vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(build_vocabulary(spark, folder))


# ----- catalog --------------------------------------------------------------------------------


def union_splits(spark: SparkSession, folder: str) -> DataFrame:
    return cat.union_splits(Tables(spark, folder).bow_rows)


def drop_excluded_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.drop_excluded_items(cat.union_splits(t.bow_rows), src.read_excluded_ids(t.excluded_ids))


def remap_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).remapped


def unusable_items(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).unusable


def attach_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).items


def augmented_tf(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).ntf


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).doc_freq


def smoothed_idf(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).idf


def item_weights(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).postings


def l2_norms(spark: SparkSession, folder: str) -> DataFrame:
    return wt.l2_norms(_catalog(spark, folder).postings)


def sparse_vectors(spark: SparkSession, folder: str) -> DataFrame:
    build = _catalog(spark, folder)
    return wt.sparse_vectors(build.postings, build.dimension)


def cap_catalog(spark: SparkSession, folder: str, n: int = CATALOG_CAP) -> DataFrame:
    return cat.cap_catalog(_catalog(spark, folder).postings, n)


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index, store it, and return the stored postings."""
    path = run_dir(spark, "index")
    idx.save_index(_catalog(spark, folder).index(), path)
    return idx.load_index(spark, path).postings


def index_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the index twice (the second replaces the first), load it, check it, return postings."""
    build = _catalog(spark, folder)
    source = idx.Index(materialize(build.vocabulary), store(build.postings), store(build.items))
    path = run_dir(spark, "index")
    idx.save_index(source, path)
    idx.save_index(source, path)
    loaded = idx.load_index(spark, path)
    for name, key in (("vocabulary", "term_id"), ("postings", "item_id"), ("items", "item_id")):
        if not same_rows(getattr(source, name), getattr(loaded, name), key):
            raise AssertionError(f"stored {name} differs from its source")
    return loaded.postings


def update_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the catalog's first file, take the second in as an update, and return the stored postings."""
    t = Tables(spark, folder)
    first, second = f"{run_dir(spark, 'index')}/first", f"{run_dir(spark, 'index')}/second"
    excluded, metadata = src.read_excluded_ids(t.excluded_ids), src.read_item_metadata(t.track_lines)
    upd.start_index(spark, first, t.bow_rows.filter("split = 'test'"), _vocabulary(spark, folder), excluded, metadata)
    upd.update_index(spark, first, second, t.bow_rows.filter("split = 'train'"), excluded, metadata)
    return idx.load_index(spark, second).postings


def _index(spark: SparkSession, folder: str) -> idx.Index:
    build = _catalog(spark, folder)
    return idx.Index(build.vocabulary, store(build.postings), store(build.items))


# ----- topic and messages ---------------------------------------------------------------------


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the recorded topic as a stream into a table; return what was consumed."""
    out = run_dir(spark, "topic")
    stream = tp.read_topic(spark, table_path(folder, "feed_records"), TOPIC, streaming=True)
    query = (
        stream.select("kafka_partition", "kafka_offset", "arrived_at", "value")
        .writeStream.format("parquet")
        .option("path", f"{out}/records")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("kafka_partition INT, kafka_offset BIGINT, arrived_at TIMESTAMP, value STRING").parquet(
        f"{out}/records"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return tp.read_archive(Tables(spark, folder).archive_lines)


def publish_messages(spark: SparkSession, folder: str, loops: int = 1) -> DataFrame:
    """Replay the archive into a recorded topic and return the records sent."""
    target = f"{run_dir(spark, 'publish')}/topic"
    tp.publish_messages(read_archive(spark, folder), target, TOPIC, loops)
    return tp.read_topic(spark, target, TOPIC, streaming=False).select(
        F.col("kafka_offset").alias("seq"), "value"
    )


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    return _messages(spark, folder)


def retained_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Store every message once, without the deleted ones."""
    path = f"{run_dir(spark, 'retained')}/messages"
    kept = msg.retained_messages(_records(spark, folder))
    kept.write.parquet(path)
    return spark.read.schema(kept.schema).parquet(path)


def compare_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """What batches of one to sixteen minutes would hold for each theme."""
    return intervals.compare_intervals(_messages(spark, folder), Tables(spark, folder).theme_words, _vocabulary(spark, folder))


def filter_bbox(spark: SparkSession, folder: str) -> DataFrame:
    return msg.filter_bbox(_messages(spark, folder)).select("record_id", "lon", "lat", "text")


def route_themes(spark: SparkSession, folder: str) -> DataFrame:
    return msg.route_themes(_messages(spark, folder), Tables(spark, folder).theme_words).select("record_id", "theme")


def strip_links(spark: SparkSession, folder: str) -> DataFrame:
    return tok.strip_links(_messages(spark, folder)).select("record_id", "text")


def strip_non_letters(spark: SparkSession, folder: str) -> DataFrame:
    return tok.strip_non_letters(tok.strip_links(_messages(spark, folder))).select("record_id", "text")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = tok.strip_non_letters(tok.strip_links(_messages(spark, folder)))
    return tok.tokenize(cleaned)


def stem_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    tokens = tok.message_tokens(_messages(spark, folder), [])
    return tok.stem_dictionary(tokens, src.read_stopwords(t.stop_lines))


def _kept_tokens(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    vocabulary = _vocabulary(spark, folder)
    tokens = materialize(tokenize(spark, folder))
    dictionary = materialize(tok.stem_dictionary(tokens.select("token")))
    return voc.keep_vocabulary(tokens, dictionary, vocabulary), vocabulary


def keep_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return _kept_tokens(spark, folder)[0]


def encode_terms(spark: SparkSession, folder: str) -> DataFrame:
    kept, vocabulary = _kept_tokens(spark, folder)
    return voc.encode_terms(kept, vocabulary)


def message_terms(spark: SparkSession, folder: str) -> DataFrame:
    return tok.message_terms(_messages(spark, folder), _vocabulary(spark, folder))


def unstem_terms(spark: SparkSession, folder: str) -> DataFrame:
    vocabulary = _vocabulary(spark, folder)
    return voc.unstem_terms(tok.message_terms(_messages(spark, folder), vocabulary), vocabulary)


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sug.batch_term_counts(_records(spark, folder), t.theme_words, _vocabulary(spark, folder))


def query_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return wt.query_vectors(term_counts(spark, folder))


# ----- matching -------------------------------------------------------------------------------


def _suggest(spark: SparkSession, folder: str, index: idx.Index | None = None, **options) -> sug.Suggestions:
    index = index or _index(spark, folder)
    return sug.suggest(_records(spark, folder), index, Tables(spark, folder).theme_words, **options)


def cosine_scores(spark: SparkSession, folder: str, include_zero: bool = False) -> DataFrame:
    index = _index(spark, folder)
    query = store(_query(spark, folder, index.vocabulary))
    return search.cosine_scores(query, index.postings, include_zero=include_zero)


def _query(spark: SparkSession, folder: str, vocabulary: DataFrame) -> DataFrame:
    """The query vector of each arrival batch and theme; reads no catalog items."""
    return wt.query_vectors(sug.batch_term_counts(_records(spark, folder), Tables(spark, folder).theme_words, vocabulary))


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    vocabulary = _vocabulary(spark, folder)
    return search.top_terms(_query(spark, folder, vocabulary), vocabulary)


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    return _suggest(spark, folder).top_items


def top_items_strict(spark: SparkSession, folder: str, k: int = search.TOP_K) -> DataFrame:
    index = _index(spark, folder)
    query = store(_query(spark, folder, index.vocabulary))
    best = search.top_scores(query, index.postings, k, strict=True)
    return search.top_items(best, index.items, k, ranked=True)


def suggest(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: top ten items per 240-second arrival batch and theme."""
    return _suggest(spark, folder).top_items


def suggest_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten songs of each batch and theme, searched among the songs of its language only."""
    return sug.suggest_by_language(_records(spark, folder), _index(spark, folder), Tables(spark, folder).theme_words)


def bbox_suggest(spark: SparkSession, folder: str) -> DataFrame:
    return _suggest(spark, folder, message_filter=msg.filter_bbox).top_items


def _item_sink(spark: SparkSession, folder: str) -> str:
    """Store what is left when every batch's items are applied in order: each theme's latest batch with items."""
    path = f"{run_dir(spark, 'sinks')}/top_items"
    sinks.sink_top_items(search.latest_rows(top_items(spark, folder)), path)
    return path


def _term_sink(spark: SparkSession, folder: str) -> str:
    """Store the terms of the latest batch that holds any record."""
    path = f"{run_dir(spark, 'sinks')}/top_terms"
    last_batch = _records(spark, folder).agg(F.max(msg.arrival_batch("arrived_at")).alias("batch"))
    sinks.sink_top_terms(top_terms(spark, folder).join(last_batch, "batch", "left_semi"), path)
    return path


def sink_top_items(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_top_items(spark, _item_sink(spark, folder))


def sink_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_top_terms(spark, _term_sink(spark, folder))


def theme_report(spark: SparkSession, folder: str, name: str = "all") -> DataFrame:
    items_path, terms_path = _item_sink(spark, folder), _term_sink(spark, folder)
    return report_theme(spark, items_path, terms_path, Tables(spark, folder).theme_words, name)


def trending_terms_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every term's weight by batch and theme, next to its weight in the theme's batch before."""
    vocabulary = _vocabulary(spark, folder)
    weights = store(_query(spark, folder, vocabulary).select("batch", "theme", "term_id", "term", "weight"))
    batches = weights.select("theme", "batch").distinct()
    before = batches.withColumn("previous", F.lag("batch").over(Window.partitionBy("theme").orderBy("batch")))
    earlier = weights.select("theme", F.col("batch").alias("previous"), "term_id", F.col("weight").alias("earlier"))
    known = weights.join(bounded_broadcast(before), ["theme", "batch"]).join(earlier, ["theme", "previous", "term_id"], "left")
    return known.join(bounded_broadcast(vocabulary.select("term_id", "display")), "term_id").select(
        "batch", "theme", "term_id", "term", "display", "weight",
        F.when(F.col("previous").isNotNull(), F.coalesce("earlier", F.lit(0.0))).alias("previous_weight"),
    )


def theme_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages, and batches, each vocabulary word would select as a theme's needle."""
    return themes.theme_candidates(_messages(spark, folder), _vocabulary(spark, folder))


# ----- archive statistics ---------------------------------------------------------------------


def _block_frequency(spark: SparkSession, folder: str, vocabulary: DataFrame, size: int = BLOCK_LINES) -> DataFrame:
    lines = materialize(read_archive(spark, folder))
    n_lines = lines.count()
    messages = msg.extract_text(lines, keep=("seq",))
    line_terms = tok.message_terms(messages, vocabulary, key="seq")
    stats = wt.block_frequency(line_terms, n_lines, vocabulary, size)
    path = f"{run_dir(spark, 'blocks')}/block_frequency"
    stats.write.mode("overwrite").parquet(path)
    return spark.read.schema("term_id INT, term STRING, df BIGINT, n_blocks BIGINT").parquet(path)


def block_frequency(spark: SparkSession, folder: str, size: int = BLOCK_LINES) -> DataFrame:
    return _block_frequency(spark, folder, _vocabulary(spark, folder), size)


def query_idf_weights(spark: SparkSession, folder: str, size: int = BLOCK_LINES) -> DataFrame:
    vocabulary = _vocabulary(spark, folder)
    counts = sug.batch_term_counts(_records(spark, folder), Tables(spark, folder).theme_words, vocabulary)
    return wt.query_idf_weights(wt.query_vectors(counts), _block_frequency(spark, folder, vocabulary, size))


def suggest_query_idf(spark: SparkSession, folder: str, size: int = BLOCK_LINES) -> DataFrame:
    index = _index(spark, folder)
    blocks = _block_frequency(spark, folder, index.vocabulary, size)
    result = sug.suggest(_records(spark, folder), index, Tables(spark, folder).theme_words,
                         reweight=lambda q: wt.query_idf_weights(q, blocks))
    return result.top_items


# ----- streaming ------------------------------------------------------------------------------


def _stored_index(spark: SparkSession, folder: str) -> idx.Index:
    path = run_dir(spark, "index")
    idx.save_index(_catalog(spark, folder).index(), path)
    return idx.load_index(spark, path)


def stream_suggest(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the whole recorded topic as a stream; return the item sink (without batch)."""
    from cantus.streaming.micro_batch import stream_suggest as run

    out = run_dir(spark, "stream")
    records = tp.read_topic(spark, table_path(folder, "feed_records"), TOPIC, streaming=True)
    query = run(records, _stored_index(spark, folder), Tables(spark, folder).theme_words,
                f"{out}/top_items", f"{out}/top_terms", f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return sinks.read_top_items(spark, f"{out}/top_items").drop("batch")


def _stream_windows(spark: SparkSession, folder: str) -> str:
    from cantus.streaming.event_time import stream_window_suggest as run

    out = run_dir(spark, "windows")
    records = tp.read_topic(spark, table_path(folder, "feed_records"), TOPIC, streaming=True)
    query = run(records, _stored_index(spark, folder), Tables(spark, folder).theme_words,
                f"{out}/items", f"{out}/terms", f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return out


def stream_window_suggest(spark: SparkSession, folder: str) -> DataFrame:
    from cantus.streaming.event_time import ITEM_HISTORY_SCHEMA

    out = _stream_windows(spark, folder)
    return _read_or_empty(spark, f"{out}/items", ITEM_HISTORY_SCHEMA)


def stream_window_terms(spark: SparkSession, folder: str) -> DataFrame:
    from cantus.streaming.event_time import TERM_HISTORY_SCHEMA

    out = _stream_windows(spark, folder)
    return _read_or_empty(spark, f"{out}/terms", TERM_HISTORY_SCHEMA)


def replay_stream_suggest(spark: SparkSession, folder: str, pace_seconds: float = 1.0) -> DataFrame:
    """Replay the archive, whose records arrive ``pace_seconds`` apart: one micro-batch for each 240 seconds of them."""
    from cantus.streaming.replay import replay_suggest

    out = run_dir(spark, "replay")
    tp.publish_messages(read_archive(spark, folder), f"{out}/topic", TOPIC, 1, pace_seconds=pace_seconds)
    replay_suggest(tp.read_topic(spark, f"{out}/topic", TOPIC, streaming=False), _stored_index(spark, folder), Tables(spark, folder).theme_words,
                   f"{out}/intervals", f"{out}/top_items", f"{out}/top_terms", f"{out}/checkpoint")
    return sinks.read_top_items(spark, f"{out}/top_items")


# When users add theme words while the feed is running.
ADDED_THEMES = (("day", "2026-03-04 00:00:00"), ("sun", "2026-03-06 00:00:00"))


def ingest_topic(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Take the topic's messages from the broker's log into a table, each record once."""
    from cantus.streaming.ingest import ingest_topic as run, read_messages

    out = run_dir(spark, "messages")
    log = tp.stream_table(spark, table_path(folder, "topic_log"), "topic_log")
    run(log, topic, f"{out}/messages", f"{out}/checkpoint", available_now=True).awaitTermination()
    return read_messages(spark, f"{out}/messages")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tp.read_topic(spark, table_path(folder, "feed_records"), TOPIC, streaming=True)


def live_theme_suggest(spark: SparkSession, folder: str, added: tuple = ADDED_THEMES) -> DataFrame:
    """Suggest for every batch of the feed, with theme words that users add meanwhile."""
    from cantus.streaming.batches import read_batch_items, stream_live_themes

    out = run_dir(spark, "live-themes")
    words = spark.createDataFrame(list(added), "word string, at string").select("word", F.to_timestamp("at").alias("added_at"))
    words.write.parquet(f"{out}/added")
    query = stream_live_themes(_feed(spark, folder), _stored_index(spark, folder), Tables(spark, folder).theme_words,
                               lambda: spark.read.schema("word STRING, added_at TIMESTAMP").parquet(f"{out}/added"),
                               out, f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_batch_items(spark, out)


def publish_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the songs and words of every batch together."""
    from cantus.streaming.batches import read_pages, stream_pages

    out = run_dir(spark, "pages")
    query = stream_pages(_feed(spark, folder), _stored_index(spark, folder), Tables(spark, folder).theme_words,
                         out, f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_pages(spark, out)


def stream_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Keep all profiles up to date over the whole feed."""
    from cantus.streaming.profiles import read_profiles, stream_user_profiles as run

    out = run_dir(spark, "profiles")
    query = run(_feed(spark, folder), Tables(spark, folder).follows, _vocabulary(spark, folder), out, f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_profiles(spark, out)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    from pyspark.sql.utils import AnalysisException

    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    try:
        return spark.read.schema(schema).parquet(path).select(*columns)
    except AnalysisException:
        return spark.createDataFrame([], schema)



# ----- personal suggestions and catalog clusters ----------------------------------------------


def _profiles(spark: SparkSession, folder: str, vocabulary: DataFrame) -> DataFrame:
    messages = store(_messages(spark, folder).select("record_id", "user_id", "text"))
    terms = tok.message_terms(messages, vocabulary)
    return per.user_profiles(messages, terms, Tables(spark, folder).follows)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _profiles(spark, folder, _vocabulary(spark, folder))


def user_suggest(spark: SparkSession, folder: str, k: int = search.TOP_K) -> DataFrame:
    index = _index(spark, folder)
    profiles = store(_profiles(spark, folder, index.vocabulary))
    return per.user_suggest(profiles, index.postings, index.items, k)


def blended_scores(spark: SparkSession, folder: str, alpha: float = per.ALPHA, k: int = search.TOP_K) -> DataFrame:
    """Blend each user's cosine with each theme's cosine (the whole feed as one batch)."""
    index = _index(spark, folder)
    profiles = store(_profiles(spark, folder, index.vocabulary))
    counts = sug.batch_term_counts(_records(spark, folder), Tables(spark, folder).theme_words, index.vocabulary,
                                   batch=F.lit(0).cast("timestamp"))
    themes = store(wt.query_vectors(counts))
    return per.blended_scores(profiles, themes, index.postings, alpha, k)


def similar_items(spark: SparkSession, folder: str, k: int = search.TOP_K) -> DataFrame:
    """The songs most like each song."""
    return search.similar_items(store(_catalog(spark, folder).postings), k)


def catalog_clusters(spark: SparkSession, folder: str, k: int = cl.CLUSTERS, rounds: int = cl.ROUNDS) -> DataFrame:
    postings = store(_catalog(spark, folder).postings)
    return cl.catalog_clusters(postings, k, rounds)[0]


def clustered_search(spark: SparkSession, folder: str, k: int = search.TOP_K, clusters: int = cl.CLUSTERS,
                     rounds: int = 10, probes: int = cl.PROBES) -> DataFrame:
    """Approximate suggest: top items per batch and theme from the nearest clusters only."""
    index = _index(spark, folder)
    assignment, centroids = cl.catalog_clusters(index.postings, clusters, rounds)
    counts = sug.batch_term_counts(_records(spark, folder), Tables(spark, folder).theme_words, index.vocabulary)
    query = store(wt.query_vectors(counts))
    return cl.clustered_search(query, index.postings, assignment, centroids, index.items, k, probes)
