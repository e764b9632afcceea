"""Jobs that need no stemming, compared with their DuckDB reference SQL."""

import math
from datetime import datetime, timezone

import duckdb
import pytest

from cantus.operators import catalog as cat
from cantus.operators import messages as msg
from cantus.operators import tokens as tok
from cantus.operators import vocabulary as voc
from cantus.plans import jobs
from cantus.sources import catalog_files as src
from cantus.sources import topic as tp
from cantus.sources.tables import SCHEMAS
from helpers import data_dir

CASES = {
    "read_stopwords": src.READ_STOPWORDS_SQL,
    "read_excluded_ids": src.READ_EXCLUDED_IDS_SQL,
    "read_stem_mapping": src.READ_STEM_MAPPING_SQL,
    "read_bow_header": src.READ_BOW_HEADER_SQL,
    "read_bow_counts": src.READ_BOW_COUNTS_SQL,
    "union_splits": cat.UNION_SPLITS_SQL,
    "drop_excluded_items": cat.DROP_EXCLUDED_ITEMS_SQL,
    "filter_clean_terms": voc.CLEAN_TERMS_SQL,
    "extract_text": msg.MESSAGES_SQL,
    "filter_bbox": msg.BBOX_SQL,
    "route_themes": msg.ROUTE_THEMES_SQL,
    "strip_links": tok.with_messages(tok.STRIP_LINKS_SQL),
    "strip_non_letters": tok.with_messages(tok.STRIP_NON_LETTERS_SQL),
    "tokenize": tok.with_messages(tok.TOKENIZE_SQL),
    "read_topic": tp.READ_TOPIC_SQL,
    "read_archive": tp.READ_ARCHIVE_SQL,
    "publish_messages": tp.PUBLISH_ONCE_SQL,
}


def _value(v):
    if isinstance(v, datetime):
        return (v if v.tzinfo else v.replace(tzinfo=timezone.utc)).astimezone(timezone.utc)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_value(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def db_folder(request):
    folder = f"{data_dir()}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, db_folder, name):
    folder, con = db_folder
    df = getattr(jobs, name)(spark, folder)
    got = _rows(tuple(r) for r in df.collect())
    cursor = con.execute(CASES[name])
    cols = [d[0] for d in cursor.description]
    assert cols == df.columns
    want = _rows(cursor.fetchall())
    assert len(got) == len(want)
    assert got == want
    assert not any(isinstance(x, float) and math.isnan(x) for r in got for x in r)
