"""Archives: exact round trips, also in segments, and payloads stored once."""

import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cantus.llm.archives import archived_pages, chunked, read_archives, records_of, unchunked, write_archives

LONG = "<p>Größe &amp; 日本\r\n\r\nWARC/1.1\r\n</p>" * 40


@given(st.binary(max_size=200), st.integers(1, 50))
def test_chunked_coding(payload, size):
    assert unchunked(chunked(payload, size)) == payload


def test_chunk_cut_short():
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc")


@pytest.mark.parametrize("segment_bytes", [1 << 20, 300])
def test_round_trip(spark, segment_bytes):
    rows = [(4, "u4", LONG), (2, "u2", LONG), (9, None, LONG), (1, "u\r\n1", "short"), (3, "u", "short"), (5, "u", None), (6, "u", ""),
            (None, "u", LONG), (7, "u", LONG + "x"), (7, "u", LONG + "x"), (8, "u", "\r\n" * 3000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    got = archived_pages(pages, segment_bytes=segment_bytes).collect()
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        first = min((j for j, _, h in rows if h == html and j is not None), default=i)
        again = i is not None and len(data) >= 100 and first != i
        want.append((i, hashlib.sha256(data).hexdigest(), len(data), "revisit" if again else "response", first if again else None, None if again else data))
    key = lambda r: (str(r[0]), r[3])
    found = [(r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is not None else None) for r in got]
    want = [(*w[:3], *w[3:]) for w in want]
    assert sorted(found, key=key) == sorted(want, key=key)


def test_missing_segment_is_an_error(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", LONG)], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/a", segment_bytes=500)
    (file,) = (p for p in (tmp_path / "a").iterdir() if p.suffix == ".txt" and p.stat().st_size)
    data = file.read_bytes()
    last = [b for _, b in records_of(data)][1]
    (tmp_path / "b").mkdir()
    at = data.index(last)
    start = data.rindex(b"WARC/1.1\r\nWARC-Type", 0, at)
    (tmp_path / "b/cut.warc").write_bytes(data[:start] + data[at + len(last) + 4 :])
    with pytest.raises(Exception, match="bytes"):
        read_archives(spark, f"{tmp_path}/b").collect()


def _foreign(kind, block, **headers):
    lines = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in {"WARC_Type": kind, **headers}.items())
    return f"WARC/1.0\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_tools(spark, tmp_path, packed):
    # Made-up records in the form that common crawlers write.
    http = {"Content_Type": "application/http; msgtype=response"}
    page = b"HTTP/1.1 200 OK\r\nX-Name: \xe9\r\nTransfer-Encoding: Chunked\r\n\r\n" + chunked(b"<p>\r\n\r\n</p>", 4)
    records = [
        _foreign("warcinfo", b"software: test\r\n", Content_Type="application/warc-fields"),
        _foreign("request", b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http; msgtype=request"),
        _foreign("response", page, WARC_Target_URI="<http://a.example/>", **http),
        _foreign("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", WARC_Target_URI="http://b.example/", WARC_Payload_Digest="sha1:ABC", WARC_Refers_To_Target_URI="http://a.example/", **http),
        _foreign("revisit", b""),
        _foreign("resource", b"a\r\n\r\nb", WARC_Target_URI="file:c", Content_Type="text/plain"),
        _foreign("response", page[:60], WARC_Record_ID="<x>", WARC_Segment_Number=1, WARC_Target_URI="http://d.example/", **http),
        _foreign("continuation", page[60:], WARC_Record_ID="<y>", WARC_Segment_Origin_ID="<x>", WARC_Segment_Number=2, WARC_Segment_Total_Length=len(page)),
    ]
    data = b"".join(gzip.compress(r) for r in records) if packed else b"".join(records)
    (tmp_path / "a.warc").write_bytes(data)
    got = {(r.record_type, r.url, r.payload_digest if r.payload is None else bytes(r.payload), r.payload_bytes, r.refers_to) for r in read_archives(spark, str(tmp_path)).collect()}
    assert got == {
        ("response", "http://a.example/", b"<p>\r\n\r\n</p>", 11, None), ("revisit", "http://b.example/", "sha1:ABC", None, None),
        ("revisit", None, None, None, None), ("resource", "file:c", b"a\r\n\r\nb", 6, None), ("response", "http://d.example/", b"<p>\r\n\r\n</p>", 11, None),
    }


def test_empty_table(spark):
    assert archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
