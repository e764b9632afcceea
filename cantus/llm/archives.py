"""Web archives (WARC 1.1): writing pages in segments, and putting them together again.

A payload equal to that of an earlier page becomes a revisit record. A long block
is cut into segments: the first record keeps its type, the others are continuation
records that name it. Reading groups them by that id, orders them by number, checks
the total length and takes the chunked transfer coding off the payload.

Spark's text writer stores each record as a row and ends it with the two line
breaks that WARC asks for, so the files are plain archives for any other tool.
Archives of other tools can be read too, also compressed ones.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantus.operators.common import bounded_broadcast, materialize
from cantus.session import run_dir

# Shorter payloads are stored each time.
REVISIT_BYTES = 100
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
# Repeated payloads whose digests are broadcast at most.
BROADCAST_DIGESTS = 200_000
# Records per file, so that a file fits in a task's memory.
FILE_RECORDS = 2000
END = "\r\n\r\n"
PAGE_URI = "urn:page:"
# Records that hold a page; those about the crawl itself are left out.
PAGE_TYPES = ("response", "revisit", "resource", "conversion")
GZIP = b"\x1f\x8b"


# ----- records --------------------------------------------------------------------------------


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in HTTP's chunked transfer coding."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are left out."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2 : end + 2 + size]
        if len(part) < size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = end + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, segment: int) -> Iterator[bytes]:
    """A page's records without their last line breaks; ``first`` is the page that a revisit refers to."""
    own = f"<urn:uuid:{uuid.uuid4()}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Payload-Length: {len(payload)}\r\n"
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": own,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()) or None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        headers |= {
            "WARC-Refers-To-Target-URI": f"{PAGE_URI}{first}",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
        yield _record(headers, f"{http}\r\n".encode())
        return
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    if len(block) <= segment:
        yield _record(headers, block)
        return
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    yield _record(headers | {"WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Segment-Origin-ID": own,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
        }, part)


def _fields(lines: list[str]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record in an archive, which may be compressed."""
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.strip():  # between records
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record before byte {stream.tell()}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line.decode(errors="replace"))
        headers = _fields(lines)
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"{headers.get('warc-record-id')} has {len(block)} of {size} bytes")
        yield headers, block


def _page(headers: dict[str, str], block: bytes) -> tuple:
    """Page id, digest, payload length, page referred to, payload, type and address of a complete record."""
    fields, body = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        head, _, body = block.partition(b"\r\n\r\n")
        fields = _fields(head.decode(errors="replace").split("\r\n")[1:])
    kind, url = headers["warc-type"], headers.get("warc-target-uri", "").strip("<>") or None
    page = int(headers["warc-page-id"]) if "warc-page-id" in headers else None
    if kind == "revisit":
        first = headers.get("warc-refers-to-target-uri", "")
        first = int(first.removeprefix(PAGE_URI)) if first.startswith(PAGE_URI) else None
        digest, size = headers.get("warc-payload-digest"), fields.get("x-payload-length")
        return page, digest and digest.removeprefix("sha256:"), size and int(size), first, None, kind, url
    payload = unchunked(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body
    return page, hashlib.sha256(payload).hexdigest(), len(payload), None, payload, kind, url


# ----- archives -------------------------------------------------------------------------------


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write a response or revisit for every row of ``pages``; a null page is empty.

    Of equal payloads, the one with the smallest id is stored. Rows without an id
    are always stored, as nothing could refer to them; so are repeats of that id.
    """
    html = F.coalesce(pages[html_col].cast("string"), F.lit(""))
    rows = pages.select(
        pages[id_col].cast("long").alias("id"), pages[url_col].cast("string").alias("url"), html.cast("binary").alias("payload"),
        F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"),
    )
    # Only payloads that occur more than once are looked up. While they are few, the pages stay where they are.
    shared = materialize(
        rows.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null").select("digest", "first")
    )
    first = F.when(F.col("id") != F.col("first"), F.col("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch.itertuples():
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page.id, page.first))
                yield pd.DataFrame({"record": list(page_records(page_id, page.url, page.payload, page.digest, refers_to, segment_bytes))})

    marked = rows.join(bounded_broadcast(shared, BROADCAST_DIGESTS), "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", "digest", first.cast("string").alias("first"),
    )
    records = marked.mapInPandas(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page in the archives at ``path``, with its payload put together and decoded.

    A revisit has no payload of its own; ``refers_to`` is the page that holds it.
    Records of other tools have no ``page_id``. Their revisits keep the digest as it
    is written there, and their length and ``refers_to`` are null. Each file is read whole by one task.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    columns = ["page_id", "payload_digest", "payload_bytes", "refers_to", "payload", "record_type", "url"]
    schema = "page_id long, payload_digest string, payload_bytes long, refers_to long, payload binary, record_type string, url string"

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows = [_page(h, b) for h, b in records_of(archive) if h["warc-type"] in PAGE_TYPES and "warc-segment-number" not in h]
                yield frame(rows)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                yield pd.DataFrame([
                    (h.get("warc-segment-origin-id", h["warc-record-id"]), int(h["warc-segment-number"]), int(h.get("warc-segment-total-length", -1)), json.dumps(h), b)
                    for h, b in records_of(archive) if "warc-segment-number" in h
                ], columns=["origin", "number", "total", "headers", "block"])

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for origin, total, headers, blocks in zip(*(batch[c] for c in ("origin", "total", "headers", "blocks")), strict=True):
                block = b"".join(blocks)
                if len(block) != total:
                    raise ValueError(f"{origin} has {len(block)} of {total} bytes")
                if headers is None:
                    raise ValueError(f"{origin} lacks its first segment")
                first = json.loads(headers)
                if first["warc-type"] in PAGE_TYPES:
                    rows.append(_page(first, block))
            yield frame(rows)

    # Complete records need no shuffle; the archives are read again for the few that come in segments.
    parts = files.mapInPandas(segments, "origin string, number int, total long, headers string, block binary")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("number", "block"))), lambda s: s["block"])
    joined = parts.groupBy("origin").agg(
        F.max("total").alias("total"), F.max(F.when(F.col("number") == 1, F.col("headers"))).alias("headers"), ordered.alias("blocks"),
    )
    return files.mapInPandas(single, schema).unionByName(joined.mapInPandas(whole, schema))


def archived_pages(pages: DataFrame, path: str | None = None, **options) -> DataFrame:
    """Write ``pages`` to archives, by default in a new folder of the session's shared one, and read them back."""
    path = path or f"{run_dir(pages.sparkSession, 'archives')}/warc"
    write_archives(pages, path, **options)
    return read_archives(pages.sparkSession, path)
