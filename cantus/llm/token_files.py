"""Token ids of documents in binary files, with document bounds in Elias-Fano code.

A file holds one run of documents in id order:

    magic "TOKF", bytes per id (2 or 4), documents, documents without an id, ids (4 x uint32)
    document ids, then document ends: Elias-Fano sequences, each
        count, low bits, smallest value, length of the upper half in bytes
        upper half (a unary bit vector), lower half (packed low bits)
    token ids, little-endian, from a multiple of 4 bytes on
    one line feed

Spark's own text writer stores a file per row, so retried tasks leave no traces
and any file system that Spark reaches will do. The line feed is its row end.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cantus.session import run_dir

HEAD = struct.Struct("<4s4I")
SEQUENCE = struct.Struct("<IIqI")
MAGIC = b"TOKF"
END_ID = 0
# Ids per file, a longer last document aside.
FILE_IDS = 4 << 20
# Documents per file, which bounds its index.
FILE_DOCUMENTS = 100_000
# Pieces of text whose ids are remembered.
CACHE_PIECES = 1_000_000
# Marks that often follow a word.
MARKS = ".,;:!?"


# ----- Elias-Fano sequences -------------------------------------------------------------------


class EliasFano:
    """A sequence of ascending integers in about ``2 + log2(range / count)`` bits each.

    The low bits of the values are packed side by side. The rest of value ``i``
    is the position of the ``i``-th one in a bit vector, less ``i``.
    """

    def __init__(self, count: int, low_bits: int, least: int, upper: np.ndarray, lower: np.ndarray):
        self.count, self.low_bits, self.least, self.upper, self.lower = count, low_bits, least, upper, lower
        # Ones before each byte of the vector: finds the byte that holds a given one.
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(upper), dtype=np.uint32)])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        least = int(values[0]) if count else 0
        gaps = values.astype(np.int64).view(np.uint64) - np.int64(least).view(np.uint64)
        low_bits = max(0, (int(gaps[-1]) // count).bit_length() - 1) if count else 0
        ones = (gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        bits[ones] = 1
        low = (gaps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return cls(count, low_bits, least, np.packbits(bits), np.packbits(low.astype(np.uint8).ravel()))

    def select(self, i: int) -> int:
        """The value at index ``i``, without decoding the others."""
        byte = int(np.searchsorted(self.before, i, "right")) - 1
        bit = np.flatnonzero(np.unpackbits(self.upper[byte : byte + 1]))[i - int(self.before[byte])]
        start = i * self.low_bits
        packed = np.unpackbits(self.lower[start // 8 : (start + self.low_bits + 7) // 8])
        low = sum(int(b) << k for k, b in enumerate(packed[start % 8 :][: self.low_bits]))
        return self.least + ((8 * byte + int(bit) - i) << self.low_bits) + low

    def values(self) -> np.ndarray:
        high = (np.flatnonzero(np.unpackbits(self.upper)) - np.arange(self.count)).astype(np.uint64)
        bits = np.unpackbits(self.lower)[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)
        return ((high << np.uint64(self.low_bits)) + low + np.int64(self.least).view(np.uint64)).view(np.int64)

    def to_bytes(self) -> bytes:
        head = SEQUENCE.pack(self.count, self.low_bits, self.least, len(self.upper))
        return head + self.upper.tobytes() + self.lower.tobytes()

    @classmethod
    def read(cls, data: bytes, at: int) -> tuple[EliasFano, int]:
        """The sequence stored from ``at``, and where it ends."""
        count, low_bits, least, size = SEQUENCE.unpack_from(data, at)
        at += SEQUENCE.size
        end = at + size + (count * low_bits + 7) // 8
        return cls(count, low_bits, least, np.frombuffer(data, np.uint8, size, at), np.frombuffer(data, np.uint8, end - at - size, at + size)), end


# ----- files ----------------------------------------------------------------------------------


class TokenFile:
    """Reads a file's documents by position."""

    def __init__(self, data: bytes):
        magic, width, self.count, self.nameless, size = HEAD.unpack_from(data, 0)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.doc_ids, at = EliasFano.read(data, HEAD.size)
        self.ends, at = EliasFano.read(data, at)
        self.ids = np.frombuffer(data, f"<u{width}", size, at + -at % 4)

    def doc_id(self, i: int) -> int | None:
        return None if i < self.nameless else self.doc_ids.select(i - self.nameless)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0 : self.ends.select(i)]


def pack(doc_ids: list[int | None], ids: list[bytes], width: int) -> bytes:
    """A file of the given documents: ids ascending after any None, token ids of ``width`` bytes each."""
    named = np.array([i for i in doc_ids if i is not None], np.int64)
    ends = np.cumsum([len(x) // width for x in ids], dtype=np.int64)
    head = HEAD.pack(MAGIC, width, len(ids), len(ids) - len(named), int(ends[-1]))
    head += EliasFano.of(named).to_bytes() + EliasFano.of(ends).to_bytes()
    return b"".join([head, bytes(-len(head) % 4), *ids])


# ----- tokens ---------------------------------------------------------------------------------


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, by their pieces between single spaces, remembering the ids of each piece.

    The tokenizer splits text before a space that stands between two other
    characters, so a text's ids are those of its pieces one after the other. Texts
    with other white space next to a space are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.marks = {m: self._ids(m) for m in MARKS}

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def _ids(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes | None:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            return None
        if len(self.known) >= CACHE_PIECES:
            self.known.clear()
        if piece.isascii() and piece.isalpha():
            # A word of ASCII letters goes to the model as it is, with its space in the vocabulary's spelling.
            ids = self.packed([t.id for t in self.model.tokenize("\u0120" + piece)])
        elif piece[-1] in MARKS and piece[-2:-1].isalnum():
            # A mark after a letter or digit is a token of its own.
            ids = (self.known.get(piece[:-1]) or self._piece(piece[:-1])) + self.marks[piece[-1]]
        else:
            ids = self._ids(" " + piece)
        self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *pieces = text.split(" ")
        if pieces and (not first or first[-1].isspace()):
            return self._ids(text)
        known, out = self.known, [self._ids(first)]
        for piece in pieces:
            ids = known.get(piece) or self._piece(piece)
            if ids is None:
                return self._ids(text)
            out.append(ids)
        return b"".join(out)


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process, as reading the vocabulary takes a while."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", file_ids: int = FILE_IDS,
) -> None:
    """Tokenize every text and write the ids to ``path``, documents in id order, each ended by id 0.

    Null texts are empty. Documents without an id come first. Repeated ids stay
    side by side, in the order of their texts' hashes.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, doc_ids, ids, size = _encoder(tokenizer), [], [], 0
        width, end = encoder.width, encoder.packed([END_ID])
        for batch in batches:
            for doc_id, null, text in zip(batch["id"], batch["no_id"], batch["text"], strict=True):
                doc_ids.append(None if null else int(doc_id))
                ids.append(encoder.encode(text) + end)
                size += len(ids[-1]) // width
                if size >= file_ids or len(ids) >= FILE_DOCUMENTS:
                    yield pd.DataFrame({"content": [pack(doc_ids, ids, width)]})
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield pd.DataFrame({"content": [pack(doc_ids, ids, width)]})

    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(
        F.coalesce(docs[id_col].cast("long"), F.lit(0)).alias("id"), docs[id_col].isNull().alias("no_id"), text.alias("text"),
    )
    order = [F.desc("no_id"), F.asc("id"), F.xxhash64("text").asc()]
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(encode, "content binary")
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids`` as little-endian uint32."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                file = TokenFile(content)
                ends = file.ends.values()
                starts = np.concatenate([[0], ends[:-1]])
                names = pd.array([None] * file.nameless + file.doc_ids.values().tolist(), "Int64")
                for i in range(0, file.count, 1000):
                    part = slice(i, i + 1000)
                    ids = [file.ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[part], ends[part], strict=True)]
                    yield pd.DataFrame({"path": name, "doc_id": names[part], "within": starts[part], "ids": ids})

    files = spark.read.format("binaryFile").load(path)
    # Files are few next to documents. The numbers of task and file in their names follow the order of the
    # documents; as text they don't, once there are more digits than Spark pads.
    heads = spark.read.format("binaryFile").load(path).select("path", F.substring("content", 1, HEAD.size).alias("head"))
    # Byte by byte, as reversing the four at once would take some of them for one character.
    size = F.conv(F.concat(*(F.hex(F.substring("head", at, 1)) for at in (20, 19, 18, 17))), 16, 10).cast("long")
    task, file = (F.regexp_extract("path", pattern, 1).cast("long") for pattern in (r"part-(\d+)-[^/]*$", r"-c(\d+)\.[^/]*$"))
    before = Window.orderBy(task, file).rowsBetween(Window.unboundedPreceding, -1)
    starts = heads.select("path", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("before"))
    found = files.select("path", "content").mapInPandas(unpack, "path string, doc_id long, within long, ids binary")
    return found.join(F.broadcast(starts), "path").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "ids")


def token_files(
    docs: DataFrame, tokenizer: str | None = None, path: str | None = None, **options,
) -> DataFrame:
    """Write token files of ``docs`` and read them back.

    ``tokenizer`` is a file for the tokenizers library, by default the byte-level
    one in the folder that the environment variable TOKENIZER_DIR names; ``path``
    is by default a new folder in the session's shared one.
    """
    spark = docs.sparkSession
    path = path or f"{run_dir(spark, 'token_files')}/tokens"
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), **options)
    return read_token_files(spark, path)
