"""Token files: exact round trips, random access, and ids equal to those of whole texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cantus.llm.token_files import EliasFano, PieceEncoder, TokenFile, pack, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENCODER = PieceEncoder(PATH)


def whole(text):
    return ENCODER.tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab '.sé日1\n\t   \x1c!,<|>") | st.characters(exclude_categories=["Cs"]), max_size=40))
def test_pieces_give_the_ids_of_the_whole_text(text):
    assert np.frombuffer(ENCODER.encode(text), "<u2").tolist() == whole(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50), max_size=60))
def test_elias_fano_round_trip(values):
    values = sorted(values)
    stored, _ = EliasFano.read(EliasFano.of(np.array(values, np.int64)).to_bytes(), 0)
    assert stored.values().tolist() == values
    assert [stored.select(i) for i in range(len(values))] == values


def test_bounds_take_little_space():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 1000, 50_000))
    assert 8 * len(EliasFano.of(ends).to_bytes()) / len(ends) < 12


def test_marks_and_letters_after_a_space():
    pieces = ["x", "a<|endoftext|>", "a<|endoftext|>...", "été", "ÿÀª\u00ad", "ŋə", "don't'", "it's***", "50%)", "..'s", "***", "ªº", "a\"'s", "Ġa", "\u0130s"]
    text = " ".join(pieces)
    assert np.frombuffer(ENCODER.encode(text), "<u2").tolist() == whole(text)


def test_random_access():
    docs = [np.array(x, "<u4") for x in ([5, 6, 0], [0], [70000, 0], [1, 2, 3, 0])]
    file = TokenFile(pack([None, -4, 9, 9], [d.tobytes() for d in docs], 4) + b"\n")
    assert [file.doc_id(i) for i in range(4)] == [None, -4, 9, 9]
    assert [file.document(i).tolist() for i in range(4)] == [d.tolist() for d in docs]


@pytest.mark.parametrize("file_ids", [1 << 20, 20])
def test_files(docs, file_ids):
    rows = [(5, "One two, three\nfour"), (-2, None), (9, ""), (3, " lead  double \n"), (None, "no id"), (7, "long text " * 4000), (3, "again"), (3, "again")]
    table = docs(rows)
    got = sorted(token_files(table, PATH, file_ids=file_ids).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, -2, 3, 3, 3, 5, 7, 9]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert sorted(map(str, zip([r.doc_id for r in got], ids, strict=True))) == sorted(str((i, [*whole(t), 0])) for i, t in rows)
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist()


def test_more_files_than_their_names_have_digits_for(spark, docs):
    """A task that writes over 1,000 files."""
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        got = token_files(docs([(i, "a b"[: 1 + 2 * (i % 2)]) for i in range(1_010)]), PATH, file_ids=1).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert sorted((r.doc_id, r.start) for r in got) == [(i, 2 * i + i // 2) for i in range(1_010)]


def test_starts_after_files_of_any_size(docs):
    """Sizes whose bytes would be the start of a longer character in UTF-8."""
    sizes = [200, 3, 225, 241, 5, 65_000]
    got = token_files(docs([(i, "a" + " a" * (n - 2)) for i, n in enumerate(sizes)]), PATH, file_ids=1).collect()
    assert sorted((r.doc_id, r.start, len(r.ids) // 4) for r in got) == [(i, sum(sizes[:i]), n) for i, n in enumerate(sizes)]


def test_empty_table(docs):
    assert token_files(docs([]), PATH).count() == 0
