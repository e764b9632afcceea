"""Repeated lines and sentences on small texts with known answers."""

from cantus.llm.repeated_lines import drop_repeated_units, repeated_units

LINE = "Seven words stand here on one line"
PAIR = "First we walk slowly up the hill. Then we run quickly down to the sea."


def test_first_occurrence_stays(docs):
    rows = [
        (2, f"{LINE}\nown text é of document two is here"), (1, f"日本 intro\n{LINE.upper()}  "), (3, f"{LINE}\n{LINE}"), (4, f"Not seen before but fine at all. {PAIR}"),
        (5, PAIR), (6, f"{PAIR}\nshort line"), (7, "short line"), (8, None), (9, ""), (None, LINE), (1, f"日本 intro\n{LINE.upper()}  "),
    ]
    table = docs(rows).withColumnRenamed("lang", "row_key")
    n, m = len(LINE), PAIR.index("Then")
    got = {(r.id, r.start, r.end, r.first_id, r.first_start) for r in repeated_units(table, min_run=0).collect()}
    assert got == {
        (2, 0, n, 1, 9), (3, 0, n, 1, 9), (3, n + 1, 2 * n + 1, 1, 9), (None, 0, n, 1, 9),
        (5, 0, m - 1, 4, 33), (5, m, len(PAIR), 4, 33 + m), (6, 0, len(PAIR), 5, 0),
    }
    clean = drop_repeated_units(table, min_run=0)
    assert clean.columns == [*table.columns, "kept_from"]
    texts = {(r.doc_id, r.text, tuple(r.kept_from)) for r in clean.collect()}
    assert (2, "\nown text é of document two is here", (n,)) in texts
    assert (3, "\n", (n,)) in texts and (6, "\nshort line", (len(PAIR),)) in texts
    assert (5, " ", (m - 1,)) in texts and (8, None, ()) in texts and (None, "", ()) in texts
    assert clean.count() == len(rows)


def test_passages_of_short_lines(docs):
    verse, other = "The hill is high\nthe sea is low\nand so we go", "Soup of the day\nbread and butter"
    rows = [(1, f"{verse}\n\n{other}"), (2, f"{verse}\n \n{other}"), (3, f"{LINE}\n{verse}\n\nThe end"), (4, "The end"), (5, f"{other}\n{LINE} too")]
    got = {(r.id, r.start, r.end, r.first_id, r.first_start) for r in repeated_units(docs(rows), min_run=0).collect()}
    n, m = len(LINE) + 1, len(verse)
    assert got == {(2, 0, len(rows[1][1]), 1, 0), (3, n, n + m, 1, 0), (5, 0, len(other), 1, m + 2)}


def test_single_sentences_stay(docs):
    # Five sentences of seven words, the third too short to be looked up.
    passage = "One small boat came over the sea. Two old men sat in it then. So be it. Three birds flew over them at noon. Four fish swam under them at night."
    text = f"Nobody has written this before today. {passage} And this is new here as well."
    rows = [(1, text), (2, f"Other words lead to the passage here. {passage}"), (3, f"{passage[:33]} {LINE} of its own"), (4, f"{LINE}\nA line between them that is only here\n{passage[34:63]}")]
    table = docs(rows)
    cuts = {(r.id, rows[r.id - 1][1][r.start : r.end]) for r in repeated_units(table).collect()}
    sentences = [f"{s.strip('.')}." for s in passage.split(". ")]
    assert cuts == {(2, s) for s in sentences if s != "So be it."}
    assert {r.doc_id for r in drop_repeated_units(table).collect() if r.text != rows[r.doc_id - 1][1]} == {2}


def test_empty_table(docs):
    assert repeated_units(docs([])).count() == 0 and drop_repeated_units(docs([])).count() == 0
