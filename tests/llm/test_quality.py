"""Quality rules against a plain count over words and windows."""

import re
from collections import defaultdict

from cantus.llm.quality import keep_good, quality_report

WORD = re.compile(r"[^ \t-\r]+")
PROSE = "the cat sat on a mat by the door and it was warm in the sun that day so nobody moved until supper came at last"


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    starts = defaultdict(list)
    for i in range(len(words) - 7):
        starts[tuple(words[i : i + 8])].append(i)
    repeated = {j for at in starts.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    return (
        n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        n < 20 or 100 * len(repeated) > 30 * n,
    )


TEXTS = [
    None, "", " \n\t ", "one", PROSE, f"{PROSE}\n{PROSE}", f"{PROSE}\n\n{PROSE}\nand one more\nand one more",
    "a b c d e f g h " * 3, "x " * 5000, "\x0b".join(PROSE.split()), "naïve ßtraße   日本 " * 9,
    " ".join(f"w{i % 17} $${i}" for i in range(3000)), "a b\r\n" * 12,
]


def test_counts_match_a_plain_count(docs):
    got = {r[0]: tuple(r)[1:7] for r in quality_report(docs(list(enumerate(TEXTS)))).collect()}
    assert got == {i: counts(t) for i, t in enumerate(TEXTS)}


def test_rules_keep_prose_and_reject_junk(docs):
    words = PROSE.split()
    junk = [" ".join(f"{w}$$$" for w in words), PROSE.upper(), " | ".join(words), " ".join(w for w in words for _ in range(6)), PROSE[:30]]
    table = docs([(0, PROSE), *((i + 1, t) for i, t in enumerate(junk)), (None, PROSE), (0, PROSE)])
    table = table.withColumnRenamed("lang", "q_words")
    kept = keep_good(table)
    assert kept.columns == table.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "0", "None"]


def test_clean_prose_of_other_languages_stays(docs, spark):
    polish = "Kot siedział na macie przy drzwiach i było mu ciepło w słońcu, więc nikt się nie ruszał do kolacji, która w końcu nadeszła z kuchni"
    russian = "Кот сидел на коврике у двери и ему было тепло на солнце, так что никто не двигался до ужина, который наконец пришёл из кухни"
    finnish = "Kissa istui matolla oven vieressä ja auringossa oli lämmin joten kukaan liikkunut ennen illallista joka vihdoin saapui keittiöstä kuuma ruoka kaikille valmiina pöydässä"
    rows = [(0, polish, None), (1, russian, "xx"), (2, finnish, "fi-FI"), (3, finnish, "en")]
    assert {r.doc_id for r in keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()} == {0, 1, 2}


def test_empty_table(docs):
    assert quality_report(docs([])).count() == 0 and keep_good(docs([])).count() == 0
