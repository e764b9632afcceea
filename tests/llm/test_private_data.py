"""Addresses and numbers against plain patterns, and words that disclose them."""

import re

from cantus.llm.private_data import find_private, sanitise

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(value):
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def plain(text):
    tests = (
        ("email", EMAIL, lambda v: True),
        ("ip", IP, lambda v: all(int(x) < 256 for x in v.split("."))),
        ("card", CARD, luhn),
        ("phone", PHONE, lambda v: 9 <= sum(c.isdigit() for c in v) <= 15),
    )
    found = [(m.start(), i, m.end(), k) for i, (k, p, ok) in enumerate(tests) for m in p.finditer(text or "") if ok(m[0])]
    return [(s, e, k) for s, _, e, k in sorted(found)]


# Made-up addresses and numbers.
TEXTS = [
    None, "", "no data", "Mail ann.b@mail.example.org, or a@b.c_x@d.e-f.g. @x.y a@b", "日本 é x@y.zz é 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 or 4111  1111", "call +1 (555) 010-9999 or +49 30 1234 or +1+2 345 678 901", "0001.02.003.4 " * 300,
    "a" * 200_000, "1" * 30_000, "1 " * 30_000, "+1" + " " * 50_000, "a@b." * 5000, "x@y.z4111111111111111@q.r", "5.5.5.5@a.b +123456789012",
]


def test_base_spans(docs):
    table = docs([*enumerate(TEXTS), (3, TEXTS[3]), (None, TEXTS[4])]).withColumnRenamed("lang", "spans")
    rows = find_private(table).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        assert [(s.start, s.end, s.kind) for s in r.spans] == plain(TEXTS[4 if r.id is None else r.id]), r.id


def test_words_that_disclose(docs):
    # Made-up names: "zorbek" is only ever seen next to one address, "write" next to many.
    rows = [(i, f"Number {i}: please write Zorbek at zk@mail.example or wait") for i in range(5)]
    rows += [(10 + i, f"please write someone at u{i}@mail.example or wait Number") for i in range(40)]
    rows += [(100 + i, "clean words please write or wait at the Number") for i in range(40)]
    found = {r.id: [(s.kind, s.value) for s in r.spans] for r in find_private(docs(rows)).collect()}
    assert found[0] == [("unique", "zorbek"), ("email", "zk@mail.example")]
    assert found[10] == [("email", "u0@mail.example")] and found[100] == []
    texts = {r.doc_id: r.text for r in sanitise(docs([*rows, (None, None)])).collect()}
    assert texts[0] == "Number 0: please write  at [EMAIL] or wait"
    assert texts[100] == rows[-40][1] and texts[None] is None


def test_words_far_from_the_address(docs):
    # Made-up names and addresses.
    far = "and so on " * 30
    rows = [(i, f"Zorbek wrote text {i}. {far} zk@mail.example {far} Zorbek") for i in range(5)]
    rows += [(10, "Ask zorbek about it"), *((100 + i, f"someone wrote text {i} and so on") for i in range(80))]
    found = {r.id: [(s.start, s.kind, s.value) for s in r.spans] for r in find_private(docs(rows)).collect()}
    text = rows[0][1]
    assert found[0] == [(0, "term", "zorbek"), (text.index("zk@"), "email", "zk@mail.example"), (len(text) - 6, "term", "zorbek")]
    assert found[10] == [(4, "term", "zorbek")] and found[100] == []


def test_short_names(docs):
    # Made-up names and addresses.
    rows = [(i, f"Text {i} by Kim ( 田中 ) at kt@mail.example") for i in range(5)] + [(100 + i, f"Text {i} by someone at home") for i in range(80)]
    found = {r.id: {s.value for s in r.spans} for r in find_private(docs(rows)).collect()}
    assert found[0] == {"kim", "田中", "kt@mail.example"} and found[100] == set()


def test_empty_table(docs):
    assert find_private(docs([])).count() == 0 and sanitise(docs([])).count() == 0
