"""Personal-data spans against a plain re-implementation with Python's own patterns."""

from __future__ import annotations

import re

import pytest

from spokes.llm.personal_data import BASE, mask_personal_data, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, hit: str) -> bool:
    digits = [int(c) for c in hit if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    order = [k.name for k in BASE]
    found = [(m.start(), order.index(k), k, m.end()) for k, p in PLAIN.items()
             for m in re.finditer(p, text) if valid(k, m.group())]
    return [(k, a, b) for a, _, k, b in sorted(found)]


# All addresses, numbers and keys below are made up for these tests.
TEXTS = [
    None, "", "nothing here",
    "write to é.ann@mail.example.com_bob@x.org, or a@b.c.d@e.f",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 and 99999999999999999999.1.1.1 and 010.0.0.1",
    "card 4539 1488 0343 6467, 4539-1488-0343-6468 0000000000000000",
    "call +1 (017) 555-7713 or +12 3 or +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    "日本語 😀 +47 22 22 55 55 a.b@c-d.no",
    "1" * 50_000 + " " + "x" * 50_000 + "@", "1 " * 20_000, "a@b" + ".c" * 20_000, "+" * 1000,
]


def test_base_spans_match_the_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    names = {k.name for k in BASE}
    for row in personal_spans(docs).collect():
        found = [(s.kind, s.start, s.end) for s in row.spans if s.kind in names]
        assert found == plain_spans(TEXTS[row.doc_id] or ""), TEXTS[row.doc_id][:80]


def test_base_spans_on_the_given_texts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    names = {k.name for k in BASE}
    for row in personal_spans(docs).collect():
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in names] == plain_spans(row.text or "")


@pytest.mark.parametrize("text,kinds", [
    ("IBAN GB82 WEST 1234 5698 7654 32 please", ["iban"]),
    ("IBAN GB82 WEST 1234 5698 7654 33 please", []),
    ('token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', ["secret"]),
    ("commit 04dbebab91ab85687d33eeaaf9ac699e1188f962", []),
])
def test_checks_and_context_decide_on_the_other_kinds(spark, text, kinds):
    row = personal_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [s.kind for s in row.spans] == kinds


def test_account_numbers_end_where_their_country_says(spark):
    # published example numbers; the words around them are made up for this test
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947"]
    around = [("", ""), ("", " Thanks"), ("to ", " BIC NWBKGB2L"), ("é ", " 2024"), ("SE12 ", ", A"), ("", " " + numbers[0] + " X")]
    texts = [(a + n + b, len(a), len(a + n)) for n in numbers for a, b in around]
    docs = spark.createDataFrame([(i, t[0]) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in personal_spans(docs).collect():
        text, start, end = texts[row.doc_id]
        found = [(s.start, s.end) for s in row.spans if s.kind == "iban"]
        again = text.find(numbers[0], end)
        assert found == [(start, end)] + [(again, again + len(numbers[0]))] * (again > 0), text


def test_masking_keeps_the_rest_of_the_text(spark):
    docs = spark.createDataFrame(
        [(1, "é a@b.no, +4722225555.", "x"), (2, None, "y"), (3, "clean", None)], "doc_id long, text string, spans_of string")
    rows = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert rows[1].text == "é <email>, <phone>." and rows[1].spans_of == "x"
    assert rows[2].text is None and rows[3].text == "clean"
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_many_spans_in_one_long_text(spark):
    # made-up addresses, numbers and keys, spread over a text of characters of one to four bytes
    key = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    text = "".join(f"é{i}😀 user{i}@mail.example.com " + "x y " * (i % 7 * 50) + (f"token {key}, " if i % 3 else f"{key} ") for i in range(3000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_spans(docs).first().spans
    addresses = [m.span() for m in re.finditer(PLAIN["email"], text)]
    assert [(s.start, s.end) for s in spans if s.kind == "email"] == addresses and len(addresses) == 3000
    near = re.compile("token|secret|key|password|credential")
    keys = [m.span() for m in re.finditer(key, text) if near.search(text[max(0, m.start() - 40):m.end() + 40])]
    assert [(s.start, s.end) for s in spans if s.kind == "secret"] == keys and len(keys) >= 2000
    masked, at = "", 0
    for s in spans:
        if s.start >= at:
            masked += text[at:s.start] + f"<{s.kind}>"
        at = max(at, s.end)
    assert mask_personal_data(docs).first().text == masked + text[at:]
