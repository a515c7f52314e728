"""Strict matches against the plain patterns. All addresses and numbers are made up for the tests."""

import random
import re

import pytest

from telarana.llm.personal_data import KINDS, find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return {
        "email": True,
        "ip": kind != "ip" or all(int(part) <= 255 for part in match.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def expected(text):
    spans = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text or "") if is_valid(kind, m[0])]
    return sorted(spans)


def test_strict_matches_equal_the_plain_patterns(spark):
    rng = random.Random(6)
    parts = ["a", "é😀", ".", "@", "-", " ", "  ", "+", "\n", "7", "12", "255", "256", "(", ")", "_", "x@y.zz", "1.2.3.4", "4111 1111 1111 1111"]
    parts += ["+1 (555) 010-9999", "call ", "0000", "\x01", "mail: bo@mail.example", "10.0.0.1"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(3000)]
    texts += [None, "", "9" * 50000, "1 " * 30000, "a" * 50000 + "@b.c", "a.b@c.d " * 3000, "+" + "5-" * 9000, "1." * 9000, texts[0]]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, kind string")
    found = find_personal_data(docs, sample=500).collect()
    assert len(found) == len(texts) and found[0].kind == "x"
    for row in found:
        assert [(s.start, s.kind, s.end) for s in row.spans if s.strict] == expected(row.text)


def test_candidates_like_confirmed_ones_are_added(spark):
    rng = random.Random(7)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"call +1 {number()} now" for _ in range(400)] + [f"sizes {rng.randrange(10**9)} and 1.2.3 for {i}" for i in range(400)]
    docs = spark.createDataFrame([(text,) for text in [*texts, "write bo [at] mail.example"]], "text string")
    found = find_personal_data(docs).collect()
    assert all(row.spans for row in found if row.text.startswith("call"))
    assert not any(row.spans for row in found if row.text.startswith("sizes"))


@pytest.mark.parametrize("with_errors", [True, False])
def test_common_wider_forms_are_found(spark, with_errors):
    rng = random.Random(8)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    strict = [text for i in range(200) for text in (f"so +1 {number()} it is", f"so bo{i}@mail.example it is")]
    wider = [(f"so {form} it is", form) for i in range(400) for form in (f"bo{i} [at] mail.example", f"1 {number()}", number())]
    errors = [f"so {rng.randrange(10**11, 10**12)} it is" for _ in range(400 * with_errors)]
    docs = spark.createDataFrame([(text,) for text in [*strict, *errors, *(text for text, _ in wider)]], "text string")
    found = {row.text: [row.text[s.start : s.end] for s in row.spans] for row in find_personal_data(docs).collect()}
    assert all(found[text] == [form] for text, form in wider)
    assert not any(found[text] for text in errors)


def test_rare_kinds_have_a_threshold(spark):
    rng = random.Random(9)
    texts = [f"so +1 (212) 555-{rng.randrange(1000, 9999)} or {rng.randrange(10**11, 10**12)} {i}" for i in range(2000)]
    texts += [f"so bo{i}@mail.example it is" for i in range(3)]
    docs = spark.createDataFrame([(text,) for text in [*texts, "so bo7 [at] mail.example it is"]], "text string")
    found = find_personal_data(docs, sample=100).filter("text like '%[at]%'").first()
    assert [(s.start, s.end) for s in found.spans] == [(3, 3 + len("bo7 [at] mail.example"))] and not found.spans[0].strict


def test_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
