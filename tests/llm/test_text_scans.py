"""Licence, personal-data and benchmark scans against plain searches."""

import re

import pytest

from bizlens.llm import decontaminate, licenses, pii

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Texts invented for the tests, with personal data that belongs to nobody.
TEXTS = [
    None, "", " \n\t", "GNU General Public License v3, mit license MIT-License", "cc by nc cc by",
    "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0",
    "SPDX-License-Identifier: AND (", "the ÄPACHE license; Apache License apache, license!",
    "write a.b@mail.example.com or a@b@c.example.org, x@y now", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "10.0.0.255 1.2.3.4.5.6.7.8 300.1.1.1 +49 (30) 1234-5678. +1 2", "1" * 5000 + ".2.3.4", "@" * 300 + "a@b.c",
    "iban DE89 3704 0044 0532 0130 00, ssn 078-05-1120 https://me:secret@host.example.com/", "mit license " * 3000,
    "mit license " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, t, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, scan string, found string")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_license_places_equal_a_plain_search(docs):
    rows = {r.doc_id: r.scan for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        found, w = rows[i or None], words(text)
        expected = sorted((k, label) for phrase, label in licenses.NAMES.items() for k in range(len(w))
                          if w[k:k + len(phrase.split())] == phrase.split())
        assert found.n_words == len(w)
        assert sorted((p.start, p.label) for p in found.places if p.kind == "name") == expected


def test_expressions_take_the_lightest_sufficient_obligation():
    value = lambda expression: licenses.evaluate(licenses.to_postfix(expression))
    assert value("MIT OR GPL-3.0-only") == (["gpl", "mit"], 1)
    assert value("MIT AND GPL-3.0-only") == (["gpl", "mit"], 3)
    assert value("GPL-2.0-only WITH Classpath-exception-2.0") == (["gpl"], 2)
    assert value("MIT AND (Apache-2.0 OR (GPL-3.0-only))") == (["apache", "gpl", "mit"], 1)
    assert licenses.to_postfix("a OR b AND c WITH d") == ["a", "b", "c", "d", "with", "and", "or"]
    for broken in ("", "AND", "a b", "(a", "a)", "a OR", "(a OR b) WITH c", "a WITH b WITH c", "a WITH (b)"):
        with pytest.raises(ValueError):
            licenses.to_postfix(broken)


def test_the_longest_expression_behind_a_tag_is_read_in_one_pass():
    read = licenses._longest_expression
    assert read("(MIT OR GPL-2.0-only) WITH Classpath-exception-2.0") == ("( MIT OR GPL-2.0-only )", ["gpl", "mit"], 1)
    assert read("MIT. This file OR that") == ("MIT", ["mit"], 1)
    assert read("MIT AND (Apache-2.0") == ("MIT", ["mit"], 1)
    assert read("AND (") is None
    assert read("MIT or " * 300_000)[1:] == (["mit"], 1) and read("(" * 500_000) is None


def plain_spans(text):
    """What regular expressions find from left to right, one kind at a time."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p[-9:]) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return {(k, m.start(), m.end()) for k, (p, fits) in kinds.items() for m in re.finditer(p, text or "") if fits(m[0])}


def test_personal_data_equals_regular_expressions(docs):
    rows = {r.doc_id: r.found for r in pii.find_personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        base = {(s.kind, s.start, s.end) for s in rows[i or None] if s.kind in pii.BASE_KINDS}
        assert base == plain_spans(text)
    assert {s.kind for s in rows[13]} >= {"iban", "national_id", "login"}


def test_personal_data_in_random_texts():
    import random
    draw = random.Random(5)
    for _ in range(4000):
        text = "".join(draw.choice("0123456789" if draw.random() < 0.6 else "@.+- ()a%_b\n") for _ in range(draw.randint(0, 60)))
        assert {(s["kind"], s["start"], s["end"]) for s in pii.find_spans(text) if s["kind"] in pii.BASE_KINDS} == plain_spans(text)


def test_passages_equal_a_plain_search(spark):
    import random
    draw = random.Random(3)
    line = lambda n: " ".join(draw.choice("abcd") for _ in range(n))
    items = [(1, line(14)), (2, line(3)), (10, line(30)), (None, line(11)), (4, ""), (5, None), (2, line(1)), (7, "É é, B")]
    texts = [(i, line(draw.randint(0, 200)) + draw.choice(["", " É é! b"])) for i in range(40)] + [
        (40, None), (40, ""), (41, items[2][1].upper() + " x " + items[0][1])]
    tests = decontaminate.TestItems(spark.createDataFrame(items, "item_id long, text string"))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r["items"])
                 for r in decontaminate.find_test_passages(docs, tests).collect())
    expected = []
    for i, text in texts:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            for s in range(len(p) - n + 1 if n else 0):
                for k in range(len(w) - n + 1):
                    if w[k:k + n] == p[s:s + n]:
                        hit.update(range(k, k + n))
                        found.add(item)
        expected.append((i, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    assert got == sorted(expected)
    kept = decontaminate.drop_contaminated(docs, tests)
    assert kept.columns == docs.columns and kept.count() == sum(not e[2] for e in expected)
    none = decontaminate.TestItems(spark.createDataFrame([], "item_id long, text string"))
    assert decontaminate.drop_contaminated(docs, none).count() == len(texts)
