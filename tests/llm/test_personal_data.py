"""Identifiers by form against Python's regular expressions, and others by the words around them."""

import random
import re

from cinerank.llm import personal_data, queries
from rows import documents, odd_texts

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Identifiers and near misses, all made up for the test.
PIECES = ["ann.lee@example.com", "a@b.c_d@e.f", "x@y", "@", "%", "10.0.0.1", "010.000.0255.1", "300.1.1.1", "1.2.3.4.5.6.7.8",
          "4111 1111 1111 1111", "4111-1111-1111-1112", "4111  1111", "+49 (30) 901820-0", "+1 23", "+1 ((((", "7", "-", " ", "\n", "é", "北京",
          "ring", "me", ".", "+", "()", "0" * 30]


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) < 256 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, form) in enumerate(FORMS.items())
             for m in re.finditer(form, text or "") if holds(kind, m.group())]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_known_forms_equal_plain_search(spark):
    rng = random.Random(5)
    texts = odd_texts(20) + ["".join(rng.choice(PIECES) + rng.choice(["", " "]) for _ in range(rng.randint(0, 25))) for _ in range(300)]
    endless = ["9" * 200000, "a" * 200000, "1 " * 50000, "a." * 50000, "+1" + "(" * 100000]  # hold no identifiers
    texts += endless
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, enumerate(texts))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        expected = [] if text in endless else plain_spans(text)
        assert [(s.start, s.end, s.kind) for s in got[i] if s.by_form] == expected, text and text[:200]


def test_surroundings_give_other_identifiers_away(spark):
    # Made-up sentences: known phone numbers teach where a number without a country code is one, too.
    known = [f"Please call me at +49 30 90182{i:03} today" for i in range(12)]
    texts = known + ["Please call me at 030 901821 today", "My number is 030 901821", "Lot 030 777777 was sold", "Please call me at noon today"]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, enumerate(texts))).collect()}
    assert [(s.start, s.end, s.kind, s.by_form) for s in got[12]] == [(18, 28, "phone", False)]
    assert [(s.start, s.end, s.kind, s.by_form) for s in got[13]] == [(13, 23, "phone", False)]  # known from elsewhere
    assert got[14] == got[15] == []


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "write to a@b.cd"), (None, "write to a@b.cd"), (2, None), (3, "")]
    got = sorted((r.n_email, r.spans) for r in queries.identifier_digests(documents(spark, rows)).collect())
    assert got == [(0, ""), (0, ""), (1, "email:9:15"), (1, "email:9:15")]
    assert queries.identifier_digests(documents(spark, [])).count() == 0
