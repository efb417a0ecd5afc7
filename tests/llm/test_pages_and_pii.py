"""WARC round trips, and personal data against plain regular expressions."""

import base64
import hashlib
import re

import pytest

from campaignwatch.llm import pii, queries, warc
from campaignwatch.sources.tables import read_table
from tests.conftest import data_dir

# Made up for the test: nulls, copies, record-like text and line ends inside pages.
PAGES = [(1, "http://a/\r\nX: y", "<p>\r\n\r\nWARC/1.1\r\n\r\n</p>"), (2, None, None), (3, "http://c/", ""), (4, "http://d/", "é" * 5000),
         (5, "http://e/", "é" * 5000), (5, "http://e/", "é" * 5000), (None, "http://f/", "é" * 5000), (6, "http://g/", "one of its kind")]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_come_back_from_archives(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, path string")
    index = warc.write_archive(pages, file_bytes=100)
    got = warc.read_records(index).collect()
    want = [(1, "response", None, 0), (2, "revisit", 3, 1), (3, "response", None, 1), (4, "revisit", 5, 3), (5, "response", None, 3),
            (5, "response", None, 3), (None, "revisit", 5, 3), (6, "response", None, 7)]
    assert sorted(map(str, ((r.page_id, r.record_type, r.refers_to, r.payload_digest) for r in got))) == sorted(
        str((page, kind, refers, digest(PAGES[i][2]))) for page, kind, refers, i in want)
    texts = {r.page_id: r.payload.decode() for r in got if r.payload is not None}
    assert texts == {1: PAGES[0][2], 3: "", 5: PAGES[4][2], 6: PAGES[7][2]}
    one = warc.read_records(index.where("url = 'http://g/'")).collect()
    assert [r.page_id for r in one] == [6]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_page_archive(spark, name):
    html = {r.page_id: r.html or "" for r in read_table(spark, data_dir(name), "pages").collect()}
    last = {}
    for i, text in sorted(html.items()):
        last[text] = i
    want = {i: (len(t.encode()), digest(t), "response" if last[t] == i else "revisit", None if last[t] == i else last[t]) for i, t in html.items()}
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in queries.page_archive(spark, data_dir(name)).collect()}
    assert got == want


RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_rules(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, rule in RULES.items() for m in re.finditer(rule, text or "") if passes(k, m.group()))


# Made up for the test; none of these belongs to a person.
TEXTS = ["a@b.c_d@e.f", "a@b@c.d", "@x.y z@@q.r.s-t.", "é a.b+c%d@mail.example.com. next", "1.2.3.4.5.6.7.8.9", "256.1.1.1 001.002.003.0004", "0000001.2.3.4",
         "4111 1111 1111 1111", "4111-1111-1111-1111-1", "4111111111111111 4111111111111111", "+1 (372) 555-7739", "+1+2 345 678 90", "+12345678", "+1 2 3 4 5 6 7 8 9 0 .", "", None,
         "٣٤٥@x.y ٣.٣.٣.٣ 1.1.1.٣", "x" * 50000 + "@" + "1" * 50000]


def test_fixed_rules():
    for text in TEXTS:
        spans = sorted(pii.base_spans(text or ""))
        assert ",".join(f"{pii.KINDS[k]}:{a}:{b}" for k, a, b in spans) == (by_rules(text) if len(text or "") < 1000 else ""), text


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_personal_data(spark, name):
    docs = read_table(spark, data_dir(name), "documents").collect()
    want = {r.doc_id: by_rules(r.text) for r in docs}
    for r in queries.personal_data(spark, data_dir(name)).collect():
        assert r.base_sha256 == hashlib.sha256(want[r.doc_id].encode()).hexdigest()
        assert set(filter(None, want[r.doc_id].split(","))) <= set(r.spans.split(","))
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(list(filter(None, want[r.doc_id].split(","))))


def test_patterns_find_identifiers_without_a_rule(spark):
    seeds = [(i, f"So call me at +1 (555) 010-{1000 + i} today", None) for i in range(12)]
    more = [(20, "please call me at 555 010 4477 soon", None), (21, "the lot number 555 010 4478 soon", None), (22, None, None)]
    docs = spark.createDataFrame(seeds + more, "doc_id long, text string, spans string")
    got = {r.doc_id: r.spans for r in pii.personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end, s.base) for s in got[20]] == [(3, 18, 30, False)]
    assert got[21] == [] and got[22] == [] and len(got[0]) == 1
    assert pii.personal_data(docs.limit(0)).collect() == []


def test_patterns_are_learned_from_patterns(spark):
    # Made up for the test: no rule knows a number after "my mobile", but some of them also follow "call me at".
    texts = [f"call me at +1 (555) 010-{1000 + i}" for i in range(40)] + [f"call me at 555 010 {2000 + i}" for i in range(8)]
    texts += [f"my mobile 555 010 {2000 + i}" for i in range(8)] + ["my mobile 555 010 3000", "the lot 555 010 4000"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: len(r.spans) for r in pii.personal_data(docs).collect()}
    assert got[56] == 1 and got[57] == 0
    assert {r.doc_id: len(r.spans) for r in pii.personal_data(docs, rounds=1).collect()}[56] == 0


def test_patterns_do_not_confirm_themselves(spark):
    # Made up for the test: half of the numbers are of no standard form.
    texts = [f"order number +1 (555) 010-{1000 + i}" for i in range(6)] + [f"order number 555 010 {2000 + i}" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sum(len(r.spans) for r in pii.personal_data(docs).collect()) == 6
