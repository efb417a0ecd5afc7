"""Benchmark windows found through the index against a scan of every document."""

import re

import pytest

from campaignwatch.llm import decontamination
from campaignwatch.sources.tables import read_table
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
# Made up for the test: repeated words, short items, nulls and repeated rows.
ITEMS = [(1, PASSAGE), (2, "solo"), (3, "the the the the the the the the the the the"), (4, None), (5, "..."), (6, "short item"), (6, "short item"),
         (None, "nameless words here"), (20, "ÉCOLE " * 12)]
DOCS = [(1, f"a {PASSAGE.upper()}!", "x"), (2, "one two three four five six seven eight nine ten", "x"), (3, PASSAGE.replace("six", "6"), "x"),
        (4, "the " * 30, "x"), (5, "Solo, short item; solo short", "x"), (6, None, "x"), (7, "", "x"), (8, "nameless words here", "x"),
        (9, "École école " + "École " * 12, "x"), (10, "école " * 12, "x"), (11, f"{PASSAGE} {PASSAGE}", "x"), (11, f"{PASSAGE} {PASSAGE}", "x"),
        (None, PASSAGE, "x"), (12, "two three four five six seven eight nine ten", "x")]


def words(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def by_scan(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (items_at := windows.get(tuple(w[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= items_at
        out.append((str(doc), len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out)


@pytest.mark.parametrize("name", ["made up", "sf0.01", "odd"])
def test_contamination(spark, name):
    if name == "made up":
        docs, items = spark.createDataFrame(DOCS, "doc_id long, text string, items string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    else:
        docs, items = (read_table(spark, data_dir(name), t) for t in ("documents", "benchmark"))
    want = by_scan([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    got = decontamination.contamination(docs, items).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == want
    clean = decontamination.without_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(d for d, _, hit, _ in want if not hit)


def test_proximity_finds_changed_passages(spark):
    docs = spark.createDataFrame([(1, PASSAGE.replace("six", "six and more")), (2, PASSAGE), (3, "one x x x x x x x x x x x x x x twelve")], "doc_id long, text string")
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.proximity_matches(docs, items, slack=2).collect()} == {1, 2}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string, x string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.contamination(docs.limit(0), items).collect() == []
    assert all(r.n_hit == 0 for r in decontamination.contamination(docs, items.limit(0)).collect())
