"""Fill-in-the-middle examples: exact round trips, and the parts against a plain version."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from campaignwatch.llm import infill, queries
from campaignwatch.sources.tables import read_table
from tests.conftest import data_dir

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def by_parts(text, doc_id):
    """The example built by joining the parts, without rotations."""
    tokens, digest = TOKEN.findall(text), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text(st.sampled_from("ab Zé漢🙂<PSM>\n\x00"), max_size=40), st.integers(0, 10**6))
def test_examples_equal_joined_parts_and_restore_exactly(text, doc_id):
    got = infill.example_of(text.encode(), f"1:{doc_id}", infill.PLAIN_PERCENT, infill.SUFFIX_FIRST_PERCENT)
    assert (*got[:4], got[4].decode()) == by_parts(text, doc_id)
    assert infill.restore(got[4], got[1]).decode() == text


def test_every_document_of_a_table(spark):
    for name in ("sf0.01", "odd"):
        docs = {r.doc_id: r.text or "" for r in read_table(spark, data_dir(name), "documents").collect()}
        rows = queries.infill_examples(spark, data_dir(name)).collect()
        assert len(rows) == len(docs) and {r.form for r in rows} == {"psm", "spm", "plain"}
        for r in rows:
            n, form, prefix, middle, example = by_parts(docs[r.doc_id], r.doc_id)
            digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
            assert tuple(r)[1:] == (n, form, prefix, middle, digest(example), digest(docs[r.doc_id]))


def test_odd_rows(spark):
    long_text = "word, " * 300_000
    rows = [(1, None, "x"), (1, "", "x"), (None, "a b", "x"), (2, long_text, "x"), (2, long_text, "x"), (3, "has <M> inside", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    out = infill.infill_documents(docs, plain_percent=0).collect()
    assert [r.form for r in out] == ["x"] * 6
    texts = [r.text for r in out]
    assert texts[:2] == ["", ""] and texts[5] == "has <M> inside" and texts[3] == texts[4] and len(texts[3]) == len(long_text) + 9
    assert infill.infill_documents(docs.limit(0)).collect() == []
