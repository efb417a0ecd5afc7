"""Mixing, line dedup and exact dedup against plain Python over the same rows."""

import hashlib
import re
from collections import defaultdict

import pytest

from campaignwatch.llm import exact_dedup, line_dedup, mixing, queries
from campaignwatch.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
LONG = "this line is long enough to be counted as a repeated one"
# Made up for the test: copies, case variants, nulls, repeated rows, odd blanks and a text of many blocks.
ODD = [
    (1, f"{LONG}\nown words of one", "en", "a", 1, "x"), (2, f"  {LONG.upper()}\t\n\n", "en", "a", 2, "x"),
    (3, f"{LONG}\n{LONG}", None, None, 3, None), (4, f"x\n{LONG}", "en", "b", None, "x"), (5, f"{LONG}\x0b\nend", "de", "b", 5, "x"),
    (6, LONG, "en", "c", 6, "x"), (6, LONG, "en", "c", 6, "x"), (7, None, "en", None, 7, "x"), (8, "", "en", "c", 8, "x"),
    (None, LONG, "en", "c", 9, "x"), (10, "É" + "ab " * 9000, "fr", "a", 1, "x"), (11, "É" + "AB " * 9000, "fr", "a", 1, "x"),
    (12, "é" + "ab " * 9000, "fr", "a", 1, "x"), (13, "É" + "ab " * 9001, "fr", "a", 1, "x"),
]
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def lower(text):
    return (text or "").translate(ASCII_LOWER)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["odd rows", "sf0.01", "odd"])
def docs(spark, request):
    if request.param == "odd rows":
        return spark.createDataFrame(ODD, SCHEMA).repartition(3)
    return read_table(spark, data_dir(request.param), "documents")


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    rows = docs.collect()
    for r in rows:
        groups[lower(r.text)].append(r.doc_id)
    best = lambda ids: max((i for i in ids if i is not None), default=None)
    want = sorted((str(r.doc_id), best(groups[lower(r.text)]), len(groups[lower(r.text)]), sha(lower(r.text))) for r in rows)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_small_blocks_name_the_same_groups(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["abcabcab", "ABCabcab", "abcabca", "abcabcabc", "ababab", "", None])], "doc_id long, text string")
    got = {r.doc_id: r.keep_id for r in exact_dedup.exact_duplicates(docs, block_chars=2).collect()}
    assert got == {0: 1, 1: 1, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6}


def test_repeated_lines(docs):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(set)
    rows = docs.collect()
    for r in rows:
        for line in (r.text or "").split("\n"):
            if len(key(line)) >= 40:
                held[key(line)].add(r.doc_id)
    stays = {k: max((i for i in ids if i is not None), default=None) for k, ids in held.items() if len(ids) >= 5}
    want = []
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if key(x) not in stays or stays[key(x)] == r.doc_id]
        want.append((str(r.doc_id), len(lines), len(lines) - len(kept), "\n".join(kept)))
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in out.collect()) == sorted(want)


def test_lines_beyond_one_bitmap_word(spark):
    text = "\n".join(f"{i % 70} {LONG}" if i % 3 else str(i) for i in range(200))
    docs = spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[4] == text
    assert got[0] == "\n".join(str(i) for i in range(0, 200, 3))


def test_occurrences_are_counted_without_a_second_shuffle(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    plan = line_dedup.keep_bitmaps(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "hashpartitioning(h1#" not in plan.split("Window")[1].split("rangepartitioning")[0]


def test_mix_comes_near_its_targets(docs):
    rows = docs.selectExpr("doc_id", "source", "text")
    sized = [(r.doc_id, r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in rows.collect()]
    sizes = defaultdict(int)
    for _, s, n in sized:
        sizes[s] += n
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    # Reshare the excess again and again.
    target, open_, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else weight[s] * level
        if not full:
            break
        left -= sum(target[s] for s in full)
        open_ -= full
    key = rows.selectExpr("doc_id", "source", "regexp_count(coalesce(text, ''), '[^ \\\\x09-\\\\x0D]+') AS size", "xxhash64(doc_id, text) AS key")
    got = mixing.mix(key).collect()
    assert len(got) == len(sized)
    taken = defaultdict(int)
    for r in got:
        assert r.taken <= 2 * r["size"] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        taken[r.source] += r.taken
    for s in order:
        assert abs(taken[s] - target[s]) <= mixing.BLOCK_WORDS


def test_block_quotas_are_highest_quotients(spark):
    targets = {1: 530.0, 2: 240.0, 3: 230.0, 4: 0.0}
    df = spark.createDataFrame([(i, t) for i, t in targets.items()], "source_rank int, target double")
    got = {r.source_rank: r.quota for r in mixing.block_quotas(df, shards=5, block_words=10).collect()}
    for shard in range(1, 6):
        seats = dict.fromkeys(targets, 0)
        for _ in range(shard * 20):
            seats[max(seats, key=lambda s: (targets[s] / (2 * seats[s] + 1), -s))] += 1
        assert {s: q[shard - 1] for s, q in got.items()} == seats


def test_mixed_documents_hold_the_words_taken(spark, docs):
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns
    texts = {r.text for r in docs.collect()}
    cut = [r.text for r in out.collect() if r.text not in texts]
    assert all(any((t or "").startswith(c) for t in texts) for c in cut)
    assert len(cut) <= 2 * docs.select("source").distinct().count()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(docs).collect() == []
    assert line_dedup.drop_repeated_lines(docs).collect() == []
    assert mixing.mix_documents(docs).collect() == []


def test_reruns_agree(spark):
    root = data_dir("sf0.001")
    assert sorted(queries.source_mix(spark, root).collect()) == sorted(queries.source_mix(spark, root).collect())
