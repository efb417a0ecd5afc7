"""Near-duplicate groups against all pairs compared in plain Python."""

import random
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from campaignwatch.llm import near_dedup
from campaignwatch.llm.graph import LEAST_TASKS, components
from campaignwatch.sources.tables import read_table
from tests.conftest import data_dir


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def by_pairs(docs, width, percent):
    sets = {i: shingles(t, width) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        x, y = sets[a], sets[b]
        if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(seed, copies, most):
    """Made-up near copies: one text with up to ``most`` of its 200 words replaced."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(9999)}" for _ in range(200)]
    for _ in range(copies):
        words = list(base)
        for i in rng.sample(range(200), rng.randrange(most)):
            words[i] = f"x{rng.randrange(10**6)}"
        yield " ".join(words)


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_groups_of_edited_copies(spark, width, percent):
    texts = [*edited(1, 150, 16), *edited(2, 100, 40), *edited(3, 3, 4), None, "", " \t", "One two", "one TWO", "one two three", "É a b", "é a b"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_shingles string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, width, percent).collect()}
    want = by_pairs(rows, width, percent)
    assert {i: x for i, x in got.items() if x != want[i]} == {}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_groups_in_tables(spark, name):
    docs = read_table(spark, data_dir(name), "documents")
    want = by_pairs([(r.doc_id, r.text) for r in docs.collect()], 3, 85)
    got = near_dedup.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_row_stays_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "e f g h"), (2, "e f g h")], "doc_id long, text string")
    assert sum(r.kept for r in near_dedup.near_duplicates(docs).collect()) == 2
    assert near_dedup.near_duplicates(docs.limit(0)).collect() == []
    assert sorted(r.text for r in near_dedup.without_near_duplicates(docs).collect()) == ["a b c d", "e f g h"]


def test_large_sets_in_one_crowded_band(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(9999)}" for _ in range(900)]
    # Made-up near copies, longer than the hashes kept of a set, in two lines that differ in a run of words.
    texts = [" ".join([*base[:800], *(f"{line}{i}" for i in range(cut)), *base[800 + cut:], f"end{n}"]) for line in "yz" for cut in (60, 90) for n in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = by_pairs(list(enumerate(texts)), 5, 88)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, 5, 88).collect()} == want


@pytest.mark.parametrize("block", [{}, {"block_shingles": 6000}])
def test_a_crowd_still_apart_is_not_paired_up(spark, monkeypatch, block):
    compared, plain = [], near_dedup.confirmed

    def counted(docs, nodes, pairs, *rest):
        compared.append(pairs.count())
        return plain(docs, nodes, pairs, *rest)

    monkeypatch.setattr(near_dedup, "confirmed", counted)
    rng = random.Random(8)
    # Made-up near copies that differ in a few of 30 places: most pairs are just below the limit, some just above.
    edits = [{7 * i for i in rng.sample(range(30), 4)} for _ in range(150)]
    texts = [" ".join(f"{'x' if i in changed else 'w'}{i}" for i in range(210)) for changed in edits]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, 3, 87, **block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_pairs(list(enumerate(texts)), 3, 87)
    assert sum(compared) < len(texts)


def test_workers_get_long_texts_in_small_batches(spark, monkeypatch):
    together, plain = [], near_dedup.text_sets

    def measured(docs, width):
        size = F.pandas_udf(lambda texts: pd.Series([int(texts.str.len().sum())] * len(texts)), "long")
        together.append(docs.select(size("text").alias("n")).agg(F.max("n")).first()[0])
        return plain(docs, width)

    monkeypatch.setattr(near_dedup, "text_sets", measured)
    # Made-up texts of 60,000 letters, 24 MB in one task.
    docs = spark.range(0, 400, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("w"), F.col("id") % 200 + 10000), 10000).alias("text"))
    assert near_dedup.near_duplicates(docs).where("kept").count() == 200
    assert together[0] < 8_000_000


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1002), (1001, 1002), (7, 7)]
    got = dict(components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert got == {**dict.fromkeys(range(1, 301), 0), 1001: 1000, 1002: 1000}


def test_components_of_a_small_graph_take_few_tasks(spark):
    conf = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        found = components(spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "u long, v long"))
        assert found.rdd.getNumPartitions() <= LEAST_TASKS and dict(found.collect()) == {2: 1, 3: 1, 6: 5}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
