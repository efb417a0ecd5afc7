"""The similarity join against all pairs compared in plain Python."""

import random
from itertools import combinations

import numpy as np
import pytest

from campaignwatch.llm import jaccard_join
from campaignwatch.sources.tables import read_table
from tests.conftest import data_dir


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def all_pairs(rows, width, percent):
    """(sets by doc_id, similar pairs) by comparing everything with everything."""
    sets = {i: shingles(t, width) for i, t in rows}
    pairs = set()
    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
            pairs.add((a, b))
    return sets, pairs


def groups(sets, pairs):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(seed, copies, most, words=200):
    """Made-up near copies: one text with up to ``most`` of its words replaced."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(9999)}" for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for i in rng.sample(range(words), rng.randrange(most)):
            text[i] = f"x{rng.randrange(10**6)}"
        yield " ".join(text)


TEXTS = [*edited(1, 120, 9), *edited(2, 80, 25), *edited(3, 40, 3, 15), None, "", " \t", "One two", "one TWO", "one two three four", "É a b c", "é a b c"]


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (2, 100)])
@pytest.mark.parametrize("block_shingles", [3000, 2**17])
def test_groups_of_edited_copies(spark, width, percent, block_shingles):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, width, percent, block_shingles).collect()}
    want = groups(*all_pairs(rows, width, percent))
    assert {i: x for i, x in got.items() if x != want[i]} == {} and len(got) == len(want)


@pytest.mark.parametrize("block_shingles", [3000, 2**17])
def test_pairs_of_edited_copies(spark, block_shingles):
    texts = {}
    for i, t in enumerate(TEXTS):
        texts.setdefault(shingles(t, 4), (i, t))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = jaccard_join.similar_pairs(docs, 4, 85, block_shingles).collect()
    sets, pairs = all_pairs(texts.values(), 4, 85)
    assert {(r.left_id, r.right_id): round(r.similarity, 9) for r in got} == {(a, b): round(len(sets[a] & sets[b]) / len(sets[a] | sets[b]), 9) for a, b in pairs}
    assert len(got) == len(pairs)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_groups_in_tables(spark, name):
    docs = read_table(spark, data_dir(name), "documents")
    want = groups(*all_pairs([(r.doc_id, r.text) for r in docs.collect()], 4, 85))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, 4, 85).collect()} == want


def test_ids_on_enough_lists():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lists = [np.flatnonzero(rng.random(30) < rng.random()) for _ in range(rng.integers(1, 12))]
        lists, least = [x for x in lists if len(x)], int(rng.integers(1, 9))
        counts = np.bincount(np.concatenate([*lists, np.zeros(0, int)]), minlength=30)
        ids, n = jaccard_join.occurring(lists, least)
        assert ids.tolist() == np.flatnonzero(counts >= least).tolist() and n.tolist() == counts[counts >= least].tolist()


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "e f g h"), (2, "e f g h")], "doc_id long, text string")
    assert sorted(map(str, jaccard_join.similar_groups(docs).select("component_id").collect())) == ["Row(component_id=1)"] * 2 + ["Row(component_id=None)"] * 2
    assert jaccard_join.similar_groups(docs.limit(0)).collect() == [] == jaccard_join.similar_pairs(docs.limit(0)).collect()
