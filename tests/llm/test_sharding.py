"""K-d tree shards: near-equal bytes, gapless slots, copies together."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campaignwatch.llm import sharding
from campaignwatch.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def shards_of(out):
    found = defaultdict(list)
    for r in out.collect():
        found[r.shard].append(r)
    for rows in found.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("shards", [8, 5])
def test_bytes_are_near_equal(spark, name, shards):
    docs = read_table(spark, data_dir(name), "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = shards_of(sharding.kd_shards(docs, shards=shards))
    assert sorted(found) == list(range(shards))
    sizes = [sum(r["size"] for r in rows) for rows in found.values()]
    assert sum(map(len, found.values())) == len(texts)
    largest = max(len((t or "").encode()) for t in texts.values())
    assert max(sizes) - min(sizes) <= largest
    for rows in found.values():
        for r in rows:
            data = (texts[r.doc_id] or "").encode()
            assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_small_groups_of_copies_are_not_cut(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}", "en", "a", 10, None) for i in range(4000)], SCHEMA)
    groups = defaultdict(set)
    for shard, rows in shards_of(sharding.kd_shards(docs, shards=8)).items():
        for r in rows:
            groups[r.doc_id // 2].add(shard)
    assert all(len(g) == 1 for g in groups.values())


def test_copies_with_different_metadata_stay_together(spark):
    sizes = [400, 150] + [3] * 600
    texts = [i for i, n in enumerate(sizes) for _ in range(n)]
    docs = spark.createDataFrame([(d, f"text {i:04}", "en" if d % 3 else "de", f"s{d % 5}", d % 7 * 100, None) for d, i in enumerate(texts)], SCHEMA)
    found = shards_of(sharding.kd_shards(docs, shards=5))
    groups = defaultdict(set)
    for shard, rows in found.items():
        for r in rows:
            groups[texts[r.doc_id]].add(shard)
    assert all(len(g) == 1 for g in groups.values())
    assert max(map(len, found.values())) - min(map(len, found.values())) <= 10
    placed = sharding.shard_documents(docs.drop("shard"), shards=5).groupBy("text").agg({"shard": "min", "doc_id": "count"}).count()
    pairs = sharding.shard_documents(docs.drop("shard"), shards=5).select("text", "shard").distinct().count()
    assert placed == pairs == len(sizes)


def test_one_text_for_all_is_cut(spark):
    docs = spark.createDataFrame([(i, "same text", None, None, None, None) for i in range(800)], SCHEMA)
    found = shards_of(sharding.kd_shards(docs, shards=8))
    assert len(found) == 8 and all(95 <= len(rows) <= 105 for rows in found.values())


def test_target_bytes_and_odd_tables(spark):
    docs = spark.createDataFrame([(i, "x" * 99, "en", f"s{i % 7}", 99, None) for i in range(300)], SCHEMA)
    assert len(shards_of(sharding.kd_shards(docs, target_bytes=10_000))) == 3
    assert sharding.kd_shards(spark.createDataFrame([], SCHEMA), shards=8).collect() == []
    same = spark.createDataFrame([(1, None, None, None, None, None)] * 3, SCHEMA)
    assert sum(len(rows) for rows in shards_of(sharding.kd_shards(same, shards=2)).values()) == 3


def test_documents_keep_their_columns(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    docs = docs.unionAll(docs.limit(20))
    out = sharding.shard_documents(docs, shards=4)
    assert out.columns == [*docs.columns, "shard"]
    rows = out.collect()
    assert sorted(r[:5] for r in rows) == sorted(tuple(r) for r in docs.collect())
    sizes = [sum(len(r.text.encode()) for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) < 1.3 * min(sizes)


def test_every_shard_holds_the_sources_in_the_same_proportions(spark):
    docs = read_table(spark, data_dir("sf0.1"), "documents").dropDuplicates(["text"]).checkpoint()
    docs = docs.unionAll(docs.where("doc_id % 3 = 0"))  # as after mixing: copies, but each within its source
    out = sharding.shard_documents(docs, shards=8, dimensions=("lang", "n_chars"), even="source")
    sizes, copies = {}, {}
    for r in out.select("shard", "source", F.xxhash64("text").alias("text"), sharding.weight(F.col("text")).alias("size")).collect():
        sizes[r.shard, r.source] = sizes.get((r.shard, r.source), 0) + r.size
        copies.setdefault(r.text, set()).add(r.shard)
    total, shards, sources = sum(sizes.values()), range(8), {s for _, s in sizes}
    of = lambda i: sum(sizes.get((i, s), 0) for s in sources)
    assert out.count() == docs.count() and all(len(x) == 1 for x in copies.values())
    assert all(abs(of(i) * 8 / total - 1) < 0.02 for i in shards)
    for s in sources:
        share = sum(sizes.get((i, s), 0) for i in shards) / total
        assert all(abs(sizes.get((i, s), 0) / of(i) - share) < 0.02 for i in shards)
