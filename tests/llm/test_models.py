"""The language and quality models: their inner steps against plain versions, odd tables, and work on other machines."""

import hashlib
import itertools
import os
import subprocess
import sys

import numpy as np

from campaignwatch.llm import language, quality, queries, sharding, warc
from campaignwatch.sources.tables import read_table
from tests.conftest import data_dir

REPOSITORY = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

# Made-up texts of two invented languages in 200 partitions, and a driver that takes 2 MB of results.
ELSEWHERE = """
import sys
sys.path.insert(0, {repository!r})
from pyspark.sql import SparkSession, functions as F
from campaignwatch.llm import language, quality
spark = (SparkSession.builder.master("local[4]").config("spark.driver.maxResultSize", "2m").config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
word = "translate(CAST(id AS STRING), '0123456789', 'abcdefghij')"
docs = spark.range(0, 20000, 1, 200).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'aa', 'bb') AS lang",
    f"repeat(concat({{word}}, IF(id % 2 = 0, 'ula rasa ', 'ikto penk ')), 30) AS text")
tagger = language.fit_tagger(docs)
found = docs.select("lang", language.predict_language(docs, tagger)["lang"].alias("found"))
print("languages", found.where("lang = found").count())
docs = docs.withColumn("text", F.expr("IF(lang = 'aa', text, repeat('#$ %& ', 20))"))
model = quality.fit_trees(docs, docs.selectExpr("doc_id", "CAST(lang = 'aa' AS INT) AS label"), rows=2000)
print("qualities", docs.select("lang", quality.quality_score(docs, model).alias("score")).where("(score > 0.5) = (lang = 'aa')").count())
"""


def test_models_need_no_package_on_workers_and_few_results_on_the_driver(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", ELSEWHERE.format(repository=REPOSITORY)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert run.stdout.split() == ["languages", "20000", "qualities", "20000"], run.stderr[-3000:]


def test_remembered_words_are_bounded_and_scored_alike():
    tagger = language.WordTagger(["aa", "bb"], {}, {"^w1", "w1$"}, np.ones(2))
    tagger.weights[:-1] = np.random.default_rng(4).normal(size=(language.NO_FEATURE, 2))
    first = tagger.scores[tagger.word_ids(["w1", "x2"])].copy()
    for i in range(0, 400_000, 50_000):
        tagger.word_ids([f"w{n}" for n in range(i, i + 50_000)])  # made-up words
    assert len(tagger.known) <= 200_000
    assert np.array_equal(tagger.scores[tagger.word_ids(["w1", "x2"])], first)


def test_label_probabilities_equal_sums_over_all_paths():
    rng = np.random.default_rng(3)
    scores, transitions, length = rng.normal(size=(5, 4, 3)), rng.normal(size=(3, 3)), np.array([4, 1, 3, 2, 4])
    got = language.forward_backward(scores, length, transitions)
    for c, n in enumerate(length):
        want = np.zeros((4, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[c, t, y] for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
            want[np.arange(n), path] += weight
        want[:n] /= want[:n].sum(1, keepdims=True)
        assert np.allclose(got[c], want)


def test_flat_trees_equal_a_walk_from_node_to_node():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 5))
    y = (x[:, 0] * x[:, 1] + 0.3 * rng.normal(size=400) > 0).astype(float)
    model = quality.BoostedTrees(0.2).fit(x, y, trees=15)

    def walk(row, tree, node=0):
        if node >= 2**quality.DEPTH - 1:
            return model.leaves[tree, node - 2**quality.DEPTH + 1]
        return walk(row, tree, 2 * node + (2 if row[model.feature[tree, node]] > model.threshold[tree, node] else 1))

    want = [1 / (1 + np.exp(-0.2 - sum(walk(row, t) for t in range(15)))) for row in x]
    assert np.allclose(model.predict(x), want) and np.ptp(want) > 0.1


def test_models_on_empty_tables_and_clashing_columns(spark):
    rows = [(i, "good plain words here" if i % 2 else "#$ %& !!", "aa", 1.0, "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, key string")
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(60)], "doc_id long, label int, text string")
    tagger, model = language.fit_tagger(docs), quality.fit_trees(docs, labels)
    assert docs.select("score", language.predict_language(docs, tagger)["lang"].alias("found")).where("found = 'aa'").count() == 30
    assert docs.select("doc_id", quality.quality_score(docs, model).alias("p")).where("(p > 0.5) = (doc_id % 2 = 1)").count() == 60
    none = docs.limit(0)
    assert language.fit_tagger(none) is None and none.select(language.predict_language(none, tagger)).collect() == []
    assert none.select(quality.quality_score(none, quality.fit_trees(none, labels))).collect() == []
    again = sharding.shard_documents(sharding.shard_documents(docs, shards=3, dimensions=("lang", "score")), shards=2, dimensions=("lang",))
    assert again.columns == [*docs.columns, "shard"] and {r.shard for r in again.collect()} == {0, 1}


def test_digests_of_kept_lines_and_found_items(spark):
    root = data_dir("sf0.01")
    docs = {r.doc_id: r.text or "" for r in read_table(spark, root, "documents").collect()}
    holders = {}
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    for i, text in docs.items():
        for k in {key(line) for line in text.split("\n")}:
            holders.setdefault(k, set()).add(i)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in queries.repeated_lines(spark, root).collect():
        kept = [x for x in docs[r.doc_id].split("\n") if len(k := key(x)) < 40 or len(holders[k]) < 5 or max(holders[k]) == r.doc_id]
        assert r.kept_sha256 == digest("\n".join(kept))
    from campaignwatch.llm import decontamination

    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).collect()
    items = {r.doc_id: sorted(r["items"]) for r in found}
    assert any(items.values())
    assert {r.doc_id: r.items_sha256 for r in queries.benchmark_overlap(spark, root).collect()} == {i: digest(",".join(x)) for i, x in items.items()}


def test_paths_of_other_stores():
    assert [warc.store_uri(p) for p in ("s3a://bucket/a", "s3n://bucket/a", "hdfs://name/a", "file:/tmp/a")] == [
        "s3://bucket/a", "s3://bucket/a", "hdfs://name/a", "file:///tmp/a"]
