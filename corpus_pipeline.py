"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the documents that the stage before it kept.  ``run`` writes
the result of every stage as Parquet in the shared work folder and reads it
again, so a lost executor repeats at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignwatch.llm import decontamination, language, mixing, near_dedup, sharding
from campaignwatch.session import fresh_dir
from campaignwatch.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents mostly written in one of the languages that ``lang`` names."""
    return language.in_known_language(docs, language.fit_tagger(docs))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.without_near_duplicates(docs)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a ten-word passage of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's target asks for: some not at all, some twice."""
    return mixing.mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents and their shard, eight shards of nearly equal bytes that all hold the sources as mixed."""
    return sharding.shard_documents(docs, shards=8, dimensions=("lang", "n_chars"), even="source")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("benchmark", not_in_benchmark),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
