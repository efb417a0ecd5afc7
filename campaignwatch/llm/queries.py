"""The corpus operators applied to a folder of tables, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignwatch.llm import (decontamination, exact_dedup, infill, jaccard_join, language, line_dedup, mixing, near_dedup, pii, quality, sharding, warc,
                                whitening)
from campaignwatch.llm.common import checkpointed, word_count
from campaignwatch.sources.tables import read_table

HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    docs = read_table(spark, root, "documents")
    rows = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key")))
    return mixing.mix(rows).select("doc_id", "size", "source_size", "target", "taken", "shard")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped per document, and the digest of the text that stays."""
    out = line_dedup.drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which copy of its text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def metadata_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes, and each document's slot in its shard."""
    out = sharding.kd_shards(read_table(spark, root, "documents"), shards=8)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat ten-word passages of the benchmark."""
    out = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256)
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"),
                      (F.col("n_hit") > 0).alias("contaminated"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """The pages written to WARC archives and read back, one row per record."""
    records = warc.read_records(warc.write_archive(read_table(spark, root, "pages")))
    records = checkpointed(records.withColumn("bytes", F.octet_length("payload").cast("long")).drop("payload", "url"))
    # Revisits take the size from the record they refer to.
    sizes = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("bytes").alias("stored_bytes"))
    out = records.join(sizes, "payload_digest", "left")
    return out.select("page_id", F.coalesce("bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data: by fixed rules, and with learned patterns."""
    out = pii.personal_data(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in pii.KINDS]
    return out.select("doc_id", *counts, F.sha2(F.encode(pii.spans_text(base), "UTF-8"), 256).alias("base_sha256"), pii.spans_text(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    tagger = language.fit_tagger(docs.where(f"NOT ({HELD_OUT})"))
    out = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), language.predict_language(docs, tagger).alias("found"))
    return out.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, by a model that has not seen the held-out fifth."""
    docs, labels = read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels")
    labels = labels.where(f"NOT ({HELD_OUT})").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_trees(docs, labels)
    out = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    out = near_dedup.near_duplicates(read_table(spark, root, "documents"), width=3, percent=85)
    return out.select("doc_id", "n_shingles", "component_id", "kept")


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the four leading principal components, one row per component."""
    rows = whitening.whole_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    fit = whitening.distinct_vectors(rows)
    model = whitening.fit_whitening(fit)
    explained = F.array(*[F.lit(float(v / model.variance)) for v in model.values]).cast("array<double>")
    out = rows.select("vec_id", whitening.deviation(model).try_cast("long").alias("deviation"), F.posexplode(whitening.whitened(model)).alias("i", "whitened"))
    return out.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                      F.get(explained, F.col("i")).alias("explained"), F.lit(float(whitening.identity_error(fit, model))).alias("identity_error"))


def infill_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    docs = read_table(spark, root, "documents")
    out = docs.select("doc_id", infill.infill_example().alias("e"))
    restored = infill.restored_text(F.col("e.example"), F.col("e.form"))
    return out.select("doc_id", F.col("e.tokens").alias("n"), "e.form", "e.prefix_chars", "e.middle_chars",
                      F.sha2("e.example", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sharing 85 % of their four-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, root, "documents"), width=4, percent=85)
