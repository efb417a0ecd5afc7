"""Exact deduplication by naming blocks.

Every normalised text is cut into blocks of a fixed length.  The distinct
blocks are sorted and numbered; then adjacent numbers are paired, the
distinct pairs are sorted and numbered, and so on, until one number is left
for each document.  Two documents have the same number on the same level if
and only if their texts are equal: numbers are given to whole blocks and
whole pairs, so no hash collision can join different texts.

Defined results: null text counts as empty, and all empty texts are equal; of
rows that repeat both text and doc_id one stays; a null doc_id stays only if
no row with the same text has one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignwatch.llm.common import checkpointed, lower_ascii, running_total

BLOCK_CHARS = 8192


def numbered(keys: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows of ``keys`` with ``name``, their rank in the order of a hash and then of the columns."""
    keys = checkpointed(keys.withColumn("_key", F.xxhash64(*columns)))
    return running_total(keys, [], "_key", columns, F.lit(1), "name").drop("_key")


def name_blocks(blocks: DataFrame) -> DataFrame:
    """Numbers for the distinct texts of ``block``, keyed by the two hashes ``h1`` and ``h2``.

    Texts are compared with each other where their hashes meet: the job stops
    if two different texts ever share both hashes.
    """
    equal = F.min("block") == F.max("block")
    keys = blocks.groupBy("h1", "h2").agg(equal.alias("equal"))
    checked = F.when(F.col("equal"), F.col("h1")).otherwise(F.raise_error(F.lit("two different blocks share a 128-bit hash")).cast("long"))
    return numbered(keys.select(checked.alias("h1"), "h2"), ["h1", "h2"])


def name_texts(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per row of ``docs``: row, doc_id, text_sha256 and its identity (level, name)."""
    text = lower_ascii(F.coalesce("text", F.lit("")))
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    texts = docs.select("doc_id", text.alias("text"))
    texts = texts.withColumn("blocks", F.when(F.char_length("text") > block_chars, cut).otherwise(F.array("text")))
    hashes = F.transform("blocks", lambda b: F.struct(F.xxhash64(b).alias("h1"), F.xxhash64(F.lit(1), b).alias("h2")))
    rows = checkpointed(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                     F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"), hashes.alias("blocks")))
    blocks = texts.select(F.explode("blocks").alias("block"))
    names = name_blocks(blocks.select("block", F.xxhash64("block").alias("h1"), F.xxhash64(F.lit(1), "block").alias("h2")))
    parts = rows.select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("i", "b"))
    parts = checkpointed(parts.select("row", "n", "i", "b.h1", "b.h2").join(names, ["h1", "h2"]).select("row", "n", "i", "name"))
    level, done = 0, []
    while True:
        done.append(parts.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        parts = parts.where("n > 1")
        if parts.isEmpty():
            break
        side = lambda k: F.coalesce(F.max(F.when(F.col("i") % 2 == k, F.col("name"))), F.lit(-1))
        half = F.floor(F.col("i") / 2).cast("int")
        pairs = parts.groupBy("row", half.alias("i")).agg(F.ceil(F.max("n") / 2).cast("int").alias("n"), side(0).alias("a"), side(1).alias("b"))
        pairs = checkpointed(pairs)
        names = numbered(pairs.select("a", "b").distinct(), ["a", "b"])
        parts = checkpointed(pairs.join(names, ["a", "b"]).select("row", "n", "i", "name"))
        level += 1
    named = done[0]
    for more in done[1:]:
        named = named.unionAll(more)
    return rows.select("row", "doc_id", "text_sha256").join(named, "row")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document the one that stays of all with the same text: the largest doc_id.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    named = checkpointed(name_texts(docs, block_chars))
    groups = named.groupBy("level", "name").agg(F.max(F.struct("doc_id", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size"))
    out = named.join(groups, ["level", "name"])
    return out.select("doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")
