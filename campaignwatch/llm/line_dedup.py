"""Dropping lines that repeat across documents.

Long lines are hashed, range-partitioned by hash and document and sorted by
position, so that one pass over each range meets the first occurrence in
every document.  A line found in many documents is thereby spread over many
ranges.  The result is a bitmap of kept lines per document rather than text.

Bitmaps are compressed: 64 lines make a word with a bit for each dropped
line, and only words with a set bit are stored.  Documents without a bitmap
keep every line.

Defined results: null or empty text is one empty line; a null doc_id counts
as one more document, smaller than all others; repeated rows drop the same
lines; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.llm.common import lower_ascii

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BLANKS = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def occurrences(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(h1, h2, doc_id, text_key, line) of every line whose key has at least ``min_chars`` code points."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(lines_of(F.col("text"))).alias("line", "key"))
    lines = lines.where(F.octet_length("key") >= min_chars).withColumn("key", F.trim("key", F.lit(BLANKS)))
    lines = lines.where(F.char_length("key") >= min_chars).withColumn("key", lower_ascii(F.col("key")))
    return lines.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "text_key", "line")


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, text_key, bitmap) of the documents that lose lines.

    A line found in ``min_documents`` or more stays only in the largest doc_id that holds it.
    """
    lines = occurrences(docs, min_chars)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = lines.repartitionByRange(parts, "h1", "h2", "doc_id")
    in_document = Window.partitionBy("h1", "h2", "doc_id").orderBy("line")
    first = ranged.withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    repeated = first.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("stays"))
    repeated = repeated.where(F.col("documents") >= min_documents).select("h1", "h2", "stays")
    dropped = lines.join(repeated, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("stays")))
    bit = F.expr("shiftleft(1L, line % 64)")
    words = dropped.groupBy("doc_id", "text_key", F.floor(F.col("line") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("word", "bits")).alias("bitmap"))


def dropped_lines(bitmap: Column) -> Column:
    """The positions of the dropped lines in a bitmap; none for null."""
    in_word = lambda w: F.filter(F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.when(F.getbit(w["bits"], i) == 1, w["word"] * 64 + i)), lambda x: x.isNotNull())
    return F.coalesce(F.flatten(F.transform(bitmap, in_word)), F.array().cast("array<int>"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with their repeated lines gone from ``text``, and n_lines and n_dropped."""
    bitmaps = keep_bitmaps(docs, min_chars, min_documents)
    bitmaps = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "bitmap")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"))
    out = rows.join(bitmaps, rows["_id"].eqNullSafe(bitmaps["_doc"]) & (rows["_text"] == bitmaps["_key"]), "left")
    lines = lines_of(F.col("doc.text"))
    n = F.size(lines)
    keep = F.array_except(F.sequence(F.lit(0), n - 1), F.col("dropped"))
    text = F.when((F.size("dropped") == 0), F.coalesce("doc.text", F.lit(""))).otherwise(
        F.array_join(F.transform(keep, lambda i: F.get("lines", i)), "\n"))
    out = out.withColumn("dropped", dropped_lines(F.col("bitmap"))).withColumn("lines", F.when(F.size("dropped") > 0, lines))
    kept = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return out.select(*kept, n.cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))
