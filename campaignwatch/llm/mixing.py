"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of blocks of equal word counts.  Blocks are seats: the next
one goes to the source with the highest quotient ``target / (2 * seats + 1)``,
so every output shard gets an integer quota of blocks per source that follows
the targets as closely as whole blocks can.  Within a source, documents are
laid end to end in a seeded order and the blocks are taken from the start of
that stream, and from the start again once it is used up.

Defined results: null or empty text has no words and is never taken; a null
source is a source of its own; rows with equal doc_id are separate documents;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.llm.common import checkpointed, running_total, word_count

SOURCE_WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
BLOCK_WORDS = 32
SHARDS = 8


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source its words and target words.

    Sources in code point order, null last, take the weights in turn.  The
    targets share ``share`` times all words by weight; a source stops at
    ``max_epochs`` times its own words, and the others share the excess.
    Sources fill up in order of their room per weight.  The words per weight
    left for the others rise with every source that is full and fall with every
    one that is not, so their largest value is the level for the rest.
    """
    everyone = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rank = F.row_number().over(everyone.orderBy(F.col("source").asc_nulls_last()))
    out = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_rank", rank)
    out = out.withColumn("weight", F.element_at(cycle, ((F.col("source_rank") - 1) % len(weights) + 1).cast("int")))
    out = out.withColumn("room", F.lit(float(max_epochs)) * F.col("source_size"))
    filling = everyone.orderBy(F.col("room") / F.col("weight"), "source_rank")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    out = out.withColumn("filled", level)
    out = out.withColumn("level", F.max("filled").over(everyone))
    return out.select("source", "source_rank", "source_size", F.least("room", F.greatest(F.lit(0.0), F.col("weight") * F.col("level"))).alias("target"))


def block_quotas(targets: DataFrame, shards: int = SHARDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per source an array of the blocks it has in the first 0, 1, ... ``shards`` shards.

    For a house of ``h`` seats and ``n`` sources, Sainte-Laguë gives a source
    with the part ``p`` of all targets between ``p * (h - n/2)`` and
    ``p * (h + n/2)`` seats, rounded; only the quotients in that range are ranked.
    """
    everyone = Window.partitionBy(F.lit(0))
    each = Window.partitionBy("shard")
    t = targets.withColumns({"total": F.sum("target").over(everyone), "n": F.count(F.lit(1)).over(everyone)})
    t = t.withColumn("part", F.when(F.col("total") > 0, F.col("target") / F.col("total")).otherwise(0.0))
    t = t.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    t = t.withColumn("seats", F.round(F.col("total") / block_words * F.col("shard") / shards))
    low = F.floor(F.col("part") * (F.col("seats") - F.col("n") / 2) + 0.5)
    high = F.floor(F.col("part") * (F.col("seats") + F.col("n") / 2) + 0.5)
    t = t.withColumns({"low": F.greatest(F.lit(0), low), "high": high + 1})
    t = t.withColumn("open", F.col("seats") - F.sum("low").over(each))
    t = t.withColumn("seat", F.explode(F.sequence("low", "high")))
    quotient = F.col("target") / (2 * F.col("seat") + 1)
    t = t.withColumn("place", F.row_number().over(each.orderBy(quotient.desc(), "source_rank", "seat")))
    won = F.sum(F.when((F.col("place") <= F.col("open")) & (F.col("target") > 0), 1).otherwise(0))
    quotas = t.groupBy("source_rank", "shard").agg((F.min("low") + won).alias("blocks"))
    return quotas.groupBy("source_rank").agg(F.sort_array(F.collect_list(F.struct("shard", "blocks")))["blocks"].alias("quota"))


def mix(rows: DataFrame, seed: int = 0, shards: int = SHARDS, block_words: int = BLOCK_WORDS,
        weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds what the mix takes of each row of (source, size, key, ...).

    ``key`` is a 64-bit hash that identifies the document.  New columns:
    source_size, target, epochs (words taken on each pass over the source),
    taken (their sum) and shard (the first output shard that the document
    begins in; null when it is not taken).  ``rows`` is read three times.
    """
    targets = checkpointed(source_targets(rows, weights, share, max_epochs))
    plan = targets.join(block_quotas(targets, shards, block_words), "source_rank")
    plan = plan.select(F.col("source").alias("_source"), "source_size", "target", "quota")
    rows = rows.withColumn("_order", F.xxhash64(F.lit(seed), "key"))
    rows = running_total(rows, ["source"], "_order", ["key"], F.col("size"), "_start")
    out = rows.join(plan, rows["source"].eqNullSafe(plan["_source"]))
    words = F.least(F.element_at("quota", -1) * block_words, F.col("source_size") * max_epochs)
    passes = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    left = F.transform(passes, lambda i: words - i * F.col("source_size") - F.col("_start"))
    out = out.withColumn("epochs", F.transform(left, lambda x: F.greatest(F.lit(0), F.least(x, F.col("size"))).cast("long")))
    out = out.withColumn("taken", F.aggregate("epochs", F.lit(0).cast("long"), lambda a, b: a + b))
    first = F.size(F.filter("quota", lambda q: q * block_words <= F.col("_start")))
    out = out.withColumn("shard", F.when(F.col("epochs")[0] > 0, first))
    return out.drop("_source", "_start", "_order", "quota")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: one row per document and pass, with the columns of ``docs``.

    The document at the end of its source's quota is taken whole if at least half
    of its words are within the quota, and else left out.
    """
    rows = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", "text").alias("key"))
    out = mix(rows, **options).withColumn("words", F.explode("epochs"))
    return out.where((F.col("words") > 0) & (2 * F.col("words") >= F.col("size"))).select("doc.*")
