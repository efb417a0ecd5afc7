"""Shards by a k-d tree over document metadata.

The tree splits the corpus at weighted medians: each node takes the metadata
dimension in which its documents spread the widest, and cuts it where the
bytes on both sides are in proportion to the shards they will hold, until
every leaf is one shard of the target size.  Medians are found digit by digit
from sums that Spark takes over all documents; the driver only sees a few cut
points per node.

Documents with equal text form one group, with the metadata of the one with the
smallest doc_id, and a group goes to one shard.  Only a group that outweighs a
shard is cut, between doc_ids.  At each cut, groups of copies are divided
first and the other documents make up the difference, so that large groups do
not make shards unequal.

Defined results: null text has no bytes and is a text of its own; null metadata
sorts as its own value; every document weighs its bytes plus 1; rows with equal
doc_id and text stay together; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignwatch.llm.common import checkpointed, running_total

DIMENSIONS = ("source", "lang", "n_chars")
TOLERANCE = 0.002
DIGIT_BITS = 12
KEY_BITS = 60
STRATA = 16


def weight(text: Column) -> Column:
    """Bytes of a text plus 1."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def coordinates(docs: DataFrame, dimensions: tuple[str, ...]) -> Column:
    """Array of 12 bits of value per dimension."""
    kinds = dict(docs.dtypes)
    out = []
    for d in dimensions:
        # Numbers by order of magnitude in 64ths, others by a hash, which spreads categories evenly.
        value = F.least(F.lit(4095), F.floor(F.log2(F.greatest(F.col(d), F.lit(0)) + 1) * 64)) if kinds[d] in ("bigint", "int", "double", "float") \
            else F.xxhash64(d).bitwiseAND(0xFFF)
        out.append(F.coalesce(value.cast("long"), F.lit(0)))
    return F.array(*out)


def _cuts(rows: DataFrame, nodes: dict[int, tuple[int, float]], slack: float) -> dict[int, tuple[int, float]]:
    """Per node the key at which its right part begins, and the bytes on the left beyond those wanted.

    ``nodes``: the dimension, and the bytes wanted on the left, more than 0 and at most all.
    """
    # Per node still open: dimension, the digits found so far, and the bytes still wanted after what lies before them.
    todo, cut = {n: (dim, 0, want) for n, (dim, want) in nodes.items()}, {}
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        if not todo:
            break
        at = F.broadcast(rows.sparkSession.createDataFrame([(n, *x) for n, x in todo.items()], "node int, dim int, prefix long, want double"))
        key = F.element_at("keys", F.col("dim") + 1)
        digits = rows.join(at, "node").where(F.shiftright(key, shift + DIGIT_BITS) == F.col("prefix"))
        digits = digits.groupBy("node", "want", F.shiftright(key, shift).alias("digits")).agg(F.sum("size").alias("bytes"))
        digits = digits.withColumn("upto", F.sum("bytes").over(Window.partitionBy("node").orderBy("digits")))
        for r in digits.where((F.col("upto") >= F.col("want")) & (F.col("upto") - F.col("bytes") < F.col("want"))).collect():
            low, high = r.want - (r.upto - r.bytes), r.upto - r.want
            if min(low, high) <= slack or shift == 0:
                cut[r.node] = (r.digits + (high < low)) << shift, high if high < low else -low
                del todo[r.node]
            else:
                todo[r.node] = (todo[r.node][0], r.digits, low)
    return cut


def kd_tree(rows: DataFrame, shards: int, slack: float, dimensions: int, strata: int = 1) -> DataFrame:
    """Adds ``shard`` to checkpointed rows of (size, keys, copies, stratum, ...); rows with ``copies`` are divided first at each cut.

    Every stratum has a tree of its own, and each shard takes one leaf of each.
    """
    rows = rows.withColumn("node", F.col("stratum") * shards)
    value = lambda i: F.shiftright(F.element_at("keys", i + 1), KEY_BITS - DIGIT_BITS)
    # A node is named by its first shard and holds ``width`` of them.
    width, whole = {i * shards: shards for i in range(strata)}, []
    while max(width.values()) > 1:
        spreads = F.array(*[F.max(value(i)) - F.min(value(i)) for i in range(dimensions)])
        in_copies = F.sum(F.when(F.col("copies"), F.col("size")).otherwise(0))
        stats = {r.node: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), in_copies.alias("in_copies"), spreads.alias("spreads")).collect()}
        if not stats:
            break
        whole = whole or [max(1, *x) for x in zip(*(r.spreads for r in stats.values()))]
        open_nodes = {n: r for n, r in stats.items() if width[n] > 1}
        dim, part = {}, {n: (width[n] // 2) / width[n] for n in open_nodes}
        for n, r in open_nodes.items():
            parts = [x / w for x, w in zip(r.spreads, whole)]
            dim[n] = parts.index(max(parts))
        first = _cuts(rows.where("copies"), {n: (dim[n], r.in_copies * part[n]) for n, r in open_nodes.items() if r.in_copies}, slack)
        cuts, wanted = {}, {}
        for n, r in open_nodes.items():
            want = (r.bytes - r.in_copies) * part[n] - first.get(n, (0, 0.0))[1]
            if 0 < want < r.bytes - r.in_copies:
                wanted[n] = dim[n], want
            else:
                cuts[n] = 0 if want <= 0 else 2**KEY_BITS, 0.0
        cuts |= _cuts(rows.where("NOT copies"), wanted, slack)
        at = [(n, dim[n], first.get(n, (0, 0.0))[0], c, n + width[n] // 2) for n, (c, _) in cuts.items()]
        at = F.broadcast(rows.sparkSession.createDataFrame(at, "node int, dim int, copies_cut long, cut long, right int"))
        right = F.element_at("keys", F.col("dim") + 1) >= F.when(F.col("copies"), F.col("copies_cut")).otherwise(F.col("cut"))
        rows = rows.join(at, "node", "left").withColumn("node", F.when(right, F.col("right")).otherwise(F.col("node"))).drop("dim", "copies_cut", "cut", "right")
        halves = {node + w // 2: w - w // 2 for node, w in width.items()}
        width = halves | {node: w // 2 for node, w in width.items() if w > 1}
    return rows.withColumn("shard", (F.col("node") % shards).cast("int")).drop("node")


def strata_of(docs: DataFrame, column: str) -> DataFrame:
    """(value, stratum) of the values of ``column`` that hold most of the bytes; all others are stratum 0."""
    sizes = docs.groupBy(F.col(column).alias("value")).agg(F.sum("size").alias("size"))
    largest = sizes.orderBy(F.desc("size"), "value").limit(STRATA - 1).collect()
    rows = [(r.value, i) for i, r in enumerate(largest, 1)]
    return docs.sparkSession.createDataFrame(rows, T.StructType([T.StructField("value", docs.schema[column].dataType), T.StructField("stratum", T.IntegerType())]))


def with_shards(docs: DataFrame, shards: int | None, target_bytes: int, dimensions: int, tolerance: float) -> DataFrame:
    """Adds ``shard`` to rows of (doc_id, size, text_key, place, stratum, ...), where ``text_key`` is a hash of the text."""
    first = F.min(F.struct("doc_id", "place", "stratum"))
    groups = docs.groupBy("text_key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), first["place"].alias("place"), first["stratum"].alias("stratum"))
    groups = checkpointed(groups)
    strata = (groups.agg(F.max("stratum")).first()[0] or 0) + 1
    total = groups.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    slack = tolerance * total / shards / strata
    # At most ``shards`` groups can outweigh a shard.
    large = groups.where(F.col("size") > total / shards)
    cut = F.broadcast(large.select("text_key", F.col("place").alias("group_place"), F.col("stratum").alias("group_stratum")))
    docs = docs.join(cut, "text_key", "left").withColumn("part", F.when(F.col("group_place").isNull(), F.col("text_key")).otherwise(F.xxhash64("doc_id")))
    whole = groups.where(F.col("size") <= total / shards).select("text_key", F.col("text_key").alias("part"), "size", "place", "stratum", ((F.col("n") > 1) & (F.col("size") > slack)).alias("copies"))
    parts = docs.where("group_place IS NOT NULL").groupBy("text_key", "part").agg(F.sum("size").alias("size"), F.first("group_place").alias("place"),
                                                                                        F.first("group_stratum").alias("stratum"))
    units = whole.unionByName(parts.withColumn("copies", F.lit(False)))
    # A key is 12 bits of value, 24 of the text's hash and 24 more of it, or of the doc_id's where a group is cut.
    tie = F.col("text_key").bitwiseAND(0xFFFFFF000000) + F.col("part").bitwiseAND(0xFFFFFF)
    units = checkpointed(units.select("text_key", "part", "size", "copies", "stratum", F.transform("place", lambda v: v * 2**48 + tie).alias("keys")))
    found = kd_tree(units, shards, slack, dimensions, strata).select("text_key", "part", "shard")
    return docs.join(found, ["text_key", "part"]).drop("part", "group_place", "group_stratum", "stratum")


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 2**30, dimensions: tuple[str, ...] = DIMENSIONS,
              tolerance: float = TOLERANCE) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard and its slot within the shard.

    Without ``shards``, there are as many as ``target_bytes`` asks for.
    """
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    rows = checkpointed(docs.select("doc_id", weight(F.col("text")).alias("size"), crc.alias("text_crc32"), F.xxhash64("text").alias("text_key"),
                                    coordinates(docs, dimensions).alias("place"), F.lit(0).alias("stratum")))
    rows = checkpointed(with_shards(rows, shards, target_bytes, len(dimensions), tolerance))
    rows = rows.select("doc_id", "size", "text_crc32", "shard", F.xxhash64("doc_id", "text_crc32").alias("key"))
    return running_total(rows, ["shard"], "key", ["doc_id", "size"], F.lit(1), "slot").drop("key")


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 2**30, dimensions: tuple[str, ...] = DIMENSIONS,
                    tolerance: float = TOLERANCE, even: str | None = None) -> DataFrame:
    """The documents with their ``shard``, which replaces a column of that name.

    With ``even``, such as the source, every shard holds its values in the same
    proportions as the whole: each large value is divided by a tree of its own.
    """
    docs = docs.drop("shard")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", weight(F.col("text")).alias("size"), F.xxhash64("text").alias("text_key"),
                       coordinates(docs, dimensions).alias("place"), *([F.col(even).alias("even")] if even else []))
    if even:
        strata = F.broadcast(strata_of(rows, "even"))
        rows = rows.join(strata, rows["even"].eqNullSafe(strata["value"]), "left").drop("even", "value")
        rows = rows.withColumn("stratum", F.coalesce("stratum", F.lit(0)))
    else:
        rows = rows.withColumn("stratum", F.lit(0))
    return with_shards(rows, shards, target_bytes, len(dimensions), tolerance).select("doc.*", "shard")
