"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles.  Of each of 80 minima over the
set the low 16 bits are kept, four to a 64-bit word; each such word is a band,
and documents that share a band are candidates.  The bits that two packed
signatures share, corrected for chance matches, estimate their similarity.
Candidates that may be similar enough are confirmed on their full sets, and
confirmed links are joined into groups.

Documents with equal sets are one node.  To avoid all pairs within a large
band, every node is first compared with one pivot: the member of its bands
that shares the most bands with others.  Where members of a band are still apart
after that, those outside its largest group are searched for among all members,
over inverted lists of the full sets and in blocks of bounded size.  Only links
that join groups leave a block, never the pairs that it compared.  A node with
too many shingles that no other candidate has is left out before.

Defined results: text without words has an empty set and is linked with
nothing; fewer words than a shingle are one shingle; of repeated rows one is
kept; a null doc_id counts as the smallest; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignwatch.llm.common import broadcast_if_small, checkpointed, small_text_batches
from campaignwatch.llm.graph import components
from campaignwatch.llm.jaccard_join import BLOCK_SHINGLES, links_across_blocks, whole_sets
from campaignwatch.llm.shingles import mixed, shingle_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS = 20
ROWS = 4
BITS = 16
# Four standard deviations of the estimates, so that no similar pair is lost to them.
MARGIN = 18
ODD = np.random.default_rng(20_240_501).integers(0, 2**63, (2, 512), np.uint64)[:, :BANDS * ROWS] | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low bits of the minima, packed four to a 64-bit word."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[i:i + 1024, None] * ODD[0] + ODD[1]).min(0))
    return np.ascontiguousarray(mixed(least).astype(np.uint16)).view(np.int64)


def text_sets(docs: DataFrame, width: int) -> DataFrame:
    """row, doc_id, text_key, n_shingles, digest of the set and signature; the last two null for an empty set."""
    def measure(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            s = shingle_hashes(text, width)
            out.append((len(s), hashlib.blake2b(s, digest_size=16).digest(), signature(s)) if len(s) else (0, None, None))
        return pd.DataFrame(out, columns=["n_shingles", "digest", "signature"])

    sets = F.pandas_udf(measure, "n_shingles long, digest binary, signature array<long>")("text")
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_key"), sets.alias("s")).select("row", "doc_id", "text_key", "s.*")


def estimated_percent(a: Column, b: Column) -> Column:
    """Similarity of two signatures: the share of equal 16-bit values, less the matches expected by chance."""
    def differ(z: Column) -> Column:
        for n in (8, 4, 2, 1):  # gathers the 16 bits of each value in its lowest one
            z = z.bitwiseOR(F.shiftright(z, n))
        return F.bit_count(z.bitwiseAND(0x0001000100010001))

    different = F.aggregate(F.zip_with(a, b, lambda x, y: differ(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    chance = 2.0**-BITS
    return 100 * ((1 - different / (BANDS * ROWS)) - chance) / (1 - chance)


def confirmed(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """(u, v, shared): ``pairs`` (u, v) that their signatures don't rule out, with the size of the sets' intersection."""
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("signature").alias(f"{c}_signature"))
    pairs = pairs.join(side("u"), "u").join(side("v"), "v")
    pairs = checkpointed(pairs.where(estimated_percent(F.col("u_signature"), F.col("v_signature")) >= percent - MARGIN).select("u", "v"))
    used = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct().join(nodes.select("node", "doc_id", "text_key"), "node")
    used = broadcast_if_small(checkpointed(used))
    texts = docs.select("text", F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"))
    texts = texts.join(used, used["doc_id"].eqNullSafe(texts["_id"]) & (used["text_key"] == texts["_key"])).select("node", "text")

    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        of = lru_cache(64)(lambda text: shingle_hashes(text, width))
        return pd.Series([len(np.intersect1d(of(x), of(y), assume_unique=True)) for x, y in zip(a, b)], dtype="int64")

    both = pairs.join(texts.toDF("u", "u_text"), "u").join(texts.toDF("v", "v_text"), "v")
    return checkpointed(both.select("u", "v", F.pandas_udf(shared, "long")("u_text", "v_text").alias("shared")).distinct())


def able_to_link(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``nodes`` that can have a partner among them: not too many of their shingles are in no other of the ``sets``."""
    each = sets.select("node", F.explode("shingles").alias("shingle"))
    once = each.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
    lone = once.groupBy("node").agg(F.count(F.lit(1)).alias("lone"))
    return nodes.join(lone, "node", "left").where(F.coalesce("lone", F.lit(0)) * 100 <= (100 - percent) * F.col("n_shingles")).drop("lone")


def crowds(members: DataFrame, block_shingles: int) -> DataFrame:
    """The ``members`` (band, key, node, group, n_shingles) as cells to search: bands with the same members are one cell."""
    cell = members.groupBy("band", "key").agg(F.bit_xor(F.xxhash64("node")).alias("cell"))
    members = checkpointed(members.join(cell, ["band", "key"]).select("cell", "node", "group", "n_shingles").distinct())
    sizes = members.groupBy("cell", "group").agg(F.sum("n_shingles").alias("size"))
    whole = sizes.groupBy("cell").agg(F.sum("size").alias("all"), F.max("size").alias("most"), F.max_by("group", F.struct("size", "group")).alias("largest"))
    blocks, parts = F.ceil(F.col("all") / block_shingles), F.ceil((F.col("all") - F.col("most")) / block_shingles)
    whole = whole.where("all > most").select("cell", "largest", blocks.alias("blocks"), parts.alias("parts"))
    asking = F.col("group") != F.col("largest")
    return members.join(whole, "cell").select("cell", "node", "group", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"), "parts", asking.alias("asking"))


def links(docs: DataFrame, nodes: DataFrame, width: int, percent: int, block_shingles: int) -> DataFrame:
    """Edges (u, v) that connect all nodes (node, doc_id, text_key, n_shingles, signature) of at least ``percent`` similarity."""
    bands = nodes.select("node", F.posexplode("signature").alias("band", "key"))
    sizes = bands.groupBy("band", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    bands = checkpointed(bands.join(sizes, ["band", "key"]))
    # The pivot of a band is its member that meets the most others; ties go to the smaller node.
    met = bands.groupBy("node").agg(F.struct(F.sum("members").alias("met"), (-F.col("node")).alias("minus")).alias("rank"))
    ranked = bands.join(met, "node")
    best = ranked.groupBy("band", "key").agg(F.max("rank").alias("best"))
    pivots = ranked.select("band", "key", "node").join(best, ["band", "key"]).groupBy("node").agg((-F.max("best")["minus"]).alias("pivot"))
    pivots = checkpointed(pivots)
    first = confirmed(docs, nodes, pivots.where("node != pivot").select(F.col("node").alias("u"), F.col("pivot").alias("v")), width, percent)
    counts = nodes.select("node", "n_shingles")
    sized = first.join(counts.toDF("u", "n_u"), "u").join(counts.toDF("v", "n_v"), "v")
    similar = 100 * F.col("shared") >= percent * (F.col("n_u") + F.col("n_v") - F.col("shared"))
    edges = checkpointed(sized.where(similar).select("u", "v"))
    groups = components(edges)

    # What is left: bands whose members are in several groups, except for a pivot and the only one it meets there.
    state = checkpointed(pivots.join(groups.toDF("node", "group"), "node", "left").withColumn("group", F.coalesce("group", "node")))
    open_ = bands.join(state, "node")
    one = F.struct("node", "pivot")
    ends = open_.groupBy("band", "key", "members").agg(F.min("group").alias("a"), F.max("group").alias("b"), F.min(one).alias("u"), F.max(one).alias("v"))
    ends = ends.where("a != b AND NOT (members = 2 AND (u.pivot = v.node OR v.pivot = u.node))").select("band", "key")
    open_ = checkpointed(open_.join(ends, ["band", "key"]).select("band", "key", "node", "group"))
    left = checkpointed(open_.select("node").distinct().join(nodes.select("node", "doc_id", "text_key", "n_shingles"), "node"))
    sets = checkpointed(whole_sets(docs, left.drop("n_shingles"), width).dropDuplicates(["node"]))
    able = able_to_link(left.select("node", "n_shingles"), sets, percent)
    placed = checkpointed(crowds(open_.join(able, "node"), block_shingles))
    second = links_across_blocks(placed.join(sets, "node"), percent, own_block=True)
    return groups.unionAll(second.select("u", "v"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per document: doc_id, text_key, n_shingles, component_id (smallest doc_id of its group) and kept."""
    with small_text_batches(docs.sparkSession):
        sets = checkpointed(text_sets(docs, width))
        first = F.min(F.struct("doc_id", "row", "text_key"))
        classes = sets.where("n_shingles > 0").groupBy("digest").agg(first.alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        nodes = checkpointed(classes.select("digest", F.col("first.row").alias("node"), "first.doc_id", "first.text_key", "n_shingles", "signature"))
        groups = components(links(docs, nodes, width, percent, block_shingles)).toDF("node", "group")
    nodes = nodes.select("digest", "node", "doc_id").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    nodes = checkpointed(nodes)
    smallest = nodes.groupBy("group").agg(F.min(F.struct("doc_id", F.col("node").alias("row"))).alias("keeps"))
    keeps = nodes.join(smallest, "group").select("digest", "keeps")
    out = sets.select("row", "doc_id", "text_key", "n_shingles", "digest").join(keeps, "digest", "left")
    return out.select("doc_id", "text_key", "n_shingles", F.when(F.col("keeps").isNull(), F.col("doc_id")).otherwise(F.col("keeps.doc_id")).alias("component_id"),
                      F.coalesce(F.col("keeps.row") == F.col("row"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each group of near duplicates; rows with equal doc_id and text are one document."""
    keys = {"_text": F.col("text_key"), "_row": F.xxhash64("doc_id", "text_key")}
    kept = near_duplicates(docs, width, percent).where("kept").select(*[c.alias(name) for name, c in keys.items()])
    keyed = docs.withColumn("_text", F.xxhash64("text")).withColumn("_row", F.xxhash64("doc_id", "_text"))
    # Both steps use the same keys, so texts are moved once.
    return keyed.join(kept, [*keys], "left_semi").dropDuplicates([*keys]).drop(*keys)
