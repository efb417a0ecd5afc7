"""Documents with similar shingle sets, by T-occurrence search over inverted lists.

Two sets that are similar enough share at least T shingles, so the partners of
a document are the ids that occur on T or more of the lists of its shingles.
The search merges the short lists with a heap and probes the few long ones by
binary search, only for ids that can still reach T.

Spark first narrows down where lists have to be searched:

* The smallest hashes of every set, about a quarter, are counted.  A set has no
  partner if hardly any of these are also in other sets; this leaves out nearly
  all originals.
* Of the rest, a set can leave out its T - 1 most common shingles and still meet
  every partner on one of the others.  Sets that meet there, directly or through
  others, form a cell, and partners are always in one cell.
* Large cells are cut into blocks.  Each block holds the cell's pivot, which
  meets the most others, so the parts of a large group find together; then only
  sets outside the largest group are searched for in the other blocks.

Within a search, ids that are already in the same group as the document are not
looked at, so a group of near copies takes few comparisons.

Defined results: text without words has an empty set and is linked with
nothing; fewer words than a shingle are one shingle; equal sets are linked; a
null doc_id counts as the smallest; an empty table gives an empty result; extra
columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import groupby
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.llm.common import broadcast_if_small, checkpointed
from campaignwatch.llm.graph import components
from campaignwatch.llm.shingles import shingle_hashes
from campaignwatch.session import fresh_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK_SHINGLES = 2**17
PART_ROWS = 512
# How much a probe costs against a step of the merge; sets how many lists count as long.
PROBE_COST = 0.01
# Shingles with more than this part of all postings are joined by broadcast, so there are at most as many as this number.
HEAVY = 100_000


def least_shared(n, percent: int):
    """T: the fewest shingles that a set of ``n`` shares with any partner."""
    return (percent * n + 99) // 100


def tenth(n: int) -> int:
    return max(1, n // 10) if n else 0


def shared_at_least(n: Column, percent: int) -> Column:
    """``least_shared`` as an expression."""
    return F.floor((percent * n + 99) / 100)


class InvertedLists:
    """For each shingle of some sets, the sorted positions of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        self.shingles, first = np.unique(flat[order], return_index=True)
        self.bounds = np.append(first, len(flat))
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]

    def of(self, shingles: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """The lists of ``shingles``, with only the ``wanted`` positions; empty ones are left out."""
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        lists = (self.owners[self.bounds[i]:self.bounds[i + 1]] for i in at[self.shingles[at] == shingles])
        return [x for owners in lists if len(x := owners[wanted[owners]])]


def occurring(lists: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids on at least ``least`` of the sorted ``lists``, and on how many each is."""
    if len(lists) < least:
        return np.zeros(0, int), np.zeros(0, int)
    lists = sorted(lists, key=len)
    probed = min(least - 1, int(least / (PROBE_COST * log2(len(lists[-1])) + 1)))
    merged = heapq.merge(*[x.tolist() for x in lists[:len(lists) - probed]])
    found = [(i, n) for i, run in groupby(merged) if (n := sum(1 for _ in run)) >= least - probed]
    ids, counts = np.array(found, int).reshape(-1, 2).T
    for left, owners in zip(range(probed, 0, -1), lists[len(lists) - probed:]):
        able = counts + left >= least
        ids, counts = ids[able], counts[able]
        if not len(ids):
            break
        at = np.minimum(np.searchsorted(owners, ids), len(owners) - 1)
        counts = counts + (owners[at] == ids)
    return ids[counts >= least], counts[counts >= least]


def search(nodes: np.ndarray, sets: list[np.ndarray], groups: np.ndarray, queries: list[int], indexed: np.ndarray, percent: int,
           every_link: bool) -> list[tuple[int, int, int]]:
    """(u, v, shared) of similar sets: ``queries`` against those marked in ``indexed`` that have not been a query yet.

    Unless ``every_link``, sets that are in one group by now are not compared, and the links only join groups.
    """
    lists, groups, indexed, links = InvertedLists(sets), groups.copy(), indexed.copy(), []
    for q in queries:
        indexed[q], n = False, len(sets[q])
        wanted = indexed & (100 * lists.sizes >= percent * n) & (percent * lists.sizes <= 100 * n)
        if not every_link:
            wanted &= groups != groups[q]
        if not wanted.any():
            continue
        for other, shared in zip(*occurring(lists.of(sets[q], wanted), least_shared(n, percent))):
            if 100 * shared >= percent * (n + len(sets[other]) - shared) and (every_link or groups[other] != groups[q]):
                links.append((int(nodes[q]), int(nodes[other]), int(shared)))
                groups[groups == groups[other]] = groups[q]
    return links


def list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrays of 64-bit hashes as one Arrow column."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that only their hashes are held."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(start, PART_ROWS)


def sampled_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """row, doc_id, text_key, n_shingles, digest of the set (null if empty), key (part of the digest) and the ``least`` hashes, stored as a table.

    Of two partners' common shingles, the ``k`` smallest are among the first
    ``n - T + k`` of both, for any ``k`` up to T; here ``k`` is a tenth of the set.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            sets = [shingle_hashes(text, width) for text in part["text"].to_pylist()]
            digests = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
            keys = [int.from_bytes((d or b"")[:6], "little") for d in digests]
            least = [s[:len(s) - least_shared(len(s), percent) + tenth(len(s))] for s in sets]
            yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], part["text_key"], pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(keys, pa.int64()), list_array(least)], [*part.schema.names[:3], "n_shingles", "digest", "key", "least"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, digest binary, key long, least array<long>"
    path = fresh_dir(docs.sparkSession, "shingles")
    rows.mapInArrow(measure, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def whole_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, shingles) of the ``nodes`` (node, doc_id, text_key), from their texts."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            yield pa.RecordBatch.from_arrays([part["node"], list_array([shingle_hashes(t, width) for t in part["text"].to_pylist()])], ["node", "shingles"])

    nodes = broadcast_if_small(nodes, 1_000_000)
    texts = docs.select("text", F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"))
    texts = texts.join(nodes, nodes["doc_id"].eqNullSafe(texts["_id"]) & (nodes["text_key"] == texts["_key"])).select("node", "text")
    return texts.mapInArrow(measure, "node long, shingles array<long>")


def with_company(sets: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The ``nodes`` of which enough of the least hashes are also in other sets."""
    shingle = F.explode("least").alias("shingle")
    each = sets.where("n_shingles > 0").select("key", shingle).withColumn("shingle", F.col("shingle").bitwiseAND(2**48 - 1))
    own = each.groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("last")).where("key = last")
    own = own.groupBy("key").agg(F.count(F.lit(1)).alias("own"))
    n, least = F.col("n_shingles"), shared_at_least(F.col("n_shingles"), percent)
    counted = n - least + F.greatest(F.lit(1), F.floor(n / 10))
    return nodes.join(own, "key", "left").where(counted - F.coalesce("own", F.lit(0)) >= F.greatest(F.lit(1), F.floor(least / 10))).drop("own", "key")


def meeting_places(members: DataFrame, percent: int) -> DataFrame:
    """(node, shingle, holders): the rarest shingles that each set shares, on one of which it meets each of its partners."""
    each = members.select("node", "n_shingles", F.explode("shingles").alias("shingle"))
    common = checkpointed(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"))
    limit = (common.agg(F.sum("holders")).first()[0] or 0) / HEAVY
    heavy = F.broadcast(common.where(F.col("holders") > limit))
    # No shingle of the second join has more than a small part of all rows.
    held = each.join(heavy, "shingle").unionByName(each.join(heavy, "shingle", "left_anti").join(common.where(F.col("holders") <= limit), "shingle"))
    of_node = Window.partitionBy("node")
    held = held.withColumns({"rank": F.row_number().over(of_node.orderBy("holders", "shingle")), "common": F.count(F.lit(1)).over(of_node)})
    # Partners share T shingles or more, so all but one of the T most common ones can be left out.
    return held.where(F.col("rank") <= F.col("common") - shared_at_least(F.col("n_shingles"), percent) + 1).select("node", "shingle", "holders")


def cells(members: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """The members that have anyone to meet: node, shingles, cell, its number of blocks, own block and whether the node is the cell's pivot."""
    places = checkpointed(meeting_places(members, percent))
    # Shingles are nodes of the graph too, below all others; the least one names the cell.
    shingle = -F.shiftrightunsigned("shingle", 2) - 1
    cell = components(places.select(F.col("node").alias("u"), shingle.alias("v"))).where("u >= 0").toDF("node", "cell")
    met = places.groupBy("node").agg(F.sum("holders").alias("met"))
    placed = checkpointed(members.select("node", "n_shingles").join(cell, "node").join(met, "node"))
    whole = placed.groupBy("cell").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"), F.count(F.lit(1)).alias("n"),
                                       F.max_by("node", F.struct("met", "node")).alias("pivot"))
    placed = placed.select("node", "cell").join(broadcast_if_small(checkpointed(whole.where("n > 1").drop("n"))), "cell")
    placed = broadcast_if_small(checkpointed(placed), 500_000)
    block = F.pmod(F.xxhash64("node"), "blocks")
    return members.join(placed, "node").select("node", "shingles", "cell", "blocks", block.alias("block"), (F.col("node") == F.col("pivot")).alias("pivot"))


def links_across_blocks(placed: DataFrame, percent: int, every_link: bool = False, own_block: bool = False) -> DataFrame:
    """(u, v, shared) between the sets marked as ``asking`` and similar ones in the other blocks of their cell, or in all of them with ``own_block``.

    ``placed`` has node, shingles, group so far, cell, its number of blocks, own block and the number of parts in which those who ask come.
    """
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    place = lambda block, part, asks: F.struct(block.alias("block"), part.alias("part"), F.lit(asks).alias("asks"))
    held = F.transform(upto("parts"), lambda part: place(F.col("block"), part, False))
    asked = F.transform(upto("blocks"), lambda block: place(block, F.pmod(F.xxhash64("node", F.lit(1)), "parts"), True))
    if not own_block:
        asked = F.filter(asked, lambda p: p["block"] != F.col("block"))
    places = F.explode(F.when(F.col("asking"), F.concat(held, asked)).otherwise(held)).alias("place")

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        found = search(rows["node"].to_numpy(), list(rows["shingles"]), rows["group"].to_numpy(), np.flatnonzero(asks).tolist(), ~asks, percent, every_link)
        return pd.DataFrame(found, columns=["u", "v", "shared"])

    rows = placed.select("cell", "node", "shingles", "group", places).select("cell", "place.*", "node", "shingles", "group")
    return rows.groupBy("cell", "block", "part").applyInPandas(across, "u long, v long, shared long")


def links(placed: DataFrame, percent: int, block_shingles: int, every_link: bool = False) -> DataFrame:
    """(u, v, shared) between similar sets, given with their places in ``cells``: all of them, or enough to join each group."""
    schema = "u long, v long, shared long"

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["pivot", "node"], ascending=[False, True])
        nodes, each = rows["node"].to_numpy(), range(len(rows))
        found = search(nodes, list(rows["shingles"]), np.array(each), list(each), np.ones(len(rows), bool), percent, every_link)
        return pd.DataFrame(found, columns=["u", "v", "shared"])

    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["cell", "block", "node", "shingles", "pivot"]
    pivots = placed.where("pivot AND blocks > 1").withColumn("own", F.col("block")).withColumn("block", everywhere).where("block != own")
    first = checkpointed(placed.select(*columns).unionByName(pivots.select(*columns)).groupBy("cell", "block").applyInPandas(within, schema))

    large = placed.where("blocks > 1")
    if large.isEmpty():
        return first
    groups = components(first.select("u", "v")).toDF("node", "group")
    large = large.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    sizes = large.groupBy("cell", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("cell").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    large = checkpointed(large.join(broadcast_if_small(checkpointed(largest)), "cell"))
    asking = F.lit(True) if every_link else F.col("group") != F.col("largest")
    # Those who ask come in parts of bounded size as well, and every block is there for each part.
    parts = large.where(asking).groupBy("cell").agg(F.ceil(F.sum(F.size("shingles")) / block_shingles).alias("parts"))
    large = large.join(broadcast_if_small(checkpointed(parts)), "cell").withColumn("asking", asking)
    return checkpointed(first.unionByName(links_across_blocks(large, percent, every_link)))


def _nodes(sets: DataFrame) -> DataFrame:
    """One row per distinct set: digest, key, node (the row of its smallest doc_id), doc_id, text_key and n_shingles."""
    first = F.min(F.struct("doc_id", "row", "text_key")).alias("first")
    classes = sets.where("n_shingles > 0").groupBy("digest").agg(first, F.first("key").alias("key"), F.first("n_shingles").alias("n_shingles"))
    return checkpointed(classes.select("digest", "key", F.col("first.row").alias("node"), "first.doc_id", "first.text_key", "n_shingles"))


def _links(docs: DataFrame, sets: DataFrame, nodes: DataFrame, width: int, percent: int, block_shingles: int, every_link: bool) -> DataFrame:
    known = checkpointed(with_company(sets, nodes, percent))
    members = checkpointed(whole_sets(docs, known, width).withColumn("n_shingles", F.size("shingles").cast("long")))
    return links(checkpointed(cells(members, percent, block_shingles)), percent, block_shingles, every_link)


def similar_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable over similar documents."""
    sets = sampled_sets(docs, width, percent)
    nodes = _nodes(sets)
    groups = components(_links(docs, sets, nodes, width, percent, block_shingles, False).select("u", "v")).toDF("node", "group")
    nodes = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    nodes = checkpointed(nodes.select("digest", "doc_id", "group"))
    smallest = nodes.groupBy("group").agg(F.min(F.struct("doc_id")).alias("least"))
    found = nodes.join(smallest, "group").select("digest", "least")
    out = sets.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"))


def similar_pairs(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(left_id, right_id, similarity) of every two different sets that are similar, each named by its smallest doc_id.

    Documents with equal sets are one here; ``similar_groups`` names all members.
    """
    sets = sampled_sets(docs, width, percent)
    nodes = _nodes(sets)
    found = _links(docs, sets, nodes, width, percent, block_shingles, True).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"), "shared").where("u < v").distinct()
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("doc_id").alias(f"{name}_id"), F.col("n_shingles").alias(f"n_{name}"))
    both = found.join(side("u"), "u").join(side("v"), "v")
    ids: Column = F.array_sort(F.array("u_id", "v_id"))
    return both.select(ids[0].alias("left_id"), ids[1].alias("right_id"), (F.col("shared") / (F.col("n_u") + F.col("n_v") - F.col("shared"))).alias("similarity"))
