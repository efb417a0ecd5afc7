"""Finding benchmark passages in training text with a positional inverted index.

The index holds a posting (term, document, position) for every training word
that occurs in the benchmark.  Each benchmark window of ten words is looked up
by its two rarest terms: their postings, moved back by the terms' offsets in
the item, must meet in one place.  Where they do, the whole window is compared
with the words of the document.

Postings are stored in the order of the documents, so building the index moves
no text between machines, and a frequent term is spread over all files.

Defined results: null or empty text has no words; an item of fewer than ten
words is one window; items without words or without item_id report nothing of
their own; repeated rows get equal results; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.llm.common import broadcast_if_small, checkpointed, lower_ascii, same
from campaignwatch.session import fresh_dir

TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same words before lower-casing.
TERM_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
DOCUMENT = ["doc_id", "text_key"]


def terms(text: Column) -> Column:
    """Lower-cased words of letters, digits and all characters beyond ASCII."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0))


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Stored postings (term_id, doc_id, text_key, position) of the words in ``vocabulary`` (term, term_id)."""
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(terms(F.col("text"))).alias("position", "term"))
    path = fresh_dir(docs.sparkSession, "postings")
    words.join(broadcast_if_small(vocabulary), "term").select("term_id", *DOCUMENT, "position").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item, item_id, start, words) of each run of ``window`` words in each item; ``item`` tells rows apart."""
    items = benchmark.select("item_id", terms(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("item", F.xxhash64("item_id", "words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    items = items.select("item", "item_id", "words", F.explode(starts).alias("start"))
    return items.select("item", "item_id", "start", F.slice("words", F.col("start") + 1, F.lit(window)).alias("words")).distinct()


def anchors(windows: DataFrame, index: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(item, term_id, offset, needed): the two rarest places of every window, by postings in ``index``."""
    counts = index.groupBy("term_id").count().withColumnRenamed("count", "postings")
    places = windows.select("item", "start", F.size("words").alias("n"), F.posexplode("words").alias("i", "term"))
    places = places.join(vocabulary, "term").join(counts, "term_id", "left")
    rarest = Window.partitionBy("item", "start").orderBy(F.coalesce("postings", F.lit(0)), "i")
    places = places.withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
    return places.select("item", "term_id", (F.col("start") + F.col("i")).alias("offset"), F.least("n", F.lit(2)).alias("needed")).distinct()


def aligned(index: DataFrame, places: DataFrame) -> DataFrame:
    """Postings of the anchor terms with ``origin``: where the item would begin in the document."""
    hits = index.join(broadcast_if_small(places), "term_id")
    return hits.select(*DOCUMENT, "item", "needed", "offset", (F.col("position") - F.col("offset")).alias("origin"))


def phrase_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_key, item_id, position, words) of every occurrence of a benchmark window."""
    windows = checkpointed(benchmark_windows(benchmark, window))
    vocabulary = checkpointed(windows.select(F.explode("words").alias("term")).distinct().withColumn("term_id", F.monotonically_increasing_id()))
    index = build_index(docs, vocabulary)
    places = checkpointed(anchors(windows, index, vocabulary))
    both = aligned(index, places).groupBy(*DOCUMENT, "item", "origin", "needed").agg(F.bit_or(F.expr("shiftleft(1L, offset % 64)")).alias("met"))
    found = checkpointed(both.where(F.bit_count("met") >= F.col("needed")).select(*DOCUMENT, "item", "origin").distinct())
    return confirmed(docs, found, windows)


def confirmed(docs: DataFrame, found: DataFrame, windows: DataFrame) -> DataFrame:
    """The windows of each aligned item that the document holds word for word."""
    near = found.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("item", "origin")).alias("found"))
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), "text")
    # Only texts with something found are moved, as long as their keys are few enough to send to all.
    keys = broadcast_if_small(checkpointed(found.select(*DOCUMENT).distinct()))
    texts = texts.join(keys, keys["doc_id"].eqNullSafe(texts["_id"]) & (keys["text_key"] == texts["_key"]), "left_semi")
    texts = texts.join(near, near["doc_id"].eqNullSafe(texts["_id"]) & (near["text_key"] == texts["_key"]))
    texts = texts.dropDuplicates(DOCUMENT).select(*DOCUMENT, terms(F.col("text")).alias("doc_words"), F.explode("found").alias("at"))
    per_item = windows.groupBy("item").agg(F.first("item_id").alias("item_id"), F.collect_list(F.struct("start", "words")).alias("windows"))
    there = lambda w: F.when(F.col("at.origin") + w["start"] >= 0,
                             F.slice("doc_words", F.col("at.origin") + w["start"] + 1, F.size(w["words"])) == w["words"])
    held = texts.join(per_item, F.col("at.item") == F.col("item"))
    held = held.select(*DOCUMENT, "item_id", "at.origin", F.explode(F.filter("windows", there)).alias("w"))
    return held.select(*DOCUMENT, "item_id", (F.col("origin") + F.col("w.start")).alias("position"), F.size("w.words").alias("words"))


def proximity_matches(docs: DataFrame, benchmark: DataFrame, slack: int, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_key, item_id, position): places where two rare terms of an item stand as far apart as in
    the item, give or take ``slack`` words.  Finds passages with words added, dropped or changed."""
    windows = checkpointed(benchmark_windows(benchmark, window))
    vocabulary = checkpointed(windows.select(F.explode("words").alias("term")).distinct().withColumn("term_id", F.monotonically_increasing_id()))
    index = build_index(docs, vocabulary)
    hits = aligned(index, checkpointed(anchors(windows, index, vocabulary)))
    order = Window.partitionBy(*DOCUMENT, "item").orderBy("origin", "offset")
    moved = F.col("origin") - F.lag("origin").over(order)
    near = hits.withColumn("near", (F.lag("offset").over(order) != F.col("offset")) & (moved <= slack)).where("near OR needed = 1")
    items = windows.select("item", "item_id").distinct()
    return near.join(items, "item").select(*DOCUMENT, "item_id", F.greatest(F.lit(0), "origin").alias("position")).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside a benchmark window) and items, the sorted item_ids found."""
    hits = checkpointed(phrase_matches(docs, benchmark, window))
    words = hits.select(*DOCUMENT, F.explode(F.sequence("position", F.col("position") + F.col("words") - 1)).alias("word"))
    words = words.distinct().groupBy(*DOCUMENT).agg(F.count(F.lit(1)).alias("n_hit"))
    items = hits.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = words.join(items, same(words, items, DOCUMENT)).select(words["doc_id"].alias("_id"), words["text_key"].alias("_key"), "n_hit", "items")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TERM_ANY_CASE)).cast("long").alias("n_words"))
    out = rows.join(found, rows["doc_id"].eqNullSafe(found["_id"]) & (rows["text_key"] == found["_key"]), "left")
    return out.select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window."""
    bad = phrase_matches(docs, benchmark, window).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"]) == bad["_key"]), "left_anti")
