"""Text and table helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignwatch.session import work_dir

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
LANES_BITS = 10
TEXT_BATCH_BYTES = 4_000_000


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased and nothing else; pure ASCII text takes Spark's fast path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df`` computed once and kept in the shared checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def small_text_batches(spark: SparkSession, most: int = TEXT_BATCH_BYTES) -> Iterator[None]:
    """Python workers of jobs run meanwhile get texts in batches of about ``most`` bytes; else only the number of rows is bounded."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast hint for a checkpointed table of narrow rows, only when it has at most ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def first_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` different rows with the smallest ``key``, an evenly spread 64-bit hash.

    Rows well above the expected cut are left out before sorting, so what the
    tasks send grows with ``most`` and not with their number.
    """
    total = rows.count()
    if total > 4 * most:
        rows = rows.where(F.col(key) < int(2**64 * (4 * most / total)) - 2**63)
    return rows.distinct().orderBy(key, *[c for c in rows.columns if c != key]).limit(most)


def same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Null-safe equality of the key columns of two tables."""
    out = F.lit(True)
    for k in keys:
        out = out & left[k].eqNullSafe(right[k])
    return out


def running_total(df: DataFrame, group: list[str], key: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one in its group, in order of ``key``, ``order``.

    ``key`` is an evenly spread 64-bit column, such as a hash.  Its top bits
    cut each group into lanes that are summed apart and then offset by the
    lanes before them, so a group of any size is spread over many tasks.
    ``df`` is read twice and should be checkpointed.  Groups may be null.
    """
    lane = F.shiftright(F.col(key), 64 - LANES_BITS)
    df = df.withColumns({"_lane": lane, "_value": value.cast("long")})
    by = Window.partitionBy(*group).orderBy("_lane") if group else Window.partitionBy(F.lit(0)).orderBy("_lane")
    lanes = df.groupBy(*group, "_lane").agg(F.sum("_value").alias("_sum"))
    lanes = lanes.withColumn("_before", F.sum("_sum").over(by) - F.col("_sum"))
    lanes = lanes.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_lane").alias("_l"), "_before")
    on = df["_lane"] == lanes["_l"]
    for i, c in enumerate(group):
        on = on & df[c].eqNullSafe(lanes[f"_g{i}"])
    within = Window.partitionBy(*group, "_lane").orderBy(key, *order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.join(lanes, on).withColumn(name, F.col("_before") + F.sum("_value").over(within) - F.col("_value"))
    return out.drop("_lane", "_value", "_l", "_before", *[f"_g{i}" for i in range(len(group))])
