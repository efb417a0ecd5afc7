"""Unique web users over any span of days, from one stored summary per client and day.

Daily user counts cannot be added up, as a user may come on several days.  A
summary is a HyperLogLog sketch of the day's users; summaries of several days
merge into one that counts every user once, without the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignwatch.operators import web as W
from campaignwatch.sources.tables import scan_event_shards

WINDOWS = (1, 7, 28)
# Estimates are off by about 0.8 percent; summaries of few users list them.
LG_SIZE = 14


def user_summaries(events: DataFrame, start=None, end=None) -> DataFrame:
    """(client_id, source_date, users): a sketch of the users of each client and day."""
    days = scan_event_shards(events.select("client_id", "event_date", "user_pseudo_id"), start, end)
    day = F.to_date("event_date", "yyyyMMdd").alias("source_date")
    return days.groupBy("client_id", day).agg(F.hll_sketch_agg("user_pseudo_id", LG_SIZE).alias("users"))


def merged_summaries(*summaries: DataFrame) -> DataFrame:
    """Summaries of the same client and day made one; merging a summary twice changes nothing."""
    rows = summaries[0]
    for more in summaries[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("client_id", "source_date").agg(F.hll_union_agg("users").alias("users"))


def window_unique_users(summaries: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Per client and calendar day from its first to its last: the users of the 1, 7, ... days that end on it.

    Each day's summary is sent to the days whose windows hold it, so the work
    grows with the calendar and not with traffic.
    """
    spans = summaries.groupBy("client_id").agg(F.min("source_date").alias("first"), F.max("source_date").alias("last"))
    calendar = spans.select("client_id", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("age"), F.lit(None).cast("binary").alias("users"))
    reach = summaries.join(spans.select("client_id", "last"), "client_id").select("client_id", "source_date", "last", "users", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1))).alias("age"))
    reach = reach.withColumn("day", F.date_add("source_date", F.col("age"))).where("day <= last").select("client_id", "day", "age", "users")
    users = lambda n: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))), F.lit(0)).alias(f"users_{n}d")
    return calendar.unionByName(reach).groupBy("client_id", F.col("day").alias("source_date")).agg(*[users(n) for n in windows])
