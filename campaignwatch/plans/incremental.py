"""Keeping the web feed and the performance mart current without a full rebuild.

Distinct counts cannot be added up across loads (a device seen in both loads
would count twice), so an update never patches a row: it finds the days that
new rows touch, recomputes them for all clients from all of their rows, and
replaces exactly those partitions of the stored table (dynamic partition
overwrite).  Other days are not rewritten.  Tables are stored by day alone, so
folders grow with the calendar and not with the clients; on a usual night
nearly every client touches the same few days anyway.  Nothing is taken over
from the partitions being replaced, so a rerun after a stop gives the same table.

The touched set is one row per day, so the semi-join that selects the rows to
recompute is small on one side; if the events are stored in day shards, the
same join prunes the scan to the touched days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignwatch.operators import web as W
from campaignwatch.operators.audiences import merged_summaries, user_summaries
from campaignwatch.plans.build import Inputs, ReportingBuild
from campaignwatch.sources import schemas
from campaignwatch.sources.warehouse import Warehouse

FEED_PARTITIONS = ["source_date"]
MART_PARTITIONS = ["date"]


def touched_event_days(events: DataFrame) -> DataFrame:
    """The ``event_date`` days of some events, distinct."""
    return events.select("event_date").distinct()


def recompute_web_days(all_events: DataFrame, touched: DataFrame, start, end) -> DataFrame:
    """The web feed rows of the touched days, from every event of those days."""
    scope = all_events.join(touched, "event_date", "left_semi")
    return W.web_daily(scope, start, end)


def _feed_cols() -> list[str]:
    return ["client_id", *schemas.column_list(schemas.WEB_FEED)]


def read_feed(wh: Warehouse, path: str) -> DataFrame:
    df = wh.spark.read.parquet(path)
    return df.select(
        F.col("client_id"), F.col("source_date").cast("date").alias("source_date"),
        *[c for c in _feed_cols() if c not in ("client_id", "source_date")]
    )


def upsert_web_feed(wh: Warehouse, path: str, all_events: DataFrame, new_events: DataFrame, start, end) -> None:
    """Replace the feed partitions of the days that ``new_events`` touch."""
    rows = recompute_web_days(all_events, touched_event_days(new_events), start, end)
    wh.upsert_partitions(rows.select(*_feed_cols()), path, FEED_PARTITIONS)


def web_daily_incremental(spark: SparkSession, events: DataFrame, wh: Warehouse, cutoff, start=None, end=None) -> DataFrame:
    """Build the feed from events landed before ``cutoff``, then upsert the days later rows touch."""
    path = f"{wh.root}/web_daily"
    cut = F.lit(cutoff).cast("timestamp")
    first = events.where(F.col("ingested_at") < cut)
    wh.upsert_partitions(W.web_daily(first, start, end).select(*_feed_cols()), path, FEED_PARTITIONS)
    later = events.where(~(F.col("ingested_at") < cut))
    upsert_web_feed(wh, path, events, later, start, end)
    return read_feed(wh, path)


def daily_performance_incremental(
    spark: SparkSession, inputs: Inputs, wh: Warehouse, cutoff, start=None, end=None
) -> DataFrame:
    """The performance mart (shift off) built from rows landed before ``cutoff``,
    then updated for the days touched by later web or ad rows.

    With the shift off, a day's mart rows depend only on that day's
    ad groups and web campaigns, so the touched days are rebuilt whole from
    all of their web and ad rows and replace their stored partitions.
    """
    cut = F.lit(cutoff).cast("timestamp")
    mart_path = f"{wh.root}/daily_performance"
    cols = ["client_id", *schemas.column_list(schemas.DAILY_PERFORMANCE)]

    def build(web_events: DataFrame, ad_daily: DataFrame) -> DataFrame:
        b = ReportingBuild(
            Inputs(inputs.deployments, web_events, ad_daily, inputs.bookings), start=start, end=end, shift=False
        )
        return b.daily_performance.select(*cols)

    ev, ads = inputs.web_events, inputs.ad_daily
    wh.upsert_partitions(
        build(ev.where(F.col("ingested_at") < cut), ads.where(F.col("extracted_at") < cut)), mart_path, MART_PARTITIONS
    )
    new_web = ev.where(~(F.col("ingested_at") < cut)).select(F.to_date("event_date", "yyyyMMdd").alias("day"))
    new_ads = ads.where(~(F.col("extracted_at") < cut)).select(F.col("source_date").alias("day"))
    touched = new_web.unionByName(new_ads).distinct()
    ev_scope = ev.join(touched.select(F.date_format("day", "yyyyMMdd").alias("event_date")), "event_date", "left_semi")
    ad_scope = ads.join(touched.withColumnRenamed("day", "source_date"), "source_date", "left_semi")
    wh.upsert_partitions(build(ev_scope, ad_scope), mart_path, MART_PARTITIONS)
    df = spark.read.parquet(mart_path)
    return df.select(F.col("client_id"), F.col("date").cast("date").alias("date"), *[c for c in cols if c not in ("client_id", "date")])


def read_user_summaries(wh: Warehouse) -> DataFrame | None:
    """The stored summary of users per client and day, or None before the first update."""
    stored = wh.read(f"{wh.root}/user_summaries")
    return None if stored is None else stored.withColumn("source_date", F.col("source_date").cast("date"))


def update_user_summaries(wh: Warehouse, new_events: DataFrame) -> None:
    """Merge new or late events into the stored summaries; only their days are written, and no earlier event is read.

    Merging the same events again changes nothing, so an update can be repeated.
    """
    new = user_summaries(new_events)
    stored = read_user_summaries(wh)
    if stored is not None:
        new = merged_summaries(stored.join(new.select("source_date").distinct(), "source_date", "left_semi").select(*new.columns), new)
    wh.upsert_partitions(wh.stage(new, f"user-summaries-{uuid.uuid4().hex[:12]}"), f"{wh.root}/user_summaries", ["source_date"])
