"""The daily web feed and the web-side rollups built from it.

``web_daily`` is the only operator that touches event-sized data.  It uses
three algebraic aggregation steps instead of four exact distinct counts in
one aggregate (which Spark plans with an ``Expand`` that multiplies every
event row): per (group, device, session), then per (group, device), then per
group.  Each step combines map-side, so a hot group such as a large client's
``(direct) / (none) / (not set)`` traffic is reduced in every task before it
is shuffled, and no single task receives a whole hot group's events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.functions import event_param, money, round_money, stable_bucket
from campaignwatch.sources.tables import scan_event_shards

DEFAULT_START = dt.date(2026, 8, 1)
DEFAULT_END = dt.date(2026, 10, 31)

FEED_KEYS = ["client_id", "source_date", "source", "medium", "campaign"]

# Placeholders for empty acquisition fields.
DIRECT, NO_MEDIUM, NOT_SET = "(direct)", "(none)", "(not set)"


def _defaulted(c, placeholder: str):
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(placeholder))


def normalize_events(events: DataFrame, *more: Column) -> DataFrame:
    """One flat row per event: parsed day, defaulted acquisition, revenue, session id.

    Attribution is the device's first acquisition (``traffic_source``), not
    the session's.  A malformed ``event_date`` fails the query.  ``more`` are
    further columns to keep.
    """
    ts = F.col("traffic_source")
    return events.select(
        "client_id",
        F.to_date(F.col("event_date"), "yyyyMMdd").alias("source_date"),
        _defaulted(ts["source"], DIRECT).alias("source"),
        _defaulted(ts["medium"], NO_MEDIUM).alias("medium"),
        _defaulted(ts["name"], NOT_SET).alias("campaign"),
        "user_pseudo_id",
        "event_name",
        F.col("ecommerce")["purchase_revenue_in_usd"].alias("purchase_revenue"),
        event_param("event_params", "ga_session_id", "int_value").alias("ga_session_id"),
        *more,
    )


def event_param_value(events: DataFrame, key: str = "ga_session_number") -> DataFrame:
    """One named parameter of every event, as stored; no conversion between fields."""
    v = event_param("event_params", key)
    return events.select(
        "client_id",
        "user_pseudo_id",
        "event_ts",
        "event_name",
        v["string_value"].alias("string_value"),
        v["int_value"].alias("int_value"),
        v["double_value"].alias("double_value"),
    )


def session_rows(flat: DataFrame, keys: list[str]) -> DataFrame:
    """Purchases, revenue and kinds of events per group, device and session, which is all that the feed needs of the events."""
    name = F.col("event_name")
    return flat.groupBy(*keys, "user_pseudo_id", "ga_session_id").agg(
        F.count_if(name == "purchase").alias("purchases"),
        F.sum(money("purchase_revenue")).alias("revenue"),
        F.bool_or(name == "first_visit").alias("first_visit"),
        F.bool_or(name == "user_engagement").alias("engaged"),
    )


def merged_session_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``session_rows`` of all events, from those of its parts."""
    return rows.groupBy(*keys, "user_pseudo_id", "ga_session_id").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"), F.bool_or("first_visit").alias("first_visit"), F.bool_or("engaged").alias("engaged"))


def web_daily_from_flat(flat: DataFrame, keys: list[str] = FEED_KEYS) -> DataFrame:
    """Exact daily web feed from normalised events (see module notes)."""
    return web_daily_from_sessions(session_rows(flat, keys), keys)


def web_daily_from_sessions(sessions: DataFrame, keys: list[str] = FEED_KEYS) -> DataFrame:
    """Exact daily web feed from its ``session_rows``."""
    devices = sessions.groupBy(*keys, "user_pseudo_id").agg(
        F.count("ga_session_id").alias("sessions"),
        F.count_if(F.col("engaged") & F.col("ga_session_id").isNotNull()).alias("engaged_sessions"),
        F.bool_or("first_visit").alias("first_visit"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )
    return devices.groupBy(*keys).agg(
        F.sum("sessions").alias("sessions"),
        F.count(F.lit(1)).alias("users"),
        F.count_if("first_visit").alias("new_users"),
        F.sum("engaged_sessions").alias("engaged_sessions"),
        F.sum("purchases").alias("purchases"),
        round_money(F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(28,6)"))).alias("purchase_revenue"),
    )


def web_daily(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The daily web feed per client, day, source, medium and campaign."""
    flat = normalize_events(scan_event_shards(events, start, end))
    feed = web_daily_from_flat(flat)
    return feed.select(
        "client_id",
        "source_date",
        F.col("source_date").alias("date"),
        "source",
        "medium",
        "campaign",
        "sessions",
        "users",
        "new_users",
        "engaged_sessions",
        "purchases",
        "purchase_revenue",
    )


def web_daily_approx(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END, lg_size: int = 14) -> DataFrame:
    """The daily web feed with its distinct counts estimated by HyperLogLog sketches.

    One aggregation over the events with a sketch per count, group and task,
    instead of the exact three-step plan.  A sketch of ``2**lg_size`` registers
    lists the ids of small groups and is within a few percent on large ones.
    Purchases and revenue stay exact.
    """
    flat = normalize_events(scan_event_shards(events, start, end))
    name = F.col("event_name")
    session = F.concat(F.col("user_pseudo_id"), F.lit("\u0001"), F.col("ga_session_id").cast("string"))

    def distinct(ids) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(ids, lg_size)), F.lit(0))

    feed = flat.groupBy(*FEED_KEYS).agg(
        distinct(session).alias("sessions"),
        distinct(F.col("user_pseudo_id")).alias("users"),
        distinct(F.when(name == "first_visit", F.col("user_pseudo_id"))).alias("new_users"),
        distinct(F.when(name == "user_engagement", session)).alias("engaged_sessions"),
        F.count_if(name == "purchase").alias("purchases"),
        round_money(F.coalesce(F.sum(money("purchase_revenue")), F.lit(0).cast("decimal(28,6)"))).alias("purchase_revenue"),
    )
    return feed.select(
        "client_id", "source_date", F.col("source_date").alias("date"), "source", "medium", "campaign",
        "sessions", "users", "new_users", "engaged_sessions", "purchases", "purchase_revenue",
    )


def feed_days(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """(client_id, source_date) of every day the web feed will have rows for.

    Reads only the client and day columns, so the latest day per client is
    known without building the feed.
    """
    days = scan_event_shards(events.select("client_id", "event_date"), start, end)
    return days.select("client_id", F.to_date(F.col("event_date"), "yyyyMMdd").alias("source_date"))


def web_campaign_daily(feed: DataFrame) -> DataFrame:
    """Sessions, purchases and revenue per client, day and exact campaign text."""
    return feed.groupBy("client_id", "source_date", "campaign").agg(
        F.sum("sessions").alias("ga4_sessions"),
        F.sum("purchases").alias("ga4_purchases"),
        F.sum(money("purchase_revenue")).cast("double").alias("ga4_revenue"),
    )


def web_site_daily(feed: DataFrame) -> DataFrame:
    """Site-wide sessions, purchases and revenue (2 dp) per client and day."""
    return feed.groupBy("client_id", "source_date").agg(
        F.sum("sessions").alias("ga4_sessions"),
        F.sum("purchases").alias("ga4_purchases"),
        round_money(F.sum(money("purchase_revenue"))).alias("ga4_revenue"),
    )


def channel_sessions(feed: DataFrame) -> DataFrame:
    """Sessions per client, day and 'source / medium' channel, with the day total."""
    channel = F.concat(F.col("source"), F.lit(" / "), F.col("medium"))
    per_channel = feed.groupBy("client_id", "source_date", channel.alias("channel")).agg(
        F.sum("sessions").alias("sessions")
    )
    day = Window.partitionBy("client_id", "source_date")
    return per_channel.withColumn("day_sessions", F.sum("sessions").over(day))


def top_campaigns(feed: DataFrame, k: int = 6) -> DataFrame:
    """Per client, the k campaigns with the most purchases over the span.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so each task sends at most k rows per client.
    """
    totals = feed.groupBy("client_id", "campaign").agg(F.sum("purchases").alias("purchases"))
    order = Window.partitionBy("client_id").orderBy(F.col("purchases").desc(), F.col("campaign").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("client_id", "rank", "campaign", "purchases")


def stable_user_buckets(events: DataFrame, seed: int = 11, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """A repeatable bucket and unit value per distinct device of each client."""
    devices = events.select("client_id", "user_pseudo_id").distinct()
    bucket = stable_bucket([F.col("client_id"), F.col("user_pseudo_id")], seed)
    return devices.select(
        "client_id",
        "user_pseudo_id",
        bucket.alias("bucket"),
        (F.lit(float(lo)) + (bucket / F.lit(10000.0)) * F.lit(float(hi - lo))).alias("unit"),
    )
