"""Web traffic by landing day and by session tags, and figures as first reported.

The daily web feed credits a device's first-ever source and counts every row
that has landed by now.  These rollups show the same traffic by the day it
landed and by the campaign tags of each session, and how far a day's headline
figures moved after the nightly run that first reported them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignwatch.functions import event_param, money, round_money, utc_day
from campaignwatch.operators import web as W
from campaignwatch.sources.tables import scan_event_shards

REPORT_HOUR = 7
TAGS = {"source": W.DIRECT, "medium": W.NO_MEDIUM, "campaign": W.NOT_SET}


def web_daily_by_landing_day(events: DataFrame, start=W.DEFAULT_START, end=W.DEFAULT_END) -> DataFrame:
    """The daily web feed split by the UTC day its events landed.

    A session or user whose events landed on several days counts on each.
    """
    flat = W.normalize_events(scan_event_shards(events, start, end), utc_day("ingested_at").alias("landing_date"))
    feed = W.web_daily_from_flat(flat, [*W.FEED_KEYS, "landing_date"])
    lag = F.datediff("landing_date", "source_date").cast("bigint").alias("lag_days")
    return feed.select(*W.FEED_KEYS, "landing_date", lag, "sessions", "users", "new_users", "engaged_sessions", "purchases", "purchase_revenue")


def url_tag(url: Column | str, name: str) -> Column:
    """The first value of ``utm_<name>`` in the URL's query, as written; empty if absent."""
    return F.regexp_extract(url, rf"^[^?#]*\?(?:[^#]*?&)??utm_{name}=([^&#]*)", 1)


def decoded(value: Column) -> Column:
    """Percent-decoded text with '+' as space; text that is not valid keeps its percent signs."""
    return F.coalesce(F.try_url_decode(value), F.translate(value, "+", " "))


def tagged_sessions(events: DataFrame, start=W.DEFAULT_START, end=W.DEFAULT_END) -> DataFrame:
    """One row per session: client_id, user_pseudo_id, session, its first day and event time, campaign tags, purchases and revenue.

    A session has the tags of its earliest tagged page; among equal times the
    smallest URL wins.  Events without a session id are left out.
    """
    url = event_param("event_params", "page_location", "string_value")
    flat = scan_event_shards(events, start, end).select(
        "client_id", "user_pseudo_id", "event_date", "event_ts", "event_name", url.alias("url"),
        event_param("event_params", "ga_session_id", "int_value").alias("session"),
        money(F.col("ecommerce")["purchase_revenue_in_usd"]).alias("revenue"),
    ).where("session IS NOT NULL")
    tagged = F.concat(*[url_tag("url", t) for t in TAGS]) != ""
    sessions = flat.groupBy("client_id", "user_pseudo_id", "session").agg(
        F.to_date(F.min("event_date"), "yyyyMMdd").alias("source_date"),
        F.min("event_ts").alias("started_at"),
        F.min(F.when(tagged, F.struct("event_ts", "url")))["url"].alias("url"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
    )
    tags = [F.coalesce(F.nullif(decoded(url_tag("url", t)), F.lit("")), F.lit(missing)).alias(t) for t, missing in TAGS.items()]
    return sessions.select("client_id", "user_pseudo_id", "session", "source_date", "started_at", *tags, "purchases", "revenue")


def session_campaign_daily(events: DataFrame, start=W.DEFAULT_START, end=W.DEFAULT_END) -> DataFrame:
    """Sessions, purchases and revenue per client, first day of the session and its campaign tags."""
    return tagged_sessions(events, start, end).groupBy("client_id", "source_date", *TAGS).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("purchases").alias("purchases"), round_money(F.sum("revenue")).alias("purchase_revenue"))


def _landed_first(landed: str) -> Column:
    """Whether a row landed before the run on the morning after its day."""
    report = (F.unix_date(F.date_add("source_date", 1)).cast("bigint") * 24 + REPORT_HOUR) * 3_600_000_000
    return F.coalesce(F.unix_micros(landed) < report, F.lit(False))


def _first_and_final(df: DataFrame, measures: dict[str, Column], early: Column) -> DataFrame:
    """(client_id, source_date, metric, first, final): each measure summed over early rows and over all."""
    sums = []
    for name, value in measures.items():
        exact = value.cast("decimal(28,6)")
        sums.append(F.struct(F.lit(name).alias("metric"), F.sum(F.when(early, exact)).alias("first"), F.sum(exact).alias("final")))
    days = df.groupBy("client_id", "source_date").agg(F.array(*sums).alias("metrics"))
    return days.select("client_id", "source_date", F.inline("metrics"))


def first_report_restatement(events: DataFrame, ads: DataFrame, bookings: DataFrame, start=W.DEFAULT_START, end=W.DEFAULT_END) -> DataFrame:
    """Per client, day and metric: the value first reported, the value now and the change.

    Events are read once: sessions are reduced with their early and late parts side by side.
    """
    flat = W.normalize_events(scan_event_shards(events, start, end), F.col("ingested_at"))
    early, purchase, revenue = _landed_first("ingested_at"), F.col("event_name") == "purchase", money("purchase_revenue")
    sessions = flat.groupBy(*W.FEED_KEYS, "user_pseudo_id", "ga_session_id").agg(
        F.bool_or(early).alias("early"),
        F.count_if(purchase).alias("purchases"), F.count_if(purchase & early).alias("early_purchases"),
        F.sum(revenue).alias("revenue"), F.sum(F.when(early, revenue)).alias("early_revenue"))
    # Revenue is rounded per feed row first, as in the feed.
    cents = lambda name: F.round(F.coalesce(F.sum(name), F.lit(0)), 2)
    feed = sessions.groupBy(*W.FEED_KEYS).agg(
        F.struct(F.count("ga_session_id").alias("ga4_sessions"), F.sum("purchases").alias("ga4_purchases"), cents("revenue").alias("ga4_revenue")).alias("final"),
        F.struct(F.count_if(F.col("early") & F.col("ga_session_id").isNotNull()).alias("ga4_sessions"), F.sum("early_purchases").alias("ga4_purchases"),
                 cents("early_revenue").alias("ga4_revenue")).alias("first"),
        F.bool_or("early").alias("early"))
    web = feed.groupBy("client_id", "source_date").agg(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.sum(F.when(F.col("early"), F.col("first")[m])).cast("decimal(38,6)").alias("first"),
                 F.sum(F.col("final")[m]).cast("decimal(38,6)").alias("final"))
        for m in ("ga4_sessions", "ga4_purchases", "ga4_revenue")]).alias("metrics"))
    landed = _landed_first("extracted_at")
    paid = _first_and_final(ads, {"spend": F.col("spend"), "platform_conversions": F.col("platform_reported_conversions")}, landed)
    booked = _first_and_final(bookings, {"appointments_booked": F.col("appointments_booked"), "booking_revenue": F.col("booking_revenue")}, landed)
    rows = web.select("client_id", "source_date", F.inline("metrics")).unionByName(paid).unionByName(booked)
    first, final = F.round("first", 2), F.round("final", 2)
    return rows.select("client_id", "source_date", "metric", first.cast("double").alias("first_value"), final.cast("double").alias("final_value"),
                       (F.coalesce(final, F.lit(0)) - F.coalesce(first, F.lit(0))).cast("double").alias("change"))


def booking_channel_match(channels: DataFrame, bookings: DataFrame, clients: DataFrame) -> DataFrame:
    """Web sessions and bookings of the same 'source / medium' channel per day, for ``clients`` with both feeds.

    Channels pair on their exact text.  Both sides are stacked and grouped
    once; bookings without a channel are a row of their own.
    """
    counts = ["appointments_booked", "appointments_completed", "no_shows"]
    web = channels.select("client_id", "source_date", "channel", "sessions", F.lit(True).alias("web"))
    booked = bookings.select("client_id", "source_date", F.col("acquisition_channel").alias("channel"), *counts,
                             money("booking_revenue").alias("revenue"), F.lit(True).alias("booked"))
    rows = web.unionByName(booked, allowMissingColumns=True).join(clients, "client_id", "left_semi")
    out = rows.groupBy("client_id", "source_date", "channel").agg(
        F.when(F.count("web") == 0, "bookings_only").when(F.count("booked") == 0, "web_only").otherwise("both").alias("match_status"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sessions", *counts)], F.sum("revenue").alias("revenue"))
    revenue = F.when(F.col("match_status") == "web_only", 0.0).otherwise(round_money("revenue"))
    return out.select("client_id", "source_date", "channel", "match_status", "sessions", *counts, revenue.alias("booking_revenue"))
