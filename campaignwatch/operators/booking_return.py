"""Booked appointments and their revenue, traced back to the ad campaigns that paid for them.

Bookings name an acquisition channel, not a campaign.  A day's bookings of a
channel are spread over that day's web campaigns of the channel by sessions,
and what a web campaign gets is spread over the ad rows that map to it by
clicks.  Every part is summed to day grain before it is joined, and what finds
no session or no ad row is kept as the client's unattributed part, so nothing
is lost on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.functions import money

DAY = ["client_id", "source_date"]


def _total(c: str):
    return F.sum(F.coalesce(money(c), F.lit(0))).cast("double")


def booked_by_web_campaign(bookings: DataFrame, feed: DataFrame) -> DataFrame:
    """Bookings and revenue per client, day and lower-cased web campaign (NULL: no session on the channel that day)."""
    booked = bookings.groupBy(*DAY, F.col("acquisition_channel").alias("channel")).agg(
        F.sum(F.coalesce("appointments_booked", F.lit(0))).cast("double").alias("bookings"), _total("booking_revenue").alias("booking_revenue")
    )
    channel = F.concat("source", F.lit(" / "), "medium")
    web = feed.groupBy(*DAY, channel.alias("channel"), F.lower("campaign").alias("web_campaign")).agg(F.sum("sessions").alias("sessions"))
    share = F.col("sessions") / F.sum("sessions").over(Window.partitionBy(*DAY, "channel"))
    shares = web.where("sessions > 0").select(*DAY, "channel", "web_campaign", share.alias("share"))
    part = F.coalesce("share", F.lit(1.0))
    return booked.join(shares, [*DAY, "channel"], "left").groupBy(*DAY, "web_campaign").agg(
        F.sum(F.col("bookings") * part).alias("bookings"), F.sum(F.col("booking_revenue") * part).alias("booking_revenue")
    )


def campaign_booking_return(ads: DataFrame, bookings: DataFrame, feed: DataFrame, clients: DataFrame) -> DataFrame:
    """Spend, bookings and booking revenue per client, platform and ad campaign.

    One more row per client, without platform and campaign, holds what no
    campaign can claim.  Only ``clients`` are kept; each of them has that row,
    also when nothing is left over.  Missing figures count as 0.
    """
    ads, bookings, feed = (df.join(clients, "client_id", "left_semi") for df in (ads, bookings, feed))
    groups = ads.groupBy(*DAY, F.lower("matched_ga4_campaign").alias("web_campaign"), "platform", "campaign_name").agg(
        F.sum(F.coalesce("clicks", F.lit(0))).alias("clicks"), F.count(F.lit(1)).alias("ad_rows")
    )
    same = Window.partitionBy(*DAY, "web_campaign")
    clicks = F.sum("clicks").over(same)
    share = F.when(clicks > 0, F.col("clicks") / clicks).otherwise(F.col("ad_rows") / F.sum("ad_rows").over(same))
    claims = groups.where("web_campaign IS NOT NULL").select(*DAY, "web_campaign", "platform", "campaign_name", share.alias("share"), F.lit(True).alias("claimed"))

    part, none = F.coalesce("share", F.lit(1.0)), F.lit(0.0)
    names = ["client_id", "platform", "campaign_name"]
    gained = booked_by_web_campaign(bookings, feed).join(claims, [*DAY, "web_campaign"], "left").select(
        *names, F.coalesce("claimed", F.lit(False)).alias("claimed"), F.lit(0).cast("decimal(18,6)").alias("spend"),
        (F.col("bookings") * part).alias("bookings"), (F.col("booking_revenue") * part).alias("booking_revenue"),
    )
    spent = ads.select(*names, F.lit(True).alias("claimed"), F.coalesce(money("spend"), F.lit(0)).cast("decimal(18,6)").alias("spend"), none.alias("bookings"), none.alias("booking_revenue"))
    text = F.lit(None).cast("string")
    rest = clients.select("client_id", text.alias("platform"), text.alias("campaign_name"), F.lit(False).alias("claimed"),
                          F.lit(0).cast("decimal(18,6)").alias("spend"), none.alias("bookings"), none.alias("booking_revenue"))
    out = gained.unionByName(spent).unionByName(rest).groupBy(*names, "claimed").agg(
        F.sum("spend").cast("double").alias("spend"), F.sum("bookings").alias("bookings"), F.sum("booking_revenue").alias("booking_revenue")
    )
    return out.select(
        *names, "spend", "bookings", "booking_revenue",
        F.when(F.col("claimed"), F.try_divide("spend", "bookings")).alias("cost_per_booking"),
        F.try_divide("booking_revenue", "spend").alias("revenue_per_spend_dollar"),
    )
