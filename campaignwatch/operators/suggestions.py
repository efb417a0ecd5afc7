"""Web campaigns to map to ad campaigns that have no match, by the similarity of their names.

Names are compared by the three-character pieces of their slugs.  A web
campaign is only compared with ad campaigns that share one of its rarer pieces:
when at least half of the pieces have to occur, one of any half and one more does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.functions import slug

PIECE = 3
MIN_SCORE = 0.5
SUGGESTIONS = 3


def pieces(name: Column) -> Column:
    """The different three-character substrings of a slug."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - PIECE + 1, F.lit(1)))
    return F.when(F.length(name) >= PIECE, F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(PIECE))))).otherwise(F.array().cast("array<string>"))


def campaign_match_suggestions(ads: DataFrame, web_campaigns: DataFrame, most: int = SUGGESTIONS, min_score: float = MIN_SCORE) -> DataFrame:
    """Per unmatched ad campaign its most similar web campaigns, best first; ``web_campaigns`` has ga4_sessions per client, day and campaign."""
    web = web_campaigns.groupBy("client_id", "campaign").agg(F.sum("ga4_sessions").alias("sessions"))
    known = web.select("client_id", F.lower("campaign").alias("key")).distinct()
    named = ads.select("client_id", "platform", "campaign_name", F.lower("matched_ga4_campaign").alias("key")).distinct()
    matched = named.join(known.withColumn("known", F.lit(True)), ["client_id", "key"], "left")
    open_ads = matched.groupBy("client_id", "platform", "campaign_name").agg(F.count("known").alias("known")).where("known = 0").drop("known")
    open_ads = open_ads.withColumn("ad_pieces", pieces(slug("campaign_name")))

    real = web.where(~F.col("campaign").rlike(r"^\(.*\)$")).withColumn("slug", slug("campaign")).where(F.length("slug") >= PIECE)
    best = F.min_by("campaign", F.struct(-F.col("sessions"), F.col("campaign")))
    real = real.groupBy("client_id", "slug").agg(best.alias("suggested_campaign")).withColumn("pieces", pieces(F.col("slug")))

    held = open_ads.select("client_id", "platform", "campaign_name", F.explode("ad_pieces").alias("piece"))
    counts = held.groupBy("client_id", "piece").agg(F.count(F.lit(1)).alias("holders"))
    rare = Window.partitionBy("client_id", "slug")
    each = real.select("client_id", "slug", F.size("pieces").alias("n"), F.explode("pieces").alias("piece")).join(counts, ["client_id", "piece"], "left")
    each = each.withColumn("rank", F.row_number().over(rare.orderBy(F.coalesce("holders", F.lit(0)), "piece")))
    each = each.where((F.col("rank") <= F.col("n") - F.ceil(F.col("n") * min_score) + 1) & F.col("holders").isNotNull())
    pairs = each.join(held, ["client_id", "piece"]).select("client_id", "platform", "campaign_name", "slug").distinct()
    scored = pairs.join(open_ads, ["client_id", "platform", "campaign_name"]).join(real, ["client_id", "slug"])
    scored = scored.withColumn("score", F.size(F.array_intersect("pieces", "ad_pieces")) / F.size("pieces")).where(F.col("score") >= min_score)
    order = Window.partitionBy("client_id", "platform", "campaign_name").orderBy(F.desc("score"), "suggested_campaign")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return ranked.select("client_id", "platform", "campaign_name", "rank", "suggested_campaign", "score")
