"""The four reporting marts and the rollups they are built from.

Every mart aggregates before it joins: ad rows to (client, day, platform, ad
campaign, matched campaign) groups and web rows to (client, day, campaign)
groups, so the one equi-join runs on day-grain data.  Money is summed as an
exact decimal and rounded half away from zero; ratios use the values from
before zero-filling, so an unmatched ad group shows revenue 0 but ROAS NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignwatch.functions import money, round_half_away, round_money, safe_ratio
from campaignwatch.operators.periods import apply_shift, in_window

AD_GROUP = ["client_id", "source_date", "platform", "campaign_name", "matched_ga4_campaign"]


def ad_campaign_daily(ads: DataFrame) -> DataFrame:
    """Spend, delivery and conversions per client, day, platform, ad campaign and matched campaign.

    A NULL matched campaign is a group of its own; spend stays an exact
    decimal sum here (``ad_campaign_daily_table`` gives the double view).
    """
    return ads.groupBy(*AD_GROUP).agg(
        F.sum(money("spend")).alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("platform_reported_conversions").alias("platform_conversions"),
    )


def ad_campaign_daily_table(ads: DataFrame) -> DataFrame:
    g = ad_campaign_daily(ads)
    return g.select(
        "client_id",
        F.col("source_date").alias("date"),
        "platform",
        "campaign_name",
        "matched_ga4_campaign",
        F.col("spend").cast("double").alias("spend"),
        "clicks",
        "impressions",
        "platform_conversions",
    )


def web_campaign_groups(feed: DataFrame, fold_case: bool = False) -> DataFrame:
    """Web sessions, purchases and exact revenue per client, day and campaign.

    With ``fold_case`` the campaign is lower-cased before grouping, so case
    variants merge into one group; white space is kept either way.
    """
    campaign = F.lower(F.col("campaign")) if fold_case else F.col("campaign")
    return feed.groupBy("client_id", "source_date", campaign.alias("web_campaign")).agg(
        F.sum("sessions").alias("ga4_sessions"),
        F.sum("purchases").alias("ga4_purchases"),
        F.sum(money("purchase_revenue")).alias("ga4_revenue"),
    )


def match_campaigns(ad_groups: DataFrame, web_groups: DataFrame) -> DataFrame:
    """Left equi-join of ad groups to the same day's web campaigns, case-insensitively.

    The key is the ad group's matched campaign, not its display name; a NULL
    key matches nothing and web campaigns no ad group maps to drop out.
    """
    left = ad_groups.withColumn("match_key", F.lower(F.col("matched_ga4_campaign")))
    right = web_groups.withColumn("match_key", F.lower(F.col("web_campaign")))
    return left.join(right, ["client_id", "source_date", "match_key"], "left").drop("match_key")


def campaign_match_table(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "client_id",
        F.col("source_date").alias("date"),
        "platform",
        "campaign_name",
        "matched_ga4_campaign",
        "web_campaign",
        F.col("spend").cast("double").alias("spend"),
        "platform_conversions",
        "ga4_sessions",
        "ga4_purchases",
        F.col("ga4_revenue").cast("double").alias("ga4_revenue"),
    )


def daily_performance(pairs: DataFrame, offsets: DataFrame) -> DataFrame:
    """Paid campaigns per client, day and platform with their matched web outcomes."""
    shifted = apply_shift(pairs, offsets)
    spend = F.col("spend")
    purchases = F.col("ga4_purchases")
    revenue = F.col("ga4_revenue")
    return shifted.select(
        "client_id",
        "date",
        "platform",
        F.col("campaign_name").alias("campaign"),
        round_money(spend).alias("spend"),
        "clicks",
        "impressions",
        F.coalesce(F.col("ga4_sessions"), F.lit(0).cast("bigint")).alias("ga4_sessions"),
        F.coalesce(purchases, F.lit(0).cast("bigint")).alias("ga4_purchases"),
        round_money(F.coalesce(revenue, F.lit(0).cast("decimal(28,6)"))).alias("ga4_revenue"),
        "platform_conversions",
        safe_ratio(spend, purchases, 2).alias("cpa"),
        safe_ratio(revenue, spend, 4).alias("roas"),
    )


def classify_discrepancy(g, p, threshold) -> dict:
    """Gap, signed percentage, baseline status and flag for web purchases ``g``
    against platform conversions ``p``."""
    pct_raw = (p - g).cast("double") / g.cast("double") * F.lit(100.0)
    pct = round_half_away(pct_raw, 2)
    zero = g == 0
    return {
        "absolute_discrepancy": F.when(p.isNotNull(), F.abs(p - g)),
        "discrepancy_pct": F.when(p.isNull(), F.lit(None).cast("double"))
        .when(zero, F.when(p == 0, F.lit(0.0)))
        .otherwise(pct),
        "baseline_status": F.when(zero, F.lit("zero_baseline")).otherwise(F.lit("normal")),
        "is_flagged": F.when(p.isNull(), F.lit(None).cast("boolean"))
        .when(zero, p > 0)
        .otherwise(F.abs(pct) > threshold.cast("double")),
    }


def reconciliation(pairs: DataFrame, offsets: DataFrame, settings: DataFrame) -> DataFrame:
    """Platform conversions against purchases on that platform's matched campaigns.

    Fan-out rows of the campaign match count each time, as in the
    performance mart.
    """
    shifted = apply_shift(pairs, offsets)
    per_day = shifted.groupBy("client_id", "date", "platform").agg(
        F.sum(F.coalesce(F.col("ga4_purchases"), F.lit(0).cast("bigint"))).alias("g"),
        F.sum("platform_conversions").alias("p"),
    )
    with_t = per_day.join(settings.select("client_id", "reconciliation_threshold_pct"), "client_id")
    parts = classify_discrepancy(F.col("g"), F.col("p"), F.col("reconciliation_threshold_pct"))
    return with_t.select(
        "client_id",
        "date",
        "platform",
        F.col("g").alias("ga4_purchases"),
        F.col("p").alias("platform_conversions"),
        *[v.alias(k) for k, v in parts.items()],
    )


def discrepancy_by_campaign(pairs: DataFrame, settings: DataFrame) -> DataFrame:
    """Reconciliation at the grain of day and ad campaign, unshifted."""
    keys = ["client_id", "source_date", "platform", "campaign_name", "matched_ga4_campaign"]
    per_group = pairs.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("ga4_purchases"), F.lit(0).cast("bigint"))).alias("g"),
        F.first("platform_conversions").alias("p"),
    )
    with_t = per_group.join(settings.select("client_id", "reconciliation_threshold_pct"), "client_id")
    parts = classify_discrepancy(F.col("g"), F.col("p"), F.col("reconciliation_threshold_pct"))
    return with_t.select(
        "client_id",
        F.col("source_date").alias("date"),
        "platform",
        "campaign_name",
        "matched_ga4_campaign",
        F.col("g").alias("ga4_purchases"),
        F.col("p").alias("platform_conversions"),
        *[v.alias(k) for k, v in parts.items()],
    )


def booking_daily(bookings: DataFrame) -> DataFrame:
    """Booked, completed, no-shows and revenue (2 dp) per client and appointment day."""
    return bookings.groupBy("client_id", "source_date").agg(
        F.sum("appointments_booked").alias("appointments_booked"),
        F.sum("appointments_completed").alias("appointments_completed"),
        F.sum("no_shows").alias("no_shows"),
        round_money(F.sum(money("booking_revenue"))).alias("booking_revenue"),
    )


def spend_daily(perf: DataFrame, rounded: bool = True) -> DataFrame:
    """Daily paid spend per client from the performance mart's rounded spend."""
    total = F.sum(money("spend"))
    return perf.groupBy("client_id", "date").agg(
        (round_money(total) if rounded else total.cast("double")).alias("spend")
    )


def booking_funnel(perf: DataFrame, web_feed: DataFrame, bookings: DataFrame, offsets: DataFrame) -> DataFrame:
    """Spend, site-wide sessions and bookings per client and observed day.

    The three daily parts are stacked and grouped once on (client, day): a
    day seen in any part appears, with a missing part shown as 0, and the
    ratios are NULL when either side is missing that day.
    """
    zero_l = F.lit(None).cast("bigint")
    zero_d = F.lit(None).cast("decimal(28,6)")

    def part(df, spend, sessions, booked, completed, no_shows, revenue, tag):
        return df.select(
            "client_id",
            "date",
            spend.alias("spend"),
            sessions.alias("sessions"),
            booked.alias("booked"),
            completed.alias("completed"),
            no_shows.alias("no_shows"),
            revenue.alias("revenue"),
            F.lit(tag).alias("part"),
        )

    web = apply_shift(web_feed.select("client_id", "source_date", "sessions"), offsets)
    bk = apply_shift(bookings, offsets)
    stacked = (
        part(perf, money("spend").cast("decimal(28,6)"), zero_l, zero_l, zero_l, zero_l, zero_d, 1)
        .unionByName(part(web, zero_d, F.col("sessions"), zero_l, zero_l, zero_l, zero_d, 2))
        .unionByName(
            part(
                bk,
                zero_d,
                zero_l,
                F.col("appointments_booked"),
                F.col("appointments_completed"),
                F.col("no_shows"),
                money("booking_revenue").cast("decimal(28,6)"),
                4,
            )
        )
    )
    day = stacked.groupBy("client_id", "date").agg(
        F.sum("spend").alias("spend"),
        F.sum("sessions").alias("sessions"),
        F.sum("booked").alias("booked"),
        F.sum("completed").alias("completed"),
        F.sum("no_shows").alias("no_shows"),
        F.sum("revenue").alias("revenue"),
        F.bool_or(F.col("part") == 1).alias("has_spend"),
        F.bool_or(F.col("part") == 4).alias("has_bookings"),
    )
    spend = F.when(F.col("has_spend"), round_money(F.col("spend")))
    booked = F.when(F.col("has_bookings"), F.col("booked"))
    revenue = F.when(F.col("has_bookings"), round_money(F.col("revenue")))
    z = F.lit(0).cast("bigint")
    return day.select(
        "client_id",
        "date",
        F.coalesce(spend, F.lit(0.0)).alias("spend"),
        F.coalesce(F.col("sessions"), z).alias("ga4_sessions"),
        F.coalesce(F.col("booked"), z).alias("appointments_booked"),
        F.coalesce(F.col("completed"), z).alias("appointments_completed"),
        F.coalesce(F.col("no_shows"), z).alias("no_shows"),
        F.coalesce(revenue, F.lit(0.0)).alias("booking_revenue"),
        safe_ratio(spend, booked, 2).alias("cost_per_booking"),
        safe_ratio(revenue, spend, 4).alias("revenue_per_spend_dollar"),
    )


def window_totals(perf: DataFrame, recon: DataFrame, windows: DataFrame) -> DataFrame:
    """Ungrouped in-window sums per client; always one row per client of ``windows``."""
    p = in_window(perf, windows).groupBy("client_id").agg(
        round_money(F.sum(money("spend"))).alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("platform_conversions").alias("platform_conversions"),
    )
    r = in_window(recon, windows).groupBy("client_id").agg(F.count_if(F.col("is_flagged")).alias("flag_count"))
    out = windows.select("client_id").join(p, "client_id", "left").join(r, "client_id", "left")
    return out.select(
        "client_id",
        "spend",
        "clicks",
        "impressions",
        "platform_conversions",
        F.coalesce(F.col("flag_count"), F.lit(0).cast("bigint")).alias("flag_count"),
    )


def kpi_summary(
    perf: DataFrame,
    web_feed: DataFrame,
    recon: DataFrame,
    funnel: DataFrame | None,
    windows: DataFrame,
    offsets: DataFrame,
) -> DataFrame:
    """One scorecard row per client over its common reporting window.

    Paid totals come from the performance mart, web totals from the web feed
    (revenue rounded per day and again in total), bookings from the funnel
    mart and the flag count from reconciliation.  Nothing is zero-filled.
    """
    totals = window_totals(perf, recon, windows)
    web = apply_shift(web_feed.select("client_id", "source_date", "sessions", "purchases", "purchase_revenue"), offsets)
    web_days = in_window(web, windows).groupBy("client_id", "date").agg(
        F.sum("sessions").alias("s"),
        F.sum("purchases").alias("p"),
        F.round(F.sum(money("purchase_revenue")), 2).alias("r"),
    )
    web_tot = web_days.groupBy("client_id").agg(
        F.sum("s").alias("ga4_sessions"),
        F.sum("p").alias("ga4_purchases"),
        round_money(F.sum("r")).alias("ga4_revenue"),
    )
    out = windows.join(totals, "client_id", "left").join(web_tot, "client_id", "left")
    if funnel is not None:
        bk = in_window(funnel, windows).groupBy("client_id").agg(
            F.sum("appointments_booked").alias("booked"), F.sum("no_shows").alias("no_shows")
        )
        out = out.join(bk, "client_id", "left")
        cpb = safe_ratio(F.col("spend"), F.col("booked"), 2)
        nsr = safe_ratio(F.col("no_shows"), F.col("booked"), 4)
    else:
        cpb = F.lit(None).cast("double")
        nsr = F.lit(None).cast("double")
    return out.select(
        "client_id",
        "rolling_window_days",
        "window_start",
        "window_end",
        "spend",
        "clicks",
        "impressions",
        "ga4_sessions",
        "ga4_purchases",
        "ga4_revenue",
        "platform_conversions",
        cpb.alias("cost_per_booking"),
        nsr.alias("no_show_rate"),
        F.col("flag_count").alias("reconciliation_flag_count"),
    )


def compare_kpis(current: DataFrame, previous: DataFrame) -> DataFrame:
    """One row per client and KPI: its value in two scorecards and the signed change in percent."""
    names = [c for c in current.columns if c not in ("client_id", "rolling_window_days", "window_start", "window_end")]

    def long(df: DataFrame, value: str) -> DataFrame:
        figures = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias(value)) for n in names])
        return df.select("client_id", F.col("window_start").alias("previous_start"), F.col("window_end").alias("previous_end"), F.inline(figures))

    now = long(current, "current_value").select("client_id", "metric", "current_value")
    old, new = F.col("previous_value"), F.col("current_value")
    return now.join(long(previous, "previous_value"), ["client_id", "metric"]).select(
        "client_id", "metric", "previous_start", "previous_end", "current_value", "previous_value",
        round_half_away(F.try_divide(new - old, old) * 100, 2).alias("change_pct"))
