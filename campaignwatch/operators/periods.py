"""Date shift, source watermarks, the common reporting window and the day spine.

All per-client outputs here are one row per client (or per client and
source), so they are bounded by the number of clients, not by traffic.  They
are joined to the day-grain marts on ``client_id``; Spark broadcasts them when
their measured size allows (AQE), and sort-merges otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.operators.settings import ADS, BOOKINGS, WEB, configured_sources

DEFAULT_AS_OF = dt.date(2026, 11, 1)


def _latest_per_client(frames: list[DataFrame]) -> DataFrame:
    parts = [f.groupBy("client_id").agg(F.max("source_date").alias("d")) for f in frames]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("client_id").agg(F.max("d").alias("max_source_date"))


def shift_offsets(settings: DataFrame, feeds: list[DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per client, days that move its newest feed day to ``as_of - 1``; 0 when off.

    Each feed is reduced to one row per client before the union, so the
    offset costs one partial aggregate per feed.
    """
    latest = _latest_per_client(feeds)
    yesterday = F.date_sub(F.lit(as_of).cast("date"), 1)
    shift = F.when(F.col("date_shift"), F.datediff(yesterday, F.col("max_source_date")).cast("bigint")).otherwise(
        F.lit(0).cast("bigint")
    )
    return settings.select("client_id", "date_shift").join(latest, "client_id", "left").select(
        "client_id", "max_source_date", shift.alias("shift_days")
    )


def apply_shift(df: DataFrame, offsets: DataFrame, src: str = "source_date", dst: str = "date") -> DataFrame:
    """Add the client's offset to ``src`` as ``dst``."""
    shifted = df.join(offsets.select("client_id", "shift_days"), "client_id")
    return shifted.withColumn(dst, F.date_add(F.col(src), F.col("shift_days").cast("int"))).drop("shift_days")


def source_watermarks(
    deployments: DataFrame, web_feed: DataFrame, ad_feed: DataFrame, booking_feed: DataFrame
) -> DataFrame:
    """Latest delivered day per client and configured source, and per category."""
    src = configured_sources(deployments)
    web_max = web_feed.groupBy("client_id").agg(F.max("source_date").alias("web_max"))
    ad_max = ad_feed.groupBy("client_id", F.col("platform").alias("connector")).agg(
        F.max("source_date").alias("ad_max")
    )
    bk_max = booking_feed.groupBy("client_id").agg(F.max("source_date").alias("bk_max"))
    joined = (
        src.join(web_max, "client_id", "left")
        .join(ad_max, ["client_id", "connector"], "left")
        .join(bk_max, "client_id", "left")
    )
    cat = F.col("category")
    source_max = (
        F.when(cat == WEB, F.col("web_max")).when(cat == ADS, F.col("ad_max")).when(cat == BOOKINGS, F.col("bk_max"))
    )
    per_source = joined.select("client_id", "source_name", "category", source_max.alias("source_max_date"))
    by_category = Window.partitionBy("client_id", "category")
    return per_source.withColumn("category_max_date", F.max("source_max_date").over(by_category))


def common_window(
    settings: DataFrame,
    watermarks: DataFrame,
    offsets: DataFrame,
    categories: tuple[str, ...] | None = None,
) -> DataFrame:
    """Per client with web and ad sources: the inclusive N-day reporting window.

    It ends at the earliest shifted watermark of the configured categories
    (``categories`` narrows which count) and is NULL when any of them has no
    rows.
    """
    wm = watermarks
    if categories is not None:
        wm = wm.where(F.col("category").isin(*categories))
    per_client = wm.groupBy("client_id").agg(
        F.count_if(F.col("category_max_date").isNull()).alias("empty"),
        F.min("category_max_date").alias("slowest"),
    )
    cats = F.col("categories")
    eligible = settings.where(F.array_contains(cats, WEB) & F.array_contains(cats, ADS))
    base = eligible.select("client_id", "rolling_window_days").join(per_client, "client_id", "left").join(
        offsets.select("client_id", "shift_days"), "client_id", "left"
    )
    end = F.when(F.col("empty") == 0, F.date_add(F.col("slowest"), F.col("shift_days").cast("int")))
    start = F.date_sub(end, (F.col("rolling_window_days") - 1).cast("int"))
    return base.select("client_id", "rolling_window_days", start.alias("window_start"), end.alias("window_end"))


def in_window(df: DataFrame, windows: DataFrame, date_col: str = "date", open_if_null: bool = False) -> DataFrame:
    """Rows whose day lies inside the client's window bounds.

    NULL bounds keep nothing, or everything with ``open_if_null`` (the
    checks' reading of a missing window).
    """
    bounds = windows.select("client_id", "window_start", "window_end")
    joined = df.join(bounds, "client_id")
    inside = F.col(date_col).between(F.col("window_start"), F.col("window_end"))
    if open_if_null:
        inside = F.col("window_start").isNull() | F.col("window_end").isNull() | inside
    return joined.where(inside).drop("window_start", "window_end")


def date_spine(spend_days: DataFrame, web_days: DataFrame, booking_days: DataFrame) -> DataFrame:
    """Distinct observed days per client, with where each was seen; no gaps filled.

    The three inputs carry ``client_id`` and ``date``.  They are stacked and
    grouped once, instead of a distinct union followed by lookups.
    """
    tagged = [
        spend_days.select("client_id", "date", F.lit(1).alias("s"), F.lit(0).alias("w"), F.lit(0).alias("b")),
        web_days.select("client_id", "date", F.lit(0).alias("s"), F.lit(1).alias("w"), F.lit(0).alias("b")),
        booking_days.select("client_id", "date", F.lit(0).alias("s"), F.lit(0).alias("w"), F.lit(1).alias("b")),
    ]
    stacked = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    return stacked.groupBy("client_id", "date").agg(
        (F.max("s") == 1).alias("in_spend"),
        (F.max("w") == 1).alias("in_web"),
        (F.max("b") == 1).alias("in_bookings"),
    )
