"""Landing feeds under their category contracts, and the extraction audit.

A feed is the rows one configured source delivers.  Landing casts them to the
category's declared columns and order; feeds of one category are stacked by
column name.  The configured-sources frame has one row per client and
source, so joining it to a feed is a small-side join that Spark broadcasts
when its measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignwatch.operators.settings import ADS, BOOKINGS, WEB, configured_sources
from campaignwatch.sources.schemas import CATEGORY_SCHEMAS


def conform_feed(df: DataFrame, category: str, keep: tuple[str, ...] = ("client_id",)) -> DataFrame:
    """Cast a feed to its category's declared columns, in declared order.

    ``keep`` columns (the client key, and a source name when present) lead
    the result unchanged.  An unknown category is an error.
    """
    if category not in CATEGORY_SCHEMAS:
        raise ValueError(f"unknown source category: {category!r}")
    schema = CATEGORY_SCHEMAS[category]
    cols = [F.col(c) for c in keep] + [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Stack feeds by column name; repeated rows are kept."""
    if not frames:
        raise ValueError("no feeds to stack")
    return reduce(lambda a, b: a.unionByName(b), frames)


def _sources_of(deployments: DataFrame, category: str) -> DataFrame:
    return configured_sources(deployments).where(F.col("category") == category)


def ad_feed_load(ad_daily: DataFrame, deployments: DataFrame) -> DataFrame:
    """Ad rows of configured ad-platform sources, under the ad feed contract."""
    src = _sources_of(deployments, ADS).select("client_id", F.col("connector").alias("platform"))
    kept = ad_daily.join(src, ["client_id", "platform"], "left_semi")
    return conform_feed(kept, ADS)


def booking_feed_load(bookings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Booking rows of clients with a booking-system source, under the booking contract."""
    src = _sources_of(deployments, BOOKINGS).select("client_id")
    kept = bookings.join(src, "client_id", "left_semi")
    return conform_feed(kept, BOOKINGS)


def feed_union(
    deployments: DataFrame,
    category: str = ADS,
    *,
    ad_daily: DataFrame | None = None,
    bookings: DataFrame | None = None,
    web_feed: DataFrame | None = None,
) -> DataFrame:
    """Per client, the rows of every raw table of one category, with its source name.

    An ad-platform source delivers the rows of its connector's platform; a
    web or booking source delivers all of the client's rows of that
    category.  Rows are stacked by name and repeats are kept.
    """
    src = _sources_of(deployments, category).select("client_id", "source_name", "connector")
    if category == ADS:
        feed = conform_feed(ad_daily, ADS)
        rows = feed.join(src.withColumnRenamed("connector", "platform"), ["client_id", "platform"])
    elif category == BOOKINGS:
        rows = conform_feed(bookings, BOOKINGS).join(src.drop("connector"), "client_id")
    elif category == WEB:
        rows = conform_feed(web_feed, WEB).join(src.drop("connector"), "client_id")
    else:
        raise ValueError(f"unknown source category: {category!r}")
    return conform_feed(rows, category, keep=("client_id", "source_name"))


def extraction_audit(
    deployments: DataFrame,
    web_feed: DataFrame,
    ad_feed: DataFrame,
    booking_feed: DataFrame,
    extracted_at,
) -> DataFrame:
    """Rows landed per client and configured source, with category and table name.

    Each feed is counted once with a partial aggregate; the counts are then
    attached to the configured sources, so an empty feed reads as 0 instead
    of disappearing.
    """
    src = configured_sources(deployments)
    web_n = web_feed.groupBy("client_id").agg(F.count(F.lit(1)).alias("web_rows"))
    ad_n = ad_feed.groupBy("client_id", F.col("platform").alias("connector")).agg(
        F.count(F.lit(1)).alias("ad_rows")
    )
    bk_n = booking_feed.groupBy("client_id").agg(F.count(F.lit(1)).alias("booking_rows"))
    joined = (
        src.join(web_n, "client_id", "left")
        .join(ad_n, ["client_id", "connector"], "left")
        .join(bk_n, "client_id", "left")
    )
    cat = F.col("category")
    rows = (
        F.when(cat == WEB, F.col("web_rows"))
        .when(cat == ADS, F.col("ad_rows"))
        .when(cat == BOOKINGS, F.col("booking_rows"))
    )
    rows = F.coalesce(rows, F.lit(0).cast("bigint"))
    return joined.select(
        "client_id",
        "source_name",
        F.col("category").alias("source_category"),
        "table_name",
        rows.alias("rows_loaded"),
        rows.alias("source_rows_loaded"),
        F.lit(extracted_at).cast("timestamp").alias("extracted_at"),
    )


__all__ = [
    "ad_feed_load",
    "booking_feed_load",
    "conform_feed",
    "extraction_audit",
    "feed_union",
    "union_feeds",
]
