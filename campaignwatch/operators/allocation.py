"""Whole-unit allocation of a group total over the group's rows by weight.

Both methods give every row ``floor(total * weight / W)`` and hand the
leftover units out one per row in a ranked order.  Floors and remainders are
computed with integer ``div`` and ``%``, so ranking by remainder is exact and
never depends on floating point.  Groups are (client, day[, platform]), so a
window over a group holds only that day's campaigns or channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _allocate(df: DataFrame, group: list[str], total: str, weight: str, order: list, out_col: str) -> DataFrame:
    g = Window.partitionBy(*group)
    t, w = F.col(total), F.col(weight)
    W = F.col("_W")
    positive = (t > 0) & (W > 0)
    floor = F.when(positive, F.expr(f"({total} * {weight}) div _W")).otherwise(F.lit(0).cast("bigint"))
    rem = F.when(positive, F.expr(f"({total} * {weight}) % _W")).otherwise(F.lit(0).cast("bigint"))
    staged = df.withColumn("_W", F.sum(w).over(g)).withColumn("_floor", floor).withColumn("_rem", rem)
    staged = staged.withColumn("_left", t - F.sum("_floor").over(g))
    ranked = staged.withColumn("_rank", F.row_number().over(g.orderBy(*order)))
    extra = F.when((t > 0) & (F.col("_rank") <= F.col("_left")), 1).otherwise(0)
    return ranked.withColumn(out_col, (F.col("_floor") + extra).cast("bigint")).drop("_W", "_floor", "_rem", "_left", "_rank")


def allocate_largest_remainder(
    df: DataFrame, group: list[str], total: str, weight: str, tie_break: list[str], out_col: str = "allocated"
) -> DataFrame:
    """Leftover units go one each to the largest exact remainders of
    ``total * weight / W``; ties by ``tie_break`` ascending.  With positive
    weights the allocations sum to the total; a total of zero or less gives
    zeros."""
    order = [F.col("_rem").desc(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    return _allocate(df, group, total, weight, order, out_col)


def allocate_by_weight_rank(
    df: DataFrame, group: list[str], total: str, weight: str, tie_break: list[str], out_col: str = "allocated"
) -> DataFrame:
    """Leftover units go one each to the heaviest rows; ties by ``tie_break``.

    When every weight is zero each row gets at most one unit, so the total
    can be missed.  A total of zero or less gives zeros.
    """
    order = [F.col(weight).desc(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    return _allocate(df, group, total, weight, order, out_col)


def allocate_conversions(pairs: DataFrame) -> DataFrame:
    """Each platform-day's reported conversions spread over its matched web campaigns."""
    rows = pairs.where(F.col("web_campaign").isNotNull()).select(
        "client_id",
        F.col("source_date").alias("date"),
        "platform",
        "campaign_name",
        "matched_ga4_campaign",
        "web_campaign",
        F.greatest(F.coalesce(F.col("ga4_purchases"), F.lit(0).cast("bigint")), F.lit(1).cast("bigint")).alias("weight"),
        F.coalesce(F.col("platform_conversions"), F.lit(0).cast("bigint")).alias("conv"),
    )
    group = ["client_id", "date", "platform"]
    rows = rows.withColumn("total", F.sum("conv").over(Window.partitionBy(*group)))
    out = allocate_largest_remainder(
        rows, group, "total", "weight", ["web_campaign", "campaign_name", "matched_ga4_campaign"]
    )
    return out.select(
        "client_id", "date", "platform", "campaign_name", "matched_ga4_campaign", "web_campaign", "weight", "allocated"
    )


def allocate_bookings(channels: DataFrame, booking_days: DataFrame) -> DataFrame:
    """Each client-day's booked appointments spread over its web channels by sessions."""
    days = booking_days.select("client_id", "source_date", F.col("appointments_booked").alias("total"))
    rows = channels.join(days, ["client_id", "source_date"])
    out = allocate_by_weight_rank(
        rows, ["client_id", "source_date"], "total", "sessions", ["channel"], out_col="allocated_bookings"
    )
    return out.select("client_id", "source_date", "channel", "sessions", "allocated_bookings")
