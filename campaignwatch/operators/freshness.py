"""How late the raw feeds land, per client and day.

A nightly rebuild absorbs late rows by recomputing everything; the
incremental upserts recompute only the days late rows touch.  These profiles
show how much of each day arrives late and how far back late rows reach,
which is what sizes the days an incremental run must revisit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignwatch.functions import round_half_away, utc_day

LATE_AFTER_HOURS = 24


def late_event_profile(events: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per client and event day: events, events that landed more than
    ``late_after_hours`` after they happened, their share, and the longest
    landing delay in hours (2 dp)."""
    delay_us = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("event_ts"))
    late = delay_us > late_after_hours * 3_600_000_000
    per_day = events.groupBy("client_id", F.to_date(F.col("event_date"), "yyyyMMdd").alias("source_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.max(delay_us).alias("max_delay_us"),
    )
    return per_day.select(
        "client_id",
        "source_date",
        "events",
        "late_events",
        round_half_away(F.col("late_events") / F.col("events"), 4).alias("late_share"),
        round_half_away(F.col("max_delay_us") / F.lit(3_600_000_000.0), 2).alias("max_delay_hours"),
    )


def ad_extraction_lag(ad_daily: DataFrame) -> DataFrame:
    """Per client and ad platform: rows, rows pulled on a later day than the
    day after their stats day, and the largest lag in days between the stats
    day and the UTC day they were pulled."""
    lag = F.datediff(utc_day("extracted_at"), F.col("source_date"))
    return ad_daily.groupBy("client_id", "platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 1).alias("late_rows"),
        F.max(lag).cast("bigint").alias("max_lag_days"),
        F.min("source_date").alias("first_day"),
        F.max("source_date").alias("last_day"),
    )
