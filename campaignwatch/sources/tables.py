"""Reading the raw input tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``; a dataset
may be a single file or a directory, partitioned or not.  Inputs are read
with their declared schema so that a drifting export fails loudly instead of
silently changing types, and so that Spark prunes nested columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignwatch.sources import schemas

DECLARED = {
    "web_events": schemas.WEB_EVENTS,
    "ad_daily": schemas.AD_DAILY,
    "bookings": schemas.BOOKINGS,
    "deployments": schemas.DEPLOYMENTS,
    "run_reports": schemas.RUN_REPORTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema when it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


def _day_text(day: str | dt.date) -> str:
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return d.strftime("%Y%m%d")


def scan_event_shards(events: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """Only the web events whose ``yyyyMMdd`` event_date lies in ``[start, end]``; a bound that is None is open.

    The bounds are applied as literal comparisons on ``event_date`` itself,
    so they reach the scan: as partition filters when the export is laid out
    in day shards (``event_date=yyyyMMdd`` directories), else as Parquet
    row-group filters.  For eight-digit day text, text order is day order;
    the parsed day is compared as well, which also fails on malformed text.
    """
    day = F.to_date(F.col("event_date"), "yyyyMMdd")
    inside = F.lit(True)
    if start is not None:
        lo = _day_text(start)
        inside = (F.col("event_date") >= F.lit(lo)) & (day >= F.to_date(F.lit(lo), "yyyyMMdd"))
    if end is not None:
        hi = _day_text(end)
        inside = inside & (F.col("event_date") <= F.lit(hi)) & (day <= F.to_date(F.lit(hi), "yyyyMMdd"))
    return events.where(inside)
