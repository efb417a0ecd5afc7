"""Erasing devices from the stored web events and from the web feed built on them.

The days that hold events of the devices are written anew without them, and
their part of the feed is rebuilt from what remains.  Both go in force
together; then the replaced files are wiped.  A run that stops earlier leaves
the old tables in force, and one that stops while wiping is completed by the
next run, whatever devices that one is for.  No list of devices is stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignwatch.operators import web as W
from campaignwatch.sources import schemas
from campaignwatch.sources.daytables import DayTables
from campaignwatch.sources.warehouse import Warehouse

EVENTS, FEED = "web_events", "web_daily"
DEVICE = ["client_id", "user_pseudo_id"]
CLIENT_DAY = ["client_id", "day"]
# Up to so many devices are sent to every task, so that the events stay where they are.
DEVICES_SENT = 1_000_000


class WebStore:
    """The web events and the web feed over a span of days (open ends by default), both stored by day."""

    def __init__(self, wh: Warehouse, start=None, end=None):
        self.wh, self.start, self.end = wh, start, end
        feed = T.StructType([T.StructField("client_id", T.StringType()), *schemas.WEB_FEED.fields])
        self.tables = DayTables(wh, {EVENTS: schemas.WEB_EVENTS, FEED: feed})

    def _feed_of(self, events: DataFrame) -> DataFrame:
        return W.web_daily(events, self.start, self.end).withColumn("day", F.date_format("source_date", "yyyyMMdd"))

    def events(self) -> DataFrame:
        return self.tables.read(EVENTS).drop("day")

    def feed(self) -> DataFrame:
        return self.tables.read(FEED).drop("day")

    def load(self, events: DataFrame) -> None:
        """Store ``events`` and their feed, in place of the same days stored before."""
        version = self.tables.next_version()
        stored = self.tables.write(EVENTS, events.withColumn("day", F.col("event_date")), version, moved=False)
        self.tables.write(FEED, self._feed_of(stored), version)
        self.tables.publish(version, stored.select("day").distinct())

    def erase(self, devices: DataFrame) -> DataFrame:
        """Erase all events of ``devices`` (client_id, user_pseudo_id); what each touched client-day of the feed lost.

        Devices are compared exactly; unknown ones erase nothing.  After a
        stopped run, the next one reports only what was still to be erased.
        """
        run, version = uuid.uuid4().hex[:12], self.tables.next_version()
        events, feed = self.tables.read(EVENTS), self.tables.read(FEED)
        if devices.count() <= DEVICES_SENT:
            devices = F.broadcast(devices)
        per_device = events.join(devices, DEVICE, "left_semi").groupBy(*CLIENT_DAY, "user_pseudo_id").agg(F.count(F.lit(1)).alias("n"))
        lost = self.wh.stage(
            per_device.groupBy(*CLIENT_DAY).agg(F.count(F.lit(1)).alias("devices_erased"), F.sum("n").alias("events_erased")), f"erased-{run}"
        )
        days = lost.select("day").distinct()

        left = self.tables.write(EVENTS, events.join(days, "day", "left_semi").join(devices, DEVICE, "left_anti"), version, moved=False)
        rebuilt = self._feed_of(left.join(lost, CLIENT_DAY, "left_semi"))
        others = feed.join(days, "day", "left_semi").join(lost, CLIENT_DAY, "left_anti")
        new_feed = self.tables.write(FEED, others.unionByName(rebuilt.select(*others.columns)), version)

        report = self.wh.stage(self._losses(lost, feed, new_feed), f"erasure-{run}")
        self.tables.publish(version, days)
        self.tables.wipe_replaced()
        return report

    def _losses(self, lost: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
        def site(feed: DataFrame, when: str) -> DataFrame:
            daily = W.web_site_daily(feed.join(lost, CLIENT_DAY, "left_semi"))
            return daily.select("client_id", "source_date", F.col("ga4_sessions").alias(f"sessions_{when}"), F.col("ga4_revenue").alias(f"revenue_{when}"))

        keys = ["client_id", "source_date"]
        dated = lost.withColumn("source_date", F.to_date("day", "yyyyMMdd"))
        # Every touched day of the span had feed rows before.
        out = dated.join(site(before, "before"), keys).join(site(after, "after"), keys, "left")
        return out.select(
            *keys, "devices_erased", "events_erased", "sessions_before", F.coalesce("sessions_after", F.lit(0).cast("bigint")).alias("sessions_after"),
            "revenue_before", F.coalesce("revenue_after", F.lit(0.0)).alias("revenue_after"),
        )
