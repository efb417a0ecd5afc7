"""Replaying past nights: which checks and alerts the client settings would have raised.

All nights run as one build.  Each client of each night is a client of its
own there, whose name starts with the night, and gets the rows landed by then.
The events are read once, not once a night: a distinct count grows by one on
the night its first event has landed, so these steps, added up to a night,
are that night's web feed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.functions import money, round_money
from campaignwatch.operators import web as W
from campaignwatch.operators.alerts import alert_actions
from campaignwatch.plans.build import Inputs, ReportingBuild
from campaignwatch.sources.tables import scan_event_shards
from campaignwatch.sources.warehouse import Warehouse

RUN_HOUR = 7  # UTC
COUNTS = ["sessions", "users", "new_users", "engaged_sessions", "purchases"]


def night_and_client() -> tuple[Column, Column]:
    """The parts of a ``client_id`` such as "2026-09-01/client", the client as of that night."""
    return F.to_date(F.substring("client_id", 1, 10)), F.expr("substring(client_id, 12)")


def first_night(landed: str) -> Column:
    """The first night whose run finds a row that landed at this instant."""
    return F.date_from_unix_date((F.floor((F.unix_micros(landed) / 1_000_000 - RUN_HOUR * 3600) / 86400) + 1).cast("int"))


class Nights:
    """The nights from ``first`` to ``last``."""

    def __init__(self, first: dt.date, last: dt.date):
        self.first, self.last = F.lit(first), F.lit(last)

    def each(self, df: DataFrame, since: Column, until: Column | None = None) -> DataFrame:
        """The rows of every night from ``since`` on, or up to ``until``, under that night's client."""
        until = self.last if until is None else until
        rows = df.withColumn("night", F.greatest(since, self.first)).where(F.col("night") <= until)
        rows = rows.withColumn("night", F.explode(F.sequence("night", until)))
        return rows.withColumn("client_id", F.concat_ws("/", F.date_format("night", "yyyy-MM-dd"), "client_id")).drop("night")


def feed_steps(events: DataFrame, start: dt.date | None) -> DataFrame:
    """By how much each row of the web feed grows on each night; a day counts from the night after it."""
    flat = W.normalize_events(scan_event_shards(events, start, None), first_night("ingested_at").alias("landed"))
    flat = flat.where("landed IS NOT NULL").withColumn("night", F.greatest("landed", F.date_add("source_date", 1)))
    name, keys = F.col("event_name"), W.FEED_KEYS
    sessions = flat.groupBy(*keys, "user_pseudo_id", "ga_session_id").agg(
        F.min("night").alias("seen"), F.min(F.when(name == "first_visit", F.col("night"))).alias("new"),
        F.min(F.when(name == "user_engagement", F.col("night"))).alias("engaged"),
    )
    devices = sessions.groupBy(*keys, "user_pseudo_id").agg(F.min("seen").alias("seen"), F.min("new").alias("new"))
    known = sessions.where("ga_session_id IS NOT NULL")

    def firsts(df: DataFrame, night: str, measure: str) -> DataFrame:
        return df.where(F.col(night).isNotNull()).groupBy(*keys, F.col(night).alias("night")).agg(F.count(F.lit(1)).alias(measure))

    sales = flat.groupBy(*keys, "night").agg(F.count_if(name == "purchase").alias("purchases"), F.sum(money("purchase_revenue")).alias("revenue"))
    parts = [firsts(known, "seen", "sessions"), firsts(devices, "seen", "users"), firsts(devices, "new", "new_users"), firsts(known, "engaged", "engaged_sessions"), sales]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy(*keys, "night").agg(*[F.sum(c).alias(c) for c in [*COUNTS, "revenue"]])


def nightly_feeds(steps: DataFrame, nights: Nights) -> DataFrame:
    """The web feed as each night found it.

    The steps are added up before a row is repeated for the nights until the
    next step, so only steps are shuffled.  A client's day stays in one task,
    where later rollups of the feed can combine its rows.
    """
    so_far = Window.partitionBy(*W.FEED_KEYS).orderBy("night")
    since = F.greatest("night", nights.first)
    until = F.least(F.date_sub(F.lead(since).over(so_far), 1), nights.last)
    rows = steps.repartition("client_id", "source_date").select(
        *W.FEED_KEYS, since.alias("since"), until.alias("until"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
        round_money(F.coalesce(F.sum("revenue").over(so_far), F.lit(0).cast("decimal(28,6)"))).alias("purchase_revenue"),
    )
    return nights.each(rows, F.col("since"), F.col("until")).drop("since", "until").withColumn("date", F.col("source_date"))


def nightly_backtest(inputs: Inputs, wh: Warehouse, first: dt.date, last: dt.date, start: dt.date | None = None) -> DataFrame:
    """Status, failed checks and incident action per client and night, from the client's first landed row on.

    Every night's check values and limits are kept in the table
    ``backtest/checks`` of ``wh``; its marts and report history are not touched.
    """
    nights, (night, client) = Nights(first, last), night_and_client()
    steps = wh.stage(feed_steps(inputs.web_events, start), "steps", f"{wh.root}/backtest/steps")
    feed = wh.stage(nightly_feeds(steps, nights), "feeds", f"{wh.root}/backtest/feeds")
    landed = {t: getattr(inputs, t).withColumn("since", first_night("extracted_at")) for t in ("ad_daily", "bookings")}
    seen = Inputs(
        nights.each(inputs.deployments, nights.first), inputs.web_events, *[nights.each(df, F.col("since")).drop("since") for df in landed.values()]
    )
    build = ReportingBuild(seen, as_of=night, web_feed=feed, stage_dir=f"{wh.root}/backtest/build")
    results = build.quality_check_run().withColumns({"run_date": night, "client_id": client})
    checks = wh.stage(results, "checks", f"{wh.root}/backtest/checks")

    rows = [steps.select("client_id", F.col("night").alias("since")), *[df.select("client_id", "since") for df in landed.values()]]
    begun = reduce(DataFrame.unionByName, rows).groupBy("client_id").agg(F.min("since").alias("since"))
    due = nights.each(inputs.deployments.select("client_id").join(begun, "client_id"), F.col("since")).select(client.alias("client_id"), night.alias("run_date"))
    failed = F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("check"))))
    outcome = checks.groupBy("client_id", "run_date").agg(F.bool_or("run_failed").alias("run_failed"), failed.alias("failed_checks"))
    out = due.join(outcome, ["client_id", "run_date"], "left").select(
        "client_id", "run_date", F.when(F.col("run_failed"), "failed").otherwise("success").alias("pipeline_status"),
        F.coalesce("failed_checks", F.array().cast("array<string>")).alias("failed_checks"),
    )
    alerts = F.size("failed_checks") > 0
    runs = out.select("client_id", F.col("run_date").alias("run_id"), F.col("run_date").alias("run_ts"), alerts.alias("should_alert"), (~alerts).alias("is_clean"))
    actions = alert_actions(runs).select("client_id", F.col("run_id").alias("run_date"), "action")
    return out.join(actions, ["client_id", "run_date"])
