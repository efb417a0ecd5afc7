"""The service record of each client: which nights were reported, which were clean, and how long incidents lasted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignwatch.functions import utc_day
from campaignwatch.operators.alerts import alert_decisions, alert_incidents


def _month(day):
    return F.trunc(day, "month").alias("month")


def service_level_report(reports: DataFrame) -> DataFrame:
    """Nights due, reported and clean, and incidents, per client and month.

    A client's nights are due from its first run to the latest run of any
    client, so a client that went silent keeps collecting missed nights.  The
    last run of a night decides whether it was clean.
    """
    decisions = alert_decisions(reports)
    generated = reports.dropDuplicates(["run_id"]).select("run_id", F.col("generated_at").isNotNull().alias("reported"))
    nights = decisions.join(generated, "run_id").groupBy("client_id", utc_day("run_ts").alias("night")).agg(
        F.bool_or("reported").alias("reported"), F.max_by("is_clean", F.struct("run_ts", "run_id")).alias("clean")
    )
    latest = reports.agg(F.max(utc_day("run_ts"))).scalar()
    due = nights.groupBy("client_id").agg(F.min("night").alias("first")).select(
        "client_id", F.explode(F.sequence("first", latest)).alias("night")
    )
    months = due.join(nights, ["client_id", "night"], "left").groupBy("client_id", _month("night")).agg(
        F.count(F.lit(1)).alias("nights_due"), F.count_if("reported").alias("nights_reported"), F.count_if("clean").alias("nights_clean")
    )
    hours = (F.unix_micros("resolved_at") - F.unix_micros("opened_at")) / 3.6e9
    incidents = alert_incidents(decisions).groupBy("client_id", _month(utc_day("opened_at"))).agg(
        F.count(F.lit(1)).alias("incidents_opened"), F.count_if("is_open").alias("incidents_open"), F.avg(hours).alias("mean_hours_to_resolve")
    )
    return months.join(incidents, ["client_id", "month"], "left").select(
        "client_id", "month", "nights_due", "nights_reported", "nights_clean",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("incidents_opened", "incidents_open")], "mean_hours_to_resolve",
    )
