"""Small input tables built in the tests, with every column of the real schemas.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from campaignwatch.sources import schemas

UTC = dt.timezone.utc


def ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)


def event(client, day, name, user, sid=None, source="google", medium="cpc", campaign="Sale", revenue=None, params=None):
    p = []
    if sid is not None:
        p.append(("ga_session_id", (None, sid, None)))
    p += params or []
    ecommerce = None if revenue is None else (revenue, "t1")
    return (day.replace("-", ""), ts(day), name, user, client, (source, medium, campaign), ecommerce, p, ts(day, 13))


def ad(client, day, platform, campaign, matched, spend=10.0, clicks=5, impressions=100, conv=1, extracted=None):
    d = dt.date.fromisoformat(day)
    return (client, d, d, platform, 1, 11, campaign, matched, impressions, clicks, spend, conv, extracted or ts(day, 23))


def booking(client, day, booked=2, completed=1, no_shows=1, revenue=100.0, channel="google / cpc", category="consult"):
    d = dt.date.fromisoformat(day)
    return (client, d, d, d, category, booked, completed, no_shows, revenue, channel, ts(day, 23))


def deployment(client, categories=("web_analytics", "ad_platform", "booking_system"), platforms=("google_ads",),
               date_shift=False, threshold=None, window=None, quality=None, overrides=()):
    sources = []
    if "web_analytics" in categories:
        sources.append(("web_analytics_export", "web_event_export", "web_analytics", "web_daily"))
    if "ad_platform" in categories:
        for p in platforms:
            sources.append((p.replace("_", " "), p, "ad_platform", f"{p}_campaigns"))
    if "booking_system" in categories:
        sources.append(("Booking System", "booking_export", "booking_system", None))
    q = {"max_lag_days": None, "min_rows_daily_performance": None, "min_rows_reconciliation": None,
         "min_rows_booking_funnel": None, "min_rows_kpi_summary": None, "stddev_multiplier": None, "max_warn_flags": None}
    q.update(quality or {})
    return (client, client.title(), f"{client}_00", date_shift, threshold, window, tuple(q.values()), list(overrides), sources)


def tables(spark, events=(), ads=(), bookings=(), deployments=()):
    from campaignwatch.plans.build import Inputs

    return Inputs(
        deployments=spark.createDataFrame(list(deployments), schemas.DEPLOYMENTS),
        web_events=spark.createDataFrame(list(events), schemas.WEB_EVENTS),
        ad_daily=spark.createDataFrame(list(ads), schemas.AD_DAILY),
        bookings=spark.createDataFrame(list(bookings), schemas.BOOKINGS),
    )


def report(run_id, client, run_ts, status="success", checks=(), generated=True, metadata="{}"):
    return (run_id, client, run_ts, run_ts if generated else None, status, metadata, list(checks))


def check(name, passed, severity="CRITICAL", value="1", threshold="0"):
    return (name, severity, value, threshold, passed)
