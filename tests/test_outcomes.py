"""Runs in which single clients fail, marts that a client no longer has, and runs for one client alone."""

import datetime as dt
import json

import pytest

from campaignwatch.plans import jobs
from tests.builders import ad, booking, deployment, event, tables
from tests.conftest import data_dir

UTC = dt.timezone.utc
DAYS = ["2026-06-01", "2026-06-02"]


def rows_of(client):
    return {"events": [event(client, d, "session_start", "1.1", 1) for d in DAYS], "ads": [ad(client, d, "google_ads", "Sale", "Sale") for d in DAYS],
            "bookings": [booking(client, d) for d in DAYS]}


def inputs(spark, deployments, more_events=()):
    parts = [rows_of(d[0]) for d in deployments]
    return tables(spark, [*(e for p in parts for e in p["events"]), *more_events], [a for p in parts for a in p["ads"]],
                  [b for p in parts for b in p["bookings"]], deployments)


def with_sources(client, *sources):
    return (*deployment(client)[:-1], list(sources))


WEB, ADS = ("web", "web_event_export", "web_analytics", "web"), ("ads", "google_ads", "ad_platform", "ads")


def test_outcomes_agree_with_the_check_run(spark):
    root = data_dir("sf0.001")
    failed = {}
    for r in jobs.quality_check_run(spark, root).where("NOT passed").collect():
        failed.setdefault(r.client_id, []).append(r.check)
    for r in jobs.nightly_run_outcomes(spark, root).collect():
        assert r.failed_step is not None or r.failed_checks == sorted(failed.get(r.client_id, []))
