"""Bookings traced to ad campaigns and the monthly service record, worked out by hand."""

import pytest
from pyspark.sql import functions as F

from campaignwatch.operators.booking_return import campaign_booking_return
from campaignwatch.operators.service import service_level_report
from campaignwatch.operators.web import web_daily
from campaignwatch.plans import jobs
from campaignwatch.sources.schemas import RUN_REPORTS
from campaignwatch.sources.tables import read_table
from tests.builders import ad, booking, check, event, report, tables, ts
from tests.conftest import data_dir


def test_bookings_follow_sessions_and_then_clicks(spark):
    day = "2026-09-01"
    t = tables(
        spark,
        [event("c", day, "page_view", f"{i}.1", 1, campaign=c) for i, c in enumerate(["Sale", "SALE", "Other", "Other"])],
        [ad("c", day, "google_ads", "A", "sale", spend=30.0, clicks=3), ad("c", day, "meta_ads", "B", "Sale", spend=10.0, clicks=1),
         ad("c", day, "meta_ads", "idle", None, spend=7.0), ad("x", day, "meta_ads", "not asked for", "Sale")],
        [booking("c", day, booked=8, revenue=80.0), booking("c", day, booked=1, revenue=None, channel="bing / cpc"), booking("c", day, booked=None, revenue=5.0, channel=None)],
    )
    clients = spark.createDataFrame([("c",), ("none booked",)], "client_id string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in campaign_booking_return(t.ad_daily, t.bookings, web_daily(t.web_events), clients).collect()}
    assert got == {
        ("c", "google_ads", "A"): (30.0, 3.0, 30.0, 10.0, 1.0),
        ("c", "meta_ads", "B"): (10.0, 1.0, 10.0, 10.0, 1.0),
        ("c", "meta_ads", "idle"): (7.0, 0.0, 0.0, None, 0.0),
        ("c", None, None): (0.0, 5.0, 45.0, None, None),
        ("none booked", None, None): (0.0, 0.0, 0.0, None, None),
    }


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_no_booking_and_no_spend_is_lost(spark, name):
    root = data_dir(name)

    def totals(df, *columns):
        return {r[0]: [x or 0 for x in r[1:]] for r in df.groupBy("client_id").agg(*[F.sum(c) for c in columns]).collect()}

    booked = totals(read_table(spark, root, "bookings"), "appointments_booked", "booking_revenue")
    spent = totals(read_table(spark, root, "ad_daily"), "spend")
    got = totals(jobs.campaign_booking_return(spark, root), "bookings", "booking_revenue", "spend")
    assert got
    for client, sums in got.items():
        assert sums == pytest.approx([*booked.get(client, [0, 0]), *spent.get(client, [0])])


def test_service_record_counts_silent_nights(spark):
    bad = [check("nulls", False)]
    rows = [
        report(1, "a", ts("2026-08-30", 7), checks=bad), report(2, "a", ts("2026-08-30", 9)),  # clean after a second run
        report(3, "a", ts("2026-08-31", 7), checks=bad), report(4, "a", ts("2026-09-02", 19)), report(4, "a", ts("2026-09-02", 19)),
        report(5, "b", ts("2026-09-01", 7), status="failed", generated=False), report(6, "a", ts("2026-09-03", 7)),
    ]
    got = {(r.client_id, r.month.month): tuple(r)[2:] for r in service_level_report(spark.createDataFrame(rows, RUN_REPORTS)).collect()}
    assert got == {("a", 8): (2, 2, 1, 2, 0, 31.0), ("a", 9): (3, 2, 2, 0, 0, None), ("b", 9): (3, 0, 0, 1, 1, None)}
