"""Period comparison, session tags and first reports on a few rows; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from campaignwatch.operators import arrivals
from campaignwatch.plans.build import ReportingBuild
from tests.builders import ad, booking, deployment, event, tables, ts


def test_scorecard_beside_the_period_before(spark):
    days = ("2026-10-30", "2026-10-31")
    t = tables(
        spark,
        events=[event("c", d, "session_start", "1.1", i) for i, d in enumerate(days)],
        ads=[ad("c", d, "google_ads", "Sale", "Sale", spend=s) for d, s in zip(days, (10.0, 15.0))],
        bookings=[booking("c", "2026-10-31")],
        deployments=[deployment("c", window=1), deployment("idle")],
    )
    rows = ReportingBuild(t).kpi_comparison().collect()
    assert len(rows) == 20
    by = {(r.client_id, r.metric): r for r in rows}
    spend, cost = by["c", "spend"], by["c", "cost_per_booking"]
    assert (spend.previous_start, spend.previous_end) == (dt.date(2026, 10, 30), dt.date(2026, 10, 30))
    assert (spend.current_value, spend.previous_value, spend.change_pct) == (15.0, 10.0, 50.0)
    assert (cost.current_value, cost.previous_value, cost.change_pct) == (7.5, None, None)
    assert by["idle", "spend"].previous_start is None and by["idle", "reconciliation_flag_count"].previous_value == 0


def test_tags_come_from_the_first_value_and_are_decoded(spark):
    urls = {
        "https://a.example/?utm_source=x&utm_source=y": "x",
        "https://a.example/?p=1&utm_source=Caf%C3%A9+Bar#utm_source=z": "Café Bar",
        "https://a.example/?utm_source=&utm_source=y": "",
        "https://a.example/?my_utm_source=y": "",
        "https://a.example/?utm_source=50%": "50%",
    }
    df = spark.createDataFrame(list(urls.items()), "url string, tag string")
    found = df.select("tag", arrivals.decoded(arrivals.url_tag("url", "source")).alias("found"))
    assert found.where(~F.col("tag").eqNullSafe(F.col("found"))).collect() == []


def test_rows_that_land_after_the_first_report_are_a_change(spark):
    ads = [ad("c", "2026-10-01", "google_ads", "Sale", "Sale", spend=10.0, extracted=ts("2026-10-02", 6)),
           ad("c", "2026-10-01", "google_ads", "Sale", "Sale", spend=2.5, extracted=ts("2026-10-02", 7))]
    t = tables(spark, ads=ads)
    out = arrivals.first_report_restatement(t.web_events, t.ad_daily, t.bookings).where("metric = 'spend'").first()
    assert (out.first_value, out.final_value, out.change) == (10.0, 12.5, 2.5)
