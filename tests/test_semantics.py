"""Hand-worked cases for the metric rules of the marts, checks and alerts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from campaignwatch.operators import marts as M
from campaignwatch.operators.allocation import allocate_by_weight_rank, allocate_largest_remainder
from campaignwatch.plans.build import ReportingBuild
from campaignwatch.sources import schemas
from tests.builders import ad, booking, check, deployment, event, tables, ts

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_discrepancy_truth_table(spark):
    df = spark.createDataFrame(
        [(0, 0, 8), (0, 3, 8), (25, 27, 8), (25, 22, 8), (5, None, 8), (4, 5, 25)],
        "g bigint, p bigint, t bigint",
    )
    parts = M.classify_discrepancy(F.col("g"), F.col("p"), F.col("t"))
    out = df.select("g", "p", *[v.alias(k) for k, v in parts.items()])
    got = {(r.g, r.p): (r.absolute_discrepancy, r.discrepancy_pct, r.baseline_status, r.is_flagged) for r in out.collect()}
    assert got[(0, 0)] == (0, 0.0, "zero_baseline", False)
    assert got[(0, 3)] == (3, None, "zero_baseline", True)
    assert got[(25, 27)] == (2, 8.0, "normal", False)  # strict comparison on the rounded percentage
    assert got[(25, 22)] == (3, -12.0, "normal", True)
    assert got[(5, None)] == (None, None, "normal", None)
    assert got[(4, 5)] == (1, 25.0, "normal", False)


def _one_client(spark, events=(), ads=(), bookings=(), **dep):
    return tables(spark, events, ads, bookings, [deployment("c1", **dep)])


def test_unmatched_ad_has_zero_outcomes_and_null_ratios(spark):
    t = _one_client(spark, [event("c1", "2026-09-01", "purchase", "1.1", sid=1, revenue=20.0)],
                    [ad("c1", "2026-09-01", "google_ads", "Brand", None, spend=40.0)])
    perf = ReportingBuild(t).daily_performance.collect()
    assert len(perf) == 1
    r = perf[0]
    assert (r.ga4_sessions, r.ga4_purchases, r.ga4_revenue, r.cpa, r.roas) == (0, 0, 0.0, None, None)


def test_matched_campaign_without_revenue_has_zero_roas(spark):
    t = _one_client(spark, [event("c1", "2026-09-01", "page_view", "1.1", sid=1, campaign="Sale")],
                    [ad("c1", "2026-09-01", "google_ads", "Ad", "sale", spend=40.0)])
    r = ReportingBuild(t).daily_performance.collect()[0]
    assert (r.ga4_sessions, r.ga4_revenue, r.cpa, r.roas) == (1, 0.0, None, 0.0)


def test_case_variants_duplicate_the_ad_row_unless_folded(spark):
    ev = [event("c1", "2026-09-01", "purchase", "1.1", sid=1, campaign="Sale", revenue=10.0),
          event("c1", "2026-09-01", "purchase", "2.2", sid=2, campaign="SALE", revenue=5.0),
          event("c1", "2026-09-01", "page_view", "3.3", sid=3, campaign="sale ")]
    t = _one_client(spark, ev, [ad("c1", "2026-09-01", "google_ads", "Ad", "sale", spend=30.0)])
    assert len(ReportingBuild(t).daily_performance.collect()) == 2
    folded = ReportingBuild(t, fold_case=True).daily_performance.collect()
    assert len(folded) == 1
    assert (folded[0].ga4_purchases, folded[0].ga4_revenue, folded[0].spend) == (2, 15.0, 30.0)


def test_two_ad_campaigns_on_one_web_campaign_count_its_purchases_twice(spark):
    ev = [event("c1", "2026-09-01", "purchase", f"{i}.1", sid=i, campaign="x") for i in range(5)]
    ads = [ad("c1", "2026-09-01", "google_ads", "A", "x", conv=4), ad("c1", "2026-09-01", "google_ads", "B", "X", conv=4)]
    rec = ReportingBuild(_one_client(spark, ev, ads)).reconciliation.collect()
    assert [(r.ga4_purchases, r.platform_conversions) for r in rec] == [(10, 8)]


def test_booking_only_day_shows_zero_spend_and_null_ratios(spark):
    ev = [event("c1", "2026-09-01", "page_view", "1.1", sid=1)]
    t = _one_client(spark, ev, [ad("c1", "2026-09-01", "google_ads", "Ad", "sale")],
                    [booking("c1", "2026-09-02", booked=3)])
    f = {r.date: r for r in ReportingBuild(t).booking_funnel.collect()}
    assert set(f) == {D(2026, 9, 1), D(2026, 9, 2)}
    day2 = f[D(2026, 9, 2)]
    assert (day2.spend, day2.ga4_sessions, day2.appointments_booked, day2.cost_per_booking, day2.revenue_per_spend_dollar) == (
        0.0, 0, 3, None, None)
    day1 = f[D(2026, 9, 1)]
    assert (day1.appointments_booked, day1.cost_per_booking) == (0, None)


def test_configured_booking_feed_without_rows_empties_the_window(spark):
    ev = [event("c1", "2026-09-01", "page_view", "1.1", sid=1)]
    t = _one_client(spark, ev, [ad("c1", "2026-09-01", "google_ads", "Ad", "sale")])
    k = ReportingBuild(t).kpi_summary.collect()
    assert len(k) == 1
    r = k[0]
    assert (r.window_start, r.window_end, r.spend, r.ga4_sessions, r.reconciliation_flag_count) == (None, None, None, None, 0)


def test_lagging_feed_sets_the_window_end_and_divergence(spark):
    ev = [event("c1", "2026-07-20", "page_view", "1.1", sid=1)]
    ads = [ad("c1", "2026-07-19", "google_ads", "Ad", "sale")]
    t = _one_client(spark, ev, ads, [booking("c1", "2026-07-20")])
    b = ReportingBuild(t, start=D(2026, 7, 1), end=D(2026, 7, 31), as_of=D(2026, 7, 21))
    w = b.windows.collect()[0]
    assert (w.window_start, w.window_end) == (D(2026, 6, 22), D(2026, 7, 19))
    d = b.checks()["divergence"].collect()[0]
    assert (d.divergence_days, d.passed) == (1, True)


@pytest.mark.parametrize("latest,lag,passed", [("2026-07-16", -1, False), ("2026-07-15", 0, True), ("2026-07-14", 1, False)])
def test_presentation_alignment(spark, latest, lag, passed):
    ev = [event("c1", latest, "page_view", "1.1", sid=1)]
    t = _one_client(spark, ev, [ad("c1", latest, "google_ads", "Ad", "sale")])
    b = ReportingBuild(t, start=D(2026, 7, 1), end=D(2026, 7, 31), as_of=D(2026, 7, 16))
    r = b.checks()["presentation_alignment"].collect()[0]
    assert (r.expected_date, r.lag_days, r.passed) == (D(2026, 7, 15), lag, passed)


def test_missing_marts_are_listed(spark):
    t = _one_client(spark)
    b = ReportingBuild(t)
    built = spark.createDataFrame([("c1", "daily_performance"), ("c1", "reconciliation")], "client_id string, mart string")
    from campaignwatch.operators.quality import expected_marts_check

    r = expected_marts_check(b.settings, built).collect()[0]
    assert r.missing == ["kpi_summary", "booking_funnel"] and r.passed is False


def test_anomaly_warm_up_flags_only_the_second_day(spark):
    ev = [event("c1", d, "page_view", "1.1", sid=1) for d in ("2026-09-01", "2026-09-02", "2026-09-03")]
    ads = [ad("c1", "2026-09-01", "google_ads", "Ad", "sale", spend=10.0),
           ad("c1", "2026-09-02", "google_ads", "Ad", "sale", spend=11.0),
           ad("c1", "2026-09-03", "google_ads", "Ad", "sale", spend=9.0)]
    scores = ReportingBuild(_one_client(spark, ev, ads)).anomaly_scores()
    assert rows(scores, "date", "is_anomaly") == [(D(2026, 9, 1), False), (D(2026, 9, 2), True), (D(2026, 9, 3), False)]


def test_rolling_frame_counts_rows_not_days(spark):
    days = ["2026-09-01", "2026-09-05", "2026-09-20"]
    ev = [event("c1", d, "page_view", "1.1", sid=1) for d in days]
    ads = [ad("c1", d, "google_ads", "Ad", "sale", spend=s) for d, s in zip(days, (10.0, 20.0, 30.0))]
    scores = ReportingBuild(_one_client(spark, ev, ads, window=3)).anomaly_scores()
    last = [r for r in scores.collect() if r.date == D(2026, 9, 20)][0]
    assert last.rolling_avg == pytest.approx(15.0) and last.rolling_stddev == pytest.approx(5.0)


def test_shifted_checks_use_the_shifted_window(spark):
    # Old data with the shift on: a flag on the last day must still count.
    ev = [event("c1", "2026-09-01", "purchase", "1.1", sid=1, campaign="x"),
          event("c1", "2026-09-02", "purchase", "1.1", sid=1, campaign="x")]
    ads = [ad("c1", "2026-09-01", "google_ads", "Ad", "x", conv=1), ad("c1", "2026-09-02", "google_ads", "Ad", "x", conv=9)]
    b = ReportingBuild(_one_client(spark, ev, ads, bookings=(), date_shift=True, categories=("web_analytics", "ad_platform")))
    r = b.checks()["reconciliation_flags"].collect()[0]
    assert (r.flag_count, r.historical_count, r.passed) == (1, 1, False)


def test_null_session_counts_a_user_but_no_session(spark):
    from campaignwatch.operators.web import web_daily

    t = _one_client(spark, [event("c1", "2026-09-01", "user_engagement", "1.1", sid=None)])
    r = web_daily(t.web_events).collect()[0]
    assert (r.sessions, r.users, r.engaged_sessions) == (0, 1, 0)


def test_repeated_session_parameter_fails(spark):
    from campaignwatch.operators.web import web_daily

    e = event("c1", "2026-09-01", "page_view", "1.1", sid=1, params=[("ga_session_id", (None, 2, None))])
    t = _one_client(spark, [e])
    with pytest.raises(Exception, match="more than once"):
        web_daily(t.web_events).collect()


def test_malformed_event_day_fails(spark):
    from campaignwatch.operators.web import normalize_events

    e = list(event("c1", "2026-09-01", "page_view", "1.1", sid=1))
    e[0] = "2026-9-1"  # made-up malformed day text
    t = _one_client(spark, [tuple(e)])
    with pytest.raises(Exception):
        normalize_events(t.web_events).collect()


def test_allocation_methods(spark):
    df = spark.createDataFrame([("g", "a", 6, 7), ("g", "b", 3, 7), ("g", "c", 1, 7)], "g string, k string, w bigint, total bigint")
    lr = allocate_largest_remainder(df, ["g"], "total", "w", ["k"])
    wr = allocate_by_weight_rank(df, ["g"], "total", "w", ["k"])
    assert rows(lr, "k", "allocated") == [("a", 4), ("b", 2), ("c", 1)]
    assert rows(wr, "k", "allocated") == [("a", 5), ("b", 2), ("c", 0)]


def test_allocation_edges(spark):
    df = spark.createDataFrame(
        [("zero", "a", 0, 3), ("zero", "b", 0, 3), ("neg", "a", 2, -1), ("tie", "a", 1, 1), ("tie", "b", 1, 1)],
        "g string, k string, w bigint, total bigint",
    )
    wr = {(r.g, r.k): r.allocated for r in allocate_by_weight_rank(df, ["g"], "total", "w", ["k"]).collect()}
    assert wr[("zero", "a")] == 1 and wr[("zero", "b")] == 1  # at most one unit each when all weights are 0
    assert wr[("neg", "a")] == 0
    lr = {(r.g, r.k): r.allocated for r in allocate_largest_remainder(df, ["g"], "total", "w", ["k"]).collect()}
    assert (lr[("tie", "a")], lr[("tie", "b")]) == (1, 0)


def _reports(spark, rows_):
    return spark.createDataFrame(rows_, schemas.RUN_REPORTS)


def test_late_event_profile_counts_rows_landing_after_a_day(spark):
    from campaignwatch.operators.freshness import late_event_profile

    on_time = event("c1", "2026-09-01", "page_view", "1.1", sid=1)
    late = list(event("c1", "2026-09-01", "page_view", "1.1", sid=1))
    late[8] = ts("2026-09-03", 13)  # landed two days after it happened
    t = _one_client(spark, [on_time, on_time, tuple(late)])
    r = late_event_profile(t.web_events).collect()[0]
    assert (r.events, r.late_events, r.late_share, r.max_delay_hours) == (3, 1, 0.3333, 49.0)


def test_approximate_feed_stays_within_bounds_and_is_exact_on_small_groups(spark):
    from campaignwatch.operators.web import web_daily, web_daily_approx

    big = [event("c1", "2026-09-01", "page_view", f"{i}.7", sid=i % 3, campaign="Big") for i in range(6000)]
    big += [event("c1", "2026-09-01", "first_visit", f"{i}.7", sid=i % 3, campaign="Big") for i in range(0, 6000, 7)]
    small = [event("c1", "2026-09-01", "user_engagement", f"{i}.9", sid=1, campaign="Small") for i in range(3)]
    t = _one_client(spark, big + small)
    exact = {r.campaign: r for r in web_daily(t.web_events).collect()}
    approx = {r.campaign: r for r in web_daily_approx(t.web_events).collect()}
    assert approx["Small"] == exact["Small"]
    for c in ("sessions", "users", "new_users"):
        e, a = exact["Big"][c], approx["Big"][c]
        assert abs(a - e) <= 0.1 * e, (c, e, a)
    assert approx["Big"].engaged_sessions == 0 and approx["Big"].purchases == exact["Big"].purchases


def test_invalid_severity_override_rejects_the_client(spark):
    from campaignwatch.operators.settings import check_severities, effective_settings

    ok = deployment("c1", overrides=[("spend_anomaly", "Critical")])
    bad = deployment("c2", overrides=[("spend_anomaly", "loud")])
    good = spark.createDataFrame([ok], schemas.DEPLOYMENTS)
    sev = {(r.check, r.is_override): r.severity for r in check_severities(good).collect()}
    assert sev[("spend_anomaly", True)] == "CRITICAL" and sev[("presentation_alignment", False)] == "CRITICAL"
    with pytest.raises(Exception, match="invalid severity override for client c2"):
        effective_settings(spark.createDataFrame([ok, bad], schemas.DEPLOYMENTS)).collect()
