"""Named reporting queries: each takes a SparkSession and the folder holding
the input tables, and returns a DataFrame.

These are the entry points a scheduler or notebook calls; each builds the
stages it needs with ``ReportingBuild`` and selects the published columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignwatch.operators import alerts as A
from campaignwatch.operators import arrivals as R
from campaignwatch.operators import marts as M
from campaignwatch.operators import settings as S
from campaignwatch.operators import spend_levels as L
from campaignwatch.operators import web as W
from campaignwatch.plans.build import Inputs, ReportingBuild
from campaignwatch.sources import feeds as FD
from campaignwatch.sources.schemas import MART_SCHEMAS, column_list
from campaignwatch.sources.tables import read_table, scan_event_shards as _scan

MART_COLUMNS = {k: ["client_id", *column_list(v)] for k, v in MART_SCHEMAS.items()}
RUN_TS = dt.datetime(2026, 11, 1, 7, 0, tzinfo=dt.timezone.utc)


def _build(spark: SparkSession, root: str, staged: bool = False, **kw) -> ReportingBuild:
    """A build over the tables in ``root``.  ``staged`` writes the shared
    stages (web feed, marts) to a fresh folder under the work folder, for
    queries that read them several times."""
    if staged:
        from campaignwatch.session import fresh_dir

        kw["stage_dir"] = fresh_dir(spark, "build")
    return ReportingBuild(Inputs.read(spark, root), **kw)


# ---- web ------------------------------------------------------------------
def scan_event_shards(spark: SparkSession, root: str, start=dt.date(2026, 9, 1), end=dt.date(2026, 9, 30)) -> DataFrame:
    return _scan(read_table(spark, root, "web_events"), start, end)


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    return W.normalize_events(read_table(spark, root, "web_events"))


def event_param_value(spark: SparkSession, root: str, key: str = "ga_session_number") -> DataFrame:
    return W.event_param_value(read_table(spark, root, "web_events"), key)


def web_daily_extract(spark: SparkSession, root: str, start=W.DEFAULT_START, end=W.DEFAULT_END) -> DataFrame:
    return W.web_daily(read_table(spark, root, "web_events"), start, end)


def web_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    return W.web_daily_approx(read_table(spark, root, "web_events"))


def web_campaign_daily(spark: SparkSession, root: str) -> DataFrame:
    return W.web_campaign_daily(web_daily_extract(spark, root))


def web_site_daily(spark: SparkSession, root: str) -> DataFrame:
    return W.web_site_daily(web_daily_extract(spark, root))


def channel_sessions(spark: SparkSession, root: str) -> DataFrame:
    return W.channel_sessions(web_daily_extract(spark, root))


def top_campaigns(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    return W.top_campaigns(web_daily_extract(spark, root), k)


def stable_user_buckets(spark: SparkSession, root: str, seed: int = 11, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    return W.stable_user_buckets(read_table(spark, root, "web_events"), seed, lo, hi)


# ---- settings and feeds -----------------------------------------------------
def effective_settings(spark: SparkSession, root: str) -> DataFrame:
    return S.effective_settings(read_table(spark, root, "deployments"))


def check_severities(spark: SparkSession, root: str) -> DataFrame:
    return S.check_severities(read_table(spark, root, "deployments"))


def raw_table_names(spark: SparkSession, root: str) -> DataFrame:
    return S.raw_table_names(read_table(spark, root, "deployments"))


def ad_feed_load(spark: SparkSession, root: str) -> DataFrame:
    return FD.ad_feed_load(read_table(spark, root, "ad_daily"), read_table(spark, root, "deployments"))


def booking_feed_load(spark: SparkSession, root: str) -> DataFrame:
    return FD.booking_feed_load(read_table(spark, root, "bookings"), read_table(spark, root, "deployments"))


def feed_union(spark: SparkSession, root: str, category: str = S.ADS) -> DataFrame:
    return FD.feed_union(
        read_table(spark, root, "deployments"),
        category,
        ad_daily=read_table(spark, root, "ad_daily"),
        bookings=read_table(spark, root, "bookings"),
        web_feed=web_daily_extract(spark, root) if category == S.WEB else None,
    )


def extraction_audit(spark: SparkSession, root: str, extracted_at=RUN_TS) -> DataFrame:
    b = _build(spark, root)
    return FD.extraction_audit(b.deployments, b.web_feed, b.ad_feed, b.booking_feed, extracted_at)


# ---- rollups and marts ------------------------------------------------------
def ad_campaign_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.ad_campaign_daily_table(read_table(spark, root, "ad_daily"))


def campaign_match(spark: SparkSession, root: str) -> DataFrame:
    ads = read_table(spark, root, "ad_daily")
    web = M.web_campaign_groups(web_daily_extract(spark, root))
    return M.campaign_match_table(M.match_campaigns(M.ad_campaign_daily(ads), web))


def booking_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.booking_daily(read_table(spark, root, "bookings"))


def daily_performance_mart(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    b = _build(spark, root, **({"as_of": as_of} if as_of else {}))
    return b.daily_performance.select(*MART_COLUMNS["daily_performance"])


def daily_performance_fold_case(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, fold_case=True).daily_performance.select(*MART_COLUMNS["daily_performance"])


def reconciliation_mart(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).reconciliation.select(*MART_COLUMNS["reconciliation"])


def discrepancy_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return M.discrepancy_by_campaign(b.pairs, b.settings)


def booking_funnel_mart(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True).booking_funnel.select(*MART_COLUMNS["booking_funnel"])


def kpi_summary_mart(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True).kpi_summary.select(*MART_COLUMNS["kpi_summary"])


def kpi_summary_no_bookings(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True, use_bookings=False).kpi_summary.select(*MART_COLUMNS["kpi_summary"])


def spend_daily(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).spend_daily


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True).date_spine


def shift_offsets(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).offsets


def source_watermarks(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).watermarks


def common_window(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).windows


def window_totals(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True).window_totals


# ---- checks -----------------------------------------------------------------
def expected_marts_check(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).expected_marts_check()


def watermark_divergence_check(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).divergence_check()


def presentation_alignment_check(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).alignment_check()


def mart_row_count_check(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True).checks()["row_counts"]


def null_key_check(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True).checks()["nulls"]


def spend_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True).anomaly_scores()


def spend_anomaly_check(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True).anomaly_check()


def reconciliation_flag_check(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True).flag_check()


def quality_check_run(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True).quality_check_run()


# ---- report history and alerts ---------------------------------------------
def quality_report_read(spark: SparkSession, root: str) -> DataFrame:
    return A.quality_report_read(read_table(spark, root, "run_reports"))


def check_history(spark: SparkSession, root: str) -> DataFrame:
    return A.check_history(read_table(spark, root, "run_reports"))


def alert_decisions(spark: SparkSession, root: str) -> DataFrame:
    return A.alert_decisions(read_table(spark, root, "run_reports"))


def alert_digests(spark: SparkSession, root: str) -> DataFrame:
    return A.alert_digests(alert_decisions(spark, root))


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    return A.alert_incidents(alert_decisions(spark, root))


def alert_actions(spark: SparkSession, root: str) -> DataFrame:
    return A.alert_actions(alert_decisions(spark, root))


def alert_dispatch_run(spark: SparkSession, root: str) -> DataFrame:
    return A.alert_dispatch(alert_decisions(spark, root))


def service_level_report(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.operators.service import service_level_report as record

    return record(read_table(spark, root, "run_reports"))


# ---- allocation -------------------------------------------------------------
def allocate_conversions_largest_remainder(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.operators.allocation import allocate_conversions

    ads = read_table(spark, root, "ad_daily")
    web = M.web_campaign_groups(web_daily_extract(spark, root))
    return allocate_conversions(M.match_campaigns(M.ad_campaign_daily(ads), web))


def allocate_conversions_two_way(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.operators.two_way import allocate_conversions_two_way as allocate

    web = M.web_campaign_groups(web_daily_extract(spark, root))
    return allocate(M.match_campaigns(M.ad_campaign_daily(read_table(spark, root, "ad_daily")), web))


def allocate_bookings_by_weight(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.operators.allocation import allocate_bookings

    return allocate_bookings(channel_sessions(spark, root), booking_daily(spark, root))


# ---- the nightly job and its steps -------------------------------------------
def _warehouse(spark: SparkSession, name: str):
    from campaignwatch.session import fresh_dir
    from campaignwatch.sources.warehouse import Warehouse

    return Warehouse(spark, fresh_dir(spark, name))


def extract_step_run(spark: SparkSession, root: str, extracted_at=RUN_TS) -> DataFrame:
    """Land every client's feeds as raw tables; the rows landed per source."""
    from campaignwatch.plans.runs import RunParams, extract

    return extract(Inputs.read(spark, root), _warehouse(spark, "extract"), RunParams(run_ts=extracted_at, start=W.DEFAULT_START))


def transform_step_run(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Land the feeds again and rebuild the four marts; rows written per client and mart."""
    from campaignwatch.plans.runs import RunParams, extract, transform

    inputs, wh, params = Inputs.read(spark, root), _warehouse(spark, "transform"), RunParams(run_ts=run_ts, start=W.DEFAULT_START)
    extract(inputs, wh, params)
    marts = transform(inputs, wh, params)
    parts = [df.groupBy("client_id").agg(F.count(F.lit(1)).alias("rows_written")).withColumn("mart", F.lit(m)) for m, df in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("client_id", "mart", "rows_written")


def nightly_full_run(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """The whole nightly job; the report rows it appended for this run."""
    from campaignwatch.plans.runs import RunParams, nightly_run

    return nightly_run(spark, Inputs.read(spark, root), _warehouse(spark, "nightly"), RunParams(run_ts=run_ts, start=W.DEFAULT_START))


def nightly_run_outcomes(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """The whole nightly job; where each client's run ended and what it had landed."""
    from campaignwatch.plans.runs import RunParams, run_outcomes

    return run_outcomes(Inputs.read(spark, root), _warehouse(spark, "outcomes"), RunParams(run_ts=run_ts, start=W.DEFAULT_START))


def single_client_run(spark: SparkSession, root: str, client_id: str | None = None, run_ts=RUN_TS) -> DataFrame:
    """The nightly job for all clients and then for one alone; every client's marts and which of them the second run rebuilt."""
    from campaignwatch.plans.runs import RunParams, nightly_run, rebuilt_marts

    inputs, wh = Inputs.read(spark, root), _warehouse(spark, "single")
    client_id = client_id or inputs.deployments.agg(F.min("client_id")).first()[0]
    if inputs.deployments.where(F.col("client_id") == client_id).isEmpty():
        raise ValueError(f"unknown client: {client_id!r}")
    nightly_run(spark, inputs, wh, RunParams(run_ts=run_ts, start=W.DEFAULT_START))
    return rebuilt_marts(inputs, wh, RunParams(run_ts=run_ts + dt.timedelta(hours=1), start=W.DEFAULT_START), client_id)


def quality_report_append(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Run the job and append one report row per client; returns this run's rows."""
    return nightly_full_run(spark, root, run_ts).select("generated_at", "client_id", "pipeline_status", "metadata", "checks")


def checks_only_run(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Write the marts, then re-run the checks on them as found in storage."""
    from campaignwatch.plans.runs import RunParams, checks_only, extract, transform

    inputs, wh, params = Inputs.read(spark, root), _warehouse(spark, "checks"), RunParams(run_ts=run_ts, start=W.DEFAULT_START)
    extract(inputs, wh, params)
    transform(inputs, wh, params)
    results, _ = checks_only(spark, inputs, wh, params)
    return results


def nightly_backtest(spark: SparkSession, root: str, first=dt.date(2026, 8, 2), last=RUN_TS.date()) -> DataFrame:
    """Every night from ``first`` to ``last`` again, each on the rows landed by then."""
    from campaignwatch.plans.backtest import nightly_backtest as replay

    return replay(Inputs.read(spark, root), _warehouse(spark, "backtest"), first, last, W.DEFAULT_START)


# ---- incremental and streaming ------------------------------------------------
CUTOFF = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)


def web_daily_incremental(spark: SparkSession, root: str, cutoff=CUTOFF) -> DataFrame:
    from campaignwatch.plans.incremental import web_daily_incremental as run

    return run(spark, read_table(spark, root, "web_events"), _warehouse(spark, "web-incremental"), cutoff, W.DEFAULT_START, W.DEFAULT_END)


def daily_performance_incremental(spark: SparkSession, root: str, cutoff=CUTOFF) -> DataFrame:
    from campaignwatch.plans.incremental import daily_performance_incremental as run

    return run(spark, Inputs.read(spark, root), _warehouse(spark, "perf-incremental"), cutoff, W.DEFAULT_START, W.DEFAULT_END)


def device_erasure(spark: SparkSession, root: str, devices: DataFrame | None = None) -> DataFrame:
    """Store the web events and their feed, erase ``devices`` from both (by default a fixed fiftieth of them) and report what each day lost."""
    from campaignwatch.plans.erasure import WebStore

    store = WebStore(_warehouse(spark, "erasure"), W.DEFAULT_START, W.DEFAULT_END)
    store.load(read_table(spark, root, "web_events"))
    return store.erase(stable_user_buckets(spark, root).where("bucket < 200") if devices is None else devices)


def web_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the web events through the feed updater until all are read."""
    from campaignwatch.sources.schemas import WEB_EVENTS
    from campaignwatch.streaming.feeds import read_table_stream
    from campaignwatch.streaming.web_daily import WebDailyStream

    job = WebDailyStream(_warehouse(spark, "web-stream"), W.DEFAULT_START, W.DEFAULT_END)
    job.start_stream(read_table_stream(spark, root, "web_events", WEB_EVENTS)).awaitTermination()
    return job.result(spark)


def alert_decisions_stream(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.sources.schemas import RUN_REPORTS
    from campaignwatch.streaming.alerts import DecisionSink
    from campaignwatch.streaming.feeds import read_table_stream

    sink = DecisionSink(_warehouse(spark, "decision-stream"))
    sink.start_stream(read_table_stream(spark, root, "run_reports", RUN_REPORTS)).awaitTermination()
    return sink.result(spark)


def incident_state_stream(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.sources.schemas import RUN_REPORTS
    from campaignwatch.streaming.alerts import IncidentState
    from campaignwatch.streaming.feeds import read_table_stream

    state = IncidentState(_warehouse(spark, "incident-stream"))
    state.start_stream(read_table_stream(spark, root, "run_reports", RUN_REPORTS)).awaitTermination()
    return state.result(spark)


# ---- feed freshness -------------------------------------------------------------
def late_event_profile(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.operators.freshness import late_event_profile as profile

    return profile(read_table(spark, root, "web_events"))


def ad_extraction_lag(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.operators.freshness import ad_extraction_lag as lag

    return lag(read_table(spark, root, "ad_daily"))


# ---- web traffic by landing day, session tags and booking channel ------------------
def web_daily_by_landing_day(spark: SparkSession, root: str) -> DataFrame:
    return R.web_daily_by_landing_day(read_table(spark, root, "web_events"))


def session_campaign_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.session_campaign_daily(read_table(spark, root, "web_events"))


def first_report_restatement(spark: SparkSession, root: str) -> DataFrame:
    return R.first_report_restatement(*[read_table(spark, root, t) for t in ("web_events", "ad_daily", "bookings")])


def booking_channel_match(spark: SparkSession, root: str) -> DataFrame:
    clients = _build(spark, root).clients_with(S.WEB, S.BOOKINGS)
    return R.booking_channel_match(channel_sessions(spark, root), read_table(spark, root, "bookings"), clients)


def campaign_booking_return(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.operators.booking_return import campaign_booking_return as returns

    clients = _build(spark, root).clients_with(S.WEB, S.ADS, S.BOOKINGS)
    return returns(read_table(spark, root, "ad_daily"), read_table(spark, root, "bookings"), web_daily_extract(spark, root), clients)


def kpi_period_comparison(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, staged=True).kpi_comparison()


def window_unique_users(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.operators.audiences import user_summaries, window_unique_users as over_windows
    from campaignwatch.session import fresh_dir

    path = fresh_dir(spark, "user-summaries")
    user_summaries(read_table(spark, root, "web_events"), W.DEFAULT_START, W.DEFAULT_END).write.parquet(path)
    return over_windows(spark.read.parquet(path))


def missing_report_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the run reports through the client timers until all are read."""
    from campaignwatch.sources.schemas import RUN_REPORTS
    from campaignwatch.streaming.feeds import read_table_stream
    from campaignwatch.streaming.missing import MissingReportAlerts

    job = MissingReportAlerts(_warehouse(spark, "missing-reports"))
    job.start_stream(read_table_stream(spark, root, "run_reports", RUN_REPORTS)).awaitTermination()
    return job.result(spark)


# ---- campaigns, journeys and levels -------------------------------------------------
def campaign_match_suggestions(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.operators.suggestions import campaign_match_suggestions as suggest

    return suggest(read_table(spark, root, "ad_daily"), web_campaign_daily(spark, root))


def channel_removal_effect(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.operators.journeys import channel_removal_effect as effect
    from campaignwatch.session import fresh_dir

    path = fresh_dir(spark, "sessions")
    R.tagged_sessions(read_table(spark, root, "web_events")).write.parquet(path)
    return effect(spark.read.parquet(path))


def session_funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    from campaignwatch.operators.journeys import session_funnel_steps as funnel

    return funnel(read_table(spark, root, "web_events"))


def spend_change_points(spark: SparkSession, root: str) -> DataFrame:
    return L.spend_change_points(read_table(spark, root, "ad_daily"))


def spend_as_known(spark: SparkSession, root: str) -> DataFrame:
    return L.spend_as_known(read_table(spark, root, "ad_daily"))


def measure_drift_check(spark: SparkSession, root: str) -> DataFrame:
    return L.measure_drift_check(*[read_table(spark, root, t) for t in ("web_events", "ad_daily", "bookings", "deployments")])


def repeated_row_impact(spark: SparkSession, root: str) -> DataFrame:
    return L.repeated_row_impact(*[read_table(spark, root, t) for t in ("web_events", "ad_daily", "bookings")])
