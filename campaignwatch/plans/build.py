"""The reporting build: every client's feeds, marts and checks as one Spark plan.

``ReportingBuild`` holds the raw inputs and the run parameters and exposes
each stage as a lazily built ``DataFrame``.  A stage used by several later
stages (the web feed, the campaign match, the offsets) is built once per
build object, so Spark sees one subtree and reuses its exchange instead of
recomputing it.  All clients are processed together; ``client_id`` leads
every key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignwatch.operators import marts as M
from campaignwatch.operators import periods as P
from campaignwatch.operators import quality as Q
from campaignwatch.operators import settings as S
from campaignwatch.operators import web as W
from campaignwatch.sources import feeds as FD
from campaignwatch.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    deployments: DataFrame
    web_events: DataFrame
    ad_daily: DataFrame
    bookings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Inputs":
        return cls(
            deployments=read_table(spark, root, "deployments"),
            web_events=read_table(spark, root, "web_events"),
            ad_daily=read_table(spark, root, "ad_daily"),
            bookings=read_table(spark, root, "bookings"),
        )


class ReportingBuild:
    """One run of the reporting job over all clients.

    ``use_bookings=False`` builds as if no client had a booking system (the
    booking category is dropped from every client's configuration).
    ``fold_case`` lower-cases web campaigns before grouping.  ``shift=False``
    turns the date shift off for every client.  ``as_of`` may be an expression
    over ``client_id``, for clients with run dates of their own.
    """

    def __init__(
        self,
        inputs: Inputs,
        *,
        as_of: dt.date | Column = P.DEFAULT_AS_OF,
        start: dt.date | None = W.DEFAULT_START,
        end: dt.date | None = W.DEFAULT_END,
        use_bookings: bool = True,
        fold_case: bool = False,
        shift: bool = True,
        web_feed: DataFrame | None = None,
        overrides: dict[str, DataFrame] | None = None,
        stage_dir: str | None = None,
        stage_only: tuple[str, ...] | None = None,
    ):
        self.inputs = inputs
        self.as_of = as_of
        self.start = start
        self.end = end
        self.use_bookings = use_bookings
        self.fold_case = fold_case
        self.shift = shift
        self._web_feed = web_feed
        self.stage_dir = stage_dir
        self.stage_only = stage_only
        # Stages given from outside (for example marts read back from storage)
        # take the place of the lazily built ones.
        for name, df in (overrides or {}).items():
            self.__dict__[name] = df

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        """With a stage folder, write a stage that several later stages read
        and continue from the written table: it is computed once, and the
        later plans start from it instead of repeating its lineage."""
        if self.stage_dir is None or (self.stage_only is not None and name not in self.stage_only):
            return df
        path = f"{self.stage_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    # ---- configuration -------------------------------------------------
    @cached_property
    def deployments(self) -> DataFrame:
        d = self.inputs.deployments
        if not self.use_bookings:
            d = d.withColumn("sources", F.filter("sources", lambda s: s["category"] != F.lit(S.BOOKINGS)))
        if not self.shift:
            d = d.withColumn("date_shift", F.lit(False))
        return d

    @cached_property
    def settings(self) -> DataFrame:
        return self._staged("settings", S.effective_settings(self.deployments))

    @cached_property
    def severities(self) -> DataFrame:
        return S.check_severities(self.deployments)

    def clients_with(self, *categories: str) -> DataFrame:
        cond = F.lit(True)
        for c in categories:
            cond = cond & F.array_contains("categories", c)
        return self.settings.where(cond).select("client_id")

    # ---- feeds -----------------------------------------------------------
    @cached_property
    def web_feed(self) -> DataFrame:
        if self._web_feed is not None:
            return self._web_feed
        return self._staged("web_feed", W.web_daily(self.inputs.web_events, self.start, self.end))

    @cached_property
    def client_web_feed(self) -> DataFrame:
        """The web feed of clients with a web source."""
        return self.web_feed.join(self.clients_with(S.WEB), "client_id", "left_semi")

    @cached_property
    def client_web_days(self) -> DataFrame:
        """(client_id, source_date) rows of the web feed of clients with a web source,
        without building the feed when it is not given."""
        if self._web_feed is not None or (self.stage_dir is not None and self.stage_only is None):
            days = self.web_feed.select("client_id", "source_date")
        else:
            days = W.feed_days(self.inputs.web_events, self.start, self.end)
        return days.join(self.clients_with(S.WEB), "client_id", "left_semi")

    @cached_property
    def ad_feed(self) -> DataFrame:
        return FD.ad_feed_load(self.inputs.ad_daily, self.deployments)

    @cached_property
    def booking_feed(self) -> DataFrame:
        return FD.booking_feed_load(self.inputs.bookings, self.deployments)

    @cached_property
    def offsets(self) -> DataFrame:
        feeds = [self.client_web_days, self.ad_feed]
        if self.use_bookings:
            feeds.append(self.booking_feed)
        return self._staged("offsets", P.shift_offsets(self.settings, feeds, self.as_of))

    @cached_property
    def watermarks(self) -> DataFrame:
        return self._staged(
            "watermarks", P.source_watermarks(self.deployments, self.client_web_days, self.ad_feed, self.booking_feed)
        )

    @cached_property
    def windows(self) -> DataFrame:
        return self._staged("windows", P.common_window(self.settings, self.watermarks, self.offsets))

    # ---- marts -----------------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        """Ad groups of clients with web and ad sources, matched to web campaigns."""
        ads = self.ad_feed.join(self.clients_with(S.WEB, S.ADS), "client_id", "left_semi")
        groups = M.ad_campaign_daily(ads)
        web = M.web_campaign_groups(self.client_web_feed, self.fold_case)
        return M.match_campaigns(groups, web)

    @cached_property
    def daily_performance(self) -> DataFrame:
        return self._staged("daily_performance", M.daily_performance(self.pairs, self.offsets))

    @cached_property
    def reconciliation(self) -> DataFrame:
        return self._staged("reconciliation", M.reconciliation(self.pairs, self.offsets, self.settings))

    @cached_property
    def funnel_clients(self) -> DataFrame:
        return self.clients_with(S.WEB, S.ADS, S.BOOKINGS)

    @cached_property
    def booking_funnel(self) -> DataFrame:
        fc = self.funnel_clients
        perf = self.daily_performance.join(fc, "client_id", "left_semi")
        web = self.client_web_feed.join(fc, "client_id", "left_semi")
        bk = self.booking_feed.join(fc, "client_id", "left_semi")
        return self._staged("booking_funnel", M.booking_funnel(perf, web, bk, self.offsets))

    @cached_property
    def kpi_summary(self) -> DataFrame:
        funnel = self.booking_funnel if self.use_bookings else None
        return M.kpi_summary(
            self.daily_performance, self.client_web_feed, self.reconciliation, funnel, self.windows, self.offsets
        )

    def kpi_comparison(self) -> DataFrame:
        """Each scorecard figure beside that of the equally long period before its window."""
        days = F.col("rolling_window_days").cast("int")
        before = self.windows.withColumns({"window_start": F.date_sub("window_start", days), "window_end": F.date_sub("window_start", 1)})
        previous = M.kpi_summary(self.daily_performance, self.client_web_feed, self.reconciliation, self.booking_funnel, before, self.offsets)
        return M.compare_kpis(self.kpi_summary, previous)

    def use(self, name: str, df: DataFrame) -> None:
        """Continue from ``df`` (for example a mart read back from storage) for stage ``name``."""
        self.__dict__[name] = df

    def marts(self) -> dict[str, DataFrame]:
        return {
            "daily_performance": self.daily_performance,
            "reconciliation": self.reconciliation,
            "booking_funnel": self.booking_funnel,
            "kpi_summary": self.kpi_summary,
        }

    @cached_property
    def spend_daily(self) -> DataFrame:
        return M.spend_daily(self.daily_performance)

    @cached_property
    def date_spine(self) -> DataFrame:
        fc = self.funnel_clients
        spend = self.daily_performance.join(fc, "client_id", "left_semi").select("client_id", "date")
        web = P.apply_shift(self.client_web_feed.join(fc, "client_id", "left_semi").select("client_id", "source_date"), self.offsets)
        bk = P.apply_shift(self.booking_feed.join(fc, "client_id", "left_semi").select("client_id", "source_date"), self.offsets)
        return P.date_spine(spend, web.select("client_id", "date"), bk.select("client_id", "date"))

    @cached_property
    def window_totals(self) -> DataFrame:
        return M.window_totals(self.daily_performance, self.reconciliation, self.windows)

    # ---- checks ----------------------------------------------------------
    @cached_property
    def built(self) -> DataFrame:
        return Q.built_marts(self.settings)

    def profiles(self, marts: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
        marts = marts or self.marts()
        return {name: Q.mart_profile(df, name) for name, df in marts.items()}

    def max_window_days(self) -> int:
        """Largest rolling window in force (one row read from the settings)."""
        row = self.settings.agg(F.max("rolling_window_days").alias("n")).first()
        return int(row["n"] or S.DEFAULT_WINDOW_DAYS)

    def anomaly_scores(self, perf: DataFrame | None = None) -> DataFrame:
        perf = perf if perf is not None else self.daily_performance
        return Q.spend_anomaly_scores(perf, self.settings, max(self.max_window_days(), 2))

    def checks(
        self,
        *,
        marts: dict[str, DataFrame] | None = None,
        built: DataFrame | None = None,
        windows: DataFrame | None = None,
        full_run: bool = True,
    ) -> dict[str, DataFrame]:
        """Every check's own frame.  ``full_run=False`` is a checks-only run:
        no expected-marts or divergence check, and the window is the KPI
        mart's."""
        marts = marts or self.marts()
        built = built if built is not None else self.built
        windows = windows if windows is not None else self.windows
        prof = self.profiles(marts)
        perf_clients = built.where(F.col("mart") == "daily_performance").select("client_id")
        recon_clients = built.where(F.col("mart") == "reconciliation").select("client_id")
        out = {
            "presentation_alignment": Q.presentation_alignment_check(
                prof["daily_performance"], perf_clients, self.settings, self.as_of
            ),
            "row_counts": Q.mart_row_count_check(prof, built, self.settings),
            "nulls": Q.null_key_check(prof, built),
            "spend_anomaly": Q.spend_anomaly_check(self.anomaly_scores(marts["daily_performance"]), perf_clients, windows),
            "reconciliation_flags": Q.reconciliation_flag_check(
                marts["reconciliation"], recon_clients, windows, self.settings
            ),
        }
        if full_run:
            out["expected_marts"] = Q.expected_marts_check(self.settings, built)
            out["divergence"] = self.divergence_check()
        return out

    # Single checks from their own inputs, for use without the whole suite.
    def expected_marts_check(self) -> DataFrame:
        return Q.expected_marts_check(self.settings, self.built)

    def divergence_check(self) -> DataFrame:
        has_source = self.deployments.where(F.size("sources") > 0).select("client_id")
        return Q.watermark_divergence_check(self.watermarks).join(has_source, "client_id", "left_semi")

    def alignment_check(self) -> DataFrame:
        clients = self.built.where(F.col("mart") == "daily_performance").select("client_id")
        return Q.presentation_alignment_check(Q.mart_profile(self.daily_performance, "daily_performance"), clients, self.settings, self.as_of)

    def anomaly_check(self) -> DataFrame:
        clients = self.built.where(F.col("mart") == "daily_performance").select("client_id")
        return Q.spend_anomaly_check(self.anomaly_scores(), clients, self.windows)

    def flag_check(self) -> DataFrame:
        clients = self.built.where(F.col("mart") == "reconciliation").select("client_id")
        return Q.reconciliation_flag_check(self.reconciliation, clients, self.windows, self.settings)

    def quality_check_run(self, **kw) -> DataFrame:
        c = self.checks(**kw)
        results = Q.check_results(
            expected=c.get("expected_marts"),
            divergence=c.get("divergence"),
            alignment=c["presentation_alignment"],
            row_counts=c["row_counts"],
            nulls=c["nulls"],
            anomaly=c["spend_anomaly"],
            flags=c["reconciliation_flags"],
        )
        return Q.with_severity(results, self.severities)

