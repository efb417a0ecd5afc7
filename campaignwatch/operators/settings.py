"""Per-client job settings, configured sources and check severities.

``deployments`` holds one row per client.  These operators turn it into the
parameters in force after defaults, one row per configured source, and the
severity of each check; they are small per-client frames that the marts and
checks join on ``client_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignwatch.functions import slug

DEFAULT_THRESHOLD_PCT = 10
DEFAULT_WINDOW_DAYS = 28

# Defaults of the quality thresholds when a field of ``quality`` is NULL.
QUALITY_DEFAULTS = {
    "max_lag_days": 0,
    "min_rows_daily_performance": 1,
    "min_rows_reconciliation": 1,
    "min_rows_booking_funnel": 1,
    "min_rows_kpi_summary": 1,
    "stddev_multiplier": 2,
    "max_warn_flags": 0,
}

# Default severity of every check.
CHECK_DEFAULT_SEVERITY = {
    "presentation_alignment": "CRITICAL",
    "expected_marts_built": "CRITICAL",
    "source_watermark_divergence": "WARN",
    "daily_performance_row_count": "CRITICAL",
    "reconciliation_row_count": "CRITICAL",
    "booking_funnel_row_count": "CRITICAL",
    "kpi_summary_row_count": "CRITICAL",
    "daily_performance_nulls": "CRITICAL",
    "reconciliation_nulls": "CRITICAL",
    "booking_funnel_nulls": "CRITICAL",
    "spend_anomaly": "WARN",
    "reconciliation_flag_count": "WARN",
}

VALID_SEVERITIES = ("CRITICAL", "WARN")

WEB, ADS, BOOKINGS = "web_analytics", "ad_platform", "booking_system"

# Marts in build order, with the feed categories each one needs.
MART_REQUIREMENTS = {
    "daily_performance": (WEB, ADS),
    "reconciliation": (WEB, ADS),
    "kpi_summary": (WEB, ADS),
    "booking_funnel": (WEB, ADS, BOOKINGS),
}


def _has(categories: Column, *needed: str) -> Column:
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.array_contains(categories, F.lit(c))
    return cond


def implied_marts(categories: Column) -> Column:
    """Marts the configured categories call for, in build order."""
    parts = [
        F.when(_has(categories, *needs), F.array(F.lit(name))).otherwise(F.array().cast("array<string>"))
        for name, needs in MART_REQUIREMENTS.items()
    ]
    return F.concat(*parts)


def effective_settings(deployments: DataFrame, *, validate: bool = True) -> DataFrame:
    """Job parameters and check thresholds in force per client after defaults.

    A client whose severity override is not CRITICAL or WARN (after
    upper-casing) is rejected: the query fails and names the client.
    """
    q = F.col("quality")
    cats = F.array_sort(F.array_distinct(F.transform("sources", lambda s: s["category"])))
    out = deployments.select(
        "client_id",
        F.coalesce(F.col("date_shift"), F.lit(False)).alias("date_shift"),
        F.coalesce(F.col("reconciliation_threshold_pct"), F.lit(DEFAULT_THRESHOLD_PCT).cast("bigint")).alias(
            "reconciliation_threshold_pct"
        ),
        F.coalesce(F.col("rolling_window_days"), F.lit(DEFAULT_WINDOW_DAYS).cast("bigint")).alias(
            "rolling_window_days"
        ),
        *[F.coalesce(q[k], F.lit(v).cast("bigint")).alias(k) for k, v in QUALITY_DEFAULTS.items()],
        cats.alias("categories"),
        "severity_overrides",
    )
    out = out.withColumn("expected_marts", implied_marts(F.col("categories")))
    if validate:
        bad = F.exists(
            F.coalesce(F.col("severity_overrides"), F.array()),
            lambda o: ~F.coalesce(F.upper(o["severity"]).isin(*VALID_SEVERITIES), F.lit(False)),
        )
        out = out.withColumn(
            "client_id",
            F.when(bad, F.raise_error(F.concat(F.lit("invalid severity override for client "), F.col("client_id"))))
            .otherwise(F.col("client_id")),
        )
    return out.drop("severity_overrides")


def check_severities(deployments: DataFrame) -> DataFrame:
    """Severity in force per client and check: the override upper-cased, else the default.

    The check list is a literal array, so this is a per-client ``explode``
    with no join.  When a check is overridden twice, the last entry wins.
    """
    defaults = F.array(
        *[F.struct(F.lit(k).alias("check"), F.lit(v).alias("severity")) for k, v in CHECK_DEFAULT_SEVERITY.items()]
    )
    overrides = F.coalesce(F.col("severity_overrides"), F.array().cast("array<struct<check:string,severity:string>>"))
    rows = deployments.select("client_id", overrides.alias("ov"), F.explode(defaults).alias("d"))
    hit = F.filter("ov", lambda o: o["check"] == F.col("d.check"))
    override = F.upper(F.try_element_at(hit, F.lit(-1))["severity"])
    return rows.select(
        "client_id",
        F.col("d.check").alias("check"),
        F.coalesce(override, F.col("d.severity")).alias("severity"),
        (F.size(hit) > 0).alias("is_override"),
    )


def configured_sources(deployments: DataFrame) -> DataFrame:
    """One row per client and element of ``sources``, with its raw table name."""
    rows = deployments.select(
        "client_id", "dataset_prefix", F.posexplode("sources").alias("source_pos", "s")
    )
    return rows.select(
        "client_id",
        "dataset_prefix",
        "source_pos",
        F.col("s.name").alias("source_name"),
        F.col("s.connector").alias("connector"),
        F.col("s.category").alias("category"),
        F.coalesce(F.col("s.table_name"), slug(F.col("s.name"))).alias("table_name"),
    )


def raw_table_names(deployments: DataFrame) -> DataFrame:
    """Raw-layer table per client and configured source, and the client's mart layer."""
    src = configured_sources(deployments)
    return src.select(
        "client_id",
        "source_name",
        "category",
        "table_name",
        F.concat(F.col("dataset_prefix"), F.lit("_raw."), F.col("table_name")).alias("qualified_name"),
        F.concat(F.col("dataset_prefix"), F.lit("_marts")).alias("mart_layer"),
    )
