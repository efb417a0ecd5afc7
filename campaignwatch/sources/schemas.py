"""Declared schemas of the raw inputs, the landed feeds and the marts.

The column names and order of the feed and mart contracts are the public
interface of the reporting layer; every writer selects exactly these.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, DATE, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.DateType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def array_of(*fields: tuple[str, T.DataType]) -> T.ArrayType:
    return T.ArrayType(struct(*fields), True)


WEB_EVENTS = struct(
    ("event_date", S), ("event_ts", TS), ("event_name", S), ("user_pseudo_id", S), ("client_id", S),
    ("traffic_source", struct(("source", S), ("medium", S), ("name", S))),
    ("ecommerce", struct(("purchase_revenue_in_usd", D), ("transaction_id", S))),
    ("event_params", array_of(("key", S), ("value", struct(("string_value", S), ("int_value", L), ("double_value", D))))),
    ("ingested_at", TS),
)

AD_DAILY = struct(
    ("client_id", S), ("source_date", DATE), ("date", DATE), ("platform", S), ("account_id", L),
    ("campaign_id", L), ("campaign_name", S), ("matched_ga4_campaign", S), ("impressions", L),
    ("clicks", L), ("spend", D), ("platform_reported_conversions", L), ("extracted_at", TS),
)

BOOKINGS = struct(
    ("client_id", S), ("source_date", DATE), ("date", DATE), ("booking_date", DATE), ("service_category", S),
    ("appointments_booked", L), ("appointments_completed", L), ("no_shows", L),
    ("booking_revenue", D), ("acquisition_channel", S), ("extracted_at", TS),
)

DEPLOYMENTS = struct(
    ("client_id", S), ("display_name", S), ("dataset_prefix", S), ("date_shift", B),
    ("reconciliation_threshold_pct", L), ("rolling_window_days", L),
    ("quality", struct(
        ("max_lag_days", L), ("min_rows_daily_performance", L), ("min_rows_reconciliation", L),
        ("min_rows_booking_funnel", L), ("min_rows_kpi_summary", L), ("stddev_multiplier", L),
        ("max_warn_flags", L),
    )),
    ("severity_overrides", array_of(("check", S), ("severity", S))),
    ("sources", array_of(("name", S), ("connector", S), ("category", S), ("table_name", S))),
)

CHECK_FIELDS = (("check", S), ("severity", S), ("value", S), ("threshold", S), ("passed", B))
CHECKS = array_of(*CHECK_FIELDS)
CHECK_RESULT = "array<struct<check:string,severity:string,value:string,threshold:string,passed:boolean>>"

RUN_REPORTS = struct(
    ("run_id", L), ("client_id", S), ("run_ts", TS), ("generated_at", TS),
    ("pipeline_status", S), ("metadata", S), ("checks", CHECKS),
)

# Feed contracts, one per source category, in their declared column order.
WEB_FEED = struct(
    ("source_date", DATE), ("date", DATE), ("source", S), ("medium", S), ("campaign", S),
    ("sessions", L), ("users", L), ("new_users", L), ("engaged_sessions", L),
    ("purchases", L), ("purchase_revenue", D),
)
AD_FEED = struct(
    ("source_date", DATE), ("date", DATE), ("platform", S), ("campaign_name", S),
    ("matched_ga4_campaign", S), ("impressions", L), ("clicks", L), ("spend", D),
    ("platform_reported_conversions", L),
)
BOOKING_FEED = struct(
    ("source_date", DATE), ("date", DATE), ("booking_date", DATE), ("service_category", S),
    ("appointments_booked", L), ("appointments_completed", L), ("no_shows", L),
    ("booking_revenue", D), ("acquisition_channel", S),
)

CATEGORY_SCHEMAS = {
    "web_analytics": WEB_FEED,
    "ad_platform": AD_FEED,
    "booking_system": BOOKING_FEED,
}

# Mart contracts (without the client_id key that leads every stored mart).
DAILY_PERFORMANCE = struct(
    ("date", DATE), ("platform", S), ("campaign", S), ("spend", D), ("clicks", L),
    ("impressions", L), ("ga4_sessions", L), ("ga4_purchases", L), ("ga4_revenue", D),
    ("platform_conversions", L), ("cpa", D), ("roas", D),
)
RECONCILIATION = struct(
    ("date", DATE), ("platform", S), ("ga4_purchases", L), ("platform_conversions", L),
    ("absolute_discrepancy", L), ("discrepancy_pct", D), ("baseline_status", S), ("is_flagged", B),
)
BOOKING_FUNNEL = struct(
    ("date", DATE), ("spend", D), ("ga4_sessions", L), ("appointments_booked", L),
    ("appointments_completed", L), ("no_shows", L), ("booking_revenue", D),
    ("cost_per_booking", D), ("revenue_per_spend_dollar", D),
)
KPI_SUMMARY = struct(
    ("rolling_window_days", L), ("window_start", DATE), ("window_end", DATE), ("spend", D),
    ("clicks", L), ("impressions", L), ("ga4_sessions", L), ("ga4_purchases", L),
    ("ga4_revenue", D), ("platform_conversions", L), ("cost_per_booking", D),
    ("no_show_rate", D), ("reconciliation_flag_count", L),
)

MART_SCHEMAS = {
    "daily_performance": DAILY_PERFORMANCE,
    "reconciliation": RECONCILIATION,
    "booking_funnel": BOOKING_FUNNEL,
    "kpi_summary": KPI_SUMMARY,
}


def column_list(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
