"""Reference SQL for the reporting queries, composed from shared CTEs.

Rounding is half away from zero everywhere: exact decimal sums use
``round`` on the decimal, ratios use ``sign(x) * floor(abs(x) * 10^k + 0.5) / 10^k``.
Default parameters: span 2026-08-01 to 2026-10-31, as_of 2026-11-01.
"""

from __future__ import annotations


def rh(x: str, k: int) -> str:
    """Half-away-from-zero rounding of a double expression to k places."""
    f = f"{10**k}.0"
    return f"(sign({x}) * floor(abs({x}) * {f} + 0.5) / {f} + 0.0)"


AS_OF = "DATE '2026-11-01'"
SPAN = "DATE '2026-08-01' AND DATE '2026-10-31'"

SETTINGS = """
settings AS (
  SELECT client_id,
    coalesce(date_shift, false) AS date_shift,
    coalesce(reconciliation_threshold_pct, 10)::BIGINT AS reconciliation_threshold_pct,
    coalesce(rolling_window_days, 28)::BIGINT AS rolling_window_days,
    coalesce(quality.max_lag_days, 0)::BIGINT AS max_lag_days,
    coalesce(quality.min_rows_daily_performance, 1)::BIGINT AS min_rows_daily_performance,
    coalesce(quality.min_rows_reconciliation, 1)::BIGINT AS min_rows_reconciliation,
    coalesce(quality.min_rows_booking_funnel, 1)::BIGINT AS min_rows_booking_funnel,
    coalesce(quality.min_rows_kpi_summary, 1)::BIGINT AS min_rows_kpi_summary,
    coalesce(quality.stddev_multiplier, 2)::BIGINT AS stddev_multiplier,
    coalesce(quality.max_warn_flags, 0)::BIGINT AS max_warn_flags,
    list_sort(list_distinct([s.category FOR s IN sources])) AS categories,
    list_contains([s.category FOR s IN sources], 'web_analytics') AS has_web,
    list_contains([s.category FOR s IN sources], 'ad_platform') AS has_ads,
    list_contains([s.category FOR s IN sources], 'booking_system') AS has_bk
  FROM deployments
)"""

SOURCES = """
src AS (
  SELECT d.client_id, d.dataset_prefix, s.name AS source_name, s.connector, s.category,
    coalesce(s.table_name, trim(regexp_replace(lower(s.name), '[^a-z0-9]+', '_', 'g'), '_')) AS table_name
  FROM deployments d, unnest(d.sources) AS t(s)
)"""

EVENTS = f"""
ev AS (
  SELECT client_id, strptime(event_date, '%Y%m%d')::DATE AS source_date,
    coalesce(nullif(traffic_source.source, ''), '(direct)') AS source,
    coalesce(nullif(traffic_source.medium, ''), '(none)') AS medium,
    coalesce(nullif(traffic_source.name, ''), '(not set)') AS campaign,
    user_pseudo_id, event_name, ecommerce.purchase_revenue_in_usd AS revenue,
    (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS sid
  FROM web_events
  WHERE strptime(event_date, '%Y%m%d')::DATE BETWEEN {SPAN}
)"""

WEB = f"""{EVENTS},
web AS (
  SELECT client_id, source_date, source_date AS date, source, medium, campaign,
    count(DISTINCT CASE WHEN sid IS NOT NULL THEN user_pseudo_id || '|' || sid::VARCHAR END)::BIGINT AS sessions,
    count(DISTINCT user_pseudo_id)::BIGINT AS users,
    count(DISTINCT CASE WHEN event_name = 'first_visit' THEN user_pseudo_id END)::BIGINT AS new_users,
    count(DISTINCT CASE WHEN event_name = 'user_engagement' AND sid IS NOT NULL
                        THEN user_pseudo_id || '|' || sid::VARCHAR END)::BIGINT AS engaged_sessions,
    (count(*) FILTER (WHERE event_name = 'purchase'))::BIGINT AS purchases,
    round(coalesce(sum(revenue::DECIMAL(18,6)), 0), 2)::DOUBLE AS purchase_revenue
  FROM ev GROUP BY client_id, source_date, source, medium, campaign
)"""

FEEDS = f"""{SETTINGS},{SOURCES},{WEB},
cweb AS (SELECT * FROM web WHERE client_id IN (SELECT client_id FROM src WHERE category = 'web_analytics')),
ad_feed AS (
  SELECT a.* FROM ad_daily a
  WHERE EXISTS (SELECT 1 FROM src WHERE src.client_id = a.client_id AND src.category = 'ad_platform'
                AND src.connector = a.platform)
),
bk_feed AS (
  SELECT b.* FROM bookings b
  WHERE EXISTS (SELECT 1 FROM src WHERE src.client_id = b.client_id AND src.category = 'booking_system')
)"""


def offsets(with_bookings: bool = True, shift: bool = True) -> str:
    bk = "UNION ALL SELECT client_id, source_date FROM bk_feed" if with_bookings else ""
    on = "s.date_shift" if shift else "false"
    return f"""
latest AS (
  SELECT client_id, max(d) AS max_source_date FROM (
    SELECT client_id, source_date AS d FROM cweb UNION ALL SELECT client_id, source_date FROM ad_feed {bk}
  ) GROUP BY client_id
),
offsets AS (
  SELECT s.client_id, l.max_source_date,
    (CASE WHEN {on} THEN date_diff('day', l.max_source_date, {AS_OF} - 1) ELSE 0 END)::BIGINT AS shift_days
  FROM settings s LEFT JOIN latest l USING (client_id)
)"""


def pairs(fold_case: bool = False) -> str:
    campaign = "lower(campaign)" if fold_case else "campaign"
    return f"""
adg AS (
  SELECT client_id, source_date, platform, campaign_name, matched_ga4_campaign,
    sum(spend::DECIMAL(18,6)) AS spend, sum(clicks)::BIGINT AS clicks,
    sum(impressions)::BIGINT AS impressions, sum(platform_reported_conversions)::BIGINT AS conv
  FROM ad_feed
  WHERE client_id IN (SELECT client_id FROM settings WHERE has_web AND has_ads)
  GROUP BY client_id, source_date, platform, campaign_name, matched_ga4_campaign
),
webg AS (
  SELECT client_id, source_date, {campaign} AS web_campaign, sum(sessions) AS s, sum(purchases) AS p,
    sum(purchase_revenue::DECIMAL(18,6)) AS r
  FROM cweb GROUP BY client_id, source_date, {campaign}
),
pairs AS (
  SELECT a.*, w.web_campaign, w.s, w.p, w.r
  FROM adg a LEFT JOIN webg w
    ON a.client_id = w.client_id AND a.source_date = w.source_date
   AND lower(a.matched_ga4_campaign) = lower(w.web_campaign)
)"""


PERF_SELECT = f"""
  SELECT pr.client_id, (pr.source_date + o.shift_days::INTEGER) AS date, pr.platform,
    pr.campaign_name AS campaign, round(pr.spend, 2)::DOUBLE AS spend, pr.clicks, pr.impressions,
    coalesce(pr.s, 0)::BIGINT AS ga4_sessions, coalesce(pr.p, 0)::BIGINT AS ga4_purchases,
    round(coalesce(pr.r, 0), 2)::DOUBLE AS ga4_revenue, pr.conv AS platform_conversions,
    {rh("(pr.spend::DOUBLE / nullif(pr.p, 0)::DOUBLE)", 2)} AS cpa,
    {rh("(pr.r::DOUBLE / nullif(pr.spend::DOUBLE, 0.0))", 4)} AS roas
  FROM pairs pr JOIN offsets o USING (client_id)"""


def classify(g: str, p: str, t: str) -> str:
    pct = rh(f"(({p} - {g})::DOUBLE / {g}::DOUBLE * 100.0)", 2)
    return f"""
    CASE WHEN {p} IS NOT NULL THEN abs({p} - {g}) END::BIGINT AS absolute_discrepancy,
    CASE WHEN {p} IS NULL THEN NULL WHEN {g} = 0 THEN CASE WHEN {p} = 0 THEN 0.0 END ELSE {pct} END::DOUBLE AS discrepancy_pct,
    CASE WHEN {g} = 0 THEN 'zero_baseline' ELSE 'normal' END AS baseline_status,
    CASE WHEN {p} IS NULL THEN NULL WHEN {g} = 0 THEN {p} > 0 ELSE abs({pct}) > {t} END AS is_flagged"""


def marts(with_bookings: bool = True, fold_case: bool = False, shift: bool = True) -> str:
    return f"""{FEEDS},{offsets(with_bookings, shift)},{pairs(fold_case)},
perf AS ({PERF_SELECT}),
rec0 AS (
  SELECT pr.client_id, (pr.source_date + o.shift_days::INTEGER) AS date, pr.platform,
    sum(coalesce(pr.p, 0))::BIGINT AS g, sum(pr.conv)::BIGINT AS pc
  FROM pairs pr JOIN offsets o USING (client_id) GROUP BY ALL
),
rec AS (
  SELECT r.client_id, r.date, r.platform, r.g AS ga4_purchases, r.pc AS platform_conversions,
  {classify("r.g", "r.pc", "s.reconciliation_threshold_pct")}
  FROM rec0 r JOIN settings s USING (client_id)
),
fc AS (SELECT client_id FROM settings WHERE has_web AND has_ads AND has_bk),
sp AS (
  SELECT client_id, date, round(sum(spend::DECIMAL(18,6)), 2)::DOUBLE AS spend
  FROM perf WHERE client_id IN (SELECT client_id FROM fc) GROUP BY client_id, date
),
ws AS (
  SELECT w.client_id, (w.source_date + o.shift_days::INTEGER) AS date, sum(w.sessions)::BIGINT AS sessions
  FROM cweb w JOIN offsets o USING (client_id) WHERE w.client_id IN (SELECT client_id FROM fc) GROUP BY ALL
),
bs AS (
  SELECT b.client_id, (b.source_date + o.shift_days::INTEGER) AS date,
    sum(appointments_booked)::BIGINT AS booked, sum(appointments_completed)::BIGINT AS completed,
    sum(no_shows)::BIGINT AS no_shows, round(sum(booking_revenue::DECIMAL(18,6)), 2)::DOUBLE AS revenue
  FROM bk_feed b JOIN offsets o USING (client_id) WHERE b.client_id IN (SELECT client_id FROM fc) GROUP BY ALL
),
spine AS (SELECT client_id, date FROM sp UNION SELECT client_id, date FROM ws UNION SELECT client_id, date FROM bs),
funnel AS (
  SELECT sn.client_id, sn.date, coalesce(sp.spend, 0.0) AS spend, coalesce(ws.sessions, 0)::BIGINT AS ga4_sessions,
    coalesce(bs.booked, 0)::BIGINT AS appointments_booked, coalesce(bs.completed, 0)::BIGINT AS appointments_completed,
    coalesce(bs.no_shows, 0)::BIGINT AS no_shows, coalesce(bs.revenue, 0.0) AS booking_revenue,
    {rh("(sp.spend / nullif(bs.booked, 0)::DOUBLE)", 2)} AS cost_per_booking,
    {rh("(bs.revenue / nullif(sp.spend, 0.0))", 4)} AS revenue_per_spend_dollar
  FROM spine sn LEFT JOIN sp USING (client_id, date) LEFT JOIN ws USING (client_id, date) LEFT JOIN bs USING (client_id, date)
),
swm0 AS (
  SELECT src.client_id, src.source_name, src.category,
    CASE src.category
      WHEN 'web_analytics' THEN (SELECT max(source_date) FROM cweb w WHERE w.client_id = src.client_id)
      WHEN 'ad_platform' THEN (SELECT max(source_date) FROM ad_feed a WHERE a.client_id = src.client_id AND a.platform = src.connector)
      WHEN 'booking_system' THEN (SELECT max(source_date) FROM bk_feed b WHERE b.client_id = src.client_id)
    END AS source_max_date
  FROM src {"" if with_bookings else "WHERE src.category <> 'booking_system'"}
),
swm AS (SELECT *, max(source_max_date) OVER (PARTITION BY client_id, category) AS category_max_date FROM swm0),
win0 AS (
  SELECT s.client_id, s.rolling_window_days,
    CASE WHEN count(*) FILTER (WHERE w.category_max_date IS NULL) = 0
         THEN min(w.category_max_date) + o.shift_days::INTEGER END AS window_end
  FROM settings s JOIN swm w USING (client_id) JOIN offsets o USING (client_id)
  WHERE s.has_web AND s.has_ads GROUP BY s.client_id, s.rolling_window_days, o.shift_days
),
win AS (SELECT client_id, rolling_window_days, (window_end - (rolling_window_days - 1)::INTEGER) AS window_start, window_end FROM win0),
pw AS (
  SELECT p.client_id, round(sum(p.spend::DECIMAL(18,6)), 2)::DOUBLE AS spend, sum(p.clicks)::BIGINT AS clicks,
    sum(p.impressions)::BIGINT AS impressions, sum(p.platform_conversions)::BIGINT AS platform_conversions
  FROM perf p JOIN win w USING (client_id) WHERE p.date BETWEEN w.window_start AND w.window_end GROUP BY p.client_id
),
fw AS (
  SELECT r.client_id, (count(*) FILTER (WHERE r.is_flagged))::BIGINT AS flag_count
  FROM rec r JOIN win w USING (client_id) WHERE r.date BETWEEN w.window_start AND w.window_end GROUP BY r.client_id
),
webday AS (
  SELECT w.client_id, (w.source_date + o.shift_days::INTEGER) AS date, sum(w.sessions) AS s, sum(w.purchases) AS p,
    round(sum(w.purchase_revenue::DECIMAL(18,6)), 2) AS r
  FROM cweb w JOIN offsets o USING (client_id) GROUP BY ALL
),
webw AS (
  SELECT d.client_id, sum(d.s)::BIGINT AS ga4_sessions, sum(d.p)::BIGINT AS ga4_purchases, round(sum(d.r), 2)::DOUBLE AS ga4_revenue
  FROM webday d JOIN win w USING (client_id) WHERE d.date BETWEEN w.window_start AND w.window_end GROUP BY d.client_id
),
bw AS (
  SELECT f.client_id, sum(f.appointments_booked) AS booked, sum(f.no_shows) AS no_shows
  FROM funnel f JOIN win w USING (client_id) WHERE f.date BETWEEN w.window_start AND w.window_end GROUP BY f.client_id
),
kpi AS (
  SELECT w.client_id, w.rolling_window_days, w.window_start, w.window_end, pw.spend, pw.clicks, pw.impressions,
    webw.ga4_sessions, webw.ga4_purchases, webw.ga4_revenue, pw.platform_conversions,
    {rh("(pw.spend / nullif(bw.booked, 0)::DOUBLE)", 2) if with_bookings else "NULL::DOUBLE"} AS cost_per_booking,
    {rh("(bw.no_shows::DOUBLE / nullif(bw.booked, 0)::DOUBLE)", 4) if with_bookings else "NULL::DOUBLE"} AS no_show_rate,
    coalesce(fw.flag_count, 0)::BIGINT AS reconciliation_flag_count
  FROM win w LEFT JOIN pw USING (client_id) LEFT JOIN fw USING (client_id) LEFT JOIN webw USING (client_id)
  LEFT JOIN bw USING (client_id)
)"""


def _q(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


# ---- web ---------------------------------------------------------------------
WEB_DAILY_EXTRACT = _q(WEB, "SELECT * FROM web")

NORMALIZE_EVENTS = _q(
    """
ev AS (
  SELECT client_id, strptime(event_date, '%Y%m%d')::DATE AS source_date,
    coalesce(nullif(traffic_source.source, ''), '(direct)') AS source,
    coalesce(nullif(traffic_source.medium, ''), '(none)') AS medium,
    coalesce(nullif(traffic_source.name, ''), '(not set)') AS campaign,
    user_pseudo_id, event_name, ecommerce.purchase_revenue_in_usd AS purchase_revenue,
    (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS ga_session_id
  FROM web_events
)""",
    "SELECT * FROM ev",
)

EVENT_PARAM_VALUE = """
SELECT client_id, user_pseudo_id, event_ts, event_name,
  (list_filter(event_params, lambda p: p.key = 'ga_session_number'))[1].value.string_value AS string_value,
  (list_filter(event_params, lambda p: p.key = 'ga_session_number'))[1].value.int_value AS int_value,
  (list_filter(event_params, lambda p: p.key = 'ga_session_number'))[1].value.double_value AS double_value
FROM web_events
"""

SCAN_EVENT_SHARDS = """
SELECT * FROM web_events
WHERE strptime(event_date, '%Y%m%d')::DATE BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
"""

WEB_CAMPAIGN_DAILY = _q(
    WEB,
    """
SELECT client_id, source_date, campaign, sum(sessions)::BIGINT AS ga4_sessions, sum(purchases)::BIGINT AS ga4_purchases,
  sum(purchase_revenue::DECIMAL(18,6))::DOUBLE AS ga4_revenue
FROM web GROUP BY client_id, source_date, campaign""",
)

WEB_SITE_DAILY = _q(
    WEB,
    """
SELECT client_id, source_date, sum(sessions)::BIGINT AS ga4_sessions, sum(purchases)::BIGINT AS ga4_purchases,
  round(sum(purchase_revenue::DECIMAL(18,6)), 2)::DOUBLE AS ga4_revenue
FROM web GROUP BY client_id, source_date""",
)

CHANNEL_SESSIONS = _q(
    WEB + """,
ch AS (SELECT client_id, source_date, source || ' / ' || medium AS channel, sum(sessions)::BIGINT AS sessions
       FROM web GROUP BY ALL)""",
    "SELECT *, (sum(sessions) OVER (PARTITION BY client_id, source_date))::BIGINT AS day_sessions FROM ch",
)

TOP_CAMPAIGNS = _q(
    WEB + """,
t AS (SELECT client_id, campaign, sum(purchases)::BIGINT AS purchases FROM web GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY purchases DESC, campaign ASC) AS rank FROM t)""",
    "SELECT client_id, rank::BIGINT AS rank, campaign, purchases FROM r WHERE rank <= 6",
)

STABLE_USER_BUCKETS = """
WITH d AS (SELECT DISTINCT client_id, user_pseudo_id FROM web_events),
h AS (SELECT *, (('0x' || substr(md5('11||' || client_id || '||' || user_pseudo_id), 1, 12))::UBIGINT % 10000)::BIGINT AS bucket FROM d)
SELECT client_id, user_pseudo_id, bucket, 0.0 + (bucket / 10000.0) * (1.0 - 0.0) AS unit FROM h
"""

# ---- settings and feeds ------------------------------------------------------------
EFFECTIVE_SETTINGS = _q(
    SETTINGS,
    """
SELECT client_id, date_shift, reconciliation_threshold_pct, rolling_window_days, max_lag_days,
  min_rows_daily_performance, min_rows_reconciliation, min_rows_booking_funnel, min_rows_kpi_summary,
  stddev_multiplier, max_warn_flags, categories,
  CASE WHEN has_web AND has_ads THEN
    CASE WHEN has_bk THEN ['daily_performance', 'reconciliation', 'kpi_summary', 'booking_funnel']
         ELSE ['daily_performance', 'reconciliation', 'kpi_summary'] END
  ELSE []::VARCHAR[] END AS expected_marts
FROM settings""",
)

CHECK_DEFAULTS = """
defaults("check", severity) AS (VALUES
  ('presentation_alignment', 'CRITICAL'), ('expected_marts_built', 'CRITICAL'),
  ('source_watermark_divergence', 'WARN'), ('daily_performance_row_count', 'CRITICAL'),
  ('reconciliation_row_count', 'CRITICAL'), ('booking_funnel_row_count', 'CRITICAL'),
  ('kpi_summary_row_count', 'CRITICAL'), ('daily_performance_nulls', 'CRITICAL'),
  ('reconciliation_nulls', 'CRITICAL'), ('booking_funnel_nulls', 'CRITICAL'),
  ('spend_anomaly', 'WARN'), ('reconciliation_flag_count', 'WARN'))"""

CHECK_SEVERITIES = _q(
    CHECK_DEFAULTS
    + """,
ov0 AS (SELECT d.client_id, o."check" AS chk, upper(o.severity) AS severity, generate_subscripts(d.severity_overrides, 1) AS pos
            FROM deployments d, unnest(d.severity_overrides) AS t(o)),
ov AS (SELECT client_id, chk, severity FROM (SELECT *, row_number() OVER (PARTITION BY client_id, chk ORDER BY pos DESC) AS k FROM ov0) WHERE k = 1)""",
    """
SELECT d.client_id, df."check", coalesce(ov.severity, df.severity) AS severity, ov.chk IS NOT NULL AS is_override
FROM deployments d CROSS JOIN defaults df LEFT JOIN ov ON ov.client_id = d.client_id AND ov.chk = df."check"
""",
)

RAW_TABLE_NAMES = _q(
    SOURCES,
    """
SELECT client_id, source_name, category, table_name, dataset_prefix || '_raw.' || table_name AS qualified_name,
  dataset_prefix || '_marts' AS mart_layer FROM src""",
)

AD_FEED_LOAD = _q(
    SOURCES,
    """
SELECT client_id, source_date, date, platform, campaign_name, matched_ga4_campaign, impressions, clicks, spend,
  platform_reported_conversions
FROM ad_daily a
WHERE EXISTS (SELECT 1 FROM src WHERE src.client_id = a.client_id AND src.category = 'ad_platform' AND src.connector = a.platform)""",
)

BOOKING_FEED_LOAD = _q(
    SOURCES,
    """
SELECT client_id, source_date, date, booking_date, service_category, appointments_booked, appointments_completed,
  no_shows, booking_revenue, acquisition_channel
FROM bookings b
WHERE EXISTS (SELECT 1 FROM src WHERE src.client_id = b.client_id AND src.category = 'booking_system')""",
)

FEED_UNION = _q(
    SOURCES,
    """
SELECT a.client_id, src.source_name, a.source_date, a.date, a.platform, a.campaign_name, a.matched_ga4_campaign,
  a.impressions, a.clicks, a.spend, a.platform_reported_conversions
FROM ad_daily a JOIN src ON src.client_id = a.client_id AND src.category = 'ad_platform' AND src.connector = a.platform""",
)

EXTRACTION_AUDIT = _q(
    FEEDS,
    """
SELECT src.client_id, src.source_name, src.category AS source_category, src.table_name,
  (CASE src.category
    WHEN 'web_analytics' THEN (SELECT count(*) FROM web w WHERE w.client_id = src.client_id)
    WHEN 'ad_platform' THEN (SELECT count(*) FROM ad_feed a WHERE a.client_id = src.client_id AND a.platform = src.connector)
    WHEN 'booking_system' THEN (SELECT count(*) FROM bk_feed b WHERE b.client_id = src.client_id)
    ELSE 0 END)::BIGINT AS rows_loaded,
  (CASE src.category
    WHEN 'web_analytics' THEN (SELECT count(*) FROM web w WHERE w.client_id = src.client_id)
    WHEN 'ad_platform' THEN (SELECT count(*) FROM ad_feed a WHERE a.client_id = src.client_id AND a.platform = src.connector)
    WHEN 'booking_system' THEN (SELECT count(*) FROM bk_feed b WHERE b.client_id = src.client_id)
    ELSE 0 END)::BIGINT AS source_rows_loaded,
  TIMESTAMPTZ '2026-11-01 07:00:00+00' AS extracted_at
FROM src""",
)

# ---- rollups and marts ---------------------------------------------------------------
AD_CAMPAIGN_DAILY = """
SELECT client_id, source_date AS date, platform, campaign_name, matched_ga4_campaign,
  sum(spend::DECIMAL(18,6))::DOUBLE AS spend, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
  sum(platform_reported_conversions)::BIGINT AS platform_conversions
FROM ad_daily GROUP BY client_id, source_date, platform, campaign_name, matched_ga4_campaign
"""

_RAW_PAIRS = (
    WEB
    + """,
adg AS (
  SELECT client_id, source_date, platform, campaign_name, matched_ga4_campaign,
    sum(spend::DECIMAL(18,6)) AS spend, sum(platform_reported_conversions)::BIGINT AS conv
  FROM ad_daily GROUP BY client_id, source_date, platform, campaign_name, matched_ga4_campaign
),
webg AS (
  SELECT client_id, source_date, campaign AS web_campaign, sum(sessions) AS s, sum(purchases) AS p,
    sum(purchase_revenue::DECIMAL(18,6)) AS r FROM web GROUP BY client_id, source_date, campaign
),
pairs AS (
  SELECT a.*, w.web_campaign, w.s, w.p, w.r FROM adg a LEFT JOIN webg w
    ON a.client_id = w.client_id AND a.source_date = w.source_date AND lower(a.matched_ga4_campaign) = lower(w.web_campaign)
)"""
)

CAMPAIGN_MATCH = _q(
    _RAW_PAIRS,
    """
SELECT client_id, source_date AS date, platform, campaign_name, matched_ga4_campaign, web_campaign, spend::DOUBLE AS spend,
  conv AS platform_conversions, s::BIGINT AS ga4_sessions, p::BIGINT AS ga4_purchases, r::DOUBLE AS ga4_revenue
FROM pairs""",
)

BOOKING_DAILY = """
SELECT client_id, source_date, sum(appointments_booked)::BIGINT AS appointments_booked,
  sum(appointments_completed)::BIGINT AS appointments_completed, sum(no_shows)::BIGINT AS no_shows,
  round(sum(booking_revenue::DECIMAL(18,6)), 2)::DOUBLE AS booking_revenue
FROM bookings GROUP BY client_id, source_date
"""

DAILY_PERFORMANCE_MART = _q(marts(), "SELECT * FROM perf")
DAILY_PERFORMANCE_FOLD_CASE = _q(marts(fold_case=True), "SELECT * FROM perf")
RECONCILIATION_MART = _q(marts(), "SELECT * FROM rec")
BOOKING_FUNNEL_MART = _q(marts(), "SELECT * FROM funnel")
KPI_SUMMARY_MART = _q(marts(), "SELECT * FROM kpi")
KPI_SUMMARY_NO_BOOKINGS = _q(marts(with_bookings=False), "SELECT * FROM kpi")
SPEND_DAILY = _q(marts(), "SELECT client_id, date, round(sum(spend::DECIMAL(18,6)), 2)::DOUBLE AS spend FROM perf GROUP BY ALL")
SHIFT_OFFSETS = _q(marts(), "SELECT client_id, max_source_date, shift_days FROM offsets")
SOURCE_WATERMARKS = _q(marts(), "SELECT client_id, source_name, category, source_max_date, category_max_date FROM swm")
COMMON_WINDOW = _q(marts(), "SELECT client_id, rolling_window_days, window_start, window_end FROM win")
WINDOW_TOTALS = _q(
    marts(),
    """
SELECT w.client_id, pw.spend, pw.clicks, pw.impressions, pw.platform_conversions, coalesce(fw.flag_count, 0)::BIGINT AS flag_count
FROM win w LEFT JOIN pw USING (client_id) LEFT JOIN fw USING (client_id)""",
)
DATE_SPINE = _q(
    marts(),
    """
SELECT sn.client_id, sn.date, sp.client_id IS NOT NULL AS in_spend, ws.client_id IS NOT NULL AS in_web,
  bs.client_id IS NOT NULL AS in_bookings
FROM spine sn LEFT JOIN sp USING (client_id, date) LEFT JOIN ws USING (client_id, date) LEFT JOIN bs USING (client_id, date)""",
)

DISCREPANCY_BY_CAMPAIGN = _q(
    SETTINGS + "," + _RAW_PAIRS + """,
dg AS (
  SELECT client_id, source_date, platform, campaign_name, matched_ga4_campaign,
    sum(coalesce(p, 0))::BIGINT AS g, max(conv)::BIGINT AS pc
  FROM pairs GROUP BY client_id, source_date, platform, campaign_name, matched_ga4_campaign
)""",
    f"""
SELECT d.client_id, d.source_date AS date, d.platform, d.campaign_name, d.matched_ga4_campaign,
  d.g AS ga4_purchases, d.pc AS platform_conversions, {classify("d.g", "d.pc", "s.reconciliation_threshold_pct")}
FROM dg d JOIN settings s USING (client_id)""",
)


# ---- data-quality checks -----------------------------------------------------------------
_CHECKS = marts() + """,
built AS (
  SELECT client_id, 'daily_performance' AS mart, min_rows_daily_performance AS min_rows FROM settings WHERE has_web AND has_ads
  UNION ALL SELECT client_id, 'reconciliation', min_rows_reconciliation FROM settings WHERE has_web AND has_ads
  UNION ALL SELECT client_id, 'kpi_summary', min_rows_kpi_summary FROM settings WHERE has_web AND has_ads
  UNION ALL SELECT client_id, 'booking_funnel', min_rows_booking_funnel FROM settings WHERE has_web AND has_ads AND has_bk
),
profiles AS (
  SELECT client_id, 'daily_performance' AS mart, count(*) AS n,
    count(*) FILTER (WHERE date IS NULL OR platform IS NULL OR campaign IS NULL) AS nulls FROM perf GROUP BY client_id
  UNION ALL SELECT client_id, 'reconciliation', count(*), count(*) FILTER (WHERE date IS NULL OR platform IS NULL)
    FROM rec GROUP BY client_id
  UNION ALL SELECT client_id, 'booking_funnel', count(*), count(*) FILTER (WHERE date IS NULL) FROM funnel GROUP BY client_id
  UNION ALL SELECT client_id, 'kpi_summary', count(*), 0 FROM kpi GROUP BY client_id
),
expected_chk AS (
  SELECT client_id, 'expected_marts_built' AS "check",
    CASE WHEN has_web AND has_ads THEN
      CASE WHEN has_bk THEN ['daily_performance', 'reconciliation', 'kpi_summary', 'booking_funnel']
           ELSE ['daily_performance', 'reconciliation', 'kpi_summary'] END
    ELSE []::VARCHAR[] END AS expected
  FROM settings
),
divergence_chk AS (
  SELECT client_id, 'source_watermark_divergence' AS "check",
    (CASE WHEN count(*) FILTER (WHERE category_max_date IS NULL) = 0
          THEN date_diff('day', min(category_max_date), max(category_max_date)) END)::BIGINT AS divergence_days
  FROM (SELECT DISTINCT client_id, category, category_max_date FROM swm) GROUP BY client_id
),
alignment_chk AS (
  SELECT s.client_id, 'presentation_alignment' AS "check", m.max_date, (DATE '2026-11-01' - 1) AS expected_date,
    date_diff('day', m.max_date, DATE '2026-11-01' - 1)::BIGINT AS lag_days, s.max_lag_days
  FROM settings s LEFT JOIN (SELECT client_id, max(date) AS max_date FROM perf GROUP BY client_id) m USING (client_id)
  WHERE s.has_web AND s.has_ads
),
rowcount_chk AS (
  SELECT b.client_id, b.mart || '_row_count' AS "check", coalesce(p.n, 0)::BIGINT AS row_count, b.min_rows
  FROM built b LEFT JOIN profiles p USING (client_id, mart)
),
nulls_chk AS (
  SELECT b.client_id, b.mart || '_nulls' AS "check", coalesce(p.nulls, 0)::BIGINT AS null_rows
  FROM built b LEFT JOIN profiles p USING (client_id, mart) WHERE b.mart <> 'kpi_summary'
),
sd AS (SELECT client_id, date, sum(spend::DECIMAL(18,6))::DOUBLE AS spend FROM perf GROUP BY client_id, date),
scores AS (
  SELECT client_id, date, spend, rolling_avg, rolling_stddev,
    coalesce(rolling_avg IS NOT NULL AND spend > rolling_avg + k * rolling_stddev, false) AS is_anomaly
  FROM (
    SELECT d.client_id, d.date, d.spend, s.stddev_multiplier AS k,
      avg(d.spend) OVER w AS rolling_avg, stddev_pop(d.spend) OVER w AS rolling_stddev
    FROM sd d JOIN settings s USING (client_id)
    WINDOW w AS (PARTITION BY d.client_id ORDER BY d.date
                 ROWS BETWEEN s.rolling_window_days - 1 PRECEDING AND 1 PRECEDING)
  )
),
anomaly_chk AS (
  SELECT s.client_id, 'spend_anomaly' AS "check",
    (count(*) FILTER (WHERE a.is_anomaly AND (w.window_start IS NULL OR w.window_end IS NULL
                                              OR a.date BETWEEN w.window_start AND w.window_end)))::BIGINT AS anomaly_count,
    (count(*) FILTER (WHERE a.is_anomaly))::BIGINT AS historical_count
  FROM settings s LEFT JOIN scores a USING (client_id) LEFT JOIN win w USING (client_id)
  WHERE s.has_web AND s.has_ads GROUP BY s.client_id
),
flags_chk AS (
  SELECT s.client_id, 'reconciliation_flag_count' AS "check",
    (count(*) FILTER (WHERE r.is_flagged AND (w.window_start IS NULL OR w.window_end IS NULL
                                              OR r.date BETWEEN w.window_start AND w.window_end)))::BIGINT AS flag_count,
    (count(*) FILTER (WHERE r.is_flagged))::BIGINT AS historical_count, s.max_warn_flags
  FROM settings s LEFT JOIN rec r USING (client_id) LEFT JOIN win w USING (client_id)
  WHERE s.has_web AND s.has_ads GROUP BY s.client_id, s.max_warn_flags
)"""


def _jlist(x: str) -> str:
    return f"('[' || array_to_string(list_transform({x}, lambda v: '\"' || v || '\"'), ', ') || ']')"


EXPECTED_MARTS_CHECK = _q(
    _CHECKS, 'SELECT client_id, "check", expected, expected AS built, []::VARCHAR[] AS missing, true AS passed FROM expected_chk'
)
WATERMARK_DIVERGENCE_CHECK = _q(
    _CHECKS, 'SELECT *, coalesce(divergence_days <= 1, false) AS passed FROM divergence_chk'
)
PRESENTATION_ALIGNMENT_CHECK = _q(
    _CHECKS, "SELECT *, coalesce(lag_days BETWEEN 0 AND max_lag_days, false) AS passed FROM alignment_chk"
)
MART_ROW_COUNT_CHECK = _q(_CHECKS, "SELECT *, row_count >= min_rows AS passed FROM rowcount_chk")
NULL_KEY_CHECK = _q(_CHECKS, "SELECT *, null_rows = 0 AS passed FROM nulls_chk")
SPEND_ANOMALY_SCORES = _q(_CHECKS, "SELECT * FROM scores")
SPEND_ANOMALY_CHECK = _q(_CHECKS, "SELECT *, anomaly_count = 0 AS passed FROM anomaly_chk")
RECONCILIATION_FLAG_CHECK = _q(_CHECKS, "SELECT *, flag_count <= max_warn_flags AS passed FROM flags_chk")

QUALITY_CHECK_RUN = _q(
    _CHECKS
    + ",\n"
    + CHECK_DEFAULTS.strip()
    + f""",
ov0 AS (SELECT d.client_id, o."check" AS chk, upper(o.severity) AS severity, generate_subscripts(d.severity_overrides, 1) AS pos
        FROM deployments d, unnest(d.severity_overrides) AS t(o)),
ov AS (SELECT client_id, chk, severity FROM (SELECT *, row_number() OVER (PARTITION BY client_id, chk ORDER BY pos DESC) AS k
       FROM ov0) WHERE k = 1),
results AS (
  SELECT client_id, "check", '{{"built": ' || {_jlist("expected")} || ', "missing": []}}' AS value,
    '{{"expected": ' || {_jlist("expected")} || '}}' AS threshold, true AS passed FROM expected_chk
  UNION ALL
  SELECT client_id, "check", coalesce(divergence_days::VARCHAR, 'null'), '{{"max_divergence_days": 1}}',
    coalesce(divergence_days <= 1, false) FROM divergence_chk
  UNION ALL
  SELECT client_id, "check", coalesce('"' || strftime(max_date, '%Y-%m-%d') || '"', 'null'),
    '{{"expected_date": "' || strftime(expected_date, '%Y-%m-%d') || '", "max_lag_days": ' || max_lag_days::VARCHAR || '}}',
    coalesce(lag_days BETWEEN 0 AND max_lag_days, false) FROM alignment_chk
  UNION ALL
  SELECT client_id, "check", row_count::VARCHAR, min_rows::VARCHAR, row_count >= min_rows FROM rowcount_chk
  UNION ALL
  SELECT client_id, "check", null_rows::VARCHAR, '0', null_rows = 0 FROM nulls_chk
  UNION ALL
  SELECT client_id, "check", anomaly_count::VARCHAR, '0', anomaly_count = 0 FROM anomaly_chk
  UNION ALL
  SELECT client_id, "check", flag_count::VARCHAR, max_warn_flags::VARCHAR, flag_count <= max_warn_flags FROM flags_chk
),
sev AS (
  SELECT r.*, coalesce(ov.severity, df.severity) AS severity
  FROM results r LEFT JOIN defaults df ON df."check" = r."check"
  LEFT JOIN ov ON ov.client_id = r.client_id AND ov.chk = r."check"
)""",
    """
SELECT client_id, "check", severity, value, threshold, passed,
  bool_or(severity = 'CRITICAL' AND NOT passed) OVER (PARTITION BY client_id) AS run_failed
FROM sev""",
)

# ---- report history and alerts ----------------------------------------------------------
_RUNS = """
runs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS k FROM run_reports) WHERE k = 1)"""

QUALITY_REPORT_READ = _q(
    _RUNS,
    """
SELECT run_id, client_id, run_ts, generated_at, pipeline_status,
  CASE WHEN regexp_full_match(json_extract_string(metadata, '$.window_start'), '\\d{4}-\\d{2}-\\d{2}')
       THEN try_strptime(json_extract_string(metadata, '$.window_start'), '%Y-%m-%d')::DATE END AS window_start,
  CASE WHEN regexp_full_match(json_extract_string(metadata, '$.window_end'), '\\d{4}-\\d{2}-\\d{2}')
       THEN try_strptime(json_extract_string(metadata, '$.window_end'), '%Y-%m-%d')::DATE END AS window_end,
  len(coalesce(checks, []))::BIGINT AS check_count,
  len(list_filter(coalesce(checks, []), lambda c: NOT coalesce(c.passed, false)))::BIGINT AS failed_count
FROM runs""",
)

CHECK_HISTORY = _q(
    _RUNS,
    """
SELECT run_id, pos::BIGINT AS position, client_id, run_ts, c.check AS check, coalesce(upper(c.severity), 'WARN') AS severity,
  c.value AS value, c.threshold AS threshold, coalesce(c.passed, false) AS passed
FROM (SELECT run_id, client_id, run_ts, unnest(checks) AS c, generate_subscripts(checks, 1) AS pos FROM runs)""",
)

_DECISIONS = (
    _RUNS
    + """,
d0 AS (
  SELECT run_id, client_id, run_ts, generated_at, pipeline_status,
    [{'check': c.check, 'severity': coalesce(upper(c.severity), 'WARN'), 'value': c.value, 'threshold': c.threshold}
      FOR c IN coalesce(checks, []) IF NOT coalesce(c.passed, false)] AS failed
  FROM runs
),
d1 AS (
  SELECT *,
    CASE WHEN pipeline_status IS DISTINCT FROM 'success' AND NOT list_contains([i.check FOR i IN failed], 'pipeline_execution')
      THEN list_prepend({'check': 'pipeline_execution', 'severity': 'CRITICAL', 'value': '"Pipeline step exited nonzero."',
                         'threshold': '"successful pipeline execution"'}, failed)
      ELSE failed END AS items
  FROM d0
),
decisions AS (
  SELECT run_id, client_id, run_ts, pipeline_status, len(items) > 0 AS should_alert,
    coalesce(pipeline_status = 'success', false) AND len(items) = 0 AS is_clean, len(items)::BIGINT AS item_count, items,
    strftime(timezone('UTC', coalesce(generated_at, run_ts)), '%Y-%m-%d') AS report_date
  FROM d1
),
ordered AS (
  SELECT *,
    coalesce(sum(is_clean::INTEGER) OVER (PARTITION BY client_id ORDER BY run_ts, run_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS clean_before,
    coalesce(lag(should_alert) OVER (PARTITION BY client_id ORDER BY run_ts, run_id), false) AS prev_alert
  FROM decisions
)"""
)

ALERT_DECISIONS = _q(_DECISIONS, "SELECT * FROM decisions")

ALERT_INCIDENTS = _q(
    _DECISIONS
    + """,
inc AS (
  SELECT client_id, clean_before, min(run_ts) AS opened_at, max(run_ts) AS last_seen_at, count(*)::BIGINT AS alert_runs
  FROM ordered WHERE should_alert GROUP BY client_id, clean_before
),
res AS (SELECT client_id, clean_before, run_ts AS resolved_at FROM ordered WHERE is_clean)""",
    """
SELECT i.client_id, i.opened_at, i.last_seen_at, r.resolved_at, i.alert_runs, r.resolved_at IS NULL AS is_open
FROM inc i LEFT JOIN res r USING (client_id, clean_before)""",
)

ALERT_ACTIONS = _q(
    _DECISIONS,
    """
SELECT run_id, client_id, run_ts,
  CASE WHEN should_alert AND NOT prev_alert THEN 'open' WHEN should_alert THEN 'update'
       WHEN prev_alert THEN 'resolve' ELSE 'none' END AS action,
  'Pipeline alert — ' || client_id AS title
FROM ordered""",
)


# ---- incremental and streamed results equal their batch results -----------------------------
DAILY_PERFORMANCE_UNSHIFTED = _q(marts(shift=False), "SELECT * FROM perf")

# A checks-only run leaves out the two run-level checks; its window (the
# stored KPI mart's) is the common window, and run_failed covers what is left.
CHECKS_ONLY_RUN = QUALITY_CHECK_RUN.replace(
    "FROM sev\n",
    "FROM sev WHERE \"check\" NOT IN ('expected_marts_built', 'source_watermark_divergence')\n",
)

ALERT_DIGESTS = _q(
    _DECISIONS
    + """,
cells AS (
  SELECT run_id, client_id, report_date, pipeline_status, items,
    [ '| `' || i.check || '` | `' || i.severity || '` | `'
      || replace(replace(replace(i.value, chr(13) || chr(10), '<br>'), chr(10), '<br>'), '|', '\\|') || '` | `'
      || replace(replace(replace(i.threshold, chr(13) || chr(10), '<br>'), chr(10), '<br>'), '|', '\\|') || '` |'
      FOR i IN items ] AS lines
  FROM decisions WHERE should_alert
)""",
    """
SELECT run_id, client_id, 'Pipeline alert — ' || client_id AS title,
  array_to_string(list_concat(['# Pipeline alert for `' || client_id || '`', '', 'Run date: `' || report_date || '`', '',
                               'Pipeline status: `' || pipeline_status || '`', '', '| Check | Severity | Value | Threshold |',
                               '| --- | --- | --- | --- |'], lines), chr(10)) AS markdown,
  'Pipeline alert for ' || client_id || ': status=' || pipeline_status || '. Checks: '
    || array_to_string([i.check || ' (' || i.severity || ')' FOR i IN items[1:5]], ', ') AS digest
FROM cells""",
)

ALERT_DISPATCH_RUN = _q(
    _DECISIONS
    + """,
acts AS (
  SELECT *, CASE WHEN should_alert AND NOT prev_alert THEN 'open' WHEN should_alert THEN 'update'
                 WHEN prev_alert THEN 'resolve' ELSE 'none' END AS action,
    row_number() OVER (PARTITION BY client_id ORDER BY run_ts DESC, run_id DESC) AS latest
  FROM ordered
)""",
    """
SELECT client_id, run_id, action, 'Pipeline alert — ' || client_id AS title, should_alert, report_date,
  CASE WHEN should_alert THEN 'Pipeline alert for ' || client_id || ': status=' || pipeline_status || '. Checks: '
    || array_to_string([i.check || ' (' || i.severity || ')' FOR i IN items[1:5]], ', ') END AS digest
FROM acts WHERE latest = 1""",
)

# ---- allocation --------------------------------------------------------------------------
ALLOCATE_BOOKINGS_BY_WEIGHT = _q(
    WEB
    + """,
ch AS (SELECT client_id, source_date, source || ' / ' || medium AS channel, sum(sessions)::BIGINT AS sessions FROM web GROUP BY ALL),
bd AS (SELECT client_id, source_date, sum(appointments_booked)::BIGINT AS total FROM bookings GROUP BY ALL),
r AS (
  SELECT ch.*, bd.total, sum(ch.sessions) OVER (PARTITION BY ch.client_id, ch.source_date) AS w
  FROM ch JOIN bd USING (client_id, source_date)
),
f AS (
  SELECT *, CASE WHEN total > 0 AND w > 0 THEN (total * sessions) // w ELSE 0 END AS fl,
    row_number() OVER (PARTITION BY client_id, source_date ORDER BY sessions DESC, channel ASC) AS rk
  FROM r
),
l AS (SELECT *, total - sum(fl) OVER (PARTITION BY client_id, source_date) AS left_over FROM f)""",
    """
SELECT client_id, source_date, channel, sessions,
  (fl + CASE WHEN total > 0 AND rk <= left_over THEN 1 ELSE 0 END)::BIGINT AS allocated_bookings
FROM l""",
)

ALLOCATE_CONVERSIONS_LARGEST_REMAINDER = _q(
    _RAW_PAIRS
    + """,
m AS (
  SELECT client_id, source_date AS date, platform, campaign_name, matched_ga4_campaign, web_campaign,
    greatest(coalesce(p, 0), 1)::BIGINT AS weight, coalesce(conv, 0) AS conv
  FROM pairs WHERE web_campaign IS NOT NULL
),
g AS (
  SELECT *, sum(conv) OVER (PARTITION BY client_id, date, platform) AS total,
    sum(weight) OVER (PARTITION BY client_id, date, platform) AS w
  FROM m
),
f AS (
  SELECT *, CASE WHEN total > 0 THEN (total * weight) // w ELSE 0 END AS fl,
    CASE WHEN total > 0 THEN (total * weight) % w ELSE 0 END AS rem
  FROM g
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, date, platform
                               ORDER BY rem DESC, web_campaign ASC, campaign_name ASC, matched_ga4_campaign ASC NULLS FIRST) AS rk,
    total - sum(fl) OVER (PARTITION BY client_id, date, platform) AS left_over
  FROM f
)""",
    """
SELECT client_id, date, platform, campaign_name, matched_ga4_campaign, web_campaign, weight,
  (fl + CASE WHEN total > 0 AND rk <= left_over THEN 1 ELSE 0 END)::BIGINT AS allocated
FROM k""",
)


# ---- feed freshness --------------------------------------------------------------------
LATE_EVENT_PROFILE = """
WITH e AS (
  SELECT client_id, strptime(event_date, '%Y%m%d')::DATE AS source_date,
    epoch_us(ingested_at) - epoch_us(event_ts) AS delay_us
  FROM web_events
),
d AS (
  SELECT client_id, source_date, count(*)::BIGINT AS events,
    (count(*) FILTER (WHERE delay_us > 86400000000))::BIGINT AS late_events, max(delay_us) AS max_delay_us
  FROM e GROUP BY client_id, source_date
)
SELECT client_id, source_date, events, late_events, {share} AS late_share, {hours} AS max_delay_hours
FROM d
""".format(share=rh("(late_events::DOUBLE / events::DOUBLE)", 4), hours=rh("(max_delay_us::DOUBLE / 3600000000.0)", 2))

AD_EXTRACTION_LAG = """
WITH a AS (SELECT *, date_diff('day', source_date, (extracted_at AT TIME ZONE 'UTC')::DATE) AS lag FROM ad_daily)
SELECT client_id, platform, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE lag > 1))::BIGINT AS late_rows,
  max(lag)::BIGINT AS max_lag_days, min(source_date) AS first_day, max(source_date) AS last_day
FROM a GROUP BY client_id, platform
"""


WEB_DAILY_BY_LANDING_DAY = _q(
    WEB.replace("AS sid\n", "AS sid, (ingested_at AT TIME ZONE 'UTC')::DATE AS landing_date\n")
    .replace("source_date AS date, source, medium, campaign,",
             "source, medium, campaign, landing_date, (landing_date - source_date)::BIGINT AS lag_days,")
    .replace("GROUP BY client_id, source_date, source, medium, campaign", "GROUP BY ALL"),
    "SELECT * FROM web",
)

BOOKING_CHANNEL_MATCH = _q(
    SETTINGS + "," + WEB + """,
ch AS (SELECT client_id, source_date, source || ' / ' || medium AS channel, sum(sessions)::BIGINT AS sessions FROM web GROUP BY ALL),
bk AS (SELECT client_id, source_date, acquisition_channel AS channel, sum(appointments_booked) AS booked,
         sum(appointments_completed) AS completed, sum(no_shows) AS no_shows, round(sum(booking_revenue::DECIMAL(18,6)), 2)::DOUBLE AS revenue
       FROM bookings GROUP BY ALL)""",
    """
SELECT client_id, source_date, channel,
  CASE WHEN ch.sessions IS NULL THEN 'bookings_only' WHEN bk.client_id IS NULL THEN 'web_only' ELSE 'both' END AS match_status,
  coalesce(sessions, 0)::BIGINT AS sessions, coalesce(booked, 0)::BIGINT AS appointments_booked,
  coalesce(completed, 0)::BIGINT AS appointments_completed, coalesce(no_shows, 0)::BIGINT AS no_shows,
  CASE WHEN bk.client_id IS NULL THEN 0.0 ELSE revenue END::DOUBLE AS booking_revenue
FROM ch FULL JOIN bk USING (client_id, source_date, channel)
WHERE client_id IN (SELECT client_id FROM settings WHERE has_web AND has_bk)""",
)


def _tag(name: str, url: str = "url") -> str:
    return f"regexp_extract({url}, '^[^?#]*\\?(?:[^#]*?&)??utm_{name}=([^&#]*)', 1)"


def _tag_text(name: str, missing: str) -> str:
    return f"coalesce(nullif(url_decode(replace({_tag(name)}, '+', ' ')), ''), '{missing}') AS {name}"


SESSION_CAMPAIGN_DAILY = f"""
WITH e AS (
  SELECT client_id, user_pseudo_id, strptime(event_date, '%Y%m%d')::DATE AS day, event_ts, event_name,
    ecommerce.purchase_revenue_in_usd::DECIMAL(18,6) AS revenue,
    (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS sid,
    (list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value AS url
  FROM web_events WHERE strptime(event_date, '%Y%m%d')::DATE BETWEEN {SPAN}
), s AS (
  SELECT client_id, user_pseudo_id, sid, min(day) AS source_date, count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
    coalesce(sum(revenue), 0) AS revenue
  FROM e WHERE sid IS NOT NULL GROUP BY ALL
), t AS (
  SELECT client_id, user_pseudo_id, sid, url FROM e WHERE sid IS NOT NULL AND {_tag("source")} || {_tag("medium")} || {_tag("campaign")} <> ''
  QUALIFY row_number() OVER (PARTITION BY client_id, user_pseudo_id, sid ORDER BY event_ts, url) = 1
), x AS (
  SELECT client_id, source_date, {_tag_text("source", "(direct)")}, {_tag_text("medium", "(none)")}, {_tag_text("campaign", "(not set)")}, purchases, revenue
  FROM s LEFT JOIN t USING (client_id, user_pseudo_id, sid)
)
SELECT client_id, source_date, source, medium, campaign, count(*)::BIGINT AS sessions, sum(purchases)::BIGINT AS purchases,
  round(sum(revenue), 2)::DOUBLE AS purchase_revenue
FROM x GROUP BY ALL
"""


def _restated(landed: str, table: str, metrics: dict[str, str]) -> str:
    """Long rows (metric, first, final) of summed columns."""
    early = f"{landed} < ((source_date + 1)::TIMESTAMP + INTERVAL 7 HOUR) AT TIME ZONE 'UTC'"
    return " UNION ALL ".join(
        f"SELECT client_id, source_date, '{m}' AS metric, sum({c}::DECIMAL(18,6)) FILTER (WHERE {early}) AS a, sum({c}::DECIMAL(18,6)) AS b "
        f"FROM {table} GROUP BY client_id, source_date" for m, c in metrics.items())


_SITE = """SELECT client_id, source_date, unnest(['ga4_sessions', 'ga4_purchases', 'ga4_revenue']) AS metric,
  unnest([sum(sessions)::DECIMAL(28,6), sum(purchases)::DECIMAL(28,6), sum(purchase_revenue::DECIMAL(18,6))::DECIMAL(28,6)]) AS v
FROM web GROUP BY client_id, source_date"""
_EARLY_WEB = WEB.replace("  WHERE strptime", "  WHERE ingested_at < (strptime(event_date, '%Y%m%d') + INTERVAL 31 HOUR) AT TIME ZONE 'UTC' AND strptime")

FIRST_REPORT_RESTATEMENT = f"""
WITH final_web AS (WITH {WEB} {_SITE}), first_web AS (WITH {_EARLY_WEB} {_SITE}),
r AS (
  SELECT client_id, source_date, metric, i.v AS a, f.v AS b FROM final_web f LEFT JOIN first_web i USING (client_id, source_date, metric)
  UNION ALL {_restated("extracted_at", "ad_daily", {"spend": "spend", "platform_conversions": "platform_reported_conversions"})}
  UNION ALL {_restated("extracted_at", "bookings", {"appointments_booked": "appointments_booked", "booking_revenue": "booking_revenue"})}
)
SELECT client_id, source_date, metric, round(a, 2)::DOUBLE AS first_value, round(b, 2)::DOUBLE AS final_value,
  (round(coalesce(b, 0), 2) - round(coalesce(a, 0), 2))::DOUBLE AS change
FROM r
"""


SPEND_AS_KNOWN = """
WITH k AS (SELECT *, extracted_at::DATE AS known FROM ad_daily),
d AS (SELECT DISTINCT client_id, source_date, platform, known FROM k)
SELECT client_id, source_date, platform, known AS valid_from,
  lead(known) OVER (PARTITION BY client_id, source_date, platform ORDER BY known) - 1 AS valid_to,
  spend, clicks, platform_conversions
FROM (
  SELECT d.client_id, d.source_date, d.platform, d.known, round(sum(k.spend::DECIMAL(18,6)), 2)::DOUBLE AS spend,
    sum(k.clicks)::BIGINT AS clicks, sum(k.platform_reported_conversions)::BIGINT AS platform_conversions
  FROM d JOIN k ON k.client_id = d.client_id AND k.source_date = d.source_date AND k.platform = d.platform AND k.known <= d.known
  GROUP BY ALL
)"""


def _repeats(table: str, metrics: dict[str, str]) -> str:
    """Rows per client and metric of one table, with and without its repeated rows."""
    parts = []
    for name, value in metrics.items():
        total = f"coalesce(sum(({value})::DECIMAL(18,6)), 0)"
        parts.append(
            f"SELECT a.client_id, '{name}' AS metric, a.n - b.n AS repeated_rows, round(a.v, 2)::DOUBLE AS reported_value, round(b.v, 2)::DOUBLE AS clean_value "
            f"FROM (SELECT client_id, count(*) AS n, {total} AS v FROM {table} GROUP BY 1) a "
            f"JOIN (SELECT client_id, count(*) AS n, {total} AS v FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) b USING (client_id)")
    return " UNION ALL ".join(parts)


REPEATED_ROW_IMPACT = f"""
WITH spanned AS (SELECT * FROM web_events WHERE strptime(event_date, '%Y%m%d')::DATE BETWEEN {SPAN}),
r AS (
  {_repeats("spanned", {"purchases": "(event_name = 'purchase')::INT", "purchase_revenue": "ecommerce.purchase_revenue_in_usd"})}
  UNION ALL {_repeats("ad_daily", {"spend": "spend", "clicks": "clicks", "impressions": "impressions", "platform_conversions": "platform_reported_conversions"})}
  UNION ALL {_repeats("bookings", {"appointments_booked": "appointments_booked", "booking_revenue": "booking_revenue"})}
)
SELECT *, CASE WHEN clean_value <> 0 THEN {rh("((reported_value - clean_value) / clean_value * 100)", 2)} END AS excess_pct FROM r"""

SESSION_FUNNEL_STEPS = f"""
WITH e AS (
  SELECT client_id, user_pseudo_id AS u, (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS sid,
    event_date, event_ts AS t, event_name
  FROM web_events WHERE strptime(event_date, '%Y%m%d')::DATE BETWEEN {SPAN}
),
s AS (SELECT client_id, u, sid, strptime(min(event_date), '%Y%m%d')::DATE AS source_date FROM e WHERE sid IS NOT NULL GROUP BY 1, 2, 3),
c1 AS (SELECT DISTINCT client_id, u, sid, t FROM e WHERE sid IS NOT NULL AND event_name = 'view_item'),
""" + ",\n".join(f"""c{i} AS (
  SELECT DISTINCT e.client_id, e.u, e.sid, e.t FROM e JOIN c{i - 1} p USING (client_id, u, sid)
  WHERE e.event_name = '{name}' AND e.t > p.t AND e.t <= p.t + INTERVAL 30 MINUTE
)""" for i, name in ((2, "add_to_cart"), (3, "begin_checkout"), (4, "purchase"))) + """,
n AS (
  SELECT client_id, source_date, count(*) AS n0, """ + ", ".join(f"count(*) FILTER ((client_id, u, sid) IN (SELECT (client_id, u, sid) FROM c{i})) AS n{i}" for i in range(1, 5)) + """
  FROM s GROUP BY 1, 2
)
""" + " UNION ALL ".join(f"SELECT client_id, source_date, {i}::BIGINT AS step_number, '{name}' AS step, n{i} AS sessions, n{i}::DOUBLE / nullif(n{i - 1}, 0) AS share_of_previous FROM n"
                         for i, name in enumerate(("view_item", "add_to_cart", "begin_checkout", "purchase"), 1))

SLUG = "trim(regexp_replace(lower({}), '[^a-z0-9]+', '_', 'g'), '_')"

CAMPAIGN_MATCH_SUGGESTIONS = f"""
WITH {WEB},
w AS (SELECT client_id, campaign, sum(sessions) AS sessions, {SLUG.format("campaign")} AS slug FROM web GROUP BY ALL),
a AS (
  SELECT client_id, platform, campaign_name, {SLUG.format("campaign_name")} AS slug FROM ad_daily
  GROUP BY ALL HAVING count(*) FILTER ((client_id, lower(matched_ga4_campaign)) IN (SELECT (client_id, lower(campaign)) FROM w)) = 0
),
c AS (
  SELECT client_id, slug, arg_min(campaign, (-sessions, campaign)) AS suggested_campaign,
    list_distinct([substring(slug, i, 3) FOR i IN range(1, length(slug) - 1)]) AS pieces
  FROM w WHERE NOT regexp_full_match(campaign, '\\(.*\\)') AND length(slug) >= 3 GROUP BY ALL
),
s AS (
  SELECT a.client_id, platform, campaign_name, suggested_campaign, length(list_filter(pieces, lambda p: contains(a.slug, p)))::DOUBLE / length(pieces) AS score
  FROM a JOIN c ON a.client_id = c.client_id
)
SELECT client_id, platform, campaign_name, row_number() OVER (PARTITION BY client_id, platform, campaign_name ORDER BY score DESC, suggested_campaign) AS rank,
  suggested_campaign, score
FROM s WHERE score >= 0.5 QUALIFY rank <= 3"""


SERVICE_LEVEL_REPORT = _q(
    _DECISIONS
    + """,
nights AS (
  SELECT client_id, timezone('UTC', o.run_ts)::DATE AS night, bool_or(r.generated_at IS NOT NULL) AS reported, arg_max(is_clean, (o.run_ts, run_id)) AS clean
  FROM ordered o JOIN (SELECT run_id, generated_at FROM runs) r USING (run_id) GROUP BY ALL
),
due AS (
  SELECT client_id, unnest(range(min(night), (SELECT max(night) FROM nights) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS night FROM nights GROUP BY client_id
),
months AS (
  SELECT client_id, date_trunc('month', night)::DATE AS month, count(*) AS due, count(*) FILTER (reported) AS reported, count(*) FILTER (clean) AS clean
  FROM due LEFT JOIN nights USING (client_id, night) GROUP BY ALL
),
incidents AS (
  SELECT o.client_id, min(o.run_ts) AS opened_at, any_value(c.run_ts) AS resolved_at
  FROM ordered o LEFT JOIN ordered c ON c.is_clean AND c.client_id = o.client_id AND c.clean_before = o.clean_before
  WHERE o.should_alert GROUP BY o.client_id, o.clean_before
)""",
    """
SELECT m.client_id, month, due AS nights_due, m.reported AS nights_reported, m.clean AS nights_clean,
  count(opened_at) AS incidents_opened, count(*) FILTER (opened_at IS NOT NULL AND resolved_at IS NULL) AS incidents_open,
  avg((epoch_us(resolved_at) - epoch_us(opened_at)) / 3.6e9) AS mean_hours_to_resolve
FROM months m LEFT JOIN incidents i ON i.client_id = m.client_id AND date_trunc('month', timezone('UTC', opened_at))::DATE = month GROUP BY ALL""",
)

_BUCKET = "('0x' || substring(md5('11||' || client_id || '||' || user_pseudo_id), 1, 12))::BIGINT % 10000"
_KEPT_WEB = WEB.replace("  WHERE strptime", f"  WHERE {_BUCKET} >= 200 AND strptime").replace("ev AS", "kept_ev AS").replace("web AS", "kept_web AS").replace("FROM ev", "FROM kept_ev")

DEVICE_ERASURE = f"""
WITH {WEB},{_KEPT_WEB},
gone AS (
  SELECT client_id, source_date, count(DISTINCT user_pseudo_id) AS devices_erased, count(*) AS events_erased FROM ev WHERE {_BUCKET} < 200 GROUP BY ALL
),
before AS (SELECT client_id, source_date, sum(sessions)::BIGINT AS sessions, round(sum(purchase_revenue::DECIMAL(18,6)), 2)::DOUBLE AS revenue FROM web GROUP BY ALL),
after AS (SELECT client_id, source_date, sum(sessions)::BIGINT AS sessions, round(sum(purchase_revenue::DECIMAL(18,6)), 2)::DOUBLE AS revenue FROM kept_web GROUP BY ALL)
SELECT client_id, source_date, devices_erased, events_erased, b.sessions AS sessions_before, coalesce(a.sessions, 0) AS sessions_after,
  b.revenue AS revenue_before, coalesce(a.revenue, 0) AS revenue_after
FROM gone JOIN before b USING (client_id, source_date) LEFT JOIN after a USING (client_id, source_date)"""

CAMPAIGN_BOOKING_RETURN = f"""
WITH {WEB},
c AS (
  SELECT client_id FROM deployments
  WHERE list_has_all([s.category FOR s IN sources], ['web_analytics', 'ad_platform', 'booking_system'])
),
b AS (
  SELECT row_number() OVER () AS id, client_id, source_date, acquisition_channel AS channel,
    coalesce(appointments_booked, 0)::DOUBLE AS bookings, coalesce(booking_revenue, 0) AS revenue
  FROM bookings SEMI JOIN c USING (client_id)
),
b_web AS (
  SELECT b.id, b.client_id, b.source_date, lower(campaign) AS campaign, coalesce(sessions / sum(sessions) OVER (PARTITION BY id), 1) AS share
  FROM b LEFT JOIN (FROM web WHERE sessions > 0) w
    ON w.client_id = b.client_id AND w.source_date = b.source_date AND w.source || ' / ' || w.medium = b.channel
),
b_campaign AS (SELECT id, client_id, source_date, campaign, sum(share) AS share FROM b_web GROUP BY ALL),
a AS (
  SELECT client_id, source_date, platform, campaign_name, lower(matched_ga4_campaign) AS campaign, coalesce(clicks, 0) AS clicks, coalesce(spend, 0) AS spend
  FROM ad_daily SEMI JOIN c USING (client_id)
),
b_ad AS (
  SELECT id, b_campaign.client_id, platform, campaign_name,
    share * coalesce(CASE WHEN sum(clicks) OVER same > 0 THEN clicks / sum(clicks) OVER same ELSE 1.0 / count(*) OVER same END, 1) AS share
  FROM b_campaign LEFT JOIN a USING (client_id, source_date, campaign) WINDOW same AS (PARTITION BY id, campaign)
),
parts AS (
  SELECT client_id, platform, campaign_name, 0::DECIMAL(18,6) AS spend, share * bookings AS bookings, share * revenue AS revenue
  FROM b_ad JOIN (SELECT id, bookings, revenue FROM b) USING (id)
  UNION ALL SELECT client_id, platform, campaign_name, spend::DECIMAL(18,6), 0, 0 FROM a
  UNION ALL SELECT client_id, NULL, NULL, 0, 0, 0 FROM c
),
total AS (
  SELECT client_id, platform, campaign_name, sum(spend)::DOUBLE AS spend, sum(bookings) AS bookings, sum(revenue) AS booking_revenue FROM parts GROUP BY ALL
)
SELECT *, CASE WHEN campaign_name IS NOT NULL AND bookings <> 0 THEN spend / bookings END AS cost_per_booking,
  CASE WHEN spend <> 0 THEN booking_revenue / spend END AS revenue_per_spend_dollar
FROM total"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "web_daily_extract": WEB_DAILY_EXTRACT,
        "normalize_events": NORMALIZE_EVENTS,
        "event_param_value": EVENT_PARAM_VALUE,
        "scan_event_shards": SCAN_EVENT_SHARDS,
        "web_campaign_daily": WEB_CAMPAIGN_DAILY,
        "web_site_daily": WEB_SITE_DAILY,
        "channel_sessions": CHANNEL_SESSIONS,
        "top_campaigns": TOP_CAMPAIGNS,
        "stable_user_buckets": STABLE_USER_BUCKETS,
        "effective_settings": EFFECTIVE_SETTINGS,
        "check_severities": CHECK_SEVERITIES,
        "raw_table_names": RAW_TABLE_NAMES,
        "ad_feed_load": AD_FEED_LOAD,
        "booking_feed_load": BOOKING_FEED_LOAD,
        "feed_union": FEED_UNION,
        "extraction_audit": EXTRACTION_AUDIT,
        "ad_campaign_daily": AD_CAMPAIGN_DAILY,
        "campaign_match": CAMPAIGN_MATCH,
        "booking_daily": BOOKING_DAILY,
        "daily_performance_mart": DAILY_PERFORMANCE_MART,
        "daily_performance_fold_case": DAILY_PERFORMANCE_FOLD_CASE,
        "reconciliation_mart": RECONCILIATION_MART,
        "discrepancy_by_campaign": DISCREPANCY_BY_CAMPAIGN,
        "booking_funnel_mart": BOOKING_FUNNEL_MART,
        "kpi_summary_mart": KPI_SUMMARY_MART,
        "kpi_summary_no_bookings": KPI_SUMMARY_NO_BOOKINGS,
        "spend_daily": SPEND_DAILY,
        "shift_offsets": SHIFT_OFFSETS,
        "source_watermarks": SOURCE_WATERMARKS,
        "common_window": COMMON_WINDOW,
        "window_totals": WINDOW_TOTALS,
        "date_spine": DATE_SPINE,
        "quality_report_read": QUALITY_REPORT_READ,
        "check_history": CHECK_HISTORY,
        "alert_decisions": ALERT_DECISIONS,
        "alert_incidents": ALERT_INCIDENTS,
        "alert_actions": ALERT_ACTIONS,
        "allocate_bookings_by_weight": ALLOCATE_BOOKINGS_BY_WEIGHT,
        "allocate_conversions_largest_remainder": ALLOCATE_CONVERSIONS_LARGEST_REMAINDER,
        "expected_marts_check": EXPECTED_MARTS_CHECK,
        "watermark_divergence_check": WATERMARK_DIVERGENCE_CHECK,
        "presentation_alignment_check": PRESENTATION_ALIGNMENT_CHECK,
        "mart_row_count_check": MART_ROW_COUNT_CHECK,
        "null_key_check": NULL_KEY_CHECK,
        "spend_anomaly_scores": SPEND_ANOMALY_SCORES,
        "spend_anomaly_check": SPEND_ANOMALY_CHECK,
        "reconciliation_flag_check": RECONCILIATION_FLAG_CHECK,
        "quality_check_run": QUALITY_CHECK_RUN,
        "checks_only_run": CHECKS_ONLY_RUN,
        "extract_step_run": EXTRACTION_AUDIT,
        "alert_digests": ALERT_DIGESTS,
        "alert_dispatch_run": ALERT_DISPATCH_RUN,
        "web_daily_incremental": WEB_DAILY_EXTRACT,
        "web_daily_stream": WEB_DAILY_EXTRACT,
        "daily_performance_incremental": DAILY_PERFORMANCE_UNSHIFTED,
        "alert_decisions_stream": ALERT_DECISIONS,
        "incident_state_stream": ALERT_INCIDENTS,
        "late_event_profile": LATE_EVENT_PROFILE,
        "ad_extraction_lag": AD_EXTRACTION_LAG,
        "web_daily_by_landing_day": WEB_DAILY_BY_LANDING_DAY,
        "session_campaign_daily": SESSION_CAMPAIGN_DAILY,
        "first_report_restatement": FIRST_REPORT_RESTATEMENT,
        "booking_channel_match": BOOKING_CHANNEL_MATCH,
        "spend_as_known": SPEND_AS_KNOWN,
        "repeated_row_impact": REPEATED_ROW_IMPACT,
        "session_funnel_steps": SESSION_FUNNEL_STEPS,
        "device_erasure": DEVICE_ERASURE,
        "service_level_report": SERVICE_LEVEL_REPORT,
        "campaign_booking_return": CAMPAIGN_BOOKING_RETURN,
        "campaign_match_suggestions": CAMPAIGN_MATCH_SUGGESTIONS,
    }
