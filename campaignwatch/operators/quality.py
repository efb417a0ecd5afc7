"""Data-quality checks over the marts, and the per-client check suite.

Each mart is profiled once per client (row count, rows with a NULL key,
newest day); every check is then a small per-client frame derived from those
profiles, so one aggregation job per mart serves all of its checks.  A check
on a mart the client lacks is omitted, not failed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.functions import money
from campaignwatch.functions.jsontext import json_day, json_int, json_object, json_text_list
from campaignwatch.operators.periods import DEFAULT_AS_OF
from campaignwatch.operators.settings import MART_REQUIREMENTS

MART_KEYS = {
    "daily_performance": ["date", "platform", "campaign"],
    "reconciliation": ["date", "platform"],
    "booking_funnel": ["date"],
    "kpi_summary": [],
}

MAX_DIVERGENCE_DAYS = 1

CHECK_COLUMNS = ["client_id", "check", "severity", "value", "threshold", "passed", "run_failed"]


def mart_profile(mart: DataFrame, name: str) -> DataFrame:
    """Per client: rows, rows with a NULL key column, and the newest day."""
    keys = MART_KEYS[name]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]) if keys else F.lit(False)
    aggs = [F.count(F.lit(1)).alias("row_count"), F.count_if(any_null).alias("null_rows")]
    if "date" in mart.columns:
        aggs.append(F.max("date").alias("max_date"))
    return mart.groupBy("client_id").agg(*aggs)


def built_marts(settings: DataFrame) -> DataFrame:
    """(client_id, mart) for every mart the client's categories let the run build."""
    rows = [
        settings.where(reduce(lambda a, b: a & b, [F.array_contains("categories", c) for c in needs])).select(
            "client_id", F.lit(name).alias("mart")
        )
        for name, needs in MART_REQUIREMENTS.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), rows)


def expected_marts_check(settings: DataFrame, built: DataFrame) -> DataFrame:
    """Every mart the configured categories imply was written in this run.

    ``built`` is (client_id, mart) for the marts the run wrote.
    """
    order = F.array(*[F.lit(m) for m in MART_REQUIREMENTS])
    written = built.groupBy("client_id").agg(F.collect_set("mart").alias("written"))
    s = settings.select("client_id", "expected_marts").join(written, "client_id", "left")
    w = F.coalesce(F.col("written"), F.array().cast("array<string>"))
    built_arr = F.filter(order, lambda m: F.array_contains(w, m))
    missing = F.filter("expected_marts", lambda m: ~F.array_contains(w, m))
    return s.select(
        "client_id",
        F.lit("expected_marts_built").alias("check"),
        F.col("expected_marts").alias("expected"),
        built_arr.alias("built"),
        missing.alias("missing"),
        (F.size(missing) == 0).alias("passed"),
    )


def watermark_divergence_check(watermarks: DataFrame) -> DataFrame:
    """Newest minus oldest configured category watermark is at most one day."""
    cats = watermarks.select("client_id", "category", "category_max_date").distinct()
    per = cats.groupBy("client_id").agg(
        F.count_if(F.col("category_max_date").isNull()).alias("empty"),
        F.datediff(F.max("category_max_date"), F.min("category_max_date")).cast("bigint").alias("span"),
    )
    div = F.when(F.col("empty") == 0, F.col("span"))
    return per.select(
        "client_id",
        F.lit("source_watermark_divergence").alias("check"),
        div.alias("divergence_days"),
        F.coalesce(div <= MAX_DIVERGENCE_DAYS, F.lit(False)).alias("passed"),
    )


def presentation_alignment_check(perf_profile: DataFrame, clients: DataFrame, settings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The performance mart's newest day is ``as_of - 1``, within the allowed lag."""
    expected = F.date_sub(F.lit(as_of).cast("date"), 1)
    base = clients.join(settings.select("client_id", "max_lag_days"), "client_id").join(
        perf_profile.select("client_id", "max_date"), "client_id", "left"
    )
    lag = F.datediff(expected, F.col("max_date")).cast("bigint")
    return base.select(
        "client_id",
        F.lit("presentation_alignment").alias("check"),
        "max_date",
        expected.alias("expected_date"),
        lag.alias("lag_days"),
        "max_lag_days",
        F.coalesce(lag.between(F.lit(0), F.col("max_lag_days")), F.lit(False)).alias("passed"),
    )


def mart_row_count_check(profiles: dict[str, DataFrame], built: DataFrame, settings: DataFrame) -> DataFrame:
    """Each built mart holds at least the configured minimum number of rows."""
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [p.select("client_id", F.lit(name).alias("mart"), "row_count") for name, p in profiles.items()],
    )
    base = built.join(counts, ["client_id", "mart"], "left").join(settings, "client_id")
    min_rows = F.col("min_rows_daily_performance")
    for name in ("reconciliation", "booking_funnel", "kpi_summary"):
        min_rows = F.when(F.col("mart") == name, F.col(f"min_rows_{name}")).otherwise(min_rows)
    rc = F.coalesce(F.col("row_count"), F.lit(0).cast("bigint"))
    return base.select(
        "client_id",
        F.concat(F.col("mart"), F.lit("_row_count")).alias("check"),
        rc.alias("row_count"),
        min_rows.alias("min_rows"),
        (rc >= min_rows).alias("passed"),
    )


def null_key_check(profiles: dict[str, DataFrame], built: DataFrame) -> DataFrame:
    """Rows with a NULL key column per client and keyed mart; passes at zero."""
    keyed = [n for n in profiles if MART_KEYS[n]]
    nulls = reduce(
        lambda a, b: a.unionByName(b),
        [profiles[n].select("client_id", F.lit(n).alias("mart"), "null_rows") for n in keyed],
    )
    base = built.where(F.col("mart").isin(*keyed)).join(nulls, ["client_id", "mart"], "left")
    nr = F.coalesce(F.col("null_rows"), F.lit(0).cast("bigint"))
    return base.select(
        "client_id",
        F.concat(F.col("mart"), F.lit("_nulls")).alias("check"),
        nr.alias("null_rows"),
        (nr == 0).alias("passed"),
    )


def spend_anomaly_scores(perf: DataFrame, settings: DataFrame, max_window_days: int) -> DataFrame:
    """Daily spend against the mean and population deviation of the preceding rows.

    The frame is the up to N - 1 spend days before each row (rows, not
    calendar days), with N set per client.  A window frame needs literal
    bounds, so the frame spans the largest N in force and each row keeps the
    last N - 1 of those values; this is one ordered pass per client over its
    days, whose count is bounded by the calendar, not by traffic.
    """
    if max_window_days < 2:
        raise ValueError("the rolling window must span at least 2 days")
    daily = perf.groupBy("client_id", "date").agg(F.sum(money("spend")).cast("double").alias("spend"))
    params = settings.select(
        "client_id",
        F.when(F.col("rolling_window_days") >= 2, F.col("rolling_window_days")).otherwise(
            F.raise_error(F.lit("rolling_window_days must be at least 2"))
        ).alias("n"),
        F.col("stddev_multiplier").alias("k"),
    )
    frame = Window.partitionBy("client_id").orderBy("date").rowsBetween(-(max_window_days - 1), -1)
    prior = F.collect_list("spend").over(frame)
    with_prior = daily.join(params, "client_id").withColumn("prior", prior)
    n_prev = (F.col("n") - 1).cast("int")
    last = F.when(F.size("prior") > n_prev, F.slice("prior", -n_prev, n_prev)).otherwise(F.col("prior"))
    with_prior = with_prior.withColumn("prior", last)
    cnt = F.size("prior").cast("double")
    total = F.aggregate("prior", F.lit(0.0), lambda acc, x: acc + x)
    mean = F.when(F.size("prior") > 0, total / cnt)
    scored = with_prior.withColumn("rolling_avg", mean)
    sq = F.aggregate("prior", F.lit(0.0), lambda acc, x: acc + (x - F.col("rolling_avg")) * (x - F.col("rolling_avg")))
    scored = scored.withColumn("rolling_stddev", F.when(F.size("prior") > 0, F.sqrt(sq / cnt)))
    anomaly = F.coalesce(
        F.col("rolling_avg").isNotNull()
        & (F.col("spend") > F.col("rolling_avg") + F.col("k").cast("double") * F.col("rolling_stddev")),
        F.lit(False),
    )
    return scored.select("client_id", "date", "spend", "rolling_avg", "rolling_stddev", anomaly.alias("is_anomaly"))


def _count_in_window(df: DataFrame, flag: str, windows: DataFrame) -> DataFrame:
    bounds = windows.select("client_id", "window_start", "window_end")
    j = df.join(bounds, "client_id", "left")
    open_w = F.col("window_start").isNull() | F.col("window_end").isNull()
    inside = open_w | F.col("date").between(F.col("window_start"), F.col("window_end"))
    hit = F.coalesce(F.col(flag), F.lit(False))
    return j.groupBy("client_id").agg(
        F.count_if(hit & inside).alias("in_window"), F.count_if(hit).alias("historical")
    )


def spend_anomaly_check(scores: DataFrame, clients: DataFrame, windows: DataFrame) -> DataFrame:
    """Spend anomalies inside the window (NULL bounds: all days) and over all history."""
    c = _count_in_window(scores, "is_anomaly", windows)
    base = clients.join(c, "client_id", "left")
    z = F.lit(0).cast("bigint")
    n = F.coalesce(F.col("in_window"), z)
    return base.select(
        "client_id",
        F.lit("spend_anomaly").alias("check"),
        n.alias("anomaly_count"),
        F.coalesce(F.col("historical"), z).alias("historical_count"),
        (n == 0).alias("passed"),
    )


def reconciliation_flag_check(recon: DataFrame, clients: DataFrame, windows: DataFrame, settings: DataFrame) -> DataFrame:
    """Flagged reconciliation rows inside the window against the allowed maximum."""
    c = _count_in_window(recon, "is_flagged", windows)
    base = clients.join(c, "client_id", "left").join(settings.select("client_id", "max_warn_flags"), "client_id")
    z = F.lit(0).cast("bigint")
    n = F.coalesce(F.col("in_window"), z)
    return base.select(
        "client_id",
        F.lit("reconciliation_flag_count").alias("check"),
        n.alias("flag_count"),
        F.coalesce(F.col("historical"), z).alias("historical_count"),
        "max_warn_flags",
        (n <= F.col("max_warn_flags")).alias("passed"),
    )


def _result(df: DataFrame, value: Column, threshold: Column) -> DataFrame:
    return df.select("client_id", "check", value.alias("value"), threshold.alias("threshold"), "passed")


def check_results(
    *,
    expected: DataFrame | None,
    divergence: DataFrame | None,
    alignment: DataFrame,
    row_counts: DataFrame,
    nulls: DataFrame,
    anomaly: DataFrame,
    flags: DataFrame,
) -> DataFrame:
    """All checks in one shape: (client_id, check, value, threshold, passed), JSON text values."""
    parts = []
    if expected is not None:
        parts.append(
            _result(
                expected,
                json_object(("built", json_text_list(F.col("built"))), ("missing", json_text_list(F.col("missing")))),
                json_object(("expected", json_text_list(F.col("expected")))),
            )
        )
    if divergence is not None:
        parts.append(
            _result(
                divergence,
                json_int(F.col("divergence_days")),
                json_object(("max_divergence_days", F.lit(str(MAX_DIVERGENCE_DAYS)))),
            )
        )
    parts += [
        _result(
            alignment,
            json_day(F.col("max_date")),
            json_object(("expected_date", json_day(F.col("expected_date"))), ("max_lag_days", json_int(F.col("max_lag_days")))),
        ),
        _result(row_counts, json_int(F.col("row_count")), json_int(F.col("min_rows"))),
        _result(nulls, json_int(F.col("null_rows")), F.lit("0")),
        _result(anomaly, json_int(F.col("anomaly_count")), F.lit("0")),
        _result(flags, json_int(F.col("flag_count")), json_int(F.col("max_warn_flags"))),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def with_severity(results: DataFrame, severities: DataFrame) -> DataFrame:
    """Attach the severity in force and mark every row of a client whose CRITICAL check failed."""
    j = results.join(severities.select("client_id", "check", "severity"), ["client_id", "check"], "left")
    failed = (F.col("severity") == "CRITICAL") & ~F.col("passed")
    j = j.withColumn("run_failed", F.coalesce(F.bool_or(failed).over(Window.partitionBy("client_id")), F.lit(False)))
    return j.select(*CHECK_COLUMNS)
