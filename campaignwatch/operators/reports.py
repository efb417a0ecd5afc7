"""Run reports: one row per client and run with status, metadata and check results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignwatch.sources.schemas import CHECK_RESULT

FAILED, SUCCESS = "failed", "success"
JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _day_text(c):
    return F.date_format(c, "yyyy-MM-dd")


def _extractions(audit: DataFrame) -> DataFrame:
    """Per client, the rows landed of each source."""
    row = F.struct("source_name", "source_category", "table_name", "rows_loaded", "source_rows_loaded", "extracted_at")
    return audit.groupBy("client_id").agg(F.sort_array(F.collect_list(row)).alias("extractions"))


def run_metadata(
    clients: DataFrame,
    audit: DataFrame,
    windows: DataFrame,
    watermarks: DataFrame,
    historical: DataFrame,
) -> DataFrame:
    """Per client: the report's metadata as JSON text (NULL fields kept).

    ``historical`` is (client_id, check, count) for the all-history totals
    of the checks whose mart exists.  Every part is per-client and small.
    """
    ex = _extractions(audit)
    # One entry per source name and per category, so repeated names cannot break the maps.
    per_source = watermarks.groupBy("client_id", "source_name").agg(F.max("source_max_date").alias("d"))
    per_category = watermarks.groupBy("client_id", "category").agg(F.max("category_max_date").alias("d"))
    src = per_source.groupBy("client_id").agg(
        F.map_from_entries(F.collect_list(F.struct("source_name", _day_text(F.col("d"))))).alias("source_max_dates")
    )
    cat = per_category.groupBy("client_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", _day_text(F.col("d"))))).alias(
            "source_category_max_dates"
        )
    )
    hist = historical.groupBy("client_id").agg(
        F.map_from_entries(F.collect_list(F.struct("check", "count"))).alias("historical_totals")
    )
    j = (
        clients.join(ex, "client_id", "left")
        .join(windows.select("client_id", "window_start", "window_end"), "client_id", "left")
        .join(src, "client_id", "left")
        .join(cat, "client_id", "left")
        .join(hist, "client_id", "left")
    )
    meta = F.struct(
        F.coalesce(F.col("extractions"), F.array()).alias("extractions"),
        _day_text(F.col("window_start")).alias("window_start"),
        _day_text(F.col("window_end")).alias("window_end"),
        F.col("source_max_dates"),
        F.col("source_category_max_dates"),
        F.coalesce(F.col("historical_totals"), F.create_map().cast("map<string,bigint>")).alias("historical_totals"),
    )
    return j.select("client_id", F.to_json(meta, JSON_OPTIONS).alias("metadata"))


def extraction_metadata(clients: DataFrame, audit: DataFrame) -> DataFrame:
    """``clients`` with ``metadata`` that holds only what was landed for them."""
    landed = F.struct(F.coalesce(F.col("extractions"), F.array()).alias("extractions"))
    return clients.join(_extractions(audit), "client_id", "left").withColumn("metadata", F.to_json(landed, JSON_OPTIONS)).drop("extractions")


def report_rows(results: DataFrame, metadata: DataFrame, run_ts) -> DataFrame:
    """One report row per client: status, metadata and checks ordered by name."""
    per_client = results.groupBy("client_id").agg(
        F.bool_or("run_failed").alias("failed"),
        F.sort_array(F.collect_list(F.struct("check", "severity", "value", "threshold", "passed"))).alias("checks"),
    )
    j = metadata.join(per_client, "client_id", "left")
    return j.select(
        F.lit(run_ts).cast("timestamp").alias("generated_at"),
        "client_id",
        F.when(F.coalesce(F.col("failed"), F.lit(False)), F.lit(FAILED)).otherwise(F.lit(SUCCESS)).alias("pipeline_status"),
        "metadata",
        F.coalesce(F.col("checks"), F.array().cast(CHECK_RESULT)).cast(CHECK_RESULT).alias("checks"),
    )


def failed_run_rows(clients: DataFrame, run_ts) -> DataFrame:
    """Report rows of clients (client_id, error, metadata) whose run failed: one CRITICAL pipeline_execution check each."""
    text = F.to_json(F.array(F.coalesce("error", F.lit(""))))  # a list of one, without its brackets
    check = F.struct(
        F.lit("pipeline_execution").alias("check"),
        F.lit("CRITICAL").alias("severity"),
        F.substring(text, F.lit(2), F.length(text) - 2).alias("value"),
        F.lit('"successful pipeline execution"').alias("threshold"),
        F.lit(False).alias("passed"),
    )
    return clients.select(
        F.lit(run_ts).cast("timestamp").alias("generated_at"),
        "client_id",
        F.lit(FAILED).alias("pipeline_status"),
        F.coalesce("metadata", F.lit("{}")).alias("metadata"),
        F.array(check).cast(CHECK_RESULT).alias("checks"),
    )
