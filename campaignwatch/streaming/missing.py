"""Alerts for nightly reports that do not arrive, from the run reports read as a stream.

Every client owes one report a day from its first report on.  Its state holds
the last day that was judged and the reports since.  A timer per client fires
when the stream's clock, the latest run of any client, has passed the end of
the next owed day, so a client that stays silent alerts without a row of its
own.  State, clock and sink are part of the stream's checkpoint: after a restart
each alert has been raised once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from campaignwatch.functions import utc_day
from campaignwatch.sources.warehouse import Warehouse

ALERT = "client_id string, missing_date date, last_report_date date, missed_in_row long"
# The day judged last, the latest day with a report up to it, and later days with reports, in days since 1970.
STATE = "judged long, reported long, later array<long>"
DAY_MS = 86_400_000


def missed_days(judged: int, reported: int, later: set[int], upto: int) -> tuple[list[tuple[int, int]], int]:
    """(missing day, last day with a report before it) after ``judged`` up to ``upto``, and the latest day with a report by then."""
    missing = []
    for day in range(judged + 1, upto + 1):
        if day in later:
            reported = day
        else:
            missing.append((day, reported))
    return missing, reported


def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Takes up a client's reports, or its timer, and raises the alerts that are due by the stream's clock."""
    days = sorted({int(d) for rows in batches for d in rows["day"][rows["day"].notna()]}) if not state.hasTimedOut else []
    if not state.exists and not days:
        return
    judged, reported, later = state.get if state.exists else (days[0], days[0], [])
    later = {*later, *days}
    upto = max(judged, state.getCurrentWatermarkMs() // DAY_MS - 1)
    missing, reported = missed_days(judged, reported, later, upto)
    state.update((upto, reported, sorted(d for d in later if d > upto)))
    state.setTimeoutTimestamp((upto + 2) * DAY_MS - 1)
    date = lambda day: dt.date(1970, 1, 1) + dt.timedelta(days=day)
    yield pd.DataFrame([(key[0], date(day), date(last), day - last) for day, last in missing],
                       columns=["client_id", "missing_date", "last_report_date", "missed_in_row"])


def missing_reports(reports: DataFrame) -> DataFrame:
    """The alerts of a stream of run reports in the order of their runs."""
    # Rows without a report still move the clock, so they stay in.
    day = F.when(F.col("generated_at").isNotNull(), F.unix_date(utc_day("run_ts")))
    rows = reports.select("client_id", "run_ts", day.alias("day")).withWatermark("run_ts", "0 seconds")
    return rows.groupBy("client_id").applyInPandasWithState(judge, ALERT, STATE, "append", GroupStateTimeout.EventTimeTimeout)


class MissingReportAlerts:
    def __init__(self, wh: Warehouse):
        self.path = f"{wh.root}/missing_report_alerts"
        self.checkpoint = f"{wh.root}/checkpoints/missing_report_alerts"

    def start_stream(self, reports: DataFrame, **trigger):
        q = missing_reports(reports).writeStream.format("parquet").option("path", self.path)
        return q.option("checkpointLocation", self.checkpoint).outputMode("append").trigger(**(trigger or {"availableNow": True})).start()

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ALERT).parquet(self.path)
