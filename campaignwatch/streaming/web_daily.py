"""The daily web feed kept current from web events read as a stream.

Each micro-batch is first landed: its events are reduced to one row per group,
device and session, without their parameters, and written under their day and
batch id, so a replayed batch overwrites its own earlier attempt.  Then every
day the batch touches is recomputed from all of its landed rows and its feed
partitions are replaced.  Late events therefore update their own day, no
row is dropped for lateness, and distinct counts stay exact.  The stream's
checkpoint records which batches are done, so a restart neither loses nor
double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignwatch.operators import web as W
from campaignwatch.plans.incremental import FEED_PARTITIONS, read_feed
from campaignwatch.sources.tables import scan_event_shards
from campaignwatch.sources.warehouse import Warehouse

# Days stay text here, so that only days of the feed's span are parsed.
LANDED_KEYS = ["event_date", *[k for k in W.FEED_KEYS if k != "source_date"]]


class WebDailyStream:
    def __init__(self, wh: Warehouse, start=None, end=None):
        self.wh = wh
        self.start = start
        self.end = end
        self.landed_path = f"{wh.root}/landed_sessions"
        self.feed_path = f"{wh.root}/web_daily"
        # Goes with the landed rows: without them, the stream has to start from its first event.
        self.checkpoint = f"{wh.root}/checkpoints/web_daily_sessions"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        sessions = W.session_rows(W.normalize_events(batch, F.col("event_date")), LANDED_KEYS)
        sessions = sessions.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.wh.upsert_partitions(sessions, self.landed_path, ["event_date", "batch_id"])
        # Landed rows are laid out by day, so selecting the touched days
        # prunes the scan to those days' folders.
        landed = batch.sparkSession.read.schema(sessions.schema).parquet(self.landed_path)
        touched = landed.where(F.col("batch_id") == batch_id).select("event_date").distinct()
        rows = scan_event_shards(landed.join(touched, "event_date", "left_semi"), self.start, self.end)
        rows = rows.withColumn("source_date", F.to_date("event_date", "yyyyMMdd"))
        feed = W.web_daily_from_sessions(W.merged_session_rows(rows, W.FEED_KEYS)).withColumn("date", F.col("source_date"))
        self.wh.upsert_partitions(feed, self.feed_path, FEED_PARTITIONS)

    def start_stream(self, events: DataFrame, **trigger):
        writer = events.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def result(self, spark: SparkSession) -> DataFrame:
        return read_feed(self.wh, self.feed_path)
