"""Sessions over all zones, cut from a stream one micro-batch at a time.

Between micro-batches the open sessions are kept as totals per five-minute bucket and
zone, however many events they have.  The part of a session that no later event can reach
becomes one bucket, so a session that stays open for weeks takes no more room than one of
a day.  The watermark decides what each batch emits: a
session that ends at or before it is emitted whole, once and for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.timefmt import instant_to_utc_wallclock
from fareflow.live.sinks import BATCH_COLUMN, AppendTable
from fareflow.operators.decoding import decode_green_window
from fareflow.operators.sessions import (GAP_SECONDS, bucket_of, bucket_partials, merge_partials,
                                         sessions_by_zone, with_session_bounds)
from fareflow.session import checkpoint_root, new_run_folder
from fareflow.sources.topics import distinct_messages, read_capture

DELAY_SECONDS = 5
SECOND = 1_000_000
FIRST_BUCKET = -(1 << 62)


class SessionTable:
    """An append-only table of sessions and of the totals still open after each micro-batch.

    ``write_batch`` takes events (event_timestamp, PULocationID, total_amount), each once.
    An event that could only belong to a session already closed is dropped.  With
    ``settle`` a batch also closes what its own events let the watermark pass; without, the
    watermark follows from the batches before.  A batch delivered twice counts once, and a
    new object goes on where the table stands.
    """

    def __init__(self, path: str, settle: bool = False, sink=None):
        self.table, self.settle, self.sink = AppendTable(path), settle, sink

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        stored = self.table.read_batch(spark, batch_id - 1) if batch_id else None
        before, latest = stored.select("before", "latest").head() if stored else (None, None)
        # The watermark by which late events are dropped is that of the batch before.
        passed = latest if self.settle else before
        limit = None if passed is None else passed - (DELAY_SECONDS + GAP_SECONDS) * SECOND
        totals = bucket_partials(events, "event_timestamp", "PULocationID", "total_amount", later_than=limit)
        # An entry before all buckets keeps the largest event time where nothing is open.
        mark = spark.range(1).select(F.lit(FIRST_BUCKET).alias("_bucket"), F.lit(0).alias("_n"))
        totals = totals.unionByName(mark, allowMissingColumns=True)
        if stored:
            still_open = stored.where("_n > 0 and not closed")
            if limit is not None:
                # Buckets before the limit get no more events: they join the first one of their session.
                settled = F.col("_bucket") < bucket_of(F.lit(limit))
                still_open = still_open.withColumn(
                    "_bucket", F.when(settled, bucket_of(F.col("_start_us"))).otherwise(F.col("_bucket")))
            totals = totals.unionByName(still_open.select(*totals.columns))
        rows = with_session_bounds(merge_partials(totals, "PULocationID"))
        known = F.lit(latest).cast("bigint")
        rows = rows.withColumn("before", known).withColumn(
            "latest", F.greatest("_latest_us", known)).drop("_latest_us")
        ends = F.col("_last_us") + (GAP_SECONDS + DELAY_SECONDS) * SECOND
        closed = F.coalesce(ends <= F.col("latest" if self.settle else "before"), F.lit(False))
        self.table.write_batch(rows.withColumn("closed", closed), batch_id)
        if self.sink is not None:
            self.sink.write_batch(_emitted(self.table.read_batch(spark, batch_id)), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """batch_id, bounds, trips and revenue per zone of every session emitted so far."""
        return _emitted(self.table.read(spark, with_batch=True), BATCH_COLUMN)


def _emitted(rows: DataFrame, *columns: str) -> DataFrame:
    return sessions_by_zone(rows.where("closed"), "PULocationID", *columns)


def global_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-wide green-trip sessions, from one micro-batch per day, with the batch that emits each.

    The capture is decoded once and dealt by day of arrival; bad messages stay in that
    table with their reason.  A last batch without messages closes what it can.
    """
    run = new_run_folder(checkpoint_root(spark), "global_sessions_stream")
    messages = read_capture(spark, data_dir, "green_trip_messages", ["topic", "partition", "offset", "timestamp", "value"])
    decoded = distinct_messages(decode_green_window(messages).select(
        "topic", "partition", "offset", "event_timestamp", "PULocationID", "total_amount", "reject_reason",
        instant_to_utc_wallclock("timestamp").cast("date").alias("day")))
    decoded.hint("rebalance", "day").write.partitionBy("day").parquet(f"{run}/messages")
    arrived = spark.read.schema(decoded.schema).parquet(f"{run}/messages")
    sessions = SessionTable(f"{run}/sessions")
    days = [row["day"] for row in arrived.select("day").distinct().orderBy("day").collect()]
    for number, day in enumerate([*days, None], 1):
        sessions.write_batch(arrived.where((F.col("day") == F.lit(day)) & F.col("reject_reason").isNull()), number)
    return sessions.read(spark).select(F.col(BATCH_COLUMN).cast("bigint").alias("batch_no"), "window_start",
                                       "window_end", "PULocationID", "num_trips", "total_revenue")
