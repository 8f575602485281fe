"""Replay of a capture with restarts, to show that a keyed table survives them exactly."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.live import jobs
from fareflow.live.sinks import KeyedTable
from fareflow.session import checkpoint_root, new_run_folder
from fareflow.sources.topics import envelope_stream, read_capture

#: The capture arrives in so many parts, with a restart before each but the first.
PARTS = 4


class _RedeliveringSink:
    """Keyed sink that writes one chosen micro-batch twice, as a retried delivery would."""

    def __init__(self, sink: KeyedTable, twice: int):
        self.sink, self.twice = sink, twice

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.sink.write_batch(batch, batch_id)
        if batch_id == self.twice:
            self.sink.write_batch(batch, batch_id)


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue per zone from a stream that is stopped and resumed while input arrives.

    The rides capture reaches the stream's folder in parts of equal arrival time.  After
    each part the query stops; the next one resumes from its checkpoint.  One micro-batch is
    delivered twice.  The keyed table equals the batch result.  Input, checkpoint and table
    lie in the shared checkpoint folder.
    """
    run = new_run_folder(checkpoint_root(spark), "checkpoint_resume")
    source = os.path.join(run, "source")
    table = KeyedTable(os.path.join(run, "hourly_zone_revenue"), ["window_start", "PULocationID"])
    capture = read_capture(spark, data_dir, "ride_messages")
    arrival = F.unix_micros("timestamp")
    first, last = capture.agg(F.min(arrival), F.max(arrival)).head()
    span = ((last or 0) - (first or 0)) // PARTS + 1
    for part in range(PARTS):
        capture.where(F.floor((arrival - F.lit(first or 0)) / span) == part).write.mode("append").parquet(source)
        jobs.start_hourly_zone_revenue(
            envelope_stream(spark, source), _RedeliveringSink(table, twice=1),
            os.path.join(run, "checkpoint"), available_now=True).awaitTermination()
    return table.read(spark)
