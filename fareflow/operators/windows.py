"""Tumbling event-time windows over batch or live DataFrames.

Windows start with epoch arithmetic on TIMESTAMP_NTZ, so no session time
zone is involved.  The live jobs (``fareflow.live.jobs``) use
``window()`` on an instant column with a watermark, which Spark needs for
state expiry; both give the same windows because both are aligned to the
epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.timefmt import epoch_aligned_start, wallclock_to_micros
from fareflow.operators.aggregates import money_sum

HOUR = 3600
FIVE_MINUTES = 300
WATERMARK_DELAY = "5 seconds"


def with_window_start(df: DataFrame, time_col: str, seconds: int,
                      name: str = "window_start") -> DataFrame:
    """Add the epoch-aligned window start (TIMESTAMP_NTZ) of a wall-clock ``time_col``."""
    return df.withColumn(name, epoch_aligned_start(F.col(time_col), seconds))


def zone_revenue(events: DataFrame, time_col: str, seconds: int,
                 zone_col: str = "PULocationID", amount: str = "total_amount") -> DataFrame:
    """Trips and exact revenue per window start and zone (batch).

    ``events`` must already hold one row per message.  A NULL zone is its
    own group.
    """
    w = with_window_start(events, time_col, seconds)
    return (w.groupBy("window_start", zone_col)
             .agg(F.count(F.lit(1)).alias("num_trips"), money_sum(amount).alias("total_revenue"))
             .select("window_start", zone_col, "num_trips", "total_revenue"))


def closed_windows(events: DataFrame, time_col: str, seconds: int, keys: list[str],
                   aggs: list, delay_seconds: int = 5) -> DataFrame:
    """Per window and ``keys``: ``aggs`` over windows already closed by the watermark.

    The watermark trails the largest event time by ``delay_seconds``; a window
    is closed (and emitted once) when its end is at or before it.  Batch form
    of an append-mode stream that has seen the whole table.
    """
    w = with_window_start(events, time_col, seconds)
    w = w.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS"))
    latest = F.max(wallclock_to_micros(F.col(time_col))).alias("_latest_us")
    totals = w.groupBy("window_start", "window_end", *keys).agg(*aggs, latest)
    watermark = totals.agg(F.max("_latest_us").alias("_m")) \
                      .select(F.col("_m") - F.lit(delay_seconds * 1_000_000)).scalar()
    return totals.where(wallclock_to_micros(F.col("window_end")) <= watermark).drop("_latest_us")
