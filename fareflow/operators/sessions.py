"""Gap-based sessions over event time.

A session is a maximal run of events in which each is at most ``gap`` after
the previous one (a gap of exactly ``gap`` joins, anything longer splits, equal
times share); it spans its first event to its last event plus ``gap``.

Batch plan, exact and skew-proof: time is cut into buckets of ``gap``
length.  Two events in one bucket are less than ``gap`` apart, so a bucket
never holds a session boundary.  Events are pre-aggregated per bucket (and
zone) with a map-side combine, buckets are merged into sessions by an ordered
pass over the bucket summaries only, and the per-bucket partials are summed
per session.  The ordered pass sees at most one row per ``gap`` of covered
time (288 per day for 5 minutes), whatever the event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.timefmt import micros_to_utc_wallclock, wallclock_to_micros
from fareflow.operators.aggregates import exact_sum

GAP_SECONDS = 300


def bucket_of(us: Column, gap_seconds: int = GAP_SECONDS) -> Column:
    """Number of the bucket that holds the epoch microseconds ``us``."""
    gap_us = F.lit(gap_seconds * 1_000_000)
    return ((us - F.pmod(us, gap_us)) / gap_us).cast("bigint")


def bucket_partials(events: DataFrame, time_col: str, zone_col: str, amount: str,
                    gap_seconds: int = GAP_SECONDS, later_than: int | None = None) -> DataFrame:
    """Count, exact sum and first and last time of the events of each bucket and zone.

    With ``later_than`` only events after that many epoch microseconds count.
    """
    us = wallclock_to_micros(F.col(time_col))
    base = events.select(us.alias("_us"), F.col(zone_col).alias(zone_col),
                         F.col(amount).alias("_amount"))
    base = base.where(F.col("_us").isNotNull() if later_than is None else F.col("_us") > later_than)
    base = base.withColumn("_bucket", bucket_of(F.col("_us"), gap_seconds))
    return base.groupBy("_bucket", zone_col).agg(
        F.count(F.lit(1)).alias("_n"), exact_sum("_amount").alias("_sum"),
        F.min("_us").alias("_lo"), F.max("_us").alias("_hi"))


def merge_partials(partials: DataFrame, zone_col: str) -> DataFrame:
    """Partials of several batches as one row per bucket and zone."""
    return partials.groupBy("_bucket", zone_col).agg(
        F.sum("_n").alias("_n"), exact_sum("_sum").alias("_sum"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))


def with_session_bounds(partials: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``partials`` with the first and last event time of their stream-wide session, and the last of all."""
    spans = partials.groupBy("_bucket").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    spans = _session_ids(spans, gap_seconds * 1_000_000, [])
    bounds = spans.groupBy("_sid").agg(F.min("_lo").alias("_start_us"), F.max("_hi").alias("_last_us"))
    bounds = bounds.withColumn("_latest_us", F.max("_last_us").over(Window.partitionBy()))
    return partials.join(spans.select("_bucket", "_sid").join(bounds, "_sid").drop("_sid"), "_bucket")


def sessions_by_zone(partials: DataFrame, zone_col: str, *columns: str,
                     gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Trips and revenue per session and zone of partials with session bounds."""
    totals = partials.groupBy(*columns, "_start_us", "_last_us", zone_col).agg(
        F.sum("_n").alias("num_trips"), F.sum("_sum").alias("_total"))
    return _finish(totals, zone_col, gap_seconds * 1_000_000, *columns).drop("_end_us")


def _session_ids(spans: DataFrame, gap_us: int, partition_cols: list[str]) -> DataFrame:
    order = Window.partitionBy(*partition_cols).orderBy("_bucket")
    prev_hi = F.lag("_hi").over(order)
    starts = spans.withColumn(
        "_new", F.when(prev_hi.isNull() | ((F.col("_lo") - prev_hi) > F.lit(gap_us)), 1)
                 .otherwise(0))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("_sid", F.sum("_new").over(running)).drop("_new")


def _finish(df: DataFrame, zone_col: str, gap_us: int, *columns: str) -> DataFrame:
    return df.select(
        *columns,
        micros_to_utc_wallclock(F.col("_start_us")).alias("window_start"),
        micros_to_utc_wallclock(F.col("_last_us") + F.lit(gap_us)).alias("window_end"),
        F.col(zone_col), F.col("num_trips"),
        F.col("_total").cast("double").alias("total_revenue"),
        (F.col("_last_us") + F.lit(gap_us)).alias("_end_us"))


def _only_closed(df: DataFrame, partials: DataFrame, delay_seconds: int) -> DataFrame:
    """Keep sessions ending at or before the final watermark (latest event minus the delay).

    The latest event is read from the per-bucket partials, so the input is
    not scanned and decoded a second time.
    """
    latest = partials.agg(F.max("_hi").alias("_m"))
    watermark = latest.select(F.col("_m") - F.lit(delay_seconds * 1_000_000)).scalar()
    return df.where(F.col("_end_us") <= watermark)


def stream_wide_sessions(events: DataFrame, time_col: str, zone_col: str = "PULocationID",
                         amount: str = "total_amount", gap_seconds: int = GAP_SECONDS,
                         closed_only: bool = False, delay_seconds: int = 5) -> DataFrame:
    """Sessions cut over all zones together, then trips and revenue per zone in each.

    Every zone in a session shares its bounds.  With ``closed_only`` the
    sessions a watermark ``delay_seconds`` behind the last event has not yet
    closed are left out (the last session never closes).
    """
    gap_us = gap_seconds * 1_000_000
    partials = bucket_partials(events, time_col, zone_col, amount, gap_seconds)
    per_zone = (with_session_bounds(partials, gap_seconds).groupBy("_start_us", "_last_us", zone_col)
                .agg(F.sum("_n").alias("num_trips"), F.sum("_sum").alias("_total")))
    out = _finish(per_zone, zone_col, gap_us)
    if closed_only:
        out = _only_closed(out, partials, delay_seconds)
    return out.drop("_end_us")


def zone_sessions(events: DataFrame, time_col: str, zone_col: str = "PULocationID",
                  amount: str = "total_amount", gap_seconds: int = GAP_SECONDS,
                  closed_only: bool = True, delay_seconds: int = 5) -> DataFrame:
    """Sessions cut separately within each zone, with trips and revenue.

    Sessions of one zone never overlap.  With ``closed_only`` only sessions
    ending at or before the watermark of the whole input are returned.
    """
    gap_us = gap_seconds * 1_000_000
    partials = bucket_partials(events, time_col, zone_col, amount, gap_seconds)
    spans = _session_ids(partials, gap_us, [zone_col])
    per_zone = spans.groupBy(zone_col, "_sid").agg(
        F.min("_lo").alias("_start_us"), F.max("_hi").alias("_last_us"),
        F.sum("_n").alias("num_trips"), F.sum("_sum").alias("_total"))
    out = _finish(per_zone, zone_col, gap_us)
    if closed_only:
        out = _only_closed(out, partials, delay_seconds)
    return out.drop("_end_us")
