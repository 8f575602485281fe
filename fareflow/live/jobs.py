"""The windowed and ingest jobs as Structured Streaming queries.

Each ``start_*`` function takes a live DataFrame of envelope rows (from
``fareflow.sources.topics.envelope_stream`` or ``kafka_stream``), a sink from
``fareflow.live.sinks`` and a checkpoint folder, and returns the running
``StreamingQuery``.  Positions and operator state are saved in the checkpoint
after every micro-batch (every ``trigger`` interval, 10 s by default), so a
stopped or failed query resumes where it was; the sinks absorb a batch that
is delivered twice.

Emission rules:

* revenue jobs: update mode with no watermark.  Every window stays open and a
  late message always counts; the keyed table holds current totals.
* tip jobs and per-zone sessions: append mode behind a 5 s watermark.  A
  window or session is emitted once, when the watermark passes its end; rows
  for windows that closed in an earlier micro-batch are dropped.

A capture may hold the same envelope twice.  All jobs deduplicate on ``(topic,
partition, offset)`` by default; that state holds one small entry per message
and is never expired.  A Kafka source never delivers an offset twice within one
query, so ``dedupe=False`` is right there and keeps no such state.

Bad messages go to ``rejects`` where it is given.  For a windowed job a second
query, named after the job, writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions.timefmt import (instant_to_utc_wallclock, millis_to_utc_wallclock,
                                        utc_wallclock_to_instant)
from fareflow.live.sessions import SessionTable
from fareflow.operators.aggregates import exact_sum
from fareflow.operators.decoding import (accepted, decode_green_ingest, decode_green_window,
                                         decode_rides, decode_tolls, rejected)
from fareflow.operators.projections import green_table_projection
from fareflow.operators.windows import FIVE_MINUTES, HOUR, WATERMARK_DELAY, with_window_start
from fareflow.sources.topics import MESSAGE_KEY

CHECKPOINT_INTERVAL = "10 seconds"


def _writer(df: DataFrame, name: str, mode: str, sink, checkpoint: str, trigger: str | None,
            available_now: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch, batch_id)

    w = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.foreachBatch(write)
    if available_now:
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=trigger or CHECKPOINT_INTERVAL)
    return w.start()


def _dedupe(df: DataFrame, dedupe: bool, extra: list[str] | None = None) -> DataFrame:
    return df.dropDuplicates(MESSAGE_KEY + list(extra or [])) if dedupe else df


def _quarantine(envelopes: DataFrame, decode, rejects, checkpoint: str, name: str,
                trigger: str | None, available_now: bool, dedupe: bool) -> None:
    """Start ``<name>_rejects``: it writes each bad message, its reason and text to ``rejects``.

    A windowed query only emits totals, so its bad messages need a query of their own, with
    a checkpoint beside the job's.
    """
    if rejects is None:
        return
    bad = rejected(decode(envelopes.select(*MESSAGE_KEY, "value"))).select(
        *MESSAGE_KEY, "reject_reason", F.col("value").cast("string").alias("value"))
    _writer(_dedupe(bad, dedupe), f"{name}_rejects", "append", rejects,
            f"{checkpoint.rstrip('/')}-rejects", trigger, available_now)


def _zone_revenue_stream(events: DataFrame, time_col: str, seconds: int) -> DataFrame:
    w = with_window_start(events, time_col, seconds)
    return (w.groupBy("window_start", "PULocationID")
             .agg(F.count(F.lit(1)).alias("num_trips"),
                  exact_sum("total_amount").cast("double").alias("total_revenue")))


def hourly_zone_revenue_stream(envelopes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Live plan of the hourly trips and revenue per zone (update mode)."""
    good = accepted(decode_rides(envelopes.select(*MESSAGE_KEY, "value")).drop("value"))
    good = _dedupe(good.select(*MESSAGE_KEY, "PULocationID", "total_amount",
                               "tpep_pickup_datetime"), dedupe)
    events = good.withColumn("pickup", millis_to_utc_wallclock(F.col("tpep_pickup_datetime")))
    return _zone_revenue_stream(events, "pickup", HOUR)


def start_hourly_zone_revenue(envelopes: DataFrame, sink, checkpoint: str,
                              trigger: str | None = CHECKPOINT_INTERVAL,
                              available_now: bool = False, dedupe: bool = True,
                              name: str = "hourly_zone_revenue", rejects=None) -> StreamingQuery:
    """Keep the hourly zone revenue table current (upsert by window_start and zone)."""
    _quarantine(envelopes, decode_rides, rejects, checkpoint, name, trigger, available_now, dedupe)
    return _writer(hourly_zone_revenue_stream(envelopes, dedupe), name, "update", sink,
                   checkpoint, trigger, available_now)


def replay_hourly_revenue(spark, envelopes: DataFrame, sink, checkpoint: str,
                          available_now: bool = False,
                          trigger: str | None = CHECKPOINT_INTERVAL, rejects=None) -> StreamingQuery:
    """Rebuild the hourly zone revenue table from the earliest offsets.

    ``checkpoint`` must be a new folder: a fresh checkpoint has no saved
    positions, so every partition is read again from its first offset (on
    Kafka pass ``startingOffsets=earliest``).  The sink moves to its next run,
    so the rebuilt totals replace what the table held instead of adding to it.
    """
    rebuilt = sink.next_run(spark) if hasattr(sink, "next_run") else sink
    return start_hourly_zone_revenue(envelopes, rebuilt, checkpoint, trigger=trigger,
                                     available_now=available_now,
                                     name="replay_hourly_zone_revenue", rejects=rejects)


def five_minute_zone_revenue_stream(envelopes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Live plan of the 5-minute trips and revenue per zone (update mode)."""
    good = accepted(decode_green_window(envelopes.select(*MESSAGE_KEY, "value")).drop("value"))
    good = _dedupe(good.select(*MESSAGE_KEY, "PULocationID", "total_amount", "event_timestamp"),
                   dedupe)
    return _zone_revenue_stream(good, "event_timestamp", FIVE_MINUTES)


def start_five_minute_zone_revenue(envelopes: DataFrame, sink, checkpoint: str,
                                   trigger: str | None = CHECKPOINT_INTERVAL,
                                   available_now: bool = False, dedupe: bool = True,
                                   name: str = "five_minute_zone_revenue", rejects=None) -> StreamingQuery:
    """Keep the 5-minute zone revenue table current (upsert by window_start and zone)."""
    _quarantine(envelopes, decode_green_window, rejects, checkpoint, name, trigger, available_now, dedupe)
    return _writer(five_minute_zone_revenue_stream(envelopes, dedupe), name, "update", sink,
                   checkpoint, trigger, available_now)


def _green_instants(envelopes: DataFrame, dedupe: bool) -> DataFrame:
    good = accepted(decode_green_window(envelopes.select(*MESSAGE_KEY, "value")).drop("value"))
    good = good.withColumn("event_instant", utc_wallclock_to_instant(F.col("event_timestamp")))
    # Copies go before the watermark is declared: behind it, Spark would also drop late
    # messages here that their window still accepts.
    good = _dedupe(good.select(*MESSAGE_KEY, "event_instant", "PULocationID", "tip_amount",
                               "total_amount"), dedupe)
    return good.withWatermark("event_instant", WATERMARK_DELAY)


def zone_tips_stream(envelopes: DataFrame, duration: str = "1 hour",
                     dedupe: bool = True) -> DataFrame:
    """Live plan of the tip total per closed window and zone (append mode)."""
    src = _green_instants(envelopes, dedupe)
    out = (src.groupBy(F.window("event_instant", duration).alias("w"), "PULocationID")
              .agg(exact_sum("tip_amount").cast("double").alias("total_tip")))
    return out.select(instant_to_utc_wallclock(F.col("w.start")).alias("window_start"),
                      instant_to_utc_wallclock(F.col("w.end")).alias("window_end"),
                      "PULocationID", "total_tip")


def hourly_zone_tips_stream(envelopes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Live plan of the tip total per closed hour and zone (append mode)."""
    return zone_tips_stream(envelopes, "1 hour", dedupe)


def start_hourly_zone_tips(envelopes: DataFrame, sink, checkpoint: str,
                           trigger: str | None = CHECKPOINT_INTERVAL,
                           available_now: bool = False, dedupe: bool = True,
                           name: str = "hourly_zone_tips", rejects=None) -> StreamingQuery:
    """Emit each closed hour's tip total per zone once, upserted by window and zone."""
    _quarantine(envelopes, decode_green_window, rejects, checkpoint, name, trigger, available_now, dedupe)
    return _writer(hourly_zone_tips_stream(envelopes, dedupe), name, "append", sink, checkpoint,
                   trigger, available_now)


def start_zone_tips(envelopes: DataFrame, sink, checkpoint: str, duration: str,
                    trigger: str | None = CHECKPOINT_INTERVAL, available_now: bool = False,
                    dedupe: bool = True, name: str = "zone_tips", rejects=None) -> StreamingQuery:
    """The tip job with a window of ``duration`` instead of one hour."""
    _quarantine(envelopes, decode_green_window, rejects, checkpoint, name, trigger, available_now, dedupe)
    return _writer(zone_tips_stream(envelopes, duration, dedupe), name, "append", sink, checkpoint,
                   trigger, available_now)


def hourly_total_tips_stream(envelopes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Live plan of the tip total per closed hour over all zones (append mode)."""
    src = _green_instants(envelopes, dedupe)
    out = (src.groupBy(F.window("event_instant", "1 hour").alias("w"))
              .agg(exact_sum("tip_amount").alias("total_tip")))
    return out.select(instant_to_utc_wallclock(F.col("w.start")).alias("window_start"),
                      instant_to_utc_wallclock(F.col("w.end")).alias("window_end"),
                      F.col("total_tip").cast("decimal(18,2)").alias("total_tip"))


def start_hourly_total_tips(envelopes: DataFrame, sink, checkpoint: str,
                            trigger: str | None = CHECKPOINT_INTERVAL,
                            available_now: bool = False, dedupe: bool = True,
                            name: str = "hourly_total_tips", rejects=None) -> StreamingQuery:
    """Emit each closed hour's tip total once, upserted by window_start."""
    _quarantine(envelopes, decode_green_window, rejects, checkpoint, name, trigger, available_now, dedupe)
    return _writer(hourly_total_tips_stream(envelopes, dedupe), name, "append", sink, checkpoint,
                   trigger, available_now)


def zone_sessions_stream(envelopes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Live plan of per-zone 5-minute-gap sessions (append mode)."""
    src = _green_instants(envelopes, dedupe)
    out = (src.groupBy(F.session_window("event_instant", "5 minutes").alias("s"), "PULocationID")
              .agg(F.count(F.lit(1)).alias("num_trips"),
                   exact_sum("total_amount").cast("double").alias("total_revenue")))
    return out.select(instant_to_utc_wallclock(F.col("s.start")).alias("window_start"),
                      instant_to_utc_wallclock(F.col("s.end")).alias("window_end"),
                      "PULocationID", "num_trips", "total_revenue")


def start_zone_sessions(envelopes: DataFrame, sink, checkpoint: str,
                        trigger: str | None = CHECKPOINT_INTERVAL, available_now: bool = False,
                        dedupe: bool = True, name: str = "zone_sessions", rejects=None) -> StreamingQuery:
    """Emit each per-zone session once when the watermark closes it."""
    _quarantine(envelopes, decode_green_window, rejects, checkpoint, name, trigger, available_now, dedupe)
    return _writer(zone_sessions_stream(envelopes, dedupe), name, "append", sink, checkpoint,
                   trigger, available_now)


def start_stream_wide_sessions(envelopes: DataFrame, sink, checkpoint: str,
                               trigger: str | None = CHECKPOINT_INTERVAL,
                               available_now: bool = False, dedupe: bool = True,
                               name: str = "global_sessions_by_zone", rejects=None) -> StreamingQuery:
    """Emit each stream-wide session once it closes, with trips and revenue per zone.

    Open sessions are kept beside the checkpoint, as totals per five-minute bucket and zone.
    """
    _quarantine(envelopes, decode_green_window, rejects, checkpoint, name, trigger, available_now, dedupe)
    good = accepted(decode_green_window(envelopes.select(*MESSAGE_KEY, "value")).drop("value"))
    events = _dedupe(good.select(*MESSAGE_KEY, "event_timestamp", "PULocationID", "total_amount"), dedupe)
    sessions = SessionTable(f"{checkpoint.rstrip('/')}-sessions", settle=True, sink=sink)
    return _writer(events, name, "append", sessions, checkpoint, trigger, available_now)


def ingest_rides_stream(envelopes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Live plan of ride ingestion into ``processed_events`` (rejects flagged)."""
    dec = decode_rides(envelopes.select(*MESSAGE_KEY, "value")).drop("value")
    dec = _dedupe(dec, dedupe)
    return dec.select("PULocationID", "DOLocationID", "trip_distance", "total_amount",
                      millis_to_utc_wallclock(F.col("tpep_pickup_datetime")).alias("pickup_datetime"),
                      "reject_reason", *MESSAGE_KEY)


class _SplitSink:
    """Send good rows to ``sink`` and rejected rows (with their reason) to ``rejects``.

    With ``commits`` (and ``group_id``), the next offset of every partition the
    batch read is then appended to that commit log, after the rows are written.
    """

    def __init__(self, sink, rejects, columns: list[str], commits=None, group_id: str | None = None):
        self.sink, self.rejects, self.columns = sink, rejects, columns
        self.commits, self.group_id = commits, group_id

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.sink.write_batch(batch.where(F.col("reject_reason").isNull())
                                  .select(*self.columns), batch_id)
            if self.rejects is not None:
                self.rejects.write_batch(batch.where(F.col("reject_reason").isNotNull()), batch_id)
            if self.commits is not None:
                positions = batch.groupBy("topic", "partition").agg(
                    (F.max("offset") + 1).alias("committed_offset"))
                self.commits.write_batch(positions.select(
                    F.lit(self.group_id).alias("group_id"), "topic", "partition",
                    "committed_offset", F.current_timestamp().alias("commit_time")), batch_id)
        finally:
            batch.unpersist()


PROCESSED_EVENTS_COLUMNS = ["PULocationID", "DOLocationID", "trip_distance", "total_amount",
                            "pickup_datetime"]


def start_ingest_rides(envelopes: DataFrame, sink, checkpoint: str, rejects=None,
                       trigger: str | None = CHECKPOINT_INTERVAL, available_now: bool = False,
                       dedupe: bool = True, name: str = "ingest_rides") -> StreamingQuery:
    """Append decoded rides to ``processed_events``; bad messages go to ``rejects``."""
    split = _SplitSink(sink, rejects, PROCESSED_EVENTS_COLUMNS)
    return _writer(ingest_rides_stream(envelopes, dedupe), name, "append", split, checkpoint,
                   trigger, available_now)


def start_ingest_rides_from_positions(envelopes: DataFrame, positions: DataFrame, sink,
                                      checkpoint: str, commits=None, group_id: str | None = None,
                                      rejects=None, trigger: str | None = CHECKPOINT_INTERVAL,
                                      available_now: bool = False, dedupe: bool = True,
                                      name: str = "ingest_rides_from_positions") -> StreamingQuery:
    """Ride ingestion resumed from a group's positions, committing new positions per batch.

    ``positions`` is a static table ``(topic, partition, new_position)`` (see
    ``fareflow.operators.offsets.current_positions``); the stream is joined to
    it (a stream-static join) so only messages at or above each position are
    read.  On Kafka the same positions go into ``startingOffsets`` instead.
    """
    fresh = envelopes.join(positions, on=["topic", "partition"], how="inner") \
                     .where(F.col("offset") >= F.col("new_position"))
    fresh = fresh.select(*[c for c in envelopes.columns])
    split = _SplitSink(sink, rejects, PROCESSED_EVENTS_COLUMNS, commits, group_id)
    return _writer(ingest_rides_stream(fresh, dedupe), name, "append", split, checkpoint,
                   trigger, available_now)


GREEN_TABLE_COLUMNS = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "pickup_location_id",
                       "dropoff_location_id", "passenger_count", "trip_distance", "tip_amount",
                       "total_amount"]


def start_ingest_green_trips(envelopes: DataFrame, sink, checkpoint: str, rejects=None,
                             trigger: str | None = CHECKPOINT_INTERVAL,
                             available_now: bool = False, dedupe: bool = True,
                             name: str = "ingest_green_trips") -> StreamingQuery:
    """Append strictly decoded green trips to ``green_trips``; bad messages go to ``rejects``."""
    dec = _dedupe(decode_green_ingest(envelopes.select(*MESSAGE_KEY, "value")).drop("value"), dedupe)
    rows = green_table_projection(dec, keep=("reject_reason", *MESSAGE_KEY))
    split = _SplitSink(sink, rejects, GREEN_TABLE_COLUMNS)
    return _writer(rows, name, "append", split, checkpoint, trigger, available_now)


def start_ingest_tolls(envelopes: DataFrame, sink, checkpoint: str, rejects=None,
                       trigger: str | None = CHECKPOINT_INTERVAL, available_now: bool = False,
                       dedupe: bool = True, name: str = "ingest_tolls") -> StreamingQuery:
    """Append parsed toll passages to ``livetolldata``; bad lines go to ``rejects``."""
    dec = _dedupe(decode_tolls(envelopes.select(*MESSAGE_KEY, "value")).drop("value"), dedupe)
    rows = dec.select("timestamp", "vehicle_id", "vehicle_type", "toll_plaza_id",
                      "reject_reason", "text", *MESSAGE_KEY)
    split = _SplitSink(sink, rejects, ["timestamp", "vehicle_id", "vehicle_type", "toll_plaza_id"])
    return _writer(rows, name, "append", split, checkpoint, trigger, available_now)


def start_console_tail(envelopes: DataFrame) -> StreamingQuery:
    """Print every message body as text as it arrives (the key is not shown)."""
    text = envelopes.select("partition", "offset", F.col("value").cast("string").alias("text"))

    def show(batch: DataFrame, batch_id: int) -> None:
        for row in batch.toLocalIterator():
            print(row["partition"], row["offset"], row["text"], flush=True)

    return text.writeStream.foreachBatch(show).outputMode("append").start()
