"""Data-quality reports over the topic captures: counts, rejects, duplicates, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.timefmt import (epoch_aligned_start, instant_to_utc_wallclock,
                                        utc_wallclock_to_instant, wallclock_to_micros)
from fareflow.operators.aggregates import exact_sum
from fareflow.operators.decoding import (accepted, decode_green_ingest, decode_green_window,
                                         decode_rides, decode_tolls, decode_transactions)
from fareflow.operators.ranking import previous_value, running_max_before
from fareflow.operators.windows import HOUR, with_window_start
from fareflow.sources.files import read_table
from fareflow.sources.topics import CAPTURE_TABLES, distinct_messages, read_capture

# Ingest rules applied per topic when counting accepted and rejected messages.
_DECODERS = {
    "rides": decode_rides,
    "green-trips": decode_green_ingest,
    "toll_stream": decode_tolls,
    "bank_branch": decode_transactions,
}
WATERMARK_SLACK_MS = 5000
# Length of the tip job's micro-batches and how far its watermark trails, in microseconds.
BATCH_MICROS = 10_000_000
DELAY_MICROS = 5_000_000


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per envelope row: topic, partition, offset and its reject reason (NULL if good)."""
    frames = []
    for topic, table in CAPTURE_TABLES.items():
        env = read_capture(spark, data_dir, table, ["topic", "partition", "offset", "value"])
        dec = _DECODERS[topic](env)
        frames.append(dec.select("topic", "partition", "offset", "reject_reason"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message with its copy count and reason."""
    # Copies of a message share its reason, so grouping by it splits no message.
    return _outcomes(spark, data_dir).groupBy("topic", "partition", "offset", "reject_reason") \
        .agg(F.count(F.lit(1)).alias("copies"))


def record_count_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: envelope rows read, distinct messages, and messages accepted and rejected."""
    per = _per_message(spark, data_dir)
    return per.groupBy("topic").agg(
        F.sum("copies").alias("rows_read"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad messages per topic and first failing reason, under each topic's ingest rules."""
    per = _per_message(spark, data_dir).where(F.col("reject_reason").isNotNull())
    return per.groupBy("topic", F.col("reject_reason").alias("reason")) \
              .agg(F.count(F.lit(1)).alias("messages"))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered envelopes and producer retries (body equal to the previous offset's) per partition."""
    frames = [read_capture(spark, data_dir, t, ["topic", "partition", "offset", "value"])
              for t in CAPTURE_TABLES.values()]
    env = frames[0]
    for f in frames[1:]:
        env = env.unionByName(f)
    rows = env.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
    # Bodies are compared by their SHA-256 digests: 32 bytes per message move
    # through the dedupe and ordering shuffles instead of the whole body.
    msgs = distinct_messages(env.select("topic", "partition", "offset",
                                        F.sha2(F.col("value"), 256).alias("digest")))
    with_prev = previous_value(msgs, ["topic", "partition"], "offset", "digest", "_prev")
    repeat = F.col("digest").isNotNull() & F.col("_prev").isNotNull() & \
        (F.col("digest") == F.col("_prev"))
    per = with_prev.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(repeat).alias("repeated_bodies"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    out = rows.join(per, on=["topic", "partition"], how="inner")
    return out.select("topic", "partition", "rows", "messages",
                      (F.col("rows") - F.col("messages")).alias("repeated_rows"),
                      "repeated_bodies", "min_offset", "max_offset")


def _accepted_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    env = read_capture(spark, data_dir, "ride_messages",
                       ["topic", "partition", "offset", "value", "timestamp"])
    good = accepted(decode_rides(env)).drop("value")
    return distinct_messages(good.select("topic", "partition", "offset", "timestamp",
                                         "tpep_pickup_datetime"))


def lateness_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted ride message with its arrival delay and whether it fell behind the watermark.

    Behind means more than 5 s before the largest event time among accepted
    messages with a smaller offset in the same partition.
    """
    rides = _accepted_rides(spark, data_dir)
    labelled = running_max_before(rides, ["topic", "partition"], "offset",
                                  "tpep_pickup_datetime", "_prior_max")
    behind = F.coalesce(F.col("tpep_pickup_datetime")
                        < F.col("_prior_max") - F.lit(WATERMARK_SLACK_MS), F.lit(False))
    return labelled.select(
        "partition", "offset",
        F.timestamp_millis(F.col("tpep_pickup_datetime")).alias("event_time"),
        F.col("timestamp").alias("arrival"),
        (F.unix_millis(F.col("timestamp")) - F.col("tpep_pickup_datetime")).alias("delay_ms"),
        behind.alias("behind_watermark"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and arrival hour (UTC): messages, those over 5 s late, and the largest delay."""
    rides = _accepted_rides(spark, data_dir).select(
        "topic", "timestamp", F.col("tpep_pickup_datetime").alias("pickup_ms"))
    genv = read_capture(spark, data_dir, "green_trip_messages",
                        ["topic", "partition", "offset", "value", "timestamp"])
    green = distinct_messages(accepted(decode_green_window(genv)).select(
        "topic", "partition", "offset", "timestamp", "event_timestamp"))
    green = green.select("topic", "timestamp",
                         F.unix_millis(utc_wallclock_to_instant(F.col("event_timestamp")))
                         .alias("pickup_ms"))
    both = rides.unionByName(green)
    delay = F.unix_millis(F.col("timestamp")) - F.col("pickup_ms")
    hour = epoch_aligned_start(instant_to_utc_wallclock(F.col("timestamp")), 3600)
    return both.select("topic", hour.alias("arrival_hour"), delay.alias("_delay")) \
               .groupBy("topic", "arrival_hour").agg(
                   F.count(F.lit(1)).alias("messages"),
                   F.count_if(F.col("_delay") > WATERMARK_SLACK_MS).alias("late"),
                   F.max("_delay").alias("max_delay_ms"))


# Trip files and their pickup / dropoff columns.
_TRIP_FILES = [
    ("yellow", "yellow_trip_file", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    ("green", "green_trip_file", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
]


def trip_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip file: rows and the defects a publisher must handle before sending.

    NULL pickup or dropoff (rows that cannot be published), NULL passenger
    count (sent as 0), negative totals (refunds, kept), dropoff before pickup,
    and exact repeated rows (copies beyond the first).  Repeats are counted
    by grouping on every column with a map-side combine.
    """
    frames = []
    for source, table, pickup, dropoff in _TRIP_FILES:
        df = read_table(spark, data_dir, table)
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(pickup).isNull()).alias("null_pickup"),
            F.count_if(F.col(dropoff).isNull()).alias("null_dropoff"),
            F.count_if(F.col("passenger_count").isNull()).alias("null_passenger_count"),
            F.count_if(F.col("total_amount") < 0).alias("negative_total"),
            F.count_if(F.col(dropoff) < F.col(pickup)).alias("dropoff_before_pickup"))
        repeats = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")) \
                    .select(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")).scalar()
        frames.append(counts.select(F.lit(source).alias("source"), "*",
                                    repeats.alias("repeated_rows")))
    return frames[0].unionByName(frames[1])


def late_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the messages and tips that arrived after the tip job had closed the hour.

    The job's ten-second micro-batches are rebuilt from the arrival times.  A batch's
    watermark is the largest pickup of all batches before it, less the delay; a message is
    lost if the watermark of the batch before its own had passed its hour already.
    """
    slot = F.floor(F.unix_micros("timestamp") / BATCH_MICROS).alias("slot")
    messages = distinct_messages(decode_green_window(read_capture(
        spark, data_dir, "green_trip_messages", ["topic", "partition", "offset", "timestamp", "value"])).select(
            "topic", "partition", "offset", slot, "event_timestamp", "tip_amount", "reject_reason"))
    pickup = wallclock_to_micros(F.when(F.col("reject_reason").isNull(), F.col("event_timestamp")))
    hours = (with_window_start(messages.withColumn("pickup", pickup), "event_timestamp", HOUR)
             .withColumn("window_start", F.when(F.col("pickup").isNotNull(), F.col("window_start")))
             .groupBy("slot", "window_start").agg(F.count("*").alias("n"), exact_sum("tip_amount").alias("tip"),
                                                  F.max("pickup").alias("latest")))
    batches = hours.groupBy("slot").agg(F.max("latest").alias("latest"))
    batches = running_max_before(batches, [], "slot", "latest", "seen")
    batches = previous_value(batches, [], "slot", "seen", "seen_before").select("slot", "seen_before")
    window_end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    late = F.coalesce(wallclock_to_micros(window_end) <= F.col("seen_before") - DELAY_MICROS, F.lit(False))
    return (hours.where("window_start is not null").join(batches, "slot").withColumn("late", late)
            .groupBy("window_start").agg(
                F.sum("n").alias("messages"), F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).alias("dropped"),
                F.sum(F.when(F.col("late"), F.col("tip"))).cast("double").alias("dropped_tip"))
            .where("dropped > 0").select("window_start", window_end.alias("window_end"), "messages", "dropped", "dropped_tip"))
