"""Yellow taxi jobs: the trip file, the ``rides`` topic and its hourly revenue.

Also the raw reader of all four topics (``raw_topic_source``), which the ride
ingestion starts from.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.timefmt import (millis_to_instant, millis_to_utc_wallclock,
                                        utc_wallclock_to_instant, wallclock_to_millis)
from fareflow.operators.aggregates import grouped_amount_sum as _amount_sum
from fareflow.operators.aggregates import grouped_trip_count as _trip_count
from fareflow.operators.decoding import accepted, decode_rides, decode_rides_source, rejected
from fareflow.operators.decoding import decode_rides_strict as _decode_strict
from fareflow.operators.projections import encode_ride, pass_through_projection
from fareflow.operators.projections import fill_nulls_zero as _fill
from fareflow.operators.projections import ride_projection as _ride
from fareflow.operators.windows import HOUR, zone_revenue
from fareflow.schemas import YELLOW_PUBLISH_COLUMNS
from fareflow.sources.files import parquet_scan as _scan
from fareflow.sources.files import read_table, table_path
from fareflow.sources.topics import distinct_messages, published_after, read_capture
from fareflow.sources.topics import raw_topic_source as _raw_topic_source
from fareflow.sources.topics import read_from_earliest as _read_from_earliest

YELLOW = "yellow_trip_file"
RIDES = "ride_messages"
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "value"]


# ---------------------------------------------------------------- trip file

def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five columns the ride publisher reads; no other column is scanned."""
    return _scan(spark, table_path(data_dir, YELLOW), YELLOW_PUBLISH_COLUMNS)


def fill_nulls_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher columns with NULL numbers replaced by 0; the pickup time is not filled."""
    return _fill(parquet_scan(spark, data_dir))


def ride_projection_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride records with ``reject_reason`` set for rows without a pickup time."""
    return _ride(parquet_scan(spark, data_dir))


def ride_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows cast to the ride record; rows with a NULL pickup are left to the rejects."""
    return accepted(ride_projection_with_rejects(spark, data_dir))


def ride_projection_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows the publisher cannot send (NULL pickup), with the reason."""
    return rejected(ride_projection_with_rejects(spark, data_dir))


def timestamp_to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pickup and its whole epoch milliseconds read as UTC (rounded down)."""
    df = read_table(spark, data_dir, YELLOW, ["tpep_pickup_datetime"])
    return df.select(F.col("tpep_pickup_datetime").alias("pickup"),
                     wallclock_to_millis(F.col("tpep_pickup_datetime")).alias("pickup_ms"))


def encode_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yellow row as a ride message body; NULLs are written as JSON null."""
    df = parquet_scan(spark, data_dir)
    rides = df.select("PULocationID", "DOLocationID", "trip_distance", "total_amount",
                      wallclock_to_millis(F.col("tpep_pickup_datetime"))
                      .alias("tpep_pickup_datetime"))
    return encode_ride(rides).select("value")


def publish_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message bodies the ride publisher sends to topic ``rides`` (zero-filled, no key)."""
    return encode_ride(ride_projection(spark, data_dir)).select("value")


def grouped_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone in the yellow file, repeated rows included."""
    return _trip_count(read_table(spark, data_dir, YELLOW, ["PULocationID"]), ["PULocationID"])


def grouped_amount_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue and tip totals per pickup zone in the yellow file."""
    df = read_table(spark, data_dir, YELLOW, ["PULocationID", "total_amount", "tip_amount"])
    return _amount_sum(df, ["PULocationID"], {"total_revenue": "total_amount",
                                              "total_tip": "tip_amount"})


def hourly_zone_revenue_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trips and revenue per zone straight from the file, as publish + aggregate would give.

    Publishing zero-fills amounts and drops fractions of a millisecond, which
    never moves a pickup across an hour boundary, so the file's pickup is
    truncated directly.
    """
    rides = ride_projection(spark, data_dir)
    events = rides.withColumn("pickup", millis_to_utc_wallclock(F.col("tpep_pickup_datetime")))
    return zone_revenue(events, "pickup", HOUR)


# ---------------------------------------------------------------- topic rides

def _ride_envelopes(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return read_capture(spark, data_dir, RIDES, ENVELOPE_COLUMNS + (extra or []))


def decoded_rides(spark: SparkSession, data_dir: str, only_accepted: bool = False) -> DataFrame:
    """Distinct ride messages decoded under the ingest rules, rejects flagged.

    Copies of a message decode alike, so with ``only_accepted`` rejects are
    dropped before the dedupe shuffle and only fixed-width columns move.
    """
    dec = decode_rides(_ride_envelopes(spark, data_dir, ["timestamp"])).drop("value")
    if only_accepted:
        dec = accepted(dec)
    return distinct_messages(dec)


def rides_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic ``rides`` as five typed columns plus the event time (lenient decoding)."""
    good = accepted(decode_rides_source(_ride_envelopes(spark, data_dir)))
    return distinct_messages(good.drop("value")).select(
        "partition", "offset", "PULocationID", "DOLocationID", "trip_distance", "total_amount",
        "tpep_pickup_datetime", "event_timestamp")


def millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch-millisecond pickup of each accepted ride message and the instant it names."""
    good = decoded_rides(spark, data_dir, only_accepted=True)
    return good.select("partition", "offset", F.col("tpep_pickup_datetime").alias("pickup_ms"),
                       millis_to_instant("tpep_pickup_datetime").alias("pickup"))


def decode_rides_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict ride decoding: ``ok`` only for exactly the five fields with JSON numbers."""
    dec = _decode_strict(_ride_envelopes(spark, data_dir))
    dec = distinct_messages(dec.drop("value"))
    return dec.select("partition", "offset", F.col("reject_reason").isNull().alias("ok"),
                      "PULocationID", "DOLocationID", "trip_distance", "total_amount",
                      "tpep_pickup_datetime")


def ingest_rides_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``processed_events`` rows plus quarantined messages (``reject_reason`` set)."""
    dec = decoded_rides(spark, data_dir)
    return dec.select("topic", "partition", "offset", "PULocationID", "DOLocationID", "trip_distance",
                      "total_amount",
                      millis_to_utc_wallclock(F.col("tpep_pickup_datetime")).alias("pickup_datetime"),
                      "reject_reason")


def ingest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride messages as ``processed_events`` rows (every message counts as newly published)."""
    return pass_through_projection(decoded_rides(spark, data_dir, only_accepted=True))


def hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and exact revenue per hour and pickup zone over every accepted ride message.

    Batch form of the keyed, continuously updated table: late messages always
    count, so the final table equals this result.
    """
    good = decoded_rides(spark, data_dir, only_accepted=True)
    events = good.select("PULocationID", "total_amount",
                         millis_to_utc_wallclock(F.col("tpep_pickup_datetime")).alias("pickup"))
    return zone_revenue(events, "pickup", HOUR)


DEFAULT_START = "2026-03-16 00:00:00"


def read_from_latest(spark: SparkSession, data_dir: str, start_time: str = DEFAULT_START) -> DataFrame:
    """Ride messages published after a reader first started at the log end at ``start_time`` (UTC)."""
    env = read_capture(spark, data_dir, RIDES, ["topic", "partition", "offset", "value", "timestamp"])
    start = utc_wallclock_to_instant(F.lit(start_time).cast("timestamp_ntz"))
    fresh = published_after(env, start)
    return distinct_messages(fresh.drop("timestamp")).select(
        "partition", "offset", F.col("value").cast("string").alias("value"))


def raw_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four topics from the earliest offset, key and body as UTF-8 text."""
    return _raw_topic_source(spark, data_dir)


def replay_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly revenue table rebuilt after rewinding to the earliest offsets.

    Every partition is read again from its first offset and totals replace
    what the table held, so the rebuilt table equals the full aggregate.
    The live form (positions reset, keyed upsert) is
    ``fareflow.live.jobs.replay_hourly_revenue``.
    """
    return hourly_zone_revenue(spark, data_dir)


def ingest_rides_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of ride ingestion: each bad distinct message with its reason and body."""
    env = _ride_envelopes(spark, data_dir)
    bad = rejected(decode_rides(env))
    return distinct_messages(bad.select("topic", "partition", "offset", "reject_reason",
                                        F.col("value").cast("string").alias("value")))


def read_from_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rides topic from the earliest offset: the backlog and everything after it."""
    return _read_from_earliest(spark, data_dir, "rides")
