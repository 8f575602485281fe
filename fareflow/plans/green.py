"""Green taxi jobs: the trip file, the ``green-trips`` topic, windows and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import json_messages as jm
from fareflow.functions.timefmt import format_wallclock, parse_wallclock, truncate_to_second
from fareflow.operators.aggregates import exact_sum, money_sum
from fareflow.operators.decoding import (accepted, decode_green_ingest, decode_green_strict,
                                         decode_green_window, fits_green_table, rejected)
from fareflow.operators.projections import (encode_green_trip, fill_nulls_zero,
                                            green_table_projection, reject_null)
from fareflow.operators.projections import green_trip_projection as _green_projection
from fareflow.operators.ranking import rank_by_value
from fareflow.operators.sessions import stream_wide_sessions
from fareflow.operators.sessions import zone_sessions as _zone_sessions
from fareflow.operators.windows import FIVE_MINUTES, HOUR, closed_windows, zone_revenue
from fareflow.schemas import GREEN_PUBLISH_COLUMNS, MONEY, TEXT
from fareflow.sources.files import read_table
from fareflow.sources.topics import distinct_messages, read_capture

GREEN = "green_trip_file"
YELLOW = "yellow_trip_file"
GREEN_MESSAGES = "green_trip_messages"
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "value"]
TABLE_COLUMNS = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "pickup_location_id",
                 "dropoff_location_id", "passenger_count", "trip_distance", "tip_amount",
                 "total_amount"]


# ---------------------------------------------------------------- trip files

def green_trip_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight green fields in wire order, unchanged."""
    return _green_projection(read_table(spark, data_dir, GREEN, GREEN_PUBLISH_COLUMNS))


def encode_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every green row as a message body with text times; NULLs as JSON null."""
    return encode_green_trip(green_trip_projection(spark, data_dir)).select("value")


def _publishable_green(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fill_nulls_zero(green_trip_projection(spark, data_dir))
    return reject_null(rows, ["lpep_pickup_datetime", "lpep_dropoff_datetime"])


def publish_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies the green publisher sends: zero-filled numbers, rows without times rejected."""
    return encode_green_trip(accepted(_publishable_green(spark, data_dir))).select("value")


def publish_green_trips_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green rows the publisher cannot send, with the reason."""
    return rejected(_publishable_green(spark, data_dir))


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff of both trip files as ``yyyy-MM-dd HH:mm:ss`` text."""
    yellow = read_table(spark, data_dir, YELLOW, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    green = read_table(spark, data_dir, GREEN, ["lpep_pickup_datetime", "lpep_dropoff_datetime"])
    y = yellow.select(F.lit("yellow").alias("source"),
                      format_wallclock(F.col("tpep_pickup_datetime")).alias("pickup_text"),
                      format_wallclock(F.col("tpep_dropoff_datetime")).alias("dropoff_text"))
    g = green.select(F.lit("green").alias("source"),
                     format_wallclock(F.col("lpep_pickup_datetime")).alias("pickup_text"),
                     format_wallclock(F.col("lpep_dropoff_datetime")).alias("dropoff_text"))
    return y.unionByName(g)


def five_minute_zone_revenue_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute trips and revenue per zone straight from the green file.

    Equal to publishing the file and aggregating the messages: rows need both
    times, amounts are zero-filled and the pickup is cut to whole seconds.
    """
    rows = accepted(_publishable_green(spark, data_dir))
    events = rows.select("PULocationID", "total_amount",
                         truncate_to_second(F.col("lpep_pickup_datetime")).alias("pickup"))
    return zone_revenue(events, "pickup", FIVE_MINUTES)


def green_trips_backfill_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``green_trips`` rows from the file plus rejects, as publish + strict ingest give.

    Times are cut to whole seconds, NULL numbers become 0, and a fractional
    passenger count or an amount beyond DECIMAL(18,2) is rejected (``bad_value``).
    """
    rows = _publishable_green(spark, data_dir)
    rows = rows.withColumn("reject_reason", F.coalesce(
        F.col("reject_reason"), F.when(~fits_green_table(), F.lit("bad_value"))))
    rows = rows.withColumn("pickup_ts", F.col("lpep_pickup_datetime")) \
               .withColumn("dropoff_ts", F.col("lpep_dropoff_datetime"))
    return green_table_projection(rows, keep=("reject_reason",))


def green_trips_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The green file loaded straight into the typed ``green_trips`` table."""
    return accepted(green_trips_backfill_with_rejects(spark, data_dir)).select(*TABLE_COLUMNS)


def global_sessions_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-wide 5-minute-gap sessions per zone over the green file, every session closed."""
    rows = read_table(spark, data_dir, GREEN, ["lpep_pickup_datetime", "PULocationID",
                                               "total_amount"])
    rows = rows.where(F.col("lpep_pickup_datetime").isNotNull())
    return stream_wide_sessions(rows, "lpep_pickup_datetime", closed_only=False)


# ---------------------------------------------------------------- topic green-trips

def _green_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_capture(spark, data_dir, GREEN_MESSAGES, ENVELOPE_COLUMNS)


def window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted distinct green messages as the windowed jobs read them."""
    dec = accepted(decode_green_window(_green_envelopes(spark, data_dir)).drop("value"))
    return distinct_messages(dec)


def window_events_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct green messages under the windowed jobs' rules, rejects flagged."""
    return distinct_messages(decode_green_window(_green_envelopes(spark, data_dir)).drop("value"))


def green_trips_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic ``green-trips`` as the four declared fields plus the parsed event time.

    Messages that decode are kept even when the pickup does not parse
    (``event_timestamp`` is then NULL).
    """
    dec = decode_green_window(_green_envelopes(spark, data_dir), require_time=False)
    good = accepted(dec.drop("value"))
    return distinct_messages(good).select("partition", "offset", "lpep_pickup_datetime",
                                          "PULocationID", "tip_amount", "total_amount",
                                          "event_timestamp")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff text of each green JSON object and their exact parse."""
    fields = [("lpep_pickup_datetime", TEXT), ("lpep_dropoff_datetime", TEXT)]
    dec = jm.decode_json(_green_envelopes(spark, data_dir), fields, strict=False,
                         null_rejected=False)
    objs = dec.where(~F.col("reject_reason").isin("null_body", "not_json")
                     | F.col("reject_reason").isNull())
    objs = distinct_messages(objs.drop("value", "reject_reason"))
    return objs.select(
        "partition", "offset",
        F.col("lpep_pickup_datetime").alias("pickup_text"),
        parse_wallclock(F.col("lpep_pickup_datetime")).alias("pickup"),
        F.col("lpep_dropoff_datetime").alias("dropoff_text"),
        parse_wallclock(F.col("lpep_dropoff_datetime")).alias("dropoff"))


def decode_green_trips_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict green decoding: ``ok`` only for exactly the eight fields with valid kinds."""
    dec = distinct_messages(decode_green_strict(_green_envelopes(spark, data_dir)).drop("value"))
    return dec.select("partition", "offset", F.col("reject_reason").isNull().alias("ok"),
                      *GREEN_PUBLISH_COLUMNS)


def ingest_green_trips_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``green_trips`` rows plus quarantined messages."""
    dec = distinct_messages(decode_green_ingest(_green_envelopes(spark, data_dir)).drop("value"))
    return green_table_projection(dec, keep=("topic", "partition", "offset", "reject_reason"))


def ingest_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decoded green messages as typed ``green_trips`` rows."""
    return accepted(ingest_green_trips_with_rejects(spark, data_dir)).select(*TABLE_COLUMNS)


def five_minute_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and exact revenue per 5-minute window and zone over accepted green messages."""
    return zone_revenue(window_events(spark, data_dir), "event_timestamp", FIVE_MINUTES)


def hourly_zone_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip total per closed hour and zone (windows the 5 s watermark has passed)."""
    events = window_events(spark, data_dir)
    return closed_windows(events, "event_timestamp", HOUR, ["PULocationID"],
                          [money_sum("tip_amount").alias("total_tip")]) \
        .select("window_start", "window_end", "PULocationID", "total_tip")


def hourly_total_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip total per closed hour over all zones, kept to cents (DECIMAL(18,2))."""
    events = window_events(spark, data_dir)
    return closed_windows(events, "event_timestamp", HOUR, [],
                          [exact_sum("tip_amount").cast(MONEY).alias("total_tip")]) \
        .select("window_start", "window_end", "total_tip")


def global_sessions_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-wide sessions (5-minute gap over all zones) with trips and revenue per zone.

    The last session is still open when the stream ends and is left out.
    """
    return stream_wide_sessions(window_events(spark, data_dir), "event_timestamp",
                                closed_only=True)


def zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone 5-minute-gap sessions closed by the watermark of the whole stream."""
    return _zone_sessions(window_events(spark, data_dir), "event_timestamp", closed_only=True)


def sessions_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-wide sessions per zone with their duration, ranked busiest first (ties share)."""
    sessions = global_sessions_by_zone(spark, data_dir)
    ranked = rank_by_value(sessions, "num_trips", "trip_rank")
    return ranked.select("PULocationID", "num_trips", "window_start", "window_end",
                         (F.col("window_end") - F.col("window_start")).alias("session_duration"),
                         "trip_rank")


def ingest_green_trips_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of strict green ingestion: each bad distinct message with its reason and body."""
    bad = rejected(decode_green_ingest(_green_envelopes(spark, data_dir)))
    return distinct_messages(bad.select("topic", "partition", "offset", "reject_reason",
                                        F.col("value").cast("string").alias("value")))
