"""Schemas of the inputs, messages and result tables.

Message bodies are decoded against explicit field lists, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DecimalType, DoubleType, IntegerType, LongType,
                               ShortType, StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

# Field kinds used by the JSON decoders.
INT = "int"        # whole number in the INT range
BIGINT = "bigint"  # whole number in the BIGINT range
DOUBLE = "double"  # any number
EPOCH_MILLIS = "epoch_millis"  # whole milliseconds since 1970, in the years 1 to 9999
TEXT = "text"      # JSON string

# Envelope rows as a topic reader receives them.
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

# Topic names.
RIDES_TOPIC = "rides"
GREEN_TOPIC = "green-trips"
TOLL_TOPIC = "toll_stream"
BANK_TOPIC = "bank_branch"

# Body of a ride message, in wire order.
RIDE_FIELDS = [
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("trip_distance", DOUBLE),
    ("total_amount", DOUBLE),
    ("tpep_pickup_datetime", EPOCH_MILLIS),
]

# Body of a green trip message, in wire order.
GREEN_FIELDS = [
    ("lpep_pickup_datetime", TEXT),
    ("lpep_dropoff_datetime", TEXT),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("passenger_count", DOUBLE),
    ("trip_distance", DOUBLE),
    ("tip_amount", DOUBLE),
    ("total_amount", DOUBLE),
]

# The subset of green fields the windowed jobs declare.
GREEN_WINDOW_FIELDS = [
    ("lpep_pickup_datetime", TEXT),
    ("PULocationID", INT),
    ("tip_amount", DOUBLE),
    ("total_amount", DOUBLE),
]

# Body of an ATM transaction message.
TRANSACTION_FIELDS = [
    ("atm_id", INT),
    ("trans_id", BIGINT),
]

# Columns of the yellow trip file that the ride publisher reads.
YELLOW_PUBLISH_COLUMNS = ["PULocationID", "DOLocationID", "trip_distance", "total_amount",
                          "tpep_pickup_datetime"]

# Columns of the green trip file that the green publisher reads, in wire order.
GREEN_PUBLISH_COLUMNS = [name for name, _ in GREEN_FIELDS]

MONEY = DecimalType(18, 2)

PROCESSED_EVENTS = StructType([
    StructField("PULocationID", IntegerType()),
    StructField("DOLocationID", IntegerType()),
    StructField("trip_distance", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("pickup_datetime", TimestampNTZType()),
])

GREEN_TRIPS_TABLE = StructType([
    StructField("lpep_pickup_datetime", TimestampNTZType()),
    StructField("lpep_dropoff_datetime", TimestampNTZType()),
    StructField("pickup_location_id", IntegerType()),
    StructField("dropoff_location_id", IntegerType()),
    StructField("passenger_count", IntegerType()),
    StructField("trip_distance", MONEY),
    StructField("tip_amount", MONEY),
    StructField("total_amount", MONEY),
])

LIVE_TOLL_TABLE = StructType([
    StructField("timestamp", TimestampNTZType()),
    StructField("vehicle_id", IntegerType()),
    StructField("vehicle_type", StringType()),
    StructField("toll_plaza_id", ShortType()),
])

ZONE_REVENUE = StructType([
    StructField("window_start", TimestampNTZType()),
    StructField("PULocationID", IntegerType()),
    StructField("num_trips", LongType()),
    StructField("total_revenue", DoubleType()),
])

# Longest vehicle type the toll table stores (char(15)).
VEHICLE_TYPE_MAX_CHARS = 15
