"""Row-level projections between trip files, messages and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fareflow.functions.json_messages import encode_json
from fareflow.functions.timefmt import (format_wallclock, millis_to_utc_wallclock,
                                        truncate_to_second, wallclock_to_millis)
from fareflow.schemas import MONEY


def fill_nulls_zero(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NULL numbers with 0 in ``columns`` (all numeric columns by default).

    Times and text are never filled: a NULL event time is a bad record.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if columns is not None:
        numeric = [c for c in numeric if c in columns]
    return df.fillna(0, subset=numeric) if numeric else df


def reject_null(df: DataFrame, columns: list[str], reason: str = "missing_time") -> DataFrame:
    """Add ``reject_reason`` = ``reason`` where any of ``columns`` is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.withColumn("reject_reason", F.when(cond, F.lit(reason)))


def ride_projection(yellow: DataFrame) -> DataFrame:
    """Yellow file rows -> ride records (zero-filled; NULL pickups flagged).

    Two INT zones, two DOUBLE measures and the pickup as whole epoch
    milliseconds of the stored wall-clock time read as UTC.
    """
    filled = fill_nulls_zero(yellow, ["PULocationID", "DOLocationID", "trip_distance",
                                      "total_amount"])
    out = reject_null(filled, ["tpep_pickup_datetime"])
    return out.select(
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("total_amount").cast("double").alias("total_amount"),
        wallclock_to_millis(F.col("tpep_pickup_datetime")).alias("tpep_pickup_datetime"),
        "reject_reason",
    )


def encode_ride(rides: DataFrame) -> DataFrame:
    """Ride records -> ``value``: the ride message body (NULLs as JSON null)."""
    cols = ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "tpep_pickup_datetime"]
    keep = [c for c in rides.columns if c not in cols]
    return rides.select(*keep, encode_json([F.col(c) for c in cols]).alias("value"))


def green_trip_projection(green: DataFrame) -> DataFrame:
    """The eight green trip fields in wire order, values and types unchanged."""
    return green.select("lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
                        "DOLocationID", "passenger_count", "trip_distance", "tip_amount",
                        "total_amount")


def encode_green_trip(green: DataFrame) -> DataFrame:
    """Green rows -> ``value``: message body with ``yyyy-MM-dd HH:mm:ss`` times."""
    cols = [
        format_wallclock(F.col("lpep_pickup_datetime")).alias("lpep_pickup_datetime"),
        format_wallclock(F.col("lpep_dropoff_datetime")).alias("lpep_dropoff_datetime"),
        F.col("PULocationID"), F.col("DOLocationID"), F.col("passenger_count"),
        F.col("trip_distance"), F.col("tip_amount"), F.col("total_amount"),
    ]
    names = {"lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
             "passenger_count", "trip_distance", "tip_amount", "total_amount"}
    keep = [c for c in green.columns if c not in names]
    return green.select(*keep, encode_json(cols).alias("value"))


def pass_through_projection(rides: DataFrame) -> DataFrame:
    """Decoded rides -> ``processed_events`` rows with a readable UTC pickup time."""
    return rides.select("PULocationID", "DOLocationID", "trip_distance", "total_amount",
                        millis_to_utc_wallclock(F.col("tpep_pickup_datetime"))
                        .alias("pickup_datetime"))


def green_table_projection(green: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strictly decoded green trips -> ``green_trips`` table rows.

    Zones are renamed, passenger_count becomes INT and money is kept to cents,
    half up.  The decoders reject values that do not fit these types, so the
    casts only yield NULL on rows carried along as rejects.  Expects
    ``pickup_ts`` and ``dropoff_ts`` from the ingest decoder;
    ``keep`` names extra columns to carry along (such as ``reject_reason``).
    """
    return green.select(
        *keep,
        truncate_to_second(F.col("pickup_ts")).alias("lpep_pickup_datetime"),
        truncate_to_second(F.col("dropoff_ts")).alias("lpep_dropoff_datetime"),
        F.col("PULocationID").try_cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").try_cast("int").alias("dropoff_location_id"),
        F.col("passenger_count").try_cast("int").alias("passenger_count"),
        F.col("trip_distance").try_cast(MONEY).alias("trip_distance"),
        F.col("tip_amount").try_cast(MONEY).alias("tip_amount"),
        F.col("total_amount").try_cast(MONEY).alias("total_amount"),
    )


def toll_table_projection(tolls: DataFrame) -> DataFrame:
    """Decoded toll lines -> ``livetolldata`` rows."""
    return tolls.select("timestamp", "vehicle_id", "vehicle_type", "toll_plaza_id")
