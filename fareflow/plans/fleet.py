"""Jobs over both taxi fleets together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.timefmt import (epoch_aligned_start, micros_to_utc_wallclock,
                                        millis_to_utc_wallclock, wallclock_to_micros)
from fareflow.operators.aggregates import money_sum
from fareflow.operators.medians import exact_median
from fareflow.operators.ranking import previous_value, running_max_before
from fareflow.operators.windows import HOUR
from fareflow.plans.green import window_events
from fareflow.plans.rides import decoded_rides
from fareflow.sources.files import read_table

# Trip file and time column prefix of each fleet.
FLEETS = {"yellow": ("yellow_trip_file", "tpep"), "green": ("green_trip_file", "lpep")}
MINUTE_US, HOUR_US, DAY_US = 60_000_000, 3_600_000_000, 86_400_000_000
# Longest time between the pickups of two trips that can share a taxi.
SHARING_US = 5 * MINUTE_US


def _trips(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Rows of both trip files: fleet, pickup and dropoff time, and ``columns``."""
    parts = [read_table(spark, data_dir, table).select(
        F.lit(fleet).alias("fleet"), F.col(f"{prefix}_pickup_datetime").alias("pickup"),
        F.col(f"{prefix}_dropoff_datetime").alias("dropoff"), *columns)
        for fleet, (table, prefix) in FLEETS.items()]
    return parts[0].unionByName(parts[1])


def hourly_fleet_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trips and revenue per pickup zone, each fleet in columns of its own."""
    yellow = decoded_rides(spark, data_dir, only_accepted=True).select(
        millis_to_utc_wallclock(F.col("tpep_pickup_datetime")).alias("pickup"), "PULocationID",
        F.lit(1).alias("yellow"), F.lit(None).cast("int").alias("green"),
        F.col("total_amount").alias("yellow_amount"), F.lit(None).cast("double").alias("green_amount"))
    green = window_events(spark, data_dir).select(
        F.col("event_timestamp").alias("pickup"), "PULocationID",
        F.lit(None).cast("int").alias("yellow"), F.lit(1).alias("green"),
        F.lit(None).cast("double").alias("yellow_amount"), F.col("total_amount").alias("green_amount"))
    return (yellow.unionByName(green)
            .groupBy(epoch_aligned_start("pickup", HOUR).alias("window_start"), "PULocationID")
            .agg(F.count("yellow").alias("yellow_trips"), F.count("green").alias("green_trips"),
                 money_sum("yellow_amount").alias("yellow_revenue"),
                 money_sum("green_amount").alias("green_revenue")))


def zone_pair_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of both fleets, median duration and revenue per pickup and dropoff zone."""
    keys = ["PULocationID", "DOLocationID"]
    trips = _trips(spark, data_dir, [*keys, "total_amount"])
    micros = wallclock_to_micros("dropoff") - wallclock_to_micros("pickup")
    totals = trips.groupBy(*keys).agg(
        F.count_if(F.col("fleet") == "yellow").alias("yellow_trips"),
        F.count_if(F.col("fleet") == "green").alias("green_trips"),
        money_sum("total_amount").alias("total_revenue"))
    medians = exact_median(trips.select(*keys, (F.when(micros >= 0, micros) / 1_000_000).alias("seconds")),
                           keys, "seconds", "median_seconds")
    return totals.join(medians, keys, "left").select(
        *keys, "yellow_trips", "green_trips", "median_seconds", "total_revenue")


def taxis_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips started per fleet and hour, and the most under way at one moment of the hour.

    Starts and ends are counted in order within each minute; the trips under way when a
    minute begins follow from the totals of the minutes before it.
    """
    trips = _trips(spark, data_dir, []).where("dropoff > pickup").select(
        "fleet", wallclock_to_micros("pickup").alias("start"), wallclock_to_micros("dropoff").alias("end"))
    changes = (trips.select("fleet", F.inline(F.expr(
        "array(struct(start as at, 1L as change, 1L as started), struct(end as at, -1L as change, 0L as started))")))
        .groupBy("fleet", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
        .withColumn("minute", F.expr(f"at - pmod(at, {MINUTE_US})")))
    running = F.sum("change").over(Window.partitionBy("fleet", "minute").orderBy("at"))
    minutes = changes.withColumn("running", running).groupBy("fleet", "minute").agg(
        F.max("running").alias("most"), F.sum("change").alias("change"), F.sum("started").alias("started"),
        F.min("at").alias("first"))
    before = Window.partitionBy("fleet").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    hour = F.expr(f"minute - pmod(minute, {HOUR_US})")
    return (minutes.withColumn("already", F.coalesce(F.sum("change").over(before), F.lit(0)))
            .withColumn("hour", hour)
            .groupBy("fleet", "hour").agg(
                F.sum("started").alias("started"),
                F.max(F.expr("already + if(first > hour, greatest(most, 0), most)")).alias("peak"))
            .where("started > 0")
            .select("fleet", micros_to_utc_wallclock("hour").alias("hour_start"), "started", "peak"))


def shared_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per fleet and pair of zones, and how many taxis fewer would do if two trips could share.

    Where each pickup follows the last within the limit, neighbours can be paired all along,
    so a run of n such trips saves n / 2 taxis, rounded down.
    """
    keys = ["fleet", "PULocationID", "DOLocationID"]
    fleets = [read_table(spark, data_dir, table).where(F.col(f"{prefix}_pickup_datetime").isNotNull()).distinct()
              .select(F.lit(fleet).alias("fleet"), "PULocationID", "DOLocationID",
                      wallclock_to_micros(f"{prefix}_pickup_datetime").alias("pickup"))
              for fleet, (table, prefix) in FLEETS.items()]
    pickups = fleets[0].unionByName(fleets[1]).groupBy(*keys, "pickup").agg(F.count(F.lit(1)).alias("trips"))
    after = previous_value(pickups, keys, "pickup", "pickup", "before", chunk=DAY_US)
    starts = after.withColumn("start", F.when(
        F.col("before").isNull() | (F.col("pickup") - F.col("before") > SHARING_US), F.col("pickup")))
    runs = running_max_before(starts, keys, "pickup", "start", "earlier_start", chunk=DAY_US).groupBy(
        *keys, F.coalesce("start", "earlier_start").alias("run")).agg(F.sum("trips").alias("trips"))
    return runs.groupBy(*keys).agg(F.sum("trips").alias("trips"), F.sum(F.expr("trips div 2")).alias("saved"))
