"""Trips that each pickup zone will need in every hour of the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.windows import HOUR, with_window_start
from fareflow.sources.files import read_table

SPLIT = dt.datetime(2026, 3, 25)
WEEK = dt.timedelta(days=7)
WEEK_HOURS = 168


def _guesses(hourly: DataFrame, start: dt.datetime) -> DataFrame:
    """Two guesses for every zone and hour of the week from ``start``, from the hours before it.

    ``plain`` spreads the zone's last seven days evenly; ``seasonal`` follows the hours of
    the day as all zones together do.
    """
    past = hourly.where(F.col("hour_start") < F.lit(start))
    recent = F.when(F.col("hour_start") >= F.lit(start - WEEK), F.col("trips"))
    zones = past.groupBy("PULocationID").agg((F.coalesce(F.sum(recent), F.lit(0)) / WEEK_HOURS).alias("plain"))
    clock = past.groupBy(F.hour("hour_start").alias("clock")).agg(F.sum("trips").alias("trips"))
    total = clock.agg(F.sum("trips")).scalar()
    hours = F.explode(F.sequence(F.lit(start), F.lit(start + WEEK - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR")))
    grid = zones.select("*", hours.alias("hour_start")).withColumn("clock", F.hour("hour_start"))
    return grid.join(clock, "clock", "left").select(
        "PULocationID", "hour_start", "plain",
        (F.col("plain") * 24 * F.coalesce("trips", F.lit(0)) / total).alias("seasonal"))


def zone_demand_forecast(spark: SparkSession, data_dir: str, split: dt.datetime = SPLIT) -> DataFrame:
    """Expected and actual trips per zone and hour of the week from ``split``.

    The forecast lies between an even spread and the usual course of a day.  How far it
    follows the latter is what would have been best in the last week before ``split``.
    """
    trips = read_table(spark, data_dir, "yellow_trip_file", ["tpep_pickup_datetime", "PULocationID"])
    hourly = (with_window_start(trips.where(F.col("tpep_pickup_datetime").isNotNull()), "tpep_pickup_datetime", HOUR, "hour_start")
              .groupBy("PULocationID", "hour_start").agg(F.count("*").alias("trips")))
    keys = ["PULocationID", "hour_start"]
    tried = _guesses(hourly, split - WEEK).join(hourly, keys, "left").withColumn("gain", F.col("seasonal") - F.col("plain"))
    missed = F.coalesce("trips", F.lit(0)) - F.col("plain")
    fitted = tried.agg((F.sum(F.col("gain") * missed) / F.nullif(F.sum(F.col("gain") ** 2), F.lit(0.0))).alias("share"))
    share = fitted.select(F.least(F.greatest(F.coalesce("share", F.lit(0.0)), F.lit(0.0)), F.lit(1.0))).scalar()
    forecast = F.col("plain") + share * (F.col("seasonal") - F.col("plain"))
    return _guesses(hourly, split).join(hourly, keys, "left").select(
        "hour_start", "PULocationID", F.coalesce("trips", F.lit(0)).alias("actual"), forecast.alias("forecast"))
