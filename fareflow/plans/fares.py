"""What a yellow taxi ride will cost, learnt from past trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.medians import exact_median
from fareflow.sources.files import read_table

SPLIT = dt.datetime(2026, 3, 25)
# Distances from here on, in half miles, are priced alike; longer ones are mostly faulty meters.
LONGEST = 120
# Trips that a distance needs for a price of its own.
LEAST_TRIPS = 20


def fare_estimate(spark: SparkSession, data_dir: str, split: dt.datetime = SPLIT) -> DataFrame:
    """Each trip from ``split`` on with the amount expected for it before it starts.

    The estimate is the median amount of earlier trips of the same half mile.  Distances seldom
    driven take that of a range twice as wide each time, and unknown ones that of all trips.
    """
    columns = ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
               "total_amount"]
    near = F.floor(F.greatest(F.least(F.col("trip_distance") * 2, F.lit(LONGEST)), F.lit(0)))
    trips = (read_table(spark, data_dir, "yellow_trip_file", columns)
             .withColumn("near", F.when(F.col("trip_distance").isNotNull(), near))
             .withColumn("wide", F.floor(F.log2(F.col("near") + 1))))
    past = trips.where((F.col("tpep_pickup_datetime") < F.lit(split)) & F.col("total_amount").isNotNull()
                       & ~F.isnan("total_amount"))
    known = past.where(F.col("near").isNotNull())
    often = known.groupBy("near").count().where(F.col("count") >= LEAST_TRIPS).select("near")
    by_near = exact_median(known, ["near"], "total_amount", "near_amount").join(often, "near")
    by_wide = exact_median(known, ["wide"], "total_amount", "wide_amount")
    usual = exact_median(past, [], "total_amount", "usual").scalar()
    return (trips.where(F.col("tpep_pickup_datetime") >= F.lit(split))
            .join(by_near, "near", "left").join(by_wide, "wide", "left")
            .select(*columns, F.coalesce("near_amount", "wide_amount", usual, F.lit(0.0)).alias("estimate")))
