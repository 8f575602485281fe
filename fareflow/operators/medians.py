"""Exact medians per group without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``keys`` and the median of ``value`` (mean of the middle two), NULLs skipped.

    Values are counted per whole number first; only those that share a whole number with a
    middle value are put in order.  Groups match on NULL keys too.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"),
                                                     F.floor(value).alias("_whole"))
    by_key = Window.partitionBy(*keys)
    counts = (rows.groupBy(*keys, "_whole").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_up_to", F.sum("_n").over(by_key.orderBy("_whole")))
              .withColumn("_all", F.sum("_n").over(by_key)))
    middle = counts.select(
        *[F.col(key).alias(f"_{key}") for key in keys], F.col("_whole").alias("_bucket"),
        (F.col("_up_to") - F.col("_n")).alias("_before"), F.expr("(_all + 1) div 2").alias("_low"),
        F.expr("_all div 2 + 1").alias("_high"), "_up_to"
    ).where("_low between _before + 1 and _up_to or _high between _before + 1 and _up_to")
    same = F.col("_whole") == F.col("_bucket")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    place = F.row_number().over(Window.partitionBy(*keys, "_whole").orderBy("_value"))
    return (rows.join(middle, same).withColumn("_place", place + F.col("_before"))
            .where("_place = _low or _place = _high").groupBy(*keys).agg(F.avg("_value").alias(name)))
