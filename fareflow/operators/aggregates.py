"""Grouped counts and exact money sums.

Money is summed as DECIMAL so totals are exact to the cent and independent of
row order, then returned as DOUBLE.  Every aggregate here has a partial
(map-side) stage, so a hot key is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_sum(column: str, scale: int = 2) -> Column:
    """Sum of ``column`` kept to ``scale`` decimals (DECIMAL); NULLs skipped, all-NULL gives NULL.

    Values are taken as DECIMAL(38, scale), so even absurd amounts are summed
    exactly instead of failing the cast.
    """
    return F.sum(F.col(column).cast(DecimalType(38, scale)))


def money_sum(column: str, scale: int = 2) -> Column:
    """``exact_sum`` returned as DOUBLE."""
    return exact_sum(column, scale).cast("double")


def grouped_trip_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per group, repeated rows included: ``num_trips``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_trips"))


def grouped_amount_sum(df: DataFrame, keys: list[str],
                       amounts: dict[str, str]) -> DataFrame:
    """Exact money sums per group; ``amounts`` maps output name -> input column."""
    return df.groupBy(*keys).agg(*[money_sum(src).alias(name) for name, src in amounts.items()])


def trips_and_revenue(df: DataFrame, keys: list[str], amount: str = "total_amount") -> DataFrame:
    """``num_trips`` and ``total_revenue`` per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_trips"),
                                 money_sum(amount).alias("total_revenue"))
