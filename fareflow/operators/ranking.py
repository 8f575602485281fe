"""Ordering without a single-task window over raw rows.

Global ranks, gapless numbering, "previous row" lookups and running maxima
are built from small summaries: rows are cut into fixed-width chunks of the
ordering column, each chunk is handled in parallel, a running total (or
maximum, or last value) is taken over the small chunk table, and the result is
joined back on the chunk.  One task never holds more than ``chunk`` rows of a
group, so a hot key or a long topic partition is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1_000_000


def _window(partition_cols: list[str]):
    return Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy(F.lit(0))


def rank_by_value(df: DataFrame, value_col: str, rank_col: str = "rank",
                  descending: bool = True) -> DataFrame:
    """SQL ``RANK()`` over ``value_col`` with ties sharing a rank (1, 1, 3).

    Only the distinct values are ordered in one task; their number is bounded
    by the value range, not by the row count.
    """
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value_col, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1)
                          .cast("int").alias(rank_col))
    return df.join(ranks, on=value_col, how="left")


def _chunked(df: DataFrame, order_cols: list[str], chunk: int) -> tuple[DataFrame, list[str]]:
    """Add ``_chunk``: the leading order columns plus the last one cut into ``chunk`` widths."""
    last = order_cols[-1]
    out = df.withColumn("_chunk", F.floor(F.col(last) / F.lit(chunk)))
    return out, order_cols[:-1] + ["_chunk"]


def number_in_order(df: DataFrame, order_cols: list[str], number_col: str, start: int = 1,
                    chunk: int = DEFAULT_CHUNK, group_cols: list[str] | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ascending ``order_cols`` per group.

    The last order column must be an integer (a sequence number or offset)
    and ``order_cols`` must be unique within a group.
    """
    groups = list(group_cols or [])
    c, chunk_cols = _chunked(df, order_cols, chunk)
    within = Window.partitionBy(*groups, *chunk_cols).orderBy(*order_cols)
    c = c.withColumn("_rn", F.row_number().over(within))
    sizes = c.groupBy(*groups, *chunk_cols).agg(F.count(F.lit(1)).alias("_size"))
    prior = _window(groups).orderBy(*chunk_cols).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*groups, *chunk_cols,
                         F.coalesce(F.sum("_size").over(prior), F.lit(0)).alias("_base"))
    out = c.join(sizes, on=groups + chunk_cols, how="inner")
    return out.withColumn(number_col, (F.col("_base") + F.col("_rn") + F.lit(start - 1))
                          .cast("bigint")).drop("_chunk", "_rn", "_base")


def previous_value(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                   out_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row with the next lower ``order_col`` in the group.

    NULL for the first row of a group.  ``order_col`` must be a unique integer
    within the group.
    """
    c, chunk_cols = _chunked(df, group_cols + [order_col], chunk)
    within = Window.partitionBy(*chunk_cols).orderBy(order_col)
    c = c.withColumn("_rn", F.row_number().over(within)) \
         .withColumn(out_col, F.lag(value_col).over(within))
    lasts = c.groupBy(*chunk_cols).agg(
        F.max_by(F.col(value_col), F.col(order_col)).alias("_last"))
    prior = _window(group_cols).orderBy("_chunk")
    carry = lasts.select(*chunk_cols, F.lag("_last").over(prior).alias("_carry"))
    out = c.join(carry, on=chunk_cols, how="inner")
    return out.withColumn(out_col, F.when(F.col("_rn") == 1, F.col("_carry"))
                          .otherwise(F.col(out_col))).drop("_chunk", "_rn", "_carry")


def running_max_before(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                       out_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the group with a smaller ``order_col``.

    NULL when there is no such row.  The maximum of earlier chunks is carried
    over the small chunk table.
    """
    c, chunk_cols = _chunked(df, group_cols + [order_col], chunk)
    within = Window.partitionBy(*chunk_cols).orderBy(order_col) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_in_chunk", F.max(value_col).over(within))
    tops = c.groupBy(*chunk_cols).agg(F.max(value_col).alias("_top"))
    prior = _window(group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(*chunk_cols, F.max("_top").over(prior).alias("_carry"))
    out = c.join(carry, on=chunk_cols, how="inner")
    return out.withColumn(out_col, F.greatest(F.col("_in_chunk"), F.col("_carry"))) \
              .drop("_chunk", "_in_chunk", "_carry")


def running_total(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                  out_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` up to and including the row, by ``order_col``.

    ``order_col`` must be a unique integer within the group.
    """
    c, chunk_cols = _chunked(df, group_cols + [order_col], chunk)
    within = Window.partitionBy(*chunk_cols).orderBy(order_col)
    sums = c.groupBy(*chunk_cols).agg(F.sum(value_col).alias("_sum"))
    prior = _window(group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(*chunk_cols, F.coalesce(F.sum("_sum").over(prior), F.lit(0)).alias("_carry"))
    return (c.withColumn(out_col, F.sum(value_col).over(within)).join(carry, on=chunk_cols, how="inner")
            .withColumn(out_col, F.col(out_col) + F.col("_carry")).drop("_chunk", "_carry"))
