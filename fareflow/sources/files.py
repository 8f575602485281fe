"""Trip files and topic captures stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name``; with ``columns`` only those are scanned (pruned at the reader)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def parquet_scan(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read the chosen columns of a trip file; no other column is read."""
    return spark.read.parquet(path).select(*columns)
