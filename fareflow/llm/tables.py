"""Shared steps of the training-data operators: reading, cutting lineage, whole runs of a key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.session import checkpoint_root, new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def hash_place(*columns: str) -> Column:
    """A number from 0 to 1 that only depends on the values, for samples of any share."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 53)) / float(1 << 53)


def written(table: DataFrame, label: str) -> DataFrame:
    """``table``, stored as Parquet in the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    spark = table.sparkSession
    path = new_run_folder(checkpoint_root(spark), label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that rows of equal key are never parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        other = np.flatnonzero(keys != keys[-1])
        cut = int(other[-1]) + 1 if other.size else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Index of the first row of each run of equal keys."""
    if not keys.size:
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
