"""Every job on empty tables: it runs and returns no rows, with its usual columns."""

from __future__ import annotations

import glob
import os

import pytest

from fareflow.plans.catalog import JOBS


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for path in glob.glob(os.path.join(data_root, "sf0.001", "*.parquet")):
        name = os.path.basename(path)
        df = spark.read.parquet(path)
        df.limit(0).write.parquet(os.path.join(folder, name))
    return folder


# Reports with one row per input file whatever the file holds.
PER_FILE_REPORTS = {"trip_file_quality"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_tables(spark, data_root, empty_dir, name):
    full = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    empty = JOBS[name](spark, empty_dir)
    assert empty.columns == full.columns
    if name in PER_FILE_REPORTS:
        rows = empty.collect()
        assert len(rows) == full.count()
        assert all(v == 0 for r in rows for k, v in r.asDict().items() if k != "source")
    else:
        assert empty.count() == 0
