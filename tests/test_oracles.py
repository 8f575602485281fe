"""Each job against its DuckDB statement, on the small tables and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from fareflow.plans.catalog import JOBS
from fareflow.plans.oracles import oracle_queries
from oracle_compare import compare

ORACLES = oracle_queries()
DATASETS = ["sf0.001", "odd"]


def test_every_oracle_names_a_job():
    assert set(ORACLES) <= set(JOBS)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not present")
    problems = compare(JOBS[name](spark, data_dir), data_dir, ORACLES[name])
    assert not problems, "\n".join(problems)
