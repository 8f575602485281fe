"""Plan shape: what the physical plans of the jobs must and must not contain."""

from __future__ import annotations

import os
import re

import pytest

from fareflow.plans.catalog import JOBS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udf_or_nested_loop_join(spark, small, name):
    plan = _plan(JOBS[name](spark, small))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name,json_topics", [
    ("hourly_zone_revenue", 1), ("five_minute_zone_revenue", 1), ("ingest_green_trips", 1),
    ("ingest_rides", 1), ("record_count_metric", 3)])
def test_each_body_is_parsed_once(spark, small, name, json_topics):
    df = JOBS[name](spark, small)
    df.collect()
    plan = _plan(df)
    assert "isFinalPlan=true" in plan
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("parseJson") == json_topics, final


@pytest.mark.parametrize("name", ["global_sessions_by_zone", "zone_sessions", "hourly_zone_tips",
                                  "hourly_total_tips", "sessions_by_trips", "lateness_labels"])
def test_jobs_leave_nothing_cached_and_parse_a_body_twice_at_most(spark, small, name):
    df = JOBS[name](spark, small)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "InMemoryTableScan" not in final
    assert final.count("parseJson") <= 2, final.count("parseJson")


@pytest.mark.parametrize("name", ["unconsumed_messages", "replay_shifted", "replay_from_earliest"])
def test_copies_are_dropped_before_messages_are_repeated_for_each_group(spark, small, name):
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", _plan(JOBS[name](spark, small)))
    assert any("value#" in k for k in keys)
    assert not any("value#" in k and "group_id#" in k for k in keys)


def test_trip_file_scan_reads_only_used_columns(spark, small):
    plan = _plan(JOBS["grouped_amount_sum"](spark, small))
    assert "ReadSchema: struct<PULocationID:int,tip_amount:double,total_amount:double>" in plan \
        or "struct<PULocationID:int,total_amount:double,tip_amount:double>" in plan


def test_aggregation_combines_before_the_shuffle(spark, small):
    plan = _plan(JOBS["hourly_zone_revenue"](spark, small))
    assert "partial_sum" in plan and "partial_count" in plan


@pytest.mark.parametrize("name", sorted(JOBS))
def test_single_partition_steps_only_see_aggregates(spark, small, name):
    """Any step that gathers rows into one partition reads a pre-aggregated summary."""
    lines = _plan(JOBS[name](spark, small)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert any(op in child for op in ("HashAggregate", "SortAggregate",
                                              "ObjectHashAggregate", "TakeOrdered")), (name, child)


@pytest.mark.parametrize("name,schema_name", [
    ("ingest_rides", "PROCESSED_EVENTS"), ("ingest_unconsumed_rides", "PROCESSED_EVENTS"),
    ("ingest_green_trips", "GREEN_TRIPS_TABLE"), ("green_trips_backfill", "GREEN_TRIPS_TABLE"),
    ("ingest_tolls", "LIVE_TOLL_TABLE"), ("hourly_zone_revenue", "ZONE_REVENUE"),
    ("five_minute_zone_revenue", "ZONE_REVENUE"), ("hourly_zone_revenue_from_file", "ZONE_REVENUE")])
def test_typed_tables_have_their_declared_columns(spark, small, name, schema_name):
    from fareflow import schemas
    want = [(f.name, f.dataType) for f in getattr(schemas, schema_name).fields]
    got = [(f.name, f.dataType) for f in JOBS[name](spark, small).schema.fields]
    assert got == want
