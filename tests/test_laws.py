"""Invariants between jobs and round trips, on the small tables and the odd-rows copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fareflow.operators.decoding import accepted, decode_green_strict, decode_tolls
from fareflow.plans import bank, green, quality, rides, tolls
from fareflow.schemas import ENVELOPE


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def _as_envelopes(spark, lines, column):
    return lines.select(F.lit(None).cast("binary").alias("key"),
                        F.col(column).cast("binary").alias("value"),
                        F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                        F.monotonically_increasing_id().alias("offset"),
                        F.current_timestamp().alias("timestamp")).select(
        *[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields])


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_total_tips_are_the_sum_over_zones(spark, data_dir):
    per_zone = green.hourly_zone_tips(spark, data_dir).groupBy("window_start", "window_end") \
        .agg(F.sum(F.col("total_tip").cast("decimal(18,2)")).alias("s"))
    total = green.hourly_total_tips(spark, data_dir)
    joined = total.join(per_zone, ["window_start", "window_end"], "full")
    assert joined.where(~F.col("s").eqNullSafe(F.col("total_tip"))).count() == 0


def test_message_counts_add_up(spark, data_dir):
    counts = {r.topic: r for r in quality.record_count_metric(spark, data_dir).collect()}
    rejects = {r.topic: r.n for r in quality.reject_summary(spark, data_dir)
               .groupBy("topic").agg(F.sum("messages").alias("n")).collect()}
    for topic, r in counts.items():
        assert r.accepted + r.rejected == r.messages <= r.rows_read
        assert rejects.get(topic, 0) == r.rejected


def test_trip_counts_cover_the_file(spark, data_dir):
    total = spark.read.parquet(os.path.join(data_dir, "yellow_trip_file.parquet")).count()
    assert rides.grouped_trip_count(spark, data_dir).agg(F.sum("num_trips")).first()[0] == total


def test_transaction_ids_are_gapless(spark, data_dir):
    ids = [r.trans_id for r in bank.assign_transaction_ids(spark, data_dir).collect()]
    assert sorted(ids) == list(range(102, 102 + len(ids)))


def test_sessions_cover_every_pickup_and_never_overlap_in_a_zone(spark, data_dir):
    sessions = green.global_sessions_from_file(spark, data_dir)
    with_pickup = spark.read.parquet(os.path.join(data_dir, "green_trip_file.parquet")) \
        .where(F.col("lpep_pickup_datetime").isNotNull()).count()
    assert sessions.agg(F.sum("num_trips")).first()[0] == with_pickup
    rows = sorted(((r.PULocationID if r.PULocationID is not None else -1), r.window_start, r.window_end)
                  for r in green.zone_sessions(spark, data_dir).collect())
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert a[2] < b[1]


def test_toll_lines_ingest_back_to_the_same_rows(spark, data_dir):
    table = tolls.ingest_tolls(spark, data_dir)
    lines = tolls.encode_toll_lines(spark, data_dir)
    back = accepted(decode_tolls(_as_envelopes(spark, lines, "line")))
    assert _multiset(back.select("timestamp", "vehicle_id", "vehicle_type", "toll_plaza_id")) \
        == _multiset(table)


def test_encoded_green_trips_decode_strictly(spark, data_dir):
    bodies = green.encode_green_trips(spark, data_dir)
    decoded = decode_green_strict(_as_envelopes(spark, bodies, "value"))
    assert decoded.where(F.col("reject_reason").isNotNull()).count() == 0


def test_published_green_trips_ingest_as_the_backfill(spark, data_dir):
    from fareflow.operators.decoding import decode_green_ingest
    from fareflow.operators.projections import green_table_projection
    bodies = green.publish_green_trips(spark, data_dir)
    ingested = green_table_projection(accepted(decode_green_ingest(_as_envelopes(spark, bodies, "value"))))
    assert _multiset(ingested) == _multiset(green.green_trips_backfill(spark, data_dir))


def test_window_counts_add_up_to_the_messages(spark, data_dir):
    hourly = rides.hourly_zone_revenue(spark, data_dir).agg(F.sum("num_trips")).first()[0] or 0
    assert hourly == rides.ingest_rides(spark, data_dir).count()
    five = green.five_minute_zone_revenue(spark, data_dir).agg(F.sum("num_trips")).first()[0] or 0
    timed = green.green_trips_source(spark, data_dir).where(F.col("event_timestamp").isNotNull())
    assert five == timed.count()


@pytest.mark.parametrize("name", ["hourly_zone_revenue", "global_sessions_by_zone", "lateness_labels",
                                  "per_key_ordered_read", "assign_transaction_ids"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, name):
    from fareflow.plans.catalog import JOBS
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _multiset(JOBS[name](spark, data_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _multiset(JOBS[name](spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
