"""Bad bodies are rejected with a reason, and neither the session's zone nor earlier calls matter.

All message bodies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fareflow.functions.timefmt import (epoch_aligned_start, format_ctime, format_wallclock,
                                        parse_wallclock, wallclock_to_millis)
from fareflow.operators.decoding import decode_rides, decode_rides_strict
from fareflow.plans.catalog import JOBS
from conftest import envelopes

GOOD = ('{"PULocationID": %s, "DOLocationID": 2, "trip_distance": 1.5, "total_amount": %s, '
        '"tpep_pickup_datetime": %s}')
PICKUP = 1772366400000


def _reasons(spark, bodies, decode):
    rows = decode(envelopes(spark, "rides", [(0, n, body, n) for n, body in enumerate(bodies)]))
    return [row.reject_reason for row in rows.orderBy("offset").collect()]


def test_a_body_is_one_json_object(spark):
    good = GOOD % (1, 9.5, PICKUP)
    bodies = [good, good + "  ", good + " trailing", good + good, good + "," + good, "[" + good + "]",
              good + ",7", good + ",7]", f"{good},{len(good) + 4}",
              good.encode()[:-1] + b', "note": "\xff"}']
    for decode in (decode_rides, decode_rides_strict):
        reasons = _reasons(spark, bodies, decode)
        assert reasons[:2] == [None, None]
        assert reasons[2:] == ["not_json"] * 8


def test_values_that_are_no_numbers_or_out_of_range_are_bad(spark):
    amounts = ['"NaN"', '"Infinity"', '"1.5d"', "1e40", "-1e40", '"12.50"', '" 3 "']
    bodies = [GOOD % (1, amount, PICKUP) for amount in amounts]
    bodies += [GOOD % ("1.0000000001", 1, PICKUP), GOOD % ("132.0", 1, PICKUP),
               GOOD % (1, 1, PICKUP * 1_000_000), GOOD % (1, 1, "null")]
    assert _reasons(spark, bodies, decode_rides) == [
        *["bad_value"] * 5, None, None, "bad_value", None, "bad_value", "missing_time"]


def test_time_text_must_end_after_the_seconds(spark):
    texts = spark.createDataFrame([(t,) for t in ("2026-03-01 10:00:00", "2026-03-01 10:00:00\n",
                                                  "2026-03-01 10:00:00\r", "x\n2026-03-01 10:00:00")], "t string")
    assert [row[0] is None for row in texts.select(parse_wallclock("t")).collect()] == [False, True, True, True]


def test_wall_clock_times_do_not_depend_on_the_session_zone(spark):
    skipped = dt.datetime(2026, 3, 8, 2, 30, 15, 123456)  # does not exist in New York
    early = dt.datetime(1969, 12, 31, 23, 59, 59, 500000)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        times = spark.createDataFrame([(skipped,), (early,)], "t timestamp_ntz")
        rows = times.select(wallclock_to_millis("t"), format_wallclock("t"), format_ctime("t"),
                            epoch_aligned_start("t", 3600)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(rows[0]) == (1772937015123, "2026-03-08 02:30:15", "Sun Mar  8 02:30:15 2026",
                              dt.datetime(2026, 3, 8, 2))
    assert tuple(rows[1]) == (-500, "1969-12-31 23:59:59", "Wed Dec 31 23:59:59 1969",
                              dt.datetime(1969, 12, 31, 23))


@pytest.mark.parametrize("name,table", [("lateness_labels", "ride_messages"), ("zone_sessions", "green_trip_messages"),
                                        ("hourly_zone_tips", "green_trip_messages")])
def test_a_second_call_sees_new_files(spark, data_root, scratch, name, table):
    folder = f"{scratch}/{table}.parquet"
    whole = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
    half = whole.agg(F.expr("percentile_approx(timestamp, 0.5)")).head()[0]
    whole.where(F.col("timestamp") <= half).write.parquet(folder)
    before = JOBS[name](spark, scratch).count()
    whole.where(F.col("timestamp") > half).write.parquet(f"{scratch}/later")
    for number, file in enumerate(sorted(Path(scratch, "later").glob("part-*"))):
        shutil.copy(file, f"{folder}/part-later-{number}.parquet")
    spark.catalog.refreshByPath(folder)
    after = JOBS[name](spark, scratch)
    assert before < after.count() == JOBS[name](spark, f"{data_root}/sf0.001").count()
