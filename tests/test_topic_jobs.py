"""Hand-worked cases of jobs that replay, repair and extend topics.  All messages are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import envelopes
from pyspark.sql import functions as F

from fareflow.live.sessions import SessionTable, global_sessions_stream
from fareflow.live.sinks import AppendTable
from fareflow.operators.offsets import current_positions, group_partitions
from fareflow.plans import bank, consumer_groups, quality, repairs, tolls
from fareflow.plans.forecast import zone_demand_forecast
from fareflow.sources.commits import CommitLog
from fareflow.sources.topics import CAPTURE_TABLES

DAY = dt.datetime(2024, 1, 1)


def trip(pickup, zone=1, total=1.0, **changes):
    """A green-trip body; ``pickup`` is text or seconds after midnight."""
    if isinstance(pickup, int):
        pickup = str(DAY + dt.timedelta(seconds=pickup))
    body = {"lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": "2024-01-01 23:00:00", "PULocationID": zone,
            "DOLocationID": 2, "passenger_count": 1.0, "trip_distance": 1.5, "tip_amount": 0.1, "total_amount": total}
    return json.dumps({name: value for name, value in (body | changes).items() if value != "gone"})


def seconds(time):
    return int((time - DAY).total_seconds())


def test_hours_lose_what_comes_after_the_batch_that_closed_them(spark, scratch):
    pickups = [(9, 59), (11, 1), (9, 58), (9, 57), (11, 2)]
    rows = [(n % 2, n, trip(3600 * hour + 60 * minute), 100 * n) for n, (hour, minute) in enumerate(pickups)]
    rows += [rows[3], (0, 50, "broken", 350)]
    envelopes(spark, "green-trips", rows).write.parquet(f"{scratch}/green_trip_messages.parquet")
    found = quality.late_drop_report(spark, scratch).collect()
    assert [(seconds(row.window_start), seconds(row.window_end), row.messages, row.dropped, row.dropped_tip)
            for row in found] == [(9 * 3600, 10 * 3600, 3, 1, 0.1)]


def test_each_day_emits_the_sessions_its_watermark_has_passed(spark, scratch):
    day = 86400
    days = [[(0, 1), (300, 2), (1000, None), (5000, 1)],  # 0-600, 1000-1300 and 5000-5300, all open at first
            [(5300, 1), (700, 9), (9000, 1)],              # 700 joins 1000; the watermark is 4995
            [(900, 1), (8999, 3)],                         # 900 is too late; the watermark is 8995
            [(20_000, 1)]]
    rows = [(0, 10 * number + place, trip(pickup, zone), day * number)
            for number, events in enumerate(days) for place, (pickup, zone) in enumerate(events)]
    rows += [rows[0], (1, 0, "broken", 0)]
    envelopes(spark, "green-trips", rows).write.parquet(f"{scratch}/green_trip_messages.parquet")
    found = sorted((row.batch_no, seconds(row.window_start), seconds(row.window_end), row.PULocationID or 0, row.num_trips)
                   for row in global_sessions_stream(spark, scratch).collect())
    assert found == [(2, 0, 600, 1, 1), (2, 0, 600, 2, 1), (2, 700, 1300, 0, 1), (2, 700, 1300, 9, 1),
                     (3, 5000, 5600, 1, 2), (5, 8999, 9300, 1, 1), (5, 8999, 9300, 3, 1)]


def test_a_session_batch_delivered_twice_counts_once(spark, scratch):
    table = SessionTable(f"{scratch}/sessions", settle=True)
    for number, pickups in enumerate([[0, 100], [], [200, 9000]]):
        events = spark.createDataFrame([(DAY + dt.timedelta(seconds=time), 1, 2.5) for time in pickups],
                                       "event_timestamp timestamp_ntz, PULocationID int, total_amount double")
        table.write_batch(events, number)
        SessionTable(f"{scratch}/sessions", settle=True).write_batch(events, number)
    assert [(row.batch_id, seconds(row.window_end), row.num_trips, row.total_revenue)
            for row in table.read(spark).collect()] == [(2, 500, 3, 7.5)]


def test_typed_lines_follow_the_history_of_their_key(spark, scratch):
    earlier = [(0, 5, "a", 0, "1"), (1, 3, "b", 0, "2"), (1, 9, "c", 1, None), (0, 6, "d", 2, "1"), (0, 6, "d", 2, "1")]
    envelopes(spark, "bank_branch", earlier).write.parquet(f"{scratch}/atm_messages.parquet")
    lines = ["2:x:y", "no separator", "1:z", ":empty", "2:w", "new:v", "new:u\r"]
    spark.createDataFrame([(10 * n, "bank_branch", line) for n, line in enumerate(lines)],
                          "seq bigint, topic string, line string").write.parquet(f"{scratch}/producer_lines.parquet")
    rows = sorted(map(tuple, bank.keyed_round_trip(spark, scratch).collect()), key=lambda row: row[:2])
    of = {key: [row[1:] for row in rows if row[0] == key] for key in ("1", "2", "", "new")}
    assert sum(map(len, of.values())) == len(rows) == 9
    assert [row[:3] for row in of["1"]] == [(1, None, "a"), (2, None, "d"), (3, 20, "z")]
    assert [row[:3] for row in of["2"]] == [(1, None, "b"), (2, 0, "x:y"), (3, 40, "w")]
    assert {row[3] for row in of["1"]} == {0} and {row[3] for row in of["2"]} == {1}
    assert [row[:3] for row in of["new"]] == [(1, 50, "v"), (2, 60, "u\r")] and len({row[3] for row in of["new"]}) == 1
    appended = sorted((row[4], row[2], row[5]) for row in rows if row[2] is not None)
    for partition, end in ((0, 7), (1, 10)):
        assert [offset for part, _, offset in appended if part == partition] == list(
            range(end, end + sum(part == partition for part, *_ in appended)))


GOOD_TIME = dt.datetime(2024, 1, 1, 10)


@pytest.mark.parametrize("body, repaired", [
    ("﻿" + trip(36_000), True), (trip(36_000, store_and_fwd_flag="N"), True), (trip(36_000, tip_amount="gone"), True),
    (trip(36_000, total_amount="1.0", passenger_count="1e0"), True), (trip("2024-01-01T10:00:00"), True),
    ("﻿" + trip("2024-01-01T10:00:00.987", tip_amount="gone", note="x", PULocationID="1"), True),
    (trip(36_000, total_amount=" 1"), False), (trip(36_000, total_amount="+1"), False), (trip(36_000, total_amount="01"), False),
    (trip(36_000, total_amount="one"), False), (trip(36_000, PULocationID=1.5), False), (trip(36_000, PULocationID=2**31), False),
    (trip("gone"), False), (trip(None), False), (trip("2024-02-30 10:00:00"), False), (trip("2024-01-01 10:00:00."), False),
    (trip("2024-01-01  10:00:00"), False), (trip(36_000)[:-5], False), (None, False), (trip(36_000) + ",7", False)])
def test_repairs_of_bad_green_trips(spark, scratch, body, repaired):
    envelopes(spark, "green-trips", [(0, 1, body, 0), (0, 1, body, 0), (0, 2, trip(36_000), 0)]).write.parquet(
        f"{scratch}/green_trip_messages.parquet")
    row, = repairs.green_trip_repairs(spark, scratch).collect()
    assert (row.offset, row.reject_reason is None) == (1, repaired)
    if repaired:
        assert (row.lpep_pickup_datetime, row.pickup_location_id, float(row.total_amount)) == (GOOD_TIME, 1, 1.0)


def test_a_field_in_another_case_counts_as_missing(spark, scratch):
    bodies = [trip(36_000, PULocationID="gone", pulocationid=5), trip("gone", LPEP_PICKUP_DATETIME="2024-01-01 10:00:00")]
    envelopes(spark, "green-trips", [(0, n, body, 0) for n, body in enumerate(bodies)]).write.parquet(
        f"{scratch}/green_trip_messages.parquet")
    rows = repairs.repair_green_trips(spark, scratch).orderBy("offset").collect()
    assert [(row.repaired, row.lpep_pickup_datetime, row.pickup_location_id) for row in rows] == [
        (True, GOOD_TIME, None), (False, None, None)]


def test_repairs_loaded_again_append_nothing(spark, data_root, scratch):
    found = repairs.green_trip_repairs(spark, f"{data_root}/sf0.001")
    trips, quarantine = AppendTable(f"{scratch}/trips"), AppendTable(f"{scratch}/quarantine")
    repairs.load_repairs(found.where("offset % 2 = 0"), trips, quarantine, 0)
    for batch_id in (1, 2, 2):
        repairs.load_repairs(found, trips, quarantine, batch_id)
    assert trips.read(spark).count() == found.where("reject_reason is null").count() > 0
    assert quarantine.read(spark).count() == found.where("reject_reason is not null").count() > 0
    assert trips.read_batch(spark, 2).count() == quarantine.read_batch(spark, 2).count() == 0


def write_group(spark, scratch):
    rows = [(0, n, "x", n) for n in range(7)] + [(1, n, "x", n) for n in range(5)]
    for topic, table in CAPTURE_TABLES.items():
        envelopes(spark, topic, rows if topic == "rides" else []).write.parquet(f"{scratch}/{table}.parquet")
    late = dt.datetime(2090, 1, 1)  # later than any clock that runs this test
    spark.createDataFrame([("g", "rides", 0, 6, late), ("g", "rides", 1, 4, late), ("g", "rides", 1, 2, DAY)],
                          "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp"
                          ).write.parquet(f"{scratch}/offset_commits.parquet")


def test_runs_resume_from_recorded_positions(spark, scratch):
    write_group(spark, scratch)
    rows = consumer_groups.reset_and_resume(spark, scratch).orderBy("partition", "run").collect()
    assert [row.messages for row in rows] == [1, 7, 2, 0, 1, 5, 2, 0]
    assert [row.from_offset for row in rows] == [6, 0, 5, 7, 4, 0, 3, 5]


def test_a_rewound_group_resumes_where_it_was_rewound_to(spark, scratch):
    write_group(spark, scratch)
    log = CommitLog(spark.read.parquet(f"{scratch}/offset_commits.parquet"), f"{scratch}/recorded")
    keys = spark.read.parquet(f"{scratch}/ride_messages.parquet")
    for reset, resumed in ((consumer_groups.earliest_positions, {0: 0, 1: 0}), (consumer_groups.shifted_positions, {0: 4, 1: 2})):
        log.record(reset(spark, scratch))
        positions = current_positions(group_partitions(log.read(), keys)).where(F.col("topic") == "rides").collect()
        assert {row.partition: row.new_position for row in positions} == resumed
    assert consumer_groups.replay_shifted(spark, scratch).count() == 3 + 3


def test_congestion_compares_an_hour_with_the_same_hour_of_other_days(spark, scratch):
    lines = [(8, day, n) for day, count in ((1, 10), (2, 12), (3, 30)) for n in range(count)] + [(9, 1, 0), (9, 2, 0), (9, 2, 1)]
    rows = [(0, n, f"Mon Jan  {day} {hour:02}:00:{second:02} 2024,{n},car,4001", n)
            for n, (hour, day, second) in enumerate(lines)]
    envelopes(spark, "toll_stream", [*rows, (0, 99, "broken", 99)]).write.parquet(f"{scratch}/toll_messages.parquet")
    found = tolls.plaza_congestion(spark, scratch).orderBy(F.hour("hour_start"), "hour_start").collect()
    assert [(row.passages, row.usual, row.load) for row in found] == [
        (10, 12, 10 / 12), (12, 12, 1), (30, 12, 2.5), (1, 1.5, 1 / 1.5), (2, 1.5, 2 / 1.5)]


def test_forecasts_beat_an_even_spread_and_do_not_see_the_future(spark, scratch):
    start = dt.datetime(2024, 3, 11)
    rows = [(start + dt.timedelta(days=day, hours=hour, minutes=n), zone) for day in range(-20, 7) for hour in range(24)
            for zone in (1, 2) for n in range(zone * (4 if 8 <= hour < 20 else 1))] + [(None, 1), (start, 3)]
    for name, kept in (("whole", rows), ("past", [row for row in rows if row[0] is None or row[0] < start])):
        spark.createDataFrame(kept, "tpep_pickup_datetime timestamp_ntz, PULocationID int").write.parquet(
            f"{scratch}/{name}/yellow_trip_file.parquet")
    found = {row[:2]: row[2:] for row in zone_demand_forecast(spark, f"{scratch}/whole", start).collect()}
    blind = {row[:2]: row[2:] for row in zone_demand_forecast(spark, f"{scratch}/past", start).collect()}
    assert len(found) == 2 * 168 and {key: value[1] for key, value in found.items()} == {key: value[1] for key, value in blind.items()}
    assert all(abs(forecast - actual) < 0.01 for actual, forecast in found.values())
    assert {actual for actual, _ in blind.values()} == {0}
