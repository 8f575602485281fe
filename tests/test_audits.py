"""Hand-worked cases of audits, estimates and repeated publishing.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from conftest import envelopes

from fareflow.plans import bank, consumer_groups, drift, fares, fleet, green, publishing, rides
from fareflow.sources import publish
from fareflow.sources.topics import CAPTURE_TABLES

YELLOW = ("VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "passenger_count double, trip_distance double, PULocationID int, DOLocationID int, tip_amount double, "
          "total_amount double")


def yellow(spark, folder, rows):
    """Write the yellow file from (pickup, distance, dropoff zone, amount) and an empty green one."""
    data = [(2, pickup, pickup, 1.0, miles, 1, zone, 0.0, amount) for pickup, miles, zone, amount in rows]
    spark.createDataFrame(data, YELLOW).write.parquet(f"{folder}/yellow_trip_file.parquet")
    spark.createDataFrame([], YELLOW.replace("tpep", "lpep")).write.parquet(f"{folder}/green_trip_file.parquet")


def captures(spark, folder, **bodies):
    for topic, table in CAPTURE_TABLES.items():
        envelopes(spark, topic, bodies.get(table, [])).write.parquet(f"{folder}/{table}.parquet")


def test_transaction_numbers_that_are_missing_or_repeated(spark, scratch):
    numbers = [(1, 102), (1, 103), (2, 103), (2, 107), (1, None)]
    rows = [(n % 2, n, json.dumps({"atm_id": atm, "trans_id": number}), n) for n, (atm, number) in enumerate(numbers)]
    captures(spark, scratch, atm_messages=[*rows, rows[0], (0, 9, '{"atm_id": 1, "transid": 105}', 9)])
    assert sorted(map(tuple, bank.transaction_audit(spark, scratch).collect())) == [
        ("missing", 104, 106, 0, 0), ("repeated", 103, 103, 2, 2)]


@pytest.mark.parametrize("commits, expected", [
    ([(1, 3), (2, 1), (3, 5)], {0: 1, 1: 3, 2: 2}),
    ([(1, 3), (1, 3), (2, 1), (2, 5), (2, 3)], {0: 1, 1: 3, 2: 2}),  # equal times count in ascending order
    ([(1, 0)], {0: 6}),
])
def test_messages_are_counted_by_how_often_they_were_read(spark, scratch, commits, expected):
    captures(spark, scratch, ride_messages=[(part, n, "{}", n) for part in (0, 1) for n in (0, 1, 2, 3, 4, 5, 5)])
    spark.createDataFrame([("g", "rides", 0, offset, dt.datetime(2024, 1, 1, 0, at)) for at, offset in commits],
                          "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp"
                          ).write.parquet(f"{scratch}/offset_commits.parquet")
    found = consumer_groups.messages_read_again(spark, scratch).collect()
    assert {row.times_read: row.messages for row in found if row.partition == 0} == expected
    assert [(row.times_read, row.messages) for row in found if row.partition == 1] == [(0, 6)]


def test_neighbouring_trips_share_a_taxi(spark, scratch):
    def at(*minutes, zone, micros=0):
        return [(dt.datetime(2026, 3, 1, 8) + dt.timedelta(minutes=m, microseconds=micros * n), 1.0, zone, 5.0)
                for n, m in enumerate(minutes)]
    once = at(0, zone=7)
    yellow(spark, scratch, at(0, 4, 8, 60, zone=2) + at(0, 4, 8, 12, 60, zone=3) + at(0, 5, zone=4)
           + at(0, 5, zone=5, micros=1) + once + once + [(None, 1.0, 6, 5.0)]
           + at(957, 961, zone=8))  # across midnight
    found = {row.DOLocationID: (row.trips, row.saved) for row in fleet.shared_rides(spark, scratch).collect()}
    assert found == {2: (4, 1), 3: (5, 2), 4: (2, 1), 5: (2, 0), 7: (1, 0), 8: (2, 1)}


def test_estimates_follow_the_distance_and_ignore_later_amounts(spark, scratch, data_root):
    def estimates(folder, late_amount):
        past = [(dt.datetime(2026, 3, 1, 8, n), miles, 2, 5 * miles + n % 3) for n in range(30) for miles in (1.0, 9.0)]
        late = [(dt.datetime(2026, 3, 25), miles, 999, late_amount) for miles in (1.1, 9.2, 11.0, None, float("nan"), -1.0)]
        yellow(spark, folder, past + late + [(None, 1.0, 2, 1e9)])
        return sorted((row.trip_distance or 0, row.estimate) for row in fares.fare_estimate(spark, folder).collect()
                      if row.trip_distance == row.trip_distance)
    found = estimates(f"{scratch}/a", 1e6)
    assert found == estimates(f"{scratch}/b", None)
    assert found == [(-1.0, 26.0), (0, 26.0), (1.1, 6.0), (9.2, 46.0), (11.0, 46.0)]
    for size in ("sf0.001", "sf0.01"):
        file = spark.read.parquet(f"{data_root}/{size}/yellow_trip_file.parquet")
        plain = file.where(file.tpep_pickup_datetime < fares.SPLIT).selectExpr("median(total_amount)").head()[0]
        misses = fares.fare_estimate(spark, f"{data_root}/{size}").selectExpr(
            "median(abs(total_amount - estimate))", f"median(abs(total_amount - {plain}))").head()
        assert misses[0] <= 0.6 * misses[1]


@pytest.mark.parametrize("body, expected", [
    (b'{"a": 1, "b": 1.0, "c": 1e2, "d": null, "e": true, "f": {}, "g": [], "h": "1"}',
     "integer decimal decimal null boolean object array text"),
    (b'\xef\xbb\xbf \n{"a": "x", "a": 5}\t', "integer"), (b'{"a": ' + b"9" * 5000 + b"}", "integer"), (b"{}", ""),
    (b'{"a": 1},7', None), (b"[1]", None), (b'{"a": NaN}', None), (b'{"a": "\xff"}', None), (b"", None), (None, None),
    (b'{"a": ' + b"[" * 100_000, None)])
def test_types_of_top_level_fields(body, expected):
    found = drift.field_types(body)
    assert (found if found is None else " ".join(kind for _, kind in found)) == expected


def test_field_types_are_counted_with_their_times(spark, scratch):
    rows = [(0, 1, '{"passenger_count": 1}', 10), (0, 2, '{"passenger_count": 1.0, " Note": ""}', 20),
            (0, 3, '{"passenger_count": null}', 30), (1, 1, '{"passenger_count": 2}', 5), (0, 4, None, 40)]
    captures(spark, scratch, green_trip_messages=[*rows, rows[0]])
    start = dt.datetime(2024, 1, 1)
    assert sorted((row.field, row.type, row.declared, row.messages, (row.first_seen - start).seconds,
                   (row.last_seen - start).seconds) for row in drift.field_drift(spark, scratch).collect()) == [
        (" Note", "text", False, 1, 20, 20), ("passenger_count", "decimal", True, 1, 20, 20),
        ("passenger_count", "integer", True, 2, 5, 10), ("passenger_count", "null", True, 1, 30, 30)]


def test_a_failed_publish_is_finished_without_repeats(spark, data_root, monkeypatch):
    monkeypatch.setattr(publish, "EQUAL_MESSAGES", 3)
    folder = f"{data_root}/odd"
    found = publishing.publish_after_failure(spark, folder).collect()
    assert {row.attempt for row in found} == {1, 2}
    assert len({(row.topic, row.message_id) for row in found}) == len(found)
    for topic, sent in (("rides", rides.publish_rides), ("green-trips", green.publish_green_trips)):
        assert Counter(row.value for row in found if row.topic == topic) == Counter(
            row.value for row in sent(spark, folder).collect())


def test_a_further_attempt_sends_nothing(spark, scratch):
    yellow(spark, scratch, [(dt.datetime(2026, 3, 1), 1.0, 2, 5.0)] * 7 + [(None, 1.0, 2, 5.0)])
    sent = [publishing.publish_trip_files(spark, scratch, f"{scratch}/topics", f"{scratch}/rejects", attempt)
            for attempt in (1, 2)]
    assert sent == [7, 0]
    assert spark.read.parquet(f"{scratch}/rejects").groupBy("attempt").count().orderBy("attempt").collect() == [(1, 1), (2, 1)]


def test_a_second_attempt_finds_the_part_that_was_sent(spark, scratch):
    yellow(spark, scratch, [(dt.datetime(2026, 3, 1), float(n), 2, 5.0) for n in range(40)])
    there = []

    def stop(part):
        raise publishing.PublishInterrupted

    def look(part):
        there.append(spark.read.parquet(f"{scratch}/topics").count())

    with pytest.raises(publishing.PublishInterrupted):
        publishing.publish_trip_files(spark, scratch, f"{scratch}/topics", f"{scratch}/rejects", 1, stop)
    look(0)
    publishing.publish_trip_files(spark, scratch, f"{scratch}/topics", f"{scratch}/rejects", 2, look)
    assert there[0] == there[1] < there[2] == 40
