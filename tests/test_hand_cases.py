"""Small hand-built inputs for edges the tables may not show."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import BASE, envelopes
from fareflow.functions.json_messages import BOM
from fareflow.functions.lines import split_at_first
from fareflow.functions.timefmt import format_ctime, parse_ctime, parse_wallclock
from fareflow.operators import offsets as ops
from fareflow.operators.decoding import (accepted, decode_green_ingest, decode_green_window,
                                         decode_rides, decode_rides_strict, decode_tolls,
                                         decode_transactions)
from fareflow.operators.ranking import number_in_order
from fareflow.operators.sessions import stream_wide_sessions, zone_sessions
from fareflow.operators.windows import FIVE_MINUTES, HOUR, closed_windows, zone_revenue
from fareflow.operators.aggregates import money_sum

NTZ0 = dt.datetime(2024, 1, 1)


def _events(spark, rows):
    """(seconds after 2024-01-01, zone, amount) -> DataFrame with an NTZ time column."""
    data = [(NTZ0 + dt.timedelta(seconds=s), z, a) for s, z, a in rows]
    return spark.createDataFrame(data, "t timestamp_ntz, PULocationID int, total_amount double")


def _sessions(df):
    return sorted((int((r.window_start - NTZ0).total_seconds()),
                   int((r.window_end - NTZ0).total_seconds()), r.PULocationID, r.num_trips)
                  for r in df.collect())


def test_stream_wide_sessions_split_on_gaps_over_300s(spark):
    ev = _events(spark, [(0, 1, 1.0), (240, 2, 1.0), (480, 1, 1.0), (780, 2, 1.0),
                         (1081, 1, 1.0), (9000, 9, 1.0)])
    got = _sessions(stream_wide_sessions(ev, "t", closed_only=True))
    assert got == [(0, 1080, 1, 2), (0, 1080, 2, 2), (1081, 1381, 1, 1)]


def test_zone_sessions_are_per_zone(spark):
    ev = _events(spark, [(0, 1, 1.0), (240, 2, 1.0), (480, 1, 1.0), (780, 2, 1.0),
                         (1081, 1, 1.0), (9000, 9, 1.0)])
    got = _sessions(zone_sessions(ev, "t", closed_only=True))
    assert got == [(0, 300, 1, 1), (240, 540, 2, 1), (480, 780, 1, 1), (780, 1080, 2, 1),
                   (1081, 1381, 1, 1)]


def test_sessions_equal_times_share_and_null_zone_is_a_group(spark):
    ev = _events(spark, [(0, None, 2.0), (0, None, None), (300, 3, 1.5)])
    got = stream_wide_sessions(ev, "t").collect()
    rows = sorted((r.PULocationID or -1, r.num_trips, r.total_revenue) for r in got)
    assert rows == [(-1, 2, 2.0), (3, 1, 1.5)]


def test_window_edge_belongs_to_the_window_starting_there(spark):
    ev = _events(spark, [(3600, 5, 1.0), (3599, 5, 2.0)])
    got = sorted((r.window_start, r.num_trips) for r in zone_revenue(ev, "t", HOUR).collect())
    assert got == [(NTZ0, 1), (NTZ0 + dt.timedelta(hours=1), 1)]


def test_closed_windows_need_the_watermark_past_their_end(spark):
    # window 0-300 closes only once an event at 305 s moves the watermark to 300 s
    open_ev = _events(spark, [(10, 1, 1.0), (304, 1, 1.0)])
    shut_ev = _events(spark, [(10, 1, 1.0), (305, 1, 1.0)])
    aggs = [F.count(F.lit(1)).alias("n")]
    assert closed_windows(open_ev, "t", FIVE_MINUTES, ["PULocationID"], aggs).count() == 0
    rows = closed_windows(shut_ev, "t", FIVE_MINUTES, ["PULocationID"], aggs).collect()
    assert [(r.window_start, r.n) for r in rows] == [(NTZ0, 1)]


def test_money_is_summed_exactly(spark):
    ev = _events(spark, [(0, 1, 0.1)] * 10 + [(0, 1, -0.3), (0, 1, None)])
    row = ev.groupBy("PULocationID").agg(money_sum("total_amount").alias("s")).first()
    assert row.s == 0.7


# -- ride decoding (bodies below are made up for the tests)

def test_lenient_ride_decoding_reasons(spark):
    rows = [
        (0, 0, '{"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.5, '
               '"total_amount": 9.5, "tpep_pickup_datetime": 1704067200000}', 1),
        (0, 1, '{"PULocationID": 1, "DOLocationID": 132.0, "trip_distance": "2.5", '
               '"total_amount": -3, "tpep_pickup_datetime": 1704067200000, "note": "x"}', 1),
        (0, 2, '{"PULocationID": 1.5, "tpep_pickup_datetime": 1704067200000}', 1),
        (0, 3, '{"PULocationID": 1, "tpep_pickup_datetime": null}', 1),
        (0, 4, '{"PULocationID": 1, "DOLocationID": 2', 1),
        (0, 5, None, 1),
        (0, 6, BOM + '{"PULocationID": 7, "tpep_pickup_datetime": 1}', 1),
        (0, 7, '[1, 2]', 1),
        (0, 8, '{"pulocationid": 7, "tpep_pickup_datetime": 1}', 1),
        (0, 9, '{"PULocationID": true, "tpep_pickup_datetime": 1}', 1),
    ]
    got = {r.offset: (r.reject_reason, r.PULocationID, r.DOLocationID, r.trip_distance)
           for r in decode_rides(envelopes(spark, "rides", rows)).collect()}
    assert got[0] == (None, 1, 2, 1.5)
    assert got[1] == (None, 1, 132, 2.5)
    assert got[2][0] == "bad_value"
    assert got[3][0] == "missing_time"
    assert got[4][0] == "not_json"
    assert got[5][0] == "null_body"
    assert got[6] == (None, 7, None, None)
    assert got[7][0] == "not_json"
    assert got[8] == (None, None, None, None)
    assert got[9][0] == "bad_value"


def test_strict_ride_decoding(spark):
    good = ('{"PULocationID": 1, "DOLocationID": 132.0, "trip_distance": 1, '
            '"total_amount": null, "tpep_pickup_datetime": 5}')
    rows = [
        (0, 0, good, 1),
        (0, 1, good[:-1] + ', "extra": 1}', 1),
        (0, 2, '{"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1, "total_amount": "7.3",'
               ' "tpep_pickup_datetime": 5}', 1),
        (0, 3, BOM + good, 1),
        (0, 4, '{"PULocationID": 1}', 1),
    ]
    got = {r.offset: (r.reject_reason, r.DOLocationID, r.total_amount)
           for r in decode_rides_strict(envelopes(spark, "rides", rows)).collect()}
    assert got[0] == (None, 132, None)
    assert got[1][0] == "extra_field"
    assert got[2][0] == "bad_value"
    assert got[3][0] == "not_json"
    assert got[4][0] == "missing_field"


# -- green decoding

def _green(pick="2024-01-01 00:00:07", drop="2024-01-01 00:12:30", pc="1.0", extra=""):
    """A green trip message body, made up for the tests."""
    p = "null" if pick is None else f'"{pick}"'
    return ('{"lpep_pickup_datetime": %s, "lpep_dropoff_datetime": "%s", "PULocationID": 74, '
            '"DOLocationID": 42, "passenger_count": %s, "trip_distance": 1.8, "tip_amount": 2.0, '
            '"total_amount": 14.305%s}' % (p, drop, pc, extra))


def test_green_ingest_rules(spark):
    rows = [
        (0, 0, _green(), 1),
        (0, 1, _green(pc="1.5"), 1),
        (0, 2, _green(pick="2024-01-01T00:00:07"), 1),
        (0, 3, _green(pick="2024-02-30 00:00:07"), 1),
        (0, 4, _green(pick="2024-01-01 00:00:07.25"), 1),
        (0, 5, _green(extra=', "store_and_fwd_flag": "N"'), 1),
        (0, 6, _green(pick=None), 1),
        (0, 7, BOM + _green(), 1),
        (0, 8, _green(pc="null"), 1),
    ]
    got = {r.offset: r for r in decode_green_ingest(envelopes(spark, "green-trips", rows)).collect()}
    assert got[0].reject_reason is None and got[0].passenger_count == 1.0
    assert got[0].pickup_ts == dt.datetime(2024, 1, 1, 0, 0, 7)
    assert got[1].reject_reason == "bad_value"
    assert got[2].reject_reason == "bad_time"
    assert got[3].reject_reason == "bad_time"
    assert got[4].reject_reason == "bad_time"
    assert got[5].reject_reason == "extra_field"
    assert got[6].reject_reason == "bad_time"
    assert got[7].reject_reason == "not_json"
    assert got[8].reject_reason is None and got[8].passenger_count is None


def test_green_window_decoding_ignores_other_fields(spark):
    rows = [(0, 0, _green(extra=', "store_and_fwd_flag": "N"'), 1),
            (0, 1, BOM + _green(), 1),
            (0, 2, '{"lpep_pickup_datetime": "2024-01-01 00:00:09", "PULocationID": "12"}', 1)]
    got = {r.offset: r for r in decode_green_window(envelopes(spark, "green-trips", rows)).collect()}
    assert all(r.reject_reason is None for r in got.values())
    assert got[2].PULocationID == 12 and got[2].tip_amount is None


# -- toll lines (vehicle ids made up for the tests)

def test_toll_line_rules(spark):
    rows = [
        (0, 0, "Sun Mar  1 00:09:48 2026,3761152,car,4003", 1),
        (0, 1, "Tue Mar 3 21:13:34 2026, 4015250 ,TRUCK,4005\r", 1),
        (0, 2, "Sun Mar  8 11:23:13 2026,2549107,4005", 1),
        (0, 3, "Mon Mar 23 12:33:10 2026,3370468,car,4004,L1", 1),
        (0, 4, "Wed Mar  4 05:24:11 2026,NY70815X,car,4006", 1),
        (0, 5, "2026-03-06 22:15:54,2352909,truck,4003", 1),
        (0, 6, "Sun Mar  1 00:09:48 2026,3761152,a-very-long-vehicle-type,4003", 1),
        (0, 7, "Sun Mar  1 00:09:48 2026,99999999999,car,4003", 1),
        (0, 8, "", 1),
        (0, 9, None, 1),
        (0, 10, "sun MAR 01 00:09:48 2026,1,van,40000", 1),
    ]
    got = {r.offset: r for r in decode_tolls(envelopes(spark, "toll_stream", rows)).collect()}
    assert got[0].reject_reason is None
    assert got[0].timestamp == dt.datetime(2026, 3, 1, 0, 9, 48)
    assert (got[1].reject_reason, got[1].vehicle_id, got[1].vehicle_type, got[1].toll_plaza_id) \
        == (None, 4015250, "TRUCK", 4005)
    assert got[2].reject_reason == "field_count"
    assert got[3].reject_reason == "field_count"
    assert got[4].reject_reason == "bad_id"
    assert got[5].reject_reason == "bad_time"
    assert got[6].reject_reason == "bad_type"
    assert got[7].reject_reason == "bad_id"
    assert got[8].reject_reason == "field_count"
    assert got[9].reject_reason == "null_body"
    assert got[10].reject_reason == "bad_id"


def test_ctime_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 9, 48),), (dt.datetime(2026, 3, 21, 15, 4, 5),)],
                               "ts timestamp_ntz")
    out = df.select(format_ctime(F.col("ts")).alias("text")).withColumn(
        "back", parse_ctime(F.col("text"))).collect()
    assert [r.text for r in out] == ["Sun Mar  1 00:09:48 2026", "Sat Mar 21 15:04:05 2026"]
    assert [r.back for r in out] == [dt.datetime(2026, 3, 1, 0, 9, 48), dt.datetime(2026, 3, 21, 15, 4, 5)]


def test_exact_wallclock_parse(spark):
    texts = ["2026-03-01 00:09:48", "2026-03-01T00:09:48", " 2026-03-01 00:09:48",
             "2026-02-29 00:00:00", "2026-03-01 24:00:00", "2026-03-01 00:09:48.1", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_wallclock(F.col("t")).alias("p")).collect()]
    assert got == [dt.datetime(2026, 3, 1, 0, 9, 48)] + [None] * 6


# -- ATM requests and keyed lines

def test_atm_walkthrough_numbering(spark):
    req = spark.createDataFrame([(1, "1"), (2, "3"), (5, "2"), (9, "1"), (10, " 1"), (11, None)],
                                "seq bigint, atm_choice string")
    ok = req.where(F.coalesce(F.col("atm_choice").isin("1", "2"), F.lit(False))) \
            .withColumn("atm_id", F.col("atm_choice").cast("int"))
    got = number_in_order(ok, ["seq"], "trans_id", start=102, chunk=2).orderBy("seq").collect()
    assert [(r.atm_id, r.trans_id) for r in got] == [(1, 102), (2, 103), (1, 104)]


def test_transaction_messages_round_trip(spark):
    rows = [(0, 0, '{"atm_id": 1, "trans_id": 103}', 1), (0, 1, '{"atmid": 1, "transid": 245}', 1),
            (0, 2, '{"atm_id": 1, "trans_id": 7, "memo": "a:b"}', 1)]
    got = {r.offset: r for r in decode_transactions(envelopes(spark, "bank_branch", rows)).collect()}
    assert (got[0].reject_reason, got[0].atm_id, got[0].trans_id) == (None, 1, 103)
    assert got[1].reject_reason == "missing_field"
    assert got[2].reject_reason == "extra_field"


def test_split_keyed_line_at_first_colon(spark):
    lines = ['1:{"atm_id": 1, "trans_id": 103}', 'branch-2:{"memo": "a:b:c"}', ':{"x": 1}',
             'no separator', '', ' 2 :{}\r']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    key, value, ok = split_at_first(F.col("line"), ":")
    got = [(r.k, r.v, r.ok) for r in df.select(key.alias("k"), value.alias("v"), ok.alias("ok")).collect()]
    assert got == [("1", '{"atm_id": 1, "trans_id": 103}', True),
                   ("branch-2", '{"memo": "a:b:c"}', True), ("", '{"x": 1}', True),
                   (None, None, False), (None, None, False), (" 2 ", "{}\r", True)]


# -- consumer groups: the lab walkthrough of two partitions

def _walkthrough(spark):
    """Two partitions of ATM messages and a group's commits, made up for the tests."""
    p0 = [100, 200, 201, 103, 104, 105, 106]
    p1 = [101, 102, 202, 203, 204]
    rows = [(0, i, '{"atm_id": %d, "trans_id": %d}' % (t // 100, t), i) for i, t in enumerate(p0)]
    rows += [(1, i, '{"atm_id": %d, "trans_id": %d}' % (t // 100, t), i) for i, t in enumerate(p1)]
    msgs = envelopes(spark, "bank_branch", rows)
    t = BASE
    commits = spark.createDataFrame(
        [("atm-app", "bank_branch", 0, 3, t), ("atm-app", "bank_branch", 0, 6, t + dt.timedelta(1)),
         ("atm-app", "bank_branch", 1, 4, t + dt.timedelta(1)),
         ("atm-app", "bank_branch", 1, 4, t + dt.timedelta(1))],
        "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp")
    return msgs, commits


def _trans_ids(df):
    return sorted(int(r.value.split("trans_id\": ")[1].rstrip("}")) for r in
                  df.select(F.col("value").cast("string").alias("value")).collect())


def test_lag_unconsumed_and_replays(spark):
    msgs, commits = _walkthrough(spark)
    parts = ops.group_partitions(commits, msgs)
    lag = {r.partition: (r.current_offset, r.log_end_offset, r.lag)
           for r in ops.consumer_lag(parts).collect()}
    assert lag == {0: (6, 7, 1), 1: (4, 5, 1)}
    assert _trans_ids(ops.messages_from(msgs, ops.current_positions(parts))) == [106, 204]
    assert len(ops.messages_from(msgs, ops.earliest_positions(parts)).collect()) == 12
    at_end = commits.withColumn("committed_offset", F.col("committed_offset") + 1)
    end_parts = ops.group_partitions(at_end, msgs)
    shifted = ops.messages_from(msgs, ops.shifted_positions(end_parts, -2))
    assert _trans_ids(shifted) == [105, 106, 203, 204]


def test_unpositioned_partition_reads_from_start(spark):
    msgs, commits = _walkthrough(spark)
    only_p0 = commits.where(F.col("partition") == 0)
    parts = ops.group_partitions(only_p0, msgs)
    summary = ops.lag_summary(ops.consumer_lag(parts)).first()
    assert (summary.partitions, summary.unpositioned, summary.total_lag, summary.max_lag) == (2, 1, 1, 1)
    assert _trans_ids(ops.messages_from(msgs, ops.current_positions(parts))) == [101, 102, 106, 202, 203, 204]


def test_accepted_keeps_only_good_rows(spark):
    rows = [(0, 0, '{"PULocationID": 1, "tpep_pickup_datetime": 1}', 1), (0, 1, "oops", 1)]
    assert accepted(decode_rides(envelopes(spark, "rides", rows))).count() == 1


def test_absurd_amounts_neither_crash_nor_vanish(spark):
    # amounts made up for the test: far beyond DECIMAL(18,2)
    rides_env = envelopes(spark, "rides", [
        (0, 0, '{"PULocationID": 1, "total_amount": 1e20, "tpep_pickup_datetime": 1704067200000}', 1),
        (0, 1, '{"PULocationID": 1, "total_amount": 2.5, "tpep_pickup_datetime": 1704067200000}', 1)])
    good = accepted(decode_rides(rides_env))
    total = good.groupBy("PULocationID").agg(money_sum("total_amount").alias("s")).first().s
    assert total == 1e20 + 2.5
    green_env = envelopes(spark, "green-trips", [(0, 0, _green().replace("14.305", "1e20"), 1)])
    assert decode_green_ingest(green_env).first().reject_reason == "bad_value"


def test_redelivered_copy_counts_once_and_retry_counts_again(spark):
    from fareflow.functions.timefmt import millis_to_utc_wallclock
    from fareflow.sources.topics import distinct_messages
    # one message, its redelivered envelope, and a producer retry at the next offset (made up)
    body = '{"PULocationID": 7, "total_amount": 10.0, "tpep_pickup_datetime": 1704067200000}'
    env = envelopes(spark, "rides", [(0, 5, body, 1), (0, 5, body, 1), (0, 6, body, 2)])
    good = distinct_messages(accepted(decode_rides(env)).drop("value", "event_timestamp"))
    events = good.withColumn("pickup", millis_to_utc_wallclock(F.col("tpep_pickup_datetime")))
    row = zone_revenue(events, "pickup", HOUR).first()
    assert (row.PULocationID, row.num_trips, row.total_revenue) == (7, 2, 20.0)
