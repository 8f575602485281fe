"""Operators against brute-force Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import envelopes
from fareflow.operators.decoding import decode_rides_strict
from fareflow.operators.projections import encode_ride
from fareflow.operators.ranking import (number_in_order, previous_value, rank_by_value,
                                        running_max_before)
from fareflow.operators.sessions import stream_wide_sessions, zone_sessions

SETTINGS = settings(max_examples=8, deadline=None)
NTZ0 = dt.datetime(2024, 1, 1)

keyed_rows = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(-5, 5)),
                      min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(keyed_rows, st.integers(1, 7))
def test_number_in_order_matches_row_number(spark, rows, chunk):
    df = spark.createDataFrame(rows, "g int, o bigint, v int")
    got = {(r.g, r.o): r.n for r in number_in_order(df, ["o"], "n", start=3, chunk=chunk,
                                                     group_cols=["g"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, o in enumerate(sorted(r[1] for r in rows if r[0] == g)):
            want[(g, o)] = i + 3
    assert got == want


@SETTINGS
@given(keyed_rows, st.integers(1, 7))
def test_previous_value_and_running_max(spark, rows, chunk):
    df = spark.createDataFrame(rows, "g int, o bigint, v int")
    prev = {(r.g, r.o): r.p for r in previous_value(df, ["g"], "o", "v", "p", chunk).collect()}
    top = {(r.g, r.o): r.m for r in running_max_before(df, ["g"], "o", "v", "m", chunk).collect()}
    for g, o, _ in rows:
        earlier = sorted((r for r in rows if r[0] == g and r[1] < o), key=lambda r: r[1])
        assert prev[(g, o)] == (earlier[-1][2] if earlier else None)
        assert top[(g, o)] == (max(r[2] for r in earlier) if earlier else None)


@SETTINGS
@given(st.lists(st.integers(0, 9), min_size=1, max_size=30))
def test_rank_by_value_is_sql_rank(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.rank for r in rank_by_value(df, "v").collect()}
    for i, v in enumerate(values):
        assert got[i] == 1 + sum(1 for w in values if w > v)


def _brute_sessions(events, per_zone):
    out = {}
    groups = {}
    for t, z, a in events:
        groups.setdefault(z if per_zone else 0, []).append((t, z, a))
    for rows in groups.values():
        rows.sort(key=lambda r: r[0])
        runs, cur = [], [rows[0]]
        for r in rows[1:]:
            if r[0] - cur[-1][0] <= 300:
                cur.append(r)
            else:
                runs.append(cur)
                cur = [r]
        runs.append(cur)
        for run in runs:
            start, end = run[0][0], run[-1][0] + 300
            for t, z, a in run:
                key = (start, end, z)
                n, s = out.get(key, (0, 0))
                out[key] = (n + 1, s + a)
    return out


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3000), st.sampled_from([1, 2, 3]), st.integers(-50, 500)),
                min_size=1, max_size=40))
def test_sessions_match_brute_force(spark, events):
    df = spark.createDataFrame([(NTZ0 + dt.timedelta(seconds=t), z, a / 100) for t, z, a in events],
                               "t timestamp_ntz, PULocationID int, total_amount double")
    for per_zone, fn in ((False, stream_wide_sessions), (True, zone_sessions)):
        got = {(int((r.window_start - NTZ0).total_seconds()), int((r.window_end - NTZ0).total_seconds()),
                r.PULocationID): (r.num_trips, round(r.total_revenue * 100))
               for r in fn(df, "t", closed_only=False).collect()}
        assert got == _brute_sessions(events, per_zone)


ride_values = st.tuples(st.one_of(st.none(), st.integers(1, 265)), st.one_of(st.none(), st.integers(1, 265)),
                        st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)),
                        st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)),
                        st.integers(-10**12, 4 * 10**12))


@SETTINGS
@given(st.lists(ride_values, min_size=1, max_size=20))
def test_encoded_rides_decode_strictly_to_the_same_values(spark, rows):
    df = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, trip_distance double, "
                                     "total_amount double, tpep_pickup_datetime bigint")
    bodies = [r.value for r in encode_ride(df).collect()]
    for body, row in zip(bodies, rows):
        assert list(json.loads(body)) == ["PULocationID", "DOLocationID", "trip_distance",
                                          "total_amount", "tpep_pickup_datetime"]
    env = envelopes(spark, "rides", [(0, i, b, 0) for i, b in enumerate(bodies)])
    back = {r.offset: r for r in decode_rides_strict(env).collect()}
    for i, row in enumerate(rows):
        r = back[i]
        assert r.reject_reason is None
        assert (r.PULocationID, r.DOLocationID, r.trip_distance, r.total_amount,
                r.tpep_pickup_datetime) == row
