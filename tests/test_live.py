"""Live jobs over file streams of envelope rows: equal to batch, resumable, idempotent."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fareflow.plans import rides
from fareflow.sources.topics import envelope_stream, read_capture
from fareflow.live import jobs
from fareflow.live.sessions import SessionTable
from fareflow.live.sinks import AppendTable, KeyedTable
from oracle_compare import _norm


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def _stage_batches(spark, data_dir, table, folder, pieces=3):
    """Write the capture as ``pieces`` files in arrival order; return their paths."""
    env = read_capture(spark, data_dir, table)
    bounds = env.approxQuantile("offset", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None] + bounds + [None]
    paths = []
    for i in range(pieces):
        part = env
        if edges[i] is not None:
            part = part.where(F.col("offset") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("offset") < edges[i + 1])
        path = os.path.join(folder, f"piece-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, source):
    """Move the Parquet files of ``paths`` into the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.replace(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))


def test_hourly_revenue_stream_equals_batch_after_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    pieces = _stage_batches(spark, data_dir, "ride_messages", os.path.join(scratch, "stage"))
    source = os.path.join(scratch, "source")
    sink = KeyedTable(os.path.join(scratch, "table"), ["window_start", "PULocationID"])
    checkpoint = os.path.join(scratch, "checkpoint")

    _feed(pieces[:2], source)
    q = jobs.start_hourly_zone_revenue(envelope_stream(spark, source, max_files_per_trigger=1),
                                       sink, checkpoint, available_now=True)
    q.awaitTermination()
    first_batches = q.lastProgress["batchId"]

    _feed(pieces[2:], source)
    q = jobs.start_hourly_zone_revenue(envelope_stream(spark, source, max_files_per_trigger=1),
                                       sink, checkpoint, available_now=True)
    q.awaitTermination()
    assert q.lastProgress["batchId"] > first_batches

    want = _rows(rides.hourly_zone_revenue(spark, data_dir))
    assert _rows(sink.read(spark)) == want


def test_redelivered_batch_replaces_itself(spark, scratch):
    sink = KeyedTable(os.path.join(scratch, "table"), ["k"])
    sink.write_batch(spark.createDataFrame([(1, 10), (2, 20)], "k int, total int"), 0)
    sink.write_batch(spark.createDataFrame([(1, 15)], "k int, total int"), 1)
    sink.write_batch(spark.createDataFrame([(1, 15)], "k int, total int"), 1)
    assert sorted(tuple(r) for r in sink.read(spark).collect()) == [(1, 15), (2, 20)]

    log = AppendTable(os.path.join(scratch, "log"))
    batch = spark.createDataFrame([(1,), (2,)], "x int")
    log.write_batch(batch, 0)
    log.write_batch(batch, 0)
    assert log.read(spark).count() == 2


def test_ingest_stream_equals_batch(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    pieces = _stage_batches(spark, data_dir, "ride_messages", os.path.join(scratch, "stage"))
    source = os.path.join(scratch, "source")
    _feed(pieces, source)
    table = AppendTable(os.path.join(scratch, "processed_events"))
    rejects = AppendTable(os.path.join(scratch, "rejects"))
    q = jobs.start_ingest_rides(envelope_stream(spark, source, max_files_per_trigger=1), table,
                                os.path.join(scratch, "checkpoint"), rejects=rejects,
                                available_now=True)
    q.awaitTermination()
    assert _rows(table.read(spark)) == _rows(rides.ingest_rides(spark, data_dir))
    batch_rejects = rides.ingest_rides_with_rejects(spark, data_dir).where("reject_reason IS NOT NULL")
    assert rejects.read(spark).count() == batch_rejects.count()


def _green_body(seconds, zone):
    """A green trip message body at ``seconds`` after 2024-01-01, made up for the tests."""
    t = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)
    return ('{"lpep_pickup_datetime": "%s", "PULocationID": %d, "tip_amount": 1.0, '
            '"total_amount": 2.0}' % (t.strftime("%Y-%m-%d %H:%M:%S"), zone))


def test_zone_sessions_stream_closes_on_watermark(spark, scratch):
    from conftest import envelopes
    source = os.path.join(scratch, "source")
    batches = [[(0, 1)], [(400, 2)], [(401, 2)], [(200, 1)], [(10, 1)], [(9000, 9)]]
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for seconds, zone in batch:
            rows.append((0, offset, _green_body(seconds, zone), offset))
            offset += 1
        envelopes(spark, "green-trips", rows).coalesce(1).write.parquet(
            os.path.join(scratch, f"b{i}"))
        _feed([os.path.join(scratch, f"b{i}")], source)
    sink = KeyedTable(os.path.join(scratch, "sessions"), ["window_start", "window_end", "PULocationID"])
    q = jobs.start_zone_sessions(envelope_stream(spark, source, max_files_per_trigger=1), sink,
                                 os.path.join(scratch, "checkpoint"), available_now=True)
    q.awaitTermination()
    base = dt.datetime(2024, 1, 1)
    got = sorted((int((r.window_start - base).total_seconds()), int((r.window_end - base).total_seconds()),
                  r.PULocationID, r.num_trips) for r in sink.read(spark).collect())
    assert (0, 300, 1, 1) in got and (200, 500, 1, 1) in got and (400, 701, 2, 2) in got
    assert all(r[2] != 9 for r in got)


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_keyed_table_replaces_totals(spark):
    from fareflow.live.sinks import JdbcKeyedTable, replace_table
    url = "jdbc:derby:memory:fareflow_keyed;create=true"
    empty = spark.createDataFrame([], "window_start timestamp_ntz, PULocationID int, num_trips bigint, "
                                      "total_revenue double")
    replace_table(spark, empty, url, "processed_events_aggregated",
                  {"window_start": "TIMESTAMP", "PULocationID": "INT", "num_trips": "BIGINT",
                   "total_revenue": "DOUBLE"}, keys=["window_start", "PULocationID"], properties=DERBY)
    sink = JdbcKeyedTable(spark, url, "processed_events_aggregated", ["window_start", "PULocationID"],
                          properties=DERBY)
    t0 = dt.datetime(2024, 1, 1)
    b0 = spark.createDataFrame([(t0, 1, 2, 10.0), (t0, 2, 1, 5.0), (t0, None, 1, 1.0)], empty.schema)
    b1 = spark.createDataFrame([(t0, 1, 3, 12.5), (t0, None, 2, 4.0)], empty.schema)
    sink.write_batch(b0, 0)
    sink.write_batch(b1, 1)
    sink.write_batch(b1, 1)
    got = sorted((r.PULocationID or 0, r.num_trips, r.total_revenue) for r in sink.read(spark).collect())
    assert got == [(0, 2, 4.0), (1, 3, 12.5), (2, 1, 5.0)]


def test_jdbc_append_table_is_exactly_once(spark, data_root, scratch):
    from fareflow.live.sinks import JdbcAppendTable, replace_table
    data_dir = os.path.join(data_root, "sf0.001")
    url = "jdbc:derby:memory:fareflow_append;create=true"
    rows = rides.ingest_rides(spark, data_dir)
    replace_table(spark, rows.limit(0), url, "processed_events",
                  {"PULocationID": "INT", "DOLocationID": "INT", "trip_distance": "DOUBLE",
                   "total_amount": "DOUBLE", "pickup_datetime": "TIMESTAMP"}, properties=DERBY)
    sink = JdbcAppendTable(spark, url, "processed_events", "ingest_rides_test", properties=DERBY)
    pieces = _stage_batches(spark, data_dir, "ride_messages", os.path.join(scratch, "stage"))
    source = os.path.join(scratch, "source")
    _feed(pieces, source)
    q = jobs.start_ingest_rides(envelope_stream(spark, source, max_files_per_trigger=1), sink,
                                os.path.join(scratch, "checkpoint"), available_now=True)
    q.awaitTermination()
    # a redelivered micro-batch: its id is already recorded, so nothing is added
    sink.write_batch(rows.limit(5), q.lastProgress["batchId"])
    assert _rows(sink.read(spark)) == _rows(rows)


def test_publish_then_ingest_gives_back_the_file(spark, data_root, scratch):
    from fareflow.operators.decoding import accepted, decode_rides_strict
    from fareflow.sources.publish import append_to_topic_table
    data_dir = os.path.join(data_root, "sf0.001")
    bodies = rides.publish_rides(spark, data_dir)
    path = os.path.join(scratch, "rides_topic")
    env, sent = append_to_topic_table(spark, bodies, path, "rides", num_partitions=3)
    assert env.count() == bodies.count() == sent
    assert env.select("partition", "offset").distinct().count() == env.count()
    back = accepted(decode_rides_strict(env)).select(
        "PULocationID", "DOLocationID", "trip_distance", "total_amount", "tpep_pickup_datetime")
    assert _rows(back) == _rows(rides.ride_projection(spark, data_dir))
    again, _ = append_to_topic_table(spark, bodies.limit(4), path, "rides", num_partitions=3)
    ends = {r.partition: r.m for r in env.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    fresh = again.where(F.col("offset") > F.lit(-1)).groupBy("partition").agg(F.max("offset").alias("m"))
    assert all(r.m >= ends.get(r.partition, -1) for r in fresh.collect())
    assert again.count() == bodies.count() + 4


def _write_green_batches(spark, scratch, batches, source):
    from conftest import envelopes
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for seconds, zone in batch:
            rows.append((0, offset, _green_body(seconds, zone), offset))
            offset += 1
        folder = os.path.join(scratch, f"b{i}")
        envelopes(spark, "green-trips", rows).coalesce(1).write.parquet(folder)
        _feed([folder], source)


def test_tips_stream_counts_late_rows_only_while_their_window_is_open(spark, scratch):
    # 20 is behind the watermark but its window is open; 30 comes in the batch
    # right after the one that moves the watermark past 300 and still counts;
    # 40 comes later and is dropped.  Every tip is 1.0, so the total is a count.
    source = os.path.join(scratch, "source")
    batches = [[(10, 1), (200, 1)], [(210, 1)], [(20, 1)], [(306, 1)], [(30, 1)], [(40, 1)],
               [(320, 1)]]
    _write_green_batches(spark, scratch, batches, source)
    sink = KeyedTable(os.path.join(scratch, "tips"), ["window_start", "window_end", "PULocationID"])
    q = jobs.start_zone_tips(envelope_stream(spark, source, max_files_per_trigger=1), sink,
                             os.path.join(scratch, "checkpoint"), "5 minutes", available_now=True)
    q.awaitTermination()
    base = dt.datetime(2024, 1, 1)
    got = [(int((r.window_start - base).total_seconds()), int((r.window_end - base).total_seconds()),
            r.total_tip) for r in sink.read(spark).collect()]
    assert got == [(0, 300, 5.0)]


def test_stream_wide_sessions_stream(spark, scratch):
    source = os.path.join(scratch, "source")
    batches = [[(0, 1), (240, 2)], [(480, 1), (780, 2)], [(1081, 1)], [(9000, 9)]]
    _write_green_batches(spark, scratch, batches, source)
    sink = KeyedTable(os.path.join(scratch, "sessions"), ["window_start", "window_end", "PULocationID"])
    q = jobs.start_stream_wide_sessions(envelope_stream(spark, source, max_files_per_trigger=1), sink,
                                        os.path.join(scratch, "checkpoint"), available_now=True)
    q.awaitTermination()
    base = dt.datetime(2024, 1, 1)
    got = sorted((int((r.window_start - base).total_seconds()), int((r.window_end - base).total_seconds()),
                  r.PULocationID, r.num_trips) for r in sink.read(spark).collect())
    assert got == [(0, 1080, 1, 2), (0, 1080, 2, 2), (1081, 1381, 1, 1)]


def test_a_session_that_stays_open_takes_no_more_room_with_time(spark, scratch):
    sessions, held = SessionTable(os.path.join(scratch, "sessions")), []
    base, hours = dt.datetime(2024, 1, 1), 7
    for hour in range(hours):
        # Two zones take turns, 200 s apart; the events are made up.
        rows = [(base + dt.timedelta(hours=hour, seconds=200 * n), n % 2, 1.5) for n in range(18)]
        sessions.write_batch(spark.createDataFrame(
            rows, "event_timestamp timestamp_ntz, PULocationID int, total_amount double"), hour + 1)
        held.append(sessions.table.read_batch(spark, hour + 1).count())
    assert held[3] == held[-1]
    late = [(base + dt.timedelta(days=1), 9, 1.0)]
    for batch in (late, []):
        hours += 1
        sessions.write_batch(spark.createDataFrame(
            batch, "event_timestamp timestamp_ntz, PULocationID int, total_amount double"), hours)
    end = base + dt.timedelta(hours=6, seconds=200 * 17 + 300)
    assert _rows(sessions.read(spark)) == _rows(spark.createDataFrame(
        [(9, base, end, 0, 63, 94.5), (9, base, end, 1, 63, 94.5)],
        "batch_id int, window_start timestamp_ntz, window_end timestamp_ntz, PULocationID int, num_trips bigint, "
        "total_revenue double"))


def test_replay_rebuilds_without_double_counting(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    pieces = _stage_batches(spark, data_dir, "ride_messages", os.path.join(scratch, "stage"))
    source = os.path.join(scratch, "source")
    _feed(pieces, source)
    sink = KeyedTable(os.path.join(scratch, "table"), ["window_start", "PULocationID"])
    q = jobs.start_hourly_zone_revenue(envelope_stream(spark, source, max_files_per_trigger=1),
                                       sink, os.path.join(scratch, "checkpoint-1"), available_now=True)
    q.awaitTermination()
    q = jobs.replay_hourly_revenue(spark, envelope_stream(spark, source), sink,
                                   os.path.join(scratch, "checkpoint-2"), available_now=True)
    q.awaitTermination()
    assert _rows(sink.read(spark)) == _rows(rides.hourly_zone_revenue(spark, data_dir))


def test_ingestion_resumes_from_committed_positions(spark, data_root, scratch):
    from fareflow.operators import offsets as ops
    from fareflow.plans import consumer_groups
    from fareflow.sources.files import read_table
    data_dir = os.path.join(data_root, "sf0.001")
    commits = read_table(spark, data_dir, "offset_commits").where(
        (F.col("group_id") == "rides-passthrough") & (F.col("topic") == "rides"))
    env = read_capture(spark, data_dir, "ride_messages")
    positions = ops.current_positions(ops.group_partitions(commits, env)).drop("group_id")
    pieces = _stage_batches(spark, data_dir, "ride_messages", os.path.join(scratch, "stage"))
    source = os.path.join(scratch, "source")
    _feed(pieces, source)
    table = AppendTable(os.path.join(scratch, "processed_events"))
    log = AppendTable(os.path.join(scratch, "commits"))
    q = jobs.start_ingest_rides_from_positions(
        envelope_stream(spark, source, max_files_per_trigger=1), positions, table,
        os.path.join(scratch, "checkpoint"), commits=log, group_id="rides-passthrough",
        available_now=True)
    q.awaitTermination()
    assert _rows(table.read(spark)) == _rows(consumer_groups.ingest_unconsumed_rides(spark, data_dir))
    latest = ops.latest_positions(log.read(spark)).collect()
    ends = {r.partition: r.m + 1 for r in env.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    assert {r.partition: r.position for r in latest} == {p: ends[p] for p in {r.partition for r in latest}}


def test_publishing_to_topics(spark, data_root, scratch):
    from fareflow.plans import bank, green, publishing
    data_dir = os.path.join(data_root, "sf0.001")
    sent = publishing.publish_green_trips_to_topic(spark, data_dir, os.path.join(scratch, "green"),
                                                  os.path.join(scratch, "green_rejects"))
    assert sent == green.publish_green_trips(spark, data_dir).count()
    back = publishing.atm_round_trip_to_topic(spark, data_dir, os.path.join(scratch, "bank"),
                                             os.path.join(scratch, "bank_rejects"))
    parsed = back.select(F.get_json_object("text", "$.atm_id").cast("int").alias("atm_id"),
                         F.get_json_object("text", "$.trans_id").cast("long").alias("trans_id"))
    want = bank.assign_transaction_ids(spark, data_dir).select("atm_id", "trans_id")
    assert _rows(parsed) == _rows(want)
    per_key = back.groupBy("key").agg(F.countDistinct("partition").alias("n")).collect()
    assert all(r.n == 1 for r in per_key)
    rejects = spark.read.parquet(os.path.join(scratch, "bank_rejects"))
    assert rejects.count() == bank.atm_request_rejects(spark, data_dir).count()


def test_command_line_stream_and_run(spark, data_root, scratch, capsys):
    from fareflow.__main__ import main
    data_dir = os.path.join(data_root, "sf0.001")
    pieces = _stage_batches(spark, data_dir, "ride_messages", os.path.join(scratch, "stage"))
    source = os.path.join(scratch, "source")
    _feed(pieces, source)
    table = os.path.join(scratch, "table")
    assert main(["stream", "hourly_zone_revenue", source, table, os.path.join(scratch, "cp"),
                 "--once", "--max-files", "1"]) == 0
    got = KeyedTable(table, ["window_start", "PULocationID"]).read(spark)
    assert _rows(got) == _rows(rides.hourly_zone_revenue(spark, data_dir))
    assert main(["list"]) == 0
    assert "hourly_zone_revenue" in capsys.readouterr().out


def test_window_closes_only_when_the_watermark_reaches_its_end(spark, scratch):
    base = dt.datetime(2024, 1, 1)
    for times, want in (([10, 304], []), ([10, 305], [(0, 300, 1.0)])):
        run = os.path.join(scratch, f"run-{times[-1]}")
        source = os.path.join(run, "source")
        _write_green_batches(spark, run, [[(times[0], 1)], [(times[1], 1)]], source)
        sink = KeyedTable(os.path.join(run, "tips"), ["window_start", "window_end", "PULocationID"])
        q = jobs.start_zone_tips(envelope_stream(spark, source, max_files_per_trigger=1), sink,
                                 os.path.join(run, "checkpoint"), "5 minutes", available_now=True)
        q.awaitTermination()
        rows = sink.read(spark).collect() if os.path.exists(sink.path) else []
        got = [(int((r.window_start - base).total_seconds()),
                int((r.window_end - base).total_seconds()), r.total_tip) for r in rows]
        assert got == want


def test_windowed_streams_count_copies_once_and_quarantine_bad_messages(spark, data_root, scratch):
    from fareflow.operators.decoding import rejected
    from fareflow.plans import green
    data_dir = os.path.join(data_root, "sf0.001")
    source = os.path.join(scratch, "source")
    staged = os.path.join(scratch, "stage")
    read_capture(spark, data_dir, "green_trip_messages").coalesce(1).write.parquet(staged)
    _feed([staged], source)
    keys = ["window_start", "window_end", "PULocationID"]
    for start, job in ((jobs.start_hourly_zone_tips, green.hourly_zone_tips),
                       (jobs.start_zone_sessions, green.zone_sessions)):
        run = os.path.join(scratch, job.__name__)
        sink, bad = KeyedTable(os.path.join(run, "table"), keys), AppendTable(os.path.join(run, "bad"))
        start(envelope_stream(spark, source), sink, os.path.join(run, "checkpoint"), available_now=True, rejects=bad)
        for query in spark.streams.active:
            query.awaitTermination()
        want = job(spark, data_dir)
        assert _rows(sink.read(spark).select(*want.columns)) == _rows(want)
        columns = ["partition", "offset", "reject_reason"]
        assert _rows(bad.read(spark).select(*columns)) == _rows(
            rejected(green.window_events_with_rejects(spark, data_dir)).select(*columns))


def test_console_prints_every_message(spark, scratch, capsys):
    source = os.path.join(scratch, "source")
    _write_green_batches(spark, scratch, [[(second, 1) for second in range(30)]], source)
    query = jobs.start_console_tail(envelope_stream(spark, source))
    query.processAllAvailable()
    query.stop()
    assert capsys.readouterr().out.count("lpep_pickup_datetime") == 30


def test_a_rebuild_replaces_the_keyed_table_and_the_regular_job_goes_on(spark, scratch):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "k int, v int")

    table = KeyedTable(os.path.join(scratch, "table"), ["k"])
    table.write_batch(rows((1, 1), (2, 1), (None, 1)), 0)
    table.write_batch(rows((2, 2)), 7)
    rebuilt = table.next_run(spark)
    rebuilt.write_batch(rows((2, 3), (None, 3)), 0)
    assert _rows(table.read(spark)) == _rows(rows((2, 3), (None, 3)))
    table.write_batch(rows((2, 4), (5, 4)), 8)
    current = _rows(rows((2, 4), (5, 4), (None, 3)))
    assert _rows(table.read(spark)) == current
    table.compact(spark)
    assert _rows(table.read(spark)) == current
