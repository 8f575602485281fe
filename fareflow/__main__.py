"""Command line.

* ``python -m fareflow list`` - job names and purposes
* ``python -m fareflow run JOB DATA_DIR --out PATH`` - run a batch job
* ``python -m fareflow stream JOB SOURCE TABLE CHECKPOINT [--kafka SERVERS] [--once]`` -
  run a live job from a folder of envelope files (or a Kafka topic) into
  a Parquet table, saving positions and state in CHECKPOINT every 10 s
"""

from __future__ import annotations

import argparse
import sys

from fareflow.plans.catalog import JOBS
from fareflow.session import build_session

# Live jobs: runner name in fareflow.live.jobs, topic, table keys (None: append-only).
STREAMS = {
    "hourly_zone_revenue": ("start_hourly_zone_revenue", "rides", ["window_start", "PULocationID"]),
    "five_minute_zone_revenue": ("start_five_minute_zone_revenue", "green-trips",
                                 ["window_start", "PULocationID"]),
    "hourly_zone_tips": ("start_hourly_zone_tips", "green-trips",
                         ["window_start", "window_end", "PULocationID"]),
    "hourly_total_tips": ("start_hourly_total_tips", "green-trips", ["window_start"]),
    "zone_sessions": ("start_zone_sessions", "green-trips",
                      ["window_start", "window_end", "PULocationID"]),
    "global_sessions_by_zone": ("start_stream_wide_sessions", "green-trips",
                                ["window_start", "window_end", "PULocationID"]),
    "ingest_rides": ("start_ingest_rides", "rides", None),
    "ingest_green_trips": ("start_ingest_green_trips", "green-trips", None),
    "ingest_tolls": ("start_ingest_tolls", "toll_stream", None),
}


def _stream(args) -> int:
    from fareflow.sources.topics import envelope_stream, kafka_stream
    from fareflow.live import jobs
    from fareflow.live.sinks import AppendTable, KeyedTable

    runner_name, topic, keys = STREAMS[args.job]
    spark = build_session(args.master)
    if args.kafka:
        source = kafka_stream(spark, args.kafka, topic, starting_offsets="earliest")
    else:
        source = envelope_stream(spark, args.source, max_files_per_trigger=args.max_files)
    sink = KeyedTable(args.table, keys) if keys else AppendTable(args.table)
    options = {"available_now": args.once}
    if args.rejects:
        options["rejects"] = AppendTable(args.rejects)
    if args.kafka:
        options["dedupe"] = False
    query = getattr(jobs, runner_name)(source, sink, args.checkpoint, **options)
    query.awaitTermination()
    for other in spark.streams.active:
        other.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fareflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding the input Parquet tables")
    run.add_argument("--out", required=True, help="write the result as Parquet here")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    stream = sub.add_parser("stream", help="run one live job")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("source", help="folder of envelope Parquet files (ignored with --kafka)")
    stream.add_argument("table", help="output table folder")
    stream.add_argument("checkpoint", help="checkpoint folder (shared storage on a cluster)")
    stream.add_argument("--rejects", help="folder of the table of bad messages")
    stream.add_argument("--kafka", help="Kafka bootstrap servers; read the job's topic from there")
    stream.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    stream.add_argument("--once", action="store_true", help="process what is there, then stop")
    stream.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.command == "stream":
        return _stream(args)

    spark = build_session(args.master)
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
