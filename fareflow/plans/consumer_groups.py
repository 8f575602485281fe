"""Consumer-group reports and replays over the four topic captures and the commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.timefmt import epoch_aligned_start, instant_to_utc_wallclock
from fareflow.operators import offsets as ops
from fareflow.operators.decoding import accepted, decode_rides
from fareflow.operators.projections import pass_through_projection
from fareflow.session import checkpoint_root, new_run_folder
from fareflow.sources.commits import CommitLog
from fareflow.sources.files import read_table
from fareflow.sources.topics import distinct_messages, read_all_captures, read_capture

COMMITS = "offset_commits"
PASSTHROUGH_GROUP = "rides-passthrough"
RIDES_TOPIC = "rides"
RIDES = "ride_messages"
DEFAULT_SHIFT = -2


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMMITS)


def _parts(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds_src = read_all_captures(spark, data_dir, ["topic", "partition", "offset"])
    return ops.group_partitions(_commits(spark, data_dir), bounds_src)


def _commit_log(spark: SparkSession, data_dir: str) -> CommitLog:
    """The groups' commits, with a new folder for what this run records."""
    return CommitLog(_commits(spark, data_dir), new_run_folder(checkpoint_root(spark), "offset_commits"))


def _reset(spark: SparkSession, data_dir: str, positions: DataFrame) -> DataFrame:
    """Record ``positions`` as commits and return where the groups resume by the log."""
    log = _commit_log(spark, data_dir)
    log.record(positions)
    return ops.latest_positions(log.read()).withColumnRenamed("position", "new_position")


def _text_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    env = read_all_captures(spark, data_dir, ["topic", "partition", "offset", "value"])
    return env.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


def _replay(spark: SparkSession, data_dir: str, positions: DataFrame,
            filter_first: bool) -> DataFrame:
    """Messages each group reads from ``positions``, one row per group and message.

    Messages are deduplicated once and then fanned out to the groups.  With
    ``filter_first`` those that no group will read are dropped before, so that
    they do not move through the dedupe shuffle (right when positions are near
    the log end, useless when every group reads everything).
    """
    env = _text_envelopes(spark, data_dir)
    if filter_first:
        env = ops.wanted_by_any(env, positions)
    return ops.messages_from(distinct_messages(env), positions).select("group_id", "topic", "partition", "offset", "value")


def unconsumed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every group, the messages of its topic at or above its committed positions."""
    return _replay(spark, data_dir, ops.current_positions(_parts(spark, data_dir)),
                   filter_first=True)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, log end offset and lag per group and partition of its topic."""
    return ops.consumer_lag(_parts(spark, data_dir))


def group_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and worst lag per group across the partitions of its topic."""
    return ops.lag_summary(consumer_lag(spark, data_dir))


def earliest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positions recorded when every group is rewound to the log start."""
    return ops.earliest_positions(_parts(spark, data_dir))


def replay_from_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of each group's topic, as read again after rewinding to the log start."""
    return _replay(spark, data_dir, _reset(spark, data_dir, earliest_positions(spark, data_dir)),
                   filter_first=False)


def shifted_positions(spark: SparkSession, data_dir: str, n: int = DEFAULT_SHIFT) -> DataFrame:
    """The positions recorded when every group is moved by ``n`` offsets."""
    return ops.shifted_positions(_parts(spark, data_dir), n)


def replay_shifted(spark: SparkSession, data_dir: str, n: int = DEFAULT_SHIFT) -> DataFrame:
    """Messages each group reads after moving its positions by ``n`` (default -2)."""
    return _replay(spark, data_dir, _reset(spark, data_dir, shifted_positions(spark, data_dir, n)),
                   filter_first=True)


def reset_and_resume(spark: SparkSession, data_dir: str, n: int = DEFAULT_SHIFT) -> DataFrame:
    """What each group reads in four runs: as it stands, rewound, shifted by ``n``, and again.

    Resets and the end of every run go to the commit log, and each run starts where the log
    then says.
    """
    keys = read_all_captures(spark, data_dir, ["topic", "partition", "offset"])
    bounds = ops.partition_bounds(keys)
    log, runs = _commit_log(spark, data_dir), []

    def parts() -> DataFrame:
        return ops.group_partitions(log.read(), bounds=bounds)

    for run, reset in enumerate((None, ops.earliest_positions, lambda known: ops.shifted_positions(known, n), None), 1):
        if reset is not None:
            log.record(reset(parts()))
        # A position outside the log is moved to its nearer end.
        runs.append(ops.shifted_positions(parts(), 0).withColumn("run", F.lit(run)))
        log.record(ops.end_positions(parts()))
    started = runs[0].unionByName(runs[1]).unionByName(runs[2]).unionByName(runs[3])
    return (ops.count_messages_from(keys, started).join(bounds, ["topic", "partition"])
            .select("group_id", "topic", "partition", "run", F.col("new_position").alias("from_offset"),
                    (F.col("last_offset") + 1).alias("to_offset"), "messages"))


def ingest_unconsumed_rides(spark: SparkSession, data_dir: str,
                            group_id: str = PASSTHROUGH_GROUP) -> DataFrame:
    """Ride ingestion resumed from ``group_id``'s committed positions: unread messages only."""
    commits = _commits(spark, data_dir).where((F.col("group_id") == group_id)
                                              & (F.col("topic") == RIDES_TOPIC))
    env = read_capture(spark, data_dir, RIDES, ["topic", "partition", "offset", "value"])
    parts = ops.group_partitions(commits, env.select("topic", "partition", "offset"))
    fresh = ops.messages_from(env, ops.current_positions(parts)).drop("group_id")
    good = distinct_messages(accepted(decode_rides(fresh)).drop("value"))
    return pass_through_projection(good)


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, log end and lag per group and partition at the end of every hour with messages."""
    def hour_end(time: str) -> F.Column:
        return epoch_aligned_start(instant_to_utc_wallclock(time), 3600) + F.expr("INTERVAL 1 HOUR")

    part = ["topic", "partition"]
    received = read_all_captures(spark, data_dir, [*part, "offset", "timestamp"])
    so_far = Window.partitionBy(*part).orderBy("hour_end")
    ends = (received.groupBy(*part, hour_end("timestamp").alias("hour_end")).agg(F.max("offset").alias("last"))
            .select(*part, "hour_end", (F.max("last").over(so_far) + 1).alias("log_end_offset")))
    commits = _commits(spark, data_dir)
    committed = commits.groupBy("group_id", *part, hour_end("commit_time").alias("hour_end")).agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("position"))
    hours = commits.select("group_id", "topic").distinct().join(ends, "topic")
    keys = ["group_id", *part, "hour_end"]
    latest = Window.partitionBy("group_id", *part).orderBy("hour_end")
    return (hours.join(committed, keys, "full")
            .withColumn("current_offset", F.last("position", ignorenulls=True).over(latest))
            .where("log_end_offset is not null")
            .select(*keys, "current_offset", "log_end_offset",
                    F.expr("if(current_offset is null, null, greatest(log_end_offset - current_offset, 0))")
                    .alias("lag")))


def messages_read_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per group and partition by how often the group has read them, never included."""
    keys = read_all_captures(spark, data_dir, ["topic", "partition", "offset"])
    return (ops.times_read(_commits(spark, data_dir), keys)
            .groupBy("group_id", "topic", "partition", "times_read").agg(F.count(F.lit(1)).alias("messages")))
