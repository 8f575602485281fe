"""Consumer-group positions over topic captures.

Inputs are a message table (envelope rows, copies allowed) and a commit log
``(group_id, topic, partition, committed_offset, commit_time)``.  A position is
the next offset a group will read.  All tables derived from the commit log
have one row per group and partition, a size set by the deployment rather
than by the message volume; Spark broadcasts them when their measured size is
under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.ranking import previous_value, running_total

# Offsets of a partition that one task may have to join with group positions.
OFFSETS_PER_RANGE = 100_000
# Microseconds of commits that one task puts in order for a group and partition.
DAY_US = 86_400_000_000


def latest_positions(commits: DataFrame) -> DataFrame:
    """Position per (group, topic, partition): the latest commit, the largest offset on ties."""
    latest = F.max_by(F.col("committed_offset"),
                      F.struct(F.col("commit_time"), F.col("committed_offset")))
    return commits.groupBy("group_id", "topic", "partition").agg(latest.alias("position"))


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Smallest and largest offset per (topic, partition); copies do not change them."""
    return messages.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"),
                                                      F.max("offset").alias("last_offset"))


def group_partitions(commits: DataFrame, messages: DataFrame | None = None,
                     bounds: DataFrame | None = None) -> DataFrame:
    """Every partition of every topic a group has committed to, with its position (or NULL).

    Columns: group_id, topic, partition, first_offset, last_offset, position.
    """
    groups = commits.select("group_id", "topic").distinct()
    bounds = partition_bounds(messages) if bounds is None else bounds
    parts = groups.join(bounds, on="topic", how="inner")
    return parts.join(latest_positions(commits), on=["group_id", "topic", "partition"],
                      how="left")


def consumer_lag(parts: DataFrame) -> DataFrame:
    """Position, log end offset and lag per group and partition (NULL lag without a position)."""
    end = F.col("last_offset") + 1
    return parts.select("group_id", "topic", "partition",
                        F.col("position").alias("current_offset"),
                        end.alias("log_end_offset"),
                        (end - F.col("position")).alias("lag"))


def lag_summary(lag: DataFrame) -> DataFrame:
    """Partitions, unpositioned partitions, total and worst lag per group and topic."""
    return lag.groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.count_if(F.col("current_offset").isNull()).alias("unpositioned"),
        F.sum("lag").alias("total_lag"),
        F.max("lag").alias("max_lag"))


def earliest_positions(parts: DataFrame) -> DataFrame:
    """New positions after rewinding every partition to its log start."""
    return parts.select("group_id", "topic", "partition",
                        F.col("first_offset").alias("new_position"))


def shifted_positions(parts: DataFrame, n: int) -> DataFrame:
    """New positions after moving each position by ``n``, held inside the partition's log.

    A partition without a position starts from its smallest offset.
    """
    current = F.coalesce(F.col("position"), F.col("first_offset"))
    moved = F.least(F.greatest(current + F.lit(n), F.col("first_offset")),
                    F.col("last_offset") + 1)
    return parts.select("group_id", "topic", "partition", moved.alias("new_position"))


def current_positions(parts: DataFrame) -> DataFrame:
    """Where each group resumes: its position, or the log start without one."""
    return parts.select("group_id", "topic", "partition",
                        F.coalesce(F.col("position"), F.col("first_offset"))
                        .alias("new_position"))


def end_positions(parts: DataFrame) -> DataFrame:
    """Where each group stands after reading every partition to its end."""
    return parts.select("group_id", "topic", "partition", (F.col("last_offset") + 1).alias("new_position"))


def count_messages_from(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """``positions`` with ``messages``, the number of distinct messages at or above each position.

    Whole ranges of offsets are counted once for all positions; only the messages of the
    range that holds a position are compared with it.
    """
    part = ["topic", "partition"]
    keyed = messages.select(*part, "offset").distinct().withColumn(
        "_range", F.floor(F.col("offset") / OFFSETS_PER_RANGE))
    asked = positions.withColumn("_from", F.floor(F.col("new_position") / OFFSETS_PER_RANGE))
    whole = keyed.groupBy(*part, "_range").agg(F.count("*").alias("_n"))
    above = asked.join(whole, part).where("_range > _from")
    within = (asked.join(keyed.withColumn("_from", F.col("_range")), [*part, "_from"]).where("offset >= new_position")
              .withColumn("_n", F.lit(1)).select(*above.columns))
    counts = above.unionByName(within).groupBy(*positions.columns).agg(F.sum("_n").alias("messages"))
    return positions.join(counts, positions.columns, "left").fillna(0, ["messages"])


def messages_from(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Per group: the distinct messages of its topic at or above its ``new_position``.

    ``messages`` should be one row per (topic, partition, offset).  Positions are first
    matched with the ranges of offsets in use, so that messages can be joined by range and
    a busy partition is spread over many tasks.
    """
    part = ["topic", "partition"]
    in_range = F.floor(F.col("offset") / OFFSETS_PER_RANGE).alias("_range")
    ranges = messages.select(*part, in_range).distinct()
    wanted = ranges.join(positions, part).where(
        F.col("_range") >= F.floor(F.col("new_position") / OFFSETS_PER_RANGE))
    joined = messages.select("*", in_range).join(wanted, [*part, "_range"])
    return joined.where(F.col("offset") >= F.col("new_position")).drop("new_position", "_range")


def wanted_by_any(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """The ``messages`` that at least one group reads from its ``new_position``, copies included."""
    lowest = positions.groupBy("topic", "partition").agg(F.min("new_position").alias("_lowest"))
    # One row per partition, so the messages stay where they are.
    return (messages.join(F.broadcast(lowest), ["topic", "partition"])
            .where(F.col("offset") >= F.col("_lowest")).drop("_lowest"))


def times_read(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How often each group has read each distinct message, as far as its commits tell.

    A commit above the group's position says that everything in between was read; one below
    only moves the position.  Columns: group_id, topic, partition, offset, times_read.
    """
    part = ["topic", "partition"]
    keys = ["group_id", *part]
    # Commits of one moment count in ascending order: the lowest sets the position, unless it
    # was lower still, and the highest ends the read.
    moments = commits.groupBy(*keys, F.unix_micros("commit_time").alias("at")).agg(
        F.min("committed_offset").alias("low"), F.max("committed_offset").alias("high"))
    reads = (previous_value(moments, keys, "at", "high", "position", chunk=DAY_US)
             .join(partition_bounds(messages), part)
             .withColumn("start", F.least("low", F.coalesce("position", "first_offset")))
             .where(F.col("high") > F.col("start")))
    changes = reads.select(*keys, F.inline(F.array(
        F.struct(F.col("start").alias("offset"), F.lit(1).alias("change")),
        F.struct(F.col("high").alias("offset"), F.lit(-1).alias("change")))), F.lit(False).alias("message"))
    to_read = commits.select("group_id", "topic").distinct().join(
        messages.select(*part, "offset").distinct(), "topic")
    at_offset = changes.unionByName(to_read.select(
        *keys, "offset", F.lit(0).alias("change"), F.lit(True).alias("message"))).groupBy(*keys, "offset").agg(
        F.sum("change").alias("change"), F.max("message").alias("message"))
    return (running_total(at_offset, keys, "offset", "change", "times_read", OFFSETS_PER_RANGE)
            .where("message").select(*keys, "offset", "times_read"))
