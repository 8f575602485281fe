"""Publishing message bodies to a topic.

``append_to_topic_table`` appends envelope rows to a topic kept as a Parquet
table in the capture layout (what a reader of the topic receives), assigning
partitions and offsets the way a broker would: a keyed message goes to the
partition of its key, offsets continue from each partition's current end and
increase in publication order.  ``publish_to_kafka`` writes to a real topic.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fareflow.operators.ranking import number_in_order

log = logging.getLogger(__name__)

# Equal messages that one task numbers.
EQUAL_MESSAGES = 1_000_000


def _end_offsets(spark: SparkSession, path: str, topic: str) -> DataFrame | None:
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        return None
    return existing.where(F.col("topic") == topic).groupBy("partition") \
                   .agg((F.max("offset") + 1).alias("_end"))


def place_keyed_messages(lines: DataFrame, earlier: DataFrame, num_partitions: int) -> DataFrame:
    """``lines`` (topic, seq, key as text) with the partition and offset each is appended at.

    A key stays in the partition of its last message in ``earlier`` (topic, partition,
    offset, key); a new key goes to one by its hash, of ``num_partitions`` or as many as the
    topic has.  Offsets follow the end of each partition, in ``seq`` order.
    """
    homes = earlier.where(F.col("key").isNotNull()).groupBy("topic", F.col("key").cast("string").alias("key")).agg(
        F.max("partition").alias("_home"))
    ends = earlier.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    counts = ends.groupBy("topic").agg((F.max("partition") + 1).alias("_partitions"))
    spread = F.pmod(F.xxhash64("key"), F.greatest(F.col("_partitions"), F.lit(num_partitions))).cast("int")
    placed = (lines.join(homes, ["topic", "key"], "left").join(counts, "topic", "left")
              .withColumn("partition", F.coalesce("_home", spread)).drop("_home", "_partitions"))
    numbered = number_in_order(placed, ["seq"], "_n", start=0, group_cols=["topic", "partition"])
    return numbered.join(ends, ["topic", "partition"], "left").withColumn(
        "offset", F.coalesce("_end", F.lit(0)) + F.col("_n")).drop("_end", "_n")


class Published(NamedTuple):
    """The topic's envelope rows after a publish, and how many messages were sent."""

    topic_rows: DataFrame
    sent: int


def append_to_topic_table(spark: SparkSession, messages: DataFrame, path: str, topic: str,
                          num_partitions: int, order_col: str | None = None,
                          key_col: str | None = None) -> Published:
    """Append ``messages`` (a ``value`` column, optionally a key) to the topic table at ``path``.

    ``order_col`` is a unique integer giving publication order (a sequence
    number); without one, the order of the input rows is used.  Returns the
    topic's envelope rows and the number of messages sent.
    """
    df = messages
    if order_col is None:
        order_col = "_publish_order"
        df = df.withColumn(order_col, F.monotonically_increasing_id())
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    df = df.withColumn("_key", key)
    spread = F.col("_key") if key_col else F.col(order_col)
    df = df.withColumn("partition", F.pmod(F.xxhash64(spread), F.lit(num_partitions)).cast("int"))
    df = number_in_order(df, [order_col], "_n", start=0, group_cols=["partition"])
    ends = _end_offsets(spark, path, topic)
    if ends is not None:
        df = df.join(ends, "partition", "left")
    else:
        df = df.withColumn("_end", F.lit(None).cast("bigint"))
    out = df.select(F.col("_key").alias("key"), F.col("value").cast("binary").alias("value"),
                    F.lit(topic).alias("topic"), "partition",
                    (F.coalesce(F.col("_end"), F.lit(0)) + F.col("_n")).alias("offset"),
                    F.current_timestamp().alias("timestamp"))
    # The count of messages sent is gathered while writing, not by a second job.
    sent = Observation(f"published_{topic}")
    out.observe(sent, F.count(F.lit(1)).alias("messages")).write.mode("append").parquet(path)
    return Published(spark.read.parquet(path).where(F.col("topic") == topic),
                     sent.get["messages"])


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str,
                     key_col: str | None = None) -> None:
    """Write ``value`` (and the optional key) to a Kafka topic (needs the Kafka connector)."""
    cols = [F.col("value").cast("binary").alias("value")]
    if key_col:
        cols.insert(0, F.col(key_col).cast("binary").alias("key"))
    (messages.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def with_message_ids(bodies: DataFrame, published: DataFrame | None = None) -> DataFrame:
    """``topic``, ``message_id`` and ``value`` of every row of ``bodies`` (topic, value).

    The id is the digest of the body and a number among equal bodies, so the same rows get
    the same ids each time, however they are read.  A body that is in ``published`` as
    often as in ``bodies`` is left out.
    """
    rows = bodies.select("topic", "value", F.lit(1).alias("here"))
    if published is not None:
        rows = rows.unionByName(published.select("topic", "value", F.lit(0).alias("here")))
    counts = rows.groupBy("topic", "value").agg(F.sum("here").alias("count"), F.count(F.lit(1)).alias("rows"))
    counts = counts.where("count > rows - count").drop("rows")
    block = F.explode(F.sequence(F.lit(0), F.expr(f"(count - 1) div {EQUAL_MESSAGES}"))).alias("block")
    # One body may make up much of a file: its blocks are spread out before they are numbered.
    many = counts.where(F.col("count") > EQUAL_MESSAGES).select("*", block).repartition("topic", "value", "block")
    blocks = counts.where(F.col("count") <= EQUAL_MESSAGES).withColumn("block", F.lit(0).cast("bigint")).unionByName(many)
    first = F.col("block") * EQUAL_MESSAGES + 1
    number = F.explode(F.sequence(first, F.least(F.col("count"), first + EQUAL_MESSAGES - 1))).alias("number")
    return blocks.select("topic", "value", number).select(
        "topic", F.concat_ws("-", F.sha2("value", 256), "number").alias("message_id"), "value")


def publish_missing(spark: SparkSession, bodies: DataFrame, path: str, attempt: int,
                    on_part: Callable[[int], None] = lambda part: None) -> int:
    """Append the messages of ``bodies`` (topic, value) that the table at ``path`` lacks.

    They are written in two parts, after each of which ``on_part`` is called.  A publish that
    stopped anywhere can be run again: what is there already is not sent twice.  Returns the
    number of messages sent.
    """
    try:
        there = spark.read.parquet(path)
    except AnalysisException:  # nothing published yet
        there = None
    # The parts are told apart by the body, so each moves and numbers its own bodies only.
    place = F.xxhash64("topic", "value")
    low, high = bodies.agg(F.min(place), F.max(place)).first()
    if low == high:  # a single body: its first message is one part
        first = F.col("message_id").endswith("-1")
        parts = first, ~first
    else:
        middle = (low + high) // 2
        parts = place <= middle, place > middle
    total = 0
    for part, chosen in enumerate(parts):
        messages = with_message_ids(bodies, there).where(chosen)
        if there is not None:
            messages = messages.join(there.where(chosen).select("topic", "message_id"), ["topic", "message_id"], "left_anti")
        sent = Observation()
        (messages.withColumn("attempt", F.lit(attempt)).observe(sent, F.count(F.lit(1)).alias("messages"))
         .write.mode("append").parquet(path))
        total += sent.get["messages"]
        log.info("attempt %d: %d messages sent", attempt, total)
        on_part(part)
    return total
