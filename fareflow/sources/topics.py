"""Topic captures: envelope rows ``key, value, topic, partition, offset, timestamp``.

A capture may hold the same envelope twice (a redelivered copy); a message is
named by ``(topic, partition, offset)``.  Readers here work on a batch
DataFrame or, where stated, on a live one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.schemas import ENVELOPE
from fareflow.sources.files import read_table

MESSAGE_KEY = ["topic", "partition", "offset"]

# Capture tables of the four topics.
CAPTURE_TABLES = {
    "rides": "ride_messages",
    "green-trips": "green_trip_messages",
    "toll_stream": "toll_messages",
    "bank_branch": "atm_messages",
}


def read_capture(spark: SparkSession, data_dir: str, table: str,
                 columns: list[str] | None = None) -> DataFrame:
    """Envelope rows of one capture table (copies included)."""
    return read_table(spark, data_dir, table, columns)


def read_all_captures(spark: SparkSession, data_dir: str,
                      columns: list[str] | None = None) -> DataFrame:
    """Envelope rows of all four topic captures."""
    frames = [read_capture(spark, data_dir, t, columns) for t in CAPTURE_TABLES.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Copies of an envelope are identical in every column, and so is anything
    computed from them, so dropping exact duplicate rows keeps one row per
    message.  Doing it as ``distinct()`` keeps every column a grouping key:
    Spark runs a hash aggregate with a map-side combine, where deduplicating
    on the key alone would carry text and byte columns through ``first()`` and
    fall back to a sort-based aggregate.  Project away unneeded columns first:
    the dedupe shuffles every column it is given.
    """
    return envelopes.distinct()


def as_text(envelopes: DataFrame) -> DataFrame:
    """Key and body bytes as UTF-8 text, NULL kept (a byte-order mark stays)."""
    return envelopes.withColumn("key", F.col("key").cast("string")) \
                    .withColumn("value", F.col("value").cast("string"))


def raw_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the four topics from the earliest offset, as text."""
    msgs = distinct_messages(read_all_captures(spark, data_dir))
    return as_text(msgs).select("topic", "partition", "offset", "key", "value", "timestamp")


def read_from_earliest(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Every message of one topic from the first offset of each partition, body as text."""
    env = read_capture(spark, data_dir, CAPTURE_TABLES[topic], MESSAGE_KEY + ["value", "timestamp"])
    msgs = distinct_messages(env)
    return msgs.select("partition", "offset", F.col("value").cast("string").alias("value"),
                       "timestamp")


def published_after(envelopes: DataFrame, start_time: Column) -> DataFrame:
    """Messages a reader starting at ``start_time`` at the end of the log receives.

    The log end at the moment of the first start is every message that had
    arrived by then; later restarts continue from the position reached.
    """
    return envelopes.where(F.col("timestamp") > start_time)


def envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None):
    """Live DataFrame over a folder of envelope Parquet files."""
    reader = spark.readStream.schema(ENVELOPE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest"):
    """Live DataFrame over a Kafka topic (needs the Kafka connector on the classpath).

    ``starting_offsets`` is ``earliest``, ``latest`` or the JSON per-partition
    form, which is how committed group positions are resumed.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())
