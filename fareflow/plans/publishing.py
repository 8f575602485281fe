"""End-to-end publishing: trip files and ATM requests into topics, with quarantine.

Each function writes the messages to a topic kept as a capture table
(``fareflow.sources.publish``) and the rows it cannot send to a reject table.
The live ingestion side is the runners in ``fareflow.live.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.decoding import accepted, rejected
from fareflow.operators.projections import encode_ride
from fareflow.plans import bank, green, rides
from fareflow.schemas import GREEN_TOPIC, RIDES_TOPIC
from fareflow.session import checkpoint_root, new_run_folder
from fareflow.sources.publish import append_to_topic_table, publish_missing

DEFAULT_PARTITIONS = 4


def _write_rejects(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.mode("append").parquet(path)


def publish_rides_to_topic(spark: SparkSession, data_dir: str, topic_path: str,
                           rejects_path: str | None = None,
                           num_partitions: int = DEFAULT_PARTITIONS) -> int:
    """Yellow trip file -> zero-filled ride messages on topic ``rides``; NULL pickups rejected."""
    rows = rides.ride_projection_with_rejects(spark, data_dir)
    _write_rejects(rejected(rows), rejects_path)
    bodies = encode_ride(accepted(rows)).select("value")
    return append_to_topic_table(spark, bodies, topic_path, "rides", num_partitions).sent


def publish_green_trips_to_topic(spark: SparkSession, data_dir: str, topic_path: str,
                                 rejects_path: str | None = None,
                                 num_partitions: int = DEFAULT_PARTITIONS) -> int:
    """Green trip file -> messages with text times on topic ``green-trips``; rows without times rejected."""
    _write_rejects(green.publish_green_trips_rejects(spark, data_dir), rejects_path)
    bodies = green.publish_green_trips(spark, data_dir)
    return append_to_topic_table(spark, bodies, topic_path, "green-trips", num_partitions).sent


def atm_round_trip_to_topic(spark: SparkSession, data_dir: str, topic_path: str,
                            rejects_path: str | None = None,
                            num_partitions: int = 2) -> DataFrame:
    """ATM requests -> numbered transactions keyed by ATM on ``bank_branch`` -> read back as text.

    Keyed by the ATM id, so each ATM's transactions stay in one partition and
    in order.
    """
    _write_rejects(bank.atm_request_rejects(spark, data_dir), rejects_path)
    tx = bank.encode_transactions(spark, data_dir).join(
        bank.assign_transaction_ids(spark, data_dir).select("seq", "atm_id"), "seq")
    published = append_to_topic_table(spark, tx.withColumn("key", F.col("atm_id").cast("string")),
                                      topic_path, "bank_branch", num_partitions,
                                      order_col="seq", key_col="key")
    return published.topic_rows.select("partition", "offset", F.col("key").cast("string").alias("key"),
                                       F.col("value").cast("string").alias("text"))


def publish_trip_files(spark: SparkSession, data_dir: str, topic_path: str, rejects_path: str, attempt: int,
                       on_part=lambda part: None) -> int:
    """Both trip files to their topics; run again after a failure, it sends what is missing.

    Each attempt lists the rows that cannot be sent in a folder of its own, all of them.
    """
    bad = [rows.select(F.lit(topic).alias("topic"), "reject_reason", F.to_json(F.struct("*")).alias("row"))
           for topic, rows in ((RIDES_TOPIC, rides.ride_projection_rejects(spark, data_dir)),
                               (GREEN_TOPIC, green.publish_green_trips_rejects(spark, data_dir)))]
    bad[0].unionByName(bad[1]).write.parquet(f"{rejects_path}/attempt={attempt}")
    bodies = [rows.select(F.lit(topic).alias("topic"), "value")
              for topic, rows in ((RIDES_TOPIC, rides.publish_rides(spark, data_dir)),
                                  (GREEN_TOPIC, green.publish_green_trips(spark, data_dir)))]
    return publish_missing(spark, bodies[0].unionByName(bodies[1]), topic_path, attempt, on_part)


class PublishInterrupted(Exception):
    """A publish that was stopped on purpose."""


def publish_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of both trip files after a publish that failed half-way and its second attempt."""
    run = new_run_folder(checkpoint_root(spark), "trip-files")

    def fail(part: int) -> None:
        raise PublishInterrupted(f"after part {part}")

    try:
        publish_trip_files(spark, data_dir, f"{run}/topics", f"{run}/rejects", 1, fail)
    except PublishInterrupted:
        publish_trip_files(spark, data_dir, f"{run}/topics", f"{run}/rejects", 2)
    return spark.read.parquet(f"{run}/topics").select("topic", "message_id", "attempt", "value")
