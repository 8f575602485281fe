"""Toll plaza jobs: comma-separated passages from topic ``toll_stream``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.lines import toll_line
from fareflow.functions.timefmt import parse_ctime as _parse_ctime
from fareflow.functions.timefmt import wallclock_to_micros
from fareflow.operators.medians import exact_median
from fareflow.operators.decoding import accepted, decode_tolls, rejected, split_toll_fields
from fareflow.operators.projections import toll_table_projection
from fareflow.operators.windows import HOUR, with_window_start
from fareflow.sources.topics import distinct_messages, read_capture

TOLLS = "toll_messages"
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "value"]
TOP_ROWS = 10


def _toll_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_capture(spark, data_dir, TOLLS, ENVELOPE_COLUMNS)


def decode_toll_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each toll message split at every comma, flagged ``ok`` when there are exactly four fields."""
    msgs = distinct_messages(_toll_envelopes(spark, data_dir))
    out = split_toll_fields(msgs)
    return out.select("partition", "offset", "field_count",
                      F.coalesce(F.col("field_count") == 4, F.lit(False)).alias("ok"),
                      "f1", "f2", "f3", "f4")


def parse_ctime(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ctime date before the first comma of each toll message, parsed."""
    msgs = distinct_messages(_toll_envelopes(spark, data_dir))
    text = F.substring_index(F.col("value").cast("string"), ",", 1)
    return msgs.select("partition", "offset", text.alias("text")) \
               .withColumn("ts", _parse_ctime(F.col("text")))


def ingest_tolls_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct toll messages decoded under the ingest rules, rejects flagged."""
    return distinct_messages(decode_tolls(_toll_envelopes(spark, data_dir)).drop("value"))


def ingest_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed toll passages as ``livetolldata`` rows."""
    return toll_table_projection(accepted(ingest_tolls_with_rejects(spark, data_dir)))


def toll_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the live toll table by time, vehicle, plaza and type.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one small
    merge, so the table is never sorted as a whole.
    """
    rows = ingest_tolls(spark, data_dir)
    order = ["timestamp", "vehicle_id", "toll_plaza_id", "vehicle_type"]
    top = rows.orderBy(*order).limit(TOP_ROWS)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"),
                      "timestamp", "vehicle_id", "vehicle_type", "toll_plaza_id")


def encode_toll_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live toll rows written back as ``ctime,vehicle_id,vehicle_type,toll_plaza_id`` lines."""
    rows = ingest_tolls(spark, data_dir)
    return rows.select(toll_line(F.col("timestamp"), F.col("vehicle_id"), F.col("vehicle_type"),
                                 F.col("toll_plaza_id")).alias("line"))


def ingest_tolls_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of toll ingestion: each bad distinct line with its reason and text."""
    bad = rejected(decode_tolls(_toll_envelopes(spark, data_dir)))
    return distinct_messages(bad.select("topic", "partition", "offset", "reject_reason",
                                        F.col("value").cast("string").alias("value")))


def plaza_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs from plaza to plaza: how many, by how many vehicles, and their median time."""
    passages = ingest_tolls(spark, data_dir).select("timestamp", "vehicle_id", "toll_plaza_id").distinct()
    order = Window.partitionBy("vehicle_id").orderBy("timestamp", "toll_plaza_id")
    began = wallclock_to_micros("timestamp")
    legs = (passages.withColumn("from_plaza", F.lag("toll_plaza_id").over(order))
            .withColumn("seconds", (began - F.lag(began).over(order)) / 1_000_000)
            .where("from_plaza is not null").withColumnRenamed("toll_plaza_id", "to_plaza"))
    keys = ["from_plaza", "to_plaza"]
    # Two steps of plain counts, so that a busy stretch is reduced before it is gathered.
    totals = (legs.groupBy(*keys, "vehicle_id").agg(F.count(F.lit(1)).alias("legs"))
              .groupBy(*keys).agg(F.sum("legs").alias("legs"), F.count(F.lit(1)).alias("vehicles")))
    return totals.join(exact_median(legs, keys, "seconds", "median_seconds"), keys)


def plaza_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages per plaza and hour, and how many times the plaza's usual number they are.

    Usual is the median of all days with passages at the plaza in that hour of the day.
    """
    hourly = (with_window_start(ingest_tolls(spark, data_dir), "timestamp", HOUR, "hour_start")
              .groupBy("toll_plaza_id", "hour_start").agg(F.count("*").alias("passages"))
              .withColumn("clock", F.hour("hour_start")))
    usual = hourly.groupBy("toll_plaza_id", "clock").agg(F.median("passages").alias("usual"))
    return hourly.join(usual, ["toll_plaza_id", "clock"]).select(
        "toll_plaza_id", "hour_start", "passages", "usual", (F.col("passages") / F.col("usual")).alias("load"))
