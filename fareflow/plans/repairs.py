"""Second reading of quarantined green-trip messages, and the load of those that it repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.live.sinks import AppendTable
from fareflow.operators.decoding import decode_green_ingest, decode_green_repaired, rejected
from fareflow.operators.projections import green_table_projection
from fareflow.session import checkpoint_root, new_run_folder
from fareflow.sources.topics import distinct_messages, read_capture

MESSAGE = ["partition", "offset"]


def green_trip_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message that strict ingestion rejects, as a ``green_trips`` row if it can be repaired.

    ``reject_reason`` says why the others cannot.
    """
    messages = read_capture(spark, data_dir, "green_trip_messages", ["topic", *MESSAGE, "value"])
    bad = distinct_messages(rejected(decode_green_ingest(messages)).select("topic", *MESSAGE, "value"))
    return green_table_projection(decode_green_repaired(bad), keep=(*MESSAGE, "reject_reason"))


def load_repairs(repairs: DataFrame, trips: AppendTable, quarantine: AppendTable, batch_id: int) -> None:
    """Append repaired rows to ``trips`` and the rest to ``quarantine``, as batch ``batch_id``.

    Messages that either table holds from an earlier batch are left out, so loading the same
    repairs again appends nothing.
    """
    spark = repairs.sparkSession
    for table, rows in ((trips, repairs.where("reject_reason is null").drop("reject_reason")),
                        (quarantine, repairs.where("reject_reason is not null").select(*MESSAGE, "reject_reason"))):
        if batch_id > 0:
            rows = rows.join(table.read(spark).select(*MESSAGE), MESSAGE, "left_anti")
        table.write_batch(rows, batch_id)


def repair_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages with ``repaired`` and, where it is true, the row added to ``green_trips``."""
    run = new_run_folder(checkpoint_root(spark), "repair_green_trips")
    trips, quarantine = AppendTable(f"{run}/green_trips"), AppendTable(f"{run}/quarantine")
    load_repairs(green_trip_repairs(spark, data_dir), trips, quarantine, 0)
    loaded = trips.read(spark).withColumn("repaired", F.lit(True))
    kept = quarantine.read(spark).select(*MESSAGE, F.lit(False).alias("repaired"))
    return loaded.unionByName(kept, allowMissingColumns=True).select(
        *MESSAGE, "repaired", *[name for name in loaded.columns if name not in (*MESSAGE, "repaired")])
