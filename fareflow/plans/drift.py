"""Which fields and value types the JSON messages of a topic really hold."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fareflow.functions.json_messages import BOM
from fareflow.functions.timefmt import instant_to_utc_wallclock
from fareflow.schemas import BANK_TOPIC, GREEN_FIELDS, GREEN_TOPIC, RIDE_FIELDS, RIDES_TOPIC, TRANSACTION_FIELDS
from fareflow.sources.topics import CAPTURE_TABLES, MESSAGE_KEY, distinct_messages, read_capture

# Fields that each JSON topic declares.
DECLARED = {RIDES_TOPIC: RIDE_FIELDS, GREEN_TOPIC: GREEN_FIELDS, BANK_TOPIC: TRANSACTION_FIELDS}
TYPES = {str: "text", int: "integer", float: "decimal", bool: "boolean", type(None): "null", dict: "object",
         list: "array"}
_FIELDS = pa.list_(pa.struct([("field", pa.string()), ("type", pa.string())]))


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers are read for their type alone, however long they are.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse)


def field_types(body: bytes | None) -> list[tuple[str, str]] | None:
    """(name, type) of each top-level field in order of names, None if ``body`` is not one JSON object."""
    try:
        found = _DECODER.decode((body or b"").decode("utf-8").removeprefix(BOM))
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    # Half a surrogate pair can be written in JSON but not stored as text.
    return sorted((name.encode("utf-8", "replace").decode(), TYPES[type(value)]) for name, value in found.items())


def with_field_types(messages: DataFrame) -> DataFrame:
    """``messages`` with ``fields``, an array of field and type, in place of ``value``."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [found and [{"field": name, "type": kind} for name, kind in found]
                      for found in map(field_types, batch.column("value").to_pylist())]
            yield batch.drop_columns(["value"]).append_column("fields", pa.array(fields, _FIELDS))

    schema = messages.drop("value").schema.add("fields", DataType.fromDDL("array<struct<field:string,type:string>>"))
    return messages.mapInArrow(read, schema)


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic, field and value type, when first and last seen, and whether declared.

    Messages of one shape are counted together before their fields are spread out.
    """
    captures = [read_capture(spark, data_dir, CAPTURE_TABLES[topic], [*MESSAGE_KEY, "timestamp", "value"])
                for topic in DECLARED]
    bodies = captures[0].unionByName(captures[1]).unionByName(captures[2])
    shapes = distinct_messages(with_field_types(bodies).where(F.col("fields").isNotNull())).groupBy(
        "topic", "fields").agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first"),
                               F.max("timestamp").alias("last"))
    declared = F.lit(False)
    for topic, fields in DECLARED.items():
        declared = declared | ((F.col("topic") == topic) & F.col("field").isin(*[name for name, _ in fields]))
    return (shapes.select("topic", "messages", "first", "last", F.inline("fields")).groupBy("topic", "field", "type")
            .agg(F.sum("messages").alias("messages"), F.min("first").alias("first"), F.max("last").alias("last"))
            .select("topic", "field", "type", declared.alias("declared"), "messages",
                    instant_to_utc_wallclock("first").alias("first_seen"),
                    instant_to_utc_wallclock("last").alias("last_seen")))
