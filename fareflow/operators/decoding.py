"""Per-topic message decoding with reject reasons.

Every decoder keeps the envelope columns it is given and adds the typed
fields and ``reject_reason`` (NULL for a good message), so one pass yields
both the accepted rows and the quarantine rows.  Decoders are row-local
(no shuffle) and work on batch and live DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions import json_messages as jm
from fareflow.functions.lines import split_fields, trimmed_integer
from fareflow.functions.timefmt import millis_to_instant, parse_ctime, parse_wallclock
from fareflow.schemas import (GREEN_FIELDS, GREEN_WINDOW_FIELDS, MONEY, RIDE_FIELDS,
                              TRANSACTION_FIELDS, VEHICLE_TYPE_MAX_CHARS)

# Date and time with a T or a space between them and perhaps a fraction of a second.
_REPAIRABLE_TIME = r"\A(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.\d+)?\z"


def _seal(df: DataFrame, inputs: list[str]) -> DataFrame:
    """Make the decoded columns generator output so a later filter cannot re-run the decode."""
    computed = [F.col(c) for c in df.columns if c not in inputs]
    return jm.materialize(df, [c for c in df.columns if c in inputs], computed)


def _extend_reason(df: DataFrame, condition, reason: str) -> DataFrame:
    return df.withColumn("reject_reason", F.coalesce(
        F.col("reject_reason"), F.when(condition, F.lit(reason))))


def accepted(df: DataFrame) -> DataFrame:
    """Rows whose ``reject_reason`` is NULL, without that column."""
    return df.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(df: DataFrame) -> DataFrame:
    """Rows with a ``reject_reason``: the quarantine output."""
    return df.where(F.col("reject_reason").isNotNull())


def decode_rides(messages: DataFrame) -> DataFrame:
    """Ride bodies under the ingest rules (lenient), plus ``event_timestamp``.

    Reasons: ``null_body``, ``not_json``, ``bad_value``, ``missing_time`` (NULL
    or absent pickup).
    """
    out = jm.decode_json(messages, RIDE_FIELDS, strict=False)
    out = _extend_reason(out, F.col("tpep_pickup_datetime").isNull(), "missing_time")
    return out.withColumn("event_timestamp", millis_to_instant("tpep_pickup_datetime"))


def decode_rides_source(messages: DataFrame) -> DataFrame:
    """Ride bodies as the topic source declares them: a NULL pickup is kept.

    Messages that do not decode at all are flagged; a missing pickup is not.
    """
    out = jm.decode_json(messages, RIDE_FIELDS, strict=False)
    return out.withColumn("event_timestamp", millis_to_instant("tpep_pickup_datetime"))


def decode_rides_strict(messages: DataFrame) -> DataFrame:
    """Ride bodies under the strict rules: exactly the five fields, JSON numbers only."""
    return jm.decode_json(messages, RIDE_FIELDS, strict=True)


def decode_green_window(messages: DataFrame, require_time: bool = True) -> DataFrame:
    """Green bodies as the windowed jobs read them (lenient, four fields).

    ``event_timestamp`` is the pickup text read as exactly
    ``yyyy-MM-dd HH:mm:ss`` (TIMESTAMP_NTZ).  With ``require_time`` a pickup
    that is NULL or does not parse is rejected as ``bad_time``.
    """
    out = jm.decode_json(messages, GREEN_WINDOW_FIELDS, strict=False)
    out = out.withColumn("event_timestamp", parse_wallclock(F.col("lpep_pickup_datetime")))
    if require_time:
        out = _extend_reason(out, F.col("event_timestamp").isNull(), "bad_time")
    return _seal(out, messages.columns)


def decode_green_strict(messages: DataFrame) -> DataFrame:
    """Green bodies under the strict rules: exactly the eight fields; times kept as text."""
    return jm.decode_json(messages, GREEN_FIELDS, strict=True)


def fits_green_table():
    """True when passenger_count is a whole INT and the money columns fit DECIMAL(18,2)."""
    pc = F.col("passenger_count")
    ok = pc.isNull() | ((pc == F.floor(pc)) & pc.try_cast("int").isNotNull())
    for c in ("trip_distance", "tip_amount", "total_amount"):
        ok = ok & (F.col(c).isNull() | F.col(c).try_cast(MONEY).isNotNull())
    return ok


def decode_green_ingest(messages: DataFrame) -> DataFrame:
    """Strict green decoding plus the typed-table rules.

    passenger_count must be a whole INT and money must fit DECIMAL(18,2)
    (``bad_value``), and both times must be
    exactly ``yyyy-MM-dd HH:mm:ss`` real dates (``bad_time``).  Adds
    ``pickup_ts`` and ``dropoff_ts``.
    """
    return _as_green_table(decode_green_strict(messages), parse_wallclock, messages.columns)


def decode_green_repaired(messages: DataFrame) -> DataFrame:
    """``decode_green_ingest`` that forgives what a reader can put right without guessing.

    These are a leading byte-order mark, extra fields, missing number fields (NULL), numbers
    sent as text, a ``T`` between date and time, and fractions of a second (cut off).
    """
    def parse(text):
        return parse_wallclock(F.regexp_replace(text, _REPAIRABLE_TIME, "$1 $2"))

    decoded = jm.decode_json(messages, GREEN_FIELDS, strict=False, number_text=jm.JSON_NUMBER_TEXT)
    return _as_green_table(decoded, parse, messages.columns)


def _as_green_table(out: DataFrame, parse, inputs: list[str]) -> DataFrame:
    out = _extend_reason(out, ~fits_green_table(), "bad_value")
    out = out.withColumn("pickup_ts", parse(F.col("lpep_pickup_datetime"))) \
             .withColumn("dropoff_ts", parse(F.col("lpep_dropoff_datetime")))
    out = _extend_reason(out, F.col("pickup_ts").isNull() | F.col("dropoff_ts").isNull(),
                         "bad_time")
    return _seal(out, inputs)


def decode_transactions(messages: DataFrame) -> DataFrame:
    """ATM transaction bodies: exactly ``atm_id`` and ``trans_id``, whole numbers."""
    return jm.decode_json(messages, TRANSACTION_FIELDS, strict=True)


def split_toll_fields(messages: DataFrame) -> DataFrame:
    """Adds ``text``, ``field_count`` and ``f1``-``f4`` (only when there are exactly four)."""
    text = F.col("value").cast("string")
    parts = split_fields(text)
    out = messages.withColumn("text", text).withColumn("_parts", parts)
    count = F.size(F.col("_parts"))
    out = out.withColumn("field_count", F.when(F.col("text").isNotNull(), count).cast("int"))
    for i in range(1, 5):
        out = out.withColumn(f"f{i}", F.when(F.col("field_count") == 4,
                                             F.element_at(F.col("_parts"), i)))
    return out.drop("_parts")


def decode_tolls(messages: DataFrame) -> DataFrame:
    """Toll lines under the ingest rules, typed as the live toll table.

    Reasons: ``null_body``, ``field_count`` (not exactly four), ``bad_time``,
    ``bad_id`` (vehicle or plaza not an integer in range), ``bad_type`` (over
    15 characters).
    """
    out = split_toll_fields(messages)
    out = out.withColumn("timestamp", parse_ctime(F.col("f1"))) \
             .withColumn("vehicle_id", trimmed_integer(F.col("f2"), "int")) \
             .withColumn("vehicle_type", F.col("f3")) \
             .withColumn("toll_plaza_id", trimmed_integer(F.col("f4"), "smallint"))
    reason = (F.when(F.col("text").isNull(), F.lit("null_body"))
               .when(F.col("field_count") != 4, F.lit("field_count"))
               .when(F.col("timestamp").isNull(), F.lit("bad_time"))
               .when(F.col("vehicle_id").isNull() | F.col("toll_plaza_id").isNull(), F.lit("bad_id"))
               .when(F.char_length(F.col("vehicle_type")) > VEHICLE_TYPE_MAX_CHARS,
                     F.lit("bad_type")))
    return _seal(out.withColumn("reject_reason", reason), messages.columns)
