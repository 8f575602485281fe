"""ATM jobs: requests, numbered transactions, keyed messages on ``bank_branch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.json_messages import encode_json
from fareflow.functions.lines import split_at_first
from fareflow.operators.decoding import accepted, decode_transactions
from fareflow.operators.ranking import number_in_order, previous_value
from fareflow.schemas import BANK_TOPIC
from fareflow.session import checkpoint_root, new_run_folder
from fareflow.sources.files import read_table
from fareflow.sources.publish import place_keyed_messages
from fareflow.sources.topics import distinct_messages, read_all_captures, read_capture

REQUESTS = "atm_requests"
ATM_MESSAGES = "atm_messages"
PRODUCER_LINES = "producer_lines"

# ATM choices a request may name, exactly as typed.
VALID_ATMS = ["1", "2"]
# First transaction number handed out.
FIRST_TRANSACTION_ID = 102
# Partitions of a keyed topic when publishing producer lines.
DEFAULT_PARTITIONS = 2


def valid_atm_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with ``accepted`` (exactly ``1`` or ``2``, nothing trimmed) and its ATM id."""
    req = read_table(spark, data_dir, REQUESTS, ["seq", "atm_choice"])
    ok = F.coalesce(F.col("atm_choice").isin(*VALID_ATMS), F.lit(False))
    return req.select("seq", "atm_choice", ok.alias("accepted"),
                      F.when(ok, F.col("atm_choice").cast("int")).alias("atm_id"))


def atm_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that name no valid ATM: the reject table."""
    return valid_atm_filter(spark, data_dir).where(~F.col("accepted"))


def assign_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests numbered 102, 103, ... without gaps in ``seq`` order across all ATMs."""
    ok = valid_atm_filter(spark, data_dir).where(F.col("accepted"))
    numbered = number_in_order(ok.select("seq", "atm_id"), ["seq"], "trans_id",
                               start=FIRST_TRANSACTION_ID)
    return numbered.select("seq", "atm_id", "trans_id")


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered transactions as ``bank_branch`` message bodies ``{"atm_id", "trans_id"}``."""
    tx = assign_transaction_ids(spark, data_dir)
    return tx.select("seq", encode_json([F.col("atm_id"), F.col("trans_id")]).alias("value"))


def atm_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests -> numbered messages on ``bank_branch`` -> the messages read back and decoded."""
    published = encode_transactions(spark, data_dir)
    as_bytes = published.select("seq", F.col("value").cast("binary").alias("value"))
    back = accepted(decode_transactions(as_bytes))
    return back.select("seq", "atm_id", "trans_id")


def console_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``bank_branch`` message body as text from the earliest offset."""
    msgs = distinct_messages(read_capture(spark, data_dir, ATM_MESSAGES,
                                          ["topic", "partition", "offset", "value"]))
    return msgs.select("partition", "offset", F.col("value").cast("string").alias("text"))


def per_key_ordered_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's messages in publication order, numbered per key and printed ``key:value``."""
    env = read_capture(spark, data_dir, ATM_MESSAGES, ["topic", "partition", "offset", "key",
                                                       "value"])
    keyed = distinct_messages(env.where(F.col("key").isNotNull()))
    keyed = keyed.select("partition", "offset", F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("text"))
    numbered = number_in_order(keyed, ["partition", "offset"], "key_seq", group_cols=["key"])
    return numbered.select("key", "key_seq", "partition", "offset",
                           F.concat(F.col("key"), F.lit(":"), F.col("text")).alias("line"))


def split_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer lines cut at the first colon into key and value."""
    lines = read_table(spark, data_dir, PRODUCER_LINES, ["seq", "line"])
    key, value, ok = split_at_first(F.col("line"), ":")
    return lines.select("seq", key.alias("key"), value.alias("value"), ok.alias("ok"))


def _keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer lines with a separator, as key and value."""
    lines = read_table(spark, data_dir, PRODUCER_LINES, ["seq", "topic", "line"])
    key, value, ok = split_at_first(F.col("line"), ":")
    return lines.where(ok).select("seq", "topic", key.alias("key"), value.alias("value"))


def keyed_publish(spark: SparkSession, data_dir: str,
                  num_partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Producer lines appended to their topic as keyed messages: where each one went.

    Lines without a separator are rejected.
    """
    earlier = read_all_captures(spark, data_dir, ["topic", "partition", "offset", "key"])
    placed = place_keyed_messages(_keyed_lines(spark, data_dir), earlier, num_partitions)
    return placed.select("seq", "key", "value", "partition", "offset")


def keyed_round_trip(spark: SparkSession, data_dir: str,
                     num_partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Every key's messages on ``bank_branch`` after the typed lines are appended, in order.

    The lines are written once, to a folder that belongs to the topic from then on, and the
    topic is read back from its first offset.
    """
    earlier = distinct_messages(read_capture(spark, data_dir, ATM_MESSAGES,
                                             ["topic", "partition", "offset", "key", "value"]))
    lines = _keyed_lines(spark, data_dir).where(F.col("topic") == BANK_TOPIC)
    placed = place_keyed_messages(lines, earlier, num_partitions).withColumn("value", F.col("value").cast("binary"))
    folder = new_run_folder(checkpoint_root(spark), BANK_TOPIC)
    placed.withColumn("key", F.col("key").cast("binary")).write.parquet(folder)
    topic = earlier.unionByName(spark.read.parquet(folder), allowMissingColumns=True)
    keyed = topic.where(F.col("key").isNotNull()).select(
        F.col("key").cast("string").alias("key"), "seq", F.col("value").cast("string").alias("value"),
        "partition", "offset")
    numbered = number_in_order(keyed, ["partition", "offset"], "key_seq", group_cols=["key"])
    return numbered.select("key", "key_seq", "seq", "value", "partition", "offset")


def keyed_publish_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer lines with no ``:`` separator, which are not published."""
    lines = read_table(spark, data_dir, PRODUCER_LINES, ["seq", "topic", "line"])
    return lines.where(~F.coalesce(F.instr(F.col("line"), ":") > 0, F.lit(False))) \
                .withColumn("reject_reason", F.lit("no_separator"))


def transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction numbers that no message on ``bank_branch`` has, as runs, or that several have."""
    env = read_capture(spark, data_dir, ATM_MESSAGES, ["topic", "partition", "offset", "value"])
    used = (distinct_messages(accepted(decode_transactions(env)).drop("value"))
            .where(F.col("trans_id").isNotNull()).groupBy("trans_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("atm_id").alias("atms")))
    findings = F.array_compact(F.array(
        F.when(F.col("trans_id") > F.col("before") + 1, F.struct(
            F.lit("missing").alias("kind"), (F.col("before") + 1).alias("first_id"),
            (F.col("trans_id") - 1).alias("last_id"), F.lit(0).cast("bigint").alias("messages"),
            F.lit(0).cast("bigint").alias("atms"))),
        F.when(F.col("messages") > 1, F.struct(
            F.lit("repeated").alias("kind"), F.col("trans_id").alias("first_id"),
            F.col("trans_id").alias("last_id"), "messages", "atms"))))
    return previous_value(used, [], "trans_id", "trans_id", "before").select(F.inline(findings))
