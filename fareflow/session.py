"""Session helpers.

Jobs never create sessions themselves; they take one.  These helpers are for
command-line use and tests, and for reading the shared checkpoint folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "fareflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    RocksDB for live state, and no web UI.  ``shuffle_partitions`` should be sized so one shuffle
    partition holds roughly 128-256 MB at the target data volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Live state (message dedupe, open windows and sessions) can outgrow
        # executor memory on long-running feeds; RocksDB keeps it on local disk.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Settings the jobs rely on in a session they did not create.

    Wall-clock columns are TIMESTAMP_NTZ and converted explicitly, so results
    do not depend on the zone; UTC is still set so that instants print as the
    wall-clock times they stand for.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor and the driver can reach
    (HDFS, S3, ...).  Only when it is unset is ``fallback`` taken and recorded in the
    session; a session within one process, as in tests, may do without one and gets a
    temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if fallback is None and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        fallback = tempfile.mkdtemp(prefix="fareflow-")
    if fallback is None:
        raise ValueError(f"{CHECKPOINT_CONF} is not set and no fallback was given")
    spark.conf.set(CHECKPOINT_CONF, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def new_run_folder(root: str, label: str) -> str:
    """A fresh sub-folder name under ``root`` for one run of one job."""
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
