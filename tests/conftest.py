"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fareflow.schemas import ENVELOPE
from fareflow.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8,
                            extra_conf={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session, fallback=tempfile.mkdtemp(prefix="fareflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="fareflow-run-")


BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def envelopes(spark, topic: str, rows):
    """Envelope DataFrame from ``(partition, offset, body, seconds_after_base[, key])`` tuples."""
    data = []
    for row in rows:
        partition, offset, body, seconds = row[:4]
        key = row[4] if len(row) > 4 else None
        value = body.encode("utf-8") if isinstance(body, str) else body
        data.append((key.encode() if isinstance(key, str) else key, value, topic, partition, offset,
                     BASE + dt.timedelta(seconds=seconds)))
    return spark.createDataFrame(data, ENVELOPE)
