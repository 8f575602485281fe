"""Idempotent sinks for ``foreachBatch``.

Structured Streaming may hand the same micro-batch to ``foreachBatch`` twice
(after a failure between writing and committing); the second delivery holds
the same rows.  The Parquet sinks never delete or overwrite anything: every
delivery is written once to its own folder ``batch_id=<b>/attempt=<t>`` and
readers take exactly one attempt per batch, so a batch delivered twice is
counted once.

* ``AppendTable``: every row ever written, once.
* ``KeyedTable``: one row per key; a later batch replaces the values of the
  keys it carries (update-mode aggregates send whole new totals, so replacing
  is right and adding would double count).

``JdbcAppendTable`` and ``JdbcKeyedTable`` do the same against a database:
rows go to a staging table from the executors, then one transaction copies
them (recording the batch id) or one ``MERGE`` replaces the keyed rows.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def _attempt_folder(base: str, batch_id: int) -> str:
    """A new folder for one delivery of ``batch_id`` (attempts sort by time)."""
    return os.path.join(base, f"{BATCH_COLUMN}={batch_id}", f"{ATTEMPT_COLUMN}={time.time_ns()}")


def _numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers of the sub-folders ``<name>=<number>``; none if there is no such folder yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return [int(found[len(name) + 1:]) for found in names if found.startswith(f"{name}=")]


def _one_attempt_per_batch(rows: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Rows of the latest attempt of every batch.

    The choice is made on the small table of (batch, attempt) pairs and
    applied with a semi-join on partition columns, so Spark can prune the
    other attempts' files instead of reading them.
    """
    attempts = rows.select(*batch_cols, ATTEMPT_COLUMN).distinct() \
                   .groupBy(*batch_cols).agg(F.max(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    return rows.join(attempts, on=batch_cols + [ATTEMPT_COLUMN], how="left_semi")


class AppendTable:
    """Append-only Parquet table written once per micro-batch delivery."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(_attempt_folder(self.path, batch_id))

    def read(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        rows = _one_attempt_per_batch(spark.read.parquet(self.path), [BATCH_COLUMN])
        return rows.drop(ATTEMPT_COLUMN) if with_batch else rows.drop(BATCH_COLUMN, ATTEMPT_COLUMN)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows of one batch, without looking at the others; None if it was not written."""
        folder = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        attempts = _numbered_folders(spark, folder, ATTEMPT_COLUMN)
        return spark.read.parquet(f"{folder}/{ATTEMPT_COLUMN}={max(attempts)}") if attempts else None


class KeyedTable:
    """Parquet table keyed by ``keys``; the latest write of a key wins.

    Writes go to ``run=<r>/batch_id=<b>/attempt=<t>``.  Only the latest run is read.  A
    rebuild from the start of the topic writes a run of its own, which replaces the whole
    table as soon as it has a first batch; the regular job then goes on in that run.  Two
    attempts of one batch hold the same rows, so whichever is read gives the same table.
    """

    def __init__(self, path: str, keys: list[str], run: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.run = run

    def _latest_run(self, spark: SparkSession) -> int | None:
        """The highest run number in the table's folder; None if there is no table yet."""
        return max(_numbered_folders(spark, self.path, "run"), default=None)

    def next_run(self, spark: SparkSession) -> "KeyedTable":
        """The same table, written by a new run that supersedes all earlier ones."""
        latest = self._latest_run(spark)
        return KeyedTable(self.path, self.keys, 0 if latest is None else latest + 1)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        run = self._latest_run(batch.sparkSession) or 0 if self.run is None else self.run
        batch.write.mode("errorifexists").parquet(
            _attempt_folder(os.path.join(self.path, f"run={run}"), batch_id))

    def compact(self, spark: SparkSession) -> None:
        """Store the current rows as a run of one batch, so that reads need few files.

        Call it while no query writes to the table.  Earlier runs are kept but not read.
        """
        self.next_run(spark).write_batch(self.read(spark), 0)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current table: for each key, its row of the latest run written last.

        A shuffle on the key; a key lives in few batches, so no group is large.
        """
        rows = spark.read.parquet(self.path).where(F.col("run") == (self._latest_run(spark) or 0))
        latest = Window.partitionBy(*self.keys).orderBy(F.col(ATTEMPT_COLUMN).desc())
        return (rows.withColumn("_rank", F.row_number().over(latest))
                    .where(F.col("_rank") == 1).drop("_rank", "run", BATCH_COLUMN, ATTEMPT_COLUMN))


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class JdbcSession:
    """One JDBC connection opened from the Spark driver, for DDL and set-based statements.

    Bulk rows always move through Spark's JDBC writer on the executors; this
    connection only runs ``CREATE``/``DROP``/``MERGE``/``INSERT ... SELECT``
    statements, so no rows pass through the driver.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in (properties or {}).items():
            if k != "driver":
                props.setProperty(k, v)
        if properties and "driver" in properties:
            jvm.java.lang.Class.forName(properties["driver"])
        self._conn = jvm.java.sql.DriverManager.getConnection(url, props)

    def execute(self, *statements: str) -> None:
        """Run ``statements`` in one transaction."""
        self._conn.setAutoCommit(False)
        try:
            stmt = self._conn.createStatement()
            for sql in statements:
                stmt.execute(sql)
            self._conn.commit()
        except Exception:
            self._conn.rollback()
            raise
        finally:
            self._conn.setAutoCommit(True)

    def query_long(self, sql: str) -> int:
        rs = self._conn.createStatement().executeQuery(sql)
        rs.next()
        return rs.getLong(1)

    def try_execute(self, sql: str) -> bool:
        """Run one statement; False if the database refuses it (e.g. dropping a missing table)."""
        try:
            self._conn.createStatement().execute(sql)
            return True
        except Exception:
            return False

    def close(self) -> None:
        self._conn.close()


def replace_table(spark: SparkSession, df: DataFrame, url: str, table: str,
                  column_types: dict[str, str], keys: list[str] | None = None,
                  properties: dict[str, str] | None = None) -> None:
    """Drop and recreate ``table`` with typed columns, then load ``df``.

    ``keys`` get an index.  It is no primary key, because a key may be NULL.
    """
    cols = ", ".join(f"{_quote(c)} {column_types[c]}" for c in df.columns)
    session = JdbcSession(spark, url, properties)
    try:
        session.try_execute(f"DROP TABLE {table}")
        session.execute(f"CREATE TABLE {table} ({cols})")
        if keys:
            session.execute(f"CREATE INDEX {table.replace('.', '_')}_keys ON {table} "
                            f"({', '.join(_quote(k) for k in keys)})")
    finally:
        session.close()
    df.write.mode("append").option("batchsize", "10000").jdbc(url, table,
                                                              properties=dict(properties or {}))


class JdbcAppendTable:
    """Append-only database table fed once per micro-batch.

    Rows are written to a staging table by the executors; one transaction then
    copies them into ``table`` and records ``(query, batch_id)`` in a progress
    table, so a redelivered batch is recognised and skipped.
    """

    PROGRESS = "fareflow_batches"

    def __init__(self, spark: SparkSession, url: str, table: str, query_name: str,
                 properties: dict[str, str] | None = None):
        self.spark, self.url, self.table = spark, url, table
        self.query_name = query_name
        self.properties = dict(properties or {})
        session = JdbcSession(spark, url, self.properties)
        try:
            session.try_execute(f"CREATE TABLE {self.PROGRESS} (query_name VARCHAR(200) NOT NULL, "
                                f"batch_id BIGINT NOT NULL, PRIMARY KEY (query_name, batch_id))")
        finally:
            session.close()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        staging = f"{self.table}_staging"
        batch.write.mode("overwrite").option("batchsize", "10000") \
             .jdbc(self.url, staging, properties=self.properties)
        cols = ", ".join(_quote(c) for c in batch.columns)
        session = JdbcSession(self.spark, self.url, self.properties)
        try:
            done = session.query_long(
                f"SELECT COUNT(*) FROM {self.PROGRESS} WHERE query_name = '{self.query_name}' "
                f"AND batch_id = {int(batch_id)}")
            if not done:
                session.execute(
                    f"INSERT INTO {self.table} ({cols}) SELECT {cols} FROM {staging}",
                    f"INSERT INTO {self.PROGRESS} VALUES ('{self.query_name}', {int(batch_id)})")
        finally:
            session.close()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)


class JdbcKeyedTable:
    """Database table keyed by ``keys``, updated by staging + one ``MERGE`` per micro-batch.

    The MERGE replaces the values of matched keys, so a redelivered batch sets
    the same totals again instead of adding them.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, keys: list[str],
                 properties: dict[str, str] | None = None):
        self.spark, self.url, self.table = spark, url, table
        self.keys = list(keys)
        self.properties = dict(properties or {})

    def merge_sql(self, columns: list[str], staging: str) -> str:
        on = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))"
                          for k in map(_quote, self.keys))
        values = [c for c in columns if c not in self.keys]
        update = ", ".join(f"{_quote(c)} = s.{_quote(c)}" for c in values)
        insert_cols = ", ".join(_quote(c) for c in columns)
        insert_vals = ", ".join(f"s.{_quote(c)}" for c in columns)
        return (f"MERGE INTO {self.table} t USING {staging} s ON {on} "
                f"WHEN MATCHED THEN UPDATE SET {update} "
                f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals})")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        staging = f"{self.table}_staging"
        batch.write.mode("overwrite").option("batchsize", "10000") \
             .jdbc(self.url, staging, properties=self.properties)
        session = JdbcSession(self.spark, self.url, self.properties)
        try:
            session.execute(self.merge_sql(batch.columns, staging))
        finally:
            session.close()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)
