"""A consumer-group commit log to which resets and finished reads are recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMIT_COLUMNS = ["group_id", "topic", "partition", "committed_offset", "commit_time"]


class CommitLog:
    """``commits`` and whatever is recorded after them, kept in the folder ``path``.

    A group's position in a partition is its latest commit, so every record is later than
    all before it, whatever the clock says.
    """

    def __init__(self, commits: DataFrame, path: str):
        self.commits, self.path, self.records = commits.select(*COMMIT_COLUMNS), path, 0

    def read(self) -> DataFrame:
        """All commits recorded so far."""
        if not self.records:
            return self.commits
        recorded = self.commits.sparkSession.read.schema(self.commits.schema).parquet(f"{self.path}/*")
        return self.commits.unionByName(recorded)

    def record(self, positions: DataFrame) -> None:
        """Commit ``new_position`` for each group and partition of ``positions``."""
        last = self.read().agg(F.max("commit_time")).scalar()
        time = F.greatest(F.current_timestamp(), last + F.expr("INTERVAL '0.000001' SECOND"))
        positions.select("group_id", "topic", "partition", F.col("new_position").alias("committed_offset"),
                         time.alias("commit_time")).write.parquet(f"{self.path}/{self.records}")
        self.records += 1
