"""Exactly-once micro-batch output into plain Parquet tables.

A ``foreachBatch`` sink may run the same batch id again after a failure or a
restart. Each run of a batch writes to its own folder
``<root>/<table>/batch=<id>/attempt=<uuid>/`` and, once every table of the
batch is written, appends one row to ``<root>/_commits``. Readers keep only
committed attempts, and a batch that is already committed is skipped, so a
replay neither loses nor repeats rows, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

NOT_WRITTEN_YET = "PATH_NOT_FOUND"
COMMIT_DDL = "batch BIGINT, attempt STRING, high_seq BIGINT"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def committed(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_DDL).parquet(self.commits_path)
        except AnalysisException as error:
            if error.getCondition() != NOT_WRITTEN_YET:
                raise
            return self.spark.createDataFrame([], COMMIT_DDL)

    def is_committed(self, batch_id: int) -> bool:
        return self.committed().filter(F.col("batch") == F.lit(batch_id)).limit(1).count() > 0

    def high_seq(self) -> int | None:
        row = self.committed().agg(F.max("high_seq").alias("h")).first()
        return None if row is None or row["h"] is None else int(row["h"])

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex

    def attempt_path(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{table}/batch={batch_id}/attempt={attempt}"

    def write(self, table: str, df: DataFrame, batch_id: int, attempt: str,
              partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.attempt_path(table, batch_id, attempt))

    def commit(self, batch_id: int, attempt: str, high_seq: int | None = None) -> None:
        row = self.spark.createDataFrame([(batch_id, attempt, high_seq)], COMMIT_DDL)
        row.write.mode("append").parquet(self.commits_path)

    def read(self, table: str, ddl: str, extra_partitions: str = "") -> DataFrame:
        """Committed rows of ``table``, with their ``batch`` column.

        The commit log holds one row per micro-batch, so it is broadcast.
        """
        partitions = ", batch BIGINT, attempt STRING" + (f", {extra_partitions}" if extra_partitions else "")
        schema = ddl + partitions
        try:
            rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(
                f"{self.root}/{table}")
        except AnalysisException as error:
            if error.getCondition() != NOT_WRITTEN_YET:
                raise
            return self.spark.createDataFrame([], schema).drop("attempt")
        commits = self.committed().select("batch", "attempt")
        return rows.join(F.broadcast(commits), ["batch", "attempt"], "left_semi").drop("attempt")

    def write_once(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write one table for a batch and commit it, unless already committed."""
        if self.is_committed(batch_id):
            return
        attempt = self.new_attempt()
        self.write(table, df, batch_id, attempt)
        self.commit(batch_id, attempt)
