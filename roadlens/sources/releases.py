"""Outputs that jobs replace, at a path the caller names.

Every run writes to a new folder below that path. Only when all outputs are complete
does it add a release: one small file that names the folders they consist of. Readers
take the newest release, so they see either the old outputs or the new ones, also if a
run fails midway. An output can have several parts, say one per day; a new release
names the old folders of those parts that did not change.

One run at a time may add releases below a path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# Output name -> part -> folder, relative to the path of all releases.
Outputs = dict[str, dict[str, str]]

_DDL = "outputs map<string, map<string, string>>, release long"


class Releases:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def new_folder(self) -> str:
        """A folder for one run's outputs, relative to the root."""
        return f"runs/{uuid.uuid4().hex}"

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def latest(self) -> tuple[int, Outputs]:
        """Number and outputs of the newest release; (0, {}) before the first."""
        try:
            releases = self.spark.read.schema(_DDL).json(self.path("releases"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        number = releases.select("release").distinct().agg(F.max("release")).first()[0]
        if number is None:
            return 0, {}
        return number, releases.filter(F.col("release") == number).first().outputs

    def publish(self, outputs: Outputs) -> int:
        """Make ``outputs`` the newest release. Its single file appears at once."""
        number = self.latest()[0] + 1
        self.spark.createDataFrame([(outputs, number)], _DDL).coalesce(1).write.mode("append").partitionBy("release").json(
            self.path("releases"))
        return number

    def read(self, output: dict[str, str], schema: str | StructType) -> DataFrame:
        """The Parquet rows of an output's parts together."""
        if not output:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*map(self.path, output.values()))
