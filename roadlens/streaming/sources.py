"""Landed tables read as streams.

A table ``<dir>/<name>.parquet`` is a folder of part files, and new parts are
picked up as they land in it. A table that is one file is read with a file-name
filter on its folder, because a stream cannot watch a single file. The schema is taken from the landed data once, as file
streams require a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.tables import table_path


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    landed = spark.read.parquet(table_path(tables_dir, name))
    if pattern is None and not any(f.endswith(f"/{name}.parquet") for f in landed.inputFiles()[:1]):
        return folder_stream(spark, table_path(tables_dir, name), landed.schema, max_files_per_trigger)
    reader = spark.readStream.schema(landed.schema).option("pathGlobFilter", pattern or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(tables_dir)


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file landing in ``folder``, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
