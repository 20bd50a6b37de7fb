"""Headerless CSV exchange files: the incident export and the report folders.

Dialect: UTF-8, comma separated, no header, fields quoted only when they hold a
comma, quote or line break, quotes doubled inside quotes, no trimming of
spaces. A null is written as an empty field and an empty string as ``""``,
so a round trip keeps them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Read-side placeholder for a quoted empty field; mapped back to '' at once.
_EMPTY_MARK = "\u0000"

_WRITE_OPTIONS = {
    "header": "false",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

_READ_OPTIONS = {
    "header": "false",
    "lineSep": "\n",  # else guessed from the first record, whose text may hold a carriage return
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": _EMPTY_MARK,
    "multiLine": "true",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headerless CSV folder at a path no run has used."""
    df.write.options(**_WRITE_OPTIONS).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a headerless CSV folder by position with declared types."""
    df = spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)
    fixed = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        fixed.append(c.alias(field.name))
    return df.select(*fixed)
