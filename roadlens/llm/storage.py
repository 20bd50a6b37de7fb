"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import new_run_folder

# Bits of the table that rules out rows before they are shuffled: 2 MB,
# whatever the data.
FILTER_BITS = 1 << 24


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: computed
    once, safe from lost executors, and with a plan of its own."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and a few others.

    For joins that need a small part of a large table: a bitmap of fixed size is
    sent to every executor, so most other rows are never shuffled. Columns of
    ``rows`` stay as they are; rows with a null key go.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    word = F.shiftright(slot, 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    table = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (rows.filter(F.col(key).isNotNull()).withColumn("_word", word).join(F.broadcast(table), "_word")
            .filter(F.col("_bits").bitwiseAND(bit) != 0).drop("_word", "_bits"))
