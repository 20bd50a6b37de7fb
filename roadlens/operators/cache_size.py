"""How large a cache should be: hit rates of a least-recently-used cache at every size.

A request is a hit if fewer than ``size`` other keys were requested since its key was
last asked for. That number of keys, the request's reuse distance, serves all sizes at
once (Mattson and others, 1970).

Two requests of one key with nothing of it between them enclose other such pairs, and
each enclosed pair is one repeat, so distance = requests in between - enclosed pairs.
Enclosed pairs are counted over blocks of a run: pairs that end in the same block and
pairs that start in the same block within one task each, all others from counts of
pairs per (first block, last block).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numeric import percent
from roadlens.functions.windows import previous_value, running_totals
from roadlens.session import new_run_folder

# Requests of a run that one task compares. The counts of all pairs of blocks are
# fewer than a run's requests up to 2 * BLOCK**2 of them, over 100 billion.
BLOCK = 1 << 18

_PAIR = "run string, place long, previous long, enclosed long"


def larger_before(values: np.ndarray) -> np.ndarray:
    """For every one of some distinct values, how many earlier ones are larger.

    Positions are split in halves again and again; at each level, values of a right
    half meet those of its left half in falling order.
    """
    falling, found = np.argsort(-values, kind="stable"), np.zeros(len(values), np.int64)
    for level in range(max(len(values) - 1, 0).bit_length()):
        order = falling[np.argsort(falling >> (level + 1), kind="stable")]
        in_left = (order >> level) & 1 == 0
        earlier_lefts = (order >> (level + 1)) << level
        found[order] += np.where(in_left, 0, np.cumsum(in_left) - earlier_lefts)
    return found


def _add_enclosed(pairs: pd.DataFrame, *order: str) -> pd.DataFrame:
    pairs = pairs.sort_values(list(order), ignore_index=True)
    return pairs.assign(enclosed=pairs["enclosed"] + larger_before(pairs["previous"].to_numpy()))[["run", "place", "previous", "enclosed"]]


def _enclosed_between_blocks(pairs: DataFrame) -> DataFrame:
    """(run, first, last, between): pairs that start in a block after ``first`` and end
    in one before ``last``, for all such blocks that hold any."""
    of_first = Window.partitionBy("run", "first").orderBy("last")
    ended = pairs.groupBy("run", "first", "last").agg(F.count("*").alias("n")).select(
        "run", "first", "last", F.sum("n").over(of_first).alias("ended"), F.lead("last").over(of_first).alias("next"))
    blocks = pairs.groupBy("run").agg(F.max("last").alias("end"))
    later = ended.join(blocks, "run").filter("last < end").select(
        "run", "first", "ended", F.explode(F.sequence(F.col("last") + 1, F.coalesce("next", "end"))).alias("last"))
    # A block's own pairs don't count, so totals go to the blocks before it.
    totals = later.select("run", "last", "first", F.sum("ended").over(
        Window.partitionBy("run", "last").orderBy(F.desc("first"))).alias("between"),
        F.lead("first").over(Window.partitionBy("run", "last").orderBy(F.desc("first"))).alias("before"))
    return totals.filter("first > 0").select(
        "run", "last", "between", F.explode(F.sequence(F.coalesce("before", F.lit(0)), F.col("first") - 1)).alias("first"))


def lru_hit_curve(requests: DataFrame, block: int = BLOCK) -> DataFrame:
    """(run, size, hits, hit_rate): hits per run of a cache that holds ``size`` keys.

    The cache starts empty, keeps every requested key and never lets one expire.
    ``requests`` holds (run, seq, key), seq being unique within a run. Only sizes that
    serve more than the next smaller one are listed, so a run without repeated keys has
    none. No task receives a whole run or all requests of a key.
    """
    placed = running_totals(requests.select("run", "seq", "key"), ["run"], "seq", sums={"place": F.lit(1).cast("long")})
    path = new_run_folder(requests.sparkSession, "reuse_pairs")
    previous_value(placed, ["run", "key"], "place", F.col("place"), "previous").filter("previous is not null").select(
        "run", "place", "previous").write.parquet(path)
    first, last = (F.floor(F.col(c) / block).cast("long") for c in ("previous", "place"))
    pairs = requests.sparkSession.read.parquet(path).withColumn("enclosed", F.lit(0).cast("long"))

    def ending_together(table: pd.DataFrame) -> pd.DataFrame:
        return _add_enclosed(table, "place")

    def starting_together(table: pd.DataFrame) -> pd.DataFrame:
        return _add_enclosed(table.assign(last=table["place"] // block), "last", "previous")

    near = pairs.groupBy("run", last.alias("last")).applyInPandas(ending_together, _PAIR).groupBy(
        "run", first.alias("first")).applyInPandas(starting_together, _PAIR)
    far = _enclosed_between_blocks(pairs.select("run", first.alias("first"), last.alias("last")))
    distance = F.col("place") - F.col("previous") - F.col("enclosed") - F.coalesce("between", F.lit(0))
    sizes = near.withColumns({"first": first, "last": last}).join(far, ["run", "first", "last"], "left").groupBy(
        "run", distance.alias("size")).agg(F.count("*").alias("n"))
    hits = running_totals(sizes, ["run"], "size", sums={"hits": F.col("n")})
    return hits.join(requests.groupBy("run").agg(F.count("*").alias("requests")), "run").select(
        "run", "size", "hits", percent(F.col("hits"), F.col("requests")).alias("hit_rate"))
