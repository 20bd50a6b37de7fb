"""First requests per key and period, settled whatever order requests came in.

Whether a request passes depends on the last one that passed, so a key's
decisions form a chain. To keep a busy key out of a single task the chain is cut
into spans of fixed length: every span first tells where a chain that enters it
would leave it, a key's spans are then chained by those few numbers alone, and
each span finally decides its own requests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _after(ts: np.ndarray, period_us: int) -> np.ndarray:
    """Position of the next passing request for each one that passes; its own
    position where the span holds none."""
    following = np.searchsorted(ts, ts + period_us)
    return np.where(following < len(ts), following, np.arange(len(ts)))


def span_exits(ts: np.ndarray, latest_entry: int, period_us: int) -> np.ndarray:
    """Flat (until, exit) pairs: a chain whose next request may pass from a time
    at or before ``until`` (and after the pair before) last passes at ``exit``.

    ``ts`` is sorted; no chain enters with a time after ``latest_entry``.
    """
    last = _after(ts, period_us)
    while not np.array_equal(last, last[last]):
        last = last[last]
    entered = np.arange(min(int(np.searchsorted(ts, latest_entry)) + 1, len(ts)))
    exits = ts[last[entered]]
    ends = np.flatnonzero(np.append(exits[1:] != exits[:-1], True))
    return np.column_stack([ts[entered[ends]], exits[ends]]).ravel()


def passing_positions(ts: np.ndarray, entry: int | None, period_us: int) -> list[int]:
    """Positions of the passing requests of a span, ``entry`` being the time of
    the last one that passed before it."""
    at = 0 if entry is None else int(np.searchsorted(ts, entry + period_us))
    found = []
    while at < len(ts):
        found.append(at)
        at = int(np.searchsorted(ts, ts[at] + period_us))
    return found


def first_per_period(requests: DataFrame, period_s: int = 60, span_s: int = 3600) -> DataFrame:
    """(run, seq, key, ts) of the requests that pass.

    Per key, in (ts, run, seq) order, a request passes if none has passed yet or
    the last one did at least ``period_s`` earlier. Exact repeats count once;
    null keys are one key; requests without a time are left out. A task holds
    ``span_s`` of one key at most.
    """
    period, width = period_s * 1_000_000, span_s * 1_000_000

    @F.pandas_udf("array<long>")
    def exits(times: pd.Series, span: pd.Series) -> pd.Series:
        return pd.Series([span_exits(np.asarray(t), s * width + period, period) for t, s in zip(times, span, strict=True)])

    @F.pandas_udf("array<long>")
    def entries(leaving: pd.Series) -> pd.Series:
        def chain(spans: np.ndarray) -> list[int | None]:
            last, out = None, []
            for pairs in spans:
                out.append(last)
                place = 0 if last is None else 2 * int(np.searchsorted(pairs[::2], last + period))
                if place < len(pairs):
                    last = int(pairs[place + 1])
            return out
        return pd.Series([chain(spans) for spans in leaving])

    @F.pandas_udf("array<int>")
    def passing(times: pd.Series, entry: pd.Series) -> pd.Series:
        return pd.Series([passing_positions(np.asarray(t), None if e < 0 else int(e), period)
                          for t, e in zip(times, entry, strict=True)])

    at = F.unix_micros("ts")
    spans = (requests.filter(F.col("ts").isNotNull())
             .groupBy("key", F.floor(at / width).alias("span"))
             .agg(F.sort_array(F.collect_set(F.struct(at.alias("at"), "run", "seq"))).alias("asked")))
    leaving = spans.select("key", "span", exits(F.col("asked.at"), "span").alias("leaving"))
    chained = leaving.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("span", "leaving"))).alias("spans"))
    entered = (chained.select("key", "spans.span", entries(F.col("spans.leaving")).alias("entry"))
               .select("key", F.explode(F.arrays_zip("span", "entry")).alias("s"))
               .select(F.col("key").alias("_key"), F.col("s.span").alias("_span"), F.col("s.entry").alias("entry")))
    decided = spans.join(entered, F.col("key").eqNullSafe(F.col("_key")) & (F.col("span") == F.col("_span")))
    positions = passing(F.col("asked.at"), F.coalesce("entry", F.lit(-1)))
    return (decided.select("key", "asked", positions.alias("positions"))
            .select("key", F.explode(F.transform("positions", lambda i: F.get("asked", i))).alias("r"))
            .select("r.run", "r.seq", "key", F.timestamp_micros("r.at").alias("ts")))
