"""What the lookup service would serve: event entries with a lifetime and
published report entries, resolved as of each request's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numeric import percent
from roadlens.operators.events import STORED_EVENTS_SQL
from roadlens.functions.windows import asof_latest, previous_time

REPORT_PREFIX = "analytics:"

# Lower edges, in seconds, of the bins of time between two lookups of a key.
GAP_BIN_EDGES = (0, 1, 5, 15, 30, 60, 120, 300, 900, 3600)


def decode_string_table(value: Column) -> Column:
    """A JSON array of arrays of strings as ``array<array<string>>``.

    Null when the text does not parse or holds anything else (numbers, nulls,
    nested objects), so "decodes" means exactly that shape.
    """
    parsed = F.try_parse_json(value)
    outer = F.try_variant_get(parsed, "$", "array<variant>")

    def row_ok(row: Column) -> Column:
        cells = F.try_variant_get(row, "$", "array<variant>")
        return cells.isNotNull() & F.forall(cells, lambda c: F.schema_of_variant(c) == F.lit("STRING"))

    table = F.transform(outer, lambda row: F.transform(
        F.try_variant_get(row, "$", "array<variant>"), lambda c: F.variant_get(c, "$", "string")))
    return F.when(outer.isNotNull() & F.forall(outer, row_ok), table)


def unexpired_lookup(reads: DataFrame, entries: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """For each read, the latest write of its key at or before it, served only
    while unexpired (``ts < expires_at``; a null expiry never expires)."""
    matched = asof_latest(reads, entries, "key", "ts", "written_at", ["value", "expires_at"],
                          bucket_seconds=bucket_seconds)
    live = F.col("match").isNotNull() & (
        F.col("match.expires_at").isNull() | (F.col("ts") < F.col("match.expires_at")))
    return matched.select(
        *reads.columns,
        F.when(live, F.col("match.value")).alias("value"),
        F.when(live, F.col("match.written_at")).alias("written_at"),
    )


def tiered_lookup(served: DataFrame, stored: DataFrame) -> DataFrame:
    """Cache tier when an unexpired entry exists, else the stored event by id.

    The stored side has at most one row per non-null id, so the join never
    multiplies rows; a hot key on the request side is split by adaptive skew
    handling.
    """
    events = stored.filter(F.col("source_id").isNotNull()).select(
        F.col("source_id").alias("_sid"), F.col("ingest_seq").alias("_seq"),
        F.col("lon").alias("_lon"), F.col("lat").alias("_lat"), F.col("type").alias("_type"))
    tiered = served.withColumn("tier", F.when(F.col("value").isNotNull(), F.lit("CACHE")).otherwise(F.lit("DB")))
    joined = tiered.join(events, (F.col("tier") == F.lit("DB")) & (F.col("key") == F.col("_sid")), "left")
    return joined.select(
        "run", "seq", "key", "tier",
        F.col("_seq").alias("ingest_seq"), F.col("_lon").alias("lon"), F.col("_lat").alias("lat"),
        F.col("_type").alias("type"),
        ((F.col("tier") == F.lit("DB")) & F.col("_seq").isNotNull()).alias("refill"),
    )


def ttl_hit_rate(served: DataFrame) -> DataFrame:
    agg = served.groupBy("run").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count("value").alias("served"),
        F.count(F.when(F.col("outcome") == F.lit("hit"), F.lit(1))).alias("logged_hits"),
    )
    return agg.select("run", "reads", "served", percent(F.col("served"), F.col("reads")).alias("ttl_hit_rate"),
                      "logged_hits", percent(F.col("logged_hits"), F.col("reads")).alias("logged_hit_rate"))


def numbered(entries: DataFrame) -> DataFrame:
    """Entries with the number of the run that published them; others have 0."""
    return entries if "write_no" in entries.columns else entries.withColumn("write_no", F.lit(0).cast("long"))


def report_entries(entries: DataFrame) -> DataFrame:
    return numbered(entries).filter(F.col("key").startswith(REPORT_PREFIX))


def published_report_state(entries: DataFrame) -> DataFrame:
    """Current value of each published report key, decoded."""
    current = report_entries(entries).groupBy("key").agg(
        F.count(F.lit(1)).alias("writes"),
        F.max_by(F.struct("written_at", "value"), F.struct("written_at", "write_no")).alias("_cur"),
    )
    table = decode_string_table(F.col("_cur.value"))
    return current.select(
        "key",
        F.expr(f"substring(key, {len(REPORT_PREFIX) + 1})").alias("report"),
        "writes",
        F.col("_cur.written_at").alias("written_at"),
        table.isNotNull().alias("decodes"),
        F.size(table).cast("bigint").alias("_n"),
    ).withColumn("rows", F.when(F.col("decodes"), F.col("_n"))).drop("_n")


def report_lookup(requests: DataFrame, entries: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Each analytical request answered from the report entry current at its
    time, one row per report row; no entry, undecodable or empty gives one
    row of nulls.

    Requests are matched to the time of an entry alone, and each entry is
    decoded once, not once per request."""
    reqs = requests.select("run", "seq", F.col("key").alias("report"), "ts",
                           F.concat(F.lit(REPORT_PREFIX), F.col("key")).alias("entry_key"))
    tables = report_entries(entries).groupBy(F.col("key").alias("entry_key"), "written_at").agg(
        F.max_by("value", F.struct("write_no", "value")).alias("_value")).select("entry_key", "written_at", decode_string_table(F.col("_value")).alias("_table"))
    matched = asof_latest(reqs, tables.select("entry_key", "written_at"), "entry_key", "ts", "written_at", [],
                          bucket_seconds=bucket_seconds).withColumn("written_at", F.col("match.written_at"))
    decoded = matched.join(tables, ["entry_key", "written_at"], "left")
    return decoded.select("run", "seq", "report", F.posexplode_outer("_table").alias("row_pos", "cells")).select(
        "run", "seq", "report", F.col("row_pos").cast("int"), "cells")


def report_serving_view(requests: DataFrame, entries: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Per analytical request, the report entry it would be served: that
    entry's ``written_at``, whether its value decodes and its row count.

    Each entry is decoded once, where it was written, and only its
    (time, decodes, rows) summary takes part in the as-of match, so the cost
    does not grow with requests x report size. No entry gives nulls;
    an entry that does not decode gives ``decodes`` false and null rows.
    """
    reqs = requests.select("run", "seq", F.col("key").alias("report"), "ts",
                           F.concat(F.lit(REPORT_PREFIX), F.col("key")).alias("entry_key"))
    table = decode_string_table(F.col("value"))
    writes = report_entries(entries).select(
        F.col("key").alias("entry_key"), "written_at",
        table.isNotNull().alias("decodes"), F.size(table).cast("bigint").alias("_size"))
    writes = writes.withColumn("rows", F.when(F.col("decodes"), F.col("_size"))).drop("_size")
    matched = asof_latest(reqs, writes, "entry_key", "ts", "written_at", ["decodes", "rows"],
                          bucket_seconds=bucket_seconds)
    return matched.select("run", "seq", "report", "ts", F.col("match.written_at").alias("written_at"),
                          F.col("match.decodes").alias("decodes"), F.col("match.rows").alias("rows"))


def key_reuse_gaps(reads: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Distribution of the seconds between consecutive lookups of each key.

    Gaps are measured within a run (runs are separate load tests), in request
    time order with the request number breaking ties. Each gap falls in the
    bin [bin_lower_s, bin_upper_s) of GAP_BIN_EDGES (the last bin has no upper
    edge); only non-empty bins are listed. ``share`` is the bin's part of the
    key's gaps and ``cumulative_share`` the part shorter than ``bin_upper_s``,
    so the row with ``bin_upper_s`` = 60 says how many repeats a 60-second
    entry lifetime could serve.

    The previous lookup comes from time-bucketed windows (see
    ``previous_time``), so the hottest key is never ordered in one task; the
    bins are counted map-side before the shuffle.
    """
    timed = reads.filter(F.col("ts").isNotNull())
    with_prev = previous_time(timed, ["run", "key"], "ts", "seq", bucket_seconds=bucket_seconds)
    gap_s = (F.unix_micros(F.col("ts")) - F.col("previous_us")) / F.lit(1_000_000.0)
    lower = None
    for edge in reversed(GAP_BIN_EDGES):
        lower = (F.when(F.col("gap_s") >= F.lit(float(edge)), F.lit(edge)) if lower is None
                 else lower.when(F.col("gap_s") >= F.lit(float(edge)), F.lit(edge)))
    upper = None
    for low, high in zip(GAP_BIN_EDGES, GAP_BIN_EDGES[1:]):
        upper = (F.when(F.col("bin_lower_s") == F.lit(low), F.lit(high)) if upper is None
                 else upper.when(F.col("bin_lower_s") == F.lit(low), F.lit(high)))
    gaps = (with_prev.filter(F.col("previous_us").isNotNull())
            .select("key", gap_s.alias("gap_s"))
            .select("key", lower.alias("bin_lower_s")))
    bins = gaps.groupBy("key", "bin_lower_s").agg(F.count(F.lit(1)).alias("gaps"))
    per_key = Window.partitionBy("key")
    upto = per_key.orderBy("bin_lower_s").rowsBetween(Window.unboundedPreceding, 0)
    return bins.select(
        "key", "bin_lower_s", upper.alias("bin_upper_s"), "gaps",
        (F.col("gaps") / F.sum("gaps").over(per_key)).alias("share"),
        (F.sum("gaps").over(upto) / F.sum("gaps").over(per_key)).alias("cumulative_share"),
    )


# Reference SQL (DuckDB dialect) used by the tests: DuckDB's ASOF JOIN picks
# the latest write at or before each read.
_OPERATIONAL_READS_SQL = ("SELECT * FROM access_log WHERE workload = 'operational' "
                          "QUALIFY row_number() OVER (PARTITION BY run, seq) = 1")

UNEXPIRED_LOOKUP_SQL = f"""
SELECT r.run, r.seq, r.key, r.ts,
  CASE WHEN e.written_at IS NOT NULL AND (e.expires_at IS NULL OR r.ts < e.expires_at) THEN e.value END AS value,
  CASE WHEN e.written_at IS NOT NULL AND (e.expires_at IS NULL OR r.ts < e.expires_at) THEN e.written_at END
    AS written_at
FROM ({_OPERATIONAL_READS_SQL}) r
ASOF LEFT JOIN keyed_entries e ON r.key = e.key AND r.ts >= e.written_at
"""

TTL_HIT_RATE_SQL = f"""
SELECT run, count(*) AS reads, count(value) AS served, 100.0 * count(value) / count(*) AS ttl_hit_rate,
  count(*) FILTER (outcome = 'hit') AS logged_hits,
  100.0 * count(*) FILTER (outcome = 'hit') / count(*) AS logged_hit_rate
FROM (SELECT r.run, r.outcome,
        CASE WHEN e.written_at IS NOT NULL AND (e.expires_at IS NULL OR r.ts < e.expires_at) THEN e.value END
          AS value
      FROM ({_OPERATIONAL_READS_SQL}) r
      ASOF LEFT JOIN keyed_entries e ON r.key = e.key AND r.ts >= e.written_at)
GROUP BY run
"""

def _gap_bins_sql() -> str:
    lower = " ".join(f"WHEN gap_s >= {e} THEN {e}" for e in reversed(GAP_BIN_EDGES))
    upper = " ".join(f"WHEN {a} THEN {b}" for a, b in zip(GAP_BIN_EDGES, GAP_BIN_EDGES[1:]))
    return f"""
WITH g AS (
  SELECT key, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY run, key ORDER BY ts, seq)) / 1000000.0 AS gap_s
  FROM ({_OPERATIONAL_READS_SQL}) WHERE ts IS NOT NULL),
b AS (SELECT key, CASE {lower} END AS bin_lower_s, count(*) AS gaps FROM g WHERE gap_s IS NOT NULL GROUP BY ALL)
SELECT key, bin_lower_s, CASE bin_lower_s {upper} END AS bin_upper_s, gaps,
  gaps / sum(gaps) OVER (PARTITION BY key) AS share,
  sum(gaps) OVER (PARTITION BY key ORDER BY bin_lower_s ROWS UNBOUNDED PRECEDING) / sum(gaps) OVER (PARTITION BY key)
    AS cumulative_share
FROM b
"""


KEY_REUSE_GAPS_SQL = _gap_bins_sql()

TIERED_LOOKUP_SQL = f"""
SELECT u.run, u.seq, u.key, CASE WHEN u.value IS NOT NULL THEN 'CACHE' ELSE 'DB' END AS tier,
  s.ingest_seq, s.lon, s.lat, s.type, (u.value IS NULL AND s.ingest_seq IS NOT NULL) AS refill
FROM ({UNEXPIRED_LOOKUP_SQL}) u
LEFT JOIN ({STORED_EVENTS_SQL}) s ON u.value IS NULL AND s.source_id IS NOT NULL AND u.key = s.source_id
"""


def live_entries(entries: DataFrame, now: Column) -> DataFrame:
    """(key, value, written_at, expires_at) of each key's latest write up to
    ``now``, where it hasn't expired; of writes at one time the one published last
    counts, then the longest-lived."""
    order = F.struct("written_at", "write_no", F.col("expires_at").isNull(), "expires_at")
    current = numbered(entries).filter(F.col("written_at") <= now).groupBy("key").agg(
        F.max_by(F.struct("value", "written_at", "expires_at"), order).alias("_entry")).select("key", "_entry.*")
    return current.filter(F.col("expires_at").isNull() | (F.col("expires_at") > now))
