"""The stored event table: admission rules, first-per-id dedup and its reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.text import UNICODE_WHITESPACE, UNKNOWN_DISTRICT, default_if_empty, incident_category
from roadlens.functions.windows import running_totals

# Longest text, in Unicode characters, each column of the event table holds.
TEXT_LIMITS = (("source_id", 100), ("type", 50), ("subtype", 50), ("street", 200), ("city", 100))


def fits_event_table(df: DataFrame) -> Column:
    """True for rows whose text fits the event table's column limits."""
    cond = F.lit(True)
    for name, limit in TEXT_LIMITS:
        c = F.col(name)
        cond = cond & (c.isNull() | (F.length(c) <= F.lit(limit)))
    return cond


def first_per_key(df: DataFrame, key: list[str], order: list[str], keep_null_key: str | None = None) -> DataFrame:
    """Keep the first row (lowest ``order``) per ``key``.

    Planned as a window with a group limit of one, which Spark also applies
    before the shuffle, so a key repeated millions of times leaves each map
    task as a single row. When ``keep_null_key`` names a key column, rows with
    a null there are all kept: each gets its own group (keyed by the order
    columns), so they neither collapse nor pile up in one partition.
    """
    parts = [F.col(k) for k in key]
    if keep_null_key is not None:
        for o in order:
            parts.append(F.when(F.col(keep_null_key).isNull(), F.col(o)))
    w = Window.partitionBy(*parts).orderBy(*[F.col(o) for o in order])
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def dedup_source_id(observations: DataFrame) -> DataFrame:
    """Stored events: drop rows the table cannot hold, then the first row per source id.

    Rejected rows never claim an id. Null ids always pass; 'no-id' is an
    ordinary id. Idempotent and independent of row order.
    """
    valid = observations.filter(fits_event_table(observations))
    return first_per_key(valid, ["source_id"], ["ingest_seq"], keep_null_key="source_id")


def stored_ids(observations: DataFrame) -> DataFrame:
    """The source id of every stored event, null ones included.

    Which row of an id is stored doesn't matter here, so no rows are ordered.
    """
    own_row = F.when(F.col("source_id").isNull(), F.col("ingest_seq"))
    return observations.filter(fits_event_table(observations)).select(
        "source_id", own_row.alias("_row")).distinct().select("source_id")


def count_events(stored: DataFrame) -> DataFrame:
    return stored.agg(F.count(F.lit(1)).alias("events"))


def raw_by_type(stored: DataFrame) -> DataFrame:
    return stored.groupBy("type").agg(F.count(F.lit(1)).alias("total"))


def raw_by_city(stored: DataFrame) -> DataFrame:
    return stored.groupBy("city").agg(F.count(F.lit(1)).alias("total"))


def raw_temporal(stored: DataFrame) -> DataFrame:
    return (stored.groupBy(F.to_date("observed_at").alias("day"), "city", "type")
            .agg(F.count(F.lit(1)).alias("total")))


def sample_events(stored: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """Up to n stored events drawn without replacement.

    Each row gets a pseudo-random rank from a keyed hash of (seed, ingest_seq)
    and the n smallest ranks win; this plans as a per-partition top-n, so only
    n rows per task reach the final merge.
    """
    rank = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("ingest_seq").cast("string")))
    return (stored.select("ingest_seq", "source_id", "lon", "lat")
            .orderBy(rank, F.col("ingest_seq")).limit(n))


def within_bounds(stored: DataFrame, min_lon: float = -70.70, max_lon: float = -70.60,
                  min_lat: float = -33.50, max_lat: float = -33.40) -> DataFrame:
    """Stored events inside a lon/lat box, edges included."""
    return stored.filter(
        F.col("lon").between(F.lit(min_lon), F.lit(max_lon))
        & F.col("lat").between(F.lit(min_lat), F.lit(max_lat))
    ).select("ingest_seq", "source_id", "lon", "lat", "type", "city")


def convert_points(stored: DataFrame) -> DataFrame:
    """Each point as WKT ``POINT(lon lat)`` and the coordinates read back from it.

    Doubles are written with Java's shortest round-trip text, so reading the
    text back gives the same double.
    """
    wkt = F.when(
        F.col("lon").isNotNull() & F.col("lat").isNotNull(),
        F.concat(F.lit("POINT("), F.col("lon").cast("string"), F.lit(" "),
                 F.col("lat").cast("string"), F.lit(")")),
    )
    pattern = r"^POINT\((\S+) (\S+)\)$"
    return (stored.select("ingest_seq", wkt.alias("wkt"))
            .withColumn("lon_back", F.regexp_extract(F.col("wkt"), pattern, 1).try_cast("double"))
            .withColumn("lat_back", F.regexp_extract(F.col("wkt"), pattern, 2).try_cast("double")))


def approx_distinct_sources(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null source ids and exact rows per UTC day.

    HyperLogLog++ sketches merge map-side, so memory per day is fixed.
    """
    return (observations.groupBy(F.to_date("observed_at").alias("day"))
            .agg(F.approx_count_distinct("source_id", rsd).alias("sources"),
                 F.count(F.lit(1)).alias("rows")))


def jam_persistence(observations: DataFrame) -> DataFrame:
    """How long each traffic jam lasted: one row per jam source id.

    A jam is an observation whose raw type maps to the congestion category.
    ``sweeps`` counts the distinct collection times the jam was seen at, so
    replayed copies of one sighting count once; ``minutes_seen`` is the time
    from the first to the last sighting. District and street are those of the
    first sighting (lowest collection time, then landing order). Observations
    without an id (null or 'no-id') cannot be followed and are left out.

    Every aggregate merges map-side and the distinct count is planned on
    (id, time) first, so an id seen in every sweep spreads over many tasks.
    """
    jams = observations.filter((incident_category(F.col("type")) == F.lit("CONGESTION"))
                               & F.col("source_id").isNotNull() & (F.col("source_id") != F.lit("no-id")))
    first = F.struct("observed_at", "ingest_seq")
    per_jam = jams.groupBy("source_id").agg(
        F.min_by(F.upper(default_if_empty(F.col("city"), UNKNOWN_DISTRICT, strip=True)), first).alias("comuna"),
        F.min_by("street", first).alias("calle"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        F.count_distinct("observed_at").alias("sweeps"),
    )
    elapsed_us = (F.unix_micros(F.col("last_seen").cast("timestamp"))
                  - F.unix_micros(F.col("first_seen").cast("timestamp")))
    return per_jam.withColumn("minutes_seen", elapsed_us / F.lit(60_000_000.0))


def alert_lifetimes(observations: DataFrame) -> DataFrame:
    """How long items of each incident category stay on the map.

    Per (category, source id): the distinct collection times it was seen at
    (sweeps) and the minutes from its first to its last sighting. Per
    category: the ids, those seen in a single sweep, and the mean sweeps and
    mean and largest minutes seen. Ids that cannot be followed (null or
    'no-id') are left out. Both aggregations merge map-side, so the road
    closure seen in every sweep is counted in parallel like any other id.
    """
    followed = observations.filter(F.col("source_id").isNotNull() & (F.col("source_id") != F.lit("no-id")))
    per_id = followed.groupBy(incident_category(F.col("type")).alias("tipo"), "source_id").agg(
        F.count_distinct("observed_at").alias("sweeps"),
        F.min("observed_at").alias("_first"),
        F.max("observed_at").alias("_last"),
    )
    minutes = (F.unix_micros(F.col("_last").cast("timestamp"))
               - F.unix_micros(F.col("_first").cast("timestamp"))) / F.lit(60_000_000.0)
    return per_id.withColumn("_minutes", minutes).groupBy("tipo").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("sweeps") == 1).alias("single_sweep_ids"),
        F.avg("sweeps").alias("mean_sweeps"),
        F.avg("_minutes").alias("mean_minutes"),
        F.max("_minutes").alias("max_minutes"),
    )


def landing_delay(observations: DataFrame, bucket_width: int = 65536) -> DataFrame:
    """How late observations land, per UTC day of collection.

    A row's delay is how far its collection time lies behind the latest
    collection time landed so far (all rows up to its ``ingest_seq``); a row
    is late when that is above 0. Replayed copies land late by construction
    and count as late rows. The counts of rows later than a minute, an hour
    and a day show which watermark delay a stream over the landed rows needs
    so that none of them is dropped.

    The landed-so-far maximum is a bucketed running maximum over
    ``ingest_seq`` (``running_totals``): buckets of ``bucket_width`` landing
    positions are scanned in parallel and only one summary row per bucket is
    ordered in a single task.
    """
    timed = observations.select("ingest_seq", "observed_at",
                                F.unix_micros(F.col("observed_at").cast("timestamp")).alias("_t"))
    fronts = running_totals(timed, [], "ingest_seq", maxes={"_front": F.col("_t")}, bucket_width=bucket_width)
    delay_s = (F.col("_front") - F.col("_t")) / F.lit(1_000_000.0)
    delayed = fronts.select(F.to_date("observed_at").alias("day"), delay_s.alias("delay_s"))
    return delayed.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_s") > 0).alias("late_rows"),
        F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > 60).alias("late_over_1m"),
        F.count_if(F.col("delay_s") > 3600).alias("late_over_1h"),
        F.count_if(F.col("delay_s") > 86400).alias("late_over_1d"),
    )


# Reference SQL (DuckDB dialect) for the stored event table, used by the tests
# as an independent statement of the same rules.
STORED_EVENTS_SQL = """
SELECT * FROM observations
WHERE (source_id IS NULL OR length(source_id) <= 100)
  AND (type IS NULL OR length(type) <= 50)
  AND (subtype IS NULL OR length(subtype) <= 50)
  AND (street IS NULL OR length(street) <= 200)
  AND (city IS NULL OR length(city) <= 100)
QUALIFY source_id IS NULL
     OR row_number() OVER (PARTITION BY source_id ORDER BY ingest_seq) = 1
"""

COUNT_EVENTS_SQL = f"SELECT count(*) AS events FROM ({STORED_EVENTS_SQL})"
RAW_BY_TYPE_SQL = f"SELECT type, count(*) AS total FROM ({STORED_EVENTS_SQL}) GROUP BY type"
RAW_BY_CITY_SQL = f"SELECT city, count(*) AS total FROM ({STORED_EVENTS_SQL}) GROUP BY city"
RAW_TEMPORAL_SQL = (f"SELECT CAST(observed_at AS DATE) AS day, city, type, count(*) AS total "
                    f"FROM ({STORED_EVENTS_SQL}) GROUP BY ALL")
WITHIN_BOUNDS_SQL = (f"SELECT ingest_seq, source_id, lon, lat, type, city FROM ({STORED_EVENTS_SQL}) "
                     f"WHERE lon BETWEEN -70.70 AND -70.60 AND lat BETWEEN -33.50 AND -33.40")
JAM_PERSISTENCE_SQL = f"""
SELECT source_id,
  arg_min_null(upper(CASE WHEN city IS NULL OR city = '' THEN 'DESCONOCIDA' ELSE trim(city, '{UNICODE_WHITESPACE}') END),
          (observed_at, ingest_seq)) AS comuna,
  arg_min_null(street, (observed_at, ingest_seq)) AS calle,
  min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(DISTINCT observed_at) AS sweeps,
  (epoch_us(max(observed_at)) - epoch_us(min(observed_at))) / 60000000.0 AS minutes_seen
FROM observations
WHERE upper(type) = 'JAM' AND source_id IS NOT NULL AND source_id <> 'no-id'
GROUP BY source_id
"""
LANDING_DELAY_SQL = """
WITH d AS (
  SELECT CAST(observed_at AS DATE) AS day,
    (epoch_us(max(observed_at) OVER (ORDER BY ingest_seq ROWS UNBOUNDED PRECEDING)) - epoch_us(observed_at))
      / 1000000.0 AS delay_s
  FROM observations)
SELECT day, count(*) AS rows, count(*) FILTER (delay_s > 0) AS late_rows, max(delay_s) AS max_delay_s,
  count(*) FILTER (delay_s > 60) AS late_over_1m, count(*) FILTER (delay_s > 3600) AS late_over_1h,
  count(*) FILTER (delay_s > 86400) AS late_over_1d
FROM d GROUP BY day
"""
ALERT_LIFETIMES_SQL = """
WITH per_id AS (
  SELECT CASE upper(type) WHEN 'ACCIDENT' THEN 'ACCIDENTE' WHEN 'JAM' THEN 'CONGESTION'
      WHEN 'ROAD_CLOSED' THEN 'CORTE_RUTA' WHEN 'HAZARD' THEN 'PELIGRO_VIAL'
      WHEN 'WEATHERHAZARD' THEN 'PELIGRO_VIAL' ELSE 'OTRO' END AS tipo,
    source_id, count(DISTINCT observed_at) AS sweeps,
    (epoch_us(max(observed_at)) - epoch_us(min(observed_at))) / 60000000.0 AS minutes
  FROM observations WHERE source_id IS NOT NULL AND source_id <> 'no-id' GROUP BY ALL)
SELECT tipo, count(*) AS ids, count(*) FILTER (sweeps = 1) AS single_sweep_ids, avg(sweeps) AS mean_sweeps,
  avg(minutes) AS mean_minutes, max(minutes) AS max_minutes
FROM per_id GROUP BY tipo
"""
