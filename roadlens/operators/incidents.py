"""Cleaning stored events into incidents, and the incident reports.

An incident is the first complete stored event per (category, UTC day,
0.001-degree cell). Reports count incidents whose id is neither null nor
empty, so a group's total may be 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numeric import positive_zero, round_exact
from roadlens.functions.text import (
    UNICODE_WHITESPACE,
    UNKNOWN_DISTRICT,
    UNNAMED_STREET,
    UNSPECIFIED_SUBTYPE,
    default_if_empty,
    incident_category,
    is_blank_or_null,
)
from roadlens.operators.events import STORED_EVENTS_SQL, first_per_key

INCIDENT_COLUMNS = ["id", "fecha", "tipo_incidente", "subtipo", "comuna", "calle", "latitud", "longitud"]
INCIDENT_DDL = ("id STRING, fecha DATE, tipo_incidente STRING, subtipo STRING, comuna STRING, "
                "calle STRING, latitud DOUBLE, longitud DOUBLE")

# Decimal places of the dedup cell and of the published coordinates.
CELL_PLACES = 3
COORD_PLACES = 5


def complete_events(stored: DataFrame) -> DataFrame:
    """Stored events with both coordinates and a non-empty type; 0,0 stays."""
    return stored.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()
                         & ~is_blank_or_null(F.col("type")))


CELL_KEY = ["tipo_incidente", "fecha", "_cell_lat", "_cell_lon"]


def incident_keys(stored: DataFrame, cell_places: int = CELL_PLACES) -> DataFrame:
    """Complete stored events with their dedup key columns (CELL_KEY) added."""
    return complete_events(stored).select(
        "*",
        F.to_date("observed_at").alias("fecha"),
        incident_category(F.col("type")).alias("tipo_incidente"),
        positive_zero(round_exact(F.col("lat"), cell_places)).alias("_cell_lat"),
        positive_zero(round_exact(F.col("lon"), cell_places)).alias("_cell_lon"),
    )


def project_incidents(keyed: DataFrame, coord_places: int = COORD_PLACES,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """The incident columns of keyed events, plus their ``ingest_seq`` and ``extra`` columns."""
    return keyed.select(
        "ingest_seq",
        *extra,
        F.col("source_id").alias("id"),
        "fecha",
        "tipo_incidente",
        default_if_empty(F.col("subtype"), UNSPECIFIED_SUBTYPE, strip=False).alias("subtipo"),
        F.upper(default_if_empty(F.col("city"), UNKNOWN_DISTRICT, strip=True)).alias("comuna"),
        default_if_empty(F.col("street"), UNNAMED_STREET, strip=True).alias("calle"),
        round_exact(F.col("lat"), coord_places).alias("latitud"),
        round_exact(F.col("lon"), coord_places).alias("longitud"),
    )


def incidents_with_seq(stored: DataFrame, cell_places: int = CELL_PLACES,
                       coord_places: int = COORD_PLACES) -> DataFrame:
    """Incidents plus the ``ingest_seq`` of the stored event each came from."""
    first = first_per_key(incident_keys(stored, cell_places), CELL_KEY, ["ingest_seq"])
    return project_incidents(first, coord_places)


def incidents_with_time(stored: DataFrame) -> DataFrame:
    """Incidents plus the collection time (``observed_at``) of the event each came from."""
    first = first_per_key(incident_keys(stored), CELL_KEY, ["ingest_seq"])
    return project_incidents(first, extra=("observed_at",))


def homogenize(stored: DataFrame) -> DataFrame:
    """The eight incident columns (see INCIDENT_COLUMNS)."""
    return incidents_with_seq(stored).select(*INCIDENT_COLUMNS)


def counted_id(id_col: str = "id") -> Column:
    """Count of ids that are neither null nor empty."""
    c = F.col(id_col)
    return F.count(F.when(c.isNotNull() & (c != F.lit("")), F.lit(1)))


def report_by_type(incidents: DataFrame) -> DataFrame:
    return (incidents.groupBy(F.col("tipo_incidente").alias("tipo"))
            .agg(counted_id().alias("total")))


def report_by_comuna(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("comuna").agg(counted_id().alias("total"))


def report_temporal(incidents: DataFrame) -> DataFrame:
    return (incidents.groupBy("fecha", "comuna", F.col("tipo_incidente").alias("tipo"))
            .agg(counted_id().alias("total")))


def bounded_incidents(incidents: DataFrame, min_lon: float = -70.70, max_lon: float = -70.60,
                      min_lat: float = -33.50, max_lat: float = -33.40) -> DataFrame:
    """Incidents whose published 5-decimal point lies in the box, edges included."""
    return incidents.filter(F.col("longitud").between(F.lit(min_lon), F.lit(max_lon))
                            & F.col("latitud").between(F.lit(min_lat), F.lit(max_lat)))


def cleaning_funnel(stored: DataFrame) -> DataFrame:
    """Row counts through cleaning: stored, complete, incidents."""
    null = F.lit(None).cast("bigint")
    counts = stored.agg(
        F.count(F.lit(1)).alias("stored"),
        F.count(F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull()
                       & ~is_blank_or_null(F.col("type")), F.lit(1))).alias("complete"),
        null.alias("incidents"),
    )
    n_incidents = homogenize(stored).agg(null.alias("stored"), null.alias("complete"),
                                         F.count(F.lit(1)).alias("incidents"))
    # Two one-row aggregates stacked and folded into one row.
    both = counts.unionByName(n_incidents)
    return both.agg(*[F.max(c).alias(c) for c in ("stored", "complete", "incidents")])


def rank_by_total(report: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``rank`` = 1 + number of rows of the same group with a larger total.

    Computed from the histogram of totals rather than a window over the whole
    report: a report of N counted incidents has at most sqrt(2N) distinct
    totals, so the histogram is small enough to rank in one task and to
    broadcast back, and the report itself is never gathered into one task.
    """
    hist = report.groupBy(*group_cols, "total").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy(F.col("total").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.withColumn("rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    return report.join(F.broadcast(ranks), [*group_cols, "total"], "left")


def report_rollup_check(by_type: DataFrame, by_comuna: DataFrame, temporal: DataFrame) -> DataFrame:
    """One row per consistency check between the three reports."""
    null = F.lit(None).cast("bigint")
    sums = (by_type.agg(F.sum("total").alias("s"), null.alias("c"), null.alias("t"))
            .unionByName(by_comuna.agg(null.alias("s"), F.sum("total").alias("c"), null.alias("t")))
            .unionByName(temporal.agg(null.alias("s"), null.alias("c"), F.sum("total").alias("t")))
            .agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("s", "c", "t")]))
    sums_row = sums.select(
        F.lit("sums_equal").alias("check"),
        F.when((F.col("s") == F.col("c")) & (F.col("c") == F.col("t")), F.lit(0)).otherwise(F.lit(1))
        .cast("bigint").alias("mismatches"),
    )

    def compare(name: str, key: str, smaller: DataFrame) -> DataFrame:
        rolled = temporal.groupBy(key).agg(F.sum("total").alias("rolled"))
        joined = rolled.join(smaller.select(key, F.col("total").alias("direct")),
                             rolled[key].eqNullSafe(smaller[key]), "full_outer")
        bad = joined.filter(F.col("rolled").isNull() | F.col("direct").isNull()
                            | (F.col("rolled") != F.col("direct")))
        return bad.agg(F.count(F.lit(1)).alias("mismatches")).select(
            F.lit(name).alias("check"), "mismatches")

    out = (sums_row
           .unionByName(compare("temporal_to_type", "tipo", by_type))
           .unionByName(compare("temporal_to_comuna", "comuna", by_comuna)))
    return out.withColumn("ok", F.col("mismatches") == 0)


def top_streets(incidents: DataFrame, n: int = 20) -> DataFrame:
    """The n streets with most incidents (named streets only), ties by name."""
    named = incidents.filter((F.col("calle") != F.lit(UNNAMED_STREET)) & (F.col("calle") != F.lit("")))
    per_street = named.groupBy("calle").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct("comuna").alias("districts"),
    )
    return _ranked_top(per_street, [F.col("incidents").desc(), F.col("calle").asc()], n).select(
        "rank", "calle", "incidents", "districts")


def congestion_zones(incidents: DataFrame, n: int = 20, places: int = 2) -> DataFrame:
    """The n roughly kilometre-wide cells with most congestion incidents."""
    cells = incidents.filter(F.col("tipo_incidente") == F.lit("CONGESTION")).select(
        positive_zero(round_exact(F.col("latitud"), places)).alias("cell_lat"),
        positive_zero(round_exact(F.col("longitud"), places)).alias("cell_lon"),
        "fecha",
    )
    per_cell = cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_distinct("fecha").alias("days"))
    order = [F.col("incidents").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    return _ranked_top(per_cell, order, n).select("rank", "cell_lat", "cell_lon", "incidents", "days")


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First n rows in ``order`` with a 1-based ``rank``.

    The limit runs as a per-partition top-n, so only n rows per task are
    merged; numbering those n rows in one task is then trivial.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_peak_anomalies(temporal: DataFrame, threshold: float = 3.0) -> DataFrame:
    """District-days whose total exceeds the district's daily mean + threshold * sd.

    Every district is measured over every date from the report's first to its
    last day, missing dates counting 0. Zero days never qualify (the total
    would be below the mean), so only the days present are scored; the zero
    days enter the mean and the population standard deviation through the
    span length alone.
    """
    # One row per district-day whatever the event volume; kept persisted so
    # reading the date span below does not clean and count the events twice.
    daily = temporal.groupBy("comuna", "fecha").agg(F.sum("total").alias("total")).persist()
    # The report's date span is a single pair of dates, read back as scalars.
    bounds = daily.agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        span_days = 1
    else:
        span_days = (bounds["hi"] - bounds["lo"]).days + 1
    stats = daily.groupBy("comuna").agg(F.sum("total").cast("double").alias("_sum"))
    stats = stats.withColumn("span_days", F.lit(span_days).cast("double"))
    stats = stats.withColumn("mean", F.col("_sum") / F.col("span_days"))
    # Population variance from the centred sum over present days plus the
    # absent days, each contributing mean**2; computed in two passes to avoid
    # the cancellation of E[x^2] - E[x]^2.
    centred = (daily.join(stats.select("comuna", "mean"), "comuna")
               .groupBy("comuna").agg(
                   F.sum(F.pow(F.col("total") - F.col("mean"), 2)).alias("_present_ss"),
                   F.count(F.lit(1)).alias("_present_days")))
    stats = stats.join(centred, "comuna").withColumn(
        "sd",
        F.sqrt((F.col("_present_ss") + (F.col("span_days") - F.col("_present_days")) * F.pow(F.col("mean"), 2))
               / F.col("span_days")),
    )
    scored = daily.join(stats.select("comuna", "mean", "sd"), "comuna")
    return (scored.filter((F.col("sd") > 0) & (F.col("total") > F.col("mean") + F.lit(threshold) * F.col("sd")))
            .select("comuna", "fecha", F.col("total").cast("bigint").alias("total"), "mean", "sd",
                    ((F.col("total") - F.col("mean")) / F.col("sd")).alias("z")))


def street_hotspots_by_hour(incidents_timed: DataFrame) -> DataFrame:
    """Incidents per named street and UTC hour of day, with the number of days
    the street had an incident at that hour.

    A street that is busy at the same hour on many days shows a high ``dias``;
    one bad day shows a high ``total`` with ``dias`` = 1. Input is
    ``incidents_with_time``. Counted like the reports (ids neither null nor
    empty); all groups are kept, most incidents first.
    """
    named = incidents_timed.filter((F.col("calle") != F.lit(UNNAMED_STREET)) & (F.col("calle") != F.lit("")))
    return (named.groupBy("calle", F.hour("observed_at").alias("hora"))
            .agg(counted_id().alias("total"), F.count_distinct("fecha").alias("dias")))


def district_category_trend(incidents: DataFrame) -> DataFrame:
    """Week-over-week change of incidents per district and category.

    Weeks start on Monday (UTC). A row exists for every week in which the
    group had incidents and for the week after such a week (where the count
    may fall to 0), up to the last week present in the data. ``total_previo``
    is null for the first week of the data, where no earlier week was
    collected; ``cambio_pct`` is null when the previous week had none.

    Built from a full outer join of the weekly counts with themselves shifted
    by a week, so no (district, category) x week grid is ever materialized.
    The first and last week come from a one-row aggregate read as literals;
    the weekly counts (weeks x districts x categories, however many events)
    are kept persisted so the events are cleaned and counted only once.
    """
    weekly = (incidents.groupBy(F.date_trunc("week", F.col("fecha")).cast("date").alias("semana"),
                                "comuna", F.col("tipo_incidente").alias("tipo"))
              .agg(counted_id().alias("total"))).persist()
    bounds = weekly.agg(F.min("semana").alias("first"), F.max("semana").alias("last")).first()
    keys = ["semana", "comuna", "tipo"]
    current = weekly.select(*keys, "total")
    previous = weekly.select(F.date_add("semana", 7).alias("semana"), "comuna", "tipo",
                             F.col("total").alias("_prev"))
    both = current.join(previous, keys, "full_outer")
    in_range = both.filter(F.col("semana") <= F.lit(bounds["last"]))
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    prev = (F.when(F.col("semana") == F.lit(bounds["first"]), F.lit(None).cast("bigint"))
            .otherwise(F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")))
    out = in_range.select(*keys, total.alias("total"), prev.alias("total_previo"))
    return out.select(
        *keys, "total", "total_previo",
        (F.col("total") - F.col("total_previo")).alias("cambio"),
        F.when(F.col("total_previo") > 0,
               F.lit(100.0) * (F.col("total") - F.col("total_previo")) / F.col("total_previo"))
        .alias("cambio_pct"),
    )


# Reference SQL (DuckDB dialect) for incidents and the reports, used by the
# tests. printf('%.nf') rounds the exact binary value, as round_exact does.
def _incidents_sql(extra: str = "") -> str:
    ws = UNICODE_WHITESPACE
    return f"""
WITH stored AS ({STORED_EVENTS_SQL}),
typed AS (
  SELECT *, CAST(observed_at AS DATE) AS fecha,
    CASE upper(type) WHEN 'ACCIDENT' THEN 'ACCIDENTE' WHEN 'JAM' THEN 'CONGESTION'
      WHEN 'ROAD_CLOSED' THEN 'CORTE_RUTA' WHEN 'HAZARD' THEN 'PELIGRO_VIAL'
      WHEN 'WEATHERHAZARD' THEN 'PELIGRO_VIAL' ELSE 'OTRO' END AS tipo_incidente,
    printf('%.3f', lat)::DOUBLE + 0.0 AS cell_lat,
    printf('%.3f', lon)::DOUBLE + 0.0 AS cell_lon
  FROM stored
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND type IS NOT NULL AND type <> ''
)
SELECT source_id AS id, fecha, tipo_incidente,
  CASE WHEN subtype IS NULL OR subtype = '' THEN 'NO_ESPECIFICADO' ELSE subtype END AS subtipo,
  upper(CASE WHEN city IS NULL OR city = '' THEN 'DESCONOCIDA' ELSE trim(city, '{ws}') END) AS comuna,
  CASE WHEN street IS NULL OR street = '' THEN 'SIN NOMBRE' ELSE trim(street, '{ws}') END AS calle,
  printf('%.5f', lat)::DOUBLE AS latitud,
  printf('%.5f', lon)::DOUBLE AS longitud{extra}
FROM typed
QUALIFY row_number() OVER (PARTITION BY tipo_incidente, fecha, cell_lat, cell_lon ORDER BY ingest_seq) = 1
"""


INCIDENTS_SQL = _incidents_sql()
_COUNTED = "count(CASE WHEN id IS NOT NULL AND id <> '' THEN 1 END)"
REPORT_BY_TYPE_SQL = f"SELECT tipo_incidente AS tipo, {_COUNTED} AS total FROM ({INCIDENTS_SQL}) GROUP BY 1"
REPORT_BY_COMUNA_SQL = f"SELECT comuna, {_COUNTED} AS total FROM ({INCIDENTS_SQL}) GROUP BY 1"
REPORT_TEMPORAL_SQL = (f"SELECT fecha, comuna, tipo_incidente AS tipo, {_COUNTED} AS total "
                       f"FROM ({INCIDENTS_SQL}) GROUP BY ALL")
BOUNDED_REPORT_TEMPORAL_SQL = (
    f"SELECT fecha, comuna, tipo_incidente AS tipo, {_COUNTED} AS total FROM ({INCIDENTS_SQL}) "
    f"WHERE longitud BETWEEN -70.70 AND -70.60 AND latitud BETWEEN -33.50 AND -33.40 GROUP BY ALL")
CLEANING_FUNNEL_SQL = f"""
SELECT count(*) AS stored,
       count(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL AND type IS NOT NULL AND type <> '' THEN 1 END)
         AS complete,
       (SELECT count(*) FROM ({INCIDENTS_SQL})) AS incidents
FROM ({STORED_EVENTS_SQL})
"""
TOP_STREETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, calle) AS INTEGER) AS rank, calle, incidents, districts
FROM (SELECT calle, count(*) AS incidents, count(DISTINCT comuna) AS districts
      FROM ({INCIDENTS_SQL}) WHERE calle NOT IN ('SIN NOMBRE', '') GROUP BY calle)
QUALIFY rank <= 20
"""
CONGESTION_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, cell_lat, cell_lon) AS INTEGER) AS rank,
       cell_lat, cell_lon, incidents, days
FROM (SELECT printf('%.2f', latitud)::DOUBLE + 0.0 AS cell_lat, printf('%.2f', longitud)::DOUBLE + 0.0 AS cell_lon,
             count(*) AS incidents, count(DISTINCT fecha) AS days
      FROM ({INCIDENTS_SQL}) WHERE tipo_incidente = 'CONGESTION' GROUP BY 1, 2)
QUALIFY rank <= 20
"""
INCIDENT_REPORTS_SQL = f"""
WITH i AS ({INCIDENTS_SQL}),
r AS (
  SELECT 'by_type' AS report, NULL::DATE AS fecha, NULL AS comuna, tipo_incidente AS tipo, {_COUNTED} AS total
  FROM i GROUP BY tipo_incidente
  UNION ALL
  SELECT 'by_comuna', NULL::DATE, comuna, NULL, {_COUNTED} FROM i GROUP BY comuna
  UNION ALL
  SELECT 'temporal', fecha, comuna, tipo_incidente, {_COUNTED} FROM i GROUP BY fecha, comuna, tipo_incidente)
SELECT report, fecha, comuna, tipo, total,
  CAST(rank() OVER (PARTITION BY report ORDER BY total DESC) AS INTEGER) AS rank
FROM r
"""
STREET_HOTSPOTS_BY_HOUR_SQL = f"""
SELECT calle, CAST(hour(observed_at) AS INTEGER) AS hora, {_COUNTED} AS total, count(DISTINCT fecha) AS dias
FROM ({_incidents_sql(", observed_at")})
WHERE calle NOT IN ('SIN NOMBRE', '')
GROUP BY ALL
"""
DISTRICT_CATEGORY_TREND_SQL = f"""
WITH w AS (
  SELECT CAST(date_trunc('week', fecha) AS DATE) AS semana, comuna, tipo_incidente AS tipo, {_COUNTED} AS total
  FROM ({INCIDENTS_SQL}) GROUP BY ALL),
j AS (
  SELECT coalesce(c.semana, p.semana + 7) AS semana, coalesce(c.comuna, p.comuna) AS comuna,
         coalesce(c.tipo, p.tipo) AS tipo, coalesce(c.total, 0) AS total, p.total AS prev
  FROM w c FULL OUTER JOIN w p ON c.semana = p.semana + 7 AND c.comuna = p.comuna AND c.tipo = p.tipo)
SELECT semana, comuna, tipo, total,
  CASE WHEN semana = (SELECT min(semana) FROM w) THEN NULL ELSE coalesce(prev, 0) END AS total_previo,
  total - (CASE WHEN semana = (SELECT min(semana) FROM w) THEN NULL ELSE coalesce(prev, 0) END) AS cambio,
  CASE WHEN coalesce(prev, 0) > 0 AND semana <> (SELECT min(semana) FROM w)
       THEN 100.0 * (total - prev) / prev END AS cambio_pct
FROM j WHERE semana <= (SELECT max(semana) FROM w)
"""


def start_time_report(incidents: DataFrame, item_starts: DataFrame) -> DataFrame:
    """Incidents by the UTC day they began, and how late collection saw them.

    ``incidents`` carries each incident's ``observed_at``. Incidents of unknown
    start form groups with a null ``start_day``. ``moved`` counts those reported
    under another day than the one they began on.
    """
    named = incidents.filter(F.col("id").isNotNull() & (F.col("id") != ""))
    started = named.join(item_starts.select(F.col("source_id").alias("id"), "started_at"), "id", "left").withColumn(
        "start_day", F.to_date("started_at"))
    delay_us = F.unix_micros(F.col("observed_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))
    return started.groupBy("start_day", "comuna", F.col("tipo_incidente").alias("tipo")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("fecha") != F.col("start_day")).alias("moved"),
        (F.avg(delay_us) / 60e6).alias("mean_delay_min"))


START_TIME_REPORT_SQL = f"""
WITH i AS (SELECT * FROM ({_incidents_sql(", observed_at")}) WHERE id IS NOT NULL AND id <> '')
SELECT CAST(s.started_at AS DATE) AS start_day, i.comuna, i.tipo_incidente AS tipo, count(*) AS total,
  count(*) FILTER (i.fecha <> CAST(s.started_at AS DATE)) AS moved,
  avg(epoch_us(i.observed_at) - epoch_us(s.started_at)) / 60000000.0 AS mean_delay_min
FROM i LEFT JOIN item_starts s ON i.id = s.source_id GROUP BY ALL
"""


def district_forecast(temporal: DataFrame, days: int = 7) -> DataFrame:
    """Forecast of every district's incidents for the latest ``days`` dates and the next one.

    A forecast is the mean of up to ``days`` dates before it, days without
    incidents included, so every weekday weighs the same. Dates without an
    earlier one have no forecast and no row.
    """
    daily = temporal.groupBy("comuna", "fecha").agg(F.sum("total").cast("bigint").alias("_total"))
    span = temporal.agg(F.min("fecha").alias("_first"), F.max("fecha").alias("_last"))
    every_day = (daily.select("comuna").distinct().join(F.broadcast(span))  # one row
                 .select("comuna", "_first", "_last",
                         F.explode(F.sequence("_first", F.date_add("_last", 1))).alias("fecha")))
    before = Window.partitionBy("comuna").orderBy("fecha").rowsBetween(-days, -1)
    filled = every_day.join(daily, ["comuna", "fecha"], "left").withColumn(
        "actual", F.when(F.col("fecha") <= F.col("_last"), F.coalesce("_total", F.lit(0))))
    return (filled.withColumn("forecast", F.avg("actual").over(before))
            .filter((F.col("fecha") > F.date_sub("_last", days)) & (F.col("fecha") > F.col("_first")))
            .select("comuna", "fecha", "actual", "forecast"))
