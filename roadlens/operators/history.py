"""Feed items over time: what each said when, and how many were open at once.

The event table holds only an item's first sighting; these reports read all landed
observations of it. An item that lasts for weeks can hold a large part of them, so its
sightings are ordered in buckets of time, never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.text import (
    UNKNOWN_DISTRICT,
    UNNAMED_STREET,
    UNSPECIFIED_SUBTYPE,
    incident_category,
    strip_unicode,
)
from roadlens.functions.windows import previous_value, running_totals
from roadlens.operators.events import fits_event_table
from roadlens.operators.incidents import complete_events

NO_ID = "no-id"
_BUCKET_US = 6 * 3600 * 1_000_000


def has_own_id(column: str) -> Column:
    """Whether an id names one item: neither null nor empty nor the feed's 'no-id'."""
    return F.col(column).isNotNull() & ~F.col(column).isin("", NO_ID)


def item_history(observations: DataFrame) -> DataFrame:
    """(source_id, version, valid_from, valid_to, tipo_incidente, subtipo, comuna, calle,
    sightings): the versions of every item with an id of its own, numbered from 1.

    A version starts where category, subtype, district or street changes, and holds until
    the next one. A sighting without subtype, city or street keeps the latest known one;
    before any is known, it has the default that incidents have. Rows that land again
    change nothing: of several at one time, the first counts.
    """
    rows = complete_events(observations.filter(fits_event_table(observations) & has_own_id("source_id")))
    first = F.min_by(F.struct("type", "subtype", "city", "street"), "ingest_seq")
    seen = rows.groupBy("source_id", F.unix_micros(F.col("observed_at").cast("timestamp")).alias("_t"), "observed_at").agg(
        first.alias("_row")).select("source_id", "_t", "observed_at", "_row.*")
    told = {"subtipo": ("subtype", F.col("subtype"), UNSPECIFIED_SUBTYPE), "calle": ("street", strip_unicode(F.col("street")), UNNAMED_STREET),
            "comuna": ("city", F.upper(strip_unicode(F.col("city"))), UNKNOWN_DISTRICT)}
    # The largest (time, value) so far is the latest known value.
    known = running_totals(seen, ["source_id"], "_t", bucket_width=_BUCKET_US, maxes={
        f"_{name}": F.when(strip_unicode(F.col(source)) != "", F.struct(F.col("_t").alias("at"), value.alias("value")))
        for name, (source, value, _) in told.items()})
    states = known.select("source_id", "_t", "observed_at", F.struct(
        incident_category(F.col("type")).alias("tipo_incidente"),
        *(F.coalesce(F.col(f"_{name}.value"), F.lit(told[name][2])).alias(name) for name in ("subtipo", "comuna", "calle"))).alias("state"))
    compared = previous_value(states, ["source_id"], "_t", F.col("state"), "_before", _BUCKET_US)
    changed = F.when(F.col("state").eqNullSafe(F.col("_before")), 0).otherwise(1)
    versions = running_totals(compared, ["source_id"], "_t", {"version": changed}, bucket_width=_BUCKET_US).groupBy(
        "source_id", F.col("version").cast("int").alias("version")).agg(
        F.min("observed_at").alias("valid_from"), F.first("state").alias("state"), F.count("*").alias("sightings"))
    following = versions.select("source_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["source_id", "version"], "left").select(
        "source_id", "version", "valid_from", "valid_to", "state.*", "sightings")


def peak_open_incidents(incidents: DataFrame, observations: DataFrame) -> DataFrame:
    """(district, day, incidents, peak, peak_at): per district and UTC day, the incidents
    open at any time, the most open at one moment, and the first such moment.

    ``incidents`` holds (id, district). An incident is open from the first to the last
    sighting of its id, both included. Those without a district or an id of their own are
    left out. One that is still open from the day before counts from 00:00.
    """
    sightings = observations.groupBy(F.col("source_id").alias("id")).agg(
        F.min("observed_at").alias("opened"), F.max("observed_at").alias("closed"))
    open_ = incidents.filter(F.col("district").isNotNull() & has_own_id("id")).join(sightings, "id")
    daily = open_.select("district", "opened", "closed", F.explode(
        F.sequence(F.to_date("opened"), F.to_date("closed"))).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    ends_today = F.to_date("closed") == F.col("day")
    # A day has as many moments as sweeps, whatever the number of incidents.
    moves = F.inline(F.array(
        F.struct(F.greatest("opened", midnight).alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
        F.struct(F.when(ends_today, F.col("closed")).alias("at"), F.lit(0).alias("opens"), F.lit(1).alias("closes"))))
    moments = daily.select("district", "day", moves).filter("at is not null").groupBy("district", "day", "at").agg(
        F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
    until = Window.partitionBy("district", "day").orderBy("at")
    counted = moments.withColumn("open", F.sum("opens").over(until) - F.sum("closes").over(until) + F.col("closes"))
    return counted.groupBy("district", "day").agg(
        F.sum("opens").alias("incidents"), F.max("open").alias("peak"),
        F.max_by("at", F.struct("open", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("earliest"))).alias("peak_at"))
