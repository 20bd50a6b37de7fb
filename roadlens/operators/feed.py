"""From archived browser captures to normalized road events.

capture log entries -> feed responses -> fetched bodies -> raw items ->
normalized events -> validated events. Raw items stay ``VARIANT`` so an
absent key and a key holding JSON null remain different, as the feed's rules
need: a ``speed`` key makes a jam whatever its value, and defaults apply only
to absent keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.geo import haversine_m
from roadlens.functions.text import UNNAMED_STREET, default_if_empty
from roadlens.functions.windows import previous_time
from roadlens.operators.events import TEXT_LIMITS

CAPTURE_MESSAGE_SCHEMA = (
    "message STRUCT<method: STRING, params: STRUCT<requestId: STRING, response: STRUCT<url: STRING>>>"
)
# Log entries that carry a live-feed response.
FEED_METHOD = "Network.responseReceived"
FEED_URL_PART = "live-map/api/georss"

# Defaults for absent item keys.
ABSENT_TYPE = "UNKNOWN"
ABSENT_ID = "no-id"
ABSENT_CITY = "Santiago"
JAM_TYPE = "JAM"


def json_document(text: Column) -> Column:
    """The text as one JSON value (VARIANT), or null if it isn't exactly one.

    The parser ignores what follows the first value, so the text is parsed as
    the only element of an array, where anything left over is an error.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.when(F.size(elements) == 1, F.get(elements, 0))


def capture_log_scan(capture_log: DataFrame) -> DataFrame:
    """Feed response entries of the capture log with their request ids.

    Entries that are not valid JSON are left out.
    """
    msg = F.from_json(F.col("message"), CAPTURE_MESSAGE_SCHEMA)["message"]
    parsed = capture_log.select("capture_id", "entry_seq", msg.alias("m"),
                                json_document(F.col("message")).isNotNull().alias("_valid"))
    return parsed.filter(
        F.col("_valid") & (F.col("m.method") == F.lit(FEED_METHOD))
        & F.col("m.params.response.url").contains(FEED_URL_PART)
        & F.col("m.params.requestId").isNotNull()
    ).select("capture_id", "entry_seq", F.col("m.params.requestId").alias("request_id"),
             F.col("m.params.response.url").alias("url"))


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with exact repeats (a fetch landed twice) removed."""
    return payloads.distinct()


def attach_bodies(responses: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each feed response with its fetched body; unfetched responses drop out.

    Exact repeats of a payload row count once. Responses are unique per
    (capture_id, entry_seq), so the repeats are removed after the join: the
    join already hash-partitions the rows by the fetch keys, which also
    groups whole-row repeats, so the bodies are shuffled once, not twice.
    """
    joined = responses.select("capture_id", "entry_seq", "request_id").join(
        payloads, ["capture_id", "entry_seq", "request_id"], "inner")
    return joined.select("capture_id", "entry_seq", "request_id", "zone", "captured_at", "body").distinct()


def _path(key: str) -> str:
    return f"$['{key}']"


def _array_state(doc: Column, key: str) -> tuple[Column, Column]:
    value = F.try_variant_get(doc, _path(key), "variant")
    arr = F.try_variant_get(doc, _path(key), "array<variant>")
    state = (F.when(value.isNull(), F.lit("absent"))
             .when(F.is_variant_null(value), F.lit("null"))
             .when(arr.isNotNull(), F.lit("array"))
             .otherwise(F.lit("other")))
    return state, arr


def with_body_shape(bodies: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``valid`` and the state and size of both arrays."""
    doc = json_document(F.col("body"))
    looks_like_object = F.regexp_like(F.col("body"), F.lit(r"^[ \t\r\n]*\{"))
    staged = bodies.withColumn("doc", F.when(looks_like_object, doc))
    a_state, a_arr = _array_state(F.col("doc"), "alerts")
    j_state, j_arr = _array_state(F.col("doc"), "jams")
    valid = F.col("doc").isNotNull()
    return staged.select(
        "*",
        valid.alias("valid"),
        F.when(valid, a_state).alias("alerts_state"),
        F.when(valid, j_state).alias("jams_state"),
        F.when(valid, F.coalesce(F.size(a_arr), F.lit(0))).cast("bigint").alias("n_alerts"),
        F.when(valid, F.coalesce(F.size(j_arr), F.lit(0))).cast("bigint").alias("n_jams"),
    )


def feed_scan(payloads: DataFrame) -> DataFrame:
    shaped = with_body_shape(distinct_payloads(payloads))
    return shaped.select("capture_id", "entry_seq", "valid", "alerts_state", "jams_state", "n_alerts", "n_jams")


def raw_items(bodies: DataFrame) -> DataFrame:
    """One row per raw item of each valid body: alerts first, then jams.

    Keeps the body's context columns and the item as ``item_v`` (VARIANT).
    """
    shaped = with_body_shape(bodies).filter(F.col("valid"))
    empty = F.try_variant_get(F.parse_json(F.lit("[]")), "$", "array<variant>")
    alerts = F.coalesce(F.try_variant_get(F.col("doc"), _path("alerts"), "array<variant>"), empty)
    jams = F.coalesce(F.try_variant_get(F.col("doc"), _path("jams"), "array<variant>"), empty)
    context = [c for c in bodies.columns if c != "body"]
    exploded = shaped.select(*context, "n_alerts", F.posexplode(F.concat(alerts, jams)).alias("item_pos", "item_v"))
    return exploded.select(
        *context,
        F.col("item_pos").cast("int").alias("item_pos"),
        F.when(F.col("item_pos") < F.col("n_alerts"), F.lit("alert")).otherwise(F.lit("jam")).alias("kind"),
        "item_v",
    )


def union_feed_items(bodies: DataFrame) -> DataFrame:
    items = raw_items(bodies)
    return items.select("capture_id", "entry_seq", "item_pos", "kind", F.to_json("item_v").alias("item"))


def _has(item: Column, key: str) -> Column:
    return F.try_variant_get(item, _path(key), "variant").isNotNull()


def _text(item: Column, key: str) -> Column:
    return F.try_variant_get(item, _path(key), "string")


def _first_vertex(item: Column, axis: str) -> Column:
    return F.try_variant_get(item, f"$['line'][0]['{axis}']", "double")


def event_uuid(*cols: str) -> Column:
    """A stable UUID-shaped id derived from the given columns."""
    h = F.sha2(F.concat_ws("/", *[F.col(c).cast("string") for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def normalized_items(items: DataFrame) -> DataFrame:
    """Apply the item rules to every raw item, keeping unlocated items flagged
    (``located`` false) so collection-quality reports can count them."""
    it = F.col("item_v")
    has_location = _has(it, "location")
    has_line = _has(it, "line")
    coord = {
        axis: F.when(has_location, F.try_variant_get(it, f"$['location']['{axis}']", "double"))
        .when(has_line, _first_vertex(it, axis))
        for axis in ("x", "y")
    }
    return items.select(
        "*",
        (has_location | has_line).alias("located"),
        event_uuid("capture_id", "entry_seq", "item_pos").alias("event_uuid"),
        F.when(_has(it, "uuid"), _text(it, "uuid")).when(_has(it, "id"), _text(it, "id"))
        .otherwise(F.lit(ABSENT_ID)).alias("source_id"),
        F.col("captured_at").alias("observed_at"),
        coord["x"].alias("lon"),
        coord["y"].alias("lat"),
        F.when(_has(it, "speed"), F.lit(JAM_TYPE)).when(_has(it, "type"), _text(it, "type"))
        .otherwise(F.lit(ABSENT_TYPE)).alias("type"),
        F.when(_has(it, "subType"), _text(it, "subType")).otherwise(F.lit("")).alias("subtype"),
        F.when(_has(it, "reportDescription"), _text(it, "reportDescription"))
        .when(_has(it, "street"), _text(it, "street")).otherwise(F.lit("")).alias("description"),
        F.when(_has(it, "street"), _text(it, "street")).otherwise(F.lit("")).alias("street"),
        F.when(_has(it, "city"), _text(it, "city")).otherwise(F.lit(ABSENT_CITY)).alias("city"),
    )


NORMALIZED_COLUMNS = ["capture_id", "entry_seq", "item_pos", "event_uuid", "source_id", "observed_at", "lon",
                      "lat", "type", "subtype", "description", "street", "city"]


def normalize_events(items: DataFrame) -> DataFrame:
    return normalized_items(items).filter(F.col("located")).select(*NORMALIZED_COLUMNS)


def reject_reason() -> Column:
    """Why the event table cannot hold a normalized event, or null if it can."""
    bad_point = F.lit(False)
    for c in ("lon", "lat"):
        x = F.col(c)
        bad_point = bad_point | x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    reason = F.when(bad_point, F.lit("no_point"))
    for name, limit in TEXT_LIMITS:
        reason = reason.when(F.length(F.col(name)) > F.lit(limit), F.lit(f"{name}_too_long"))
    return reason


def with_reject_reason(events: DataFrame) -> DataFrame:
    return events.withColumn("reason", reject_reason())


def validate_events(events: DataFrame) -> DataFrame:
    """Rejected rows with the first rule they fail."""
    return with_reject_reason(events).filter(F.col("reason").isNotNull()).select(
        "capture_id", "entry_seq", "item_pos", "source_id", "reason")


def accepted_events(events: DataFrame) -> DataFrame:
    return with_reject_reason(events).filter(F.col("reason").isNull()).drop("reason")


def feed_quality_report(bodies: DataFrame) -> DataFrame:
    """Per zone and UTC day: bodies, malformed bodies, items, unlocated items
    and rejected items."""
    day = F.to_date("captured_at").alias("day")
    per_body = with_body_shape(bodies).groupBy("zone", day).agg(
        F.count(F.lit(1)).alias("bodies"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("malformed"),
    )
    items = normalized_items(raw_items(bodies))
    located = F.col("located")
    per_item = with_reject_reason(items).groupBy("zone", day).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(~located, F.lit(1))).alias("unlocated"),
        F.count(F.when(located & F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
    )
    out = per_body.join(per_item, ["zone", "day"], "left")
    return out.select("zone", "day", "bodies", "malformed",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("items", "unlocated", "rejected")])


def zone_coverage(zones: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per catalogued zone: captures, bodies, items and first/last capture."""
    shaped = with_body_shape(bodies)
    per_zone = shaped.groupBy("zone").agg(
        F.count_distinct("capture_id").alias("captures"),
        F.count(F.lit(1)).alias("bodies"),
        F.sum(F.coalesce(F.col("n_alerts") + F.col("n_jams"), F.lit(0))).alias("items"),
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
    )
    return zones.select("zone").join(per_zone, "zone", "left").select(
        "zone",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("captures", "bodies", "items")],
        "first_capture", "last_capture",
    )


def sweep_cadence(zones: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per catalogued zone: visits and the time between consecutive visits.

    A visit is a capture with at least one fetched body; its zone and time
    are those of its earliest fetch. A fetch that landed twice does not
    change that minimum, so no dedup is needed and the scan reads only the
    capture id, zone and time, never the bodies.
    Gaps are taken in visit time order (capture id breaks ties) from
    time-bucketed windows (``previous_time``), so a zone holding most visits
    is not ordered in one task. Zones never visited get 0 visits and nulls.
    """
    visits = payloads.groupBy("capture_id").agg(
        F.min_by("zone", F.struct("captured_at", "zone")).alias("zone"), F.min("captured_at").alias("visit_at"))
    timed = previous_time(visits, ["zone"], "visit_at", "capture_id", bucket_seconds=6 * 3600)
    gap_min = (F.unix_micros(F.col("visit_at").cast("timestamp")) - F.col("previous_us")) / F.lit(60_000_000.0)
    per_zone = timed.withColumn("_gap", gap_min).groupBy("zone").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("visit_at").alias("first_visit"),
        F.max("visit_at").alias("last_visit"),
        F.avg("_gap").alias("mean_gap_min"),
        F.max("_gap").alias("max_gap_min"),
    )
    return zones.select("zone").join(per_zone, "zone", "left").select(
        "zone", F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"),
        "first_visit", "last_visit", "mean_gap_min", "max_gap_min")


SWEEP_CADENCE_SQL = """
WITH v AS (
  SELECT capture_id, arg_min(zone, (captured_at, zone)) AS zone, min(captured_at) AS visit_at
  FROM (SELECT DISTINCT * FROM payloads) GROUP BY capture_id),
g AS (
  SELECT zone, visit_at,
    (epoch_us(visit_at) - lag(epoch_us(visit_at)) OVER (PARTITION BY zone ORDER BY visit_at, capture_id))
      / 60000000.0 AS gap
  FROM v),
z AS (
  SELECT zone, count(*) AS visits, min(visit_at) AS first_visit, max(visit_at) AS last_visit,
    avg(gap) AS mean_gap_min, max(gap) AS max_gap_min
  FROM g GROUP BY zone)
SELECT c.zone, coalesce(z.visits, 0) AS visits, z.first_visit, z.last_visit, z.mean_gap_min, z.max_gap_min
FROM zones c LEFT JOIN z ON c.zone = z.zone
"""


def visit_outcomes(captures: DataFrame, capture_log: DataFrame, payloads: DataFrame) -> DataFrame:
    """How far collection got at every visit, and how long its zone had gone without data.

    ``outcome`` is the first step that failed: no_log, no_feed, no_body,
    malformed or empty; else items. ``gap_min`` counts from the zone's previous
    visit, ``stale_min`` from its latest earlier visit that brought items. Visits
    are one small row each, so a zone's whole history is ordered in one task.
    """
    responses = capture_log_scan(capture_log)
    logged = capture_log.select("capture_id").distinct().withColumn("_logged", F.lit(True))
    answered = responses.select("capture_id").distinct().withColumn("_answered", F.lit(True))
    fetched = with_body_shape(attach_bodies(responses, payloads)).groupBy("capture_id").agg(
        F.max("valid").alias("_valid"), F.sum(F.col("n_alerts") + F.col("n_jams")).alias("_items"))
    outcome = (F.when(F.col("_logged").isNull(), F.lit("no_log")).when(F.col("_answered").isNull(), F.lit("no_feed"))
               .when(F.col("_valid").isNull(), F.lit("no_body")).when(~F.col("_valid"), F.lit("malformed"))
               .when(F.col("items") == 0, F.lit("empty")).otherwise(F.lit("items")))
    visits = (captures.select("capture_id", "zone", "started_at").join(logged, "capture_id", "left")
              .join(answered, "capture_id", "left").join(fetched, "capture_id", "left")
              .withColumn("items", F.coalesce("_items", F.lit(0)).cast("bigint")).withColumn("outcome", outcome)
              .withColumn("_at", F.unix_micros(F.col("started_at").cast("timestamp"))))
    in_order = Window.partitionBy("zone").orderBy("started_at", "capture_id")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    with_items = F.last(F.when(F.col("outcome") == "items", F.col("_at")), ignorenulls=True).over(earlier)
    return visits.select(
        "capture_id", "zone", "started_at", "outcome", "items",
        ((F.col("_at") - F.lag("_at").over(in_order)) / 60e6).alias("gap_min"),
        ((F.col("_at") - with_items) / 60e6).alias("stale_min"))


def _number(item: Column, path: str) -> Column:
    """The JSON number at ``path``; null for anything else, numbers in quotes included."""
    kind = F.schema_of_variant(F.try_variant_get(item, path, "variant"))
    return F.when(~kind.isin("STRING", "BOOLEAN", "VOID"), F.try_variant_get(item, path, "double"))


def jam_severity(items: DataFrame) -> DataFrame:
    """Per street, how long and how slow its reported jams were.

    A jam's queue is the length of its line in metres; vertices without a point
    are passed over. The mean speed weighs every sighting by its queue.
    """
    vertices = F.transform(F.try_variant_get("item_v", F.lit(_path("line")), "array<variant>"),
                           lambda v: F.struct(_number(v, "$['x']").alias("x"), _number(v, "$['y']").alias("y")))
    line = F.filter(vertices, lambda v: v["x"].isNotNull() & v["y"].isNotNull())
    steps = F.transform("_line", lambda v, i: F.when(i > 0, haversine_m(
        F.get("_line", i - 1)["y"], F.get("_line", i - 1)["x"], v["y"], v["x"])).otherwise(F.lit(0.0)))
    jams = normalized_items(items.filter(F.col("kind") == "jam").withColumn("_line", line)).select(
        default_if_empty(_text(F.col("item_v"), "street"), UNNAMED_STREET, strip=True).alias("calle"), "source_id",
        F.coalesce(F.aggregate(steps, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)).alias("_queue"),
        _number(F.col("item_v"), _path("speedKMH")).alias("_speed"))
    weight = F.when(F.col("_speed").isNotNull() & (F.col("_queue") > 0), F.col("_queue"))
    per_id = jams.groupBy("calle", "source_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_queue").alias("_longest"),
        F.sum(weight * F.col("_speed")).alias("_speeds"), F.sum(weight).alias("_weights"))
    return per_id.groupBy("calle").agg(
        F.sum("_n").alias("sightings"), F.count("source_id").alias("jams"), F.max("_longest").alias("max_queue_m"),
        (F.sum("_speeds") / F.sum("_weights")).alias("mean_speed_kmh"))
