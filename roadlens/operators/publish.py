"""Stored reports, published report entries and the search export.

Outputs are written to new folders: a job never deletes or rewrites an
earlier output. "Replacing" a published report means appending a newer
entry to the key/value table; readers take the latest write per key.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roadlens.functions.timefmt import utc_iso
from roadlens.operators import incidents as inc
from roadlens.operators.lookups import REPORT_PREFIX
from roadlens.sources import csv_io

# Report name -> its key columns, in file order (the total comes last).
REPORT_KEYS = {
    "by_type": ["tipo"],
    "by_comuna": ["comuna"],
    "temporal": ["fecha", "comuna", "tipo"],
}
REPORT_DDL = {
    "by_type": "tipo STRING, total BIGINT",
    "by_comuna": "comuna STRING, total BIGINT",
    "temporal": "fecha DATE, comuna STRING, tipo STRING, total BIGINT",
}
SEARCH_INDEX = "incidents"
# Index mapping of the search documents: a geo point and two dates.
SEARCH_MAPPING = {
    "mappings": {
        "properties": {
            "location": {"type": "geo_point"},
            "fecha": {"type": "date", "format": "yyyy-MM-dd"},
            "@timestamp": {"type": "date"},
        }
    }
}
# Fragments per distinct total when assembling a published value.
FRAGMENT_BUCKETS = 64


def build_reports(incidents: DataFrame) -> dict[str, DataFrame]:
    return {
        "by_type": inc.report_by_type(incidents),
        "by_comuna": inc.report_by_comuna(incidents),
        "temporal": inc.report_temporal(incidents),
    }


def write_reports(reports: dict[str, DataFrame], root: str) -> None:
    """Each report as a headerless CSV folder ``<root>/<name>``, sorted by
    total descending (a distributed range sort; part files follow the order)."""
    for name, df in reports.items():
        csv_io.write_csv(df.select(*REPORT_KEYS[name], "total").orderBy(F.col("total").desc()), f"{root}/{name}")


def read_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every part file of each report folder; missing folders are skipped."""
    out = {}
    for name in REPORT_KEYS:
        try:
            out[name] = csv_io.read_csv(spark, f"{root}/{name}", REPORT_DDL[name])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return out


def ranked_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports stacked with ``report`` and ``rank`` (1 + rows with larger total)."""
    stacked = None
    for name, df in reports.items():
        cols = [F.lit(name).alias("report")] + [
            (F.col(c) if c in REPORT_KEYS[name] else F.lit(None)).cast("date" if c == "fecha" else "string").alias(c)
            for c in ("fecha", "comuna", "tipo")] + [F.col("total").cast("bigint")]
        part = df.select(*cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    return inc.rank_by_total(stacked, ["report"]).select("report", "fecha", "comuna", "tipo", "total", "rank")


def published_values(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per non-empty report: key, JSON value (rows by total descending) and row count.

    Rows are serialized where they are, grouped into fragments by (total,
    hash bucket), and only the sorted fragments are concatenated per report.
    """
    stacked = None
    for name, df in reports.items():
        cells = F.array(*[(F.date_format(F.col(c), "yyyy-MM-dd") if c == "fecha" else F.col(c)).cast("string")
                          for c in REPORT_KEYS[name]], F.col("total").cast("string"))
        part = df.select(F.lit(name).alias("report"), F.col("total").cast("bigint"), F.to_json(cells).alias("row"))
        stacked = part if stacked is None else stacked.unionByName(part)
    bucket = F.pmod(F.xxhash64("row"), F.lit(FRAGMENT_BUCKETS))
    fragments = stacked.groupBy("report", "total", bucket.alias("_bucket")).agg(
        F.concat_ws(",", F.collect_list("row")).alias("_frag"), F.count(F.lit(1)).alias("_n"))
    whole = fragments.groupBy("report").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("total")).alias("_o"), "_bucket", "_frag"))).alias("_parts"),
        F.sum("_n").alias("rows"))
    return whole.select(
        F.concat(F.lit(REPORT_PREFIX), F.col("report")).alias("key"),
        F.concat(F.lit("["), F.concat_ws(",", F.transform("_parts", lambda p: p["_frag"])), F.lit("]")).alias("value"),
        F.col("rows").cast("bigint"))


def publish_reports(entries: DataFrame, store: str, written_at, write_no: int) -> None:
    """Append report entries (no expiry) to the key/value table at ``store``.

    ``write_no`` names the run; of entries with equal key and time, readers take
    the one with the largest."""
    (entries.select("key", "value", F.lit(written_at).cast("timestamp").alias("written_at"),
                    F.lit(None).cast("timestamp").alias("expires_at"), F.lit(write_no).cast("long").alias("write_no"))
     .write.mode("append").parquet(store))


def search_documents(incident_text: DataFrame, loaded_at) -> tuple[DataFrame, DataFrame]:
    """Search documents and rejected rows from incidents read as text.

    ``doc_id`` hashes the whole incident, so equal incidents get equal ids on
    every run and a reload replaces documents instead of duplicating them.
    """
    lat = F.col("latitud").try_cast("double")
    lon = F.col("longitud").try_cast("double")
    staged = incident_text.withColumn("_lat", lat).withColumn("_lon", lon)
    ok = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    rejected = staged.filter(~ok).select(*inc.INCIDENT_COLUMNS, F.lit("unparseable_coordinates").alias("reason"))
    identity = F.to_json(F.struct(*[F.col(c) for c in inc.INCIDENT_COLUMNS]))
    docs = staged.filter(ok).select(
        F.sha2(identity, 256).alias("doc_id"),
        F.col("id").alias("source_id"), "fecha", "tipo_incidente", "subtipo", "comuna", "calle",
        F.struct(F.col("_lat").alias("lat"), F.col("_lon").alias("lon")).alias("location"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )
    return docs, rejected


def write_bulk(docs: DataFrame, path: str, index: str = SEARCH_INDEX) -> None:
    """Bulk-load files: an index action line then the document line, per document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    body = F.to_json(F.struct(
        "source_id", "fecha", "tipo_incidente", "subtipo", "comuna", "calle", "location",
        utc_iso(F.col("loaded_at")).alias("@timestamp")))
    docs.select(F.concat_ws("\n", action, body).alias("value")).write.mode("errorifexists").text(path)


def write_mapping(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([(json.dumps(SEARCH_MAPPING),)], "value STRING").coalesce(1).write.mode(
        "errorifexists").text(path)
