"""Typed scans of the raw input tables.

Every table is read with an explicit schema, so a job never infers types
from data and a drifted file fails at the scan instead of deep in a plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOCATION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

# Raw reports as the public feed delivers them: all text but the point.
RAW_REPORT_FIELDS = [
    "traffic_report_id", "published_date", "issue_reported", "location", "latitude", "longitude",
    "address", "traffic_report_status", "traffic_report_status_date_time", "agency",
]
RAW_REPORT = T.StructType(
    [T.StructField("ingest_seq", T.LongType())]
    + [T.StructField(c, LOCATION if c == "location" else T.StringType()) for c in RAW_REPORT_FIELDS]
)
RAW_STRING_FIELDS = [c for c in RAW_REPORT_FIELDS if c != "location"]

SCHEMAS: dict[str, T.StructType] = {
    "incident_reports": RAW_REPORT,
    "feed_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "weather_stations": T.StructType([
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
    ]),
    "weather_observations": T.StructType([
        T.StructField("observation_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("properties", T.StringType()),
    ]),
    "forecast_documents": T.StructType([
        T.StructField("forecast_id", T.LongType()),
        T.StructField("grid_point", T.StringType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("periods", T.ArrayType(T.StructType([
            T.StructField("number", T.IntegerType()),
            T.StructField("start_time", T.StringType()),
            T.StructField("end_time", T.StringType()),
            T.StructField("temperature_f", T.IntegerType()),
            T.StructField("wind_speed", T.StringType()),
            T.StructField("wind_direction", T.StringType()),
            T.StructField("short_forecast", T.StringType()),
            T.StructField("precip_probability", T.StructType([
                T.StructField("unit_code", T.StringType()),
                T.StructField("value", T.IntegerType()),
            ])),
        ]))),
    ]),
    "loop_readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("detector_id", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("avg_speed_kmh", T.DoubleType()),
        T.StructField("vehicle_count", T.LongType()),
    ]),
    "calendar_hours": T.StructType([
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("is_holiday", T.IntegerType()),
        T.StructField("is_school_day", T.IntegerType()),
        T.StructField("is_special_event", T.IntegerType()),
    ]),
    "response_units": T.StructType([
        T.StructField("unit_id", T.LongType()),
        T.StructField("call_sign", T.StringType()),
        T.StructField("unit_kind", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("in_service", T.BooleanType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_optional_table(spark: SparkSession, base_dir: str | None, name: str) -> DataFrame | None:
    """Like :func:`read_table`, but an absent table gives ``None`` (optional feeds)."""
    if base_dir is None:
        return None
    path = table_path(base_dir, name)
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    except Exception as exc:  # AnalysisException [PATH_NOT_FOUND]
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_report_json(spark: SparkSession, path: str, json_array: bool = True) -> DataFrame:
    """Raw reports from the feed's own JSON files, typed like ``incident_reports``.

    ``json_array=True`` reads files that each hold one JSON array of report
    objects (the feed's export format); such a file is parsed whole by one
    task, so many files parallelise but one file does not. JSON Lines
    (``json_array=False``, one object per line) splits inside a file and is
    the format to land at scale. Numbers given for text fields keep their
    literal text. ``ingest_seq`` numbers the rows in scan order: unique,
    increasing within a file, and stable across re-reads of the same files
    with the same split settings (it encodes the scan partition). To number
    reports strictly in landing order, land the pages instead
    (:mod:`roadrisk.sources.feed_pages`).
    """
    fields = T.StructType([f for f in RAW_REPORT.fields if f.name != "ingest_seq"])
    reader = spark.read.schema(fields).option("mode", "PERMISSIVE")
    if json_array:
        reader = reader.option("multiLine", True)
    rows = reader.json(path)
    return rows.select(F.monotonically_increasing_id().alias("ingest_seq"), *RAW_REPORT_FIELDS)
