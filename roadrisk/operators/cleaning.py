"""Cleaning of raw incident reports into typed, deduplicated, scored incidents.

Rule order, applied within each split:

1. keep the lowest-``ingest_seq`` row per report id (null ids are one group);
2. drop rows with a null publish date, latitude or longitude;
3. fill null issue, agency and address with ``UNKNOWN``;
4. parse the publish time (unparseable drops the row) and the status time
   (unparseable becomes null); ``status_date`` copies the status time;
5. cast coordinates (non-numeric drops the row) and keep the inclusive box;
6. normalise the issue and score it (severity and three type flags);
7. keep rows no older than the split's newest row minus the retention;
8. enforce the clean schema with ANSI casts, so a bad cast fails the job.

Every surviving row is tagged with the first rule it failed, so the clean
rows and the per-split cleaning report come from one pass over the data.
The first-copy rule is a hash aggregate with ``min_by``, which combines on
the map side, so a hot report id (or the null-id group) never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.config import CleaningConfig
from roadrisk.functions.scoring import issue_flags, severity_score
from roadrisk.functions.text import is_blank, normalize_text
from roadrisk.functions.timeparts import parse_wall_clock

CLEAN_SCHEMA = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("traffic_report_id", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("published_date", T.TimestampNTZType()),
    T.StructField("issue_reported", T.StringType()),
    T.StructField("issue_reported_original", T.StringType()),
    T.StructField("location", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("address", T.StringType()),
    T.StructField("traffic_report_status", T.StringType()),
    T.StructField("traffic_report_status_date_time", T.TimestampNTZType()),
    T.StructField("status_date", T.TimestampNTZType()),
    T.StructField("agency", T.StringType()),
    T.StructField("severity", T.DoubleType()),
    T.StructField("is_crash", T.ByteType()),
    T.StructField("is_hazard", T.ByteType()),
    T.StructField("is_stall", T.ByteType()),
])

REPORT_COLUMNS = ["split", "rows_in", "duplicates", "missing_critical", "filled_issue", "filled_agency",
                  "filled_address", "bad_published", "bad_status_time", "bad_coordinates", "distinct_issues",
                  "stale", "rows_out", "retention_pct"]


def dedup_first(df: DataFrame, keys: list[str], order_col: str = "ingest_seq",
                copies_col: str | None = None) -> DataFrame:
    """Keep, per key, the row with the lowest ``order_col``; null keys form one group.

    Rows equal in ``order_col`` must be copies of each other, so taking each
    column on its own keeps rows together, and columns that a query does not
    use are neither read nor shuffled. Optionally keeps the number of rows each kept row stood for in ``copies_col``.
    """
    others = [c for c in df.columns if c not in keys]
    aggs = [F.min(order_col).alias(order_col) if c == order_col else F.min_by(F.struct(c), F.col(order_col))[c].alias(c)
            for c in others]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*df.columns, *([copies_col] if copies_col else []))


def in_box(lat, lon, cfg: CleaningConfig):
    area = cfg.area
    return lat.between(area.lat_min, area.lat_max) & lon.between(area.lon_min, area.lon_max)


def tag_rules(deduped: DataFrame, cfg: CleaningConfig = CleaningConfig(), group_cols: tuple[str, ...] = ("split",)
              ) -> DataFrame:
    """Typed columns plus ``_reason``: the first rule (2 to 5) a deduplicated row fails, null if none."""
    pub = parse_wall_clock(F.col("published_date"))
    lat = F.col("latitude").try_cast("double")
    lon = F.col("longitude").try_cast("double")
    missing = F.col("published_date").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()
    reason = (F.when(missing, "missing_critical")
              .when(pub.isNull(), "bad_published")
              .when(lat.isNull() | lon.isNull() | ~in_box(lat, lon, cfg), "bad_coordinates"))
    issue_filled = F.coalesce(F.col("issue_reported"), F.lit("UNKNOWN"))
    issue_norm = normalize_text(issue_filled)
    status_ts = parse_wall_clock(F.col("traffic_report_status_date_time"))
    flags = issue_flags(issue_norm)
    return deduped.select(
        *[F.col(c) for c in group_cols],
        "traffic_report_id", "ingest_seq",
        pub.alias("published_date"),
        issue_norm.alias("issue_reported"),
        issue_filled.alias("issue_reported_original"),
        "location",
        lat.alias("latitude"), lon.alias("longitude"),
        F.coalesce(F.col("address"), F.lit("UNKNOWN")).alias("address"),
        "traffic_report_status",
        status_ts.alias("traffic_report_status_date_time"),
        status_ts.alias("status_date"),
        F.coalesce(F.col("agency"), F.lit("UNKNOWN")).alias("agency"),
        severity_score(issue_norm, cfg.severity, cfg.default_severity).alias("severity"),
        *[v.alias(k) for k, v in flags.items()],
        reason.alias("_reason"),
        F.col("issue_reported").isNull().alias("_null_issue"),
        F.col("agency").isNull().alias("_null_agency"),
        F.col("address").isNull().alias("_null_address"),
        (F.col("traffic_report_status_date_time").isNotNull() & status_ts.isNull()).alias("_bad_status"),
        *([F.col("_copies")] if "_copies" in deduped.columns else []),
    )


def newest_valid(rules: DataFrame, group_cols: tuple[str, ...] = ("split",)) -> DataFrame:
    """Per group, the newest publish time of a valid row (one row per split)."""
    return (rules.where(F.col("_reason").isNull()).groupBy(*group_cols)
            .agg(F.max("published_date").alias("_newest")))


def newest_by_split(rules: DataFrame) -> dict[str, str]:
    """:func:`newest_valid` per split, brought to the driver as exact timestamp text (three rows at most)."""
    rows = newest_valid(rules).select("split", F.col("_newest").cast("string").alias("t")).collect()
    return {r["split"]: r["t"] for r in rows if r["t"] is not None}


def mark_stale(tagged: DataFrame, cfg: CleaningConfig = CleaningConfig(), group_cols: tuple[str, ...] = ("split",),
               newest: dict[str, str] | None = None) -> DataFrame:
    """Add ``_stale``: a valid row older than its group's newest valid row minus the retention.

    With ``newest`` (split to newest valid publish time, from
    :func:`newest_by_split`) the cutoffs are literals, so the plan reads and
    deduplicates the raw rows once. Without it the per-group maxima are
    aggregated in the same plan and joined back as a broadcast of a handful
    of rows; that evaluates the tagged rows twice unless they are persisted.
    """
    valid = F.col("_reason").isNull()
    if newest is not None and tuple(group_cols) == ("split",):
        newest_col = F.lit(None).cast("timestamp_ntz")
        for split, ts in sorted(newest.items()):
            newest_col = F.when(F.col("split") == F.lit(split), F.lit(ts).cast("timestamp_ntz")).otherwise(newest_col)
        joined = tagged.withColumn("_newest", newest_col)
    else:
        joined = tagged.join(F.broadcast(newest_valid(tagged, group_cols)), list(group_cols), "left")
    cutoff = F.col("_newest") - F.expr(f"INTERVAL {int(cfg.retention_days)} DAYS")
    return joined.withColumn("_stale", valid & (F.col("published_date") < cutoff)).drop("_newest")


def enforce_schema(df: DataFrame, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Select the clean columns in order with ANSI casts; absent columns become typed nulls.

    Extra columns are kept after the fixed ones.
    """
    fixed = [f.name for f in schema.fields]
    cols = [(F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields]
    extras = [c for c in df.columns if c not in fixed and not c.startswith("_")]
    return df.select(*cols, *extras)


def tagged_rules(split_raw: DataFrame, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Deduplicate per split and tag every kept row with its first failed rule."""
    deduped = dedup_first(split_raw, ["split", "traffic_report_id"], copies_col="_copies")
    return tag_rules(deduped, cfg)


def tagged_incidents(split_raw: DataFrame, cfg: CleaningConfig = CleaningConfig(),
                     newest: dict[str, str] | None = None) -> DataFrame:
    """Deduplicate per split, tag every kept row with its first failed rule and staleness."""
    return mark_stale(tagged_rules(split_raw, cfg), cfg, newest=newest)


def clean_from_tagged(tagged: DataFrame) -> DataFrame:
    return enforce_schema(tagged.where(F.col("_reason").isNull() & ~F.col("_stale")))


def clean_incidents(split_raw: DataFrame, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Clean raw reports that already carry a ``split`` column."""
    return clean_from_tagged(tagged_incidents(split_raw, cfg))


def cleaning_report(tagged: DataFrame) -> DataFrame:
    """Per split, what each rule removed or filled and what survived, in one aggregate."""
    r = F.col("_reason")
    survived_critical = r.isNull() | (r != "missing_critical")
    survived_publish = r.isNull() | ~r.isin("missing_critical", "bad_published")
    valid = r.isNull()
    rows_in = F.sum("_copies")
    rows_out = F.count_if(valid & ~F.col("_stale"))
    return tagged.groupBy("split").agg(
        rows_in.cast("bigint").alias("rows_in"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
        F.count_if(r == "missing_critical").alias("missing_critical"),
        F.count_if(survived_critical & F.col("_null_issue")).alias("filled_issue"),
        F.count_if(survived_critical & F.col("_null_agency")).alias("filled_agency"),
        F.count_if(survived_critical & F.col("_null_address")).alias("filled_address"),
        F.count_if(r == "bad_published").alias("bad_published"),
        F.count_if(survived_publish & F.col("_bad_status")).alias("bad_status_time"),
        F.count_if(r == "bad_coordinates").alias("bad_coordinates"),
        F.count_distinct(F.when(valid, F.col("issue_reported"))).alias("distinct_issues"),
        F.count_if(valid & F.col("_stale")).alias("stale"),
        rows_out.alias("rows_out"),
        (F.lit(100.0) * rows_out / rows_in).alias("retention_pct"),
    ).select(*REPORT_COLUMNS)


LENIENT_COLUMNS = ["traffic_report_id", "ingest_seq", "published_date", "issue_reported", "issue_reported_original",
                   "latitude", "longitude", "address", "traffic_report_status", "traffic_report_status_date_time",
                   "agency", "severity", "is_crash", "is_hazard", "is_stall"]


def clean_lenient(raw: DataFrame, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Lenient cleaning over all rows: first copy, required keys, box, issue scoring.

    Times stay text, there is no retention cut and no schema enforcement;
    only the issue is defaulted, agency and address are left as they are.
    """
    deduped = dedup_first(raw, ["traffic_report_id"])
    lat = F.col("latitude").try_cast("double")
    lon = F.col("longitude").try_cast("double")
    present = ~(F.coalesce(F.col("published_date"), F.lit("")) == "") & \
        ~(F.coalesce(F.col("latitude"), F.lit("")) == "") & ~(F.coalesce(F.col("longitude"), F.lit("")) == "")
    issue_filled = F.coalesce(F.col("issue_reported"), F.lit("UNKNOWN"))
    issue_norm = normalize_text(issue_filled)
    flags = issue_flags(issue_norm)
    kept = deduped.where(present & lat.isNotNull() & lon.isNotNull() & in_box(lat, lon, cfg))
    return kept.select(
        "traffic_report_id", "ingest_seq", "published_date",
        issue_norm.alias("issue_reported"), issue_filled.alias("issue_reported_original"),
        lat.alias("latitude"), lon.alias("longitude"),
        "address", "traffic_report_status", "traffic_report_status_date_time", "agency",
        severity_score(issue_norm, cfg.severity, cfg.default_severity).alias("severity"),
        *[v.alias(k) for k, v in flags.items()],
    )


__all__ = ["CLEAN_SCHEMA", "clean_incidents", "clean_lenient", "cleaning_report", "dedup_first", "enforce_schema",
           "tagged_incidents", "clean_from_tagged", "is_blank"]
