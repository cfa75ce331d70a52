"""Profiles and summaries of raw and clean incidents.

Every summary is a grouped aggregate with partial (map-side) combining, so a
hot issue, hour or cell costs no more than any other. Top-k reports use a
global ``orderBy().limit()``, which Spark runs as a per-partition top-k
followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.config import Lattice
from roadrisk.functions.scoring import coarse_category
from roadrisk.functions.timeparts import parse_wall_clock, weekday
from roadrisk.sources.tables import RAW_STRING_FIELDS


def _ranked(top: DataFrame, order: list) -> DataFrame:
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def issue_distribution(raw: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent raw issue texts (null counted as UNKNOWN), with share of all rows."""
    issue = F.coalesce(F.col("issue_reported"), F.lit("UNKNOWN"))
    counts = raw.groupBy(issue.alias("issue_reported")).agg(F.count(F.lit(1)).alias("incident_count"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    order = [F.desc("incident_count"), F.asc("issue_reported")]
    top = counts.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "issue_reported", "incident_count",
                                      (F.col("incident_count") / total).alias("share"))


def hourly_distribution(raw: DataFrame) -> DataFrame:
    """Count and share per hour of day over parseable publish times, all 24 hours present."""
    ts = parse_wall_clock(F.col("published_date"))
    parsed = raw.select(F.hour(ts).alias("hour")).where(F.col("hour").isNotNull())
    counts = parsed.groupBy("hour").agg(F.count(F.lit(1)).alias("incident_count"))
    hours = raw.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(counts, "hour", "left")
    n = F.coalesce(F.col("incident_count"), F.lit(0)).cast("bigint")
    # The total is the sum of the 24 hourly counts: an unpartitioned window over 24 rows, no second pass.
    total = F.sum(n).over(Window.partitionBy())
    return out.select("hour", n.alias("incident_count"),
                      F.when(total > 0, n / total).otherwise(F.lit(0.0)).alias("share"))


def geo_bounds(raw: DataFrame) -> DataFrame:
    """Min, max, mean and count of each coordinate over values whose text parses as a number."""
    lat = F.col("latitude").try_cast("double")
    lon = F.col("longitude").try_cast("double")
    lat = F.when(~F.isnan(lat), lat)
    lon = F.when(~F.isnan(lon), lon)
    return raw.agg(F.min(lat).alias("lat_min"), F.max(lat).alias("lat_max"), F.avg(lat).alias("lat_mean"),
                   F.count(lat).alias("lat_n"), F.min(lon).alias("lon_min"), F.max(lon).alias("lon_max"),
                   F.avg(lon).alias("lon_mean"), F.count(lon).alias("lon_n"))


def field_profile(raw: DataFrame, fields: list[str] = RAW_STRING_FIELDS, order_col: str = "ingest_seq") -> DataFrame:
    """Each string field with its first non-empty value in landing order and its null count, in one pass."""
    aggs = []
    for c in fields:
        filled = F.col(c).isNotNull() & (F.col(c) != "")
        aggs.append(F.min_by(F.when(filled, F.col(c)), F.when(filled, F.col(order_col))).alias(f"first__{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls__{c}"))
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', `first__{c}`, `nulls__{c}`" for c in fields)
    return wide.selectExpr(f"stack({len(fields)}, {stack}) as (field, first_value, null_count)")


def dataset_stats(split_raw: DataFrame) -> DataFrame:
    """Rows, first and last parseable publish time and share, per split and overall."""
    ts = parse_wall_clock(F.col("published_date"))
    rows = split_raw.select("split", ts.alias("_ts"))
    agg = rows.rollup("split").agg(F.count(F.lit(1)).alias("rows"), F.min("_ts").alias("first_published"),
                                   F.max("_ts").alias("last_published"), F.grouping("split").alias("_g"))
    # The overall row of the rollup is the total; the rollup has at most four rows, so an unpartitioned window is free.
    total = F.max(F.when(F.col("_g") == 1, F.col("rows"))).over(Window.partitionBy())
    return agg.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"), "rows",
                      "first_published", "last_published", (F.col("rows") / total).alias("share"))


def data_summary(clean: DataFrame, lattice: Lattice = Lattice()) -> DataFrame:
    """Long-format summary by total, issue, category, weekday, hour and lattice cell in one grouping-sets pass."""
    from roadrisk.operators.incidents import cell_columns
    rows = clean.select(
        F.col("issue_reported").alias("issue"), coarse_category(F.col("issue_reported")).alias("category"),
        weekday(F.col("published_date")).cast("string").alias("weekday"),
        F.hour("published_date").cast("string").alias("hour"),
        cell_columns(lattice)["cell_id"].cast("string").alias("cell"), "severity", "published_date")
    dims = ["issue", "category", "weekday", "hour", "cell"]
    sets = [[]] + [[F.col(d)] for d in dims]
    grouped = rows.groupingSets(sets, *[F.col(d) for d in dims]).agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("severity").alias("mean_severity"),
        F.min("published_date").alias("first_published"), F.max("published_date").alias("last_published"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    name = F.lit("total")
    value = F.lit("all")
    for d in reversed(dims):
        name = F.when(F.col(f"_g_{d}") == 0, F.lit(d)).otherwise(name)
        value = F.when(F.col(f"_g_{d}") == 0, F.col(d)).otherwise(value)
    out = grouped.select(name.alias("dimension"), value.alias("value"), "incidents", "mean_severity",
                         "first_published", "last_published")
    # A null cell id is not a value of the 'cell' dimension.
    return out.where(~((F.col("dimension") == "cell") & F.col("value").isNull()))


def recent_activity(clean: DataFrame, as_of: str | None = None, hours: int = 24) -> DataFrame:
    """Incidents in the ``hours`` before ``as_of`` (default: the newest publish time), overall and by category."""
    bound = clean.agg(F.max("published_date")).scalar() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    rows = clean.where((F.col("published_date") > bound - F.expr(f"INTERVAL {int(hours)} HOURS"))
                       & (F.col("published_date") <= bound))
    cat = rows.select(coarse_category(F.col("issue_reported")).alias("category"), "severity")
    grouped = cat.rollup("category").agg(F.count(F.lit(1)).alias("incidents"),
                                         F.avg("severity").alias("mean_severity"), F.grouping("category").alias("_g"))
    return grouped.select(F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("category")).alias("category"),
                          "incidents", "mean_severity")


def latest_incidents(clean: DataFrame, n: int = 100, offset: int = 0) -> DataFrame:
    """Newest incidents by publish time (ties by id, then split), positions offset+1..offset+n."""
    order = [F.desc("published_date"), F.asc("traffic_report_id"), F.asc("split")]
    top = clean.orderBy(*order).limit(offset + n)
    ranked = _ranked(top, order).where(F.col("rank") > offset)
    return ranked.select("rank", "split", "traffic_report_id", "published_date", "issue_reported", "address",
                         "severity")


def hour_heatmap(clean: DataFrame, hour: int = 17, lattice: Lattice = Lattice()) -> DataFrame:
    """Per occupied lattice cell, incidents published in ``hour``: count, mean position and severity."""
    from roadrisk.operators.incidents import cell_columns
    rows = clean.where(F.hour("published_date") == hour).withColumn("cell_id", cell_columns(lattice)["cell_id"])
    return rows.where(F.col("cell_id").isNotNull()).groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("latitude").alias("mean_lat"),
        F.avg("longitude").alias("mean_lon"), F.avg("severity").alias("mean_severity"))


def cell_time_profile(clean: DataFrame, lattice: Lattice = Lattice()) -> DataFrame:
    """Count and mean position per lattice cell, hour of day and weekday."""
    from roadrisk.operators.incidents import cell_columns
    rows = clean.withColumn("cell_id", cell_columns(lattice)["cell_id"]).where(F.col("cell_id").isNotNull())
    return rows.groupBy("cell_id", F.hour("published_date").alias("hour"),
                        weekday(F.col("published_date")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("latitude").alias("mean_lat"),
        F.avg("longitude").alias("mean_lon"))
