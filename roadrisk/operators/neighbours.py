"""Recent incidents on neighbouring segments, by clock time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.timeparts import micros_since_epoch
from roadrisk.operators.graph import both_directions

HOURS = (1, 4, 12, 24)


def neighbour_activity(windows: DataFrame, und: DataFrame, hours: tuple[int, ...] = HOURS) -> DataFrame:
    """Per segment window that has a later one: incidents and severity on neighbouring segments in the last N clock hours.

    ``windows`` are all occupied windows, the last of each segment included; ``und`` is the undirected segment graph. Neighbours'
    windows are first summed per segment and hour, so a segment's rows stay bounded by the hours of the span however many
    neighbours it has. The hours behind a window are a range frame, which needs no join on time.
    """
    severity = (F.col("_severity_sum_dec") * 100).cast("bigint")
    around = both_directions(und).select(F.col("src").alias("near"), F.col("dst").alias("segment_id")).distinct()
    heard = (windows.select("split", F.col("segment_id").alias("near"), "window_start", "incident_count", severity.alias("severity"))
             .join(around, "near").groupBy("split", "segment_id", "window_start")
             .agg(F.sum("incident_count").alias("incidents"), F.sum("severity").alias("severity")))
    own = windows.select("split", "segment_id", "window_start", F.lit(0).cast("bigint").alias("incidents"),
                         F.lit(0).cast("bigint").alias("severity"), F.lit(True).alias("own"))
    rows = own.unionByName(heard.withColumn("own", F.lit(False))).withColumn(
        "hour", F.floor(micros_since_epoch(F.col("window_start")) / F.lit(3_600_000_000)))
    segment = Window.partitionBy("split", "segment_id")
    recent = {n: segment.orderBy("hour").rangeBetween(1 - n, 0) for n in hours}
    rows = rows.withColumns({
        "last": F.max(F.when(F.col("own"), F.col("window_start"))).over(segment),
        **{f"neighbour_incidents_{n}h": F.sum("incidents").over(w) for n, w in recent.items()},
        **{f"neighbour_severity_{n}h": F.sum("severity").over(w) / 100 for n, w in recent.items()}})
    return rows.where("own and window_start < last").select(
        "split", "segment_id", "window_start", *[f"neighbour_{what}_{n}h" for what in ("incidents", "severity") for n in hours])
