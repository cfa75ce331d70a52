"""Which columns of a table are distributed otherwise than in its training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATER = ("validation", "test")


def feature_drift(rows: DataFrame, features: list[str], edges: int = 200) -> DataFrame:
    """Per later split and feature: null shares, means and the largest gap between its distribution and that of train.

    The gap is the Kolmogorov-Smirnov distance over values rounded to 9 decimals; equal values count together. Rows are
    first reduced to counts per distinct value. These are put in order within ``edges`` ranges of each feature, and
    sums over lower ranges are added, so that no task orders all values of a feature.
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 9).alias("value")) for f in features]))
    splits = ("train", *LATER)
    counts = rows.select("split", values.alias("v")).groupBy("v.feature", "v.value").agg(
        *[F.count_if(F.col("split") == s).alias(s) for s in splits]).checkpoint(eager=True)
    known = counts.where(F.col("value").isNotNull())
    cuts = known.groupBy("feature").agg(F.percentile_approx("value", [i / edges for i in range(1, edges)]).alias("cuts"))
    # one row per feature with a fixed number of cuts
    ranged = known.join(F.broadcast(cuts), "feature").select(
        "feature", "value", *splits, F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("range"))
    total = Window.partitionBy("feature")
    before = total.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("feature", "range").agg(*[F.sum(s).alias(s) for s in splits]).select(
        "feature", "range", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_lower") for s in splits],
        *[F.sum(s).over(total).alias(f"{s}_known") for s in splits])
    inside = Window.partitionBy("feature", "range").orderBy("value")
    below = ranged.select("feature", "range", *[F.sum(s).over(inside).alias(s) for s in splits]).join(F.broadcast(ranges), ["feature", "range"])
    share = {s: F.try_divide(F.col(s) + F.col(f"{s}_lower"), F.col(f"{s}_known")) for s in splits}
    gaps = below.groupBy("feature").agg(*[F.max(F.abs(share[s] - share["train"])).alias(f"{s}_distance") for s in LATER])
    sums = counts.groupBy("feature").agg(*[m for s in splits for m in (
        F.sum(s).alias(f"{s}_n"), F.sum(F.when(F.col("value").isNull(), F.col(s)).otherwise(0)).alias(f"{s}_nulls"),
        F.sum(F.col("value") * F.col(s)).alias(f"{s}_sum"))])

    def null_share(s):
        return F.try_divide(f"{s}_nulls", f"{s}_n")

    def mean(s):
        return F.try_divide(F.col(f"{s}_sum"), F.col(f"{s}_n") - F.col(f"{s}_nulls"))

    report = F.explode(F.array(*[F.struct(
        F.lit(s).alias("split"), F.col(f"{s}_n").alias("n"), null_share(s).alias("null_share"), null_share("train").alias("train_null_share"),
        mean(s).alias("mean"), mean("train").alias("train_mean"), F.col(f"{s}_distance").alias("distance")) for s in LATER]))
    return sums.join(gaps, "feature", "left").select("feature", report.alias("r")).where("r.n > 0").select(
        "r.split", "feature", "r.n", "r.null_share", "r.train_null_share", "r.mean", "r.train_mean", "r.distance")
