"""Boosted-tree classifier of whether a segment has any incident in the next clock hour, quiet hours included."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.timeparts import weekday
from roadrisk.ml.severity import KEY_COLUMNS
from roadrisk.ml.weights import class_balance_weights
from roadrisk.operators.windows import TARGETS

LABEL = "target_has_incident_next"


def with_calendar_parts(windows: DataFrame) -> DataFrame:
    """Add hour, weekday (Monday 0) and month of each window."""
    at = F.col("window_start")
    return windows.withColumns({"hour": F.hour(at), "weekday": weekday(at), "month": F.month(at)})


def feature_columns(windows: DataFrame) -> list[str]:
    return [c for c in windows.columns if c not in KEY_COLUMNS + TARGETS]


def value_ranges(windows: DataFrame, features: list[str], ranges: int = 24) -> Bucketizer:
    """Cuts each feature at quantiles of its positive values in the train split; zero, the value of quiet hours, stays apart."""
    shares = [i / ranges for i in range(ranges)]
    cuts = windows.where("split = 'train'").agg(*[
        F.percentile_approx(F.when(F.col(c) > 0, F.col(c)).cast("double"), shares, 1000).alias(c) for c in features]).first()
    splits = [[float("-inf"), *sorted(set(cuts[c] or [1.0])), float("inf")] for c in features]
    return Bucketizer(splitsArray=splits, inputCols=features, outputCols=[f"{c}_range" for c in features])


def count_alike(windows: DataFrame, ranges: Bucketizer) -> DataFrame:
    """Windows that trees cannot tell apart as one row, with their number in ``copies``."""
    return ranges.transform(windows).groupBy("split", *ranges.getOutputCols(), LABEL, "target_high_risk_next").agg(
        F.count(F.lit(1)).alias("copies"))


def train(alike: DataFrame, ranges: Bucketizer, model_dir: str, trees: int = 6, depth: int = 5, seed: int = 42
          ) -> tuple[PipelineModel, list[str]]:
    """Fit on the train split of :func:`count_alike`, every window counting; store the model and its ordered feature names.

    Trees split at the bounds of value ranges only, so equal ranges and labels with their summed weight teach them
    as much as the single windows do. The stored model takes windows.
    """
    features = ranges.getInputCols()
    weighted = class_balance_weights(alike.where("split = 'train'"), copies="copies").withColumn("weight", F.col("weight") * F.col("copies"))
    trees = GBTClassifier(featuresCol="features", labelCol=LABEL, weightCol="weight", maxIter=trees, maxDepth=depth, seed=seed)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=ranges.getOutputCols(), outputCol="features"), trees]).fit(weighted)
    model = PipelineModel([ranges, *fitted.stages])
    model.write().overwrite().save(os.path.join(model_dir, "model"))
    alike.sparkSession.createDataFrame(list(enumerate(features)), "position int, feature string").coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(model_dir, "feature_names"))
    return model, features


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of an incident in the next hour, for windows or for rows of :func:`count_alike`."""
    if "copies" in rows.columns:
        model = PipelineModel(model.stages[1:])
    return model.transform(rows).withColumn("probability", vector_to_array("probability")[1]).drop("features", "rawPrediction")


def ranking_quality(scored: DataFrame, label: str = LABEL, group: str = "split", buckets: int = 1000) -> DataFrame:
    """Per group: rows, positives, exact ROC AUC with ties counting half, and precision and recall from 0.5 on.

    Equal probabilities are counted together first. Negatives below a probability are the sum over lower buckets, of
    which a group has few, and over lower probabilities in the same bucket, so no task sees a whole group. A row counts
    as often as its ``copies`` say, if there is such a column.
    """
    one = F.col("copies") if "copies" in scored.columns else F.lit(1)
    positive = F.coalesce(F.sum(F.when(F.col(label) == 1, one)), F.lit(0))
    ties = scored.groupBy(group, "probability").agg(positive.alias("pos"), (F.sum(one) - positive).alias("neg"))
    ties = ties.withColumn("bucket", F.floor(F.col("probability") * buckets))
    before = F.coalesce(F.sum("neg").over(Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lower = ties.groupBy(group, "bucket").agg(F.sum("neg").alias("neg")).select(group, "bucket", before.alias("lower"))
    inside = Window.partitionBy(group, "bucket").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    ties = ties.withColumn("inside", F.coalesce(F.sum("neg").over(inside), F.lit(0))).join(lower, [group, "bucket"])
    beaten = (F.col("lower") + F.col("inside")) * 2 + F.col("neg")
    called = F.col("probability") >= 0.5
    sums = ties.groupBy(group).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum("pos").alias("positives"),
        F.sum(F.col("pos").cast("decimal(18,0)") * beaten.cast("decimal(19,0)")).cast("double").alias("twice"),
        F.sum(F.when(called, F.col("pos")).otherwise(0)).alias("hits"),
        F.sum(F.when(called, F.col("pos") + F.col("neg")).otherwise(0)).alias("calls"))
    negatives = (F.col("n") - F.col("positives")).cast("double")
    return sums.select(group, "n", "positives", F.try_divide(F.col("twice") / 2, F.col("positives") * negatives).alias("roc_auc"),
                       F.coalesce(F.try_divide("hits", "calls"), F.lit(0.0)).alias("precision"),
                       F.coalesce(F.try_divide("hits", "positives"), F.lit(0.0)).alias("recall"))
