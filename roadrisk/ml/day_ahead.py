"""Incidents expected per map cell in each of the next 24 hours, from the cell's history and the weather.

A Poisson regression with log link learns from every cell and clock hour, empty ones included. Hours that are alike
(hour of the week, rain, temperature band) have equal inputs, so they are one training row per cell weighted by their
number: the table stays small however many incidents there are. Hours without observed weather count as mild and dry.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.config import Lattice
from roadrisk.functions.timeparts import cyclic, weekday

FEATURES = ["cell_log_rate", "cell_row", "cell_col", "hour_sin", "hour_cos", "half_day_sin", "half_day_cos", "weekday_sin", "weekday_cos",
            "is_weekend", "rain", "warmth"]
FORECAST_SCHEMA = ("window_start timestamp_ntz, cell_id int, expected_incidents double, rank int, forecast_temperature_f double, "
                   "forecast_precip_probability int")
ALIKE = ["hour", "weekday", "rain", "warmth"]


def _moment(at: datetime) -> Column:
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def _clock_hours(df: DataFrame, weather: DataFrame, rain: str, celsius: str) -> DataFrame:
    """Add the inputs that hours share to rows with ``window_start``."""
    return df.join(weather, "window_start", "left").withColumns({
        "hour": F.hour("window_start"), "weekday": weekday(F.col("window_start")), "rain": F.coalesce(F.expr(rain).cast("double"), F.lit(0.0)),
        "warmth": F.coalesce(F.round((F.expr(celsius) - 20) / 5) / 2, F.lit(0.0))})


def _inputs(rows: DataFrame, lattice: Lattice = Lattice()) -> DataFrame:
    day, half, week = cyclic(F.col("hour"), 24), cyclic(F.col("hour"), 12), cyclic(F.col("weekday"), 7)
    return rows.withColumns({
        "cell_log_rate": F.log("cell_rate"), "cell_row": F.floor(F.col("cell_id") / lattice.cols) / lattice.rows,
        "cell_col": F.col("cell_id") % lattice.cols / lattice.cols, "hour_sin": day[0], "hour_cos": day[1], "half_day_sin": half[0],
        "half_day_cos": half[1], "weekday_sin": week[0], "weekday_cos": week[1], "is_weekend": (F.col("weekday") >= 5).cast("double")})


def _cells(counts: DataFrame, until: datetime, hours: int) -> DataFrame:
    """All cells with their mean incidents an hour before ``until``; half an incident is added, so that no rate is 0."""
    before = F.sum(F.when(F.col("window_start") < _moment(until), F.col("incidents")).otherwise(0))
    return counts.groupBy("cell_id").agg(((before + 0.5) / hours).alias("cell_rate"))


def _every_hour(rows: DataFrame, start: datetime, hours: int) -> DataFrame:
    at = F.sequence(_moment(start), _moment(start + timedelta(hours=hours - 1)), F.expr("interval 1 hour"))
    return rows.withColumn("window_start", F.explode(at))


def fit(counts: DataFrame, weather: DataFrame, first: datetime, until: datetime) -> tuple[PipelineModel, DataFrame]:
    """Learn from the hours from ``first`` to before ``until``; return the model and the rate of each cell.

    ``counts`` has ``cell_id, window_start, incidents``, ``weather`` is the hourly feed.
    """
    spark = counts.sparkSession
    hours = int((until - first).total_seconds() // 3600)
    cells = _cells(counts, until, hours).checkpoint(eager=True)
    clock = _clock_hours(_every_hour(spark.range(1), first, hours), weather, "is_raining", "temperature_c").select("window_start", *ALIKE)
    alike = clock.groupBy(*ALIKE).agg(F.count(F.lit(1)).alias("hours"))
    seen = counts.join(clock, "window_start").groupBy("cell_id", *ALIKE).agg(F.sum("incidents").alias("incidents"))
    week = cells.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    rows = week.join(alike, ["hour", "weekday"]).join(seen, ["cell_id", *ALIKE], "left")
    rows = _inputs(rows).withColumn("label", F.coalesce("incidents", F.lit(0)) / F.col("hours")).withColumn("hours", F.col("hours").cast("double"))
    poisson = GeneralizedLinearRegression(family="poisson", link="log", weightCol="hours", regParam=0.01, maxIter=15)
    table = rows.select(*FEATURES, "label", "hours").checkpoint(eager=True)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), poisson]).fit(table), cells


def held_out_errors(counts: DataFrame, weather: DataFrame, first: datetime, until: datetime, days: int = 7) -> DataFrame:
    """Errors on the last ``days`` before ``until`` of a model that did not see them, beside those of each cell's mean."""
    start = until - timedelta(days=days)
    model, cells = fit(counts, weather, first, start)
    rows = _inputs(_clock_hours(_every_hour(cells, start, days * 24), weather, "is_raining", "temperature_c"))
    rows = model.transform(rows).join(counts, ["cell_id", "window_start"], "left").fillna(0, ["incidents"])

    def errors(name, guess):
        miss = F.col("incidents") - F.col(guess)
        return [F.sqrt(F.avg(miss * miss)).alias(f"{name}_rmse"), F.avg(F.abs(miss)).alias(f"{name}_mae"),
                (F.avg(F.col(guess) - F.col("incidents") * F.log(guess))).alias(f"{name}_log_loss")]

    return rows.agg(F.count(F.lit(1)).alias("cell_hours"), *errors("model", "prediction"), *errors("cell_mean", "cell_rate"))


def store(model: PipelineModel, errors: DataFrame | None, model_dir: str) -> None:
    """Write the model and, where there are any, its held-out errors, with its ordered feature names."""
    model.write().overwrite().save(os.path.join(model_dir, "model"))
    features = SparkSession.active().createDataFrame(list(enumerate(FEATURES)), "position int, feature string")
    features.coalesce(1).write.parquet(os.path.join(model_dir, "feature_names"))
    if errors is not None:
        errors.write.parquet(os.path.join(model_dir, "held_out_errors"))


def forecast(model: PipelineModel, cells: DataFrame, ahead: DataFrame, start: datetime, per_day: float, hours: int = 24) -> DataFrame:
    """Expected incidents per cell and hour from ``start``, and the rank of the cell within the hour.

    ``ahead`` has the weather forecast of each hour. The sum over a day is kept between 0.6 and 1.8 times ``per_day``,
    the mean so far, because weather outside anything learnt from could carry the log link far away.
    """
    rows = _clock_hours(_every_hour(cells, start, hours), ahead, "forecast_precip_probability / 100", "(forecast_temperature_f - 32) / 1.8")
    scored = model.transform(_inputs(rows)).select("window_start", "cell_id", "prediction", "forecast_temperature_f",
                                                   "forecast_precip_probability").checkpoint(eager=True)
    total = scored.agg(F.sum("prediction")).first()[0] or 1.0
    usual = per_day * hours / 24
    level = min(max(total, 0.6 * usual), 1.8 * usual) / total
    expected = scored.withColumn("expected_incidents", F.col("prediction") * level)
    order = Window.partitionBy("window_start").orderBy(F.desc("expected_incidents"), "cell_id")
    return expected.select("window_start", "cell_id", "expected_incidents", F.row_number().over(order).alias("rank"),
                           "forecast_temperature_f", F.col("forecast_precip_probability").cast("int").alias("forecast_precip_probability"))
