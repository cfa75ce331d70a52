"""Crash rates against hours of exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.timeparts import time_period


def rain_crash_ratio(crashes: DataFrame, weather: DataFrame, first_hour, last_hour) -> DataFrame:
    """Per segment and time of day, the crash rate in rainy hours over that in dry ones.

    ``crashes`` has ``segment_id, window_start, crashes``; ``weather`` is the hourly feed. Exposure is every hour with a rain
    measurement from ``first_hour`` to ``last_hour``, with or without a crash. Rows with a null ``segment_id`` sum up all
    segments. The ratio is null where a rate has no hours or no dry crash to compare with.
    """
    hours = weather.where(F.col("precipitation_mm").isNotNull() & F.col("window_start").between(first_hour, last_hour)).select(
        "window_start", (F.col("is_raining") == 1).alias("rainy"), time_period(F.hour("window_start")).alias("time_period"))
    exposure = hours.groupBy("time_period").agg(F.count_if("rainy").alias("rain_hours"), F.count_if(~F.col("rainy")).alias("dry_hours"))
    counted = (crashes.where("crashes > 0").join(hours, "window_start")
               .groupingSets([["segment_id", "time_period"], ["time_period"]], "segment_id", "time_period")
               .agg(F.sum(F.when(F.col("rainy"), F.col("crashes")).otherwise(0)).alias("rain_crashes"),
                    F.sum(F.when(F.col("rainy"), 0).otherwise(F.col("crashes"))).alias("dry_crashes")))
    ratio = F.try_divide(F.try_divide("rain_crashes", "rain_hours"), F.try_divide("dry_crashes", "dry_hours"))
    return counted.join(exposure, "time_period").select("segment_id", "time_period", "rain_hours", "dry_hours", "rain_crashes",
                                                        "dry_crashes", ratio.alias("ratio"))
