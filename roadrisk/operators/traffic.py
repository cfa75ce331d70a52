"""What incidents do to the road and to the fleet: speeds after incidents, and incidents open at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.timeparts import floor_to_bin, micros_since_epoch


def speed_impact(incidents: DataFrame, speeds: DataFrame, hours: int = 4) -> DataFrame:
    """Per category and hours since an incident: speeds on its segment against the usual ones there at that hour of day.

    ``incidents`` has ``segment_id, window_start, category``, ``speeds`` one row per segment and hour. Usual speeds come from
    hours without an incident in them or in the ``hours - 1`` before. A segment hour counts once per category and distance,
    however many incidents it follows; category ``ALL`` covers every incident. Hours without a speed are ignored.
    """
    after = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hours_after")
    # at most categories x hours entries for a segment hour
    touched = (incidents.select("segment_id", "window_start", "category", after)
               .groupBy("segment_id", F.expr("window_start + make_dt_interval(0, hours_after)").alias("window_start"))
               .agg(F.collect_set(F.struct("category", "hours_after")).alias("named"), F.collect_set("hours_after").alias("any")))
    every = F.transform("any", lambda h: F.struct(F.lit("ALL").alias("category"), h.alias("hours_after")))
    touched = touched.select("segment_id", "window_start", F.concat("named", every).alias("incidents"))
    measured = speeds.where(F.col("avg_speed_kmh").isNotNull()).select(
        "segment_id", F.col("window_start").cast("timestamp_ntz").alias("window_start"), "avg_speed_kmh", "vehicle_count")
    same_hour = Window.partitionBy("segment_id", F.hour("window_start"))
    usual = F.avg(F.when(F.col("incidents").isNull(), F.col("avg_speed_kmh"))).over(same_hour)
    compared = (measured.join(touched, ["segment_id", "window_start"], "left").withColumn("usual", usual)
                .where(F.col("usual").isNotNull() & F.col("incidents").isNotNull()))
    means = compared.select("avg_speed_kmh", "vehicle_count", "usual", F.explode("incidents").alias("i")).groupBy(
        F.col("i.category").alias("category"), F.col("i.hours_after").alias("hours_after")).agg(
        F.count(F.lit(1)).alias("segment_hours"), F.avg("avg_speed_kmh").alias("speed_kmh"),
        F.avg("usual").alias("usual_speed_kmh"), F.coalesce(F.sum("vehicle_count"), F.lit(0.0)).alias("vehicles"))
    return means.select("category", "hours_after", "segment_hours", "speed_kmh", "usual_speed_kmh",
                        F.try_divide("speed_kmh", "usual_speed_kmh").alias("speed_ratio"), "vehicles")


def open_incident_load(incidents: DataFrame, units: Column, max_minutes: int = 480) -> DataFrame:
    """Per clock hour: incidents published, most open at once, their open minutes, and how long they outnumbered ``units``.

    ``incidents`` has ``opened`` and ``closed``. An incident is open from the one, included, to the other, excluded, for
    ``max_minutes`` at most; without a later ``closed`` it is only published. Changes at the same moment are added up
    before they are put in order, so an hour holds one row per moment, not one per incident.
    """
    hour = F.expr("interval 1 hour")
    close = F.least("closed", F.timestamp_add("MINUTE", F.lit(max_minutes), "opened"))
    spans = incidents.select("opened", F.when(F.col("closed") > F.col("opened"), close).alias("closed"))
    published = spans.select(floor_to_bin(F.col("opened")).alias("window_start"), floor_to_bin(F.col("opened")).alias("at"),
                             F.lit(0).alias("change"), F.lit(1).alias("published"))
    last = floor_to_bin(F.col("closed") - F.expr("interval 1 microsecond"))
    parts = spans.where(F.col("closed").isNotNull()).select(
        "opened", "closed", F.explode(F.sequence(floor_to_bin(F.col("opened")), last, hour)).alias("window_start"))
    ends = F.explode(F.array(F.struct(F.greatest("opened", "window_start").alias("at"), F.lit(1).alias("change")),
                             F.struct(F.least("closed", F.col("window_start") + hour).alias("at"), F.lit(-1).alias("change"))))
    changes = parts.select("window_start", ends.alias("e")).select("window_start", "e.at", "e.change", F.lit(0).alias("published"))
    moments = published.unionByName(changes).groupBy("window_start", "at").agg(
        F.sum("change").alias("change"), F.sum("published").alias("published"))
    in_order = Window.partitionBy("window_start").orderBy("at")
    levels = moments.select("window_start", "published", F.sum("change").over(in_order).alias("open"),
                            (F.lead(micros_since_epoch(F.col("at"))).over(in_order) - micros_since_epoch(F.col("at"))).alias("micros"))
    sums = levels.withColumn("units", units).groupBy("window_start").agg(
        F.sum("published").alias("published"), F.max("open").alias("peak_open"),
        F.coalesce(F.sum(F.col("open") * F.col("micros")), F.lit(0)).alias("open_micros"), F.first("units").alias("units"),
        F.coalesce(F.sum(F.when(F.col("open") > F.col("units"), F.col("micros"))), F.lit(0)).alias("short_micros"))
    return sums.select("window_start", "published", "peak_open", (F.col("open_micros") / 60e6).alias("open_minutes"), "units",
                       (F.col("short_micros") / 60e6).alias("short_minutes"))
