"""Weather documents: station observations and gridded hourly forecasts.

Observation properties arrive as JSON text whose measurements are either an
object with a ``value`` or a bare number. The text is parsed once per row
into a VARIANT and every measurement is read from it with
``try_variant_get``, which keeps the work in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.timeparts import parse_wall_clock

# Output column and the observation property it comes from.
MEASUREMENTS = {
    "temperature_c": "temperature",
    "dewpoint_c": "dewpoint",
    "humidity_pct": "relativeHumidity",
    "wind_speed_kmh": "windSpeed",
    "wind_direction_deg": "windDirection",
    "visibility_m": "visibility",
    "precip_last_hour_mm": "precipitationLastHour",
    "pressure_pa": "barometricPressure",
    "heat_index_c": "heatIndex",
    "wind_chill_c": "windChill",
}

OBSERVATION_COLUMNS = ["observation_id", "station_id", "observed_at", *MEASUREMENTS, "text_description"]


def _measurement(doc, prop: str):
    return F.coalesce(F.try_variant_get(doc, f"$.{prop}.value", "double"),
                      F.try_variant_get(doc, f"$.{prop}", "double"))


def flatten_observations(observations: DataFrame) -> DataFrame:
    """One typed row per raw observation; units are kept as delivered."""
    doc = F.try_parse_json(F.col("properties"))
    parsed = observations.select("observation_id", "station_id", doc.alias("_doc"))
    d = F.col("_doc")
    return parsed.select(
        "observation_id", "station_id",
        parse_wall_clock(F.try_variant_get(d, "$.timestamp", "string")).alias("observed_at"),
        *[_measurement(d, prop).alias(name) for name, prop in MEASUREMENTS.items()],
        F.try_variant_get(d, "$.textDescription", "string").alias("text_description"),
    )


FORECAST_COLUMNS = ["forecast_id", "number", "grid_point", "issued_at", "start_time", "end_time", "temperature_f",
                    "wind_speed", "wind_direction", "short_forecast", "precip_probability"]


def flatten_forecast(forecasts: DataFrame) -> DataFrame:
    """One row per forecast period; documents without periods add no rows."""
    periods = forecasts.select("forecast_id", "grid_point", "issued_at", F.explode("periods").alias("p"))
    return periods.select(
        "forecast_id", F.col("p.number").alias("number"), "grid_point", "issued_at",
        parse_wall_clock(F.col("p.start_time")).alias("start_time"),
        parse_wall_clock(F.col("p.end_time")).alias("end_time"),
        F.col("p.temperature_f").alias("temperature_f"),
        F.col("p.wind_speed").alias("wind_speed"),
        F.col("p.wind_direction").alias("wind_direction"),
        F.col("p.short_forecast").alias("short_forecast"),
        F.col("p.precip_probability.value").alias("precip_probability"),
    )
