"""Driving condition of a weather observation and its risk multiplier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.config import WEATHER_MULTIPLIERS


def driving_condition(t: Column, dew: Column, humidity: Column, rain: Column, visibility: Column
                      ) -> tuple[Column, Column]:
    """First matching condition (a test on a null input is false) and its multiplier.

    FOG: temperature within 2.5 of the dew point and humidity above 90;
    ICE: at or below 0 with rain; FREEZING: at or below 0; HEAVY_RAIN: rain
    above 5; RAIN: any rain; EXTREME_HEAT: above 38; LOW_VISIBILITY: below
    1000 m; otherwise CLEAR.
    """
    def test(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    cond = (F.when(test((F.abs(t - dew) < 2.5) & (humidity > 90)), "FOG")
            .when(test((t <= 0) & (rain > 0)), "ICE")
            .when(test(t <= 0), "FREEZING")
            .when(test(rain > 5), "HEAVY_RAIN")
            .when(test(rain > 0), "RAIN")
            .when(test(t > 38), "EXTREME_HEAT")
            .when(test(visibility < 1000), "LOW_VISIBILITY")
            .otherwise("CLEAR"))
    items = []
    for name, mult in WEATHER_MULTIPLIERS.items():
        items += [F.lit(name), F.lit(float(mult))]
    return cond, F.element_at(F.create_map(*items), cond)
