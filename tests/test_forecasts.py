"""Day-ahead forecast, forward folds and drift on small tables made up for the tests."""

from datetime import datetime, timedelta

import pytest

from roadrisk.ml import day_ahead
from roadrisk.operators.drift import feature_drift
from roadrisk.operators.traffic import open_incident_load
from roadrisk.plans import queries
from pyspark.sql import functions as F

START = datetime(2024, 1, 1)


def test_forecast_follows_history(spark):
    """Cell 7 has an incident every day at 8, cell 900 one a week: the forecast keeps their order and their total."""
    days = 56
    counts = [(7, START + timedelta(days=d, hours=8), 1) for d in range(days)] + [(900, START + timedelta(days=d, hours=20), 1) for d in range(0, days, 7)]
    counts = spark.createDataFrame(counts, "cell_id int, window_start timestamp_ntz, incidents bigint")
    weather = spark.createDataFrame([], "window_start timestamp_ntz, is_raining int, temperature_c double")
    until = START + timedelta(days=days)
    model, cells = day_ahead.fit(counts, weather, START, until)
    ahead = spark.createDataFrame([(until, 50.0, 40)], "window_start timestamp_ntz, forecast_temperature_f double, forecast_precip_probability int")
    rows = day_ahead.forecast(model, cells, ahead, until, 64 / days).collect()
    assert len(rows) == 48 and sum(r.forecast_precip_probability == 40 for r in rows) == 2
    assert all(r.cell_id == 7 for r in rows if r["rank"] == 1)
    assert 0.5 * 64 / days <= sum(r.expected_incidents for r in rows) <= 2 * 64 / days
    errors = day_ahead.held_out_errors(counts, weather, START, until).first()
    assert errors.cell_hours == 2 * 7 * 24 and errors.model_log_loss < errors.cell_mean_log_loss


def test_next_day_covers_each_cell_and_hour(spark, odd):
    rows = queries.next_day_hotspots(spark, odd).collect()
    hours, cells = {r.window_start for r in rows}, {r.cell_id for r in rows}
    assert len(hours) == 24 and len(rows) == 24 * len(cells)
    for hour in hours:
        ranked = sorted((r for r in rows if r.window_start == hour), key=lambda r: r["rank"])
        assert ranked == sorted(ranked, key=lambda r: (-r.expected_incidents, r.cell_id))


def test_drift_of_equal_shifted_and_missing_columns(spark):
    rows = [("train", float(i % 10), float(i), None) for i in range(1000)] + [("test", float(i % 10), float(i + 500), 1.0) for i in range(1000)]
    table = spark.createDataFrame(rows, "split string, same double, shifted double, missing double")
    found = {r.feature: r for r in feature_drift(table, ["same", "shifted", "missing"]).collect()}
    assert found["same"].distance == 0 and found["shifted"].distance == 0.5
    assert found["missing"].distance is None and found["missing"].train_null_share == 1 and found["missing"].train_mean is None


def test_open_incidents_at_shared_moments(spark):
    """One incident ends as the next begins; one without a later end is never open; one lasts over the limit."""
    at = lambda h, m=0: START + timedelta(hours=h, minutes=m)
    rows = [(at(0), at(0, 30)), (at(0, 30), at(1)), (at(0, 10), at(0, 10)), (at(0, 50), None), (at(5), at(50))]
    load = open_incident_load(spark.createDataFrame(rows, "opened timestamp_ntz, closed timestamp_ntz"), F.lit(0)).orderBy("window_start").collect()
    assert [tuple(r)[1:] for r in load[:1]] == [(4, 1, 60.0, 0, 60.0)]
    assert [(r.window_start, r.open_minutes) for r in load[1:]] == [(at(h), 60.0) for h in range(5, 13)]
