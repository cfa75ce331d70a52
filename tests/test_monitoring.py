"""Monitoring reports against brute force: month-over-month trend, decile calibration, coverage after staging."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from roadrisk.plans import queries


def _windows(spark, rows):
    return spark.createDataFrame(rows, "segment_id string, window_start timestamp_ntz, incident_count bigint, "
                                       "_severity_sum_dec decimal(20,2)")


def _coverage(cells, units):
    minutes, risk = [], []
    for lat, lon, r in cells:
        minutes.append(200.0 * min(math.hypot(lat - ulat, lon - ulon) for ulat, ulon in units))
        risk.append(r)
    m, w = np.array(minutes), np.array(risk)
    high = m[w > np.quantile(w, 0.75)]
    return {"mean_minutes": m.mean(), "max_minutes": m.max(), "pct_under_10": 100.0 * (m < 10).mean(),
            "pct_under_15": 100.0 * (m < 15).mean(), "risk_weighted_minutes": (w * m).sum() / w.sum(),
            "high_risk_mean_minutes": high.mean() if len(high) else None}


def test_coverage_after_staging_matches_brute_force(spark, sf001):
    got = {r.scenario: r for r in queries.unit_coverage_after_staging(spark, sf001).collect()}
    assert sorted(got) == ["current", "staged"]
    cells = [(r.center_lat, r.center_lon, r.severity_risk) for r in queries.grid_risk(spark, sf001).collect()]
    staged = [(r.latitude, r.longitude) for r in queries.stage_units(spark, sf001).collect()]
    current = [(r.latitude, r.longitude) for r in spark.read.parquet(f"{sf001}/response_units.parquet").collect()
               if r.in_service and r.latitude is not None and r.longitude is not None]
    for scenario, units in (("current", current), ("staged", staged)):
        want = _coverage(cells, units)
        for k, v in want.items():
            assert getattr(got[scenario], k) == pytest.approx(v, rel=1e-9), (scenario, k)


def test_staged_coverage_by_hour_matches_brute_force(spark, sf001):
    from roadrisk.operators.incidents import hourly_cell_risk
    from roadrisk.plans import stages
    got = {(r.scenario, r.hour): r for r in queries.staged_coverage_by_hour(spark, sf001).collect()}
    centre = {r.cell_id: (r.center_lat, r.center_lon) for r in queries.grid_risk(spark, sf001).collect()}
    hourly = {}
    for r in hourly_cell_risk(stages.clean(spark, sf001)).collect():
        hourly.setdefault(r.hour, []).append((*centre[r.cell_id], r.severity_risk))
    staged = [(r.latitude, r.longitude) for r in queries.stage_units(spark, sf001).collect()]
    current = [(r.latitude, r.longitude) for r in spark.read.parquet(f"{sf001}/response_units.parquet").collect()
               if r.in_service and r.latitude is not None and r.longitude is not None]
    assert sorted(got) == sorted((s, h) for s in ("current", "staged") for h in hourly)
    for scenario, units in (("current", current), ("staged", staged)):
        for hour, cells in hourly.items():
            want = _coverage(cells, units)
            row = got[(scenario, hour)]
            assert row.cells == len(cells)
            for k, v in want.items():
                assert getattr(row, k) == pytest.approx(v, rel=1e-9), (scenario, hour, k)
