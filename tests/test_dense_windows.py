"""Windows over every clock hour, from a few incidents made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from roadrisk.ml import occurrence
from roadrisk.operators.windows import DENSE_COLUMNS, add_history, dense_history

START = dt.datetime(2024, 3, 5, 7)
SCHEMA = "split string, segment_id string, window_start timestamp_ntz, incident_count long, severity_sum double"


def _windows(spark, occupied, every_hour):
    """Windows of two segments; with ``every_hour`` the empty hours are rows too."""
    rows = []
    for name, hours in occupied.items():
        for h in range(min(hours), max(hours) + 1) if every_hour else hours:
            count, severity = hours.get(h, (0, 0.0))
            rows.append(("train", name, START + dt.timedelta(hours=h), count, severity))
    return spark.createDataFrame(rows, SCHEMA).withColumn("_severity_sum_dec", F.col("severity_sum").cast("decimal(20,2)"))


def test_empty_hours_count_and_are_not_shuffled(spark):
    occupied = {"a": {0: (2, 1.4), 1: (1, 0.3), 30: (1, 0.7), 400: (3, 2.1)}, "b": {5: (1, 1.0)}, "c": {3: (0, 0.0), 9: (1, 0.5)}}
    found = dense_history(_windows(spark, occupied, False))
    want = add_history(_windows(spark, occupied, True)).select(*DENSE_COLUMNS)
    assert dict(found.dtypes) == dict(want.dtypes)
    found, want = (sorted(t.select(*DENSE_COLUMNS).collect()) for t in (found, want))
    assert len(found) == len(want) == 400 + 6
    for f, w in zip(found, want):
        assert f[:3] == w[:3] and f[3:] == pytest.approx(w[3:], rel=1e-12, abs=1e-30)
    plan = dense_history(_windows(spark, occupied, False))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


def test_model_learns_from_windows_counted_together(spark, tmp_path):
    """An incident every sixth hour: alike windows are one row, and the stored model gives single windows the same probability."""
    occupied = {s: {h: (1, 0.5) for h in range(0, 600, 6)} for s in ("a", "b")}
    windows = occurrence.with_calendar_parts(dense_history(_windows(spark, occupied, False)))
    ranges = occurrence.value_ranges(windows, occurrence.feature_columns(windows))
    alike = occurrence.count_alike(windows, ranges)
    assert alike.agg(F.sum("copies")).first()[0] == windows.count() > alike.count()
    model, features = occurrence.train(alike, ranges, str(tmp_path))
    assert features == occurrence.feature_columns(windows)
    together = occurrence.ranking_quality(occurrence.score(model, alike)).first()
    single = occurrence.ranking_quality(occurrence.score(PipelineModel.load(os.path.join(tmp_path, "model")), windows)).first()
    assert together == single and together.n == 2 * 594 and together.roc_auc > 0.9
