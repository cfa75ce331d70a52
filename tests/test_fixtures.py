"""Hand-worked cases for the cleaning rules, window history, weights, metrics and split sizes."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadrisk.config import WindowConfig
from roadrisk.functions.scoring import severity_score
from roadrisk.functions.text import normalize_text, segment_id
from roadrisk.functions.timeparts import parse_wall_clock
from roadrisk.operators.split import assign_split, split_sizes
from roadrisk.operators.windows import add_history, newest_windows


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_targets_come_from_the_next_window_and_the_last_row_is_dropped(spark):
    rows = [("SEG-1", ts("2025-01-01 08:00"), 0, 0.0), ("SEG-1", ts("2025-01-01 09:00"), 1, 1.0),
            ("SEG-1", ts("2025-01-01 10:00"), 2, 2.0)]
    df = spark.createDataFrame(rows, "segment_id string, window_start timestamp_ntz, incident_count bigint, "
                                     "severity_sum double")
    out = add_history(df, WindowConfig(), group_cols=()).orderBy("window_start").collect()
    assert [r.target_incident_count_next for r in out] == [1.0, 2.0]
    assert [r.target_severity_next for r in out] == [1.0, 2.0]
    assert [r.target_has_incident_next for r in out] == [1.0, 1.0]
    assert [r.target_high_risk_next for r in out] == [1.0, 1.0]


def test_rolling_means_and_adjusted_ema_count_rows_not_hours(spark):
    rows = [("S", ts("2025-01-01 08:00"), 2, 1.0), ("S", ts("2025-01-01 09:00"), 1, 0.5),
            ("S", ts("2025-01-08 09:00"), 3, 0.7)]
    df = spark.createDataFrame(rows, "segment_id string, window_start timestamp_ntz, incident_count bigint, "
                                     "severity_sum double")
    out = add_history(df, WindowConfig(), group_cols=(), targets=False).orderBy("window_start").collect()
    assert [r.rolling_incident_mean_4h for r in out] == pytest.approx([2.0, 1.5, 2.0])
    assert [r.ema_incident_count for r in out] == pytest.approx([2.0, 1.411765, 2.136986], abs=1e-6)
    with_targets = add_history(df, WindowConfig(), group_cols=()).orderBy("window_start").collect()
    assert [r.target_incident_count_next for r in with_targets] == [1.0, 3.0]
    assert with_targets[1].target_high_risk_next == 1.0


def test_ema_matches_the_pandas_adjusted_definition_on_a_long_series(spark):
    counts = [(i * 7919) % 13 for i in range(400)]
    rows = [("S", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), c, 0.5) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "segment_id string, window_start timestamp_ntz, incident_count bigint, "
                                     "severity_sum double")
    got = [r.ema_incident_count for r in add_history(df, WindowConfig(), group_cols=(), targets=False)
           .orderBy("window_start").collect()]
    for t in range(len(counts)):
        num = sum(0.7 ** (t - j) * counts[j] for j in range(t + 1))
        den = sum(0.7 ** (t - j) for j in range(t + 1))
        assert got[t] == pytest.approx(num / den, rel=1e-12)


def test_publish_times_drop_zones_and_reject_junk(spark):
    df = spark.createDataFrame([("2025-12-13T14:30:00.000Z",), ("2025-12-13T14:30:00-06:00",), ("bad",), ("",),
                                ("yesterday",), (None,)], "p string")
    got = [r.t for r in df.select(parse_wall_clock(F.col("p")).alias("t")).collect()]
    assert got == [ts("2025-12-13 14:30"), ts("2025-12-13 14:30"), None, None, None, None]


def test_severity_uses_the_upper_cased_issue(spark):
    issues = ["Crash Urgent", "Crash Service", "Stalled Vehicle", "stall", "\tCOLLISION ", None]
    df = spark.createDataFrame([(i,) for i in issues], "issue string")
    norm = normalize_text(F.coalesce(F.col("issue"), F.lit("UNKNOWN")))
    got = [r.s for r in df.select(severity_score(norm).alias("s")).collect()]
    assert got == [1.0, 0.5, 0.5, 0.3, 0.9, 0.5]


def test_segment_ids_fall_back_to_rounded_coordinates(spark):
    # Made-up addresses and positions for the test.
    rows = [(" e 290 svrd ", 30.21, -97.71), ("UNKNOWN", 30.2, -97.8), ("   ", 30.2, -97.8),
            ("unknown\t", 30.12345, -97.00051), (" Main St　", 30.2, -97.8)]
    df = spark.createDataFrame(rows, "address string, lat double, lon double")
    got = [r.s for r in df.select(segment_id(F.col("address"), F.col("lat"), F.col("lon")).alias("s")).collect()]
    assert got == ["E 290 SVRD", "30.2_-97.8", "", "30.123_-97.001", "MAIN ST"]


@pytest.mark.parametrize("n,expected", [(10, (7, 1, 2)), (90, (62, 13, 15)), (0, (0, 0, 0)), (1, (0, 0, 1))])
def test_split_sizes_cut_in_double_precision(n, expected):
    assert split_sizes(n) == expected


def test_split_is_exact_and_ordered_with_nulls_first_and_repeats(spark, tmp_path):
    dates = [None, None, "2024-01-01T00:00:00", "2023-05-01T00:00:00", "bad", "", "2023-05-01T00:00:00"]
    rows = [(i, dates[i % len(dates)]) for i in range(90)] + [(5, dates[5])] * 3
    path = str(tmp_path / "raw.parquet")
    spark.createDataFrame(rows, "ingest_seq bigint, published_date string").repartition(3).write.parquet(path)
    out = assign_split(spark.read.parquet(path)).collect()
    sizes = {s: sum(1 for r in out if r.split == s) for s in ("train", "validation", "test")}
    assert (sizes["train"], sizes["validation"], sizes["test"]) == split_sizes(93)

    def key(r):
        return (r.published_date is not None, (r.published_date or "").encode(), r.ingest_seq)

    order = {"train": 0, "validation": 1, "test": 2}
    ranked = sorted(out, key=key)
    assert [order[r.split] for r in ranked] == sorted(order[r.split] for r in ranked)


def test_ema_remembers_counts_from_before_a_long_quiet_spell(spark):
    counts = [3] + [0] * 700 + [2, 0, 1]
    start = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("s", start + dt.timedelta(hours=i), c, float(c)) for i, c in enumerate(counts)],
                               "segment_id string, window_start timestamp_ntz, incident_count long, severity_sum double")
    rows = add_history(df, WindowConfig(), group_cols=(), targets=False).orderBy("window_start").collect()
    decay, total, weight = 1 - WindowConfig().ema_alpha, 0.0, 0.0
    for count, row in zip(counts, rows):
        total, weight = total * decay + count, weight * decay + 1
        assert row.ema_incident_count == pytest.approx(total / weight, rel=1e-9)
    assert rows[700].ema_incident_count > 0


def test_newest_window_of_each_segment(spark):
    rows = [("train", "a", 1, 5.0), ("test", "a", 3, 6.0), ("test", "b", 2, 7.0)]
    df = spark.createDataFrame(rows, "split string, segment_id string, window_start int, incident_count double")
    assert sorted(tuple(r) for r in newest_windows(df).collect()) == [rows[1], rows[2]]
