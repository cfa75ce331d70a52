"""Further feeds, finer windows and the edges of the feature table."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadrisk.config import WindowConfig
from roadrisk.operators.windows import Feed, add_history, attach_feeds, newest_windows
from roadrisk.plans import jobs, queries, stages
from roadrisk.sources.tables import read_table

HOUR = dt.datetime(2024, 3, 5, 7)


def test_an_hour_and_one_window_give_the_hourly_table(spark, sf001):
    hourly = queries.build_quarter_hour_feature_table(spark, sf001, bin_minutes=60, horizon=1)
    expected = queries.build_segment_feature_table(spark, sf001)
    assert hourly.columns == expected.columns
    # means of positions may differ in the last digit with the order of rows
    hourly, expected = (t.select(*[F.round(c, 9).alias(c) if kind == "double" else c for c, kind in t.dtypes]) for t in (hourly, expected))
    assert hourly.exceptAll(expected).count() == 0 and hourly.count() == expected.count()


def test_a_quarter_hour_finds_the_row_of_its_hour(spark):
    windows = spark.createDataFrame([("a", HOUR + dt.timedelta(minutes=45)), ("b", HOUR + dt.timedelta(hours=1))],
                                    "segment_id string, window_start timestamp_ntz")
    feed = Feed(spark.createDataFrame([("a", HOUR, 3)], "segment_id string, window_start timestamp_ntz, closed int"),
                {"closed": "double"}, ("segment_id", "window_start"))
    by_segment = Feed(spark.createDataFrame([("b", "x")], "segment_id string, kind string"), {"kind": "string"}, ("segment_id",))
    got = {r.segment_id: r for r in attach_feeds(windows, [feed, by_segment, Feed(None, {"none": "int"})]).collect()}
    assert (got["a"].closed, got["a"].kind, got["a"].none) == (3.0, None, 0)
    assert (got["b"].closed, got["b"].kind) == (None, "x")


def test_moving_average_with_slow_decay(spark):
    counts = [(i * 7) % 5 if i % 40 < 3 else 0 for i in range(3000)]
    rows = [("s", "train", HOUR + dt.timedelta(hours=i), c, 0.0) for i, c in enumerate(counts)]
    windows = spark.createDataFrame(rows, "segment_id string, split string, window_start timestamp_ntz, incident_count long, severity_sum double")
    for alpha in (0.01, 0.3, 0.9):
        got = [r.ema_incident_count for r in add_history(windows, WindowConfig(ema_alpha=alpha), targets=False).orderBy("window_start").collect()]
        above = below = 0.0
        for value, c in zip(got, counts):
            above, below = c + (1 - alpha) * above, 1 + (1 - alpha) * below
            assert value == pytest.approx(above / below, rel=1e-9, abs=1e-30)


def test_a_split_without_clean_rows_is_no_missing_split(spark, sf001, tmp_path):
    few = read_table(spark, sf001, "incident_reports").orderBy("ingest_seq").limit(5)
    few.write.parquet(str(tmp_path / "incident_reports.parquet"))
    assert queries.build_segment_feature_table(spark, str(tmp_path)).count() >= 0
    with pytest.raises(FileNotFoundError):
        jobs.read_clean_splits(spark, str(tmp_path / "never-written"))


def test_absent_feeds_cover_nothing(spark, sf001, tmp_path):
    os.symlink(os.path.join(sf001, "incident_reports.parquet"), tmp_path / "incident_reports.parquet")
    keys = queries.exposure_keys(spark, str(tmp_path))
    assert keys.where("has_weather + has_loop + has_calendar > 0").count() == 0 < keys.count()


def test_newest_window_of_a_tie_is_that_of_the_latest_split(spark):
    rows = [("a", s, HOUR, s) for s in ("train", "test", "validation")] + [("b", "train", HOUR, "x")]
    got = newest_windows(spark.createDataFrame(rows, "segment_id string, split string, window_start timestamp_ntz, v string"))
    assert {r.segment_id: r.v for r in got.collect()} == {"a": "test", "b": "x"}


def test_later_forecasts_change_nothing(spark, sf001):
    from roadrisk.operators.feeds import forecast_feed
    from roadrisk.sources.weather import flatten_forecast
    periods = flatten_forecast(read_table(spark, sf001, "forecast_documents"))
    late = periods.withColumns({"issued_at": F.expr("start_time + interval 2 hour"), "temperature_f": F.lit(500), "forecast_id": F.lit(10**9)})
    before, after = forecast_feed(periods), forecast_feed(periods.unionByName(late))
    assert before.count() == after.count() > 0 and before.exceptAll(after).count() == 0


def test_cascades_hold_every_nearby_incident_once(spark, sf001):
    pairs = queries.nearby_incident_pairs(spark, sf001)
    linked = pairs.select(F.explode(F.array("id_a", "id_b"))).distinct().count()
    assert queries.incident_cascades(spark, sf001).agg(F.sum("incidents")).first()[0] == linked
    assert stages.clean(spark, sf001).count() > linked


def test_nearby_pairs_match_all_pairs_with_few_probes(spark):
    import random
    from datetime import datetime, timedelta

    from roadrisk.functions.geo import haversine_km
    from roadrisk.operators.incidents import nearby_pairs
    rnd = random.Random(3)
    rows = [(f"r{i:03d}", "train", 30.2 + rnd.uniform(0, 0.03), -97.8 + rnd.uniform(0, 0.03),
             datetime(2024, 5, 1) + timedelta(minutes=rnd.randrange(0, 600, 20))) for i in range(300)]
    clean = spark.createDataFrame(rows, "traffic_report_id string, split string, latitude double, longitude double, published_date timestamp_ntz")
    a, b = [clean.toDF(*[f"{c}_{side}" for c in clean.columns]) for side in "ab"]
    want = a.crossJoin(b).where("traffic_report_id_a < traffic_report_id_b and abs(timestampdiff(minute, published_date_a, published_date_b)) <= 60").where(
        haversine_km(F.col("latitude_a"), F.col("longitude_a"), F.col("latitude_b"), F.col("longitude_b")) <= 0.5)
    found = nearby_pairs(clean)
    assert sorted((r.id_a, r.id_b) for r in found.collect()) == sorted((r[0], r[5]) for r in want.collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "CartesianProduct" not in plan and "filter(" in plan
