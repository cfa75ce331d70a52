"""Physical plans: column pruning at the scan, no Python evaluation or Cartesian products in the
hot paths, and window functions partitioned by segment."""

from roadrisk.plans import queries, stages


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_the_needed_column(spark, sf001):
    text = plan_text(queries.issue_distribution(spark, sf001))
    assert "ReadSchema: struct<issue_reported:string>" in text


def test_cleaning_and_windows_stay_in_the_jvm(spark, sf001):
    for df in (stages.clean(spark, sf001), queries.top_high_risk_lead_segments(spark, sf001),
               queries.incident_training_set(spark, sf001)):
        text = plan_text(df)
        assert "EvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_history_windows_are_partitioned_by_segment(spark, sf001):
    text = plan_text(stages.features(spark, sf001, with_feeds=False))
    assert "Window [" in text
    assert "hashpartitioning(split" in text


def test_spatial_joins_are_equi_joins(spark, sf001):
    for df in (queries.nearby_incident_pairs(spark, sf001), queries.segment_knn_edges(spark, sf001)):
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_forgetting_an_input_recomputes_its_split_and_cutoffs(spark, odd):
    from roadrisk.plans import stages
    first = stages.split_reports(spark, odd)
    cutoffs = stages.newest_valid_times(spark, odd)
    assert stages.split_reports(spark, odd) is first
    stages.forget_input(spark, odd)
    again = stages.split_reports(spark, odd)
    assert again is not first
    assert stages.newest_valid_times(spark, odd) == cutoffs


def _raw_report_scans(df) -> int:
    import contextlib
    import io
    import re
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return len(re.findall(r"Location: InMemoryFileIndex \[[^\]]*incident_reports\.parquet", buf.getvalue()))
