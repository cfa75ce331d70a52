"""Sinks round trip exactly; approximate summaries stay within their stated error."""

import pytest
from pyspark.sql import functions as F

from roadrisk.operators.approx import frequent_items
from roadrisk.plans import queries, stages
from roadrisk.operators.windows import with_segment

CLEAN_COLS = ["split", "traffic_report_id", "published_date", "issue_reported", "issue_reported_original",
              "latitude", "longitude", "address", "traffic_report_status", "traffic_report_status_date_time",
              "status_date", "agency", "severity", "is_crash", "is_hazard", "is_stall"]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_frequent_items_finds_every_heavy_segment(spark, sf001):
    rows = with_segment(stages.clean(spark, sf001))
    n = rows.count()
    exact = {r.segment_id: r["count"] for r in rows.groupBy("segment_id").count().collect()}
    got = {r.segment_id: r.estimated_count for r in frequent_items(rows, "segment_id").collect()}
    for seg, c in exact.items():
        if c >= 0.01 * n:
            assert seg in got
        if c < 0.009 * n:
            assert seg not in got
    for seg, est in got.items():
        assert abs(est - exact[seg]) <= 0.001 * n


def test_approx_distinct_per_day_within_five_percent(spark, sf001):
    got = {r.day: r.distinct_segments for r in queries.approx_distinct_segments_per_day(spark, sf001).collect()}
    rows = with_segment(stages.clean(spark, sf001))
    exact = {r.day: r.n for r in rows.groupBy(F.to_date("published_date").alias("day"))
             .agg(F.count_distinct("segment_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _raw_rows(df):
    from roadrisk.sources.tables import RAW_REPORT_FIELDS
    return _rows(df.select(*RAW_REPORT_FIELDS), RAW_REPORT_FIELDS)


def test_report_json_readers_match_the_raw_table(spark, odd, tmp_path):
    import json

    from roadrisk.sources.tables import RAW_REPORT_FIELDS, read_report_json, read_table
    raw = read_table(spark, odd, "incident_reports")
    lines_dir = str(tmp_path / "lines")
    raw.drop("ingest_seq").write.json(lines_dir, ignoreNullFields=False)
    from_lines = read_report_json(spark, lines_dir, json_array=False)
    assert _raw_rows(from_lines) == _raw_rows(raw)
    assert from_lines.select("ingest_seq").distinct().count() == raw.count()

    array_dir = tmp_path / "arrays"
    array_dir.mkdir()
    rows = [r.asDict(recursive=True) for r in raw.orderBy("ingest_seq").select(*RAW_REPORT_FIELDS).collect()]
    half = len(rows) // 2
    for i, part in enumerate((rows[:half], rows[half:])):
        (array_dir / f"page-{i}.json").write_text(json.dumps(part, indent=1))
    from_arrays = read_report_json(spark, str(array_dir))
    assert _raw_rows(from_arrays) == _raw_rows(raw)


def test_report_json_keeps_number_text_and_missing_fields(spark, tmp_path):
    from roadrisk.sources.tables import read_report_json
    # A made-up two-report page: numeric coordinates, a missing agency, and a nested point.
    page = ('[{"traffic_report_id": "A1", "published_date": "2024-05-01T08:00:00.000Z", "latitude": 30.25,'
            ' "longitude": -97.75, "location": {"type": "Point", "coordinates": [-97.75, 30.25]}},'
            ' {"traffic_report_id": "A2", "issue_reported": "Crash", "latitude": "30.3", "agency": "X"}]')
    (tmp_path / "page.json").write_text(page)
    got = {r.traffic_report_id: r for r in read_report_json(spark, str(tmp_path / "page.json")).collect()}
    assert got["A1"].latitude == "30.25" and got["A1"].longitude == "-97.75" and got["A1"].agency is None
    assert list(got["A1"].location.coordinates) == [-97.75, 30.25]
    assert got["A2"].issue_reported == "Crash" and got["A2"].latitude == "30.3" and got["A2"].location is None


def _python_landing(pages):
    """Brute-force landing: Python's json module, numbers kept as their literal text."""
    import json

    from roadrisk.sources.feed_pages import REPORT_OBJECT
    fields = REPORT_OBJECT.fieldNames()
    rows, bad, seq = [], set(), 0
    for page_id, body in sorted(pages, key=lambda p: p[0]):
        try:
            doc = json.loads(body, parse_float=str, parse_int=str)
        except (TypeError, ValueError):
            bad.add(page_id)
            continue
        if not isinstance(doc, list) or not all(isinstance(o, dict) for o in doc):
            bad.add(page_id)
            continue
        for pos, obj in enumerate(doc):
            vals = []
            for f in fields:
                v = obj.get(f)
                if f == "location" and v is not None:
                    coords = v.get("coordinates")
                    v = (v.get("type"), None if coords is None else tuple(float(c) for c in coords))
                elif isinstance(v, bool):
                    v = "true" if v else "false"
                vals.append(v)
            rows.append((seq, page_id, pos, *vals))
            seq += 1
    return rows, bad


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_page_landing_matches_python_json(spark, request, which):
    from roadrisk.sources.feed_pages import LANDED_COLUMNS, land_pages
    from roadrisk.sources.tables import read_table
    base = request.getfixturevalue(which)
    pages = read_table(spark, base, "feed_pages")
    want_rows, want_bad = _python_landing([(r.page_id, r.body) for r in pages.select("page_id", "body").collect()])
    rows, bad = land_pages(pages)

    def norm(r):
        loc = r["location"]
        loc = None if loc is None else (loc["type"], None if loc["coordinates"] is None else tuple(loc["coordinates"]))
        return tuple(loc if c == "location" else r[c] for c in LANDED_COLUMNS)

    assert sorted(norm(r) for r in rows.collect()) == sorted(want_rows)
    assert {r.page_id for r in bad.collect()} == want_bad


def test_page_bodies_at_the_edge_of_the_rule(spark):
    from roadrisk.sources.feed_pages import land_pages
    bodies = ['[{"latitude": 30.250, "longitude": -9.7e1, "address": "say \\"latitude\\": 1.50"}]', '[{"address": "a"}] x', "[null]",
              "[1, 2]", "[]", '{"address": "a"}', "[{}], [{}]", "[{}", None, '[{"latitude": "30.10"}, {}]', "[{}], null"]
    rows, bad = land_pages(spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string"))
    got = [(r.ingest_seq, r.page_id, r.position, r.latitude, r.longitude, r.address) for r in rows.orderBy("ingest_seq").collect()]
    assert got == [(0, 0, 0, "30.250", "-9.7e1", 'say "latitude": 1.50'), (1, 9, 0, "30.10", None, None),
                   (2, 9, 1, None, None, None)]
    assert {r.page_id for r in bad.collect()} == {1, 2, 3, 5, 6, 7, 8, 10}
