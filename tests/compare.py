"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import decimal
import math

import duckdb

VIEW_TABLES = ["incident_reports", "feed_pages", "weather_stations", "weather_observations", "forecast_documents",
               "loop_readings", "calendar_hours", "response_units"]


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in VIEW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row, cols):
    out = []
    for c in cols:
        v = row[c]
        if isinstance(v, float):
            v = round(v, 6)
        out.append((v is None, "" if v is None else str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(float(a)) and math.isnan(float(b)):
            return True
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, base_dir: str, sql: str, tol: float = 1e-9, ignore: tuple = ()):
    cols, expected = duckdb_rows(base_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} != {cols}"
    use = [c for c in cols if c not in ignore]
    got = [{c: _norm(r[c]) for c in use} for r in spark_df.collect()]
    exp = [{c: _norm(r[c]) for c in use} for r in expected]
    assert len(got) == len(exp), f"row counts differ: {len(got)} != {len(exp)}"
    got.sort(key=lambda r: _key(r, use))
    exp.sort(key=lambda r: _key(r, use))
    for g, e in zip(got, exp):
        for c in use:
            assert _close(g[c], e[c], tol), f"column {c}: {g[c]!r} != {e[c]!r}\n{g}\n{e}"
