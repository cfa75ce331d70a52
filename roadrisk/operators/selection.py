"""Selection of clean incidents by date range, issue list and coordinate box."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_incidents(clean: DataFrame, start_date: str | None = None, end_date: str | None = None,
                     issues: Sequence[str] | None = None,
                     box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Rows matching every given filter: inclusive publish-time range, exact issue list, inclusive box.

    ``issues`` are stripped and upper-cased like the clean issue column.
    ``box`` is (lat_min, lat_max, lon_min, lon_max). Filters are plain
    predicates, so on a Parquet input they reach the scan.
    """
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("published_date") >= F.lit(start_date).cast("timestamp_ntz"))
    if end_date is not None:
        cond = cond & (F.col("published_date") <= F.lit(end_date).cast("timestamp_ntz"))
    if issues is not None:
        cond = cond & F.col("issue_reported").isin([str(i).strip().upper() for i in issues])
    if box is not None:
        lat_min, lat_max, lon_min, lon_max = box
        cond = cond & F.col("latitude").between(lat_min, lat_max) & F.col("longitude").between(lon_min, lon_max)
    return clean.where(cond)
