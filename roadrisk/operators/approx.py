"""Approximate summaries with bounded memory: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_day(rows: DataFrame, key: str = "segment_id", lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct ``key`` values per publish day.

    Uses the DataSketches HLL sketch: small days are counted exactly in its
    list and set modes, large ones within about 1 % (lgConfigK 14), with a
    fixed few kilobytes per group. The sketches merge, so per-day sketches
    can also be rolled up to weeks or months without rescanning.
    """
    # The sketch skips empty strings, so every value gets a one-character prefix (an injective mapping).
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), F.col(key)), lg_config_k)
    return rows.groupBy(F.to_date("published_date").alias("day")).agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("distinct_segments"))


def quantiles_per_group(rows: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """p50, p90, p99 per group from a Greenwald-Khanna sketch (rank error 1/accuracy) and the exact count."""
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    out = rows.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(group, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def frequent_items(rows: DataFrame, key: str, support: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Keys holding at least ``support`` of all rows, from a frequent-items sketch of ``tracked`` counters.

    The sketch is off by at most a few ``tracked``-ths of the rows; keys are kept from a twentieth below ``support`` on, so
    none at or above it is missed.
    """
    sketch = rows.agg(F.expr(f"approx_top_k({key}, {int(2 / support)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    found = sketch.select("n", F.explode("top").alias("t"))
    return found.where(F.col("t.count") >= F.lit(0.95 * support) * F.col("n")).select(
        F.col("t.item").alias(key), F.col("t.count").cast("bigint").alias("estimated_count"))
