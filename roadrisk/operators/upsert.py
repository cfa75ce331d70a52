"""Current-state table of reports: merge landed batches, keeping the latest version of each report.

Without a transactional table format the table is kept as numbered
snapshots; merging a batch writes the next snapshot as the latest row per
report id over (current snapshot + batch). ``max_by`` on ``ingest_seq`` makes
the merge idempotent and independent of batch boundaries, so replaying a
batch after a stop leaves the table unchanged. With a table format that
supports ``MERGE INTO`` the same condition drives an in-place merge.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The columns that reports of the current state show; the table itself keeps all raw columns.
CURRENT_COLUMNS = ["traffic_report_id", "ingest_seq", "published_date", "issue_reported", "latitude", "longitude",
                   "address", "traffic_report_status", "traffic_report_status_date_time", "agency"]


def latest_per_report(rows: DataFrame) -> DataFrame:
    """Highest-ingest_seq row per non-null report id (a map-side combining aggregate)."""
    others = [c for c in rows.columns if c != "traffic_report_id"]
    keyed = rows.where(F.col("traffic_report_id").isNotNull())
    return keyed.groupBy("traffic_report_id").agg(F.max_by(F.struct(*others), F.col("ingest_seq")).alias("r")) \
        .select("traffic_report_id", "r.*")


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame, version: int) -> DataFrame:
    """Write snapshot ``version`` = latest rows of (snapshot ``version - 1`` + batch); return it."""
    previous = os.path.join(table_path, f"v{version - 1}")
    current = batch
    if version > 0:
        current = spark.read.schema(batch.schema).parquet(previous).unionByName(batch)
    target = os.path.join(table_path, f"v{version}")
    latest_per_report(current).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
