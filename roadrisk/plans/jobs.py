"""Stage jobs that write their outputs: clean incidents, feature table.

Each job writes Parquet (overwriting) and returns the written table read
back, which also cuts the lineage for the stages that follow.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.config import CleaningConfig, WindowConfig
from roadrisk.operators.cleaning import (CLEAN_SCHEMA, clean_from_tagged, cleaning_report, mark_stale,
                                         newest_by_split, tagged_rules)
from roadrisk.operators.split import SPLITS
from roadrisk.operators.windows import Feed, feature_table, segment_windows
from roadrisk.sources.sinks import write_table

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]


def clean_job(split_raw: DataFrame, out_dir: str, cfg: CleaningConfig = CleaningConfig()) -> tuple[DataFrame, DataFrame]:
    """Clean split reports; write ``clean/`` partitioned by split and ``cleaning_report/``.

    The rule-tagged rows are persisted once: the retention cutoffs, the
    clean table and the report all come from one evaluation of the dedup and
    parsing work.
    """
    spark = split_raw.sparkSession
    rules = tagged_rules(split_raw, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    tagged = mark_stale(rules, cfg, newest=newest_by_split(rules))
    try:
        clean_path = os.path.join(out_dir, "clean")
        report_path = os.path.join(out_dir, "cleaning_report")
        write_table(clean_from_tagged(tagged), clean_path, "parquet", partition_by=["split"])
        write_table(cleaning_report(tagged), report_path, "parquet")
    finally:
        rules.unpersist()
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(clean_path).select(*CLEAN_COLUMNS)
    return clean, spark.read.parquet(report_path)


def read_clean_splits(spark: SparkSession, clean_path: str, splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Read clean incidents of the given splits.

    A split without clean rows has no folder in a finished table and gives no rows. Where neither the split nor
    the mark of a finished write exists, the split was never written, which is an error.
    """
    if not _exists(spark, os.path.join(clean_path, "_SUCCESS")):
        for name in splits:
            if not _exists(spark, os.path.join(clean_path, f"split={name}")):
                raise FileNotFoundError(f"clean split {name!r} is missing under {clean_path}")
    return (spark.read.schema(CLEAN_SCHEMA).parquet(clean_path).where(F.col("split").isin(*splits)).select(*CLEAN_COLUMNS))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def feature_job(clean: DataFrame, out_dir: str, weather: DataFrame | None = None, loop: DataFrame | None = None,
                calendar: DataFrame | None = None, cfg: WindowConfig = WindowConfig(),
                further: tuple[Feed, ...] = ()) -> DataFrame:
    """Write the feature table per split and the train segments' mean centroid and centre distance as JSON."""
    spark = clean.sparkSession
    table = feature_table(clean, weather, loop, calendar, cfg, further=further)
    path = os.path.join(out_dir, "features")
    write_table(table, path, "parquet", partition_by=["split"])
    written = spark.read.schema(table.schema).parquet(path).select(*table.columns)
    stats = (written.where(F.col("split") == "train").groupBy("segment_id")
             .agg(F.avg("segment_lat").alias("segment_lat"), F.avg("segment_lon").alias("segment_lon"),
                  F.avg("segment_distance_from_center").alias("segment_distance_from_center"),
                  F.count(F.lit(1)).alias("windows")))
    write_table(stats, os.path.join(out_dir, "segment_stats"), "json")
    return written


__all__ = ["clean_job", "feature_job", "read_clean_splits", "segment_windows"]
