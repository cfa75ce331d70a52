"""Shared, lazily built stages of the incident pipeline for one input folder.

Two stages run small jobs while planning: the split boundaries and the
retention cutoffs (newest valid time per split). Queries over the same
input in one session reuse both, so composing several queries does not
repeat that work. After new files land in a folder the session has read,
:func:`forget_input` drops these caches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.config import CleaningConfig, StudyArea, WindowConfig
from roadrisk.operators.cleaning import clean_from_tagged, newest_by_split, tagged_incidents, tagged_rules
from roadrisk.operators.feeds import calendar_feed, loop_detector_feed, weather_feed
from roadrisk.operators.split import assign_split
from roadrisk.operators.windows import feature_table, segment_windows
from roadrisk.sources.tables import read_optional_table, read_table

_SPLIT_CACHE: dict[tuple, DataFrame] = {}
_NEWEST_CACHE: dict[tuple, dict[str, str]] = {}


def forget_input(spark: SparkSession, base_dir: str) -> None:
    """Drop this session's cached split boundaries, retention cutoffs and trained model for ``base_dir``.

    Call it when new files land in a folder the session has already read, so
    the next query recomputes them from the current contents.
    """
    app = spark.sparkContext.applicationId
    for cache in (_SPLIT_CACHE, _NEWEST_CACHE):
        for key in [k for k in cache if k[0] == app and k[1] == base_dir]:
            del cache[key]
    from roadrisk.plans import model_stage
    model_stage.forget(spark, base_dir)


def raw_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "incident_reports")


def split_reports(spark: SparkSession, base_dir: str, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Raw reports with their time-based ``split``."""
    key = (spark.sparkContext.applicationId, base_dir, cfg.train_ratio, cfg.val_ratio)
    if key not in _SPLIT_CACHE:
        _SPLIT_CACHE[key] = assign_split(raw_reports(spark, base_dir), train_ratio=cfg.train_ratio,
                                         val_ratio=cfg.val_ratio)
    return _SPLIT_CACHE[key]


def newest_valid_times(spark: SparkSession, base_dir: str, cfg: CleaningConfig = CleaningConfig()) -> dict[str, str]:
    """Per split, the newest valid publish time that the retention rule counts back from (one small job per input)."""
    key = (spark.sparkContext.applicationId, base_dir, cfg)
    if key not in _NEWEST_CACHE:
        _NEWEST_CACHE[key] = newest_by_split(tagged_rules(split_reports(spark, base_dir, cfg), cfg))
    return _NEWEST_CACHE[key]


def tagged(spark: SparkSession, base_dir: str, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Deduplicated, rule-tagged reports with staleness; the retention cutoffs are literals, so one scan feeds it."""
    return tagged_incidents(split_reports(spark, base_dir, cfg), cfg, newest_valid_times(spark, base_dir, cfg))


def clean(spark: SparkSession, base_dir: str, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Clean incidents of all splits (lazy)."""
    return clean_from_tagged(tagged(spark, base_dir, cfg))


def feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame | None, DataFrame | None, DataFrame | None]:
    """Weather, loop-detector and calendar feeds built from their raw tables; absent tables give None."""
    obs = read_optional_table(spark, base_dir, "weather_observations")
    loops = read_optional_table(spark, base_dir, "loop_readings")
    cal = read_optional_table(spark, base_dir, "calendar_hours")
    return (weather_feed(obs) if obs is not None else None,
            loop_detector_feed(loops) if loops is not None else None,
            calendar_feed(cal) if cal is not None else None)


def features(spark: SparkSession, base_dir: str, with_feeds: bool = True, cfg: WindowConfig = WindowConfig()
             ) -> DataFrame:
    w, lp, c = feeds(spark, base_dir) if with_feeds else (None, None, None)
    return feature_table(clean(spark, base_dir), w, lp, c, cfg)


def occupied_windows(spark: SparkSession, base_dir: str, cfg: WindowConfig = WindowConfig()) -> DataFrame:
    """Every occupied (split, segment, window) before the last-row drop."""
    return segment_windows(clean(spark, base_dir), cfg, StudyArea())


def train_rows(spark: SparkSession, base_dir: str, with_feeds: bool = False) -> DataFrame:
    return features(spark, base_dir, with_feeds).where(F.col("split") == "train")
