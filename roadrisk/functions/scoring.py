"""Issue scoring: severity score, type flags, categories and severity levels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk import config


def _map_literal(pairs: Iterable[tuple[str, object]]) -> Column:
    items = []
    for key, value in pairs:
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def severity_score(issue: Column, table: Iterable[tuple[str, float]] = tuple(config.SEVERITY_BY_ISSUE.items()),
                   default: float = config.DEFAULT_SEVERITY) -> Column:
    """Exact lookup of a normalised issue in the severity table; unlisted or null gives the default."""
    lookup = F.try_element_at(_map_literal((k, float(v)) for k, v in table), issue)
    return F.coalesce(lookup, F.lit(float(default)))


def contains_any(text: Column, markers: Iterable[str]) -> Column:
    cond = None
    for marker in markers:
        hit = F.contains(text, F.lit(marker))
        cond = hit if cond is None else (cond | hit)
    return F.coalesce(cond, F.lit(False))


def issue_flags(issue: Column) -> dict[str, Column]:
    """The three independent 0/1 type flags of a normalised issue."""
    return {
        "is_crash": contains_any(issue, config.CRASH_MARKERS).cast("tinyint"),
        "is_hazard": contains_any(issue, config.HAZARD_MARKERS).cast("tinyint"),
        "is_stall": contains_any(issue, config.STALL_MARKERS).cast("tinyint"),
    }


def coarse_category(issue: Column) -> Column:
    """First of CRASH, STALL, HAZARD contained in the issue, else OTHER."""
    expr = None
    for name in config.COARSE_CATEGORIES:
        hit = F.coalesce(F.contains(issue, F.lit(name)), F.lit(False))
        expr = F.when(hit, name) if expr is None else expr.when(hit, name)
    return expr.otherwise("OTHER")


def fine_category(issue: Column) -> Column:
    """Exact taxonomy lookup; other values give null."""
    return F.try_element_at(_map_literal(config.FINE_CATEGORY_BY_ISSUE.items()), issue)


def severity_level(issue: Column) -> Column:
    """Level 1..5 from the first listed key the issue contains; none gives 1."""
    expr = None
    for key, level in config.SEVERITY_LEVEL_KEYS:
        hit = F.coalesce(F.contains(issue, F.lit(key)), F.lit(False))
        expr = F.when(hit, level) if expr is None else expr.when(hit, level)
    return expr.otherwise(config.DEFAULT_SEVERITY_LEVEL).cast("int")
