"""Parameters of the study area, the lattice and the models.

Everything city-specific lives here as defaults of frozen dataclasses, so
operators take a config object instead of hard-coding values.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class StudyArea:
    """Inclusive coordinate box that clean incidents must fall in, and its centre."""

    lat_min: float = 30.10
    lat_max: float = 30.62
    lon_min: float = -98.10
    lon_max: float = -97.44
    center_lat: float = 30.2672
    center_lon: float = -97.7431
    # Longitude of the main north-south corridor used by the spatial features.
    corridor_lon: float = -97.74


@dataclass(frozen=True)
class Lattice:
    """0.01-degree lattice used by the incident-level and routing analytics.

    The lattice box is smaller than the study area: 42 rows by 40 columns.
    Cell ids are ``row * cols + col``.
    """

    lat_min: float = 30.10
    lat_max: float = 30.52
    lon_min: float = -97.95
    lon_max: float = -97.55
    step: float = 0.01
    rows: int = 42
    cols: int = 40


# Severity score of a normalised (stripped, upper-cased) issue text.
# Issues not listed score DEFAULT_SEVERITY.
SEVERITY_BY_ISSUE: dict[str, float] = {
    "CRASH": 1.0,
    "CRASH URGENT": 1.0,
    "COLLISION WITH INJURY": 1.0,
    "AUTO/ PED": 1.0,
    "COLLISION": 0.9,
    "COLLISN/ LVNG SCN": 0.8,
    "VEHICLE FIRE": 0.8,
    "CRASH SERVICE ROAD": 0.7,
    "HAZARD IN ROAD": 0.5,
    "TRFC HAZD/ DEBRIS": 0.4,
    "LOOSE LIVESTOCK": 0.4,
    "STALL": 0.3,
    "BLOCKED DRIV/ HWY": 0.3,
}
DEFAULT_SEVERITY = 0.5

# Substrings that set the three issue-type flags.
CRASH_MARKERS = ("CRASH", "COLLISION", "COLLISN")
HAZARD_MARKERS = ("HAZARD", "DEBRIS")
STALL_MARKERS = ("STALL",)

# Coarse category: the first of these substrings found in the issue, else OTHER.
COARSE_CATEGORIES = ("CRASH", "STALL", "HAZARD")

# Fine taxonomy: exact normalised issue text to a fine category name.
FINE_CATEGORY_BY_ISSUE: dict[str, str] = {
    "CRASH": "collision",
    "CRASH URGENT": "collision_urgent",
    "CRASH SERVICE ROAD": "collision_service",
    "STALL": "vehicle_disabled",
    "BLOCKED DRIV": "blocked_driveway",
    "HAZARD IN ROAD": "road_hazard",
    "HAZARD ROAD DEBRIS": "debris",
    "TRAFFIC IMPEDIMENT": "impediment",
    "LOOSE LIVESTOCK": "animal",
    "FLEET ACC/INJURY": "fleet_accident",
    "TRFC HAZRD DEFCTV TRF SGNL": "signal_malfunction",
    "TRAFFIC HAZARD SIGNAL LIGHT": "signal_light",
}

# Severity level 1..5 by the first key (in this order) that the issue contains.
SEVERITY_LEVEL_KEYS: tuple[tuple[str, int], ...] = (
    ("CRASH URGENT", 5),
    ("CRASH", 4),
    ("CRASH SERVICE ROAD", 3),
    ("HAZARD IN ROAD", 3),
    ("STALL", 2),
    ("HAZARD ROAD DEBRIS", 2),
    ("TRAFFIC IMPEDIMENT", 1),
    ("BLOCKED DRIV", 1),
    ("LOOSE LIVESTOCK", 1),
)
DEFAULT_SEVERITY_LEVEL = 1

# Driving conditions, checked in this order, with their risk multipliers.
WEATHER_MULTIPLIERS: dict[str, float] = {
    "FOG": 3.2,
    "ICE": 4.5,
    "FREEZING": 1.5,
    "HEAVY_RAIN": 2.8,
    "RAIN": 1.8,
    "EXTREME_HEAT": 1.3,
    "LOW_VISIBILITY": 2.5,
    "CLEAR": 1.0,
}


@dataclass(frozen=True)
class CleaningConfig:
    area: StudyArea = field(default_factory=StudyArea)
    retention_days: int = 730
    severity: tuple[tuple[str, float], ...] = tuple(SEVERITY_BY_ISSUE.items())
    default_severity: float = DEFAULT_SEVERITY
    train_ratio: float = 0.7
    val_ratio: float = 0.15


@dataclass(frozen=True)
class WindowConfig:
    """Segment-window feature parameters."""

    bin_minutes: int = 60
    horizon: int = 1
    rolling_sizes: tuple[int, ...] = (1, 4, 12, 24)
    ema_alpha: float = 0.3
    high_risk_threshold: float = 0.7


@dataclass(frozen=True)
class GraphConfig:
    """Proximity graph of segment centroids."""

    radius_km: float = 0.005 * 111  # 0.555 km
    neighbours: int = 10
    weight_floor: float = 0.1
    weight_offset_km: float = 0.05
    damping: float = 0.85
    pagerank_tol_per_node: float = 1e-6
    pagerank_max_rounds: int = 100
    betweenness_sources: int = 500
    seed: int = 42


@dataclass(frozen=True)
class BoostingConfig:
    """Boosted-tree regressor of next-window severity."""

    trees: int = 200
    depth: int = 8
    learning_rate: float = 0.1
    subsample: float = 0.8
    feature_subset: float = 0.8
    seed: int = 42
    max_bins: int = 32


EARTH_RADIUS_KM = 6371.0
