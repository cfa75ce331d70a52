"""Distances and lattice placement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.config import EARTH_RADIUS_KM, Lattice


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km, in the ``atan2`` form of the haversine formula."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance in degrees, treating latitude and longitude as planar."""
    return F.sqrt(F.pow(lat1 - lat2, 2) + F.pow(lon1 - lon2, 2))


def lattice_row(lat: Column, lattice: Lattice = Lattice()) -> Column:
    """Lattice row of a latitude; the upper edge belongs to the last row; outside gives null."""
    raw = F.floor((lat - F.lit(lattice.lat_min)) / F.lit(lattice.step)).cast("int")
    inside = (lat >= lattice.lat_min) & (lat <= lattice.lat_max)
    return F.when(inside, F.least(raw, F.lit(lattice.rows - 1)))


def lattice_col(lon: Column, lattice: Lattice = Lattice()) -> Column:
    """Lattice column of a longitude; the upper edge belongs to the last column; outside gives null."""
    raw = F.floor((lon - F.lit(lattice.lon_min)) / F.lit(lattice.step)).cast("int")
    inside = (lon >= lattice.lon_min) & (lon <= lattice.lon_max)
    return F.when(inside, F.least(raw, F.lit(lattice.cols - 1)))


def clamped_row(lat: Column, lattice: Lattice = Lattice()) -> Column:
    """Lattice row of any latitude, clamped into the lattice; null stays null."""
    raw = F.floor((lat - F.lit(lattice.lat_min)) / F.lit(lattice.step)).cast("int")
    return F.greatest(F.lit(0), F.least(raw, F.lit(lattice.rows - 1)))


def clamped_col(lon: Column, lattice: Lattice = Lattice()) -> Column:
    """Lattice column of any longitude, clamped into the lattice; null stays null."""
    raw = F.floor((lon - F.lit(lattice.lon_min)) / F.lit(lattice.step)).cast("int")
    return F.greatest(F.lit(0), F.least(raw, F.lit(lattice.cols - 1)))


def cell_id(row: Column, col: Column, lattice: Lattice = Lattice()) -> Column:
    return row * F.lit(lattice.cols) + col


def cell_center(cell: Column, lattice: Lattice = Lattice()) -> tuple[Column, Column]:
    """Latitude and longitude of the centre of a lattice cell id."""
    row = F.floor(cell / F.lit(lattice.cols))
    col = cell - row * F.lit(lattice.cols)
    return (F.lit(lattice.lat_min) + F.lit(lattice.step) * (row + F.lit(0.5)),
            F.lit(lattice.lon_min) + F.lit(lattice.step) * (col + F.lit(0.5)))
