"""Great-circle geometry as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    p = F.radians(lat)
    lam = F.radians(lon)
    return F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)


def chord_for_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line (chord) length on the unit sphere for a surface distance."""
    return 2.0 * math.sin(min(km / (2.0 * radius_km), math.pi / 2))
