"""Great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat: Column | str, lon: Column | str, lat0: float, lon0: float,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres from (lat, lon) to a fixed point, in degrees."""
    la = F.radians(F.col(lat) if isinstance(lat, str) else lat)
    lo = F.radians(F.col(lon) if isinstance(lon, str) else lon)
    la0, lo0 = math.radians(lat0), math.radians(lon0)
    h = (F.pow(F.sin((la - F.lit(la0)) / 2), 2)
         + F.cos(la) * F.lit(math.cos(la0)) * F.pow(F.sin((lo - F.lit(lo0)) / 2), 2))
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def distance_m(lat: str, lon: str, other_lat: str, other_lon: str, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given as columns, in degrees."""
    la, lo, la0, lo0 = (F.radians(c) for c in (lat, lon, other_lat, other_lon))
    h = F.pow(F.sin((la - la0) / 2), 2) + F.cos(la) * F.cos(la0) * F.pow(F.sin((lo - lo0) / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def latitude_band(lat0: float, distance_m: float, radius_m: float = EARTH_RADIUS_M) -> tuple[float, float]:
    """Latitudes that can lie within ``distance_m`` of a point on latitude ``lat0``.

    The great-circle distance is at least the radius times the latitude gap, so
    this band is a safe filter that the Parquet scan can apply."""
    gap = math.degrees(distance_m / radius_m) * (1 + 1e-9) + 1e-9
    return lat0 - gap, lat0 + gap
