"""Great-circle distances, unit vectors and rounding as native Column expressions.

Everything here compiles into whole-stage code: no Python runs per row.
Points take longitude first; the haversine helper keeps that order too and
callers pass keyword arguments, so latitude/longitude never swap silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radii. The distance the map pages call ST_DISTANCE matches a sphere of
# 6,371,010 m; the HAVERSINE helper uses 6,371.0 km.
ST_RADIUS_M = 6371010.0
ST_RADIUS_KM = 6371.01
HAVERSINE_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def central_angle(*, lon1, lat1, lon2, lat2) -> Column:
    """Central angle in radians between two points, by the haversine formula.

    NULL when any input is NULL (no clamp turns a missing point into a distance).
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # a can exceed 1 by a rounding error for antipodal points; clamp only non-NULL values.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return 2 * F.asin(F.sqrt(a))


def st_distance_m(*, lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres on the 6,371,010 m sphere."""
    return central_angle(lon1=lon1, lat1=lat1, lon2=lon2, lat2=lat2) * ST_RADIUS_M


def st_distance_km(*, lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in kilometres on the 6,371.01 km sphere."""
    return central_angle(lon1=lon1, lat1=lat1, lon2=lon2, lat2=lat2) * ST_RADIUS_KM


def haversine_km(*, lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in kilometres on the 6,371.0 km sphere."""
    return central_angle(lon1=lon1, lat1=lat1, lon2=lon2, lat2=lat2) * HAVERSINE_RADIUS_KM


def unit_vector(lon, lat) -> tuple[Column, Column, Column]:
    """Earth-centred unit vector (x, y, z) of a point given in degrees."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def round_half_away(c, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero (Spark's ``round``)."""
    return F.round(_col(c), digits)


def distance_columns(*, lon1, lat1, lon2, lat2) -> dict[str, Column]:
    """Both distance measures rounded to metres of km precision, and their difference."""
    st = round_half_away(st_distance_km(lon1=lon1, lat1=lat1, lon2=lon2, lat2=lat2), 3)
    hv = round_half_away(haversine_km(lon1=lon1, lat1=lat1, lon2=lon2, lat2=lat2), 3)
    return {"st_distance_km": st, "haversine_km": hv, "diff_km": round_half_away(st - hv, 3)}
