"""Geohash encoding, vectorised with NumPy inside an Arrow-batched pandas UDF.

The standard geohash bisects each axis interval in floating point and emits a
bit per step, longitude first. Emulating that bisection exactly keeps the
deepest bits of long hashes (up to 20 characters, 50 bits per axis) identical
to other geohash encoders, which a closed-form ``floor`` does not guarantee.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# The geohash base-32 alphabet, in code order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_ALPHA = np.frombuffer(GEOHASH_ALPHABET.encode("ascii"), dtype=np.uint8)


def encode_arrays(lon: np.ndarray, lat: np.ndarray, precision: int) -> np.ndarray:
    """Geohash codes (uint8 ASCII, shape ``(n, precision)``) of coordinate arrays."""
    n = lon.shape[0]
    lon_lo, lon_hi = np.full(n, -180.0), np.full(n, 180.0)
    lat_lo, lat_hi = np.full(n, -90.0), np.full(n, 90.0)
    codes = np.zeros((n, precision), dtype=np.uint8)
    for bit in range(5 * precision):
        if bit % 2 == 0:
            mid = (lon_lo + lon_hi) / 2
            on = lon >= mid
            lon_lo, lon_hi = np.where(on, mid, lon_lo), np.where(on, lon_hi, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            on = lat >= mid
            lat_lo, lat_hi = np.where(on, mid, lat_lo), np.where(on, lat_hi, mid)
        char = bit // 5
        codes[:, char] = (codes[:, char] << 1) | on.astype(np.uint8)
    return _ALPHA[codes]


@lru_cache(maxsize=32)
def _udf(precision: int):
    @pandas_udf("string")
    def geohash(lon: pd.Series, lat: pd.Series) -> pd.Series:
        lo = lon.to_numpy(dtype=float, na_value=np.nan)
        la = lat.to_numpy(dtype=float, na_value=np.nan)
        ok = np.isfinite(lo) & np.isfinite(la)
        out = pd.Series([None] * len(lon), dtype=object)
        if ok.any():
            ascii_codes = encode_arrays(lo[ok], la[ok], precision)
            text = np.ascontiguousarray(ascii_codes).view(f"S{precision}").ravel()
            out[ok] = [t.decode("ascii") for t in text]
        return out

    return geohash


def geohash(lon, lat, precision: int = 20) -> Column:
    """Geohash text of a point; NULL when either coordinate is NULL."""
    if not 1 <= precision <= 20:
        raise ValueError("geohash precision must be 1 to 20 characters")
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    return _udf(precision)(lon_c.cast("double"), lat_c.cast("double"))
