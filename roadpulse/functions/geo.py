"""Geodesy as Spark column expressions.

Distances are on the WGS-84 ellipsoid. Thinning compares very many points a few
kilometres apart at most, so it uses the Gauss mid-latitude formula: ``hypot(M * dphi, N * cos(phi_m) * dlambda)``, with ``M`` and
``N`` the meridional and prime-vertical radii of curvature at the mean
latitude and the longitude difference wrapped to [-180, 180). It stays a plain
arithmetic expression, so it runs inside whole-stage code generation and inside
higher-order-function lambdas. It is not meant for long lines or the poles;
``exact_geodesic_m`` is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)

# Sampling spacing bounds in metres and the share of the route length used.
MIN_INTERVAL_M = 250.0
MAX_INTERVAL_M = 2000.0
INTERVAL_SHARE = 10.0

_DEG = math.pi / 180.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap_degrees(delta) -> Column:
    """Wrap a longitude difference in degrees to [-180, 180)."""
    d = _col(delta)
    return F.pmod(d + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def radii_of_curvature(lat_deg) -> tuple[Column, Column]:
    """Meridional (M) and prime-vertical (N) radii in metres at a latitude."""
    s = F.sin(_col(lat_deg) * F.lit(_DEG))
    w2 = F.lit(1.0) - F.lit(WGS84_E2) * s * s
    n = F.lit(WGS84_A) / F.sqrt(w2)
    m = F.lit(WGS84_A * (1.0 - WGS84_E2)) / (w2 * F.sqrt(w2))
    return m, n


def geodesic_m(lat1, lon1, lat2, lon2) -> Column:
    """Ellipsoidal distance in metres between two points given in degrees."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    mid = (lat1 + lat2) / F.lit(2.0)
    m, n = radii_of_curvature(mid)
    north = m * (lat2 - lat1) * F.lit(_DEG)
    east = n * F.cos(mid * F.lit(_DEG)) * wrap_degrees(lon2 - lon1) * F.lit(_DEG)
    return F.hypot(north, east)


def earth_position(lat, lon) -> tuple[Column, Column, Column]:
    """A point's place in space, in metres from the Earth's centre; near points have near places everywhere."""
    phi, lam = (_col(d) * F.lit(_DEG) for d in (lat, lon))
    _, n = radii_of_curvature(lat)
    across = n * F.cos(phi)
    return across * F.cos(lam), across * F.sin(lam), n * F.lit(1.0 - WGS84_E2) * F.sin(phi)


def exact_geodesic_m(lat1, lon1, lat2, lon2) -> Column:
    """Ellipsoidal distance in metres, also at the poles and across 180 degrees.

    The straight line through the Earth is exact; it is bent to the mean radius of
    curvature halfway, which is off by less than 1 in 10 million up to 100 km.
    """
    ends = zip(earth_position(lat1, lon1), earth_position(lat2, lon2), strict=True)
    chord = F.sqrt(sum(((a - b) * (a - b) for a, b in ends), F.lit(0.0)))
    m, n = radii_of_curvature((_col(lat1) + _col(lat2)) / F.lit(2.0))
    diameter = F.lit(2.0) * F.sqrt(m * n)
    return diameter * F.asin(F.least(chord / diameter, F.lit(1.0)))


def on_surface(position: list[Column]) -> list[Column]:
    """The place on the ellipsoid above or below a position in space."""
    x, y, z = position
    polar = WGS84_A * (1.0 - WGS84_F)
    height = F.sqrt((x * x + y * y) / F.lit(WGS84_A**2) + z * z / F.lit(polar**2))
    return [x / height, y / height, z / height]


def point_line_m2(point: list[Column], middle: list[Column], half: list[Column]) -> Column:
    """Square of the distance in metres from a position to the straight line ``half`` to both sides of another."""
    def dot(u: list[Column], v: list[Column]) -> Column:
        return u[0] * v[0] + u[1] * v[1] + u[2] * v[2]

    out = [p - m for p, m in zip(point, middle, strict=True)]
    length2, along = dot(half, half), dot(out, half)
    # the nearest place of the line, from -1 to 1; a line without length has none but its middle
    share = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), along / F.greatest(length2, F.lit(1e-9))))
    return dot(out, out) - share * (F.lit(2.0) * along - share * length2)


def sampling_interval_m(length_m) -> Column:
    """Sample spacing: a tenth of the route length, clamped to [250, 2000] m."""
    length = F.coalesce(_col(length_m).cast("double"), F.lit(0.0))
    return F.greatest(
        F.lit(MIN_INTERVAL_M), F.least(length / F.lit(INTERVAL_SHARE), F.lit(MAX_INTERVAL_M))
    )
