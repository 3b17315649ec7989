"""Lambert-93 (EPSG:2154) to WGS84 longitude and latitude.

Closed-form inverse of the Lambert conformal conic projection on the GRS80
ellipsoid (Snyder, Map Projections: A Working Manual, 1987, ch. 15), with the
conformal latitude turned back into geodetic latitude by the series of
equation 3-5. The projection constants are derived below from the published
parameters of the projection, so the expressions are plain arithmetic that
Spark evaluates in generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremap import rules as R

# Lambert-93 definition: GRS80 ellipsoid, standard parallels 44 and 49 degrees
# north, origin 46.5 degrees north and 3 degrees east, false origin
# (700000, 6600000) metres.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
PARALLEL_1 = 44.0
PARALLEL_2 = 49.0
ORIGIN_LAT = 46.5
ORIGIN_LON = 3.0
FALSE_EASTING = 700000.0
FALSE_NORTHING = 6600000.0


def _constants() -> dict[str, float]:
    f = 1.0 / GRS80_INV_F
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def m(phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

    def t(phi: float) -> float:
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (PARALLEL_1, PARALLEL_2, ORIGIN_LAT))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = GRS80_A * big_f * t(p0) ** n
    e4, e6, e8 = e2 * e2, e2 ** 3, e2 ** 4
    return {
        "n": n,
        "aF": GRS80_A * big_f,
        "y_origin": rho0 + FALSE_NORTHING,
        # Snyder eq. 3-5 coefficients of sin 2chi, sin 4chi, sin 6chi, sin 8chi.
        "c2": e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
        "c4": 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
        "c6": 7 * e6 / 120 + 81 * e8 / 1120,
        "c8": 4279 * e8 / 161280,
    }


LAMBERT93 = _constants()


def lambert93_to_wgs84(x: Column, y: Column) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees; both null when x or y is null or 0."""
    k = LAMBERT93
    valid = x.isNotNull() & y.isNotNull() & (x != 0) & (y != 0)
    dx = x - F.lit(FALSE_EASTING)
    dy = F.lit(k["y_origin"]) - y
    rho = F.sqrt(dx * dx + dy * dy)
    lon = F.lit(ORIGIN_LON) + F.degrees(F.atan2(dx, dy) / F.lit(k["n"]))
    chi = F.lit(math.pi / 2) - 2 * F.atan(F.pow(rho / F.lit(k["aF"]), F.lit(1.0 / k["n"])))
    lat = F.degrees(
        chi
        + F.lit(k["c2"]) * F.sin(2 * chi)
        + F.lit(k["c4"]) * F.sin(4 * chi)
        + F.lit(k["c6"]) * F.sin(6 * chi)
        + F.lit(k["c8"]) * F.sin(8 * chi))
    return F.when(valid, lon), F.when(valid, lat)


def wgs84_to_lambert93(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Forward projection (x, y) in metres, used to check the inverse."""
    k = LAMBERT93
    f = 1.0 / GRS80_INV_F
    e = math.sqrt(2 * f - f * f)
    phi = F.radians(lat)
    s = F.lit(e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - s) / (1 + s), F.lit(e / 2))
    rho = F.lit(k["aF"]) * F.pow(t, F.lit(k["n"]))
    theta = F.lit(k["n"]) * F.radians(lon - F.lit(ORIGIN_LON))
    x = F.lit(FALSE_EASTING) + rho * F.sin(theta)
    y = F.lit(k["y_origin"]) - rho * F.cos(theta)
    return x, y


def within_bounds(lon: Column, lat: Column,
                  lat_range: tuple[float, float] = R.LATITUDE_RANGE,
                  lon_range: tuple[float, float] = R.LONGITUDE_RANGE) -> Column:
    """True when the point lies in the plausible mainland box (inclusive)."""
    return lat.between(*lat_range) & lon.between(*lon_range)


def lambert93_to_wgs84_bounded(x: Column, y: Column, digits: int = 6,
                               lat_range: tuple[float, float] = R.LATITUDE_RANGE,
                               lon_range: tuple[float, float] = R.LONGITUDE_RANGE,
                               ) -> tuple[Column, Column]:
    """As ``lambert93_to_wgs84`` rounded to ``digits`` decimals, with both
    values null when the point falls outside the plausible box."""
    lon, lat = lambert93_to_wgs84(x, y)
    ok = within_bounds(lon, lat, lat_range, lon_range)
    return F.when(ok, F.round(lon, digits)), F.when(ok, F.round(lat, digits))


#: Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lon_1: Column, lat_1: Column, lon_2: Column, lat_2: Column) -> Column:
    """Distance between two points in degrees along the surface of a sphere."""
    a, b = F.radians(lat_1), F.radians(lat_2)
    h = (F.pow(F.sin((b - a) / 2), F.lit(2))
         + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_2 - lon_1) / 2), F.lit(2)))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def sphere_position(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Place of a point in degrees as kilometres from the centre of the sphere."""
    a, b = F.radians(lat), F.radians(lon)
    return (EARTH_RADIUS_KM * F.cos(a) * F.cos(b), EARTH_RADIUS_KM * F.cos(a) * F.sin(b),
            EARTH_RADIUS_KM * F.sin(a))
