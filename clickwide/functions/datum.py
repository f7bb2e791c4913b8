"""Map datums: positions of devices (WGS-84) and of Chinese map services (GCJ-02, BD-09).

GCJ-02 shifts positions in mainland China by some hundred metres, BD-09 shifts those again.
Both shifts have a published formula in one direction only; the way back is found by repeated
correction, which converges because the shifts hardly change from one place to the next.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

# The ellipsoid of the GCJ-02 formula: semi-major axis in metres and squared eccentricity.
AXIS, ECCENTRICITY = 6378245.0, 0.00669342162296594323
# The rectangle in which positions are shifted: lowest and highest latitude and longitude.
CHINA = (0.8293, 55.8271, 72.004, 137.8347)
EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance in metres on a sphere, by the haversine formula."""
    half = [F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0)) for a, b in ((lat1, lat2), (lng1, lng2))]
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1])))


def _waves(value: Column, *terms: tuple[float, float]) -> Column:
    """Two thirds of a sum of sines, each of an amplitude and a divisor of pi * ``value``."""
    total = F.lit(0.0)
    for amplitude, divisor in terms:
        total = total + amplitude * F.sin(value * (math.pi / divisor))
    return total * (2 / 3)


def wgs84_to_gcj02(position: Column) -> Column:
    """A struct (lat, lng) shifted to GCJ-02; unchanged outside of China."""
    lat, lng = position["lat"], position["lng"]
    x, y = lng - 105.0, lat - 35.0
    ripple = _waves(x, (20.0, 1 / 6), (20.0, 1 / 2))
    north = (-100.0 + 2.0 * x + 3.0 * y + 0.2 * y * y + 0.1 * x * y + 0.2 * F.sqrt(F.abs(x)) + ripple
             + _waves(y, (20.0, 1.0), (40.0, 3.0), (160.0, 12.0), (320.0, 30.0)))
    east = (300.0 + x + 2.0 * y + 0.1 * x * x + 0.1 * x * y + 0.1 * F.sqrt(F.abs(x)) + ripple
            + _waves(x, (20.0, 1.0), (40.0, 3.0), (150.0, 12.0), (300.0, 30.0)))
    curve = 1 - ECCENTRICITY * F.pow(F.sin(F.radians(lat)), F.lit(2.0))
    inside = lat.between(*CHINA[:2]) & lng.between(*CHINA[2:])
    return F.struct(
        F.when(inside, lat + F.degrees(north * curve * F.sqrt(curve) / (AXIS * (1 - ECCENTRICITY)))).otherwise(lat).alias("lat"),
        F.when(inside, lng + F.degrees(east * F.sqrt(curve) / (AXIS * F.cos(F.radians(lat))))).otherwise(lng).alias("lng"))


def gcj02_to_bd09(position: Column) -> Column:
    """A struct (lat, lng) shifted from GCJ-02 to BD-09."""
    lat, lng = position["lat"], position["lng"]
    turn = math.pi * 3000 / 180
    radius = F.sqrt(lat * lat + lng * lng) + 0.00002 * F.sin(lat * turn)
    angle = F.atan2(lat, lng) + 0.000003 * F.cos(lng * turn)
    return F.struct((radius * F.sin(angle) + 0.006).alias("lat"), (radius * F.cos(angle) + 0.0065).alias("lng"))


def wgs84_to_bd09(lat: Column, lng: Column) -> Column:
    """(lat, lng) in BD-09 of a device position, for positions in or near China."""
    return F.get(F.transform(F.transform(F.array(F.struct(lat.alias("lat"), lng.alias("lng"))), wgs84_to_gcj02), gcj02_to_bd09), F.lit(0))


def bd09_to_wgs84(lat: Column, lng: Column, rounds: int = 8) -> Column:
    """The device position (lat, lng) of a BD-09 one, less than a centimetre off: a guess is
    shifted forwards, and moved by what it misses."""
    def corrected(guess: Column, _: Column) -> Column:
        return F.get(F.transform(F.array(wgs84_to_bd09(guess["lat"], guess["lng"])), lambda there: F.struct(
            (guess["lat"] + lat - there["lat"]).alias("lat"), (guess["lng"] + lng - there["lng"]).alias("lng"))), F.lit(0))

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), F.struct(lat.alias("lat"), lng.alias("lng")), corrected)
