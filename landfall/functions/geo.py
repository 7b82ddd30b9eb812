"""Geospatial coordinate parsing and distance functions.

Distances are computed between Earth-centred 3D Cartesian points, in kilometres. Chord distance
increases monotonically with great-circle distance and needs no special handling for the poles or
the antimeridian.
"""

import math

from landfall.functions.sqltext import literal

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_DEGREES_PATTERN = r"[0-9]+(\.[0-9]+)?"


def parse_latitude(text: str) -> str:
    """Parse a string like `41.62N` as degrees (south negative); null if malformed or out of range."""
    return _parse_compass_degrees(text, "N", "S", 90)


def parse_longitude(text: str) -> str:
    """Parse a string like `97.27W` as degrees (west negative); null if malformed or out of range."""
    return _parse_compass_degrees(text, "E", "W", 180)


def _parse_compass_degrees(
    text: str, positive_suffix: str, negative_suffix: str, max_degrees: int
) -> str:
    regex = literal(rf"^{_DEGREES_PATTERN}[{positive_suffix}{negative_suffix}]\z")
    degrees = f"CAST(left({text}, length({text}) - 1) AS double)"
    signed_degrees = (
        f"IF(endswith({text}, '{negative_suffix}'), 0 - {degrees}, {degrees})"
    )
    return f"IF({text} RLIKE {regex}, IF({degrees} <= {max_degrees}, {signed_degrees}, NULL), NULL)"


def point(latitude: str, longitude: str) -> str:
    """Convert latitude and longitude in degrees to a Cartesian struct of x, y and z."""
    radius = literal(EARTH_RADIUS_KM)
    return f"""named_struct(
        'x', {radius} * cos(radians({latitude})) * cos(radians({longitude})),
        'y', {radius} * cos(radians({latitude})) * sin(radians({longitude})),
        'z', {radius} * sin(radians({latitude})))"""


def parse_coordinates(text: str) -> str:
    """Parse `longitude, latitude` into a Cartesian point; null if malformed or out of range."""
    regex = literal(rf"^ *-?{_DEGREES_PATTERN} *, *-?{_DEGREES_PATTERN} *\z")
    longitude = f"CAST(substring_index({text}, ',', 1) AS double)"
    latitude = f"CAST(substring_index({text}, ',', -1) AS double)"
    in_range = f"abs({longitude}) <= 180 AND abs({latitude}) <= 90"
    return f"IF({text} RLIKE {regex}, IF({in_range}, {point(latitude, longitude)}, NULL), NULL)"


def chord(point_a: str, point_b: str) -> str:
    """Return the Euclidean (chord) distance between two points."""
    squared_diffs = (f"pow({point_a}.{axis} - {point_b}.{axis}, 2)" for axis in AXES)
    return f"sqrt({' + '.join(squared_diffs)})"


def chord_to_great_circle_km(chord_km: str) -> str:
    """Convert a chord length to a great-circle distance."""
    diameter = literal(2 * EARTH_RADIUS_KM)
    return f"IF({chord_km} >= {diameter}, pi() / 2, asin({chord_km} / {diameter})) * {diameter}"


def great_circle_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
