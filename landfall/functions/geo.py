"""Coordinate parsing and great-circle distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    least,
    lit,
    nullif,
    radians,
    regexp_extract,
    sin,
    when,
)

EARTH_RADIUS_KM = 6371.0

_DEGREES_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_LON_LAT_PATTERN = rf"\A(-?{_DEGREES_PATTERN}), *(-?{_DEGREES_PATTERN})\z"


def _extract_double(text: Column, pattern: str, group: int) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit("")).cast("double")


def parse_coordinates(text: Column) -> tuple[Column, Column]:
    """Parse a longitude-first string such as ``-87.5, 41.25`` into ``(latitude, longitude)``."""
    return _extract_double(text, _LON_LAT_PATTERN, 2), _extract_double(
        text, _LON_LAT_PATTERN, 1
    )


def compass_to_degrees(
    text: Column, positive_suffix: str, negative_suffix: str
) -> Column:
    """Convert a string such as ``87.50W`` to signed decimal degrees, given the two hemisphere suffixes."""
    magnitude = _extract_double(
        text, rf"\A({_DEGREES_PATTERN})[{positive_suffix}{negative_suffix}]\z", 1
    )
    return magnitude * when(text.endswith(negative_suffix), -1).otherwise(1)


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return true where both latitude and longitude are in range."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def unit_vector(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert coordinates to a 3D unit vector, which avoids special cases at the poles and the antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)


def chord_to_km(chord: Column) -> Column:
    """Convert the chord length between two unit vectors to great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord / 2, lit(1.0)))
