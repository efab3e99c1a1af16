"""Weather categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

CLEAR = "Clear"
RAINY = "Rainy"
SNOWY = "Snowy"
STORMY = "Stormy"
OTHER = "Other"

# Default label when a weather, district or condition lookup has no match.
UNKNOWN = "Unknown"

# Canonical spellings of the conditions that the feed reports.
CONDITIONS = (
    "Clear",
    "Clouds",
    "Drizzle",
    "Fog",
    "Mist",
    "Rain",
    "Snow",
    "Thunderstorm",
)

# Plausible ranges for a city weather station, in degrees Celsius, percent and metres per second.
PLAUSIBLE_RANGES = {
    "temperature": (-60, 60),
    "humidity": (0, 100),
    "wind_speed": (0, 75),
}

_FREEZING_IN_KELVIN = 273.15

CategoryMap = Mapping[str, Sequence[str]]

# The reported conditions in each category. Backfills, models and analyses use the first map;
# the hourly feed uses the second, which has a separate storm category and omits drizzle and snow.
STANDARD_CATEGORIES: CategoryMap = {
    CLEAR: ("Clear",),
    RAINY: ("Rain", "Drizzle", "Thunderstorm"),
    SNOWY: ("Snow",),
}
STORM_AWARE_CATEGORIES: CategoryMap = {
    CLEAR: ("Clear",),
    RAINY: ("Rain",),
    STORMY: ("Thunderstorm",),
}

# Inclusive lower bounds of the wind bands, in metres per second.
MODERATE_WIND, STRONG_WIND = 5, 10


def categorise(
    condition: Column, categories: CategoryMap = STANDARD_CATEGORIES
) -> Column:
    """Map ``condition`` to its category by exact match; 'Other' if it is unmatched or null."""
    matches = [
        when(condition.isin(*conditions), category)
        for category, conditions in categories.items()
    ]
    return coalesce(*matches, lit(OTHER))


def fill_unknown(column: str) -> Column:
    """Replace nulls with 'Unknown', keeping the column name."""
    return coalesce(column, lit(UNKNOWN)).alias(column)


def wind_band(speed: Column) -> Column:
    return (
        when(speed.isNull(), "unknown")
        .when(speed < MODERATE_WIND, "light")
        .when(speed < STRONG_WIND, "moderate")
        .otherwise("strong")
    )


def normalise_to_celsius(temperature: Column) -> Column:
    """Keep plausible Celsius values, convert plausible kelvin values, and return null otherwise."""
    candidates = temperature, temperature - _FREEZING_IN_KELVIN
    bounds = PLAUSIBLE_RANGES["temperature"]
    return coalesce(
        *(when(candidate.between(*bounds), candidate) for candidate in candidates)
    )
