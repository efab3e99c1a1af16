"""Structured Streaming jobs that incrementally update warehouse tables.

Each job processes the available files, returns the stored table and stops, so it can be scheduled
hourly. Checkpoints are stored in the warehouse: a rerun with the same ``output`` reads only new
files, and recovers from a failure without data loss or duplicates.
"""

from fareweather.streaming.trips import (
    stream_customer_segments,
    stream_trip_enrich,
    stream_trip_load,
    stream_trip_weather_join,
    stream_zone_demand,
)
from fareweather.streaming.weather import (
    stream_hourly_weather,
    stream_rain_spells,
    stream_weather_dedupe,
    stream_weather_ingest,
    stream_weather_upsert,
)

__all__ = [
    "stream_customer_segments",
    "stream_hourly_weather",
    "stream_rain_spells",
    "stream_trip_enrich",
    "stream_trip_load",
    "stream_trip_weather_join",
    "stream_weather_dedupe",
    "stream_weather_ingest",
    "stream_weather_upsert",
    "stream_zone_demand",
]
