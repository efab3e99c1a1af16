"""Audits of the raw inputs and data quality tests for the warehouse."""

from fareweather.quality.data_tests import warehouse_tests
from fareweather.quality.deliveries import (
    trip_file_coverage,
    trip_lateness_report,
    trip_measure_drift,
)
from fareweather.quality.revenue import revenue_reconciliation, trip_refund_matching
from fareweather.quality.trips import (
    fact_profile,
    trip_dedupe,
    trip_file_audit,
    trip_quarantine,
    trip_reissue_diff,
    trip_reject_report,
)
from fareweather.quality.weather import (
    weather_arrival_report,
    weather_bad_files,
    weather_category_comparison,
    weather_hour_coverage,
    weather_outages,
    weather_repeat_conflicts,
    weather_schema_survey,
    weather_value_repairs,
)

__all__ = [
    "fact_profile",
    "revenue_reconciliation",
    "trip_dedupe",
    "trip_file_audit",
    "trip_file_coverage",
    "trip_lateness_report",
    "trip_measure_drift",
    "trip_quarantine",
    "trip_refund_matching",
    "trip_reissue_diff",
    "trip_reject_report",
    "warehouse_tests",
    "weather_arrival_report",
    "weather_bad_files",
    "weather_category_comparison",
    "weather_hour_coverage",
    "weather_outages",
    "weather_repeat_conflicts",
    "weather_schema_survey",
    "weather_value_repairs",
]
