"""Trip and weather reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Trips are aggregated first. Window functions and rankings then run on the aggregates, whose size
depends on the date range and the number of zones, not on the number of trips.
"""

from fareweather.analytics.customers import (
    customer_segment_history,
    premium_customer_hours,
    top_customers,
)
from fareweather.analytics.demand import (
    cabs_in_service,
    daily_demand_trend,
    demand_anomalies,
    hourly_demand_weather,
    peak_hours,
    rush_hour_comparison,
)
from fareweather.analytics.durations import (
    approx_duration_quantiles,
    duration_distribution,
    duration_percentiles,
)
from fareweather.analytics.fares import monthly_tariff
from fareweather.analytics.routes import (
    approx_busiest_routes,
    approx_distinct_routes,
    zone_flow_matrix,
    zone_flow_rank,
    zone_travel_times,
)
from fareweather.analytics.samples import (
    sample_raking_weights,
    sample_ratio_report,
    sampled_hourly_estimates,
    trip_stable_sample,
    trip_stratified_sample,
)
from fareweather.analytics.tips import (
    distance_tip_correlation,
    payment_mix,
    tips_by_distance,
    weather_tips,
)
from fareweather.analytics.weather import (
    profile_versus_actual_weather,
    trip_weather_asof,
    trip_weather_same_hour,
    weather_gap_fill,
    weather_join_rate,
    weather_profile,
)
from fareweather.analytics.weather_impact import (
    behaviour_by_weather,
    rain_demand_lift,
    rain_onset_response,
    route_rain_delay,
    temperature_at_peaks,
    temperature_demand_curve,
    wind_rain_effect,
)
from fareweather.analytics.zones import key_zones, revenue_subtotals, zone_balance

__all__ = [
    "approx_busiest_routes",
    "approx_distinct_routes",
    "approx_duration_quantiles",
    "behaviour_by_weather",
    "cabs_in_service",
    "customer_segment_history",
    "daily_demand_trend",
    "demand_anomalies",
    "distance_tip_correlation",
    "duration_distribution",
    "duration_percentiles",
    "hourly_demand_weather",
    "key_zones",
    "monthly_tariff",
    "payment_mix",
    "peak_hours",
    "premium_customer_hours",
    "profile_versus_actual_weather",
    "rain_demand_lift",
    "rain_onset_response",
    "revenue_subtotals",
    "route_rain_delay",
    "rush_hour_comparison",
    "sample_raking_weights",
    "sample_ratio_report",
    "sampled_hourly_estimates",
    "temperature_at_peaks",
    "temperature_demand_curve",
    "tips_by_distance",
    "top_customers",
    "trip_stable_sample",
    "trip_stratified_sample",
    "trip_weather_asof",
    "trip_weather_same_hour",
    "weather_gap_fill",
    "weather_join_rate",
    "weather_profile",
    "weather_tips",
    "wind_rain_effect",
    "zone_balance",
    "zone_flow_matrix",
    "zone_flow_rank",
    "zone_travel_times",
]
