"""Statistical models of trips.

Trips are aggregated in a single pass into moments or weighted groups. Model fitting iterates over
these aggregates, so its cost does not grow with the number of trips.
"""

from fareweather.learning.anomalies import trip_anomaly_scores
from fareweather.learning.clusters import customer_clusters
from fareweather.learning.forecast import hourly_demand_forecast
from fareweather.learning.regression import weather_effect_regression
from fareweather.learning.trip_models import generous_tip_model, trip_duration_model

__all__ = [
    "customer_clusters",
    "generous_tip_model",
    "hourly_demand_forecast",
    "trip_anomaly_scores",
    "trip_duration_model",
    "weather_effect_regression",
]
