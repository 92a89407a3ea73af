"""Configuration shared by all layers."""

from collections.abc import Mapping
from datetime import timedelta

# Pollutant column -> the provider's hourly array field. The order is also the tie-break order
# for rows from the same file, so append new pollutants at the end.
POLLUTANTS: Mapping[str, str] = {
    "pm2_5": "pm2_5",
    "pm10": "pm10",
    "co": "carbon_monoxide",
    "no2": "nitrogen_dioxide",
    "so2": "sulphur_dioxide",
    "o3": "ozone",
}

# Pollutants used by the data quality rules.
PARTICULATES = ("pm2_5", "pm10")

READING_KEY = ("city_slug", "ts_utc")
CITY_ATTRIBUTES = ("city_name", "state", "latitude", "longitude")

# PM2.5 above this threshold (µg/m³) is treated as a feed error.
MAX_PLAUSIBLE_PM25 = 1000.0

# Minimum number of readings for a valid mean over a day or any other 24-hour window.
MIN_READINGS_PER_DAY = 16

# Lookback window of each fetch, in full UTC days before the fetch date.
FETCH_WINDOW_DAYS = 2

# A reading fetched more than this long after it was measured is a backfill.
MAX_DELIVERY_DELAY = timedelta(hours=72)

# Lookback window of the dashboard trend.
TREND_PERIOD = timedelta(days=7)

# UTC offset used to display local times.
LOCAL_OFFSET = timedelta(hours=5, minutes=30)

# Floating-point equality tolerance, so that nondeterministic summation order across the cluster
# cannot change comparison or rounding results.
TOLERANCE = 1e-9
