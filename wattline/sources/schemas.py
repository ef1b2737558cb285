"""Declared schemas of the input tables.

Column names are exactly as stored.  Wall-clock times have no zone, so they
are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, L, TS, DT = StringType(), DoubleType(), LongType(), TimestampNTZType(), DateType()

# The 17 numeric columns of the daily weather summary, in stored order.
DAILY_WEATHER_DOUBLES = [
    "temperatureMax", "temperatureMin", "temperatureHigh", "temperatureLow",
    "apparentTemperatureMax", "apparentTemperatureMin", "apparentTemperatureHigh",
    "apparentTemperatureLow", "windBearing", "windSpeed", "dewPoint", "cloudCover",
    "pressure", "visibility", "humidity", "uvIndex", "moonPhase",
]
# The 12 timestamp columns of the daily weather summary, in stored order.
DAILY_WEATHER_TIMES = [
    "time", "sunriseTime", "uvIndexTime", "sunsetTime", "temperatureMaxTime",
    "temperatureMinTime", "temperatureHighTime", "temperatureLowTime",
    "apparentTemperatureMaxTime", "apparentTemperatureMinTime",
    "apparentTemperatureHighTime", "apparentTemperatureLowTime",
]
# The numeric columns of the hourly weather observations.
HOURLY_WEATHER_DOUBLES = [
    "visibility", "windBearing", "temperature", "dewPoint", "pressure",
    "apparentTemperature", "windSpeed", "humidity",
]

SCHEMAS: dict[str, StructType] = {
    "halfhourly_load": _struct(("Acorn", S), ("Acorn_grouped", S), ("area", S), ("DateTime", TS),
                               ("Date", DT), ("nb_clients", L), ("Conso_moy", D),
                               ("received_at", TS)),
    "daily_load": _struct(("Acorn", S), ("area", S), ("Date", DT), ("nb_clients", D),
                          ("nb_pts", L), ("Conso_kWh", D), ("received_at", TS)),
    "weather_hourly": _struct(("visibility", D), ("windBearing", D), ("temperature", D),
                              ("time", TS), ("dewPoint", D), ("pressure", D),
                              ("apparentTemperature", D), ("windSpeed", D), ("precipType", S),
                              ("icon", S), ("humidity", D), ("summary", S)),
    "weather_daily": _struct(*[(c, D) for c in DAILY_WEATHER_DOUBLES],
                             *[(c, TS) for c in DAILY_WEATHER_TIMES],
                             ("icon", S), ("precipType", S), ("summary", S)),
    "temperatures": _struct(("DateTime", S), ("Temperature", S)),
    "bank_holidays": _struct(("holiday_date", DT), ("Type", S)),
    "forecasts": _struct(("model", S), ("Acorn", S), ("area", S), ("Date", DT),
                         ("Conso_kWh_predict", D)),
    "halfhourly_template": _struct(("Acorn", S), ("area", S), ("DateTime", TS),
                                   ("Conso_moy_predict", D)),
}

TABLES = list(SCHEMAS)
