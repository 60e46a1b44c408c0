"""Declared schemas of the raw inputs and of the tables the jobs publish."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Monthly on-time report, one row per scheduled departure, columns lower-cased.
ONTIME_REPORTS = _schema(
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day_of_month", IntegerType()),
    ("day_of_week", IntegerType()),
    ("fl_date", StringType()),
    ("op_unique_carrier", StringType()),
    ("op_carrier_fl_num", IntegerType()),
    ("origin", StringType()),
    ("dest", StringType()),
    ("crs_dep_time", IntegerType()),
    ("dep_time", IntegerType()),
    ("dep_delay", DoubleType()),
    ("crs_arr_time", IntegerType()),
    ("arr_time", IntegerType()),
    ("arr_delay", DoubleType()),
    ("cancelled", DoubleType()),
    ("cancellation_code", StringType()),
    ("diverted", DoubleType()),
    ("distance", DoubleType()),
    ("carrier_delay", DoubleType()),
    ("weather_delay", DoubleType()),
    ("nas_delay", DoubleType()),
    ("security_delay", DoubleType()),
    ("late_aircraft_delay", DoubleType()),
)

# Hourly surface report with packed fields, all text as delivered.
WEATHER_OBSERVATIONS = _schema(
    ("station", StringType()),
    ("date", StringType()),
    ("source", StringType()),
    ("report_type", StringType()),
    ("call_sign", StringType()),
    ("quality_control", StringType()),
    ("wnd", StringType()),
    ("cig", StringType()),
    ("vis", StringType()),
    ("tmp", StringType()),
    ("dew", StringType()),
    ("slp", StringType()),
    ("rem", StringType()),
)

WEATHER_STATIONS = _schema(
    ("station", StringType()),
    ("icao_code", StringType()),
    ("station_name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("elevation_m", DoubleType()),
    ("begin_date", DateType()),
    ("end_date", DateType()),
)

PREDICTION_LOG = _schema(
    ("prediction_id", LongType()),
    ("fl_date", DateType()),
    ("op_unique_carrier", StringType()),
    ("op_carrier_fl_num", IntegerType()),
    ("origin", StringType()),
    ("prediction", DoubleType()),
    ("predicted_label", IntegerType()),
    ("predicted_on", TimestampNTZType()),
    ("model_version", StringType()),
)

AIRCRAFT_LEGS = _schema(
    ("leg_id", LongType()),
    ("tail_number", StringType()),
    ("fl_date", DateType()),
    ("op_unique_carrier", StringType()),
    ("op_carrier_fl_num", IntegerType()),
    ("origin", StringType()),
    ("dest", StringType()),
    ("departed_at", TimestampNTZType()),
    ("scheduled_arrival", TimestampNTZType()),
    ("arrived_at", TimestampNTZType()),
)

# Source column -> flights_raw column, in flights_raw order.
FLIGHT_COLUMNS = [
    ("year", "year"),
    ("month", "month"),
    ("day_of_month", "day_of_month"),
    ("day_of_week", "day_of_week"),
    ("fl_date", "flight_date"),
    ("op_unique_carrier", "carrier_code"),
    ("op_carrier_fl_num", "flight_number"),
    ("origin", "origin"),
    ("dest", "destination"),
    ("crs_dep_time", "scheduled_dep_time"),
    ("dep_time", "actual_dep_time"),
    ("dep_delay", "dep_delay"),
    ("crs_arr_time", "scheduled_arr_time"),
    ("arr_time", "actual_arr_time"),
    ("arr_delay", "arr_delay"),
    ("cancelled", "cancelled"),
    ("cancellation_code", "cancellation_code"),
    ("diverted", "diverted"),
    ("distance", "distance"),
    ("carrier_delay", "carrier_delay"),
    ("weather_delay", "weather_delay"),
    ("nas_delay", "nas_delay"),
    ("security_delay", "security_delay"),
    ("late_aircraft_delay", "late_aircraft_delay"),
]

FLIGHTS_RAW = _schema(
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day_of_month", IntegerType()),
    ("day_of_week", IntegerType()),
    ("flight_date", DateType()),
    ("carrier_code", StringType()),
    ("flight_number", IntegerType()),
    ("origin", StringType()),
    ("destination", StringType()),
    ("scheduled_dep_time", IntegerType()),
    ("actual_dep_time", IntegerType()),
    ("dep_delay", DoubleType()),
    ("scheduled_arr_time", IntegerType()),
    ("actual_arr_time", IntegerType()),
    ("arr_delay", DoubleType()),
    ("cancelled", BooleanType()),
    ("cancellation_code", StringType()),
    ("diverted", BooleanType()),
    ("distance", DoubleType()),
    ("carrier_delay", DoubleType()),
    ("weather_delay", DoubleType()),
    ("nas_delay", DoubleType()),
    ("security_delay", DoubleType()),
    ("late_aircraft_delay", DoubleType()),
)

WEATHER_RAW = _schema(
    ("station", StringType()),
    ("date", TimestampNTZType()),
    ("temp_c", DoubleType()),
    ("wind_speed_kph", DoubleType()),
    ("visibility_km", DoubleType()),
    ("weather_code", StringType()),
)

FLIGHT_WEATHER_FEATURES = _schema(
    ("flight_id", LongType()),
    ("flight_date", DateType()),
    ("carrier_code", StringType()),
    ("origin", StringType()),
    ("destination", StringType()),
    ("dep_hour", IntegerType()),
    ("day_of_week", IntegerType()),
    ("temp_c", DoubleType()),
    ("wind_speed_kph", DoubleType()),
    ("visibility_km", DoubleType()),
    ("weather_code", StringType()),
    ("dep_delay", DoubleType()),
    ("arr_delay", DoubleType()),
    ("delay_flag", IntegerType()),
    ("diversion_rate_origin", DoubleType()),
    ("diversion_rate_carrier", DoubleType()),
)

FLIGHT_PREDICTIONS = _schema(
    ("flight_id", LongType()),
    ("prediction", DoubleType()),
    ("predicted_label", IntegerType()),
    ("predicted_on", TimestampNTZType()),
)

# The four tables the project keeps, by name.
PROJECT_TABLES = {
    "flights_raw": FLIGHTS_RAW,
    "weather_raw": WEATHER_RAW,
    "flight_weather_features": FLIGHT_WEATHER_FEATURES,
    "flight_predictions": FLIGHT_PREDICTIONS,
}

FEATURE_COLUMNS = [f.name for f in FLIGHT_WEATHER_FEATURES.fields]

# Numeric columns of the feature table that the profiles describe.
NUMERIC_FEATURES = [
    "dep_hour",
    "day_of_week",
    "temp_c",
    "wind_speed_kph",
    "visibility_km",
    "dep_delay",
    "arr_delay",
    "delay_flag",
    "diversion_rate_origin",
    "diversion_rate_carrier",
]

# Model inputs: categorical columns in encoding order, then the numeric ones.
CATEGORICAL_MODEL_FEATURES = ["carrier_code", "destination", "dep_hour", "day_of_week"]
NUMERIC_MODEL_FEATURES = ["temp_c", "wind_speed_kph", "visibility_km", "diversion_rate_carrier"]
