"""Declared schemas of the fire and weather inputs.

Geometry is a plain nested struct (no geometry type): a MultiPolygon is a list
of parts, each part a list of rings, each ring a closed list of points; the
first ring of a part is its shell and later rings are holes.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
PART = T.StructType([
    T.StructField("dim", T.IntegerType()),
    T.StructField("rings", T.ArrayType(RING)),
])
GEOMETRY = T.StructType([
    T.StructField("srid", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("parts", T.ArrayType(PART)),
])

# The nine daily weather measures, in table order.
MEASURES = [
    "precip", "air_max_temp", "air_min_temp", "soil_max_temp", "soil_min_temp",
    "solar", "eto", "rh_max", "rh_min",
]

# Planar California Albers, metres.
FIRE_SRID = 3310


def _doubles(names):
    return [T.StructField(n, T.DoubleType()) for n in names]


FIRE_REGIONS = T.StructType([
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region", T.StringType()),
    T.StructField("geom", GEOMETRY),
])

MODEL_TERM = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("sd", T.DoubleType()),
    T.StructField("coefficient", T.DoubleType()),
])

FIRE_MODELS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("terms", T.ArrayType(MODEL_TERM)),
    T.StructField("created_at", T.TimestampNTZType()),
])

WEATHER_STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("active_from", T.DateType()),
    T.StructField("active_to", T.DateType()),
])

WEATHER_OBS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("date_time", T.TimestampNTZType()),
    *_doubles(MEASURES),
    T.StructField("qc_flag", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FIRE_PERIMETERS = T.StructType([
    T.StructField("fire_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("agency", T.StringType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("fire_name", T.StringType()),
    T.StructField("inc_num", T.StringType()),
    T.StructField("alarm_date", T.DateType()),
    T.StructField("cont_date", T.DateType()),
    T.StructField("cause", T.IntegerType()),
    T.StructField("comments", T.StringType()),
    T.StructField("report_ac", T.DoubleType()),
    T.StructField("gis_acres", T.DoubleType()),
    T.StructField("c_method", T.IntegerType()),
    T.StructField("objective", T.IntegerType()),
    T.StructField("fire_num", T.StringType()),
    T.StructField("geom", GEOMETRY),
])

WEATHER_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("valid_date", T.DateType()),
    T.StructField("lead_days", T.IntegerType()),
    *_doubles(MEASURES),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Every input table with its declared schema and its key (first) column.
INPUT_TABLES = {
    "fire_regions": (FIRE_REGIONS, "region_id"),
    "fire_models": (FIRE_MODELS, "id"),
    "weather_stations": (WEATHER_STATIONS, "station_id"),
    "weather_obs": (WEATHER_OBS, "id"),
    "fire_perimeters": (FIRE_PERIMETERS, "fire_id"),
    "weather_forecasts": (WEATHER_FORECASTS, "forecast_id"),
}
