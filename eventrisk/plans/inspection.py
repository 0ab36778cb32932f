"""Jobs that check the inputs and explore fires against weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.functions.geometry import geometry_problem
from eventrisk.operators import relational, spatial
from eventrisk.plans.sql_text import CURRENT_WEATHER_CTE
from eventrisk.plans.workflow import FireWorkflow
from eventrisk.sources.loading import read_input
from eventrisk.sources.schemas import MEASURES

_PERIMETER_CONTENT = ("year, state, agency, unit_id, fire_name, inc_num, alarm_date, cont_date, cause, comments, "
                      "report_ac, gis_acres, c_method, objective, fire_num, geom")

# What the jobs below return, stated in SQL over the input tables.
WEATHER_KEY_VIOLATIONS_SQL = (
    "SELECT id, count(*) AS rows, count(DISTINCT loaded_at) AS versions, "
    f"count(DISTINCT struct_pack({', '.join(f'{c} := {c}' for c in ['station_id', 'date_time', *MEASURES])})) > 1 "
    "AS conflicting FROM weather_obs GROUP BY id HAVING id IS NULL OR count(*) > 1")

STATION_READING_CONFLICTS_SQL = (
    "SELECT station_id, date_time, count(DISTINCT id) AS ids, min(id) AS first_id, count(*) AS rows "
    "FROM weather_obs GROUP BY station_id, date_time HAVING count(DISTINCT id) >= 2")

DUPLICATE_PERIMETERS_SQL = (
    f"SELECT fire_id, kept_id, copies FROM (SELECT fire_id, min(fire_id) OVER w AS kept_id, count(*) OVER w AS copies "
    f"FROM fire_perimeters WINDOW w AS (PARTITION BY {_PERIMETER_CONTENT})) WHERE copies >= 2")

BAD_GEOMETRY_SQL = (
    "SELECT fire_id, problem FROM (SELECT fire_id, CASE "
    "WHEN geom IS NULL THEN 'null' "
    "WHEN geom.parts IS NULL OR len(geom.parts) = 0 THEN 'empty' "
    "WHEN geom.srid IS NULL OR geom.srid <> 3310 THEN 'srid' "
    "WHEN geom.kind IS NULL OR geom.kind <> 'MultiPolygon' "
    "OR len(list_filter(geom.parts, lambda p: p.dim IS NULL OR p.dim <> 3)) > 0 THEN 'kind' "
    "WHEN len(list_filter(flatten(list_transform(geom.parts, lambda p: p.rings)), "
    "lambda r: len(r) < 4 OR r[1] IS NULL OR r[1] <> r[len(r)])) > 0 THEN 'ring' "
    "END AS problem FROM fire_perimeters) WHERE problem IS NOT NULL")

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS column_name, count(*) AS rows, count(*) - count({m}) AS nulls, "
    f"count(DISTINCT {m}) AS distinct_values, min({m}) AS min_value, max({m}) AS max_value FROM weather_obs"
    for m in MEASURES)

FORECAST_OBSERVATION_PAIRS_SQL = (
    f"WITH {CURRENT_WEATHER_CTE} SELECT f.forecast_id, c.id AS reading_id, f.station_id, f.valid_date, "
    "f.lead_days, f.air_max_temp - c.air_max_temp AS air_max_temp_error, f.rh_min - c.rh_min AS rh_min_error "
    "FROM weather_forecasts f JOIN current_weather c "
    "ON f.station_id = c.station_id AND f.valid_date = CAST(c.date_time AS DATE)")

FORECAST_SKILL_SQL = (
    f"WITH p AS ({FORECAST_OBSERVATION_PAIRS_SQL}) "
    "SELECT lead_days, count(*) AS pairs, count(air_max_temp_error) AS air_pairs, "
    "avg(abs(air_max_temp_error)) AS mae_air_max_temp, avg(air_max_temp_error) AS bias_air_max_temp, "
    "count(rh_min_error) AS rh_pairs, avg(abs(rh_min_error)) AS mae_rh_min, avg(rh_min_error) AS bias_rh_min "
    "FROM p GROUP BY lead_days")

# Stations and days are joined by broadcast only below this many rows.
SMALL_SIDE_ROWS = 1_000_000


def _maybe_broadcast(df: DataFrame, max_rows: int = SMALL_SIDE_ROWS) -> DataFrame:
    """Broadcast ``df`` when a count proves it small; otherwise leave the join to shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


# -- data quality --------------------------------------------------------------

def weather_key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reading ids that are NULL or on several rows, with versions and whether they conflict.

    ``conflicting``: the rows differ in a column other than ``loaded_at`` and
    ``qc_flag``. Each (id, content) pair is first reduced to one row, so a hot
    id costs one row per distinct version, not per copy.
    """
    obs = read_input(spark, input_dir, "weather_obs")
    content = [c for c in obs.columns if c not in ("id", "loaded_at", "qc_flag")]
    per_version = obs.groupBy("id", "loaded_at", F.struct(*content).alias("_content")).agg(
        F.count(F.lit(1)).alias("_n"))
    per_id = per_version.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count_distinct("loaded_at").cast("bigint").alias("versions"),
        (F.count_distinct("_content") > 1).alias("conflicting"))
    return per_id.filter(F.col("id").isNull() | (F.col("rows") > 1))


def station_reading_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Station and time pairs reported under more than one reading id."""
    obs = read_input(spark, input_dir, "weather_obs")
    per_id = obs.groupBy("station_id", "date_time", "id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = per_id.groupBy("station_id", "date_time").agg(
        F.count("id").cast("bigint").alias("ids"), F.min("id").alias("first_id"),
        F.sum("_n").cast("bigint").alias("rows"))
    return pairs.filter(F.col("ids") >= 2)


def duplicate_perimeters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Perimeters stored twice under different fire ids with all other columns equal.

    Groups are found with one partial aggregate on the full row content; the
    members are then found by joining back on that content (NULL-safe), so a
    large group of copies is never gathered into one list.
    """
    fires = read_input(spark, input_dir, "fire_perimeters")
    content = [c for c in fires.columns if c != "fire_id"]
    groups = fires.groupBy(*content).agg(F.min("fire_id").alias("kept_id"),
                                         F.count(F.lit(1)).cast("bigint").alias("copies"))
    groups = groups.filter(F.col("copies") >= 2)
    g = groups.alias("g")
    f = fires.alias("f")
    cond = None
    for c in content:
        e = F.col(f"f.{c}").eqNullSafe(F.col(f"g.{c}"))
        cond = e if cond is None else cond & e
    joined = f.join(g, cond, "inner")
    return joined.select(F.col("f.fire_id").alias("fire_id"), F.col("g.kept_id").alias("kept_id"),
                         F.col("g.copies").alias("copies"))


def fires_with_bad_geometry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Perimeters whose geometry cannot take part in spatial work, with the first problem."""
    fires = read_input(spark, input_dir, "fire_perimeters")
    flagged = fires.select("fire_id", geometry_problem(F.col("geom")).alias("problem"))
    return flagged.filter(F.col("problem").isNotNull())


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of each measure, all rows."""
    return relational.profile_columns(read_input(spark, input_dir, "weather_obs"), MEASURES)


def approx_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """The profile with sketched distinct counts and quartiles, for tables of any size."""
    return relational.approx_profile_columns(read_input(spark, input_dir, "weather_obs"), MEASURES)


# -- exploration ---------------------------------------------------------------

def _all_region_pairs(spark: SparkSession, input_dir: str, fire_cols: list[str]) -> DataFrame:
    fires = read_input(spark, input_dir, "fire_perimeters").select("fire_id", *fire_cols, "geom")
    regions = read_input(spark, input_dir, "fire_regions")
    pairs = spatial.covers_join(fires, regions, region_cols=["region_id", "region"])
    return pairs.drop("geom")


def daily_fire_counts_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Covered fires per region name and alarm day, with their ordered names."""
    pairs = _all_region_pairs(spark, input_dir, ["alarm_date", "fire_name"])
    return (pairs.filter(F.col("alarm_date").isNotNull())
            .groupBy("region", "alarm_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("numfires"),
                 relational.ordered_names("fire_name").alias("names")))


def region_fire_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per region row: covered fires, fire days, mapped acres and the alarm date range."""
    pairs = _all_region_pairs(spark, input_dir, ["alarm_date", "gis_acres"])
    per_region = pairs.groupBy("region_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("fires"),
        F.count_distinct("alarm_date").cast("bigint").alias("fire_days"),
        F.sum("gis_acres").alias("total_acres"),
        F.min("alarm_date").alias("first_alarm"), F.max("alarm_date").alias("last_alarm"))
    regions = read_input(spark, input_dir, "fire_regions").select("region_id", "region")
    joined = regions.join(per_region, "region_id", "left")
    return joined.select("region_id", "region",
                         F.coalesce(F.col("fires"), F.lit(0)).cast("bigint").alias("fires"),
                         F.coalesce(F.col("fire_days"), F.lit(0)).cast("bigint").alias("fire_days"),
                         "total_acres", "first_alarm", "last_alarm")


def station_region_labels(spark: SparkSession, input_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Current readings with their station's region, ``hasfire`` and ``numfires``, plus ``extra`` columns."""
    wf = FireWorkflow(spark, input_dir)
    stations = read_input(spark, input_dir, "weather_stations").select("station_id", "region")
    pairs = _all_region_pairs(spark, input_dir, ["alarm_date"])
    # One row per (region name, day) with fires: bounded by regions x calendar.
    fire_days = (pairs.filter(F.col("alarm_date").isNotNull())
                 .groupBy("region", F.col("alarm_date").alias("_day"))
                 .agg(F.count(F.lit(1)).alias("_pairs")))
    readings = wf.current_weather.select("id", "station_id", *(extra or []),
                                         relational.to_day("date_time").alias("_day"))
    with_region = readings.join(_maybe_broadcast(stations), "station_id", "left")
    labelled = with_region.join(_maybe_broadcast(fire_days), ["region", "_day"], "left")
    return labelled.select(
        "id", "station_id", "region", *(extra or []),
        F.when(F.col("_pairs") > 0, 1).otherwise(0).cast("int").alias("hasfire"),
        F.coalesce(F.col("_pairs"), F.lit(0)).cast("bigint").alias("numfires"))


def label_weather_by_station_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each current reading labelled by the fires covered by its own station's region."""
    return station_region_labels(spark, input_dir)


def fire_size_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each dated Northern fire's mapped size against the weather read on its alarm day."""
    wf = FireWorkflow(spark, input_dir)
    fires = wf.northern_fires.filter(F.col("alarm_date").isNotNull()).select("fire_id", "alarm_date", "gis_acres")
    # Readings are first reduced to one row per day, so the join is small.
    daily = wf.current_weather.groupBy(relational.to_day("date_time").alias("alarm_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("air_max_temp").alias("avg_air_max_temp"), F.avg("rh_min").alias("avg_rh_min"),
        F.avg("precip").alias("avg_precip"), F.avg("solar").alias("avg_solar"))
    joined = fires.join(daily, "alarm_date", "left")
    return joined.select("fire_id", "alarm_date", "gis_acres",
                         F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"),
                         "avg_air_max_temp", "avg_rh_min", "avg_precip", "avg_solar")


def forecast_observation_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each forecast paired with its station's current readings on the valid day."""
    wf = FireWorkflow(spark, input_dir)
    forecasts = read_input(spark, input_dir, "weather_forecasts").select(
        "forecast_id", "station_id", "valid_date", "lead_days",
        F.col("air_max_temp").alias("_f_air"), F.col("rh_min").alias("_f_rh"))
    readings = wf.current_weather.select(
        F.col("id").alias("reading_id"), "station_id", relational.to_day("date_time").alias("valid_date"),
        F.col("air_max_temp").alias("_o_air"), F.col("rh_min").alias("_o_rh"))
    joined = forecasts.join(readings, ["station_id", "valid_date"], "inner")
    return joined.select("forecast_id", "reading_id", "station_id", "valid_date", "lead_days",
                         (F.col("_f_air") - F.col("_o_air")).alias("air_max_temp_error"),
                         (F.col("_f_rh") - F.col("_o_rh")).alias("rh_min_error"))


def forecast_skill_by_lead(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast error by lead time: pairs, mean absolute error and bias of two measures.

    Built on :func:`forecast_observation_pairs`; one partial aggregate per lead day.
    """
    pairs = forecast_observation_pairs(spark, input_dir)
    return pairs.groupBy("lead_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.count("air_max_temp_error").cast("bigint").alias("air_pairs"),
        F.avg(F.abs("air_max_temp_error")).alias("mae_air_max_temp"),
        F.avg("air_max_temp_error").alias("bias_air_max_temp"),
        F.count("rh_min_error").cast("bigint").alias("rh_pairs"),
        F.avg(F.abs("rh_min_error")).alias("mae_rh_min"),
        F.avg("rh_min_error").alias("bias_rh_min"))
