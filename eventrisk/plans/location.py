"""Jobs that tie weather to places: the nearest station of a fire, the regions a station stands in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.functions.geometry import point_geometry
from eventrisk.operators.nearest import nearest_site
from eventrisk.operators.relational import to_day
from eventrisk.operators.spatial import covers_join
from eventrisk.plans.workflow import FireWorkflow

FIRE_MEASURES = ["air_max_temp", "rh_min", "precip", "solar"]


def nearest_station_fire_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each fire with the weather of the nearest station that reported on its alarm day.

    One row per perimeter: the station, its distance, how many readings it has
    that day and the means of their measures. A fire without date, geometry or
    any reporting station keeps its row, with 0 readings.
    """
    wf = FireWorkflow(spark, input_dir)
    fires = wf.store.save(wf.read("fire_perimeters").select(F.monotonically_increasing_id().alias("_row"), "fire_id", "alarm_date", "geom"),
                          "dated_fires")
    # One row per calendar day, so it can be broadcast however many fires there are.
    days = fires.select("alarm_date").distinct()
    reported = (wf.current_weather.withColumn("alarm_date", to_day("date_time")).join(F.broadcast(days), "alarm_date", "left_semi")
                .groupBy("station_id", "alarm_date").agg(F.count(F.lit(1)).alias("readings"), *[
                    F.avg(m).alias(f"avg_{m}") for m in FIRE_MEASURES]))
    places = wf.read("weather_stations").select("station_id", "x", "y").dropDuplicates(["station_id"])
    reported = wf.store.save(reported.join(places, "station_id"), "station_days")
    nearest = nearest_site(fires.filter(F.col("alarm_date").isNotNull()), reported, "_row", "alarm_date", "station_id")
    weather = reported.drop("x", "y")
    return fires.drop("geom").join(nearest, "_row", "left").join(weather, ["station_id", "alarm_date"], "left").select(
        "fire_id", "alarm_date", "station_id", F.col("distance").alias("distance_m"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"), *[f"avg_{m}" for m in FIRE_MEASURES])


def station_region_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each station with the region rows that it stands in, stored as ``station_region_links``.

    A station in several regions has a row for each, one in none a row without
    region. ``agrees`` tells whether the region is the one the station states.
    """
    wf = FireWorkflow(spark, input_dir)
    stations = wf.read("weather_stations").select("station_id", F.col("region").alias("stated_region"), "x", "y")
    places = stations.select("station_id", "x", "y").distinct().withColumn("geom", point_geometry(F.col("x"), F.col("y")))
    inside = covers_join(places, wf.read("fire_regions"), ["region_id", "region"]).drop("geom")
    links = stations.join(inside, ["station_id", "x", "y"], "left").select(
        "station_id", "stated_region", "region_id", "region",
        F.coalesce(F.col("stated_region") == F.col("region"), F.lit(False)).alias("agrees"))
    return wf.store.save(links, "station_region_links")
