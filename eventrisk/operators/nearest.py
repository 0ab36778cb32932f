"""Nearest-neighbour join: for each polygon, the nearest point of its own group.

Points lie in the cells of a square grid. A polygon first looks only in the
cells around it; if it finds nothing as near as a cell is wide, it looks again
in cells twice as wide. So a polygon meets a handful of points however many there
are, and only those that can still be the nearest get an exact distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrisk.functions.geometry import bbox, distance_udf, points

WIDEST = 4        # cells: wider polygons wait for a coarser grid
_SLACK = 1 + 1e-9  # rounding of distances


def _away(x: Column, low: Column, high: Column) -> Column:
    return F.greatest(low - x, x - high, F.lit(0.0))


def _cells(low: Column, high: Column, size: float) -> Column:
    return F.explode(F.sequence(F.floor((low - size) / size), F.floor((high + size) / size)))


def _spacing(sites: DataFrame, group: str) -> tuple[float, float]:
    """The usual distance between neighbouring points of a group, and how far apart points can lie."""
    row = sites.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
                    F.count(F.lit(1)).alias("n"), F.approx_count_distinct(group).alias("groups")).first()
    width = max(row.x1 - row.x0, row.y1 - row.y0, 1.0)
    return width / math.sqrt(max(row.n / max(row.groups, 1), 1.0)), width


def nearest_site(features: DataFrame, sites: DataFrame, key: str, group: str, site: str,
                 cell_size: float | None = None) -> DataFrame:
    """For each feature the nearest site with its ``group`` value: ``key``, ``site``, ``distance``.

    ``features`` has a unique ``key``, ``group`` and ``geom``; ``sites`` has
    ``site``, ``group``, ``x`` and ``y``. The distance is 0 inside a polygon or on
    its boundary; ties go to the smaller ``site``. Features without geometry or
    without a site in their group have no row. Both tables are read several
    times, so pass stored ones.
    """
    spark = features.sparkSession
    none = spark.createDataFrame([], features.select(key).schema.add("site", sites.schema[site].dataType)
                                 .add("distance", "double")).withColumnRenamed("site", site)
    if sites.isEmpty():
        return none
    size, width = _spacing(sites, group)
    size = cell_size or size
    box = F.col("_box")
    waiting = (features.join(sites.select(group).distinct(), group, "left_semi")
               .select(key, group, bbox(F.col("geom")).alias("_box"), F.get(points(F.col("geom")), F.lit(0)).alias("_corner"))
               .filter(box.isNotNull()).checkpoint())
    reach = waiting.agg(F.max(F.greatest(*[F.abs(box[c]) for c in ("xmin", "ymin", "xmax", "ymax")]))).first()[0] or 0.0
    furthest = 4 * (reach + width + sites.agg(F.max(F.greatest(F.abs("x"), F.abs("y")))).first()[0])
    found = []
    while size <= 2 * furthest and not waiting.isEmpty():
        # Sites in the cells around each polygon, with the least and greatest distance they can have.
        placed = sites.select(site, group, "x", "y", F.floor(F.col("x") / size).alias("_cx"), F.floor(F.col("y") / size).alias("_cy"))
        around = (waiting.filter(F.greatest(box["xmax"] - box["xmin"], box["ymax"] - box["ymin"]) <= WIDEST * size)
                  .withColumn("_cx", _cells(box["xmin"], box["xmax"], size))
                  .withColumn("_cy", _cells(box["ymin"], box["ymax"], size)))
        pairs = (around.join(placed, [group, "_cx", "_cy"])
                 .select(key, site, "x", "y", F.hypot(_away(F.col("x"), box["xmin"], box["xmax"]),
                                                      _away(F.col("y"), box["ymin"], box["ymax"])).alias("_least"),
                         F.hypot(F.col("x") - F.col("_corner.x"), F.col("y") - F.col("_corner.y")).alias("_most"))
                 .filter(F.col("_least") <= size * _SLACK).checkpoint())
        bound = pairs.groupBy(key).agg((F.min("_most") * _SLACK).alias("_bound"))
        possible = pairs.join(bound, key).filter(F.col("_least") <= F.col("_bound")).select(key, site, "x", "y")
        exact = possible.join(features.select(key, "geom"), key).select(key, site, distance_udf("geom", "x", "y").alias("distance"))
        best = (exact.groupBy(key).agg(F.min(F.struct("distance", site)).alias("_best"))
                .select(key, F.col("_best")[site].alias(site), "_best.distance").filter(F.col("distance") <= size).checkpoint())
        found.append(best)
        waiting = waiting.join(best, key, "left_anti").checkpoint()
        size *= 2
    for part in found:
        none = none.unionByName(part)
    return none
