"""Spatial selection: which region rows wholly cover which features.

Two stages. A bounding-box test finds candidate pairs with plain Column
comparisons, then the exact test (:func:`eventrisk.functions.geometry.covers`)
runs in an Arrow UDF on the candidates only.

Candidates come from one of two plans:

* **broadcast** -- when the region side has few rows (row and point counts
  are measured first), it is broadcast and each feature is compared with every
  region box in its own task; no feature is shuffled.
* **grid** -- otherwise each region is exploded into the grid cells its box
  touches, and each feature is keyed by the cell of its box's lower-left
  corner. A covering region's box contains that corner, so every candidate
  pair meets in exactly one cell of an equi-join -- a broadcast hash join
  when the region side is proven small, a shuffled join otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrisk.functions.geometry import bbox, covers_udf, point_count

# Region sides up to these sizes are broadcast; both bound the bytes shipped
# to every executor (a point takes about 32 bytes).
BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_POINTS = 4_000_000
# Up to this many region rows every feature is compared with every region box
# (a nested-loop join over a broadcast side); beyond it the grid join keeps
# the comparisons proportional to the features.
NESTED_LOOP_MAX_ROWS = 256
# Rows of the exploded (region, cell) table of the grid join: at most these, or four a region if that is more.
MAX_GRID_CELLS = 20_000_000


def _region_side(regions: DataFrame, region_cols: list[str], region_geom: str) -> DataFrame:
    return (regions
            .select(*[F.col(c) for c in region_cols], F.col(region_geom).alias("_rgeom"))
            .withColumn("_rbox", bbox(F.col("_rgeom")))
            .filter(F.col("_rbox").isNotNull()))


def _contains_box(outer: str, inner: str):
    o, i = F.col(outer), F.col(inner)
    return ((o["xmin"] <= i["xmin"]) & (o["ymin"] <= i["ymin"])
            & (i["xmax"] <= o["xmax"]) & (i["ymax"] <= o["ymax"]))


def region_side_size(regions: DataFrame, region_geom: str = "geom") -> tuple[int, int]:
    """Rows and total points of the region side, measured with one aggregate."""
    row = regions.agg(F.count(F.lit(1)).alias("rows"),
                      F.coalesce(F.sum(point_count(F.col(region_geom))), F.lit(0)).alias("pts")).first()
    return int(row["rows"]), int(row["pts"])


def covers_join(features: DataFrame, regions: DataFrame, region_cols: list[str],
                feature_geom: str = "geom", region_geom: str = "geom",
                strategy: str = "auto", cell_size: float | None = None,
                max_cells: int | None = None) -> DataFrame:
    """Every (feature, region row) pair where the region covers the feature.

    Returns the feature's columns followed by ``region_cols``. Boundary points
    count as inside; NULL or empty geometry on either side never matches. A
    feature covered by several region rows appears once per row.
    ``strategy`` is ``auto``, ``broadcast`` or ``grid``.
    """
    rside = _region_side(regions, region_cols, region_geom)
    fside = features.withColumn("_fbox", bbox(F.col(feature_geom))).filter(F.col("_fbox").isNotNull())
    # The exact test is the costly step; when the features arrive in fewer
    # partitions than the cluster has cores (few large files), spread them.
    parallelism = features.sparkSession.sparkContext.defaultParallelism
    if fside.rdd.getNumPartitions() < parallelism:
        fside = fside.repartition(parallelism)

    rows, pts = region_side_size(regions, region_geom)
    small = rows <= BROADCAST_MAX_ROWS and pts <= BROADCAST_MAX_POINTS
    if strategy == "auto":
        strategy = "broadcast" if small and rows <= NESTED_LOOP_MAX_ROWS else "grid"

    if strategy == "broadcast":
        candidates = fside.join(F.broadcast(rside), _contains_box("_rbox", "_fbox"), "inner")
    elif strategy == "grid":
        # Region rows get an id, fixed by a checkpoint so every later read sees
        # the same ids; cells carry only the id and the box, never the outline.
        ided = rside.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
        size = cell_size or _default_cell(ided, max_cells or MAX_GRID_CELLS)
        cells = (ided.select("_rid", "_rbox")
                 .withColumn("_cx", F.explode(F.sequence(F.floor(F.col("_rbox.xmin") / size).cast("long"),
                                                         F.floor(F.col("_rbox.xmax") / size).cast("long"))))
                 .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("_rbox.ymin") / size).cast("long"),
                                                         F.floor(F.col("_rbox.ymax") / size).cast("long")))))
        keyed = (fside
                 .withColumn("_cx", F.floor(F.col("_fbox.xmin") / size).cast("long"))
                 .withColumn("_cy", F.floor(F.col("_fbox.ymin") / size).cast("long")))
        # A proven-small region side is broadcast into hash joins; otherwise
        # both joins shuffle and adaptive execution splits hot cells or regions.
        pairs = (keyed.join(F.broadcast(cells) if small else cells, ["_cx", "_cy"], "inner")
                 .filter(_contains_box("_rbox", "_fbox"))
                 .drop("_cx", "_cy", "_rbox"))
        outlines = ided.drop("_rbox")
        candidates = pairs.join(F.broadcast(outlines) if small else outlines, "_rid", "inner")
    else:
        raise ValueError(f"unknown strategy {strategy!r}")

    matched = candidates.filter(covers_udf(F.col("_rgeom"), F.col(feature_geom)))
    return matched.select(*[F.col(c) for c in features.columns], *[F.col(c) for c in region_cols])


def _default_cell(rside: DataFrame, max_cells: int = MAX_GRID_CELLS) -> float:
    """A cell about a quarter of the typical region box, so a region spans ~16 cells.

    The cell is widened when needed so the exploded region side stays under
    ``max_cells`` rows, or four a region if that is more: with box widths w, heights h over R regions, a cell of
    side s yields about sum(w h)/s^2 + sum(w + h)/s + R cells.
    """
    w = F.col("_rbox.xmax") - F.col("_rbox.xmin")
    h = F.col("_rbox.ymax") - F.col("_rbox.ymin")
    row = rside.agg(F.percentile_approx(F.greatest(w, h), 0.5).alias("side"),
                    F.sum(w * h).alias("area"), F.sum(w + h).alias("perim"),
                    F.count(F.lit(1)).alias("n")).first()
    side = float(row["side"]) if row and row["side"] else 1.0
    cell = max(side / 4.0, math.ulp(1.0))
    area, perim, n = float(row["area"] or 0.0), float(row["perim"] or 0.0), int(row["n"] or 0)
    budget = max(max_cells, 4 * n) - n  # grows with the regions, so any number of them fits
    if area > 0:
        # Largest u = 1/s with area u^2 + perim u <= budget.
        u = (-perim + math.sqrt(perim * perim + 4.0 * area * budget)) / (2.0 * area)
        cell = max(cell, 1.0 / u)
    elif perim > 0:
        cell = max(cell, perim / budget)
    return cell
