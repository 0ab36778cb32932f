"""Geometry on the nested ``geom`` struct.

Column expressions (bounding boxes, part collection, kind and SRID checks) run
inside Spark's generated code. What needs real computational geometry --
whether a region covers a feature, how far a point is from one -- is in
:mod:`eventrisk.functions.polygons`, applied through Arrow UDFs to candidate
pairs only.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk.functions import polygons
from eventrisk.functions.polygons import covers
from eventrisk.sources.schemas import FIRE_SRID, GEOMETRY

MULTIPOLYGON = "MultiPolygon"
POLYGON_DIM = 3


def points(geom: Column) -> Column:
    """All points of all rings of all parts, as one array of ``struct<x, y>``."""
    return F.flatten(F.flatten(F.transform(geom["parts"], lambda p: p["rings"])))


def point_count(geom: Column) -> Column:
    return F.coalesce(F.size(points(geom)), F.lit(0))


def is_nonempty(geom: Column) -> Column:
    """True when the geometry exists and has at least one point."""
    return geom.isNotNull() & (F.size(geom["parts"]) > 0) & (F.size(points(geom)) > 0)


def bbox(geom: Column) -> Column:
    """``struct<xmin, ymin, xmax, ymax>`` of a geometry; NULL when empty."""
    pts = points(geom)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    box = F.struct(
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"),
    )
    return F.when(is_nonempty(geom), box)


def point_geometry(x: Column, y: Column, srid: int = FIRE_SRID) -> Column:
    """A geometry with one part that holds a single point; NULL unless both coordinates are known."""
    ring = F.array(F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))
    part = F.struct(F.lit(0).alias("dim"), F.array(ring).alias("rings"))
    geom = F.struct(F.lit(srid).alias("srid"), F.lit("Point").alias("kind"), F.array(part).alias("parts"))
    return F.when(x.isNotNull() & y.isNotNull(), geom).cast(GEOMETRY)


def collection_extract(geom: Column, dim: int = POLYGON_DIM, srid: int | None = None) -> Column:
    """Keep a collection's parts of one dimension as a MultiPolygon.

    NULL stays NULL. The SRID is kept unless one is given.
    """
    kept = F.filter(geom["parts"], lambda p: p["dim"] == F.lit(dim))
    out = F.struct(
        (F.lit(srid).cast("int") if srid is not None else geom["srid"]).alias("srid"),
        F.lit(MULTIPOLYGON).alias("kind"),
        kept.alias("parts"),
    )
    return F.when(geom.isNotNull(), out).cast(GEOMETRY)


def geom_cast(geom: Column, kind: str = MULTIPOLYGON, srid: int = FIRE_SRID) -> Column:
    """Assert a geometry's kind and SRID, failing the query on a mismatch.

    NULL passes through. No reprojection happens: the coordinates are unchanged.
    """
    ok = geom.isNull() | ((geom["srid"] == srid) & (geom["kind"] == kind))
    return F.when(ok, geom).otherwise(
        F.raise_error(F.concat(F.lit(f"geometry is not {kind} with SRID {srid}: srid="),
                               F.coalesce(geom["srid"].cast("string"), F.lit("NULL")),
                               F.lit(" kind="), F.coalesce(geom["kind"], F.lit("NULL"))))
    ).cast(GEOMETRY)


def geometry_problem(geom: Column) -> Column:
    """The first problem that keeps a geometry out of spatial work, or NULL.

    Checked in order: ``null``, ``empty`` (no parts), ``srid`` (not 3310),
    ``kind`` (not a MultiPolygon, or a part that is not a polygon), ``ring``
    (a ring with fewer than four points, or not closed).
    """
    rings = F.flatten(F.transform(geom["parts"], lambda p: p["rings"]))
    bad_ring = F.exists(
        rings,
        lambda r: (F.size(r) < 4) | (F.try_element_at(r, F.lit(1)) != F.try_element_at(r, F.lit(-1)))
        | F.try_element_at(r, F.lit(1)).isNull(),
    )
    bad_part = F.exists(geom["parts"], lambda p: p["dim"].isNull() | (p["dim"] != POLYGON_DIM))
    return (
        F.when(geom.isNull(), F.lit("null"))
        .when(geom["parts"].isNull() | (F.size(geom["parts"]) == 0), F.lit("empty"))
        .when(geom["srid"].isNull() | (geom["srid"] != FIRE_SRID), F.lit("srid"))
        .when(geom["kind"].isNull() | (geom["kind"] != MULTIPOLYGON) | bad_part, F.lit("kind"))
        .when(bad_ring, F.lit("ring"))
    )


def _geoms_from_arrow(arr: pa.Array) -> list:
    """Decode a geometry column into lists of polygons of ring arrays (None for NULL).

    Coordinates come straight from the Arrow buffers as NumPy arrays; Python
    loops run over rings, never over points.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    parts = pc.struct_field(arr, "parts")
    part_counts = parts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat_parts = parts.flatten()
    rings = pc.struct_field(flat_parts, "rings")
    ring_counts = rings.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat_rings = rings.flatten()
    point_counts = flat_rings.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    pts = flat_rings.flatten()
    xy = np.column_stack([pc.struct_field(pts, "x").to_numpy(zero_copy_only=False),
                          pc.struct_field(pts, "y").to_numpy(zero_copy_only=False)]).astype(float)
    point_ends = np.cumsum(point_counts)
    valid = parts.is_valid().to_numpy(zero_copy_only=False)
    out = []
    part_i = ring_i = 0
    for row in range(len(arr)):
        if not valid[row]:
            out.append(None)
            continue
        polys = []
        for _ in range(int(part_counts[row])):
            n_rings = int(ring_counts[part_i])
            part_i += 1
            rings_here = []
            for _ in range(n_rings):
                end = int(point_ends[ring_i])
                start = end - int(point_counts[ring_i])
                ring_i += 1
                if end > start:
                    rings_here.append(xy[start:end])
            polys.append(rings_here)
        out.append(polys)
    return out


def _covers_batch(region: pa.Array, feature: pa.Array) -> pa.Array:
    regions = _geoms_from_arrow(region)
    features = _geoms_from_arrow(feature)
    result = []
    for r, f in zip(regions, features):
        result.append(bool(r is not None and f is not None and covers(r, f)))
    return pa.array(result, type=pa.bool_())


def _distance_batch(geom: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
    shapes = _geoms_from_arrow(geom)
    return pa.array([None if g is None or a is None or b is None else polygons.distance(g, a, b)
                     for g, a, b in zip(shapes, x.to_pylist(), y.to_pylist())], type=pa.float64())


# Ship the code of both modules with the UDFs, so executors need NumPy and PyArrow
# but not this package installed.
for _module in (sys.modules[__name__], polygons):
    cloudpickle.register_pickle_by_value(_module)

covers_udf = F.arrow_udf(_covers_batch, T.BooleanType())
covers_udf.__doc__ = "Arrow UDF: ``covers_udf(region_geom, feature_geom)`` -> boolean."

distance_udf = F.arrow_udf(_distance_batch, T.DoubleType())
distance_udf.__doc__ = "Arrow UDF: ``distance_udf(geom, x, y)`` -> distance from a point, 0 inside, NULL without geometry."
