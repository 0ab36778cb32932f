"""Exact tests on polygons: coverage by several parts together, and distances.

A polygon is a list of rings, each an (n, 2) float array; holes are rings too.
Which side of a line a point lies on is decided in floating point where that is
certain, and with fractions where rounding could turn the answer. So shared
borders cancel and touching shapes touch, whatever their slant.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

Point = tuple[Fraction, Fraction]

_ROUNDING = 16 * np.finfo(float).eps


class Edges(NamedTuple):
    """Edges from ``a`` to ``b``, with the number of the polygon that each belongs to."""

    a: np.ndarray
    b: np.ndarray
    polygon: np.ndarray

    def take(self, which: np.ndarray) -> Edges:
        return Edges(self.a[which], self.b[which], self.polygon[which])

    def meet_box(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.all((np.minimum(self.a, self.b) <= high) & (np.maximum(self.a, self.b) >= low), axis=1)


def edges(polygons: list[list[np.ndarray]]) -> Edges:
    """All edges of the polygons' rings, closed where they are open; repeated points make no edge."""
    a, b, owner = [np.empty((0, 2))], [np.empty((0, 2))], [np.empty(0, np.int64)]
    for i, rings in enumerate(polygons):
        for ring in rings:
            ends = np.roll(ring, -1, axis=0)
            real = (ring != ends).any(axis=1)
            a.append(ring[real])
            b.append(ends[real])
            owner.append(np.full(int(real.sum()), i))
    return Edges(np.concatenate(a), np.concatenate(b), np.concatenate(owner))


def _turns(points: np.ndarray, a: np.ndarray, b: np.ndarray, exact: Point | None = None) -> np.ndarray:
    """1 where a point lies left of the line from ``a`` to ``b``, -1 where right, 0 where on it.

    The arguments are broadcast against each other. ``exact`` gives the point
    itself where ``points`` holds its rounded value.
    """
    points, a, b = np.broadcast_arrays(points, a, b)
    along, off = b - a, points - a
    products = along * off[:, ::-1]
    turn = products[:, 0] - products[:, 1]
    doubtful = np.abs(turn) <= _ROUNDING * np.abs(along).sum(1) * (np.abs(points) + np.abs(a)).sum(1)
    # Beside a product that is truly 0, the sign of the other is right if its coordinate is not rounded.
    for k, rounded in enumerate((False, False) if exact is None else (float(v) != v for v in exact[::-1])):
        if not rounded:
            doubtful &= along[:, 1 - k] != 0
    sign = np.sign(turn)
    for i in np.flatnonzero(doubtful):
        ax, ay, bx, by = map(Fraction, (*a[i].tolist(), *b[i].tolist()))
        x, y = exact or map(Fraction, points[i].tolist())
        true = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        sign[i] = (true > 0) - (true < 0)
    return sign


def _exceeds(values: np.ndarray, limit: Fraction) -> np.ndarray:
    """Whether each value is greater than ``limit``, exactly."""
    rounded = float(limit)
    greater = values > rounded
    if rounded != limit:
        greater[values == rounded] = rounded > limit
    return greater


def _between(edge: Edges, i: int, point: Point) -> bool:
    """Whether a point on the line of edge ``i`` lies on the edge."""
    return all(min(u, v) <= p <= max(u, v) for u, v, p in zip(edge.a[i].tolist(), edge.b[i].tolist(), point))


def sides(point: Point, shape: Edges, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of ``n`` polygons: inside just right of the point, inside just left of it, and on its boundary.

    "Right" is up where the point lies on a level edge. The first two differ only
    on a boundary. A ray to the right counts the edges it crosses; edges through
    the point itself are not crossed from its right side, and each of them
    changes the answer on the other side.
    """
    rounded = np.array([[float(point[0]), float(point[1])]])
    slack = _ROUNDING * np.abs(rounded[0]).max()
    reach = np.flatnonzero((np.maximum(shape.a[:, 0], shape.b[:, 0]) >= rounded[0, 0] - slack)
                           & (np.minimum(shape.a[:, 1], shape.b[:, 1]) <= rounded[0, 1] + slack)
                           & (np.maximum(shape.a[:, 1], shape.b[:, 1]) >= rounded[0, 1] - slack))
    near = shape.take(reach)
    turn = _turns(rounded, near.a, near.b, point)
    crossed = (_exceeds(near.a[:, 1], point[1]) != _exceeds(near.b[:, 1], point[1])) & (
        turn * np.sign(near.b[:, 1] - near.a[:, 1]) > 0)
    through = (turn == 0) & near.meet_box(rounded[0] - slack, rounded[0] + slack)
    through = np.array([i for i in np.flatnonzero(through) if _between(near, i, point)], np.int64)
    right = np.bincount(near.polygon[crossed], minlength=n) % 2 == 1
    touching = np.bincount(near.polygon[through], minlength=n)
    return right, right ^ (touching % 2 == 1), touching > 0


def _middles(a: np.ndarray, b: np.ndarray, others: Edges) -> Iterator[Point]:
    """A point on each piece of the edge from ``a`` to ``b`` between the places where other edges meet it."""
    near = others.take(others.meet_box(np.minimum(a, b), np.maximum(a, b)))
    from_start, from_end = _turns(near.a, a[None], b[None]), _turns(near.b, a[None], b[None])
    met = (from_start * from_end <= 0) & (_turns(a[None], near.a, near.b) * _turns(b[None], near.a, near.b) <= 0)
    ax, ay, bx, by = map(Fraction, (*a.tolist(), *b.tolist()))
    cuts = {Fraction(0), Fraction(1)}
    for i in np.flatnonzero(met):
        cx, cy, dx, dy = map(Fraction, (*near.a[i].tolist(), *near.b[i].tolist()))
        if from_start[i] == from_end[i] == 0:
            along = [(cx - ax) / (bx - ax), (dx - ax) / (bx - ax)] if ax != bx else [(cy - ay) / (by - ay), (dy - ay) / (by - ay)]
        else:
            along = [((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / ((bx - ax) * (dy - cy) - (by - ay) * (dx - cx))]
        cuts.update(t for t in along if 0 < t < 1)
    cuts = sorted(cuts)
    for low, high in zip(cuts, cuts[1:]):
        t = (low + high) / 2
        yield ax + t * (bx - ax), ay + t * (by - ay)


def _border_near(shape: Edges, outline: Edges) -> tuple[Edges, np.ndarray]:
    """The edges of ``outline`` that may meet the shape, and which of the shape's edges they may meet.

    An edge whose line leaves the whole shape on one side meets none of it.
    """
    points = np.concatenate([shape.a, shape.b])
    border, touched = [], np.zeros(len(shape.a), bool)
    for i in np.flatnonzero(outline.meet_box(points.min(0), points.max(0))):
        a, b = outline.a[i], outline.b[i]
        start, end = _turns(shape.a, a[None], b[None]), _turns(shape.b, a[None], b[None])
        apart = start * end > 0
        if apart.all() and (start == start[0]).all():
            continue
        border.append(i)
        touched |= ~apart & shape.meet_box(np.minimum(a, b), np.maximum(a, b))
    return outline.take(np.array(border, np.int64)), touched


def covers(region: list[list[np.ndarray]], feature: list[list[np.ndarray]]) -> bool:
    """Whether no point of the feature lies outside the region's polygons taken together.

    Boundaries count as inside, so a feature may reach across parts that touch
    or overlap. The feature must have at least one point; parts without area,
    such as lines and single points, are tested as they are.

    The borders cut each part of the feature into pieces that lie wholly inside or
    outside the region. One point beside every border piece inside the part, and
    beside the part's own edges where a border meets them, tells about each.
    """
    region = [kept for polygon in region if (kept := [r for r in polygon if len(r)])]
    feature = [kept for polygon in feature if (kept := [r for r in polygon if len(r)])]
    if not region or not feature:
        return False
    outline, n = edges(region), len(region)

    def holds(point: Point, shape: Edges) -> bool:
        inner, covered = sides(point, shape, 1), sides(point, outline, n)
        if inner[0][0] or inner[1][0]:
            return all(covered[k].any() for k in (0, 1) if inner[k][0])
        return any(c.any() for c in covered)

    for polygon in feature:
        shape = edges([polygon])
        for ring in polygon:
            if (ring == ring[0]).all() and not any(c.any() for c in sides(tuple(map(Fraction, ring[0].tolist())), outline, n)):
                return False
        if not len(shape.a):
            continue
        border, touched = _border_near(shape, outline)
        if not len(border.a):  # all inside or all outside, so one corner tells
            if not any(c.any() for c in sides(tuple(map(Fraction, shape.a[0].tolist())), outline, n)):
                return False
            continue
        lengths = [int((ring != np.roll(ring, -1, axis=0)).any(axis=1).sum()) for ring in polygon]
        touched[[start for start, size in zip(np.cumsum([0, *lengths]), lengths) if size]] = True
        for i in np.flatnonzero(touched):
            if not all(holds(p, shape) for p in _middles(shape.a[i], shape.b[i], border)):
                return False
        around = Edges(*(np.concatenate(pair) for pair in zip(shape, border)))
        for a, b in zip(border.a, border.b):
            for point in _middles(a, b, around):
                inner = sides(point, shape, 1)
                if (inner[0][0] or inner[1][0]) and not holds(point, shape):
                    return False
    return True


def distance(polygons: list[list[np.ndarray]], x: float, y: float) -> float | None:
    """From a point to the nearest point of the polygons: 0 inside or on the boundary, None without any point."""
    rings = [ring for polygon in polygons for ring in polygon if len(ring)]
    if not rings:
        return None
    shape = edges(polygons)
    if any(c.any() for c in sides((Fraction(x), Fraction(y)), shape, len(polygons))):
        return 0.0
    corners = np.concatenate(rings)
    nearest = np.hypot(*(corners - (x, y)).T).min()
    if len(shape.a):
        along = shape.b - shape.a
        t = np.clip((((x, y) - shape.a) * along).sum(1) / (along ** 2).sum(1), 0, 1)
        nearest = min(nearest, np.hypot(*(shape.a + t[:, None] * along - (x, y)).T).min())
    return float(nearest)
