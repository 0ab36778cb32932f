"""Coverage and distance against brute force in exact fractions, on small random shapes that often touch."""

import random
from fractions import Fraction as Q

import numpy as np
import pytest

from eventrisk.functions.polygons import covers, distance

SQUARE = lambda x, y, w=1, h=1: [np.array([(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)], float)]


def inside(polygon, x, y):
    crossed = 0
    for ring in polygon:
        for (ax, ay), (bx, by) in zip(ring, np.roll(ring, -1, axis=0)):
            ax, ay, bx, by = map(Q, (ax, ay, bx, by))
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                crossed += 1
    return crossed % 2 == 1


def on_edge(polygon, x, y):
    return any((bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by)
               for ring in polygon for a, b in zip(ring, np.roll(ring, -1, axis=0)) for ax, ay, bx, by in [map(Q, (*a, *b))])


def uncovered_line(region, feature):
    """Whether some piece of the feature's edges, cut wherever a line through a region edge passes, is outside."""
    for ring in (r for polygon in feature for r in polygon):
        for a, b in zip(ring, np.roll(ring, -1, axis=0)):
            ax, ay, bx, by = map(Q, (*a, *b))
            cuts = {Q(0), Q(1)}
            for other in (r for polygon in region for r in polygon):
                for c, d in zip(other, np.roll(other, -1, axis=0)):
                    cx, cy, dx, dy = map(Q, (*c, *d))
                    turn = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
                    length = (bx - ax) ** 2 + (by - ay) ** 2
                    if turn:
                        cuts.add(((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / turn)
                    elif length:
                        cuts |= {((px - ax) * (bx - ax) + (py - ay) * (by - ay)) / length for px, py in ((cx, cy), (dx, dy))}
            cuts = sorted(t for t in cuts if 0 <= t <= 1)
            for t in ((u + v) / 2 for u, v in zip(cuts, cuts[1:])):
                x, y = ax + t * (bx - ax), ay + t * (by - ay)
                if not any(inside(p, x, y) or on_edge(p, x, y) for p in region):
                    return True
    return False


def uncovered_area(region, feature):
    """Whether any face of the drawing of all edges lies in the feature but not in the region.

    Every face has a point halfway between two edges, halfway between two neighbouring crossings.
    """
    lines = []
    for ring in (r for polygon in [*region, *feature] for r in polygon):
        lines += [tuple(map(Q, (*a, *b))) for a, b in zip(ring, np.roll(ring, -1, axis=0)) if a[0] != b[0] or a[1] != b[1]]
    xs = {v for ax, _, bx, _ in lines for v in (ax, bx)}
    for i, (ax, ay, bx, by) in enumerate(lines):
        for cx, cy, dx, dy in lines[:i]:
            turn = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
            if turn:
                t = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / turn
                if 0 <= t <= 1:
                    xs.add(ax + t * (bx - ax))
    xs = sorted(xs)
    for x in ((a + b) / 2 for a, b in zip(xs, xs[1:])):
        ys = sorted({ay + (x - ax) * (by - ay) / (bx - ax) for ax, ay, bx, by in lines if min(ax, bx) < x < max(ax, bx)})
        for y in ((a + b) / 2 for a, b in zip(ys, ys[1:])):
            if any(inside(p, x, y) for p in feature) and not any(inside(p, x, y) for p in region):
                return True
    return False


def star(rng, scale):
    """A simple polygon around a centre, with corners on a grid of thirds where rounding matters."""
    while True:
        cx, cy = rng.randrange(2, 5), rng.randrange(2, 5)
        corners = {(rng.randrange(7), rng.randrange(7)) for _ in range(rng.randrange(3, 7))} - {(cx, cy)}
        ring = sorted(corners, key=lambda p: (np.arctan2(p[1] - cy, p[0] - cx), (p[0] - cx) ** 2 + (p[1] - cy) ** 2))
        if len(ring) > 2:
            return [np.array([*ring, ring[0]], float) * scale]


@pytest.mark.parametrize("seed", range(60))
def test_random_parts_agree_with_fractions(seed):
    rng = random.Random(seed)
    for _ in range(8):
        scale = rng.choice([1.0, 1 / 3, 1e5 / 7])
        region = [star(rng, scale) for _ in range(rng.randrange(1, 4))]
        feature = [star(rng, scale)] if rng.random() < 0.7 else [[region[0][0] * 1.0]]
        want = not uncovered_area(region, feature) and not uncovered_line(region, feature)
        assert covers(region, feature) == want, (region, feature)


@pytest.mark.parametrize("seed", range(10))
def test_squares_agree_with_cells(seed):
    rng = random.Random(seed)
    for _ in range(40):
        blocks = [(rng.randrange(5), rng.randrange(5), rng.randrange(1, 4), rng.randrange(1, 4)) for _ in range(6)]
        cells = {(i, j) for x, y, w, h in blocks[1:] for i in range(x, x + w) for j in range(y, y + h)}
        x, y, w, h = blocks[0]
        want = all((i, j) in cells for i in range(x, x + w) for j in range(y, y + h))
        assert covers([SQUARE(*b) for b in blocks[1:]], [SQUARE(*blocks[0])]) == want


def test_across_touching_and_overlapping_parts():
    two = [SQUARE(0, 0), SQUARE(1, 0)]
    assert covers(two, [SQUARE(0.5, 0.25, 1, 0.5)])
    assert covers([SQUARE(0, 0, 1.2), SQUARE(0.9, 0, 1.1)], [SQUARE(0.5, 0.25, 1, 0.5)])
    assert not covers([SQUARE(0, 0), SQUARE(1.001, 0)], [SQUARE(0.5, 0.25, 1, 0.5)])
    assert covers(two, [SQUARE(0, 0), SQUARE(1.5, 0.5, 0.5, 0.5)])
    holed = [SQUARE(0, 0, 4, 4) + SQUARE(1, 1, 2, 2)]
    assert not covers(holed, [SQUARE(0.5, 0.5, 3, 3)])
    assert covers([*holed, SQUARE(1, 1, 2, 2)], [SQUARE(0.5, 0.5, 3, 3)])
    assert covers(holed, [SQUARE(0, 0, 4, 4) + SQUARE(1, 1, 2, 2)])


def test_flat_perimeters():
    notched = [[np.array([(0, 0), (5, 0), (5, 4), (3, 4), (2.5, 1), (2, 4), (0, 4), (0, 0)], float)]]
    line = lambda *points: [[np.array([*points, points[0]], float)]]
    assert not covers(notched, line((0, 3), (5, 3)))
    assert not covers(notched, line((1, 3), (4.4, 3)))
    assert covers(notched, line((0, 0.5), (5, 0.5)))
    assert covers(notched, line((0, 0), (5, 0))) and covers(notched, line((2, 4), (2.5, 1)))
    assert not covers(notched, line((2, 4), (3, 4)))
    assert covers(notched, [[np.array([(5.0, 4.0)])]]) and not covers(notched, [[np.array([(2.5, 3.0)] * 4)]])
    assert not covers(notched, []) and not covers([], notched) and not covers(notched, [[np.empty((0, 2))]])


@pytest.mark.parametrize("seed", range(20))
def test_distance_to_the_nearest_edge(seed):
    rng = random.Random(seed)
    shape = [star(rng, 1.0), star(rng, 1.0)]
    for _ in range(30):
        x, y = rng.uniform(-3, 9), rng.choice([rng.uniform(-3, 9), float(rng.randrange(7))])
        edge = min(np.hypot(*(a + t * (b - a) - (x, y))) for p in shape for r in p for a, b in zip(r, r[1:])
                   for t in [np.clip(np.dot((x, y) - a, b - a) / max(np.dot(b - a, b - a), 1e-300), 0, 1)])
        want = 0.0 if any(inside(p, Q(x), Q(y)) for p in shape) else edge
        assert abs(distance(shape, x, y) - want) < 1e-12
    assert distance([], 0.0, 0.0) is None
