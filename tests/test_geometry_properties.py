import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from eventrisk.functions.geometry import covers

L_SHAPE = [[np.array([[0, 0], [100, 0], [100, 70], [70, 70], [70, 100], [0, 100], [0, 0]], float)]]
HOLED = [[np.array([[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]], float),
          np.array([[4, 4], [4, 6], [6, 6], [6, 4], [4, 4]], float)]]


def box(a, b, c, d):
    return [np.array([[a, b], [c, b], [c, d], [a, d], [a, b]], float)]


@st.composite
def boxes(draw, lo, hi):
    a = draw(st.integers(lo, hi - 1))
    b = draw(st.integers(lo, hi - 1))
    c = draw(st.integers(a + 1, hi))
    d = draw(st.integers(b + 1, hi))
    return a, b, c, d


@settings(max_examples=400, deadline=None)
@given(boxes(-10, 110))
def test_l_shape_matches_closed_form(bx):
    a, b, c, d = bx
    expected = a >= 0 and b >= 0 and ((c <= 100 and d <= 70) or (c <= 70 and d <= 100))
    assert covers(L_SHAPE, [box(a, b, c, d)]) is expected


@settings(max_examples=400, deadline=None)
@given(boxes(-2, 12))
def test_hole_matches_closed_form(bx):
    a, b, c, d = bx
    inside = a >= 0 and b >= 0 and c <= 10 and d <= 10
    misses_hole = c <= 4 or a >= 6 or d <= 4 or b >= 6
    assert covers(HOLED, [box(a, b, c, d)]) is (inside and misses_hole)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.floats(-3e5, 3e5), st.floats(0.5, 9e4)), min_size=4, max_size=4))
def test_slanted_regions_cover_themselves_and_triangles_on_their_edges(corners):
    (x, a), (y, b), (_, c), (_, d) = corners
    quad = np.array([[x - a, y], [x, y - b], [x + c, y], [x, y + d], [x - a, y]], float)
    assert covers([[quad]], [[quad]])
    assert covers([[quad]], [[quad[[0, 1, 2, 0]]]])
    assert not covers([[quad[[0, 1, 2, 0]]]], [[quad]])


@settings(max_examples=200, deadline=None)
@given(boxes(-10, 110), st.integers(-1000, 1000), st.integers(-1000, 1000))
def test_translation_invariance(bx, dx, dy):
    a, b, c, d = bx
    shift = np.array([dx, dy], float)
    moved_region = [[r + shift for r in poly] for poly in L_SHAPE]
    assert covers(L_SHAPE, [box(a, b, c, d)]) is covers(moved_region, [box(a + dx, b + dy, c + dx, d + dy)])


@settings(max_examples=200, deadline=None)
@given(st.lists(boxes(-10, 110), min_size=1, max_size=4))
def test_multipart_feature_is_covered_iff_every_part_is(parts):
    each = [covers(L_SHAPE, [box(*p)]) for p in parts]
    assert covers(L_SHAPE, [box(*p) for p in parts]) is all(each)
