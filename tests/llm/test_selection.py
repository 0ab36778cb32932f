import random

import pytest

from eventrisk.llm import selection
from eventrisk.llm.tables import Scratch


@pytest.mark.parametrize("draw", [lambda r: r.randrange(-10 ** 12, 10 ** 12), lambda r: r.randrange(3), lambda r: 7])
def test_finds_what_sorting_finds(spark, draw, monkeypatch):
    monkeypatch.setattr(selection, "PIECE", 50)
    rng = random.Random(1)
    values = [draw(rng) for _ in range(3000)]
    table = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    ordered = sorted(values)
    for k in (1, 2, 1499, 2999, 3000):
        value, before = selection.kth_smallest(table, k, Scratch(spark, "test"))
        assert value == ordered[k - 1] and before == ordered.index(value)
    with pytest.raises(ValueError):
        selection.kth_smallest(table, 3001, Scratch(spark, "test"))


def test_weighted_median():
    assert selection.weighted_median([5, 1, 9], [1, 1, 1]) == 5
    assert selection.weighted_median([5, 1, 9], [1, 10, 1]) == 1
    assert selection.weighted_median([5, 1], [3, 3]) == 1
