import statistics

import pytest
from pyspark.sql import functions as F

from eventrisk.functions.normal import normal_quantile, normal_quantile_py, two_sided_p

PS = [1e-300, 1e-20, 1e-8, 0.001, 0.02425, 0.1, 0.3, 0.4999, 0.5, 0.575, 0.9, 0.97575, 0.999, 1 - 1e-12]


def test_quantile_expression_matches_python(spark):
    df = spark.createDataFrame([(p,) for p in PS] + [(0.0,), (1.0,), (None,)], "p double")
    got = [r.q for r in df.select(normal_quantile(F.col("p")).alias("q")).collect()]
    nd = statistics.NormalDist()
    for p, q in zip(PS, got):
        assert q == pytest.approx(nd.inv_cdf(p), rel=1e-12, abs=1e-12)
        assert q == pytest.approx(normal_quantile_py(p), rel=1e-14, abs=1e-14)
    assert got[-3:] == [None, None, None]


def test_symmetry_and_tail_p_value():
    for p in (0.01, 0.2, 0.4):
        assert normal_quantile_py(p) == pytest.approx(-normal_quantile_py(1 - p), abs=1e-12)
    assert two_sided_p(19.2) > 0
    assert two_sided_p(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
