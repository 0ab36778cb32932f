import pytest
from pyspark.sql import functions as F

from eventrisk.operators import features as feat


def test_standardize_simple(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "id long, x double")
    out, stats = feat.standardize(df, ["x"])
    got = dict(out.select("id", "cs_x").collect())
    assert got == {1: -1.0, 2: 0.0, 3: 1.0, 4: None}
    assert stats["x"].n == 3 and stats["x"].mean == 2.0 and stats["x"].sd == 1.0


def test_constant_column_fails_naming_it(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "rh_min double")
    with pytest.raises(feat.ZeroVarianceError, match="rh_min"):
        feat.standardize(df, ["rh_min"])
    one = spark.createDataFrame([(5.0,)], "solar double")
    with pytest.raises(feat.ZeroVarianceError, match="solar"):
        feat.standardize(one, ["solar"])


def test_zscores_have_mean_zero_sd_one_and_stored_stats_are_reused(spark):
    rows = [(float(i), float(i * i % 17) if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double")
    out, stats = feat.standardize(df, ["a", "b"])
    m = out.agg(F.avg("cs_a"), F.stddev_samp("cs_a"), F.avg("cs_b"), F.stddev_samp("cs_b")).first()
    assert abs(m[0]) < 1e-12 and abs(m[1] - 1) < 1e-12 and abs(m[2]) < 1e-12 and abs(m[3] - 1) < 1e-12
    other = spark.createDataFrame([(10.0, 3.0)], "a double, b double")
    again, _ = feat.standardize(other, ["a", "b"], stats=stats)
    r = again.first()
    assert r.cs_a == pytest.approx((10.0 - stats["a"].mean) / stats["a"].sd)


def test_moments_table_small_counts(spark):
    df = spark.createDataFrame([(1.0, None), (None, None)], "x double, y double")
    got = {r.column_name: (r.n, r.mean, r.sd) for r in feat.moments_table(df, ["x", "y"]).collect()}
    assert got == {"x": (1, 1.0, None), "y": (0, None, None)}
