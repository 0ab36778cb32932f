import numpy as np
import pytest

from eventrisk.functions.scoring import Model, Term
from eventrisk.operators import diagnostics


@pytest.fixture()
def labelled(spark):
    rng = np.random.default_rng(11)
    n = 400
    rows = []
    for i in range(n):
        a, b = rng.normal(20, 5), rng.normal(40, 10)
        y = int(rng.random() < 1 / (1 + np.exp(-(0.2 + 0.1 * (a - 20) - 0.05 * (b - 40)))))
        rows.append((i, a if i % 37 else None, b, y))
    rows.append((n, -9999.0, 40.0, 1))  # a sentinel value far outside the data
    return spark.createDataFrame(rows, "id long, air_max_temp double, rh_min double, hasfire int")


MODEL = Model(id=9, intercept=0.2, terms=(Term("air_max_temp", 20.0, 5.0, 0.5), Term("rh_min", 40.0, 10.0, -0.5)))


def test_residual_laws_and_numpy(labelled):
    resid = diagnostics.residuals(labelled, MODEL)
    lev = diagnostics.leverage(resid, MODEL).orderBy("id").toPandas()
    assert len(lev) == 400 - len(range(0, 400, 37)) + 1
    p, y = lev.p.to_numpy(), lev.y.to_numpy()
    finite = (p > 0) & (p < 1)
    assert np.allclose(lev.pearson[finite], ((y - p) / np.sqrt(p * (1 - p)))[finite], rtol=1e-9)
    assert lev.leverage.sum() == pytest.approx(3.0, abs=1e-9)
    dev = float((lev.deviance_residual ** 2).sum())
    eta = lev.eta.to_numpy()
    want = float(np.sum(2 * (y * np.logaddexp(0, -eta) + (1 - y) * np.logaddexp(0, eta))))
    assert dev == pytest.approx(want, rel=1e-12)
    assert np.isfinite(lev.pearson).all() and np.isfinite(lev.cook).all()
    h = lev.leverage.to_numpy()
    cook_direct = (lev.pearson ** 2 * h / (3 * (1 - h) ** 2))[finite]
    assert np.allclose(lev.cook[finite], cook_direct, rtol=1e-9)


def test_qq_and_scale_location(labelled):
    lev = diagnostics.leverage(diagnostics.residuals(labelled, MODEL), MODEL)
    qq = diagnostics.residual_qq(lev).orderBy("rank").toPandas()
    n = len(qq)
    assert list(qq["rank"]) == list(range(1, n + 1))
    assert (np.diff(qq.residual) >= 0).all()
    assert np.allclose(qq.theoretical.to_numpy(), -qq.theoretical.to_numpy()[::-1], atol=1e-12)
    bins = diagnostics.scale_location(lev).orderBy("bin").toPandas()
    assert bins.rows.sum() == n and bins.bin.min() >= 1 and bins.bin.max() == 20
    approx = diagnostics.approx_residual_qq(lev).toPandas()
    assert len(approx) == 99 and (np.diff(approx.residual) >= 0).all()


def test_scatter_bins_and_correlations(spark):
    rng = np.random.default_rng(5)
    rows = [(float(x), float(x * 2 + rng.normal()), 7.0, float(i) if i % 3 else None)
            for i, x in enumerate(rng.normal(size=300))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    cols = ["a", "b", "c", "d"]
    bins = diagnostics.scatter_bins(df, cols).toPandas()
    ab = bins[(bins.col_a == "a") & (bins.col_b == "b")]
    assert ab.rows.sum() == 300 and ab.bin_a.between(1, 10).all()
    assert bins[(bins.col_a == "a") & (bins.col_b == "c")].bin_b.unique().tolist() == [1]
    assert bins[(bins.col_a == "a") & (bins.col_b == "d")].rows.sum() == 200
    corr = {(r.col_a, r.col_b): (r.n, r.corr) for r in diagnostics.scatter_correlations(df, cols).collect()}
    a = np.array([r[0] for r in rows]); b = np.array([r[1] for r in rows])
    assert corr[("a", "b")][1] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-12)
    assert corr[("a", "c")] == (300, None)
    assert corr[("a", "d")][0] == 200


def test_scatter_bins_group_by_number(spark, capsys):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    capsys.readouterr()
    diagnostics.scatter_bins(df, ["a", "b"]).explain()
    exchanged = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanged and not any("col_a" in line or "col_b" in line for line in exchanged)


def test_scatter_correlations_sum_up_by_pair(spark, capsys):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    capsys.readouterr()
    diagnostics.scatter_correlations(df, ["a", "b"]).explain()
    assert "HashAggregate(keys=[pair" in capsys.readouterr().out


@pytest.mark.parametrize("rows", [[], [(None, None, 1.0)], [(1.0, None, 2.0), (None, 3.0, 4.0), (5.0, None, 2.0)]])
def test_scatter_of_missing_values(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double")
    pairs = [("a", "b"), ("a", "c"), ("b", "c")]
    both = {p: [r for r in rows if None not in (r["abc".index(p[0])], r["abc".index(p[1])])] for p in pairs}
    got = {(r.col_a, r.col_b): (r.n, r.corr) for r in diagnostics.scatter_correlations(df, ["a", "b", "c"]).collect()}
    assert got == {p: (len(both[p]), None) for p in pairs}
    counted = dict.fromkeys(pairs, 0)
    for r in diagnostics.scatter_bins(df, ["a", "b", "c"]).collect():
        counted[r.col_a, r.col_b] += r.rows
    assert counted == {p: len(both[p]) for p in pairs}
