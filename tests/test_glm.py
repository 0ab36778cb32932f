import math

import numpy as np
import pytest

from eventrisk.functions.scoring import Model, Term
from eventrisk.operators import diagnostics, glm
from eventrisk.operators.grouped_fit import fit_groups

# Eight rows with a closed-form fit: y = 1,0,0,0 at x = 0 and y = 1,1,1,0 at x = 1.
CLOSED_FORM = [(0.0, 1), (0.0, 0), (0.0, 0), (0.0, 0), (1.0, 1), (1.0, 1), (1.0, 1), (1.0, 0)]


def test_closed_form_fit(spark):
    df = spark.createDataFrame(CLOSED_FORM, "x double, y int")
    fit = glm.fit_logistic(df, "y", ["x"])
    ln3 = math.log(3)
    assert fit.coefficients == pytest.approx([-ln3, 2 * ln3], abs=1e-9)
    assert fit.std_errors == pytest.approx([1.154701, 1.632993], abs=1e-6)
    assert fit.deviance == pytest.approx(8.997362, abs=1e-6)
    assert fit.null_deviance == pytest.approx(11.090355, abs=1e-6)
    assert fit.aic == pytest.approx(12.997362, abs=1e-6)
    assert (fit.df_residual, fit.df_null) == (6, 7)
    assert fit.trace[-1].converged and all(not r.converged for r in fit.trace[:-1])


def test_leverage_of_closed_form(spark):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(CLOSED_FORM)], "id long, x double, hasfire int")
    ln3 = math.log(3)
    model = Model(id=1, intercept=-ln3, terms=(Term("x", 0.0, 1.0, 2 * ln3),))
    lev = diagnostics.leverage(diagnostics.residuals(df, model, measures=("x",)), model).collect()
    assert [r.leverage for r in lev] == pytest.approx([0.25] * 8, abs=1e-12)
    assert sorted({round(r.p, 12) for r in lev}) == [0.25, 0.75]


def test_single_class_and_collinear_fail(spark):
    one = spark.createDataFrame([(float(i), 1) for i in range(10)], "x double, y int")
    with pytest.raises(glm.FitError, match="single class"):
        glm.fit_logistic(one, "y", ["x"])
    col = spark.createDataFrame([(float(i), 2.0 * i, i % 2) for i in range(20)], "a double, b double, y int")
    with pytest.raises(glm.FitError, match="collinear"):
        glm.fit_logistic(col, "y", ["a", "b"])


def test_separated_data_does_not_converge(spark):
    sep = spark.createDataFrame([(float(i), 1 if i > 5 else 0) for i in range(12)], "x double, y int")
    with pytest.raises(glm.FitError):
        glm.fit_logistic(sep, "y", ["x"])


def _numpy_irls(X, y, iters=25, tol=1e-8):
    """Plain IRLS with the same start and stopping rule; tol=0 runs all iterations."""
    mu = (y + 0.5) / 2
    eta = np.log(mu / (1 - mu))
    dev_prev = -2 * np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))
    for _ in range(iters):
        w = mu * (1 - mu)
        z = eta + (y - mu) / w
        beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * z))
        eta = X @ beta
        mu = 1 / (1 + np.exp(-eta))
        dev = -2 * np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))
        if abs(dev - dev_prev) / (abs(dev) + 0.1) < tol:
            break
        dev_prev = dev
    return beta


def test_matches_numpy_on_random_data_with_nulls(spark):
    rng = np.random.default_rng(7)
    n = 600
    a, b = rng.normal(size=n), rng.normal(size=n)
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.3 + 1.2 * a - 0.7 * b)))).astype(int)
    rows = [(float(a[i]) if i % 50 else None, float(b[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, y int")
    fit = glm.fit_logistic(df, "y", ["a", "b"])
    keep = np.array([i % 50 != 0 for i in range(n)])
    X = np.column_stack([np.ones(keep.sum()), a[keep], b[keep]])
    assert fit.n == keep.sum()
    yk = y[keep].astype(float)
    assert fit.coefficients == pytest.approx(_numpy_irls(X, yk), abs=1e-10)
    assert fit.coefficients == pytest.approx(_numpy_irls(X, yk, iters=60, tol=0.0), abs=1e-6)


def test_grouped_fit_equals_separate_fits(spark):
    rng = np.random.default_rng(21)
    rows = []
    for g, (b0, b1) in {"a": (0.2, 1.0), "b": (-0.5, -0.8), "c": (1.0, 0.3)}.items():
        for _ in range(300):
            x = float(rng.normal())
            rows.append((g, x, float(rng.normal()), int(rng.random() < 1 / (1 + np.exp(-(b0 + b1 * x))))))
    rows += [("one", float(i), float(i % 3), 1) for i in range(20)]           # single class
    rows += [("col", float(i), 2.0 * i, i % 2) for i in range(20)]            # collinear
    rows += [("sep", float(i), float(i % 3), int(i > 9)) for i in range(20)]  # separable
    rows += [("part", float(i % 4), float(i % 5), int(i % 4 > 2 or i % 4 == 2 and i % 3 > 1)) for i in range(60)]  # partly so
    rows += [(None, 1.0, 1.0, 1), ("a", None, 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, x double, z double, y int")
    fits = {f.g: f for f in fit_groups(df, "g", "y", ["x", "z"]).collect()}
    assert len(fits) == 7
    assert fits["one"].status == "single class" and fits["one"].coefficients is None
    assert fits["col"].status == "collinear"
    assert fits["sep"].coefficients is None and fits["part"].coefficients is None
    for g in "abc":
        alone = glm.fit_logistic(df.filter(f"g = '{g}'"), "y", ["x", "z"])
        assert fits[g].status == "converged" and fits[g].n == 300
        assert fits[g].coefficients == pytest.approx(alone.coefficients, abs=1e-12)
        assert fits[g].std_errors == pytest.approx(alone.std_errors, rel=1e-9)
        assert fits[g].deviance == pytest.approx(alone.deviance, rel=1e-12)


def test_any_number_of_groups(spark):
    """More groups than are sent to every executor: coefficients then meet the rows by a shuffle."""
    rng = np.random.default_rng(5)
    rows = [(g, float(x), int(rng.random() < 1 / (1 + np.exp(-x * (g % 3 - 1))))) for g in range(300) for x in rng.normal(size=40)]
    df = spark.createDataFrame(rows, "g int, x double, y int")
    few = {r.g: r for r in fit_groups(df, "g", "y", ["x"], broadcast_groups=10).collect()}
    assert len(few) == 300
    for r in fit_groups(df, "g", "y", ["x"]).collect():
        assert few[r.g].status == r.status and few[r.g].n == r.n == 40
        if r.coefficients:
            assert few[r.g].coefficients == pytest.approx(r.coefficients, abs=1e-9)


def test_extreme_rows_do_not_throw_a_fit_off(spark):
    """Sentinels make plain reweighting jump past the solution; halving the step finds it."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=600)
    y = (rng.random(600) < 1 / (1 + np.exp(-1.5 * x))).astype(float)
    x[:3], y[:3] = [-600.0, -600.0, -550.0], [1, 0, 0]
    got = fit_groups(spark.createDataFrame([(1, float(a), int(b)) for a, b in zip(x, y)], "g int, x double, y int"), "g", "y", ["x"]).first()
    b = np.array(got.coefficients)
    p = 1 / (1 + np.exp(-(b[0] + b[1] * x)))
    assert got.status == "converged"
    assert abs((y - p).sum()) < 1e-3 and abs(((y - p) * x).sum()) < 0.1  # the slope of the likelihood


def _related_measures_with_sentinels(extreme=-100):
    """Two related measures, made up for the test, each once missing and delivered as an extreme value."""
    rng = np.random.default_rng(2)
    season = rng.normal(size=1000)
    x = season[:, None] + 0.5 * rng.normal(size=(1000, 2))
    y = (rng.random(1000) < 1 / (1 + np.exp(-2 * season))).astype(int)
    x[0, 0] = x[1, 1] = extreme
    y[:2] = rng.integers(0, 2, 2)
    return x, y


def test_fit_comes_back_from_steps_that_run_off(spark):
    x, y = _related_measures_with_sentinels()
    rows = spark.createDataFrame([(1, float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "g int, a double, b double, y int")
    fit = glm.fit_logistic(rows, "y", ["a", "b"])
    design = np.column_stack([np.ones(1000), x])
    p = 1 / (1 + np.exp(-design @ fit.coefficients))
    assert np.abs(design.T @ (y - p)).max() < 0.1  # the slope of the likelihood
    grouped = fit_groups(rows, "g", "y", ["a", "b"]).first()
    assert grouped.coefficients == pytest.approx(fit.coefficients, abs=1e-9)


def test_trace_reports_plain_steps_that_never_settle(spark):
    x, y = _related_measures_with_sentinels(-200)
    rows = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, y int")
    trace, _, n = glm.irls(rows, "y", ["a", "b"])
    assert n == 1000 and [r.iteration for r in trace] == list(range(1, len(trace) + 1))
    assert len(trace) > 2 and not any(r.converged for r in trace)


def test_extreme_rows_take_few_passes(spark):
    """Four related measures, made up for the test, each once missing and delivered as an extreme value."""
    rng = np.random.default_rng(42)
    season = rng.normal(size=1000)
    x = season[:, None] + 0.5 * rng.normal(size=(1000, 4))
    y = (rng.random(1000) < 1 / (1 + np.exp(-2 * season))).astype(int)
    x[range(4), range(4)] = -200
    y[:4] = rng.integers(0, 2, 4)
    rows = spark.createDataFrame([(*map(float, r), int(c)) for r, c in zip(x, y)], "a double, b double, c double, d double, y int")
    fit = glm.fit_logistic(rows, "y", ["a", "b", "c", "d"])
    design = np.column_stack([np.ones(1000), x])
    p = 1 / (1 + np.exp(-design @ fit.coefficients))
    step = np.linalg.solve(design.T @ ((p * (1 - p))[:, None] * design), design.T @ (y - p))
    assert np.abs(step).max() < 1e-5  # no better coefficients nearby
    assert fit.iterations <= 15


def test_groups_take_fewer_passes_from_a_common_fit(spark):
    x, y = _related_measures_with_sentinels()
    rows = spark.createDataFrame([(i % 2, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(x, y))],
                                 "g int, a double, b double, y int")
    start = glm.fit_logistic(rows, "y", ["a", "b"]).coefficients.tolist()
    plain, near = ({r.g: r for r in fit_groups(rows, "g", "y", ["a", "b"], start=s).collect()} for s in (None, start))
    for g in (0, 1):
        assert near[g].status == plain[g].status == "converged"
        assert near[g].coefficients == pytest.approx(plain[g].coefficients, abs=1e-6)
    assert max(r.iterations for r in near.values()) < max(r.iterations for r in plain.values())
