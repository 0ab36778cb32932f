"""The sketch-based queries against exact answers on the same tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventrisk.operators import diagnostics, glm
from eventrisk.operators.registry import fetch_latest
from eventrisk.plans import inspection, modeling
from eventrisk.plans.workflow import MODEL_FEATURES, FireWorkflow
from eventrisk.sources.loading import read_input
from eventrisk.sources.schemas import MEASURES


def _rank_ok(values: np.ndarray, v: float, target: float, tol: float) -> bool:
    """Whether some rank of v among the sorted values lies within tol of target."""
    s = np.sort(values)
    lo = np.searchsorted(s, v, side="left") + 1
    hi = np.searchsorted(s, v, side="right")
    return lo - tol <= target <= hi + tol or (hi >= lo and min(abs(lo - target), abs(hi - target)) <= tol)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_within_bounds(spark, data_root, folder):
    obs = read_input(spark, f"{data_root}/{folder}", "weather_obs")
    approx = {r.column_name: r for r in inspection.approx_column_profile(spark, f"{data_root}/{folder}").collect()}
    pdf = obs.select(*MEASURES).toPandas()
    for m in MEASURES:
        vals = pdf[m].dropna().to_numpy()
        r = approx[m]
        assert r.rows == len(pdf) and r.nulls == pdf[m].isna().sum()
        assert r.min_value == vals.min() and r.max_value == vals.max()
        exact = len(np.unique(vals))
        assert abs(r.approx_distinct - exact) <= 0.05 * exact
        n = len(vals)
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(vals, v, q * n, 0.01 * n), (m, q)


def test_approx_qq_and_auc_within_bounds(spark, sf01):
    wf = FireWorkflow(spark, sf01)
    model = fetch_latest(read_input(spark, sf01, "fire_models"))
    lev = diagnostics.leverage(diagnostics.residuals(wf.labelled, model), model)
    vals = lev.select("std_deviance").toPandas().std_deviance.to_numpy()
    n = len(vals)
    for r in diagnostics.approx_residual_qq(lev).collect():
        assert _rank_ok(vals, r.residual, r.level * n, 0.001 * n), r.level
    exact = modeling.evaluate_registry_models(spark, sf01).filter(F.col("model_id") == model.id).first()
    approx = modeling.approx_model_auc(spark, sf01).first()
    assert approx.scored == exact.scored and approx.positives == exact.tp + exact.fn
    assert abs(approx.auc - exact.auc) <= 0.002


def test_convergence_trace_matches_numpy(spark, sf01):
    wf = FireWorkflow(spark, sf01)
    trace, _, _ = glm.irls(wf.standardized, "hasfire", MODEL_FEATURES)
    pdf = wf.standardized.select("hasfire", *MODEL_FEATURES).dropna().toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf[MODEL_FEATURES].to_numpy()])
    y = pdf.hasfire.to_numpy().astype(float)
    mu = (y + 0.5) / 2
    eta = np.log(mu / (1 - mu))
    for rec in trace:
        w = mu * (1 - mu)
        z = eta + (y - mu) / w
        beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * z))
        eta = X @ beta
        mu = 1 / (1 + np.exp(-eta))
        dev = -2 * np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))
        assert rec.coefficients == pytest.approx(beta, abs=1e-9)
        assert rec.deviance == pytest.approx(dev, rel=1e-10)
    assert trace[-1].converged and len(trace) <= 25
