"""Binomial logistic regression fitted by iteratively reweighted least squares.

Each iteration is one distributed aggregate: at the current coefficients every
task sums ``w x x'``, ``w z x`` and the deviance over its rows, and only those
k x k sums reach the driver, where a k x k system is solved. The data never
leaves the executors, so the fit scales with the cluster, and the same pass
that tests convergence also yields the information matrix for standard errors.

The start, working response and stopping rule are the classic ones: start at
``mu = (y + 0.5) / 2``; iterate ``z = eta + (y - mu) / w`` with
``w = mu (1 - mu)``; stop when ``|dev - dev_prev| / (|dev| + 0.1) < tol``.

A few extreme rows (a missing measure delivered as -9999) can make a plain step
jump far past the solution and never come back. Each pass of a fit therefore also
finds how well shorter steps in the same direction fit, and the next pass goes back
to the best of them if the whole step was too long.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrisk.functions.normal import two_sided_p
from eventrisk.functions.scoring import binomial_weight, log_likelihood, softplus


MAX_TRIES = 100
SHORTER_STEPS = tuple(0.5 ** j for j in range(1, 9))   # shares of a step that are tried along with it
WHOLE_STEP_GAIN = 0.8      # a whole step must bring this share of what the best shorter one brings
SMALL_STEP = 1e-6          # a settled fit whose coefficients would move by no larger share is done
LARGEST_LAST_STEP = 1e-3   # coefficients that still move by such a share, no less than before, grow for ever


class FitError(ValueError):
    """The data cannot be fitted: one class only, collinear predictors, or no convergence."""


@dataclass
class IterationRecord:
    iteration: int
    deviance: float
    coefficients: np.ndarray
    converged: bool = False


@dataclass
class LogisticFit:
    """A fitted model: coefficients (intercept first) and the fit's statistics."""
    features: list[str]
    coefficients: np.ndarray
    std_errors: np.ndarray
    deviance: float
    null_deviance: float
    n: int
    iterations: int
    converged: bool
    trace: list[IterationRecord] = field(default_factory=list)

    @property
    def terms(self) -> list[str]:
        return ["intercept", *self.features]

    @property
    def z_values(self) -> np.ndarray:
        return self.coefficients / self.std_errors

    @property
    def p_values(self) -> list[float]:
        return [two_sided_p(z) for z in self.z_values]

    @property
    def df_residual(self) -> int:
        return self.n - len(self.terms)

    @property
    def df_null(self) -> int:
        return self.n - 1

    @property
    def aic(self) -> float:
        return self.deviance + 2 * len(self.terms)


@dataclass
class _PassSums:
    n: int
    positives: int
    xtwx: np.ndarray
    xtwz: np.ndarray
    deviance: float
    shorter: list[float]


def shorter_deviances(y: Column, eta: Column, eta_before: Column) -> list[Column]:
    """A row's deviance (``y`` 0 or 1) after each of the shorter steps from ``eta_before`` towards ``eta``."""
    sign = F.lit(1.0) - F.lit(2.0) * y
    return [F.lit(2.0) * softplus(sign * (eta_before + F.lit(s) * (eta - eta_before))) for s in SHORTER_STEPS]


def step_share(deviance, least, shorter, tol: float) -> np.ndarray:
    """The share of the steps just tried that fits best, 1 where the whole step will do; one fit a row."""
    best = np.argmin(shorter, axis=1)
    gain = least - np.take_along_axis(shorter, best[:, None], 1)[:, 0]
    too_long = (np.abs(deviance - least) >= tol * (np.abs(deviance) + 0.1)) & ~(least - deviance >= WHOLE_STEP_GAIN * gain)
    return np.where(too_long, np.array(SHORTER_STEPS)[best], 1.0)


def settled(before, shown, following, slope, deviance, least, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Which fits are at their end, and which of those have no finite solution; one fit a row.

    ``slope`` is that of the log-likelihood at the coefficients ``shown``. Deviances
    can settle before the coefficients do, so a fit goes on while its steps shrink.
    """
    close = tol * (np.abs(deviance) + 0.1)
    share = lambda step: (np.abs(step) / (1 + np.abs(shown))).max(axis=1)
    step, last = share(following - shown), share(shown - before)
    flat = (np.abs(deviance - least) < close) & (((following - shown) * slope).sum(axis=1) < close)
    done = flat & ((step <= SMALL_STEP) | (step > last / 2))
    return done, done & (step > LARGEST_LAST_STEP)


def _predictor(features: list[str], beta: np.ndarray) -> Column:
    eta = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], features):
        eta = eta + F.lit(float(b)) * F.col(c).cast("double")
    return eta


def _pass(data: DataFrame, label: str, features: list[str], beta: np.ndarray | None,
          before: np.ndarray | None = None) -> _PassSums:
    """The sums at ``beta``; with ``before`` also the deviances of shorter steps from there."""
    k = len(features) + 1
    # Each value is worked out once a row, in its own column, however many sums use it.
    rows = data.select(F.col(label).cast("double").alias("y"), F.lit(1.0).alias("x0"),
                       *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features, 1)],
                       *[_predictor(features, b).alias(name) for name, b in (("eta", beta), ("before", before)) if b is not None])
    y, eta, shorter = F.col("y"), F.col("eta"), []
    if beta is None:
        mu = (y + F.lit(0.5)) / F.lit(2.0)
        eta = F.log(mu) - F.log(F.lit(1.0) - mu)
        dev_row = F.lit(-2.0) * (y * F.log(mu) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - mu))
        w = mu * (F.lit(1.0) - mu)
    else:
        mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        dev_row = F.lit(-2.0) * log_likelihood(y, eta)
        w = binomial_weight(eta)
        if before is not None:
            shorter = shorter_deviances(y, eta, F.col("before"))
    # w z = w eta + (y - mu): the working response times its weight, with no
    # division by a weight that underflows in the tails.
    rows = rows.select("y", *[f"x{i}" for i in range(k)], w.alias("w"), (w * eta + (y - mu)).alias("wz"), dev_row.alias("dev"),
                       *[d.alias(f"d_{i}") for i, d in enumerate(shorter)])
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"), F.sum("dev").alias("dev")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col("w") * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"a_{i}_{j}"))
        aggs.append(F.sum(F.col("wz") * F.col(f"x{i}")).alias(f"b_{i}"))
    aggs += [F.sum(f"d_{i}").alias(f"d_{i}") for i in range(len(shorter))]
    row = rows.agg(*aggs).first()
    xtwx = np.zeros((k, k))
    xtwz = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtwx[i, j] = xtwx[j, i] = row[f"a_{i}_{j}"] or 0.0
        xtwz[i] = row[f"b_{i}"] or 0.0
    return _PassSums(int(row["n"]), int(row["pos"] or 0), xtwx, xtwz, float(row["dev"] or 0.0),
                     [row[f"d_{i}"] for i in range(len(shorter))])


def _solve(sums: _PassSums, features: list[str]) -> np.ndarray:
    scale = np.sqrt(np.clip(np.diag(sums.xtwx), 1e-300, None))
    scaled = sums.xtwx / np.outer(scale, scale)
    if not np.all(np.isfinite(scaled)) or np.linalg.cond(scaled) > 1e12:
        raise FitError(f"predictors {features} are collinear (or constant); no unique fit")
    return np.linalg.solve(sums.xtwx, sums.xtwz)


def model_rows(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """The rows a fit uses: label and features all non-NULL."""
    return df.select(label, *features).dropna(subset=[label, *features])


def _start(data: DataFrame, label: str, features: list[str]) -> tuple[_PassSums, np.ndarray]:
    start = _pass(data, label, features, None)
    if start.n == 0:
        raise FitError("no complete rows to fit")
    if start.positives == 0 or start.positives == start.n:
        raise FitError(f"{label} has a single class over the {start.n} rows; cannot fit")
    return start, _solve(start, features)


def irls(df: DataFrame, label: str, features: list[str], max_iter: int = 25,
         tol: float = 1e-8) -> tuple[list[IterationRecord], _PassSums, int]:
    """Run the plain iterations; returns the trace, the sums at the last coefficients, and n.

    Raises :class:`FitError` for an empty table, a single class or collinear
    predictors. Non-convergence is reported in the trace, not raised. Steps that
    run off to where no next step exists end the trace there.
    """
    data = model_rows(df, label, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start, beta = _start(data, label, features)
        before = start.deviance
        trace: list[IterationRecord] = []
        for it in range(1, max_iter + 1):
            sums = _pass(data, label, features, beta)
            dev = sums.deviance
            done = abs(dev - before) / (abs(dev) + 0.1) < tol
            trace.append(IterationRecord(it, dev, beta.copy(), done))
            if done:
                break
            before = dev
            try:
                beta = _solve(sums, features)
            except FitError:
                break
        return trace, sums, start.n
    finally:
        data.unpersist()


def fit_logistic(df: DataFrame, label: str, features: list[str], max_iter: int = MAX_TRIES,
                 tol: float = 1e-8) -> LogisticFit:
    """Unpenalized logistic regression with intercept of ``label`` on ``features``.

    Rows with a NULL label or feature are left out. Raises :class:`FitError`
    for a single class, collinear predictors, separable classes, or no
    convergence within ``max_iter`` iterations.
    """
    data = model_rows(df, label, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start, beta = _start(data, label, features)
        # The first step starts from no effect at all, whose deviance is known.
        best, least = np.zeros(len(beta)), 2 * math.log(2) * start.n
        trace: list[IterationRecord] = []
        for it in range(1, max_iter + 1):
            sums = _pass(data, label, features, beta, best)
            dev = sums.deviance
            trace.append(IterationRecord(it, dev, beta.copy()))
            share = step_share(np.array([dev]), least, np.array([sums.shorter]), tol)[0]
            if share < 1:
                beta = best + share * (beta - best)
                continue
            following = _solve(sums, features)
            done, endless = settled(best[None], beta[None], following[None], (sums.xtwz - sums.xtwx @ beta)[None], dev, least, tol)
            if endless[0]:
                raise FitError(f"predictors {features} separate the classes; no finite fit")
            if done[0]:
                trace[-1].converged = True
                break
            best, least, beta = beta, dev, following
        else:
            raise FitError(f"no convergence after {max_iter} iterations")
    finally:
        data.unpersist()
    std = np.sqrt(np.diag(np.linalg.inv(sums.xtwx)))
    ybar = sums.positives / sums.n
    null_dev = -2.0 * (sums.positives * math.log(ybar) + (sums.n - sums.positives) * math.log(1 - ybar))
    return LogisticFit(features=list(features), coefficients=beta, std_errors=std,
                       deviance=dev, null_deviance=null_dev, n=start.n,
                       iterations=it, converged=True, trace=trace)


def weighted_information(df: DataFrame, eta, design: list) -> np.ndarray:
    """``X'WX`` with ``w = p(1 - p)`` at the given linear predictor, as one aggregate."""
    w = binomial_weight(eta)
    k = len(design)
    aggs = [F.sum(w * design[i] * design[j]).alias(f"a_{i}_{j}") for i in range(k) for j in range(i, k)]
    row = df.agg(*aggs).first()
    out = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            out[i, j] = out[j, i] = row[f"a_{i}_{j}"] or 0.0
    return out

