"""Separate logistic fits for any number of groups, all in the same passes.

Each pass sums every group's normal equations where its rows are; the small
systems are then solved in batches on the executors, and the new coefficients
meet the rows by a join. Neither the number of groups nor their sizes are bounded
by the driver or by one task. A row may belong to several groups: pass it once
for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrisk.functions.scoring import binomial_weight, log_likelihood
from eventrisk.operators.glm import MAX_TRIES, SHORTER_STEPS, settled, shorter_deviances, step_share

BROADCAST_GROUPS = 100_000   # coefficient rows sent to every executor; more are joined by a shuffle
LARGEST_CONDITION = 1e12     # of the scaled normal equations; beyond it predictors are collinear


def _normal_equations(data: DataFrame, group: str, label: str, features: list[str], current: DataFrame | None) -> DataFrame:
    """Per group the rows, positives, deviance and the upper half of X'WX and X'Wz, at the current coefficients."""
    y = F.col(label).cast("double")
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    shorter = []
    if current is None:
        mu = (y + 0.5) / 2
        eta = F.log(mu / (1 - mu))
        weight, deviance = mu * (1 - mu), -2 * (y * F.log(mu) + (1 - y) * F.log(1 - mu))
    else:
        data = data.join(current.select(group, *_names(len(xs))), group)
        eta, before = (sum((F.col(f"_{c}{j}") * x for j, x in enumerate(xs)), F.lit(0.0)) for c in "ba")
        shorter = shorter_deviances(y, eta, before)
        mu = 1 / (1 + F.exp(-eta))
        weight, deviance = binomial_weight(eta), -2 * log_likelihood(y, eta)
    k = len(xs)
    rows = data.select(group, y.alias("_y"), deviance.alias("_dev"), weight.alias("_w"), (weight * eta + (y - mu)).alias("_z"),
                       *[x.alias(f"_x{i}") for i, x in enumerate(xs)], *[d.alias(f"_d{i}") for i, d in enumerate(shorter)])
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("positives"), F.sum("_dev").alias("deviance"),
        *[F.sum(F.col("_w") * F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"a{i}_{j}") for i in range(k) for j in range(i, k)],
        *[F.sum(F.col("_z") * F.col(f"_x{i}")).alias(f"z{i}") for i in range(k)],
        *[F.sum(f"_d{i}").alias(f"d{i}") for i in range(len(shorter))])


def _names(k: int) -> list[str]:
    return [f"_{kind}{j}" for kind in "ba" for j in range(k)]


def _solver(group: str, k: int, first: bool, last: bool, tol: float, start: list[float] | None):
    """A function that solves a batch of groups' equations and says which fits are done, and why.

    ``_b`` are the coefficients just tried, ``_a`` the best before them. Where a
    shorter step fits better, the next try takes that; so a few extreme rows cannot
    throw a fit off that has a solution. ``start`` are the coefficients tried first.
    """
    upper = np.triu_indices(k)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch[name].to_numpy(zero_copy_only=False).astype(float)
            m = len(batch)
            a = np.zeros((m, k, k))
            a[:, upper[0], upper[1]] = a[:, upper[1], upper[0]] = np.stack([column(f"a{i}_{j}") for i, j in zip(*upper)], 1)
            z = np.stack([column(f"z{i}") for i in range(k)], 1)
            scale = np.sqrt(np.clip(np.einsum("mii->mi", a), 1e-300, None))
            scaled = a / (scale[:, :, None] * scale[:, None, :])
            sound = np.isfinite(scaled).all((1, 2)) & np.isfinite(z).all(1)
            sound[sound] = np.linalg.cond(scaled[sound]) <= LARGEST_CONDITION
            scaled[~sound] = np.eye(k)
            inverse = np.linalg.inv(scaled) / (scale[:, :, None] * scale[:, None, :])
            following = np.einsum("mij,mj->mi", inverse, z)
            n, positives, deviance = column("n"), column("positives"), column("deviance")
            if first:
                shown = best = np.zeros((m, k))
                least = 2 * np.log(2) * n  # the deviance without any effect
                status = np.where((positives == 0) | (positives == n), "single class", np.where(sound, None, "collinear"))
                if start is not None:
                    following = np.tile(np.array(start, float), (m, 1))
            else:
                shown = np.stack([column(f"_b{j}") for j in range(k)], 1)
                before, least = np.stack([column(f"_a{j}") for j in range(k)], 1), column("_deviance")
                share = step_share(deviance, least, np.stack([column(f"d{i}") for i in range(len(SHORTER_STEPS))], 1), tol)
                done, endless = settled(before, shown, following, z - np.einsum("mij,mj->mi", a, shown), deviance, least, tol)
                going = "no convergence" if last else None
                status = np.where(share < 1, going, np.where(~sound, "collinear", np.where(
                    endless, "separable", np.where(done, "converged", going))))
                back = share < 1
                following = np.where(back[:, None], before + share[:, None] * (shown - before), following)
                best, least = np.where(back[:, None], before, shown), np.where(back, least, deviance)
            fitted = [s == "converged" for s in status]
            errors = np.sqrt(np.clip(np.einsum("mii->mi", inverse), 0, None))
            rows = lambda values: pa.array([v.tolist() if f else None for v, f in zip(values, fitted)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch["n"], pa.array(status.tolist(), pa.string()), rows(shown), rows(errors), pa.array(least),
                 *[pa.array(b) for b in following.T], *[pa.array(a) for a in best.T]],
                [group, "n", "status", "coefficients", "std_errors", "deviance", *_names(k)])

    return solve


def fit_groups(df: DataFrame, group: str, label: str, features: list[str], max_iter: int = MAX_TRIES, tol: float = 1e-8,
               broadcast_groups: int = BROADCAST_GROUPS, start: list[float] | None = None) -> DataFrame:
    """A logistic fit with intercept for each value of ``group``.

    One row per group: ``n`` complete rows, ``status``, ``coefficients``
    (intercept first), ``std_errors``, ``deviance`` and ``iterations``. Rows with
    a NULL group, label or feature are left out. Every pass reads ``df`` anew, so
    pass a stored table. A group without a unique finite
    estimate says so in ``status`` (``single class``, ``collinear``,
    ``separable``, ``no convergence``) and has no coefficients; the others go on.
    Groups that are much alike need fewer passes from a ``start`` near all of them,
    such as the coefficients of one fit on their common rows.
    """
    data = df.select(group, label, *features).dropna()
    k = len(features) + 1
    kind = df.schema[group].dataType.simpleString()
    schema = (f"`{group}` {kind}, n long, status string, coefficients array<double>, std_errors array<double>, deviance double, "
              + ", ".join(f"{c} double" for c in _names(k)))
    current, done = None, []
    for iteration in range(max_iter + 1):
        sums = _normal_equations(data, group, label, features, current)
        if current is not None:
            sums = sums.join(current, group)
        solved = sums.mapInArrow(_solver(group, k, iteration == 0, iteration == max_iter, tol, start), schema).checkpoint()
        done.append(solved.filter(F.col("status").isNotNull()).select(
            group, "n", "status", "coefficients", "std_errors", F.when(F.col("status") == "converged", F.col("deviance")).alias("deviance"),
            F.lit(iteration).alias("iterations")))
        current = solved.filter(F.col("status").isNull()).select(group, F.col("deviance").alias("_deviance"), *_names(k))
        waiting = current.count()
        if not waiting:
            break
        if waiting <= broadcast_groups:
            current = F.broadcast(current)
    fits = done[0]
    for part in done[1:]:
        fits = fits.unionByName(part)
    return fits

