"""Model diagnostics as tables: the numbers behind the standard GLM plots.

With linear predictor eta, probability p, label y, design row x = (1, z_1, ...)
and k coefficients:

    w = p(1 - p)            pearson = (y - p) / sqrt(w)
    deviance = sign(y - p) sqrt(-2 [y ln p + (1 - y) ln(1 - p)])
    h = w x'(X'WX)^-1 x     standardized = residual / sqrt(1 - h)
    cook = pearson^2 h / (k (1 - h)^2)

(McCullagh and Nelder, *Generalized Linear Models*, 1989; Pregibon, "Logistic
Regression Diagnostics", 1981.) X'WX is one aggregate; its k x k inverse is
folded into a Column expression, so every per-row value stays in generated code.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrisk.functions.normal import normal_quantile, normal_quantile_py
from eventrisk.functions.scoring import (Model, binomial_weight, linear_predictor, log_likelihood,
                                        pearson_residual, standardized)
from eventrisk.operators.glm import FitError, weighted_information
from eventrisk.operators.ranking import global_rank
from eventrisk.sources.schemas import MEASURES
from eventrisk.sources.store import TableStore


def residuals(df: DataFrame, model: Model, y: str = "hasfire", key: str = "id",
              measures=MEASURES) -> DataFrame:
    """``key, y, eta, p, pearson, deviance_residual`` for rows with every model feature."""
    eta = linear_predictor(df, model, measures)
    scored = df.select(F.col(key), F.col(y).cast("int").alias("y"), eta.alias("eta"),
                       *[standardized(df, t, measures).alias(f"_z{i}") for i, t in enumerate(model.terms)])
    scored = scored.filter(F.col("eta").isNotNull())
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("eta")))
    yd = F.col("y").cast("double")
    out = scored.withColumn("p", p)
    out = out.withColumn("pearson", pearson_residual(F.col("y"), F.col("eta")))
    out = out.withColumn("deviance_residual", F.signum(yd - F.col("p"))
                         * F.sqrt(F.lit(-2.0) * log_likelihood(yd, F.col("eta"))))
    return out


def leverage(resid: DataFrame, model: Model) -> DataFrame:
    """Add ``leverage``, ``std_pearson``, ``std_deviance`` and ``cook`` to :func:`residuals` rows.

    Raises :class:`~eventrisk.operators.glm.FitError` when X'WX is singular.
    """
    k = len(model.terms) + 1
    design = [F.lit(1.0)] + [F.col(f"_z{i}") for i in range(len(model.terms))]
    info = weighted_information(resid, F.col("eta"), design)
    if not np.all(np.isfinite(info)) or np.linalg.matrix_rank(info) < k:
        raise FitError("X'WX is singular; leverages are undefined")
    inv = np.linalg.inv(info)
    quad = None
    for i in range(k):
        for j in range(i, k):
            coef = inv[i, j] * (1.0 if i == j else 2.0)
            term = F.lit(float(coef)) * design[i] * design[j]
            quad = term if quad is None else quad + term
    # h = w q with q = x'(X'WX)^-1 x; Cook's distance uses pearson^2 w = (y - p)^2,
    # which stays finite where pearson^2 overflows and w underflows.
    out = resid.withColumn("_q", quad).withColumn("leverage", binomial_weight(F.col("eta")) * F.col("_q"))
    one_minus = F.lit(1.0) - F.col("leverage")
    # A leverage of exactly 1 leaves the standardized values undefined (NULL).
    out = out.withColumn("std_pearson", F.try_divide(F.col("pearson"), F.sqrt(one_minus)))
    out = out.withColumn("std_deviance", F.try_divide(F.col("deviance_residual"), F.sqrt(one_minus)))
    gap = F.col("y").cast("double") - F.col("p")
    out = out.withColumn("cook", F.try_divide(gap * gap * F.col("_q"), F.lit(float(k)) * one_minus * one_minus))
    return out.drop("_q")


def residual_qq(lev: DataFrame, key: str = "id") -> DataFrame:
    """Ranked standardized deviance residuals against normal quantiles at (i - 0.5)/n."""
    base = lev.select(F.col(key), F.col("std_deviance").alias("residual"))
    n = base.count()
    ranked = global_rank(base, [F.col("residual"), F.col(key)], name="rank")
    return ranked.select(
        F.col("rank").cast("bigint"), F.col(key), "residual",
        normal_quantile((F.col("rank").cast("double") - F.lit(0.5)) / F.lit(float(max(n, 1))))
        .alias("theoretical"))


QQ_LEVELS = [round(i / 100, 2) for i in range(1, 100)]


def approx_residual_qq(lev: DataFrame, levels: list[float] = QQ_LEVELS,
                       accuracy: int = 100_000) -> DataFrame:
    """Percentiles of the standardized deviance residuals against exact normal quantiles.

    One streaming quantile summary (rank error about n/accuracy) instead of a sort.
    """
    q = lev.agg(F.percentile_approx("std_deviance", levels, accuracy).alias("q"))
    rows = F.array(*[F.struct(F.lit(float(lv)).alias("level"),
                              F.lit(float(normal_quantile_py(lv))).alias("theoretical"),
                              F.col("q")[i].cast("double").alias("residual"))
                     for i, lv in enumerate(levels)])
    return q.select(F.inline(rows))


def equal_width_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``v`` over [lo, hi]; the maximum goes in the last bin."""
    raw = F.floor(F.try_divide(F.lit(float(bins)) * (v - lo), hi - lo)) + F.lit(1)
    return (F.when(v.isNull(), F.lit(None))
            .when(hi == lo, F.lit(1))
            .otherwise(F.least(raw, F.lit(bins)))).cast("int")


def scale_location(lev: DataFrame, bins: int = 20) -> DataFrame:
    """Mean root absolute standardized residuals per equal-width bin of eta."""
    edges = lev.agg(F.min("eta").alias("lo"), F.max("eta").alias("hi")).first()
    lo, hi = edges["lo"], edges["hi"]
    if lo is None:
        return lev.sparkSession.createDataFrame(
            [], "bin int, eta_low double, eta_high double, rows bigint, "
                "mean_sqrt_std_deviance double, mean_sqrt_std_pearson double")
    width = (hi - lo) / bins
    b = equal_width_bin(F.col("eta"), F.lit(lo), F.lit(hi), bins)
    grouped = lev.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.sqrt(F.abs("std_deviance"))).alias("mean_sqrt_std_deviance"),
        F.avg(F.sqrt(F.abs("std_pearson"))).alias("mean_sqrt_std_pearson"))
    return grouped.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("eta_low"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("eta_high"),
        "rows", "mean_sqrt_std_deviance", "mean_sqrt_std_pearson")


def name_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """``col_a, col_b`` in place of ``pair``, the number of an unordered pair of ``cols`` in the given order."""
    names = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"))
                      for a, b in itertools.combinations(cols, 2)])
    return df.select(F.get(names, F.col("pair")).alias("_names"), "*").select(
        "_names.*", *[c for c in df.columns if c != "pair"])


def pair_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """``pair, a, b``: each row's values for every numbered pair of columns where both are non-NULL."""
    values = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b"))
                       for i, (a, b) in enumerate(itertools.combinations(cols, 2))])
    return df.select(F.inline(values)).filter(F.col("a").isNotNull() & F.col("b").isNotNull())


def scatter_bins(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """2-D bin counts for every unordered pair of columns (in the given order).

    Per-column ranges come from one aggregate; then each row emits one cell
    per pair, and a partial aggregate counts cells before the shuffle, so the
    shuffled data is bounded by pairs x bins^2 per task. Cells carry their
    pair's number; the names are added to the counts.
    """
    rng = df.agg(*[F.min(c).alias(f"{c}__lo") for c in cols],
                 *[F.max(c).alias(f"{c}__hi") for c in cols]).first()
    binned = df.select(*[equal_width_bin(F.col(c).cast("double"), F.lit(rng[f"{c}__lo"]).cast("double"),
                                         F.lit(rng[f"{c}__hi"]).cast("double"), bins).alias(c)
                         for c in cols])
    cells = pair_values(binned, cols).groupBy("pair", F.col("a").alias("bin_a"), F.col("b").alias("bin_b")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    return name_pairs(cells, cols)


def scatter_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair, over rows where both are non-NULL.

    Each row emits its values per pair, and one aggregate sums them up by pair: a
    few sums for each group run in compiled code, which hundreds side by side do
    not. NULL when fewer than two such rows or either column is constant on them.
    """
    # Spark's streaming (Welford-style) moments, so large offsets such as
    # epoch seconds do not cancel.
    moments = pair_values(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), cols).groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("a", "b").alias("covar"),
        F.var_pop("a").alias("var_a"), F.var_pop("b").alias("var_b"))
    r = F.try_divide(F.col("covar"), F.sqrt(F.col("var_a") * F.col("var_b")))
    ok = (F.col("n") >= 2) & (F.col("var_a") > 0) & (F.col("var_b") > 0)
    # Pairs without a common row have no moments, but are listed too.
    pairs = df.sparkSession.range(0, math.comb(len(cols), 2), 1, 1).select(F.col("id").cast("int").alias("pair"))
    return name_pairs(pairs.join(F.broadcast(moments), "pair", "left").select(
        "pair", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).cast("double").alias("corr")), cols)


DIAGNOSTICS_TABLE = "final.diagnostics"


def save_diagnostics(store: TableStore, rows: DataFrame, name: str,
                     run_date: dt.date | None = None, table: str = DIAGNOSTICS_TABLE) -> DataFrame:
    """Append ``rows`` as a new run (``run_id = max + 1``) of the diagnostics store.

    The store is partitioned by ``run_id``; an append writes only the new
    run's folder, so earlier runs are never rewritten. Returns the new run.
    """
    last = None
    if store.exists(table):
        last = store.read(table).agg(F.max("run_id").alias("m")).first()["m"]
    run_id = (last or 0) + 1
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    stamped = rows.select(F.lit(run_id).cast("bigint").alias("run_id"), F.lit(name).alias("name"),
                          F.lit(day).cast("date").alias("run_date"), *rows.columns)
    store.append(stamped, table, partition_by=["run_id"])
    stored = store.read(table).filter(F.col("run_id") == F.lit(run_id))
    return stored.select(F.col("run_id").cast("bigint"), "name", "run_date", *rows.columns)
