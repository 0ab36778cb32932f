"""Evaluation of probability scores against 0/1 labels.

Exact AUC is the Mann-Whitney statistic: the share of (positive, negative)
pairs where the positive scores higher, ties counting half. Rows are first
reduced to class counts per distinct score (a partial aggregate), then a
distributed running sum of negatives below each score gives every positive's
wins -- no pair is ever materialised and no single task sorts the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import batched

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrisk.functions.scoring import Model, linear_predictor, log_likelihood
from eventrisk.operators.ranking import running_sums
from eventrisk.sources.schemas import MEASURES

AUC_CUTS = 1000

METRICS_SCHEMA = ("model_id bigint, scored bigint, log_loss double, auc double, tp bigint, fp bigint, tn bigint, "
                  "fn bigint")


def _auc_from_counts(counts: DataFrame, score: str, groups: list[str]) -> DataFrame:
    summed = running_sums(counts, [F.col(score)], ["_neg"], groups=groups)
    wins = F.col("_pos") * (F.col("_neg_before") + F.lit(0.5) * F.col("_neg"))
    return summed.groupBy(*groups).agg(
        F.sum(wins).alias("_wins"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))


def binary_metrics(scored: DataFrame, y: str, eta: str, p: str, groups: list[str] | None = None,
                   threshold: float = 0.5) -> DataFrame:
    """Per group: ``scored``, ``log_loss``, exact ``auc`` and confusion counts.

    Rows with a NULL score do not count; a group that has only such rows has
    ``scored`` 0. ``auc`` is NULL unless both classes are present. A row is called positive when ``p >= threshold``.
    """
    shown = list(groups or [])
    if not shown:
        scored = scored.withColumn("_all", F.lit(0))
    groups = shown or ["_all"]
    known = F.col(p).isNotNull() & F.col(y).isNotNull()
    kept = scored.filter(known)
    yv = F.col(y).cast("double")
    called = F.col(p) >= F.lit(threshold)
    basic = scored.groupBy(*groups).agg(
        F.count_if(known).alias("scored"),
        (-F.avg(F.when(known, log_likelihood(yv, F.col(eta))))).alias("log_loss"),
        F.count(F.when(called & (F.col(y) == 1), 1)).alias("tp"),
        F.count(F.when(called & (F.col(y) == 0), 1)).alias("fp"),
        F.count(F.when(~called & (F.col(y) == 0), 1)).alias("tn"),
        F.count(F.when(~called & (F.col(y) == 1), 1)).alias("fn"),
    )
    counts = kept.groupBy(*groups, p).agg(
        F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col(y) == 0, 1).otherwise(0)).cast("long").alias("_neg"))
    auc = _auc_from_counts(counts, p, groups).select(
        *groups, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                        F.col("_wins") / (F.col("_p") * F.col("_n"))).alias("auc"))
    joined = basic.join(auc, groups, "left")
    return joined.select(*shown, F.col("scored").cast("bigint"), F.col("log_loss").cast("double"),
                         F.col("auc").cast("double"),
                         *[F.col(c).cast("bigint") for c in ("tp", "fp", "tn", "fn")])


def approx_auc(scored: DataFrame, y: str, p: str, cuts: int = AUC_CUTS) -> DataFrame:
    """Class counts and AUC from bins between quantiles of the scores.

    Each of the ``cuts`` quantiles is a bin of its own, so a score that many rows
    share is never mixed with others, and the bins between hold few rows however
    close together the scores lie. Only pairs inside such a bin count as ties by
    mistake: the error is at most 1 / ``cuts`` plus twice the sketch's rank error
    (1 / 10,000). Memory does not grow with the table.
    """
    kept = scored.filter(F.col(p).isNotNull() & F.col(y).isNotNull())
    found = kept.agg(F.percentile_approx(p, [i / cuts for i in range(cuts + 1)], 10_000)).first()[0] or []
    edges = {float(q) for q in found} | {float(np.nextafter(q, np.inf)) for q in found}
    bins = Bucketizer(splits=[-math.inf, *sorted(edges or {0.0}), math.inf], inputCol="_p", outputCol="_bin")
    counts = bins.transform(kept.select(F.col(y).alias("_y"), F.col(p).cast("double").alias("_p"))).groupBy("_bin").agg(
        F.count_if(F.col("_y") == 1).alias("_pos"), F.count_if(F.col("_y") == 0).alias("_neg"))
    # At most 2 * cuts + 3 rows, so one ordered window is bounded.
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    wins = F.col("_pos") * (F.col("_neg_before") + F.lit(0.5) * F.col("_neg"))
    return ranked.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for c, name in (
            (F.col("_pos") + F.col("_neg"), "scored"), ("_pos", "positives"), ("_neg", "negatives"))],
        F.sum(wins).alias("_wins"),
    ).select("scored", "positives", "negatives",
             F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                    F.col("_wins") / (F.col("positives") * F.col("negatives"))).cast("double").alias("auc"))


def evaluate_models(df: DataFrame, models: Iterable[Model], y: str = "hasfire",
                    measures=MEASURES, models_per_pass: int = 64) -> DataFrame:
    """Log loss, exact AUC and confusion counts of several models on the same rows.

    Each pass scores up to ``models_per_pass`` models: every row emits one
    (model, eta) per model through ``inline``, then one grouped evaluation
    runs per model. Chunking bounds how many rows one input row becomes, and any
    number of models can be given. Without models there are no rows.
    """
    out = None
    for chunk in batched(models, models_per_pass):
        per_model = F.array(*[F.struct(F.lit(m.id).cast("bigint").alias("model_id"),
                                       linear_predictor(df, m, measures).alias("eta")) for m in chunk])
        rows = df.select(F.col(y).alias("y"), F.inline(per_model))
        rows = rows.withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("eta"))))
        part = binary_metrics(rows, "y", "eta", "p", groups=["model_id"])
        if len(chunk) == models_per_pass:  # more may follow: keep the few result rows, not the plan
            part = part.checkpoint()
        out = part if out is None else out.unionByName(part)
    return df.sparkSession.createDataFrame([], METRICS_SCHEMA) if out is None else out


def calibration_bins(scored: DataFrame, y: str, p: str, bins: int = 10) -> DataFrame:
    """Observed rate against mean predicted probability in equal-width probability bins.

    Bin ``floor(bins * p) + 1`` (p = 1 goes in the last bin); rows with a NULL
    score are left out. One partial aggregate; bins without rows are absent.
    """
    kept = scored.filter(F.col(p).isNotNull() & F.col(y).isNotNull())
    b = F.least(F.floor(F.col(p) * F.lit(bins)) + F.lit(1), F.lit(bins)).cast("int")
    return kept.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.col(y).cast("long")).cast("bigint").alias("positives"),
        F.avg(F.col(p)).alias("mean_probability"),
        F.avg(F.col(y).cast("double")).alias("observed_rate"),
    ).select("bin", (F.col("bin") - 1) / F.lit(float(bins)), F.col("bin") / F.lit(float(bins)),
             "rows", "positives", "mean_probability", "observed_rate") \
     .toDF("bin", "p_low", "p_high", "rows", "positives", "mean_probability", "observed_rate")
