"""Scoring with a stored logistic model, as Column expressions.

A model is ``intercept`` plus ``terms``: each term names a raw measure and
carries the training ``mean`` and ``sd`` used to standardize it and the
``coefficient`` of the standardized value. The linear predictor is

    eta = intercept + sum(coefficient * (x - mean) / sd)

and the probability ``1 / (1 + exp(-eta))``. A used measure that is NULL, or a
term naming a column the table lacks, makes the score NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrisk.sources.schemas import MEASURES


@dataclass(frozen=True)
class Term:
    feature: str
    mean: float
    sd: float
    coefficient: float


@dataclass(frozen=True)
class Model:
    """One registry row held on the driver: a handful of numbers, never data."""
    id: int | None
    intercept: float
    terms: tuple[Term, ...] = field(default_factory=tuple)
    name: str | None = None

    @staticmethod
    def from_row(row) -> "Model":
        terms = tuple(Term(t["feature"], t["mean"], t["sd"], t["coefficient"])
                      for t in (row["terms"] or []))
        return Model(id=row["id"], intercept=row["intercept"], terms=terms, name=row["name"])


def standardized(df: DataFrame, term: Term, measures=MEASURES) -> Column:
    """``(x - mean) / sd`` for a term; NULL when the term names no measure of the table.

    Only names in ``measures`` count, so a term naming some other column (an
    id, a timestamp) scores NULL instead of silently using it.
    """
    if term.feature not in measures or term.feature not in df.columns:
        return F.lit(None).cast("double")
    x = F.col(term.feature).cast("double")
    return F.try_divide(x - F.lit(term.mean), F.lit(term.sd))


def linear_predictor(df: DataFrame, model: Model, measures=MEASURES) -> Column:
    """The model's eta for each row of ``df``, folded into one expression."""
    eta = F.lit(float(model.intercept)).cast("double")
    for term in model.terms:
        eta = eta + F.lit(float(term.coefficient)) * standardized(df, term, measures)
    return eta


def logistic(eta: Column) -> Column:
    """``1 / (1 + exp(-eta))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def probability(df: DataFrame, model: Model, measures=MEASURES) -> Column:
    return logistic(linear_predictor(df, model, measures))


def softplus(x: Column) -> Column:
    """``ln(1 + e^x)`` without overflow for large ``x``."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def binomial_weight(eta: Column) -> Column:
    """``p (1 - p)`` computed from eta as ``exp(-|eta| - 2 ln(1 + e^-|eta|))``, never 0/0."""
    a = F.abs(eta)
    return F.exp(-a - F.lit(2.0) * F.log1p(F.exp(-a)))


def pearson_residual(y: Column, eta: Column) -> Column:
    """``(y - p) / sqrt(p (1 - p))`` without division: ``e^(-eta/2)`` for y = 1, ``-e^(eta/2)`` for y = 0."""
    half = eta / F.lit(2.0)
    return F.when(y == 1, F.exp(-half)).otherwise(-F.exp(half))


def log_likelihood(y: Column, eta: Column) -> Column:
    """``y ln p + (1 - y) ln(1 - p)`` for p = logistic(eta), stable in the tails."""
    return -(y * softplus(-eta) + (F.lit(1) - y) * softplus(eta))


def sql_function_text(model: Model, name: str = "fire_probability",
                      measures: tuple[str, ...] | None = None) -> str:
    """``CREATE TEMPORARY FUNCTION`` text scoring the model from named measure arguments.

    The function takes every measure in ``measures`` (default: the model's
    own features) as a DOUBLE argument, so SQL users can call it with named
    arguments, e.g. ``fire_probability(rh_min => r.rh_min, ...)``.
    """
    args = list(measures) if measures is not None else sorted({t.feature for t in model.terms})
    eta = repr(float(model.intercept))
    for t in model.terms:
        x = t.feature if t.feature in args else "CAST(NULL AS DOUBLE)"
        eta += f" + ({float(t.coefficient)!r}) * try_divide({x} - ({float(t.mean)!r}), {float(t.sd)!r})"
    params = ", ".join(f"{a} DOUBLE" for a in args)
    return (f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS DOUBLE "
            f"RETURN 1.0D / (1.0D + exp(-({eta})))")


def register_sql_function(spark, model: Model, name: str = "fire_probability",
                          measures: tuple[str, ...] | None = None) -> None:
    """Register the model as a temporary SQL function of the session."""
    spark.sql(sql_function_text(model, name, measures))


def register_record_function(spark, name: str = "fire_probability", measures=MEASURES) -> None:
    """Register a temporary SQL function of a model and a whole weather row.

    ``SELECT fire_probability(struct(m.intercept, m.terms), to_variant_object(struct(w.*)))``
    scores row ``w`` with registry row ``m``. Measures are found in the record by
    name, so it may hold other fields, in any order. A missing or NULL measure, or
    a term that names none of ``measures``, gives NULL.
    """
    known = ", ".join(f"'{m}'" for m in measures)
    value = f"CASE WHEN t.feature IN ({known}) THEN try_variant_get(weather, '$.' || t.feature, 'double') END"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            model STRUCT<intercept: DOUBLE, terms: ARRAY<STRUCT<feature: STRING, mean: DOUBLE, sd: DOUBLE, coefficient: DOUBLE>>>,
            weather VARIANT) RETURNS DOUBLE
        RETURN 1D / (1D + exp(-(model.intercept + aggregate(coalesce(model.terms, array()), 0D,
            (eta, t) -> eta + t.coefficient * try_divide({value} - t.mean, t.sd)))))""")
