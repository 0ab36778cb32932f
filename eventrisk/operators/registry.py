"""The model registry: one row per fitted model, appended, never rewritten.

Row layout: ``id bigint, name string, intercept double,
terms array<struct<feature, mean, sd, coefficient>>, created_at timestamp_ntz``.
Each term keeps the training moments of its measure, so raw weather can be
scored later without the training data.

Ids are ``max(id) + 1`` at append time, which is safe for one writer at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.functions.scoring import Model, probability
from eventrisk.operators.features import Moments
from eventrisk.operators.glm import LogisticFit
from eventrisk.sources.schemas import FIRE_MODELS
from eventrisk.sources.store import TableStore

REGISTRY_TABLE = "final.logistic_models"


def newest_first(models: DataFrame) -> DataFrame:
    """Models ordered newest first: greatest ``created_at`` (NULL counts as newest), then id."""
    return models.orderBy(F.col("created_at").desc_nulls_first(), F.col("id").desc())


def latest_model(models: DataFrame) -> DataFrame:
    """The newest model row, whatever its name; no row for an empty registry."""
    return newest_first(models).limit(1)


def fetch_latest(models: DataFrame) -> Model | None:
    """The newest model as driver-side numbers (one row), or None."""
    row = latest_model(models).first()
    return Model.from_row(row) if row is not None else None


def fetch_model(models: DataFrame, model_id: int) -> Model:
    rows = models.filter(F.col("id") == F.lit(model_id)).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"registry has {len(rows)} models with id {model_id}")
    return Model.from_row(rows[0])


def each_model(models: DataFrame) -> Iterator[Model]:
    """Every registered model, one after the other; the driver holds one partition of the registry at a time."""
    for row in models.toLocalIterator():
        yield Model.from_row(row)


def fit_to_row(spark: SparkSession, fit: LogisticFit, moments: dict[str, Moments], model_id: int,
               name: str, created_at: dt.datetime, raw_names: dict[str, str]) -> DataFrame:
    """One registry row for a fit on standardized features.

    ``raw_names`` maps each fitted column (``cs_rh_min``) to its raw measure
    (``rh_min``), whose training moments are stored in the term.
    """
    terms = []
    for feature, coef in zip(fit.features, fit.coefficients[1:]):
        raw = raw_names[feature]
        terms.append((raw, float(moments[raw].mean), float(moments[raw].sd), float(coef)))
    return spark.createDataFrame([(int(model_id), name, float(fit.coefficients[0]), terms, created_at)],
                                 FIRE_MODELS)


def ensure_registry(store: TableStore, seed_models: DataFrame | None = None,
                    name: str = REGISTRY_TABLE) -> DataFrame:
    """The registry table in ``store``, created from ``seed_models`` when missing."""
    if not store.exists(name):
        seed = seed_models if seed_models is not None else store.spark.createDataFrame([], FIRE_MODELS)
        store.save(seed.select(*FIRE_MODELS.fieldNames()), name)
    return store.read(name)


def register_fit(store: TableStore, fit: LogisticFit, moments: dict[str, Moments], name: str,
                 raw_names: dict[str, str], created_at: dt.datetime | None = None,
                 table: str = REGISTRY_TABLE) -> DataFrame:
    """Append a fit as the newest registry row and return that row."""
    registry = store.read(table)
    top = registry.agg(F.max("id").alias("m")).first()["m"]
    model_id = (top or 0) + 1
    when = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = fit_to_row(store.spark, fit, moments, model_id, name, when, raw_names)
    store.append(row, table)
    return store.read(table).filter(F.col("id") == F.lit(model_id))


def coefficient_table(models: DataFrame) -> DataFrame:
    """Long form: an intercept row (position 0) plus one row per stored term."""
    intercepts = models.select(
        F.col("id").alias("model_id"), "name", "created_at", F.lit(0).alias("position"),
        F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("sd"))
    terms = models.select(F.col("id").alias("model_id"), "name", "created_at",
                          F.posexplode("terms").alias("pos", "t")).select(
        "model_id", "name", "created_at", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("t.feature").alias("term"), F.col("t.coefficient").alias("coefficient"),
        F.col("t.mean").alias("mean"), F.col("t.sd").alias("sd"))
    return intercepts.unionByName(terms)


def coefficient_wide(models: DataFrame, measures: list[str]) -> DataFrame:
    """Wide form: one row per model with a ``coef_<measure>`` column per measure.

    Each value is looked up in the model's own terms array, so no shuffle is
    needed; a measure the model lacks gives NULL, and other terms are ignored.
    """
    def coef(m: str):
        hit = F.filter(F.col("terms"), lambda t: t["feature"] == F.lit(m))
        return F.when(F.size(hit) > 0, hit[0]["coefficient"]).cast("double").alias(f"coef_{m}")
    return models.select(F.col("id").alias("model_id"), "name", "created_at", "intercept",
                         *[coef(m) for m in measures])


def predict_latest(df: DataFrame, models: DataFrame, keep: list[str],
                   name: str = "fire_probability") -> DataFrame:
    """Score ``df`` with the newest registry model: ``keep`` columns, ``model_id`` and ``name``.

    The newest row is fetched once (one row) and folded into the projection as
    constants, so the scored table is neither shuffled nor joined.
    """
    model = fetch_latest(models)
    if model is None:
        raise LookupError("the model registry is empty")
    return df.select(*keep, F.lit(model.id).cast("bigint").alias("model_id"),
                     probability(df, model).alias(name))
