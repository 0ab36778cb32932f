"""Jobs that hold the fire models against data they were not fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.functions.scoring import logistic, register_record_function
from eventrisk.operators import features as feat
from eventrisk.operators import glm
from eventrisk.operators.evaluation import binary_metrics
from eventrisk.operators.grouped_fit import fit_groups
from eventrisk.operators.ranking import running_sums
from eventrisk.operators.relational import epoch_micros
from eventrisk.plans.sql_text import CURRENT_WEATHER_CTE, probability_of
from eventrisk.plans.workflow import MODEL_FEATURES, RAW_NAMES, FireWorkflow
from eventrisk.sources.loading import read_input
from eventrisk.sources.schemas import MEASURES

MODELS_PER_BLOCK = 64

FORECAST_RANGE_SQL = """
SELECT forecast_id, any_value(station_id) AS station_id, any_value(valid_date) AS valid_date,
       count(p) AS scored_models, min(p) AS lowest, max(p) AS highest
FROM (SELECT f.forecast_id, f.station_id, f.valid_date, fire_probability(m, to_variant_object(struct(f.*))) AS p
      FROM {forecasts} f JOIN {blocks} b LATERAL VIEW explode(b.models) AS m)
GROUP BY forecast_id
"""

# What two of the jobs return, stated in SQL over the input tables.
MODEL_RANGE_SQL = (
    "SELECT forecast_id, any_value(station_id) AS station_id, any_value(valid_date) AS valid_date, count(p) AS scored_models, "
    f"min(p) AS lowest, max(p) AS highest FROM (SELECT f.*, {probability_of('m', 'f')} AS p "
    "FROM (SELECT DISTINCT * FROM weather_forecasts) f, fire_models m) GROUP BY forecast_id")

# Adding 0 makes -0.0 and 0.0 the same text, as they are equal.
_VALUES = f"CAST(row(station_id, date_time, {', '.join(f'{m} + 0' for m in MEASURES)}) AS VARCHAR)"
STALENESS_SQL = (
    f"WITH {CURRENT_WEATHER_CTE}, today AS (SELECT DISTINCT {_VALUES} AS v FROM current_weather), "
    f"past AS (SELECT DISTINCT model_id, {_VALUES} AS v FROM (SELECT m.id AS model_id, w.*, row_number() OVER "
    "(PARTITION BY m.id, w.id ORDER BY w.loaded_at DESC) AS rn FROM fire_models m JOIN weather_obs w "
    "ON w.loaded_at <= m.created_at) WHERE rn = 1), "
    "counts AS (SELECT model_id, count(*) AS n, count(t.v) AS kept FROM past LEFT JOIN today t ON past.v = t.v GROUP BY model_id) "
    "SELECT m.id AS model_id, m.created_at, coalesce(n, 0) + 0 * epoch(created_at)::BIGINT AS readings_then, "
    "(SELECT count(*) FROM today) - coalesce(kept, 0) + 0 * epoch(created_at)::BIGINT AS added, "
    "coalesce(n - kept, 0) + 0 * epoch(created_at)::BIGINT AS removed FROM fire_models m LEFT JOIN counts ON model_id = m.id")


def validate_by_fold(rows: DataFrame, fold: str, label: str, features: list[str]) -> DataFrame:
    """For each value of ``fold`` how well a fit on all other rows predicts its own.

    One row per fold: ``train_rows`` used in the fit, ``scored`` test rows,
    ``log_loss`` and ``auc``, which are NULL without a fit or test rows. All fits
    share their passes: a row counts for every fold but its own. Folds must be
    few, as each row is copied for each. They start from one fit on all rows, which
    copies none and lies near each of theirs.

    Features are standardized once for all folds. A fold's own moments would give
    the same probabilities, as the fit follows any change of scale.
    """
    folds = [r[0] for r in rows.select(fold).distinct().collect()]
    moments = feat.column_moments(rows, features)
    # A constant column stays constant, so its fits report that they are collinear.
    scaled = rows.select(fold, F.col(label).alias("_y"), *[
        feat.zscore(c, moments[c].mean or 0.0, moments[c].sd or 1.0).alias(c) for c in features])
    others = scaled.withColumn("_fold", F.explode(F.array(*[F.lit(f) for f in folds]))).filter(F.col("_fold") != F.col(fold))
    try:
        start = glm.fit_logistic(scaled, "_y", features).coefficients.tolist()
    except glm.FitError:  # some folds may still have a fit
        start = None
    fits = fit_groups(others, "_fold", "_y", features, start=start).withColumnRenamed("_fold", fold)
    b = F.col("coefficients")
    scores = scaled.dropna().join(F.broadcast(fits.select(fold, "coefficients")), fold, "left").select(
        fold, "_y", sum((b[j + 1] * F.col(c) for j, c in enumerate(features)), b[0]).alias("eta"))
    tested = binary_metrics(scores.withColumn("p", logistic(F.col("eta"))), "_y", "eta", "p", [fold]).select(fold, "log_loss", "auc")
    sizes = scores.groupBy(fold).agg(F.count(F.lit(1)).alias("scored"))
    return (rows.select(fold).distinct().join(fits.select(fold, F.col("n").alias("train_rows")), fold, "left")
            .join(sizes, fold, "left").join(tested, fold, "left")
            .select(fold, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("train_rows", "scored")], "log_loss", "auc"))


def cross_validate_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """How well the four-term fire model predicts a year it has not seen, for each year of the balanced set."""
    wf = FireWorkflow(spark, input_dir)
    measures = [RAW_NAMES[f] for f in MODEL_FEATURES]
    balanced = wf.train.unionByName(wf.holdout).select(F.year("date_time").alias("year"), "hasfire", *measures)
    return validate_by_fold(wf.store.save(balanced, "work.balanced_rows"), "year", "hasfire", measures)


def forecast_model_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each forecast the lowest and highest fire probability among all registered models.

    Registers the SQL function ``fire_probability(model, weather)`` and calls it with
    whole rows. Models are read from the registry in blocks, each an array.
    """
    register_record_function(spark)
    numbered = read_input(spark, input_dir, "fire_models").select(
        F.floor(F.col("id") / MODELS_PER_BLOCK).alias("block"), F.struct("intercept", "terms").alias("model"))
    blocks = numbered.groupBy("block").agg(F.collect_list("model").alias("models"))
    forecasts = read_input(spark, input_dir, "weather_forecasts").dropDuplicates(["forecast_id"])
    if blocks.isEmpty():
        return forecasts.select("forecast_id", "station_id", "valid_date", F.lit(0).cast("bigint").alias("scored_models"),
                                *[F.lit(None).cast("double").alias(c) for c in ("lowest", "highest")])
    return spark.sql(FORECAST_RANGE_SQL, forecasts=forecasts, blocks=blocks)


def state_changes(versions: DataFrame, moments: DataFrame, key: str, loaded: str, values: list[str]) -> DataFrame:
    """How the set of current ``values`` differed from today's at each of the ``moments``.

    ``versions`` holds every version of each ``key``, valid from ``loaded`` until
    its next version. ``moments`` has ``at``; each gets the size of the set then
    (``then``), and how many combinations were ``added`` and ``removed`` since. All
    moments are answered from one pass over the versions: the times at which a
    combination appears or disappears, summed up in order of time.
    """
    micros = epoch_micros(loaded)
    newer = Window.partitionBy(key).orderBy("_from")
    spans = (versions.withColumn("_from", micros).dropDuplicates([key, "_from"])
             .withColumn("_to", F.lead("_from").over(newer)))
    # +1 where some key takes on the combination, -1 where one gives it up.
    steps = spans.select(*values, F.inline(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("_to").alias("at"), F.lit(-1).alias("step"))))).filter(F.col("at").isNotNull())
    steps = steps.groupBy(*values, "at").agg(F.sum("step").alias("step"))
    of_values = Window.partitionBy(*values)
    held = F.sum("step").over(of_values.orderBy("at"))
    changes = steps.select("at", "step", held.alias("held"), (F.sum("step").over(of_values) > 0).alias("now")).select(
        "at", "now", ((F.col("held") > 0).cast("long") - (F.col("held") - F.col("step") > 0).cast("long")).alias("change"))
    per_time = changes.filter(F.col("change") != 0).groupBy("at").agg(
        F.sum("change").alias("size"), F.sum(F.when(F.col("now"), F.col("change")).otherwise(0)).alias("kept")).checkpoint()
    today = per_time.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    asked = moments.select(epoch_micros("at").alias("at")).filter(F.col("at").isNotNull()).distinct()
    # A moment sees all changes up to and including its own time.
    line = per_time.withColumn("asked", F.lit(0)).unionByName(asked.select(
        "at", F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("kept"), F.lit(1).alias("asked")))
    summed = running_sums(line, [F.col("at"), F.col("asked")], ["size", "kept"]).filter(F.col("asked") == 1).select(
        F.col("at").alias("_at"), F.col("size_before").alias("then"), (F.lit(today) - F.col("kept_before")).alias("added"),
        (F.col("size_before") - F.col("kept_before")).alias("removed"))
    return moments.join(summed, epoch_micros("at") == F.col("_at"), "left").drop("_at")


def model_data_staleness(spark: SparkSession, input_dir: str) -> DataFrame:
    """How far the weather has changed since each model was fitted, to decide when to refit.

    Combinations of station, time and measures are compared, so readings sent
    again or under a new id change nothing.
    """
    models = read_input(spark, input_dir, "fire_models").select(F.col("id").alias("model_id"), F.col("created_at").alias("at"))
    changed = state_changes(read_input(spark, input_dir, "weather_obs"), models, "id", "loaded_at", ["station_id", "date_time", *MEASURES])
    return changed.select("model_id", F.col("at").alias("created_at"), *[
        F.col(c).cast("bigint").alias(name) for c, name in (("then", "readings_then"), ("added", "added"), ("removed", "removed"))])
