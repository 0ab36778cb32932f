"""Jobs that fit, register, score, evaluate and diagnose the fire model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.functions.scoring import Model, linear_predictor, probability, standardized
from eventrisk.operators import diagnostics, evaluation, glm, registry
from eventrisk.operators.grouped_fit import fit_groups
from eventrisk.operators.relational import earliest_row, epoch_micros
from eventrisk.plans.sql_text import CURRENT_WEATHER_CTE, NEWEST_MODEL_SUBQUERY, probability_of
from eventrisk.plans.workflow import ALL_FEATURES, MODEL_FEATURES, FireWorkflow
from eventrisk.sources.loading import read_input
from eventrisk.sources.schemas import MEASURES
from eventrisk.sources.store import TableStore

# What the jobs below return, stated in SQL over the input tables.
COEFFICIENT_TABLE_SQL = (
    "SELECT id AS model_id, name, created_at, 0 AS position, 'intercept' AS term, intercept AS coefficient, "
    "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS sd FROM fire_models UNION ALL "
    "SELECT id, name, created_at, CAST(pos AS INTEGER), t.feature, t.coefficient, t.mean, t.sd FROM "
    "(SELECT id, name, created_at, unnest(terms) AS t, generate_subscripts(terms, 1) AS pos FROM fire_models)")

COEFFICIENT_WIDE_SQL = (
    "SELECT id AS model_id, name, created_at, intercept, " + ", ".join(
        f"list_filter(terms, lambda t: t.feature = '{m}')[1].coefficient AS coef_{m}" for m in MEASURES)
    + " FROM fire_models")

FORECAST_SCORES_SQL = (
    f"SELECT f.forecast_id, f.station_id, f.valid_date, m.id AS model_id, {probability_of('m', 'f')} "
    f"AS fire_probability FROM weather_forecasts f, {NEWEST_MODEL_SUBQUERY} m")

MODEL_ONE_SCORES_SQL = (
    f"WITH {CURRENT_WEATHER_CTE} SELECT c.id, {probability_of('m', 'c')} AS fire_probability "
    "FROM current_weather c, (SELECT * FROM fire_models WHERE id = 1) m")

NEWEST_MODEL_WEATHER_SCORES_SQL = (
    f"WITH {CURRENT_WEATHER_CTE} SELECT c.id, c.station_id, c.date_time, m.id AS model_id, "
    f"{probability_of('m', 'c')} AS fire_probability FROM current_weather c, {NEWEST_MODEL_SUBQUERY} m")

STORED_MOMENT_ZSCORES_SQL = (
    f"WITH {CURRENT_WEATHER_CTE}, t AS (SELECT unnest(terms) AS t FROM {NEWEST_MODEL_SUBQUERY}) "
    "SELECT c.id, t.t.feature AS feature, (CASE t.t.feature "
    + " ".join(f"WHEN '{m}' THEN c.{m}" for m in MEASURES)
    + " ELSE NULL END - t.t.mean) / t.t.sd AS z FROM current_weather c, t")

DAILY_STATION_RISK_SQL = (
    f"WITH {CURRENT_WEATHER_CTE}, s AS (SELECT c.station_id, CAST(c.date_time AS DATE) AS day, "
    f"{probability_of('m', 'c')} AS p FROM current_weather c, {NEWEST_MODEL_SUBQUERY} m) "
    "SELECT station_id, day, count(*) AS readings, count(p) AS scored, avg(p) AS mean_probability, "
    "max(p) AS max_probability FROM s GROUP BY station_id, day")

FORECAST_RISK_BY_LEAD_SQL = (
    f"WITH {CURRENT_WEATHER_CTE}, m AS {NEWEST_MODEL_SUBQUERY}, "
    f"f AS (SELECT w.station_id, w.valid_date, w.lead_days, {probability_of('m', 'w')} AS pf "
    "FROM weather_forecasts w, m), "
    f"o AS (SELECT c.station_id, CAST(c.date_time AS DATE) AS day, {probability_of('m', 'c')} AS po "
    "FROM current_weather c, m) "
    "SELECT f.lead_days, count(*) AS pairs, count(f.pf - o.po) AS scored_pairs, avg(f.pf) AS mean_forecast_probability, "
    "avg(o.po) AS mean_observed_probability, avg(abs(f.pf - o.po)) AS mean_abs_gap "
    "FROM f JOIN o ON f.station_id = o.station_id AND f.valid_date = o.day GROUP BY f.lead_days")


class EmptyRegistryError(LookupError):
    """Raised when a job needs a model and the registry holds none."""


def registered_models(spark: SparkSession, input_dir: str, models: TableStore | None = None) -> DataFrame:
    """The registry kept in ``models``, started from the given models if new; without a store, the given models."""
    given = read_input(spark, input_dir, "fire_models")
    return given if models is None else registry.ensure_registry(models, given)


def _newest(spark: SparkSession, input_dir: str, models: TableStore | None = None) -> Model:
    model = registry.fetch_latest(registered_models(spark, input_dir, models))
    if model is None:
        raise EmptyRegistryError("the model registry is empty")
    return model


# -- fitting -----------------------------------------------------------------

def fit_and_register_model(spark: SparkSession, input_dir: str, name: str = "fire_logit",
                           created_at: dt.datetime | None = None, models: TableStore | None = None) -> DataFrame:
    """Fit the four-term model on the standardized training rows and append it to the registry.

    Scoring jobs given the same ``models`` store use the new fit.
    """
    return FireWorkflow(spark, input_dir, models=models).register(name, created_at)


def model_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimates, standard errors, z and p values, deviances, degrees of freedom and AIC."""
    fit = FireWorkflow(spark, input_dir).fit
    rows = [(t, float(b), float(se), float(z), float(p), fit.deviance, fit.null_deviance,
             fit.df_residual, fit.df_null, fit.aic)
            for t, b, se, z, p in zip(fit.terms, fit.coefficients, fit.std_errors, fit.z_values, fit.p_values)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, "
                                       "p_value double, deviance double, null_deviance double, "
                                       "df_residual bigint, df_null bigint, aic double")


def fit_logistic_all_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """The alternative fit on all nine standardized measures: ``term, estimate``."""
    fit = FireWorkflow(spark, input_dir).fit_all
    return spark.createDataFrame([(t, float(b)) for t, b in zip(fit.terms, fit.coefficients)],
                                 "term string, estimate double")


def fit_convergence_trace(spark: SparkSession, input_dir: str, max_iter: int = 25,
                          tol: float = 1e-8) -> DataFrame:
    """One row per reweighted least-squares iteration of the four-term fit."""
    wf = FireWorkflow(spark, input_dir)
    trace, _, _ = glm.irls(wf.standardized, "hasfire", MODEL_FEATURES, max_iter, tol)
    rows = [(r.iteration, float(r.deviance), *[float(b) for b in r.coefficients], bool(r.converged))
            for r in trace]
    return spark.createDataFrame(rows, "iteration int, deviance double, intercept double, b_rh_min double, "
                                       "b_air_max_temp double, b_precip double, b_solar double, "
                                       "converged boolean")


# -- registry ------------------------------------------------------------------

def latest_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """The newest registry row (greatest created_at, NULL as newest, ties to the greater id)."""
    return registry.latest_model(read_input(spark, input_dir, "fire_models"))


def coefficient_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each model's intercept and terms as rows."""
    return registry.coefficient_table(read_input(spark, input_dir, "fire_models"))


def coefficient_history_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per model with a coefficient column per weather measure."""
    return registry.coefficient_wide(read_input(spark, input_dir, "fire_models"), MEASURES)


def coefficient_drift(fits: DataFrame) -> DataFrame:
    """How each region's fitted effects move from one fit to the next.

    Moments differ between fits, so effects are those of the raw measures:
    coefficient / sd, and the intercept at measures of zero. ``change`` compares
    with the region's latest earlier fit that has the term, ``drift`` with the
    first one. Fits without a time count as the latest.
    """
    at_zero = F.aggregate("terms", F.col("intercept").cast("double"),
                          lambda total, t: total - t["coefficient"] * t["mean"] / t["sd"])
    fit = ["region", F.col("id").alias("model_id"), "created_at"]
    terms = (fits.select(*fit, F.explode("terms").alias("t")).groupBy("region", "model_id", "created_at", F.col("t.feature").alias("term"))
             .agg(F.sum(F.col("t.coefficient") / F.col("t.sd")).alias("effect")))
    effects = terms.unionByName(fits.select(*fit, F.lit("intercept").alias("term"), at_zero.alias("effect")))
    history = Window.partitionBy("region", "term").orderBy(F.col("created_at").asc_nulls_last(), "model_id")
    return effects.select("*", (F.col("effect") - F.lag("effect").over(history)).alias("change"),
                          (F.col("effect") - F.first("effect").over(history)).alias("drift"))


def region_model_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Coefficient movement per station region, to spot regions whose fire-weather relationship is changing."""
    return coefficient_drift(spark.read.parquet(f"{input_dir.rstrip('/')}/region_models.parquet"))


# -- scoring -------------------------------------------------------------------

def score(df: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``model_id`` and ``fire_probability`` -- a pure projection."""
    return df.select(*keep, F.lit(model.id).cast("bigint").alias("model_id"),
                     probability(df, model).alias("fire_probability"))


FORECAST_KEYS = ["forecast_id", "station_id", "valid_date"]


def score_earliest_training_row(spark: SparkSession, input_dir: str, models: TableStore | None = None) -> DataFrame:
    """Fit and register the model, then score the earliest training row with it as the registry holds it."""
    wf = FireWorkflow(spark, input_dir, models=models)
    model = Model.from_row(wf.register().first())
    return score(earliest_row(wf.train, "date_time", "id"), model, ["id", "date_time"])


def fire_probability_for_forecasts(spark: SparkSession, input_dir: str, models: TableStore | None = None) -> DataFrame:
    """Every forecast row scored with the newest model."""
    return score(read_input(spark, input_dir, "weather_forecasts"), _newest(spark, input_dir, models), FORECAST_KEYS)


def refit_and_score_forecasts(spark: SparkSession, input_dir: str, models: TableStore | None = None) -> DataFrame:
    """Refit on all current data, register the fit and score every forecast row with it as the registry holds it."""
    wf = FireWorkflow(spark, input_dir, models=models)
    model = Model.from_row(wf.register().first())
    return score(wf.read("weather_forecasts"), model, FORECAST_KEYS)


def predict_with_model(spark: SparkSession, input_dir: str, model_id: int = 1) -> DataFrame:
    """Every current reading scored with the registry model of the given id."""
    model = registry.fetch_model(read_input(spark, input_dir, "fire_models"), model_id)
    current = FireWorkflow(spark, input_dir).current_weather
    return current.select("id", probability(current, model).alias("fire_probability"))


def predict_latest_all_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole current weather history scored with the newest model, stored as a table."""
    wf = FireWorkflow(spark, input_dir)
    scored = registry.predict_latest(wf.current_weather, read_input(spark, input_dir, "fire_models"),
                                     ["id", "station_id", "date_time"])
    return wf.store.save(scored, "final.weather_scores")


def daily_station_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per station and calendar day: readings, scored readings, mean and peak fire probability.

    Scores every current reading with the newest model, then one partial
    aggregate per (station, day); the day table is the daily risk report.
    """
    current = FireWorkflow(spark, input_dir).current_weather
    p = probability(current, _newest(spark, input_dir))
    scored = current.select("station_id", F.to_date("date_time").alias("day"), p.alias("p"))
    return scored.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"), F.count("p").cast("bigint").alias("scored"),
        F.avg("p").alias("mean_probability"), F.max("p").alias("max_probability"))


def standardize_with_stored_moments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current readings standardized with the newest model's stored training moments.

    One row per (reading, model term). The terms are a handful of constants,
    so each reading emits its z-scores through one ``inline`` -- no join.
    """
    model = _newest(spark, input_dir)
    current = FireWorkflow(spark, input_dir).current_weather
    if not model.terms:
        return spark.createDataFrame([], "id bigint, feature string, z double")
    pairs = F.array(*[F.struct(F.lit(t.feature).alias("feature"), standardized(current, t).alias("z"))
                      for t in model.terms])
    return current.select("id", F.inline(pairs))


def fire_probability_end_to_end(spark: SparkSession, input_dir: str) -> DataFrame:
    """From raw inputs: select, label, balance, split, standardize, fit, register, score the holdout."""
    wf = FireWorkflow(spark, input_dir, with_fires=True)
    wf.register("fire_logit")
    return wf.holdout_scores()


# -- evaluation ----------------------------------------------------------------

def _scored_rows(df: DataFrame, model: Model, y: str = "hasfire") -> DataFrame:
    eta = linear_predictor(df, model)
    return df.select(F.col(y).alias("y"), eta.alias("eta")).withColumn(
        "p", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("eta"))))


def evaluate_registry_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log loss, AUC and confusion counts of every registered model on the labelled weather.

    All models are scored in one pass: each row emits one (model, eta) per
    model through ``inline``, then one grouped evaluation runs per model.
    """
    models = registry.each_model(read_input(spark, input_dir, "fire_models"))
    return evaluation.evaluate_models(FireWorkflow(spark, input_dir).labels, models, "hasfire")


def holdout_evaluation(spark: SparkSession, input_dir: str) -> DataFrame:
    """The freshly fitted model evaluated on the withheld rows."""
    wf = FireWorkflow(spark, input_dir)
    rows = _scored_rows(wf.holdout, wf.fitted_model())
    return evaluation.binary_metrics(rows, "y", "eta", "p")


def approx_model_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate AUC of the newest model over all labelled weather, from bins between score quantiles."""
    model = _newest(spark, input_dir)
    rows = _scored_rows(FireWorkflow(spark, input_dir).labels, model)
    return evaluation.approx_auc(rows, "y", "p").select(
        F.lit(model.id).cast("bigint").alias("model_id"), "scored", "positives", "negatives", "auc")


def risk_calibration_bins(spark: SparkSession, input_dir: str, bins: int = 10) -> DataFrame:
    """Observed fire-day rate against mean predicted probability per probability bin.

    The newest model scores the labelled weather; the table is the data behind
    a reliability plot: a well-calibrated model has observed rate close to the
    mean probability in every bin.
    """
    rows = _scored_rows(FireWorkflow(spark, input_dir).labels, _newest(spark, input_dir))
    return evaluation.calibration_bins(rows, "y", "p", bins)


def station_region_fire_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """One four-term fire model per station region, to compare regional fire-weather relationships.

    Readings are labelled by fires covered by their own station's region, the
    four measures are standardized with each region's own moments, and all
    regions are fitted together by grouped IRLS. One row per (region, term);
    a region without a fit (one class or collinear measures) keeps its rows
    with NULL estimates and the reason in ``status``. A region with no reading
    that has all four measures (or whose measures are constant, so no
    z-score exists) has no rows.
    """
    from eventrisk.plans.inspection import station_region_labels

    raw = [f[len("cs_"):] for f in MODEL_FEATURES]
    rows = station_region_labels(spark, input_dir, extra=raw).filter(F.col("region").isNotNull())
    # One row per region name: bounded by the stations' region strings.
    moments = rows.groupBy("region").agg(*[F.avg(m).alias(f"_m_{m}") for m in raw],
                                         *[F.stddev_samp(m).alias(f"_s_{m}") for m in raw])
    z = rows.join(F.broadcast(moments), "region", "inner").select(
        "region", "hasfire", *[F.try_divide(F.col(m) - F.col(f"_m_{m}"), F.col(f"_s_{m}")).alias(f"cs_{m}")
                               for m in raw])
    fits = fit_groups(z.checkpoint(), "region", "hasfire", MODEL_FEATURES)
    names = F.array(*[F.lit(n) for n in ("intercept", *raw)])
    return fits.select("region", F.posexplode(names).alias("at", "term"), "coefficients", "std_errors", "n", "status").select(
        "region", "term", F.get("coefficients", "at").alias("estimate"), F.get("std_errors", "at").alias("std_error"),
        F.col("n").alias("rows"), "status")


def forecast_risk_by_lead(spark: SparkSession, input_dir: str) -> DataFrame:
    """How forecast error carries into fire risk, per forecast lead day.

    Each forecast and each current reading of its station on the valid day are
    scored with the newest model; per lead day: pairs, pairs with both scores,
    mean forecast and observed probability and their mean absolute gap.
    """
    model = _newest(spark, input_dir)
    forecasts = read_input(spark, input_dir, "weather_forecasts")
    current = FireWorkflow(spark, input_dir).current_weather
    f = forecasts.select("station_id", "valid_date", "lead_days", probability(forecasts, model).alias("_pf"))
    o = current.select("station_id", F.to_date("date_time").alias("valid_date"),
                       probability(current, model).alias("_po"))
    pairs = f.join(o, ["station_id", "valid_date"], "inner")
    gap = F.abs(F.col("_pf") - F.col("_po"))
    return pairs.groupBy("lead_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.count(gap).cast("bigint").alias("scored_pairs"),
        F.avg("_pf").alias("mean_forecast_probability"),
        F.avg("_po").alias("mean_observed_probability"),
        F.avg(gap).alias("mean_abs_gap"))


def compare_fitted_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Four-term and nine-term fits compared on the holdout rows."""
    wf = FireWorkflow(spark, input_dir)
    out = None
    for label, fit in (("four", wf.fit), ("nine", wf.fit_all)):
        rows = _scored_rows(wf.holdout, wf.fitted_model(fit))
        m = evaluation.binary_metrics(rows, "y", "eta", "p").select(
            F.lit(label).alias("model"), "scored", "log_loss", "auc")
        out = m if out is None else out.unionByName(m)
    return out


# -- diagnostics ---------------------------------------------------------------

def _diagnosed(spark: SparkSession, input_dir: str) -> tuple[DataFrame, Model, FireWorkflow]:
    wf = FireWorkflow(spark, input_dir)
    model = _newest(spark, input_dir)
    resid = diagnostics.residuals(wf.labels, model)
    return resid, model, wf


def residuals_vs_fitted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-row eta, probability and residuals of the newest model on the labelled weather."""
    resid, _, _ = _diagnosed(spark, input_dir)
    return resid.select("id", "y", "eta", "p", "pearson", "deviance_residual")


def _leverage(spark: SparkSession, input_dir: str) -> tuple[DataFrame, FireWorkflow]:
    resid, model, wf = _diagnosed(spark, input_dir)
    lev = diagnostics.leverage(resid, model)
    return lev, wf


def leverage_influence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Leverage, standardized residuals and Cook's distance of every labelled row."""
    lev, _ = _leverage(spark, input_dir)
    return lev.select("id", "leverage", "std_pearson", "std_deviance", "cook")


def residual_qq(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ranked standardized deviance residuals against normal quantiles."""
    lev, wf = _leverage(spark, input_dir)
    stored = wf.store.save(lev.select("id", "std_deviance"), "work.std_deviance")
    return diagnostics.residual_qq(stored)


def approx_residual_qq(spark: SparkSession, input_dir: str) -> DataFrame:
    """Percentile summary of the Q-Q data for very large tables."""
    lev, _ = _leverage(spark, input_dir)
    return diagnostics.approx_residual_qq(lev)


def scale_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Binned mean root absolute standardized residuals against eta."""
    lev, wf = _leverage(spark, input_dir)
    stored = wf.store.save(lev.select("eta", "std_deviance", "std_pearson"), "work.scale_location_rows")
    return diagnostics.scale_location(stored)


SCATTER_COLUMNS = ["hasfire", "date_time", *ALL_FEATURES]


def _scatter_frame(spark: SparkSession, input_dir: str) -> DataFrame:
    wf = FireWorkflow(spark, input_dir)
    return wf.standardized.select(
        F.col("hasfire").cast("double").alias("hasfire"),
        epoch_micros("date_time").cast("double").alias("_us"),
        *ALL_FEATURES,
    ).withColumn("date_time", F.col("_us") / F.lit(1e6)).select(*SCATTER_COLUMNS)


def scatter_matrix_bins(spark: SparkSession, input_dir: str) -> DataFrame:
    """2-D bin counts for every pair of the eleven training columns."""
    return diagnostics.scatter_bins(_scatter_frame(spark, input_dir), SCATTER_COLUMNS)


def scatter_matrix_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the eleven training columns."""
    return diagnostics.scatter_correlations(_scatter_frame(spark, input_dir), SCATTER_COLUMNS)


def save_diagnostics(spark: SparkSession, input_dir: str, name: str = "fire_diagnostics",
                     store: TableStore | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Append a named, dated run of per-row diagnostics to the diagnostics store."""
    resid, model, wf = _diagnosed(spark, input_dir)
    if store is not None:
        wf.store = store
    lev = diagnostics.leverage(resid, model)
    rows = lev.select("id", "eta", "p", "pearson", "deviance_residual", "leverage", "cook")
    return diagnostics.save_diagnostics(wf.store, rows, name, run_date)
