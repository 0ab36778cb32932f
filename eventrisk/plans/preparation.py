"""Jobs that load the inputs and build the training data.

Every job takes the session and the folder holding the input tables, and
writes what it stores into a fresh run folder under the session's shared
folder (see :class:`~eventrisk.plans.workflow.FireWorkflow`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.functions.geometry import collection_extract, geom_cast
from eventrisk.operators import features as feat
from eventrisk.operators import glm, relational, sampling, spatial
from eventrisk.plans.sql_text import CURRENT_WEATHER_CTE
from eventrisk.plans.workflow import MODEL_FEATURES, FireWorkflow
from eventrisk.session import new_run_dir
from eventrisk.sources.loading import load_summary, read_input
from eventrisk.sources.schemas import FIRE_SRID, INPUT_TABLES, MEASURES
from eventrisk.sources.store import TableStore

MISSING = -9999.0  # stands for a missing measure in some feeds

# What the jobs below return, stated in SQL over the input tables.
CURRENT_WEATHER_SQL = f"WITH {CURRENT_WEATHER_CTE} SELECT * FROM current_weather"

COLUMN_MOMENTS_SQL = f"WITH {CURRENT_WEATHER_CTE} " + " UNION ALL ".join(
    f"SELECT '{m}' AS column_name, count({m}) AS n, avg({m}) AS mean, "
    f"CASE WHEN count({m}) >= 2 THEN stddev_samp({m}) END AS sd FROM current_weather"
    for m in MEASURES)

SAMPLE_ROWS_SQL = (f"WITH {CURRENT_WEATHER_CTE} SELECT id, station_id, date_time FROM current_weather "
                   "ORDER BY md5('sample:42:' || CAST(id AS VARCHAR)), id LIMIT 1000")

LOAD_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) - count({k}) AS null_keys, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) "
    f"AS repeated_keys FROM {t}"
    for t, (_, k) in INPUT_TABLES.items())


def load_fire_inputs(spark: SparkSession, input_dir: str, store: TableStore | None = None,
                     namespace: str = "raw") -> DataFrame:
    """Load the six inputs with declared schemas, store each unchanged, report keys.

    A stored schema that differs from the declaration fails the job; storing
    over an existing table fails. One row per table: ``table_name, rows,
    null_keys, repeated_keys`` (key = the table's first column).
    """
    store = store or TableStore(spark, new_run_dir(spark, "load"))
    store.create_namespace(namespace)
    reports = []
    for table, (_, key) in INPUT_TABLES.items():
        df = read_input(spark, input_dir, table)
        stored = store.save(df, f"{namespace}.{table}")
        reports.append(load_summary(stored, key, table))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def filter_region(spark: SparkSession, input_dir: str, name: str = "Northern") -> DataFrame:
    """Region rows whose name equals ``name`` exactly (case and blanks count)."""
    regions = read_input(spark, input_dir, "fire_regions")
    return regions.filter(F.col("region") == F.lit(name)).select("region_id", "region", "geom")


def restrict_fires_to_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Perimeters covered by the Northern rows, stored as ``northern_fires``.

    One row per covering (fire, region row) pair, with the fire's columns only.
    """
    return FireWorkflow(spark, input_dir).northern_fires


def covers_join_all_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every (region row, fire) pair where the region covers the fire, all regions at once."""
    fires = read_input(spark, input_dir, "fire_perimeters").select("fire_id", "alarm_date", "geom")
    regions = read_input(spark, input_dir, "fire_regions")
    pairs = spatial.covers_join(fires, regions, region_cols=["region_id", "region"])
    return pairs.select("region_id", "region", "fire_id", "alarm_date")


def current_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per reading id: its last-loaded version, stored as the current weather table."""
    return FireWorkflow(spark, input_dir).current_weather


def build_fire_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readings on Northern fire days with the day's count, names and perimeters (hasfire 1)."""
    return FireWorkflow(spark, input_dir).fire_weather


def fire_day_perimeters(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per Northern fire day: fires, names and all polygons, stored as ``fire_day_perimeters``.

    Readings can look up their day here instead of each carrying a copy of the
    perimeters. Points and lines are dropped. A perimeter with another SRID
    fails the job, whether or not the region covers it.
    """
    wf = FireWorkflow(spark, input_dir)
    srid = F.col("geom.srid")
    stray = (wf.read("fire_perimeters").filter(F.col("geom").isNotNull() & ~srid.eqNullSafe(F.lit(FIRE_SRID)))
             .select("fire_id", srid.alias("srid")).first())
    if stray is not None:
        raise ValueError(f"perimeter {stray.fire_id} has SRID {stray.srid}, not {FIRE_SRID}")
    days = relational.daily_rollup(wf.northern_fires.withColumn("geom", geom_cast(collection_extract(F.col("geom")))))
    return wf.store.save(days.select("alarm_date", F.col("numfires").cast("bigint").alias("numfires"), "names",
                                     F.size("geom.parts").cast("bigint").alias("polygons"), "geom"),
                         "fire_day_perimeters")


def fill_gaps(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Readings whose missing measures come from their station's latest forecast for that day.

    NULL and -9999 are missing. Reported values stay; so does a missing value
    that the forecast lacks too. ``filled`` counts the measures replaced.
    """
    latest = forecasts.groupBy("station_id", F.col("valid_date").alias("_day")).agg(
        F.max_by(F.struct(*MEASURES), F.struct("issued_at", "forecast_id")).alias("_forecast"))
    joined = readings.withColumn("_day", relational.to_day("date_time")).join(latest, ["station_id", "_day"], "left")
    missing = lambda c: c.isNull() | (c == MISSING)
    taken = {m: missing(F.col(m)) & ~missing(F.col(f"_forecast.{m}")) for m in MEASURES}
    return joined.select(
        "id", "station_id", "date_time",
        *[F.when(taken[m], F.col(f"_forecast.{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES],
        sum((taken[m].cast("int") for m in MEASURES), F.lit(0)).alias("filled"))


def fill_weather_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current readings with gaps filled from forecasts, so that more can be scored; stored as ``filled_weather``."""
    wf = FireWorkflow(spark, input_dir)
    return wf.store.save(fill_gaps(wf.current_weather, wf.read("weather_forecasts")), "filled_weather")


def assemble_history(archive: DataFrame, recent: DataFrame, revisions: DataFrame) -> DataFrame:
    """Two overlapping extracts as one history, brought up to date by reading id from later revisions.

    Rows that are in both extracts are kept once. A revised reading takes the
    revision's measures and ``qc_flag``, NULLs too, and keeps its other columns as
    first delivered; ``revised`` marks it. ``revisions`` holds each id at most once.
    """
    history = relational.union_distinct(archive, recent)
    updated = relational.update_from(history, revisions.withColumn("revised", F.lit(True)), "id", [*MEASURES, "qc_flag", "revised"])
    return updated.withColumn("revised", F.coalesce("revised", F.lit(False)))


def build_non_fire_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readings on other days, padded to the fire-weather columns (hasfire 0)."""
    return FireWorkflow(spark, input_dir).non_fire_weather


def build_labelled_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every current reading once, labelled, stored as ``alldata``."""
    return FireWorkflow(spark, input_dir).labelled


def build_training_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Balanced sample split 90/10: ``id, date_time, hasfire, subset``."""
    wf = FireWorkflow(spark, input_dir, with_fires=True)
    return wf.training_sets.select("id", "date_time", "hasfire", "subset")


def training_set_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows per (stage, hasfire) for labelled, balanced, train and holdout; zeros shown."""
    wf = FireWorkflow(spark, input_dir)
    sets = wf.training_sets
    stages = (wf.labels.select(F.lit("labelled").alias("stage"), "hasfire")
              .unionByName(sets.select(F.lit("balanced").alias("stage"), "hasfire"))
              .unionByName(sets.select(F.col("subset").alias("stage"), "hasfire")))
    counts = stages.groupBy("stage", "hasfire").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(s, h) for s in ("labelled", "balanced", "train", "holdout") for h in (0, 1)],
                                 "stage string, hasfire int")
    return (grid.join(counts, ["stage", "hasfire"], "left")
            .select("stage", F.col("hasfire").cast("int"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def train_holdout_split_2525(spark: SparkSession, input_dir: str, train_rows: int = 2525) -> DataFrame:
    """The balanced set split with a literal training size instead of a fraction."""
    wf = FireWorkflow(spark, input_dir)
    balanced = wf.training_sets.select("id", "hasfire")
    split = sampling.train_holdout_split(balanced, "id", wf.seed, fraction=None, n=train_rows,
                                         size=wf.balanced_size)
    return split.select("id", "hasfire", "subset")


def sample_rows(spark: SparkSession, input_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """An exact, reproducible sample of ``n`` current readings."""
    wf = FireWorkflow(spark, input_dir)
    return sampling.sample_rows(wf.current_weather.select("id", "station_id", "date_time"), n, "id", seed)


def standardize_training_set(spark: SparkSession, input_dir: str) -> DataFrame:
    """Training rows with ``cs_`` z-scores of the nine measures, stored as ``final.test``."""
    wf = FireWorkflow(spark, input_dir, with_fires=True)
    return wf.standardized.select("id", "hasfire", *[f"cs_{m}" for m in MEASURES])


def feature_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label, timestamp and the nine standardized measures of the training rows."""
    wf = FireWorkflow(spark, input_dir)
    return wf.standardized.select("hasfire", "date_time", *[f"cs_{m}" for m in MEASURES])


def column_moments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, mean and sample deviation of each measure over current readings."""
    wf = FireWorkflow(spark, input_dir)
    return feat.moments_table(wf.current_weather, MEASURES)


def materialize_table(spark: SparkSession, input_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the current weather as ``final.weather`` (failing if it exists) and read it back."""
    wf = FireWorkflow(spark, input_dir, store=store)
    wf.store.create_namespace("final")
    return wf.store.save(wf.current_weather, "final.weather")


def readme_case_control_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Withhold 10% of fire rows, draw 1.5 non-fire rows per kept fire row, fit the model.

    The withheld fire rows are stored as ``final.case_control_verification``.
    One row per term: intercept, then the four measures, on the standardized scale.
    """
    wf = FireWorkflow(spark, input_dir)
    training, withheld = sampling.case_control_sample(wf.labels, "hasfire", "id", wf.seed,
                                                      holdout=0.1, ratio=1.5, counts=wf.labelled_counts)
    wf.store.save(withheld, "final.case_control_verification")
    stored = wf.store.save(training, "final.case_control_analysis")
    z, _ = feat.standardize(stored, MEASURES, prefix="cs_")
    fit = glm.fit_logistic(z, "hasfire", MODEL_FEATURES)
    names = ["intercept"] + [f[len("cs_"):] for f in MODEL_FEATURES]
    return spark.createDataFrame([(n, float(b)) for n, b in zip(names, fit.coefficients)],
                                 "term string, estimate double")


def unmatched_fire_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Northern fires that label no reading: ``no date``, or ``no weather`` that day."""
    wf = FireWorkflow(spark, input_dir)
    fires = wf.northern_fires.select("fire_id", "alarm_date").dropDuplicates(["fire_id"])
    # One row per calendar day with readings: bounded by the calendar.
    days = wf.current_weather.select(relational.to_day("date_time").alias("alarm_date")).distinct()
    no_date = fires.filter(F.col("alarm_date").isNull()).withColumn("reason", F.lit("no date"))
    no_weather = (fires.filter(F.col("alarm_date").isNotNull())
                  .join(F.broadcast(days), "alarm_date", "left_anti")
                  .withColumn("reason", F.lit("no weather")))
    return no_date.unionByName(no_weather).select("fire_id", "alarm_date", "reason")

