"""The fire/weather workflow as one object: each stage is computed once per run,
stored in the run's table store, and read back by the stages after it.

Stages, in order:

1. ``current_weather``  -- one row per reading id, its last-loaded version
2. ``northern_fires``   -- perimeters covered by the named region's rows
3. ``fire_days``        -- covered fires rolled up per alarm day
4. ``fire_weather``     -- readings on fire days, with the day's fires (hasfire 1)
5. ``non_fire_weather`` -- all other readings, padded (hasfire 0)
6. ``labelled``         -- both together (``alldata``)

A day's names and perimeters are stored once, in ``fire_days``; the tables of
stages 4 and 6 to 8 hold readings and take them from there when they are read. So
stored tables grow with the input, not with readings times fires.

``labels`` gives the same readings and labels without the fires; jobs that need
no names or perimeters start from it and skip stages 4 to 6.

7. ``training_sets``    -- class-balanced sample split into train / holdout
8. ``standardized``     -- training rows with z-scored ``cs_`` measures
9. ``fit`` / ``register`` -- the logistic fit and its registry row

Storing a stage and reading it back cuts the lineage: later stages start from
the stored table, so a lost executor costs a re-read, not a recomputation from
the raw inputs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk.functions.scoring import Model, Term, probability
from eventrisk.operators import features as feat
from eventrisk.operators import glm, registry, relational, sampling, spatial
from eventrisk.session import new_run_dir
from eventrisk.sources.loading import key_violations, read_input
from eventrisk.sources.schemas import GEOMETRY, MEASURES, WEATHER_OBS
from eventrisk.sources.store import Shared, TableStore

REGION = "Northern"
SEED = 42
TRAIN_FRACTION = 0.9
# The fire model: standardized predictors, in the order they enter the fit.
MODEL_FEATURES = ["cs_rh_min", "cs_air_max_temp", "cs_precip", "cs_solar"]
ALL_FEATURES = [f"cs_{m}" for m in MEASURES]
RAW_NAMES = {f"cs_{m}": m for m in MEASURES}

FIRE_COLUMNS = T.StructType([
    T.StructField("alarm_date", T.DateType()),
    T.StructField("numfires", T.LongType()),
    T.StructField("names", T.StringType()),
    T.StructField("geom", GEOMETRY),
    T.StructField("hasfire", T.IntegerType()),
])
LABELLED_SCHEMA = T.StructType(list(WEATHER_OBS.fields) + list(FIRE_COLUMNS.fields))
DAY_FIRES = Shared("fire_days", "alarm_date", ("names", "geom"))
# What a labelled table stores itself.
READING_SCHEMA = T.StructType([f for f in LABELLED_SCHEMA.fields if f.name not in DAY_FIRES.columns])


class KeyViolationError(RuntimeError):
    """Raised when a table's key is NULL or repeated where it must be unique."""


class FireWorkflow:
    """One run of the workflow over the inputs in ``input_dir``.

    ``store`` holds every table the run writes; by default a fresh folder
    under the session's shared folder, so two runs never collide. ``models``
    is the store of the model registry that fits are appended to, by default
    the run's own. With ``with_fires`` the stored training and holdout rows
    also carry their day's fires.
    """

    def __init__(self, spark: SparkSession, input_dir: str, store: TableStore | None = None,
                 region: str = REGION, seed: int = SEED, models: TableStore | None = None,
                 with_fires: bool = False):
        self.spark = spark
        self.input_dir = input_dir
        self.store = store or TableStore(spark, new_run_dir(spark, "fire"))
        self.region = region
        self.seed = seed
        self.models = models or self.store
        self.with_fires = with_fires

    def read(self, table: str) -> DataFrame:
        return read_input(self.spark, self.input_dir, table)

    # -- weather -------------------------------------------------------------
    @cached_property
    def current_weather(self) -> DataFrame:
        current = relational.latest_by_key(self.read("weather_obs"), "id", "loaded_at")
        return self.store.save(current.select(*WEATHER_OBS.fieldNames()), "current_weather")

    # -- fires ---------------------------------------------------------------
    @cached_property
    def region_rows(self) -> DataFrame:
        return self.read("fire_regions").filter(F.col("region") == F.lit(self.region))

    @cached_property
    def northern_fires(self) -> DataFrame:
        fires = self.read("fire_perimeters")
        covered = spatial.covers_join(fires, self.region_rows, region_cols=[])
        return self.store.save(covered, "northern_fires")

    @cached_property
    def fire_days(self) -> DataFrame:
        """One row per fire day: its number of fires, their names and perimeters, stored."""
        return self.store.save(relational.daily_rollup(self.northern_fires), "fire_days")

    # -- labelling -----------------------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        """Every current reading with ``hasfire``, without its day's fires.

        The distinct fire days are bounded by the calendar, so they are
        broadcast and no reading is shuffled.
        """
        days = self.northern_fires.select(F.col("alarm_date").alias("_fire_day")).distinct()
        marked = self.current_weather.join(
            F.broadcast(days), relational.to_day("date_time") == F.col("_fire_day"), "left")
        return marked.withColumn("hasfire", F.col("_fire_day").isNotNull().cast("int")).drop("_fire_day")

    @cached_property
    def fire_weather(self) -> DataFrame:
        # Days and counts alone are bounded by the calendar, so they are broadcast.
        joined = relational.date_join(self.current_weather, self.fire_days.select("alarm_date", "numfires"),
                                      "date_time", "alarm_date", broadcast_daily=True)
        out = relational.add_label(joined, "hasfire", 1)
        return self._save_labelled(relational.pad_to_schema(out, READING_SCHEMA), "fire_weather")

    def _save_labelled(self, readings: DataFrame, name: str) -> DataFrame:
        """Store readings that take their day's fires from ``fire_days``; returned with them."""
        stored = self.store.save(readings, name, shared=DAY_FIRES)
        return stored.select(*LABELLED_SCHEMA.fieldNames())

    @cached_property
    def non_fire_weather(self) -> DataFrame:
        rest = self.labels.filter(F.col("hasfire") == 0)
        padded = relational.pad_to_schema(rest, LABELLED_SCHEMA, {"numfires": 0})
        return self.store.save(padded, "non_fire_weather")

    @cached_property
    def labelled(self) -> DataFrame:
        # Ids are unique within each part and the parts are disjoint, so the
        # union has no repeated rows and needs no distinct.
        self.fire_weather
        both = self.store.rows("fire_weather").unionByName(self.non_fire_weather.drop(*DAY_FIRES.columns))
        return self._save_labelled(both, "alldata")

    @cached_property
    def labelled_counts(self) -> dict[int, int]:
        return sampling.class_counts(self._labelled_rows, "hasfire")

    # -- sampling ------------------------------------------------------------
    @cached_property
    def balanced(self) -> DataFrame:
        """The class-balanced sample with all labelled columns, stored.

        The split and the training and holdout tables start from these rows, not
        from all readings.
        """
        sample = sampling.balance_classes(self._labelled_rows, "hasfire", "id", self.seed, counts=self.labelled_counts)
        self.store.save(sample, "work.balanced", shared=self._shared)
        return self.store.rows("work.balanced")

    @cached_property
    def balanced_size(self) -> int:
        p, n = self.labelled_counts.get(1, 0), self.labelled_counts.get(0, 0)
        return p + min(p, n)

    @property
    def _labelled_rows(self) -> DataFrame:
        """Every labelled reading; its day's fires are left to ``_shared``."""
        if self.with_fires:
            self.labelled
        return self.store.rows("alldata") if self.with_fires else self.labels

    @property
    def _shared(self) -> Shared | None:
        return DAY_FIRES if self.with_fires else None

    @cached_property
    def training_sets(self) -> DataFrame:
        """The balanced rows with a ``subset`` of ``train`` or ``holdout``, stored.

        The narrow split is stored as ``work.training_sets``; the training and
        holdout rows with all labelled columns are then written once each as
        ``final.analysis`` and ``final.verification``, without any that has no id.
        """
        split = sampling.train_holdout_split(self.balanced, "id", self.seed, fraction=TRAIN_FRACTION,
                                             size=self.balanced_size)
        stored = self.store.save(split.select("id", "date_time", "hasfire", "subset"), "work.training_sets")
        for subset, name in (("train", "final.analysis"), ("holdout", "final.verification")):
            rows = split.filter((F.col("subset") == subset) & F.col("id").isNotNull()).drop("subset")
            self.store.save(rows, name, shared=self._shared)
        bad = key_violations(self.store.rows("final.analysis"), "id").limit(1).collect()
        if bad:
            raise KeyViolationError(f"final.analysis key id is NULL or repeated: {bad[0].asDict()}")
        return stored

    @cached_property
    def train(self) -> DataFrame:
        """Training readings; ``final.analysis`` read from the store has their fires as well."""
        self.training_sets
        return self.store.rows("final.analysis")

    @cached_property
    def holdout(self) -> DataFrame:
        self.training_sets
        return self.store.rows("final.verification")

    # -- features and fit ----------------------------------------------------
    @cached_property
    def _standardized(self) -> tuple[DataFrame, dict[str, feat.Moments]]:
        z, moments = feat.standardize(self.train, MEASURES, prefix="cs_")
        rows = [(m, moments[m].n, moments[m].mean, moments[m].sd) for m in MEASURES]
        self.store.save(self.spark.createDataFrame(rows, "column_name string, n bigint, mean double, sd double"),
                        "final.test_moments")
        self.store.save(z, "final.test", shared=self._shared)
        return self.store.rows("final.test"), moments

    @property
    def standardized(self) -> DataFrame:
        return self._standardized[0]

    @property
    def moments(self) -> dict[str, feat.Moments]:
        return self._standardized[1]

    @cached_property
    def fit(self) -> glm.LogisticFit:
        return glm.fit_logistic(self.standardized, "hasfire", MODEL_FEATURES)

    @cached_property
    def fit_all(self) -> glm.LogisticFit:
        return glm.fit_logistic(self.standardized, "hasfire", ALL_FEATURES)

    @cached_property
    def registry(self) -> DataFrame:
        return registry.ensure_registry(self.models, self.read("fire_models"))

    def register(self, name: str = "fire_logit", created_at: dt.datetime | None = None) -> DataFrame:
        """Append the fit to the registry and return the new row."""
        self.registry
        return registry.register_fit(self.models, self.fit, self.moments, name, RAW_NAMES, created_at)

    def fitted_model(self, fit: glm.LogisticFit | None = None) -> Model:
        """The fit as a scoring model on raw measures with the training moments."""
        fit = fit or self.fit
        terms = []
        for f, c in zip(fit.features, fit.coefficients[1:]):
            m = self.moments[RAW_NAMES[f]]
            terms.append(Term(RAW_NAMES[f], m.mean, m.sd, float(c)))
        return Model(id=None, intercept=float(fit.coefficients[0]), terms=tuple(terms))

    def holdout_scores(self) -> DataFrame:
        """Holdout rows scored with the fit, standardized by the training moments."""
        model = self.fitted_model()
        h = self.holdout
        return h.select("id", "date_time", "hasfire", probability(h, model).alias("fire_probability"))
