import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventrisk.operators.registry import REGISTRY_TABLE
from eventrisk.plans import modeling, preparation
from eventrisk.sources.loading import read_input
from eventrisk.sources.schemas import MEASURES
from eventrisk.sources.store import TableStore


def test_scoring_uses_the_model_fitted_into_the_same_registry(spark, sf01, scratch):
    models = TableStore(spark, scratch)
    dated = read_input(spark, sf01, "fire_models").filter(F.col("created_at").isNotNull())
    before = {r.id: r for r in models.save(dated, REGISTRY_TABLE).collect()}
    new = modeling.fit_and_register_model(spark, sf01, created_at=dt.datetime(2090, 1, 1), models=models).first()
    assert new.id == max(before) + 1
    scored = modeling.fire_probability_for_forecasts(spark, sf01, models)
    assert [r.model_id for r in scored.select("model_id").distinct().collect()] == [new.id]
    earliest = modeling.score_earliest_training_row(spark, sf01, models).first()
    assert earliest.model_id == new.id + 1
    after = {r.id: r for r in models.read(REGISTRY_TABLE).collect()}
    assert {i: after[i] for i in before} == before and len(after) == len(before) + 2


def test_drift_skips_fits_without_the_term(spark):
    day = lambda n: None if n is None else dt.datetime(2020, 1, n)
    term = lambda name, mean, sd, coefficient: (name, mean, sd, coefficient)
    fits = spark.createDataFrame([
        (3, "North", 1.0, [term("precip", 2.0, 4.0, 8.0)], day(1)),
        (1, "North", 1.0, [], day(2)),
        (2, "North", 0.0, [term("precip", 1.0, 1.0, 3.0), term("precip", 0.0, 2.0, 2.0)], day(None)),
        (4, "north", 5.0, [], day(1)),
    ], "id long, region string, intercept double, "
       "terms array<struct<feature:string,mean:double,sd:double,coefficient:double>>, created_at timestamp_ntz")
    got = {(r.model_id, r.term): (r.effect, r.change, r.drift) for r in modeling.coefficient_drift(fits).collect()}
    assert got == {(3, "precip"): (2.0, None, 0.0), (2, "precip"): (4.0, 2.0, 2.0),
                   (3, "intercept"): (-3.0, None, 0.0), (1, "intercept"): (1.0, 4.0, 4.0),
                   (2, "intercept"): (-3.0, -4.0, 0.0), (4, "intercept"): (5.0, None, 0.0)}


def test_gaps_take_the_latest_forecast(spark):
    measures = ", ".join(f"{m} double" for m in MEASURES)
    values = lambda first, second: [first, second] + [1.0] * (len(MEASURES) - 2)
    at, day = dt.datetime(2020, 5, 1, 13), dt.date(2020, 5, 1)
    readings = spark.createDataFrame([
        (1, 7, at, *values(None, -9999.0)), (2, 7, at, *values(0.5, None)), (3, 8, at, *values(None, 2.0))],
        f"id long, station_id long, date_time timestamp_ntz, {measures}")
    forecasts = spark.createDataFrame([
        (1, 7, day, dt.datetime(2020, 4, 29), *values(9.0, 9.0)),
        (2, 7, day, dt.datetime(2020, 4, 30), *values(8.0, 8.0)),
        (3, 7, day, dt.datetime(2020, 4, 30), *values(3.0, -9999.0)),
        (3, 7, day, dt.datetime(2020, 4, 30), *values(3.0, -9999.0))],
        f"forecast_id long, station_id long, valid_date date, issued_at timestamp_ntz, {measures}")
    got = {r.id: (r[MEASURES[0]], r[MEASURES[1]], r.filled) for r in preparation.fill_gaps(readings, forecasts).collect()}
    assert got == {1: (3.0, -9999.0, 1), 2: (0.5, None, 0), 3: (None, 2.0, 0)}


def test_fire_day_perimeters(spark, sf01, scratch):
    days = preparation.fire_day_perimeters(spark, sf01)
    row = days.agg(F.count("*"), F.count_distinct("alarm_date"), F.min("polygons"), F.min("numfires")).first()
    assert row[0] == row[1] > 0 and row[2] > 0 and row[3] > 0
    # A made-up copy of the inputs whose perimeters claim another SRID.
    fires = read_input(spark, sf01, "fire_perimeters")
    fires.withColumn("geom", F.col("geom").withField("srid", F.lit(4326))).write.parquet(f"{scratch}/fire_perimeters.parquet")
    with pytest.raises(ValueError, match="SRID 4326"):
        preparation.fire_day_perimeters(spark, scratch)
