import math
import pytest
from pyspark.sql import functions as F

from eventrisk.functions.geometry import collection_extract, geom_cast
from eventrisk.functions.scoring import Model, Term, probability, register_record_function, register_sql_function
from eventrisk.operators.relational import row_to_struct
from eventrisk.sources.schemas import GEOMETRY

RING = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]


def test_collection_extract_keeps_polygons(spark):
    rows = [(1, (3310, "GeometryCollection", [(3, [RING]), (2, [RING]), (3, [RING])])), (2, None)]
    df = spark.createDataFrame(rows, f"id int, geom {GEOMETRY.simpleString()}")
    out = dict(df.select("id", collection_extract(F.col("geom")).alias("g")).collect())
    assert out[2] is None
    assert out[1].kind == "MultiPolygon" and out[1].srid == 3310 and [p.dim for p in out[1].parts] == [3, 3]


def test_geom_cast_passes_matching_and_null_and_fails_otherwise(spark):
    ok = spark.createDataFrame([(1, (3310, "MultiPolygon", [(3, [RING])])), (2, None)],
                               f"id int, geom {GEOMETRY.simpleString()}")
    assert ok.select(geom_cast(F.col("geom")).alias("g")).count() == 2
    bad = spark.createDataFrame([(1, (4326, "MultiPolygon", [(3, [RING])]))], f"id int, geom {GEOMETRY.simpleString()}")
    with pytest.raises(Exception, match="SRID 3310"):
        bad.select(geom_cast(F.col("geom")).alias("g")).collect()


def test_terms_naming_other_columns_score_null(spark):
    df = spark.createDataFrame([(7, 30.0)], "id long, rh_min double")
    odd = Model(id=1, intercept=0.0, terms=(Term("id", 0.0, 1.0, 1.0),))
    assert df.select(probability(df, odd).alias("p")).first().p is None
    assert df.select(probability(df, odd, measures=("id",)).alias("p")).first().p == pytest.approx(1 / (1 + 2.718281828459045 ** -7))


def test_row_to_struct(spark):
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    rec = row_to_struct(df).first().record
    assert (rec.id, rec.name) == (1, "a")


def test_sql_function_equals_column_expression(spark):
    model = Model(id=3, intercept=-0.2, terms=(Term("rh_min", 41.0, 17.0, -0.5), Term("solar", 200.0, 88.0, 0.1),
                                                Term("wind", 0.0, 1.0, 1.0)))
    df = spark.createDataFrame([(1, 30.0, 250.0), (2, None, 250.0), (3, 60.0, 10.0)],
                               "id long, rh_min double, solar double")
    register_sql_function(spark, model, "test_fire_probability", measures=("rh_min", "solar"))
    df.createOrReplaceTempView("readings_for_sql_function")
    sql = spark.sql("SELECT id, test_fire_probability(rh_min => rh_min, solar => solar) AS p "
                    "FROM readings_for_sql_function").collect()
    col = dict(df.select("id", probability(df, model).alias("p")).collect())
    assert all(r.p is None for r in sql) and all(v is None for v in col.values())  # unknown 'wind' term
    model2 = Model(id=4, intercept=-0.2, terms=model.terms[:2])
    register_sql_function(spark, model2, "test_fire_probability2", measures=("rh_min", "solar"))
    sql2 = dict((r.id, r.p) for r in spark.sql(
        "SELECT id, test_fire_probability2(rh_min, solar) AS p FROM readings_for_sql_function").collect())
    col2 = dict(df.select("id", probability(df, model2).alias("p")).collect())
    assert sql2[2] is None and col2[2] is None
    assert sql2[1] == pytest.approx(col2[1], rel=1e-15) and sql2[3] == pytest.approx(col2[3], rel=1e-15)


def test_record_function_finds_measures_by_name(spark):
    register_record_function(spark, "score_record")
    term = "named_struct('feature', '{}', 'mean', 40D, 'sd', 10D, 'coefficient', 2D)"
    model = lambda *names: f"struct(0.5D, array({', '.join(map(term.format, names))}))"
    score = lambda m, record: spark.sql(f"SELECT score_record({m}, to_variant_object({record})) AS p").first().p
    want = 1 / (1 + math.exp(-(0.5 + 2 * 1.5)))
    weather = "named_struct('other', 'x', 'solar', CAST(NULL AS DOUBLE), 'rh_min', 55D, 'id', 7)"
    assert score(model("rh_min"), weather) == pytest.approx(want)
    assert score(model("rh_min"), "named_struct('rh_min', 55D, 'solar', 1D)") == pytest.approx(want)
    assert score("struct(0.5D, array())", weather) == pytest.approx(1 / (1 + math.exp(-0.5)))
    assert [score(model(m), weather) for m in ("solar", "id", "precip", "a b", "RH_MIN")] == [None] * 5
