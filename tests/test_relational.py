import datetime as dt


from eventrisk.operators import relational
from eventrisk.operators.registry import latest_model


def test_ordered_names_sorts_keeps_duplicates_skips_nulls(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (1, "a"), (2, None), (3, " "), (3, "")],
                               "d int, n string")
    got = dict(df.groupBy("d").agg(relational.ordered_names("n").alias("names")).collect())
    assert got == {1: "a, a, b", 2: None, 3: ",  "}


def test_ordered_names_uses_code_point_order(spark):
    df = spark.createDataFrame([(1, "Ñ"), (1, "Z"), (1, "a")], "d int, n string")
    assert df.groupBy("d").agg(relational.ordered_names("n").alias("x")).first()["x"] == "Z, a, Ñ"


def test_not_in_with_null_returns_nothing(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    right = spark.createDataFrame([(1,), (None,)], "id long")
    assert relational.anti_join_not_in(left, right, "id").count() == 0
    right2 = spark.createDataFrame([(1,)], "id long")
    assert [r.id for r in relational.anti_join_not_in(left, right2, "id").collect()] == [2]
    assert sorted((r.id for r in relational.anti_join(left, right2, "id").collect()),
                  key=lambda v: (v is None, v)) == [2, None]


def test_except_distinct(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v long")
    b = spark.createDataFrame([(1,), (None,)], "v long")
    assert [r.v for r in relational.except_distinct(a, b).collect()] == [2]


def test_union_distinct(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, v string")
    b = spark.createDataFrame([(1, "x"), (2, None)], "k long, v string")
    assert sorted(tuple(r) for r in relational.union_distinct(a, b).collect()) == [(1, "x"), (2, None)]


def test_update_from_matched_null_overwrites(spark):
    target = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "id long, v double")
    source = spark.createDataFrame([(1, None), (2, 22.0)], "id long, v double")
    got = dict(relational.update_from(target, source, "id", ["v"]).collect())
    assert got == {1: None, 2: 22.0, 3: 30.0}


def test_latest_by_key_keeps_newest_version(spark):
    t = dt.datetime
    df = spark.createDataFrame([(1, 1.0, t(2020, 1, 1)), (1, 2.0, t(2020, 1, 3)), (1, 1.5, t(2020, 1, 2)),
                                (2, 5.0, t(2020, 1, 1)), (2, 5.0, t(2020, 1, 1))],
                               "id long, v double, loaded_at timestamp_ntz")
    got = {r.id: r.v for r in relational.latest_by_key(df, "id", "loaded_at").collect()}
    assert got == {1: 2.0, 2: 5.0}


def test_earliest_row_skips_null_timestamp(spark):
    df = spark.createDataFrame([(1, None), (2, dt.datetime(2020, 1, 1)), (3, dt.datetime(2020, 1, 1))],
                               "id long, ts timestamp_ntz")
    assert relational.earliest_row(df, "ts", "id").first().id == 2


def test_latest_model_ties_and_null_created_at(spark):
    schema = "id long, name string, intercept double, terms array<struct<feature:string,mean:double,sd:double,coefficient:double>>, created_at timestamp_ntz"
    t = dt.datetime(2020, 1, 1)
    tied = spark.createDataFrame([(1, "a", 0.0, [], t), (2, "b", 0.0, [], t)], schema)
    assert latest_model(tied).first().id == 2
    with_null = spark.createDataFrame([(1, "a", 0.0, [], t), (2, "b", 0.0, [], None), (3, "c", 0.0, [], t)], schema)
    assert latest_model(with_null).first().id == 2
    assert latest_model(spark.createDataFrame([], schema)).count() == 0


def test_profile_columns(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (None,), (-9999.0,)], "x double")
    r = relational.profile_columns(df, ["x"]).first()
    assert (r.rows, r.nulls, r.distinct_values, r.min_value, r.max_value) == (4, 1, 2, -9999.0, 1.0)
    empty = relational.profile_columns(spark.createDataFrame([(None,)], "x double"), ["x"]).first()
    assert (empty.min_value, empty.max_value, empty.distinct_values) == (None, None, 0)


def test_pad_to_schema_types_missing_columns(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("numfires", T.LongType()),
                           T.StructField("names", T.StringType())])
    df = spark.createDataFrame([(1,)], "id long")
    out = relational.pad_to_schema(df, schema, {"numfires": 0})
    assert out.schema.simpleString() == "struct<id:bigint,numfires:bigint,names:string>"
    assert tuple(out.first()) == (1, 0, None)
