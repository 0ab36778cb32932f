import datetime as dt

import pytest

from eventrisk.sources import loading
from eventrisk.sources.schemas import WEATHER_OBS
from eventrisk.sources.store import Shared, TableExistsError, TableStore


def test_declared_schema_mismatch_fails(spark, scratch):
    path = f"{scratch}/bad"
    spark.createDataFrame([(1, "x")], "id int, name string").write.parquet(path)
    with pytest.raises(loading.SchemaMismatchError):
        loading.read_declared(spark, path, WEATHER_OBS, "weather_obs")


def test_every_input_reads_with_its_declared_schema(spark, sf01, odd):
    for folder in (sf01, odd):
        for table in loading.INPUT_TABLES:
            assert loading.read_input(spark, folder, table).count() > 0


def test_store_refuses_to_overwrite_and_keeps_table(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.createDataFrame([(1,), (2,)], "id long")
    store.save(first, "final.weather")
    with pytest.raises(TableExistsError):
        store.save(spark.createDataFrame([(9,)], "id long"), "final.weather")
    assert sorted(r.id for r in store.read("final.weather").collect()) == [1, 2]
    store.append(spark.createDataFrame([(3,)], "id long"), "final.weather")
    assert store.read("final.weather").count() == 3


def test_extract_round_trip_keeps_empty_strings_and_nulls(spark, scratch):
    t = dt.datetime
    rows = [(1, 10, t(2020, 1, 1, 0, 0, 0, 123456), 0.1, None, 2.5, 1e-7, 3.0, 4.0, 5.0, 6.0, 7.0, "", t(2020, 1, 2)),
            (2, 10, t(2020, 1, 1, 12), None, None, None, None, None, None, None, None, None, "M", t(2020, 1, 2, 1))]
    df = spark.createDataFrame(rows, WEATHER_OBS)
    loading.write_delimited(df, f"{scratch}/x")
    back = loading.load_delimited(spark, f"{scratch}/x", WEATHER_OBS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_malformed_line_fails_the_load(spark, scratch):
    # Made-up extract: the second data line has a field too few.
    header = "\t".join(WEATHER_OBS.fieldNames())
    good = "1\t10\t2020-01-01 00:00:00\t" + "\t".join(["1.0"] * 9) + "\t\t2020-01-02 00:00:00"
    bad = "2\t10\t2020-01-01 00:00:00\t" + "\t".join(["1.0"] * 8) + "\t\t2020-01-02 00:00:00"
    with open(f"{scratch}/e.tsv", "w") as fh:
        fh.write("\n".join([header, good, bad]) + "\n")
    for action in ("collect", "count"):
        with pytest.raises(Exception, match="14 fields"):
            getattr(loading.load_delimited(spark, f"{scratch}/e.tsv", WEATHER_OBS), action)()
    with open(f"{scratch}/f.tsv", "w") as fh:
        fh.write("\n".join([header, good.replace("\t1.0\t", "\tabc\t", 1)]) + "\n")
    for action in ("collect", "count"):
        with pytest.raises(Exception, match="wrong type"):
            getattr(loading.load_delimited(spark, f"{scratch}/f.tsv", WEATHER_OBS), action)()


def test_bare_empty_field_is_an_empty_string(spark, scratch):
    # Made-up extract, as another program would write it.
    header = "\t".join(WEATHER_OBS.fieldNames())
    lines = ["7\t10\t2020-01-01 00:00:00.25\t" + "\t".join(["\\N"] * 8) + f"\t0.1\t{flag}\t2020-01-02 00:00:00" for flag in ("", "M", "\\N")]
    for name in ("a", "b"):
        with open(f"{scratch}/{name}.tsv", "w") as fh:
            fh.write("\n".join([header, *lines]) + "\n")
    rows = loading.load_delimited(spark, f"{scratch}/*.tsv", WEATHER_OBS).collect()
    assert sorted(r.qc_flag for r in rows if r.qc_flag is not None) == ["", "", "M", "M"] and len(rows) == 6
    assert {(r.precip, r.rh_min, r.date_time) for r in rows} == {(None, 0.1, dt.datetime(2020, 1, 1, 0, 0, 0, 250000))}


def test_strings_with_tabs_and_backslashes_survive(spark, scratch):
    odd = ["a\tb", "\\N", "\\", "\\t", "a\nb\\\\n", " padded ", '"quoted"', "", None, "\\\t", "é,;\r"]
    df = spark.createDataFrame([(i, v, [v]) for i, v in enumerate(odd)], "id int, v string, vs array<string>")
    loading.write_delimited(df, f"{scratch}/odd")
    assert sorted(loading.load_delimited(spark, f"{scratch}/odd", df.schema).collect()) == sorted(df.collect())


def test_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    got = {r.id: r.rows for r in loading.key_violations(df, "id").collect()}
    assert got == {1: 2, None: 1}
    s = loading.load_summary(df, "id", "t").first()
    assert (s.rows, s.null_keys, s.repeated_keys) == (4, 1, 1)


def test_extract_round_trip_with_geometry(spark, odd, scratch):
    from eventrisk.sources.schemas import FIRE_PERIMETERS
    fires = loading.read_input(spark, odd, "fire_perimeters")
    loading.write_delimited(fires, f"{scratch}/fires")
    back = loading.load_delimited(spark, f"{scratch}/fires", FIRE_PERIMETERS)
    assert back.schema.simpleString() == FIRE_PERIMETERS.simpleString()
    assert back.count() == fires.count()
    assert back.exceptAll(fires).count() == 0 and fires.exceptAll(back).count() == 0


def test_shared_columns_follow_their_key(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.save(spark.createDataFrame([("a", "wide a"), ("b", None)], "k string, wide string"), "values")
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "none")], "id int, k string")
    got = store.save(rows, "rows", shared=Shared("values", "k", ("wide",)))
    want = [(1, "a", "wide a"), (2, "a", "wide a"), (3, "b", None), (4, None, None), (5, "none", None)]
    assert sorted(tuple(r) for r in got.collect()) == want
    assert sorted(tuple(r) for r in store.read("rows").collect()) == want
    assert store.rows("rows").columns == ["id", "k"]
    copy = store.save(got, "copy")  # a table of its own, with the values in it
    assert sorted(tuple(r) for r in copy.collect()) == want == sorted(tuple(r) for r in store.read("copy").collect())
