import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk.functions.scoring import Model, Term, probability
from eventrisk.operators.relational import epoch_micros, latest_by_key
from eventrisk.sources.loading import read_input
from eventrisk.sources.schemas import FIRE_MODELS, WEATHER_FORECASTS, WEATHER_OBS
from eventrisk.sources.store import list_names
from eventrisk.streaming import jobs
from eventrisk.streaming.current_table import CurrentTable

MODEL = Model(id=5, intercept=-0.1, terms=(Term("rh_min", 40.0, 17.0, -0.5), Term("air_max_temp", 23.0, 8.0, 0.6)))


def _deliver(df, source, parts):
    """Append the rows as ``parts`` files in order of arrival (loaded_at)."""
    cuts = df.approxQuantile("_us", [i / parts for i in range(1, parts)], 0.0)
    chunk = F.lit(0)
    for c in cuts:
        chunk = chunk + F.when(F.col("_us") > c, 1).otherwise(0)
    keyed = df.withColumn("_chunk", chunk)
    for i in range(parts):
        yield lambda i=i: keyed.filter(F.col("_chunk") == i).drop("_chunk", "_us").coalesce(1) \
            .write.mode("append").parquet(source)


@pytest.fixture()
def obs(spark, sf01):
    return read_input(spark, sf01, "weather_obs").withColumn("_us", epoch_micros("loaded_at"))


def _two_runs(obs, scratch, start):
    source = f"{scratch}/source"
    deliveries = list(_deliver(obs, source, 4))
    for d in deliveries[:2]:
        d()
    jobs.run_to_end(lambda: start(source))
    for d in deliveries[2:]:
        d()
    jobs.run_to_end(lambda: start(source))


def test_score_stream_restarts_and_equals_batch(spark, obs, scratch):
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    _two_runs(obs, scratch, lambda src: jobs.score_stream(
        spark, src, WEATHER_OBS, MODEL, ["id", "loaded_at"], sink, ckpt, max_files_per_trigger=1))
    streamed = spark.read.parquet(sink)
    base = obs.drop("_us")
    batch = base.select("id", "loaded_at", F.lit(5).cast("bigint").alias("model_id"),
                        probability(base, MODEL).alias("fire_probability"))
    assert streamed.count() == base.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


@pytest.mark.parametrize("merge_after", [2, 100])
def test_merge_stream_equals_current_state_and_replay_is_idempotent(spark, obs, scratch, merge_after):
    target, ckpt = f"{scratch}/target", f"{scratch}/ckpt"
    _two_runs(obs, scratch, lambda src: jobs.merge_stream(
        spark, src, WEATHER_OBS, target, ckpt, max_files_per_trigger=1, merge_after=merge_after))
    current = latest_by_key(obs.drop("_us"), "id", "loaded_at").select(*WEATHER_OBS.fieldNames())

    def check():
        merged = jobs.read_merged(spark, target, WEATHER_OBS)
        assert merged.count() == current.count() == merged.select("id").distinct().count()
        assert merged.exceptAll(current).count() == 0

    check()
    # Replaying applied batches (as after a failure), or adding old rows anew, changes nothing.
    table = CurrentTable(spark, target, WEATHER_OBS, ["id"], ["loaded_at"], merge_after)
    before = sorted(list_names(spark, target))
    for batch in range(4):
        table.add(obs.drop("_us").limit(500), batch)
    assert sorted(list_names(spark, target)) == before
    table.add(obs.drop("_us").limit(500), 4)
    check()


def test_older_version_never_replaces_newer(spark, scratch):
    t = dt.datetime
    newer = [(1, 10, t(2020, 1, 1), 1.0, None, None, None, None, None, None, None, 30.0, "R", t(2020, 3, 1))]
    older = [(1, 10, t(2020, 1, 1), 9.0, None, None, None, None, None, None, None, 30.0, "", t(2020, 2, 1))]
    table = CurrentTable(spark, f"{scratch}/t", WEATHER_OBS, ["id"], ["loaded_at"])
    assert table.read().count() == 0
    table.add(spark.createDataFrame(newer, WEATHER_OBS), 0)
    table.add(spark.createDataFrame(older, WEATHER_OBS), 1)
    rows = table.read().collect()
    assert len(rows) == 1 and rows[0].precip == 1.0


def test_batches_write_their_own_size_and_old_parts_go(spark, scratch):
    table = CurrentTable(spark, f"{scratch}/t", T.StructType().add("k", "long").add("v", "long"), ["k"], ["v"], merge_after=3)
    rows = lambda values: spark.createDataFrame([(k, v) for k, v in values], table.schema)
    want = {}
    for batch in range(10):
        new = {k: batch * (1 if k % 3 else -1) for k in range(batch * 5, batch * 5 + 20)}
        table.add(rows(new.items()), batch)
        want |= {k: max(v, want.get(k, v)) for k, v in new.items()}
        assert {r.k: r.v for r in table.read().collect()} == want
        last = [n for n in list_names(spark, table.path) if n.startswith(f"batch-{batch:012d}")]
        assert len(last) == 1 and spark.read.parquet(f"{table.path}/{last[0]}").count() == 20
    assert len(list_names(spark, table.path)) <= 8
    # A part that was never finished does not count.
    rows([(1, 999)]).write.parquet(f"{table.path}/batch-{50:012d}-broken")
    os.remove(f"{table.path}/batch-{50:012d}-broken/_SUCCESS")
    assert {r.k: r.v for r in table.read().collect()} == want


def test_outlook_keeps_the_forecast_issued_last(spark, sf01, scratch):
    forecasts = read_input(spark, sf01, "weather_forecasts")
    target, ckpt = f"{scratch}/outlook", f"{scratch}/ckpt"
    _two_runs(forecasts.withColumn("_us", epoch_micros("received_at")), scratch, lambda src: jobs.outlook_stream(
        spark, src, WEATHER_FORECASTS, MODEL, target, ckpt, max_files_per_trigger=1, merge_after=2))
    best = forecasts.select("*", probability(forecasts, MODEL).alias("p")).toPandas().sort_values(["issued_at", "forecast_id"])
    best = best.groupby(["station_id", "valid_date"]).tail(1)
    got = {(r.station_id, r.valid_date): (r.forecast_id, r.issued_at, r.model_id, r.fire_probability)
           for r in jobs.outlook_table(spark, target).read().collect()}
    assert len(got) == len(best)
    for r in best.itertuples():
        forecast, issued, model, p = got[r.station_id, r.valid_date]
        assert (forecast, issued, model) == (r.forecast_id, r.issued_at.to_pydatetime(), 5)
        assert (p is None and r.p != r.p) or p == pytest.approx(r.p)


def test_label_stream_equals_batch_labels(spark, obs, scratch):
    days = obs.select(F.to_date("date_time").alias("alarm_date")).distinct().filter(F.dayofyear("alarm_date") % 3 == 0)
    days = days.unionByName(days.limit(5)).unionByName(days.limit(1).select(F.lit(None).cast("date").alias("alarm_date")))
    _two_runs(obs, scratch, lambda src: jobs.label_stream(
        spark, src, WEATHER_OBS, days, f"{scratch}/sink", f"{scratch}/ckpt", max_files_per_trigger=1))
    streamed = spark.read.parquet(f"{scratch}/sink")
    batch = obs.select("id", "date_time", "loaded_at", (F.dayofyear("date_time") % 3 == 0).cast("int").alias("hasfire"))
    assert streamed.count() == batch.count() and streamed.exceptAll(batch).count() == 0


def test_model_refresh_uses_newest_model_per_batch(spark, obs, scratch):
    reg = f"{scratch}/registry"
    first = [(1, "first", 0.0, [("rh_min", 40.0, 17.0, -0.5)], dt.datetime(2020, 1, 1))]
    spark.createDataFrame(first, FIRE_MODELS).write.parquet(reg)
    source, sink, ckpt = f"{scratch}/source", f"{scratch}/sink", f"{scratch}/ckpt"
    deliveries = list(_deliver(obs, source, 2))
    deliveries[0]()
    start = lambda: jobs.score_with_model_refresh(spark, source, WEATHER_OBS, reg, ["id"], sink, ckpt)
    jobs.run_to_end(start)
    second = [(2, "second", 1.0, [], dt.datetime(2021, 1, 1))]
    spark.createDataFrame(second, FIRE_MODELS).write.mode("append").parquet(reg)
    deliveries[1]()
    jobs.run_to_end(start)
    out = spark.read.parquet(sink)
    assert out.count() == obs.count()
    assert {r.model_id for r in out.select("model_id").distinct().collect()} == {1, 2}
