import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from eventrisk.plans import preparation
from eventrisk.plans.workflow import MODEL_FEATURES, FireWorkflow
from eventrisk.sources.schemas import MEASURES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wf(request, spark, data_root):
    w = FireWorkflow(spark, f"{data_root}/{request.param}", with_fires=True)
    w.register("test_fit")
    return w


def _duck(wf, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: [(v is not None, v) for v in r])


def test_labelled_has_one_row_per_distinct_id(wf, spark):
    ids = wf.read("weather_obs").select("id").distinct().count()
    assert wf.labelled.count() == ids == wf.labelled.select("id").distinct().count()
    assert wf.fire_weather.select("id").distinct().count() + wf.non_fire_weather.count() == ids


def test_fire_weather_matches_sql(wf):
    con = _duck(wf, {"northern_fires": wf.store.path("northern_fires"),
                     "current_weather": wf.store.path("current_weather")})
    sql = ("WITH g AS (SELECT alarm_date, count(*) AS numfires, string_agg(fire_name, ', ' ORDER BY fire_name) "
           "AS names, sum(len(geom.parts)) AS parts FROM northern_fires WHERE alarm_date IS NOT NULL "
           "GROUP BY alarm_date) SELECT w.id, g.alarm_date, g.numfires, g.names, coalesce(g.parts, 0) "
           "FROM current_weather w JOIN g ON g.alarm_date = CAST(w.date_time AS DATE)")
    want = sorted(con.execute(sql).fetchall())
    con.close()
    got = _rows(wf.fire_weather.withColumn("parts", F.coalesce(F.size("geom.parts"), F.lit(0))),
                ["id", "alarm_date", "numfires", "names", "parts"])
    assert got == want and len(got) > 0
    assert wf.fire_weather.filter((F.col("geom.srid") != 3310) | (F.col("hasfire") != 1)).count() == 0


def test_stored_tables_hold_each_days_fires_once(wf, spark):
    wf.standardized
    for name in ("fire_weather", "alldata", "final.analysis", "final.verification", "final.test"):
        stored = spark.read.parquet(wf.store.path(name))
        assert not {"names", "geom"} & set(stored.columns)
        whole = wf.store.read(name)
        fires = _rows(wf.labelled.withColumn("parts", F.size("geom.parts")).join(stored, "id", "left_semi"),
                      ["id", "names", "parts"])
        assert _rows(whole.withColumn("parts", F.size("geom.parts")), ["id", "names", "parts"]) == fires


def test_labels_equal_those_of_the_rows_with_fires(wf):
    assert _rows(wf.labels, ["id", "hasfire"]) == _rows(wf.labelled, ["id", "hasfire"])


def test_classes_are_counted_in_the_stored_labelled_rows(wf, monkeypatch):
    monkeypatch.setattr("eventrisk.operators.sampling.class_counts", lambda df, label: df.inputFiles())
    read = type(wf).labelled_counts.func(wf)
    assert read and all("/alldata/" in path for path in read)


def test_non_fire_rows_are_padded(wf):
    bad = wf.non_fire_weather.filter(F.col("alarm_date").isNotNull() | F.col("names").isNotNull()
                                     | F.col("geom").isNotNull() | (F.col("numfires") != 0) | (F.col("hasfire") != 0))
    assert bad.count() == 0


def test_training_sets_match_sql(wf):
    wf.training_sets
    con = _duck(wf, {"alldata": wf.store.path("alldata")})
    sql = """
      WITH p AS (SELECT count(*) AS n FROM alldata WHERE hasfire = 1),
           q AS (SELECT count(*) AS n FROM alldata WHERE hasfire = 0),
           neg AS (SELECT id, hasfire FROM alldata WHERE hasfire = 0
                   ORDER BY md5('neg:42:' || CAST(id AS VARCHAR)), id
                   LIMIT (SELECT least(p.n, q.n) FROM p, q)),
           bal AS (SELECT id, hasfire FROM alldata WHERE hasfire = 1 UNION ALL SELECT * FROM neg),
           ranked AS (SELECT *, row_number() OVER (ORDER BY md5('split:42:' || CAST(id AS VARCHAR)), id) AS r FROM bal)
      SELECT id, hasfire, CASE WHEN r <= floor(0.9 * (SELECT count(*) FROM bal)) THEN 'train' ELSE 'holdout' END
      FROM ranked"""
    want = sorted(con.execute(sql).fetchall())
    con.close()
    assert _rows(wf.training_sets, ["id", "hasfire", "subset"]) == want


def test_training_and_holdout_rows_are_those_of_the_stored_sample(wf):
    sample = wf.store.rows("work.balanced")
    assert sample.columns == wf.train.columns == wf.holdout.columns
    assert _rows(sample, ["id", "date_time", "hasfire", *MEASURES]) == _rows(
        wf.train.unionByName(wf.holdout), ["id", "date_time", "hasfire", *MEASURES])


def test_standardized_laws_and_moments(wf):
    z = wf.standardized
    stats = z.agg(*[F.avg(f"cs_{m}").alias(f"m_{m}") for m in MEASURES],
                  *[F.stddev_samp(f"cs_{m}").alias(f"s_{m}") for m in MEASURES]).first()
    for m in MEASURES:
        assert abs(stats[f"m_{m}"]) < 1e-9 and abs(stats[f"s_{m}"] - 1) < 1e-9
    raw = wf.train.agg(F.avg("rh_min"), F.stddev_samp("rh_min")).first()
    assert wf.moments["rh_min"].mean == pytest.approx(raw[0], rel=1e-12)
    assert wf.moments["rh_min"].sd == pytest.approx(raw[1], rel=1e-12)


def test_fit_matches_numpy_and_registry_row(wf):
    pdf = wf.standardized.select("hasfire", *MODEL_FEATURES).dropna().toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf[MODEL_FEATURES].to_numpy()])
    y = pdf.hasfire.to_numpy().astype(float)
    beta = np.zeros(X.shape[1])
    for _ in range(60):
        mu = 1 / (1 + np.exp(-X @ beta))
        w = mu * (1 - mu)
        beta = beta + np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (y - mu))
    assert wf.fit.coefficients == pytest.approx(beta, abs=1e-6)
    reg = wf.store.read("final.logistic_models")
    assert reg.count() == 8
    row = reg.filter(F.col("id") == 8).first()
    assert [t.feature for t in row.terms] == ["rh_min", "air_max_temp", "precip", "solar"]
    assert row.terms[0].mean == pytest.approx(wf.moments["rh_min"].mean)


def test_holdout_scores_use_training_moments(wf):
    scores = wf.holdout_scores().toPandas().set_index("id")
    h = wf.holdout.select("id", "rh_min", "air_max_temp", "precip", "solar").toPandas().set_index("id")
    m = wf.fitted_model()
    eta = m.intercept + sum(t.coefficient * (h[t.feature] - t.mean) / t.sd for t in m.terms)
    want = 1 / (1 + np.exp(-eta))
    assert np.allclose(scores.fire_probability.dropna(), want.dropna().loc[scores.fire_probability.dropna().index])
    assert scores.fire_probability.isna().sum() == want.isna().sum()


def test_summary_statistics(wf, spark):
    fit = wf.fit
    assert fit.aic == pytest.approx(fit.deviance + 10)
    assert fit.df_null - fit.df_residual == 4
    for z, p in zip(fit.z_values, fit.p_values):
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def test_training_set_counts_laws(spark, data_root):
    counts = {(r.stage, r.hasfire): r.rows
              for r in preparation.training_set_counts(spark, f"{data_root}/sf0.01").collect()}
    assert counts[("balanced", 1)] == counts[("labelled", 1)]
    assert counts[("balanced", 0)] == min(counts[("labelled", 0)], counts[("labelled", 1)])
    for h in (0, 1):
        assert counts[("train", h)] + counts[("holdout", h)] == counts[("balanced", h)]


def test_results_do_not_depend_on_session_zone(spark, data_root):
    from eventrisk.plans import modeling
    folder = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la_sets = _rows(preparation.build_training_sets(spark, folder), ["id", "date_time", "hasfire", "subset"])
        la_corr = _rows(modeling.scatter_matrix_correlations(spark, folder), ["col_a", "col_b", "n", "corr"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert la_sets == _rows(preparation.build_training_sets(spark, folder), ["id", "date_time", "hasfire", "subset"])
    utc_corr = _rows(modeling.scatter_matrix_correlations(spark, folder), ["col_a", "col_b", "n", "corr"])
    assert [r[:3] for r in la_corr] == [r[:3] for r in utc_corr]
    assert all(a[3] is None and b[3] is None or abs(a[3] - b[3]) < 1e-12 for a, b in zip(la_corr, utc_corr))
