"""Reports built on the covering pairs, checked with SQL over the pairs and the input tables."""

import math

import duckdb
import pytest

from eventrisk.operators.spatial import covers_join
from eventrisk.plans import inspection, preparation
from eventrisk.plans.workflow import FireWorkflow
from eventrisk.sources.loading import read_input

TABLES = ["fire_regions", "weather_stations", "weather_obs", "fire_perimeters", "weather_forecasts"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_root, tmp_path_factory):
    folder = f"{data_root}/{request.param}"
    pairs_dir = str(tmp_path_factory.mktemp("pairs"))
    fires = read_input(spark, folder, "fire_perimeters").select("fire_id", "geom")
    regions = read_input(spark, folder, "fire_regions")
    covers_join(fires, regions, ["region_id"]).select("region_id", "fire_id").write.parquet(f"{pairs_dir}/p")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(f"CREATE VIEW pairs AS SELECT * FROM read_parquet('{pairs_dir}/p/*.parquet')")
    con.execute("CREATE VIEW current_weather AS SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
                "(PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM weather_obs) WHERE rn = 1")
    con.execute("CREATE VIEW covered AS SELECT r.region_id, r.region, f.* FROM pairs p "
                "JOIN fire_regions r USING (region_id) JOIN fire_perimeters f USING (fire_id)")
    yield spark, folder, con
    con.close()


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_daily_counts_by_region(setup):
    spark, folder, con = setup
    want = con.execute("SELECT region, alarm_date, count(*), string_agg(fire_name, ', ' ORDER BY fire_name) "
                       "FROM covered WHERE alarm_date IS NOT NULL GROUP BY region, alarm_date").fetchall()
    got = [tuple(r) for r in inspection.daily_fire_counts_by_region(spark, folder).collect()]
    assert _norm(got) == _norm(want)


def test_region_summary(setup):
    spark, folder, con = setup
    want = con.execute("SELECT r.region_id, r.region, count(c.fire_id), count(DISTINCT c.alarm_date), "
                       "sum(c.gis_acres), min(c.alarm_date), max(c.alarm_date) FROM fire_regions r "
                       "LEFT JOIN covered c USING (region_id) GROUP BY r.region_id, r.region").fetchall()
    got = [tuple(r) for r in inspection.region_fire_summary(spark, folder).collect()]
    assert _norm(got) == _norm(want)


def test_label_by_station_region(setup):
    spark, folder, con = setup
    want = con.execute(
        "WITH d AS (SELECT region, alarm_date, count(*) AS n FROM covered WHERE alarm_date IS NOT NULL "
        "GROUP BY region, alarm_date) SELECT w.id, w.station_id, s.region, CASE WHEN d.n > 0 THEN 1 ELSE 0 END, "
        "coalesce(d.n, 0) FROM current_weather w LEFT JOIN weather_stations s USING (station_id) "
        "LEFT JOIN d ON d.region = s.region AND d.alarm_date = CAST(w.date_time AS DATE)").fetchall()
    got = [tuple(r) for r in inspection.label_weather_by_station_region(spark, folder).collect()]
    assert _norm(got) == _norm(want)


def test_fire_size_weather_and_unmatched_days(setup):
    spark, folder, con = setup
    northern = "SELECT * FROM covered WHERE region = 'Northern'"
    want = con.execute(
        f"WITH n AS ({northern}), d AS (SELECT CAST(date_time AS DATE) AS day, count(*) AS k, avg(air_max_temp) a, "
        "avg(rh_min) b, avg(precip) c, avg(solar) e FROM current_weather GROUP BY 1) "
        "SELECT n.fire_id, n.alarm_date, n.gis_acres, coalesce(d.k, 0), d.a, d.b, d.c, d.e FROM n "
        "LEFT JOIN d ON d.day = n.alarm_date WHERE n.alarm_date IS NOT NULL").fetchall()
    got = [tuple(r) for r in inspection.fire_size_weather(spark, folder).collect()]
    assert _norm(got) == _norm(want)
    want2 = con.execute(
        f"SELECT DISTINCT fire_id, alarm_date, CASE WHEN alarm_date IS NULL THEN 'no date' ELSE 'no weather' END "
        f"FROM ({northern}) n WHERE alarm_date IS NULL OR alarm_date NOT IN "
        "(SELECT CAST(date_time AS DATE) FROM current_weather)").fetchall()
    got2 = [tuple(r) for r in preparation.unmatched_fire_days(spark, folder).collect()]
    assert _norm(got2) == _norm(want2)


def test_northern_fires_are_pairs_of_northern_rows(setup):
    spark, folder, con = setup
    want = con.execute("SELECT fire_id FROM covered WHERE region = 'Northern'").fetchall()
    got = [tuple(r) for r in FireWorkflow(spark, folder).northern_fires.select("fire_id").collect()]
    assert sorted(got) == sorted(want)
