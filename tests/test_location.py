"""Nearest stations and station regions against brute force over all pairs."""

import random
from collections import Counter, defaultdict

import pytest

from eventrisk.functions.polygons import distance
from eventrisk.operators.nearest import nearest_site
from eventrisk.plans import location
from eventrisk.plans.workflow import FireWorkflow
from eventrisk.sources.loading import read_input
from eventrisk.sources.schemas import GEOMETRY


def polygons(geom):
    import numpy as np
    return [[np.array([(p.x, p.y) for p in r]).reshape(-1, 2) for r in part.rings] for part in (geom.parts if geom else None) or []]


def test_nearest_site_equals_all_pairs(spark):
    rng = random.Random(6)

    def shape():
        x, y, w = rng.uniform(0, 1000), rng.uniform(0, 1000), rng.choice([0, 1, 30, 700])
        corners = [(x, y), (x + w, y), (x + w, y + w / 2), (x, y)]
        return (3310, "MultiPolygon", [(3, [[(float(a), float(b)) for a, b in corners]])])

    features = [(i, rng.randrange(4), shape()) for i in range(150)] + [(200, 1, None), (201, 9, shape()), (202, 1, (3310, "MultiPolygon", []))]
    # Day 0 has one far site, day 1 a tight cluster, days 2 and 3 spread sites, several at one place.
    sites = [(1, 0, 90_000.0, -4.0)] + [(k, 1, 500 + rng.random(), 500 + rng.random()) for k in range(80)]
    sites += [(k, day, float(rng.randrange(0, 1000, 50)), float(rng.randrange(0, 1000, 50))) for k in range(200) for day in (2, 3)]
    f = spark.createDataFrame(features, f"fire long, day int, geom {GEOMETRY.simpleString()}")
    s = spark.createDataFrame(sites, "site long, day int, x double, y double")
    shapes = {r.fire: polygons(r.geom) for r in f.collect()}
    want = {}
    for fire, day, _ in features:
        near = [(distance(shapes[fire], x, y), k) for k, d, x, y in sites if d == day and shapes[fire]]
        if near:
            want[fire] = min(near)
    for size in (None, 3.0):
        got = {r.fire: (r.distance, r.site) for r in nearest_site(f, s, "fire", "day", "site", size).collect()}
        assert got == want
    assert nearest_site(f, s.limit(0), "fire", "day", "site").count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_fire_weather_of_the_nearest_station(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    stations = {r.station_id: (r.x, r.y) for r in read_input(spark, folder, "weather_stations").collect()}
    readings = defaultdict(list)
    for r in FireWorkflow(spark, folder).current_weather.collect():
        if r.station_id in stations:
            readings[r.date_time.date(), r.station_id].append(r)
    by_day = defaultdict(set)
    for day, station in readings:
        by_day[day].add(station)
    want = Counter()
    for fire in read_input(spark, folder, "fire_perimeters").select("fire_id", "alarm_date", "geom").collect():
        shape = polygons(fire.geom)
        near = [(distance(shape, *stations[s]), s) for s in by_day[fire.alarm_date] if sum(map(len, shape))]
        row = [None, None, 0, None, None, None, None]
        if near:
            far, station = min(near)
            today = readings[fire.alarm_date, station]
            known = [[v for r in today if (v := r[m]) is not None] for m in location.FIRE_MEASURES]
            row = [station, round(far, 6), len(today), *[round(sum(v) / len(v), 6) if v else None for v in known]]
        want[fire.fire_id, fire.alarm_date, *row] += 1
    got = Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                  for r in location.nearest_station_fire_weather(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_station_links_equal_all_pairs(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    regions = [(r, polygons(r.geom)) for r in read_input(spark, folder, "fire_regions").collect()]
    want = Counter()
    for s in read_input(spark, folder, "weather_stations").collect():
        at = [r for r, shape in regions if distance(shape, s.x, s.y) == 0]
        for r in at:
            want[s.station_id, s.region, r.region_id, r.region, s.region is not None and s.region == r.region] += 1
        if not at:
            want[s.station_id, s.region, None, None, False] += 1
    assert Counter(map(tuple, location.station_region_links(spark, folder).collect())) == want


def test_stations_on_borders_belong_to_both_sides(spark, data_root, tmp_path):
    square = lambda x: (3310, "MultiPolygon", [(3, [[(x, 0.0), (x + 2, 0.0), (x + 2, 2.0), (x, 2.0), (x, 0.0)]])])
    given = {t: read_input(spark, f"{data_root}/sf0.001", t) for t in ("weather_stations", "fire_regions")}
    one = given["weather_stations"].first().asDict()
    places = [(1, 2.0, 1.0), (2, 0.0, 0.0), (3, 9.0, 9.0), (4, 1.0, 1.0)]
    spark.createDataFrame([{**one, "station_id": i, "x": x, "y": y, "region": "west"} for i, x, y in places],
                          given["weather_stations"].schema).write.parquet(f"{tmp_path}/weather_stations.parquet")
    spark.createDataFrame([(1, "west", square(0.0)), (2, "east", square(2.0)), (3, "none", None)],
                          given["fire_regions"].schema).write.parquet(f"{tmp_path}/fire_regions.parquet")
    got = {(r.station_id, r.region, r.agrees) for r in location.station_region_links(spark, str(tmp_path)).collect()}
    assert got == {(1, "west", True), (1, "east", False), (2, "west", True), (3, None, False), (4, "west", True)}
