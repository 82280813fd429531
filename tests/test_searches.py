"""Similarity joins and searches by place against plain Python over all pairs. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_km
from blotter.operators import similarity
from blotter.operators.cells import cell, cells_in_reach, nearest_points
from blotter.operators.ranking import last_per_group
from blotter.plans.patterns import near_repeat_by_offence, weekly_surge_alerts


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0 * math.atan2(math.sqrt(min(h, 1)), math.sqrt(max(0, 1 - h)))


@pytest.mark.parametrize("least", [0.3, 0.5, 2 / 3, 1.0])
@pytest.mark.parametrize("common", [200, 2])
def test_similar_sets_equal_all_pairs(spark, monkeypatch, least, common):
    monkeypatch.setattr(similarity, "COMMON_CODES", common)
    draw = random.Random(5)

    def some(n):
        return [(i, draw.choice([1, 2, None]), sorted(set(draw.choices("aaaabbbcdefghij", k=draw.randint(0, 9)))))
                for i in range(n)]
    left, right = some(60), some(70)
    want = set()
    for i, x, a in left:
        for j, y, b in right:
            if x == y and x and a and b and len({*a} & {*b}) / len({*a, *b}) >= least - 1e-12:
                want.add((i, j, len({*a} & {*b}), round(len({*a} & {*b}) / len({*a, *b}), 9)))
    got = similarity.similar_sets(spark.createDataFrame(left, "l int, k int, codes array<string>"),
                                  spark.createDataFrame(right, "r int, k int, codes array<string>"), ["k"], least)
    rows = [(x.l, x.r, x.shared_codes, round(x.similarity, 9)) for x in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_sets_that_share_too_few_codes_never_meet(spark):
    sets = spark.createDataFrame([(["a", f"b{i}", f"c{i}"],) for i in range(50)], "codes array<string>")
    keys = sets.select(F.explode(similarity._keys("codes", ["a"], 0.5, True)).alias("key"))
    assert keys.count() == keys.distinct().count() == 150


def test_nearest_points_equal_all_pairs(spark):
    draw = random.Random(6)
    town = [(34 + draw.randint(0, 400) / 1e4, -118 + draw.randint(0, 400) / 1e4) for _ in range(300)]
    globe = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    known = list(dict.fromkeys(town + globe + [(90.0, 0.0), (-17.0, 179.9999), (0.0, 1.0), (0.0, -1.0)]))
    points = list(dict.fromkeys(globe[:5] + [(34 + draw.randint(0, 400) / 1e4, -118.0) for _ in range(40)]
                                + [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(40)]
                                + [(-17.0, -180.0), (0.0, 0.0), (-90.0, 12.0)]))
    for tolerance in (1e-6, 5.0):
        want = set()
        for p in points:
            least = min(km(p, k) for k in known)
            want |= {(*p, i) for i, k in enumerate(known) if km(p, k) <= least + tolerance}
        table = spark.createDataFrame([(*k, i) for i, k in enumerate(known)] + [(None, 1.0, -1)],
                                      "lat double, lon double, id int")
        got = nearest_points(spark.createDataFrame(points + [(None, None)], "lat double, lon double"), table, tolerance)
        assert {(r.lat, r.lon, r.id) for r in got.collect()} == want
    assert nearest_points(spark.createDataFrame(points, "lat double, lon double"), table.limit(0)).count() == 0


def test_followed_incidents_equal_all_pairs(spark):
    draw, start = random.Random(7), dt.date(2020, 1, 1)
    corners = [(34.0, -118.0), (-17.0, 179.9995), (-17.0, -179.9995), (89.5, 10.0), (0.0055, 0.003)]
    rows = []
    for _ in range(900):
        lat, lon = draw.choice(corners)
        rows.append((draw.choice([1, 2]), start + dt.timedelta(draw.randint(0, 300)),
                     round(lat + draw.randint(-4, 4) / 1e3, 4), round(lon + draw.choice([0, 0, 1e-4, 3e-4]), 4)))
    want = []
    for code in (1, 2):
        own, found = [r for r in rows if r[0] == code], Counter()
        for _, day, *at in own:
            before = [f[2:] for f in own if 1 <= (day - f[1]).days <= 14]
            found["same" if tuple(at) in before else "near" if any(km(at, f) <= 0.4 for f in before) else ""] += 1
        want.append((code, len(own), found["same"], found["near"]))
    got = near_repeat_by_offence(spark.createDataFrame(rows, "crm_cd long, date_occ date, lat double, lon double"))
    assert sorted(tuple(r)[:4] for r in got.collect()) == want


def test_a_steady_offence_gives_no_alert_and_a_surge_does(spark):
    monday = dt.date(2020, 1, 6)
    days = [monday + dt.timedelta(7 * w) for w in range(60) for _ in range(4)] + [monday + dt.timedelta(7 * 55 + 6)]
    rows = spark.createDataFrame([("01", 5, d) for d in days] + [("02", 5, days[-2])] * 3,
                                 "area string, crm_cd long, date_occ date")
    got = [(r.area, r.week_start, r.incident_count, r.mean_count, r.stddev_count)
           for r in weekly_surge_alerts(rows).collect()]
    assert got == [("01", monday + dt.timedelta(7 * 55), 5, 4.0, 0.0), ("02", days[-2], 3, 0.0, 0.0)]
    assert weekly_surge_alerts(rows.limit(0)).count() == 0


def test_last_per_group(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, "c"), (1, None, "d"), (None, 1, "e"), (2, None, None)],
                               "k int, n int, s string")
    got = last_per_group(df, ["k"], [F.col("n"), F.col("s")]).collect()
    assert {tuple(r) for r in got} == {(1, 5, "c"), (None, 1, "e"), (2, None, None)}


def test_few_wide_cells_hold_all_points_in_reach(spark):
    draw = random.Random(5)
    rows = [(lat, lon, lat + draw.uniform(-0.004, 0.004), lon + draw.uniform(-0.004, 0.004))
            for lat, lon in ((draw.uniform(33.7, 34.4), draw.uniform(-118.7, -118.1)) for _ in range(500))]
    near = (spark.createDataFrame(rows, "lat double, lon double, lat2 double, lon2 double")
            .where(haversine_km("lat", "lon", "lat2", "lon2") <= 0.4)
            .select(cells_in_reach(0.4, cell_km=1.6).alias("cells"), cell(1.6, "lat2", "lon2").alias("other")))
    assert near.count() > 300
    assert near.where("size(cells) > 4 OR NOT array_contains(cells, other)").isEmpty()
