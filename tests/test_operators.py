"""Operators on small hand-built frames: ranking, joins, nearest site and range search."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_km
from blotter.operators import nearest
from blotter.operators.grid import nearest_site_by_grid, pairs_within
from blotter.operators.joins import (JOIN_STRATEGIES, bounded_broadcast, fits,
                                     join_assigned_site, join_geocode, with_strategy)
from blotter.operators.ranking import extreme_keys, first_per_group, rank_top_n, top_k


def test_rank_keeps_ties_with_gaps(spark):
    df = spark.createDataFrame([("a", 9), ("a", 8), ("a", 7), ("a", 7), ("a", 6),
                                ("b", 9), ("b", 9), ("b", 8), ("b", 7)], "g string, n int")
    out = rank_top_n(df, ["g"], [F.col("n").desc()], 3, "r").orderBy("g", "r", "n").collect()
    assert [(r.g, r.n, r.r) for r in out] == [("a", 9, 1), ("a", 8, 2), ("a", 7, 3),
                                              ("a", 7, 3), ("b", 9, 1), ("b", 9, 1),
                                              ("b", 8, 3)]


def test_first_per_group_and_top_k(spark):
    df = spark.createDataFrame([(1, "x", 3), (1, "y", 1), (2, "z", 5), (None, "w", 0),
                                (None, "v", 1)], "k int, s string, o int")
    firsts = first_per_group(df, ["k"], [F.col("o")]).orderBy("k").collect()
    assert [(r.k, r.s) for r in firsts] == [(None, "w"), (1, "y"), (2, "z")]
    assert [r.o for r in top_k(df, [F.col("o").desc()], 2).collect()] == [5, 3]


def test_extreme_keys_tie_to_lower_key_and_skip_null(spark):
    df = spark.createDataFrame([("z1", 10.0), ("z2", 10.0), ("z3", 5.0), ("z4", None),
                                ("z5", 1.0)], "zip string, income double")
    got = {(r.zip, r.side) for r in extreme_keys(df, "zip", "income", 2).collect()}
    assert got == {("z1", "high"), ("z2", "high"), ("z5", "low"), ("z3", "low")}
    both = {(r.zip, r.side) for r in extreme_keys(df.limit(0).unionByName(
        spark.createDataFrame([("a", 1.0)], "zip string, income double")), "zip", "income", 3)
        .collect()}
    assert both == {("a", "high"), ("a", "low")}


def test_assigned_site_compares_numbers(spark):
    df = spark.createDataFrame([("01",), ("22",), ("x",), (None,), (" 3",)], "area string")
    sites = spark.createDataFrame([(i, f"S{i}") for i in range(1, 22)],
                                  "precinct bigint, division string")
    got = sorted((r.area, r.precinct) for r in join_assigned_site(df, sites).collect())
    assert got == [(" 3", 3), ("01", 1)]


def test_join_strategies_keep_rows(spark):
    points = spark.createDataFrame([("a", 1.0, 2.0), ("b", 1.0, 2.0), ("c", 0.0, 0.0),
                                    ("d", None, 2.0)], "id string, lat double, lon double")
    geo = spark.createDataFrame([(1.0, 2.0, "90001"), (1.0, 2.0, "90002"), (0.0, 0.0, None)],
                                "lat double, lon double, zipcode string")
    results = []
    for strategy in (None, *JOIN_STRATEGIES):
        rows = join_geocode(points, geo, strategy).select("id", "zipcode").collect()
        results.append(sorted((r.id, r.zipcode or "") for r in rows))
    assert all(r == results[0] for r in results)
    assert results[0] == [("a", "90001"), ("a", "90002"), ("b", "90001"), ("b", "90002"),
                          ("c", "")]
    with pytest.raises(ValueError):
        with_strategy(geo, "shuffle_hash_nl")


def test_a_forced_broadcast_beyond_its_bound_joins_the_same_rows(spark):
    geo = spark.range(100_001).selectExpr("double(id) AS lat", "2.0D AS lon", "string(id) AS zipcode")
    points = spark.createDataFrame([(7.0, 2.0), (7.5, 2.0)], "lat double, lon double")
    assert [r.zipcode for r in join_geocode(points, geo, "broadcast").collect()] == ["7"]


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(5)
    assert fits(small, 5) and not fits(small, 4)
    assert bounded_broadcast(spark.range(10), 3) is not None


SITES_SCHEMA = "precinct bigint, division string, lat double, lon double"


def brute_nearest(points, sites):
    out = {}
    for p in points:
        best = None
        for s in sites:
            if s[2] is None or s[3] is None or p[0] is None or p[1] is None:
                continue
            d = haversine(p[0], p[1], s[2], s[3])
            cand = (d, s[0])
            if best is None or cand < best:
                best = cand
        out[p] = best
    return out


def haversine(a, b, c, d):
    p1, p2, l1, l2 = map(math.radians, (a, c, b, d))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


@pytest.mark.parametrize("unrolled", [True, False])
def test_nearest_site_ties_nulls_and_brute_force(spark, unrolled):
    sites = [(3, "C", 34.0, -118.0), (1, "A", 34.0, -118.0), (2, "B", 34.2, -118.4),
             (4, "D", None, -118.1)]
    rng = random.Random(7)
    points = [(round(rng.uniform(33.7, 34.4), 4), round(rng.uniform(-118.7, -118.1), 4))
              for _ in range(200)] + [(34.0, -118.0), (None, -118.0)]
    pdf = spark.createDataFrame(points, "lat double, lon double")
    sdf = spark.createDataFrame(sites, SITES_SCHEMA)
    got = nearest.nearest_site(pdf, sdf, unrolled=unrolled).collect()
    want = brute_nearest(points, sites)
    for r in got:
        expected = want[(r.lat, r.lon)]
        if expected is None:
            assert r.nearest_precinct is None and r.nearest_distance_km is None
        else:
            assert r.nearest_precinct == expected[1]
            assert math.isclose(r.nearest_distance_km, expected[0], rel_tol=1e-12, abs_tol=1e-9)
    at_shared_site = [r for r in got if (r.lat, r.lon) == (34.0, -118.0)][0]
    assert at_shared_site.nearest_precinct == 1 and at_shared_site.nearest_division == "A"


def test_nearest_site_without_sites_gives_nulls(spark):
    pdf = spark.createDataFrame([(34.0, -118.0)], "lat double, lon double")
    sdf = spark.createDataFrame([(1, "A", None, None)], SITES_SCHEMA)
    row = nearest.nearest_site(pdf, sdf).collect()[0]
    assert row.nearest_precinct is None and row.nearest_distance_km is None


def test_grid_search_equals_literal_search(spark):
    rng = random.Random(11)
    sites = [(i, f"S{i}", round(rng.uniform(33.7, 34.4), 4), round(rng.uniform(-118.7, -118.1), 4))
             for i in range(1, 60)]
    points = [(round(rng.uniform(33.6, 34.5), 4), round(rng.uniform(-118.8, -118.0), 4))
              for _ in range(300)]
    pdf = spark.createDataFrame(points, "lat double, lon double")
    sdf = spark.createDataFrame(sites, SITES_SCHEMA)
    by_grid = {(r.lat, r.lon): (r.nearest_precinct, r.nearest_distance_km)
               for r in nearest_site_by_grid(pdf, sdf, carry=("division",), first_radius_km=0.5)
               .collect()}
    want = brute_nearest(points, sites)
    for p, (precinct, dist) in by_grid.items():
        assert precinct == want[p][1]
        assert math.isclose(dist, want[p][0], rel_tol=1e-12)


def test_pairs_within_equals_brute_force(spark):
    rng = random.Random(3)
    a = [(round(rng.uniform(33.9, 34.1), 4), round(rng.uniform(-118.4, -118.2), 4),
          rng.uniform(0.5, 6.0)) for _ in range(120)]
    b = [(round(rng.uniform(33.9, 34.1), 4), round(rng.uniform(-118.4, -118.2), 4))
         for _ in range(150)]
    adf = spark.createDataFrame(a, "lat double, lon double, r double")
    bdf = spark.createDataFrame(b, "lat double, lon double")
    got = {(r.s_lat, r.s_lon, r.t_lat, r.t_lon)
           for r in pairs_within(adf, bdf, "r", cell_deg=0.01).collect()}
    spark_d = adf.crossJoin(bdf.toDF("blat", "blon")).select(
        "lat", "lon", "blat", "blon", "r", haversine_km("lat", "lon", "blat", "blon").alias("d"))
    want = {(r.lat, r.lon, r.blat, r.blon) for r in spark_d.where("d < r").collect()}
    assert got == want


def test_pairs_within_crosses_the_date_line_and_takes_any_radius(spark):
    rng = random.Random(4)
    places = [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(-17.0, 179.99), (-17.0, -179.99), (0.0, 180.0), (0.0, -180.0), (89.9, 10.0)]
    a = [(*p, rng.choice([5.0, 300.0, 4000.0, 25000.0])) for p in places]
    adf = spark.createDataFrame(a, "lat double, lon double, r double")
    bdf = adf.drop("r")
    got = sorted(tuple(r) for r in pairs_within(adf, bdf, "r").drop("distance_km").collect())
    near = haversine_km("lat", "lon", "blat", "blon") < F.col("r")
    want = adf.crossJoin(bdf.toDF("blat", "blon")).where(near).select("lat", "lon", "r", "blat", "blon")
    assert got == sorted(tuple(r) for r in want.collect())


def test_nearest_site_switches_to_grid_above_the_literal_bound(spark):
    rng = random.Random(5)
    sites = [(i, f"S{i}", round(rng.uniform(33.8, 34.3), 4), round(rng.uniform(-118.6, -118.2), 4))
             for i in range(1, 40)]
    points = [(round(rng.uniform(33.7, 34.4), 4), round(rng.uniform(-118.7, -118.1), 4))
              for _ in range(150)] + [(None, -118.3)]
    pdf = spark.createDataFrame(points, "lat double, lon double")
    sdf = spark.createDataFrame(sites, SITES_SCHEMA)
    got = nearest.nearest_site(pdf, sdf, max_literal_sites=5).collect()
    want = brute_nearest(points, sites)
    assert len(got) == len(points)
    for r in got:
        expected = want[(r.lat, r.lon)]
        if expected is None:
            assert r.nearest_precinct is None
        else:
            assert r.nearest_precinct == expected[1]
            assert math.isclose(r.nearest_distance_km, expected[0], rel_tol=1e-12)
