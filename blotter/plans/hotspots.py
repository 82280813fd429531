"""Where incidents concentrate: hot points, hotspot clusters, distinct points per area and
the choice of new station sites.

The iterative analyses work on distinct points weighted by their incident counts: every
incident at one point gets the same assignment or distance, so this is exact and turns the
densest point into a single row. The weighted points are checkpointed into the session's
checkpoint folder once, which cuts lineage for the rounds that follow; each round is then
one distributed aggregation whose result is bounded by the number of clusters or sites.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km
from blotter.operators.grid import pairs_within
from blotter.operators.ranking import top_k
from blotter.plans.common import LOCATED_SQL, count_as, located, reference_sql
from blotter.plans.stations import with_nearest_station
from blotter.session import checkpoint_dir
from blotter.sources.ingest import incidents, typed_stations
from blotter.sources.readers import RawTables


def weighted_points(incidents_df: DataFrame) -> DataFrame:
    """Located incidents as distinct points with their incident counts ``w``."""
    return located(incidents_df).groupBy("lat", "lon").agg(count_as("w"))


def hot_locations(incidents_df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` points with the most incidents; ties to the lower lat, then lon."""
    top = top_k(weighted_points(incidents_df),
                [F.col("w").desc(), F.col("lat"), F.col("lon")], k)
    w = Window.orderBy(F.col("w").desc(), F.col("lat"), F.col("lon"))
    return (top.select(F.row_number().over(w).cast("bigint").alias("position"),
                       "lat", "lon", F.col("w").alias("incident_count"))
            .orderBy("position"))


def run_hot_locations(spark: SparkSession, folder: str) -> DataFrame:
    return hot_locations(incidents(RawTables(spark, folder), ["lat", "lon"]))


HOT_LOCATIONS_SQL = reference_sql(f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, lat, lon) AS BIGINT) AS position,
       lat, lon, count(*) AS incident_count
FROM incidents WHERE {LOCATED_SQL.format(t='')}
GROUP BY lat, lon ORDER BY position LIMIT 20""")


def approx_distinct_points_by_area(incidents_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct located points per area (HyperLogLog++ sketches merged
    across tasks; relative standard deviation ``rsd``)."""
    return (located(incidents_df).groupBy("area")
            .agg(F.approx_count_distinct(F.struct("lat", "lon"), rsd).alias("distinct_points"))
            .orderBy("area"))


def run_approx_distinct_points_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_points_by_area(
        incidents(RawTables(spark, folder), ["area", "lat", "lon"]))


def _assign(centres, lat: str = "lat", lon: str = "lon"):
    """Index (1-based) of the nearest centre by Euclidean distance in degrees; ties lower."""
    arr = F.array(*[F.struct(F.lit(float(a)).alias("lat"), F.lit(float(b)).alias("lon"))
                    for a, b in centres])
    best = F.array_min(F.transform(arr, lambda c, i: F.struct(
        (F.pow(F.col(lat) - c["lat"], 2) + F.pow(F.col(lon) - c["lon"], 2)).alias("d2"),
        (i + 1).alias("cluster"))))
    return best["cluster"]


def incident_hotspot_clusters(incidents_df: DataFrame, k: int = 8,
                              max_rounds: int = 50) -> DataFrame:
    """Lloyd's k-means on located incident points (Euclidean in degrees), started from the
    ``k`` hottest points, until no assignment changes or ``max_rounds`` rounds.

    Each round is one pass over the weighted points that computes, per cluster, the weighted
    coordinate sums and how many incidents changed cluster; only ``k`` rows return to the
    driver. A centre without points stays where it is.
    """
    spark = incidents_df.sparkSession
    checkpoint_dir(spark)  # fail early when no shared checkpoint folder is configured
    points = weighted_points(incidents_df).checkpoint(eager=True)
    # k rows: the seeds are the k hottest points.
    seeds = top_k(points, [F.col("w").desc(), F.col("lat"), F.col("lon")], k).collect()
    seeds = sorted(seeds, key=lambda r: (-r["w"], r["lat"], r["lon"]))
    centres = [(r["lat"], r["lon"]) for r in seeds]
    if not centres:
        return spark.createDataFrame(
            [], "cluster bigint, centre_lat double, centre_lon double, incident_count bigint")
    previous = None
    counts = {}
    for _ in range(max_rounds):
        current = _assign(centres)
        changed = (F.lit(1) if previous is None
                   else F.when(_assign(previous) != current, 1).otherwise(0))
        # One row per cluster comes back: k rows per round.
        stats = (points.withColumn("cluster", current)
                 .groupBy("cluster")
                 .agg(F.sum(F.col("w") * F.col("lat")).alias("slat"),
                      F.sum(F.col("w") * F.col("lon")).alias("slon"),
                      F.sum("w").alias("n"),
                      F.sum(changed * F.col("w")).alias("moved"))
                 .collect())
        by_cluster = {r["cluster"]: r for r in stats}
        counts = {c: int(r["n"]) for c, r in by_cluster.items()}
        if previous is not None and sum(int(r["moved"]) for r in stats) == 0:
            break
        previous = centres
        centres = [(by_cluster[i + 1]["slat"] / by_cluster[i + 1]["n"],
                    by_cluster[i + 1]["slon"] / by_cluster[i + 1]["n"])
                   if (i + 1) in by_cluster else centres[i]
                   for i in range(len(centres))]
    rows = [(i + 1, float(a), float(b), counts.get(i + 1, 0)) for i, (a, b) in enumerate(centres)]
    return spark.createDataFrame(
        rows, "cluster bigint, centre_lat double, centre_lon double, incident_count bigint")


def run_incident_hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return incident_hotspot_clusters(incidents(RawTables(spark, folder), ["lat", "lon"]))


def _savings(demand: DataFrame, sites: DataFrame, cell_deg: float, reach_km: float = 0.0) -> DataFrame:
    """Per site (lat, lon) the distance that demand saves in total if it is added, as ``gain``;
    sites that save nothing are left out. With ``reach_km``, the most that any site within that
    distance of it could save."""
    pairs = pairs_within(demand.where(F.col("d") > 0).withColumn("reach", F.col("d") + reach_km),
                         sites, "reach", cell_deg)
    at_least = F.greatest(F.col("distance_km") - reach_km, F.lit(0.0))
    return (pairs.groupBy(F.col("t_lat").alias("lat"), F.col("t_lon").alias("lon"))
            .agg(F.sum(F.col("s_w") * (F.col("s_d") - at_least)).alias("gain")))


def station_site_selection(incidents_df: DataFrame, stations: DataFrame, k: int = 3,
                           cell_deg: float = 0.01, tie_tolerance: float = 1e-9) -> DataFrame:
    """Add ``k`` station sites, one at a time, each among the distinct incident points the
    one that most reduces the total distance from incidents to their nearest site.

    A candidate c reduces the total by the sum of ``w * (d(p) - dist(p, c))`` over demand points
    p closer to c than to their nearest site (distance d(p)). Candidates are first bounded by
    cells of ``cell_deg``: what a site anywhere in a cell could save at most. Only those in
    cells whose bound reaches the best saving found in the most promising cell are scored one
    by one, so the pairs formed grow with the points, not with their square.
    Totals within ``tie_tolerance`` (relative) tie, and ties go to the lower lat, then lon.
    Returns ``step, lat, lon, mean_distance_km`` (mean nearest-site distance after the step).
    """
    spark = incidents_df.sparkSession
    checkpoint_dir(spark)  # fail early when no shared checkpoint folder is configured
    demand = (with_nearest_station(weighted_points(incidents_df), stations)
              .select("lat", "lon", "w", F.col("nearest_distance_km").alias("d"))
              .checkpoint(eager=True))
    if demand.where(F.col("d").isNull()).limit(1).count() > 0:
        raise ValueError("station site selection needs at least one station with coordinates")
    middle = {f"cell_{c}": (F.floor(F.col(c) / cell_deg) + 0.5) * cell_deg for c in ("lat", "lon")}
    candidates = demand.select("lat", "lon").withColumns(middle)
    cells = candidates.select(F.col("cell_lat").alias("lat"), F.col("cell_lon").alias("lon")).distinct()
    # From the middle of a cell to a corner, with a margin for rounding and curvature.
    reach_km = 1.01 * EARTH_RADIUS_KM * math.radians(cell_deg) / math.sqrt(2)
    results = []
    for step in range(1, k + 1):
        total = demand.agg(F.sum(F.col("w") * F.col("d")).alias("t")).first()["t"] or 0.0
        bounds = (_savings(demand, cells, cell_deg, reach_km)
                  .select(F.col("lat").alias("cell_lat"), F.col("lon").alias("cell_lon"),
                          F.col("gain").alias("bound")).checkpoint(eager=True))
        bounded = candidates.join(bounds, ["cell_lat", "cell_lon"], "left").fillna(0.0, ["bound"])
        first = bounds.orderBy(F.desc("bound"), "cell_lat", "cell_lon").limit(1)
        found = _savings(demand, candidates.join(first, ["cell_lat", "cell_lon"]), cell_deg)
        least = (found.agg(F.max("gain")).first()[0] or 0.0) - 2 * total * tie_tolerance
        open_sites = bounded.where(F.col("bound") >= least).select("lat", "lon")
        scored = (open_sites.join(_savings(demand, open_sites, cell_deg), ["lat", "lon"], "left")
                  .select("lat", "lon", (F.lit(float(total)) - F.coalesce("gain", F.lit(0.0)))
                          .alias("new_total")).checkpoint(eager=True))
        best_total = scored.agg(F.min("new_total")).first()[0]
        if best_total is None:
            break  # no incident has a place
        tied = scored.where(F.col("new_total") <= best_total + abs(best_total) * tie_tolerance)
        best = tied.agg(F.min(F.struct("lat", "lon")).alias("b")).first()["b"]
        blat, blon = float(best["lat"]), float(best["lon"])
        new_d = haversine_km("lat", "lon", F.lit(blat), F.lit(blon))
        demand = demand.withColumn("d", F.least(F.col("d"), new_d)).checkpoint(eager=True)
        mean = demand.agg((F.sum(F.col("w") * F.col("d")) / F.sum("w")).alias("m")).first()["m"]
        results.append((step, blat, blon, float(mean)))
    return spark.createDataFrame(
        results, "step bigint, lat double, lon double, mean_distance_km double")


def run_station_site_selection(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return station_site_selection(incidents(raw, ["lat", "lon"]),
                                  typed_stations(raw.stations))
