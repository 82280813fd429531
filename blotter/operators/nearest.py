"""Nearest site for every point, without pairing points with sites in a join.

A station list is small and does not grow with the incidents. When its size is proven to be
within a bound (``MAX_LITERAL_SITES``), the sites become literals in the query plan and each
point takes the nearest one, ties going to the lower site key; no fact row is shuffled.
Two formulations exist:

* per-site expressions (up to ``MAX_UNROLLED_SITES`` sites): each distance is a compact
  expression, the nearest is ``least`` over them and its site the first position holding
  that distance. Whole-stage code generation compiles it, so it is the fast choice per row;
* one ``array_min`` over a literal array of sites: a small plan, interpreted per row, the
  cheaper choice when the rows are few (distinct points) and planning dominates.

The result passes through ``observe``, which keeps the optimizer from pushing filters on the
distance below the search or copying the search into later expressions. Above the literal
bound the search runs as an exact grid join (:mod:`blotter.operators.grid`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km, haversine_term
from blotter.operators.grid import nearest_site_by_grid

MAX_UNROLLED_SITES = 32
MAX_LITERAL_SITES = 2_000


def located_sites(sites: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Sites with both coordinates; a site without them can be nobody's nearest."""
    return sites.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())


def _literal(value, dtype):
    return F.lit(value).cast(dtype)


def site_array(rows, key: str, carry, types) -> Column:
    """A literal array of site structs (lat, lon, key, carried columns)."""
    structs = []
    for r in rows:
        fields = [_literal(r["lat"], "double").alias("lat"),
                  _literal(r["lon"], "double").alias("lon"),
                  _literal(r[key], types[key]).alias(key)]
        fields += [_literal(r[c], types[c]).alias(c) for c in carry]
        structs.append(F.struct(*fields))
    return F.array(*structs)


def nearest_in_array(sites: Column, lat: Column, lon: Column, key: str, carry) -> Column:
    """Struct (distance_km, key, carried...) of the nearest site; ties to the lower key."""
    return F.array_min(F.transform(sites, lambda s: F.struct(
        haversine_km(lat, lon, s["lat"], s["lon"]).alias("distance_km"),
        s[key].alias(key),
        *[s[c].alias(c) for c in carry])))


def _key_order(value):
    return (value is not None, value)


def _distance_to(lat: Column, lon: Column, site_lat: float, site_lon: float) -> Column:
    """Haversine km from a point to a fixed site, as compact, unconditional code.

    For valid latitudes the haversine term h is a sum of non-negative terms and, for any two
    points closer than nearly antipodal, below 1, so :func:`haversine_km`'s clamp never
    changes it and the value here is the same to the last bit. Leaving the clamp out keeps
    NULL coordinates NULL without a ``CASE`` (``least``-based clamps skip NULLs), and keeps
    the expression unconditional so that subexpression elimination can share it.
    """
    h = haversine_term(lat, lon, _literal(site_lat, "double"), _literal(site_lon, "double"))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def with_nearest_unrolled(points: DataFrame, rows, lat: str, lon: str, key: str, carry,
                          types, out: str) -> DataFrame:
    """``points`` with struct column ``out`` = (distance_km, key, carried...) of the nearest
    site, as plain expressions that whole-stage code generation compiles.

    Sites are sorted by key. The nearest distance is ``least`` over the per-site distances
    and its site is the first position holding that distance (``array_position``), so ties
    go to the lower key; key and carried values are looked up by position in literal
    arrays. A NULL coordinate makes every distance, hence all fields, NULL. Everything is
    unconditional and sits in one projection, where subexpression elimination computes each
    distance once. The per-site code is compact on purpose: the JVM does not compile very
    large generated methods, and a bulkier expression repeated for every site would fall
    back to interpretation and run many times slower.
    """
    ordered = sorted(rows, key=lambda r: _key_order(r[key]))
    la, lo = F.col(lat), F.col(lon)
    distances = [_distance_to(la, lo, r["lat"], r["lon"]) for r in ordered]
    nearest = F.least(*distances) if len(distances) > 1 else distances[0]
    # 0-based index of the nearest site; NULL for a NULL point. ``get`` returns NULL for a
    # NULL index (``element_at`` on a literal array does not, in generated code).
    index = F.array_position(F.array(*distances), nearest).cast("int") - 1
    lookup = {c: F.array(*[_literal(r[c], types[c]) for r in ordered]) for c in (key, *carry)}
    site = F.struct(nearest.alias("distance_km"),
                    *[F.get(arr, index).alias(c) for c, arr in lookup.items()])
    return points.withColumn(out, site)


def collect_bounded(sites: DataFrame, columns, max_rows: int):
    """The rows of ``sites`` when there are at most ``max_rows`` of them, else None."""
    rows = sites.select(*columns).limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def nearest_site(points: DataFrame, sites: DataFrame, key: str = "precinct",
                 carry=("division",), prefix: str = "nearest_", lat: str = "lat",
                 lon: str = "lon", max_literal_sites: int = MAX_LITERAL_SITES,
                 unrolled: bool | None = None) -> DataFrame:
    """``points`` with ``{prefix}{key}``, ``{prefix}{carried}`` and ``{prefix}distance_km``.

    Sites are rows with ``lat``, ``lon``, ``key`` and the ``carry`` columns; sites missing a
    coordinate are ignored. Points whose coordinates are NULL, and all points when there are
    no sites, get NULLs.

    ``unrolled`` picks the formulation: one compiled expression per site (fastest per row,
    but a large plan to optimise and compile) or one small ``array_min`` over a literal
    array (interpreted per row, cheap to plan). By default per-site expressions are used up
    to ``MAX_UNROLLED_SITES`` sites; callers that search only distinct points, where
    planning dominates, pass ``unrolled=False``.
    """
    carry = tuple(carry)
    rows = collect_bounded(located_sites(sites), ["lat", "lon", key, *carry],
                           max_literal_sites)
    if rows is None:
        return nearest_site_by_grid(points, sites, key=key, carry=carry, prefix=prefix,
                                    lat=lat, lon=lon)
    types = {f.name: f.dataType for f in sites.select(key, *carry).schema.fields}
    la, lo = F.col(lat), F.col(lon)
    tmp = "_nearest"
    if not rows:
        empty = T.StructType([T.StructField("distance_km", T.DoubleType())]
                             + [T.StructField(c, types[c]) for c in (key, *carry)])
        out = points.withColumn(tmp, F.lit(None).cast(empty))
    elif (len(rows) <= MAX_UNROLLED_SITES) if unrolled is None else unrolled:
        out = with_nearest_unrolled(points, rows, lat, lon, key, carry, types, tmp)
    else:
        arr = site_array(rows, key, carry, types)
        out = points.withColumn(tmp, F.when(la.isNotNull() & lo.isNotNull(),
                                            nearest_in_array(arr, la, lo, key, carry)))
    columns = (out.withColumns({
        f"{prefix}{key}": F.col(tmp)[key],
        **{f"{prefix}{c}": F.col(tmp)[c] for c in carry},
        f"{prefix}distance_km": F.col(tmp)["distance_km"],
    }).drop(tmp))
    # Counting the searched points through ``observe`` also fences the search off from the
    # optimizer: a later filter on the distance is not pushed below it (nor, across an
    # aggregation on the point, below that), and the search is never copied into later
    # expressions, so it runs exactly once per row.
    return columns.observe(f"nearest_site_{uuid.uuid4().hex[:12]}",
                           F.count(F.lit(1)).alias("points_searched"))
