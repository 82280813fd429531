"""Lookup joins: reverse geocoding, assigned station, semi joins and forced join strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import whole_number

# Join strategies that can be forced with a hint, by their Spark hint names.
# "grouped" gathers the ZIP codes of a point before the join, so each incident is joined once.
JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash", "grouped")

# Default bound on rows for a lookup table to be broadcast. Lookups below it are shipped
# whole to every task; above it the join is left to Spark (sort-merge, or adaptive
# re-planning once the real size is known).
BROADCAST_MAX_ROWS = 100_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven to be within ``max_rows``;
    otherwise unchanged, so Spark picks a shuffled join."""
    return F.broadcast(df) if fits(df, max_rows) else df


def with_strategy(right: DataFrame, strategy: str | None,
                  max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The right side of a join with a forced strategy hint; None leaves the choice to Spark.

    A broadcast ships the whole right side to every task, so a right side of more than
    ``max_broadcast_rows`` rows gets a merge join instead, which gives the same rows.
    """
    if strategy is None:
        return right
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {JOIN_STRATEGIES}")
    if strategy == "broadcast" and not fits(right, max_broadcast_rows):
        strategy = "merge"
    return right if strategy == "grouped" else right.hint(strategy)


def join_geocode(points: DataFrame, geocodes: DataFrame, strategy: str | None = None,
                 how: str = "inner") -> DataFrame:
    """Attach ZIP codes by exact numeric equality of both coordinates.

    A point listed n times gives n rows; unmatched points drop (``how="inner"``). Both sides
    must hold doubles parsed straight from text, never rounded. Without a forced strategy the
    geocode table is broadcast when it is proven to be within the broadcast bound; otherwise
    Spark shuffles both sides, and adaptive execution splits a partition made large by a hot
    point.
    """
    if strategy == "grouped":
        rest = [c for c in geocodes.columns if c not in ("lat", "lon")]
        listed = geocodes.groupBy("lat", "lon").agg(F.collect_list(F.struct(*rest)).alias("_listed"))
        joined = points.join(listed, on=["lat", "lon"], how=how)
        return joined.select("*", F.explode_outer("_listed").alias("_one")).select(
            *(c for c in joined.columns if c != "_listed"), *(F.col(f"_one.{c}") for c in rest))
    right = bounded_broadcast(geocodes) if strategy is None else with_strategy(geocodes,
                                                                               strategy)
    return points.join(right, on=["lat", "lon"], how=how)


def join_assigned_site(df: DataFrame, sites: DataFrame, area_col: str = "area",
                       site_key: str = "precinct", how: str = "inner",
                       max_sites: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach the station serving each row's area; ``01`` matches precinct 1.

    Both keys compare as whole numbers; an area that is not a number matches nothing. The
    station list is broadcast when its size is within ``max_sites``.
    """
    keyed = df.withColumn("_area_number", whole_number(area_col))
    right = bounded_broadcast(sites, max_sites)
    joined = keyed.join(right, keyed["_area_number"] == right[site_key], how)
    return joined.drop("_area_number")


def join_anti(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    return df.join(keys, on=on, how="left_anti")
