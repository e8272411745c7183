"""Proximity pairs through a grid join: no cross join, only neighbouring cells are compared."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigtable.functions.numbers import haversine_m
from gigtable.operators.graph import connected_components
from gigtable.sources.tables import materialize

EARTH_RADIUS_M = 6_371_000.0


def pairs_within(points: DataFrame, key: str, lat: str, lon: str, max_m: float, max_abs_lat: float) -> DataFrame:
    """Unordered pairs (key_a < key_b) of points at most ``max_m`` metres apart.

    Points fall into cells at least ``max_m`` wide (longitude cells sized for the highest
    latitude ``max_abs_lat`` the points can have); each point is compared only with points of its
    own and the 8 neighbouring cells, then the exact great-circle distance decides.
    """
    m_per_deg = EARTH_RADIUS_M * math.pi / 180.0
    dlat = max_m * 1.01 / m_per_deg
    dlon = max_m * 1.01 / (m_per_deg * math.cos(math.radians(max_abs_lat)))
    cells = points.select(F.col(key), F.col(lat), F.col(lon),
                          F.floor(F.col(lat) / dlat).alias("_cy"), F.floor(F.col(lon) / dlon).alias("_cx"))
    a = cells.select(F.col(key).alias("a"), F.col(lat).alias("lat_a"), F.col(lon).alias("lon_a"), "_cy", "_cx")
    offsets = F.array(*[F.struct(F.lit(i).alias("dy"), F.lit(j).alias("dx")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    b = cells.select(F.col(key).alias("b"), F.col(lat).alias("lat_b"), F.col(lon).alias("lon_b"),
                     F.explode(offsets).alias("o"), "_cy", "_cx") \
        .select("b", "lat_b", "lon_b", (F.col("_cy") + F.col("o.dy")).alias("_cy"), (F.col("_cx") + F.col("o.dx")).alias("_cx"))
    cand = a.join(b, ["_cy", "_cx"]).where(F.col("a") < F.col("b"))
    dist = haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"), EARTH_RADIUS_M)
    return cand.select("a", "b", dist.alias("distance_m")).where(F.col("distance_m") <= max_m)


def density_clusters(points: DataFrame, max_m: float, least: int, max_abs_lat: float) -> DataFrame:
    """(point, is_core, area) for each distinct ``point``, a struct of ``Latitude`` and ``Longitude``.

    A core has ``least`` points or more within ``max_m`` metres, itself included. Cores near each other share an area, named after the
    smallest of them; any other point joins the area of its closest near core (ties to the smaller one), or none.
    """
    points = materialize(points.select("point").distinct(), "points")
    near = materialize(pairs_within(points.select("point", "point.*"), "point", "Latitude", "Longitude", max_m, max_abs_lat), "near_points")
    both = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance_m"))
    cores = points.join(both.groupBy(F.col("a").alias("point")).agg(F.count(F.lit(1)).alias("n")), "point", "left") \
        .where(F.coalesce("n", F.lit(0)) + 1 >= least).select(F.col("point").alias("core"))
    cores = materialize(cores, "cores")
    linked = near.join(cores, F.col("a") == F.col("core"), "left_semi").join(cores, F.col("b") == F.col("core"), "left_semi")
    areas = connected_components(cores.select(F.col("core").alias("id")), linked.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    edge = both.join(areas, F.col("b") == F.col("id")).groupBy(F.col("a").alias("point")).agg(F.min(F.struct("distance_m", "id", "component")).alias("closest"))
    return points.join(areas, F.col("point") == F.col("id"), "left").join(edge, "point", "left").select(
        "point", F.col("id").isNotNull().alias("is_core"), F.coalesce("component", "closest.component").alias("area"))
