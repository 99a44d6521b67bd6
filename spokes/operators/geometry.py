"""Route geometry: vertex tables, sideways offsets and extents.

Polylines are decoded with built-in functions (no Python).  The compact route
rows (one encoded string per route) are hash-partitioned by route once; the
exploded values inherit that partitioning, so the running sums and the
neighbour lookups over each route's vertices need no second shuffle of the
much larger vertex rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.polyline import PRECISION, chunk_value, value_chunks

PAIR = ["origin_id", "dest_id"]
# Degrees per metre used for the sideways shift, on both axes.
METRES_PER_DEGREE = 55000.0


def route_vertices(routes: DataFrame, path: str = "encodedPolyline") -> DataFrame:
    """One row per decoded vertex: ``origin_id, dest_id, seq, lat, lon``.

    Value ``k`` of a polyline is a latitude delta when ``k`` is even and a
    longitude delta when odd; vertex ``k // 2`` is the running sum of each
    axis up to its longitude value.
    """
    chunks = (routes.select(*PAIR, F.col(path).alias("_poly"))
              .repartition(*PAIR)
              .select(*PAIR, value_chunks("_poly").alias("_chunks"))
              .where(F.col("_chunks").isNotNull()))
    values = chunks.select(*PAIR, F.posexplode("_chunks").alias("_k", "_chunk")).select(
        *PAIR, "_k", chunk_value("_chunk").alias("_v"))
    w = (Window.partitionBy(*PAIR).orderBy("_k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_lat = F.col("_k") % 2 == 0
    summed = values.select(*PAIR, "_k",
                           F.sum(F.when(is_lat, F.col("_v"))).over(w).alias("_lat"),
                           F.sum(F.when(~is_lat, F.col("_v"))).over(w).alias("_lon"))
    return summed.where(~is_lat).select(
        *PAIR, (F.col("_k") / 2).cast("int").alias("seq"),
        (F.col("_lat") / PRECISION).alias("lat"), (F.col("_lon") / PRECISION).alias("lon"))


def route_offset(vertices: DataFrame, metres: float = 12.0) -> DataFrame:
    """Shift each vertex to the right of travel by ``metres`` (as degrees / 55000)."""
    w = Window.partitionBy(*PAIR).orderBy("seq")
    shift = metres / METRES_PER_DEGREE
    v = vertices.select(
        *PAIR, "seq", "lat", "lon",
        F.coalesce(F.lag("lat").over(w), F.col("lat")).alias("_plat"),
        F.coalesce(F.lag("lon").over(w), F.col("lon")).alias("_plon"),
        F.coalesce(F.lead("lat").over(w), F.col("lat")).alias("_nlat"),
        F.coalesce(F.lead("lon").over(w), F.col("lon")).alias("_nlon"))
    dlat = F.col("_nlat") - F.col("_plat")
    dlon = F.col("_nlon") - F.col("_plon")
    length = F.sqrt(dlat * dlat + dlon * dlon)
    moved = length > 0
    return v.select(
        *PAIR, "seq",
        F.when(moved, F.col("lat") - dlon / length * shift).otherwise(F.col("lat")).alias("lat"),
        F.when(moved, F.col("lon") + dlat / length * shift).otherwise(F.col("lon")).alias("lon"))


def route_extents(vertices: DataFrame) -> DataFrame:
    """Per route: bounding box, first and last vertex; plus one row for all routes."""
    per = vertices.groupBy(*PAIR).agg(
        F.min("lat").alias("min_lat"), F.min("lon").alias("min_lon"),
        F.max("lat").alias("max_lat"), F.max("lon").alias("max_lon"),
        F.min_by(F.struct("lat", "lon"), "seq").alias("_first"),
        F.max_by(F.struct("lat", "lon"), "seq").alias("_last"))
    per = per.select(*PAIR, "min_lat", "min_lon", "max_lat", "max_lon",
                     F.col("_first.lat").alias("first_lat"), F.col("_first.lon").alias("first_lon"),
                     F.col("_last.lat").alias("last_lat"), F.col("_last.lon").alias("last_lon"))
    total = per.agg(F.min("min_lat").alias("min_lat"), F.min("min_lon").alias("min_lon"),
                    F.max("max_lat").alias("max_lat"), F.max("max_lon").alias("max_lon"))
    total = total.where(F.col("min_lat").isNotNull()).select(
        F.lit(None).cast("string").alias("origin_id"), F.lit(None).cast("string").alias("dest_id"),
        "min_lat", "min_lon", "max_lat", "max_lon",
        *[F.lit(None).cast("double").alias(c) for c in ("first_lat", "first_lon", "last_lat", "last_lon")])
    return per.unionByName(total)
