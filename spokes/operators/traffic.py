"""Trips per small map cell: which cells each route's path crosses, weighted by its trips.

Coordinates are whole numbers of 0.00001 degree, so crossings are found in
integer arithmetic and a path along a cell's edge always falls on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.polyline import PRECISION

PAIR = ["origin_id", "dest_id"]
# Cell size in units of 0.00001 degree: 0.001 degree of latitude, 0.002 of longitude.
CELL_LAT, CELL_LON = 100, 200


def _floor_div(a: Column, b: Column) -> Column:
    return ((a - F.pmod(a, b)) / b).cast("long")


def crossed_cells(vertices: DataFrame) -> DataFrame:
    """Distinct ``origin_id, dest_id, cell_y, cell_x`` touched by the lines between a route's vertices.

    A cell holds its southern and western edge.  Each line is taken northwards and cut at the cell
    rows' edges; within a row it runs over consecutive cells.
    """
    unit = [F.round(F.col(c) * PRECISION).cast("long").alias(a) for c, a in (("lat", "y"), ("lon", "x"))]
    here = F.struct("y", "x")
    following = F.lead(here).over(Window.partitionBy(*PAIR).orderBy("seq"))
    lines = (vertices.select(*PAIR, "seq", *unit).select(*PAIR, here.alias("p"), F.coalesce(following, here).alias("q"))
             .select(*PAIR, F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")))
    ay, ax, by, bx = F.col("a.y"), F.col("a.x"), F.col("b.y"), F.col("b.x")
    height, width, row = by - ay, bx - ax, F.col("cell_y")
    rows = lines.withColumn("cell_y", F.explode(F.sequence(
        _floor_div(ay, F.lit(CELL_LAT)), _floor_div(by, F.lit(CELL_LAT)))))

    def cell_at(y: Column, less: Column) -> Column:
        return _floor_div(ax * height + (y - ay) * width - less, height * CELL_LON)

    # the row's northern edge belongs to the next row: an eastward line stops just short of it
    north = (row + 1) * CELL_LAT
    short = F.when((by >= north) & (width > 0), 1).otherwise(0)
    level = height == 0
    enters = F.when(level, _floor_div(ax, F.lit(CELL_LON))).otherwise(
        cell_at(F.greatest(ay, row * CELL_LAT), F.lit(0)))
    leaves = F.when(level, _floor_div(bx, F.lit(CELL_LON))).otherwise(cell_at(F.least(by, north), short))
    return rows.select(*PAIR, "cell_y", F.explode(F.sequence(enters, leaves)).alias("cell_x")).distinct()


def street_traffic_map(vertices: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Per touched cell: how many routes cross it and the sum of their trips."""
    return (crossed_cells(vertices).join(pair_counts.select(*PAIR, "count"), PAIR)
            .groupBy("cell_y", "cell_x").agg(F.count("*").alias("routes"), F.sum("count").alias("trips")))
