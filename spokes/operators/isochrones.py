"""Isochrones: how far one can ride from each station in 5, 10, 15 and 20 minutes.

Pipeline (all per network of stations):

1. ``station_triangulation`` -- Delaunay triangles over station locations in
   raw degrees.  The triangles incident to a station p are found from p's
   point of view: inverting nearby stations around p turns "circle through
   p, a, b holds no other station" into "a'b' is a convex-hull edge of the
   inverted stations with p's side inside".  Candidates come from the grid
   cells around p, widening only for stars that cannot yet be certified, so
   each station's group holds its neighbourhood rather than the whole
   network; a triangle found from its three corners is kept once.
2. ``travel_time_grid`` -- each grid point is located in its triangle with a
   bounding-box bucket join, giving three barycentric weights per point,
   computed once for all origins.  The weights are a sparse matrix of the grid's
   size, sent to every task once and applied to each origin's travel times.
3. ``isochrones_of_matrix`` -- the same, followed by marching squares on the
   origin's grid in one grouped-map call, so that only travel times are
   shuffled; one ring per band.  ``isochrone_polygons`` does it for given grids.
4. ``isochrone_bands`` and ``isochrones_by_station`` -- reshape the rings.
"""

from __future__ import annotations

import json
import math
import sys
import functools
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.session import checkpoint_root

# The grouped-map functions below run in Python workers; shipping this module
# by value lets workers run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounding box of the city grid, in degrees, and its default resolution.
GRID_LAT = (59.898, 59.955)
GRID_LON = (10.648, 10.818)
GRID_N = 100
# Minutes given to grid points outside the station hull or with an unknown value.
FILL_MINUTES = 60.0
# Travel-time bands contoured into polygons, in minutes.
BANDS = (5, 10, 15, 20)


def _spread(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt by ``key`` over all cores: few bytes may mean much work, and by size they would go to one task."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)


# ---- triangulation ------------------------------------------------------

def merged_points(stations: DataFrame) -> DataFrame:
    """Station points ``(id, x = lon, y = lat)``; coincident stations merge into the smallest id."""
    return (stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .groupBy(F.col("lon").alias("x"), F.col("lat").alias("y"))
            .agg(F.min("id").alias("id"))
            .select("id", "x", "y"))


def _orient(p: tuple[int, int, int], q: tuple[int, int, int], r: tuple[int, int, int]) -> int:
    """Orientation of three points in homogeneous integer form ``(X, Y, W)``, ``W > 0``.

    Positive when ``p, q, r`` turn counter-clockwise, 0 when collinear; exact.
    """
    return (p[0] * (q[1] * r[2] - q[2] * r[1]) - p[1] * (q[0] * r[2] - q[2] * r[0])
            + p[2] * (q[0] * r[1] - q[1] * r[0]))


def _hull_ccw(pts: list[tuple[int, int, int]]) -> list[int]:
    """Indices of the strict convex hull, counter-clockwise (collinear points dropped).

    Exact integer arithmetic, so points on a common line are recognised as
    such whatever the rounding of their coordinates.
    """
    def lexicographic(i: int, j: int) -> int:
        a, b = pts[i], pts[j]
        dx = a[0] * b[2] - b[0] * a[2]
        if dx:
            return -1 if dx < 0 else 1
        dy = a[1] * b[2] - b[1] * a[2]
        return -1 if dy < 0 else (1 if dy > 0 else 0)

    order = sorted(range(len(pts)), key=functools.cmp_to_key(lexicographic))
    lower: list[int] = []
    for i in order:
        while len(lower) >= 2 and _orient(pts[lower[-2]], pts[lower[-1]], pts[i]) <= 0:
            lower.pop()
        lower.append(i)
    upper: list[int] = []
    for i in reversed(order):
        while len(upper) >= 2 and _orient(pts[upper[-2]], pts[upper[-1]], pts[i]) <= 0:
            upper.pop()
        upper.append(i)
    return lower[:-1] + upper[:-1]


def _star_rows(cid, cx: float, cy: float, ids: np.ndarray, xs: np.ndarray, ys: np.ndarray,
               radius: float, final: bool) -> tuple[list[list[str]], bool]:
    """Delaunay triangles incident to one centre, from a candidate set.

    Inverting the candidates around the centre p turns "the circle through
    p, a, b holds no other candidate" into "a'b' is a convex-hull edge of the
    inverted candidates with p's side inside".  Candidates on the circle of
    such an edge invert onto the edge itself; p and they form a cocircular
    polygon, which every station triangulates the same way: as a fan from
    the polygon's smallest id.  Coordinates are doubles, which are exact
    binary fractions; scaled by a common power of two they become integers,
    and an inverted point is kept as ``(dx, dy, dx^2 + dy^2)`` in homogeneous
    form, so every test is an exact integer determinant and all stations
    agree on which points are cocircular.

    The star is certain for the whole station set when it closes around p
    (p inside the inverted hull) and every circumcircle lies within
    ``radius`` of p, because every station within ``radius`` is a
    candidate.  With ``final`` the candidates are all stations and the star
    is certain as it is.
    """
    ratios = [float(v).as_integer_ratio() for v in (cx, cy, *xs, *ys)]
    scale = max(den for _, den in ratios)
    ints = [num * (scale // den) for num, den in ratios]
    px, py = ints[0], ints[1]
    n = len(xs)
    inv: list[tuple[int, int, int]] = []
    names: list[str] = []
    offsets: list[tuple[float, float]] = []
    for k in range(n):
        dx, dy = ints[2 + k] - px, ints[2 + n + k] - py
        if dx or dy:
            inv.append((dx, dy, dx * dx + dy * dy))
            names.append(str(ids[k]))
            offsets.append((float(xs[k]) - cx, float(ys[k]) - cy))
    if len(inv) < 2:
        return [], final
    hull = _hull_ccw(inv)
    if len(hull) < 2:
        return [], final
    # Float copies pick the few candidates worth an exact on-edge test.
    fx = np.array([q[0] / q[2] for q in inv])
    fy = np.array([q[1] / q[2] for q in inv])
    origin = (0, 0, 1)
    centre = str(cid)
    rows: set[tuple[str, str, str]] = set()
    widest, facing = 0.0, 0
    for k in range(len(hull)):
        a, b = hull[k], hull[(k + 1) % len(hull)]
        # The centre (origin of the inversion) must lie strictly to the left
        # of the counter-clockwise hull edge a -> b.
        if _orient(inv[a], inv[b], origin) <= 0:
            continue
        facing += 1
        fex, fey = fx[b] - fx[a], fy[b] - fy[a]
        frx, fry = fx - fx[a], fy - fy[a]
        near = np.abs(fex * fry - fey * frx) <= 1e-9 * np.hypot(fex, fey) * (np.hypot(frx, fry) + 1e-300)
        on_edge = []
        for c in np.nonzero(near)[0]:
            c = int(c)
            if _orient(inv[a], inv[b], inv[c]) == 0:
                t = Fraction(inv[c][0], inv[c][2]) - Fraction(inv[a][0], inv[a][2])
                u = Fraction(inv[c][1], inv[c][2]) - Fraction(inv[a][1], inv[a][2])
                ex = Fraction(inv[b][0], inv[b][2]) - Fraction(inv[a][0], inv[a][2])
                ey = Fraction(inv[b][1], inv[b][2]) - Fraction(inv[a][1], inv[a][2])
                along = (t * ex + u * ey) / (ex * ex + ey * ey)
                if 0 <= along <= 1:
                    on_edge.append((along, names[c]))
        q = [name for _, name in sorted(on_edge)]
        polygon = [centre] + q
        m = min(polygon)
        if m == centre:
            rows.update(tuple(sorted((centre, q[i], q[i + 1]))) for i in range(len(q) - 1))
        else:
            if q[-1] != m:
                rows.add(tuple(sorted((m, q[-1], centre))))
            if q[0] != m:
                rows.add(tuple(sorted((m, centre, q[0]))))
        # Diameter of the polygon's circle (through p, a, b) with p at the origin.
        (ax, ay), (bx, by) = offsets[a], offsets[b]
        cross = abs(ax * by - ay * bx)
        diameter = (math.sqrt((ax * ax + ay * ay) * (bx * bx + by * by) * ((ax - bx) ** 2 + (ay - by) ** 2)) / cross
                    if cross > 0 else math.inf)
        widest = max(widest, diameter)
    closed = len(hull) >= 3 and facing == len(hull)
    return [list(r) for r in sorted(rows)], final or (closed and widest <= radius)


STAR_SCHEMA = "cid string, a_id string, b_id string, c_id string, certain boolean"


def _stars(radius: float, final: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cid = pdf["cid"].iloc[0]
        rows, certain = _star_rows(cid, float(pdf["cx"].iloc[0]), float(pdf["cy"].iloc[0]),
                                   pdf["id"].to_numpy(), pdf["x"].to_numpy(dtype=float),
                                   pdf["y"].to_numpy(dtype=float), radius, final)
        if not certain:
            rows = [[None, None, None]]
        return pd.DataFrame([[cid, *r, certain] for r in rows],
                            columns=["cid", "a_id", "b_id", "c_id", "certain"])
    return run


TRIANGLE_SCHEMA = "a_id string, b_id string, c_id string"


def station_triangulation(stations: DataFrame, neighbours: float = 9.0) -> DataFrame:
    """Delaunay triangles ``a_id < b_id < c_id`` over station locations (x = lon, y = lat).

    Each station's star is found from the stations in the 3 x 3 block of
    grid cells around it (cells of side ``radius``, an equi-join on cell
    keys, not a cross join).  Stations whose star is not yet certain try
    again with twice the radius; once the radius spans the whole extent the
    block holds every station and the remaining stars (typically those on
    the outer hull) are final.  The first radius expects about
    ``neighbours`` stations per cell.  Each round's stars are checkpointed
    to the shared folder, so a lost executor does not replay earlier rounds.
    """
    spark = stations.sparkSession
    checkpoint_root(spark)
    pts = merged_points(stations).checkpoint(eager=True)
    ext = pts.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"),
                  F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    empty = spark.createDataFrame([], TRIANGLE_SCHEMA)
    if ext["n"] < 3:
        return empty
    span = math.hypot(ext["x1"] - ext["x0"], ext["y1"] - ext["y0"])
    if span == 0:
        return empty
    radius = span * math.sqrt(neighbours / ext["n"])
    pending = pts.select(F.col("id").alias("cid"), F.col("x").alias("cx"), F.col("y").alias("cy"))
    found = []
    while True:
        final = radius >= span
        gx = F.floor((F.col("x") - ext["x0"]) / radius).cast("long")
        gy = F.floor((F.col("y") - ext["y0"]) / radius).cast("long")
        block = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                          for i in (-1, 0, 1) for j in (-1, 0, 1)])
        cand = (pts.select("id", "x", "y", gx.alias("_gx"), gy.alias("_gy"), F.explode(block).alias("_o"))
                .select("id", "x", "y", (F.col("_gx") + F.col("_o.i")).alias("gx"),
                        (F.col("_gy") + F.col("_o.j")).alias("gy")))
        centres = pending.select("cid", "cx", "cy",
                                 F.floor((F.col("cx") - ext["x0"]) / radius).cast("long").alias("gx"),
                                 F.floor((F.col("cy") - ext["y0"]) / radius).cast("long").alias("gy"))
        stars = (_spread(centres.join(cand, ["gx", "gy"]).select("cid", "cx", "cy", "id", "x", "y"), "cid")
                 .groupBy("cid").applyInPandas(_stars(radius, final), STAR_SCHEMA)
                 .checkpoint(eager=True))
        found.append(stars.where(F.col("certain") & F.col("a_id").isNotNull()).select("a_id", "b_id", "c_id"))
        if final:
            break
        pending = (stars.where(~F.col("certain")).select("cid")
                   .join(pts.select(F.col("id").alias("cid"), F.col("x").alias("cx"), F.col("y").alias("cy")),
                         "cid"))
        if pending.isEmpty():
            break
        radius *= 2.0
    tri = found[0]
    for more in found[1:]:
        tri = tri.unionByName(more)
    return tri.distinct()


# ---- grid interpolation -------------------------------------------------

def grid_points(spark, n: int = GRID_N, lat: tuple[float, float] = GRID_LAT,
                lon: tuple[float, float] = GRID_LON) -> DataFrame:
    """The ``n x n`` grid: ``ix, iy, lon, lat`` with both ends included."""
    dx = (lon[1] - lon[0]) / (n - 1)
    dy = (lat[1] - lat[0]) / (n - 1)
    return spark.range(n * n).select(
        (F.col("id") % n).cast("int").alias("ix"), (F.col("id") / n).cast("int").alias("iy")
    ).select("ix", "iy", (F.lit(lon[0]) + F.col("ix") * dx).alias("lon"),
             (F.lit(lat[0]) + F.col("iy") * dy).alias("lat"))


def grid_weights(triangles: DataFrame, points: DataFrame, grid: DataFrame,
                 n: int = GRID_N, lat: tuple[float, float] = GRID_LAT,
                 lon: tuple[float, float] = GRID_LON) -> DataFrame:
    """Barycentric weights ``ix, iy, vertex_id, w`` of each grid point inside the hull.

    Each triangle is expanded into the grid cells its bounding box covers
    (a bucketed range join), joined to the grid points of those cells, and
    kept where the point lies inside.  A point on a shared edge goes to the
    first triangle in id order only.
    """
    p = points.select("id", "x", "y")
    t = (triangles
         .join(p.select(F.col("id").alias("a_id"), F.col("x").alias("x1"), F.col("y").alias("y1")), "a_id")
         .join(p.select(F.col("id").alias("b_id"), F.col("x").alias("x2"), F.col("y").alias("y2")), "b_id")
         .join(p.select(F.col("id").alias("c_id"), F.col("x").alias("x3"), F.col("y").alias("y3")), "c_id"))
    dx = (lon[1] - lon[0]) / (n - 1)
    dy = (lat[1] - lat[0]) / (n - 1)

    def cell_range(lo_c, hi_c, origin, step):
        first = F.greatest(F.ceil((lo_c - origin) / step - 1e-9), F.lit(0)).cast("int")
        last = F.least(F.floor((hi_c - origin) / step + 1e-9), F.lit(n - 1)).cast("int")
        return first, last

    ix0, ix1 = cell_range(F.least("x1", "x2", "x3"), F.greatest("x1", "x2", "x3"), lon[0], dx)
    iy0, iy1 = cell_range(F.least("y1", "y2", "y3"), F.greatest("y1", "y2", "y3"), lat[0], dy)
    t = t.select("*", ix0.alias("ix0"), ix1.alias("ix1"), iy0.alias("iy0"), iy1.alias("iy1")).where(
        (F.col("ix0") <= F.col("ix1")) & (F.col("iy0") <= F.col("iy1")))
    cells = t.select("*", F.explode(F.sequence("ix0", "ix1")).alias("ix")).select(
        "*", F.explode(F.sequence("iy0", "iy1")).alias("iy"))
    j = cells.join(grid, ["ix", "iy"])
    x, y = F.col("lon"), F.col("lat")
    det = (F.col("y2") - F.col("y3")) * (F.col("x1") - F.col("x3")) + (F.col("x3") - F.col("x2")) * (F.col("y1") - F.col("y3"))
    l1 = ((F.col("y2") - F.col("y3")) * (x - F.col("x3")) + (F.col("x3") - F.col("x2")) * (y - F.col("y3"))) / det
    l2 = ((F.col("y3") - F.col("y1")) * (x - F.col("x3")) + (F.col("x1") - F.col("x3")) * (y - F.col("y3"))) / det
    eps = -1e-12
    inside = j.where(det != 0).select("ix", "iy", "a_id", "b_id", "c_id", l1.alias("l1"), l2.alias("l2")) \
        .withColumn("l3", 1.0 - F.col("l1") - F.col("l2")) \
        .where((F.col("l1") >= eps) & (F.col("l2") >= eps) & (F.col("l3") >= eps))
    chosen = (inside.groupBy("ix", "iy")
              .agg(F.min_by(F.struct("a_id", "b_id", "c_id", "l1", "l2", "l3"),
                            F.struct("a_id", "b_id", "c_id")).alias("t")))
    return chosen.select("ix", "iy", F.inline(F.array(
        F.struct(F.col("t.a_id").alias("vertex_id"), F.col("t.l1").alias("w")),
        F.struct(F.col("t.b_id").alias("vertex_id"), F.col("t.l2").alias("w")),
        F.struct(F.col("t.c_id").alias("vertex_id"), F.col("t.l3").alias("w")))))


class GridInterpolation:
    """Barycentric weights of all grid points as arrays: at most three stations for each of the ``n * n`` points."""

    def __init__(self, stations: DataFrame, n: int, lat: tuple[float, float], lon: tuple[float, float]):
        self.n, self.lat, self.lon = n, lat, lon
        grid = grid_points(stations.sparkSession, n, lat, lon)
        weights = grid_weights(station_triangulation(stations), merged_points(stations), grid, n, lat, lon).toPandas()
        weights = weights.sort_values(["iy", "ix", "vertex_id"])
        self.cell = (weights["iy"] * n + weights["ix"]).to_numpy(dtype=np.int64)
        self.vertex_ids, self.vertex = np.unique(weights["vertex_id"].to_numpy(dtype=str), return_inverse=True)
        self.weight = weights["w"].to_numpy(dtype=float)

    def minutes(self, dest_ids: pd.Series, minutes: pd.Series, fill: float) -> np.ndarray:
        """The grid ``[iy, ix]`` of one origin; ``fill`` outside the hull and next to unknown times."""
        at_vertex = pd.Series(minutes.to_numpy(dtype=float), index=dest_ids).reindex(self.vertex_ids).to_numpy()
        z = np.bincount(self.cell, self.weight * at_vertex[self.vertex], self.n * self.n)
        known = np.bincount(self.cell, minlength=self.n * self.n) > 0
        return np.where(known & ~np.isnan(z), z, fill).reshape(self.n, self.n)


def travel_time_grid(matrix: DataFrame, stations: DataFrame, n: int = GRID_N,
                     fill: float = FILL_MINUTES, lat: tuple[float, float] = GRID_LAT,
                     lon: tuple[float, float] = GRID_LON) -> DataFrame:
    """Each origin's minutes interpolated onto the grid: ``origin_id, ix, iy, lon, lat, minutes``."""
    weights = matrix.sparkSession.sparkContext.broadcast(GridInterpolation(stations, n, lat, lon))
    x, y = np.tile(np.arange(n), n), np.repeat(np.arange(n), n)
    dx, dy = (lon[1] - lon[0]) / (n - 1), (lat[1] - lat[0]) / (n - 1)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        z = weights.value.minutes(pdf["dest_id"], pdf["minutes"], fill)
        return pd.DataFrame({"origin_id": pdf["origin_id"].iloc[0], "ix": x, "iy": y, "lon": lon[0] + x * dx, "lat": lat[0] + y * dy, "minutes": z.ravel()})

    return (matrix.select("origin_id", "dest_id", "minutes").groupBy("origin_id")
            .applyInPandas(run, "origin_id string, ix int, iy int, lon double, lat double, minutes double"))


# ---- contours -----------------------------------------------------------

def _contour_rings(z: np.ndarray, level: float) -> list[list[tuple[float, float]]]:
    """Closed rings around the region ``z < level`` by marching squares.

    ``z`` is indexed ``[iy, ix]``.  The grid is padded with an outside border,
    so every contour closes; a contour reaching the border runs along the
    grid's edge.  Saddle cells are resolved by the mean of their corners.
    Vertices are returned in grid index units ``(x, y)``.
    """
    ny, nx = z.shape
    p = np.full((ny + 2, nx + 2), np.inf)
    p[1:-1, 1:-1] = z
    inside = p < level
    H, W = p.shape

    def point(edge):
        kind, i, j = edge
        if kind == 0:
            a, b, ya, xa, yb, xb = p[i, j], p[i, j + 1], i, j, i, j + 1
        else:
            a, b, ya, xa, yb, xb = p[i, j], p[i + 1, j], i, j, i + 1, j
        if math.isinf(a):
            t = 1.0
        elif math.isinf(b):
            t = 0.0
        else:
            t = (level - a) / (b - a) if b != a else 0.5
        x = xa + t * (xb - xa) - 1
        y = ya + t * (yb - ya) - 1
        return (min(max(x, 0.0), nx - 1.0), min(max(y, 0.0), ny - 1.0))

    c0 = inside[:-1, :-1].astype(int)
    c1 = inside[:-1, 1:].astype(int)
    c2 = inside[1:, 1:].astype(int)
    c3 = inside[1:, :-1].astype(int)
    case = c0 + 2 * c1 + 4 * c2 + 8 * c3
    links: dict[tuple, list[tuple]] = {}

    def link(e1, e2):
        links.setdefault(e1, []).append(e2)
        links.setdefault(e2, []).append(e1)

    for i, j in zip(*np.nonzero((case > 0) & (case < 15))):
        i, j = int(i), int(j)
        e = [(0, i, j), (1, i, j + 1), (0, i + 1, j), (1, i, j)]
        k = int(case[i, j])
        if k in (5, 10):
            corners = [p[i, j], p[i, j + 1], p[i + 1, j + 1], p[i + 1, j]]
            centre_inside = bool(np.all(np.isfinite(corners))) and float(np.mean(corners)) < level
            if (k == 5) == centre_inside:
                link(e[0], e[1])
                link(e[2], e[3])
            else:
                link(e[3], e[0])
                link(e[1], e[2])
            continue
        bits = [(k >> b) & 1 for b in range(4)]
        crossed = [idx for idx, (u, v) in enumerate([(0, 1), (1, 2), (3, 2), (0, 3)]) if bits[u] != bits[v]]
        link(e[crossed[0]], e[crossed[1]])

    rings = []
    seen: set = set()
    for start in sorted(links):
        if start in seen:
            continue
        ring = [start]
        seen.add(start)
        prev, cur = None, start
        while True:
            nxt = [q for q in links[cur] if q != prev]
            nxt = nxt[0] if nxt else links[cur][0]
            if nxt == start or nxt in seen:
                break
            ring.append(nxt)
            seen.add(nxt)
            prev, cur = cur, nxt
        pts = [point(edge) for edge in ring]
        dedup = [pt for idx, pt in enumerate(pts) if idx == 0 or pt != pts[idx - 1]]
        if len(dedup) > 1 and dedup[0] == dedup[-1]:
            dedup = dedup[:-1]
        if len(dedup) >= 3:
            rings.append(dedup)
    return rings


def _ring_area(ring: list[tuple[float, float]]) -> float:
    s = 0.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        s += x1 * y2 - x2 * y1
    return s / 2.0


def _canonical(ring: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Counter-clockwise, starting at the lowest vertex."""
    if _ring_area(ring) < 0:
        ring = ring[::-1]
    k = min(range(len(ring)), key=lambda i: ring[i])
    return ring[k:] + ring[:k]


POLYGON_SCHEMA = "station_id string, time_band_min int, coordinates string"


def _polygons(origin: str, z: np.ndarray, bands: tuple[int, ...], lat: tuple[float, float], lon: tuple[float, float]) -> pd.DataFrame:
    """The largest ring around the grid values ``z`` below each band, as GeoJSON."""
    dx, dy = (lon[1] - lon[0]) / (len(z) - 1), (lat[1] - lat[0]) / (len(z) - 1)
    out = []
    for band in bands:
        rings = _contour_rings(z, float(band))
        if not rings:
            continue
        best = max(rings, key=lambda r: (len(r), abs(_ring_area(r)), tuple(-c for c in min(r))))
        ring = _canonical(best)
        coords = [[round(lon[0] + x * dx, 7), round(lat[0] + y * dy, 7)] for x, y in ring]
        coords.append(coords[0])
        out.append((origin, int(band), json.dumps({"type": "Polygon", "coordinates": [coords]})))
    return pd.DataFrame(out, columns=["station_id", "time_band_min", "coordinates"])


def isochrones_of_matrix(matrix: DataFrame, stations: DataFrame, bands: tuple[int, ...] = BANDS, n: int = GRID_N,
                         lat: tuple[float, float] = GRID_LAT, lon: tuple[float, float] = GRID_LON) -> DataFrame:
    """The polygons of ``isochrone_polygons`` straight from the travel times, without a table of grids."""
    weights = matrix.sparkSession.sparkContext.broadcast(GridInterpolation(stations, n, lat, lon))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        z = weights.value.minutes(pdf["dest_id"], pdf["minutes"], FILL_MINUTES)
        return _polygons(pdf["origin_id"].iloc[0], z, bands, lat, lon)

    return _spread(matrix.select("origin_id", "dest_id", "minutes"), "origin_id").groupBy("origin_id").applyInPandas(run, POLYGON_SCHEMA)


def isochrone_polygons(grid: DataFrame, bands: tuple[int, ...] = BANDS, n: int = GRID_N,
                       lat: tuple[float, float] = GRID_LAT,
                       lon: tuple[float, float] = GRID_LON) -> DataFrame:
    """One GeoJSON polygon (``[lon, lat]`` ring) per origin and band with a contour.

    The largest contour is the one with the most vertices (ties: larger
    area, then lower first vertex).  No contour means no row.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        z = np.full((n, n), FILL_MINUTES)
        z[pdf["iy"].to_numpy(), pdf["ix"].to_numpy()] = pdf["minutes"].to_numpy(dtype=float)
        return _polygons(pdf["origin_id"].iloc[0], z, bands, lat, lon)

    return grid.select("origin_id", "ix", "iy", "minutes").groupBy("origin_id").applyInPandas(run, POLYGON_SCHEMA)


# ---- reshaping ------------------------------------------------------------

_GEOJSON = T.StructType([T.StructField("type", T.StringType()),
                         T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))])
POINT = "array<struct<lat:double,lon:double>>"


def _ring_lat_lon(coordinates: str) -> F.Column:
    ring = F.get(F.from_json(F.col(coordinates), _GEOJSON)["coordinates"], 0)
    pts = F.transform(ring, lambda p: F.struct(F.get(p, 1).alias("lat"), F.get(p, 0).alias("lon")))
    opened = F.when((F.size(pts) > 1) & (F.get(pts, 0) == F.element_at(pts, -1)),
                    F.slice(pts, 1, F.size(pts) - 1)).otherwise(pts)
    return F.when(F.size(opened) >= 3, opened)


def isochrone_bands(polygons: DataFrame, bands: tuple[int, ...] = BANDS) -> DataFrame:
    """Per station and band: the outer ring and the immediately preceding band as hole.

    Rings are ``[lat, lon]`` points without the closing point; rings under three
    points are ignored.  A band whose preceding band has no polygon has no hole.
    """
    order = F.array(*[F.lit(b) for b in bands])
    rings = (polygons.select("station_id", "time_band_min", _ring_lat_lon("coordinates").alias("ring"))
             .where(F.col("ring").isNotNull())
             .withColumn("_pos", F.array_position(order, F.col("time_band_min"))))
    prev = rings.select("station_id", (F.col("_pos") + 1).alias("_pos"), F.col("ring").alias("hole"))
    return (rings.join(prev, ["station_id", "_pos"], "left")
            .select("station_id", "time_band_min", F.col("ring").alias("outer"), "hole"))


def isochrones_by_station(polygons: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations with a map from band (minutes) to polygon GeoJSON; empty map when none."""
    nested = (polygons.groupBy(F.col("station_id").alias("id"))
              .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("time_band_min", "coordinates")))).alias("isochrones")))
    return (stations.select("id", "name", "lat", "lon").join(nested, "id", "left")
            .select("id", "name", "lat", "lon",
                    F.coalesce("isochrones", F.create_map().cast("map<int,string>")).alias("isochrones")))
