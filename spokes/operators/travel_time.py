"""Outlier-resistant travel times between stations.

Steps: trips with a duration and coordinates between two different stations
-> per-pair Tukey filter -> per-pair median duration and network median speed
-> complete origin x destination matrix.

All of it comes from one table of counts, with a row per pair, duration and
distance: quartiles and medians are exact ``percentile`` aggregates weighted by the
counts.  The table is bounded by the pairs and by how long trips take, not by how
many there are, and counts of several months add up.  It is filtered before it is
stored, once, as a Parquet table that every later step reads.
Only what needs single trips reads them again, filtered by the pairs' fences.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.functions import haversine_km, safe_speed
from spokes.operators.stations import file_numbers, first_trips, merge_sides, station_catalog, station_side_summary
from spokes.operators.trips import COORDINATES, between_stations, has_coordinates, with_ids
from spokes.session import saved, stored

PAIR = ["origin_id", "dest_id"]


def isochrone_input(trips: DataFrame) -> DataFrame:
    """Trips with a duration and four coordinates between two different known stations."""
    return with_ids(trips).where(F.col("duration").isNotNull() & has_coordinates() & between_stations())


def duration_counts(trips: DataFrame) -> DataFrame:
    """How many isochrone input trips (``n``) took how long, per pair and straight-line distance ``km``."""
    rows = isochrone_input(trips).select(*PAIR, "duration", haversine_km(*COORDINATES).alias("km"))
    return rows.groupBy(*PAIR, "duration", "km").agg(F.count("*").alias("n"))


def _weighted_quantiles(probs: list[float]) -> F.Column:
    return F.percentile("duration", F.array(*[F.lit(p) for p in probs]), F.col("n"))


def _fences(trips: str, quartiles: str, min_n: int, k: float) -> list[F.Column]:
    """``lower`` and ``upper`` of a pair with at least ``min_n`` trips and a positive IQR, else nulls."""
    q1, q3 = F.col(quartiles)[0], F.col(quartiles)[1]
    applies = (F.col(trips) >= min_n) & (q3 > q1)
    return [F.when(applies, q1 - k * (q3 - q1)).alias("lower"), F.when(applies, q3 + k * (q3 - q1)).alias("upper")]


def pair_fences(counts: DataFrame, min_n: int = 5, k: float = 1.5) -> DataFrame:
    """Per pair: fences when the pair has ``min_n`` trips and a positive IQR, else none."""
    stats = counts.groupBy(*PAIR).agg(F.sum("n").alias("n"), _weighted_quantiles([0.25, 0.75]).alias("_q"))
    return stats.select(*PAIR, *_fences("n", "_q", min_n, k))


def _inside() -> F.Column:
    return F.col("lower").isNull() | F.col("duration").between(F.col("lower"), F.col("upper"))


def within_fences(rows: DataFrame, fences: DataFrame, inside: bool = True) -> DataFrame:
    """The trips, or counts of trips, whose duration lies within their pair's fences, or else outside."""
    return rows.join(fences, PAIR, "inner").where(_inside() if inside else ~_inside()).drop("lower", "upper")


def held_fences(fences: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """The pairs' ``fences``, saved, and sent to every task while there are at most ``broadcast_rows`` pairs.

    There is one row per directed pair, bounded by the square of the station count rather than by trips.
    Beyond the limit, joins are partitioned by pair, where adaptive execution splits the partitions of hot pairs.
    """
    fences = saved(fences)
    return F.broadcast(fences) if fences.count() <= broadcast_rows else fences


def kept_counts(counts: DataFrame, min_n: int = 5, k: float = 1.5) -> DataFrame:
    """The ``duration_counts`` that survive the per-pair filter, with their pair's fences.

    Counts are brought together by pair and compared with its quartiles there, without a join.
    """
    pair = Window.partitionBy(*PAIR)
    measured = counts.select("*", F.sum("n").over(pair).alias("_trips"), _weighted_quantiles([0.25, 0.75]).over(pair).alias("_q"))
    return measured.select(*counts.columns, *_fences("_trips", "_q", min_n, k)).where(_inside())


def trip_fences(trips: DataFrame, min_n: int = 5, k: float = 1.5, broadcast_rows: int = 1_000_000) -> DataFrame:
    """The ``held_fences`` of the isochrone input rows."""
    counts = isochrone_input(trips).groupBy(*PAIR, "duration").agg(F.count("*").alias("n"))
    return held_fences(pair_fences(counts, min_n, k), broadcast_rows)


def iqr_kept(trips: DataFrame, min_n: int = 5, k: float = 1.5, broadcast_rows: int = 1_000_000) -> DataFrame:
    """All columns of the isochrone input rows that survive the per-pair filter.

    The fences come from a first scan; the trips are then filtered where they are read.
    """
    return within_fences(isochrone_input(trips), trip_fences(trips, min_n, k, broadcast_rows))


def pair_iqr_filter(trips: DataFrame, min_n: int = 5, k: float = 1.5) -> DataFrame:
    """Records kept by the per-pair Tukey filter (one pass)."""
    return iqr_kept(trips, min_n, k).select("file_path", "rec_index", *PAIR, "duration")


def pair_median_duration(kept: DataFrame) -> DataFrame:
    """Exact median duration per directed pair of kept counts."""
    return kept.groupBy(*PAIR).agg(_weighted_quantiles([0.5])[0].cast("double").alias("duration_sec"))


def route_time_check(kept: DataFrame, routes: DataFrame) -> DataFrame:
    """Riders' median time, from kept trips or their counts, against the routed time of the same directed pair.

    ``routes`` has one row per pair with ``duration_sec``; pairs without a routed time are left
    out, and a routed time of 0 gives no ratio.
    """
    kept = kept if "n" in kept.columns else kept.withColumn("n", F.lit(1))
    observed = kept.groupBy(*PAIR).agg(F.sum("n").alias("trips"), _weighted_quantiles([0.5])[0].cast("double").alias("observed_sec"))
    routed = routes.where(F.col("duration_sec").isNotNull()).select(*PAIR, F.col("duration_sec").alias("routed_sec"))
    ratio = F.when(F.col("routed_sec") != 0, F.col("observed_sec") / F.col("routed_sec"))
    return observed.join(routed, PAIR).select(*PAIR, "trips", "observed_sec", "routed_sec", ratio.alias("ratio"))


def pair_median_duration_approx(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per pair from a bounded quantile sketch."""
    return (kept.groupBy(*PAIR)
            .agg(F.percentile_approx(F.col("duration").cast("double"), 0.5, accuracy).alias("duration_sec")))


def trip_speeds(kept: DataFrame) -> DataFrame:
    """Straight-line speed (km/s) per kept record, or per kept count with its ``n``; 0/0 is null and skipped."""
    dist = F.col("km") if "km" in kept.columns else haversine_km(*COORDINATES)
    return kept.select(safe_speed(dist, "duration").alias("speed"), *[c for c in kept.columns if c == "n"]).where(F.col("speed").isNotNull())


def _one_value(spark: SparkSession, name: str, value: float | None) -> DataFrame:
    schema = T.StructType([T.StructField(name, T.DoubleType())])
    return spark.createDataFrame([(value,)], schema)


def exact_median_value(values: DataFrame, column: str = "speed", ranges: int = 4096) -> float | None:
    """Exact median (mean of the two middle values) of a double column, each row counting ``n`` times if it has an ``n``.

    Values are counted in up to ``ranges`` equal ranges between the least and the greatest, then again
    within the range that holds the middle rank, until that range holds one value.  Each round is one
    aggregation with a few rows as its result; values are neither stored nor sorted.
    """
    weight = F.col("n") if "n" in values.columns else F.lit(1)
    v = values.select(F.col(column).alias("v"), weight.alias("n")).where(F.col("v").isNotNull())
    rows = _ranges(v, F.when(F.abs("v") == math.inf, F.col("v")))
    total = sum(r["n"] for r in rows)
    if not total:
        return None
    rank = (total - 1) // 2
    low = _value_at(v, rank, rows, ranges)
    if total % 2:
        return low
    upto, above = v.agg(F.sum(F.when(F.col("v") <= low, F.col("n"))), F.min(F.when(F.col("v") > low, F.col("v")))).first()
    high = low if upto > rank + 1 else above
    return low if low == high else (low + high) / 2.0


def _ranges(v: DataFrame, place: F.Column) -> list[Row]:
    """For each ``place``, how many values there are, the least and the greatest."""
    return v.groupBy(place.alias("place")).agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()


def _value_at(v: DataFrame, rank: int, rows: list[Row], ranges: int) -> float:
    """The value of ``v`` (v, n) with ``rank`` smaller or equal ones before it; ``rows`` are its first ranges."""
    while True:
        for row in sorted(rows, key=lambda r: r["low"]):
            if rank < row["n"]:
                break
            rank -= row["n"]
        low, high = row["low"], row["high"]
        if low == high:
            return low
        # halves first, so that the width of the widest range is finite
        place = F.floor(F.try_divide(F.col("v") / 2 - low / 2, F.lit(high / 2 - low / 2)) * ranges)
        rows = _ranges(v.where(F.col("v").between(low, high)), F.when(F.col("v") == high, ranges).otherwise(place))


def median_speed(kept: DataFrame) -> DataFrame:
    """One row: the exact network median of per-trip straight-line speed (km/s)."""
    value = exact_median_value(trip_speeds(kept))
    return _one_value(kept.sparkSession, "median_speed_km_per_sec", value)


def median_speed_approx(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row: the approximate median speed from a mergeable quantile sketch."""
    return (trip_speeds(kept)
            .agg(F.percentile_approx("speed", 0.5, accuracy).alias("median_speed_km_per_sec")))


def isochrone_stations(kept: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Stations of the kept records: first-seen name, lat, lon; origin side wins."""
    return station_catalog(kept, files).select("id", "name", "lat", "lon")


def kept_stations(trips: DataFrame, fences: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``isochrone_stations`` of the isochrone input rows within ``fences``.

    Fences of more than ``broadcast_rows`` pairs have to be joined by a shuffle, which would move every
    trip.  But a station is known from the first trips that have its name and place; where these
    are within their fences, no other trip matters.  Only the trips of the other stations are moved.
    """
    base, files = isochrone_input(trips), file_numbers(trips)
    if fences.count() <= broadcast_rows:
        return isochrone_stations(within_fences(base, fences), files)
    position = ["file_path", "rec_index"]
    firsts = saved(first_trips(base, files))
    seen = firsts.select("side", "id", F.inline("seen"))
    rows = base.select(*position, *PAIR, "duration").join(F.broadcast(seen.select(*position).distinct()), position, "left_semi")
    open_ = saved(seen.join(within_fences(rows, fences, inside=False), position, "left_semi").select("side", "id").distinct())
    for side, column in (("origin", "origin_id"), ("dest", "dest_id")):
        ids = open_.where(F.col("side") == side).select(F.col("id").alias(column), F.lit(True).alias(f"_{side}"))
        base = base.join(F.broadcast(ids), column, "left")
    rest = station_side_summary(within_fences(base.where("_origin or _dest"), fences), files=files).join(open_, ["side", "id"], "left_semi")
    settled = firsts.join(open_, ["side", "id"], "left_anti").drop("seen").withColumn("trips", F.lit(1))
    return merge_sides(settled.unionByName(rest)).select("id", "name", "lat", "lon")


def station_pairs(stations: DataFrame, broadcast_limit: int = 20000) -> DataFrame:
    """Every ordered pair of stations, self pairs included.

    The result has N x N rows by definition.  The destination side is a
    per-station table; it is broadcast only after its row count is checked
    against ``broadcast_limit``, otherwise Spark builds the product with a
    partitioned cartesian join.
    """
    o = stations.select(F.col("id").alias("origin_id"), F.col("lat").alias("o_lat"),
                        F.col("lon").alias("o_lon"))
    d = stations.select(F.col("id").alias("dest_id"), F.col("lat").alias("d_lat"),
                        F.col("lon").alias("d_lon"))
    if stations.count() <= broadcast_limit:
        d = F.broadcast(d)
    return o.crossJoin(d)


def matrix_of_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The kept trips' stations, saved, and their travel-time matrix.

    Trips are read once for the counts and once more for the stations' first names and places.
    """
    kept = stored(kept_counts(duration_counts(trips)))
    # at least the middle trips of each pair are kept, so no pair's fences are missing
    fences = held_fences(kept.groupBy(*PAIR).agg(F.max("lower").alias("lower"), F.max("upper").alias("upper")))
    stations = saved(kept_stations(trips, fences))
    return stations, travel_time_matrix(stations, pair_median_duration(kept), median_speed(kept))


def travel_time_matrix(stations: DataFrame, medians: DataFrame, speed: DataFrame) -> DataFrame:
    """Minutes for every ordered pair: 0 to itself, observed median, else distance / speed."""
    pairs = station_pairs(stations)
    spd = speed.select(F.col(speed.columns[0])).scalar()
    ok_speed = spd.isNotNull() & (spd != 0) & ~spd.isin(math.inf, -math.inf)
    dist = haversine_km("o_lat", "o_lon", "d_lat", "d_lon")
    joined = pairs.join(medians.select(*PAIR, "duration_sec"), PAIR, "left")
    is_self = F.col("origin_id") == F.col("dest_id")
    observed = F.col("duration_sec").isNotNull()
    return joined.select(
        *PAIR,
        F.when(is_self, F.lit(0.0))
        .when(observed, F.col("duration_sec") / 60.0)
        .when(ok_speed, dist / spd / 60.0).alias("minutes"),
        F.when(is_self, F.lit("self")).when(observed, F.lit("observed"))
        .otherwise(F.lit("estimated")).alias("source"),
    )
