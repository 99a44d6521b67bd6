"""Station catalog derived from trips.

A station's name and location are the first non-null value of each field in
file order (``file_path``, then ``rec_index``).  That is ``min_by(value,
position)`` restricted to non-null values, taken from counts per station and attributes so
that a hot station costs few rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import as_col, clean_id
from spokes.operators.trips import COORDINATES, has_coordinates

_SIDES = {
    "origin": ("start_station_id", "start_station_name", "start_station_latitude",
               "start_station_longitude"),
    "dest": ("end_station_id", "end_station_name", "end_station_latitude",
             "end_station_longitude"),
}


ATTRIBUTES = ("name", "lat", "lon")
#: Bits of a record's number within its file, in positions that are one whole number.
RECORD_BITS = 40


def first_seen(value: str, position: str = "_pos") -> F.Column:
    """The value at the smallest position among rows where it is not null."""
    v = as_col(value)
    return F.min_by(F.when(v.isNotNull(), v), F.when(v.isNotNull(), F.col(position)))


def trip_ends(trips: DataFrame) -> DataFrame:
    """One row per trip end with a known station: ``side, id, name, lat, lon, file_path, rec_index``."""
    ends = F.array(*[
        F.struct(F.lit(side).alias("side"), clean_id(i).alias("id"), F.col(n).alias("name"),
                 F.col(la).alias("lat"), F.col(lo).alias("lon"))
        for side, (i, n, la, lo) in _SIDES.items()])
    return trips.select("file_path", "rec_index", F.inline(ends)).where(F.col("id").isNotNull())


def file_numbers(trips: DataFrame) -> DataFrame:
    """Each trip file's place in file order: ``file_path, file``; a few rows, as files hold thousands of trips."""
    return trips.select("file_path").distinct().select("file_path", F.row_number().over(Window.orderBy("file_path")).alias("file"))


def _seen(trips: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Trip ends counted per station and attributes, with the position ``_pos`` of the first.

    Picking text by position makes Spark sort its input, and counts per file are nearly as many as
    trips once there are many stations.  So files are numbered, and file and record number make one
    whole number, whose least value is found by hashing.  ``files`` are the ``file_numbers`` of the
    trips, or of more trips.
    """
    files = file_numbers(trips) if files is None else files
    first = F.min(F.shiftleft(F.col("file").cast("long"), RECORD_BITS) + F.col("rec_index"))
    seen = (trip_ends(trips).join(F.broadcast(files), "file_path", "left").groupBy("side", "id", "name", "lat", "lon")
            .agg(first.alias("first"), F.count("*").alias("trips"))
            .withColumn("file", F.shiftright("first", RECORD_BITS).cast("int")))
    position = F.struct("file_path", F.col("first").bitwiseAND(F.lit((1 << RECORD_BITS) - 1)).alias("rec_index"))
    return seen.join(F.broadcast(files), "file", "left").withColumn("_pos", position)


def station_side_summary(trips: DataFrame, require_coordinates: bool = True, files: DataFrame | None = None) -> DataFrame:
    """Per side and id: record count and first-seen name, lat and lon."""
    seen = _seen(trips.where(has_coordinates()) if require_coordinates else trips, files)
    return (seen.groupBy("side", "id")
            .agg(*[first_seen(c).alias(c) for c in ATTRIBUTES], F.sum("trips").alias("trips"))
            .select("side", "id", *ATTRIBUTES, "trips"))


def first_trips(trips: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per side and id: first-seen name, lat and lon, and ``seen``, the positions of the trips that have them."""
    at = [F.min(F.when(F.col(c).isNotNull(), F.col("_pos"))) for c in ATTRIBUTES]
    return _seen(trips, files).groupBy("side", "id").agg(*[first_seen(c).alias(c) for c in ATTRIBUTES], F.array_compact(F.array(*at)).alias("seen"))


def merge_sides(summary: DataFrame) -> DataFrame:
    """One row per id; attributes of the origin side win whenever it exists.

    A single aggregation by id over the (at most two) side rows replaces a
    full outer join of the two sides.
    """
    is_o = F.col("side") == "origin"
    rank = F.when(is_o, 0).otherwise(1)
    attrs = F.struct("name", "lat", "lon")
    return (summary.groupBy("id")
            .agg(F.min_by(attrs, rank).alias("_a"),
                 F.sum(F.when(is_o, F.col("trips")).otherwise(0)).alias("trips_as_origin"),
                 F.sum(F.when(~is_o, F.col("trips")).otherwise(0)).alias("trips_as_dest"))
            .select("id", "_a.name", "_a.lat", "_a.lon",
                    F.col("trips_as_origin").cast("bigint"), F.col("trips_as_dest").cast("bigint"),
                    (F.col("trips_as_origin") + F.col("trips_as_dest")).cast("bigint").alias("total_trips")))


def station_catalog(trips: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """``id, name, lat, lon, trips_as_origin, trips_as_dest, total_trips``."""
    return merge_sides(station_side_summary(trips, files=files))


def station_ids(trips: DataFrame) -> DataFrame:
    """Distinct trimmed ids at either end of trips with all four coordinates."""
    return trip_ends(trips.where(has_coordinates())).select("id").distinct()


def id_order() -> list[F.Column]:
    """Station id order: by character length, then text (9, 10, 100)."""
    return [F.length("id"), F.col("id")]


def stations_ordered(catalog: DataFrame) -> DataFrame:
    """The catalog with ``rank`` by id length then id text.

    A global rank needs one ordered pass; the catalog is a per-station table,
    so this window sorts stations, not trips.
    """
    w = Window.orderBy(*id_order())
    return catalog.select(F.row_number().over(w).cast("bigint").alias("rank"),
                          "id", "name", "total_trips")


def top_hubs(catalog: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` stations with most total trips, ties by id order; ``rank`` 1..n."""
    order = [F.desc("total_trips"), *id_order()]
    top = catalog.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "total_trips")


def station_popularity(catalog: DataFrame, name_counts: DataFrame) -> DataFrame:
    """Catalog stations with the departure count of their name (exact text match)."""
    return (catalog.select("id", "name")
            .join(name_counts.withColumnRenamed("station_name", "name"), "name", "left")
            .select("id", "name", "trip_count"))


__all__ = ["COORDINATES", "first_seen", "trip_ends", "station_side_summary", "merge_sides",
           "station_catalog", "station_ids", "id_order", "stations_ordered", "top_hubs",
           "station_popularity"]
