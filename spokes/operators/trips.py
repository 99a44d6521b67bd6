"""Row-level trip operators: normalize, validate, bin by time, measure.

All take the raw ``trips`` table (columns of ``sources.schemas.TRIPS``) and
keep every record, repeated ones included, unless a rule drops it.  They are
narrow transformations: no shuffle, filters and projections push down to the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import (
    clean_id,
    file_month,
    file_year,
    haversine_km,
    safe_speed,
    start_local,
)

COORDINATES = ("start_station_latitude", "start_station_longitude",
               "end_station_latitude", "end_station_longitude")


def with_ids(trips: DataFrame) -> DataFrame:
    """Add ``origin_id`` and ``dest_id``: station ids trimmed, blank as null."""
    return trips.withColumns({"origin_id": clean_id("start_station_id"),
                              "dest_id": clean_id("end_station_id")})


def with_start(trips: DataFrame) -> DataFrame:
    """Add ``started_local``: the start time as written, null when unusable."""
    return trips.withColumn("started_local", start_local("started_at"))


def has_coordinates() -> F.Column:
    cond = F.lit(True)
    for c in COORDINATES:
        cond = cond & F.col(c).isNotNull()
    return cond


def between_stations() -> F.Column:
    """Both ids known and different (requires ``with_ids``)."""
    return F.col("origin_id").isNotNull() & F.col("dest_id").isNotNull() & (
        F.col("origin_id") != F.col("dest_id"))


def trips_normalize(trips: DataFrame) -> DataFrame:
    """Trip fields with file year and month, short coordinate names, clean ids."""
    return trips.select(
        "file_path",
        F.col("rec_index").alias("src_pos"),
        file_year("file_path").alias("year"),
        file_month("file_path").alias("month"),
        "started_at",
        "duration",
        clean_id("start_station_id").alias("start_station_id"),
        "start_station_name",
        F.col("start_station_latitude").alias("start_lat"),
        F.col("start_station_longitude").alias("start_lon"),
        clean_id("end_station_id").alias("end_station_id"),
        "end_station_name",
        F.col("end_station_latitude").alias("end_lat"),
        F.col("end_station_longitude").alias("end_lon"),
    )


def trips_valid(trips: DataFrame, required: tuple[str, ...] = ("duration",) + COORDINATES) -> DataFrame:
    """Keep trips whose ``required`` fields are non-null; add ``duration_min``.

    Zero and negative durations stay, as do 0.0 coordinates.
    """
    # A conjunction of IS NOT NULL tests (unlike dropna) reaches the Parquet scan.
    present = F.lit(True)
    for c in required:
        present = present & F.col(c).isNotNull()
    kept = trips.where(present)
    return kept.select(
        "file_path", "rec_index",
        clean_id("start_station_id").alias("start_station_id"),
        clean_id("end_station_id").alias("end_station_id"),
        "duration",
        (F.col("duration") / 60.0).alias("duration_min"),
        F.col("start_station_latitude").alias("start_lat"),
        F.col("start_station_longitude").alias("start_lon"),
        F.col("end_station_latitude").alias("end_lat"),
        F.col("end_station_longitude").alias("end_lon"),
    )


def trips_between_stations(trips: DataFrame) -> DataFrame:
    """Trips between two different known stations, with the trimmed ids."""
    return (with_ids(trips).where(between_stations())
            .select("file_path", "rec_index", "origin_id", "dest_id"))


def trips_time_bins(trips: DataFrame) -> DataFrame:
    """Trips with a usable start, binned by year, month, day and hour as written."""
    t = with_start(trips).where(F.col("started_local").isNotNull())
    return t.select(
        "file_path", "rec_index", "started_local",
        F.date_format("started_local", "yyyy").alias("period_year"),
        F.date_format("started_local", "yyyy-MM").alias("period_month"),
        F.date_format("started_local", "yyyy-MM-dd").alias("period_day"),
        F.hour("started_local").alias("hour"),
    )


def trips_distance_speed(trips: DataFrame) -> DataFrame:
    """Haversine distance and straight-line speed of trips with coordinates and duration."""
    t = trips.where(F.col("duration").isNotNull() & has_coordinates())
    dist = haversine_km("start_station_latitude", "start_station_longitude",
                        "end_station_latitude", "end_station_longitude")
    return t.select("file_path", "rec_index", "duration", dist.alias("dist_km")).withColumn(
        "speed_km_per_sec", safe_speed("dist_km", "duration"))


def trip_rejects(trips: DataFrame, trip_files: DataFrame) -> DataFrame:
    """Every record that some job drops, with the sorted names of the rules it fails.

    ``trip_files`` is one row per downloaded file, so the lookup is a left join
    on ``file_path`` against a table that grows with the number of files, not
    with trips; Spark broadcasts it when its size allows.
    """
    ok_files = (trip_files.where(F.col("status") == "ok")
                .select("file_path").distinct().withColumn("_file_ok", F.lit(True)))
    t = with_start(with_ids(trips)).join(ok_files, "file_path", "left")
    rules = [
        ("bad_duration", F.col("duration") < 0),
        ("bad_start", F.col("started_local").isNull()),
        ("file_not_ok", F.col("_file_ok").isNull()),
        ("no_coordinates", ~has_coordinates()),
        ("no_destination", F.col("dest_id").isNull()),
        ("no_duration", F.col("duration").isNull()),
        ("no_origin", F.col("origin_id").isNull()),
        ("round_trip", F.col("origin_id").isNotNull() & (F.col("origin_id") == F.col("dest_id"))),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (t.select("file_path", "rec_index", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))
