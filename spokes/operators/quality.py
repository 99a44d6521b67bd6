"""Data-quality reports on the delivered trip files.

Two properties of the monthly files shape every other job: a file mostly
holds trips that started in its month, but some arrive one or more months
late; and a file may repeat a record. These reports measure both, per file
month, so a team can see how complete start-month counts are when a file
lands and how many repeated records the "repeats included" counts carry.
Two more list every name and every location each station id was written
with, which the first-seen station catalog hides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import clean_id
from spokes.operators.profile import with_file_month
from spokes.operators.trips import with_start


def start_month_lag(trips: DataFrame) -> DataFrame:
    """Records per file month and lag: file month minus start month, in months.

    Only records with a usable start (read as written) count; 0 means the
    trip started in its file's month, 1 a month before, and so on.  A single
    aggregation, combined map-side.
    """
    t = with_start(with_file_month(trips)).where(
        F.col("started_local").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    lag = (F.col("year") * 12 + F.col("month")
           - (F.year("started_local") * 12 + F.month("started_local")))
    return (t.groupBy("year", "month", lag.cast("int").alias("lag_months"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select("year", "month", "lag_months", F.col("trips").cast("bigint")))


def repeated_records(trips: DataFrame) -> DataFrame:
    """Per file month: records, and records repeating an earlier record of their file.

    Two records are the same when every field but the record position is
    equal (nulls equal to nulls).  Records are grouped by the SHA-256 digest of
    these fields, so only 32 bytes and the file month of each distinct record are held
    and travel; a group of ``n`` copies holds ``n - 1`` repeats.
    """
    # adding 0.0 makes -0.0 and 0.0, which are equal, the same text
    fields = [F.col(c) + F.lit(0.0) if t == "double" else F.col(c) for c, t in trips.dtypes if c != "rec_index"]
    text = F.to_json(F.struct(*[f.alias(f"f{i}") for i, f in enumerate(fields)]))
    copies = (with_file_month(trips).groupBy("year", "month", F.unhex(F.sha2(text, 256)).alias("record"))
              .agg(F.count(F.lit(1)).alias("_n")))
    return (copies.groupBy("year", "month")
            .agg(F.sum("_n").cast("bigint").alias("records"),
                 F.sum(F.col("_n") - 1).cast("bigint").alias("repeated"))
            .select("year", "month", "records", "repeated"))


def _station_ends(trips: DataFrame) -> DataFrame:
    """Both ends of every record with a known (trimmed) id: ``id, name, lat, lon, file month``."""
    ends = F.array(*[
        F.struct(clean_id(i).alias("id"), F.col(n).alias("name"), F.col(la).alias("lat"), F.col(lo).alias("lon"))
        for i, n, la, lo in (("start_station_id", "start_station_name", "start_station_latitude",
                              "start_station_longitude"),
                             ("end_station_id", "end_station_name", "end_station_latitude",
                              "end_station_longitude"))])
    period = F.concat_ws("-", F.split_part("file_path", F.lit("/"), F.lit(1)),
                         F.split_part("file_path", F.lit("/"), F.lit(2)))
    return (trips.select(period.alias("file_month"), F.inline(ends))
            .where(F.col("id").isNotNull()))


def station_name_history(trips: DataFrame) -> DataFrame:
    """Every name a station id was written with: first and last file month, record ends.

    Stations are renamed during the data's span and a few names are shared;
    the catalog keeps only the first name seen.  One aggregation by (id,
    name), combined map-side, so a hot station costs one partial row per
    name and task.
    """
    return (_station_ends(trips).where(F.col("name").isNotNull())
            .groupBy("id", "name")
            .agg(F.min("file_month").alias("first_month"), F.max("file_month").alias("last_month"),
                 F.count(F.lit(1)).alias("ends"))
            .select("id", "name", "first_month", "last_month", F.col("ends").cast("bigint")))


def station_location_history(trips: DataFrame) -> DataFrame:
    """Every location a station id was recorded at: first and last file month, record ends.

    Stations move (their coordinates change once) and some records carry
    0.0 coordinates; the catalog keeps only the first location seen.
    """
    return (_station_ends(trips).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .groupBy("id", "lat", "lon")
            .agg(F.min("file_month").alias("first_month"), F.max("file_month").alias("last_month"),
                 F.count(F.lit(1)).alias("ends"))
            .select("id", "lat", "lon", "first_month", "last_month", F.col("ends").cast("bigint")))
