"""Jobs that publish their results.

Each job takes the session, the input folder and an optional output folder.
Without one, a fresh folder under the session's shared checkpoint directory
is used (see ``session.scratch_dir``).  After writing, a job returns the
written table read back, so the result's lineage starts at the published
files rather than at the raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spokes.functions import start_local
from spokes.operators import flows, isochrones, profile, route_plan, routes, stations, travel_time
from spokes.operators import trips as trip_ops
from spokes.session import scratch_dir
from spokes.sources import sinks
from spokes.sources.prepared import latest_version, prepared_scan
from spokes.sources.schemas import LANDED_TRIPS
from spokes.sources.tables import read_route_cache, read_route_fetches, read_trip_files, read_trips


STATION_COUNTS = "period string, station_id string, direction string, hour int, count bigint"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_dir(spark, name)


# ---- profiling reports ----------------------------------------------------

def monthly_duration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average duration per file month, published as an enveloped JSON document."""
    out = _out(spark, out_dir, "monthly_duration")
    result = profile.monthly_duration(read_trips(spark, data_dir)).orderBy("year", "month")
    sinks.write_envelope(result, f"{out}/avg_trip_time_by_month")
    return prepared_scan(spark, f"{out}/avg_trip_time_by_month", schema=result.schema)


def eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The profiling report, published inside an envelope with a run stamp."""
    out = _out(spark, out_dir, "eda_report")
    report = profile.eda_report(read_trips(spark, data_dir))
    stamp = sinks.run_stamp()
    report.select(F.lit(stamp).alias("last_execution"), F.struct(*report.columns).alias("data")) \
        .coalesce(1).write.mode("overwrite").json(f"{out}/eda_summary_stats")
    published = StructType([StructField("data", report.schema)])
    return spark.read.schema(published).json(f"{out}/eda_summary_stats").select("data.*")


def station_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The station catalog in id order, published as an enveloped JSON document."""
    out = _out(spark, out_dir, "station_catalog")
    catalog = stations.station_catalog(read_trips(spark, data_dir))
    sinks.write_envelope(catalog.orderBy(*stations.id_order()), f"{out}/stations")
    return prepared_scan(spark, f"{out}/stations", schema=catalog.schema)


# ---- landing and quarantine -------------------------------------------------

def land_trips(trips: DataFrame, trip_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalized trips of files listed ``ok``, and the files rejected whole.

    Returns ``(landed, rejected_files)``; a file is rejected when it is not
    listed in the manifest with status ``ok``.
    """
    ok = trip_files.where(F.col("status") == "ok").select("file_path").distinct()
    landed = landed_columns(trips.join(ok, "file_path", "left_semi"))
    unlisted = trips.select("file_path").distinct().join(trip_files, "file_path", "left_anti")
    rejected = (trip_files.where(F.col("status") != "ok").join(ok, "file_path", "left_anti")
                .select("file_path", F.col("status").alias("reason")).distinct()
                .union(unlisted.select("file_path", F.lit("not_listed"))))
    return landed, rejected


def landed_columns(trips: DataFrame) -> DataFrame:
    """Normalized trip columns plus the parsed start, in the landed table's order."""
    n = trip_ops.trips_normalize(trips).withColumn("started_local", start_local("started_at"))
    return n.select(*[F.col(f.name).cast(f.dataType) for f in LANDED_TRIPS.fields])


def trips_land(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land trips as a typed table partitioned by file year and month, overwriting.

    Records of truncated or unlisted files are rejected whole; those files
    are written to ``rejected_files`` next to the table.
    """
    out = _out(spark, out_dir, "trips_land")
    landed, rejected = land_trips(read_trips(spark, data_dir), read_trip_files(spark, data_dir))
    sinks.write_parquet(landed, f"{out}/trips", partition_by=["year", "month"])
    sinks.write_parquet(rejected, f"{out}/rejected_files")
    return read_landed(spark, f"{out}/trips")


def land_trip_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land raw monthly JSON trip files (``<root>/YYYY/MM/<shard>.json``) as the typed table.

    The manifest is derived from the files themselves; records of files that
    do not parse are rejected whole and those files are written to
    ``rejected_files`` next to the table, as for the Parquet input.
    """
    from spokes.sources.trip_json import read_trip_json, read_trip_manifest

    out = _out(spark, out_dir, "trips_land_json")
    manifest = read_trip_manifest(spark, root)
    landed, rejected = land_trips(read_trip_json(spark, root), manifest)
    sinks.write_parquet(landed, f"{out}/trips", partition_by=["year", "month"])
    sinks.write_parquet(rejected, f"{out}/rejected_files")
    return read_landed(spark, f"{out}/trips")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed trip table with its declared column order."""
    return spark.read.schema(LANDED_TRIPS).parquet(path).select(*[f.name for f in LANDED_TRIPS.fields])


def trip_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records some job drops, with reasons, written to a quarantine table."""
    out = _out(spark, out_dir, "trip_rejects")
    rejects = trip_ops.trip_rejects(read_trips(spark, data_dir), read_trip_files(spark, data_dir))
    sinks.write_parquet(rejects, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# ---- flow counts ------------------------------------------------------------

def flow_counts_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute every station and route flow table from one pre-aggregate and publish it.

    The trips are scanned and shuffled once into (day, hour, origin,
    destination) counts, written to the output folder; every published table
    rolls up from that table or from a finer published one.  Daily tables are split by start year and
    replaced as a whole, so years of an earlier run don't stay.  Returns one row per written table with its
    row count.
    """
    out = _out(spark, out_dir, "flow_counts")
    trips = read_trips(spark, data_dir)
    sinks.write_parquet(flows.day_hour_pair_counts(trips), f"{out}/_day_hour_pairs")
    base = spark.read.parquet(f"{out}/_day_hour_pairs")

    # Station tables shrink from grain to grain, so each is summed from the one before.
    year = F.substring("period", 1, 4)
    sinks.write_parquet(flows.station_hourly_counts(base, grains=("day",)).drop("grain").withColumn("year", year),
                        f"{out}/station_by_day", ["year"])
    for finer, grain in (("day", "month"), ("month", "year")):
        counts = spark.read.schema(STATION_COUNTS).parquet(f"{out}/station_by_{finer}")
        sinks.write_parquet(flows.coarser_station_counts(counts, grain), f"{out}/station_by_{grain}")
    sinks.write_parquet(flows.leg_totals(spark.read.parquet(f"{out}/station_by_year")), f"{out}/station_totals")

    # Route tables hardly shrink, and a route key doesn't tell its two ids apart for sure.
    sinks.write_parquet(flows.route_pair_counts(base).select("route_key", "count"), f"{out}/route_pair_counts")
    for grain in ("year", "month"):
        sinks.write_parquet(flows.route_hourly_counts(base, grains=(grain,)).drop("grain"), f"{out}/route_by_{grain}")
    sinks.write_parquet(flows.route_daily_counts(base).withColumn("year", year), f"{out}/route_by_day", ["year"])

    processed = base.agg(F.sum("count")).first()[0] or 0
    sinks.write_run_metadata(spark, f"{out}/_metadata", trips_processed=int(processed))

    def counted(name: str) -> DataFrame:
        return spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")

    parts = [counted(n) for n in ("station_totals", "station_by_year", "station_by_month",
                                  "route_pair_counts", "route_by_year", "route_by_month")]
    for kind in ("station", "route"):
        daily = (spark.read.parquet(f"{out}/{kind}_by_day").groupBy("year")
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.concat(F.lit(f"{kind}_by_day_"), F.col("year").cast("string")).alias("table_name"), "rows"))
        parts.append(daily)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.where(F.col("rows") > 0).select("table_name", F.col("rows").cast("bigint"))


# ---- routes -------------------------------------------------------------------

def route_shortlist(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Plan the 1,001 pairs most worth fetching and write the plan for the fetch step."""
    out = _out(spark, out_dir, "route_shortlist")
    plan = route_plan.route_shortlist(read_trips(spark, data_dir))
    sinks.write_parquet(plan, f"{out}/route_plan")
    return spark.read.parquet(f"{out}/route_plan")


def route_cache_resolve(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        force: bool = False) -> DataFrame:
    """Resolve the plan against the cache; write the hit and miss counts."""
    out = _out(spark, out_dir, "route_cache_resolve")
    plan = route_plan.route_shortlist(read_trips(spark, data_dir))
    sinks.write_parquet(plan, f"{out}/route_plan")
    resolved = routes.route_cache_resolve(spark.read.parquet(f"{out}/route_plan"),
                                          read_route_cache(spark, data_dir), force)
    sinks.write_parquet(resolved, f"{out}/resolved")
    result = spark.read.parquet(f"{out}/resolved")
    sinks.write_json_lines(routes.resolve_report(result), f"{out}/report")
    return result


def route_cache_resolve_forced(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Request every planned pair anew, whatever the cache holds.

    Writes the request table and the hit and miss counts; returns each pair with its request.
    """
    out = _out(spark, out_dir, "route_cache_resolve_forced")
    trips = read_trips(spark, data_dir)
    requests = routes.route_requests(route_plan.route_shortlist(trips), read_route_cache(spark, data_dir),
                                     stations.station_catalog(trips), force=True)
    sinks.write_parquet(requests, f"{out}/requests")
    pair, request = requests.columns[:2], requests.columns[2:]
    result = spark.read.parquet(f"{out}/requests").select(*pair, F.lit(False).alias("cached"), *request)
    sinks.write_json_lines(routes.resolve_report(result), f"{out}/report")
    return result


def route_cache_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scan the cache with its schema and write the count of documents per status."""
    out = _out(spark, out_dir, "route_cache_scan")
    scanned = routes.route_cache_scan(read_route_cache(spark, data_dir))
    sinks.write_json_lines(routes.scan_report(scanned), f"{out}/report")
    return scanned


def route_cache_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       force: bool = False) -> DataFrame:
    """Merge fetched documents into the cache and write it back, one document per pair.

    Each run starts from the merged cache that the run before left in ``out_dir`` and writes the
    next version, which counts once it is complete.
    """
    out = _out(spark, out_dir, "route_cache_upsert")
    done = latest_version(spark, f"{out}/route_cache", "version")
    cache = read_route_cache(spark, data_dir)
    if done is not None:
        cache = spark.read.parquet(f"{out}/route_cache/version={done}")
    merged = routes.route_cache_upsert(cache, read_route_fetches(spark, data_dir), force)
    docs = merged.select(F.concat_ws("_", "origin_id", "dest_id").alias("_stem"), "*").select(
        F.concat(F.col("_stem"), F.lit(".json")).alias("file_name"), "origin_id", "dest_id", "fetched_at",
        "source", "response")
    written = f"{out}/route_cache/version={(done or 0) + 1}"
    sinks.write_parquet(docs, written)
    return spark.read.parquet(written).select("origin_id", "dest_id", "fetched_at", "source", "response")


def routes_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the cache into slim routes and publish them as JSON Lines.

    The route table grows with the cache, so it is written in parallel as
    JSON Lines (one file per partition) rather than as one enveloped
    document: each line is an envelope of its own with the run stamp and one
    row.  The row count goes to ``routes_metadata``.  When
    the cache holds no documents the previous export is left in place.
    """
    out = _out(spark, out_dir, "routes_export")
    cache = read_route_cache(spark, data_dir)
    slim = routes.routes_slim(cache)
    if cache.isEmpty():
        return slim
    row = F.array(F.struct(*slim.columns)).alias("data")
    sinks.write_json_lines(slim.select(F.lit(sinks.run_stamp()).alias("last_execution"), row), f"{out}/routes")
    published = prepared_scan(spark, f"{out}/routes", schema=slim.schema).select(*slim.columns)
    sinks.write_run_metadata(spark, f"{out}/routes_metadata", rows=published.count())
    return published


# ---- isochrones -------------------------------------------------------------

def isochrone_precompute(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Filter trips, build stations, matrix and grids, contour bands, write the tables.

    The stations and the matrix are written to the output folder before the grid
    stage, so contouring restarts from files rather than from the trips.  Returns one row per written table with its row count.
    """
    out = _out(spark, out_dir, "isochrones")
    st, matrix = travel_time.matrix_of_trips(read_trips(spark, data_dir))
    sinks.write_parquet(st.orderBy(*stations.id_order()), f"{out}/stations")
    st = spark.read.parquet(f"{out}/stations")
    sinks.write_parquet(matrix, f"{out}/_matrix")
    matrix = spark.read.parquet(f"{out}/_matrix")
    polygons = isochrones.isochrones_of_matrix(matrix, st)
    sinks.write_parquet(polygons, f"{out}/polygons")
    sinks.write_run_metadata(spark, f"{out}/_metadata", bands=list(isochrones.BANDS),
                             grid=isochrones.GRID_N)
    parts = [spark.read.parquet(f"{out}/{n}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), F.col("rows").cast("bigint")) for n in ("stations", "polygons")]
    return parts[0].unionByName(parts[1])


def prepared_station_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the isochrone station table, then read the station catalog back.

    The main catalog is looked up first; it has not been published in this
    folder, so the read falls back to the isochrone station table, as the
    map pages do.
    """
    out = _out(spark, out_dir, "prepared")
    trips = read_trips(spark, data_dir)
    sinks.write_parquet(travel_time.kept_stations(trips, travel_time.trip_fences(trips)), f"{out}/isochrones/stations")
    return prepared_scan(spark, f"{out}/stations", fallback=f"{out}/isochrones/stations")
