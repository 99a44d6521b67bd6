"""Structured Streaming jobs over arriving trip files.

Trip files arrive as Parquet files in a folder; a file source with an
explicit schema picks up files not seen before.  Every query keeps its
progress (offsets and commits) and its aggregation state in a checkpoint
folder, so stopping and restarting resumes without losing or double-counting
records.

* ``ingest_incremental`` lands only new records into a table partitioned by file
  year and month; months already landed are never rewritten.
* Count jobs run a stateful streaming aggregation in ``update`` mode.  Each
  micro-batch's changed totals are written as one partition of a change log
  keyed by batch id (a replayed batch overwrites its own partition, so
  writes are idempotent), with a snapshot of all totals every few batches;
  the current result is the latest row per key from the newest snapshot and
  the batches after it.

``run_available`` drains whatever input is present with
``trigger(availableNow=True)``; pass ``continuous=True`` to keep a query
running on a processing-time trigger instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from spokes.operators import flows
from spokes.operators.profile import with_file_month
from spokes.plans.publish import landed_columns, read_landed
from spokes.session import scratch_dir, stored
from spokes.sources.prepared import file_names, latest_version
from spokes.sources.schemas import LANDED_TRIPS, TRIPS
from spokes.sources.tables import read_trip_files
from spokes.sources.trip_json import read_trip_json

# Arrived trip records with the Parquet file that brought them.
DELIVERED = StructType([*TRIPS.fields, StructField("delivery", StringType())])

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def trip_stream(spark: SparkSession, source_dir: str, pattern: str = "trips*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip records of the Parquet files under ``source_dir`` matching ``pattern``."""
    reader = spark.readStream.schema(TRIPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a table is one file or a folder of files; the pattern names either
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, _ROCKSDB)


def run_available(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_result(spark: SparkSession, path: str, keys: list[str], values: list[str],
                   schema: StructType | None = None) -> DataFrame:
    """The latest value per key: the newest snapshot plus the change-log batches after it.

    A snapshot, or a first batch, has each key once.  Its rows are passed on unless a later batch replaces them,
    so only the later changes are grouped.  Before any input has arrived there is no log; the result is then an
    empty table of ``schema``.
    """
    batches = [int(name.split("=", 1)[1]) for name in file_names(spark, f"{path}/log") or [] if name.startswith("batch_id=")]
    if schema is not None and not batches:
        return spark.createDataFrame([], schema).select(*keys, *values)
    upto = latest_version(spark, f"{path}/snapshot", "upto")
    first = min(batches) if upto is None else upto
    base = spark.read.parquet(f"{path}/log/batch_id={first}" if upto is None else f"{path}/snapshot/upto={upto}").select(*keys, *values)
    if max(batches) <= first:
        return base
    later = spark.read.parquet(f"{path}/log").where(F.col("batch_id") > first)
    later = (later.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
             .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))
    replaced = reduce(lambda a, b: a & b, [base[k].eqNullSafe(later[k]) for k in keys])
    return base.join(later, replaced, "left_anti").unionByName(later)


def _change_log_writer(path: str, keys: list[str], values: list[str], snapshot_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{path}/log"))
        if (batch_id + 1) % snapshot_every == 0:
            (current_result(batch.sparkSession, path, keys, values)
             .write.mode("overwrite").parquet(f"{path}/snapshot/upto={batch_id}"))
    return write


def aggregate_to_change_log(agg: DataFrame, path: str, checkpoint: str, keys: list[str],
                            values: list[str], continuous: bool = False, interval: str = "1 minute",
                            snapshot_every: int = 20) -> StreamingQuery:
    """Run a streaming aggregation, appending each batch's updated totals to ``path/log``.

    Every ``snapshot_every`` batches the current totals are also written as
    ``path/snapshot/upto=<batch id>``, so reading the current result scans
    one snapshot and at most ``snapshot_every`` log batches however long the
    query has run.  A replayed batch overwrites its own log partition and
    snapshot, so writes are idempotent.
    """
    _use_rocksdb(agg.sparkSession)
    w = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_change_log_writer(path, keys, values, snapshot_every)))
    w = w.trigger(processingTime=interval) if continuous else w.trigger(availableNow=True)
    return w.start()


def _dirs(spark: SparkSession, out_dir: str | None, name: str) -> tuple[str, str]:
    base = out_dir.rstrip("/") if out_dir else scratch_dir(spark, name)
    return f"{base}/result", f"{base}/_checkpoint"


def monthly_duration_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            pattern: str = "trips*.parquet") -> DataFrame:
    """Per file month: mean duration and count, kept current as trip files arrive."""
    result, ckpt = _dirs(spark, out_dir, "monthly_duration_stream")
    t = with_file_month(trip_stream(spark, source_dir, pattern)).where(F.col("duration").isNotNull())
    agg = t.groupBy("year", "month").agg(F.sum("duration").alias("total_seconds"),
                                         F.count("duration").alias("trip_count"))
    keys, values = ["year", "month"], ["total_seconds", "trip_count"]
    run_available(aggregate_to_change_log(agg, result, ckpt, keys, values))
    cur = current_result(spark, result, keys, values, agg.schema)
    avg = F.col("total_seconds") / F.col("trip_count")
    return cur.select("year", "month", F.format_string("%04d-%02d", "year", "month").alias("year_month"),
                      avg.alias("avg_trip_seconds"), (avg / 60.0).alias("avg_duration_min"),
                      F.col("trip_count").cast("bigint"))


def route_pair_counts_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             pattern: str = "trips*.parquet") -> DataFrame:
    """Directed pair trip counts kept current as trip files arrive."""
    result, ckpt = _dirs(spark, out_dir, "route_pair_counts_stream")
    agg = flows.route_pair_counts(trip_stream(spark, source_dir, pattern)).drop("route_key")
    keys = ["origin_id", "dest_id"]
    run_available(aggregate_to_change_log(agg, result, ckpt, keys, ["count"]))
    cur = current_result(spark, result, keys, ["count"], agg.schema)
    return cur.select("origin_id", "dest_id", F.concat_ws("|", "origin_id", "dest_id").alias("route_key"),
                      F.col("count").cast("bigint"))


def station_hourly_counts_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                 pattern: str = "trips*.parquet") -> DataFrame:
    """Day-grain station in and out counts per hour, kept current as trip files arrive.

    Records are binned by their own start day, so a record delivered late in
    a later month's file updates the day it started on.
    """
    result, ckpt = _dirs(spark, out_dir, "station_hourly_counts_stream")
    agg = (flows.station_hourly_counts(trip_stream(spark, source_dir, pattern), grains=("day",))
           .drop("grain"))
    keys = ["period", "station_id", "direction", "hour"]
    run_available(aggregate_to_change_log(agg, result, ckpt, keys, ["count"]))
    return current_result(spark, result, keys, ["count"], agg.schema).select(*keys, F.col("count").cast("bigint"))


def trips_ingest_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the folder's new trip files by its manifest."""
    return ingest_incremental(spark, data_dir, data_dir, out_dir)


def ingest_incremental(spark: SparkSession, source_dir: str, trip_files_dir: str,
                       out_dir: str | None = None, pattern: str = "trips*.parquet",
                       continuous: bool = False) -> DataFrame:
    """Append records of newly arrived files listed ``ok`` to the landed trip table.

    The manifest is read anew for each batch.  Records of files that it doesn't list yet wait in a
    table of their own until it does, also when no further trips arrive.
    """
    base = out_dir.rstrip("/") if out_dir else scratch_dir(spark, "trips_ingest")

    def land(batch: DataFrame, batch_id: int | None = None) -> None:
        _land_arrived(batch, read_trip_files(batch.sparkSession, trip_files_dir), base)

    arriving = trip_stream(spark, source_dir, pattern).select("*", F.col("_metadata.file_path").alias("delivery"))
    w = arriving.writeStream.option("checkpointLocation", f"{base}/_checkpoint").foreachBatch(land)
    w = w.trigger(processingTime="1 minute") if continuous else w.trigger(availableNow=True)
    q = w.start()
    if not continuous:
        run_available(q)
        if latest_version(spark, f"{base}/waiting", "version") is not None:
            land(spark.createDataFrame([], DELIVERED))
    if file_names(spark, f"{base}/trips") is None:
        return spark.createDataFrame([], LANDED_TRIPS)
    return read_landed(spark, f"{base}/trips")


def _arrived_files(arrived: DataFrame) -> DataFrame:
    """The files of the records, and whether a record of each may have come in ``several`` deliveries.

    It can't have if the positions in one delivery end before those in the next begin, as in a file that was cut in parts.
    """
    start = F.min(F.coalesce("rec_index", F.lit(-2**63)))
    parts = arrived.groupBy("file_path", "delivery").agg(start.alias("start"), F.max("rec_index").alias("end"))
    earlier = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.greatest("start", "end")).over(earlier)
    return (parts.withColumn("again", F.coalesce(F.col("start") <= reached, F.lit(False)))
            .groupBy("file_path").agg(F.bool_or("again").alias("several")))


def _first_deliveries(arrived: DataFrame, files: DataFrame) -> DataFrame:
    """The records without those that an earlier delivery has too; repeated rows within one delivery stay.

    Only the records of ``files`` marked ``several`` are compared.
    """
    key = ["file_path", "rec_index"]
    several = files.where("several").select(F.col("file_path").alias("path"))
    compared = arrived.join(several, F.col("file_path").eqNullSafe(F.col("path")), "left_semi")
    compared = compared.withColumn("first", F.min("delivery").over(Window.partitionBy(*key))).where("delivery = first").drop("first")
    return arrived.join(several, F.col("file_path").eqNullSafe(F.col("path")), "left_anti").unionByName(compared)


def _land_arrived(arrived: DataFrame, trip_files: DataFrame, base: str) -> None:
    """Land what is listed ``ok`` of the arrived and waiting records; unlisted ones wait on.

    A record counts as landed by its file and position, so a batch that is run again, or a file that
    is delivered twice, adds nothing.  Only the months of the new records are looked up.
    """
    spark, key = arrived.sparkSession, ["file_path", "rec_index"]
    version = latest_version(spark, f"{base}/waiting", "version")
    if version is not None:
        waiting = spark.read.schema(DELIVERED).parquet(f"{base}/waiting/version={version}")
        arrived = waiting.unionByName(arrived.join(waiting, key, "left_anti"))

    # a row per file tells what there is to do, so that the records themselves are read only to write them
    listed = trip_files.groupBy("file_path").agg(F.coalesce(F.max(F.col("status") == "ok"), F.lit(False)).alias("ok"))
    files = stored(with_file_month(_arrived_files(arrived)).join(listed, "file_path", "left"))
    found = files.groupBy("year", "month").agg(
        F.bool_or("ok").alias("ready"), F.bool_or(F.col("ok").isNull()).alias("unlisted"), F.bool_or("several").alias("several")).collect()
    if any(r.several for r in found):
        arrived = _first_deliveries(arrived, files)

    months = [f"{r.year}-{r.month}" for r in found if r.ready]
    if months:
        ready = landed_columns(arrived.join(files.where("ok"), "file_path", "left_semi"))
        if file_names(spark, f"{base}/trips") is not None:
            landed = read_landed(spark, f"{base}/trips").where(F.concat_ws("-", "year", "month").isin(months))
            ready = ready.join(landed.select("file_path", "src_pos"), ["file_path", "src_pos"], "left_anti")
        (ready.select(*LANDED_TRIPS.names).hint("rebalance", "year", "month")
         .write.mode("append").partitionBy("year", "month").parquet(f"{base}/trips"))

    if version is not None or any(r.unlisted for r in found):
        unlisted = arrived.join(listed, "file_path", "left_anti")
        unlisted.write.mode("overwrite").parquet(f"{base}/waiting/version={(version or 0) + 1}")


def ingest_json_incremental(spark: SparkSession, root: str, out_dir: str | None = None,
                            pattern: str = "*/*/*.json", continuous: bool = False) -> DataFrame:
    """Land records of newly arrived raw monthly JSON files into the landed trip table.

    The raw-file counterpart of ``ingest_incremental``: each new file under
    ``root`` (``YYYY/MM/<shard>.json``) is read whole, parsed in any of its
    layouts and appended once through the exactly-once file sink; a
    document that does not parse adds no records.  Reruns add nothing.
    """
    base = out_dir.rstrip("/") if out_dir else scratch_dir(spark, "trips_json_ingest")
    table, ckpt = f"{base}/trips", f"{base}/_checkpoint"
    landed = landed_columns(read_trip_json(spark, root, pattern, stream=True))
    w = (landed.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", ckpt).partitionBy("year", "month"))
    w = w.trigger(processingTime="1 minute") if continuous else w.trigger(availableNow=True)
    q = w.start(table)
    if continuous:
        return spark.createDataFrame([], LANDED_TRIPS)
    run_available(q)
    return read_landed(spark, table)
