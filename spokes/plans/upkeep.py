"""Upkeep of the published flow tables: count what the latest download changed, and nothing else.

Counts of trips add up, so a reissued file changes every table by the difference between its new counts
and its old ones.  ``file_counts`` keeps these differences per file and run; what a file counts now is
their sum.  The tables are kept as partitions of ``tables``.  Each run writes the changed ones as a new
version, and last of all the report, which names each table's version.  So a run that ends early leaves
all tables as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import flows
from spokes.session import saved, scratch_dir, stored
from spokes.sources import sinks
from spokes.sources.prepared import latest_version
from spokes.sources.tables import read_trip_documents, read_trip_files, read_trips
from spokes.sources.trip_json import document_manifest, trip_records

LEG = ["day", "hour", "origin_id", "dest_id"]
KEY = ["table_name", "period", "station_id", "route_key", "direction", "hour"]
COUNTS = ["count", "in", "out"]
TYPES = dict.fromkeys(KEY, "string") | {"hour": "int"} | dict.fromkeys(COUNTS, "long")
ENTRY = ", ".join(f"`{column}` {kind}" for column, kind in TYPES.items())
REPORT = ["table_name", "rows", "added", "changed", "removed"]


def file_counts(trips: DataFrame) -> DataFrame:
    """Trips with a usable start per file, day, hour and pair; ids may be null."""
    return flows.flow_base(trips, "file_path").groupBy("file_path", *LEG).agg(F.count("*").alias("count"))


def pair_counts(counts: DataFrame) -> DataFrame:
    """Trips or differences per day, hour and pair, over all files."""
    return counts.groupBy(*LEG).agg(F.sum("count").alias("count")).where(F.col("count") != 0)


def flow_entries(counts: DataFrame) -> DataFrame:
    """The rows of all flow tables by ``table_name``; daily tables have one for each year.

    ``counts`` may be differences, and so are the entries then; those without one are left out.
    """
    pairs = pair_counts(counts)
    year = F.when(F.col("grain") == "day", F.concat(F.lit("_"), F.substring("period", 1, 4))).otherwise("")
    named = lambda kind: F.concat(F.lit(f"{kind}_by_"), "grain", year)
    tables = [
        flows.station_totals(pairs).withColumn("table_name", F.lit("station_totals")),
        flows.route_pair_counts(pairs).select(F.lit("route_pair_counts").alias("table_name"), "route_key", "count"),
        flows.station_hourly_counts(pairs).withColumn("table_name", named("station")).drop("grain"),
        flows.route_hourly_counts(pairs).withColumn("table_name", named("route")).drop("grain"),
    ]
    entries = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return entries.select(*KEY, *COUNTS).where(" or ".join(f"`{c}` != 0" for c in COUNTS))


def read_flow_tables(spark: SparkSession, out_dir: str, report: DataFrame) -> DataFrame | None:
    """The entries of the tables that ``report`` lists, each in the version named there."""
    paths = [f"{out_dir}/tables/version={r.version}/table_name={r.table_name}" for r in report.where("rows > 0").collect()]
    return spark.read.option("basePath", f"{out_dir}/tables").parquet(*paths).select(*KEY, *COUNTS) if paths else None


def merged_entries(published: DataFrame | None, differences: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """A table's entries that stay as they are, and those that are summed with its ``differences``.

    The sums also have ``was``, the number of published rows behind an entry, and tell whether it has a
    difference (``differs``) and whether it still counts anything (``there``).
    """
    kept, rows = None, differences.select(*KEY, *COUNTS).withColumn("was", F.lit(0))
    if published is not None:
        # an id may hold the separator of route keys; such a key can stand for two pairs, which are one entry here
        shared = F.coalesce(published["route_key"].like("%|%|%"), F.lit(False))
        same = reduce(lambda a, b: a & b, [published[c].eqNullSafe(differences[c]) for c in KEY], ~shared)
        marked = published.join(differences.withColumn("differs", F.lit(True)), same, "left").select(
            *[published[c] for c in KEY + COUNTS], (shared | F.col("differs").isNotNull()).alias("differs"))
        kept = marked.where(~F.col("differs")).drop("differs")
        rows = rows.unionByName(marked.where("differs").drop("differs").withColumn("was", F.lit(1)))
    there = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) != 0, F.lit(False)) for c in COUNTS])
    summed = rows.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in COUNTS], F.sum("was").alias("was"), (F.min("was") == 0).alias("differs"))
    return kept, summed.withColumn("there", there)


def _write_table(rows: DataFrame, tables: str, name: str) -> None:
    """Tables are written one at a time, so that no task has to sort its rows by table."""
    columns = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in TYPES.items() if c != "table_name"]
    sinks.write_parquet(rows.select(*columns), f"{tables}/table_name={name}")


def _write_all_tables(spark: SparkSession, counts: DataFrame, tables: str) -> dict[str, int]:
    """Write the flow tables of ``counts`` and return their numbers of rows.

    Each grain is counted by itself, and daily tables year by year, so that a task holds the keys of one table only.
    """
    pairs = stored(pair_counts(counts))
    years = [r.year for r in pairs.select(F.substring("day", 1, 4).alias("year")).distinct().collect()]
    if not years:
        return {}
    read = lambda names: spark.read.schema(ENTRY).option("basePath", tables).parquet(*[f"{tables}/table_name={name}" for name in names])
    for year in years:
        own = pairs.where(F.col("day").startswith(year))
        _write_table(flows.station_hourly_counts(own, ("day",)), tables, f"station_by_day_{year}")
        _write_table(flows.route_hourly_counts(own, ("day",)), tables, f"route_by_day_{year}")

    # Station tables shrink from grain to grain, so each is summed from the one before.
    finer = [f"station_by_day_{year}" for year in years]
    for grain in ("month", "year"):
        _write_table(flows.coarser_station_counts(read(finer), grain), tables, f"station_by_{grain}")
        _write_table(flows.route_hourly_counts(pairs, (grain,)), tables, f"route_by_{grain}")
        finer = [f"station_by_{grain}"]
    _write_table(flows.leg_totals(read(finer)), tables, "station_totals")
    _write_table(flows.route_pair_counts(pairs), tables, "route_pair_counts")
    names = ["station_totals", "route_pair_counts", *[f"{kind}_by_{end}" for kind in ("station", "route") for end in ("year", "month", *[f"day_{y}" for y in years])]]
    return {r.table_name: r.rows for r in read(names).groupBy("table_name").agg(F.count("*").alias("rows")).collect()}


def _next_version(spark: SparkSession, out: str, fresh: DataFrame, files: DataFrame | None, documents: str) -> None:
    """Publish the tables as they are once ``fresh``, the ``file_counts`` of new and reissued ``files``, replaces what these had."""
    done = latest_version(spark, f"{out}/report", "version") or 0
    version = done + 1
    before = spark.read.parquet(f"{out}/report/version={done}") if done else None
    if before is not None:
        counted = spark.read.parquet(*[f"{out}/file_counts/version={v}" for v in range(1, version)])
        old = counted.join(F.broadcast(files), "file_path", "left_semi").withColumn("count", -F.col("count"))
        fresh = fresh.unionByName(old).groupBy("file_path", *LEG).agg(F.sum("count").alias("count")).where(F.col("count") != 0)
    sinks.write_parquet(fresh, f"{out}/file_counts/version={version}")

    counts, tables = spark.read.parquet(f"{out}/file_counts/version={version}"), f"{out}/tables/version={version}"
    lines, touched = [], []
    if before is None:  # nothing to compare with, so the entries are the tables
        lines = [(name, rows, rows, 0, 0, version) for name, rows in _write_all_tables(spark, counts, tables).items()]
    else:
        changes = scratch_dir(spark, "flow_changes")
        sinks.write_parquet(flow_entries(counts), changes, ["table_name"])
        changed_entries = spark.read.schema(ENTRY).parquet(changes)
        touched = [r.table_name for r in changed_entries.select("table_name").distinct().collect()]  # a few, and two more a year
        rows_before = {r.table_name: r.rows for r in before.collect()}
    for name in touched:
        differences = spark.read.schema(ENTRY).option("basePath", changes).parquet(f"{changes}/table_name={name}")
        kept, summed = merged_entries(read_flow_tables(spark, out, before.where(F.col("table_name") == name)), differences)
        summed = stored(summed)
        there, was, added, changed, removed = summed.agg(
            F.count_if("there"), F.sum("was"), F.count_if(F.expr("there and was = 0")),
            F.count_if(F.expr("there and was > 0 and differs")), F.count_if(F.expr("not there and was > 0"))).first()
        rows = rows_before.get(name, 0) - was + there
        if rows:
            entries = summed.where("there").select(*KEY, *COUNTS)
            _write_table(entries if kept is None else kept.unionByName(entries), tables, name)
        lines.append((name, rows, added, changed, removed, version))
    report = spark.createDataFrame(lines, "table_name string, rows long, added long, changed long, removed long, version int")
    if before is not None:
        untouched = before.where(~F.col("table_name").isin(touched) & (F.col("rows") > 0))
        report = report.unionByName(untouched.select("table_name", "rows", *[F.lit(0).cast("long").alias(c) for c in REPORT[2:]], "version"))
    sinks.write_parquet(report.withColumn("documents", F.lit(documents)).coalesce(1), f"{out}/report/version={version}")


def flow_counts_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the flow tables up to date with the latest download and report each table's changes.

    A complete document replaces all trips of its file, or adds them; trips of other files aren't
    counted again.  The first run in ``out_dir`` starts from the recorded trips.  A run with the
    documents of the one before changes nothing and gives the same report.
    """
    out = out_dir.rstrip("/") if out_dir else scratch_dir(spark, "flow_counts_refresh")
    documents = read_trip_documents(spark, data_dir)
    digest = documents.agg(F.concat_ws("-", F.count("*"), F.sum(F.xxhash64("file_path", "text").cast("decimal(38,0)")))).first()[0]
    done = latest_version(spark, f"{out}/report", "version")
    if done is None:
        complete = read_trip_files(spark, data_dir).where("status = 'ok'").select("file_path").distinct()
        _next_version(spark, out, file_counts(read_trips(spark, data_dir).join(complete, "file_path", "left_semi")), None, "")
    last = done and spark.read.parquet(f"{out}/report/version={done}").first()
    if not last or last.documents != digest:
        files = saved(document_manifest(documents).where("status = 'ok'").select("file_path").distinct())
        _next_version(spark, out, file_counts(trip_records(documents, complete_only=True)), files, digest)
    done = latest_version(spark, f"{out}/report", "version")
    return spark.read.parquet(f"{out}/report/version={done}").select(*REPORT)
