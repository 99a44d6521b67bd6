"""Readers for the input tables, always with an explicit schema.

A data folder holds one Parquet table per name: ``trips``, ``trip_files``,
``trip_documents``, ``route_cache`` and ``route_fetches``.  Readers take the folder (or a table
path) as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.sources import schemas

_SCHEMAS = {
    "trips": schemas.TRIPS,
    "trip_files": schemas.TRIP_FILES,
    "trip_documents": schemas.TRIP_DOCUMENTS,
    "route_cache": schemas.ROUTE_CACHE,
    "route_fetches": schemas.ROUTE_FETCHES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_files")


def read_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_documents")


def read_route_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_cache")


def read_route_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_fetches")
