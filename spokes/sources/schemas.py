"""Explicit schemas of the input tables and of published results."""

from __future__ import annotations

from pyspark.sql import types as T

# Trip records as read from a monthly trip file, one row per record.
TRIPS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("rec_index", T.LongType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("ended_at", T.StringType()),
    T.StructField("duration", T.LongType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_latitude", T.DoubleType()),
    T.StructField("start_station_longitude", T.DoubleType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_latitude", T.DoubleType()),
    T.StructField("end_station_longitude", T.DoubleType()),
])

# The fields of one trip inside a raw monthly JSON file.
TRIP_RECORD = T.StructType([f for f in TRIPS.fields if f.name not in ("file_path", "rec_index")])

# Manifest of downloaded monthly trip files.
TRIP_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("layout", T.StringType()),
    T.StructField("status", T.StringType()),
])

# The raw text of each monthly trip file.
TRIP_DOCUMENTS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("text", T.StringType()),
])

# The routing answer stored per directed station pair; the first route is used.
ROUTE_RESPONSE = T.StructType([
    T.StructField("routes", T.ArrayType(T.StructType([
        T.StructField("distanceMeters", T.LongType()),
        T.StructField("duration", T.StringType()),
        T.StructField("polyline", T.StructType([
            T.StructField("encodedPolyline", T.StringType()),
        ])),
    ]))),
])

ROUTE_CACHE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("origin_id", T.StringType()),
    T.StructField("dest_id", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("response", ROUTE_RESPONSE),
])

ROUTE_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("origin_id", T.StringType()),
    T.StructField("dest_id", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("response", ROUTE_RESPONSE),
])

# The normalized, landed trip table.
LANDED_TRIPS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("src_pos", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("started_local", T.TimestampNTZType()),
    T.StructField("duration", T.LongType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
])
