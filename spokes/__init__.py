"""spokes: trip analytics for station-to-station bike-share data on Spark.

The package turns raw trip records into profiling reports, station catalogs,
hourly station and route flows, outlier-resistant travel-time matrices,
isochrones and route coverage, density and geometry tables.

Layout:

* ``functions``  -- column expressions (id cleaning, start-time parsing,
  haversine, polyline decoding, bias-corrected moments).
* ``sources``    -- explicit schemas, readers and writers for the trip,
  trip-file, route-cache and route-fetch tables and for published results.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks that compose
  with ``DataFrame.transform``.
* ``plans``      -- whole jobs: read the tables under a folder, run the
  operators, optionally publish, return a DataFrame.
* ``streaming``  -- Structured Streaming versions of ingestion and counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
