"""Route cache, slim routes and route usage.

A cache document names its directed pair by its stored ids, or -- when an id
is null -- by its file name ``<origin>_<dest>.json``.  A document is usable
when its ``response`` is not null.  All operators are joins and aggregations
keyed by the pair; the cache has at most one document per pair and file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import ids_from_file_name, round_half_up
from spokes.operators.flows import route_pair_counts
from spokes.sources.schemas import ROUTE_RESPONSE

PAIR = ["origin_id", "dest_id"]


def cache_pairs(cache: DataFrame) -> DataFrame:
    """The cache with ``origin_id``/``dest_id`` filled in from the file name."""
    o, d = ids_from_file_name("file_name")
    return cache.withColumns({"origin_id": F.coalesce("origin_id", o),
                              "dest_id": F.coalesce("dest_id", d)})


def usable_cache(cache: DataFrame) -> DataFrame:
    """Pairs with a cached non-null response (one row per pair)."""
    c = cache_pairs(cache).where(F.col("response").isNotNull())
    return c.groupBy(*PAIR).agg(F.min_by("response", "file_name").alias("response"))


def route_cache_scan(cache: DataFrame) -> DataFrame:
    """Every document with its pair, parsed fetch time and usability status."""
    c = cache_pairs(cache)
    routes = F.col("response.routes")
    status = (F.when(F.col("response").isNull(), F.lit("no_response"))
              .when(routes.isNull() | (F.size(routes) == 0), F.lit("no_routes"))
              .otherwise(F.lit("ok")))
    return c.select("file_name", *PAIR,
                    (F.regexp_replace("fetched_at", "T", " ")).try_cast("timestamp_ntz").alias("fetched_local"),
                    status.alias("status"), "response")


def scan_report(scanned: DataFrame) -> DataFrame:
    """Documents per status, for reporting unusable ones."""
    return scanned.groupBy("status").agg(F.count(F.lit(1)).alias("documents"))


def route_cache_resolve(plan: DataFrame, cache: DataFrame, force: bool = False) -> DataFrame:
    """Each planned pair as a hit (with the cached response) or a miss.

    With ``force`` every pair is a miss and the cache isn't read.
    """
    if force:
        return plan.select(*PAIR, F.lit(False).alias("cached"),
                           F.lit(None).cast(ROUTE_RESPONSE).alias("response"))
    hits = usable_cache(cache).withColumn("_hit", F.lit(True))
    r = plan.select(*PAIR).join(hits, PAIR, "left")
    return r.select(*PAIR, F.coalesce("_hit", F.lit(False)).alias("cached"), "response")


def resolve_report(resolved: DataFrame) -> DataFrame:
    """One row with the number of hits and misses."""
    return resolved.agg(F.count_if("cached").alias("hits"), F.count_if(~F.col("cached")).alias("misses"))


def route_requests(plan: DataFrame, cache: DataFrame, catalog: DataFrame,
                   force: bool = False) -> DataFrame:
    """Routing requests for planned pairs that miss the cache, with coordinates.

    A miss whose station is not in the catalog raises an error when the
    result is computed; an unknown station on a hit is not looked at.
    """
    misses = route_cache_resolve(plan, cache, force).where(~F.col("cached")).select(*PAIR)
    o = catalog.select(F.col("id").alias("origin_id"), F.col("lat").alias("origin_lat"),
                       F.col("lon").alias("origin_lon"), F.lit(True).alias("_o"))
    d = catalog.select(F.col("id").alias("dest_id"), F.col("lat").alias("dest_lat"),
                       F.col("lon").alias("dest_lon"), F.lit(True).alias("_d"))
    r = misses.join(o, "origin_id", "left").join(d, "dest_id", "left")
    unknown = F.col("_o").isNull() | F.col("_d").isNull()
    # Checked in a filter: a projected-then-dropped check would be pruned away.
    known = F.when(unknown, F.raise_error(F.concat(
        F.lit("station not in catalog for route request "), F.col("origin_id"), F.lit(" -> "),
        F.col("dest_id")))).otherwise(F.lit(True))
    return r.where(known).select(*PAIR, "origin_lat", "origin_lon", "dest_lat", "dest_lon",
                                 F.lit("BICYCLE").alias("travel_mode"), F.lit("METRIC").alias("units"))


def route_cache_upsert(cache: DataFrame, fetches: DataFrame, force: bool = False) -> DataFrame:
    """Merge fetched documents into the cache, one document per pair.

    The newest fetch per pair wins (ties by larger ``fetch_id``); fetches
    without a response are ignored.  Without ``force`` a usable cached
    document is kept; with ``force`` the winning fetch replaces it.  Done as a
    union and one aggregation by pair, so rerunning with the same fetches
    gives the same result.  A cache that was merged before keeps its ``source``.
    """
    source = F.col("source") if "source" in cache.columns else F.lit("cache")
    c = cache_pairs(cache).select(
        *PAIR, "fetched_at", source.alias("source"), "response",
        F.when(F.col("response").isNotNull(), F.lit(2 if not force else 0)).otherwise(F.lit(0)).alias("_prio"),
        F.lit(None).cast("bigint").alias("_fetch_id"), "file_name")
    f = (fetches.where(F.col("response").isNotNull())
         .select(*PAIR, "fetched_at", F.lit("fetch").alias("source"), "response",
                 F.lit(1).alias("_prio"), F.col("fetch_id").alias("_fetch_id"),
                 F.lit(None).cast("string").alias("file_name")))
    both = c.unionByName(f)
    key = F.struct("_prio", "fetched_at", F.coalesce("_fetch_id", F.lit(-1)).alias("fid"),
                   F.coalesce("file_name", F.lit("")).alias("fname"))
    winner = both.groupBy(*PAIR).agg(F.max_by(F.struct("fetched_at", "source", "response"), key).alias("w"))
    return winner.select(*PAIR, "w.fetched_at", "w.source", "w.response")


def pairs_by_cache_status(pairs: DataFrame, cache: DataFrame) -> DataFrame:
    """Observed pairs marked 'cached' or 'missing'."""
    hits = usable_cache(cache).select(*PAIR, F.lit(True).alias("_hit"))
    return (pairs.select(*PAIR).join(hits, PAIR, "left")
            .select(*PAIR, F.when(F.col("_hit"), F.lit("cached")).otherwise(F.lit("missing")).alias("status")))


def routes_slim(cache: DataFrame) -> DataFrame:
    """First route of each usable document: seconds, metres and polyline."""
    c = cache_pairs(cache).where(F.col("response").isNotNull())
    first = F.get(F.col("response.routes"), 0)
    c = c.select(*PAIR, first.alias("r")).where(F.col("r").isNotNull())
    dur = F.regexp_extract(F.col("r.duration"), r"^(\d+)s\z", 1)
    return c.select(*PAIR,
                    F.when(dur != "", dur.try_cast("bigint")).alias("duration_sec"),
                    F.col("r.distanceMeters").alias("distance_m"),
                    F.when(F.col("r.polyline.encodedPolyline") != "",
                           F.col("r.polyline.encodedPolyline")).alias("encodedPolyline"))


def route_coverage(pairs: DataFrame, cache: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cache coverage of the observed pairs and of all N(N - 1) catalog pairs."""
    usable = usable_cache(cache).select(*PAIR, F.lit(True).alias("_hit"))
    observed = (pairs.select(*PAIR).join(usable, PAIR, "left")
                .agg(F.count(F.lit(1)).alias("total"), F.count("_hit").alias("fetched"))
                .select(F.lit("observed").alias("scope"), "total", "fetched"))
    # Stations and cache entries counted in one aggregate over both tables.
    tally = (catalog.select(F.lit(1).alias("_station"), F.lit(0).alias("_doc"))
             .unionByName(cache_pairs(cache).where(F.col("response").isNotNull())
                          .select(F.lit(0).alias("_station"), F.lit(1).alias("_doc")))
             .agg(F.coalesce(F.sum("_station"), F.lit(0)).cast("bigint").alias("n"),
                  F.coalesce(F.sum("_doc"), F.lit(0)).cast("bigint").alias("fetched")))
    everything = tally.select(F.lit("all").alias("scope"), (F.col("n") * (F.col("n") - 1)).alias("total"),
                              "fetched")
    return (observed.unionByName(everything)
            .select("scope", F.col("total").cast("bigint"), F.col("fetched").cast("bigint"),
                    (F.col("total") - F.col("fetched")).cast("bigint").alias("remaining")))


def routes_labeled(routes: DataFrame, catalog: DataFrame) -> DataFrame:
    """``origin name → destination name``, or ids when either name is unknown."""
    names = catalog.select("id", "name")
    r = (routes.select(*PAIR)
         .join(names.select(F.col("id").alias("origin_id"), F.col("name").alias("_on")), "origin_id", "left")
         .join(names.select(F.col("id").alias("dest_id"), F.col("name").alias("_dn")), "dest_id", "left"))
    both = F.col("_on").isNotNull() & F.col("_dn").isNotNull()
    return r.select(*PAIR, F.when(both, F.concat_ws(" → ", "_on", "_dn"))
                    .otherwise(F.concat_ws(" → ", "origin_id", "dest_id")).alias("label"))


def routes_with_return(routes: DataFrame, catalog: DataFrame, published_counts: DataFrame) -> DataFrame:
    """Forward and return route per slim route, with trip count, minutes and km."""
    fwd = routes.select(*PAIR, "duration_sec", "distance_m", "encodedPolyline")
    rev = routes.select(F.col("dest_id").alias("origin_id"), F.col("origin_id").alias("dest_id"),
                        F.col("duration_sec").alias("_rdur"), F.col("distance_m").alias("_rdist"),
                        F.col("encodedPolyline").alias("_rpoly"), F.lit(True).alias("_has_rev"))
    names = catalog.select("id", "name")
    r = (fwd.join(rev, PAIR, "left")
         .where(F.col("encodedPolyline").isNotNull() | F.col("_rpoly").isNotNull())
         .join(names.select(F.col("id").alias("origin_id"), F.col("name").alias("_on")), "origin_id", "left")
         .join(names.select(F.col("id").alias("dest_id"), F.col("name").alias("_dn")), "dest_id", "left")
         .join(published_counts.select(*PAIR, F.col("count").alias("trip_count")), PAIR, "left"))
    return r.select(
        *PAIR,
        F.coalesce("_on", "origin_id").alias("origin_name"),
        F.coalesce("_dn", "dest_id").alias("dest_name"),
        F.col("trip_count").cast("bigint"),
        round_half_up(F.col("duration_sec") / 60.0).cast("bigint").alias("minutes"),
        round_half_up(F.col("distance_m") / 1000.0, 2).alias("km"),
        round_half_up(F.col("_rdur") / 60.0).cast("bigint").alias("return_minutes"),
        round_half_up(F.col("_rdist") / 1000.0, 2).alias("return_km"),
    )


def route_density_counts(routes: DataFrame, period_counts: DataFrame, all_counts: DataFrame,
                         grain: str = "all", period: str | None = None,
                         min_trips: int = 0) -> DataFrame:
    """Trips per slim route overall or in one year or month; keeps ``count >= min_trips``.

    ``all_counts`` is the published pair count table; ``period_counts`` has the
    counts per year and month (``flows.pair_period_counts``).
    """
    if grain == "all":
        counts = all_counts.select(*PAIR, "count")
    else:
        counts = (period_counts.where((F.col("grain") == grain) & (F.col("period") == period))
                  .select(*PAIR, "count"))
    return (routes.select(*PAIR).join(counts, PAIR, "left")
            .select(*PAIR, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .where(F.col("count") >= min_trips))


def route_density_weights(counts: DataFrame, lo: float = 0.15, hi: float = 0.9,
                          by: list[str] | None = None) -> DataFrame:
    """Linear line weights from counts onto [lo, hi], per group ``by``.

    The min and max are a small aggregate per group joined back (a scalar
    subquery without groups), instead of an unpartitioned window over all
    routes.  When all counts of a group are
    equal the weight is ``lo + count * (hi - lo)``, unclamped.
    """
    by = by or []
    if by:
        rng = counts.groupBy(*by).agg(F.min("count").alias("_cmin"), F.max("count").alias("_cmax"))
        joined = counts.join(rng, by, "left")
    else:
        bounds = counts.agg(F.array(F.min("count"), F.max("count"))).scalar()
        joined = counts.withColumns({"_cmin": bounds[0], "_cmax": bounds[1]})
    span = F.col("_cmax") - F.col("_cmin")
    weight = (F.when(span == 0, lo + F.col("count") * (hi - lo))
              .otherwise(lo + (F.col("count") - F.col("_cmin")) / span * (hi - lo)))
    return joined.withColumn("weight", weight.cast("double")).drop("_cmin", "_cmax")


def route_density_map(routes: DataFrame, year_counts: DataFrame, lo: float = 0.15,
                      hi: float = 0.9) -> DataFrame:
    """Per year: slim routes used that year with counts and weights scaled within the year.

    ``year_counts`` has ``period, origin_id, dest_id, count`` at year grain.
    """
    used = routes.select(*PAIR).join(year_counts.where(F.col("count") >= 1), PAIR, "inner")
    w = route_density_weights(used.select("period", *PAIR, "count"), lo, hi, by=["period"])
    return w.select("period", *PAIR, F.col("count").cast("bigint"), "weight")


__all__ = ["cache_pairs", "usable_cache", "route_cache_scan", "scan_report", "route_cache_resolve",
           "resolve_report", "route_requests", "route_cache_upsert", "pairs_by_cache_status",
           "routes_slim", "route_coverage", "routes_labeled", "routes_with_return",
           "route_density_counts", "route_density_weights", "route_density_map", "route_pair_counts"]
