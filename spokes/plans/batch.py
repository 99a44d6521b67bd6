"""Batch jobs over a data folder: read the tables, run the operators.

Each function takes the Spark session and the folder holding the input tables
(``trips.parquet``, ``trip_files.parquet``, ``route_cache.parquet``,
``route_fetches.parquet``) and returns a lazy DataFrame.  Jobs that publish
results live in ``plans.publish``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.operators import flows, geometry, isochrones, profile, quality, route_plan, routes, stations, traffic, travel_time
from spokes.operators import trips as trip_ops
from spokes.session import saved, stored
from spokes.sources.tables import read_route_cache, read_trips


def kept_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips kept by the per-pair outlier filter.

    Only the pairs' fences are saved; each step scans the trips anew with the few columns it needs.
    """
    return travel_time.iqr_kept(read_trips(spark, data_dir))


def kept_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips took how long, of those kept by the per-pair outlier filter; stored, as jobs read them several times."""
    return stored(travel_time.kept_counts(travel_time.duration_counts(read_trips(spark, data_dir))))


# ---- trips ---------------------------------------------------------------

def trips_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.trips_normalize(read_trips(spark, data_dir))


def trips_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.trips_valid(read_trips(spark, data_dir))


def trips_between_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.trips_between_stations(read_trips(spark, data_dir))


def trips_time_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.trips_time_bins(read_trips(spark, data_dir))


def trips_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.trips_distance_speed(read_trips(spark, data_dir))


# ---- profiling -----------------------------------------------------------

def monthly_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_duration(read_trips(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_overview(read_trips(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(read_trips(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_patterns(read_trips(spark, data_dir))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_describe(read_trips(spark, data_dir))


def duration_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duration_moments(read_trips(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duration_outliers(read_trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duration_histogram(read_trips(spark, data_dir))


def duration_histogram_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duration_histogram_equal_width(read_trips(spark, data_dir))


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duration_quantiles_approx(read_trips(spark, data_dir))


def station_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.station_name_counts(read_trips(spark, data_dir))


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_start_stations(read_trips(spark, data_dir))


def start_month_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.start_month_lag(read_trips(spark, data_dir))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_records(read_trips(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_name_history(read_trips(spark, data_dir))


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_location_history(read_trips(spark, data_dir))


# ---- flows ---------------------------------------------------------------

def station_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.station_hourly_counts(read_trips(spark, data_dir))


def station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.station_totals(read_trips(spark, data_dir))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.station_net_flow(read_trips(spark, data_dir))


def route_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.route_hourly_counts(read_trips(spark, data_dir))


def route_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.route_pair_counts(read_trips(spark, data_dir))


def route_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.route_period_counts(read_trips(spark, data_dir))


def period_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.period_timeline(read_trips(spark, data_dir))


def flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.flow_summary(read_trips(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.like_for_like_growth(read_trips(spark, data_dir))


def route_pairs_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.route_pairs_distinct_approx(read_trips(spark, data_dir))


# ---- stations ------------------------------------------------------------

def station_side_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_side_summary(read_trips(spark, data_dir))


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_catalog(read_trips(spark, data_dir))


def station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_ids(read_trips(spark, data_dir))


def stations_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.stations_ordered(stations.station_catalog(read_trips(spark, data_dir)))


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.top_hubs(stations.station_catalog(read_trips(spark, data_dir)))


def station_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_trips(spark, data_dir)
    return stations.station_popularity(stations.station_catalog(t), profile.station_name_counts(t))


# ---- travel times --------------------------------------------------------

def pair_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_time.pair_iqr_filter(read_trips(spark, data_dir))


def pair_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_time.pair_median_duration(kept_counts(spark, data_dir))


def pair_median_duration_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_time.pair_median_duration_approx(kept_trips(spark, data_dir))


def route_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_time.route_time_check(kept_counts(spark, data_dir),
                                        routes.routes_slim(read_route_cache(spark, data_dir)))


def median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_time.median_speed(kept_counts(spark, data_dir))


def median_speed_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_time.median_speed_approx(kept_trips(spark, data_dir))


def isochrone_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_trips(spark, data_dir)
    return travel_time.kept_stations(trips, travel_time.trip_fences(trips))


def travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_time.matrix_of_trips(read_trips(spark, data_dir))[1]


# ---- route planning ------------------------------------------------------

def _planning_inputs(spark: SparkSession, data_dir: str):
    t = read_trips(spark, data_dir)
    catalog = stations.station_catalog(t)
    pairs = route_plan.observed_pair_counts(t)
    return t, catalog, pairs, stations.top_hubs(catalog)


def hub_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    _, catalog, pairs, hubs = _planning_inputs(spark, data_dir)
    return route_plan.hub_connections(pairs, hubs, catalog)


def top_connections_per_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    _, catalog, pairs, hubs = _planning_inputs(spark, data_dir)
    return route_plan.top_connections_per_hub(route_plan.hub_connections(pairs, hubs, catalog))


def pairs_both_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_plan.pairs_both_directions(top_connections_per_hub(spark, data_dir))


def pair_two_way_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    _, catalog, pairs, hubs = _planning_inputs(spark, data_dir)
    top = route_plan.top_connections_per_hub(route_plan.hub_connections(pairs, hubs, catalog))
    return route_plan.pair_two_way_frequency(route_plan.pairs_both_directions(top), pairs)


# ---- routes --------------------------------------------------------------

def route_requests(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    t = read_trips(spark, data_dir)
    plan = route_plan.route_shortlist(t)
    return routes.route_requests(plan, read_route_cache(spark, data_dir),
                                 stations.station_catalog(t), force)


def pairs_by_cache_status(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = route_plan.observed_pair_counts(read_trips(spark, data_dir))
    return routes.pairs_by_cache_status(pairs, read_route_cache(spark, data_dir))


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_trips(spark, data_dir)
    return routes.route_coverage(route_plan.observed_pair_counts(t), read_route_cache(spark, data_dir),
                                 stations.station_catalog(t))


def routes_slim(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.routes_slim(read_route_cache(spark, data_dir))


def routes_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_trips(spark, data_dir)
    return routes.routes_labeled(routes.routes_slim(read_route_cache(spark, data_dir)),
                                 stations.station_catalog(t))


def routes_with_return(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_trips(spark, data_dir)
    return routes.routes_with_return(routes.routes_slim(read_route_cache(spark, data_dir)),
                                     stations.station_catalog(t), flows.route_pair_counts(t))


def route_density_counts(spark: SparkSession, data_dir: str, grain: str = "all",
                         period: str | None = None, min_trips: int = 0) -> DataFrame:
    t = read_trips(spark, data_dir)
    slim = routes.routes_slim(read_route_cache(spark, data_dir))
    return routes.route_density_counts(slim, flows.pair_period_counts(t), flows.route_pair_counts(t),
                                       grain, period, min_trips)


def route_density_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = route_density_counts(spark, data_dir)
    return routes.route_density_weights(counts).select("origin_id", "dest_id", "count", "weight")


def route_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_trips(spark, data_dir)
    slim = routes.routes_slim(read_route_cache(spark, data_dir))
    years = flows.pair_period_counts(t).where("grain = 'year'").select("period", "origin_id", "dest_id", "count")
    return routes.route_density_map(slim, years)


def route_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.route_vertices(routes.routes_slim(read_route_cache(spark, data_dir)))


def route_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.route_offset(route_vertices(spark, data_dir))


def route_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.route_extents(route_vertices(spark, data_dir))


def street_traffic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many routes and trips pass through each small map cell."""
    return traffic.street_traffic_map(route_vertices(spark, data_dir), route_pair_counts(spark, data_dir))


# ---- isochrones ----------------------------------------------------------

def _isochrone_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stations and travel-time matrix, stored because the grid reads both several times."""
    st, matrix = travel_time.matrix_of_trips(read_trips(spark, data_dir))
    return st, stored(matrix)


def station_triangulation(spark: SparkSession, data_dir: str) -> DataFrame:
    return isochrones.station_triangulation(saved(isochrone_stations(spark, data_dir)))


def travel_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    st, matrix = _isochrone_inputs(spark, data_dir)
    return isochrones.travel_time_grid(matrix, st)


def isochrone_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    st, matrix = _isochrone_inputs(spark, data_dir)
    return isochrones.isochrones_of_matrix(matrix, st)


def isochrone_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    # each polygon is read twice, as a ring and as the next band's hole
    return isochrones.isochrone_bands(stored(isochrone_polygons(spark, data_dir)))


def isochrones_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    st, matrix = _isochrone_inputs(spark, data_dir)
    polygons = isochrones.isochrones_of_matrix(matrix, st)
    return isochrones.isochrones_by_station(polygons, st)
