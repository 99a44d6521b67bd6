"""Column expressions used across the operators."""

from spokes.functions.columns import (
    EARTH_RADIUS_KM,
    START_TIME_PATTERN,
    as_col,
    clean_id,
    file_month,
    file_year,
    haversine_km,
    ids_from_file_name,
    round_half_up,
    route_key,
    safe_speed,
    start_local,
)
from spokes.functions.polyline import chunk_value, decode_polyline, value_chunks
from spokes.functions.stats import exact_quantiles, sample_kurtosis, sample_skewness

__all__ = [
    "EARTH_RADIUS_KM", "START_TIME_PATTERN", "as_col", "clean_id", "file_month",
    "file_year", "haversine_km", "ids_from_file_name", "round_half_up", "route_key",
    "safe_speed", "start_local", "chunk_value", "decode_polyline", "value_chunks", "exact_quantiles",
    "sample_kurtosis", "sample_skewness",
]
