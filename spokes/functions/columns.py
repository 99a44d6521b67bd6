"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank characters stripped from both ends of a station id: the Unicode
# White_Space characters (U+0009 to U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000) plus the ASCII
# file, group, record and unit separators (U+001C to U+001F).
BLANKS = ("\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
          "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
          "\u2028\u2029\u202f\u205f\u3000"
          "\u001c\u001d\u001e\u001f")

# A start time is usable when it begins with yyyy-MM-dd, a space or T and
# HH:mm:ss, all with two-digit fields; a fraction of up to six digits is kept,
# anything after it (further digits, Z, an offset) is ignored.
START_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?"

EARTH_RADIUS_KM = 6371.0


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c: str | Column) -> Column:
    """Trim surrounding blanks from an id; empty or null becomes null.

    An id that begins and ends with a visible ASCII character needs no trimming, which is slow.
    """
    text = as_col(c).cast("string")
    trimmed = F.btrim(text, F.lit(BLANKS))
    visible = lambda end: (end >= "!") & (end < "\x7f")
    return F.when(visible(text) & visible(F.substring(text, -1, 1)), text).when(trimmed != "", trimmed)


def file_year(path: str | Column = "file_path") -> Column:
    """Year of a trip file from the first segment of ``YYYY/MM/<shard>.json``."""
    return (F.split_part(as_col(path), F.lit("/"), F.lit(1))).try_cast("int")


def file_month(path: str | Column = "file_path") -> Column:
    """Month of a trip file from the second segment of its path."""
    return (F.split_part(as_col(path), F.lit("/"), F.lit(2))).try_cast("int")


def start_local(c: str | Column = "started_at") -> Column:
    """The start time as written (wall clock, fraction kept, offset ignored).

    Null unless the text begins with a real date and time in the strict
    ``yyyy-MM-dd[ T]HH:mm:ss`` form.
    """
    # The matched prefix holds one "T" at most (the date/time separator).
    prefix = F.regexp_extract(as_col(c), START_TIME_PATTERN, 0)
    return F.when(prefix != "", F.translate(prefix, "T", " ").try_cast("timestamp_ntz"))


def haversine_km(lat1: str | Column, lon1: str | Column,
                 lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(as_col(lat1)), F.radians(as_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(as_col(lon2)) - F.radians(as_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def safe_speed(dist: str | Column, duration: str | Column) -> Column:
    """Distance over duration with float division semantics.

    0 / 0 is null (skipped by aggregates), x / 0 is +infinity for x > 0, and a
    negative duration gives a negative speed.
    """
    d, t = as_col(dist), as_col(duration).cast("double")
    return (
        F.when(t != 0, d / t)
        .when(d > 0, F.lit(math.inf))
        .when(d < 0, F.lit(-math.inf))
    )


def route_key(origin: str | Column = "origin_id", dest: str | Column = "dest_id") -> Column:
    return F.concat_ws("|", as_col(origin), as_col(dest))


def ids_from_file_name(file_name: str | Column = "file_name") -> tuple[Column, Column]:
    """Origin and destination ids named by a cache file ``<origin>_<dest>.json``."""
    name = as_col(file_name)
    origin = F.regexp_extract(name, r"^([^_]*)_", 1)
    dest = F.regexp_extract(name, r"^[^_]*_(.*)\.json$", 1)
    return F.when(origin != "", origin), F.when(dest != "", dest)


def round_half_up(c: str | Column, scale: int = 0) -> Column:
    """Decimal half-up rounding (``round`` on the decimal value, not the binary)."""
    col = as_col(c).cast("double")
    return F.round(col.cast("decimal(38,10)"), scale).cast("double")
