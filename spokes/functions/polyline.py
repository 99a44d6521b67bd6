"""Encoded-polyline decoding with Spark built-ins.

The format stores each value as 5-bit groups, lowest first, each group as a
printable character (code - 63); a group of 32 or more means another group
follows.  Values are zigzag-encoded deltas, alternating latitude and
longitude, in units of 1e-5 degree.

``[_-~]`` are the continuation characters (codes 95 to 126) and ``[?-^]`` the
final characters of a value (codes 63 to 94), so one value is the pattern
``[_-~]*[?-^]``.  A polyline is well formed when it is a whole sequence of such
values and holds an even number of them.

Decoding one value is an unrolled sum over at most ``MAX_GROUPS`` characters
(enough for any 64-bit value), so it compiles into whole-stage code instead of
running an interpreted lambda per character.  A value needing more groups
cannot be represented and makes its polyline malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokes.functions.columns import as_col

VALUE_PATTERN = "[_-~]*[?-^]"
OUTSIDE_PATTERN = "[^?-~]"
END_PATTERN = "[?-^]$"
PRECISION = 1e5
# 13 groups of 5 bits cover every 64-bit value.
MAX_GROUPS = 13


def value_chunks(poly: str | Column) -> Column:
    """The encoded values of a polyline as text chunks, or null when malformed.

    Malformed: null or empty text, a character outside the alphabet, text
    ending inside a value, an odd number of values (a latitude without its
    longitude), or a value longer than ``MAX_GROUPS`` characters.
    """
    p = as_col(poly)
    chunks = F.regexp_extract_all(p, F.lit(VALUE_PATTERN), 0)
    too_long = rf"[_-~]{{{MAX_GROUPS},}}"
    ok = ~p.rlike(OUTSIDE_PATTERN) & p.rlike(END_PATTERN) & ~p.rlike(too_long) & (F.size(chunks) % 2 == 0)
    return F.when(ok, chunks)


def chunk_value(chunk: str | Column) -> Column:
    """Signed integer carried by one value's characters (zigzag decoded)."""
    ch = as_col(chunk)
    n = F.lit(0).cast("bigint")
    for i in range(MAX_GROUPS):
        group = ((F.ascii(F.substring(ch, i + 1, 1)) - 63).bitwiseAND(31)).cast("bigint")
        n = n + F.when(F.length(ch) > i, F.shiftleft(group, 5 * i)).otherwise(F.lit(0).cast("bigint"))
    return F.when(n.bitwiseAND(1) == 1, -(F.shiftright(n, 1) + 1)).otherwise(F.shiftright(n, 1))


def decode_polyline(poly: str | Column) -> Column:
    """``array<struct<lat: double, lon: double>>`` of one polyline's vertices, or null.

    For one path at a time (a lookup, a single route); tables of routes go
    through the vertex-table operator, which decodes each value once and sums
    with a window.
    """
    values = F.transform(value_chunks(poly), lambda ch: chunk_value(ch))
    init = F.struct(F.lit(0).cast("bigint").alias("lat"), F.lit(0).cast("bigint").alias("lon"),
                    F.array().cast("array<struct<lat:double,lon:double>>").alias("pts"))

    def step(acc, pair):
        lat = acc["lat"] + F.get(pair, 0)
        lon = acc["lon"] + F.get(pair, 1)
        return F.struct(lat.alias("lat"), lon.alias("lon"),
                        F.array_append(acc["pts"], F.struct((lat / PRECISION).alias("lat"),
                                                            (lon / PRECISION).alias("lon"))).alias("pts"))

    pairs = F.transform(F.sequence(F.lit(0), (F.size(values) / 2).cast("int") - 1),
                        lambda i: F.slice(values, i * 2 + 1, 2))
    return F.when(values.isNotNull(), F.aggregate(pairs, init, step)["pts"])
