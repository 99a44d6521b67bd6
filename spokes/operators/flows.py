"""Flow counts: trips per station and per directed pair, by period and hour.

The shared first step is ``flow_base``: usable start time, trimmed ids, and
the day and hour as written.  Counts at year, month and day grain are one
aggregation over an ``explode`` of (grain, period) pairs -- the same expansion
``GROUPING SETS`` performs -- so partial aggregation happens map-side and only
partial counts are shuffled.  A hot station (one origin may hold a large share
of all trips) is therefore combined inside each task before the shuffle.

``day_hour_pair_counts`` is the finest pre-aggregate (day, hour, origin,
destination); every station and route table can be rolled up from it, which is
what the publishing job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import route_key
from spokes.operators.trips import with_ids, with_start

GRAINS = ("year", "month", "day")
_LENGTHS = {"year": 4, "month": 7, "day": 10}
_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}


def flow_base(trips: DataFrame, *more: str) -> DataFrame:
    """Records with a usable start: ``origin_id, dest_id, day, hour``, and ``more`` of their columns."""
    t = with_start(with_ids(trips)).where(F.col("started_local").isNotNull())
    return t.select(*more, "origin_id", "dest_id",
                    F.substring("started_at", 1, 10).alias("day"),
                    F.hour("started_local").alias("hour"))


def day_hour_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips per (day, hour, origin_id, dest_id); ids may be null (unknown)."""
    return (flow_base(trips).groupBy("day", "hour", "origin_id", "dest_id")
            .agg(F.count(F.lit(1)).alias("count")))


def _grain_periods(day: str = "day", grains: tuple[str, ...] = GRAINS) -> F.Column:
    return F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), F.substring(F.col(day), 1, _LENGTHS[g]).alias("period"))
        for g in grains]))


def _slots(grains: tuple[str, ...], hourly: bool = True) -> F.Column:
    """Each grain's period and the hour as one number: 2024063017 for a day, 2024060017 for its month, 2024000017 for its year.

    A number takes a fraction of the memory that texts take when counts are hashed and shuffled.
    """
    day = F.replace("day", F.lit("-"), F.lit("")).cast("long")
    cut = {"year": 10000, "month": 100, "day": 1}
    hour = F.col("hour") if hourly else F.lit(0)
    return F.explode(F.array(*[(day - day % cut[g]) * 100 + hour for g in grains]))


def _periods(slot: str = "slot") -> list[F.Column]:
    """``grain``, ``period`` and ``hour`` of the numbers made by ``_slots``."""
    digits = F.lpad(F.col(slot).cast("string"), 10, "0")
    year, month, day = F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2)
    whole_year, whole_month = month == "00", day == "00"
    return [F.when(whole_year, "year").when(whole_month, "month").otherwise("day").alias("grain"),
            F.when(whole_year, year).when(whole_month, F.concat_ws("-", year, month)).otherwise(F.concat_ws("-", year, month, day)).alias("period"),
            (F.col(slot) % 100).cast("int").alias("hour")]


def _legs(counts: DataFrame) -> DataFrame:
    """Station legs of pre-aggregated trips: 'out' at the known origin, 'in' at a
    known destination unless it equals the origin."""
    legs = F.array(
        F.when(F.col("origin_id").isNotNull(),
               F.struct(F.col("origin_id").alias("station_id"), F.lit("out").alias("direction"))),
        F.when(F.col("dest_id").isNotNull() & ~F.col("dest_id").eqNullSafe(F.col("origin_id")),
               F.struct(F.col("dest_id").alias("station_id"), F.lit("in").alias("direction"))),
    )
    return (counts.select("*", F.explode(F.array_compact(legs)).alias("leg"))
            .select("*", "leg.station_id", "leg.direction").drop("leg"))


def _counted(trips_or_counts: DataFrame) -> DataFrame:
    """Counts by day, hour and pair, so that fewer rows than trips are expanded into legs and periods.

    A stream can be aggregated only once, so its trips count one by one.
    """
    if "count" in trips_or_counts.columns:
        return trips_or_counts
    if trips_or_counts.isStreaming:
        return flow_base(trips_or_counts).withColumn("count", F.lit(1).cast("bigint"))
    return day_hour_pair_counts(trips_or_counts)


def station_hourly_counts(trips: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Trips out of and into each station per hour, at each grain; no zero rows.

    Accepts raw trips or the output of ``day_hour_pair_counts``.
    """
    legs = _legs(_counted(trips))
    if trips.isStreaming:  # a restarted stream finds its state by these keys
        return (legs.select("station_id", "direction", "hour", "count", _grain_periods(grains=grains).alias("g"))
                .groupBy(F.col("g.grain").alias("grain"), F.col("g.period").alias("period"), "station_id", "direction", "hour")
                .agg(F.sum("count").alias("count")))
    return (legs.select("station_id", "direction", "count", _slots(grains).alias("slot"))
            .groupBy("slot", "station_id", "direction").agg(F.sum("count").alias("count"))
            .select(*_periods(), "station_id", "direction", "count")
            .select("grain", "period", "station_id", "direction", "hour", "count"))


def coarser_station_counts(counts: DataFrame, grain: str) -> DataFrame:
    """Hourly station counts per ``grain``, summed from those of a finer one: ``period, station_id, direction, hour, count``."""
    period = F.substring("period", 1, _LENGTHS[grain]).alias("period")
    return counts.groupBy(period, "station_id", "direction", "hour").agg(F.sum("count").alias("count"))


def station_totals(trips: DataFrame) -> DataFrame:
    """All-time trips into and out of each station; round trips count only as out."""
    return leg_totals(_legs(_counted(trips)))


def leg_totals(legs: DataFrame) -> DataFrame:
    """``station_totals`` of counts that have a ``station_id`` and ``direction``."""
    return (legs.groupBy("station_id")
            .agg(F.sum(F.when(F.col("direction") == "in", F.col("count")).otherwise(0)).alias("in"),
                 F.sum(F.when(F.col("direction") == "out", F.col("count")).otherwise(0)).alias("out"))
            .select("station_id", F.col("in").cast("bigint"), F.col("out").cast("bigint")))


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Per station and hour of day over all time: departures, arrivals and net inflow."""
    legs = _legs(_counted(trips))
    return (legs.groupBy("station_id", "hour")
            .agg(F.sum(F.when(F.col("direction") == "out", F.col("count")).otherwise(0)).alias("out_trips"),
                 F.sum(F.when(F.col("direction") == "in", F.col("count")).otherwise(0)).alias("in_trips"))
            .select("station_id", F.col("hour").cast("int").alias("hour"),
                    F.col("out_trips").cast("bigint"), F.col("in_trips").cast("bigint"),
                    (F.col("in_trips") - F.col("out_trips")).cast("bigint").alias("net")))


def _pairs(counted: DataFrame) -> DataFrame:
    known = (F.col("origin_id").isNotNull() & F.col("dest_id").isNotNull()
             & (F.col("origin_id") != F.col("dest_id")))
    return counted.where(known)


def route_hourly_counts(trips: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Trips per directed pair and hour at each grain; ``route_key`` is ``origin|dest``."""
    counts = _counted(trips)
    if tuple(grains) == ("day",) and not trips.isStreaming:  # one row for each already
        return route_daily_counts(counts).select(F.lit("day").alias("grain"), "period", "route_key", "hour", "count")
    p = _pairs(counts)
    return (p.select("origin_id", "dest_id", "count", _slots(grains).alias("slot"))
            .groupBy("slot", "origin_id", "dest_id").agg(F.sum("count").alias("count"))
            .select(*_periods(), route_key().alias("route_key"), "count")
            .select("grain", "period", "route_key", "hour", "count"))


def route_daily_counts(counts: DataFrame) -> DataFrame:
    """``route_hourly_counts`` per day of ``day_hour_pair_counts``, which have one row for each already."""
    return _pairs(counts).select(F.col("day").alias("period"), route_key().alias("route_key"), "hour", "count")


def pair_period_counts(trips: DataFrame) -> DataFrame:
    """Trips per directed pair per year and per month, summed over hours, with both ids."""
    p = _pairs(flow_base(trips).withColumn("month", F.substring("day", 1, 7)))
    months = (p.groupBy("month", "origin_id", "dest_id").agg(F.count("*").alias("count"))
              .withColumn("day", F.concat("month", F.lit("-00"))))
    return (months.select("origin_id", "dest_id", "count", _slots(("year", "month"), hourly=False).alias("slot"))
            .groupBy("slot", "origin_id", "dest_id").agg(F.sum("count").alias("count"))
            .select(*_periods(), "origin_id", "dest_id", "count").drop("hour"))


def route_period_counts(trips: DataFrame) -> DataFrame:
    """``pair_period_counts`` with the pair written as ``route_key``."""
    return pair_period_counts(trips).select("grain", "period", route_key().alias("route_key"), "count")


def route_pair_counts(trips: DataFrame) -> DataFrame:
    """All-time trips per directed pair of two known different stations (usable start)."""
    p = _pairs(_counted(trips))
    return (p.groupBy("origin_id", "dest_id").agg(F.sum("count").alias("count"))
            .select("origin_id", "dest_id", route_key().alias("route_key"),
                    F.col("count").cast("bigint")))


def period_timeline(trips: DataFrame) -> DataFrame:
    """Distinct periods with route activity per grain, indexed from 0 in order."""
    p = _pairs(_counted(trips))
    periods = p.select(_grain_periods().alias("g")).select("g.grain", "g.period").distinct()
    w = Window.partitionBy("grain").orderBy("period")
    return periods.select("grain", (F.row_number().over(w) - 1).cast("int").alias("idx"), "period")


def period_at(timeline: DataFrame, grain: str, idx: int) -> DataFrame:
    """The period at position ``idx`` of one grain's timeline, clamped to its ends.

    A position past the last period gives the last one (and a negative one the
    first), as a period slider does; an empty timeline gives no row.
    """
    t = timeline.where(F.col("grain") == grain)
    last = t.agg(F.max("idx")).scalar()
    return t.where(F.col("idx") == F.least(F.greatest(F.lit(idx), F.lit(0)), last)).select("grain", "idx", "period")


def flow_summary(trips: DataFrame) -> DataFrame:
    """One row: trips processed, distinct active periods, pairs and route years."""
    b = flow_base(trips)
    station_active = F.col("origin_id").isNotNull() | (
        F.col("dest_id").isNotNull() & ~F.col("dest_id").eqNullSafe(F.col("origin_id")))
    pair = (F.col("origin_id").isNotNull() & F.col("dest_id").isNotNull()
            & (F.col("origin_id") != F.col("dest_id")))
    day = F.col("day")
    return b.agg(
        F.count(F.lit(1)).alias("trips_processed"),
        F.count_distinct(F.when(station_active, F.substring(day, 1, 4))).alias("station_years"),
        F.count_distinct(F.when(station_active, F.substring(day, 1, 7))).alias("station_months"),
        F.count_distinct(F.when(station_active, day)).alias("station_days"),
        F.count_distinct(F.when(pair, F.col("origin_id")), F.when(pair, F.col("dest_id"))).alias("route_pairs"),
        F.count_distinct(F.when(pair, F.substring(day, 1, 4))).alias("route_years"),
    )


def like_for_like_growth(trips: DataFrame) -> DataFrame:
    """Growth of departures per start month against the same month a year earlier.

    Only stations with departures in both months are compared, so new stations don't count as
    growth.  A month without such stations has zero counts and no growth.
    """
    departures = (station_hourly_counts(trips, grains=("month",)).where(F.col("direction") == "out")
                  .groupBy("period", "station_id").agg(F.sum("count").alias("count")))
    next_year = F.format_string("%04d%s", F.substring("period", 1, 4).cast("int") + 1, F.substring("period", 5, 3))
    year_ago = departures.select(next_year.alias("period"), "station_id", F.col("count").alias("year_ago"))
    both = F.col("year_ago").isNotNull()
    months = departures.join(year_ago, ["period", "station_id"], "left").groupBy("period").agg(
        F.sum("count").alias("trips"), F.count_if(both).alias("stations"),
        F.sum(F.when(both, F.col("count")).otherwise(0)).alias("trips_comparable"),
        F.sum(F.coalesce("year_ago", F.lit(0))).alias("trips_year_ago"))
    return months.withColumn("growth", F.when(F.col("stations") > 0, F.col("trips_comparable") / F.col("trips_year_ago") - 1))


def route_pairs_distinct_approx(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct directed pairs and active stations per start month.

    HyperLogLog++ sketches (``approx_count_distinct``) merge map-side, so the
    shuffle carries one sketch per month and task, whatever the trip volume.
    """
    b = flow_base(trips).withColumn("period", F.substring("day", 1, 7))
    pair = (F.col("origin_id").isNotNull() & F.col("dest_id").isNotNull()
            & (F.col("origin_id") != F.col("dest_id")))
    # Each trip becomes two rows, one per station end; both carry its pair key,
    # which leaves the distinct count of pairs unchanged.
    sides = b.select("period", F.when(pair, route_key()).alias("pair_key"),
                     F.explode(F.array("origin_id", "dest_id")).alias("station"))
    return (sides.groupBy("period")
            .agg(F.approx_count_distinct("pair_key", rsd).cast("double").alias("pairs"),
                 F.approx_count_distinct("station", rsd).cast("double").alias("stations")))
