"""Route planning: which directed pairs are most worth fetching road geometry for.

Pair counts here use every record (no start-time check) between two
different known stations.  Hubs are the busiest catalog stations.  The
hub-to-pair match has an OR condition (the hub is the origin *or* the
destination); exploding each pair into its two ends turns it into an
equi-join against the small hub table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.stations import top_hubs
from spokes.operators.trips import between_stations, has_coordinates, with_ids
from spokes.session import saved

PAIR = ["origin_id", "dest_id"]


def observed_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips per directed pair of two known different stations, all records."""
    return (with_ids(trips).where(between_stations())
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("count")))


def hub_connections(pairs: DataFrame, hubs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs touching a hub at either end, with both ends in the catalog."""
    ids = catalog.select("id")
    known = (pairs
             .join(ids.withColumnRenamed("id", "origin_id"), "origin_id", "left_semi")
             .join(ids.withColumnRenamed("id", "dest_id"), "dest_id", "left_semi"))
    ends = known.select(*PAIR, "count",
                        F.explode(F.array_distinct(F.array("origin_id", "dest_id"))).alias("hub_id"))
    return (ends.join(F.broadcast(hubs.select(F.col("id").alias("hub_id"))), "hub_id")
            .select("hub_id", *PAIR, "count"))


def top_connections_per_hub(connections: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest pairs of each hub, ties by origin then destination id."""
    w = Window.partitionBy("hub_id").orderBy(F.desc("count"), "origin_id", "dest_id")
    return (connections.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("hub_id", "rank", *PAIR, "count"))


def pairs_both_directions(top: DataFrame) -> DataFrame:
    """All picked pairs and their reverses, deduplicated."""
    both = F.explode(F.array(
        F.struct(F.col("origin_id").alias("o"), F.col("dest_id").alias("d")),
        F.struct(F.col("dest_id").alias("o"), F.col("origin_id").alias("d"))))
    return (top.select(both.alias("p"))
            .select(F.col("p.o").alias("origin_id"), F.col("p.d").alias("dest_id"))
            .distinct())


def pair_two_way_frequency(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """count(A to B) + count(B to A) for each candidate; an unseen direction adds 0."""
    fwd = pairs.select(*PAIR, F.col("count").alias("_f"))
    rev = pairs.select(F.col("dest_id").alias("origin_id"), F.col("origin_id").alias("dest_id"),
                       F.col("count").alias("_r"))
    return (candidates.join(fwd, PAIR, "left").join(rev, PAIR, "left")
            .select(*PAIR, (F.coalesce("_f", F.lit(0)) + F.coalesce("_r", F.lit(0)))
                    .cast("bigint").alias("freq")))


def route_fetch_plan(freq: DataFrame, budget: int = 1001) -> DataFrame:
    """The ``budget`` most frequent candidates, ranked; ties by origin then destination."""
    order = [F.desc("freq"), F.col("origin_id"), F.col("dest_id")]
    top = freq.orderBy(*order).limit(budget)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *PAIR, "freq")


def route_shortlist(trips: DataFrame, hubs_n: int = 50, per_hub: int = 20,
                    budget: int = 1001) -> DataFrame:
    """The whole planning job from trips to the ranked fetch plan.

    The trips are scanned once, into counts per pair of ids and whether the trip has coordinates;
    hubs, known stations and pair counts all follow from that table.
    """
    counts = with_ids(trips).groupBy(*PAIR, has_coordinates().alias("located")).agg(F.count("*").alias("count"))
    counts = saved(counts)
    catalog = (counts.where("located").select(F.explode(F.array(*PAIR)).alias("id"), "count")
               .where("id IS NOT NULL").groupBy("id").agg(F.sum("count").alias("total_trips")))
    pairs = counts.where(between_stations()).groupBy(*PAIR).agg(F.sum("count").alias("count"))
    hubs = top_hubs(catalog, hubs_n)
    top = top_connections_per_hub(hub_connections(pairs, hubs, catalog), per_hub)
    return route_fetch_plan(pair_two_way_frequency(pairs_both_directions(top), pairs), budget)
