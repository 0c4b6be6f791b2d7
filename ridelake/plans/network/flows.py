"""Origin-destination graph analysis: stop PageRank and shortest travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.graph import page_rank, shortest_paths
from ridelake.operators.joins import join_dimension
from ridelake.plans.core.loading import load_trips
from ridelake.sources.schemas import read_input
from ridelake.workspace import materialize


def rank_stops(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each stop's inbound and outbound trip counts and its PageRank, with edges weighted by trip count."""
    edges = materialize(
        _moves(trips).groupBy("src", "dst").agg(F.expr("count(*) AS weight"))
    )
    stops = (
        edges.selectExpr(
            "stack(2, dst, weight, 0L, src, 0L, weight) AS (id, arriving, leaving)"
        )
        .groupBy("id")
        .agg(F.expr("sum(arriving) AS trips_in"), F.expr("sum(leaving) AS trips_out"))
    )
    ranked = stops.join(page_rank(stops, edges, damping), "id")
    return ranked.selectExpr(
        "id AS stop_id", "trips_in", "trips_out", "rank AS importance"
    )


def compute_shortest_bus_times(
    trips: DataFrame, stops: DataFrame, source: str | None = None
) -> DataFrame:
    """Compute the shortest bus travel time from ``source`` to each reachable stop, breaking ties by fewest legs.

    A leg is an observed origin-destination pair of registered stops, weighted by its lower median trip
    duration. There is no transfer penalty. ``source`` defaults to the stop with the most departures on these legs.
    """
    # Durations are 16-bit values, which bounds the size of the exact median's aggregation buffer per leg.
    legs = (
        _moves(trips.filter("modal = 'onibus' AND duration_min > 0"))
        .groupBy("src", "dst")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr(
                "percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_min) AS weight"
            ),
        )
    )
    for join_key, salt_key in (("src", "dst"), ("dst", "src")):
        legs = join_dimension(
            legs,
            stops.selectExpr(f"stop_id AS {join_key}"),
            [join_key],
            [salt_key],
            how="left_semi",
        )
    legs = materialize(legs)
    if source is None:
        busiest = (
            legs.groupBy("src")
            .agg(F.expr("sum(trips) AS trips"))
            .orderBy(F.desc("trips"), "src")
            .first()
        )
        source = busiest.src if busiest else None
    return shortest_paths(legs, source).select(
        F.expr("id AS stop_id"),
        F.lit(source).cast("string").alias("source_stop_id"),
        F.expr("cost AS minutes"),
        F.expr("hops AS legs"),
    )


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stops of all modes by PageRank over passenger flows."""
    return rank_stops(load_trips(spark, data_dir))


def travel_time_reach(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return the shortest bus travel time from ``source`` (default: the busiest stop) to each reachable stop."""
    return compute_shortest_bus_times(
        load_trips(spark, data_dir), read_input(spark, data_dir, "stops"), source
    )


def _moves(trips: DataFrame) -> DataFrame:
    """Rename the stop IDs to ``src`` and ``dst``, dropping self-loops and trips with a null endpoint."""
    return trips.withColumnsRenamed(
        {"origin_stop_id": "src", "dest_stop_id": "dst"}
    ).filter("src != dst")
