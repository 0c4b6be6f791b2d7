"""Boardings across all transport modes: demand by location and multimodal journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.geo import VALID_COORDINATES_SQL, grid_cell
from ridelake.functions.time import ntz_to_utc, minutes_between, utc_hour
from ridelake.operators.sequences import SequenceSpec, summarize_runs
from ridelake.plans.core.loading import load_clean, load_trips
from ridelake.plans.network.dimensions import build_stop_dimension
from ridelake.sources.feeds import BIKES, TAPS
from ridelake.sources.schemas import read_input


def union_boardings(taps: DataFrame, trips: DataFrame) -> DataFrame:
    """Union rail entries and non-rail trips as ``card_hash``, ``modal``, ``stop_id`` and ``boarded_at``."""
    rail = taps.filter("direction = 'ENTRY'").selectExpr(
        "card_hash",
        "'metro' AS modal",
        "station_id AS stop_id",
        "timestamp AS boarded_at",
    )
    non_rail = trips.filter("modal != 'metro' AND departure_ts IS NOT NULL").select(
        "card_hash",
        "modal",
        F.expr("origin_stop_id AS stop_id"),
        ntz_to_utc("departure_ts").alias("boarded_at"),
    )
    return rail.unionByName(non_rail)


def count_boardings_per_cell(
    boardings: DataFrame, stops: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Count boardings per grid cell and hour of day. Boardings without a location are grouped in a null cell."""
    cells = stops.filter(VALID_COORDINATES_SQL).select(
        "stop_id", *grid_cell(cells_per_degree)
    )
    stop_counts = boardings.groupBy(
        "stop_id", utc_hour("boarded_at").cast("int").alias("hora")
    ).agg(
        F.expr("count(*) AS boardings"),
        F.expr("count_if(modal = 'metro') AS rail_boardings"),
    )
    return (
        stop_counts.join(cells, "stop_id", "left")
        .groupBy("cell_lat", "cell_lon", "hora")
        .agg(
            F.expr("sum(boardings) AS boardings"),
            F.expr("sum(rail_boardings) AS rail_boardings"),
            F.expr("count(stop_id) AS stops"),
        )
    )


def find_multimodal_journeys(
    boardings: DataFrame, transfer_minutes: int = 60
) -> DataFrame:
    """Sessionize each card's boardings with a maximum gap of ``transfer_minutes`` and keep multimodal journeys."""
    journeys = summarize_runs(
        boardings.filter("card_hash IS NOT NULL"),
        SequenceSpec(("card_hash",), "boarded_at", ties=("modal",), slice_seconds=600),
        carry=(),
        continues=lambda before, after: minutes_between(
            before.boarded_at, after.boarded_at
        )
        <= transfer_minutes,
        totals={
            "mode_changes": lambda before, after: (before.modal != after.modal).cast(
                "bigint"
            )
        },
    )
    return journeys.filter("mode_changes > 0").selectExpr(
        "card_hash",
        "first.boarded_at AS start_ts",
        "last.boarded_at AS last_boarding_ts",
        "first.modal AS first_modal",
        "last.modal AS last_modal",
        "events AS boardings",
        "mode_changes",
    )


def demand_heatmap(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 100
) -> DataFrame:
    """Count boardings across all modes per grid cell and hour of day, for the planning heat map."""
    taps = load_clean(spark, data_dir, TAPS)
    trips = load_trips(spark, data_dir)
    # Taps and trips have stop IDs but no coordinates, so skip scanning them when building the dimension.
    registry = read_input(spark, data_dir, "stops")
    bikes = load_clean(spark, data_dir, BIKES)
    stops = build_stop_dimension(registry, trips.limit(0), taps.limit(0), bikes)
    return count_boardings_per_cell(
        union_boardings(taps, trips), stops, cells_per_degree
    )


def intermodal_journeys(
    spark: SparkSession, data_dir: str, transfer_minutes: int = 60
) -> DataFrame:
    """Find journeys with transfers between rail, bus and bike, which no single source system records."""
    boardings = union_boardings(
        load_clean(spark, data_dir, TAPS), load_trips(spark, data_dir)
    )
    return find_multimodal_journeys(boardings, transfer_minutes)
