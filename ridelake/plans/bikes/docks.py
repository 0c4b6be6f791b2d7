"""Dock capacity and shortfall per bike station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.bikes.usage import bike_availability
from ridelake.sources.schemas import read_input


def count_docks(docks: DataFrame) -> DataFrame:
    """Count the ``docks`` per station. Stations without docks are omitted."""
    return (
        docks.filter("station_id IS NOT NULL")
        .groupBy("station_id")
        .agg(F.expr("count(*) AS docks"))
    )


def compute_dock_utilization(
    availability: DataFrame, docks: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute occupied hours, hours at full capacity and peak dock shortfall for each station with bikes.

    ``hours_full`` and ``docks_short`` are null for stations without registered docks.
    """
    utilization = (
        availability.join(count_docks(docks), "station_id", "left")
        .groupBy("station_id", "docks")
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("sum(bigint(bikes >= docks)) AS hours_full"),
            F.expr("max(bikes) AS peak_bikes"),
            F.expr("greatest(max(bikes), docks) - docks AS docks_short"),
        )
    )
    return utilization.join(
        stations.select("station_id", "station_name"), "station_id", "left"
    )


def dock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each bike station was full and its dock shortfall, to show where to add capacity."""
    docks = read_input(spark, data_dir, "bike_docks")
    stations = read_input(spark, data_dir, "bike_stations")
    return compute_dock_utilization(bike_availability(spark, data_dir), docks, stations)
