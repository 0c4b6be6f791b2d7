"""Nightly bike rebalancing plan based on recent demand.

At 03:00 the available bikes are counted and allocated in proportion to each station's recent
departures. Bikes are then moved from stations with a surplus to nearby stations with a deficit. Each
night's stock and demand use only readings taken before that cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import great_circle_km, hilbert_index
from ridelake.functions.time import HOUR_SECONDS, utc_date, utc_hour
from ridelake.operators.frames import union_all
from ridelake.plans.bikes.docks import count_docks
from ridelake.plans.bikes.usage import get_latest_readings, reconstruct_trips
from ridelake.plans.core.loading import load_clean
from ridelake.sources.feeds import BIKES
from ridelake.sources.schemas import INPUT_TABLES, create_empty_df, read_input
from ridelake.workspace import materialize, store

PLAN_HOUR = 3

# Docked bikes report every two hours. Bikes with no reading for this long are excluded from the stock.
STALE_HOURS = 6

# Smoothing prior added to every station's departures, so that stations without history have a non-zero weight.
PRIOR_DEPARTURES = 0.5

_STATION_COLUMNS = ["station_id", "lat", "lon", "stock", "target"]


def compute_nightly_targets(
    readings: DataFrame, docks: DataFrame | None = None, history_days: int = 14
) -> DataFrame:
    """Compute ``stock``, recent ``departures`` and ``target`` for each ``night`` and active station.

    Each night's targets sum to its total stock, rounded using the largest remainder method.
    If ``docks`` is given, full stations receive no more bikes and the excess is reallocated to the others.
    """
    dated_readings = readings.withColumn("night", utc_date(_to_plan_time("timestamp")))
    recent_readings = dated_readings.filter(
        utc_hour(_to_plan_time("timestamp")) >= 24 - STALE_HOURS
    )
    available = get_latest_readings(recent_readings, "night").filter(
        "status = 'available'"
    )
    stock = available.selectExpr("night", "station_id", "1L AS stock")
    departures = reconstruct_trips(readings).select(
        utc_date(_to_plan_time("start_ts")).alias("night"),
        F.expr("origin_station_id AS station_id"),
        F.expr("1L AS departures"),
    )
    history = (
        union_all([departures, dated_readings.select("night", "station_id")])
        .groupBy("night", "station_id")
        .agg(F.expr("count(departures) AS departures"))
        .withColumn("age", F.expr(f"explode(sequence(0, {history_days - 1}))"))
        .selectExpr("date_add(night, age) AS night", "station_id", "departures")
    )
    stations = (
        union_all([stock, history])
        .filter("station_id IS NOT NULL")
        .groupBy("night", "station_id")
        .agg(
            F.expr("count(stock) AS stock"),
            F.expr("coalesce(sum(departures), 0) AS departures"),
        )
    )
    dock_counts = count_docks(
        create_empty_df(readings.sparkSession, INPUT_TABLES["bike_docks"])
        if docks is None
        else docks
    )
    return _allocate_targets(stations.join(dock_counts, "station_id", "left")).select(
        *stations.columns, "target"
    )


def estimate_station_locations(readings: DataFrame) -> DataFrame:
    """Estimate station locations to about 10 m from bike positions, using the median for robustness to outliers."""
    return readings.groupBy("station_id").agg(
        *(F.expr(f"median(round({axis}, 4)) AS {axis}") for axis in ("lat", "lon"))
    )


def plan_moves(targets: DataFrame, locations: DataFrame, tours: int = 32) -> DataFrame:
    """Plan the moves that bring every station to its target, heuristically minimising bike-kilometres.

    Builds a valid plan for each of ``tours`` candidate tours and selects the shortest for each night.
    """
    moves = materialize(
        _plan_moves_along_tours(targets, _build_tours(locations, tours)).withColumn(
            "distance_km",
            great_circle_km("giver.lat", "giver.lon", "taker.lat", "taker.lon"),
        )
    )
    tour_costs = moves.groupBy("night", "tour").agg(
        F.expr("sum(bikes * bigint(1000 * distance_km)) AS metres")
    )
    best_tours = tour_costs.groupBy("night").agg(
        F.expr("min(struct(metres, tour)).tour AS tour")
    )
    return moves.join(best_tours, ["night", "tour"]).selectExpr(
        "night",
        "giver.station_id AS from_station_id",
        "taker.station_id AS to_station_id",
        "bikes",
        "distance_km",
        "giver.stock AS from_stock",
        "giver.target AS from_target",
        "taker.stock AS to_stock",
        "taker.target AS to_target",
    )


def load_bike_history(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("bike_id", "timestamp", "seq", "status", "station_id", "lat", "lon")
    return store(load_clean(spark, data_dir, BIKES).select(*columns), "bike-history")


def bike_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the nightly bike moves from stations with a surplus to stations with a deficit."""
    readings = load_bike_history(spark, data_dir)
    return plan_moves(
        compute_nightly_targets(readings), estimate_station_locations(readings)
    )


def rebalancing_within_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`bike_rebalancing_plan`, but no move fills a station beyond its registered dock capacity."""
    readings = load_bike_history(spark, data_dir)
    return plan_moves(
        compute_nightly_targets(readings, read_input(spark, data_dir, "bike_docks")),
        estimate_station_locations(readings),
    )


def _allocate_targets(stations: DataFrame) -> DataFrame:
    """Add each station's ``target``, proportional to its demand weight and capped at its capacity.

    Uses water-filling: stations saturate in order of capacity / weight. Treating any prefix of that order as
    full gives a lower bound on the multiplier for the remaining stations, and the largest bound is exact.
    """
    night_window = Window.partitionBy("night")
    weight = F.col("departures") + PRIOR_DEPARTURES
    capacity = F.expr("nvl2(docks, greatest(docks, stock), fleet)")
    prefix_window = night_window.orderBy(capacity / weight, "station_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_capacity, prefix_weight = (
        F.coalesce(F.sum(value).over(prefix_window), F.lit(0))
        for value in (capacity, weight)
    )
    remainder_window = night_window.orderBy(
        F.desc(F.col("share") % 1), F.desc("stock"), "station_id"
    )
    unallocated = F.col("fleet") - F.sum(F.floor("share")).over(night_window)
    return (
        stations.withColumn("fleet", F.sum("stock").over(night_window))
        .filter("fleet > 0")
        .withColumn(
            "multiple",
            (F.col("fleet") - prefix_capacity)
            / (F.sum(weight).over(night_window) - prefix_weight),
        )
        .withColumn(
            "share", F.least(weight * F.max("multiple").over(night_window), capacity)
        )
        .withColumn(
            "target",
            F.floor("share")
            + (F.row_number().over(remainder_window) <= unallocated).cast("int"),
        )
    )


def _build_tours(locations: DataFrame, num_tours: int) -> DataFrame:
    """Compute each station's position ``on_tour`` along ``num_tours`` Hilbert curves at evenly spaced rotations."""
    rotated = (
        locations.withColumn("tour", F.expr(f"explode(sequence(0, {num_tours - 1}))"))
        .withColumns(
            {
                "angle": F.expr(f"pi() * tour / {num_tours}"),
                "east": F.expr("lon * cos(radians(lat))"),
            }
        )
        .withColumn("up", F.expr("lat * cos(angle) + east * sin(angle)"))
        .withColumn("right", F.expr("east * cos(angle) - lat * sin(angle)"))
    )
    return rotated.select(
        *locations.columns, "tour", hilbert_index("up", "right").alias("on_tour")
    )


def _plan_moves_along_tours(targets: DataFrame, tours: DataFrame) -> DataFrame:
    """Build a valid plan of mostly short moves for each tour, without comparing stations pairwise.

    Surpluses and deficits are matched in LIFO order along the tour. The distinct values of the cumulative
    surplus (``load``) split its range into layers. The stations that cross a layer alternate between pickup
    and drop-off, and are paired in order. Each move covers a whole layer regardless of its bike count,
    so every window partition holds at most one row per station.
    """
    tour_window = Window.partitionBy("night", "tour")
    stop_order = ("on_tour", "station_id")
    layer_window = Window.partitionBy("night", "tour", "layer").orderBy(*stop_order)
    lower_load = F.max("load").over(
        tour_window.orderBy("load").rangeBetween(Window.unboundedPreceding, -1)
    )
    # The load starts and ends at zero, so the level before the first station equals the level after the last.
    level_before = F.coalesce(
        F.lag("level").over(tour_window.orderBy(*stop_order)),
        F.max_by("level", F.struct(*stop_order)).over(tour_window),
    )
    loads = (
        targets.filter("stock != target")
        .join(tours, "station_id")
        .withColumn(
            "load", F.expr("sum(stock - target)").over(tour_window.orderBy(*stop_order))
        )
        .withColumns(
            {
                "level": F.dense_rank().over(tour_window.orderBy("load")),
                "thickness": F.col("load") - lower_load,
            }
        )
        .withColumn("level_before", level_before)
    )
    layers = loads.selectExpr("night", "tour", "level AS layer", "thickness").distinct()
    crossed_layers = "explode(sequence(least(level, level_before) + 1, greatest(level, level_before)))"
    return (
        loads.select(
            "night",
            "tour",
            *stop_order,
            F.struct(*_STATION_COLUMNS).alias("here"),
            F.expr(f"{crossed_layers} AS layer"),
        )
        .withColumns(
            {
                "partner": F.lead("here").over(layer_window),
                "turn": F.row_number().over(layer_window),
            }
        )
        .filter("turn % 2 = 1")
        .join(layers, ["night", "tour", "layer"])
        .withColumn("gives", F.expr("here.stock > here.target"))
        .groupBy(
            "night",
            "tour",
            F.expr("IF(gives, here, partner) giver"),
            F.expr("IF(gives, partner, here) taker"),
        )
        .agg(F.expr("sum(thickness) AS bikes"))
    )


def _to_plan_time(timestamp_col: str) -> Column:
    """Shift a timestamp so that the planning cutoff falls at midnight and its date is that of the next plan."""
    return F.timestamp_seconds(
        F.unix_seconds(timestamp_col) + (24 - PLAN_HOUR) * HOUR_SECONDS
    )
