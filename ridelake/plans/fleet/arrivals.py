"""Estimate bus arrival times at each stop from noisy, sparse GPS positions.

A route is modelled as a polyline of straight legs between its stops. Each position is projected onto it,
which turns a run into distance along the route over time and removes cross-track noise. A bus arrives at
a stop when its progress first reaches the stop's distance, with the time interpolated between two readings.

Where a route doubles back or crosses itself, a position matches several legs. Map matching with the
Viterbi algorithm selects the sequence of candidates with the smoothest progress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import METRES_PER_DEGREE, VALID_COORDINATES_SQL
from ridelake.functions.labels import day_period
from ridelake.functions.time import SECOND_MICROS, micros_between, utc_hour
from ridelake.operators.frames import with_column_once
from ridelake.operators.joins import join_dimension
from ridelake.operators.sequences import label_runs
from ridelake.plans.core.loading import load_clean
from ridelake.plans.fleet.runs import BUS_SEQUENCE, HAS_DIRECTION, same_run
from ridelake.sources.feeds import GPS, MAX_PLAUSIBLE_SPEED_KMH
from ridelake.sources.schemas import read_input
from ridelake.workspace import store

_RUN_KEY = ("vehicle_id", "run_start_ts", "line_id", "direction")

# Typical GPS error in metres, and typical bus speed in metres per second.
_GPS_NOISE_M = 15
_TYPICAL_SPEED = 10

# Cap the transition cost so that one bad position cannot determine how its neighbours are matched.
_MAX_STEP_COST = 25

# Runs are map-matched in chunks of this many seconds. With at most one fix per second, this bounds the array size.
_STRETCH_SECONDS = 4 * 3600


def locate_route_stops(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Return coordinates for each route and stop index (``place``).

    Stops without valid coordinates in the registry are interpolated linearly between their located neighbours,
    with ``is_located`` false. Those at either end of a route cannot be interpolated and are dropped.
    """
    route_window = Window.partitionBy("line_id").orderBy("place")
    known_location = F.expr("CASE WHEN is_located THEN struct(place, lat, lon) END")
    fraction = "(place - before.place) / (after.place - before.place)"
    return (
        routes.selectExpr(
            "line_id",
            "size(stop_ids) AS places",
            "posexplode(stop_ids) AS (place, stop_id)",
        )
        .join(
            stops.filter(VALID_COORDINATES_SQL).select("stop_id", "lat", "lon"),
            "stop_id",
            "left",
        )
        .withColumn("is_located", F.expr("lat IS NOT NULL"))
        .withColumn("before", F.max(known_location).over(route_window))
        .withColumn(
            "after",
            F.min(known_location).over(
                route_window.rowsBetween(0, Window.unboundedFollowing)
            ),
        )
        .withColumns(
            {
                x: F.expr(
                    f"coalesce({x}, before.{x} + (after.{x} - before.{x}) * {fraction})"
                )
                for x in ("lat", "lon")
            }
        )
        .filter("lat IS NOT NULL")
    )


def route_shapes(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each line's ``length_m`` and ``waypoints`` (its stops in outbound order).

    A waypoint holds its index ``place``, its cumulative distance ``along_m``, and the leg to the next stop:
    ``leg_m`` metres along the unit vector (``north``, ``east``). Legs are short enough for a flat-Earth
    approximation, with ``lon_m`` metres per degree of longitude.
    """
    route_window = Window.partitionBy("line_id").orderBy("place")
    dlat, dlon = (
        F.coalesce(F.lead(name).over(route_window), name) - F.col(name)
        for name in ("lat", "lon")
    )
    lon_m = F.cos(F.radians("lat")) * METRES_PER_DEGREE
    north_m = dlat * METRES_PER_DEGREE
    east_m = dlon * lon_m
    waypoint_fields = (
        "place, stop_id, is_located, lat, lon, lon_m, along_m, leg_m, north, east"
    )
    return (
        locate_route_stops(routes, stops)
        .withColumns(
            {
                "lon_m": lon_m,
                "leg_m": F.hypot(north_m, east_m),
                "bearing": F.atan2(east_m, north_m),
            }
        )
        .withColumns({"north": F.cos("bearing"), "east": F.sin("bearing")})
        .withColumn("along_m", F.sum("leg_m").over(route_window) - F.col("leg_m"))
        .groupBy("line_id", "places")
        .agg(
            F.expr("sum(leg_m) AS length_m"),
            F.expr(f"collect_list(struct({waypoint_fields})) AS waypoints"),
        )
    )


def compute_route_progress(
    readings: DataFrame, shapes: DataFrame, off_route_m: float
) -> DataFrame:
    """Map-match readings near the route, returning ``progress_m`` and the ``previous`` fix per run and second."""
    joined = join_dimension(
        readings.filter(HAS_DIRECTION),
        shapes,
        ["line_id"],
        salt_by=["timestamp"],
        how="inner",
    )
    candidate_legs = F.filter(
        "waypoints",
        lambda leg: F.abs(_along_track_m(leg) * 2 - leg.leg_m)
        <= leg.leg_m + 2 * off_route_m,
    )
    nearest_candidates = f"filter(options, option -> option.off_m <= options[0].off_m + {2 * _GPS_NOISE_M}) AS options"
    on_route = (
        with_column_once(
            joined,
            "options",
            F.sort_array(F.transform(candidate_legs, _project_onto_leg)),
        )
        .filter(f"get(options, 0).off_m <= {off_route_m}")
        .selectExpr(
            "vehicle_id", "timestamp", "seq", "line_id", "direction", nearest_candidates
        )
    )
    elapsed_seconds = F.expr(
        "unix_seconds(timestamp) - unix_seconds(run_start_ts) AS second"
    )
    tracks = (
        label_runs(
            on_route, BUS_SEQUENCE, carry=("line_id", "direction"), continues=same_run
        )
        .withColumn("run_start_ts", F.col("run_start.timestamp"))
        .groupBy(*_RUN_KEY, elapsed_seconds)
        .agg(F.expr("min(struct(timestamp, seq, options)) AS fix"))
        .groupBy(*_RUN_KEY, F.expr(f"second DIV {_STRETCH_SECONDS}"))
        .agg(F.expr("sort_array(collect_list(fix)) AS track"))
    )
    matched_tracks = with_column_once(
        tracks, "progress_m", _find_min_cost_path(F.col("track"))
    )
    return with_column_once(
        matched_tracks, "fixes", F.arrays_zip("track.timestamp", "progress_m")
    ).selectExpr(
        *_RUN_KEY,
        "inline(transform(fixes, (fix, n) -> struct(fix.timestamp, fix.progress_m, get(fixes, n - 1) previous)))",
    )


def estimate_stop_arrivals(
    readings: DataFrame,
    routes: DataFrame,
    stops: DataFrame,
    stop_radius_m: float = 30,
    off_route_m: float = 400,
) -> DataFrame:
    """Estimate arrival times, returning one row per run and stop reached.

    ``stop_sequence`` starts at 1 in the direction of travel. ``is_located`` is false if the stop's
    coordinates were interpolated. ``is_observed`` is true if the bus reported within ``stop_radius_m`` of the
    stop, and ``uncertainty_s`` is the length of the interval over which the arrival was interpolated (null if
    the run began at the stop). Positions more than ``off_route_m`` from the route and implausibly fast jumps
    are ignored as GPS errors. Stops outside the part of the route that a run covered are omitted.
    """
    shapes = store(route_shapes(routes, stops), "route-shapes")
    steps = compute_route_progress(readings, shapes, off_route_m)
    return _interpolate_skipped_stops(
        _find_first_crossings(steps, shapes, stop_radius_m), shapes
    )


def compute_segment_times(arrivals: DataFrame) -> DataFrame:
    """Compute the mean and maximum seconds between arrivals at consecutive stops, per period of the day.

    Each window partition is a single run, so it has at most one row per stop on the route.
    """
    run_window = Window.partitionBy(*_RUN_KEY).orderBy("stop_sequence")
    return (
        arrivals.withColumn(
            "next",
            F.lead(F.struct("stop_sequence", "stop_id", "arrival_ts")).over(run_window),
        )
        .filter(
            "next.stop_sequence = stop_sequence + 1 AND next.arrival_ts >= arrival_ts"
        )
        .withColumn(
            "seconds", micros_between("arrival_ts", "next.arrival_ts") / SECOND_MICROS
        )
        .groupBy(
            "line_id",
            "direction",
            "stop_sequence",
            F.expr("stop_id AS from_stop_id"),
            F.expr("next.stop_id AS to_stop_id"),
            day_period(utc_hour("arrival_ts")).alias("periodo"),
        )
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("avg(seconds) AS mean_s"),
            F.expr("max(seconds) AS longest_s"),
        )
    )


def stop_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated arrival time of each bus run at each stop on its route."""
    routes = read_input(spark, data_dir, "routes")
    stops = read_input(spark, data_dir, "stops")
    return estimate_stop_arrivals(load_clean(spark, data_dir, GPS), routes, stops)


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bus travel times between consecutive stops, to show where delays arise along a line."""
    return compute_segment_times(stop_arrival_times(spark, data_dir))


def _find_min_cost_path(track: Column) -> Column:
    """Return the route progress at each fix along the minimum-cost (Viterbi) path through the candidates.

    The cost penalizes distance from the route, forward jumps and, much more heavily, backward movement.
    """

    def extend_path(path: Column, fix: Column, candidate: Column) -> Column:
        step_m = candidate.progress_m - F.try_element_at(path.progress, F.lit(-1))
        expected_m = F.when(
            step_m > 0,
            _TYPICAL_SPEED * micros_between(path.until, fix.timestamp) / SECOND_MICROS,
        )
        step_cost = F.least(
            F.pow(step_m / (F.coalesce(expected_m, F.lit(0)) + _GPS_NOISE_M), 2),
            F.lit(_MAX_STEP_COST),
        )
        return F.struct(
            (path.cost + step_cost + F.pow(candidate.off_m / _GPS_NOISE_M, 2)).alias(
                "cost"
            ),
            F.array_append(path.progress, candidate.progress_m).alias("progress"),
            fix.timestamp.alias("until"),
        )

    def advance_paths(paths: Column, fix: Column) -> Column:
        return F.transform(
            fix.options,
            lambda candidate: F.array_min(
                F.transform(paths, lambda path: extend_path(path, fix, candidate))
            ),
        )

    path_type = "struct<cost double, progress array<double>, until timestamp>"
    initial_paths = F.array(F.expr(f"CAST(struct(0, array(), NULL) AS {path_type})"))
    return F.array_min(F.aggregate(track, initial_paths, advance_paths)).progress


def _explode_route_stops(df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Explode each row by its line's stops, adding ``stop_sequence`` and ``stop_m`` in the direction of travel."""
    return (
        join_dimension(df, shapes, ["line_id"], salt_by=["run_start_ts"], how="inner")
        .withColumn("stop", F.explode("waypoints"))
        .filter("stop.stop_id IS NOT NULL")
        .withColumn(
            "stop_sequence",
            F.expr("IF(direction = 'IDA', stop.place + 1, places - stop.place)"),
        )
        .withColumn(
            "stop_m",
            F.expr("IF(direction = 'IDA', stop.along_m, length_m - stop.along_m)"),
        )
    )


def _find_first_crossings(
    steps: DataFrame, shapes: DataFrame, stop_radius_m: float
) -> DataFrame:
    """Return the earliest ``crossing`` per run and stop, considering only forward steps at a plausible speed."""
    max_metres_per_us = MAX_PLAUSIBLE_SPEED_KMH / 3.6 / SECOND_MICROS
    valid_steps = (
        steps.withColumn("step_us", micros_between("previous.timestamp", "timestamp"))
        .withColumn("step_m", F.expr("progress_m - previous.progress_m"))
        .filter(
            f"previous IS NULL OR (step_m > 0 AND step_m <= step_us * {max_metres_per_us} + {stop_radius_m})"
        )
    )
    since_crossing_us = (
        "coalesce(bigint(step_us * least(greatest(past_m / step_m, 0), 1)), 0)"
    )
    return (
        _explode_route_stops(valid_steps, shapes)
        .withColumn("past_m", F.expr("progress_m - stop_m"))
        .filter(
            f"past_m >= -{stop_radius_m} AND past_m < coalesce(step_m - {stop_radius_m}, {stop_radius_m})"
        )
        .withColumn("at_us", F.expr(f"unix_micros(timestamp) - {since_crossing_us}"))
        .withColumn("seen", F.expr(f"stop.is_located AND past_m <= {stop_radius_m}"))
        .groupBy(*_RUN_KEY, "stop_sequence")
        .agg(
            F.expr(
                "min(struct(at_us, step_us, seen, stop_sequence, stop_m)) AS crossing"
            )
        )
        .drop("stop_sequence")
    )


def _interpolate_skipped_stops(crossings: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return arrivals at crossed stops, interpolating by distance for stops in between missed due to GPS errors."""
    run_window = Window.partitionBy(*_RUN_KEY).orderBy("crossing.stop_sequence")
    fraction = "coalesce(try_divide(stop_m - crossing.stop_m, next.stop_m - crossing.stop_m), 0)"
    return (
        _explode_route_stops(
            crossings.withColumn("next", F.lead("crossing").over(run_window)), shapes
        )
        .withColumn("is_crossed", F.expr("stop_sequence = crossing.stop_sequence"))
        .filter(
            "is_crossed OR (stop_sequence > crossing.stop_sequence AND stop_sequence < next.stop_sequence)"
        )
        .withColumn(
            "span_us",
            F.expr(
                "IF(is_crossed, crossing.step_us, greatest(next.at_us - crossing.at_us, 0))"
            ),
        )
        .selectExpr(
            *_RUN_KEY,
            "stop_sequence",
            "stop.stop_id",
            "stop.is_located",
            f"timestamp_micros(crossing.at_us + IF(is_crossed, 0, bigint(span_us * {fraction}))) AS arrival_ts",
            "is_crossed AND crossing.seen AS is_observed",
            f"span_us / {SECOND_MICROS} AS uncertainty_s",
        )
    )


def _offset_m(leg: Column) -> tuple[Column, Column]:
    """Return a reading's north and east offsets from the start of a leg, in metres."""
    return (F.col("lat") - leg.lat) * METRES_PER_DEGREE, (
        F.col("lon") - leg.lon
    ) * leg.lon_m


def _along_track_m(leg: Column) -> Column:
    north, east = _offset_m(leg)
    return north * leg.north + east * leg.east


def _project_onto_leg(leg: Column) -> Column:
    """Project a reading onto a leg, returning its distance from the leg and progress in the direction of travel."""
    north, east = _offset_m(leg)
    along_leg_m = F.least(F.greatest(_along_track_m(leg), F.lit(0.0)), leg.leg_m)
    distance_m = F.hypot(
        east * leg.north - north * leg.east, _along_track_m(leg) - along_leg_m
    )
    along_route_m = leg.along_m + along_leg_m
    progress_m = F.when(F.col("direction") == "IDA", along_route_m).otherwise(
        F.col("length_m") - along_route_m
    )
    return F.struct(distance_m.alias("off_m"), progress_m.alias("progress_m"))
