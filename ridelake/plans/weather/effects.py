"""Effects of rain on demand, departure delays and travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.labels import MODES, day_period, is_peak_hour
from ridelake.functions.numeric import correlation, snap_to_zero
from ridelake.functions.time import hour_start, utc_hour
from ridelake.plans.core.loading import load_clean, load_trips
from ridelake.plans.network.boardings import union_boardings
from ridelake.plans.trips.punctuality import IS_ON_TIME, load_trip_delays
from ridelake.plans.weather.hours import load_weather, with_weather
from ridelake.sources.feeds import TAPS

# Recorded durations outside this range are placeholders or data entry errors.
MAX_TRIP_MINUTES = 240
PLAUSIBLE_DURATION = f"duration_min BETWEEN 1 AND {MAX_TRIP_MINUTES}"


def compare_demand_by_rain(boardings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare boardings in rainy and dry hours, per mode and period of the day. Hours without boardings count as 0."""
    hourly_boardings = boardings.groupBy(
        hour_start("boarded_at").alias("hour_start")
    ).agg(*(F.expr(f"count_if(modal = '{mode}') AS {mode}") for mode in MODES))
    return (
        weather.join(hourly_boardings, "hour_start", "left")
        .fillna(0, list(MODES))
        .withColumn("periodo", day_period(utc_hour("hour_start")))
        .unpivot(["periodo", "precip_mm", "is_rain"], list(MODES), "modal", "demand")
        .groupBy("modal", "periodo")
        .agg(
            F.expr("count_if(is_rain) AS rain_hours"),
            F.expr("count_if(NOT is_rain) AS dry_hours"),
            F.expr("avg(demand) FILTER (WHERE is_rain) AS mean_rain"),
            F.expr("avg(demand) FILTER (WHERE NOT is_rain) AS mean_dry"),
            F.expr("try_divide(mean_rain, mean_dry) AS rain_ratio"),
            correlation("precip_mm", "demand").alias("correlation"),
        )
    )


def compare_delay_by_rain(delays: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare the delay and punctuality of trips departing in rainy and dry hours, per line."""
    conditions = {"rain": "is_rain", "dry": "NOT is_rain"}
    measures = {
        "trips": "count(*)",
        "delay_min": "avg(delay_minutes)",
        "otp_pct": f"avg(IF({IS_ON_TIME}, 100, 0))",
    }
    return (
        with_weather(delays.filter("delay_minutes IS NOT NULL"), weather)
        .groupBy("line_id")
        .agg(
            *(
                F.expr(f"{measure} FILTER (WHERE {condition}) AS {prefix}_{name}")
                for name, measure in measures.items()
                for prefix, condition in conditions.items()
            ),
            correlation("precip_mm", "delay_minutes").alias("correlation"),
        )
    )


def fit_rain_effect(
    trips: DataFrame, weather: DataFrame, min_trips: int = 10
) -> DataFrame:
    """Fit an OLS regression of trip duration on an intercept, precipitation and a peak-hour flag, per bus line.

    With a binary flag the fit has a closed form: peak and off-peak trips share the pooled within-group
    slope, and each group has its own intercept. The solution is unique only if both groups are present and
    precipitation varies within at least one; otherwise the coefficients are null. Trips are pre-aggregated
    by precipitation, so a line has at most two rows per observed hour regardless of trip volume.
    """
    bus_trips = trips.filter(
        f"modal = 'onibus' AND line_id IS NOT NULL AND {PLAUSIBLE_DURATION}"
    )
    duration_stats = (
        with_weather(bus_trips, weather)
        .groupBy(
            "line_id",
            is_peak_hour(F.hour("departure_ts")).alias("peak"),
            F.expr("precip_mm AS x"),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(duration_min) AS y"),
            F.expr("var_pop(duration_min) AS scatter"),
        )
    )
    by_line = Window.partitionBy("line_id")
    by_line_peak = Window.partitionBy("line_id", "peak")
    stats_with_means = duration_stats.repartition("line_id").withColumns(
        {
            "mean_x": F.expr("sum(n * x)").over(by_line_peak)
            / F.sum("n").over(by_line_peak),
            "mean_y": F.expr("sum(n * y)").over(by_line_peak)
            / F.sum("n").over(by_line_peak),
        }
    )
    slope = F.try_divide(
        F.expr("sum(n * (x - mean_x) * (y - mean_y))").over(by_line),
        F.expr("sum(n * pow(x - mean_x, 2))").over(by_line),
    )
    off_peak_intercept = "max(level) FILTER (WHERE NOT peak)"
    coefficients = {
        "intercept": off_peak_intercept,
        "minutes_per_mm": "max(slope)",
        "peak_minutes": f"max(level) FILTER (WHERE peak) - {off_peak_intercept}",
        "rmse": "sqrt(sum(n * (scatter + pow(y - level - slope * x, 2))) / sum(n))",
    }
    is_full_rank = F.expr("bool_or(peak) AND bool_or(NOT peak) AND count(*) > 2")
    return (
        stats_with_means.withColumn("slope", slope)
        .withColumn("level", F.expr("mean_y - slope * mean_x"))
        .groupBy("line_id")
        .agg(
            F.expr("sum(n) AS trips"),
            *(
                F.when(is_full_rank, snap_to_zero(F.expr(expr))).alias(name)
                for name, expr in coefficients.items()
            ),
        )
        .filter(F.col("trips") >= min_trips)
    )


def weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the relationship between rain and hourly demand, per mode and period of the day."""
    boardings = union_boardings(
        load_clean(spark, data_dir, TAPS), load_trips(spark, data_dir)
    )
    return compare_demand_by_rain(boardings, load_weather(spark, data_dir))


def weather_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of rain on each line's delays and punctuality."""
    return compare_delay_by_rain(
        load_trip_delays(spark, data_dir), load_weather(spark, data_dir)
    )


def rain_effect_regression(
    spark: SparkSession, data_dir: str, min_trips: int = 10
) -> DataFrame:
    """Estimate the trip minutes added per millimetre of rain on each bus line, controlling for peak hours."""
    return fit_rain_effect(
        load_trips(spark, data_dir), load_weather(spark, data_dir), min_trips
    )
