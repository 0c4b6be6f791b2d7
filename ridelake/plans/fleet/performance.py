"""Bus line performance: on-time performance (OTP) trends, speed percentiles and fleet sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.labels import day_period, is_operating
from ridelake.functions.numeric import percent
from ridelake.functions.time import hour_start, utc_hour
from ridelake.plans.core.loading import load_clean, load_vehicle_totals
from ridelake.sources.feeds import GPS

_QUANTILES = {"p10_kmh": 0.1, "p50_kmh": 0.5, "p90_kmh": 0.9}


def compute_otp_series(readings: DataFrame) -> DataFrame:
    """Compute daily OTP per line, with a rolling OTP over seven calendar days and the week-over-week change."""
    line_window = Window.partitionBy("linha").orderBy(F.unix_date("data"))
    rolling_7d = line_window.rangeBetween(-6, 0)
    lag_7d = line_window.rangeBetween(-7, -7)
    return (
        readings.filter("NOT is_outlier")
        .groupBy(F.expr("line_id AS linha"), "data")
        .agg(
            F.expr("count(*) AS leituras"),
            F.count_if(is_operating()).alias("operating"),
        )
        .withColumn("otp_pct", percent("operating", "leituras"))
        .select(
            "linha",
            "data",
            "leituras",
            "otp_pct",
            percent(
                F.sum("operating").over(rolling_7d), F.sum("leituras").over(rolling_7d)
            ).alias("otp_7d"),
            F.count("*").over(rolling_7d).alias("dias_7d"),
            (F.col("otp_pct") - F.max("otp_pct").over(lag_7d)).alias(
                "variacao_semanal"
            ),
        )
    )


def estimate_speed_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 speeds per line and day period using bounded-size, mergeable sketches.

    Each estimate is an observed speed, with a relative rank error of at most about ``1 / accuracy``.
    """
    return (
        readings.filter("speed_kmh >= 0 AND NOT is_outlier")
        .groupBy("line_id", day_period(utc_hour("timestamp")).alias("periodo"))
        .agg(
            F.expr("count(*) AS readings"),
            F.percentile_approx("speed_kmh", list(_QUANTILES.values()), accuracy).alias(
                "speeds"
            ),
        )
        .selectExpr(
            "line_id",
            "periodo",
            "readings",
            *(f"speeds[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
        )
    )


def fullest_per_hour(enriched_readings: DataFrame) -> DataFrame:
    """Return the ``capacity`` and peak valid occupancy per line, hour and in-service bus."""
    return (
        enriched_readings.filter("NOT is_outlier AND occupancy_pct BETWEEN 0 AND 100")
        .filter("status IS DISTINCT FROM 'out_of_service'")
        .groupBy("line_id", hour_start("timestamp").alias("hour_start"), "vehicle_id")
        .agg(
            F.expr("max(capacidade) AS capacity"),
            F.expr("max(occupancy_pct) AS fullest"),
        )
    )


def compute_required_buses(hourly_peaks: DataFrame, target_load_pct: int) -> DataFrame:
    """Compute the peak load and required bus count per line and hour, using only buses with known capacity."""
    # Keep loads in integer hundredths of a passenger so floating-point error cannot round 4.0 up to 5.
    target_load_sql = f"CAST(capacity AS decimal(20, 0)) * {target_load_pct}"
    return (
        hourly_peaks.filter("capacity > 0")
        .groupBy("line_id", "hour_start")
        .agg(
            F.expr("count(*) AS vehicles"),
            F.expr("sum(capacity) AS capacity"),
            F.expr(
                "sum(CAST(capacity AS decimal(19, 0)) * int(fullest)) AS hundredths"
            ),
        )
        .selectExpr(
            "line_id",
            "hour_start",
            "vehicles",
            "capacity",
            "double(hundredths) / 100 AS peak_load",
            "double(hundredths) / capacity AS load_pct",
            f"greatest((vehicles * hundredths + {target_load_sql} - 1) DIV ({target_load_sql}), 1) AS vehicles_needed",
            "vehicles - vehicles_needed AS surplus",
        )
    )


def otp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's daily, rolling seven-day and week-over-week OTP series for the dashboard."""
    return compute_otp_series(load_clean(spark, data_dir, GPS))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 10th, 50th and 90th speed percentiles per line and day period."""
    return estimate_speed_percentiles(load_clean(spark, data_dir, GPS))


def fleet_sizing(
    spark: SparkSession, data_dir: str, target_load_pct: int = 80
) -> DataFrame:
    """Return the load per line and hour, with the number of buses needed to meet the target load."""
    hourly_peaks = load_vehicle_totals(
        spark, data_dir, fullest_per_hour, ["capacidade AS capacity"]
    )
    return compute_required_buses(hourly_peaks, target_load_pct)
