"""One-week forecast of hourly entries at each rail station.

The model is multiplicative: a station's hourly profile for working or non-working days, times a single
rain factor. Profiles of low-volume stations are shrunk toward the network profile, while high-volume
stations rely on their own counts. Fitting uses only aggregations, over one row per station and hour.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.time import (
    HOUR_SECONDS,
    hour_start,
    is_weekend,
    utc_midnight,
    utc_date,
    utc_hour,
)
from ridelake.plans.core.loading import load_clean
from ridelake.plans.forecasts import FIRST_HELD_OUT_DAY
from ridelake.plans.network.dimensions import HOLIDAYS, is_holiday
from ridelake.plans.weather.hours import load_weather
from ridelake.sources.feeds import TAPS
from ridelake.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Smoothing pseudo-count: the number of entries at which observed counts and the prior have equal weight.
PRIOR_ENTRIES = 20


def forecast_entries(
    taps: DataFrame,
    weather: DataFrame,
    first_day: date,
    forecast_day: date,
    horizon_days: int = 7,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Train on ``[first_day, forecast_day)`` and forecast hourly entries for the next ``horizon_days``.

    Returns one row per station and forecast hour, for stations with training entries. ``actual`` is the
    count observed so far, and ``baseline`` is the station's mean hourly count in the training period.
    """
    training_hours = 24 * (forecast_day - first_day).days
    if training_hours <= 0:
        raise ValueError("The forecast must start after the first training day.")
    total_hours = training_hours + 24 * horizon_days
    start_epoch = F.unix_seconds(utc_midnight(F.lit(first_day)))
    counts = materialize(
        taps.filter("direction = 'ENTRY'")
        .withColumn(
            "hour",
            (
                (F.unix_seconds(hour_start("timestamp")) - start_epoch) / HOUR_SECONDS
            ).cast("bigint"),
        )
        .filter(f"hour >= 0 AND hour < {total_hours}")
        .groupBy("station_id", "hour")
        .agg(F.expr("count(*) AS actual"))
    )
    day = utc_date("hour_start")
    hour_spine = (
        taps.sparkSession.range(0, total_hours, 1, 1)
        .select(
            F.expr("id AS hour"),
            F.timestamp_seconds(start_epoch + F.col("id") * HOUR_SECONDS).alias(
                "hour_start"
            ),
        )
        .withColumn(
            "slot",
            utc_hour("hour_start")
            + (is_weekend(day) | is_holiday(day, holidays)).cast("int") * 24,
        )
        .join(weather.select("hour_start", "is_rain"), "hour_start", "left")
    )
    history = counts.filter(f"hour < {training_hours}")
    hour_spine = _with_network_profile(hour_spine, history, training_hours)

    slot_totals = (
        history.join(hour_spine, "hour")
        .groupBy("station_id", "slot")
        .agg(F.expr("sum(actual) AS in_slot"))
    )
    expected = "station_entries * slot_share"
    station_factor = (
        f"(coalesce(in_slot, 0) + {PRIOR_ENTRIES}) / ({expected} + {PRIOR_ENTRIES})"
    )
    return (
        history.groupBy("station_id")
        .agg(F.expr("sum(actual) AS station_entries"))
        .withColumn(
            "hour", F.expr(f"explode(sequence({training_hours}L, {total_hours - 1}L))")
        )
        .join(hour_spine, "hour")
        .join(slot_totals, ["station_id", "slot"], "left")
        .join(counts, ["station_id", "hour"], "left")
        .selectExpr(
            "station_id",
            "hour_start",
            "coalesce(actual, 0) AS actual",
            f"station_entries / {training_hours} AS baseline",
            f"coalesce({expected} * {station_factor} * weather_factor / exposure, baseline) AS forecast",
        )
    )


def compute_forecast_rmse(forecasts: DataFrame) -> Row:
    """Compute the root mean squared error of the ``model`` and the ``baseline``."""
    return forecasts.selectExpr(
        "sqrt(avg(pow(forecast - actual, 2))) AS model",
        "sqrt(avg(pow(baseline - actual, 2))) AS baseline",
    ).first()


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 12, 14),
    forecast_day: date = FIRST_HELD_OUT_DAY,
) -> DataFrame:
    """Forecast one week of hourly entries per rail station from the preceding days and log the RMSE."""
    taps = load_clean(spark, data_dir, TAPS)
    forecasts = materialize(
        forecast_entries(taps, load_weather(spark, data_dir), first_day, forecast_day)
    )
    logger.info(
        "Demand forecast RMSE: model %s, baseline %s", *compute_forecast_rmse(forecasts)
    )
    return forecasts


def _with_network_profile(
    hour_spine: DataFrame, history: DataFrame, training_hours: int
) -> DataFrame:
    """Add network-wide slot and weather factors to the hourly time spine.

    ``slot_share`` is the slot's share of all entries, and ``exposure`` is its training hours weighted by
    ``weather_factor``. Each slot's window partition holds at most one row per day.
    """
    network_totals = history.groupBy("hour").agg(F.expr("sum(actual) AS entries"))
    slot_window = Window.partitionBy("slot")
    observed, (total_entries, rain_factor) = materialize_with_metrics(
        hour_spine.join(network_totals, "hour", "left")
        .withColumn(
            "entries",
            F.expr(f"CASE WHEN hour < {training_hours} THEN coalesce(entries, 0) END"),
        )
        .withColumn(
            "dry_mean",
            F.expr("avg(CASE WHEN is_rain IS NOT TRUE THEN entries END)").over(
                slot_window
            ),
        )
        .withColumn(
            "if_dry",
            F.expr(
                "CASE WHEN entries IS NOT NULL THEN coalesce(dry_mean, entries) END"
            ),
        ),
        F.expr("greatest(sum(entries), 1)"),
        F.expr(
            f"(sum(IF(is_rain, entries, 0)) + {PRIOR_ENTRIES}) / (sum(IF(is_rain, if_dry, 0)) + {PRIOR_ENTRIES})"
        ),
    )
    return observed.withColumn(
        "weather_factor", F.when(F.col("is_rain"), rain_factor).otherwise(1.0)
    ).withColumns(
        {
            "exposure": F.expr(
                "sum(CASE WHEN entries IS NOT NULL THEN weather_factor END)"
            ).over(slot_window),
            "slot_share": F.sum("entries").over(slot_window) / total_entries,
        }
    )
