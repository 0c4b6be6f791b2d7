"""Rider segmentation: cluster rail cards by time of travel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.labels import PERIODS, day_period
from ridelake.functions.time import is_weekend, utc_hour
from ridelake.operators.clustering import fit_centres, nearest_centre
from ridelake.plans.core.loading import load_clean
from ridelake.sources.feeds import TAPS
from ridelake.workspace import materialize

logger = logging.getLogger(__name__)

TRAVEL_FEATURES = (*PERIODS, "fim_de_semana")


def build_travel_features(taps: DataFrame, min_entries: int = 5) -> DataFrame:
    """Compute the share of entries in each day period and on weekends, per card with at least ``min_entries``."""
    return (
        taps.filter("direction = 'ENTRY'")
        .withColumn("periodo", day_period(utc_hour("timestamp")))
        .groupBy("card_hash")
        .agg(
            F.expr("count(*) AS entries"),
            *(
                F.expr(f"count_if(periodo = '{period}') / count(*) AS {period}")
                for period in PERIODS
            ),
            (F.count_if(is_weekend("data")) / F.count("*")).alias("fim_de_semana"),
        )
        .filter(F.col("entries") >= min_entries)
    )


def with_segments(features: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add each card's k-means cluster ID as ``segment``. IDs are deterministic for a given input.

    Cards with identical features are aggregated into one count-weighted point. ``features`` is read twice.
    """
    points = features.groupBy(F.array(*TRAVEL_FEATURES).alias("point")).agg(
        F.expr("count(*) AS weight")
    )
    centres = fit_centres(materialize(points), num_segments)
    return features.withColumn(
        "segment", nearest_centre(F.array(*TRAVEL_FEATURES), F.lit(centres)).number
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the card count and mean feature values for each segment."""
    return segmented.groupBy("segment").agg(
        F.expr("count(*) AS cards"),
        *(F.avg(name).alias(name) for name in TRAVEL_FEATURES),
    )


def rider_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster frequently used rail cards into segments (e.g. commuters, weekend riders) and log each profile."""
    segmented = with_segments(
        materialize(build_travel_features(load_clean(spark, data_dir, TAPS))), segments
    )
    for profile in sorted(describe_segments(segmented).collect()):
        logger.info("Rider segment %s", profile.asDict())
    return segmented
