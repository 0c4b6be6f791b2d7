"""Detection of suspected card sharing and cloning, used to target fare inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import minutes_between
from ridelake.operators.sequences import with_next_event
from ridelake.plans.core.loading import load_clean
from ridelake.plans.rail.rides import CARD_SEQUENCE
from ridelake.sources.feeds import TAPS

# A re-entry within this interval is too soon for the rider to have completed a ride.
REENTRY_MINUTES = 5


def count_suspicious_entries(
    taps: DataFrame, within_minutes: int = REENTRY_MINUTES
) -> DataFrame:
    """Count entries followed by a quick re-entry on the same card with no exit, per date, station and card type.

    ``passbacks`` counts re-entries at the same station, where the card was handed back over the gate.
    ``distant_reentries`` counts those at a different station, which imply a cloned card. ``suspect_cards``
    distinguishes one heavily shared card from widespread misuse.
    """
    within_reentry_limit = (
        minutes_between("timestamp", "next.timestamp") <= within_minutes
    )
    return (
        with_next_event(taps, CARD_SEQUENCE, ("direction", "station_id"))
        .filter("direction = 'ENTRY'")
        .withColumn(
            "is_suspect", F.expr("next.direction = 'ENTRY'") & within_reentry_limit
        )
        .groupBy("data", "station_id", "card_type")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr(
                "count_if(is_suspect AND next.station_id = station_id) AS passbacks"
            ),
            F.expr(
                "count_if(is_suspect AND next.station_id != station_id) AS distant_reentries"
            ),
            F.expr(
                "count(DISTINCT CASE WHEN is_suspect THEN card_hash END) AS suspect_cards"
            ),
        )
    )


def card_sharing(
    spark: SparkSession, data_dir: str, within_minutes: int = REENTRY_MINUTES
) -> DataFrame:
    """Report rail card passbacks and near-simultaneous entries at two stations, per date, station and card type."""
    return count_suspicious_entries(load_clean(spark, data_dir, TAPS), within_minutes)
