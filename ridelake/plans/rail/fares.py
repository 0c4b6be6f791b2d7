"""Reconciliation of fares charged at the gates against the tariff."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numeric import MONEY, sum_or_zero
from ridelake.functions.time import utc_date
from ridelake.plans.core.staging import load_staged_taps

# Expected fare per entry, by card type.
TARIFF = {
    "SINGLE": Decimal("5.50"),
    "MONTHLY": Decimal("0"),
    "STUDENT": Decimal("2.75"),
    "SENIOR": Decimal("0"),
}


def reconcile_fares(
    staged_taps: DataFrame, tariff: Mapping[str, Decimal] = TARIFF
) -> DataFrame:
    """Count undercharged and overcharged entries and sum the discrepancies per UTC date, station and gate.

    Entries with a card type missing from the tariff or an unparseable fare count as ``unverifiable``.
    """
    tariff_map = F.create_map(
        *(F.lit(value) for pair in tariff.items() for value in pair)
    )
    return (
        staged_taps.filter("direction = 'ENTRY'")
        .withColumn(
            "excess",
            F.col("fare_paid") - F.try_element_at(tariff_map, F.col("card_type")),
        )
        .groupBy(utc_date("event_date").alias("data"), "station_id", "gate_id")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("count_if(excess IS NULL) AS unverifiable"),
            F.expr("count_if(excess < 0) AS undercharged"),
            F.expr("count_if(excess > 0) AS overcharged"),
            sum_or_zero(F.expr("greatest(-excess, 0)")).cast(MONEY).alias("shortfall"),
            sum_or_zero(F.expr("greatest(excess, 0)")).cast(MONEY).alias("overpaid"),
        )
    )


def fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each gate's daily entry fares against the tariff to find gates that distort the revenue marts."""
    return reconcile_fares(load_staged_taps(spark, data_dir))
