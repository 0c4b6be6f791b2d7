"""Data quality checks for the models, the trip data contract and referential integrity."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.labels import MODES, OTP_CLASSES, PERIODS
from ridelake.functions.numeric import percent
from ridelake.operators.checks import (
    Check,
    accepted_values,
    max_length,
    not_null,
    run_checks,
    unique,
)
from ridelake.operators.frames import create_local_df, union_all
from ridelake.plans.core.loading import load_clean, load_trips
from ridelake.plans.core.marts import (
    DEMAND_MART,
    KPI_MART,
    line_day_kpis,
    station_hour_demand,
)
from ridelake.plans.core.staging import GPS_VIEW, TAPS_VIEW, materialize_gps_and_taps
from ridelake.sources.feeds import GPS, TAPS
from ridelake.sources.schemas import read_input

logger = logging.getLogger(__name__)

# Not-null, accepted-values and uniqueness checks for each model.
MODEL_CHECKS = {
    GPS_VIEW: [
        *not_null(
            "vehicle_id", "line_id", "lat", "lon", "speed_kmh", "status", "is_outlier"
        ),
        accepted_values("status", ["on_route", "at_stop", "delayed", "out_of_service"]),
        accepted_values("direction", ["IDA", "VOLTA"]),
    ],
    TAPS_VIEW: [
        *not_null("event_id", "station_id", "direction", "card_hash", "card_type"),
        accepted_values("direction", ["ENTRY", "EXIT"]),
        accepted_values("card_type", ["SINGLE", "MONTHLY", "STUDENT", "SENIOR"]),
        unique("event_id"),
    ],
    KPI_MART: [
        *not_null("linha", "data", "otp_pct", "veiculos_ativos"),
        accepted_values("classificacao_otp", OTP_CLASSES),
    ],
    DEMAND_MART: [
        *not_null("estacao", "hora_do_dia", "total_validacoes"),
        accepted_values("periodo", PERIODS),
    ],
}

# Ticketing table constraints: required columns, accepted modes and maximum string lengths.
TRIP_REQUIRED_CHECKS = [
    *not_null("trip_id", "modal", "trip_date"),
    accepted_values("modal", MODES),
]
TRIP_LENGTH_CHECKS = [
    max_length("trip_id", 36),
    max_length("card_hash", 64),
    *(
        max_length(name, 20)
        for name in ("modal", "line_id", "origin_stop_id", "dest_stop_id", "vehicle_id")
    ),
]

COMPLETENESS_TARGET_PCT = 99

_RESULT_SCHEMA = "model string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class CheckReport:
    """Results of a data test run, with one row per check."""

    results: Sequence[Row]

    @property
    def failed(self) -> list[str]:
        return [
            f"{row.model}.{row.column_name}: {row.check_name}"
            for row in self.results
            if not row.passed
        ]

    @property
    def passed(self) -> bool:
        return not self.failed

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.results, _RESULT_SCHEMA)


def check_models(
    models: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]] = MODEL_CHECKS,
) -> CheckReport:
    """Run all checks without stopping on failure and log the overall result."""
    report = CheckReport(sorted(run_checks(models, checks).collect()))
    if report.passed:
        logger.info("PASS: all %d data tests", len(report.results))
    else:
        logger.warning(
            "FAIL: %d of %d data tests (%s)",
            len(report.failed),
            len(report.results),
            "; ".join(report.failed),
        )
    return report


def compute_completeness(
    models: Mapping[str, DataFrame], target_pct: float = COMPLETENESS_TARGET_PCT
) -> DataFrame:
    """Compute the non-null percentage of each model column and flag whether it exceeds the target."""
    non_null_counts = (
        df.selectExpr(
            "count(*) AS row_count",
            *(f"count(`{name}`) AS `{name}`" for name in df.columns),
        )
        .unpivot("row_count", df.columns, "column_name", "filled")
        .select(F.lit(model).alias("model"), "column_name", "row_count", "filled")
        for model, df in models.items()
    )
    return (
        union_all(non_null_counts)
        .withColumn("completeness_pct", percent("filled", "row_count"))
        .withColumn(
            "meets_target", F.expr(f"(completeness_pct > {target_pct}) IS TRUE")
        )
    )


def count_orphans(children: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Count non-null foreign key values with no exactly matching parent key, per relation.

    ``children`` has one (``relation``, ``value``) row per foreign key value, and ``parents`` maps each
    relation to its unique keys. Values are aggregated before the join to avoid skew from hot keys.
    """
    parent_keys = union_all(
        parent.toDF("value").selectExpr(
            f"'{relation}' AS relation", "value", "true AS known"
        )
        for relation, parent in parents.items()
    )
    value_counts = (
        children.dropna()
        .groupBy("relation", "value")
        .count()
        .join(parent_keys, ["relation", "value"], "left")
    )
    zero_counts = create_local_df(
        children.sparkSession,
        [(name, 0, True) for name in parents],
        "relation string, count bigint, known boolean",
    )
    return (
        union_all([value_counts, zero_counts])
        .groupBy("relation")
        .agg(
            F.expr("sum(count) AS checked"),
            F.expr("sum(IF(known, 0, count)) AS orphans"),
            F.expr("count_if(known IS NULL) AS orphan_values"),
            F.expr("min(value) FILTER (WHERE known IS NULL) AS first_orphan"),
        )
        .withColumn("passed", F.expr("orphans = 0"))
    )


def load_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the two staging views and the two marts, keyed by model name."""
    gps, taps = materialize_gps_and_taps(spark, data_dir)
    return {
        GPS_VIEW: gps,
        TAPS_VIEW: taps,
        KPI_MART: line_day_kpis(gps),
        DEMAND_MART: station_hour_demand(taps),
    }


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests for the staging views and marts and return one row per check."""
    return check_models(load_models(spark, data_dir)).to_frame(spark)


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column completeness for the staging views and marts against the target of over 99 percent."""
    return compute_completeness(load_models(spark, data_dir))


def check_trips_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate trips and trip corrections against the ticketing table's key and column constraints."""
    tables = {
        name: read_input(spark, data_dir, name) for name in ("trips", "trip_changes")
    }
    checks = dict.fromkeys(
        tables, [*TRIP_REQUIRED_CHECKS, *TRIP_LENGTH_CHECKS, unique("trip_id")]
    )
    return run_checks(tables, checks).withColumnRenamed("model", "table_name")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the facts and the vehicle, line and stop dimensions."""
    routes = read_input(spark, data_dir, "routes")
    lines = routes.select("line_id")
    stops = read_input(spark, data_dir, "stops").select("stop_id")
    vehicles = read_input(spark, data_dir, "vehicles").select("vehicle_id")
    relationships = [
        (
            "gps",
            load_clean(spark, data_dir, GPS),
            {"vehicle_id": vehicles, "line_id": lines},
        ),
        ("taps", load_clean(spark, data_dir, TAPS), {"station_id": stops}),
        (
            "trips",
            load_trips(spark, data_dir),
            {"line_id": lines, "origin_stop_id": stops, "dest_stop_id": stops},
        ),
        (
            "routes",
            routes.selectExpr("explode(stop_ids) AS stop_ids"),
            {"stop_ids": stops},
        ),
    ]
    children = union_all(
        child.unpivot([], list(foreign_keys), "column", "value").selectExpr(
            f"'{name}.' || column AS relation", "value"
        )
        for name, child, foreign_keys in relationships
    )
    parents = {
        f"{name}.{column}": parent
        for name, _, foreign_keys in relationships
        for column, parent in foreign_keys.items()
    }
    return count_orphans(children, parents)
