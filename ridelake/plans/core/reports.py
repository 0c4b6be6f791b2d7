"""Standard reports built on the two main marts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.labels import PERIODS
from ridelake.functions.numeric import round_half_away
from ridelake.operators.ranking import get_top_n
from ridelake.plans.core.marts import (
    KPI_MART,
    load_demand,
    load_kpis,
    get_mart_sort_order,
)

logger = logging.getLogger(__name__)


def get_top_line_days(kpis: DataFrame, count: int = 10) -> DataFrame:
    """Return the top line-days by OTP rounded to one decimal place, breaking ties by the mart's sort order."""
    rounded = kpis.withColumn("otp_pct", round_half_away("otp_pct", 1))
    ranked = get_top_n(
        rounded, [F.desc("otp_pct"), *get_mart_sort_order(KPI_MART)], count
    )
    return ranked.select(
        "posicao", "linha", "data", "veiculos_ativos", "otp_pct", "classificacao_otp"
    )


def aggregate_by_period(demand: DataFrame) -> DataFrame:
    """Aggregate total taps and mean station-hour revenue per period of the day, busiest first."""
    # Use integer cents so that the mean is exact apart from a single half-up rounding.
    mean_cents = "(sum(cents) * 2 + count(cents)) DIV nullif(count(cents) * 2, 0)"
    totals = (
        demand.withColumn("cents", F.expr("CAST(receita_total * 100 AS bigint)"))
        .groupBy("periodo")
        .agg(
            F.expr("sum(total_validacoes) AS total"),
            F.expr(f"({mean_cents}) / 100 AS receita_media"),
        )
    )
    return get_top_n(totals, [F.desc("total"), "periodo"], len(PERIODS)).select(
        *totals.columns, "posicao"
    )


def compute_otp_class_distribution(kpis: DataFrame) -> DataFrame:
    """Return the number of mart rows (not distinct lines) and their mean OTP for each OTP class."""
    return kpis.groupBy("classificacao_otp").agg(
        F.expr("count(*) AS linhas"),
        round_half_away(F.avg("otp_pct"), 1).alias("otp_medio"),
    )


def preview(df: DataFrame, mart: str, count: int) -> DataFrame:
    """Log a mart's schema and return its first ``count`` rows in the mart's sort order."""
    logger.info(
        "%s has columns %s",
        mart,
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes),
    )
    return get_top_n(df, get_mart_sort_order(mart), count)


def top_lines_by_otp(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top line-days by on-time performance."""
    return get_top_line_days(load_kpis(spark, data_dir), count)


def demand_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total taps and mean station-hour revenue for each period of the day."""
    return aggregate_by_period(load_demand(spark, data_dir))


def otp_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of KPI mart rows across the three on-time performance classes."""
    return compute_otp_class_distribution(load_kpis(spark, data_dir))


def mart_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first rows of the KPI mart in its sort order and log its schema."""
    return preview(load_kpis(spark, data_dir), KPI_MART, count)
