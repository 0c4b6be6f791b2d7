"""End-to-end medallion pipeline: Bronze files, Silver, Gold, data tests and the standard reports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numeric import MONEY, sum_or_zero
from ridelake.functions.time import utc_date
from ridelake.jobs import Lake
from ridelake.jobs.gold import DEMAND, KPIS, build_gold
from ridelake.jobs.silver import CleaningReport, clean_bronze
from ridelake.operators.frames import union_all
from ridelake.plans.core.reports import (
    get_top_line_days,
    compute_otp_class_distribution,
    aggregate_by_period,
)
from ridelake.plans.quality.data_tests import CheckReport, check_models
from ridelake.session import run_concurrently
from ridelake.sources.tables import publish


@dataclass(frozen=True)
class MedallionRun:
    """The cleaning report, data test results and two stored marts of a pipeline run."""

    cleaning: CleaningReport
    checks: CheckReport
    kpis: DataFrame
    demand: DataFrame

    def daily_summary(self) -> DataFrame:
        """Return row counts and key metrics for both marts per UTC date, with the run's failed check count."""
        return (
            union_all([self.kpis, self.demand])
            .withColumn("data", utc_date("data"))
            .groupBy("data")
            .agg(
                F.expr("count(total_leituras) AS kpi_rows"),
                F.expr("count_if(classificacao_otp = 'CRITICO') AS critical_rows"),
                sum_or_zero("total_leituras").alias("total_leituras"),
                F.expr("avg(otp_pct) AS otp_medio"),
                F.expr("count(total_validacoes) AS demand_rows"),
                sum_or_zero("total_validacoes").alias("total_validacoes"),
                sum_or_zero("receita_total").cast(MONEY).alias("receita_total"),
                F.expr(f"{len(self.checks.failed)}L AS checks_failed"),
            )
        )


def run_medallion(
    spark: SparkSession,
    lake: Lake,
    vehicles: DataFrame | None = None,
    json_lines: bool = False,
) -> MedallionRun:
    """Rebuild Silver and Gold from Bronze, and save the test results and three reports alongside the marts.

    Failed tests are reported but do not block publishing; use :mod:`ridelake.jobs.release` for a quality gate.
    """
    cleaning_report = clean_bronze(
        spark, lake.bronze, lake.silver, vehicles, json_lines=json_lines
    )
    models = build_gold(spark, lake.silver, lake.gold)
    kpis_df = models[KPIS.name]
    demand_df = models[DEMAND.name]
    reports = {
        "rpt_melhores_linhas": get_top_line_days(kpis_df),
        "rpt_demanda_por_periodo": aggregate_by_period(demand_df),
        "rpt_distribuicao_otp": compute_otp_class_distribution(kpis_df),
    }

    def run_and_publish_checks() -> CheckReport:
        check_report = check_models(models)
        publish(
            check_report.to_frame(spark).coalesce(1), "rpt_testes_de_dados", lake.gold
        )
        return check_report

    publish_tasks = (
        partial(publish, df, name, lake.gold) for name, df in reports.items()
    )
    return MedallionRun(
        cleaning_report,
        run_concurrently(spark, run_and_publish_checks, *publish_tasks)[0],
        kpis_df,
        demand_df,
    )
