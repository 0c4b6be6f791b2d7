"""Ad hoc SQL queries on the stored Gold tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs.gold import DEMAND, KPIS, MARTS
from ridelake.jobs.star import FACTS
from ridelake.plans.core.marts import load_demand, load_kpis
from ridelake.plans.trips.service import LINE_SERVICE_FACT
from ridelake.session import run_concurrently
from ridelake.sources import files
from ridelake.workspace import new_output_path

logger = logging.getLogger(__name__)

# Per day: how many lines ran, how many of them were critical, and which station was the busiest.
DAILY_OVERVIEW_SQL = """
WITH line_days AS (
    SELECT data, linha, bool_or(classificacao_otp = 'CRITICO') AS is_critical
    FROM kpi_operacional_diario
    GROUP BY data, linha
), bus AS (
    SELECT data, count(*) AS linhas, count_if(is_critical) AS linhas_criticas FROM line_days GROUP BY data
), station_days AS (
    SELECT data, estacao, sum(total_validacoes) AS taps FROM agg_demanda_por_hora GROUP BY data, estacao
), rail AS (
    SELECT data, min_by(estacao, struct(-taps, estacao)) AS estacao_mais_cheia, max(taps) AS validacoes
    FROM station_days
    GROUP BY data
)
SELECT data, coalesce(linhas, 0) AS linhas, coalesce(linhas_criticas, 0) AS linhas_criticas,
       estacao_mais_cheia, validacoes
FROM bus FULL JOIN rail USING (data)
"""


def list_gold_tables(spark: SparkSession, gold_dir: str) -> list[str]:
    """Return the names of the tables stored in ``gold_dir``."""
    return [
        name for name in files.list_child_names(spark, gold_dir) if name.isidentifier()
    ]


def query_gold(spark: SparkSession, gold_dir: str, sql: str) -> DataFrame:
    """Register each stored Gold table as a temp view of the same name and run a read-only query."""
    declared_tables = {mart.name: mart.table(spark, gold_dir) for mart in MARTS}
    declared_tables |= {
        fact.name: fact.at(spark, gold_dir) for fact in (*FACTS, LINE_SERVICE_FACT)
    }
    table_names = list_gold_tables(spark, gold_dir)
    logger.info("Gold tables: %s", ", ".join(table_names))
    for name in table_names:
        df = (
            declared_tables[name].read()
            if name in declared_tables
            else spark.read.parquet(f"{gold_dir}/{name}")
        )
        df.createOrReplaceTempView(name)
    # Only queries are valid inside parentheses, so statements such as INSERT and DROP fail to parse.
    return spark.sql(f"(\n{sql.strip().removesuffix(';')}\n)")


def gold_adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str = DAILY_OVERVIEW_SQL
) -> DataFrame:
    """Write both marts and run an ad hoc query on them, by default a daily overview of bus and rail."""
    gold_dir = new_output_path(spark, "gold")
    run_concurrently(
        spark,
        partial(KPIS.write, load_kpis(spark, data_dir), gold_dir),
        partial(DEMAND.write, load_demand(spark, data_dir), gold_dir),
    )
    return query_gold(spark, gold_dir, sql)
