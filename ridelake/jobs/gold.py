"""Silver to Gold: write the two main marts and register the models as SQL views."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numeric import MONEY
from ridelake.functions.time import utc_date
from ridelake.jobs.silver import store_silver
from ridelake.operators.frames import union_all
from ridelake.plans.core import marts, staging
from ridelake.plans.core.cleaning import silver_table
from ridelake.session import run_concurrently
from ridelake.sources.feeds import GPS, TAPS, Feed
from ridelake.sources.schemas import Columns
from ridelake.sources.tables import PartitionProfile, Table
from ridelake.workspace import new_output_path

# Build timestamp of a mart's rows. Dashboards depend on this column name.
BUILD_TIME_COLUMN = "_dbt_updated_at"


@dataclass(frozen=True)
class Mart:
    """A Gold table derived from a Silver table. Each daily partition depends only on the same day in Silver."""

    name: str
    feed: Feed
    view: str
    stage: Callable[[DataFrame], DataFrame]
    model: Callable[[DataFrame], DataFrame]
    columns: Columns

    def table(self, spark: SparkSession, gold_dir: str) -> Table:
        """Return the mart's table, partitioned by ``dia`` (the UTC date of the ``data`` column)."""
        columns = {**self.columns, BUILD_TIME_COLUMN: "timestamp", "dia": "date"}
        return Table(
            spark,
            f"{gold_dir}/{self.name}",
            columns,
            partition_by=("dia",),
            layout=PartitionProfile.SMALL,
        )

    def read(
        self, spark: SparkSession, gold_dir: str, days: Iterable[object] | None = None
    ) -> DataFrame:
        return self.table(spark, gold_dir).read(days).select(*self.columns)

    def staged(
        self, spark: SparkSession, silver_dir: str, days: Iterable[object] | None = None
    ) -> DataFrame:
        return self.stage(silver_table(spark, silver_dir, self.feed).read(days))

    def write(
        self, rows: DataFrame, gold_dir: str, days: Iterable[object] | None = None
    ) -> None:
        """Write ``rows`` with one build timestamp, overwriting the whole mart or only the partitions for ``days``."""
        table = self.table(rows.sparkSession, gold_dir)
        output_df = rows.withColumns(
            {BUILD_TIME_COLUMN: F.current_timestamp(), "dia": utc_date("data")}
        )
        if days is None:
            table.overwrite(output_df)
        else:
            table.replace_partitions(output_df, days)

    def rebuild(
        self,
        spark: SparkSession,
        silver_dir: str,
        gold_dir: str,
        days: list[object] | None = None,
    ) -> None:
        """Rebuild the whole mart, or only the partitions for ``days``, from the stored Silver table."""
        self.write(self.model(self.staged(spark, silver_dir, days)), gold_dir, days)


KPIS = Mart(
    marts.KPI_MART,
    GPS,
    staging.GPS_VIEW,
    staging.stage_gps,
    marts.line_day_kpis,
    {
        "data": "timestamp",
        "linha": "string",
        "tipo_veiculo": "string",
        "veiculos_ativos": "bigint",
        "velocidade_media_kmh": "double",
        "ocupacao_media_pct": "double",
        "ocupacao_pico_pct": "int",
        "total_leituras": "bigint",
        "total_outliers": "bigint",
        "otp_pct": "double",
        "classificacao_otp": "string",
    },
)

DEMAND = Mart(
    marts.DEMAND_MART,
    TAPS,
    staging.TAPS_VIEW,
    staging.stage_taps,
    marts.station_hour_demand,
    {
        "estacao": "string",
        "data": "timestamp",
        "hora_do_dia": "bigint",
        "dia_da_semana": "bigint",
        "nome_dia": "string",
        "total_validacoes": "bigint",
        "entradas": "bigint",
        "saidas": "bigint",
        "receita_total": MONEY,
        "passageiros_unicos": "bigint",
        "periodo": "string",
    },
)

MARTS = (KPIS, DEMAND)


def register_model_views(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> dict[str, DataFrame]:
    """Register the three views over Silver and the two stored marts as temp views, and return them by name."""
    models = {mart.view: mart.staged(spark, silver_dir) for mart in MARTS}
    models[marts.PASSENGERS_VIEW] = marts.aggregate_hourly_passengers(
        models[DEMAND.view]
    )
    models.update(
        {mart.name: mart.table(spark, gold_dir).read().drop("dia") for mart in MARTS}
    )
    return {name: staging.register_temp_view(df, name) for name, df in models.items()}


def build_gold(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> dict[str, DataFrame]:
    """Fully rebuild both marts from the stored Silver tables and register all five models as temp views."""
    run_concurrently(
        spark, *(partial(mart.rebuild, spark, silver_dir, gold_dir) for mart in MARTS)
    )
    return register_model_views(spark, silver_dir, gold_dir)


def describe_models(spark: SparkSession) -> DataFrame:
    """Return each model's row count, event count and date range by querying its registered view."""
    model_specs = [
        (KPIS.view, "view", "1", "event_date"),
        (DEMAND.view, "view", "1", "event_date"),
        (marts.PASSENGERS_VIEW, "view", "total_eventos", "event_date"),
        (KPIS.name, "table", "total_leituras", "data"),
        (DEMAND.name, "table", "total_validacoes", "data"),
    ]
    return union_all(
        spark.table(name).agg(
            F.expr(f"'{name}' AS model"),
            F.expr(f"'{materialization}' AS materialization"),
            F.expr("count(*) AS row_count"),
            F.expr(f"coalesce(sum({event_count_expr}), 0) AS events"),
            utc_date(F.min(date_col)).alias("first_day"),
            utc_date(F.max(date_col)).alias("last_day"),
        )
        for name, materialization, event_count_expr, date_col in model_specs
    )


def kpi_daily(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write ``kpi_operacional_diario``: each bus line's daily speed, occupancy and on-time performance."""
    return _write_and_read(KPIS, marts.load_kpis(spark, data_dir), gold_dir)


def demand_hourly(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write ``agg_demanda_por_hora``: taps, revenue and riders per rail station, day and hour."""
    return _write_and_read(DEMAND, marts.load_demand(spark, data_dir), gold_dir)


def gold_build(
    spark: SparkSession,
    data_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Write Silver, build the three views and two marts from it, and return a summary of the five models."""
    silver_dir = store_silver(
        spark, data_dir, [mart.feed for mart in MARTS], silver_dir
    )
    build_gold(spark, silver_dir, gold_dir or new_output_path(spark, "gold"))
    return describe_models(spark)


def _write_and_read(mart: Mart, rows: DataFrame, gold_dir: str | None) -> DataFrame:
    gold_dir = gold_dir or new_output_path(rows.sparkSession, "gold")
    mart.write(rows, gold_dir)
    return mart.read(rows.sparkSession, gold_dir)
