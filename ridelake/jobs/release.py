"""Quality-gated publishing: a mart's date partition is published only after it passes its data tests."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import utc_date
from ridelake.jobs.gold import DEMAND, KPIS, Mart
from ridelake.operators.checks import run_checks
from ridelake.operators.frames import union_all
from ridelake.plans.core.staging import materialize_gps_and_taps
from ridelake.plans.quality.data_tests import MODEL_CHECKS
from ridelake.session import run_concurrently
from ridelake.workspace import materialize, new_output_path

logger = logging.getLogger(__name__)


def release_days(mart: Mart, staged: DataFrame, gold_dir: str) -> DataFrame:
    """Run data tests on a mart and its staging view per UTC date, and write the dates that pass.

    A blocked date keeps its previously published data, and its failed checks are logged.
    Returns one row per date with the publish status and the candidate and published row counts.
    """
    candidate_df = materialize(mart.model(staged))
    models = {
        mart.view: staged.withColumn("dia", utc_date("event_date")),
        mart.name: candidate_df.withColumn("dia", utc_date("data")),
    }
    failure_expr = "CASE WHEN NOT passed THEN concat(model, '.', column_name, ': ', check_name) END"
    check_results_df = materialize(
        run_checks(models, {name: MODEL_CHECKS[name] for name in models}, by=["dia"])
        .groupBy("dia")
        .agg(F.expr(f"sort_array(collect_list({failure_expr})) AS failed"))
    )
    failures_by_day = dict(
        check_results_df.selectExpr("string(dia)", "failed").collect()
    )
    for day, failures in sorted(failures_by_day.items()):
        if failures:
            logger.warning(
                "%s of %s is blocked by %s", mart.name, day, "; ".join(failures)
            )
    passing_days = [day for day, failures in failures_by_day.items() if not failures]
    mart.write(
        models[mart.name].filter(F.col("dia").cast("string").isin(passing_days)),
        gold_dir,
        passing_days,
    )

    candidate_rows_df = models[mart.name].selectExpr("dia", "1 AS offered")
    published_rows_df = (
        mart.table(staged.sparkSession, gold_dir)
        .read(failures_by_day)
        .selectExpr("dia", "1 AS stored")
    )
    return (
        union_all([check_results_df, candidate_rows_df, published_rows_df])
        .groupBy(F.lit(mart.name).alias("mart"), F.expr("dia AS data"))
        .agg(
            F.expr("sum(array_size(failed)) AS failed_checks"),
            F.expr("failed_checks = 0 AS published"),
            F.expr("count(offered) AS candidate_rows"),
            F.expr("count(stored) AS published_rows"),
        )
    )


def gated_publish(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Publish the dates of both marts that pass their data tests, and return the status per mart and date."""
    gold_dir = gold_dir or new_output_path(spark, "gold")
    mart_inputs = zip((KPIS, DEMAND), materialize_gps_and_taps(spark, data_dir))
    return union_all(
        run_concurrently(
            spark,
            *(
                partial(release_days, mart, staged, gold_dir)
                for mart, staged in mart_inputs
            ),
        )
    )
