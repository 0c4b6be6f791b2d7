"""Tests for the query plan properties that determine how the main models scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from ridelake.cli import discover_models
from ridelake.operators.checks import run_checks
from ridelake.operators.joins import replicate_for_salts
from ridelake.plans.core.cleaning import clean_day
from ridelake.plans.core.marts import load_kpis
from ridelake.plans.quality.data_tests import MODEL_CHECKS, load_models
from ridelake.sources.feeds import GPS
from ridelake.sources.schemas import read_input
from ridelake.workspace import get_shared_folder
from tests.builders import MONDAY


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_kpi_mart_prunes_scan_and_partially_deduplicates_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(load_kpis(spark, data_dir))
    assert "door_open" not in plan and "IsNotNull(vehicle_id)" in plan
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert plan.count("RLIKE") == 1


def test_date_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(clean_day(read_input(spark, data_dir, GPS.input_table), GPS, MONDAY))
    assert "GreaterThanOrEqual(timestamp,2026-01-04)" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("trips_enriched", 0),
        ("stg_gps", 1),
        ("schedule_delay", 1),
        ("approx_frequent_cards", 2),
        ("top_lines_by_otp", 3),
        ("gps_nearest_stop", 3),
        ("vehicle_runs", 3),
        ("intermodal_journeys", 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs_or_cross_joins(
    spark, data_dir, plan_of, name, shuffles
):
    plan = plan_of(discover_models()[name](spark, data_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_data_quality_checks_prune_unused_columns(spark, data_dir, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        plan_of(run_checks(load_models(spark, data_dir), MODEL_CHECKS)),
    )
    assert len(read_schemas) == 4 and not re.search(
        "occupancy_pct|_source|gate_id", "".join(read_schemas)
    )


def test_salting_replicates_only_hot_keys(spark):
    salted_df = spark.range(300).selectExpr(
        "IF(id < 100, -1, id) AS key", "id % 32 AS _salt"
    )
    replica_counts_df = (
        replicate_for_salts(spark.range(-1, 1000).toDF("key"), salted_df, ["key"])
        .groupBy("key")
        .count()
    )
    assert dict(replica_counts_df.collect()) == {
        -1: 32,
        **dict.fromkeys(range(100, 300), 1),
    }


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
