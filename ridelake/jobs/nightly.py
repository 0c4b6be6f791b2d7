"""The nightly batch for one day: check Bronze, land the trips, build Silver and Gold, and run the data tests.

Each stage overwrites only that day's partitions and logs its status when it ends, so an interrupted
run resumes from the first incomplete stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import timestamp_ntz_literal
from ridelake.jobs import Lake
from ridelake.jobs.gold import DEMAND, KPIS, MARTS
from ridelake.jobs.silver import write_silver_day
from ridelake.jobs.stages import MissingPartitionError, StagedRun
from ridelake.operators.frames import create_local_df, union_all
from ridelake.plans.core.cleaning import silver_table
from ridelake.plans.quality.data_tests import check_models
from ridelake.plans.quality.monitoring import NIGHTLY_RUN_HOUR
from ridelake.session import run_concurrently
from ridelake.sources.bronze import get_source_path
from ridelake.sources.feeds import GPS, TAPS, Feed
from ridelake.sources.files import RunLog
from ridelake.sources.schemas import read_input
from ridelake.sources.trips import land_days, read_landed_days


@dataclass(frozen=True)
class NightlyBatch:
    """The nightly batch job, with its input DataFrames and target lake."""

    readings: DataFrame
    taps: DataFrame
    trips: DataFrame
    vehicles: DataFrame | None
    lake: Lake

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, lake: Lake
    ) -> NightlyBatch:
        table_names = (GPS.input_table, TAPS.input_table, "trips", "vehicles")
        return cls(*(read_input(spark, data_dir, name) for name in table_names), lake)

    @property
    def spark(self) -> SparkSession:
        return self.readings.sparkSession

    def run(self, day: date, until: str | None = None) -> None:
        """Run the day's incomplete stages (bronze, extract, silver, gold, checks), stopping after ``until`` if set."""
        self._night(day).run(until)

    def history(self, day: date) -> list[dict[str, Any]]:
        """Return the log entry of every stage attempted for a day, oldest first."""
        return self._night(day).log.entries()

    def status(self, day: date) -> str:
        return self._night(day).status()

    def summary(self, days: Sequence[date]) -> DataFrame:
        """Return each day's run status and its row counts in the five output tables."""
        outputs = {
            "trip_rows": read_landed_days(self.spark, self.lake.bronze, days).select(
                "trip_date"
            ),
            "gps_rows": silver_table(self.spark, self.lake.silver, GPS)
            .read(days)
            .select("data"),
            "tap_rows": silver_table(self.spark, self.lake.silver, TAPS)
            .read(days)
            .select("data"),
            "kpi_rows": KPIS.table(self.spark, self.lake.gold).read(days).select("dia"),
            "demand_rows": DEMAND.table(self.spark, self.lake.gold)
            .read(days)
            .select("dia"),
        }
        status_df = create_local_df(
            self.spark,
            [(day, self.status(day)) for day in days],
            "run_day date, status string",
        )
        tagged_dfs = (
            df.toDF("run_day").withColumn("output", F.lit(name))
            for name, df in outputs.items()
        )
        count_exprs = (
            F.expr(f"count_if(output = '{name}') AS {name}") for name in outputs
        )
        return status_df.join(
            union_all(tagged_dfs).groupBy("run_day").agg(*count_exprs),
            "run_day",
            "left",
        ).fillna(0)

    def _night(self, day: date) -> StagedRun:
        stages = {
            "bronze": self._require_bronze,
            "extract": self._extract,
            "silver": self._build_silver,
            "gold": self._build_gold,
            "checks": self._test,
        }
        run_log = RunLog(self.spark, f"{self.lake.gold}/_runs/nightly/{day}")
        return StagedRun(
            run_log, {name: partial(stage, day) for name, stage in stages.items()}
        )

    def _feeds(self) -> list[tuple[Feed, DataFrame]]:
        return [(GPS, self.readings), (TAPS, self.taps)]

    def _require_bronze(self, day: date) -> None:
        day_filter = ~_landed_before(day, hours=0) & _landed_before(day, hours=24)
        missing_paths = [
            get_source_path(feed, day)
            for feed, records in self._feeds()
            if records.filter(day_filter).isEmpty()
        ]
        if missing_paths:
            raise MissingPartitionError(
                f"Bronze partition absent: {', '.join(missing_paths)}"
            )

    def _extract(self, day: date) -> None:
        land_days(self.trips.filter(F.col("trip_date") == day), self.lake.bronze)

    def _build_silver(self, day: date) -> None:
        """Build Silver from records landed before the scheduled run time, so a late start gives the same result."""
        cutoff_filter = _landed_before(day, hours=24 + NIGHTLY_RUN_HOUR)
        run_concurrently(
            self.spark,
            *(
                partial(
                    write_silver_day,
                    records.filter(cutoff_filter),
                    feed,
                    day,
                    self.lake.silver,
                    self.vehicles,
                )
                for feed, records in self._feeds()
            ),
        )

    def _build_gold(self, day: date) -> None:
        run_concurrently(
            self.spark,
            *(
                partial(
                    mart.rebuild, self.spark, self.lake.silver, self.lake.gold, [day]
                )
                for mart in MARTS
            ),
        )

    def _test(self, day: date) -> dict[str, Any]:
        views = {
            mart.view: mart.staged(self.spark, self.lake.silver, [day])
            for mart in MARTS
        }
        marts = {
            mart.name: mart.read(self.spark, self.lake.gold, [day]) for mart in MARTS
        }
        return {"failed_checks": check_models(views | marts).failed}


def _landed_before(day: date, hours: int) -> Column:
    return F.col("landed_at") < timestamp_ntz_literal(
        datetime.combine(day, time()) + timedelta(hours=hours)
    )
