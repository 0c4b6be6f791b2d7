"""The file-based nightly batch: load all new Bronze files into Silver, then refresh the daily marts and facts.

Each run first claims all unclaimed files, however old, so the next run catches up on a failed or
missed one. The files are merged into Silver, and the affected Gold partitions are rewritten. After
each run, all tables match a full refresh from the files processed so far.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import date, datetime, time, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import timestamp_ntz_literal
from ridelake.jobs import Lake
from ridelake.jobs.gold import MARTS
from ridelake.jobs.incremental import (
    compute_load_counters,
    get_load_number,
    merge_decoded,
)
from ridelake.jobs.silver import Counters
from ridelake.jobs.stages import MissingPartitionError, StagedRun
from ridelake.jobs.star import FACTS, StarSchema
from ridelake.jobs.trips import merge_trip_files
from ridelake.operators.checks import unique_together
from ridelake.operators.frames import create_local_df
from ridelake.plans.core.cleaning import silver_table, get_trips_table
from ridelake.plans.quality.data_tests import MODEL_CHECKS, check_models
from ridelake.plans.quality.monitoring import NIGHTLY_RUN_HOUR
from ridelake.session import run_concurrently
from ridelake.sources import files
from ridelake.sources.bronze import (
    decode_documents,
    decode_lines,
    open_documents,
    get_source_path,
)
from ridelake.sources.feeds import BIKES, FEEDS, Feed
from ridelake.sources.tables import Table
from ridelake.sources.trips import TRIPS_FOLDER
from ridelake.workspace import store_with_metrics

_FILE_EXTENSIONS = {**{feed.name: ".json" for feed in FEEDS}, TRIPS_FOLDER: ".csv"}


@dataclass(frozen=True)
class NightlyFiles:
    """A lake's nightly file ingestion job. ``json_lines`` lists the sources Spark lands; the rest upload documents."""

    lake: Lake
    timetable: DataFrame
    vehicles: DataFrame | None = None
    json_lines: Collection[str] = (BIKES.name,)

    @property
    def spark(self) -> SparkSession:
        return self.timetable.sparkSession

    def run(
        self, day: date, until: str | None = None, landed_before: datetime | None = None
    ) -> None:
        """Run or resume the nightly batch for ``day`` through the bronze, silver, gold and checks stages.

        The file cutoff is the scheduled hour on the next day, or ``landed_before`` (UTC) if given, so a
        late start gives the same result. Other incomplete runs that have claimed files are finished first.
        """
        for partition_name in files.list_child_names(self.spark, self._claims.path):
            run_day = date.fromisoformat(partition_name.removeprefix("load_no="))
            if run_day != day and self.status(run_day) != "done":
                self._night(run_day).run()
        self._night(day, landed_before).run(until)

    def status(self, day: date) -> str:
        return self._night(day).status()

    def summary(self, day: date) -> DataFrame:
        """Return the run status and each output table's current row counts, in total and for ``day``."""
        tables = [
            *(silver_table(self.spark, self.lake.silver, feed) for feed in FEEDS),
            get_trips_table(self.spark, self.lake.silver),
            *(mart.table(self.spark, self.lake.gold) for mart in MARTS),
            *(fact.at(self.spark, self.lake.gold) for fact in FACTS),
        ]

        def summarize_table(table: Table) -> tuple:
            counts = (
                table.read()
                .agg(F.count("*"), F.count_if(F.col(table.partition_by[0]) == day))
                .first()
            )
            return day, table.path.rpartition("/")[2], self.status(day), *counts

        rows = run_concurrently(
            self.spark, *(partial(summarize_table, table) for table in tables)
        )
        return create_local_df(
            self.spark,
            rows,
            "run_day date, model string, status string, row_count long, day_rows long",
        )

    @property
    def _claims(self) -> Table:
        """The manifest of claimed Bronze files, partitioned by the load that claimed them."""
        columns = {**files.LISTING_COLUMNS, "load_no": "int"}
        return Table(
            self.spark,
            f"{self.lake.silver}/claimed_files",
            columns,
            partition_by=("load_no",),
        )

    @property
    def _star(self) -> StarSchema:
        return StarSchema(self.lake.silver, self.lake.gold, self.timetable)

    def _night(self, day: date, landed_before: datetime | None = None) -> StagedRun:
        scheduled_at = datetime.combine(day + timedelta(days=1), time(NIGHTLY_RUN_HOUR))
        stages = {
            "bronze": partial(self._claim_files, day, landed_before or scheduled_at),
            "silver": partial(self._merge, get_load_number(day)),
            "gold": self._refresh_gold,
            "checks": partial(self._test, day),
        }
        return StagedRun(
            files.RunLog(self.spark, f"{self.lake.gold}/_runs/nightly_files/{day}"),
            stages,
        )

    def _claim_files(self, day: date, landed_before: datetime) -> None:
        listing_df = files.list_files(self.spark, self.lake.bronze).filter(
            F.col("landed_at") < timestamp_ntz_literal(landed_before)
        )
        partition_paths = [get_source_path(feed, day) for feed in FEEDS]
        listing_df, file_counts = store_with_metrics(
            listing_df.filter(
                " OR ".join(map(_source_file_predicate, _FILE_EXTENSIONS))
            ),
            "bronze-listing",
            *(
                F.count_if(F.col("file_path").startswith(f"{path}/"))
                for path in partition_paths
            ),
        )
        if missing_paths := [
            path for path, count in zip(partition_paths, file_counts) if not count
        ]:
            raise MissingPartitionError(
                f"Bronze partition absent: {', '.join(missing_paths)}"
            )
        claimed_df = self._claims.read().filter(
            F.col("load_no") != get_load_number(day)
        )
        unclaimed_df = listing_df.join(claimed_df, "file_path", "left_anti")
        self._claims.replace_partitions(
            unclaimed_df.withColumn("load_no", F.lit(get_load_number(day)))
        )

    def _merge(self, load_no: int) -> dict[str, Any]:
        claimed_df = self._claims.read([load_no])
        bronze_dir = self.lake.bronze
        silver_dir = self.lake.silver

        def merge_feed(feed: Feed) -> Counters:
            listing_df = claimed_df.filter(_source_file_predicate(feed.name))
            if feed.name in self.json_lines:
                decoded_df = decode_lines(listing_df, bronze_dir, feed.fields)
            else:
                decoded_df = decode_documents(
                    open_documents(listing_df, bronze_dir), feed.fields
                )
            return compute_load_counters(
                merge_decoded(decoded_df, feed, silver_dir, load_no, self.vehicles),
                feed,
                silver_dir,
                load_no,
            )

        merge_trips = partial(
            merge_trip_files,
            claimed_df.filter(_source_file_predicate(TRIPS_FOLDER)),
            bronze_dir,
            silver_dir,
            load_no,
        )
        counters = run_concurrently(
            self.spark, *(partial(merge_feed, feed) for feed in FEEDS), merge_trips
        )
        return {"counters": list(map(asdict, counters))}

    def _refresh_gold(self) -> None:
        run_concurrently(self.spark, self._star.refresh_marts, self._star.refresh_facts)

    def _test(self, day: date) -> dict[str, Any]:
        views = {
            mart.view: mart.staged(self.spark, self.lake.silver, [day])
            for mart in MARTS
        }
        marts = {
            mart.name: mart.read(self.spark, self.lake.gold, [day]) for mart in MARTS
        }
        checks = {
            **MODEL_CHECKS,
            **{fact.name: [unique_together(*fact.key)] for fact in FACTS},
        }
        return {
            "failed_checks": check_models(
                views | marts | self._star.facts([day]), checks
            ).failed
        }


def _source_file_predicate(source_name: str) -> str:
    """Return a SQL predicate that matches a source's data files in a file listing."""
    return f"startswith(file_path, '{source_name}/') AND endswith(file_path, '{_FILE_EXTENSIONS[source_name]}')"
