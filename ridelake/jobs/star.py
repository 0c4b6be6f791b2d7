"""Build the Gold star schema from Silver: five daily facts, two marts, three dimensions and the monthly report.

Daily tables are refreshed incrementally from the journals of their Silver sources. Each table keeps a
bookmark of its journal offsets, so a refresh rewrites only the days changed since then, by any job. The
bookmark advances only after the write, so an interrupted refresh is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numeric import sum_or_zero
from ridelake.functions.time import utc_date
from ridelake.jobs.gold import DEMAND, KPIS, MARTS, register_model_views
from ridelake.operators.checks import unique_together
from ridelake.operators.frames import union_all
from ridelake.operators.joins import join_dimension
from ridelake.plans.bikes.usage import (
    BIKE_TRIPS_FACT,
    reconstruct_trips,
    with_start_day,
)
from ridelake.plans.core import staging
from ridelake.plans.core.cleaning import silver_table, get_trips_table
from ridelake.plans.fleet.places import POSITIONS_FACT, hourly_positions
from ridelake.plans.fleet.register import VEHICLE_DIMENSION, with_service_status
from ridelake.plans.network.dimensions import (
    CALENDAR_DIMENSION,
    STOP_DIMENSION,
    build_calendar_dimension,
    build_stop_dimension,
)
from ridelake.plans.quality.data_tests import CheckReport, check_models
from ridelake.plans.trips import facts
from ridelake.plans.trips.punctuality import (
    PUNCTUALITY_FACT,
    compute_daily_punctuality,
    compute_trip_delays,
)
from ridelake.session import run_concurrently
from ridelake.sources.feeds import BIKES, GPS, TAPS, Feed
from ridelake.sources.files import RunLog
from ridelake.sources.tables import DailyTableSpec, Table, publish
from ridelake.workspace import store_with_metrics

FACTS = (
    facts.TRIPS_FACT,
    facts.REVENUE_FACT,
    PUNCTUALITY_FACT,
    BIKE_TRIPS_FACT,
    POSITIONS_FACT,
)

# Partition dates as strings, or None for all partitions.
Days = list[str] | None

_DIMENSION_KEY_COLUMNS = {
    VEHICLE_DIMENSION: "vehicle_id",
    STOP_DIMENSION: "stop_id",
    CALENDAR_DIMENSION: "data",
}

# Per fact table, the measure whose daily total is reconciled against the sources.
_MEASURES = {
    facts.TRIPS_FACT.name: "passageiros",
    facts.REVENUE_FACT.name: "receita",
    PUNCTUALITY_FACT.name: "total_viagens * otp_pct / 100",
    BIKE_TRIPS_FACT.name: "duration_min",
    POSITIONS_FACT.name: "leituras",
}


@dataclass(frozen=True)
class StarSchema:
    """Builds and refreshes the Gold tables from Silver, measuring punctuality against ``timetable``."""

    silver_dir: str
    gold_dir: str
    timetable: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.timetable.sparkSession

    def build(self, vehicles: DataFrame, stops: DataFrame, as_of: date) -> CheckReport:
        """Rebuild all eleven tables, register the staging views, and check key uniqueness.

        Each table is swapped in only once fully written, so a failed build leaves all tables readable.
        """
        trips = get_trips_table(self.spark, self.silver_dir).read()
        taps = self._silver(TAPS).read()
        bikes = self._silver(BIKES).read()
        dimensions = {
            VEHICLE_DIMENSION: with_service_status(vehicles, trips, as_of),
            STOP_DIMENSION: build_stop_dimension(stops, trips, taps, bikes),
            CALENDAR_DIMENSION: build_calendar_dimension(trips),
        }

        def build_marts_and_report() -> None:
            self.refresh_marts(in_full=True)
            report = facts.aggregate_monthly_service(
                KPIS.read(self.spark, self.gold_dir), trips
            )
            publish(report, facts.MONTHLY_REPORT, self.gold_dir)

        publish_tasks = (
            partial(publish, df, name, self.gold_dir) for name, df in dimensions.items()
        )
        run_concurrently(
            self.spark,
            partial(self.refresh_facts, in_full=True),
            build_marts_and_report,
            *publish_tasks,
        )
        register_model_views(self.spark, self.silver_dir, self.gold_dir)
        staging.register_temp_view(staging.stage_trips(trips), staging.TRIPS_VIEW)
        staging.register_temp_view(staging.stage_bikes(bikes), staging.BIKES_VIEW)

        keys = {fact.name: fact.key for fact in FACTS} | {
            name: [key] for name, key in _DIMENSION_KEY_COLUMNS.items()
        }
        tables = self.facts() | {
            name: self._whole(name) for name in _DIMENSION_KEY_COLUMNS
        }
        return check_models(
            tables, {name: [unique_together(*key)] for name, key in keys.items()}
        )

    def refresh_facts(self, in_full: bool = False) -> None:
        """Refresh the five daily facts from Silver, rewriting only affected partitions unless ``in_full`` is set."""
        trips, gps, taps, bikes = get_trips_table(self.spark, self.silver_dir), *map(
            self._silver, (GPS, TAPS, BIKES)
        )
        daily_models = [
            (facts.TRIPS_FACT, [trips], facts.daily_trips),
            (
                facts.REVENUE_FACT,
                [taps, trips],
                lambda taps_df, trips_df: facts.aggregate_daily_revenue(
                    staging.stage_taps(taps_df), trips_df
                ),
            ),
            (
                PUNCTUALITY_FACT,
                [trips],
                lambda df: compute_daily_punctuality(
                    compute_trip_delays(df, self.timetable)
                ),
            ),
            (POSITIONS_FACT, [gps], hourly_positions),
        ]
        updates = [
            (fact.name, tables, partial(self._rebuild, fact, tables, model))
            for fact, tables, model in daily_models
        ]
        updates.append((BIKE_TRIPS_FACT.name, [bikes], self._rebuild_bike_trips))
        run_concurrently(
            self.spark,
            *(partial(self._catch_up, *update, in_full) for update in updates),
        )

    def refresh_marts(self, in_full: bool = False) -> None:
        """Refresh the two main marts from Silver, incrementally unless ``in_full`` is set."""
        rebuild_args = self.spark, self.silver_dir, self.gold_dir
        updates = [
            (mart.name, [self._silver(mart.feed)], partial(mart.rebuild, *rebuild_args))
            for mart in MARTS
        ]
        run_concurrently(
            self.spark,
            *(partial(self._catch_up, *update, in_full) for update in updates),
        )

    def facts(self, days: Sequence[object] | None = None) -> dict[str, DataFrame]:
        """Return the fact tables keyed by name, optionally filtered to ``days``."""
        return {
            fact.name: fact.at(self.spark, self.gold_dir).read(days) for fact in FACTS
        }

    def fact_totals(self) -> DataFrame:
        """Return the ``row_count`` and the ``total`` of the main measure per fact table and day."""
        fact_dfs = self.facts()
        return _compute_daily_totals(
            [
                (fact.name, fact_dfs[fact.name], fact.day, _MEASURES[fact.name])
                for fact in FACTS
            ]
        )

    def totals(self) -> DataFrame:
        """Extend :meth:`fact_totals` to all eleven tables. Dimensions have no date or measure."""
        other_tables = [
            (
                KPIS.name,
                KPIS.table(self.spark, self.gold_dir).read(),
                "dia",
                "total_leituras",
            ),
            (
                DEMAND.name,
                DEMAND.table(self.spark, self.gold_dir).read(),
                "dia",
                "total_validacoes",
            ),
            (facts.MONTHLY_REPORT, self._whole(facts.MONTHLY_REPORT), "mes", "receita"),
            *(
                (name, self._whole(name), "NULL", "NULL")
                for name in _DIMENSION_KEY_COLUMNS
            ),
        ]
        return self.fact_totals().union(_compute_daily_totals(other_tables))

    def _silver(self, feed: Feed) -> Table:
        return silver_table(self.spark, self.silver_dir, feed)

    def _whole(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.gold_dir}/{name}")

    def _catch_up(
        self,
        name: str,
        sources: Sequence[Table],
        rebuild: Callable[[Days], None],
        in_full: bool,
    ) -> None:
        """Rebuild the partitions changed in the sources since the table's bookmark, or all if it has no bookmark."""
        end_offsets, new_entries = self._journal_entries(name, sources)
        changed_partitions = [entry["partitions"] for entry in new_entries]
        is_new = not self._bookmarks(name).size()
        if in_full or is_new or None in changed_partitions:
            rebuild(None)
        elif any(changed_partitions):
            rebuild(sorted(set().union(*changed_partitions)))
        if changed_partitions or is_new:
            self._bookmarks(name).append(entries_read=end_offsets)

    def _bookmarks(self, name: str) -> RunLog:
        return RunLog(self.spark, f"{self.gold_dir}/_bookmarks/{name}")

    def _journal_entries(
        self, name: str, sources: Sequence[Table]
    ) -> tuple[list[int], list[dict]]:
        """Return the end offset of each source journal and all entries after the table's bookmark."""
        bookmark = self._bookmarks(name).last()
        offsets = bookmark["entries_read"] if bookmark else [0] * len(sources)
        new_entries = [
            source.journal.entries(offset) for source, offset in zip(sources, offsets)
        ]
        return [
            offset + len(entries) for offset, entries in zip(offsets, new_entries)
        ], list(chain(*new_entries))

    def _rebuild(
        self,
        fact: DailyTableSpec,
        sources: Sequence[Table],
        model: Callable[..., DataFrame],
        days: Days,
    ) -> None:
        """Rebuild partitions of a fact table in which each day depends only on the same day of its sources."""
        table = fact.at(self.spark, self.gold_dir)
        df = model(*(source.read(days) for source in sources))
        if days is None:
            table.overwrite(df)
        else:
            table.replace_partitions(df, days)

    def _rebuild_bike_trips(self, days: Days) -> None:
        """Recompute the affected bike trips and upsert the differences.

        Replacing partitions is not enough, because a reading can close, split or extend a trip from another day.
        For each bike with readings on ``days``, trips are recomputed from the earliest such reading, or from the
        start of the stored trip in progress at that time. A Silver rewrite may also have deleted readings, so in
        that case all trips that had not ended before these days are recomputed too.
        """
        readings = self._silver(BIKES)
        table = BIKE_TRIPS_FACT.at(self.spark, self.gold_dir)
        if days is None:
            table.overwrite(with_start_day(reconstruct_trips(readings.read())))
            return
        reading_key = "struct(data, timestamp, seq)"
        trip_start_key = "struct(data, start_ts AS timestamp, start_seq AS seq)"
        first_readings = (
            readings.read(days)
            .groupBy("bike_id")
            .agg(F.expr(f"min({reading_key}) AS since"))
        )
        affected_trips = join_dimension(
            table.read(), first_readings, ["bike_id"], ["start_seq"], "inner"
        ).filter("end_ts IS NULL OR end_ts >= since.timestamp")
        if any(
            entry["rewrites"]
            for entry in self._journal_entries(BIKE_TRIPS_FACT.name, [readings])[1]
        ):
            affected_trips = table.read().filter(
                F.col("end_ts").isNull() | (utc_date("end_ts") >= min(days))
            )
        starts = first_readings.union(
            affected_trips.selectExpr("bike_id", trip_start_key)
        ).groupBy("bike_id")
        cutoffs, (first_day,) = store_with_metrics(
            starts.agg(F.min("since").alias("since")), "bikes", F.min("since.data")
        )

        def filter_since_cutoff(
            df: DataFrame, sort_key: str, salt_col: str
        ) -> DataFrame:
            recent = df.filter(F.col("data") >= F.lit(first_day))
            return join_dimension(
                recent, cutoffs, ["bike_id"], [salt_col], "inner"
            ).filter(f"{sort_key} >= since")

        existing = filter_since_cutoff(
            table.read(), trip_start_key, "start_seq"
        ).selectExpr(*table.columns, "true AS is_retired")
        rebuilt = with_start_day(
            reconstruct_trips(filter_since_cutoff(readings.read(), reading_key, "seq"))
        )
        grouped = existing.union(rebuilt.selectExpr(*table.columns, "false")).groupBy(
            *table.columns
        )
        changes = grouped.agg(
            F.expr("count(*) AS sides"), F.expr("bool_or(is_retired) AS is_retired")
        ).filter("sides = 1")
        table.upsert(changes, list(BIKE_TRIPS_FACT.key))


def _compute_daily_totals(
    tables: Sequence[tuple[str, DataFrame, str, str]],
) -> DataFrame:
    measures = union_all(
        df.selectExpr(
            f"'{name}' AS model",
            f"date({day}) AS data",
            f"double({measure}) AS measure",
        )
        for name, df, day, measure in tables
    )
    return measures.groupBy("model", "data").agg(
        F.expr("count(*) AS row_count"), sum_or_zero("measure").alias("total")
    )
