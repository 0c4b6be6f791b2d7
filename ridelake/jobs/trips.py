"""Load paid trips from the ticketing database into Silver: extraction, cleaning and late corrections."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelake.jobs.quarantine import quarantine_folder
from ridelake.jobs.silver import Counters, log_counters
from ridelake.operators.checks import Check
from ridelake.operators.dedup import keep_first
from ridelake.operators.frames import cached
from ridelake.plans.core.cleaning import get_trips_table
from ridelake.plans.core.loading import load_clean
from ridelake.plans.quality.data_tests import TRIP_REQUIRED_CHECKS, TRIP_LENGTH_CHECKS
from ridelake.plans.trips.service import LINE_SERVICE_FACT, line_service
from ridelake.session import run_concurrently
from ridelake.sources.feeds import GPS
from ridelake.sources.files import RunLog
from ridelake.sources.schemas import INPUT_TABLES, TRIP_FIELDS, Columns, read_input
from ridelake.sources.tables import PartitionProfile, Table
from ridelake.sources.trips import (
    TRIPS_FOLDER,
    land_days,
    list_csv,
    read_landed_days,
    scan_csv,
)
from ridelake.workspace import materialize_with_metrics, new_output_path


def extract_trips(trips: DataFrame, bronze_dir: str, cutoff: date) -> int:
    """Land the service days after the high watermark, through ``cutoff``, and return the run number.

    The watermark is committed only after all files are written. An interrupted run is safe to retry
    and rewrites the same days.
    """
    log = _extract_log(trips.sparkSession, bronze_dir)
    last_run = log.last()
    run_no, watermark = (
        (last_run["run_no"] + 1, date.fromisoformat(last_run["done_until"]))
        if last_run
        else (1, None)
    )
    if watermark is None or cutoff > watermark:
        eligible = trips.filter(F.col("trip_date") <= cutoff)
        land_days(
            eligible.filter(F.col("trip_date") > watermark) if watermark else eligible,
            bronze_dir,
        )
    log.append(
        run_no=run_no, cutoff=cutoff, done_until=max(cutoff, watermark or cutoff)
    )
    return run_no


def read_extracted_trips(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read the trips of all completed extracts from Bronze, with their ``folder`` and ``run_no``."""
    watermarks = [
        entry["done_until"] for entry in _extract_log(spark, bronze_dir).entries()
    ]
    # Runs cover consecutive date ranges, so a trip belongs to the first run with a watermark on or after its date.
    earlier_runs = F.size(
        F.filter(
            F.lit(watermarks).cast("array<date>"),
            lambda watermark: watermark < F.col("trip_date"),
        )
    )
    return (
        read_landed_days(spark, bronze_dir)
        .withColumn("run_no", earlier_runs + 1)
        .filter(f"run_no <= {len(watermarks)}")
    )


def clean_trip_files(
    spark: SparkSession, bronze_dir: str, silver_dir: str, multiline: bool = False
) -> Counters:
    """Rebuild the Silver trips table from the Bronze CSV files, keeping the first valid record per trip.

    Lines that are malformed or violate the ticketing table's constraints are quarantined. Trips
    that arrive before they depart are kept and flagged.
    """
    observation = Observation()

    def observe_row_count(df: DataFrame) -> DataFrame:
        return df.observe(observation, F.expr("count(*) AS rows"))

    with cached(
        _read_and_validate_lines(list_csv(spark, bronze_dir), bronze_dir, multiline)
    ) as lines:
        counts_by_reason = Counter(dict(lines.groupBy("reason").count().collect()))
        if not counts_by_reason:
            return log_counters(Counters(TRIPS_FOLDER))
        run_concurrently(
            spark,
            partial(
                get_trips_table(spark, silver_dir).overwrite,
                _add_audit_columns(_deduplicate_valid_trips(lines)),
                last_step=observe_row_count,
            ),
            partial(
                _line_quarantine_table(spark, silver_dir).overwrite,
                _get_rejected_lines(lines, load_no=0),
            ),
        )
    return log_counters(_build_counters(counts_by_reason, observation.get["rows"]))


def merge_trip_files(
    listing: DataFrame, bronze_dir: str, silver_dir: str, load_no: int
) -> Counters:
    """Upsert the listed CSV files into the Silver trips table, with the same result as a full rebuild.

    An incoming trip replaces an existing one from a later file, unless that one has since been corrected.
    Only partitions with replaced or new trips are rewritten, and a load is safe to replay.
    """
    spark = listing.sparkSession
    table = get_trips_table(spark, silver_dir)
    existing = table.read().selectExpr(
        "trip_id", "trip_date AS stored_date", "file_path AS stored_path", "change_id"
    )
    with cached(_read_and_validate_lines(listing, bronze_dir)) as lines:
        counts_by_reason = Counter(dict(lines.groupBy("reason").count().collect()))
        candidates = _deduplicate_valid_trips(lines).join(existing, "trip_id", "left")
        upsert_condition = (
            "stored_date IS NULL OR (change_id IS NULL AND file_path <= stored_path)"
        )
        upserts, (written_count,) = materialize_with_metrics(
            candidates.filter(upsert_condition), F.count("*")
        )
        run_concurrently(
            spark,
            partial(
                table.upsert,
                _to_change_records(
                    upserts.filter("file_path IS DISTINCT FROM stored_path")
                ),
                ["trip_id"],
            ),
            partial(
                _line_quarantine_table(spark, silver_dir).replace_partitions,
                _get_rejected_lines(lines, load_no),
            ),
        )
    return log_counters(_build_counters(counts_by_reason, written_count))


def store_trips(trips: DataFrame, silver_dir: str) -> None:
    """Overwrite the Silver trips with a snapshot of the ticketing table, which already enforces the constraints."""
    get_trips_table(trips.sparkSession, silver_dir).overwrite(_add_audit_columns(trips))


def merge_changes(changes: DataFrame, silver_dir: str) -> None:
    """Upsert corrected and late-arriving trips into Silver, rewriting only the affected partitions.

    The change with the highest ``change_id`` replaces a trip's whole row, even across service days. Changes
    that are not newer than the stored one are skipped, so exports can be replayed or merged out of order.
    Changes without an id, a date or a known mode are quarantined.
    """
    spark = changes.sparkSession
    table = get_trips_table(spark, silver_dir)
    validated = changes.withColumn("reason", _first_failed_check(TRIP_REQUIRED_CHECKS))
    existing = table.read().selectExpr(
        "trip_id", "trip_date AS stored_date", "change_id AS stored_change"
    )
    upserts = (
        keep_first(
            validated.filter("reason IS NULL"), ["trip_id"], [F.desc("change_id")]
        )
        .join(existing, "trip_id", "left")
        .filter("stored_change IS NULL OR stored_change < change_id")
        .withColumn("action", F.expr("IF(stored_date IS NULL, 'inserted', 'updated')"))
    )
    quarantine = _get_quarantine_table(
        spark, silver_dir, "trip_changes", INPUT_TABLES["trip_changes"]
    )
    run_concurrently(
        spark,
        partial(table.upsert, _to_change_records(upserts), ["trip_id"]),
        partial(
            quarantine.upsert,
            validated.filter("reason IS NOT NULL").distinct(),
            ["change_id"],
        ),
    )


def store_corrected_trips(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write the trips in ``data_dir`` to Silver, merge their corrections, and return the resulting table."""
    silver_dir = silver_dir or new_output_path(spark, "silver")
    store_trips(read_input(spark, data_dir, "trips"), silver_dir)
    merge_changes(read_input(spark, data_dir, "trip_changes"), silver_dir)
    return get_trips_table(spark, silver_dir).read()


def trips_upsert(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write the trips to Silver, merge their corrections, and return each trip with its merge ``action``."""
    corrected = store_corrected_trips(spark, data_dir, silver_dir)
    return corrected.selectExpr(
        *TRIP_FIELDS, "coalesce(action, 'kept') AS action", "change_id"
    )


def line_service_daily(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write ``kpi_servico_diario``: punctuality, passengers and headway per line, based on the corrected trips.

    Trips are read from the Silver table in ``data_dir`` if it exists. Otherwise a new one is built first.
    """
    silver = get_trips_table(spark, data_dir)
    corrected = (
        silver.read() if silver.exists() else store_corrected_trips(spark, data_dir)
    )
    service = line_service(
        corrected,
        read_input(spark, data_dir, "timetable"),
        load_clean(spark, data_dir, GPS),
    )
    return LINE_SERVICE_FACT.publish(service, gold_dir)


def _read_and_validate_lines(
    listing: DataFrame, bronze_dir: str, multiline: bool = False
) -> DataFrame:
    reason = F.when(F.col("malformed"), "malformed").otherwise(
        _first_failed_check([*TRIP_REQUIRED_CHECKS, *TRIP_LENGTH_CHECKS])
    )
    validated = scan_csv(listing, bronze_dir, multiline).withColumn("reason", reason)
    return validated.withColumn(
        "raw_text", F.expr("CASE WHEN reason IS NOT NULL THEN raw_text END")
    )


def _deduplicate_valid_trips(lines: DataFrame) -> DataFrame:
    return keep_first(
        lines.filter("reason IS NULL"), ["trip_id"], ["file_path", "offset"]
    )


def _get_rejected_lines(lines: DataFrame, load_no: int) -> DataFrame:
    return (
        lines.filter("reason IS NOT NULL")
        .withColumn("load_no", F.lit(load_no))
        .hint("rebalance")
    )


def _line_quarantine_table(spark: SparkSession, silver_dir: str) -> Table:
    columns = {"file_path": "string", "raw_text": "string", "load_no": "int"}
    return replace(
        _get_quarantine_table(spark, silver_dir, TRIPS_FOLDER, columns),
        partition_by=("reason", "load_no"),
    )


def _to_change_records(upserts: DataFrame) -> DataFrame:
    """Convert trips to change records, adding a tombstone in the ``stored_date`` partition if the date changed."""
    is_retired = F.expr(
        "explode(IF(stored_date != trip_date, array(false, true), array(false)))"
    )
    partition_date = F.expr("IF(is_retired, stored_date, trip_date)")
    return _add_audit_columns(
        upserts.withColumn("is_retired", is_retired).withColumn(
            "trip_date", partition_date
        )
    )


def _build_counters(
    counts_by_reason: Counter[str | None], written_count: int
) -> Counters:
    valid_count = counts_by_reason[None]
    malformed_count = counts_by_reason["malformed"]
    null_count = sum(
        count
        for reason, count in counts_by_reason.items()
        if reason and reason.endswith("not_null")
    )
    read_count = counts_by_reason.total() - malformed_count
    return Counters(
        TRIPS_FOLDER,
        ilegiveis=malformed_count,
        lidas=read_count,
        rejeitadas_nulos=null_count,
        rejeitadas_dedup=valid_count - written_count,
        rejeitadas_outras=read_count - valid_count - null_count,
        escritas=written_count,
    )


def _extract_log(spark: SparkSession, bronze_dir: str) -> RunLog:
    return RunLog(spark, f"{bronze_dir}/_runs/{TRIPS_FOLDER}")


def _get_quarantine_table(
    spark: SparkSession, silver_dir: str, source_name: str, columns: Columns
) -> Table:
    return Table(
        spark,
        quarantine_folder(silver_dir, source_name),
        {**columns, "reason": "string"},
        ("reason",),
        layout=PartitionProfile.FEW,
    )


def _first_failed_check(checks: Sequence[Check]) -> Column:
    """Return ``<column>_<name>`` of the first check that a row fails, or null if all pass."""
    return F.coalesce(
        *(
            F.when(F.expr(check.suspect), f"{check.column}_{check.name}")
            for check in checks
        )
    )


def _add_audit_columns(trips: DataFrame) -> DataFrame:
    arrival_before_departure = F.expr("(arrival_ts < departure_ts) IS TRUE")
    return trips.withColumns(
        {
            "arrival_before_departure": arrival_before_departure,
            "_processed_at": F.current_timestamp(),
        }
    )
