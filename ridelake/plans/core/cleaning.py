"""Bronze-to-Silver validation and deduplication rules.

Rules apply in a fixed order, and the first one that a record fails is its rejection reason:

1. ``null_required``: a required field is null or NaN. Such records are excluded from deduplication.
2. ``duplicate``: an earlier record has the same raw key. The first occurrence takes precedence even
   if a later rule rejects it, so a record's outcome never depends on records that arrive after it.
3. ``bad_timestamp``: the string is not a valid ISO 8601 timestamp.
4. Feed-specific rules.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import parse_iso_timestamp, utc_date
from ridelake.operators.dedup import keep_first, keep_first_and_count, flag_duplicates
from ridelake.operators.frames import with_column_once
from ridelake.operators.joins import can_broadcast, join_dimension
from ridelake.sources.feeds import GPS, Feed
from ridelake.sources.schemas import TRIP_FIELDS, read_input
from ridelake.sources.tables import Table

# Source lineage. Records read from tables have a seq; those read from documents have a file path and position.
LINEAGE_COLUMNS = {
    "seq": "bigint",
    "landed_at": "timestamp_ntz",
    "file_path": "string",
    "pos": "int",
}

# Passenger capacities assigned round-robin to the buses in the default registry.
STANDARD_CAPACITIES = (60, 80, 100)


def silver_table(spark: SparkSession, silver_dir: str, feed: Feed) -> Table:
    """Return a feed's Silver table, partitioned by ``data`` (the UTC event date)."""
    columns = {
        **feed.fields,
        "timestamp": "timestamp",
        **({"is_outlier": "boolean"} if feed.outlier else {}),
        **feed.register_columns,
        **LINEAGE_COLUMNS,
        "raw_timestamp": "string",
        "_processed_at": "timestamp",
        "_source": "string",
        "load_no": "int",
        "data": "date",
    }
    return Table(spark, f"{silver_dir}/{feed.silver_table}", columns, is_followed=True)


def rejected_keys_table(spark: SparkSession, silver_dir: str, feed: Feed) -> Table:
    """Return the table of keys whose first occurrence was rejected, which later loads use to drop duplicates."""
    key_columns = {
        silver_name: feed.fields[name]
        for name, silver_name in zip(feed.key, get_silver_key(feed))
    }
    return Table(
        spark,
        f"{silver_dir}/rejected_keys/{feed.name}",
        {**key_columns, **LINEAGE_COLUMNS, "data": "date"},
    )


def get_silver_key(feed: Feed) -> list[str]:
    """Return a feed's key columns as named in Silver, where the unparsed timestamp is ``raw_timestamp``."""
    return ["raw_timestamp" if name == "timestamp" else name for name in feed.key]


def get_trips_table(spark: SparkSession, silver_dir: str) -> Table:
    """Return the Silver trips table, partitioned by service day. Each row records its source file or correction."""
    columns = {
        **TRIP_FIELDS,
        "arrival_before_departure": "boolean",
        "file_path": "string",
        "action": "string",
        "change_id": "bigint",
        "_processed_at": "timestamp",
    }
    return Table(
        spark,
        f"{silver_dir}/viagens_clean",
        columns,
        partition_by=("trip_date",),
        is_followed=True,
    )


def get_arrival_order_columns(records: DataFrame) -> list[str]:
    """Return the columns that sort records in arrival order."""
    return ["seq"] if "seq" in records.columns else ["file_path", "pos"]


def is_complete(feed: Feed) -> Column:
    """Return a predicate that is true when no required field is null or NaN. Empty strings count as present."""
    not_null_checks = [f"`{name}` IS NOT NULL" for name in feed.required]
    not_nan_checks = [
        f"NOT isnan(`{name}`)"
        for name in feed.required
        if feed.fields[name] == "double"
    ]
    return F.expr(" AND ".join(not_null_checks + not_nan_checks))


def validate(records: DataFrame, feed: Feed) -> DataFrame:
    """Apply the row-level rules to complete records and add the Silver columns.

    ``timestamp`` is parsed and the original string is kept in ``raw_timestamp``. ``reason`` is null for
    valid records.
    """
    return _with_silver_columns(_with_rejection_reason(records, feed), feed)


def deduplicate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the first complete record for each key with its validation result, even if it is invalid.

    Validation runs before the shuffle so that columns used only by the rules are not shuffled.
    """
    validated = _with_rejection_reason(records.filter(is_complete(feed)), feed)
    raw_key_columns = ["raw_timestamp"] if "timestamp" in feed.key else []
    return _with_silver_columns(
        keep_first(
            validated, feed.key, get_arrival_order_columns(records), raw_key_columns
        ),
        feed,
    )


def clean(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the records that pass every rule."""
    return deduplicate_records(records, feed).filter("reason IS NULL").drop("reason")


def clean_day(records: DataFrame, feed: Feed, day: date) -> DataFrame:
    """Return the output of :func:`clean` for one UTC date."""
    return clean(filter_candidates_for_day(records, feed, day), feed).filter(
        f"data = DATE '{day}'"
    )


def filter_candidates_for_day(records: DataFrame, feed: Feed, day: date) -> DataFrame:
    """Narrow the scan while keeping every occurrence of any key that may have a record on the given UTC date."""
    # UTC offsets are under a day and ISO strings sort by date. This range filter enables file pruning.
    candidates = records.filter(
        f"timestamp >= '{day - timedelta(days=1)}' AND timestamp < '{day + timedelta(days=2)}'"
    )
    if "timestamp" not in feed.key:
        # A key's first occurrence can have any date, but keys that increase over time still narrow the scan.
        # The range must be contiguous: the day's records with unparseable timestamps can only be found by key range.
        min_key, max_key = candidates.agg(
            F.min(feed.key[0]), F.max(feed.key[0])
        ).first()
        candidates = records.filter(F.col(feed.key[0]).between(min_key, max_key))
    return candidates


def tally(records: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate like :func:`deduplicate_records`, counting each input record in exactly one row's ``copies``."""
    flagged = records.withColumn("_complete", is_complete(feed))
    deduplicated = keep_first_and_count(
        flagged, [*feed.key, "_complete"], get_arrival_order_columns(records)
    )
    reason = F.expr("CASE WHEN _complete THEN reason ELSE 'null_required' END")
    return validate(deduplicated, feed).withColumn("reason", reason).drop("_complete")


def counters(feed: Feed) -> list[Column]:
    """Return aggregates over :func:`tally` counting records read, rejected (by category), flagged and written."""
    is_incomplete = "reason <=> 'null_required'"
    return [
        F.expr("coalesce(sum(copies), 0) AS lidas"),
        F.expr(f"coalesce(sum(IF({is_incomplete}, copies, 0)), 0) AS rejeitadas_nulos"),
        F.expr(
            f"coalesce(sum(IF({is_incomplete}, 0, copies - 1)), 0) AS rejeitadas_dedup"
        ),
        F.expr("count_if(reason != 'null_required') AS rejeitadas_outras"),
        F.expr(
            f"count_if(({feed.outlier or 'false'}) AND NOT {is_incomplete}) AS outliers"
        ),
        F.expr("count_if(reason IS NULL) AS escritas"),
    ]


def classify_records(
    records: DataFrame, feed: Feed, key_metadata: DataFrame | None = None
) -> DataFrame:
    """Validate every record, adding ``reason``, ``is_first`` and ``repeat_of`` (the original record's position).

    Rows are ordered by the last key column, which clusters them by day if that column increases with time.
    The first occurrence of each key also gets the matching columns from ``key_metadata``.
    """
    flagged = flag_duplicates(
        records,
        feed.key[::-1],
        get_arrival_order_columns(records),
        is_complete(feed),
        key_metadata,
    )
    validated = validate(flagged.withColumn("_incomplete", ~is_complete(feed)), feed)
    reason = "CASE WHEN _incomplete THEN 'null_required' WHEN repeat_of IS NOT NULL THEN 'duplicate' ELSE reason END"
    return validated.withColumn("reason", F.expr(reason)).drop("_incomplete")


def build_validation_counters(feed: Feed) -> dict[str, Column]:
    """Return the :func:`counters` metrics by name, as aggregates over :func:`classify_records`."""
    conditions = {
        "lidas": "true",
        "rejeitadas_nulos": "reason = 'null_required'",
        "rejeitadas_dedup": "NOT is_first AND reason IS DISTINCT FROM 'null_required'",
        "rejeitadas_outras": "is_first AND reason IS NOT NULL",
        "outliers": f"is_first AND ({feed.outlier or 'false'})",
        "escritas": "is_first AND reason IS NULL",
    }
    return {
        name: F.count_if(F.expr(condition)) for name, condition in conditions.items()
    }


def enrich_with_registry(
    df: DataFrame, feed: Feed, vehicles: DataFrame | None
) -> DataFrame:
    """Left join the feed's fleet registry columns. Rows for unknown vehicles are kept with nulls."""
    if not feed.register_columns:
        return df
    registry = build_default_registry(df.sparkSession) if vehicles is None else vehicles
    return join_dimension(
        df,
        registry.select("vehicle_id", *feed.register_columns),
        ["vehicle_id"],
        salt_by=["timestamp"],
    )


def registry_needs_shuffle(feed: Feed, vehicles: DataFrame | None) -> bool:
    """Return whether :func:`enrich_with_registry` may shuffle because the registry is too large to broadcast."""
    return (
        bool(feed.register_columns)
        and vehicles is not None
        and not can_broadcast(vehicles)
    )


def build_default_registry(
    spark: SparkSession, num_buses: int = 850, num_lines: int = 120
) -> DataFrame:
    """Build a fallback registry of numbered buses, with capacities and lines assigned round-robin."""
    return spark.range(0, num_buses, 1, 1).selectExpr(
        "format_string('BUS-%04d', id + 1) AS vehicle_id",
        "'onibus' AS tipo",
        f"bigint(array{STANDARD_CAPACITIES}[int(id % {len(STANDARD_CAPACITIES)})]) AS capacidade",
        f"format_string('L%03d', id % {num_lines} + 1) AS linha_principal",
    )


def clean_gps_strictly(
    records: DataFrame, vehicles: DataFrame, routes: DataFrame
) -> DataFrame:
    """Clean GPS records strictly: drop negative speeds, deduplicate on the parsed timestamp and add the line name.

    Deduplication runs after validation here, so a valid duplicate is kept if the first occurrence is invalid.
    """
    valid = validate(
        records.filter(is_complete(GPS)).filter("speed_kmh >= 0"), GPS
    ).filter("reason IS NULL")
    readings = enrich_with_registry(
        keep_first(valid, GPS.key, get_arrival_order_columns(records)), GPS, vehicles
    ).drop("reason")
    return join_dimension(
        readings,
        routes.select("line_id", "line_name"),
        ["line_id"],
        salt_by=["timestamp"],
    )


def silver_gps_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strictly cleaned bus positions: no negative speeds, one per bus and timestamp, with the line name."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("gps_readings", "vehicles", "routes")
    )
    return clean_gps_strictly(*tables).select(
        "vehicle_id",
        "timestamp",
        "seq",
        "line_id",
        "line_name",
        "lat",
        "lon",
        "speed_kmh",
        "is_outlier",
        "capacidade",
    )


def _with_rejection_reason(records: DataFrame, feed: Feed) -> DataFrame:
    rules = {"bad_timestamp": "timestamp IS NOT NULL", **feed.rules}
    branches = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in rules.items()
    )
    renamed = records.withColumnRenamed("timestamp", "raw_timestamp")
    parsed = with_column_once(
        renamed, "timestamp", parse_iso_timestamp("raw_timestamp")
    )
    return parsed.withColumn("reason", F.expr(f"CASE {branches} END"))


def _with_silver_columns(validated: DataFrame, feed: Feed) -> DataFrame:
    outlier_flag = {"is_outlier": F.expr(feed.outlier)} if feed.outlier else {}
    return validated.withColumns(
        {
            "_source": F.lit(f"bronze/{feed.name}"),
            "data": utc_date("timestamp"),
            **outlier_flag,
        }
    )
