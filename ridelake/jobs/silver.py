"""Bronze to Silver: full and single-day rebuilds of a feed's table, with counters that account for every record."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelake.jobs.quarantine import (
    quarantine_table,
    get_rejected_records,
    set_aside,
    unreadable,
)
from ridelake.operators.frames import cached, create_local_df, union_all
from ridelake.plans.core.cleaning import (
    get_arrival_order_columns,
    filter_candidates_for_day,
    counters,
    deduplicate_records,
    registry_needs_shuffle,
    rejected_keys_table,
    silver_table,
    get_silver_key,
    tally,
    build_validation_counters,
    classify_records,
    enrich_with_registry,
)
from ridelake.session import run_concurrently
from ridelake.sources import files
from ridelake.sources.bronze import read_lines, drop_corrupt_records, scan_documents
from ridelake.sources.feeds import BIKES, GPS, TAPS, Feed
from ridelake.sources.schemas import read_input
from ridelake.sources.tables import with_task_id
from ridelake.workspace import materialize_with_metrics, new_output_path

logger = logging.getLogger(__name__)

# A run meets its target when more than this percentage of the records read reach Silver.
QUALITY_TARGET_PCT = 99


@dataclass(frozen=True)
class Counters:
    """Record counts for one source. Records read equal records written plus the three rejection counts."""

    fonte: str
    ilegiveis: int = 0
    """Files and records that could not be decoded. These are not counted as read."""
    lidas: int = 0
    rejeitadas_nulos: int = 0
    rejeitadas_dedup: int = 0
    rejeitadas_outras: int = 0
    outliers: int = 0
    """Deduplicated records flagged as outliers, including any that a later rule rejected."""
    escritas: int = 0


@dataclass(frozen=True)
class CleaningReport:
    """Per-source counters for one cleaning run."""

    sources: Sequence[Counters]

    @property
    def quality_pct(self) -> float:
        read_count = sum(source.lidas for source in self.sources)
        return (
            100 * sum(source.escritas for source in self.sources) / read_count
            if read_count
            else 0.0
        )

    @property
    def meets_target(self) -> bool:
        return self.quality_pct > QUALITY_TARGET_PCT

    def to_frame(self, spark: SparkSession) -> DataFrame:
        counters_ddl = ", ".join(
            f"{field.name} bigint" for field in fields(Counters)[1:]
        )
        rows = [
            (*astuple(source), self.quality_pct, self.meets_target)
            for source in self.sources
        ]
        return create_local_df(
            spark,
            rows,
            f"fonte string, {counters_ddl}, taxa_qualidade double, meta_atingida boolean",
        )


def enrich_for_silver(
    cleaned_df: DataFrame, feed: Feed, vehicles: DataFrame | None
) -> DataFrame:
    """Add the vehicle registry columns and a single processing timestamp for the whole write.

    Models break ties by ``seq``. Records from documents have none, so they get a deterministic negative
    value that preserves their order within the file.
    """
    if "seq" not in cleaned_df.columns:
        cleaned_df = cleaned_df.withColumn(
            "seq",
            F.expr(f"pos - shiftrightunsigned(xxhash64(file_path), 2) - {1 << 31}"),
        )
    return enrich_with_registry(cleaned_df, feed, vehicles).withColumn(
        "_processed_at", F.current_timestamp()
    )


def write_silver(
    records: DataFrame, feed: Feed, silver_dir: str, vehicles: DataFrame | None = None
) -> Counters:
    """Rebuild a feed's Silver and rejected-keys tables from all its records. Empty input leaves both unchanged.

    The counters need no extra pass over the data. They are observed in the write tasks, where Spark
    counts each partition once even if it is recomputed.
    """
    spark = records.sparkSession
    observation = Observation()

    def observe_and_drop_incomplete(df: DataFrame) -> DataFrame:
        return df.observe(observation, *counters(feed)).filter(
            "reason IS DISTINCT FROM 'null_required'"
        )

    silver_table(spark, silver_dir, feed).overwrite(
        enrich_for_silver(tally(records, feed), feed, vehicles),
        last_step=observe_and_drop_incomplete,
        divert=(
            F.col("reason").isNotNull(),
            rejected_keys_table(spark, silver_dir, feed),
        ),
        only_if=lambda: observation.get["lidas"] > 0,
    )
    return log_counters(Counters(feed.name, **observation.get))


def write_silver_and_quarantine(
    records: DataFrame,
    feed: Feed,
    silver_dir: str,
    vehicles: DataFrame | None = None,
    damaged: Sequence[DataFrame] = (),
) -> Counters:
    """Rebuild Silver like :func:`write_silver`, and rebuild the quarantine from rejected and ``damaged`` records.

    Records are classified once, and both outputs are written from the materialized result.
    """
    spark = records.sparkSession
    counter_exprs = build_validation_counters(feed)
    silver = silver_table(spark, silver_dir, feed)
    classified_df, (is_clustered, *counts) = materialize_with_metrics(
        with_task_id(classify_records(records, feed)),
        silver.lie_gathered(),
        *counter_exprs.values(),
    )
    source_counters = Counters(feed.name, **dict(zip(counter_exprs, counts)))
    overwrite_silver = partial(
        silver.taking(
            is_clustered and not registry_needs_shuffle(feed, vehicles)
        ).overwrite,
        enrich_for_silver(classified_df.filter("is_first"), feed, vehicles),
        divert=(
            F.col("reason").isNotNull(),
            rejected_keys_table(spark, silver_dir, feed),
        ),
        only_if=lambda: source_counters.lidas > 0,
    )
    quarantine_df = union_all([*damaged, get_rejected_records(classified_df)])
    _, corrupt_count = run_concurrently(
        spark, overwrite_silver, partial(set_aside, quarantine_df, feed, silver_dir)
    )
    return log_counters(replace(source_counters, ilegiveis=corrupt_count))


def write_silver_day(
    records: DataFrame,
    feed: Feed,
    day: date,
    silver_dir: str,
    vehicles: DataFrame | None = None,
) -> None:
    """Rebuild one UTC date partition of a Silver table from all of Bronze, including late-arriving records."""
    spark = records.sparkSession
    rejected_keys = rejected_keys_table(spark, silver_dir, feed)
    join_keys = [*get_silver_key(feed), *get_arrival_order_columns(records)]
    day_filter = f"data = DATE '{day}' OR data IS NULL"
    with cached(
        deduplicate_records(filter_candidates_for_day(records, feed, day), feed).filter(
            day_filter
        )
    ) as deduped_df:
        rejected_df = deduped_df.filter("reason IS NOT NULL")
        rejected_keys.append(
            rejected_df.join(
                rejected_keys.read().filter(day_filter), join_keys, "left_anti"
            )
        )
        valid_df = enrich_for_silver(
            deduped_df.filter("reason IS NULL"), feed, vehicles
        )
        silver_table(spark, silver_dir, feed).replace_partitions(valid_df, [day])


def log_counters(source_counters: Counters) -> Counters:
    if not source_counters.lidas:
        logger.warning(
            "Source %s has no readable records; nothing is written for it",
            source_counters.fonte,
        )
    logger.info("Cleaned %s", source_counters)
    return source_counters


def clean_bronze(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    vehicles: DataFrame | None = None,
    feeds: Sequence[Feed] = (GPS, TAPS),
    json_lines: bool = False,
    keep_rejects: bool = False,
    strict: bool = False,
) -> CleaningReport:
    """Build Silver tables from a Bronze folder.

    By default, files are read as uploaded documents and corrupt data is quarantined. ``json_lines`` reads
    the landing jobs' output instead. ``keep_rejects`` also quarantines records rejected by the rules.
    With ``strict``, a source with any corrupt documents or records in them fails before its table is
    modified. Without ``vehicles``, the built-in registry is used.
    """
    clean_files = (
        _clean_lines if json_lines else partial(_clean_documents, strict=strict)
    )

    def clean_source(feed: Feed) -> Counters:
        if not files.exists(spark, f"{bronze_dir}/{feed.name}"):
            return log_counters(Counters(feed.name))
        return clean_files(spark, bronze_dir, silver_dir, feed, vehicles, keep_rejects)

    report = CleaningReport(
        run_concurrently(spark, *(partial(clean_source, feed) for feed in feeds))
    )
    level = logging.INFO if report.meets_target else logging.WARNING
    logger.log(
        level,
        "Quality rate %.2f%% against a target of over %d%%",
        report.quality_pct,
        QUALITY_TARGET_PCT,
    )
    return report


def store_silver(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    silver_dir: str | None = None,
) -> str:
    """Build Silver tables from the raw tables in ``data_dir`` and return the output directory."""
    silver_dir = silver_dir or new_output_path(spark, "silver")
    vehicles = (
        read_input(spark, data_dir, "vehicles")
        if any(feed.register_columns for feed in feeds)
        else None
    )
    inputs = [(read_input(spark, data_dir, feed.input_table), feed) for feed in feeds]
    run_concurrently(
        spark,
        *(
            partial(write_silver, records, feed, silver_dir, vehicles)
            for records, feed in inputs
        ),
    )
    return silver_dir


def silver_gps(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write ``gps_onibus_clean``: bus positions cleaned, deduplicated, flagged and enriched."""
    return _build_and_read(spark, data_dir, GPS, silver_dir)


def silver_taps(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write ``catracas_clean``: turnstile taps cleaned and deduplicated."""
    return _build_and_read(spark, data_dir, TAPS, silver_dir)


def silver_bikes(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write ``bikes_status_clean``: shared-bike telemetry cleaned and deduplicated."""
    return _build_and_read(spark, data_dir, BIKES, silver_dir)


def quarantine_rejects(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Route every reading and tap to Silver or quarantine, and return the quarantined records with their reasons."""
    silver_dir, feeds = silver_dir or new_output_path(spark, "silver"), (GPS, TAPS)
    vehicles = read_input(spark, data_dir, "vehicles")
    write_feed = partial(
        write_silver_and_quarantine, silver_dir=silver_dir, vehicles=vehicles
    )
    run_concurrently(
        spark,
        *(
            partial(write_feed, read_input(spark, data_dir, feed.input_table), feed)
            for feed in feeds
        ),
    )
    return union_all(
        quarantine_table(spark, silver_dir, feed)
        .read()
        .selectExpr(
            f"'{feed.name}' AS source",
            "seq",
            "reason",
            "first_seq",
            "timestamp AS raw_timestamp",
        )
        for feed in feeds
    )


def _build_and_read(
    spark: SparkSession, data_dir: str, feed: Feed, silver_dir: str | None
) -> DataFrame:
    silver_df = silver_table(
        spark, store_silver(spark, data_dir, [feed], silver_dir), feed
    ).read()
    outlier_columns = ["is_outlier"] if feed.outlier else []
    return silver_df.select(
        "seq", *feed.fields, *outlier_columns, *feed.register_columns, "_source", "data"
    )


def _clean_documents(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    feed: Feed,
    vehicles: DataFrame | None,
    keep_rejects: bool,
    strict: bool,
) -> Counters:
    with cached(scan_documents(spark, bronze_dir, feed)) as decoded_df:
        if strict and (corrupt_count := unreadable(decoded_df).count()):
            raise ValueError(
                f"Source {feed.name} has {corrupt_count} unreadable files or records."
            )
        records = drop_corrupt_records(decoded_df)
        if keep_rejects:
            return write_silver_and_quarantine(
                records, feed, silver_dir, vehicles, [unreadable(decoded_df)]
            )
        source_counters, corrupt_count = run_concurrently(
            spark,
            partial(write_silver, records, feed, silver_dir, vehicles),
            partial(set_aside, unreadable(decoded_df), feed, silver_dir),
        )
        return replace(source_counters, ilegiveis=corrupt_count)


def _clean_lines(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    feed: Feed,
    vehicles: DataFrame | None,
    keep_rejects: bool,
) -> Counters:
    records = read_lines(spark, bronze_dir, feed).select(
        "seq", "landed_at", *feed.fields
    )
    if keep_rejects:
        return write_silver_and_quarantine(records, feed, silver_dir, vehicles)
    return write_silver(records, feed, silver_dir, vehicles)
