"""Feed monitoring: rejection rates, missing partitions, ingestion lag and event ID collisions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numeric import percent
from ridelake.functions.time import SECOND_MICROS, ntz_to_utc, micros_between
from ridelake.operators.frames import union_all
from ridelake.operators.joins import join_dimension
from ridelake.operators.quantiles import compute_exact_median
from ridelake.plans.core.cleaning import clean, counters, is_complete, tally
from ridelake.plans.core.loading import load_clean
from ridelake.sources.bronze import build_partition_path, build_partition_values
from ridelake.sources.feeds import FEEDS, GPS, SOURCES, TAPS, Feed, Source
from ridelake.sources.schemas import read_input
from ridelake.workspace import materialize

REJECTION_ALERT_PCT = 5

# Hour at which the nightly batch cleans the previous day's events.
NIGHTLY_RUN_HOUR = 3

# An event date more than this many days from the landing date indicates a faulty device clock.
MAX_CLOCK_SKEW_DAYS = 365


def compute_rejection_rates(
    records: DataFrame, feed: Feed, alert_pct: float = REJECTION_ALERT_PCT
) -> DataFrame:
    """Compute the percentage of a feed's records dropped before Silver per landing day, including duplicates."""
    landing_day_expr = "CAST(landed_at AS date) AS landing_day"
    landed = records.selectExpr(landing_day_expr, "false AS written")
    written = clean(records, feed).selectExpr(landing_day_expr, "true AS written")
    return (
        landed.union(written)
        .groupBy(F.lit(feed.name).alias("fonte"), "landing_day")
        .agg(
            F.expr("count_if(NOT written) AS lidas"),
            F.expr("count_if(written) AS escritas"),
        )
        .withColumn("rejeitadas", F.expr("lidas - escritas"))
        .withColumn("taxa_rejeicao", percent("rejeitadas", "lidas"))
        .withColumn("alerta", F.col("taxa_rejeicao") > alert_pct)
    )


def count_faults_by_vehicle(records: DataFrame) -> DataFrame:
    """Count records, rejections by reason and accepted but suspect records per raw vehicle ID."""
    accepted_prefix = "reason IS NULL AND"
    return (
        tally(records, GPS)
        .groupBy("vehicle_id")
        .agg(
            *counters(GPS),
            F.expr(f"count_if({accepted_prefix} lat = 0 AND lon = 0) AS no_fix"),
            F.expr(
                f"count_if({accepted_prefix} occupancy_pct NOT BETWEEN 0 AND 100) AS bad_occupancy"
            ),
            F.expr(
                f"count_if({accepted_prefix} abs(datediff(date(landed_at), data)) > {MAX_CLOCK_SKEW_DAYS}) AS wrong_clock"
            ),
        )
    )


def find_missing_partitions(
    records: DataFrame, source: Source, first_day: date, last_day: date
) -> DataFrame:
    """Find Bronze partitions in an inclusive date range that received no records, valid or invalid."""
    hours_per_partition = 1 if source.hourly else 24
    hour_expr = "hour(landed_at)" if source.hourly else "0"
    hours_in_range = 24 * ((last_day - first_day).days + 1)
    expected = records.sparkSession.range(0, hours_in_range, hours_per_partition, 1)
    received = records.filter(
        f"CAST(landed_at AS date) BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    ).selectExpr(
        f"24L * datediff(CAST(landed_at AS date), DATE '{first_day}') + {hour_expr} AS id"
    )
    partition_start = F.expr(f"TIMESTAMP_NTZ '{first_day}' + make_dt_interval(0, id)")
    return (
        expected.join(received.distinct(), "id", "left_anti")
        .select(
            F.lit(source.name).alias("source"), partition_start.alias("partition_start")
        )
        .withColumn(
            "folder",
            build_partition_path(
                source.name, build_partition_values("partition_start", source.hourly)
            ),
        )
    )


def compute_ingestion_lag(cleaned_feeds: Sequence[tuple[Feed, DataFrame]]) -> DataFrame:
    """Compute median and max ingestion lag per feed and event day, and count records that missed the nightly run."""
    deadline = f"CAST(data AS timestamp_ntz) + INTERVAL {24 + NIGHTLY_RUN_HOUR} HOURS"
    lag = micros_between("timestamp", ntz_to_utc("landed_at")).alias("lag")
    lags = union_all(
        records.select(
            F.lit(feed.name).alias("source"),
            "data",
            lag,
            F.expr(f"landed_at >= {deadline} AS missed"),
        )
        for feed, records in cleaned_feeds
    )
    group_keys = ["source", "data"]
    lag_counts = materialize(
        lags.groupBy(*group_keys, "lag").agg(
            F.expr("count(*) AS count"), F.expr("count_if(missed) AS missed")
        )
    )
    totals = lag_counts.groupBy(*group_keys).agg(
        F.expr("sum(count) AS records"),
        F.expr("max(lag) AS longest"),
        F.expr("sum(missed) AS missed_run"),
    )
    return totals.join(
        compute_exact_median(lag_counts, group_keys, "lag", SECOND_MICROS),
        group_keys,
        "left",
    ).selectExpr(
        *group_keys,
        "records",
        f"median / {SECOND_MICROS} AS median_lag_s",
        f"longest / {SECOND_MICROS} AS max_lag_s",
        "missed_run",
    )


def find_tap_id_collisions(records: DataFrame) -> DataFrame:
    """Find event IDs shared by distinct taps. Records are the same tap if all required fields match."""
    complete_records = records.filter(is_complete(TAPS))
    # Collisions are rare, so detect them on a narrow projection and compute detailed counts only for those IDs.
    colliding_ids = (
        complete_records.select("event_id", F.xxhash64(*TAPS.required).alias("tap"))
        .groupBy("event_id")
        .agg(F.expr("min(tap) < max(tap) AS shared"))
        .filter("shared")
    )
    return (
        join_dimension(
            complete_records,
            colliding_ids,
            ["event_id"],
            salt_by=["seq"],
            how="left_semi",
        )
        .groupBy("event_id")
        .agg(
            F.expr("count(*) AS records"),
            F.count_distinct(*TAPS.required).alias("taps"),
            F.expr("count(DISTINCT card_hash) AS cards"),
            F.expr("count(DISTINCT station_id) AS stations"),
            F.expr("min(seq) AS first_seq"),
        )
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the cleaning step and return each feed's counters and acceptance rate. Nothing is written."""
    feed_metrics = (
        tally(read_input(spark, data_dir, feed.input_table), feed).agg(
            F.lit(feed.name).alias("fonte"), *counters(feed)
        )
        for feed in FEEDS
    )
    return union_all(feed_metrics).withColumn(
        "taxa_qualidade", F.coalesce(percent("escritas", "lidas"), F.lit(0.0))
    )


def gps_device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report GPS faults per bus to help trace rejection alerts to specific devices."""
    return count_faults_by_vehicle(read_input(spark, data_dir, GPS.input_table))


def rejection_alerts(
    spark: SparkSession, data_dir: str, alert_pct: float = REJECTION_ALERT_PCT
) -> DataFrame:
    """Report each feed's daily rejection rate and flag rates above ``alert_pct``."""
    return union_all(
        compute_rejection_rates(
            read_input(spark, data_dir, feed.input_table), feed, alert_pct
        )
        for feed in FEEDS
    )


def missing_partitions(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 12, 14),
    last_day: date = date(2026, 1, 31),
) -> DataFrame:
    """List expected Bronze partitions in a date range that received no records, across all sources."""
    return union_all(
        find_missing_partitions(
            read_input(spark, data_dir, source.input_table), source, first_day, last_day
        )
        for source in SOURCES
    )


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag and counts of events that missed the nightly run, to identify days to reprocess."""
    return compute_ingestion_lag(
        [(feed, load_clean(spark, data_dir, feed)) for feed in FEEDS]
    )


def tap_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event IDs shared by distinct taps. Deduplication drops all but the first tap for each ID."""
    return find_tap_id_collisions(read_input(spark, data_dir, TAPS.input_table))
