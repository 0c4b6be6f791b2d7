"""Incremental Silver and Gold loads that produce the same result as a full refresh."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import parse_iso_timestamp, utc_date
from ridelake.jobs import Lake
from ridelake.jobs.gold import KPIS, MARTS, Mart
from ridelake.jobs.quarantine import CORRUPTION_REASONS, quarantine_table, unreadable
from ridelake.jobs.silver import (
    Counters,
    log_counters,
    enrich_for_silver,
    write_silver_day,
)
from ridelake.operators.frames import cached, union_all
from ridelake.operators.joins import null_safe_join_condition
from ridelake.operators.key_ranges import compute_key_ranges, in_ranges
from ridelake.plans.core.cleaning import (
    get_arrival_order_columns,
    registry_needs_shuffle,
    rejected_keys_table,
    silver_table,
    get_silver_key,
    classify_records,
)
from ridelake.session import run_concurrently
from ridelake.sources.bronze import (
    decode_documents,
    read_documents,
    read_lines,
    drop_corrupt_records,
)
from ridelake.sources.feeds import GPS, Feed
from ridelake.sources.files import RunLog
from ridelake.sources.tables import Table, with_task_id
from ridelake.workspace import materialize, materialize_with_metrics


@dataclass(frozen=True)
class MergedLoad:
    """The result of merging a load. Replaying the load gives the same result."""

    days: list[str]
    """The Silver date partitions that the load may have changed."""
    judged: DataFrame
    """The load's records, with ``is_first`` across all history and a ``reason`` for those excluded from Silver."""

    @property
    def firsts(self) -> DataFrame:
        """The load's records deduplicated against all history, with a ``reason`` for those rejected."""
        return self.judged.filter("is_first")


def get_load_number(day: date) -> int:
    """Return the load number for a date, such as 20260105."""
    return int(f"{day:%Y%m%d}")


def merge_load(
    records: DataFrame,
    feed: Feed,
    silver_dir: str,
    load_no: int,
    vehicles: DataFrame | None = None,
) -> MergedLoad:
    """Merge newly landed records into a Silver table, however it was built, deduplicating against all history.

    Existing keys come from Silver and from a small side table of keys whose first occurrence was
    rejected. Records with new keys are appended. Partitions are rewritten only in the rare case that
    a load contains an earlier occurrence than the stored one. Each step checks the stored state, so
    a load can be retried after an interruption at any point.
    """
    spark = records.sparkSession
    silver = silver_table(spark, silver_dir, feed)
    rejected_keys = rejected_keys_table(spark, silver_dir, feed)
    classified_df, (days, superseded_days, append_days, has_rejects, is_clustered) = (
        materialize_with_metrics(
            with_task_id(
                _flag_duplicates_against_history(records, feed, silver, rejected_keys)
            ).withColumn("load_no", F.lit(load_no)),
            F.expr("collect_set(CASE WHEN is_first THEN data END)").cast(
                "array<string>"
            ),
            F.collect_set("displaces_day").cast("array<string>"),
            F.expr(
                "collect_set(CASE WHEN is_new AND reason IS NULL THEN data END)"
            ).cast("array<string>"),
            F.expr("bool_or(is_new AND reason IS NOT NULL)"),
            silver.lie_gathered(),
        )
    )
    # Log the affected days first: once a superseded row is deleted, nothing else shows that its partition changed.
    run_log = RunLog(spark, f"{silver_dir}/_runs/{feed.name}/{load_no}")
    if superseded_days:
        run_log.append(days=superseded_days)
        superseded_df = classified_df.filter("displaces_day IS NOT NULL").withColumn(
            "data", F.col("displaces_day")
        )
        silver.upsert(
            superseded_df.withColumn("is_retired", F.lit(True)), get_silver_key(feed)
        )

    append_tasks = []
    if append_days:
        valid_df = classified_df.filter("is_new AND reason IS NULL")
        target = silver.taking(
            is_clustered and not registry_needs_shuffle(feed, vehicles)
        )
        append_tasks.append(
            partial(
                target.append, enrich_for_silver(valid_df, feed, vehicles), append_days
            )
        )
    if has_rejects:
        append_tasks.append(
            partial(
                rejected_keys.append,
                classified_df.filter("is_new AND reason IS NOT NULL"),
            )
        )
    run_concurrently(spark, *append_tasks)
    return MergedLoad(
        sorted(set(days).union(*(entry["days"] for entry in run_log.entries()))),
        classified_df,
    )


def merge_documents(
    documents: DataFrame,
    feed: Feed,
    silver_dir: str,
    load_no: int,
    vehicles: DataFrame | None = None,
) -> MergedLoad:
    """Decode a load of Bronze documents, merge it into Silver and quarantine corrupt or rejected records."""
    return merge_decoded(
        decode_documents(documents, feed.fields), feed, silver_dir, load_no, vehicles
    )


def merge_decoded(
    decoded_df: DataFrame,
    feed: Feed,
    silver_dir: str,
    load_no: int,
    vehicles: DataFrame | None = None,
) -> MergedLoad:
    """Merge decoded records into Silver and quarantine corrupt or rejected records."""
    with cached(decoded_df):
        merged = merge_load(
            drop_corrupt_records(decoded_df), feed, silver_dir, load_no, vehicles
        )
        rejected_df = merged.judged.filter("reason IS NOT NULL").withColumn(
            "timestamp", F.col("raw_timestamp")
        )
        quarantine_df = (
            union_all([unreadable(decoded_df), rejected_df])
            .withColumn("load_no", F.lit(load_no))
            .hint("rebalance")
        )
        quarantine_table(decoded_df.sparkSession, silver_dir, feed).replace_partitions(
            quarantine_df
        )
    return merged


def compute_load_counters(
    merged: MergedLoad, feed: Feed, silver_dir: str, load_no: int
) -> Counters:
    """Compute and log the counters for a load merged by :func:`merge_decoded`."""
    quarantine_df = (
        quarantine_table(merged.firsts.sparkSession, silver_dir, feed)
        .read()
        .filter(F.col("load_no") == load_no)
    )
    deduped_df = merged.firsts.selectExpr(
        "reason IS NULL AS is_written", f"{feed.outlier or 'false'} AS is_flagged"
    )
    is_corrupt = F.col("reason").isin(*CORRUPTION_REASONS)
    conditions = {
        "ilegiveis": is_corrupt,
        "lidas": F.coalesce("is_written", ~is_corrupt),
        "rejeitadas_nulos": F.col("reason") == "null_required",
        "rejeitadas_dedup": F.col("reason") == "duplicate",
        "rejeitadas_outras": F.col("reason").isin("bad_timestamp", *feed.rules),
        "outliers": F.col("is_flagged"),
        "escritas": F.col("is_written"),
    }
    counts_df = union_all([quarantine_df.select("reason"), deduped_df]).agg(
        *(F.count_if(conditions[name]).alias(name) for name in conditions)
    )
    return log_counters(Counters(feed.name, **counts_df.first().asDict()))


def refresh_from_bronze(
    spark: SparkSession,
    lake: Lake,
    landed_on: date,
    vehicles: DataFrame | None = None,
    json_lines: bool = False,
) -> None:
    """Refresh Silver and both marts from the files that landed on one day. No other Bronze folder is listed."""
    load_no = get_load_number(landed_on)

    def refresh(mart: Mart) -> None:
        read, merge = (
            (read_lines, merge_load)
            if json_lines
            else (read_documents, merge_documents)
        )
        merged = merge(
            read(spark, lake.bronze, mart.feed, landed_on),
            mart.feed,
            lake.silver,
            load_no,
            vehicles,
        )
        mart.rebuild(spark, lake.silver, lake.gold, merged.days)

    run_concurrently(spark, *(partial(refresh, mart) for mart in MARTS))


def refresh_mart(
    mart: Mart,
    records: DataFrame,
    silver_dir: str,
    gold_dir: str,
    load_no: int,
    vehicles: DataFrame | None = None,
) -> list[str]:
    """Merge a load into Silver, rebuild the affected mart partitions and return their dates."""
    days = merge_load(records, mart.feed, silver_dir, load_no, vehicles).days
    mart.rebuild(records.sparkSession, silver_dir, gold_dir, days)
    return days


def refresh_kpis(
    records: DataFrame,
    silver_dir: str,
    gold_dir: str,
    load_no: int,
    vehicles: DataFrame | None = None,
) -> DataFrame:
    """Refresh the KPI mart and return it with ``leituras_antes``, the previous reading count (null for new rows)."""
    spark = records.sparkSession
    join_keys = ["data", "linha", "tipo_veiculo"]
    before_df = materialize(
        KPIS.read(spark, gold_dir).selectExpr(
            *join_keys, "total_leituras AS leituras_antes"
        )
    )
    refresh_mart(KPIS, records, silver_dir, gold_dir, load_no, vehicles)
    after_df = KPIS.read(spark, gold_dir).alias("after")
    joined_df = after_df.join(
        before_df.alias("before"),
        null_safe_join_condition("after", "before", join_keys),
        "left",
    )
    return joined_df.select("after.*", "leituras_antes")


def reprocess_gps_day(
    records: DataFrame, day: date, silver_dir: str, vehicles: DataFrame | None = None
) -> DataFrame:
    """Rebuild one date of the Silver GPS table and return every partition's row count before and after."""
    silver = silver_table(records.sparkSession, silver_dir, GPS)
    before_df = materialize(
        silver.read().groupBy("data").agg(F.expr("count(*) AS rows_before"))
    )
    write_silver_day(records, GPS, day, silver_dir, vehicles)
    after_df = (
        silver.read()
        .groupBy("data")
        .agg(
            F.expr("count(*) AS rows_after"),
            F.expr("count(DISTINCT vehicle_id) AS vehicles_after"),
            F.expr("max(seq) AS last_seq_after"),
        )
    )
    return before_df.join(after_df, "data", "full").fillna(
        0, ["rows_before", "rows_after", "vehicles_after"]
    )


def _flag_duplicates_against_history(
    records: DataFrame, feed: Feed, silver: Table, rejected_keys: Table
) -> DataFrame:
    """Classify a load's records, setting ``is_first`` only if neither the load nor history has an earlier duplicate.

    ``is_new`` marks first occurrences that are not already stored. ``displaces_day`` is the Silver
    partition holding a later duplicate that the record supersedes.
    """
    arrival_order = F.struct(*get_arrival_order_columns(records))
    if silver.exists() or rejected_keys.exists():
        classified_df = classify_records(
            records, feed, _get_existing_keys(records, feed, silver, rejected_keys)
        )
    else:
        null_history_columns = {
            "_rival": F.when(F.lit(False), arrival_order),
            "_held_day": F.lit(None).cast("date"),
        }
        classified_df = classify_records(records, feed).withColumns(
            null_history_columns
        )
    return (
        classified_df.withColumn(
            "is_first",
            F.col("is_first")
            & (F.col("_rival").isNull() | (arrival_order <= F.col("_rival"))),
        )
        .withColumn(
            "is_new", F.col("is_first") & ~arrival_order.eqNullSafe(F.col("_rival"))
        )
        .withColumn(
            "reason",
            F.expr("IF(is_first OR reason <=> 'null_required', reason, 'duplicate')"),
        )
        .withColumn("displaces_day", F.expr("CASE WHEN is_new THEN _held_day END"))
        .drop("repeat_of", "_rival", "_held_day")
    )


def _get_existing_keys(
    records: DataFrame, feed: Feed, silver: Table, rejected_keys: Table
) -> DataFrame:
    """Return stored raw keys with their arrival order (``_rival``) and Silver partition, if any (``_held_day``)."""
    # Prune the scan to the load's key ranges, and to its dates if the key includes the timestamp.
    key_columns = get_silver_key(feed)
    arrival_order = F.struct(*get_arrival_order_columns(records))
    distinct_dates = F.collect_set(utc_date(parse_iso_timestamp("timestamp"))).cast(
        "array<string>"
    )
    days = records.agg(distinct_dates).first()[0] if "timestamp" in feed.key else None
    range_filter = in_ranges(key_columns[-1], compute_key_ranges(records, feed.key[-1]))
    silver_df, rejected_keys_df = (
        table.read(days).filter(range_filter) for table in (silver, rejected_keys)
    )
    existing_df = silver_df.select(*key_columns, arrival_order, "data").union(
        rejected_keys_df.select(*key_columns, arrival_order, F.lit(None))
    )
    return existing_df.toDF(*feed.key, "_rival", "_held_day")
