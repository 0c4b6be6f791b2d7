"""Bronze layer audits: file volume growth and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.frames import rebalance_scan, with_column_once
from ridelake.sources.bronze import (
    DAY_PARTITION_COLUMNS,
    STRICT_JSON_OPTIONS,
    explode_documents,
)
from ridelake.sources.feeds import GPS, TAPS, Source
from ridelake.sources.files import list_files
from ridelake.sources.schemas import read_input

# Maps variant type name prefixes to JSON types. All other variant types are numbers.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}

# Captures a JSON string (group 1) or the first two digits of a longer digit sequence outside strings (group 2).
_STRING_OR_LONG_DIGITS = r"""("(?:[^"\\]++|\\.)*+")|(\d\d)\d+"""


def summarize_layer_files(
    spark: SparkSession, layer_dir: str, date_partitions: bool = False
) -> DataFrame:
    """Summarize a layer's file counts and sizes per top-level directory and day, regardless of file contents.

    The day is parsed from Bronze's ``ano=/mes=/dia=`` partition path, or is null if absent. For Silver and Gold,
    set ``date_partitions`` to parse it from the table's date partition instead.
    """
    bronze_date = F.concat_ws(
        "-",
        *(
            F.regexp_extract("file_path", rf"/{name}=(\d+)/", 1)
            for name in DAY_PARTITION_COLUMNS
        ),
    )
    partition_date = F.regexp_extract(
        "file_path", r"/\w+=(\d{4}-\d\d-\d\d)/.*\.parquet", 1
    )
    return (
        list_files(spark, layer_dir)
        .groupBy(
            F.expr(
                "CASE WHEN contains(file_path, '/') THEN substring_index(file_path, '/', 1) END AS source"
            ),
            (partition_date if date_partitions else bronze_date)
            .try_cast("date")
            .alias("day"),
        )
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(bytes) AS total_bytes"),
            F.expr("max(bytes) AS largest_bytes"),
            F.expr("count_if(bytes = 0) AS empty_files"),
        )
    )


def profile_json_fields(
    documents: DataFrame, sources: Sequence[Source] = (GPS, TAPS)
) -> DataFrame:
    """Profile top-level JSON fields by source, field name and JSON type.

    Reports record and file counts, the first arrival time and whether the source schema declares the field.
    ``documents`` must contain the ``file_path``, ``landed_at`` and ``body`` of each file.
    """
    json_files = documents.withColumn(
        "source", F.substring_index("file_path", "/", 1)
    ).filter(
        F.col("source").isin([source.name for source in sources])
        & F.col("file_path").endswith(".json")
    )
    # Truncate all numbers, since one that overflows a double would be extracted as a string.
    normalized_body = F.regexp_replace("body", _STRING_OR_LONG_DIGITS, "$1$2")
    utf8_files = rebalance_scan(json_files, "file_path").filter(F.is_valid_utf8("body"))
    records = explode_documents(
        with_column_once(utf8_files, "body", normalized_body)
    ).filter("is_object")
    when_clauses = " ".join(
        f"WHEN '{prefix}' THEN '{name}'" for prefix, name in _JSON_TYPES.items()
    )
    json_type = (
        f"CASE left(schema_of_variant(entry.value), 3) {when_clauses} ELSE 'number' END"
    )
    field_types = f"array_distinct(transform(entries, entry -> struct(entry.key AS field, {json_type} AS json_type)))"
    declared_fields = [
        f"{source.name}/{name}" for source in sources for name in source.fields
    ]
    return (
        with_column_once(
            records,
            "entries",
            F.map_entries(
                F.from_json("element", "map<string, variant>", STRICT_JSON_OPTIONS)
            ),
        )
        .selectExpr("source", "file_path", "landed_at", f"inline({field_types})")
        .groupBy("source", "field", "json_type")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count(DISTINCT file_path) AS files"),
            F.expr("min(landed_at) AS first_landed_at"),
        )
        .withColumn(
            "known_field", F.concat_ws("/", "source", "field").isin(declared_fields)
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in archived Bronze files to detect schema drift before it reaches Silver."""
    return profile_json_fields(read_input(spark, data_dir, "bronze_files"))
