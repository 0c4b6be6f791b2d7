"""Extract paid trips from the ticketing database and land them in Bronze as CSV, partitioned by service day."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.frames import with_column_once
from ridelake.session import parallel_writes
from ridelake.sources import files
from ridelake.sources.bronze import (
    DAY_PARTITION_COLUMNS,
    build_partition_path,
    build_partition_values,
)
from ridelake.sources.schemas import TRIP_FIELDS, to_ddl, create_empty_df

TRIPS_FOLDER = "viagens"

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With a null sentinel that never occurs in the data, only an unquoted empty field is null and "" is an empty string.
_NULL_SENTINEL_OPTIONS = {"nullValue": uuid.uuid4().hex}

# Matches the Spark part files written by :func:`land_days`.
_SPARK_PART_FILE_PATTERN = r"/part-\d+-[0-9a-f-]{36}[.-]c\d+\.csv$"

# Required format for each type. Spark's casts alone would accept "2026" as a date, read a date as a midnight
# timestamp, and silently round a fare of 5.555.
_TYPE_PATTERNS = {
    "smallint": r"[+-]?\d+",
    "decimal(6,2)": r"[+-]?(\d+\.?|\d*\.\d\d?0*)",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?",
}


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    first_day: date,
    last_day: date,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the trips table over JDBC, with one partition per day from ``first_day`` to ``last_day``.

    The bounds only control partitioning: rows outside them go to the first or last partition. Filters on
    the result are pushed down to the database.
    """
    partition_options = {
        "partitionColumn": "trip_date",
        "lowerBound": first_day.isoformat(),
        "upperBound": (last_day + timedelta(days=1)).isoformat(),
        "numPartitions": str((last_day - first_day).days + 1),
    }
    options = {
        "fetchsize": "10000",
        "preferTimestampNTZ": "true",
        **partition_options,
        **(properties or {}),
    }
    df = spark.read.format("jdbc").options(url=url, dbtable=table, **options).load()
    db_cols = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({name if name in db_cols else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in TRIP_FIELDS.items()
        )
    )


def land_days(trips: DataFrame, bronze_dir: str) -> None:
    """Write complete service days as CSV. Each day's partition is overwritten, so reruns are idempotent."""
    partition_cols = build_partition_values("trip_date")
    output_df = (
        trips.select(*TRIP_FIELDS)
        .withColumns(partition_cols)
        .hint("rebalance", *partition_cols)
    )
    write_options = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "lineSep": "\n",
    }
    writer = (
        output_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )
    with parallel_writes(trips):
        writer.options(**_CSV_DIALECT, **write_options).csv(
            f"{bronze_dir}/{TRIPS_FOLDER}"
        )


def read_landed_days(
    spark: SparkSession, bronze_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read :func:`land_days` output losslessly and add a ``folder`` column. Nulls and empty strings stay distinct."""
    columns = {**TRIP_FIELDS, **dict.fromkeys(DAY_PARTITION_COLUMNS, "string")}
    path = f"{bronze_dir}/{TRIPS_FOLDER}"
    if files.exists(spark, path):
        read_options = {
            **_NULL_SENTINEL_OPTIONS,
            "multiLine": "true",
            "lineSep": "\n",
            "mode": "FAILFAST",
        }
        trips = (
            spark.read.schema(to_ddl(columns))
            .options(**_CSV_DIALECT, **read_options)
            .csv(path)
        )
    else:
        trips = create_empty_df(spark, columns)
    if days is not None:
        trips = trips.filter(
            F.concat_ws("-", *DAY_PARTITION_COLUMNS).isin(
                [day.isoformat() for day in days]
            )
        )
    partition_path = build_partition_path(
        TRIPS_FOLDER, {name: F.col(name) for name in DAY_PARTITION_COLUMNS}
    )
    return trips.select(*TRIP_FIELDS, partition_path.alias("folder"))


def list_csv(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List all ``.csv`` files under the trips directory, including hidden files."""
    return files.list_files(spark, bronze_dir, TRIPS_FOLDER).filter(
        "endswith(file_path, '.csv')"
    )


def scan_csv(listing: DataFrame, bronze_dir: str, multiline: bool = False) -> DataFrame:
    """Parse every record in the listed trip files, including files from external producers.

    Return the typed fields plus each record's position (``file_path``, then ``offset``), its ``raw_text``
    and a ``malformed`` flag for a wrong field count or a value that is invalid for its type. Each line is
    one record, so large files are split across tasks and an unbalanced quote corrupts only its own line. With
    ``multiline``, quoted values may contain line breaks and each file is read by one task. Files written by
    :func:`land_days` are always read in multiline mode and round-trip exactly.
    """
    is_part_file = F.col("file_path").rlike(_SPARK_PART_FILE_PATTERN)
    lines = files.read_listed_lines(
        listing, bronze_dir, is_part_file | F.lit(multiline)
    ).filter("offset > 0")
    schema = to_ddl(dict.fromkeys([*TRIP_FIELDS, "_misshapen"], "string"))
    options = {**_CSV_DIALECT, "columnNameOfCorruptRecord": "_misshapen"}
    lossless, default = (
        F.from_csv("raw_text", schema, {**options, **extra})
        for extra in (_NULL_SENTINEL_OPTIONS, {})
    )
    raw_df = lines.selectExpr(
        "file_path", "offset", "make_valid_utf8(string(content)) AS raw_text"
    )
    parsed_df = with_column_once(
        raw_df, "_fields", F.when(is_part_file, lossless).otherwise(default)
    ).select(*raw_df.columns, "_fields.*")

    cast_exprs = {
        name: _strict_cast_sql(name, dtype) for name, dtype in TRIP_FIELDS.items()
    }
    cast_failures = [
        f"({name} IS NOT NULL AND {expr} IS NULL)"
        for name, expr in cast_exprs.items()
        if expr != name
    ]
    return parsed_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        *raw_df.columns,
        f"_misshapen IS NOT NULL OR {' OR '.join(cast_failures)} AS malformed",
    )


def _strict_cast_sql(name: str, dtype: str) -> str:
    """Build SQL that casts a string column to ``dtype``, yielding null if the value's format is invalid."""
    if dtype == "string":
        return name
    return rf"CASE WHEN {name} RLIKE r'^{_TYPE_PATTERNS[dtype]}\z' THEN try_cast({name} AS {dtype}) END"
