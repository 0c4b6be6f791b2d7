"""Bronze layer I/O: immutable JSON files partitioned by source and arrival day or hour.

There are two formats. Devices upload *documents*, each a JSON array of records or a single record, ordered
by file path and then position. Spark writes *JSON Lines*, with one record per line, ordered by ``seq``.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import ColumnLike, as_column
from ridelake.functions.time import utc_to_ntz
from ridelake.operators.frames import with_column_once
from ridelake.session import parallel_writes
from ridelake.sources import files
from ridelake.sources.feeds import Source
from ridelake.sources.schemas import (
    INPUT_TABLES,
    Columns,
    add_landing_fields,
    to_ddl,
    create_empty_df,
)

# Partition columns of a source: year, month, day and, for hourly sources, hour.
DAY_PARTITION_COLUMNS = ("ano", "mes", "dia")
HOUR_PARTITION_COLUMNS = (*DAY_PARTITION_COLUMNS, "hora")

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DOCUMENT_READ_OPTIONS = {
    "format": "binaryFile",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_END_SENTINEL = uuid.uuid4().hex

# Spark skips files and folders whose name starts with a dot, or with an underscore unless it is a partition.
_HIDDEN_PATH_PATTERN = r"/(\.|_[^/=]*(/|$))"


def build_partition_values(
    arrival: ColumnLike, hourly: bool = False
) -> dict[str, Column]:
    """Build zero-padded partition values from an arrival date or timezone-naive timestamp."""
    day = as_column(arrival).cast("date")
    date_parts = [
        (F.year(day), 4),
        (F.month(day), 2),
        (F.dayofmonth(day), 2),
        (F.hour(arrival), 2),
    ]
    partition_cols = HOUR_PARTITION_COLUMNS if hourly else DAY_PARTITION_COLUMNS
    return {
        name: F.lpad(part.cast("string"), width, "0")
        for name, (part, width) in zip(partition_cols, date_parts)
    }


def build_partition_path(
    source_name: str, partition_values: dict[str, Column]
) -> Column:
    """A folder's path inside Bronze, such as ``catracas/ano=2026/mes=01/dia=06``."""
    return F.concat_ws(
        "/",
        F.lit(source_name),
        *(
            F.concat(F.lit(f"{name}="), value)
            for name, value in partition_values.items()
        ),
    )


def get_source_path(source: Source, day: date | None = None) -> str:
    """Return the path of a source, or of its partition for ``day``, relative to the Bronze root."""
    return (
        f"{source.name}/ano={day.year:04d}/mes={day:%m}/dia={day:%d}"
        if day
        else source.name
    )


def append_lines(
    records: DataFrame, bronze_dir: str, source: Source, one_per_file: bool = False
) -> None:
    """Append records as JSON Lines, partitioned by ``landed_at``. Existing files are never overwritten.

    With ``one_per_file``, each file is also a valid JSON document.
    """
    partition_values = build_partition_values("landed_at", source.hourly)
    output_df = records.withColumns(partition_values).hint(
        "rebalance", *partition_values
    )
    writer = (
        output_df.write.mode("append")
        .partitionBy(*partition_values)
        .option("maxRecordsPerFile", int(one_per_file))
    )
    with parallel_writes(records):
        writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
            f"{bronze_dir}/{source.name}"
        )


def read_lines(
    spark: SparkSession, bronze_dir: str, source: Source, day: date | None = None
) -> DataFrame:
    """Read records written by :func:`append_lines`, optionally for one day, with ``folder`` and partition columns."""
    partition_cols = HOUR_PARTITION_COLUMNS if source.hourly else DAY_PARTITION_COLUMNS
    columns = {
        **add_landing_fields(source.fields),
        **dict.fromkeys(partition_cols, "string"),
    }
    path = f"{bronze_dir}/{get_source_path(source, day)}"
    if files.exists(spark, path):
        reader = spark.read.option("basePath", f"{bronze_dir}/{source.name}")
        records = reader.json(path, schema=to_ddl(columns), mode="FAILFAST")
    else:
        records = create_empty_df(spark, columns)
    return records.withColumn(
        "folder",
        build_partition_path(
            source.name, {name: F.col(name) for name in partition_cols}
        ),
    )


def list_documents(
    spark: SparkSession, bronze_dir: str, source: Source, day: date | None = None
) -> DataFrame:
    """Recursively list a source's ``.json`` files, optionally for one day."""
    return files.list_files(spark, bronze_dir, get_source_path(source, day)).filter(
        "endswith(file_path, '.json')"
    )


def open_documents(listing: DataFrame, bronze_dir: str) -> DataFrame:
    """Read the files in ``listing``, returning ``file_path``, ``landed_at`` and ``body``."""
    return files.read_listed_files(listing, bronze_dir).selectExpr(
        "file_path", "landed_at", "string(content) AS body"
    )


def read_documents(
    spark: SparkSession, bronze_dir: str, source: Source, day: date | None = None
) -> DataFrame:
    """Read a source's documents, optionally for one day.

    Listing and reading run on executors, so the file count is not limited by the driver.
    """
    if not files.exists(spark, f"{bronze_dir}/{get_source_path(source, day)}"):
        return create_empty_df(spark, INPUT_TABLES["bronze_files"])
    return open_documents(list_documents(spark, bronze_dir, source, day), bronze_dir)


def find_skipped_documents(
    spark: SparkSession, bronze_dir: str, source: Source
) -> DataFrame:
    """Return the documents that :func:`stream_documents` silently skips: empty files and hidden paths."""
    is_skipped = (F.col("bytes") == 0) | F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)
    return open_documents(
        list_documents(spark, bronze_dir, source).filter(is_skipped), bronze_dir
    )


def stream_documents(
    spark: SparkSession, bronze_dir: str, source: Source, **options: str
) -> DataFrame:
    """Stream a source's documents as they arrive. ``options`` are passed to Spark's file source."""
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA)
    return _as_documents(
        reader.load(f"{bronze_dir}/{source.name}", **_DOCUMENT_READ_OPTIONS, **options),
        bronze_dir,
    )


def explode_documents(documents: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per top-level element, with ``pos``, ``element`` text and ``is_object``.

    A body that is not valid JSON produces a single row with ``is_json`` set to false.
    """
    is_array = F.col("body").rlike(r"^[ \t\r\n]*\[")
    json_array = F.when(is_array, F.col("body")).otherwise(
        F.concat(F.lit("["), "body", F.lit("]"))
    )
    # The parser ignores trailing content after a complete value, so append a sentinel and check that it is reached.
    wrapped = F.concat(F.lit("["), json_array, F.lit(f',["{_END_SENTINEL}"]]'))
    parsed = with_column_once(
        documents,
        "_parsed",
        F.from_json(wrapped, "array<array<string>>", STRICT_JSON_OPTIONS),
    )
    elements = F.get("_parsed", 0)
    is_fully_parsed = F.expr(
        f"get(_parsed, 1) <=> array('{_END_SENTINEL}') AND is_valid_utf8(body)"
    )
    is_json = is_fully_parsed & (is_array | (F.size(elements) == 1))
    # Do not reference the body after the explode, or it will be copied to every output row.
    elements_df = with_column_once(
        parsed,
        "_elements",
        F.when(is_json, _guard_string_elements(elements, json_array)),
    )
    passthrough_cols = [name for name in documents.columns if name != "body"]
    return (
        elements_df.filter("array_size(_elements) IS DISTINCT FROM 0")
        .selectExpr(
            *passthrough_cols, "posexplode_outer(_elements) AS (place, element)"
        )
        .selectExpr(
            *passthrough_cols,
            "place IS NOT NULL AS is_json",
            "coalesce(place, 0) AS pos",
            "element",
            "startswith(element, '{') IS TRUE AS is_object",
        )
    )


def decode_documents(documents: DataFrame, fields: Columns) -> DataFrame:
    """Parse documents into typed records with their location (``file_path``, ``pos``), ``error`` and ``damaged_text``.

    An invalid JSON file produces one ``bad_file`` row. An element that is not an object, or does not match
    the schema, produces a ``bad_record`` row without affecting other records. Error rows have null fields.
    """
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unfit"}
    record = F.from_json(
        F.expr("CASE WHEN is_object THEN element END"),
        to_ddl({**fields, "_unfit": "string"}),
        options,
    )
    is_corrupt = F.expr("NOT is_object OR _record._unfit IS NOT NULL")
    error = F.when(~F.col("is_json"), "bad_file").when(is_corrupt, "bad_record")
    return (
        with_column_once(explode_documents(documents), "_record", record)
        .withColumn("error", error)
        .selectExpr(
            *(name for name in documents.columns if name != "body"),
            "pos",
            "error",
            *(
                f"CASE WHEN error IS NULL THEN _record.`{name}` END AS `{name}`"
                for name in fields
            ),
            "CASE WHEN error IS NOT NULL THEN element END AS damaged_text",
        )
    )


def decode_lines(listing: DataFrame, bronze_dir: str, fields: Columns) -> DataFrame:
    """Parse the listed JSON Lines files written by :func:`append_lines` into typed records.

    The output is like that of :func:`decode_documents`, but ``pos`` is the line's byte offset.
    """
    columns = add_landing_fields(fields)
    record = F.from_json(
        "line",
        to_ddl({**columns, "_unfit": "string"}),
        {"columnNameOfCorruptRecord": "_unfit"},
    )
    lines = files.read_listed_lines(listing, bronze_dir).withColumn(
        "line", F.col("content").cast("string")
    )
    return (
        with_column_once(lines, "_record", record)
        .withColumn(
            "error",
            F.when(
                F.expr("_record._unfit IS NOT NULL OR _record.seq IS NULL"),
                "bad_record",
            ),
        )
        .selectExpr(
            "file_path",
            "offset AS pos",
            "error",
            *(
                f"CASE WHEN error IS NULL THEN _record.`{name}` END AS `{name}`"
                for name in columns
            ),
            "CASE WHEN error IS NOT NULL THEN line END AS damaged_text",
        )
    )


def scan_documents(spark: SparkSession, bronze_dir: str, source: Source) -> DataFrame:
    """Read and decode all documents of a source."""
    return decode_documents(read_documents(spark, bronze_dir, source), source.fields)


def drop_corrupt_records(decoded: DataFrame) -> DataFrame:
    """Filter out records that failed to decode and drop the error columns."""
    return decoded.filter("error IS NULL").drop("error", "damaged_text")


def _as_documents(binary_files: DataFrame, bronze_dir: str) -> DataFrame:
    prefix = files.qualify_path(binary_files.sparkSession, bronze_dir) + "/"
    return binary_files.select(
        F.expr(f"substring(path, {len(prefix) + 1}) AS file_path"),
        utc_to_ntz("modificationTime").alias("landed_at"),
        F.expr("CAST(content AS string) AS body"),
    )


def _guard_string_elements(elements: Column, json_array: Column) -> Column:
    """Prevent string elements that contain JSON from being mistaken for objects once unquoted.

    In the rare case that a string starts with a brace, the file is reparsed with a space inserted before
    that brace, so only actual objects still start with one.
    """
    reparsed = F.from_json(
        F.regexp_replace(json_array, r'"(?=\{|\\u007[bB])', '" '),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    disambiguated = F.zip_with(
        elements,
        reparsed,
        lambda original, padded: F.when(padded.startswith("{"), original).otherwise(
            padded
        ),
    )
    return F.when(
        F.col("body").contains('"{') | F.col("body").contains('"\\u007'), disambiguated
    ).otherwise(elements)
