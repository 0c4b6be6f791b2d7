"""Land weather service responses as Bronze documents and build the shared hourly table from them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.jobs import Lake
from ridelake.jobs.quarantine import QUARANTINE, unreadable
from ridelake.operators.dedup import keep_first_and_count
from ridelake.operators.frames import cached
from ridelake.plans.core.staging import register_temp_view
from ridelake.plans.weather.hours import (
    WEATHER_TABLE,
    WEATHER_VIEW,
    filter_valid_responses,
)
from ridelake.session import run_concurrently
from ridelake.sources.bronze import (
    append_lines,
    decode_documents,
    read_documents,
    drop_corrupt_records,
)
from ridelake.sources.feeds import WEATHER
from ridelake.sources.schemas import add_landing_fields, read_input
from ridelake.sources.tables import publish
from ridelake.workspace import new_output_path


def land_weather_responses(responses: DataFrame, bronze_dir: str) -> None:
    """Write each response, valid or not, to its own file in its hourly partition.

    NaN and infinite precipitation values become null, because JSON cannot represent them.
    """
    finite_precip = F.expr(
        "CASE WHEN abs(precip_mm) < double('infinity') THEN precip_mm END"
    )
    records = responses.withColumn("precip_mm", finite_precip).select(
        *add_landing_fields(WEATHER.fields)
    )
    append_lines(records, bronze_dir, WEATHER, one_per_file=True)


def clean_weather_files(
    spark: SparkSession, bronze_dir: str, silver_dir: str
) -> DataFrame:
    """Rebuild the hourly table from the Bronze weather documents and register it as ``stg_clima``.

    Keeps the first valid response per hour, ordered by ``seq`` and then by file path and position, along with
    its ``folder`` and the hour's count of valid responses (``answers``). Corrupt records are quarantined.
    """
    documents = read_documents(spark, bronze_dir, WEATHER)
    with cached(
        decode_documents(documents, {"seq": "bigint", **WEATHER.fields})
    ) as decoded:
        responses = filter_valid_responses(drop_corrupt_records(decoded)).withColumn(
            "lacks_seq", F.col("seq").isNull()
        )
        hourly_weather = keep_first_and_count(
            responses, ["hour_start"], ["lacks_seq", "seq", "file_path", "pos"]
        ).selectExpr(
            "hour_start",
            "precip_mm",
            "is_rain",
            "seq",
            "regexp_replace(file_path, '/[^/]*$', '') AS folder",
            "copies AS answers",
        )
        corrupt_records = unreadable(decoded).select(
            "file_path", "pos", "reason", "damaged_text"
        )
        published, _ = run_concurrently(
            spark,
            partial(publish, hourly_weather, WEATHER_TABLE, silver_dir),
            partial(
                publish, corrupt_records, WEATHER.name, f"{silver_dir}/{QUARANTINE}"
            ),
        )
    return register_temp_view(published, WEATHER_VIEW)


def weather_from_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the weather responses from ``data_dir`` in Bronze and build the hourly table from those files."""
    lake = Lake.under(lake_dir or new_output_path(spark, "lake"))
    land_weather_responses(
        read_input(spark, data_dir, WEATHER.input_table), lake.bronze
    )
    return clean_weather_files(spark, lake.bronze, lake.silver)
