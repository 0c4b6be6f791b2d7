"""Live bike availability per station, computed from a stream of Silver bike readings.

The state store holds each bike's latest reading. When it changes, the bike is subtracted from its previous
station's metrics and added to the new station's, so a batch touches only its own bikes and their stations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from ridelake.operators.frames import cached
from ridelake.sources.schemas import to_ddl
from ridelake.streaming.keyed import KeyedTable
from ridelake.streaming.runner import start

# Each bike's contribution to the metrics of its current station.
_HAS_VALID_BATTERY_SQL = "status = 'available' AND battery_pct BETWEEN 0 AND 100"
_METRIC_EXPRESSIONS = {
    "available": "IF(status = 'available', 1, 0)",
    "unavailable": "IF(status NOT IN ('available', 'in_use'), 1, 0)",
    "charges": f"IF({_HAS_VALID_BATTERY_SQL}, 1, 0)",
    "total_charge": f"IF({_HAS_VALID_BATTERY_SQL}, battery_pct, 0)",
}

_ORDER_COLUMNS = ["micros", "seq"]
_DELTA_FIELDS = {"station_id": "string", **dict.fromkeys(_METRIC_EXPRESSIONS, "bigint")}
_STATE_FIELDS = {**dict.fromkeys(_ORDER_COLUMNS, "bigint"), **_DELTA_FIELDS}


def gauge_table(spark: SparkSession, live_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{live_dir}/bike_gauge",
        "station_id",
        {**_DELTA_FIELDS, "mean_battery_pct": "double"},
    )


def start_bike_gauge(
    readings: DataFrame, live_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain availability and battery metrics for every station seen, based on each bike's latest reading."""

    def write_batch(deltas: DataFrame, batch_no: int) -> None:
        gauge = gauge_table(deltas.sparkSession, live_dir)
        with cached(deltas):
            previous_df = gauge.read(before=batch_no).join(
                deltas.select("station_id").distinct(), "station_id"
            )
            union_df = previous_df.select(*_DELTA_FIELDS).union(
                deltas.where("station_id IS NOT NULL")
            )
            updated_df = union_df.groupBy("station_id").agg(
                *(F.sum(name).alias(name) for name in _METRIC_EXPRESSIONS)
            )
            gauge.upsert(
                updated_df.withColumn(
                    "mean_battery_pct", F.try_divide("total_charge", "charges")
                ),
                batch_no,
            )

    return start(_moves(readings), write_batch, checkpoint_dir, interval)


def _moves(readings: DataFrame) -> DataFrame:
    """Compute signed deltas for station metrics. A station seen only in stale readings gets zero deltas."""

    def deduplicate_readings(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep the latest reading per bike and station in each pandas batch to reduce shuffle volume."""
        for pdf in pdfs:
            yield pdf.sort_values(_ORDER_COLUMNS).drop_duplicates(
                ["bike_id", "station_id"], keep="last"
            )

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_rows = [
            row[1:] for pdf in pdfs for row in pdf.itertuples(index=False, name=None)
        ]
        state_rows = [tuple(state.get)] if state.exists else []
        latest = max(state_rows + new_rows, key=lambda row: row[: len(_ORDER_COLUMNS)])
        state.update(latest)
        signed_rows = [
            (1, latest),
            *((-1, row) for row in state_rows),
            *((0, row) for row in new_rows),
        ]
        deltas = [
            (station, *(sign * metric for metric in metrics))
            for sign, (_, _, station, *metrics) in signed_rows
        ]
        yield pd.DataFrame(deltas, columns=list(_DELTA_FIELDS))

    metrics_df = readings.selectExpr(
        "bike_id",
        "unix_micros(timestamp) AS micros",
        "seq",
        "station_id",
        *(f"bigint({expr}) AS {name}" for name, expr in _METRIC_EXPRESSIONS.items()),
    )
    by_bike = metrics_df.mapInPandas(deduplicate_readings, metrics_df.schema).groupBy(
        "bike_id"
    )
    return by_bike.applyInPandasWithState(
        update_state,
        to_ddl(_DELTA_FIELDS),
        to_ddl(_STATE_FIELDS),
        "update",
        "NoTimeout",
    )
