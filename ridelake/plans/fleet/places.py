"""Bus location analysis: hourly positions, nearest stops and congestion zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.geo import grid_cell
from ridelake.functions.time import utc_hour
from ridelake.operators.graph import connected_components
from ridelake.operators.spatial import with_nearest
from ridelake.plans.core.loading import load_clean
from ridelake.sources.feeds import GPS
from ridelake.sources.schemas import read_input
from ridelake.sources.tables import DailyTableSpec, PartitionProfile
from ridelake.workspace import materialize

POSITIONS_FACT = DailyTableSpec(
    "fct_posicoes_diarias",
    key={"vehicle_id": "string", "data": "date", "hora": "int"},
    values={"lat_media": "double", "lon_media": "double", "leituras": "bigint"},
    layout=PartitionProfile.MANY,
)

# A grid cell (about 220 m) is congested if it has enough readings and most of them are slow.
CELLS_PER_DEGREE = 500
SLOW_KMH = 20
MIN_CELL_READINGS = 3

# Cell IDs are assigned in row-major order from the south-west, with padding at the end of each row.
_GRID_ROW_STRIDE = 1 << 20


def hourly_positions(readings: DataFrame) -> DataFrame:
    """Compute each bus's mean position per UTC date and hour."""
    return readings.groupBy(
        "vehicle_id", "data", utc_hour("timestamp").cast("int").alias("hora")
    ).agg(
        F.expr("avg(lat) AS lat_media"),
        F.expr("avg(lon) AS lon_media"),
        F.expr("count(*) AS leituras"),
    )


def find_congested_cells(readings: DataFrame) -> DataFrame:
    """Find grid cells where most readings are slow, ignoring stationary buses as they do not reflect traffic."""
    return (
        readings.filter("speed_kmh > 0 AND NOT is_outlier")
        .groupBy(*grid_cell(CELLS_PER_DEGREE))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr(f"count_if(speed_kmh < {SLOW_KMH}) AS slow_readings"),
        )
        .filter(f"readings >= {MIN_CELL_READINGS} AND slow_readings * 2 > readings")
    )


def with_zones(cells: DataFrame) -> DataFrame:
    """Group cells sharing a side or corner into zones, adding each zone's lowest-ID cell and cell count."""
    offset = _GRID_ROW_STRIDE // 2
    vertices = materialize(
        cells.withColumn(
            "id",
            F.expr(
                f"(cell_lat + {offset}L) * {_GRID_ROW_STRIDE} + cell_lon + {offset}"
            ),
        )
    )
    forward_neighbours = f"array(id + 1, id + {_GRID_ROW_STRIDE - 1}, id + {_GRID_ROW_STRIDE}, id + {_GRID_ROW_STRIDE + 1})"
    edges = vertices.selectExpr(
        "id AS src", f"explode({forward_neighbours}) AS dst"
    ).join(vertices.selectExpr("id AS dst"), "dst", "left_semi")
    return connected_components(vertices, edges).selectExpr(
        *cells.columns,
        f"int(component DIV {_GRID_ROW_STRIDE} - {offset}) AS zone_lat",
        f"int(component % {_GRID_ROW_STRIDE} - {offset}) AS zone_lon",
        "component_size AS zone_cells",
    )


def vehicle_hourly_position(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write ``fct_posicoes_diarias``: each bus's mean position per hour."""
    return POSITIONS_FACT.publish(
        hourly_positions(load_clean(spark, data_dir, GPS)), gold_dir
    )


def gps_nearest_stop(
    spark: SparkSession, data_dir: str, radius_m: float = 150
) -> DataFrame:
    """Match each GPS reading to the nearest bus stop within ``radius_m``, for occupancy and dwell analysis."""
    bus_stops = read_input(spark, data_dir, "stops").filter("modal = 'onibus'")
    matched = with_nearest(
        load_clean(spark, data_dir, GPS),
        bus_stops,
        "stop_id",
        radius_m,
        salt_by=["timestamp"],
    )
    return matched.select("seq", "vehicle_id", "line_id", "stop_id", "distance_m")


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return congested grid cells grouped into contiguous zones."""
    return with_zones(find_congested_cells(load_clean(spark, data_dir, GPS)))
