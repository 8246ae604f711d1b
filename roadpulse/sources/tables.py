"""Reading the raw input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reads are lazy, so projections and filters of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import use_utc

TABLES = (
    "roads",
    "probes",
    "map_elements",
    "road_messages",
    "traffic_requests",
    "route_responses",
    "weather_responses",
    "flow_responses",
    "api_calls",
    "app_log_records",
    "task_log_lines",
    "traffic_history",
    "documents",
    "pages",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir``."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
