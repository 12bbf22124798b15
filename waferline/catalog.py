"""Reading the factory tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The process-control tables this library reads, one Parquet file or folder each.
TABLES = (
    "spc_extract",
    "wafer_params",
    "param_targets",
    "equip_events",
    "lot_status",
    "lot_hist",
    "route_steps",
    "recipe_links",
    "equipment",
    "spc_viol",
    "fault_events",
    "fdc_actions",
    "lead_watch",
    "lead_report",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
