"""Reading the landed tables by name.

Each table is one Parquet dataset under a folder. Reads name their columns so
that Catalyst prunes the scan to what a job uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "bar_records",
    "quote_payloads",
    "daily_payloads",
    "topic_records",
    "cache_snapshots",
    "stored_bars",
    "stored_predictions",
    "models",
    "model_epochs",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(tables_dir, name))
