"""Reading the corpus tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scans a Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
