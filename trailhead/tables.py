"""Loading the archive's tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
