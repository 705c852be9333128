"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet datasets."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
