"""Named tables stored as one Parquet dataset each under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Columnar scan of ``<root>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(table_path(root, name))
