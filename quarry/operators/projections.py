"""Projections, renames, typed mappings, stacking, and SQL over named frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def apply_mapping(df: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and cast in one projection; columns not listed are dropped.

    Each entry is ``(source, target, target_type)``.
    """
    return df.select(*[F.col(f"`{src}`").cast(dst_type).alias(dst) for src, dst, dst_type in mapping])


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is null there; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two frames by column position."""
    return a.union(b)


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL in which ``{name}`` placeholders refer to the given frames (no global views)."""
    return spark.sql(query, **frames)


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register the frames as temporary views under their names, then run ``query``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
