"""Ranking and positions without a single-partition window over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def top_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], n: int) -> DataFrame:
    """Exactly the first ``n`` rows per group in the given order, even on ties.

    ``row_number() <= n`` lets Spark insert a per-partition group limit
    before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def sequential_id(df: DataFrame, order_cols: list[Column], name: str = "position",
                  start: int = 1, partitions: int | None = None) -> DataFrame:
    """Gap-free positions in a total order, computed in parallel.

    Rows are range-partitioned on the order and sorted within each range.
    Each range's row count gives its offset (a prefix sum over at most
    ``partitions`` rows), and a row's position is its range offset plus its
    index inside the range. Ties in ``order_cols`` get distinct positions in
    an unspecified order, so callers end the order with a unique key.

    The ranged rows are checkpointed once to the shared checkpoint folder:
    range bounds come from sampling, so the counts and the numbering must
    read the same stored partitions, also after an executor is lost.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count the ranges follow spark.sql.shuffle.partitions
    # and AQE may merge neighbouring ranges of a small input; merged ranges
    # stay contiguous, and each is re-sorted below.
    by_range = df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols)
    ranged = (by_range
                .sortWithinPartitions(*order_cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), on="_part")
                  .withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first") + F.lit(start))
                  .drop("_part", "_mono", "_first", "_offset"))
