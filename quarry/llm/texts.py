"""Column expressions and staging shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_path

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, unchanged; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits: the form in which near copies are compared."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def hashed(items: Column) -> Column:
    return F.transform(items, lambda x: F.xxhash64(x))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that survive lost executors instead of
    recomputing everything before them."""
    spark: SparkSession = df.sparkSession
    path = work_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
