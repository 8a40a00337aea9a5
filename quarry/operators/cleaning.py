"""Cleaning: first row per key, sparse columns, mode imputation, label encoding.

Operators whose output schema depends on the data (which columns to drop,
which value fills a column, which code a label gets) are split into a fit,
which runs one distributed aggregate and keeps a small result bounded by the
number of columns or distinct codes, and an apply step that is a plain
projection, so that scoring data gets the training values.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType, StringType


def q(name: str) -> Column:
    """Column by name, quoted so that dots and spaces are taken literally."""
    return F.col(f"`{name}`")


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return q(name).isNull() | F.isnan(q(name))
    return q(name).isNull()


def first_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """The first row of each key in ascending ``order_cols`` order.

    Written as a ``min_by`` aggregate rather than a window, so a key holding
    a large share of rows is reduced by map-side partial aggregation instead
    of being sorted in one task. Exact repeats collapse to one row.
    """
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*[q(k) for k in keys]).agg(
        F.min_by(F.struct(*[q(c) for c in others]), F.struct(*[q(c) for c in order_cols])).alias("_row"))
    return best.select(*[q(k) for k in keys], "_row.*").select(*[q(c) for c in df.columns])


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: name, simple type name, null (or NaN) count, non-null count.

    One aggregate over all columns, then an unpivot, so the job count does not
    grow with the number of columns.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stacked = counts.select("__rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").alias("null_count")) for i, c in enumerate(cols)])))
    return stacked.select("column_name", "data_type", "null_count",
                          (F.col("__rows") - F.col("null_count")).alias("non_null_count"),
                          F.col("__rows").alias("row_count"))


def sparse_columns(df: DataFrame, limit: float = 0.6) -> DataFrame:
    """Per column: null count and whether it exceeds ``limit × rows`` (equal is kept)."""
    prof = null_counts(df)
    return prof.select("column_name", "null_count",
                       (F.col("null_count") > F.lit(limit) * F.col("row_count")).alias("dropped"))


def drop_sparse_columns(df: DataFrame, limit: float = 0.6) -> tuple[DataFrame, DataFrame]:
    """The report of :func:`sparse_columns` and ``df`` without the dropped columns."""
    report = sparse_columns(df, limit)
    rows = report.collect()
    return df.sparkSession.createDataFrame(rows, report.schema), df.drop(*[r.column_name for r in rows if r.dropped])


@dataclass
class ModeImputerModel:
    """Per-column fill values learned by :func:`fit_modes`."""

    modes: dict = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c in self.modes and self.modes[c] is not None:
                out.append(F.when(is_missing(df, c), F.lit(self.modes[c]).cast(df.schema[c].dataType))
                           .otherwise(q(c)).alias(c))
            else:
                out.append(q(c))
        return df.select(*out)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the fill values as one JSON text line at ``path`` (any Hadoop file system)."""
        spark.createDataFrame([(json.dumps(self.modes),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModeImputerModel":
        return ModeImputerModel(json.loads(spark.read.text(path).first()[0]))


def fit_modes(df: DataFrame, cols: list[str] | None = None) -> ModeImputerModel:
    """Most frequent non-missing value of each column with gaps; ties go to the smallest value.

    Name ``cols`` to learn values for complete columns too, for scoring data that may lack them.
    All columns are stacked into (column, value) pairs and counted in one
    shuffled aggregate, then reduced to one winner per column with a
    ``min`` over ``(-count, value)``. No column's values are gathered in
    one task. Numbers compare as numbers, text by byte order.
    """
    if cols is None:
        cols = [r.column_name for r in null_counts(df).where("null_count > 0").select("column_name").collect()]
    if not cols:
        return ModeImputerModel({})
    pairs = []
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType
        whole = isinstance(dtype, IntegralType)
        lng = q(c).cast("long") if whole else F.lit(None).cast("long")
        num = q(c).cast("double") if isinstance(dtype, NumericType) and not whole else F.lit(None).cast("double")
        txt = q(c) if isinstance(dtype, StringType) else F.lit(None).cast("string")
        pairs.append(F.when(~is_missing(df, c), F.struct(F.lit(i).alias("i"), lng.alias("lng"), num.alias("num"),
                                                         txt.alias("txt"))))
    stacked = df.select(F.explode(F.array(*pairs)).alias("p")).where(F.col("p").isNotNull()).select("p.*")
    counts = stacked.groupBy("i", "lng", "num", "txt").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("i").agg(F.min(F.struct((-F.col("n")).alias("neg"), "lng", "num", "txt")).alias("b"))
    modes = {}
    for r in best.select("i", "b.lng", "b.num", "b.txt").collect():
        c = cols[r["i"]]
        dtype = df.schema[c].dataType
        if isinstance(dtype, StringType):
            modes[c] = r["txt"]
        elif isinstance(dtype, IntegralType):
            modes[c] = r["lng"]
        else:
            modes[c] = r["num"]
    return ModeImputerModel({c: modes.get(c) for c in cols})


def rescale_features(df: DataFrame, differences: dict[str, tuple[str, str]],
                     divisors: dict[str, float], drop: list[str]) -> DataFrame:
    """Derive differences, divide columns by constants and drop inputs, in one projection."""
    exprs = []
    for c in df.columns:
        if c in drop:
            continue
        exprs.append((q(c) / F.lit(float(divisors[c]))).alias(c) if c in divisors else q(c))
    for name, (a, b) in differences.items():
        exprs.append((q(a) - q(b)).alias(name))
    return df.select(*exprs)
