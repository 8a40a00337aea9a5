"""Python functions as SQL and column expressions.

Python runs outside whole-stage code generation, so these are for logic the
built-in functions cannot state. The vectorised (Arrow batch) form is the
default; the row-at-a-time form is kept for functions that need it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType


def _square_long_udf():
    # Built inside a function so that Spark ships the body with the task
    # instead of importing this module on each worker.
    def square(s: pd.Series) -> pd.Series:
        v = s.astype("Int64")
        return v * v
    return F.pandas_udf(square, LongType())


# Square of a long, vectorised; null in, null out.
square_long = _square_long_udf()


def _plain_text_udf():
    def plain(s: pd.Series) -> pd.Series:
        from unicodedata import category, normalize

        def bare(text):
            if text is None:
                return None
            kept = text if text.isascii() else "".join(c for c in normalize("NFD", text) if category(c) != "Mn")
            return " ".join(kept.lower().split())
        return s.map(bare)
    return F.pandas_udf(plain, StringType())


# Text in lower case without accents, each run of white space one space and none at the ends; null stays null.
plain_text = _plain_text_udf()


def register_sql(spark: SparkSession, name: str, fn=square_long) -> None:
    """Make a vectorised UDF callable from SQL under ``name``."""
    spark.udf.register(name, fn)


def row_udf(fn, return_type: DataType):
    """A row-at-a-time Python function as a column expression (Arrow-optimised), null-safe."""
    return F.udf(lambda x: None if x is None else fn(x), return_type, useArrow=True)


def quantity_squared(lines: DataFrame, spark: SparkSession) -> DataFrame:
    """Each line with ``quantidade_sq``, computed by the SQL-registered UDF."""
    register_sql(spark, "quantity_squared")
    return spark.sql("SELECT idvenda, idproduto, quantidade, quantity_squared(quantidade) AS quantidade_sq "
                     "FROM {lines}", lines=lines)
