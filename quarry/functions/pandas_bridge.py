"""Moving between Spark, pandas-on-Spark and local pandas frames.

pandas-on-Spark frames keep the pandas API while the data stays distributed;
``index_col`` names the column that becomes the index. Only
:func:`to_local` brings rows to the driver, and it requires a row bound. Whole
numbers stay whole beside nulls in all of them.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


# Local column types that can hold a null beside whole numbers.
_WHOLE = {pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype(), pa.int16(): pd.Int16Dtype(), pa.int8(): pd.Int8Dtype()}


def to_pandas_on_spark(df: DataFrame, index_col: str | None = None):
    """A distributed pandas-API view of ``df``, indexed by ``index_col``."""
    return df.pandas_api(index_col=index_col)


def to_spark(psdf, index_col: str | None = None) -> DataFrame:
    """Back to a Spark DataFrame, keeping the index as a column when named."""
    return psdf.to_spark(index_col=index_col)


def from_local(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """A local pandas frame as a Spark DataFrame (Arrow transfer)."""
    return spark.createDataFrame(pdf)


def to_local(df: DataFrame, max_rows: int) -> pd.DataFrame:
    """At most ``max_rows`` rows as a local pandas frame; raises if there are more."""
    head = df.limit(max_rows + 1).toArrow().to_pandas(types_mapper=_WHOLE.get)
    if len(head) > max_rows:
        raise ValueError(f"more than {max_rows} rows; keep the frame distributed")
    return head


def slice_by_label(psdf, lo, hi):
    """Rows whose index lies in ``[lo, hi]`` (both ends included), on a sorted index."""
    return psdf.sort_index().loc[lo:hi]
