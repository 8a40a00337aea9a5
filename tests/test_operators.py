"""Small operators on rows built by the tests."""

import datetime as dt
import json
import uuid

import pandas as pd
import pytest
from pyspark.sql.types import LongType
from quarry.functions.pandas_bridge import from_local, slice_by_label, to_local, to_pandas_on_spark, to_spark
from quarry.functions.udfs import register_sql, row_udf, square_long
from quarry.operators.cleaning import first_per_key
from quarry.operators.profiling import word_count
from quarry.operators.projections import apply_mapping, sql_over_frames, sql_over_views, union_all, union_by_name


def test_apply_mapping_selects_renames_casts(spark):
    df = spark.createDataFrame([("1", "2.5", "x")], "a string, b string, c string")
    out = apply_mapping(df, [("a", "id", "bigint"), ("b", "price", "double")])
    assert out.columns == ["id", "price"] and out.first() == (1, 2.5)


def test_union_by_name_fills_missing_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([(1,), (1,)], "id long")
    rows = sorted(union_by_name([a, b]).collect(), key=lambda r: (r["s"] is None, r["s"]))
    assert [tuple(r) for r in rows] == [(1, "x"), (1, None), (1, None)]
    assert union_all(b, b).count() == 4


def test_sql_over_frames_and_views(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k long, v double")
    assert sql_over_frames(spark, "SELECT sum(v) AS s FROM {t}", t=df).first()["s"] == 30.0
    assert sql_over_views(spark, "SELECT max(k) AS m FROM frame_t", frame_t=df).first()["m"] == 2


def test_pandas_bridge_and_label_slice(spark):
    df = from_local(spark, pd.DataFrame({"k": [3, 1, 2], "v": ["c", "a", "b"]}))
    ps = to_pandas_on_spark(df, index_col="k")
    assert list(slice_by_label(ps, 1, 2)["v"].to_numpy()) == ["a", "b"]
    back = to_spark(ps, index_col="k")
    assert sorted(back.columns) == ["k", "v"]
    assert len(to_local(df, 3)) == 3
    with pytest.raises(ValueError):
        to_local(df, 2)


def test_first_per_key_orders_and_collapses_repeats(spark):
    df = spark.createDataFrame([(1, "2016-02-01", 0.5), (1, "2016-01-01", 0.9), (1, "2016-01-01", 0.1),
                                (1, "2016-01-01", 0.1), (None, "2016-01-01", 0.0)], "k long, d string, v double")
    rows = {r["k"]: (r["d"], r["v"]) for r in first_per_key(df, ["k"], ["d", "v"]).collect()}
    assert rows == {1: ("2016-01-01", 0.1), None: ("2016-01-01", 0.0)}


def test_udf_forms_null_safe(spark):
    df = spark.createDataFrame([(3,), (None,), (-2,)], "q long")
    assert [r[0] for r in df.select(square_long("q")).collect()] == [9, None, 4]
    register_sql(spark, "sq_test")
    assert [r[0] for r in spark.sql("SELECT sq_test(q) FROM {t}", t=df).collect()] == [9, None, 4]
    cube = row_udf(lambda x: x ** 3, LongType())
    assert [r[0] for r in df.select(cube("q")).collect()] == [27, None, -8]


def test_word_count_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",)], "t string")
    assert {r["word"]: r["n"] for r in word_count(df, "t").collect()} == {"a": 1, "": 2, "b": 1}
