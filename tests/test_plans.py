"""Plan shape: pushdown, pruning, broadcast only where checked, no all-pairs joins."""

import contextlib
import io

import pytest

from quarry.plans import models, parcels, retail


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


@pytest.mark.parametrize("fn", [retail.top_five_categories_per_year, retail.seller_revenue_by_year,
                                retail.supplier_growth_2020_2021, retail.lines_below_list_price,
                                retail.sales_by_state_and_status, parcels.parcel_join_dedup,
                                models.knn_regression, retail.shopper_directory_order])
def test_no_cartesian_or_nested_loop(spark, sf, fn):
    plan = _plan(fn(spark, sf))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, sf):
    plan = _plan(retail.shopper_slice_by_label(spark, sf))
    assert "PushedFilters: [IsNotNull(idcliente), GreaterThanOrEqual(idcliente,500000100)" in plan


def test_projection_pruned_at_scan(spark, sf):
    plan = _plan(retail.product_sales_totals(spark, sf))
    assert "ReadSchema: struct<idproduto:bigint,quantidade:bigint,valortotal:double>" in plan


def test_directory_order_has_no_global_window(spark, sf):
    plan = _plan(retail.shopper_directory_order(spark, sf)).split("== Physical Plan ==")[1]
    assert "row_number" not in plan


def test_top_n_uses_group_limit(spark, sf):
    plan = _plan(retail.top_five_categories_per_year(spark, sf))
    assert "WindowGroupLimit" in plan


def test_first_sale_per_parcel_is_an_aggregate(spark, sf):
    plan = _plan(parcels.parcel_join_dedup(spark, sf))
    assert "min_by" in plan and "Window" not in plan


def test_sequential_id_after_a_shuffle_is_gap_free(spark):
    from pyspark.sql import functions as F

    from quarry.operators.windows import sequential_id
    df = (spark.range(5000).withColumn("k", (F.col("id") * 7919) % 1000)
          .repartition(13, "k").groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")))
    out = sequential_id(df, [F.col("n").desc(), F.col("k").asc()], "pos", partitions=6).collect()
    assert sorted(r["pos"] for r in out) == list(range(1, len(out) + 1))
    ordered = sorted(out, key=lambda r: r["pos"])
    assert [(r["n"], r["k"]) for r in ordered] == sorted(((r["n"], r["k"]) for r in out), key=lambda t: (-t[0], t[1]))
