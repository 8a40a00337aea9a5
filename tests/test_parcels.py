import pytest
from pyspark.sql import functions as F

from quarry.operators.cleaning import drop_sparse_columns, fit_modes
from quarry.operators.profiling import exact_quantiles, histogram
from quarry.plans import parcels as P
from tests.sqlcheck import assert_same, duck

CASES = [
    (P.parcel_join_dedup, P.PARCEL_JOIN_DEDUP_SQL),
    (P.property_null_profile, P.PROPERTY_NULL_PROFILE_SQL),
    (P.sparse_column_report, P.SPARSE_COLUMN_REPORT_SQL),
    (P.property_mode_impute, P.PROPERTY_MODE_IMPUTE_SQL),
    (P.property_rescale, P.PROPERTY_RESCALE_SQL),
    (P.land_use_label_encode, P.LAND_USE_LABEL_ENCODE_SQL),
    (P.parcel_describe, P.PARCEL_DESCRIBE_SQL),
    (P.logerror_quartiles_exact, P.LOGERROR_QUARTILES_EXACT_SQL),
    (P.logerror_histogram, P.LOGERROR_HISTOGRAM_SQL),
    (P.parcel_density_grid, P.PARCEL_DENSITY_GRID_SQL),
    (P.parcel_pairwise_correlation, P.PARCEL_PAIRWISE_CORRELATION_SQL),
    (P.sqft_tax_linear_trend, P.SQFT_TAX_LINEAR_TREND_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def test_approx_quartiles_within_rank_error(spark, sf):
    got = P.logerror_quartiles_approx(spark, sf).first()
    vals = sorted(r[0] for r in duck(sf).sql("SELECT logerror FROM parcel_sales").fetchall())
    n = len(vals)
    for p, v in zip([0.25, 0.5, 0.75], got):
        assert v in vals
        assert sum(x < v for x in vals) <= p * n + 0.01 * n
        assert sum(x <= v for x in vals) >= p * n - 0.01 * n


def test_exact_quantiles_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    res = exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert (res["n"], res[0.25], res[0.5], res[0.75]) == (4, 1.75, 2.5, 3.25)


def test_histogram_constant_column_goes_to_bin_zero(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = {r["bin"]: r["n"] for r in histogram(df, "v", 4).collect()}
    assert rows == {0: 2, 1: 0, 2: 0, 3: 0}


def test_modes_tie_to_smallest_and_all_null_stays(spark):
    df = spark.createDataFrame([(2, "b", None), (1, "a", None), (3, "b", None), (2, "a", None), (1, None, None),
                                (3, None, None), (None, None, None)], "x long, s string, z double")
    model = fit_modes(df)
    assert model.modes == {"x": 1, "s": "a", "z": None}
    out = model.transform(df).collect()
    assert out[-1]["x"] == 1 and out[-1]["s"] == "a" and out[-1]["z"] is None


def test_sparse_columns_keep_equal_share(spark):
    rows = [(i, None if i < 6 else 1.0, None if i < 7 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    report, kept = drop_sparse_columns(df, 0.6)
    assert kept.columns == ["k", "a"]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_prepare_features_clean_and_keyed(spark, request, which):
    root = request.getfixturevalue(which)
    out = P.prepare_parcel_features(spark, root)
    assert "parcelid" in out.columns and "yeardifference" in out.columns
    assert not {"assessmentyear", "yearbuilt", "transactiondate", "censustractandblock",
                "propertycountylandusecode", "propertycountylandusecode_labels"} & set(out.columns)
    assert all(f.dataType.simpleString() != "string" for f in out.schema.fields)
    assert out.count() == P.model_table(spark, root).count() == out.select("parcelid").distinct().count()
    row = out.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in out.columns]).first()
    report = {r["column_name"]: r["dropped"] for r in P.sparse_column_report(spark, root).collect()}
    for c in out.columns:
        assert report.get(c, False) is False
    assert all(v == 0 for k, v in row.asDict().items() if k != "yeardifference")


def test_drop_sparse_property_columns(spark, sf):
    report = {r["column_name"]: r["dropped"] for r in P.sparse_column_report(spark, sf).collect()}
    kept = P.drop_sparse_property_columns(spark, sf).columns
    assert set(kept) == {c for c, d in report.items() if not d}


def test_modes_of_large_integers_are_exact(spark):
    big = 2 ** 60
    df = spark.createDataFrame([(big + 1,), (big + 1,), (big,), (None,)], "x long")
    assert fit_modes(df).modes == {"x": big + 1}


def test_mode_model_round_trip(spark, tmp_path):
    from quarry.operators.cleaning import ModeImputerModel
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "a")], "x long, s string")
    model = fit_modes(df)
    model.save(spark, str(tmp_path / "modes"))
    again = ModeImputerModel.load(spark, str(tmp_path / "modes"))
    assert again.modes == model.modes
    assert again.transform(df).collect() == model.transform(df).collect()


def test_only_columns_with_gaps_get_a_mode(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, None, float("nan")), (3, "a", 2.0)], "k long, s string, x double")
    assert fit_modes(df).modes == {"s": "a", "x": 2.0}
    assert fit_modes(df, ["k"]).modes == {"k": 1}
    assert fit_modes(df.select("k")).transform(df).count() == 3
