"""Parcel attribute and sale tables: cleaning, profiling and distribution reports.

``properties`` has one row per parcel; ``parcel_sales`` may hold several sales
per parcel. The model table joins each parcel to its earliest sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.operators.cleaning import (drop_sparse_columns, first_per_key, fit_modes, null_counts, rescale_features,
                                      sparse_columns)
from quarry.operators.profiling import (describe, density_grid, exact_quantiles, histogram, linear_trend,
                                        pairwise_correlation)
from quarry.session import work_path
from quarry.sinks.files import write_parquet
from quarry.sources.tables import read_table

# Features and label of the parcel model table.
MODEL_FEATURES = ["bathroomcnt", "bedroomcnt", "latitude", "longitude", "rawcensustractandblock"]
LABEL = "logerror"


def earliest_sales(properties: DataFrame, sales: DataFrame) -> DataFrame:
    """Each known parcel with its earliest sale (then smallest log error).

    Sales are reduced to one per parcel before the join; dates are
    ``yyyy-MM-dd`` text, so text order is date order.
    """
    first = first_per_key(sales.select("parcelid", "transactiondate", "logerror"), ["parcelid"],
                          ["transactiondate", "logerror"])
    return properties.join(first, "parcelid", "inner")


def parcel_join_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Parcels joined to their sales, one (the earliest) sale per parcel."""
    props = read_table(spark, root, "properties")
    out = earliest_sales(props, read_table(spark, root, "parcel_sales"))
    return out.select(*props.columns, "logerror", "transactiondate")


PARCEL_JOIN_DEDUP_SQL = """
WITH s AS (
  SELECT parcelid, logerror, transactiondate,
         row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate, logerror) AS rn
  FROM parcel_sales)
SELECT p.*, s.logerror, s.transactiondate FROM properties p JOIN s ON p.parcelid = s.parcelid WHERE s.rn = 1
"""


def model_table(spark: SparkSession, root: str) -> DataFrame:
    """parcelid, the five model features and the label, one row per sold parcel."""
    out = earliest_sales(read_table(spark, root, "properties").select("parcelid", *MODEL_FEATURES),
                         read_table(spark, root, "parcel_sales"))
    return out.select("parcelid", *MODEL_FEATURES, LABEL)


def property_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the parcel attribute table: type, null count, non-null count."""
    return null_counts(read_table(spark, root, "properties")).drop("row_count")


_PROPERTY_COLUMNS = [("parcelid", "bigint"), ("propertycountylandusecode", "string")] + [
    (c, "double") for c in ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet",
                            "poolcnt", "garagecarcnt", "yearbuilt", "assessmentyear", "latitude", "longitude",
                            "rawcensustractandblock", "censustractandblock", "taxvaluedollarcnt"]]


def _missing_sql(c: str, t: str) -> str:
    return f"{c} IS NULL OR isnan({c})" if t == "double" else f"{c} IS NULL"


PROPERTY_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT(*) FILTER (WHERE {_missing_sql(c, t)}) AS null_count, "
    f"COUNT(*) - COUNT(*) FILTER (WHERE {_missing_sql(c, t)}) AS non_null_count FROM properties"
    for c, t in _PROPERTY_COLUMNS)


def sparse_column_report(spark: SparkSession, root: str, limit: float = 0.6) -> DataFrame:
    """Which parcel attribute columns to drop: null count above ``limit`` of the rows."""
    return sparse_columns(read_table(spark, root, "properties"), limit)


def drop_sparse_property_columns(spark: SparkSession, root: str, limit: float = 0.6) -> DataFrame:
    """The parcel attribute table without the columns the report drops."""
    return drop_sparse_columns(read_table(spark, root, "properties"), limit)[1]


SPARSE_COLUMN_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {_missing_sql(c, t)}) AS null_count, "
    f"COUNT(*) FILTER (WHERE {_missing_sql(c, t)}) > 0.6 * COUNT(*) AS dropped FROM properties"
    for c, t in _PROPERTY_COLUMNS)


def property_mode_impute(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Missing parcel attributes, text included, filled with each column's mode.

    The fitted modes are stored at ``model_path`` (under the shared work
    folder by default) so that scoring data is filled with the same values.
    """
    props = read_table(spark, root, "properties")
    model = fit_modes(props)
    model.save(spark, model_path or work_path(spark, "parcel_modes"))
    return model.transform(props)


def _mode_sql(c: str, t: str) -> str:
    order = f"{c} ASC"
    return (f"(SELECT {c} FROM (SELECT {c}, COUNT(*) AS n FROM properties WHERE NOT ({_missing_sql(c, t)}) "
            f"GROUP BY {c}) ORDER BY n DESC, {order} LIMIT 1)")


PROPERTY_MODE_IMPUTE_SQL = "SELECT parcelid, " + ", ".join(
    f"CASE WHEN {_missing_sql(c, t)} THEN {_mode_sql(c, t)} ELSE {c} END AS {c}"
    for c, t in _PROPERTY_COLUMNS if c != "parcelid") + " FROM properties"


def property_rescale(spark: SparkSession, root: str) -> DataFrame:
    """Building age from assessment and build years; coordinates and census codes rescaled."""
    props = read_table(spark, root, "properties")
    return rescale_features(
        props, differences={"yeardifference": ("assessmentyear", "yearbuilt")},
        divisors={"latitude": 1e6, "longitude": 1e6, "censustractandblock": 1e12, "rawcensustractandblock": 1e6},
        drop=["assessmentyear", "yearbuilt"])


PROPERTY_RESCALE_SQL = """
SELECT parcelid, propertycountylandusecode, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet,
       lotsizesquarefeet, poolcnt, garagecarcnt, latitude / 1e6 AS latitude, longitude / 1e6 AS longitude,
       rawcensustractandblock / 1e6 AS rawcensustractandblock, censustractandblock / 1e12 AS censustractandblock,
       taxvaluedollarcnt, assessmentyear - yearbuilt AS yeardifference
FROM properties
"""


def fit_land_use_codes(props: DataFrame, col: str = "propertycountylandusecode"):
    """String indexer over the distinct codes in ascending order (kept for scoring)."""
    from pyspark.ml.feature import StringIndexer
    return StringIndexer(inputCol=col, outputCol=f"{col}_labels", stringOrderType="alphabetAsc",
                         handleInvalid="keep").fit(props.select(col))


def encode_labels(model, df: DataFrame, col: str = "propertycountylandusecode") -> DataFrame:
    """0-based code ranks; a null or unseen code gives null."""
    out = f"{col}_labels"
    n = len(model.labelsArray[0])
    indexed = model.transform(df)
    return indexed.withColumn(out, F.when(F.col(col).isNotNull() & (F.col(out) < n), F.col(out).cast("int")))


def land_use_label_encode(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Land-use code text replaced by its 0-based rank among the sorted distinct codes.

    The code list (a string indexer) is stored at ``model_path`` so that
    scoring data gets the same labels; unseen codes map to null.
    """
    props = read_table(spark, root, "properties").select("parcelid", "propertycountylandusecode")
    model = fit_land_use_codes(props)
    model.write().overwrite().save(model_path or work_path(spark, "land_use_codes"))
    return encode_labels(model, props).select("parcelid", "propertycountylandusecode_labels")


LAND_USE_LABEL_ENCODE_SQL = """
WITH codes AS (
  SELECT c, CAST(row_number() OVER (ORDER BY c) - 1 AS INTEGER) AS label
  FROM (SELECT DISTINCT propertycountylandusecode AS c FROM properties WHERE propertycountylandusecode IS NOT NULL))
SELECT p.parcelid, codes.label AS propertycountylandusecode_labels
FROM properties p LEFT JOIN codes ON p.propertycountylandusecode = codes.c
"""


def parcel_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each double column."""
    props = read_table(spark, root, "properties")
    cols = [f.name for f in props.schema.fields if isinstance(f.dataType, DoubleType)]
    return describe(props, cols)


PARCEL_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) FILTER (WHERE NOT isnan({c})) AS n, "
    f"AVG({c}) FILTER (WHERE NOT isnan({c})) AS mean, STDDEV_SAMP({c}) FILTER (WHERE NOT isnan({c})) AS stddev, "
    f"MIN({c}) FILTER (WHERE NOT isnan({c})) AS min, MAX({c}) FILTER (WHERE NOT isnan({c})) AS max FROM properties"
    for c, t in _PROPERTY_COLUMNS if t == "double")


def logerror_quartiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of log error, interpolated at ``(n - 1) * p``."""
    probs = [0.25, 0.5, 0.75]
    res = exact_quantiles(read_table(spark, root, "parcel_sales"), "logerror", probs)
    return spark.createDataFrame([(res["n"], res[0.25], res[0.5], res[0.75])],
                                 "n bigint, q1 double, median double, q3 double")


LOGERROR_QUARTILES_EXACT_SQL = """
SELECT COUNT(logerror) AS n, quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.5) AS median,
       quantile_cont(logerror, 0.75) AS q3
FROM parcel_sales
"""


def logerror_quartiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of log error; each is an actual value within 1/accuracy in rank."""
    qs = F.percentile_approx("logerror", [0.25, 0.5, 0.75], accuracy)
    return (read_table(spark, root, "parcel_sales").agg(qs.alias("q"))
            .select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def logerror_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Counts of log error in equal-width bins from min to max."""
    return histogram(read_table(spark, root, "parcel_sales"), "logerror", bins)


LOGERROR_HISTOGRAM_SQL = """
WITH s AS (SELECT MIN(logerror) AS lo, MAX(logerror) AS hi, (MAX(logerror) - MIN(logerror)) / 20 AS w FROM parcel_sales),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20)),
v AS (
  SELECT CASE WHEN s.w = 0 THEN 0 ELSE
           least(19, greatest(0, CAST(floor((x.logerror - s.lo) / s.w) AS INTEGER)
             - CASE WHEN x.logerror < s.lo + CAST(floor((x.logerror - s.lo) / s.w) AS INTEGER) * s.w THEN 1 ELSE 0 END
             + CASE WHEN x.logerror >= s.lo + (CAST(floor((x.logerror - s.lo) / s.w) AS INTEGER) + 1) * s.w THEN 1 ELSE 0 END))
         END AS bin
  FROM parcel_sales x, s)
SELECT b.bin, s.lo + b.bin * s.w AS bin_lo, s.lo + (b.bin + 1) * s.w AS bin_hi,
       (SELECT COUNT(*) FROM v WHERE v.bin = b.bin) AS n
FROM b, s
"""


def parcel_density_grid(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Parcel counts in a grid of longitude (x) by latitude (y) cells."""
    return density_grid(read_table(spark, root, "properties"), "longitude", "latitude", bins)


def _grid_sql(v: str, lo: str, w: str) -> str:
    b = f"CAST(floor(({v} - {lo}) / {w}) AS INTEGER)"
    return (f"CASE WHEN {w} = 0 THEN 0 ELSE least(9, greatest(0, {b} - CASE WHEN {v} < {lo} + {b} * {w} THEN 1 ELSE 0 END"
            f" + CASE WHEN {v} >= {lo} + ({b} + 1) * {w} THEN 1 ELSE 0 END)) END")


PARCEL_DENSITY_GRID_SQL = f"""
WITH p AS (SELECT latitude, longitude FROM properties WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
s AS (SELECT MIN(longitude) AS x0, (MAX(longitude) - MIN(longitude)) / 10 AS wx,
             MIN(latitude) AS y0, (MAX(latitude) - MIN(latitude)) / 10 AS wy FROM p)
SELECT {_grid_sql('p.longitude', 's.x0', 's.wx')} AS cell_x, {_grid_sql('p.latitude', 's.y0', 's.wy')} AS cell_y,
       COUNT(*) AS n
FROM p, s GROUP BY 1, 2
"""

CORRELATED_ATTRIBUTES = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt"]


def parcel_pairwise_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of each pair of the main parcel attributes."""
    return pairwise_correlation(read_table(spark, root, "properties"), CORRELATED_ATTRIBUTES)


PARCEL_PAIRWISE_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"covar_samp({a}, {b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) / "
    f"NULLIF(stddev_samp({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) * "
    f"stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL), 0) AS r FROM properties"
    for i, a in enumerate(CORRELATED_ATTRIBUTES) for b in CORRELATED_ATTRIBUTES[i + 1:])


def sqft_tax_linear_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of assessed tax value against finished floor area."""
    return linear_trend(read_table(spark, root, "properties"), "calculatedfinishedsquarefeet", "taxvaluedollarcnt")


SQFT_TAX_LINEAR_TREND_SQL = """
SELECT CAST(regr_count(taxvaluedollarcnt, calculatedfinishedsquarefeet) AS BIGINT) AS n,
       regr_slope(taxvaluedollarcnt, calculatedfinishedsquarefeet) AS slope,
       regr_intercept(taxvaluedollarcnt, calculatedfinishedsquarefeet) AS intercept
FROM properties
"""


def prepare_features(props: DataFrame, sales: DataFrame, limit: float = 0.6) -> DataFrame:
    """Raw parcel tables to a clean numeric table, step by step in a fixed order.

    Join each parcel to its sales and keep the earliest; drop columns with more
    than ``limit`` of values missing; derive building age and rescale
    coordinates and census codes (dropping the year and date inputs); fill
    remaining gaps with each column's mode; replace text columns by their
    0-based code ranks; finally drop the census block code and the land-use
    labels. ``parcelid`` is kept as the table's key. Each value-dependent
    step (which columns, which modes, which codes) is one small aggregate.
    """
    spark, path = props.sparkSession, work_path(props.sparkSession, "sold_parcels")
    # The joined table is stored once; every step below that learns from the rows reads it there.
    write_parquet(earliest_sales(props, sales), path)
    first = spark.read.parquet(path)
    _, kept = drop_sparse_columns(first, limit)
    present = set(kept.columns)
    divisors = {c: d for c, d in {"latitude": 1e6, "longitude": 1e6, "censustractandblock": 1e12,
                                  "rawcensustractandblock": 1e6}.items() if c in present}
    diffs = {"yeardifference": ("assessmentyear", "yearbuilt")} if {"assessmentyear", "yearbuilt"} <= present else {}
    rescaled = rescale_features(kept, diffs, divisors, ["assessmentyear", "yearbuilt", "transactiondate"])
    filled = fit_modes(rescaled).transform(rescaled)
    text_cols = [f.name for f in filled.schema.fields if f.dataType.simpleString() == "string"]
    for c in text_cols:
        filled = encode_labels(fit_land_use_codes(filled, c), filled, c).drop(c)
    return filled.drop("censustractandblock", "propertycountylandusecode_labels")


def prepare_parcel_features(spark: SparkSession, root: str) -> DataFrame:
    """The clean numeric parcel table used for modelling, from the raw attribute and sale tables."""
    return prepare_features(read_table(spark, root, "properties"), read_table(spark, root, "parcel_sales"))
