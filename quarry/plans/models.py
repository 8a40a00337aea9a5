"""Parcel log-error models: split, scaling, fits, cross-validation and model selection.

All jobs start from the parcel model table (each sold parcel with its
earliest sale; five features; label ``logerror``). Training data is never
collected: fits are MLlib jobs or aggregates, and only coefficients,
metrics and per-fold sufficient statistics reach the driver. Inputs reused
by several fits are stored and persisted once and released afterwards. ``partitions``
sets how many partitions train a model; by default it follows from the rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import trees as T
from quarry.ml.boosting import AdaBoostR2Model, BoostedTrees, fit_adaboost_r2, fit_boosted_trees
from quarry.ml.deep_trees import DeepTrees, fit_deep_trees
from quarry.ml.evaluation import regression_metrics
from quarry.ml.features import (ScalerModel, contiguous_folds, fit_unit_variance, fit_zscore, hash_split, stage_split,
                                training_frame)
from quarry.ml.knn import knn_mean
from quarry.ml.linear import coefficients, cross_validated_r2, fit_least_squares, model_summary
from quarry.operators.profiling import describe
from quarry.operators.projections import union_all
from quarry.plans.parcels import LABEL, MODEL_FEATURES, model_table
from quarry.session import work_path
from quarry.sources.tables import read_table

# DuckDB form of the parcel model table, shared by the SQL checks below.
MODEL_TABLE_SQL = """
WITH s AS (
  SELECT parcelid, logerror, row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate, logerror) AS rn
  FROM parcel_sales),
m AS (
  SELECT p.parcelid, p.bathroomcnt, p.bedroomcnt, p.latitude, p.longitude, p.rawcensustractandblock, s.logerror
  FROM properties p JOIN s ON p.parcelid = s.parcelid WHERE s.rn = 1)
"""

# Models of the hold-out tournament, in tie-breaking order.
HOLDOUT_MODELS = ("linear_regression", "adaboost", "gradient_boosting", "decision_tree", "random_forest")
# Models of the cross-validation tournament, in tie-breaking order.
CV_MODELS = ("linear_regression", "random_forest", "knn")


def _split_model_table(spark: SparkSession, root: str, test_share: float, seed: int = 100) -> DataFrame:
    return hash_split(model_table(spark, root), "parcelid", test_share, seed)


# ---------------------------------------------------------------------------
# Split and scaling


def parcel_train_test_split(spark: SparkSession, root: str, test_share: float = 0.25, seed: int = 100,
                            path: str | None = None) -> DataFrame:
    """Repeatable train/test assignment, staged as a table partitioned by split and reloaded."""
    staged = stage_split(_split_model_table(spark, root, test_share, seed), path or work_path(spark, "split"))
    return staged.select("parcelid", "split")


def feature_scale_unit_variance(spark: SparkSession, root: str) -> DataFrame:
    """Each feature divided by its sample standard deviation (all rows are training rows)."""
    m = model_table(spark, root).select("parcelid", *MODEL_FEATURES)
    return fit_unit_variance(m, MODEL_FEATURES).transform(m)


FEATURE_SCALE_UNIT_VARIANCE_SQL = MODEL_TABLE_SQL + "SELECT parcelid, " + ", ".join(
    f"CASE WHEN stddev_samp({c}) OVER () = 0 OR stddev_samp({c}) OVER () IS NULL THEN 0.0 "
    f"ELSE {c} / stddev_samp({c}) OVER () END AS {c}" for c in MODEL_FEATURES) + " FROM m"


def feature_scale_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Each feature centred and divided by its population standard deviation (1 when 0)."""
    m = model_table(spark, root).select("parcelid", *MODEL_FEATURES)
    return fit_zscore(m, MODEL_FEATURES).transform(m)


FEATURE_SCALE_ZSCORE_SQL = MODEL_TABLE_SQL + "SELECT parcelid, " + ", ".join(
    f"({c} - avg({c}) OVER ()) / CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1.0 ELSE stddev_pop({c}) OVER () END "
    f"AS {c}" for c in MODEL_FEATURES) + " FROM m"


# ---------------------------------------------------------------------------
# Least squares


def linear_regression_fit(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Least-squares coefficients of log error on the five features, from the saved-and-reloaded model."""
    target = path or work_path(spark, "linear_model")
    fit_least_squares(model_table(spark, root), MODEL_FEATURES, LABEL).write().overwrite().save(target)
    loaded = PipelineModel.load(target)
    return spark.createDataFrame(coefficients(loaded, MODEL_FEATURES), "term string, coefficient double")


def linear_model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients and estimator parameters of the least-squares parcel model as name/value rows."""
    model = fit_least_squares(model_table(spark, root), MODEL_FEATURES, LABEL)
    return spark.createDataFrame(model_summary(model, MODEL_FEATURES), "name string, value string")


def score_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every parcel scored by the least-squares model fitted on all of them."""
    m = model_table(spark, root)
    model = fit_least_squares(m, MODEL_FEATURES, LABEL, prediction="predicted")
    return model.transform(m).select("parcelid", F.col(LABEL).alias("actual"), "predicted")


def regression_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """MAE, MSE, RMSE and R² of the least-squares parcel model on its own rows."""
    return regression_metrics(score_predictions(spark, root), "actual", "predicted")


def cross_validate_linear(spark: SparkSession, root: str, folds: int = 10) -> DataFrame:
    """R² of least squares on each of ten contiguous folds (by parcel id), and their mean as fold 0."""
    m = contiguous_folds(model_table(spark, root), "parcelid", folds)
    r2 = cross_validated_r2(m, MODEL_FEATURES, LABEL, "fold")
    vals = [v for v in r2.values() if v is not None]
    rows = [(int(f), r2[f]) for f in sorted(r2)] + [(0, sum(vals) / len(vals) if vals else None)]
    return spark.createDataFrame(rows, "fold int, r2 double")


def unsold_parcel_estimates(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Log error of every parcel never sold, estimated by the saved least-squares model of all sold ones.

    The final fit stacks the staged train and test rows, so how they were split doesn't matter."""
    target = path or work_path(spark, "unsold_parcels")
    staged = stage_split(_split_model_table(spark, root, 0.25), f"{target}/split")
    sold = union_all(staged.where("split = 'train'"), staged.where("split = 'test'"))
    fit_least_squares(sold, MODEL_FEATURES, LABEL, prediction="predicted").write().overwrite().save(f"{target}/model")
    unsold = read_table(spark, root, "properties").join(read_table(spark, root, "parcel_sales"), "parcelid", "left_anti")
    return PipelineModel.load(f"{target}/model").transform(unsold).select("parcelid", "predicted")


# ---------------------------------------------------------------------------
# Trees and boosting


def decision_tree_fit(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """One regression tree grown to the depth cap: its depth, leaves and training MSE."""
    m = training_frame(model_table(spark, root), partitions).persist()
    model = fit_deep_trees(m, MODEL_FEATURES, LABEL)
    depth, leaves = model.size()
    mse = regression_metrics(model.transform(m), LABEL, "prediction").first()["mse"]
    m.unpersist()
    return spark.createDataFrame([(depth, leaves, float(mse))], "depth int, n_leaves int, train_mse double")


def random_forest_fit(spark: SparkSession, root: str, trees: int = 100, depth: int = 10,
                      partitions: int | None = None) -> DataFrame:
    """A forest on the training split, scored on the test split against the training-mean predictor."""
    split = training_frame(_split_model_table(spark, root, 0.25), partitions).persist()
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    model = T.random_forest(MODEL_FEATURES, LABEL, trees, depth).fit(train)
    mae = regression_metrics(model.transform(test), LABEL, "prediction").first()["mae"]
    mean = train.agg(F.avg(LABEL)).first()[0]
    base = test.agg(F.avg(F.abs(F.col(LABEL) - F.lit(mean)))).first()[0]
    split.unpersist()
    return spark.createDataFrame([(trees, float(mae), float(base))], "n_trees int, test_mae double, baseline_mae double")


def gradient_boosting_fit(spark: SparkSession, root: str, rounds: int = 100, partitions: int | None = None) -> DataFrame:
    """Training MSE after each of the boosting rounds (depth-3 trees, rate 0.1)."""
    model = fit_boosted_trees(model_table(spark, root), MODEL_FEATURES, LABEL, rounds, partitions=partitions)
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(model.train_mse)], "round int, train_mse double")


def adaboost_r2_fit(spark: SparkSession, root: str, rounds: int = 50, path: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """AdaBoost.R2 rounds kept: loss and beta; the ensemble is saved and reloaded with its weights."""
    model = fit_adaboost_r2(model_table(spark, root), MODEL_FEATURES, LABEL, rounds=rounds, partitions=partitions)
    target = path or work_path(spark, "adaboost")
    model.save(spark, target)
    loaded = AdaBoostR2Model.load(spark, target)
    rows = [(i + 1, float(e), float(b)) for i, (e, b) in enumerate(zip(loaded.losses, loaded.betas))]
    return spark.createDataFrame(rows, "round int, avg_loss double, beta double")


# ---------------------------------------------------------------------------
# Nearest neighbours


def knn_regression(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Mean log error of the 5 nearest training parcels by raw latitude and longitude.

    Training parcels have ``parcelid % 5 != 0``; the others are queries.
    """
    m = model_table(spark, root)
    train = m.where(F.col("parcelid") % 5 != 0)
    queries = m.where(F.col("parcelid") % 5 == 0)
    return knn_mean(train, queries, ["latitude", "longitude"], LABEL, "parcelid", k)


KNN_REGRESSION_SQL = MODEL_TABLE_SQL + """,
q AS (SELECT parcelid, latitude, longitude FROM m WHERE parcelid % 5 = 0),
t AS (SELECT parcelid, latitude, longitude, logerror FROM m WHERE parcelid % 5 <> 0),
d AS (SELECT q.parcelid AS qid, t.logerror,
             row_number() OVER (PARTITION BY q.parcelid
               ORDER BY (q.latitude - t.latitude) ** 2 + (q.longitude - t.longitude) ** 2, t.parcelid) AS r
      FROM q, t)
SELECT qid AS parcelid, avg(logerror) AS prediction FROM d WHERE r <= 5 GROUP BY qid
"""


# ---------------------------------------------------------------------------
# Model selection


def _fit_named(name: str, train: DataFrame, features: list[str], partitions: int | None = None):
    if name == "linear_regression":
        return fit_least_squares(train, features, LABEL)
    if name == "adaboost":
        return fit_adaboost_r2(train, features, LABEL, rounds=50, depth=3, partitions=partitions)
    if name == "gradient_boosting":
        return fit_boosted_trees(train, features, LABEL, 100, 3, 0.1, partitions=partitions)
    if name == "decision_tree":
        return fit_deep_trees(train, features, LABEL)
    if name == "random_forest":
        return fit_deep_trees(train, features, LABEL, trees=100, bootstrap=True, bins=32)
    raise ValueError(name)


_OWN_MODELS = {"adaboost": AdaBoostR2Model, "gradient_boosting": BoostedTrees, "decision_tree": DeepTrees,
               "random_forest": DeepTrees}


def _save_model(spark: SparkSession, model, path: str) -> None:
    if isinstance(model, tuple(_OWN_MODELS.values())):
        model.save(spark, path)
    else:
        model.write().overwrite().save(path)


def score_with_winner(table: DataFrame, path: str) -> DataFrame:
    """``table`` with the ``prediction`` of the model that won the tournament stored at ``path``; its features come scaled."""
    spark = table.sparkSession
    name = spark.read.text(f"{path}/model/winner").first().value
    model = _OWN_MODELS[name].load(spark, f"{path}/model/{name}") if name in _OWN_MODELS \
        else PipelineModel.load(f"{path}/model/{name}")
    return model.transform(ScalerModel.load(spark, f"{path}/model/scaler").transform(table))


def holdout_tournament(spark: SparkSession, table: DataFrame, path: str, test_share: float = 0.25,
                       parallelism: int = 3, partitions: int | None = None) -> DataFrame:
    """Rank the five regressors by test MAE, refit the winner on all rows and save it with its scaler."""
    staged = training_frame(stage_split(hash_split(table, "parcelid", test_share, 100), f"{path}/staged"), partitions).persist()
    train_raw, test_raw = staged.where("split = 'train'"), staged.where("split = 'test'")
    scaler = fit_zscore(train_raw, MODEL_FEATURES)
    train, test = scaler.transform(train_raw).persist(), scaler.transform(test_raw).persist()

    def run(name):
        model = _fit_named(name, train, MODEL_FEATURES, partitions)
        return regression_metrics(model.transform(test), LABEL, "prediction").first()["mae"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        maes = dict(zip(HOLDOUT_MODELS, pool.map(run, HOLDOUT_MODELS)))
    winner = min(HOLDOUT_MODELS, key=lambda n: (maes[n], HOLDOUT_MODELS.index(n)))
    full_scaler = fit_zscore(staged, MODEL_FEATURES)
    final = _fit_named(winner, full_scaler.transform(staged), MODEL_FEATURES, partitions)
    full_scaler.save(spark, f"{path}/model/scaler")
    _save_model(spark, final, f"{path}/model/{winner}")
    spark.createDataFrame([(winner,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/model/winner")
    for df in (train, test, staged):
        df.unpersist()
    rows = [(n, float(maes[n]), n == winner) for n in HOLDOUT_MODELS]
    return spark.createDataFrame(rows, "model string, mae double, winner boolean")


def holdout_model_tournament(spark: SparkSession, root: str, path: str | None = None,
                             partitions: int | None = None) -> DataFrame:
    """Five regressors of parcel log error ranked by hold-out MAE; the winner refitted and saved."""
    return holdout_tournament(spark, model_table(spark, root), path or work_path(spark, "holdout"), partitions=partitions)


def _fold_scaled(df: DataFrame, folds: int) -> tuple[DataFrame, DataFrame]:
    """Training copies of each row for every other fold ``g`` and query rows, both z-scored
    with the statistics of fold ``g``'s training part (all folds but ``g``)."""
    cols = MODEL_FEATURES
    mean = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = [F.col(c) - F.lit(mean[c]) for c in cols]
    per = df.groupBy("fold").agg(F.count(F.lit(1)).alias("n"),
                                 *[F.sum(x).alias(f"s_{c}") for x, c in zip(centred, cols)],
                                 *[F.sum(x * x).alias(f"q_{c}") for x, c in zip(centred, cols)])
    per = per.persist()
    tot = per.agg(F.sum("n").alias("n"), *[F.sum(f"s_{c}").alias(f"s_{c}") for c in cols],
                  *[F.sum(f"q_{c}").alias(f"q_{c}") for c in cols]).first()
    exprs = [F.col("fold").alias("g")]
    for c in cols:
        n = F.lit(tot["n"]) - F.col("n")
        s = F.lit(tot[f"s_{c}"]) - F.col(f"s_{c}")
        qq = F.lit(tot[f"q_{c}"]) - F.col(f"q_{c}")
        m = s / n
        sd = F.sqrt(F.greatest(qq / n - m * m, F.lit(0.0)))
        exprs += [(m + F.lit(mean[c])).alias(f"m_{c}"), F.when(sd > 0, sd).otherwise(F.lit(1.0)).alias(f"sd_{c}")]
    fold_stats = F.broadcast(per.select(*exprs))
    ids = F.array(*[F.lit(i) for i in range(1, folds + 1)])
    train = (df.withColumn("g", F.explode(F.filter(ids, lambda x: x != F.col("fold"))))
               .join(fold_stats, "g"))
    queries = df.withColumn("g", F.col("fold")).join(fold_stats, "g")
    scale = [((F.col(c) - F.col(f"m_{c}")) / F.col(f"sd_{c}")).alias(c) for c in cols]
    keep = ["g", "parcelid", LABEL]
    return train.select(*keep, *scale), queries.select(*keep, *scale)


def _fold_r2(pred: DataFrame, group: str = "g") -> dict:
    err = F.col(LABEL) - F.col("prediction")
    rows = pred.groupBy(group).agg(F.sum(err * err).alias("sse"), (F.var_pop(LABEL) * F.count(F.lit(1))).alias("sst")).collect()
    return {r[group]: (None if not r["sst"] else 1.0 - r["sse"] / r["sst"]) for r in rows}


def cv_tournament(spark: SparkSession, table: DataFrame, folds: int = 10, parallelism: int = 4,
                  partitions: int | None = None) -> DataFrame:
    """Rank least squares, a forest and 5-NN by mean R² over contiguous folds (scaler fitted per fold)."""
    m = training_frame(contiguous_folds(table, "parcelid", folds), partitions).persist()
    results = {"linear_regression": cross_validated_r2(m, MODEL_FEATURES, LABEL, "fold")}

    train_rep, queries = _fold_scaled(m, folds)
    knn = knn_mean(train_rep, queries.drop(LABEL), MODEL_FEATURES, LABEL, "parcelid", 5, group="g")
    results["knn"] = _fold_r2(knn.join(queries.select("g", "parcelid", LABEL), ["g", "parcelid"]))

    def forest(f):
        train_raw = m.where(F.col("fold") != f)
        scaler = fit_zscore(train_raw, MODEL_FEATURES)
        model = T.random_forest(MODEL_FEATURES, LABEL, 100, 10).fit(scaler.transform(train_raw))
        pred = model.transform(scaler.transform(m.where(F.col("fold") == f))).withColumn("g", F.lit(f))
        return _fold_r2(pred)[f]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results["random_forest"] = dict(zip(range(1, folds + 1), pool.map(forest, range(1, folds + 1))))
    m.unpersist()
    means = {}
    for name in CV_MODELS:
        vals = [v for v in results[name].values() if v is not None]
        means[name] = sum(vals) / len(vals) if vals else None
    winner = max(CV_MODELS, key=lambda n: (means[n] if means[n] is not None else float("-inf"), -CV_MODELS.index(n)))
    rows = [(n, means[n], n == winner) for n in CV_MODELS]
    return spark.createDataFrame(rows, "model string, mean_r2 double, winner boolean")


def cv_model_tournament(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Three regressors of parcel log error ranked by mean R² over ten contiguous folds."""
    return cv_tournament(spark, model_table(spark, root), partitions=partitions)


def regression_report(spark: SparkSession, root: str, test_share: float = 0.3, path: str | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Profile the model table, fit a forest on a 70/30 split, save it, and report test metrics."""
    target = path or work_path(spark, "regression_report")
    split = training_frame(_split_model_table(spark, root, test_share), partitions).persist()
    cols = MODEL_FEATURES + [LABEL]
    quart = split.agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 10000).alias(c) for c in cols])
    q = quart.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c)[0].alias("q1"),
                                                  F.col(c)[1].alias("median"), F.col(c)[2].alias("q3"))
                                         for c in cols])))
    describe(split, cols).join(q, "column_name").write.mode("overwrite").parquet(f"{target}/profile")
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    model = T.random_forest(MODEL_FEATURES, LABEL, 100, 10).fit(train)
    model.write().overwrite().save(f"{target}/model")
    metrics = regression_metrics(model.transform(test), LABEL, "prediction").first()
    n_train, n_test = train.count(), test.count()
    split.unpersist()
    return spark.createDataFrame([(n_train, n_test, metrics["mae"], metrics["mse"], metrics["rmse"], metrics["r2"])],
                                 "n_train bigint, n_test bigint, mae double, mse double, rmse double, r2 double")
