"""AdaBoost.R2 (Drucker, 1997) and squared-loss gradient boosting over MLlib regression trees.

MLlib has no AdaBoost, so each round fits a ``DecisionTreeRegressor`` with a
weight column. Per round, one aggregate over the predictions gives the
largest absolute error and the weighted mean of the linear loss
``L = |error| / max |error|``; ``beta = e / (1 - e)`` and the weights are
multiplied by ``beta^(1 - L)`` (renormalised) in a projection. Weighting
replaces the paper's resampling. The training frame is checkpointed to the
shared checkpoint folder every few rounds to cut the growing lineage.

Prediction is the median of the trees' predictions weighted by
``ln(1/beta)``, computed with array functions inside the JVM.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.features import training_frame
from quarry.session import checkpoint_root

# Weight given to a round that fit the training rows exactly (beta = 0).
_PERFECT_WEIGHT = 1e12


@dataclass
class AdaBoostR2Model:
    features: list[str]
    trees: list = field(default_factory=list)
    betas: list[float] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)

    def weights(self) -> list[float]:
        return [(_PERFECT_WEIGHT if b <= 0 else math.log(1.0 / b)) for b in self.betas]

    def transform(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        """Rows of ``df`` with the weighted-median prediction of the ensemble."""
        scored = VectorAssembler(inputCols=self.features, outputCol="_fv").transform(df)
        for t, tree in enumerate(self.trees):
            scored = tree.copy().setFeaturesCol("_fv").setPredictionCol(f"_p{t}").transform(scored)
        pairs = F.array(*[F.struct(F.col(f"_p{t}").alias("p"), F.lit(w).alias("w"))
                          for t, w in enumerate(self.weights())])
        half = sum(self.weights()) / 2
        # One pass over the sorted predictions; the first to reach half the weight stays.
        start = F.struct(F.lit(0.0).alias("w"), F.lit(None).cast("double").alias("p"))
        median = F.aggregate(F.array_sort("_pairs"), start, lambda s, x: F.struct(
            (s["w"] + x["w"]).alias("w"),
            F.when(s["p"].isNull() & (s["w"] + x["w"] >= half), x["p"]).otherwise(s["p"]).alias("p")), lambda s: s["p"])
        out = scored.withColumn("_pairs", pairs).withColumn(prediction, median)
        return out.drop("_fv", "_pairs", *[f"_p{t}" for t in range(len(self.trees))])

    def save(self, spark: SparkSession, path: str) -> None:
        for t, tree in enumerate(self.trees):
            tree.write().overwrite().save(f"{path}/tree_{t}")
        meta = json.dumps({"features": self.features, "betas": self.betas, "losses": self.losses})
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "AdaBoostR2Model":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        trees = [DecisionTreeRegressionModel.load(f"{path}/tree_{t}") for t in range(len(meta["betas"]))]
        return AdaBoostR2Model(meta["features"], trees, meta["betas"], meta["losses"])


@dataclass
class BoostedTrees:
    """Squared-loss boosting: a start value plus ``rate`` times each tree's prediction."""

    features: list[str]
    start: float
    rate: float
    trees: list = field(default_factory=list)
    train_mse: list[float] = field(default_factory=list)

    def transform(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        scored = VectorAssembler(inputCols=self.features, outputCol="_fv").transform(df)
        for t, tree in enumerate(self.trees):
            scored = tree.copy().setFeaturesCol("_fv").setPredictionCol(f"_p{t}").transform(scored)
        total = F.aggregate(F.array(*[F.col(f"_p{t}") for t in range(len(self.trees))]), F.lit(0.0), lambda s, x: s + x)
        return (scored.withColumn(prediction, F.lit(self.start) + F.lit(self.rate) * total)
                .drop("_fv", *[f"_p{t}" for t in range(len(self.trees))]))

    def save(self, spark: SparkSession, path: str) -> None:
        for t, tree in enumerate(self.trees):
            tree.write().overwrite().save(f"{path}/tree_{t}")
        meta = json.dumps({"features": self.features, "start": self.start, "rate": self.rate, "train_mse": self.train_mse})
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BoostedTrees":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        trees = [DecisionTreeRegressionModel.load(f"{path}/tree_{t}") for t in range(len(meta["train_mse"]))]
        return BoostedTrees(meta["features"], meta["start"], meta["rate"], trees, meta["train_mse"])


def fit_boosted_trees(train: DataFrame, features: list[str], label: str, rounds: int = 100, depth: int = 3,
                      rate: float = 0.1, max_bins: int = 32, seed: int = 7, checkpoint_every: int = 10,
                      partitions: int | None = None) -> BoostedTrees:
    """Start from the label's mean; each round fits a tree to what is left and takes ``rate`` of it.

    ``partitions`` as in :func:`quarry.ml.features.training_frame`."""
    checkpoint_root(train.sparkSession)
    train = training_frame(train, partitions)
    start = float(train.agg(F.avg(label)).first()[0])
    data = (VectorAssembler(inputCols=features, outputCol="_fv").transform(train)
            .select("_fv", (F.col(label).cast("double") - start).alias("_rest")).checkpoint())
    model = BoostedTrees(features, start, rate)
    learner = DecisionTreeRegressor(featuresCol="_fv", labelCol="_rest", maxDepth=depth, maxBins=max_bins, seed=seed,
                                    predictionCol="_p")
    for m in range(1, rounds + 1):
        tree = learner.fit(data)
        rest = tree.transform(data).select("_fv", (F.col("_rest") - rate * F.col("_p")).alias("_rest"))
        previous, data = data, rest.checkpoint() if m % checkpoint_every == 0 else rest.persist()
        model.trees.append(tree)
        model.train_mse.append(float(data.agg(F.avg(F.col("_rest") * F.col("_rest"))).first()[0]))
        previous.unpersist()
    data.unpersist()
    return model


def fit_adaboost_r2(train: DataFrame, features: list[str], label: str, rounds: int = 50, depth: int = 3,
                    max_bins: int = 32, seed: int = 7, checkpoint_every: int = 5,
                    partitions: int | None = None) -> AdaBoostR2Model:
    """Fit up to ``rounds`` weighted trees; stop before a round with ``e >= 0.5`` and after ``e = 0``.

    ``partitions`` as in :func:`quarry.ml.features.training_frame`."""
    checkpoint_root(train.sparkSession)
    train = training_frame(train, partitions)
    n = train.count()
    data = (VectorAssembler(inputCols=features, outputCol="_fv").transform(train)
            .select("_fv", F.col(label).cast("double").alias("_y"), F.lit(1.0 / max(n, 1)).alias("_w")))
    data = data.checkpoint()
    model = AdaBoostR2Model(features)
    learner = DecisionTreeRegressor(featuresCol="_fv", labelCol="_y", weightCol="_w", maxDepth=depth,
                                    maxBins=max_bins, seed=seed, predictionCol="_p")
    stale = None
    for m in range(rounds):
        tree = learner.fit(data)
        if stale is not None:
            stale.unpersist()
            stale = None
        pred = tree.transform(data).withColumn("_err", F.abs(F.col("_p") - F.col("_y")))
        s = pred.agg(F.max("_err").alias("mx"), F.sum(F.col("_w") * F.col("_err")).alias("we"),
                     F.sum("_w").alias("sw")).first()
        mx, sw = s["mx"] or 0.0, s["sw"]
        e = 0.0 if mx == 0 else s["we"] / (mx * sw)
        if e >= 0.5:
            break
        beta = e / (1.0 - e)
        model.trees.append(tree)
        model.betas.append(beta)
        model.losses.append(e)
        if e == 0:
            break
        loss = F.col("_err") / F.lit(mx)
        previous = data
        data = pred.select("_fv", "_y", (F.col("_w") / F.lit(sw) * F.pow(F.lit(beta), F.lit(1.0) - loss)).alias("_w"))
        data = data.checkpoint() if (m + 1) % checkpoint_every == 0 else data.persist()
        # The previous weights are released once the next fit has read the new ones.
        stale = previous
    if stale is not None:
        stale.unpersist()
    return model
