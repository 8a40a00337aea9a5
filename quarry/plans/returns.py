"""How likely shoppers are to buy again within a year, learned from who came back in the year before."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_text_date
from quarry.functions.money import money, money_sum
from quarry.ml.classification import logistic
from quarry.ml.features import training_frame
from quarry.sources.tables import read_table

FEATURES = ["days_since_last", "n_sales", "sum_total"]


def _habits(day: Column) -> Column:
    """What is known of a shopper on ``day``; all null before the first sale."""
    known = F.col("sale_date") <= day
    return F.struct(F.datediff(day, F.max(F.when(known, F.col("sale_date")))).alias("days_since_last"),
                    F.count_if(known).alias("n_sales"),
                    money_sum(F.when(known, money("total"))).alias("sum_total"))


def return_scores(receipts: DataFrame, learn_day: date, score_day: date) -> DataFrame:
    """Each shopper's habits on ``score_day`` and the probability that they buy again in the time that follows.

    A logistic regression without penalty learns it from the habits on ``learn_day`` and from who bought
    again between the two days. Receipts without a readable date or a shopper, and later ones, don't
    count. A missing total counts as 0. If no shopper was known on ``learn_day``, the probability is null."""
    learn, score = F.lit(learn_day), F.lit(score_day)
    sales = receipts.select("idcliente", parse_text_date("data").alias("sale_date"), F.coalesce("total", F.lit(0.0)).alias("total"))
    # Both days come from one pass, summed up before the shuffle, so that a hot shopper does no harm.
    shoppers = training_frame(
        sales.where((F.col("sale_date") <= score) & F.col("idcliente").isNotNull()).groupBy("idcliente").agg(
            _habits(learn).alias("before"), _habits(score).alias("now"),
            F.max((F.col("sale_date") > learn).cast("double")).alias("came_back"))).persist()
    known = shoppers.where("before.n_sales > 0").select("before.*", "came_back")
    rows = shoppers.select("idcliente", "now.*")
    if known.isEmpty():
        return rows.withColumn("return_probability", F.lit(None).cast("double"))
    model = logistic(FEATURES, "came_back", scaled=True).fit(known)
    shoppers.unpersist()
    return model.transform(rows).select("idcliente", *FEATURES, vector_to_array("probability")[1].alias("return_probability"))


def shopper_return_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chances that each shopper known at the end of 2022 buys again in 2023."""
    return return_scores(read_table(spark, root, "receipts"), date(2021, 12, 31), date(2022, 12, 31))
