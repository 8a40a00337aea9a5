"""Prescribing lake: landing CSV to a columnar processing zone to a curated cost summary.

Rows are one practice, drug code and month each, as landed; repeated rows
count as often as they occur. One drug code holds about a tenth of the rows;
the per-code sums use map-side partial aggregation so it never sits whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, DoubleType

from quarry.functions.money import money_total
from quarry.operators.profiling import word_count
from quarry.operators.projections import sql_over_views
from quarry.sinks.files import write_parquet, write_text_lines
from quarry.sources.tables import read_table

# Declared schema of the landed prescription CSV files.
PRESCRIPTION_SCHEMA = StructType([
    StructField("practice", StringType()), StructField("bnf_code", StringType()),
    StructField("bnf_name", StringType()), StructField("items", LongType()),
    StructField("nic", DoubleType()), StructField("act_cost", DoubleType()),
    StructField("quantity", LongType()), StructField("period", StringType()),
])


def cost_summary(rows: DataFrame) -> DataFrame:
    """Per drug code: exact cost sum, quantity and item sums, and mean actual cost."""
    return rows.groupBy("bnf_code").agg(
        money_total("act_cost").alias("sum_act_cost"), F.sum("quantity").alias("sum_quantity"),
        F.sum("items").alias("sum_items"),
        F.try_divide(money_total("act_cost"), F.count("act_cost")).alias("avg_act_cost"))


COST_SUMMARY_SQL = """
SELECT bnf_code, CAST(SUM(CAST(act_cost AS DECIMAL(18,2))) AS DOUBLE) AS sum_act_cost,
       CAST(SUM(quantity) AS BIGINT) AS sum_quantity, CAST(SUM(items) AS BIGINT) AS sum_items,
       CAST(SUM(CAST(act_cost AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(act_cost), 0) AS avg_act_cost
FROM prescriptions GROUP BY bnf_code
"""


def lake_zones(spark: SparkSession, landing: str, processing: str, curated: str,
               schema: StructType = PRESCRIPTION_SCHEMA) -> DataFrame:
    """Landing CSV (header, declared schema) → processing Parquet → curated summary Parquet.

    Both zones are overwritten, so a rerun leaves the same zones. The summary
    is computed from the processing zone, never from the CSV again.
    """
    landed = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(landing)
    write_parquet(landed, processing)
    summary = cost_summary(spark.read.parquet(processing))
    write_parquet(summary, curated)
    return spark.read.parquet(curated)


PRACTICE_COST_TREND = """
WITH monthly AS (
  SELECT practice, period, SUM(CAST(act_cost AS DECIMAL(18, 2))) AS cost,
         IF(length(period) = 6 AND period RLIKE '^[0-9]{4}(0[1-9]|1[0-2])$',
            12 * CAST(left(period, 4) AS INT) + CAST(right(period, 2) AS INT), NULL) AS month
  FROM processed_prescriptions GROUP BY practice, period),
beside AS (
  SELECT *, IF(LAG(month) OVER by_month = month - 1, LAG(cost) OVER by_month, NULL) AS previous
  FROM monthly WINDOW by_month AS (PARTITION BY practice ORDER BY month))
SELECT practice, period, CAST(cost AS DOUBLE) AS cost, CAST(previous AS DOUBLE) AS previous_cost,
       CAST(cost - previous AS DOUBLE) AS change
FROM beside
"""


def practice_cost_trend(spark: SparkSession, processing: str, curated: str) -> DataFrame:
    """Each practice's actual cost per month beside the calendar month before, published to the curated zone.

    The rows of the processing zone are open to SQL as ``processed_prescriptions``. Costs are exact to the cent.
    A month without rows leaves a gap: no earlier month takes its place. A period that
    isn't ``yyyyMM`` has no month before or after it."""
    trend = sql_over_views(spark, PRACTICE_COST_TREND, processed_prescriptions=spark.read.parquet(processing))
    write_parquet(trend, curated)
    return spark.read.parquet(curated)


PRACTICE_COST_TREND_SQL = """
WITH monthly AS (
  SELECT practice, period, SUM(CAST(act_cost AS DECIMAL(18, 2))) AS cost,
         CASE WHEN regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])') THEN strptime(period, '%Y%m') END AS month
  FROM prescriptions GROUP BY practice, period)
SELECT m.practice, m.period, CAST(m.cost AS DOUBLE) AS cost, CAST(b.cost AS DOUBLE) AS previous_cost,
       CAST(m.cost - b.cost AS DOUBLE) AS change
FROM monthly m LEFT JOIN monthly b ON b.practice = m.practice AND b.month = m.month - INTERVAL 1 MONTH
"""


def high_cost_prescriptions(spark: SparkSession, root: str, threshold: float = 100) -> DataFrame:
    """Prescription rows flagged by ``act_cost > threshold``, keeping only flagged rows."""
    flagged = read_table(spark, root, "prescriptions").withColumn("high_cost", F.col("act_cost") > threshold)
    return flagged.where("high_cost")


HIGH_COST_PRESCRIPTIONS_SQL = "SELECT *, act_cost > 100 AS high_cost FROM prescriptions WHERE act_cost > 100"


def drug_name_words(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each token of drug names split on single spaces."""
    return word_count(read_table(spark, root, "prescriptions"), "bnf_name", " ")


def drug_name_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word counts of drug names, written as ``word<TAB>count`` text lines and read back."""
    from quarry.session import work_path
    target = out or work_path(spark, "drug_name_word_count")
    write_text_lines(drug_name_words(spark, root), target, ["word", "n"])
    lines = spark.read.text(target)
    parts = F.regexp_extract("value", r"^(.*)\t(\d+)$", 1), F.regexp_extract("value", r"^(.*)\t(\d+)$", 2)
    return lines.select(parts[0].alias("word"), parts[1].cast("bigint").alias("n"))


DRUG_NAME_WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS n FROM (SELECT unnest(string_split(bnf_name, ' ')) AS word FROM prescriptions) GROUP BY word
"""


def prescribing_savings(spark: SparkSession, root: str) -> DataFrame:
    """What practices would save on each drug at its usual price, the median over all practices.

    Every practice counts once in the median, whatever its quantity. Rows without cost or quantity are left out."""
    paid = (read_table(spark, root, "prescriptions").where("act_cost IS NOT NULL AND quantity IS NOT NULL")
            .groupBy("practice", "bnf_code").agg(F.sum("quantity").alias("quantity"), money_total("act_cost").alias("cost"))
            .where("quantity > 0"))
    # One row per practice and drug is left here, so the medians see few rows of even the commonest drug.
    usual = paid.groupBy("bnf_code").agg(F.median(F.col("cost") / F.col("quantity")).alias("usual_unit_cost"))
    saving = F.greatest(F.col("cost") - F.col("quantity") * F.col("usual_unit_cost"), F.lit(0.0))
    return paid.join(usual, "bnf_code").select("practice", "bnf_code", "quantity", "cost", "usual_unit_cost",
                                               saving.alias("saving"))


PRESCRIBING_SAVINGS_SQL = """
WITH paid AS (
  SELECT practice, bnf_code, CAST(SUM(quantity) AS BIGINT) AS quantity,
         CAST(SUM(CAST(act_cost AS DECIMAL(18, 2))) AS DOUBLE) AS cost
  FROM prescriptions WHERE act_cost IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2 HAVING SUM(quantity) > 0),
usual AS (SELECT bnf_code, median(cost / quantity) AS usual_unit_cost FROM paid GROUP BY 1)
SELECT practice, bnf_code, quantity, cost, usual_unit_cost, greatest(cost - quantity * usual_unit_cost, 0) AS saving
FROM paid JOIN usual USING (bnf_code)
"""
