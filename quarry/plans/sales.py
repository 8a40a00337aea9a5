"""Checks and series over the sales tables: broken references, daily totals, baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_text_date
from quarry.functions.money import money
from quarry.session import work_path
from quarry.sinks.files import write_parquet
from quarry.sources.tables import read_table

# Referring table, its column, the table referred to, and the key there.
SALES_REFERENCES = [
    ("receipt_lines", "idvenda", "receipts", "idvenda"),
    ("receipt_lines", "idproduto", "products", "idproduto"),
    ("receipts", "idcliente", "shoppers", "idcliente"),
    ("receipts", "idvendedor", "employees", "emp_no"),
]


def check_references(spark: SparkSession, root: str, orphans: str, references=SALES_REFERENCES) -> DataFrame:
    """Rows, null keys and keys that lead nowhere, per reference.

    The rows that break a reference are written to a folder of their own under
    ``orphans``, each with the reference's name."""
    counts = []
    for table, column, target, key in references:
        name = f"{table}.{column}"
        rows = read_table(spark, root, table)
        known = read_table(spark, root, target).select(F.col(key).alias(column))
        broken = (rows.where(F.col(column).isNotNull()).join(known, column, "left_anti")
                  .select(F.lit(name).alias("reference"), *rows.columns))
        write_parquet(broken, f"{orphans}/{name}")
        stored = spark.read.schema(broken.schema).parquet(f"{orphans}/{name}")
        none = F.lit(0).cast("bigint")
        counts += [
            rows.agg(F.count("*").alias("n_rows"), F.count_if(F.col(column).isNull()).alias("n_null"))
                .select(F.lit(name).alias("reference"), "n_rows", "n_null", none.alias("n_orphan"), none.alias("n_orphan_keys")),
            stored.groupBy(column).count().agg(F.sum("count").alias("n"), F.count("*").alias("keys"))
                  .select(F.lit(name), none, none, F.coalesce("n", none), "keys"),
        ]
    return reduce(DataFrame.union, counts).groupBy("reference").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_null", "n_orphan", "n_orphan_keys")])


def sales_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """References between the sales tables, checked before the mart is built."""
    return check_references(spark, root, work_path(spark, "sales_orphans"))


SALES_REFERENCE_CHECK_SQL = " UNION ALL ".join(f"""
SELECT '{t}.{c}' AS reference, COUNT(*) AS n_rows, COUNT(*) - COUNT({c}) AS n_null,
       COUNT({c}) FILTER ({c} NOT IN (SELECT {k} FROM {to} WHERE {k} IS NOT NULL)) AS n_orphan,
       COUNT(DISTINCT {c}) FILTER ({c} NOT IN (SELECT {k} FROM {to} WHERE {k} IS NOT NULL)) AS n_orphan_keys
FROM {t}""" for t, c, to, k in SALES_REFERENCES)


def daily_sales_series(spark: SparkSession, root: str) -> DataFrame:
    """Sales of every calendar day from the first to the last, with the total of the last seven days."""
    days = (read_table(spark, root, "receipts").select(parse_text_date("data").alias("sale_date"), money("total").alias("total"))
            .where("sale_date IS NOT NULL").groupBy("sale_date").agg(F.count("*").alias("n"), F.sum("total").alias("day_total")))
    calendar = (days.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
                .select(F.explode(F.sequence("first", "last")).alias("sale_date")))
    # Each day adds to its own week's total and to those of the six days after it.
    weeks = (days.select(F.explode(F.sequence("sale_date", F.date_add("sale_date", 6))).alias("sale_date"), "day_total")
             .groupBy("sale_date").agg(F.sum("day_total").alias("week_total")))
    amount = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return calendar.join(days, "sale_date", "left").join(weeks, "sale_date", "left").select(
        "sale_date", F.coalesce("n", F.lit(0)).alias("n_sales"), amount("day_total").alias("sum_total"),
        amount("week_total").alias("sum_total_7d"))


DAILY_SALES_SERIES_SQL = """
WITH days AS (
  SELECT CAST(COALESCE(try_strptime(trim(data), '%Y-%m-%d'), try_strptime(trim(data), '%d/%m/%Y')) AS DATE) AS d,
         COUNT(*) AS n, SUM(CAST(total AS DECIMAL(18,2))) AS t
  FROM receipts GROUP BY 1 HAVING d IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM days)
SELECT c.d AS sale_date, COALESCE(n, 0) AS n_sales, CAST(COALESCE(t, 0) AS DOUBLE) AS sum_total,
       CAST(SUM(COALESCE(t, 0)) OVER (ORDER BY c.d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS sum_total_7d
FROM calendar c LEFT JOIN days ON c.d = days.d
"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in one sale, with how much more often they meet than by chance."""
    baskets = (read_table(spark, root, "receipt_lines").where("quantidade > 0")
               .groupBy("idvenda").agg(F.sort_array(F.collect_set("idproduto")).alias("products")))
    sold = baskets.select(F.explode("products").alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    firsts = baskets.select("products", F.posexplode("products").alias("place", "idproduto_a"))
    pairs = (firsts.select("idproduto_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("idproduto_b"))
             .groupBy("idproduto_a", "idproduto_b").agg(F.count("*").alias("n_sales")))
    side = lambda s: sold.select(F.col("id").alias(f"idproduto_{s}"), F.col("n").alias(f"n_{s}"))
    n = baskets.agg(F.count("*")).scalar()
    return pairs.join(side("a"), "idproduto_a").join(side("b"), "idproduto_b").select(
        "idproduto_a", "idproduto_b", "n_sales",
        (F.col("n_sales").cast("double") * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT idvenda, idproduto FROM receipt_lines WHERE quantidade > 0),
sold AS (SELECT idproduto, COUNT(*) AS n FROM held GROUP BY idproduto),
pairs AS (SELECT a.idproduto AS a, b.idproduto AS b, COUNT(*) AS n FROM held a JOIN held b
          ON a.idvenda = b.idvenda AND a.idproduto < b.idproduto GROUP BY ALL)
SELECT p.a AS idproduto_a, p.b AS idproduto_b, p.n AS n_sales,
       CAST(p.n AS DOUBLE) * (SELECT COUNT(DISTINCT idvenda) FROM held) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs p JOIN sold x ON x.idproduto = p.a JOIN sold y ON y.idproduto = p.b
"""


def sales_by_title_held(spark: SparkSession, root: str) -> DataFrame:
    """Sales per year and job title, each credited to the title its seller held on that day.

    If a seller held several, the latest counts. Sales by an unknown seller, or one
    without a title that day, stand under a null title."""
    sales = read_table(spark, root, "receipts").select("idvendedor", parse_text_date("data").alias("day"), "total")
    # One row per seller and day meets the titles, so a busy seller's sales aren't joined one by one.
    daily = sales.where("day IS NOT NULL").groupBy("idvendedor", "day").agg(
        F.count("*").alias("n"), F.sum(money("total")).alias("total"))
    held = read_table(spark, root, "titles").where("from_date < to_date")
    matching = (F.col("idvendedor") == F.col("emp_no")) & (F.col("from_date") <= F.col("day")) & (F.col("day") < F.col("to_date"))
    titled = daily.join(held, matching, "left").groupBy("idvendedor", "day").agg(
        F.first("n").alias("n"), F.first("total").alias("total"), F.max(F.struct("from_date", "title")).alias("last"))
    return titled.groupBy(F.year("day").alias("ano"), F.col("last.title").alias("title")).agg(
        F.sum("n").alias("n_sales"), F.countDistinct("idvendedor").alias("n_sellers"),
        F.sum("total").cast("double").alias("sum_total"))


SALES_BY_TITLE_HELD_SQL = """
WITH dated AS (
  SELECT idvenda, idvendedor, total, CAST(COALESCE(try_strptime(trim(data), '%Y-%m-%d'),
                                                   try_strptime(trim(data), '%d/%m/%Y')) AS DATE) AS day FROM receipts),
titled AS (
  SELECT d.*, t.title, row_number() OVER (PARTITION BY d.idvenda ORDER BY t.from_date DESC NULLS LAST, t.title DESC) AS r
  FROM dated d LEFT JOIN titles t ON t.emp_no = d.idvendedor AND t.from_date <= d.day AND d.day < t.to_date
  WHERE d.day IS NOT NULL)
SELECT CAST(year(day) AS INTEGER) AS ano, title, COUNT(*) AS n_sales, COUNT(DISTINCT idvendedor) AS n_sellers,
       CAST(SUM(CAST(total AS DECIMAL(18, 2))) AS DOUBLE) AS sum_total
FROM titled WHERE r = 1 GROUP BY 1, 2
"""


def shopper_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first purchase, the share of shoppers who buy again in each later month.

    Months in which none of a cohort bought have their row too, up to the latest month of all sales."""
    month = F.trunc(parse_text_date("data"), "month")
    active = read_table(spark, root, "receipts").select("idcliente", month.alias("month")).where("month IS NOT NULL").distinct()
    first = active.groupBy("idcliente").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    bought = active.join(first, "idcliente").groupBy("cohort_month", since).agg(F.count("*").alias("n_active"))
    # From here on there is at most a row for each pair of months.
    last = active.agg(F.max("month")).first()[0]
    cohorts = bought.where("months_since = 0").select("cohort_month", F.col("n_active").alias("cohort_size"))
    until = F.months_between(F.lit(last).cast("date"), "cohort_month").cast("int")
    every = cohorts.select("*", F.explode(F.sequence(F.lit(0), until)).alias("months_since"))
    n_active = F.coalesce("n_active", F.lit(0))
    return every.join(bought, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", n_active.alias("n_active"),
        (n_active / F.col("cohort_size")).alias("retention"))


SHOPPER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT idcliente, date_trunc('month', COALESCE(try_strptime(trim(data), '%Y-%m-%d'),
                                                          try_strptime(trim(data), '%d/%m/%Y'))) AS month FROM receipts),
firsts AS (SELECT idcliente, MIN(month) AS cohort FROM active WHERE month IS NOT NULL GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY 1),
months AS (SELECT cohort, cohort_size, unnest(generate_series(cohort, (SELECT MAX(month) FROM active), INTERVAL 1 MONTH)) AS month
           FROM sizes)
SELECT CAST(m.cohort AS DATE) AS cohort_month, CAST(date_diff('month', m.cohort, m.month) AS INTEGER) AS months_since,
       m.cohort_size, COUNT(a.idcliente) AS n_active, COUNT(a.idcliente) / m.cohort_size AS retention
FROM months m LEFT JOIN (SELECT f.cohort, a.* FROM active a JOIN firsts f USING (idcliente)) a
  ON a.cohort = m.cohort AND a.month = m.month
GROUP BY m.cohort, m.month, m.cohort_size
"""
