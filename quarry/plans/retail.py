"""Retail sales reports over the sales star: receipts, lines, shoppers, products, sellers.

Sale dates are text (``yyyy-MM-dd`` or ``dd/MM/yyyy``, sometimes padded); they
are parsed once with :func:`quarry.functions.dates.parse_text_date`. Revenue
is ``unit price × quantity − discount amount`` in exact decimals; a line with
no discount adds nothing, as in SQL null arithmetic.

Scale notes. ``products`` is a fixed catalogue and is broadcast after a row
count check. ``receipts`` and ``receipt_lines`` grow together and meet in one
shuffled join on the sale id, which is unique on the receipts side. Sums by
seller are taken before the seller table is joined, so the hot seller (about
8% of sales) is collapsed by map-side partial aggregation instead of landing
in one join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import calendar_parts, parse_text_date
from quarry.functions.money import line_gross, line_revenue, money, money_total
from quarry.functions.strings import full_name, text_forms
from quarry.operators.joins import bounded_broadcast
from quarry.operators.windows import sequential_id, top_n_per_group
from quarry.sources.tables import read_table

# DuckDB expression for the same sale-date parsing, used by the SQL below.
_SQL_SALE_DATE = ("CAST(COALESCE(try_strptime(trim({c}), '%Y-%m-%d'), "
                  "try_strptime(trim({c}), '%d/%m/%Y')) AS DATE)")
_SQL_REVENUE = ("CAST(l.valorunitario AS DECIMAL(18,2)) * l.quantidade "
                "- CAST(l.desconto AS DECIMAL(18,2))")


def _sale_years(receipts: DataFrame) -> DataFrame:
    return (receipts.select("idvenda", "idvendedor", F.year(parse_text_date("data")).alias("ano"))
                    .where(F.col("ano").isNotNull()))


# ---------------------------------------------------------------------------
# Category and seller rankings

def top_categories_per_year(lines: DataFrame, receipts: DataFrame, products: DataFrame,
                            n: int = 5) -> DataFrame:
    """The ``n`` categories with the highest revenue in each sale year."""
    cats = bounded_broadcast(products.select("idproduto", "categoria"))
    revenue = lines.join(cats, "idproduto").select("idvenda", "categoria", line_revenue().alias("rev"))
    totals = (revenue.join(_sale_years(receipts).select("idvenda", "ano"), "idvenda")
                     .groupBy("categoria", "ano").agg(F.sum("rev").alias("total_dec")))
    ranked = top_n_per_group(totals, ["ano"], [F.col("total_dec").desc(), F.col("categoria").asc()], n)
    return ranked.select("categoria", F.col("ano").cast("int"), F.col("total_dec").cast("double").alias("total"))


def top_five_categories_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the highest sales value in each sale year."""
    return top_categories_per_year(read_table(spark, root, "receipt_lines"),
                                   read_table(spark, root, "receipts"),
                                   read_table(spark, root, "products"), 5)


TOP_FIVE_CATEGORIES_PER_YEAR_SQL = f"""
WITH t AS (
  SELECT p.categoria, CAST(year({_SQL_SALE_DATE.format(c='r.data')}) AS INTEGER) AS ano,
         SUM({_SQL_REVENUE}) AS total
  FROM receipt_lines l JOIN products p ON l.idproduto = p.idproduto
       JOIN receipts r ON l.idvenda = r.idvenda
  WHERE {_SQL_SALE_DATE.format(c='r.data')} IS NOT NULL
  GROUP BY 1, 2)
SELECT categoria, ano, CAST(total AS DOUBLE) AS total FROM (
  SELECT *, row_number() OVER (PARTITION BY ano ORDER BY total DESC, categoria ASC) AS rn FROM t)
WHERE rn <= 5
"""


def seller_revenue(lines: DataFrame, receipts: DataFrame, employees: DataFrame,
                   year: int | None = None) -> DataFrame:
    """Revenue per seller name and sale year (one year when ``year`` is given).

    Sellers sharing a name are merged, as the report is keyed by name.
    """
    sales = _sale_years(receipts)
    if year is not None:
        sales = sales.where(F.col("ano") == year)
    per_seller = (lines.select("idvenda", line_revenue().alias("rev"))
                       .join(sales, "idvenda")
                       .groupBy("idvendedor", "ano").agg(F.sum("rev").alias("rev")))
    names = employees.select(F.col("emp_no").alias("idvendedor"),
                             full_name("first_name", "last_name").alias("nome"))
    return (per_seller.join(names, "idvendedor")
                      .groupBy("nome", "ano").agg(F.sum("rev").alias("total_dec")))


def seller_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per seller name for every sale year."""
    out = seller_revenue(read_table(spark, root, "receipt_lines"), read_table(spark, root, "receipts"),
                         read_table(spark, root, "employees"))
    return out.select("nome", F.col("ano").cast("int"), F.col("total_dec").cast("double").alias("total"))


def seller_revenue_2022(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per seller name for sales dated in 2022, highest first."""
    out = seller_revenue(read_table(spark, root, "receipt_lines"), read_table(spark, root, "receipts"),
                         read_table(spark, root, "employees"), year=2022)
    return (out.orderBy(F.col("total_dec").desc(), "nome")
               .select("nome", F.col("total_dec").cast("double").alias("total")))


SELLER_REVENUE_BY_YEAR_SQL = f"""
SELECT e.first_name || ' ' || e.last_name AS nome,
       CAST(year({_SQL_SALE_DATE.format(c='r.data')}) AS INTEGER) AS ano,
       CAST(SUM({_SQL_REVENUE}) AS DOUBLE) AS total
FROM receipt_lines l JOIN receipts r ON l.idvenda = r.idvenda
     JOIN employees e ON r.idvendedor = e.emp_no
WHERE {_SQL_SALE_DATE.format(c='r.data')} IS NOT NULL
GROUP BY 1, 2
"""

SELLER_REVENUE_2022_SQL = f"""
SELECT e.first_name || ' ' || e.last_name AS nome, CAST(SUM({_SQL_REVENUE}) AS DOUBLE) AS total
FROM receipt_lines l JOIN receipts r ON l.idvenda = r.idvenda
     JOIN employees e ON r.idvendedor = e.emp_no
WHERE year({_SQL_SALE_DATE.format(c='r.data')}) = 2022
GROUP BY 1
"""


def supplier_growth(lines: DataFrame, receipts: DataFrame, products: DataFrame,
                    year_a: int, year_b: int) -> DataFrame:
    """Per supplier, gross sales in ``year_b`` minus ``year_a``, for suppliers active in both.

    One scan with two conditional sums replaces two aggregates and their join.
    """
    sups = bounded_broadcast(products.select("idproduto", "idfornecedor", "fornecedor"))
    years = _sale_years(receipts).where(F.col("ano").isin(year_a, year_b)).select("idvenda", "ano")
    lined = (lines.join(sups, "idproduto")
                  .select("idvenda", "idfornecedor", "fornecedor", line_gross().alias("gross"))
                  .join(years, "idvenda"))
    agg = lined.groupBy("idfornecedor", "fornecedor").agg(
        F.sum(F.when(F.col("ano") == year_a, F.col("gross"))).alias("a"),
        F.sum(F.when(F.col("ano") == year_b, F.col("gross"))).alias("b"),
        F.count_if(F.col("ano") == year_a).alias("na"),
        F.count_if(F.col("ano") == year_b).alias("nb"))
    both = agg.where((F.col("na") > 0) & (F.col("nb") > 0))
    return (both.select(F.col("idfornecedor").alias("id"), "fornecedor",
                        (F.col("b") - F.col("a")).alias("resultado_dec"))
                .orderBy(F.col("resultado_dec").desc(), "id")
                .select("id", "fornecedor", F.col("resultado_dec").cast("double").alias("resultado")))


def supplier_growth_2020_2021(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier, sales value in 2021 minus 2020, largest growth first."""
    return supplier_growth(read_table(spark, root, "receipt_lines"), read_table(spark, root, "receipts"),
                           read_table(spark, root, "products"), 2020, 2021)


SUPPLIER_GROWTH_2020_2021_SQL = f"""
WITH s AS (
  SELECT p.idfornecedor AS id, p.fornecedor,
         year({_SQL_SALE_DATE.format(c='r.data')}) AS ano,
         CAST(l.valorunitario AS DECIMAL(18,2)) * l.quantidade AS gross
  FROM receipt_lines l JOIN products p ON l.idproduto = p.idproduto
       JOIN receipts r ON l.idvenda = r.idvenda),
a AS (SELECT id, fornecedor, SUM(gross) AS t FROM s WHERE ano = 2020 GROUP BY 1, 2),
b AS (SELECT id, fornecedor, SUM(gross) AS t FROM s WHERE ano = 2021 GROUP BY 1, 2)
SELECT b.id, b.fornecedor, CAST(b.t - a.t AS DOUBLE) AS resultado
FROM a JOIN b ON a.id = b.id AND a.fornecedor = b.fornecedor
"""


# ---------------------------------------------------------------------------
# Prices and products

def lines_below_list_price(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines sold below the product's list price, largest gap first."""
    lines = read_table(spark, root, "receipt_lines")
    prods = bounded_broadcast(read_table(spark, root, "products").select("idproduto", "produto", "preco"))
    return (lines.join(prods, "idproduto")
                 .where(F.col("valorunitario") < F.col("preco"))
                 .select(F.col("idvenda").alias("idpedido"), "quantidade", "produto",
                         F.col("valorunitario").alias("preco_pedido"), F.col("preco").alias("preco_tabela"),
                         (F.col("preco") - F.col("valorunitario")).alias("diferenca"), "desconto")
                 .orderBy(F.col("diferenca").desc()))


LINES_BELOW_LIST_PRICE_SQL = """
SELECT l.idvenda AS idpedido, l.quantidade, p.produto, l.valorunitario AS preco_pedido,
       p.preco AS preco_tabela, p.preco - l.valorunitario AS diferenca, l.desconto
FROM receipt_lines l JOIN products p ON l.idproduto = p.idproduto
WHERE l.valorunitario < p.preco
"""


def top_ten_expensive_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten priced products with the highest list price; ties by id."""
    return (read_table(spark, root, "products").where(F.col("preco").isNotNull())
            .orderBy(F.col("preco").desc(), F.col("idproduto").asc()).limit(10)
            .select("idproduto", "produto", "preco"))


TOP_TEN_EXPENSIVE_PRODUCTS_SQL = """
SELECT idproduto, produto, preco FROM products WHERE preco IS NOT NULL
ORDER BY preco DESC, idproduto ASC LIMIT 10
"""


def product_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and gross value sold per product id, catalogued or not."""
    return (read_table(spark, root, "receipt_lines").groupBy("idproduto")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantidade").alias("units"),
                 money_total("valortotal").alias("gross")))


PRODUCT_SALES_TOTALS_SQL = """
SELECT idproduto, COUNT(*) AS n_lines, CAST(SUM(quantidade) AS BIGINT) AS units,
       CAST(SUM(CAST(valortotal AS DECIMAL(18,2))) AS DOUBLE) AS gross
FROM receipt_lines GROUP BY idproduto
"""


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per category: product count and smallest, largest and mean list price.

    The mean is the exact decimal sum over the priced count.
    """
    return (read_table(spark, root, "products").groupBy("categoria")
            .agg(F.count(F.lit(1)).alias("n_products"), F.min("preco").alias("min_preco"),
                 F.max("preco").alias("max_preco"),
                 F.try_divide(money_total("preco"), F.count("preco")).alias("avg_preco")))


CATEGORY_PRICE_STATS_SQL = """
SELECT categoria, COUNT(*) AS n_products, MIN(preco) AS min_preco, MAX(preco) AS max_preco,
       CAST(SUM(CAST(preco AS DECIMAL(18,2))) AS DOUBLE) / COUNT(preco) AS avg_preco
FROM products GROUP BY categoria
"""


# ---------------------------------------------------------------------------
# Sales by shopper

def sales_by_state_and_status(spark: SparkSession, root: str) -> DataFrame:
    """Number of sales and recorded total per shopper state and loyalty status.

    Receipts are first reduced to one row per shopper, so the join moves at
    most one row per shopper instead of one per sale.
    """
    per_shopper = (read_table(spark, root, "receipts").groupBy("idcliente")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(money("total")).alias("s")))
    shoppers = read_table(spark, root, "shoppers").select("idcliente", "estado", "status")
    return (per_shopper.join(shoppers, "idcliente").groupBy("estado", "status")
            .agg(F.sum("n").cast("bigint").alias("n_sales"), F.sum("s").cast("double").alias("sum_total")))


SALES_BY_STATE_AND_STATUS_SQL = """
SELECT s.estado, s.status, COUNT(*) AS n_sales,
       CAST(SUM(CAST(r.total AS DECIMAL(18,2))) AS DOUBLE) AS sum_total
FROM receipts r JOIN shoppers s ON r.idcliente = s.idcliente GROUP BY 1, 2
"""


def distinct_shopper_seller_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Exact count of distinct (shopper, seller) pairs; a null seller is a value."""
    pairs = read_table(spark, root, "receipts").select("idcliente", "idvendedor").distinct()
    return pairs.agg(F.count(F.lit(1)).alias("n_pairs"))


DISTINCT_SHOPPER_SELLER_PAIRS_SQL = """
SELECT COUNT(*) AS n_pairs FROM (SELECT DISTINCT idcliente, idvendedor FROM receipts)
"""


def shopper_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers per loyalty status as recorded; null is a group."""
    return read_table(spark, root, "shoppers").groupBy("status").agg(F.count(F.lit(1)).alias("n"))


SHOPPER_STATUS_COUNTS_SQL = "SELECT status, COUNT(*) AS n FROM shoppers GROUP BY status"


# ---------------------------------------------------------------------------
# Filters, cleaning and text forms

def shopper_complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers with no null field; blank text is not null."""
    return read_table(spark, root, "shoppers").na.drop(how="any")


SHOPPER_COMPLETE_ROWS_SQL = """
SELECT * FROM shoppers WHERE idcliente IS NOT NULL AND cliente IS NOT NULL AND estado IS NOT NULL
  AND sexo IS NOT NULL AND status IS NOT NULL
"""


def shoppers_missing_state(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers whose state is null."""
    return read_table(spark, root, "shoppers").where(F.col("estado").isNull())


SHOPPERS_MISSING_STATE_SQL = "SELECT * FROM shoppers WHERE estado IS NULL"


def line_discount_fill_zero(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines with a null or NaN discount set to zero."""
    return read_table(spark, root, "receipt_lines").na.fill(0.0, subset=["desconto"])


LINE_DISCOUNT_FILL_ZERO_SQL = """
SELECT idvenda, idproduto, quantidade, valorunitario, valortotal,
       CASE WHEN desconto IS NULL OR isnan(desconto) THEN 0.0 ELSE desconto END AS desconto
FROM receipt_lines
"""


def shopper_text_forms(spark: SparkSession, root: str) -> DataFrame:
    """Case, trimmed, padded and position forms of shopper names and states."""
    s = read_table(spark, root, "shoppers")
    forms = text_forms(F.col("cliente"), F.col("estado"))
    return s.select("idcliente", *[c.alias(k) for k, c in forms.items()])


SHOPPER_TEXT_FORMS_SQL = """
SELECT idcliente, lower(cliente) AS name_lower, upper(cliente) AS name_upper,
       trim(cliente) AS name_trim, ltrim(cliente) AS name_ltrim, rtrim(cliente) AS name_rtrim,
       lpad(estado, 3, '_') AS estado_pad, CAST(instr(cliente, ' ') AS INTEGER) AS space_pos
FROM shoppers
"""


def receipts_total_between(spark: SparkSession, root: str, lo: float = 100, hi: float = 500) -> DataFrame:
    """Sales whose recorded total lies in ``[lo, hi]``."""
    return read_table(spark, root, "receipts").where(F.col("total").between(lo, hi))


RECEIPTS_TOTAL_BETWEEN_SQL = "SELECT * FROM receipts WHERE total BETWEEN 100 AND 500"


def shopper_segment_filter(spark: SparkSession, root: str, tiers=("Gold", "Platinum"),
                           sex: str = "F", state: str = "AX") -> DataFrame:
    """Shoppers of given tiers who are of ``sex`` or live outside ``state``.

    Three-valued logic: a row stays only when the whole condition is true.
    """
    s = read_table(spark, root, "shoppers")
    return s.where(F.col("status").isin(*tiers) & ((F.col("sexo") == sex) | (F.col("estado") != state)))


SHOPPER_SEGMENT_FILTER_SQL = """
SELECT * FROM shoppers WHERE status IN ('Gold', 'Platinum') AND (sexo = 'F' OR estado <> 'AX')
"""


def shopper_directory_order(spark: SparkSession, root: str) -> DataFrame:
    """All shoppers by state (nulls first), then name descending (nulls last), with positions."""
    s = read_table(spark, root, "shoppers").select("idcliente", "estado", "cliente")
    order = [F.col("estado").asc_nulls_first(), F.col("cliente").desc_nulls_last(), F.col("idcliente").asc()]
    return sequential_id(s, order, "position").select("idcliente", "estado", "cliente", "position")


SHOPPER_DIRECTORY_ORDER_SQL = """
SELECT idcliente, estado, cliente,
       row_number() OVER (ORDER BY estado ASC NULLS FIRST, cliente DESC NULLS LAST, idcliente ASC) AS position
FROM shoppers
"""


def first_receipts_by_key(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The ``n`` sales with the smallest sale id (a top-k, not a full sort)."""
    return read_table(spark, root, "receipts").orderBy("idvenda").limit(n)


FIRST_RECEIPTS_BY_KEY_SQL = "SELECT * FROM receipts ORDER BY idvenda LIMIT 1000"


def line_amount_math(spark: SparkSession, root: str) -> DataFrame:
    """Per sale line: gross, net of discount, average unit value and quantity forms."""
    l = read_table(spark, root, "receipt_lines")
    gross = F.col("quantidade") * F.col("valorunitario")
    return l.select("idvenda", "idproduto", gross.alias("gross"), (gross - F.col("desconto")).alias("net"),
                    F.try_divide(F.col("valortotal"), F.col("quantidade")).alias("avg_unit"),
                    F.abs("quantidade").alias("abs_qty"), F.sqrt(F.abs("quantidade")).alias("sqrt_abs_qty"),
                    (F.col("quantidade") * F.col("quantidade")).alias("qty_squared"))


LINE_AMOUNT_MATH_SQL = """
SELECT idvenda, idproduto, quantidade * valorunitario AS gross,
       quantidade * valorunitario - desconto AS net,
       valortotal / CAST(NULLIF(quantidade, 0) AS DOUBLE) AS avg_unit,
       abs(quantidade) AS abs_qty, sqrt(abs(quantidade)) AS sqrt_abs_qty,
       quantidade * quantidade AS qty_squared
FROM receipt_lines
"""


def shopper_slice_by_label(spark: SparkSession, root: str, lo: int = 500000100, hi: int = 500000199) -> DataFrame:
    """Shoppers whose id lies in ``[lo, hi]``; the range reaches the Parquet scan."""
    return read_table(spark, root, "shoppers").where(F.col("idcliente").between(lo, hi))


SHOPPER_SLICE_BY_LABEL_SQL = "SELECT * FROM shoppers WHERE idcliente BETWEEN 500000100 AND 500000199"


def shopper_page_by_position(spark: SparkSession, root: str, rows=(100, 200), cols=(0, 3)) -> DataFrame:
    """Rows ``[rows[0], rows[1])`` by id order and columns ``[cols[0], cols[1])``."""
    s = read_table(spark, root, "shoppers")
    keep = s.columns[cols[0]:cols[1]]
    return s.orderBy("idcliente").offset(rows[0]).limit(rows[1] - rows[0]).select(*keep)


SHOPPER_PAGE_BY_POSITION_SQL = """
SELECT idcliente, cliente, estado FROM shoppers ORDER BY idcliente LIMIT 100 OFFSET 100
"""


# ---------------------------------------------------------------------------
# Dates

def receipt_date_parts(spark: SparkSession, root: str, as_of: str = "2023-01-01") -> DataFrame:
    """Parsed sale dates with calendar parts, differences to ``as_of`` and shifts."""
    r = read_table(spark, root, "receipts").select("idvenda", parse_text_date("data").alias("sale_date"))
    parts = calendar_parts(F.col("sale_date"), as_of)
    return r.select("idvenda", "sale_date", *[c.alias(k) for k, c in parts.items()])


RECEIPT_DATE_PARTS_SQL = f"""
WITH d AS (SELECT idvenda, {_SQL_SALE_DATE.format(c='data')} AS sale_date FROM receipts)
SELECT idvenda, sale_date,
  CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
  CAST(weekofyear(sale_date) AS INTEGER) AS iso_week, CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week,
  CAST(day(sale_date) AS INTEGER) AS day_of_month, CAST(dayofyear(sale_date) AS INTEGER) AS day_of_year,
  CAST(DATE '2023-01-01' - sale_date AS INTEGER) AS days_to_as_of,
  CASE WHEN sale_date IS NULL THEN NULL
       WHEN day(sale_date) = 1 THEN CAST(12 * (2023 - year(sale_date)) + (1 - month(sale_date)) AS DOUBLE)
       ELSE round(12 * (2023 - year(sale_date)) + (1 - month(sale_date)) + (1 - day(sale_date)) / 31.0, 8)
  END AS months_to_as_of,
  CAST(sale_date + CAST(7 - isodow(sale_date) % 7 AS INTEGER) AS DATE) AS next_sunday,
  CAST(sale_date + INTERVAL 1 MONTH AS DATE) AS plus_one_month,
  CAST(sale_date - 7 AS DATE) AS minus_seven_days,
  strftime(sale_date, '%d/%m/%Y') AS date_text
FROM d
"""


def receipts_day_ready(spark: SparkSession, root: str, run_date: str = "2021-06-15",
                       min_rows: int = 1) -> DataFrame:
    """Whether a day's sales have landed: row count and a ready flag."""
    day = F.lit(run_date).cast("date")
    n = read_table(spark, root, "receipts").agg(F.count_if(parse_text_date("data") == day).alias("n_rows"))
    return n.select("n_rows", (F.col("n_rows") >= min_rows).alias("ready"))


RECEIPTS_DAY_READY_SQL = f"""
SELECT COUNT(*) AS n_rows, COUNT(*) >= 1 AS ready FROM receipts
WHERE {_SQL_SALE_DATE.format(c='data')} = DATE '2021-06-15'
"""
