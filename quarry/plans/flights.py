"""Flight route summaries: one row per route and summary file, some delivered twice.

Names are compared as stored (an upper-cased country is another value) and a
null origin is a group of its own. The home country sits on about half the
routes, but every grouping here is on the (origin, destination) pair or on a
single column with map-side partial aggregation, so no task receives it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.pandas_bridge import to_pandas_on_spark, to_spark
from quarry.sources.tables import read_table


def flight_routes_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct (origin, destination) pairs; null origin is a value."""
    routes = read_table(spark, root, "flight_counts").select("origin_country_name", "dest_country_name").distinct()
    return routes.agg(F.count(F.lit(1)).alias("n_routes"))


FLIGHT_ROUTES_DISTINCT_COUNT_SQL = """
SELECT COUNT(*) AS n_routes FROM (SELECT DISTINCT origin_country_name, dest_country_name FROM flight_counts)
"""


def flights_per_destination(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows per destination country, repeated deliveries counted."""
    return (read_table(spark, root, "flight_counts").groupBy("dest_country_name")
            .agg(F.count(F.lit(1)).alias("n_rows")))


FLIGHTS_PER_DESTINATION_SQL = "SELECT dest_country_name, COUNT(*) AS n_rows FROM flight_counts GROUP BY 1"


def flight_count_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the per-route flight count."""
    c = F.col("count")
    return read_table(spark, root, "flight_counts").agg(
        F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"), F.max(c).alias("max"))


FLIGHT_COUNT_DESCRIBE_SQL = """
SELECT COUNT("count") AS n, AVG("count") AS mean, STDDEV_SAMP("count") AS stddev,
       MIN("count") AS min, MAX("count") AS max FROM flight_counts
"""


def rare_routes(spark: SparkSession, root: str, below: int = 2) -> DataFrame:
    """Summary rows of routes with fewer than ``below`` flights."""
    return read_table(spark, root, "flight_counts").where(F.col("count") < below)


RARE_ROUTES_SQL = 'SELECT * FROM flight_counts WHERE "count" < 2'


def route_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total flights and number of summary files per (origin, destination) pair."""
    return (read_table(spark, root, "flight_counts").groupBy("origin_country_name", "dest_country_name")
            .agg(F.sum("count").alias("total"), F.count_distinct("source_file").alias("n_files")))


ROUTE_TOTALS_SQL = """
SELECT origin_country_name, dest_country_name, CAST(SUM("count") AS BIGINT) AS total,
       COUNT(DISTINCT source_file) AS n_files
FROM flight_counts GROUP BY 1, 2
"""


YEAR_FILES = {f"y{year}": f"{year}-summary.json" for year in range(2010, 2016)}


def flights_by_year(flights: DataFrame, files: dict[str, str] = YEAR_FILES):
    """Flights per destination, a column for each summary file, as a pandas-on-Spark frame indexed by destination.

    A destination without a count in a file has null there; whole numbers stay whole."""
    wide = flights.groupBy("dest_country_name").pivot("source_file", list(files.values())).agg(F.sum("count"))
    return to_pandas_on_spark(wide.withColumnsRenamed({file: name for name, file in files.items()}), "dest_country_name")


def destination_year_table(spark: SparkSession, root: str) -> DataFrame:
    """The frame of :func:`flights_by_year` taken back as a table."""
    return to_spark(flights_by_year(read_table(spark, root, "flight_counts")), "dest_country_name")


DESTINATION_YEAR_TABLE_SQL = "SELECT dest_country_name, " + ", ".join(
    f"CAST(SUM(count) FILTER (source_file = '{file}') AS BIGINT) AS {name}" for name, file in YEAR_FILES.items()
) + " FROM flight_counts GROUP BY 1"
