"""Sensor record log read as a table: arrival-time parts of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def reading_arrival_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Hour, minute and whole second of each record's arrival, and whether it is in the past.

    The arrival time carries no zone and is compared with the current local
    timestamp, also without zone.
    """
    r = read_table(spark, root, "readings")
    ts = F.col("arrival_ts")
    return r.select("sequence_number", F.hour(ts).alias("hour"), F.minute(ts).alias("minute"),
                    F.floor(F.second(ts)).cast("int").alias("second"), (ts < F.localtimestamp()).alias("in_past"))


READING_ARRIVAL_TIME_PARTS_SQL = """
SELECT sequence_number, CAST(hour(arrival_ts) AS INTEGER) AS hour, CAST(minute(arrival_ts) AS INTEGER) AS minute,
       CAST(second(arrival_ts) AS INTEGER) AS second, arrival_ts < CAST(now() AS TIMESTAMP) AS in_past
FROM readings
"""
