"""History of a table that arrives as whole snapshots: every version of a row with its period of validity.

A load stores only what changed since the snapshot before: versions that opened, in the folder
``opened/valid_from=<date>``, and the keys of versions that ended, in ``closed/valid_to=<date>``.
Nothing stored is rewritten, and loading a date again replaces just its own two folders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

_START = "0001-01-01"


def _stored(spark: SparkSession, path: str, key: str, rows: StructType) -> tuple[DataFrame, DataFrame]:
    """Opened versions and the ends of closed ones; both empty before the first load."""
    opened = StructType([*rows.fields, StructField("valid_from", DateType())])
    closed = StructType([rows[key], StructField("valid_from", DateType()), StructField("valid_to", DateType())])
    out = []
    for name, schema in (("opened", opened), ("closed", closed)):
        *inner, day = schema.fields
        spark.createDataFrame([], StructType(inner)).write.mode("ignore").parquet(f"{path}/{name}/{day.name}={_START}")
        out.append(spark.read.schema(schema).parquet(f"{path}/{name}"))
    return out[0], out[1]


def load_snapshot(snapshot: DataFrame, path: str, key: str, day: date) -> None:
    """Bring the history at ``path`` up to date with the whole table as it was on ``day``.

    A version ends when any column differs from it as stored (null equals only null) or its
    ``key`` is missing. Loading a snapshot again changes nothing, and a corrected one takes the
    place of the last. Each key must occur once in a snapshot, and a day before the last change
    is refused, since later versions rest on it."""
    opened, closed = _stored(snapshot.sparkSession, path, key, snapshot.schema)
    later = opened.where(F.col("valid_from") > F.lit(day)).select("valid_from").unionByName(
        closed.where(F.col("valid_to") > F.lit(day)).select("valid_from"))
    if not later.isEmpty():
        raise ValueError(f"the history at {path} has changes after {day}")
    values = F.struct(*[c for c in snapshot.columns if c != key])
    last = (opened.where(F.col("valid_from") < F.lit(day))
            .join(closed.where(F.col("valid_to") < F.lit(day)), [key, "valid_from"], "left_anti")
            .select(key, "valid_from", values.alias("old")))
    changed = last.join(snapshot.select(key, values.alias("new")), key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    changed = changed.persist()
    (changed.where("new IS NOT NULL").select(key, "new.*").select(*snapshot.columns)
            .write.mode("overwrite").parquet(f"{path}/opened/valid_from={day}"))
    (changed.where("old IS NOT NULL").select(key, "valid_from")
            .write.mode("overwrite").parquet(f"{path}/closed/valid_to={day}"))
    changed.unpersist()


def read_history(spark: SparkSession, path: str, key: str, rows: StructType, on: date | None = None) -> DataFrame:
    """All versions with ``valid_from``, ``valid_to`` (null while it holds) and ``is_current``.

    ``rows`` is the schema of the snapshots. With ``on`` only the versions that held on that day."""
    opened, closed = _stored(spark, path, key, rows)
    versions = opened.join(closed, [key, "valid_from"], "left").select(
        *rows.names, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
    if on is None:
        return versions
    return versions.where((F.col("valid_from") <= F.lit(on)) & (F.coalesce(F.col("valid_to") > F.lit(on), F.lit(True))))
