"""Shoppers that were probably registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.udfs import plain_text
from quarry.sources.tables import read_table


def duplicate_shoppers(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers of one state who share a name, apart from case, accents and spacing.

    One row per shopper of a group of two or more, with the group's size and smallest id.
    Without a name or state a shopper matches nobody."""
    state = F.upper(F.regexp_replace("estado", r"(?U)^\s+|\s+$", ""))
    named = read_table(spark, root, "shoppers").select(
        "idcliente", plain_text("cliente").alias("match_name"), state.alias("match_state"))
    named = named.where("match_name != '' AND match_state != ''")
    # Sizes are counted before the join, so that a very common name isn't gathered in one task.
    groups = named.groupBy("match_name", "match_state").agg(
        F.count("*").alias("group_size"), F.min("idcliente").alias("first_id")).where("group_size > 1")
    return named.join(groups, ["match_name", "match_state"]).select(
        "idcliente", "match_name", "match_state", "group_size", "first_id")


DUPLICATE_SHOPPERS_SQL = r"""
WITH named AS (
  SELECT idcliente, trim(regexp_replace(lower(strip_accents(cliente)), '\s+', ' ', 'g')) AS match_name,
         upper(trim(estado)) AS match_state FROM shoppers),
sized AS (
  SELECT *, COUNT(*) OVER g AS group_size, MIN(idcliente) OVER g AS first_id FROM named
  WHERE match_name <> '' AND match_state <> '' WINDOW g AS (PARTITION BY match_name, match_state))
SELECT * FROM sized WHERE group_size > 1
"""
