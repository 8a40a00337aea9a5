"""Medical claims of eligible members: eligibility filter, names, top member, total paid.

Claims carry ``memberId`` and ``paidAmount``; the eligibility list carries
``memberId``, ``firstName`` and ``lastName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.money import money_total
from quarry.functions.strings import full_name
from quarry.operators.joins import join_semi


def eligible_claims(claims: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Claims whose member is eligible; a member listed twice never duplicates a claim."""
    return join_semi(claims, eligibility, "memberId")


def claims_with_names(claims: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Every claim with the member's full name; unknown members keep a null name."""
    names = eligibility.select("memberId", full_name("firstName", "lastName").alias("fullName"))
    return claims.join(names, "memberId", "left").select("memberId", "fullName", "paidAmount")


def claims_report(claims: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Eligible claims with the member's full name, each claim once.

    A member listed more than once contributes one name (the smallest), so
    the join cannot duplicate claims.
    """
    names = (eligibility.select("memberId", full_name("firstName", "lastName").alias("fullName"))
             .groupBy("memberId").agg(F.min("fullName").alias("fullName")))
    return eligible_claims(claims, eligibility).join(names, "memberId", "left").select("memberId", "fullName", "paidAmount")


def top_paid_member(claims: DataFrame, eligibility: DataFrame) -> DataFrame:
    """The member with the largest single eligible claim; ties go to the smaller id."""
    return (eligible_claims(claims, eligibility).orderBy(F.col("paidAmount").desc(), F.col("memberId").asc())
            .limit(1).select("memberId"))


def total_paid(claims: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Exact total paid over eligible claims; null when there is none."""
    return eligible_claims(claims, eligibility).agg(money_total("paidAmount").alias("total_amt"))
