"""Cost per covered member month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import mean_to_cents
from carelake.sources.raw import CLAIM_TYPES

COVERAGE_COLUMNS = ("BENE_HI_CVRAGE_TOT_MONS", "BENE_SMI_CVRAGE_TOT_MONS")


def _months(column: str) -> Column:
    number = F.when(F.col(column).rlike("^[0-9]+$"), F.col(column).try_cast("int"))
    return F.when(number <= 12, number)


def covered_months(history: DataFrame) -> DataFrame:
    """``BENE_ID, year, months`` of members with coverage; repeated enrolment rows change nothing."""
    most = F.max(F.greatest(*map(_months, COVERAGE_COLUMNS)))
    return (history.where("BENE_ID IS NOT NULL AND BENEFICIARY_YEAR IS NOT NULL")
            .groupBy("BENE_ID", F.col("BENEFICIARY_YEAR").alias("year")).agg(most.alias("months")).where("months > 0"))


def member_month_cost(headers: DataFrame, history: DataFrame) -> DataFrame:
    """Claims and payment of covered members per enrolment year and claim type, and payment per covered month."""
    covered = covered_months(history)
    totals = covered.groupBy("year").agg(F.count("*").alias("members"), F.sum("months").alias("member_months"))
    claims = (headers.groupBy("BENE_ID", F.col("CLAIM_YEAR").alias("year"), "CLAIM_TYPE")
              .agg(F.count("*").alias("claims"), F.sum("CLAIM_PAYMENT_AMOUNT").alias("payment"))
              .join(covered, ["BENE_ID", "year"], "left_semi")
              .groupBy("year", "CLAIM_TYPE").agg(F.sum("claims").alias("claims"), F.sum("payment").alias("payment")))
    payment = F.coalesce("payment", F.lit(0)).cast("decimal(38,2)")
    return (totals.withColumn("CLAIM_TYPE", F.explode(F.array(*[F.lit(t.upper()) for t in CLAIM_TYPES])))
            .join(claims, ["year", "CLAIM_TYPE"], "left")
            .select(F.col("year").alias("enrolment_year"), F.col("CLAIM_TYPE").alias("claim_type"), "members", "member_months",
                    F.coalesce("claims", F.lit(0)).cast("long").alias("claims"), payment.alias("payment"),
                    mean_to_cents(payment, F.col("member_months")).alias("payment_per_member_month")))
