"""What differs between two tables of claim headers.

Both tables are stacked and grouped by claim, so each is shuffled once and a
claim meets its counterpart, null keys included, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def payment_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """How a new snapshot of claims changes each service month; a claim that moves leaves one month and joins another."""
    def side(headers: DataFrame, new: int) -> DataFrame:
        return headers.select("CLAIM_MONTH", "CLAIM_KEY", F.lit(new).alias("new"), F.col("CLAIM_PAYMENT_AMOUNT").alias("payment"))

    def of(new: int, value: Column) -> Column:
        return F.when(F.col("new") == new, value)

    claims = side(before, 0).unionByName(side(after, 1)).groupBy("CLAIM_MONTH", "CLAIM_KEY").agg(
        F.count(of(0, F.lit(1))).alias("old"), F.count(of(1, F.lit(1))).alias("new"),
        F.sum(of(0, F.col("payment"))).alias("paid"), F.sum(of(1, F.col("payment"))).alias("pays"))
    old, new = F.col("old") > 0, F.col("new") > 0
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    return claims.groupBy(F.col("CLAIM_MONTH").alias("service_month")).agg(
        F.count_if(old).alias("claims_before"), F.count_if(new).alias("claims_after"), F.count_if(new & ~old).alias("claims_added"),
        F.count_if(old & ~new).alias("claims_removed"), F.count_if(old & new & ~F.col("paid").eqNullSafe(F.col("pays"))).alias("claims_corrected"),
        total("paid").alias("payment_before"), total("pays").alias("payment_after"),
    ).withColumn("payment_change", (F.col("payment_after") - F.col("payment_before")).cast("decimal(38,2)"))


def header_differences(gold: DataFrame, operations: DataFrame) -> DataFrame:
    """Claims that only one table has, or whose lines or payment differ; claims that agree give no row."""
    def side(headers: DataFrame, name: str) -> DataFrame:
        values = F.struct(F.col("LINE_COUNT").cast("long").alias("lines"), F.col("CLAIM_PAYMENT_AMOUNT").alias("payment"))
        return headers.select(F.upper("CLAIM_TYPE").alias("claim_type"), "CLAIM_KEY", values.alias(name))

    both = (side(gold, "gold").unionByName(side(operations, "operations"), allowMissingColumns=True)
            .groupBy("claim_type", "CLAIM_KEY").agg(F.max("gold").alias("gold"), F.max("operations").alias("operations")))
    lines, payment = (~F.col(f"gold.{c}").eqNullSafe(F.col(f"operations.{c}")) for c in ("lines", "payment"))
    difference = (F.when(F.col("operations").isNull(), "ONLY_GOLD").when(F.col("gold").isNull(), "ONLY_OPERATIONS")
                  .when(lines & payment, "LINES_AND_PAYMENT").when(lines, "LINES").when(payment, "PAYMENT"))
    return both.withColumn("difference", difference).where("difference IS NOT NULL").select(
        "claim_type", "CLAIM_KEY", "difference", F.col("gold.lines").alias("gold_lines"), F.col("operations.lines").alias("operations_lines"),
        F.col("gold.payment").alias("gold_payment"), F.col("operations.payment").alias("operations_payment"))
