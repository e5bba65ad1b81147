"""What claims of past months will finally cost, judged by how late earlier claims were processed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(day: Column) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def claims_reserve(claims: DataFrame, valuation: str) -> DataFrame:
    """Expected final payment per claim type and service month, as known at the end of the valuation month.

    ``claims`` have a type, a service start, a payment and the day on which they
    were processed. For every delay in months, the payment known one month later
    is compared with the payment known until then, over all service months old
    enough to show both. These factors carry a month's payment so far to its
    expected total. Claims processed later only enter ``actual_total``.
    """
    year, month = map(int, valuation.split("-"))
    service = _month(F.col("CLAIM_FROM_DATE"))
    totals = (claims.where("PROCESSED_DATE IS NOT NULL")
              .select("CLAIM_TYPE", service.alias("month"), "CLAIM_PAYMENT_AMOUNT",
                      F.greatest(_month(F.col("PROCESSED_DATE")) - service, F.lit(0)).alias("delay"))
              .withColumn("age", F.lit(year * 12 + month - 1) - F.col("month")).where("age >= 0")
              .groupBy("CLAIM_TYPE", "month", "age", "delay").agg(F.sum("CLAIM_PAYMENT_AMOUNT").cast("decimal(38,2)").alias("payment")))
    # A payment counts among the known ones from its delay on, until its month is too young to show the next delay.
    steps = totals.where("delay <= age").select("CLAIM_TYPE", F.inline(F.array(
        F.struct(F.col("delay").alias("at"), F.col("payment").alias("known"), F.col("payment").alias("new")),
        F.struct(F.col("age").alias("at"), (-F.col("payment")).alias("known"), F.lit(0).cast("decimal(38,2)").alias("new")))))
    steps = steps.groupBy("CLAIM_TYPE", "at").agg(F.sum("known").alias("known"), F.sum("new").alias("new"))
    before = F.sum("known").over(Window.partitionBy("CLAIM_TYPE").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    growth = F.when(F.col("before") > 0, (F.col("before") + F.col("new")).cast("double") / F.col("before").cast("double")).otherwise(1.0)
    factors = (steps.withColumn("before", before).groupBy("CLAIM_TYPE")  # one row per claim type, with a factor per delay
               .agg(F.sort_array(F.collect_list(F.struct("at", growth.alias("growth")))).alias("factors")))
    months = totals.groupBy("CLAIM_TYPE", "month", "age").agg(
        F.coalesce(F.sum(F.when(F.col("delay") <= F.col("age"), F.col("payment"))), F.lit(0)).cast("decimal(38,2)").alias("paid_to_date"),
        F.sum("payment").cast("decimal(38,2)").alias("actual_total"))
    later = F.filter(F.coalesce("factors", F.array()), lambda f: f["at"] > F.col("age"))
    expected = F.aggregate(later, F.col("paid_to_date").cast("double"), lambda total, f: total * f["growth"])
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return months.join(factors, "CLAIM_TYPE", "left").select(
        "CLAIM_TYPE", name.alias("CLAIM_MONTH"), "paid_to_date", expected.alias("expected_total"), "actual_total")
