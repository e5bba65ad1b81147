"""Seasonal forecasts of monthly claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.raw import CLAIM_TYPES


def _forecast(years: Column) -> Column:
    """Twelve months from sums per whole past year, latest first, each ``total`` and twelve ``months``.

    The level is that of the latest year plus the mean yearly change; each
    month's share is its share of all past years.
    """
    first, last = years[0]["total"], F.element_at(years, -1)["total"]
    level = first + F.when(F.size(years) > 1, (first - last) / (F.size(years) - 1)).otherwise(F.lit(0.0))
    whole = F.aggregate(years, F.lit(0.0), lambda t, y: t + y["total"])
    return F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.greatest(level, F.lit(0.0)) * F.when(
        whole > 0, F.aggregate(years, F.lit(0.0), lambda t, y: t + y["months"][k]) / whole).otherwise(F.lit(1 / 12)))


def claims_forecast(monthly: DataFrame, first_month: str) -> DataFrame:
    """Claims and payment of twelve months from ``first_month`` (``yyyy-MM``), with what came of them.

    ``monthly`` holds claims and payment per service month and claim type; a
    missing month counts as 0. Only months before the first forecast one are
    used, in whole years counted back from it.
    """
    start = F.lit(f"{first_month}-01").cast("date")
    ahead = F.months_between(F.to_date(F.concat("CLAIM_MONTH", F.lit("-01"))), start).cast("int")
    placed = monthly.select("CLAIM_TYPE", F.col("CLAIM_COUNT").alias("claims"), F.col("CLAIM_PAYMENT_AMOUNT").alias("payment"),
                            ahead.alias("ahead"))
    types = monthly.sparkSession.createDataFrame([(t.upper(),) for t in CLAIM_TYPES], "CLAIM_TYPE string")
    past = placed.where("ahead < 0").withColumn("year", F.floor((-F.col("ahead") - 1) / 12))
    whole_years = F.greatest(F.floor(-F.min("ahead") / 12), F.lit(1))
    slots = (types.crossJoin(F.broadcast(past.agg(whole_years.alias("years"))))  # one row
             .withColumn("year", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("years", F.lit(1)) - 1)))
             .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(11)))).withColumn("ahead", F.col("month") - 12 * (F.col("year") + 1)))
    filled = slots.join(past.drop("year"), ["CLAIM_TYPE", "ahead"], "left")

    def per_year(c: str) -> Column:
        months = F.transform(F.array_sort(F.collect_list(F.struct("month", F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("v")))),
                             lambda x: x["v"])
        return F.struct(F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias("total"), months.alias("months")).alias(c)

    def over_years(c: str) -> Column:
        return _forecast(F.transform(F.array_sort(F.collect_list(F.struct("year", c))), lambda y: y[c])).alias(c)

    forecasts = (filled.groupBy("CLAIM_TYPE", "year").agg(per_year("claims"), per_year("payment"))
                 .groupBy("CLAIM_TYPE").agg(over_years("claims"), over_years("payment"))
                 .select("CLAIM_TYPE", F.posexplode(F.arrays_zip("claims", "payment")).alias("ahead", "forecast")))
    return forecasts.join(placed.where("ahead >= 0"), ["CLAIM_TYPE", "ahead"], "left").select(
        F.col("CLAIM_TYPE").alias("claim_type"), F.date_format(F.add_months(start, F.col("ahead")), "yyyy-MM").alias("service_month"),
        F.coalesce("claims", F.lit(0)).cast("long").alias("actual_claims"), F.col("forecast.claims").alias("forecast_claims"),
        F.coalesce("payment", F.lit(0)).cast("decimal(38,2)").alias("actual_payment"), F.col("forecast.payment").alias("forecast_payment"))
