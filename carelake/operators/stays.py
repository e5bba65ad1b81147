"""Hospital stays from inpatient claims, and admissions that follow soon after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hospital_stays(headers: DataFrame, within: int = 30) -> DataFrame:
    """One row per stay with the member's next admission; ``readmitted`` if that is at most ``within`` days later.

    Claims of a member whose periods share a day, directly or through others,
    are one stay, so a transfer on the same day continues it and an admission on
    the next day doesn't. Claims are first combined by member and start day, so
    a member never has more rows to order than there are days.
    """
    days = headers.groupBy("BENE_ID", "CLAIM_FROM_DATE").agg(
        F.max("CLAIM_THRU_DATE").alias("until"), F.count("*").alias("claims"), F.sum("CLAIM_PAYMENT_AMOUNT").alias("payment"))
    in_order = Window.partitionBy("BENE_ID").orderBy("CLAIM_FROM_DATE")
    covered = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("CLAIM_FROM_DATE") > covered, F.lit(True))
    stays = (days.withColumn("opens", opens).withColumn("stay", F.count_if("opens").over(in_order))
             .groupBy("BENE_ID", "stay").agg(
                 F.min("CLAIM_FROM_DATE").alias("admission_date"), F.max("until").alias("discharge_date"),
                 F.sum("claims").alias("claims"), F.sum("payment").cast("decimal(38,2)").alias("payment")))
    following = F.lead("admission_date").over(Window.partitionBy("BENE_ID").orderBy("stay"))
    days_to_next = F.datediff("next_admission_date", "discharge_date")
    return (stays.withColumn("next_admission_date", following).withColumn("days_to_next", days_to_next)
            .withColumn("readmitted", F.coalesce(F.col("days_to_next") <= within, F.lit(False))).drop("stay"))


def claims_during_stays(headers: DataFrame, stays: DataFrame) -> DataFrame:
    """Claims that lie wholly between a stay's first and last day, with the stay; the days themselves don't count.

    Stays are listed under every month that they touch and meet only the claims
    that start in it, so a member with very many claims and stays is spread out.
    """
    months = F.sequence(F.trunc("admission_date", "MM"), F.trunc("discharge_date", "MM"), F.expr("INTERVAL 1 MONTH"))
    listed = stays.where(F.datediff("discharge_date", "admission_date") > 1).select(
        "BENE_ID", "admission_date", "discharge_date", F.explode(months).alias("month"))
    return (headers.withColumn("month", F.trunc("CLAIM_FROM_DATE", "MM")).join(listed, ["BENE_ID", "month"])
            .where("CLAIM_FROM_DATE > admission_date AND CLAIM_THRU_DATE < discharge_date")
            .select("CLAIM_KEY", "BENE_ID", "CLAIM_FROM_DATE", "CLAIM_THRU_DATE", "CLAIM_PAYMENT_AMOUNT", "admission_date", "discharge_date"))
