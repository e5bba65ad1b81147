"""Services billed on more than one claim."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERVICE = ("CLAIM_TYPE", "BENE_ID", "CLAIM_FROM_DATE", "PROCEDURE_CODE")


def double_billed_services(lines: DataFrame) -> DataFrame:
    """Procedures that a member had on one day and that several claims of a type bill, whoever billed them.

    ``excess_charge`` is what would go if only the dearest of these claims stood.
    Lines are summed per claim first, so repeats within a claim don't count.
    """
    charge = F.coalesce("LINE_SUBMITTED_CHARGE_AMOUNT", F.lit(0)).cast("decimal(18,2)")
    per_claim = lines.where("PROCEDURE_CODE IS NOT NULL").groupBy(*SERVICE, "CLAIM_KEY").agg(F.sum(charge).alias("charge"))
    return (per_claim.groupBy(*SERVICE).agg(
                F.count("*").alias("claims"), F.sort_array(F.collect_list("CLAIM_KEY")).alias("claim_keys"),
                F.sum("charge").cast("decimal(38,2)").alias("charged"),
                (F.sum("charge") - F.max("charge")).cast("decimal(38,2)").alias("excess_charge"))
            .where("claims > 1"))
