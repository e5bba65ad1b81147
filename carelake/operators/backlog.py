"""Undecided claims day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("submitted", "decided", "open_claims", "overdue_claims")


def daily_backlog(claims: DataFrame) -> DataFrame:
    """Claims submitted, decided, open and overdue at the end of every day, per claim type.

    Days run from the first submission of any type to the analysis date. Every
    claim becomes a few changes, on the days on which it is submitted, falls due
    and is decided. They are summed per day before anything is ordered, so the
    running totals see one row per day and type, however many claims there are.
    """
    known = claims.where("SUBMISSION_DATE IS NOT NULL")
    submitted, decided = F.col("SUBMISSION_DATE"), F.col("DECISION_DATE")
    late = F.date_add(submitted, F.col("SLA_TARGET_DAYS") + 1)  # first day past the target
    undecided = decided.isNull()

    def change(day: Column, **amounts: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(amounts.get(c, 0)).cast("long").alias(c) for c in COUNTS])

    changes = F.array(
        change(submitted, submitted=1, open_claims=1), change(late, overdue_claims=1), change(decided, decided=1),
        change(F.when(~undecided, F.greatest(submitted, decided)), open_claims=-1),
        change(F.when(~undecided, F.greatest(late, decided)), overdue_claims=-1))
    daily = (known.select("CLAIM_TYPE", F.inline(changes)).where("day IS NOT NULL")
             .groupBy("CLAIM_TYPE", "day").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    first, last = known.agg(F.min(submitted), F.max("ANALYSIS_DATE")).first()
    days = known.select("CLAIM_TYPE").distinct().withColumn("day", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    so_far = Window.partitionBy("CLAIM_TYPE").orderBy("day")
    filled = days.join(daily, ["CLAIM_TYPE", "day"], "left").fillna(0, list(COUNTS))
    return filled.select("day", "CLAIM_TYPE", "submitted", "decided",
                         *[F.sum(c).over(so_far).alias(c) for c in ("open_claims", "overdue_claims")])
