"""Reference tables for enrichment: plans, claim statuses and denial reasons.

Small fixed tables (3, 5 and 5 rows) that reports join by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.adjudication import PLAN_RATES
from carelake.sources.extracts import write_extract

# Plan id -> (plan name, coverage tier); rates come from the adjudication plan rates.
PLAN_NAMES = {
    "PLAN_BASIC": ("Basic Plan", "Entry"),
    "PLAN_STANDARD": ("Standard Plan", "Mid"),
    "PLAN_PREMIUM": ("Premium Plan", "High"),
}

# Claim status -> (status group, sort order, open flag), in the reporting order.
STATUS_LOOKUP = {
    "APPROVED": ("FINAL", 1, False),
    "PARTIALLY_APPROVED": ("FINAL", 2, False),
    "REJECTED": ("FINAL", 3, False),
    "PENDING": ("OPEN", 4, True),
    "MANUAL_REVIEW": ("OPEN", 5, True),
}

# Denial reason -> (description, business owner).
DENIAL_LOOKUP = {
    "POLICY_INACTIVE": ("No policy was in force when the service took place.", "Enrolment desk"),
    "TREATMENT_NOT_COVERED": ("The plan does not pay for this kind of treatment.", "Benefit design"),
    "WAITING_PERIOD": ("The member had not yet served the plan's waiting time.", "Enrolment desk"),
    "PREAUTH_DENIED": ("Approval was asked for before treatment and refused.", "Clinical reviewers"),
    "OTHER": ("Refused for a reason that the claim file explains.", "Claims desk"),
}


def lookup_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The plan, status and denial lookup tables."""
    plans = spark.createDataFrame(
        [(p, name, PLAN_RATES[p][0], PLAN_RATES[p][1], tier) for p, (name, tier) in PLAN_NAMES.items()],
        "PLAN_ID string, PLAN_NAME string, DEDUCTIBLE_RATE string, COPAY_RATE string, COVERAGE_TIER string",
    ).selectExpr("PLAN_ID", "PLAN_NAME", "CAST(DEDUCTIBLE_RATE AS DECIMAL(8,4)) AS DEDUCTIBLE_RATE",
                 "CAST(COPAY_RATE AS DECIMAL(8,4)) AS COPAY_RATE", "COVERAGE_TIER")
    statuses = spark.createDataFrame([(s, *v) for s, v in STATUS_LOOKUP.items()],
                                     "CLAIM_STATUS string, STATUS_GROUP string, STATUS_SORT_ORDER int, IS_OPEN boolean")
    denials = spark.createDataFrame([(d, *v) for d, v in DENIAL_LOOKUP.items()],
                                    "DENIAL_REASON string, DENIAL_DESCRIPTION string, BUSINESS_OWNER string")
    return {"plan_lookup": plans, "status_lookup": statuses, "denial_lookup": denials}


def write_lookup_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Write the three lookup tables as CSV with headers; return their folders."""
    paths = {}
    for name, df in lookup_tables(spark).items():
        paths[name] = write_extract(df.coalesce(1), f"{folder.rstrip('/')}/{name}")
    return paths
