"""Adjudication jobs: from first-seen claim headers and workflow facts to claim operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import adjudication as adj
from carelake.operators.percentile import approx_group_percentile, exact_group_percentile
from carelake.operators.profiling import profile_typed_columns as profile_typed
from carelake.operators.reporting import claim_ageing
from carelake.plans.operations_jobs import first_seen_frame
from carelake.session import new_run_dir
from carelake.sources.lake import roundtrip, write_parquet
from carelake.sources.raw import read_table

FACTS_TABLE = "claim_workflow_facts"
SCORES_TABLE = "provider_risk_scores"


class DuplicateKeyError(ValueError):
    """A table that must have unique keys repeats one."""


def priced_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjudicated claims with plan, billed amount and provider risk, written once.

    Written because the exact threshold reads it several times.
    """
    priced = adj.pre_threshold(first_seen_frame(spark, data_dir), read_table(spark, data_dir, FACTS_TABLE),
                               read_table(spark, data_dir, SCORES_TABLE))
    return roundtrip(spark, priced, f"{new_run_dir(spark, 'priced')}/priced")


def adjudicated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with their workflow facts, before any rule."""
    return adj.adjudicated_claims(first_seen_frame(spark, data_dir), read_table(spark, data_dir, FACTS_TABLE))


def billed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, type and billed amount of each claim, written because a threshold reads them several times."""
    billed = adj.billed_amount(adjudicated_claims(spark, data_dir)).select("CLAIM_KEY", "CLAIM_TYPE", "BILLED_AMOUNT")
    return roundtrip(spark, billed, f"{new_run_dir(spark, 'billed')}/billed")


def cost_thresholds(priced: DataFrame) -> DataFrame:
    """Exact 97th percentile of billed amounts per claim type."""
    return exact_group_percentile(priced, "CLAIM_TYPE", "BILLED_AMOUNT", adj.HIGH_COST_QUANTILE)


def decided_claims(spark: SparkSession, data_dir: str, analysis_date=None) -> DataFrame:
    priced = priced_claims(spark, data_dir)
    return adj.decide(priced, cost_thresholds(priced), analysis_date)


def operations_frame(spark: SparkSession, data_dir: str, analysis_date=None) -> DataFrame:
    """The written 44-column claim operations table, keys checked unique."""
    table = roundtrip(spark, adj.operations_table(decided_claims(spark, data_dir, analysis_date)),
                      f"{new_run_dir(spark, 'operations')}/claim_operations")
    verdict = table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("CLAIM_KEY").alias("keys")).first()
    if verdict["rows"] != verdict["keys"]:
        raise DuplicateKeyError(f"claim operations repeat {verdict['rows'] - verdict['keys']} claim keys")
    return table


def assign_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy, plan and plan rates of each adjudicated claim."""
    return adj.assign_plan(adjudicated_claims(spark, data_dir)).select(
        "CLAIM_KEY", "POLICY_ID", "PLAN_ID", "DEDUCTIBLE_RATE", "COPAY_RATE")


def billed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed amount of each adjudicated claim."""
    return adj.billed_amount(adjudicated_claims(spark, data_dir)).select("CLAIM_KEY", "BILLED_AMOUNT")


def provider_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider risk score and flag of each adjudicated claim."""
    return priced_claims(spark, data_dir).select("CLAIM_KEY", "PROVIDER_REF", "PROVIDER_RISK_SCORE",
                                                 "PROVIDER_RISK_FLAG")


def high_cost_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-type 97th-percentile threshold and high-cost flag of each claim."""
    billed = billed_claims(spark, data_dir)
    return adj.high_cost_flag(billed, cost_thresholds(billed)).select(
        "CLAIM_KEY", "CLAIM_TYPE", "HIGH_COST_THRESHOLD", "HIGH_COST_FLAG")


def high_cost_flag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-type threshold and the count of claims reaching it."""
    priced = billed_claims(spark, data_dir)
    thresholds = approx_group_percentile(priced, "CLAIM_TYPE", "BILLED_AMOUNT", 0.97)
    flagged = priced.join(F.broadcast(thresholds.select("CLAIM_TYPE", "percentile")), "CLAIM_TYPE")
    return flagged.groupBy("CLAIM_TYPE").agg(
        F.count(F.lit(1)).alias("claims"),
        F.first("percentile").cast("decimal(18,2)").alias("threshold"),
        F.count_if(F.col("BILLED_AMOUNT") >= F.col("percentile")).alias("high_cost_claims"))


def adjudicate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each adjudicated claim."""
    return decided_claims(spark, data_dir).select("CLAIM_KEY", "CLAIM_STATUS")


def denial_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial reason of each claim (null unless rejected)."""
    return decided_claims(spark, data_dir).select("CLAIM_KEY", "DENIAL_REASON")


def cost_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible, deductible, copay, net and non-payable amounts of each claim."""
    return adj.cost_sharing(adj.billed_amount(adj.assign_plan(adjudicated_claims(spark, data_dir)))).select(
        "CLAIM_KEY", "ELIGIBLE_AMOUNT", "DEDUCTIBLE_AMOUNT", "COPAY_AMOUNT", "NET_AMOUNT", "NON_PAYABLE_AMOUNT")


def settle_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjustment, approved and paid amounts and payment status of each claim."""
    return decided_claims(spark, data_dir).select("CLAIM_KEY", "ADJUSTMENT_AMOUNT", "APPROVED_AMOUNT",
                                                  "PAID_AMOUNT", "PAYMENT_STATUS")


def workflow_dates(spark: SparkSession, data_dir: str, analysis_date=None) -> DataFrame:
    """Submission, decision, payment and analysis dates of each claim."""
    return decided_claims(spark, data_dir, analysis_date).select(
        "CLAIM_KEY", "SUBMISSION_DATE", "DECISION_DATE", "PAYMENT_DATE", "ANALYSIS_DATE")


def workflow_dates_supplied(spark: SparkSession, data_dir: str, analysis_date: str = "2023-03-10") -> DataFrame:
    """Workflow dates and the age of open claims as of a given day."""
    aged = claim_ageing(decided_claims(spark, data_dir, analysis_date), analysis_date)
    return aged.select("CLAIM_KEY", "SUBMISSION_DATE", "DECISION_DATE", "PAYMENT_DATE", "ANALYSIS_DATE", "OPEN_CLAIM_AGE_DAYS", "CLAIM_AGE_BUCKET")


def sla_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnaround, target and breach flag of each claim."""
    return decided_claims(spark, data_dir).select("CLAIM_KEY", "TURNAROUND_DAYS", "SLA_TARGET_DAYS", "SLA_BREACH_FLAG")


def fraud_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud alert and estimated leakage of each claim."""
    return decided_claims(spark, data_dir).select("CLAIM_KEY", "FRAUD_ALERT_FLAG", "ESTIMATED_LEAKAGE_AMOUNT")


def route_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual-review flag, review priority and queue of each claim."""
    return decided_claims(spark, data_dir).select("CLAIM_KEY", "MANUAL_REVIEW_FLAG", "REVIEW_PRIORITY", "QUEUE_NAME")


OPERATIONS_SUBSET = ["CLAIM_KEY", "CLAIM_ID", "CLAIM_TYPE", "BENE_ID", "POLICY_ID", "PLAN_ID", "PRIMARY_PROVIDER_ID",
                     "CLAIM_STATUS", "DENIAL_REASON", "PAYMENT_STATUS", "BILLED_AMOUNT", "APPROVED_AMOUNT",
                     "PAID_AMOUNT", "SOURCE_CMS_PAYMENT_AMOUNT", "ADJUSTER_ID", "QUEUE_NAME", "DATA_PROVENANCE"]


def claim_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 44-column operations table and its audit; return the key columns."""
    table = operations_frame(spark, data_dir)
    write_parquet(adj.operations_audit(table), f"{new_run_dir(spark, 'ops-audit')}/operations_audit")
    return table.select(*OPERATIONS_SUBSET)


def operations_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity checks and status counts of the claim operations table."""
    return adj.operations_audit(operations_frame(spark, data_dir))


def profile_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the typed claim operations table."""
    return profile_typed(operations_frame(spark, data_dir))
