"""Adjudication rules: plan, billed amount, risk, status, cost sharing, settlement, workflow.

Rules are column expressions over a per-claim frame that carries the claim
header and its recorded workflow facts, so one projection applies them all.
Lookups are small: plan rates are literals, risk scores are a left join on the
provider id, and the per-type high-cost threshold is a one-row-per-type join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import md5_bucket, r2

MONEY = "decimal(18,2)"
RATE = "decimal(8,4)"

# What adjudication reads of a claim header.
HEADER_COLUMNS = ["CLAIM_KEY", "CLAIM_TYPE", "CLAIM_ID", "BENE_ID", "CLAIM_FROM_DATE", "CLAIM_THRU_DATE", "CLAIM_PAYMENT_AMOUNT",
                  "CLAIM_TOTAL_CHARGE_AMOUNT", "LINE_SUBMITTED_CHARGE_AMOUNT", "PRIMARY_PROVIDER_ID"]

# Plans by md5 bucket of the member (mod 3), with (deductible rate, copay rate).
PLANS = ["PLAN_BASIC", "PLAN_STANDARD", "PLAN_PREMIUM"]
PLAN_RATES = {
    "PLAN_BASIC": ("0.08", "0.15"),
    "PLAN_STANDARD": ("0.04", "0.10"),
    "PLAN_PREMIUM": ("0.01", "0.05"),
}
# Billed amount used when a claim has no usable charge or payment, by claim type.
TYPE_DEFAULT_BILLED = {"CARRIER": 300, "OUTPATIENT": 2000, "INPATIENT": 18000}
FALLBACK_BILLED = 1000
# Service-level target in days by claim type; other types get the default.
SLA_TARGET_DAYS = {"CARRIER": 7, "OUTPATIENT": 10, "INPATIENT": 15}
SLA_DEFAULT_DAYS = 10
RISK_FLAG_THRESHOLD = "0.97"
HIGH_COST_QUANTILE = "0.97"
ANALYSIS_LAG_DAYS = 45
OPERATIONS_PROVENANCE = "PROJECT_SYNTHETIC"
UNKNOWN_MEMBER = "UNKNOWN_MEMBER"
UNKNOWN_PROVIDER = "UNKNOWN_PROVIDER"

APPROVED = "APPROVED"
PARTIALLY_APPROVED = "PARTIALLY_APPROVED"
PENDING = "PENDING"
MANUAL_REVIEW = "MANUAL_REVIEW"
REJECTED = "REJECTED"
OPEN_STATUSES = (PENDING, MANUAL_REVIEW)
PAYABLE_STATUSES = (APPROVED, PARTIALLY_APPROVED)

# The 44 columns of the claim operations table, in order.
OPERATIONS_COLUMNS = [
    "CLAIM_KEY", "CLAIM_ID", "CLAIM_TYPE", "BENE_ID", "POLICY_ID", "PLAN_ID", "PRIMARY_PROVIDER_ID",
    "CLAIM_FROM_DATE", "CLAIM_THRU_DATE", "SUBMISSION_DATE", "DECISION_DATE", "PAYMENT_DATE",
    "CLAIM_STATUS", "DENIAL_REASON", "PAYMENT_STATUS", "DOCUMENTS_COMPLETE_FLAG", "POLICY_ACTIVE_FLAG",
    "TREATMENT_COVERED_FLAG", "WAITING_PERIOD_FLAG", "PREAUTH_REQUIRED_FLAG", "PREAUTH_STATUS",
    "BILLED_AMOUNT", "ELIGIBLE_AMOUNT", "DEDUCTIBLE_AMOUNT", "COPAY_AMOUNT", "NON_PAYABLE_AMOUNT",
    "ADJUSTMENT_AMOUNT", "APPROVED_AMOUNT", "PAID_AMOUNT", "SOURCE_CMS_PAYMENT_AMOUNT", "TURNAROUND_DAYS",
    "SLA_TARGET_DAYS", "SLA_BREACH_FLAG", "MANUAL_REVIEW_FLAG", "DUPLICATE_INDICATOR", "HIGH_COST_FLAG",
    "PROVIDER_RISK_SCORE", "FRAUD_ALERT_FLAG", "ESTIMATED_LEAKAGE_AMOUNT", "REVIEW_PRIORITY", "QUEUE_NAME",
    "ADJUSTER_ID", "ANALYSIS_DATE", "DATA_PROVENANCE",
]


def _lookup(key: Column, mapping: dict, default) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def adjudicated_claims(headers: DataFrame, facts: DataFrame) -> DataFrame:
    """Headers with a key joined to their workflow facts; repeated facts rows count once."""
    one_per_key = facts.dropDuplicates(["claim_key"]).withColumnRenamed("claim_key", "_fact_key")
    keyed = headers.select(*HEADER_COLUMNS).filter(F.col("CLAIM_KEY").isNotNull())
    return keyed.join(one_per_key, keyed["CLAIM_KEY"] == one_per_key["_fact_key"], "inner").drop("_fact_key")


def assign_plan(claims: DataFrame) -> DataFrame:
    """Policy, plan (stable md5 bucket of the member) and the plan's rates."""
    member = F.coalesce(F.col("BENE_ID"), F.lit(UNKNOWN_MEMBER))
    bucket = F.pmod(md5_bucket(member), F.lit(len(PLANS)))
    plan = F.element_at(F.array(*[F.lit(p) for p in PLANS]), (bucket + 1).cast("int"))
    return (claims
            .withColumn("POLICY_ID", F.concat(F.lit("POL-"), F.coalesce(F.col("BENE_ID"), F.lit("UNKNOWN"))))
            .withColumn("PLAN_ID", plan)
            .withColumn("DEDUCTIBLE_RATE", _lookup(F.col("PLAN_ID"), {p: r[0] for p, r in PLAN_RATES.items()},
                                                   None).cast(RATE))
            .withColumn("COPAY_RATE", _lookup(F.col("PLAN_ID"), {p: r[1] for p, r in PLAN_RATES.items()},
                                              None).cast(RATE)))


def billed_amount(claims: DataFrame) -> DataFrame:
    """First usable of charge, line charge, marked-up payment, type default; floor 1.00, cents."""
    def positive(c: Column) -> Column:
        return F.when(c > 0, c)
    default = _lookup(F.col("CLAIM_TYPE"), TYPE_DEFAULT_BILLED, None) * F.col("default_factor")
    chosen = F.coalesce(
        positive(F.col("CLAIM_TOTAL_CHARGE_AMOUNT")).cast("decimal(30,6)"),
        positive(F.col("LINE_SUBMITTED_CHARGE_AMOUNT")).cast("decimal(30,6)"),
        F.when(F.col("CLAIM_PAYMENT_AMOUNT") > 0, F.col("CLAIM_PAYMENT_AMOUNT") * F.col("markup")).cast("decimal(30,6)"),
        default.cast("decimal(30,6)"),
        F.lit(FALLBACK_BILLED).cast("decimal(30,6)"),
    )
    return claims.withColumn("BILLED_AMOUNT", r2(F.greatest(chosen, F.lit(1).cast("decimal(30,6)"))))


def provider_risk(claims: DataFrame, scores: DataFrame) -> DataFrame:
    """Supplied risk score of the primary provider, else the md5 placeholder; flag at 0.97."""
    supplied = scores.select(F.col("provider_id").alias("_risk_provider"), F.col("risk_score").alias("_supplied"))
    joined = claims.join(supplied, claims["PRIMARY_PROVIDER_ID"] == supplied["_risk_provider"], "left")
    ref = F.coalesce(F.col("PRIMARY_PROVIDER_ID"), F.lit(UNKNOWN_PROVIDER))
    placeholder = (F.pmod(md5_bucket(ref), F.lit(1000)).cast("decimal(10,0)") / F.lit(1000)).cast(RATE)
    score = F.coalesce(F.col("_supplied").cast(RATE), placeholder)
    return (joined.drop("_risk_provider")
            .withColumn("PROVIDER_REF", ref)
            .withColumn("PROVIDER_RISK_SCORE", score)
            .withColumn("PROVIDER_RISK_FLAG", F.col("PROVIDER_RISK_SCORE") >= F.lit(RISK_FLAG_THRESHOLD).cast(RATE))
            .drop("_supplied"))


def high_cost_flag(claims: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join the per-type threshold (``CLAIM_TYPE, percentile``) and flag billed >= it."""
    small = thresholds.select("CLAIM_TYPE", F.col("percentile").alias("_threshold"))
    return (claims.join(F.broadcast(small), "CLAIM_TYPE", "left")
            .withColumn("HIGH_COST_THRESHOLD", F.round(F.col("_threshold"), 4).cast("decimal(18,4)"))
            .withColumn("HIGH_COST_FLAG", F.coalesce(F.col("BILLED_AMOUNT") >= F.col("_threshold"), F.lit(False)))
            .drop("_threshold"))


def status_expr() -> Column:
    preauth = F.col("preauth")
    return (F.when(~F.col("policy_active") | ~F.col("covered") | F.col("waiting_period") | (preauth == "DENIED"),
                   F.lit(REJECTED))
            .when(~F.col("documents_complete") | ((preauth == "MISSING") & F.col("preauth_hold")) | F.col("other_hold"),
                  F.lit(PENDING))
            .when(F.col("duplicate") | F.col("PROVIDER_RISK_FLAG") | F.col("HIGH_COST_FLAG") | (preauth == "MISSING"),
                  F.lit(MANUAL_REVIEW))
            .when(F.col("partial"), F.lit(PARTIALLY_APPROVED))
            .otherwise(F.lit(APPROVED)))


def denial_expr() -> Column:
    return F.when(F.col("CLAIM_STATUS") == REJECTED,
                  F.when(~F.col("policy_active"), F.lit("POLICY_INACTIVE"))
                  .when(~F.col("covered"), F.lit("TREATMENT_NOT_COVERED"))
                  .when(F.col("waiting_period"), F.lit("WAITING_PERIOD"))
                  .when(F.col("preauth") == "DENIED", F.lit("PREAUTH_DENIED"))
                  .otherwise(F.lit("OTHER")))


def adjudicate_status(claims: DataFrame) -> DataFrame:
    """Claim status (first matching rule) and denial reason of rejected claims."""
    return claims.withColumn("CLAIM_STATUS", status_expr()).withColumn("DENIAL_REASON", denial_expr())


def cost_sharing(claims: DataFrame) -> DataFrame:
    """Eligible, deductible, copay, net and non-payable amounts."""
    zero = F.lit(0).cast(MONEY)
    ineligible = ~F.col("policy_active") | ~F.col("covered") | F.col("waiting_period")
    return (claims
            .withColumn("ELIGIBLE_AMOUNT", F.when(ineligible, zero)
                        .otherwise(r2(F.col("BILLED_AMOUNT") * F.col("eligibility_ratio"))))
            .withColumn("DEDUCTIBLE_AMOUNT", r2(F.col("ELIGIBLE_AMOUNT") * F.col("DEDUCTIBLE_RATE")))
            .withColumn("COPAY_AMOUNT", r2((F.col("ELIGIBLE_AMOUNT") - F.col("DEDUCTIBLE_AMOUNT")) * F.col("COPAY_RATE")))
            .withColumn("NET_AMOUNT", F.greatest(F.col("ELIGIBLE_AMOUNT") - F.col("DEDUCTIBLE_AMOUNT")
                                                 - F.col("COPAY_AMOUNT"), zero).cast(MONEY))
            .withColumn("NON_PAYABLE_AMOUNT", F.greatest(F.col("BILLED_AMOUNT") - F.col("ELIGIBLE_AMOUNT"), zero)
                        .cast(MONEY)))


def settle_payment(claims: DataFrame) -> DataFrame:
    """Adjustment, approved and paid amounts and payment status."""
    zero = F.lit(0).cast(MONEY)
    status = F.col("CLAIM_STATUS")
    payable = status.isin(*PAYABLE_STATUSES)
    is_open = status.isin(*OPEN_STATUSES)
    paid = payable & F.col("payment_completed")
    return (claims
            .withColumn("ADJUSTMENT_AMOUNT", F.when(payable, r2(F.col("NET_AMOUNT") * F.col("adjustment_rate")))
                        .when(status == REJECTED, F.col("NET_AMOUNT")).otherwise(zero).cast(MONEY))
            .withColumn("APPROVED_AMOUNT", F.when(is_open, zero).otherwise(
                F.greatest(F.col("NET_AMOUNT") - F.col("ADJUSTMENT_AMOUNT"), zero)).cast(MONEY))
            .withColumn("PAID_AMOUNT", F.when(paid, F.least(r2(F.col("APPROVED_AMOUNT") * F.col("payment_ratio")),
                                                            F.col("APPROVED_AMOUNT"))).otherwise(zero).cast(MONEY))
            .withColumn("PAYMENT_STATUS", F.when(paid, F.lit("PAID")).when(payable, F.lit("PAYMENT_PENDING"))
                        .when(status == REJECTED, F.lit("NOT_PAYABLE")).otherwise(F.lit("NOT_READY"))))


def workflow_dates(claims: DataFrame, analysis_date: dt.date | str | None = None) -> DataFrame:
    """Submission, decision, payment and analysis dates.

    Without a supplied analysis date it is the latest submission + 45 days:
    a one-row global aggregate cross-joined (broadcast) onto every claim.
    """
    submitted = claims.withColumn(
        "SUBMISSION_DATE", F.date_add(F.coalesce(F.col("CLAIM_THRU_DATE"), F.col("CLAIM_FROM_DATE")),
                                      F.col("submission_delay")))
    if analysis_date is None:
        latest = submitted.agg(F.date_add(F.max("SUBMISSION_DATE"), ANALYSIS_LAG_DAYS).alias("ANALYSIS_DATE"))
        dated = submitted.crossJoin(F.broadcast(latest))
    else:
        dated = submitted.withColumn("ANALYSIS_DATE", F.lit(str(analysis_date)).cast("date"))
    return (dated
            .withColumn("DECISION_DATE", F.when(~F.col("CLAIM_STATUS").isin(*OPEN_STATUSES),
                                                F.date_add(F.col("SUBMISSION_DATE"), F.col("decision_delay"))))
            .withColumn("PAYMENT_DATE", F.when(F.col("PAYMENT_STATUS") == "PAID",
                                               F.date_add(F.col("DECISION_DATE"), F.col("payment_delay")))))


def sla_breach(claims: DataFrame) -> DataFrame:
    """Turnaround against the type's target; breach when strictly greater."""
    end = F.coalesce(F.col("DECISION_DATE"), F.col("ANALYSIS_DATE"))
    turnaround = F.when(F.col("SUBMISSION_DATE").isNotNull(),
                        F.greatest(F.datediff(end, F.col("SUBMISSION_DATE")), F.lit(0)))
    return (claims
            .withColumn("TURNAROUND_DAYS", turnaround.cast("int"))
            .withColumn("SLA_TARGET_DAYS", _lookup(F.col("CLAIM_TYPE"), SLA_TARGET_DAYS, SLA_DEFAULT_DAYS).cast("int"))
            .withColumn("SLA_BREACH_FLAG", F.coalesce(F.col("TURNAROUND_DAYS") > F.col("SLA_TARGET_DAYS"), F.lit(False))))


def fraud_leakage(claims: DataFrame) -> DataFrame:
    """Fraud alert from duplicates or risky providers; leakage on alerted or high-cost claims."""
    alert = F.col("duplicate") | F.col("PROVIDER_RISK_FLAG")
    return (claims.withColumn("FRAUD_ALERT_FLAG", alert)
            .withColumn("ESTIMATED_LEAKAGE_AMOUNT", F.when(
                F.col("FRAUD_ALERT_FLAG") | F.col("HIGH_COST_FLAG"),
                r2(F.col("BILLED_AMOUNT") * F.col("leakage_factor"))).otherwise(F.lit(0).cast(MONEY)).cast(MONEY)))


def route_review(claims: DataFrame) -> DataFrame:
    """Manual-review flag, review priority and work queue; first match wins."""
    status = F.col("CLAIM_STATUS")
    return (claims
            .withColumn("MANUAL_REVIEW_FLAG", status == MANUAL_REVIEW)
            .withColumn("REVIEW_PRIORITY",
                        F.when(F.col("FRAUD_ALERT_FLAG") & F.col("HIGH_COST_FLAG"), F.lit("CRITICAL"))
                        .when(status == MANUAL_REVIEW, F.lit("HIGH"))
                        .when(status.isin(PENDING, PARTIALLY_APPROVED), F.lit("MEDIUM"))
                        .otherwise(F.lit("LOW")))
            .withColumn("QUEUE_NAME",
                        F.when(F.col("FRAUD_ALERT_FLAG"), F.lit("SIU_QUEUE"))
                        .when(status == MANUAL_REVIEW, F.lit("MANUAL_REVIEW_QUEUE"))
                        .when(status == PENDING, F.lit("DOCUMENTATION_QUEUE"))
                        .otherwise(F.lit("CLOSED"))))


def pre_threshold(headers: DataFrame, facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Claims with plan, billed amount and provider risk: everything before the cost threshold."""
    return provider_risk(billed_amount(assign_plan(adjudicated_claims(headers, facts))), scores)


def decide(priced: DataFrame, thresholds: DataFrame, analysis_date=None) -> DataFrame:
    """Apply the threshold and every downstream rule to priced claims."""
    flagged = high_cost_flag(priced, thresholds)
    decided = settle_payment(cost_sharing(adjudicate_status(flagged)))
    return route_review(fraud_leakage(sla_breach(workflow_dates(decided, analysis_date))))


def operations_table(decided: DataFrame) -> DataFrame:
    """The 44 claim operations columns, named as in the staging schema."""
    return decided.select(
        "CLAIM_KEY", "CLAIM_ID", "CLAIM_TYPE", "BENE_ID", "POLICY_ID", "PLAN_ID",
        F.col("PROVIDER_REF").alias("PRIMARY_PROVIDER_ID"),
        "CLAIM_FROM_DATE", "CLAIM_THRU_DATE", "SUBMISSION_DATE", "DECISION_DATE", "PAYMENT_DATE",
        "CLAIM_STATUS", "DENIAL_REASON", "PAYMENT_STATUS",
        F.col("documents_complete").alias("DOCUMENTS_COMPLETE_FLAG"),
        F.col("policy_active").alias("POLICY_ACTIVE_FLAG"),
        F.col("covered").alias("TREATMENT_COVERED_FLAG"),
        F.col("waiting_period").alias("WAITING_PERIOD_FLAG"),
        F.col("preauth_required").alias("PREAUTH_REQUIRED_FLAG"),
        F.col("preauth").alias("PREAUTH_STATUS"),
        "BILLED_AMOUNT", "ELIGIBLE_AMOUNT", "DEDUCTIBLE_AMOUNT", "COPAY_AMOUNT", "NON_PAYABLE_AMOUNT",
        "ADJUSTMENT_AMOUNT", "APPROVED_AMOUNT", "PAID_AMOUNT",
        F.col("CLAIM_PAYMENT_AMOUNT").cast(MONEY).alias("SOURCE_CMS_PAYMENT_AMOUNT"),
        "TURNAROUND_DAYS", "SLA_TARGET_DAYS", "SLA_BREACH_FLAG", "MANUAL_REVIEW_FLAG",
        F.col("duplicate").alias("DUPLICATE_INDICATOR"), "HIGH_COST_FLAG", "PROVIDER_RISK_SCORE",
        "FRAUD_ALERT_FLAG", "ESTIMATED_LEAKAGE_AMOUNT", "REVIEW_PRIORITY", "QUEUE_NAME",
        F.format_string("ADJ-%03d", F.col("adjuster")).alias("ADJUSTER_ID"),
        "ANALYSIS_DATE", F.lit(OPERATIONS_PROVENANCE).alias("DATA_PROVENANCE"),
    )


def operations_audit(ops: DataFrame) -> DataFrame:
    """Eight integrity checks and one INFO row per status, as ``check_name, failed_count, status``."""
    billed, elig, appr, paid = (F.col(c) for c in ("BILLED_AMOUNT", "ELIGIBLE_AMOUNT", "APPROVED_AMOUNT", "PAID_AMOUNT"))
    status = F.col("CLAIM_STATUS")
    stats = ops.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("CLAIM_KEY").alias("keys"),
        F.count_if(F.col("CLAIM_KEY").isNull()).alias("NO_NULL_CLAIM_KEY"),
        F.count_if(~((billed >= elig) & (elig >= appr) & (appr >= paid))).alias("AMOUNT_HIERARCHY"),
        F.count_if((billed < 0) | (elig < 0) | (appr < 0) | (paid < 0)).alias("NON_NEGATIVE_AMOUNTS"),
        F.count_if((status == REJECTED) & ((appr > 0) | (paid > 0))).alias("REJECTED_HAS_NO_PAYMENT"),
        F.count_if(status.isin(*OPEN_STATUSES) & F.col("DECISION_DATE").isNotNull()).alias("OPEN_HAS_NO_DECISION"),
        F.count_if(~status.isin(*OPEN_STATUSES) & F.col("DECISION_DATE").isNull()).alias("FINAL_HAS_DECISION"),
    )
    checks = stats.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), value.cast("long").alias("failed_count"))
        for name, value in [
            ("NON_EMPTY", F.when(F.col("rows") == 0, 1).otherwise(0)),
            ("UNIQUE_CLAIM_KEY", F.col("rows") - F.col("keys")),
            ("NO_NULL_CLAIM_KEY", F.col("NO_NULL_CLAIM_KEY")),
            ("AMOUNT_HIERARCHY", F.col("AMOUNT_HIERARCHY")),
            ("NON_NEGATIVE_AMOUNTS", F.col("NON_NEGATIVE_AMOUNTS")),
            ("REJECTED_HAS_NO_PAYMENT", F.col("REJECTED_HAS_NO_PAYMENT")),
            ("OPEN_HAS_NO_DECISION", F.col("OPEN_HAS_NO_DECISION")),
            ("FINAL_HAS_DECISION", F.col("FINAL_HAS_DECISION")),
        ]]))).withColumn("status", F.when(F.col("failed_count") == 0, "PASS").otherwise("FAIL"))
    info = ops.groupBy(F.col("CLAIM_STATUS").alias("check_name")).agg(
        F.count(F.lit(1)).alias("failed_count")).withColumn("status", F.lit("INFO"))
    return checks.unionByName(info)
