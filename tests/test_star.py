import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.operators import star
from carelake.operators.adjudication import OPERATIONS_COLUMNS
from carelake.plans import warehouse as wh_plan


def ops_rows(spark, keys, plan_of=lambda m: "PLAN_BASIC", provider="P1"):
    rows = []
    for i, k in enumerate(keys):
        member = f"M{i % 3}"
        row = {c: None for c in OPERATIONS_COLUMNS}
        row.update(CLAIM_KEY=k, CLAIM_ID=k, CLAIM_TYPE="CARRIER", BENE_ID=member, POLICY_ID=f"POL-{member}",
                   PLAN_ID=plan_of(member), PRIMARY_PROVIDER_ID=provider if i % 2 else "UNKNOWN_PROVIDER",
                   CLAIM_FROM_DATE=dt.date(2023, 1, 1 + i), CLAIM_THRU_DATE=dt.date(2023, 1, 2 + i),
                   SUBMISSION_DATE=dt.date(2023, 1, 3 + i), DECISION_DATE=dt.date(2023, 1, 7 + i) if i % 2 else None,
                   ANALYSIS_DATE=dt.date(2023, 3, 1), CLAIM_STATUS="APPROVED" if i % 2 else "PENDING",
                   DENIAL_REASON=None, PAYMENT_STATUS="PAID", BILLED_AMOUNT=Decimal("10.00"),
                   ELIGIBLE_AMOUNT=Decimal("9.00"), DEDUCTIBLE_AMOUNT=Decimal("0"), COPAY_AMOUNT=Decimal("0"),
                   NON_PAYABLE_AMOUNT=Decimal("1.00"), ADJUSTMENT_AMOUNT=Decimal("0"), APPROVED_AMOUNT=Decimal("9.00"),
                   PAID_AMOUNT=Decimal("8.00"), SOURCE_CMS_PAYMENT_AMOUNT=Decimal("8.00"),
                   ESTIMATED_LEAKAGE_AMOUNT=Decimal("0"), PROVIDER_RISK_SCORE=Decimal("0.5"), TURNAROUND_DAYS=4,
                   SLA_TARGET_DAYS=7, ADJUSTER_ID="ADJ-001", DATA_PROVENANCE="PROJECT_SYNTHETIC",
                   **{f: False for f in ("DOCUMENTS_COMPLETE_FLAG", "POLICY_ACTIVE_FLAG", "TREATMENT_COVERED_FLAG",
                                         "WAITING_PERIOD_FLAG", "PREAUTH_REQUIRED_FLAG", "SLA_BREACH_FLAG",
                                         "MANUAL_REVIEW_FLAG", "DUPLICATE_INDICATOR", "HIGH_COST_FLAG",
                                         "FRAUD_ALERT_FLAG")})
        rows.append(row)
    staged = star.to_staging(spark.createDataFrame(
        [tuple(r[c] for c in OPERATIONS_COLUMNS) for r in rows],
        ", ".join(f"{c} {star.STAGING_TYPES.get(c, 'string')}" for c in OPERATIONS_COLUMNS)), dt.datetime(2024, 1, 1))
    return staged.drop("LoadedAt")


def test_second_load_keeps_surrogates(spark, scratch):
    root = f"{scratch}/wh"
    wh = wh_plan.load_warehouse(spark, ops_rows(spark, ["A", "B", "C", "D"]), root)
    first = {r.BeneID: r.BeneficiaryKey for r in wh.read("Beneficiary").collect()}
    assert sorted(first.values()) == [1, 2, 3]
    counts1 = {r.table_name: r.rows for r in wh_plan.star_row_counts(wh).collect()}
    wh_plan.load_warehouse(spark, ops_rows(spark, ["A", "B", "C", "D"]), root)
    counts2 = {r.table_name: r.rows for r in wh_plan.star_row_counts(wh).collect()}
    assert counts1 == counts2
    more = ops_rows(spark, [f"K{i}" for i in range(5)])
    more = more.unionByName(ops_rows(spark, ["X"]).withColumn("BENE_ID", F.lit("M9"))
                            .withColumn("POLICY_ID", F.lit("POL-M9")))
    wh_plan.load_warehouse(spark, more, root)
    second = {r.BeneID: r.BeneficiaryKey for r in wh.read("Beneficiary").collect()}
    assert all(second[m] == k for m, k in first.items())
    assert second["M9"] == 4
    status = {r.ClaimStatus: r for r in wh.read("ClaimStatus").collect()}
    assert status["PENDING"].IsOpen and status["APPROVED"].StatusSortOrder == 1
    dates = wh.read("Date").collect()
    assert len({d.DateKey for d in dates}) == len(dates)


def test_policy_with_two_plans_fails(spark, scratch):
    rows = ops_rows(spark, ["A", "B", "C", "D"], plan_of=lambda m: "PLAN_BASIC")
    rows = rows.unionByName(ops_rows(spark, ["E"], plan_of=lambda m: "PLAN_PREMIUM"))
    with pytest.raises(star.LoadError):
        wh_plan.load_warehouse(spark, rows, f"{scratch}/wh")


def test_dense_surrogates_are_dense_and_unique(spark):
    keys = spark.createDataFrame([(f"k{i:05d}",) for i in range(2000)], "k string").repartition(7)
    out = star.dense_surrogates(keys, "k", "sk", 100).collect()
    assert sorted(r.sk for r in out) == list(range(101, 2101))
    assert [r.k for r in sorted(out, key=lambda r: r.sk)] == sorted(r.k for r in out)


def test_fact_shuffles_staging_once_for_member_and_policy(spark):
    staging = ops_rows(spark, ["A", "B", "C", "D"])
    members = spark.createDataFrame([("M0", 1), ("M1", 2), ("M2", 3)], "BeneID string, BeneficiaryKey long")
    policies = spark.createDataFrame([("POL-M0", 7), ("POL-M1", 8), ("POL-M2", 9)], "PolicyID string, PolicyKey long")
    dims = {"Beneficiary": members, "Policy": policies, "Date": star.date_dimension(staging, None),
            "Plan": spark.createDataFrame([("PLAN_BASIC", 1)], "PlanID string, PlanKey int"),
            "Provider": spark.createDataFrame([("P1", 1), ("UNKNOWN_PROVIDER", 2)], "ProviderID string, ProviderKey long"),
            "ClaimStatus": spark.createDataFrame([("APPROVED", 1), ("PENDING", 2)], "ClaimStatus string, ClaimStatusKey int"),
            "DenialReason": spark.createDataFrame([], "DenialReason string, DenialReasonKey int")}
    fact = star.fact_claim(staging, dims)
    assert {r.ClaimKey: (r.BeneficiaryKey, r.PolicyKey) for r in fact.collect()} == {
        "A": (1, 7), "B": (2, 8), "C": (3, 9), "D": (1, 7)}
    joins = [line for line in fact._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert sum("BENE_ID" in line and "POLICY_ID" in line for line in joins) == 1
