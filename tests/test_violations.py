"""Warehouse checks report violations planted in made-up rows."""

from datetime import date
from decimal import Decimal

from carelake.operators import star

STAGED = "CLAIM_KEY string, BILLED_AMOUNT decimal(18,2), APPROVED_AMOUNT decimal(18,2), PAID_AMOUNT decimal(18,2)"
LOADED = "ClaimKey string, BilledAmount decimal(18,2), ApprovedAmount decimal(18,2), PaidAmount decimal(18,2)"


def amounts(*rows):
    return [(key, *map(Decimal, values)) for key, *values in rows]


def test_staging_that_differs_from_its_source(spark):
    source = spark.createDataFrame(amounts(("a", 9, 5, 5), ("b", 9, 5, 5), ("c", 1, 1, 1)), STAGED)
    target = spark.createDataFrame(amounts(("a", 9, 5, 5), ("a", 9, 5, "5.01"), ("", 1, 1, 1)), STAGED)
    wrong = {r.measure for r in star.reconcile_staging(source, target).collect() if not r.matched}
    assert wrong == {"distinct_keys", "null_or_empty_keys", "paid_total"}


def test_fact_that_differs_from_staging(spark):
    staging = spark.createDataFrame(amounts(("a", 9, 5, 5), ("b", 9, 5, 5), ("c", 1, 1, 1), ("c", 1, 1, 1)), STAGED)
    fact = spark.createDataFrame(amounts(("a", 9, 5, 4), ("c", 1, 1, 1), ("d", 1, 1, 1)), LOADED)
    problems = {(r.kind, r.claim_key) for r in star.reconcile_fact(staging, fact).collect()}
    assert problems == {("COUNT_MISMATCH", None), ("AMOUNT_MISMATCH", "a"), ("MISSING_IN_FACT", "b"), ("DUPLICATE_STAGING", "c"),
                        ("MISSING_IN_STAGING", "d")}


def test_keys_without_a_dimension_row(spark):
    keys = ["ClaimFactKey", "BeneficiaryKey", "PolicyKey", "PlanKey", "ProviderKey", "ClaimStatusKey", "DenialReasonKey", *star.DATE_ROLES]
    days = [20200101] * len(star.DATE_ROLES)
    rows = [(1, 1, 1, 1, 1, 1, None, *days), (2, 9, 1, 1, 1, 1, 9, *days), (3, 1, 1, 2, 9, 9, 1, *days[1:], 20200102), (4, 1, 9, 9, 1, 1, None, *days)]
    one = lambda name: spark.createDataFrame([(1,)], f"{name}Key int")
    dims = {name: one(name) for name in ("Beneficiary", "Provider", "ClaimStatus", "DenialReason")}
    dims |= {"Plan": spark.createDataFrame([(1,), (2,)], "PlanKey int"), "Date": spark.createDataFrame([(20200101,)], "DateKey int"),
             "Policy": spark.createDataFrame([(1, 1, 1)], "PolicyKey int, BeneficiaryKey int, PlanKey int")}
    fact = spark.createDataFrame(rows, ", ".join(f"{k} int" for k in keys))
    found = {r.rule: r.violations for r in star.referential_integrity(fact, dims).collect()}
    assert found == {"ORPHAN_BENEFICIARY": 1, "ORPHAN_POLICY": 1, "ORPHAN_PLAN": 1, "ORPHAN_PROVIDER": 1, "ORPHAN_STATUS": 1,
                     "ORPHAN_DENIAL_REASON": 1, "ORPHAN_DATE": 1, "POLICY_MEMBER_MISMATCH": 1, "POLICY_PLAN_MISMATCH": 1}


def test_rows_that_break_constraints(spark):
    gold = spark.createDataFrame([("a", date(2020, 1, 2), date(2020, 1, 1), 1), ("a", None, None, 0), (None, None, None, 1)],
                                 "CLAIM_KEY string, CLAIM_FROM_DATE date, CLAIM_THRU_DATE date, LINE_COUNT long")
    columns = ["BilledAmount", "EligibleAmount", "DeductibleAmount", "CopayAmount", "NonPayableAmount", "AdjustmentAmount", "ApprovedAmount",
               "PaidAmount", "EstimatedLeakageAmount"]
    fact = spark.createDataFrame([("x", 1, 2, 9, 8, 0, 0, 0, 0, 7, 6, 0), ("x", 2, 1, 5, 8, 0, 0, 0, 0, 7, 6, -1)],
                                 "ClaimKey string, ClaimFromDateKey int, ClaimThruDateKey int, " + ", ".join(f"{c} int" for c in columns))
    found = {(r.table_name, r.rule): r.violations for r in star.table_constraints(gold, fact).collect()}
    assert found == {("fact_claim", "KEY_NOT_NULL"): 1, ("fact_claim", "KEY_UNIQUE"): 1, ("fact_claim", "FROM_NOT_AFTER_THRU"): 1,
                     ("fact_claim", "LINE_COUNT_POSITIVE"): 1, ("Claim", "KEY_NOT_NULL"): 0, ("Claim", "KEY_UNIQUE"): 1,
                     ("Claim", "FROM_NOT_AFTER_THRU"): 1, ("Claim", "AMOUNT_HIERARCHY"): 1, ("Claim", "NON_NEGATIVE_AMOUNTS"): 1}
