import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carelake.operators import adjudication as adj

FACT_COLUMNS = ("policy_active boolean, covered boolean, documents_complete boolean, waiting_period boolean, "
                "preauth_required boolean, preauth string, duplicate boolean, other_hold boolean, "
                "preauth_hold boolean, partial boolean, markup decimal(8,4), default_factor decimal(8,4), "
                "eligibility_ratio decimal(8,4), adjustment_rate decimal(8,4), payment_completed boolean, "
                "payment_ratio decimal(8,4), submission_delay int, decision_delay int, payment_delay int, "
                "leakage_factor decimal(8,4), adjuster int")
BASE = dict(policy_active=True, covered=True, documents_complete=True, waiting_period=False, preauth_required=False,
            preauth="NOT_REQUIRED", duplicate=False, other_hold=False, preauth_hold=False, partial=False,
            markup=Decimal("1.2"), default_factor=Decimal("1.0"), eligibility_ratio=Decimal("0.9"),
            adjustment_rate=Decimal("0.01"), payment_completed=True, payment_ratio=Decimal("0.99"),
            submission_delay=2, decision_delay=5, payment_delay=3, leakage_factor=Decimal("0.05"), adjuster=7)


def claims(spark, rows):
    names = [c.split()[0] for c in FACT_COLUMNS.split(", ")]
    data = []
    for i, (ctype, charge, payment, facts) in enumerate(rows):
        f = {**BASE, **facts}
        data.append((f"{ctype}-{i}", ctype, "-1" if i % 2 else None, dt.date(2023, 1, 1), dt.date(2023, 1, 3),
                     charge, None, payment, f"P{i}", *[f[n] for n in names]))
    schema = ("CLAIM_KEY string, CLAIM_TYPE string, BENE_ID string, CLAIM_FROM_DATE date, CLAIM_THRU_DATE date, "
              "CLAIM_TOTAL_CHARGE_AMOUNT decimal(18,2), LINE_SUBMITTED_CHARGE_AMOUNT decimal(28,2), "
              "CLAIM_PAYMENT_AMOUNT decimal(18,2), PRIMARY_PROVIDER_ID string, " + FACT_COLUMNS)
    return spark.createDataFrame(data, schema).withColumn("CLAIM_ID", F.col("CLAIM_KEY"))


def decide(spark, rows, analysis=None):
    scores = spark.createDataFrame([("P0", Decimal("0.99"))], "provider_id string, risk_score decimal(8,4)")
    priced = adj.provider_risk(adj.billed_amount(adj.assign_plan(claims(spark, rows))), scores)
    thresholds = spark.createDataFrame([("CARRIER", Decimal("1000000")), ("INPATIENT", Decimal("500"))],
                                       "CLAIM_TYPE string, percentile decimal(38,6)")
    return {r.CLAIM_KEY: r for r in adj.decide(priced, thresholds, analysis).collect()}


def test_rule_precedence_and_amounts(spark):
    rows = [("CARRIER", Decimal("100"), Decimal("50"), {}),
            ("CARRIER", None, Decimal("50"), {"policy_active": False, "documents_complete": False}),
            ("CARRIER", None, None, {"documents_complete": False}),
            ("CARRIER", Decimal("0"), Decimal("-5"), {"preauth": "MISSING"}),
            ("INPATIENT", Decimal("600"), None, {"partial": True}),
            ("CARRIER", Decimal("100"), None, {"partial": True}),
            ("OTHER", None, None, {"preauth": "DENIED"})]
    out = decide(spark, rows, "2023-03-01")
    assert out["CARRIER-0"].CLAIM_STATUS == "MANUAL_REVIEW"  # supplied risk 0.99 on P0
    assert out["CARRIER-0"].FRAUD_ALERT_FLAG and out["CARRIER-0"].QUEUE_NAME == "SIU_QUEUE"
    assert out["CARRIER-1"].CLAIM_STATUS == "REJECTED" and out["CARRIER-1"].DENIAL_REASON == "POLICY_INACTIVE"
    assert out["CARRIER-1"].BILLED_AMOUNT == Decimal("60.00") and out["CARRIER-1"].ELIGIBLE_AMOUNT == 0
    assert out["CARRIER-2"].CLAIM_STATUS == "PENDING" and out["CARRIER-2"].BILLED_AMOUNT == Decimal("300.00")
    assert out["CARRIER-2"].DECISION_DATE is None and out["CARRIER-2"].PAYMENT_STATUS == "NOT_READY"
    assert out["CARRIER-3"].CLAIM_STATUS == "MANUAL_REVIEW"
    assert out["INPATIENT-4"].HIGH_COST_FLAG and out["INPATIENT-4"].CLAIM_STATUS == "MANUAL_REVIEW"
    assert out["INPATIENT-4"].REVIEW_PRIORITY == "HIGH"
    assert out["INPATIENT-4"].ESTIMATED_LEAKAGE_AMOUNT == Decimal("30.00")
    p = out["CARRIER-5"]
    assert p.CLAIM_STATUS == "PARTIALLY_APPROVED" and p.REVIEW_PRIORITY == "MEDIUM"
    elig = Decimal("90.00")
    ded = (elig * Decimal(adj.PLAN_RATES[p.PLAN_ID][0])).quantize(Decimal("0.01"))
    cop = ((elig - ded) * Decimal(adj.PLAN_RATES[p.PLAN_ID][1])).quantize(Decimal("0.01"))
    assert (p.ELIGIBLE_AMOUNT, p.DEDUCTIBLE_AMOUNT, p.COPAY_AMOUNT) == (elig, ded, cop)
    net = elig - ded - cop
    adjust = (net * Decimal("0.01")).quantize(Decimal("0.01"))
    assert p.APPROVED_AMOUNT == net - adjust
    assert p.PAID_AMOUNT == min((p.APPROVED_AMOUNT * Decimal("0.99")).quantize(Decimal("0.01")), p.APPROVED_AMOUNT)
    assert p.PAYMENT_STATUS == "PAID" and p.PAYMENT_DATE == dt.date(2023, 1, 13)
    assert p.SUBMISSION_DATE == dt.date(2023, 1, 5) and p.TURNAROUND_DAYS == 5 and not p.SLA_BREACH_FLAG
    o = out["OTHER-6"]
    assert o.CLAIM_STATUS == "REJECTED" and o.DENIAL_REASON == "PREAUTH_DENIED" and o.BILLED_AMOUNT == Decimal("1000.00")
    assert o.ELIGIBLE_AMOUNT == Decimal("900.00") and o.ADJUSTMENT_AMOUNT == o.NET_AMOUNT and o.APPROVED_AMOUNT == 0
    assert o.SLA_TARGET_DAYS == 10 and o.PAYMENT_STATUS == "NOT_PAYABLE"


def test_plan_is_stable_per_member_and_policy_text(spark):
    out = decide(spark, [("CARRIER", Decimal("10"), None, {})] * 4)
    plans = {r.PLAN_ID for r in out.values() if r.BENE_ID == "-1"}
    assert len(plans) == 1
    assert {r.POLICY_ID for r in out.values()} == {"POL--1", "POL-UNKNOWN"}


def test_default_analysis_date_is_latest_submission_plus_45(spark):
    out = decide(spark, [("CARRIER", Decimal("10"), None, {"documents_complete": False})])
    r = out["CARRIER-0"]
    assert r.ANALYSIS_DATE == r.SUBMISSION_DATE + dt.timedelta(days=45) and r.SLA_BREACH_FLAG


def test_operations_table_and_audit_on_real_tables(spark, tiny):
    from carelake.plans.adjudication_jobs import operations_frame
    ops = operations_frame(spark, tiny)
    assert ops.columns == adj.OPERATIONS_COLUMNS
    audit = {r.check_name: r for r in adj.operations_audit(ops).collect()}
    assert all(audit[c].status == "PASS" for c in ("NON_EMPTY", "UNIQUE_CLAIM_KEY", "AMOUNT_HIERARCHY",
                                                   "NON_NEGATIVE_AMOUNTS", "FINAL_HAS_DECISION"))
    assert ops.filter(~F.col("ADJUSTER_ID").rlike("^ADJ-[0-9]{3}$")).count() == 0
