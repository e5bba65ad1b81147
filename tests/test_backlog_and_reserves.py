"""Backlog, reserves, claims during stays and double billing against brute force; all claims are made up."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from carelake.operators.backlog import daily_backlog
from carelake.operators.repeated_services import double_billed_services
from carelake.operators.reserves import claims_reserve
from carelake.operators.stays import claims_during_stays, hospital_stays
from carelake.plans import analyses

START = date(2020, 1, 1)
PERIOD = "CLAIM_KEY string, BENE_ID string, CLAIM_FROM_DATE date, CLAIM_THRU_DATE date, CLAIM_PAYMENT_AMOUNT decimal(18,2)"


def test_backlog_counts_every_day(spark):
    pick, end = random.Random(4), START + timedelta(80)
    claims = []
    for _ in range(200):
        kind, target = pick.choice([("CARRIER", 7), ("INPATIENT", 15)])
        submitted = None if pick.random() < 0.1 else START + timedelta(pick.randrange(3, 60))
        decided = submitted and pick.choice([None, submitted + timedelta(pick.randrange(-2, 40))])
        claims.append((kind, submitted, decided, end, target))
    got = {(r.day, r.CLAIM_TYPE): tuple(r)[2:] for r in daily_backlog(spark.createDataFrame(
        claims, "CLAIM_TYPE string, SUBMISSION_DATE date, DECISION_DATE date, ANALYSIS_DATE date, SLA_TARGET_DAYS int")).collect()}
    day, expected = min(c[1] for c in claims if c[1]), {}
    while day <= end:
        for kind in ("CARRIER", "INPATIENT"):
            own = [c for c in claims if c[0] == kind and c[1]]
            left = [c for c in own if c[1] <= day and not (c[2] and c[2] <= day)]
            expected[day, kind] = (sum(c[1] == day for c in own), sum(c[2] == day for c in own), len(left),
                                   sum((day - c[1]).days > c[4] for c in left))
        day += timedelta(1)
    assert got == expected


def expected_reserves(claims, valuation):
    """The definition, month by month."""
    index = lambda d: d.year * 12 + d.month - 1
    rows = [(t, index(f), max(0, index(p) - index(f)), v) for t, f, v, p in claims if p]
    paid = defaultdict(Counter)
    for t, m, d, v in rows:
        paid[t, m][d] += v
    known = lambda t, m, d: sum(v for delay, v in paid[t, m].items() if delay <= d)
    result = {}
    for t, m in {r[:2] for r in rows if r[1] <= valuation}:
        months = {r[1] for r in rows if r[0] == t}
        total = float(known(t, m, valuation - m))
        for d in range(valuation - m, 60):
            old = [x for x in months if x <= valuation - d - 1]
            below = sum(known(t, x, d) for x in old)
            total *= float(sum(known(t, x, d + 1) for x in old)) / float(below) if below > 0 else 1
        result[t, f"{m // 12}-{m % 12 + 1:02}"] = (known(t, m, valuation - m), pytest.approx(total), known(t, m, 10**6))
    return result


def test_reserves_follow_their_definition_and_ignore_later_claims(spark):
    pick, claims = random.Random(6), []
    for _ in range(300):
        start = START + timedelta(pick.randrange(900))
        processed = None if pick.random() < 0.05 else start + timedelta(pick.choice([-40, 3, 20, 50, 90, 200]))
        claims.append((pick.choice(["CARRIER", "INPATIENT"]), start, Decimal(pick.randrange(-50, 900)), processed))
    schema = "CLAIM_TYPE string, CLAIM_FROM_DATE date, CLAIM_PAYMENT_AMOUNT decimal(18,2), PROCESSED_DATE date"
    got = {(r.CLAIM_TYPE, r.CLAIM_MONTH): tuple(r)[2:] for r in claims_reserve(spark.createDataFrame(claims, schema), "2021-06").collect()}
    assert got == expected_reserves(claims, 2021 * 12 + 5)
    changed = [(t, f, v * 3 if p and p >= date(2021, 7, 1) else v, p) for t, f, v, p in claims]
    again = {(r.CLAIM_TYPE, r.CLAIM_MONTH): tuple(r)[2:4] for r in claims_reserve(spark.createDataFrame(changed, schema), "2021-06").collect()}
    assert again == {k: v[:2] for k, v in got.items()}


def test_claims_inside_stays(spark):
    day = lambda k: START + timedelta(k)
    stays = [("s1", "m", day(0), day(20)), ("s2", "m", day(20), day(70)), ("s3", "m", day(71), day(75)), ("s4", "n", day(0), day(2))]
    visits = [("transfer", "m", 19, 21), ("first day", "m", 0, 3), ("inside", "m", 1, 69), ("last day", "m", 60, 70), ("next stay", "m", 72, 72),
              ("between", "m", 69, 72), ("other member", "n", 5, 5), ("short", "n", 1, 1)]
    inpatient = spark.createDataFrame([(*s, Decimal(1)) for s in stays], PERIOD)
    outpatient = spark.createDataFrame([(k, m, day(a), day(b), Decimal(-1)) for k, m, a, b in visits], PERIOD)
    got = {r.CLAIM_KEY: (r.admission_date, r.discharge_date) for r in claims_during_stays(outpatient, hospital_stays(inpatient)).collect()}
    assert got == {"transfer": (day(0), day(70)), "inside": (day(0), day(70)), "next stay": (day(71), day(75)), "short": (day(0), day(2))}


def test_only_other_claims_make_a_service_double(spark):
    lines = [("CARRIER", "m", START, "x", "a", 5), ("CARRIER", "m", START, "x", "a", 6), ("CARRIER", "m", START, "x", "B", 9),
             ("CARRIER", "m", START, "y", "a", 1), ("CARRIER", "m", START, "y", "a", 1), ("INPATIENT", "m", START, "y", "c", 1),
             ("CARRIER", "m", START, None, "a", 1), ("CARRIER", "m", START, None, "B", 1), ("CARRIER", "m", START, "z", "a", None), ("CARRIER", "m", START, "z", "B", None)]
    got = double_billed_services(spark.createDataFrame(
        [(*r[:5], None if r[5] is None else Decimal(r[5])) for r in lines],
        "CLAIM_TYPE string, BENE_ID string, CLAIM_FROM_DATE date, PROCEDURE_CODE string, CLAIM_KEY string, LINE_SUBMITTED_CHARGE_AMOUNT decimal(18,2)")).collect()
    assert {r.PROCEDURE_CODE: tuple(r)[4:] for r in got} == {"x": (2, ["B", "a"], 20, 9), "z": (2, ["B", "a"], 0, 0)}


@pytest.mark.parametrize("job", ["daily_backlog", "claims_reserve"])
def test_whole_tables_with_odd_rows(spark, data_root, job):
    rows = getattr(analyses, job)(spark, f"{data_root}/odd").collect()
    if job == "daily_backlog":
        before = {}
        for r in sorted(rows, key=lambda r: r.day):
            assert r.open_claims == before.get(r.CLAIM_TYPE, 0) + r.submitted - r.decided and r.overdue_claims <= r.open_claims
            before[r.CLAIM_TYPE] = r.open_claims
        assert len(before) == 3 and sum(r.submitted for r in rows) > 0
    else:
        claims = [tuple(r)[1:] for r in analyses.processed_claims(spark, f"{data_root}/odd").collect()]
        assert {(r.CLAIM_TYPE, r.CLAIM_MONTH): tuple(r)[2:] for r in rows} == expected_reserves(claims, 2021 * 12 + 11)


def test_no_claims_have_no_backlog(spark):
    none = spark.createDataFrame([], "CLAIM_TYPE string, SUBMISSION_DATE date, DECISION_DATE date, ANALYSIS_DATE date, SLA_TARGET_DAYS int")
    assert daily_backlog(none).count() == 0
