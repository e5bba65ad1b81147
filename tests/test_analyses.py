"""Analyses of the Gold model compared with SQL, and with brute force on rows made up here."""

import os
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from carelake.operators.charges import group_medians, provider_charge_index
from carelake.operators.differences import header_differences, payment_restatement
from carelake.operators.exposure import member_month_cost
from carelake.operators.forecasts import claims_forecast
from carelake.operators.stays import hospital_stays
from carelake.plans import analyses
from tests.test_oracles import TABLES, duck

JOBS = {"outpatient_during_stay": analyses.OUTPATIENT_DURING_STAY_SQL, "double_billed_services": analyses.DOUBLE_BILLED_SERVICES_SQL,
        "hospital_readmissions": analyses.HOSPITAL_STAYS_SQL, "provider_charge_index": analyses.PROVIDER_CHARGE_INDEX_SQL,
        "member_month_cost": analyses.MEMBER_MONTH_COST_SQL, "payment_restatement": analyses.PAYMENT_RESTATEMENT_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duck(path)
    con.execute(f"CREATE VIEW inpatient_lines_next AS SELECT * FROM read_parquet('{path}/inpatient_lines_next.parquet')")
    assert "inpatient_lines_next" not in TABLES
    for job, sql in JOBS.items():
        got = sorted((tuple(r) for r in getattr(analyses, job)(spark, path).collect()), key=str)
        assert got == sorted(con.execute(sql).fetchall(), key=str), job


def test_every_claim_is_in_one_stay(spark):
    pick, start = random.Random(8), date(2020, 1, 1)
    claims = [(f"M{pick.randrange(4)}", start + timedelta(pick.randrange(400)), pick.choice([0, 0, 1, 3, 20]), Decimal(pick.randrange(-99, 999)))
              for _ in range(150)]
    rows = [(m, f, f + timedelta(n), p) for m, f, n, p in claims]
    stays = hospital_stays(spark.createDataFrame(
        rows, "BENE_ID string, CLAIM_FROM_DATE date, CLAIM_THRU_DATE date, CLAIM_PAYMENT_AMOUNT decimal(18,2)")).collect()
    expected = set()
    for member in {r[0] for r in rows}:
        days = sorted({f + timedelta(k) for m, f, t, _ in rows if m == member for k in range((t - f).days + 1)})
        linked = {f + timedelta(k) for m, f, t, _ in rows if m == member for k in range(1, (t - f).days + 1)}  # same stay as the day before
        firsts = [d for d in days if d not in linked]
        for first, following in zip(firsts, [*firsts[1:], None]):
            own = [r for r in rows if r[0] == member and r[1] >= first and (following is None or r[1] < following)]
            last = max(r[2] for r in own)
            gap = None if following is None else (following - last).days
            expected.add((member, first, last, len(own), sum(r[3] for r in own), following, gap, gap is not None and gap <= 30))
    assert {tuple(r) for r in stays} == expected and len(stays) == len(expected)
    assert sum(r.claims for r in stays) == len(rows)


def test_medians_equal_sorting_each_group(spark):
    pick = random.Random(5)
    rows = [("hot", Decimal(pick.randrange(10**6)) / 100, 1) for _ in range(20_001)]
    rows += [(f"g{pick.randrange(300)}", Decimal(pick.randrange(-300, 300)) / 100, pick.choice([1, 1, 7])) for _ in range(4000)]
    groups = {}
    for g, v, n in rows:
        groups.setdefault(g, []).extend([v] * n)
    expected = {g: (sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2]) / 2 for g, v in groups.items()}
    got = group_medians(spark.createDataFrame(rows, "g string, v decimal(18,2), n long"), ["g"], "v", "n").collect()
    assert {r.g: r["median"] for r in got} == expected and len(got) == len(expected)


def test_usual_charges_give_index_one(spark):
    schema = "CLAIM_TYPE string, PROVIDER_KEY string, PROCEDURE_CODE string, LINE_SUBMITTED_CHARGE_AMOUNT decimal(18,2)"
    rows = [("CARRIER", p, c, Decimal(v)) for p, c, v in (("A", "x", 10), ("A", "y", 0), ("B", "x", 10), ("C", "x", 40), ("D", "y", 0))]
    rows += [("CARRIER", "E", None, Decimal(5)), ("CARRIER", "E", "x", None)]
    for factor in (1, 2):
        scaled = [(t, p, c, v and v * factor) for t, p, c, v in rows]
        got = {r.PROVIDER_KEY: r.charge_index for r in provider_charge_index(spark.createDataFrame(scaled, schema)).collect()}
        assert got == {"A": 1.0, "B": 1.0, "C": 4.0, "D": None}


def monthly(spark, value, months=66):
    rows = [(f"{2018 + k // 12}-{k % 12 + 1:02}", "CARRIER", value(k), Decimal(value(k) * 3)) for k in range(months) if value(k)]
    return spark.createDataFrame(rows, "CLAIM_MONTH string, CLAIM_TYPE string, CLAIM_COUNT long, CLAIM_PAYMENT_AMOUNT decimal(38,2)")


def test_forecasts_follow_season_and_growth_and_ignore_the_future(spark):
    season = lambda k: (100 + 60 * (k % 12 == 3)) * (10 + k // 12)
    known = {tuple(r) for r in claims_forecast(monthly(spark, season), "2022-07").collect()}
    carrier = sorted(r for r in known if r[0] == "CARRIER")
    assert len(known) == 36 and [r[1] for r in carrier][:2] == ["2022-07", "2022-08"]
    off = sum(abs(r[2] - r[3]) for r in carrier)
    assert off < sum(abs(season(k) - season(k - 12)) for k in range(54, 66))
    assert {r[3] for r in known if r[0] != "CARRIER"} == {0.0}
    other = claims_forecast(monthly(spark, lambda k: season(k) if k < 54 else 7), "2022-07").collect()
    assert {(r[0], r[1], r[3], r[5]) for r in other} == {(r[0], r[1], r[3], r[5]) for r in known}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecasts_are_close_to_last_year_or_better(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    first, second = (analyses.claims_forecast(spark, path, m).collect() for m in ("2021-07", "2022-07"))
    before = {(r.claim_type, r.service_month[5:]): r for r in first}
    for measure in ("claims", "payment"):
        off = sum(abs(float(r[f"actual_{measure}"]) - r[f"forecast_{measure}"]) for r in second)
        naive = sum(abs(float(r[f"actual_{measure}"] - before[r.claim_type, r.service_month[5:]][f"actual_{measure}"])) for r in second)
        assert len(second) == 36 and off <= 1.2 * naive


HEADER = "CLAIM_TYPE string, CLAIM_KEY string, CLAIM_MONTH string, LINE_COUNT long, CLAIM_PAYMENT_AMOUNT decimal(18,2)"


def test_claims_that_move_between_months(spark):
    headers = lambda *rows: spark.createDataFrame([("INPATIENT", k, m, 1, Decimal(p)) for k, m, p in rows], HEADER)
    old = headers(("a", "2020-01", 5), ("b", "2020-01", 7), ("c", "2020-02", 1))
    new = headers(("a", "2020-02", 5), ("b", "2020-01", 8), ("c", "2020-02", 1), ("d", "2020-03", -2))
    got = {r[0]: tuple(map(int, r[1:])) for r in payment_restatement(old, new).collect()}
    assert got == {"2020-01": (2, 1, 0, 1, 1, 12, 8, -4), "2020-02": (1, 2, 1, 0, 0, 1, 6, 5), "2020-03": (0, 1, 1, 0, 0, 0, -2, -2)}
    assert all(r.payment_change == r.claims_added == r.claims_removed == r.claims_corrected == 0 for r in payment_restatement(old, old).collect())


def test_differences_have_their_kind(spark):
    gold = [("CARRIER", k, "", n, p and Decimal(p)) for k, n, p in (("same", 1, 5), ("lines", 1, 5), ("paid", 1, 5), ("both", 1, 5), ("gold", 1, 5))]
    other = [("carrier", k, "", n, p and Decimal(p)) for k, n, p in
             (("same", 1, "5.00"), ("lines", 2, 5), ("paid", 1, None), ("both", 2, 6), ("ops", 1, None), (None, 9, None))]
    got = {r.CLAIM_KEY: r.difference for r in header_differences(spark.createDataFrame(gold, HEADER), spark.createDataFrame(other, HEADER)).collect()}
    assert got == {"lines": "LINES", "paid": "PAYMENT", "both": "LINES_AND_PAYMENT", "gold": "ONLY_GOLD", "ops": "ONLY_OPERATIONS",
                   None: "ONLY_OPERATIONS"}


def test_repeated_enrolment_changes_nothing(spark):
    history = [("m1", 2020, "7", None), ("m1", 2020, "12", "x"), ("m2", 2020, "13", "0"), ("m3", 2020, "04", "-5"), (None, 2020, "9", "9")]
    claims = spark.createDataFrame([("m1", 2020, "CARRIER", Decimal("1.00")), ("m2", 2020, "CARRIER", Decimal(9)), ("m3", 2021, "CARRIER", Decimal(9))],
                                   "BENE_ID string, CLAIM_YEAR int, CLAIM_TYPE string, CLAIM_PAYMENT_AMOUNT decimal(18,2)")
    for rows in (history, history * 2):
        years = spark.createDataFrame(rows, "BENE_ID string, BENEFICIARY_YEAR int, BENE_HI_CVRAGE_TOT_MONS string, BENE_SMI_CVRAGE_TOT_MONS string")
        got = {r.claim_type: (r.members, r.member_months, r.claims, r.payment_per_member_month) for r in member_month_cost(claims, years).collect()}
        assert got == {"CARRIER": (2, 16, 1, Decimal("0.06")), "INPATIENT": (2, 16, 0, 0), "OUTPATIENT": (2, 16, 0, 0)}
