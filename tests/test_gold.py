from decimal import Decimal

from carelake.operators import gold
from carelake.operators.cleaning import clean_claim_lines, derive_line_fields, normalize_strings, silver_view
from tests.helpers import CARRIER_COLUMNS, INSTITUTIONAL_COLUMNS, carrier_line, frame, institutional_line


def silver(spark, carrier_rows, inpatient_rows=(), outpatient_rows=()):
    parts = [silver_view(clean_claim_lines(frame(spark, carrier_rows, CARRIER_COLUMNS), "carrier"))]
    if inpatient_rows:
        parts.append(silver_view(clean_claim_lines(frame(spark, list(inpatient_rows), INSTITUTIONAL_COLUMNS),
                                                   "inpatient")))
    if outpatient_rows:
        parts.append(silver_view(clean_claim_lines(frame(spark, list(outpatient_rows), INSTITUTIONAL_COLUMNS),
                                                   "outpatient")))
    return gold.union_claim_types(parts)


def test_payment_counts_once_per_claim(spark):
    lines = silver(spark, [carrier_line(), carrier_line(LINE_NUM="2", ORG_NPI_NUM="0099")],
                   [institutional_line()],
                   [institutional_line(CLM_ID="H-32", CLM_PMT_AMT="-10", CLM_FROM_DT="2021-04-08",
                                       CLM_THRU_DT="2021-04-08", CLM_TOT_CHRG_AMT="20",
                                       REV_CNTR_TOT_CHRG_AMT="20", REV_CNTR_PMT_AMT_AMT="-10")])
    headers = {r.CLAIM_KEY: r for r in gold.claim_headers(lines).collect()}
    assert set(headers) == {"CARRIER-K-700", "INPATIENT-H-31", "OUTPATIENT-H-32"}
    car = headers["CARRIER-K-700"]
    assert car.CLAIM_PAYMENT_AMOUNT == Decimal("64.20") and car.LINE_COUNT == 2
    assert car.UNIQUE_PROVIDER_COUNT == 2 and car.PRIMARY_PROVIDER_KEY == "NPI:0900000417"
    assert car.SERVICE_DAYS == 4 and car.DATE_KEY == 20210330 and car.CLAIM_MONTH == "2021-03"
    assert car.LINE_SUBMITTED_CHARGE_AMOUNT == Decimal("44.50")
    assert headers["INPATIENT-H-31"].LINE_PAYMENT_AMOUNT is None
    assert headers["INPATIENT-H-31"].PRIMARY_PROVIDER_KEY == "PRVDR_NUM:04T017"
    totals = {r.CLAIM_TYPE: r for r in gold.claim_type_totals(gold.claim_headers(lines)).collect()}
    assert sum(r.CLAIM_PAYMENT_AMOUNT for r in totals.values()) == Decimal("566.95")
    dates = gold.dim_date(gold.claim_headers(lines)).collect()
    assert len(dates) == 10
    assert gold.dim_provider(lines).count() == 3


def test_conflicts_are_gated_out(spark):
    lines = silver(spark, [carrier_line(), carrier_line(LINE_NUM="1", LINE_NCH_PMT_AMT="51"),
                           carrier_line(CLM_ID="c2"), carrier_line(CLM_ID="c2", LINE_NUM="2", CLM_PMT_AMT="101"),
                           carrier_line(CLM_ID="c3"), carrier_line(CLM_ID="c3", LINE_NUM="2", CLM_PMT_AMT="64.2",
                                                                   CLM_THRU_DT="02-APR-2021")])
    keys = gold.conflicting_line_keys(lines).collect()
    assert [(r.CLAIM_KEY, r.LINE_NUMBER, r["count"]) for r in keys] == [("CARRIER-K-700", 1, 2)]
    conflicts = {r.CLAIM_KEY: r for r in gold.conflicting_headers(lines).collect()}
    assert set(conflicts) == {"CARRIER-c2"}
    assert conflicts["CARRIER-c2"].CLAIM_PAYMENT_AMOUNT == 2 and conflicts["CARRIER-c2"].BENE_ID == 1
    headers = {r.CLAIM_KEY: r for r in gold.claim_headers(lines).collect()}
    assert set(headers) == {"CARRIER-c3"}
    assert headers["CARRIER-c3"].LINE_COUNT == 2


def test_gold_reconciles_on_real_tables(spark, tiny):
    from carelake.plans.lakehouse import all_silver, reconcile_totals
    tables = gold.build_gold(all_silver(spark, tiny))
    verdict = reconcile_totals(tables["fact_claim"], tables["monthly_claims"], tables["provider_claims"]).first()
    assert verdict.passed
    fact = tables["fact_claim"]
    assert fact.count() == fact.select("CLAIM_KEY").distinct().count()


def test_exact_copies_change_no_header(spark):
    """Copies of a line are one line, also before they are removed; another line with its key is a conflict."""
    rows = [carrier_line(), carrier_line(), carrier_line(LINE_NUM="2", ORG_NPI_NUM="0099"),
            carrier_line(CLM_ID="c2"), carrier_line(CLM_ID="c2"), carrier_line(CLM_ID="c2", LINE_NCH_PMT_AMT="51")]
    copies = silver_view(derive_line_fields(normalize_strings(frame(spark, rows, CARRIER_COLUMNS)), "carrier"))
    assert copies.count() == 6
    found = gold.claim_headers(copies).collect()
    assert found == gold.claim_headers(silver(spark, rows)).collect()
    assert [(r.CLAIM_KEY, r.LINE_COUNT, r.UNIQUE_PROVIDER_COUNT, r.LINE_SUBMITTED_CHARGE_AMOUNT) for r in found] == [
        ("CARRIER-K-700", 2, 2, Decimal("44.50"))]
    assert {r.PROVIDER_ID for r in gold.dim_provider(copies).collect()} == {"0900000417", "0099"}
