from decimal import Decimal

from carelake.operators.cleaning import clean_claim_lines
from tests.helpers import CARRIER_COLUMNS, carrier_line, frame


def lines(spark, rows):
    return clean_claim_lines(frame(spark, rows, CARRIER_COLUMNS), "carrier")


def test_exact_repeats_count_once_after_trimming(spark):
    rows = [carrier_line(), carrier_line(BENE_ID="M5521"), carrier_line(LINE_NUM="2")]
    out = lines(spark, rows).collect()
    assert len(out) == 2
    first = [r for r in out if r.LINE_NUMBER == 1][0]
    assert first.BENE_ID == "M5521"
    assert first.CLAIM_KEY == "CARRIER-K-700"
    assert first.PROCEDURE_CODE is None
    assert first.PROVIDER_KEY == "NPI:0900000417"
    assert first.CLAIM_FROM_DATE.isoformat() == "2021-03-30"
    assert first.CLAIM_TOTAL_CHARGE_AMOUNT == Decimal("88.00")
    assert first.LINE_SUBMITTED_CHARGE_AMOUNT == Decimal("22.25")
    assert first._errors == []


def test_error_codes_in_order(spark):
    row = carrier_line(CLM_FROM_DT="31-FEB-2019", CLM_PMT_AMT="NaN", LINE_NUM="1.5", BENE_ID="NULL")
    out = lines(spark, [row]).first()
    assert out._errors == ["missing_beneficiary", "invalid_line_number", "invalid_from_date",
                           "invalid_claim_payment_amount", "missing_claim_payment"]


def test_money_is_never_rounded(spark):
    out = lines(spark, [carrier_line(CLM_PMT_AMT="12.345"), carrier_line(LINE_NUM="2", CLM_PMT_AMT="1,000.00"),
                        carrier_line(LINE_NUM="3", CLM_PMT_AMT="99999999999999999999")]).collect()
    for r in out:
        assert r.CLAIM_PAYMENT_AMOUNT is None
        assert "invalid_claim_payment_amount" in r._errors


def test_negative_payment_is_flagged_not_an_error(spark):
    out = lines(spark, [carrier_line(CLM_PMT_AMT="-10")]).first()
    assert out.NEGATIVE_PAYMENT_FLAG is True and out._errors == []
    assert out.CLAIM_PAYMENT_AMOUNT == Decimal("-10.00")


def test_reversed_dates_and_line_numbers(spark):
    out = lines(spark, [carrier_line(CLM_FROM_DT="2023-01-05", CLM_THRU_DT="2023-01-02", LINE_NUM="01"),
                        carrier_line(LINE_NUM="0"), carrier_line(LINE_NUM="A1")]).collect()
    by_line = {r.LINE_NUMBER: r for r in out}
    assert by_line[1]._errors == ["reversed_dates"]
    assert "invalid_line_number" in by_line[0]._errors
    assert "invalid_line_number" in by_line[None]._errors


def test_null_claim_id_gives_type_as_key_and_fingerprint_keeps_nulls(spark):
    out = lines(spark, [carrier_line(CLM_ID="none"), carrier_line(CLM_ID="none", HCPCS_CD="X")]).collect()
    assert {r.CLAIM_KEY for r in out} == {"CARRIER"}
    assert len({r._row_hash for r in out}) == 2


def test_tabs_are_not_trimmed(spark):
    out = lines(spark, [carrier_line(BENE_ID="\t-0001")]).first()
    assert out.BENE_ID == "\t-0001"


def test_provider_fallback_stays_within_row(spark):
    rows = [carrier_line(ORG_NPI_NUM=None, LINE_NUM="1"), carrier_line(ORG_NPI_NUM="0099", LINE_NUM="2")]
    out = {r.LINE_NUMBER: r for r in lines(spark, rows).collect()}
    assert out[1].PROVIDER_KEY == "UNKNOWN" and out[1].PROVIDER_ID_TYPE == "UNKNOWN"
    assert out[2].PROVIDER_KEY == "NPI:0099"


def test_whole_table_keeps_every_source_column(spark, tiny):
    from carelake.plans.lakehouse import raw_claims, silver_of
    raw = raw_claims(spark, tiny, "inpatient")
    silver = silver_of(spark, tiny, "inpatient")
    assert set(raw.columns) <= set(silver.columns)
    from carelake.operators.cleaning import normalize_strings
    assert silver.count() == normalize_strings(raw).distinct().count()
