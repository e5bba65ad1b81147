"""A hot claim and a large group of exact copies are rolled up exactly."""

from decimal import Decimal

from carelake.operators import gold
from carelake.operators.cleaning import clean_claim_lines, silver_view
from tests.helpers import CARRIER_COLUMNS, carrier_line, frame


def test_hot_claim_and_copies(spark):
    hot = [carrier_line(CLM_ID="hot", LINE_NUM=str(i), LINE_SBMTD_CHRG_AMT="1.25", ORG_NPI_NUM=f"{i % 7:010d}")
           for i in range(1, 3001)]
    copies = [carrier_line(CLM_ID="copied")] * 2000
    others = [carrier_line(CLM_ID=f"c{i}", LINE_NUM="1") for i in range(200)]
    rows = hot + copies + others
    lines = silver_view(clean_claim_lines(frame(spark, rows, CARRIER_COLUMNS).repartition(8), "carrier"))
    headers = {r.CLAIM_KEY: r for r in gold.claim_headers(lines).collect()}
    assert len(headers) == 202
    h = headers["CARRIER-hot"]
    assert h.LINE_COUNT == 3000 and h.UNIQUE_PROVIDER_COUNT == 7
    assert h.LINE_SUBMITTED_CHARGE_AMOUNT == Decimal("3750.00") and h.CLAIM_PAYMENT_AMOUNT == Decimal("64.20")
    assert h.PRIMARY_PROVIDER_KEY == "NPI:0000000001"
    assert headers["CARRIER-copied"].LINE_COUNT == 1
    totals = gold.claim_type_totals(gold.claim_headers(lines)).first()
    assert totals.CLAIM_COUNT == 202 and totals.LINE_COUNT == 3201
    assert totals.CLAIM_PAYMENT_AMOUNT == Decimal("12968.40")
