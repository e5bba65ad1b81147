"""Small claim-line deliveries for tests. All members, claims, providers and amounts are made up."""

from __future__ import annotations

SHARED = {"BENE_ID": " M5521 ", "CLM_FROM_DT": "30-mar-2021", "CLM_THRU_DT": "2021-04-02", "CLM_PMT_AMT": "64.20"}
CARRIER = SHARED | {"CLM_ID": "K-700", "LINE_NUM": "1", "ORG_NPI_NUM": "0900000417", "HCPCS_CD": " none",
                    "NCH_CARR_CLM_SBMTD_CHRG_AMT": "88", "LINE_SBMTD_CHRG_AMT": "22.25", "LINE_NCH_PMT_AMT": "16.05"}
INSTITUTIONAL = SHARED | {"CLM_ID": "H-31", "CLM_PMT_AMT": "512.75", "CLM_LINE_NUM": "1", "PRVDR_NUM": "04T017",
                          "CLM_TOT_CHRG_AMT": "940.5", "REV_CNTR_TOT_CHRG_AMT": None, "REV_CNTR_PMT_AMT_AMT": None,
                          "HCPCS_CD": None}
CARRIER_COLUMNS, INSTITUTIONAL_COLUMNS = list(CARRIER), list(INSTITUTIONAL)


def carrier_line(**changes) -> dict:
    """The carrier line above with some columns changed."""
    return CARRIER | changes


def institutional_line(**changes) -> dict:
    """The inpatient or outpatient line above with some columns changed."""
    return INSTITUTIONAL | changes


def frame(spark, rows: list[dict], columns: list[str]):
    """Lines as delivered: every column text."""
    return spark.createDataFrame([[row[c] for c in columns] for row in rows], ", ".join(f"{c} string" for c in columns))
