"""Bronze to Silver: normalise, deduplicate and type claim lines.

The whole derivation is one projection after one deduplicating aggregation, so
a type's lines pass through a single shuffle (with map-side combining of exact
copies) and one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import first_present_sql, normalized_sql, quoted, strict_date_sql, strict_money_sql
from carelake.sources.raw import check_claim_type, line_number_column, source_columns

# Target amount -> source candidates, first non-null wins.
MONEY_FIELDS = {
    "CLAIM_PAYMENT_AMOUNT": ["CLM_PMT_AMT"],
    "CLAIM_TOTAL_CHARGE_AMOUNT": ["CLM_TOT_CHRG_AMT", "NCH_CARR_CLM_SBMTD_CHRG_AMT", "CLM_SBMTD_CHRG_AMT"],
    "LINE_SUBMITTED_CHARGE_AMOUNT": ["LINE_SBMTD_CHRG_AMT", "REV_CNTR_TOT_CHRG_AMT"],
    "LINE_ALLOWED_AMOUNT": ["LINE_ALOWD_CHRG_AMT"],
    "LINE_PAYMENT_AMOUNT": ["LINE_NCH_PMT_AMT", "REV_CNTR_PMT_AMT_AMT", "REV_CNTR_PMT_AMT"],
}
# Provider id candidates; the first is a facility number, the others are NPIs.
PROVIDER_FIELDS = ["PRVDR_NUM", "ORG_NPI_NUM", "PRF_PHYSN_NPI", "RNDRNG_PHYSN_NPI", "AT_PHYSN_NPI"]
FACILITY_FIELD = "PRVDR_NUM"
PROCEDURE_FIELDS = ["HCPCS_CD", "ICD_PRCDR_CD1"]
DIAGNOSIS_FIELDS = ["PRNCPAL_DGNS_CD", "ICD_DGNS_CD1", "LINE_ICD_DGNS_CD"]

UNKNOWN = "UNKNOWN"

# Contract columns of a Silver line, after the source columns.
SILVER_COLUMNS = [
    "CLAIM_KEY", "CLAIM_TYPE", "CLAIM_ID", "LINE_NUMBER", "BENE_ID", "CLAIM_FROM_DATE", "CLAIM_THRU_DATE",
    "CLAIM_PAYMENT_AMOUNT", "CLAIM_TOTAL_CHARGE_AMOUNT", "LINE_SUBMITTED_CHARGE_AMOUNT",
    "LINE_ALLOWED_AMOUNT", "LINE_PAYMENT_AMOUNT", "PROVIDER_ID", "PROVIDER_ID_TYPE", "PROVIDER_KEY",
    "PROCEDURE_CODE", "DIAGNOSIS_CODE", "NEGATIVE_PAYMENT_FLAG", "_row_hash", "_errors",
]


def normalize_strings(df: DataFrame) -> DataFrame:
    """Trim every source column and turn null tokens into null; lineage columns pass."""
    return df.selectExpr(*[normalized_sql(c) if not c.startswith("_") else quoted(c) for c in df.columns])


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop rows equal on every source column, nulls equal."""
    return df.dropDuplicates(source_columns(df))


def row_fingerprint(columns: list[str]) -> Column:
    """SHA-256 of the JSON of the given columns sorted by name, nulls kept."""
    fields = ", ".join(quoted(c) for c in sorted(columns))
    return F.expr(f"sha2(to_json(struct({fields}), map('ignoreNullFields', 'false')), 256)")


def derive_line_fields(lines: DataFrame, claim_type: str,
                       money_fields: dict[str, list[str]] | None = None,
                       provider_fields: list[str] | None = None) -> DataFrame:
    """Identity, dates, amounts, provider, codes, fingerprint and rule failures.

    Built as two SQL projections, so that wide tables cost two calls to plan
    and every date and amount is parsed once.
    """
    check_claim_type(claim_type)
    money_fields = money_fields or MONEY_FIELDS
    provider_fields = provider_fields or PROVIDER_FIELDS
    cols = lines.columns
    sources = source_columns(lines)

    ctype = "'" + claim_type.upper() + "'"
    money_raw = {t: first_present_sql(cols, c) for t, c in money_fields.items()}
    present = [c for c in provider_fields if c in cols]
    if present:
        kinds = " ".join(f"WHEN {quoted(c)} IS NOT NULL THEN '{'PRVDR_NUM' if c == FACILITY_FIELD else 'NPI'}'"
                         for c in present)
        provider_type = f"CASE {kinds} ELSE '{UNKNOWN}' END"
    else:
        provider_type = f"'{UNKNOWN}'"

    checks = [
        ("`BENE_ID` IS NULL", "missing_beneficiary"),
        ("`CLM_ID` IS NULL", "missing_claim_id"),
        ("LINE_NUMBER IS NULL OR LINE_NUMBER <= 0", "invalid_line_number"),
        ("CLAIM_FROM_DATE IS NULL", "invalid_from_date"),
        ("CLAIM_THRU_DATE IS NULL", "invalid_thru_date"),
        ("CLAIM_FROM_DATE > CLAIM_THRU_DATE", "reversed_dates"),
    ]
    checks += [(f"{money_raw[t]} IS NOT NULL AND {t} IS NULL", f"invalid_{t.lower()}") for t in money_fields]
    checks.append(("CLAIM_PAYMENT_AMOUNT IS NULL", "missing_claim_payment"))
    errors = ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for cond, code in checks)
    fields = ", ".join(quoted(c) for c in sorted(sources))

    typed = lines.selectExpr(
        "*",
        f"concat_ws('-', {ctype}, `CLM_ID`) AS CLAIM_KEY",
        f"{ctype} AS CLAIM_TYPE",
        "`CLM_ID` AS CLAIM_ID",
        f"try_cast({quoted(line_number_column(claim_type))} AS INT) AS LINE_NUMBER",
        f"{strict_date_sql('`CLM_FROM_DT`')} AS CLAIM_FROM_DATE",
        f"{strict_date_sql('`CLM_THRU_DT`')} AS CLAIM_THRU_DATE",
        *[f"{strict_money_sql(money_raw[t])} AS {t}" for t in money_fields],
        f"{first_present_sql(cols, present)} AS PROVIDER_ID",
        f"{provider_type} AS PROVIDER_ID_TYPE",
    )
    return typed.selectExpr(
        "*",
        f"CASE WHEN PROVIDER_ID IS NOT NULL THEN concat_ws(':', PROVIDER_ID_TYPE, PROVIDER_ID) ELSE '{UNKNOWN}' END AS PROVIDER_KEY",
        f"{first_present_sql(cols, PROCEDURE_FIELDS)} AS PROCEDURE_CODE",
        f"{first_present_sql(cols, DIAGNOSIS_FIELDS)} AS DIAGNOSIS_CODE",
        "CLAIM_PAYMENT_AMOUNT < 0 AS NEGATIVE_PAYMENT_FLAG",
        f"sha2(to_json(struct({fields}), map('ignoreNullFields', 'false')), 256) AS _row_hash",
        f"array_compact(array({errors})) AS _errors",
    )


def clean_claim_lines(bronze: DataFrame, claim_type: str, **options) -> DataFrame:
    """Bronze rows of one claim type to Silver lines (every source column kept)."""
    return derive_line_fields(dedup_exact(normalize_strings(bronze)), claim_type, **options)


def silver_view(silver: DataFrame) -> DataFrame:
    """The typed Silver columns without the raw source columns."""
    return silver.select(*SILVER_COLUMNS)
