"""Silver and Gold jobs over the raw claim-line deliveries of a data folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import mean_to_cents
from carelake.operators import gold
from carelake.operators.cleaning import clean_claim_lines as clean_lines
from carelake.operators.cleaning import derive_line_fields, normalize_strings, silver_view
from carelake.session import new_run_dir
from carelake.sources.digests import file_digests
from carelake.sources.lake import first_row, roundtrip
from carelake.sources.raw import CLAIM_TYPES, RAW_TABLES, read_table, table_path, to_bronze


def raw_claims(spark: SparkSession, data_dir: str, claim_type: str, table: str | None = None) -> DataFrame:
    """The raw delivery of one claim type, every column text."""
    return read_table(spark, data_dir, table or RAW_TABLES[claim_type])


def silver_of(spark: SparkSession, data_dir: str, claim_type: str, table: str | None = None) -> DataFrame:
    """Silver lines of one claim type (source columns kept)."""
    return clean_lines(raw_claims(spark, data_dir, claim_type, table), claim_type)


def all_silver(spark: SparkSession, data_dir: str, tables: dict[str, str] | None = None) -> DataFrame:
    """Typed Silver lines of the three claim types in one frame."""
    tables = tables or RAW_TABLES
    return gold.union_claim_types([silver_view(silver_of(spark, data_dir, t, tables[t])) for t in CLAIM_TYPES])


def all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of the three claim types, exact copies included.

    For claim headers and providers, which copies don't change: whole lines are not shuffled to remove them.
    """
    return gold.union_claim_types([silver_view(derive_line_fields(normalize_strings(raw_claims(spark, data_dir, t)), t))
                                   for t in CLAIM_TYPES])


def _gold(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return gold.build_gold(all_lines(spark, data_dir))


def _written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    return roundtrip(spark, df, f"{new_run_dir(spark, label)}/{label}")


# ---------------------------------------------------------------- Bronze / Silver

BRONZE_COLUMNS = ["claim_type", "BENE_ID", "CLM_ID", "CLM_FROM_DT", "CLM_THRU_DT", "CLM_PMT_AMT",
                  "_source_file", "_source_sha256"]


def ingest_bronze_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one all-text Bronze table per claim type with file lineage; return key columns.

    Every header is checked before any table is written.
    """
    digests = file_digests(spark, [table_path(data_dir, RAW_TABLES[t]) for t in CLAIM_TYPES])
    frames = {}
    for t in CLAIM_TYPES:
        name = RAW_TABLES[t]
        path = table_path(data_dir, name)
        frames[t] = to_bronze(raw_claims(spark, data_dir, t), t, name, digests.get(path))
    root = new_run_dir(spark, "bronze")
    parts = []
    for t, df in frames.items():
        written = roundtrip(spark, df, f"{root}/{t}")
        parts.append(written.select(F.lit(t).alias("claim_type"), *BRONZE_COLUMNS[1:]))
    return gold.union_claim_types(parts)


def clean_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one Silver table per claim type (all source columns kept); return the typed lines."""
    root = new_run_dir(spark, "silver")
    parts = []
    for t in CLAIM_TYPES:
        written = roundtrip(spark, silver_of(spark, data_dir, t), f"{root}/{t}")
        parts.append(silver_view(written))
    return gold.union_claim_types(parts)


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines failing any row rule, all three types."""
    return gold.invalid_rows(all_silver(spark, data_dir))


def conflicting_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line keys held by more than one distinct Silver line."""
    return gold.conflicting_line_keys(all_silver(spark, data_dir))


def conflicting_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose lines disagree on a claim-level field."""
    return gold.conflicting_headers(all_silver(spark, data_dir))


def quality_counts(raw_counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per source: raw, clean, duplicate lines, reject-set sizes and warning counts.

    ``raw_counts`` has ``source, raw_lines``; ``lines`` are typed Silver lines.
    Everything is a handful of partial aggregates joined on a three-row key.
    """
    source = F.lower(F.col("CLAIM_TYPE")).alias("source")
    line_stats = lines.groupBy(source).agg(
        F.count(F.lit(1)).alias("clean_lines"),
        F.count_if(F.size("_errors") > 0).alias("invalid_rows"),
        F.count_if(F.col("NEGATIVE_PAYMENT_FLAG")).alias("negative_payment_lines"),
        F.count_if(F.col("PROVIDER_ID").isNull()).alias("missing_provider_lines"),
    )
    key_stats = (lines.groupBy("CLAIM_TYPE", "CLAIM_KEY", "LINE_NUMBER").agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") > 1)
                 .groupBy(F.lower("CLAIM_TYPE").alias("source")).agg(F.count(F.lit(1)).alias("conflicting_line_keys")))
    header_stats = (gold.conflict_screen(lines).filter("header_conflict")
                    .groupBy(F.lower("CLAIM_TYPE").alias("source"))
                    .agg(F.count(F.lit(1)).alias("conflicting_claim_headers")))
    joined = (raw_counts.join(line_stats, "source", "left").join(key_stats, "source", "left")
              .join(header_stats, "source", "left"))
    zero = F.lit(0).cast("long")
    return joined.select(
        "source",
        F.col("raw_lines").cast("long").alias("raw_lines"),
        F.coalesce("clean_lines", zero).alias("clean_lines"),
        (F.col("raw_lines") - F.coalesce("clean_lines", zero)).cast("long").alias("duplicate_lines"),
        F.coalesce("invalid_rows", zero).alias("invalid_rows"),
        F.coalesce("conflicting_line_keys", zero).alias("conflicting_line_keys"),
        F.coalesce("conflicting_claim_headers", zero).alias("conflicting_claim_headers"),
        F.coalesce("negative_payment_lines", zero).alias("negative_payment_lines"),
        F.coalesce("missing_provider_lines", zero).alias("missing_provider_lines"),
    )


def raw_line_counts(spark: SparkSession, data_dir: str, tables: dict[str, str] | None = None) -> DataFrame:
    tables = tables or RAW_TABLES
    parts = [raw_claims(spark, data_dir, t, tables[t]).agg(F.count(F.lit(1)).alias("raw_lines"))
             .select(F.lit(t).alias("source"), "raw_lines") for t in CLAIM_TYPES]
    return gold.union_claim_types(parts)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source gate counts of the raw deliveries."""
    return quality_counts(raw_line_counts(spark, data_dir), all_silver(spark, data_dir))


# ---------------------------------------------------------------- Gold

def claim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold ``fact_claim`` and return it."""
    return _written(spark, gold.claim_headers(all_lines(spark, data_dir)), "fact_claim")


def monthly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold ``monthly_claims`` and return it."""
    return _written(spark, gold.monthly_claims(gold.claim_headers(all_lines(spark, data_dir))), "monthly_claims")


def provider_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold ``provider_claims`` and return it."""
    return _written(spark, gold.provider_claims(gold.claim_headers(all_lines(spark, data_dir))), "provider_claims")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold ``dim_date`` and return it."""
    return _written(spark, gold.dim_date(gold.claim_headers(all_lines(spark, data_dir))), "dim_date")


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold ``dim_provider`` and return it."""
    return _written(spark, gold.dim_provider(all_lines(spark, data_dir)), "dim_provider")


GATE_PASSING_HEADERS_SQL = Path(__file__).with_name("gate_passing_headers.sql").read_text()

# Claims, lines and payment per claim type.
CLAIM_TYPE_TOTALS_SQL = GATE_PASSING_HEADERS_SQL + """
SELECT claim_type AS CLAIM_TYPE, count(*) AS CLAIM_COUNT, sum(line_count) AS LINE_COUNT,
       CAST(sum(payment) AS DECIMAL(38, 2)) AS CLAIM_PAYMENT_AMOUNT
FROM headers
GROUP BY claim_type
ORDER BY claim_type
"""

# Gold fact rows: one per claim over gate-passing lines; primary fields from the lowest line, nulls kept.
CLAIM_HEADERS_SQL = GATE_PASSING_HEADERS_SQL + """
, first_lines AS (
    SELECT claim_key, provider_key, provider_id, procedure_code, diagnosis_code FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_key ORDER BY line_number) AS r FROM passing) WHERE r = 1
), facts AS (
    SELECT claim_key, any_value(claim_type) AS claim_type, any_value(CLM_ID) AS claim_id, min(BENE_ID) AS bene_id,
           min(from_date) AS from_date, max(thru_date) AS thru_date, max(pay) AS payment, max(charge) AS charge,
           count(*) AS line_count, count(DISTINCT provider_key) AS providers,
           count(DISTINCT procedure_code) AS procedures, sum(line_charge) AS line_charge, sum(allowed) AS allowed,
           sum(line_pay) AS line_pay
    FROM passing GROUP BY claim_key
)
SELECT f.claim_key AS CLAIM_KEY, f.claim_type AS CLAIM_TYPE, f.claim_id AS CLAIM_ID, f.bene_id AS BENE_ID,
       f.from_date AS CLAIM_FROM_DATE, f.thru_date AS CLAIM_THRU_DATE, f.payment AS CLAIM_PAYMENT_AMOUNT,
       f.charge AS CLAIM_TOTAL_CHARGE_AMOUNT, f.line_count AS LINE_COUNT, f.providers AS UNIQUE_PROVIDER_COUNT,
       f.procedures AS UNIQUE_PROCEDURE_COUNT, CAST(f.line_charge AS DECIMAL(28, 2)) AS LINE_SUBMITTED_CHARGE_AMOUNT,
       CAST(f.allowed AS DECIMAL(28, 2)) AS LINE_ALLOWED_AMOUNT, CAST(f.line_pay AS DECIMAL(28, 2)) AS LINE_PAYMENT_AMOUNT,
       l.provider_key AS PRIMARY_PROVIDER_KEY, l.provider_id AS PRIMARY_PROVIDER_ID,
       l.procedure_code AS PRIMARY_PROCEDURE_CODE, l.diagnosis_code AS PRIMARY_DIAGNOSIS_CODE,
       CAST(year(f.from_date) AS INTEGER) AS CLAIM_YEAR, strftime(f.from_date, '%Y-%m') AS CLAIM_MONTH,
       CAST(date_diff('day', f.from_date, f.thru_date) + 1 AS INTEGER) AS SERVICE_DAYS,
       CAST(strftime(f.from_date, '%Y%m%d') AS INTEGER) AS DATE_KEY,
       'DERIVED_FROM_SOURCE_SYNTHETIC_CMS' AS DATA_PROVENANCE
FROM facts f JOIN first_lines l USING (claim_key)
"""

# Gold provider dimension: distinct typed providers of all gate-passing lines.
DIM_PROVIDER_SQL = GATE_PASSING_HEADERS_SQL + """
SELECT DISTINCT provider_key AS PROVIDER_KEY, provider_id AS PROVIDER_ID, provider_type AS PROVIDER_ID_TYPE
FROM passing
"""

# Gold calendar: every day from the earliest claim start to the latest claim end.
DIM_DATE_SQL = GATE_PASSING_HEADERS_SQL + """
, bounds AS (SELECT min(from_date) AS lo, max(thru_date) AS hi FROM passing)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DATE_KEY, CAST(d AS DATE) AS FULL_DATE,
       CAST(year(d) AS INTEGER) AS CALENDAR_YEAR, CAST(month(d) AS INTEGER) AS CALENDAR_MONTH,
       strftime(d, '%Y-%m') AS YEAR_MONTH
FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
WHERE lo IS NOT NULL
"""

# Gold summaries over the fact rows above.
MONTHLY_CLAIMS_SQL = "WITH fact AS (" + CLAIM_HEADERS_SQL + """)
SELECT CLAIM_MONTH, CLAIM_TYPE, count(*) AS CLAIM_COUNT, sum(LINE_COUNT) AS LINE_COUNT,
       CAST(sum(CLAIM_PAYMENT_AMOUNT) AS DECIMAL(38, 2)) AS CLAIM_PAYMENT_AMOUNT,
       CAST(sum(CLAIM_TOTAL_CHARGE_AMOUNT) AS DECIMAL(38, 2)) AS CLAIM_TOTAL_CHARGE_AMOUNT
FROM fact GROUP BY CLAIM_MONTH, CLAIM_TYPE
"""

PROVIDER_CLAIMS_SQL = "WITH fact AS (" + CLAIM_HEADERS_SQL + """)
SELECT PRIMARY_PROVIDER_KEY, CLAIM_TYPE, count(*) AS CLAIM_COUNT,
       CAST(sum(CLAIM_PAYMENT_AMOUNT) AS DECIMAL(38, 2)) AS CLAIM_PAYMENT_AMOUNT
FROM fact GROUP BY PRIMARY_PROVIDER_KEY, CLAIM_TYPE
"""

TOP_PAID_PROVIDERS_SQL = "WITH pc AS (" + PROVIDER_CLAIMS_SQL + "), dp AS (" + DIM_PROVIDER_SQL + """)
SELECT pc.PRIMARY_PROVIDER_KEY, pc.CLAIM_TYPE, dp.PROVIDER_ID, dp.PROVIDER_ID_TYPE, pc.CLAIM_COUNT,
       pc.CLAIM_PAYMENT_AMOUNT
FROM pc JOIN dp ON pc.PRIMARY_PROVIDER_KEY = dp.PROVIDER_KEY
ORDER BY pc.CLAIM_PAYMENT_AMOUNT DESC NULLS LAST, pc.PRIMARY_PROVIDER_KEY, pc.CLAIM_TYPE
LIMIT 20
"""

# Lines failing any row rule with their codes in rule order (the fingerprint is left out: JSON text differs).
INVALID_ROW_CODES_SQL = GATE_PASSING_HEADERS_SQL + """
, coded AS (
    SELECT claim_type, claim_key, line_number, list_filter([
        CASE WHEN BENE_ID IS NULL THEN 'missing_beneficiary' END,
        CASE WHEN CLM_ID IS NULL THEN 'missing_claim_id' END,
        CASE WHEN line_number IS NULL OR line_number <= 0 THEN 'invalid_line_number' END,
        CASE WHEN from_date IS NULL THEN 'invalid_from_date' END,
        CASE WHEN thru_date IS NULL THEN 'invalid_thru_date' END,
        CASE WHEN from_date > thru_date THEN 'reversed_dates' END,
        CASE WHEN pay_t IS NOT NULL AND pay IS NULL THEN 'invalid_claim_payment_amount' END,
        CASE WHEN charge_t IS NOT NULL AND charge IS NULL THEN 'invalid_claim_total_charge_amount' END,
        CASE WHEN line_charge_t IS NOT NULL AND line_charge IS NULL THEN 'invalid_line_submitted_charge_amount' END,
        CASE WHEN allowed_t IS NOT NULL AND allowed IS NULL THEN 'invalid_line_allowed_amount' END,
        CASE WHEN line_pay_t IS NOT NULL AND line_pay IS NULL THEN 'invalid_line_payment_amount' END,
        CASE WHEN pay IS NULL THEN 'missing_claim_payment' END], lambda x: x IS NOT NULL) AS codes
    FROM flagged
)
SELECT claim_type AS CLAIM_TYPE, claim_key AS CLAIM_KEY, line_number AS LINE_NUMBER, codes AS _errors
FROM coded WHERE len(codes) > 0
"""

# Claims whose lines disagree on a claim-level field, with distinct non-null counts per field.
CONFLICTING_HEADERS_SQL = GATE_PASSING_HEADERS_SQL + """
SELECT claim_key AS CLAIM_KEY, count(DISTINCT BENE_ID) AS BENE_ID, count(DISTINCT from_date) AS CLAIM_FROM_DATE,
       count(DISTINCT thru_date) AS CLAIM_THRU_DATE, count(DISTINCT pay) AS CLAIM_PAYMENT_AMOUNT,
       count(DISTINCT charge) AS CLAIM_TOTAL_CHARGE_AMOUNT
FROM flagged GROUP BY claim_key
HAVING count(DISTINCT BENE_ID) > 1 OR count(DISTINCT from_date) > 1 OR count(DISTINCT thru_date) > 1
    OR count(DISTINCT pay) > 1 OR count(DISTINCT charge) > 1
"""

# Line keys held by more than one distinct line.
CONFLICTING_LINE_KEYS_SQL = GATE_PASSING_HEADERS_SQL + """
SELECT claim_key AS CLAIM_KEY, line_number AS LINE_NUMBER, count(*) AS count
FROM flagged GROUP BY claim_key, line_number HAVING count(*) > 1
"""

# Per-source gate counts: raw, clean and duplicate lines, reject-set sizes, warning lines.
QUALITY_SUMMARY_SQL = GATE_PASSING_HEADERS_SQL + """
, raw AS (
    SELECT 'carrier' AS source, (SELECT count(*) FROM carrier_lines) AS raw_lines
    UNION ALL SELECT 'inpatient', (SELECT count(*) FROM inpatient_lines)
    UNION ALL SELECT 'outpatient', (SELECT count(*) FROM outpatient_lines)
), per_line AS (
    SELECT lower(claim_type) AS source, count(*) AS clean_lines,
           count(*) FILTER (WHERE has_error) AS invalid_rows,
           count(*) FILTER (WHERE pay < 0) AS negative_payment_lines,
           count(*) FILTER (WHERE provider_id IS NULL) AS missing_provider_lines
    FROM flagged GROUP BY 1
), per_key AS (
    SELECT source, count(*) AS conflicting_line_keys FROM (
        SELECT lower(claim_type) AS source FROM flagged GROUP BY claim_type, claim_key, line_number
        HAVING count(*) > 1) GROUP BY source
), per_claim AS (
    SELECT source, count(*) AS conflicting_claim_headers FROM (
        SELECT lower(claim_type) AS source FROM flagged GROUP BY claim_type, claim_key
        HAVING count(DISTINCT BENE_ID) > 1 OR count(DISTINCT from_date) > 1 OR count(DISTINCT thru_date) > 1
            OR count(DISTINCT pay) > 1 OR count(DISTINCT charge) > 1) GROUP BY source
)
SELECT r.source, r.raw_lines, coalesce(l.clean_lines, 0) AS clean_lines,
       r.raw_lines - coalesce(l.clean_lines, 0) AS duplicate_lines, coalesce(l.invalid_rows, 0) AS invalid_rows,
       coalesce(k.conflicting_line_keys, 0) AS conflicting_line_keys,
       coalesce(c.conflicting_claim_headers, 0) AS conflicting_claim_headers,
       coalesce(l.negative_payment_lines, 0) AS negative_payment_lines,
       coalesce(l.missing_provider_lines, 0) AS missing_provider_lines
FROM raw r LEFT JOIN per_line l USING (source) LEFT JOIN per_key k USING (source) LEFT JOIN per_claim c USING (source)
ORDER BY r.source
"""

# Average payment per claim by service month and claim type, rounded half-up on integer cents.
MONTHLY_AVERAGE_PAYMENT_SQL = GATE_PASSING_HEADERS_SQL + """
, monthly AS (
    SELECT strftime(from_date, '%Y-%m') AS claim_month, claim_type, count(*) AS n, sum(payment) AS total
    FROM headers
    GROUP BY 1, 2
)
SELECT claim_month AS CLAIM_MONTH, claim_type AS CLAIM_TYPE, n AS CLAIM_COUNT,
       CAST(total AS DECIMAL(38, 2)) AS CLAIM_PAYMENT_AMOUNT,
       CAST(sign(CAST(total * 100 AS HUGEINT))
            * ((2 * abs(CAST(total * 100 AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(36, 0))
       * CAST(0.01 AS DECIMAL(3, 2)) AS AVERAGE_PAYMENT
FROM monthly
ORDER BY claim_month, claim_type
"""


def claim_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, lines and payment per claim type."""
    return gold.claim_type_totals(gold.claim_headers(all_lines(spark, data_dir)))


def average_payment(monthly: DataFrame) -> DataFrame:
    """Average payment per claim by month and type, from ``monthly_claims`` rows."""
    return (monthly.select(
        "CLAIM_MONTH", "CLAIM_TYPE", "CLAIM_COUNT", "CLAIM_PAYMENT_AMOUNT",
        mean_to_cents(F.col("CLAIM_PAYMENT_AMOUNT"), F.col("CLAIM_COUNT")).alias("AVERAGE_PAYMENT"))
        .orderBy("CLAIM_MONTH", "CLAIM_TYPE"))


def monthly_average_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is the average payment per claim, by service month and claim type?"""
    return average_payment(gold.monthly_claims(gold.claim_headers(all_lines(spark, data_dir))))


def paid_provider_ranking(providers: DataFrame, dim: DataFrame, limit: int = 20) -> DataFrame:
    """Provider x type rows with id and id type, by payment descending, first ``limit``."""
    joined = providers.join(dim, providers["PRIMARY_PROVIDER_KEY"] == dim["PROVIDER_KEY"], "left")
    return (joined.select("PRIMARY_PROVIDER_KEY", "CLAIM_TYPE", "PROVIDER_ID", "PROVIDER_ID_TYPE",
                          "CLAIM_COUNT", "CLAIM_PAYMENT_AMOUNT")
            .orderBy(F.col("CLAIM_PAYMENT_AMOUNT").desc_nulls_last(), "PRIMARY_PROVIDER_KEY", "CLAIM_TYPE")
            .limit(limit))


def top_paid_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 provider and claim-type rows with the highest payment."""
    lines = all_lines(spark, data_dir)
    headers = gold.claim_headers(lines)
    return paid_provider_ranking(gold.provider_claims(headers), gold.dim_provider(lines))


SLICES = {
    "YEAR_MONTH": "date",
    "CALENDAR_YEAR": "date",
    "PROVIDER_ID_TYPE": "provider",
    "PROVIDER_KEY": "provider",
}


def measures_by_slice(headers: DataFrame, dates: DataFrame, providers: DataFrame,
                      slice_name: str = "YEAR_MONTH") -> DataFrame:
    """Claims, payment, mean payment and lines per value of a date or provider slice.

    Claims are pre-aggregated on the join key (date key or provider key) before
    meeting the dimension, so the join sees one row per key, not per claim.
    """
    if slice_name not in SLICES:
        raise ValueError(f"unknown slice {slice_name!r}; expected one of {', '.join(SLICES)}")
    if SLICES[slice_name] == "date":
        partial = headers.groupBy("DATE_KEY").agg(
            F.count(F.lit(1)).alias("claims"), F.sum("CLAIM_PAYMENT_AMOUNT").alias("payment"),
            F.sum("LINE_COUNT").alias("lines"))
        joined = partial.join(dates, "DATE_KEY")
    else:
        partial = headers.groupBy(F.col("PRIMARY_PROVIDER_KEY").alias("PROVIDER_KEY")).agg(
            F.count(F.lit(1)).alias("claims"), F.sum("CLAIM_PAYMENT_AMOUNT").alias("payment"),
            F.sum("LINE_COUNT").alias("lines"))
        joined = partial.join(providers, "PROVIDER_KEY")
    out = joined.groupBy(F.col(slice_name).cast("string").alias("slice_value")).agg(
        F.sum("claims").alias("claims"), F.sum("payment").cast("decimal(38,2)").alias("payment"),
        F.sum("lines").alias("lines"))
    return out.select("slice_value", "claims", "payment",
                      mean_to_cents(F.col("payment"), F.col("claims")).alias("average_payment"), "lines")


def claim_measures(spark: SparkSession, data_dir: str, slice_name: str = "YEAR_MONTH") -> DataFrame:
    """Claim measures of the Gold model under a date or provider slice."""
    tables = _gold(spark, data_dir)
    return measures_by_slice(tables["fact_claim"], tables["dim_date"], tables["dim_provider"], slice_name)


def reconcile_totals(fact: DataFrame, monthly: DataFrame, providers: DataFrame) -> DataFrame:
    """One row comparing the payment totals of the three Gold tables."""
    def total(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.sum("CLAIM_PAYMENT_AMOUNT").cast("decimal(38,2)").alias(name))
    row = total(fact, "fact_payment").crossJoin(total(monthly, "monthly_payment")).crossJoin(
        total(providers, "provider_payment"))
    return row.withColumn("passed", F.col("fact_payment").eqNullSafe(F.col("monthly_payment"))
                          & F.col("fact_payment").eqNullSafe(F.col("provider_payment")))


class ReconciliationError(RuntimeError):
    """Gold totals disagree."""


def reconcile_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold tables, compare their payment totals, fail on a mismatch."""
    root = new_run_dir(spark, "gold")
    fact = roundtrip(spark, gold.claim_headers(all_lines(spark, data_dir)), f"{root}/fact_claim")
    monthly = roundtrip(spark, gold.monthly_claims(fact), f"{root}/monthly_claims")
    verdict = reconcile_totals(fact, monthly, roundtrip(spark, gold.provider_claims(fact), f"{root}/provider_claims"))
    row = first_row(verdict)
    if row is None or not row["passed"]:
        raise ReconciliationError(f"Gold payment totals differ: {row}")
    return verdict
