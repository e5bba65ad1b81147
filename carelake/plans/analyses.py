"""Insurer's analyses of the Gold model: stays, charges, forecasts, cost per member month, restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import strict_date_sql
from carelake.operators import backlog, charges, differences, exposure, forecasts, gold, repeated_services, reserves, stays
from carelake.operators.cleaning import SILVER_COLUMNS, silver_view
from carelake.operators.operations import beneficiary_history
from carelake.plans.lakehouse import CLAIM_HEADERS_SQL, GATE_PASSING_HEADERS_SQL, all_lines, all_silver, measures_by_slice, silver_of
from carelake.plans.adjudication_jobs import operations_frame
from carelake.plans.operations_jobs import first_seen_frame
from carelake.session import new_run_dir
from carelake.sources.lake import roundtrip
from carelake.sources.raw import CLAIM_TYPES, read_table

FIRST_FORECAST_MONTH = "2022-07"
VALUATION_MONTH = "2021-12"

# Stays: an admission is a start that no earlier-starting claim of the member covers.
HOSPITAL_STAYS_SQL = "WITH fact AS (" + CLAIM_HEADERS_SQL + """), c AS (
    SELECT BENE_ID AS b, CLAIM_FROM_DATE AS f, CLAIM_THRU_DATE AS t, CLAIM_PAYMENT_AMOUNT AS p FROM fact WHERE CLAIM_TYPE = 'INPATIENT'
), admissions AS (
    SELECT DISTINCT b, f AS a FROM c WHERE NOT EXISTS (SELECT 1 FROM c AS o WHERE o.b = c.b AND o.f < c.f AND o.t >= c.f)
), stays AS (
    SELECT b, a, max(t) AS d, count(*) AS n, sum(p) AS p
    FROM (SELECT c.*, (SELECT max(a) FROM admissions WHERE admissions.b = c.b AND a <= c.f) AS a FROM c) GROUP BY b, a
), followed AS (SELECT *, (SELECT min(a) FROM admissions WHERE admissions.b = stays.b AND a > stays.a) AS x FROM stays)
SELECT b AS BENE_ID, a AS admission_date, d AS discharge_date, n AS claims, CAST(p AS DECIMAL(38, 2)) AS payment,
       x AS next_admission_date, CAST(x - d AS INTEGER) AS days_to_next, coalesce(x - d <= 30, false) AS readmitted
FROM followed
"""

# Outpatient claims between admission and discharge.
OUTPATIENT_DURING_STAY_SQL = "WITH stay AS (" + HOSPITAL_STAYS_SQL + "), fact AS (" + CLAIM_HEADERS_SQL + """)
SELECT CLAIM_KEY, BENE_ID, CLAIM_FROM_DATE, CLAIM_THRU_DATE, CLAIM_PAYMENT_AMOUNT, admission_date, discharge_date
FROM fact JOIN stay USING (BENE_ID)
WHERE CLAIM_TYPE = 'OUTPATIENT' AND CLAIM_FROM_DATE > admission_date AND CLAIM_THRU_DATE < discharge_date
"""

# Procedures of a member and day that several claims bill.
DOUBLE_BILLED_SERVICES_SQL = GATE_PASSING_HEADERS_SQL + """
, per_claim AS (SELECT claim_type AS t, BENE_ID AS b, from_date AS d, procedure_code AS p, claim_key AS k, sum(coalesce(line_charge, 0)) AS c
                FROM passing WHERE procedure_code IS NOT NULL GROUP BY ALL)
SELECT t AS CLAIM_TYPE, b AS BENE_ID, d AS CLAIM_FROM_DATE, p AS PROCEDURE_CODE, count(*) AS claims, list_sort(list(k)) AS claim_keys,
       CAST(sum(c) AS DECIMAL(38, 2)) AS charged, CAST(sum(c) - max(c) AS DECIMAL(38, 2)) AS excess_charge
FROM per_claim GROUP BY t, b, d, p HAVING count(*) > 1
"""

# Charges of every provider against the median charge for the same procedures.
PROVIDER_CHARGE_INDEX_SQL = GATE_PASSING_HEADERS_SQL + """
, billed AS (SELECT claim_type, provider_key, procedure_code, line_charge AS x FROM passing
             WHERE procedure_code IS NOT NULL AND line_charge IS NOT NULL
), sorted AS (SELECT claim_type, procedure_code, list_sort(list(x)) AS xs FROM billed GROUP BY ALL
), usual AS (SELECT claim_type, procedure_code,
                    CAST((xs[(len(xs) + 1) // 2] + xs[len(xs) // 2 + 1]) * 0.5 AS DECIMAL(30, 3)) AS m FROM sorted
), totals AS (SELECT claim_type, provider_key, count(*) AS n, sum(x) AS charged, sum(m) AS expected
              FROM billed JOIN usual USING (claim_type, procedure_code) GROUP BY ALL)
SELECT claim_type AS CLAIM_TYPE, provider_key AS PROVIDER_KEY, n AS lines, CAST(charged AS DECIMAL(38, 2)) AS charged,
       CAST(round(expected, 2) AS DECIMAL(38, 2)) AS expected,
       CASE WHEN expected > 0 THEN CAST(charged AS DOUBLE) / CAST(expected AS DOUBLE) END AS charge_index
FROM totals
"""

# Payment per covered member month by enrolment year and claim type.
MEMBER_MONTH_COST_SQL = "WITH fact AS (" + CLAIM_HEADERS_SQL + """), enrolment AS (
    SELECT CASE WHEN upper(trim(BENE_ID, ' ')) NOT IN ('', 'NULL', 'NA', 'N/A', 'NONE') THEN trim(BENE_ID, ' ') END AS b,
           CAST(regexp_extract(_source_file, '[0-9]{4}') AS INTEGER) AS y,
           list_max(list_filter([CASE WHEN regexp_full_match(trim(m, ' '), '[0-9]+') THEN try_cast(trim(m, ' ') AS INTEGER) END
                                 FOR m IN [BENE_HI_CVRAGE_TOT_MONS, BENE_SMI_CVRAGE_TOT_MONS]], lambda v: v <= 12)) AS m
    FROM beneficiary_years
), covered AS (SELECT b, y, max(m) AS m FROM enrolment WHERE b IS NOT NULL GROUP BY b, y HAVING max(m) > 0
), totals AS (SELECT y, count(*) AS members, sum(m) AS months FROM covered GROUP BY y
), claims AS (SELECT CLAIM_YEAR AS y, CLAIM_TYPE AS t, count(*) AS n, sum(CLAIM_PAYMENT_AMOUNT) AS p
              FROM fact JOIN covered ON b = BENE_ID AND y = CLAIM_YEAR GROUP BY ALL)
SELECT y AS enrolment_year, t AS claim_type, members, CAST(months AS BIGINT) AS member_months, coalesce(n, 0) AS claims,
       CAST(coalesce(p, 0) AS DECIMAL(38, 2)) AS payment,
       CAST(sign(coalesce(p, 0)) * (CAST(abs(coalesce(p, 0)) * 200 AS HUGEINT) + months) // (2 * months) AS DECIMAL(36, 0))
       * CAST(0.01 AS DECIMAL(3, 2)) AS payment_per_member_month
FROM totals CROSS JOIN (VALUES ('CARRIER'), ('INPATIENT'), ('OUTPATIENT')) AS types(t) LEFT JOIN claims USING (y, t)
"""

# Service months before and after the next inpatient delivery.
PAYMENT_RESTATEMENT_SQL = "WITH old AS (" + CLAIM_HEADERS_SQL + "), new AS (" + CLAIM_HEADERS_SQL.replace(
    "FROM inpatient_lines", "FROM inpatient_lines_next") + """), both_sides AS (
    SELECT coalesce(o.CLAIM_MONTH, n.CLAIM_MONTH) AS m, o.CLAIM_KEY IS NOT NULL AS was, n.CLAIM_KEY IS NOT NULL AS is_now,
           o.CLAIM_PAYMENT_AMOUNT AS p, n.CLAIM_PAYMENT_AMOUNT AS q
    FROM (SELECT * FROM old WHERE CLAIM_TYPE = 'INPATIENT') AS o
    FULL JOIN (SELECT * FROM new WHERE CLAIM_TYPE = 'INPATIENT') AS n ON o.CLAIM_KEY = n.CLAIM_KEY AND o.CLAIM_MONTH = n.CLAIM_MONTH)
SELECT m AS service_month, count_if(was)::BIGINT, count_if(is_now)::BIGINT, count_if(NOT was)::BIGINT, count_if(NOT is_now)::BIGINT,
       count_if(was AND is_now AND p <> q)::BIGINT, CAST(coalesce(sum(p), 0) AS DECIMAL(38, 2)), CAST(coalesce(sum(q), 0) AS DECIMAL(38, 2)),
       CAST(coalesce(sum(q), 0) - coalesce(sum(p), 0) AS DECIMAL(38, 2))
FROM both_sides GROUP BY m
"""


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.claim_headers(all_lines(spark, data_dir))


def _inpatient_headers(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return gold.claim_headers(silver_view(silver_of(spark, data_dir, "inpatient", table)))


def hospital_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital stays and whether the member was admitted again within 30 days."""
    return stays.hospital_stays(_inpatient_headers(spark, data_dir, "inpatient_lines"))


def outpatient_during_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outpatient claims for services while the member lay in hospital."""
    outpatient = gold.claim_headers(silver_view(silver_of(spark, data_dir, "outpatient")))
    return stays.claims_during_stays(outpatient, hospital_readmissions(spark, data_dir))


def double_billed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services that more than one claim bills."""
    return repeated_services.double_billed_services(gold.passing_line_values(all_silver(spark, data_dir)))


def processed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, service start, payment and latest processing day of every claim."""
    processed = strict_date_sql("`NCH_WKLY_PROC_DT`") + " AS PROCESSED_DATE"
    lines = gold.union_claim_types([silver_of(spark, data_dir, t).selectExpr(*SILVER_COLUMNS, processed) for t in CLAIM_TYPES])
    return gold.passing_line_values(lines, ("PROCESSED_DATE",)).groupBy("CLAIM_KEY", "CLAIM_TYPE").agg(
        F.min("CLAIM_FROM_DATE").alias("CLAIM_FROM_DATE"), F.max("CLAIM_PAYMENT_AMOUNT").alias("CLAIM_PAYMENT_AMOUNT"),
        F.max("PROCESSED_DATE").alias("PROCESSED_DATE"))


def claims_reserve(spark: SparkSession, data_dir: str, valuation: str = VALUATION_MONTH) -> DataFrame:
    """What every service month's claims will finally cost, as estimated at the end of a month."""
    return reserves.claims_reserve(processed_claims(spark, data_dir), valuation)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecided and overdue claims at the end of every day."""
    return backlog.daily_backlog(operations_frame(spark, data_dir))


def provider_charge_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How expensively every provider bills, compared with the usual charge for the same procedures."""
    return charges.provider_charge_index(gold.passing_line_values(all_silver(spark, data_dir)))


def claims_forecast(spark: SparkSession, data_dir: str, first_month: str = FIRST_FORECAST_MONTH) -> DataFrame:
    """Monthly claims and payment forecast for a year, beside what came of them."""
    return forecasts.claims_forecast(gold.monthly_claims(_headers(spark, data_dir)), first_month)


def member_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment per covered member month."""
    return exposure.member_month_cost(_headers(spark, data_dir), beneficiary_history(read_table(spark, data_dir, "beneficiary_years")))


def payment_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the next inpatient delivery changes in each service month."""
    return differences.payment_restatement(*(_inpatient_headers(spark, data_dir, t) for t in ("inpatient_lines", "inpatient_lines_next")))


def reconcile_header_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims on which the lakehouse and the operations path disagree."""
    return differences.header_differences(_headers(spark, data_dir), first_seen_frame(spark, data_dir))


def claim_measures_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim measures per provider id type and per provider."""
    lines = all_lines(spark, data_dir)
    headers = roundtrip(spark, gold.claim_headers(lines), f"{new_run_dir(spark, 'fact')}/fact_claim")
    providers = roundtrip(spark, gold.dim_provider(lines), f"{new_run_dir(spark, 'providers')}/dim_provider")
    return gold.union_claim_types([
        measures_by_slice(headers, None, providers, name).selectExpr(f"'{name}' AS slice", "*") for name in ("PROVIDER_ID_TYPE", "PROVIDER_KEY")])
