"""Jobs of the operations path: profiling, cleaning audit, rule report, first-seen headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import operations as ops
from carelake.operators import profiling as prof
from carelake.operators.gold import union_claim_types
from carelake.session import new_run_dir
from carelake.sources.lake import roundtrip, write_parquet
from carelake.sources.raw import CLAIM_TYPES, RAW_TABLES, read_table

ENROLMENT_TABLE = "beneficiary_years"
ENROLMENT_DATASET = "beneficiary"


class EmptyInputError(ValueError):
    """A job was given no rows."""


class RuleFailure(RuntimeError):
    """A dataset rule with Critical severity failed."""


def raw_tables(spark: SparkSession, data_dir: str, with_enrolment: bool = True) -> dict[str, DataFrame]:
    """Raw tables by dataset name: the three claim types and, optionally, enrolment."""
    tables = {t: read_table(spark, data_dir, RAW_TABLES[t]) for t in CLAIM_TYPES}
    if with_enrolment:
        tables[ENROLMENT_DATASET] = read_table(spark, data_dir, ENROLMENT_TABLE)
    return tables


def cleaned_lines(spark: SparkSession, data_dir: str, claim_type: str) -> DataFrame:
    """Operations-path lines: normalised, exact repeats removed keeping the first."""
    return ops.first_kept_lines(read_table(spark, data_dir, RAW_TABLES[claim_type]), claim_type)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.beneficiary_history(read_table(spark, data_dir, ENROLMENT_TABLE))


def checked_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked history, failing on empty input or a file name without a year."""
    stacked = history(spark, data_dir)
    verdict = stacked.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col("BENEFICIARY_YEAR").isNull()).alias("no_year")).first()
    if verdict["rows"] == 0:
        raise EmptyInputError("no enrolment rows")
    if verdict["no_year"]:
        raise ValueError(f"{verdict['no_year']} enrolment rows come from a file name without a year")
    return stacked


def beneficiary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stacked enrolment history; return its distinct member-year keys."""
    written = roundtrip(spark, checked_history(spark, data_dir), f"{new_run_dir(spark, 'history')}/history")
    return ops.enrolment_keys(written)


def beneficiary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment year: rows, missing member ids, rows in repeated member-year keys."""
    return ops.beneficiary_audit(history(spark, data_dir))


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of a repeated claim-line or member-year key."""
    parts = []
    for t in CLAIM_TYPES:
        lines = ops.normalize_all(read_table(spark, data_dir, RAW_TABLES[t])).dropDuplicates()
        line_col = ops.line_column_of(lines)
        key = [F.lit(t), F.col("CLM_ID")] + ([F.col(line_col)] if line_col else [])
        parts.append(ops.duplicate_keys(lines, t, key))
    enrolment = history(spark, data_dir).dropDuplicates()
    parts.append(ops.duplicate_keys(enrolment, ENROLMENT_DATASET, [F.col("BENE_ID"), F.col("BENEFICIARY_YEAR")]))
    return union_claim_types(parts)


def _rule_lines(spark: SparkSession, data_dir: str, claim_type: str) -> DataFrame:
    return ops.normalize_all(read_table(spark, data_dir, RAW_TABLES[claim_type])).dropDuplicates()


def unmatched_member_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim type: lines checked against enrolment years and those unmatched."""
    keys = ops.enrolment_keys(history(spark, data_dir))
    return union_claim_types([ops.unmatched_member_year(_rule_lines(spark, data_dir, t), t, keys)
                              for t in CLAIM_TYPES])


def rule_report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ops.enrolment_keys(history(spark, data_dir))
    parts = [ops.rule_checks(_rule_lines(spark, data_dir, t), t, keys) for t in CLAIM_TYPES]
    return union_claim_types(parts).orderBy("dataset", "check_order").drop("check_order")


def enforce_rule_report(report: DataFrame) -> DataFrame:
    """Raise when any rule has status FAIL; otherwise return the report."""
    failed = [f"{r['dataset']}:{r['check_name']}" for r in report.filter(F.col("status") == "FAIL").collect()]
    if failed:
        raise RuleFailure("critical dataset rules failed: " + ", ".join(failed))
    return report


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine-rule report of each claim type and return it.

    The report is the job's output; ``enforce_rule_report`` is the gate that
    stops a chain on a FAIL status.
    """
    return roundtrip(spark, rule_report_frame(spark, data_dir), f"{new_run_dir(spark, 'rules')}/rule_report")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned lines with provenance and row numbers per type; return the audit."""
    root = new_run_dir(spark, "cleaned")
    for t in CLAIM_TYPES:
        write_parquet(cleaned_lines(spark, data_dir, t), f"{root}/{t}")
    return union_claim_types([ops.cleaning_audit(read_table(spark, data_dir, RAW_TABLES[t]), t) for t in CLAIM_TYPES])


def coerce_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently typed ids, dates and payment of every cleaned line."""
    return union_claim_types([ops.coerce_lenient(cleaned_lines(spark, data_dir, t), t) for t in CLAIM_TYPES])


def first_seen_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen claim headers of the three raw deliveries."""
    return union_claim_types([ops.delivered_headers(read_table(spark, data_dir, RAW_TABLES[t]), t) for t in CLAIM_TYPES])


def claim_headers_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one header table for all types (first-seen claim fields) and return it."""
    return roundtrip(spark, first_seen_frame(spark, data_dir), f"{new_run_dir(spark, 'headers')}/claim_headers")


class HeaderAuditError(RuntimeError):
    """Headers do not reconcile with their lines."""


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile first-seen headers with their cleaned lines; fail on a mismatch."""
    lines = {t: cleaned_lines(spark, data_dir, t) for t in CLAIM_TYPES}
    counts = union_claim_types([lines[t].agg(F.count(F.lit(1)).alias("source_lines"))
                                .select(F.lit(t).alias("claim_type"), "source_lines") for t in CLAIM_TYPES])
    headers = union_claim_types([ops.first_seen_headers(lines[t], t) for t in CLAIM_TYPES])
    audit = roundtrip(spark, ops.header_audit(counts, headers), f"{new_run_dir(spark, 'audit')}/header_audit")
    bad = [r["claim_type"] for r in audit.filter(~F.col("passed")).collect()]
    if bad:
        raise HeaderAuditError("headers do not reconcile for " + ", ".join(bad))
    return audit


# ---------------------------------------------------------------- profiling

def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table profile of each raw table."""
    return union_claim_types([prof.profile_dataset(df, name) for name, df in raw_tables(spark, data_dir).items()])


def profile_columns_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_claim_types([prof.profile_columns(df, name) for name, df in raw_tables(spark, data_dir).items()])


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of each raw table, samples in file order."""
    return profile_columns_frame(spark, data_dir)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile with distinct estimates, one pass per table."""
    return union_claim_types([prof.profile_columns_approx(df, name) for name, df in raw_tables(spark, data_dir).items()])


def column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dataset, column_name`` of every raw table, from the tables' schemas."""
    rows = [(name, c) for name, df in raw_tables(spark, data_dir).items() for c in df.columns]
    return spark.createDataFrame(rows, "dataset string, column_name string")


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business role of every raw column."""
    return prof.classify_columns(column_names(spark, data_dir))


def cleaning_plan_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = profile_columns_frame(spark, data_dir).withColumn("column_name", F.upper("column_name"))
    return prof.cleaning_plan(profile, classify_columns(spark, data_dir))


def cleaning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended cleaning action for every raw column."""
    return cleaning_plan_frame(spark, data_dir)


def cleaning_plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns per table and recommended action."""
    return prof.cleaning_plan_summary(cleaning_plan_frame(spark, data_dir))


# ---------------------------------------------------------------- independent DuckDB SQL stating the same results, for tests

def _profile_dataset_part(dataset: str, table: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset,
           (SELECT count(*) FROM {table}) AS total_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           (SELECT count(*) FROM information_schema.columns WHERE table_name = '{table}') AS column_count,
           EXISTS (SELECT 1 FROM information_schema.columns
                   WHERE table_name = '{table}' AND column_name = 'BENE_ID') AS bene_id_present,
           EXISTS (SELECT 1 FROM information_schema.columns
                   WHERE table_name = '{table}' AND column_name = 'CLM_ID') AS clm_id_present"""


PROFILE_DATASET_SQL = "WITH t AS (" + " UNION ALL ".join(
    _profile_dataset_part(d, t) for d, t in [("carrier", "carrier_lines"), ("inpatient", "inpatient_lines"),
                                             ("outpatient", "outpatient_lines"),
                                             (ENROLMENT_DATASET, ENROLMENT_TABLE)]) + """)
SELECT dataset, total_rows, CAST(column_count AS INTEGER) AS column_count,
       total_rows - distinct_rows AS duplicate_rows,
       CAST(CAST(((total_rows - distinct_rows) * 20000 + total_rows) // (2 * total_rows) AS DECIMAL(18, 0)) / 100
            AS DECIMAL(5, 2)) AS duplicate_percentage,
       bene_id_present, clm_id_present
FROM t"""

ENROLMENT_KEYS_SQL = """
SELECT DISTINCT member AS BENE_ID, enrolment_year AS BENEFICIARY_YEAR
FROM (
    SELECT CASE WHEN length(trim(BENE_ID)) <= 4 AND upper(trim(BENE_ID)) IN ('', 'NULL', 'NA', 'N/A', 'NONE')
                THEN NULL ELSE trim(BENE_ID) END AS member,
           CAST(NULLIF(regexp_extract(_source_file, '([0-9]{4})', 1), '') AS INTEGER) AS enrolment_year
    FROM beneficiary_years
)
WHERE member IS NOT NULL AND enrolment_year IS NOT NULL"""

ENROLMENT_AUDIT_SQL = """
WITH rows_once AS (
    SELECT DISTINCT CASE WHEN upper(trim(COLUMNS(* EXCLUDE (_source_file)), ' ')) IN ('', 'NULL', 'NA', 'N/A', 'NONE')
                         THEN NULL ELSE trim(COLUMNS(* EXCLUDE (_source_file)), ' ') END,
           _source_file
    FROM beneficiary_years
), dated AS (
    SELECT *, CAST(NULLIF(regexp_extract(_source_file, '([0-9]{4})', 1), '') AS INTEGER) AS enrolment_year
    FROM rows_once
), repeated AS (
    SELECT enrolment_year, sum(n) AS duplicate_key_rows FROM (
        SELECT enrolment_year, count(*) AS n FROM dated WHERE BENE_ID IS NOT NULL
        GROUP BY BENE_ID, enrolment_year HAVING count(*) > 1) GROUP BY enrolment_year
)
SELECT d.enrolment_year AS beneficiary_year, count(*) AS rows,
       count(*) FILTER (WHERE d.BENE_ID IS NULL) AS missing_bene_id,
       CAST(coalesce(any_value(r.duplicate_key_rows), 0) AS BIGINT) AS duplicate_key_rows
FROM dated d LEFT JOIN repeated r USING (enrolment_year)
GROUP BY d.enrolment_year
"""


def _lenient_date_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime(substr({x}, 1, 3) || upper(substr({x}, 4, 1)) || lower(substr({x}, 5, 2)) "
            f"|| substr({x}, 7), '%d-%b-%Y') AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({x} AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y/%m/%d') AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END")


def _unmatched_part(claim_type: str, table: str) -> str:
    return f"""
    SELECT '{claim_type}' AS claim_type, count(*) AS checked_lines,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.BENE_ID = l.member
                                              AND k.BENEFICIARY_YEAR = l.service_year)) AS unmatched_lines
    FROM (SELECT BENE_ID AS member, year({_lenient_date_sql('CLM_FROM_DT')}) AS service_year
          FROM (SELECT DISTINCT CASE WHEN upper(trim(COLUMNS(*), ' ')) IN ('', 'NULL', 'NA', 'N/A', 'NONE')
                                     THEN NULL ELSE trim(COLUMNS(*), ' ') END FROM {table})) l
    WHERE member IS NOT NULL AND service_year IS NOT NULL"""


UNMATCHED_MEMBER_YEAR_SQL = "WITH keys AS (" + ENROLMENT_KEYS_SQL + ")" + " UNION ALL ".join(
    _unmatched_part(t, RAW_TABLES[t]) for t in CLAIM_TYPES)
