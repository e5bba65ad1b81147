"""Physical plans stay JVM-side and keep scans narrow."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.operators import star
from carelake.operators.operations import first_seen_headers
from carelake.plans import adjudication_jobs, lakehouse
from carelake.sources.raw import read_table
from tests.helpers import CARRIER_COLUMNS, carrier_line, frame


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_plans(spark, tiny):
    for df in (lakehouse.monthly_average_payment(spark, tiny), lakehouse.quality_summary(spark, tiny),
               adjudication_jobs.assign_plan(spark, tiny)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_raw_scan_is_pruned_for_narrow_queries(spark, tiny):
    from carelake.operators.operations import enrolment_keys
    from carelake.plans.operations_jobs import history
    text = plan_text(enrolment_keys(history(spark, tiny)))
    assert "ZIP_CD" not in text and "BENE_BIRTH_DT" not in text


def test_wide_tables_run_as_machine_code(spark, tiny):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    read_table(spark, tiny, "inpatient_lines")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_headers_count_codes_without_multiplying_lines(spark):
    rows = [carrier_line(LINE_NUM=str(i), ORG_NPI_NUM=provider, HCPCS_CD=code)
            for i, (provider, code) in enumerate([("0900000417", "A1"), ("0900000417", "A2"), ("0900000418", "A3"), (None, "A3")])]
    lines = frame(spark, rows, CARRIER_COLUMNS).withColumn("_position", F.monotonically_increasing_id())
    headers = first_seen_headers(lines, "carrier")
    assert "Expand" not in plan_text(headers)
    row = headers.select("LINE_COUNT", "UNIQUE_PROVIDER_COUNT", "UNIQUE_PROCEDURE_COUNT").first()
    assert tuple(row) == (4, 2, 3)


def test_what_needs_no_lookup_passes_the_fact_joins_as_one_column(spark):
    def table(columns: str):
        return spark.createDataFrame([], columns)
    staging = table(", ".join(f"{c} {star.STAGING_TYPES.get(c, 'string')}" for c in star.OPERATIONS_COLUMNS))
    dims = {"Policy": table("PolicyKey long, PolicyID string"), "ClaimStatus": table("ClaimStatusKey int, ClaimStatus string"),
            "Date": table("DateKey int, FullDate date"),
            **{name: table(f"{key} {kind}, {natural} string") for name, (_, key, natural, kind) in star.INSERT_DIMENSIONS.items()}}
    plan = star.fact_claim(staging, dims)._jdf.queryExecution().analyzed().toString()
    assert "struct(CLAIM_KEY" in plan
