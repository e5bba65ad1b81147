import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carelake.operators import operations as ops


def lines(spark, scratch, rows, columns):
    path = f"{scratch}/lines.parquet"
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).coalesce(1).write.parquet(path)
    return ops.first_kept_lines(spark.read.parquet(path), "inpatient")


COLUMNS = ["BENE_ID", "CLM_ID", "CLM_FROM_DT", "CLM_THRU_DT", "CLM_PMT_AMT", "CLM_LINE_NUM", "PRVDR_NUM", "AT_PHYSN_NPI",
           "CLM_TOT_CHRG_AMT", "HCPCS_CD"]


def test_first_seen_headers_take_first_non_null_in_file_order(spark, scratch):
    rows = [
        (None, "c1", "2019/02/03", "20190205", "NaN", "1", None, "A1", None, None),
        ("m2", "c1", "03-feb-2019", "2019-02-04", "1e2", "2", "F1", None, "300", "H2"),
        ("m1", "c1", "02-FEB-2019", "31-FEB-2019", "5", "3", "F3", None, "9", "H3"),
        ("m2", "c1", "03-feb-2019", "2019-02-04", "1e2", "2", "F1", None, "300", "H2"),
        ("m9", None, "2020-01-01", "2020-01-01", "7", "1", None, None, None, None),
    ]
    headers = {r.CLAIM_ID: r for r in ops.first_seen_headers(lines(spark, scratch, rows, COLUMNS), "inpatient").collect()}
    h = headers["c1"]
    assert h.CLAIM_KEY == "INPATIENT-c1" and h.BENE_ID == "m2" and h.LINE_COUNT == 3
    assert h.CLAIM_PAYMENT_AMOUNT == Decimal("100.00") and h.CLAIM_TOTAL_CHARGE_AMOUNT == Decimal("300.00")
    assert h.PRIMARY_PROVIDER_ID == "A1" and h.PRIMARY_PROCEDURE_CODE == "H2"
    assert h.CLAIM_FROM_DATE == dt.date(2019, 2, 2) and h.CLAIM_THRU_DATE == dt.date(2019, 2, 5)
    assert h.UNIQUE_PROVIDER_COUNT == 3 and h.SERVICE_DAYS == 4 and h.DATA_PROVENANCE == "DERIVED"
    assert headers[None].CLAIM_KEY is None


def test_rule_checks_and_duplicate_keys(spark, scratch):
    rows = [
        ("m1", "c1", "2019-02-03", "2019-02-01", "-5", "1", None, None, None, None),
        ("m1", "c1", "bad", "2019-02-05", "5", "1", None, None, None, None),
        (None, None, None, "2019-02-05", "5", "2", None, None, None, None),
    ]
    cleaned = lines(spark, scratch, rows, COLUMNS)
    keys = spark.createDataFrame([("m1", 2019)], "BENE_ID string, BENEFICIARY_YEAR int")
    checks = {r.check_name: r for r in ops.rule_checks(cleaned, "inpatient", keys).collect()}
    assert checks["MISSING_BENE_ID"].failed_rows == 1 and checks["MISSING_BENE_ID"].status == "FAIL"
    assert checks["INVALID_FROM_DATE"].failed_rows == 1 and checks["CLAIM_DATE_ORDER"].failed_rows == 1
    assert checks["NEGATIVE_PAYMENT_AMOUNT"].status == "WARNING"
    assert checks["DUPLICATE_CLAIM_LINE_KEY"].failed_rows == 2
    assert checks["UNMATCHED_BENEFICIARY_YEAR"].total_rows == 1 and checks["UNMATCHED_BENEFICIARY_YEAR"].failed_rows == 0
    assert str(checks["MISSING_BENE_ID"].failed_percentage) == "33.3333"
    dups = ops.duplicate_keys(cleaned, "inpatient", [F.lit("inpatient"), F.col("CLM_ID"), F.col("CLM_LINE_NUM")]).collect()
    assert sorted((r.key_value, r.key_count) for r in dups) == [("inpatient|c1|1", 2), ("inpatient|c1|1", 2)]


def test_enrolment_history_and_audit(spark):
    rows = [(" -1 ", "beneficiary_2019.csv"), ("-1", "beneficiary_2019.csv"), ("NULL", "beneficiary_2020.csv"),
            ("-1", "b_2020_x.csv"), ("-2", "beneficiary_2020.csv")]
    history = ops.beneficiary_history(spark.createDataFrame(rows, "BENE_ID string, _source_file string"))
    keys = sorted(tuple(r) for r in ops.enrolment_keys(history).collect())
    assert keys == [("-1", 2019), ("-1", 2020), ("-2", 2020)]
    audit = {r.beneficiary_year: r for r in ops.beneficiary_audit(history).collect()}
    assert audit[2019].rows == 1 and audit[2020].missing_bene_id == 1 and audit[2020].duplicate_key_rows == 0


def test_headers_of_a_delivery_shuffle_no_whole_lines(spark, scratch):
    columns = [*COLUMNS, "LINE_NOTE"]
    rows = [("m1", "c1", "2019-02-03", "2019-02-05", "5", "1", "F1", None, "30", "H1", None),
            (" m1", "c1", "2019-02-03", "2019-02-05 ", "5", "1", "F1", None, "30", "H1", "NA"),  # a copy once normalised
            ("m1", "c1", "2019-02-03", "2019-02-05", "5", "1", "F1", None, "30", "H1", "other"),
            ("m2", None, "2019-02-03", None, None, None, None, "A1", None, None, None)]
    kept = lines(spark, scratch, rows, columns)
    raw = spark.read.parquet(f"{scratch}/lines.parquet")
    headers = ops.delivered_headers(raw, "inpatient")
    found = sorted(headers.collect(), key=str)
    assert found == sorted(ops.first_seen_headers(kept, "inpatient").collect(), key=str)
    assert {r.CLAIM_ID: r.LINE_COUNT for r in found} == {"c1": 2, None: 1}
    shuffled = [line for line in headers._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffled and not any("LINE_NOTE" in line for line in shuffled)
