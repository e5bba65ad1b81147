"""Queries compared with independent DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from carelake.plans import operations_jobs

TABLES = ("carrier_lines", "inpatient_lines", "outpatient_lines", "beneficiary_years")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_dataset_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = rows_of(operations_jobs.profile_dataset(spark, path))
    expected = sorted(tuple(r) for r in duck(path).execute(operations_jobs.PROFILE_DATASET_SQL).fetchall())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_enrolment_keys_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = rows_of(operations_jobs.beneficiary_history(spark, path))
    expected = sorted(tuple(r) for r in duck(path).execute(operations_jobs.ENROLMENT_KEYS_SQL).fetchall())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_claim_type_totals_match_sql(spark, data_root, folder):
    from carelake.plans import lakehouse
    path = os.path.join(data_root, folder)
    got = [tuple(r) for r in lakehouse.claim_type_totals(spark, path).collect()]
    expected = [tuple(r) for r in duck(path).execute(lakehouse.CLAIM_TYPE_TOTALS_SQL).fetchall()]
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_average_payment_matches_sql(spark, data_root, folder):
    from carelake.plans import lakehouse
    path = os.path.join(data_root, folder)
    got = [tuple(r) for r in lakehouse.monthly_average_payment(spark, path).collect()]
    expected = [tuple(r) for r in duck(path).execute(lakehouse.MONTHLY_AVERAGE_PAYMENT_SQL).fetchall()]
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_summary_matches_sql(spark, data_root, folder):
    from carelake.plans import lakehouse
    path = os.path.join(data_root, folder)
    got = sorted(tuple(r) for r in lakehouse.quality_summary(spark, path).collect())
    expected = sorted(tuple(r) for r in duck(path).execute(lakehouse.QUALITY_SUMMARY_SQL).fetchall())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_claim_headers_match_sql(spark, data_root, folder):
    from carelake.operators.gold import claim_headers
    from carelake.plans import lakehouse
    path = os.path.join(data_root, folder)
    got = sorted(tuple(r) for r in claim_headers(lakehouse.all_silver(spark, path)).collect())
    expected = sorted(tuple(r) for r in duck(path).execute(lakehouse.CLAIM_HEADERS_SQL).fetchall())
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("name", ["dim_provider", "dim_date"])
def test_gold_dimensions_match_sql(spark, data_root, name):
    from carelake.operators import gold
    from carelake.plans import lakehouse
    path = os.path.join(data_root, "odd")
    lines = lakehouse.all_silver(spark, path)
    frame = gold.dim_provider(lines) if name == "dim_provider" else gold.dim_date(gold.claim_headers(lines))
    sql = lakehouse.DIM_PROVIDER_SQL if name == "dim_provider" else lakehouse.DIM_DATE_SQL
    got = sorted(tuple(r) for r in frame.collect())
    expected = sorted(tuple(r) for r in duck(path).execute(sql).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", ["monthly_claims", "provider_claims", "top_paid_providers"])
def test_gold_summaries_match_sql(spark, data_root, name):
    from carelake.operators import gold
    from carelake.plans import lakehouse
    path = os.path.join(data_root, "odd")
    lines = lakehouse.all_silver(spark, path)
    headers = gold.claim_headers(lines)
    frames = {"monthly_claims": lambda: gold.monthly_claims(headers),
              "provider_claims": lambda: gold.provider_claims(headers),
              "top_paid_providers": lambda: lakehouse.paid_provider_ranking(gold.provider_claims(headers),
                                                                           gold.dim_provider(lines))}
    sql = {"monthly_claims": lakehouse.MONTHLY_CLAIMS_SQL, "provider_claims": lakehouse.PROVIDER_CLAIMS_SQL,
           "top_paid_providers": lakehouse.TOP_PAID_PROVIDERS_SQL}[name]
    got = [tuple(r) for r in frames[name]().collect()]
    expected = [tuple(r) for r in duck(path).execute(sql).fetchall()]
    if name != "top_paid_providers":
        got, expected = sorted(got, key=str), sorted(expected, key=str)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_enrolment_audit_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = rows_of(operations_jobs.beneficiary_audit(spark, path))
    expected = sorted(tuple(r) for r in duck(path).execute(operations_jobs.ENROLMENT_AUDIT_SQL).fetchall())
    assert got == expected


def test_conflicting_line_keys_match_sql(spark, data_root):
    from carelake.plans import lakehouse
    path = os.path.join(data_root, "odd")
    got = sorted((tuple(r) for r in lakehouse.conflicting_line_keys(spark, path).collect()), key=str)
    expected = sorted((tuple(r) for r in duck(path).execute(lakehouse.CONFLICTING_LINE_KEYS_SQL).fetchall()), key=str)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_invalid_row_codes_match_sql(spark, data_root, folder):
    from carelake.plans import lakehouse
    path = os.path.join(data_root, folder)
    got = sorted((tuple(r) for r in lakehouse.invalid_rows(spark, path).drop("_row_hash").collect()), key=str)
    expected = sorted((tuple(r) for r in duck(path).execute(lakehouse.INVALID_ROW_CODES_SQL).fetchall()), key=str)
    assert got == expected


def test_conflicting_headers_match_sql(spark, data_root):
    from carelake.plans import lakehouse
    path = os.path.join(data_root, "odd")
    got = sorted(tuple(r) for r in lakehouse.conflicting_headers(spark, path).collect())
    expected = sorted(tuple(r) for r in duck(path).execute(lakehouse.CONFLICTING_HEADERS_SQL).fetchall())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unmatched_member_year_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = rows_of(operations_jobs.unmatched_member_year(spark, path))
    expected = sorted(tuple(r) for r in duck(path).execute(operations_jobs.UNMATCHED_MEMBER_YEAR_SQL).fetchall())
    assert got == expected
