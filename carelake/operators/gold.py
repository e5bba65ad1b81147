"""Silver lines to Gold: gates, claim headers and the five Gold tables.

The gate and the roll-up share two aggregations instead of joins:

1. per line key ``(CLAIM_KEY, LINE_NUMBER)``: whether one distinct line holds it
   and is error-free, the range of every claim-level field and, for a key held
   by one line, that line's values;
2. per claim: the header-conflict screen (``min != max`` of each claim-level
   field over every line) and the header measures over gate-passing lines.

Both are partial + final hash aggregates, so a claim or line key with a huge
number of lines is combined map-side before the shuffle instead of landing
whole in one task, and the full line rows are shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import date_key

# Claim-level fields repeated on every line; lines of a claim must agree on them.
HEADER_FIELDS = ["BENE_ID", "CLAIM_FROM_DATE", "CLAIM_THRU_DATE", "CLAIM_PAYMENT_AMOUNT", "CLAIM_TOTAL_CHARGE_AMOUNT"]
LINE_AMOUNTS = ["LINE_SUBMITTED_CHARGE_AMOUNT", "LINE_ALLOWED_AMOUNT", "LINE_PAYMENT_AMOUNT"]
LINE_VALUES = ["PROVIDER_KEY", "PROVIDER_ID", "PROVIDER_ID_TYPE", "PROCEDURE_CODE", "DIAGNOSIS_CODE", *LINE_AMOUNTS]

GOLD_PROVENANCE = "DERIVED_FROM_SOURCE_SYNTHETIC_CMS"
UNKNOWN = "UNKNOWN"

FACT_COLUMNS = [
    "CLAIM_KEY", "CLAIM_TYPE", "CLAIM_ID", "BENE_ID", "CLAIM_FROM_DATE", "CLAIM_THRU_DATE",
    "CLAIM_PAYMENT_AMOUNT", "CLAIM_TOTAL_CHARGE_AMOUNT", "LINE_COUNT", "UNIQUE_PROVIDER_COUNT",
    "UNIQUE_PROCEDURE_COUNT", *LINE_AMOUNTS, "PRIMARY_PROVIDER_KEY", "PRIMARY_PROVIDER_ID",
    "PRIMARY_PROCEDURE_CODE", "PRIMARY_DIAGNOSIS_CODE", "CLAIM_YEAR", "CLAIM_MONTH", "SERVICE_DAYS",
    "DATE_KEY", "DATA_PROVENANCE",
]


def union_claim_types(frames: list[DataFrame]) -> DataFrame:
    """Union by name keeping duplicates; columns absent from a frame are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def line_key_groups(lines: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(CLAIM_KEY, LINE_NUMBER)``: whether one line holds it, field ranges and single-line values (``more``: of these columns, too).

    Exact copies of a line have its fingerprint and change nothing here, so
    they need not be removed before.
    """
    ranges = []
    for f in HEADER_FIELDS:
        ranges += [F.min(f).alias(f"min_{f}"), F.max(f).alias(f"max_{f}")]
    fingerprint = F.unhex("_row_hash")
    return lines.groupBy("CLAIM_KEY", "LINE_NUMBER").agg(
        F.any_value("CLAIM_TYPE").alias("CLAIM_TYPE"),
        F.any_value("CLAIM_ID").alias("CLAIM_ID"),
        (F.min(fingerprint) == F.max(fingerprint)).alias("one_line"),
        (F.max(F.size("_errors")) == 0).alias("valid"),
        *ranges,
        *[F.min(c).alias(c) for c in (*LINE_VALUES, *more)],
    )


def _passes() -> Column:
    return F.col("one_line") & F.col("valid")


def _differs(f: str) -> Column:
    return F.coalesce(F.col(f"lo_{f}") != F.col(f"hi_{f}"), F.lit(False))


def header_conflict() -> Column:
    """True when any claim-level field has a different low and high value."""
    return reduce(lambda a, b: a | b, [_differs(f) for f in HEADER_FIELDS])


def claim_groups(keys: DataFrame) -> DataFrame:
    """Per claim: the conflict screen over all lines and header measures over passing lines."""
    ok = _passes()
    first_line = F.struct("LINE_NUMBER", "PROVIDER_KEY", "PROVIDER_ID", "PROCEDURE_CODE", "DIAGNOSIS_CODE")
    screens = []
    for f in HEADER_FIELDS:
        screens += [F.min(f"min_{f}").alias(f"lo_{f}"), F.max(f"max_{f}").alias(f"hi_{f}")]
    grouped = keys.groupBy("CLAIM_KEY").agg(
        F.any_value("CLAIM_TYPE").alias("CLAIM_TYPE"),
        F.any_value("CLAIM_ID").alias("CLAIM_ID"),
        *screens,
        F.min(F.when(ok, F.col("min_BENE_ID"))).alias("BENE_ID"),
        F.min(F.when(ok, F.col("min_CLAIM_FROM_DATE"))).alias("CLAIM_FROM_DATE"),
        F.max(F.when(ok, F.col("max_CLAIM_THRU_DATE"))).alias("CLAIM_THRU_DATE"),
        F.max(F.when(ok, F.col("max_CLAIM_PAYMENT_AMOUNT"))).alias("CLAIM_PAYMENT_AMOUNT"),
        F.max(F.when(ok, F.col("max_CLAIM_TOTAL_CHARGE_AMOUNT"))).alias("CLAIM_TOTAL_CHARGE_AMOUNT"),
        F.count_if(ok).alias("LINE_COUNT"),
        F.size(F.collect_set(F.when(ok, F.col("PROVIDER_KEY")))).cast("long").alias("UNIQUE_PROVIDER_COUNT"),
        F.size(F.collect_set(F.when(ok, F.col("PROCEDURE_CODE")))).cast("long").alias("UNIQUE_PROCEDURE_COUNT"),
        *[F.sum(F.when(ok, F.col(c))).alias(c) for c in LINE_AMOUNTS],
        F.min(F.when(ok, first_line)).alias("first_line"),
    )
    return grouped.withColumn("header_conflict", header_conflict())


def headers_from_groups(claims: DataFrame, provenance: str = GOLD_PROVENANCE) -> DataFrame:
    """Gold fact rows: claims without a header conflict that keep at least one line."""
    kept = claims.filter(~F.col("header_conflict") & (F.col("LINE_COUNT") > 0))
    return kept.select(
        "CLAIM_KEY", "CLAIM_TYPE", "CLAIM_ID", "BENE_ID", "CLAIM_FROM_DATE", "CLAIM_THRU_DATE",
        "CLAIM_PAYMENT_AMOUNT", "CLAIM_TOTAL_CHARGE_AMOUNT", "LINE_COUNT", "UNIQUE_PROVIDER_COUNT",
        "UNIQUE_PROCEDURE_COUNT", *LINE_AMOUNTS,
        F.col("first_line.PROVIDER_KEY").alias("PRIMARY_PROVIDER_KEY"),
        F.col("first_line.PROVIDER_ID").alias("PRIMARY_PROVIDER_ID"),
        F.col("first_line.PROCEDURE_CODE").alias("PRIMARY_PROCEDURE_CODE"),
        F.col("first_line.DIAGNOSIS_CODE").alias("PRIMARY_DIAGNOSIS_CODE"),
        F.year("CLAIM_FROM_DATE").alias("CLAIM_YEAR"),
        F.date_format("CLAIM_FROM_DATE", "yyyy-MM").alias("CLAIM_MONTH"),
        (F.datediff("CLAIM_THRU_DATE", "CLAIM_FROM_DATE") + 1).alias("SERVICE_DAYS"),
        date_key(F.col("CLAIM_FROM_DATE")).alias("DATE_KEY"),
        F.lit(provenance).alias("DATA_PROVENANCE"),
    )


def claim_headers(lines: DataFrame) -> DataFrame:
    """Gold ``fact_claim``: one row per claim over gate-passing lines, payment once per claim."""
    return headers_from_groups(claim_groups(line_key_groups(lines)))


def conflict_screen(lines: DataFrame) -> DataFrame:
    """Per claim, whether any claim-level field has two distinct non-null values."""
    screens = []
    for f in HEADER_FIELDS:
        screens += [F.min(f).alias(f"lo_{f}"), F.max(f).alias(f"hi_{f}")]
    return (lines.groupBy("CLAIM_KEY").agg(F.any_value("CLAIM_TYPE").alias("CLAIM_TYPE"), *screens)
            .withColumn("header_conflict", header_conflict()))


def conflicting_headers(lines: DataFrame) -> DataFrame:
    """Claims whose lines disagree on a claim-level field, with distinct counts per field.

    A cheap min/max screen finds the offenders; exact distinct counts are only
    computed over the offenders' lines.
    """
    offenders = conflict_screen(lines).filter("header_conflict").select("CLAIM_KEY")
    their_lines = lines.join(offenders, "CLAIM_KEY", "left_semi")
    return their_lines.groupBy("CLAIM_KEY").agg(
        *[F.count_distinct(f).alias(f) for f in HEADER_FIELDS])


def conflicting_line_keys(lines: DataFrame) -> DataFrame:
    """Line keys held by more than one distinct line (null line numbers group together)."""
    return (lines.groupBy("CLAIM_KEY", "LINE_NUMBER").agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") > 1))


def invalid_rows(lines: DataFrame) -> DataFrame:
    """Silver lines with at least one rule failure, with their ordered codes."""
    return (lines.filter(F.size("_errors") > 0)
            .select("CLAIM_TYPE", "CLAIM_KEY", "LINE_NUMBER", "_row_hash", "_errors"))


def passing_line_keys(lines: DataFrame) -> DataFrame:
    """Line keys of gate-passing lines: one error-free line, claim without header conflict."""
    keys = line_key_groups(lines).filter(_passes()).select("CLAIM_KEY", "LINE_NUMBER")
    conflicted = conflict_screen(lines).filter("header_conflict").select("CLAIM_KEY")
    return keys.join(conflicted, "CLAIM_KEY", "left_anti")


def gate_passing_lines(lines: DataFrame) -> DataFrame:
    """Silver lines that pass every gate, all their columns kept."""
    return lines.join(passing_line_keys(lines), ["CLAIM_KEY", "LINE_NUMBER"], "left_semi")


def passing_line_values(lines: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Claim-level fields, provider, codes and amounts of gate-passing lines, and the columns ``more``."""
    fields = [F.col(f"min_{f}").alias(f) for f in HEADER_FIELDS]
    keys = line_key_groups(lines, more).filter(_passes()).select("CLAIM_KEY", "LINE_NUMBER", "CLAIM_TYPE", *fields, *LINE_VALUES, *more)
    return keys.join(conflict_screen(lines).filter("header_conflict").select("CLAIM_KEY"), "CLAIM_KEY", "left_anti")


def dim_date(headers: DataFrame) -> DataFrame:
    """Every day from the earliest claim start to the latest claim end."""
    bounds = headers.agg(F.min("CLAIM_FROM_DATE").alias("start"), F.max("CLAIM_THRU_DATE").alias("end"))
    days = bounds.filter(F.col("start").isNotNull() & (F.col("start") <= F.col("end"))).select(
        F.explode(F.sequence("start", "end")).alias("FULL_DATE"))
    return days.select(
        date_key(F.col("FULL_DATE")).alias("DATE_KEY"),
        "FULL_DATE",
        F.year("FULL_DATE").alias("CALENDAR_YEAR"),
        F.month("FULL_DATE").alias("CALENDAR_MONTH"),
        F.date_format("FULL_DATE", "yyyy-MM").alias("YEAR_MONTH"),
    )


def dim_provider(lines: DataFrame) -> DataFrame:
    """Distinct typed providers over all gate-passing lines, UNKNOWN included."""
    keys = line_key_groups(lines).filter(_passes())
    per_claim = keys.select("CLAIM_KEY", "PROVIDER_KEY", "PROVIDER_ID", "PROVIDER_ID_TYPE").distinct()
    conflicted = conflict_screen(lines).filter("header_conflict").select("CLAIM_KEY")
    return (per_claim.join(conflicted, "CLAIM_KEY", "left_anti")
            .select("PROVIDER_KEY", "PROVIDER_ID", "PROVIDER_ID_TYPE").distinct())


def monthly_claims(headers: DataFrame) -> DataFrame:
    """Claims, lines, payment and charge by service-start month and claim type."""
    return headers.groupBy("CLAIM_MONTH", "CLAIM_TYPE").agg(
        F.count(F.lit(1)).alias("CLAIM_COUNT"),
        F.sum("LINE_COUNT").alias("LINE_COUNT"),
        F.sum("CLAIM_PAYMENT_AMOUNT").cast("decimal(38,2)").alias("CLAIM_PAYMENT_AMOUNT"),
        F.sum("CLAIM_TOTAL_CHARGE_AMOUNT").cast("decimal(38,2)").alias("CLAIM_TOTAL_CHARGE_AMOUNT"),
    )


def provider_claims(headers: DataFrame) -> DataFrame:
    """Claims and payment by primary provider and claim type; each claim counted once."""
    return headers.groupBy("PRIMARY_PROVIDER_KEY", "CLAIM_TYPE").agg(
        F.count(F.lit(1)).alias("CLAIM_COUNT"),
        F.sum("CLAIM_PAYMENT_AMOUNT").cast("decimal(38,2)").alias("CLAIM_PAYMENT_AMOUNT"),
    )


def claim_type_totals(headers: DataFrame) -> DataFrame:
    """Claims, lines and payment per claim type, in type order."""
    return (headers.groupBy("CLAIM_TYPE").agg(
        F.count(F.lit(1)).alias("CLAIM_COUNT"),
        F.sum("LINE_COUNT").alias("LINE_COUNT"),
        F.sum("CLAIM_PAYMENT_AMOUNT").cast("decimal(38,2)").alias("CLAIM_PAYMENT_AMOUNT"),
    ).orderBy("CLAIM_TYPE"))


def summaries(headers: DataFrame) -> dict[str, DataFrame]:
    """The Gold tables that follow from the claim headers alone."""
    return {"dim_date": dim_date(headers), "monthly_claims": monthly_claims(headers), "provider_claims": provider_claims(headers)}


def build_gold(lines: DataFrame) -> dict[str, DataFrame]:
    """The five Gold tables from Silver lines of every claim type."""
    headers = claim_headers(lines)
    return {"fact_claim": headers, "dim_provider": dim_provider(lines), **summaries(headers)}


GOLD_TABLES = ("fact_claim", "dim_date", "dim_provider", "monthly_claims", "provider_claims")
