"""The operations path: file-order cleaning, first-seen headers, rule checks, enrolment.

This path keeps file order. A row's position comes from the Parquet row index
(``_metadata.row_index``), ranked by file name for multi-file tables, so
"first" always means the earliest delivered row, independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import coalesce_present, lenient_date, lenient_money, normalized_sql, percent, quoted
from carelake.operators.cleaning import row_fingerprint
from carelake.sources.raw import CLAIM_TYPES, source_columns

OPERATIONS_PROVENANCE = "DERIVED"
SOURCE_PROVENANCE = "SOURCE_SYNTHETIC_CMS"

# First-seen candidate lists of the operations path (first non-null per line).
FIRST_SEEN_FIELDS = {
    "CLAIM_TOTAL_CHARGE_AMOUNT": ["CLM_TOT_CHRG_AMT", "CLM_SBMTD_CHRG_AMT"],
    "PRIMARY_PROVIDER_ID": ["PRVDR_NUM", "ORG_NPI_NUM", "RNDRNG_PHYSN_NPI", "AT_PHYSN_NPI", "OP_PHYSN_NPI"],
    "PRIMARY_PROCEDURE_CODE": ["HCPCS_CD", "ICD_PRCDR_CD1", "PRCDR_CD"],
    "PRIMARY_DIAGNOSIS_CODE": ["PRNCPAL_DGNS_CD", "ICD_DGNS_CD1", "LINE_ICD_DGNS_CD"],
}
FIRST_SEEN_LINE_AMOUNTS = {
    "LINE_SUBMITTED_CHARGE_AMOUNT": ["LINE_SBMTD_CHRG_AMT", "REV_CNTR_TOT_CHRG_AMT"],
    "LINE_ALLOWED_AMOUNT": ["LINE_ALOWD_CHRG_AMT"],
    "LINE_PAYMENT_AMOUNT": ["LINE_NCH_PMT_AMT", "REV_CNTR_PMT_AMT"],
}
HEADER_REQUIRED = ("BENE_ID", "CLM_ID", "CLM_FROM_DT", "CLM_THRU_DT")
LINE_COLUMNS = ("LINE_NUM", "CLM_LINE_NUM")

POSITION = "_position"


class MissingColumnsError(ValueError):
    """A table lacks columns an operator needs."""


def with_position(df: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Add ``_position``: the row's place in delivery order (0-based).

    Single-file tables use the row index directly. For several files the file
    name ranks first: ``rank * 2^40 + row index``, with ranks from the sorted
    file list the driver already holds.
    """
    files = files if files is not None else sorted(df.inputFiles())
    index = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.withColumn(POSITION, index.cast("long"))
    names = [f.rstrip("/").split("/")[-1] for f in files]
    rank = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    return df.withColumn(POSITION, rank[F.col("_metadata.file_name")].cast("long") * F.lit(1 << 40) + index)


def normalize_all(df: DataFrame) -> DataFrame:
    """Trim and null-token handling on source columns, lineage columns untouched."""
    return df.selectExpr(*[normalized_sql(c) if not c.startswith("_") else quoted(c) for c in df.columns])


def first_kept_lines(raw: DataFrame, dataset: str) -> DataFrame:
    """Normalised lines with exact repeats removed, keeping the first in file order.

    Adds provenance, the dataset name and the delivered line number
    (``SOURCE_ROW_NUMBER``: the data row's line in the delimited file, header
    being line 1).
    """
    positioned = normalize_all(with_position(raw))
    cols = source_columns(positioned)
    kept = positioned.groupBy(*cols).agg(F.min(POSITION).alias(POSITION))
    return kept.select(
        *cols, POSITION,
        F.lit(SOURCE_PROVENANCE).alias("DATA_PROVENANCE"),
        F.lit(dataset).alias("SOURCE_DATASET"),
        (F.col(POSITION) + 2).alias("SOURCE_ROW_NUMBER"),
    )


def require_columns(df: DataFrame, names, what: str) -> None:
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what}: missing columns {', '.join(missing)}")


def coerce_lenient(lines: DataFrame, claim_type: str) -> DataFrame:
    """Lenient typing of claim text: mixed-format dates, any numeric text; failures null."""
    cols = lines.columns
    return lines.select(
        F.lit(claim_type.upper()).alias("CLAIM_TYPE"),
        coalesce_present(cols, ["CLM_ID"]).alias("CLM_ID"),
        lenient_date(coalesce_present(cols, ["CLM_FROM_DT"])).alias("FROM_DATE"),
        lenient_date(coalesce_present(cols, ["CLM_THRU_DT"])).alias("THRU_DATE"),
        lenient_money(coalesce_present(cols, ["CLM_PMT_AMT"])).alias("PAYMENT"),
    )


def _first_in_order(value: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), F.col(POSITION)))


def _header_fields(lines: DataFrame, claim_type: str, *more: Column) -> DataFrame:
    """What a header takes from each line, and the columns ``more``."""
    require_columns(lines, HEADER_REQUIRED, f"{claim_type} headers")
    cols = lines.columns
    return lines.select(
        F.col("CLM_ID"), F.col(POSITION), F.col("BENE_ID"),
        lenient_date(F.col("CLM_FROM_DT")).alias("from_date"),
        lenient_date(F.col("CLM_THRU_DT")).alias("thru_date"),
        lenient_money(coalesce_present(cols, ["CLM_PMT_AMT"])).alias("payment"),
        lenient_money(coalesce_present(cols, FIRST_SEEN_FIELDS["CLAIM_TOTAL_CHARGE_AMOUNT"])).alias("charge"),
        coalesce_present(cols, FIRST_SEEN_FIELDS["PRIMARY_PROVIDER_ID"]).alias("provider"),
        coalesce_present(cols, FIRST_SEEN_FIELDS["PRIMARY_PROCEDURE_CODE"]).alias("procedure"),
        coalesce_present(cols, FIRST_SEEN_FIELDS["PRIMARY_DIAGNOSIS_CODE"]).alias("diagnosis"),
        *[lenient_money(coalesce_present(cols, c)).alias(t) for t, c in FIRST_SEEN_LINE_AMOUNTS.items()],
        *more,
    )


def delivered_headers(raw: DataFrame, claim_type: str) -> DataFrame:
    """``first_seen_headers`` of a delivery's ``first_kept_lines``, without shuffling whole lines.

    Exact copies are told from other lines by the fingerprint of all their columns.
    """
    lines = normalize_all(with_position(raw))
    fields = _header_fields(lines, claim_type, F.unhex(row_fingerprint(source_columns(lines))).alias("_fingerprint"))
    once = fields.groupBy(*[c for c in fields.columns if c != POSITION]).agg(F.min(POSITION).alias(POSITION))
    return _roll_up(once, claim_type)


def first_seen_headers(lines: DataFrame, claim_type: str) -> DataFrame:
    """One header per claim, claim fields taken from the first line that has them.

    Lines without a claim id form one header with a null id and key.
    """
    return _roll_up(_header_fields(lines, claim_type), claim_type)


def _roll_up(fields: DataFrame, claim_type: str) -> DataFrame:
    """Headers of the given lines.

    Providers and procedures are counted from sets: distinct counts would shuffle three rows for every line. A set
    holds each code once, so even that of the lines without a claim id is no larger than the list of all providers.
    """
    ctype = claim_type.upper()
    grouped = fields.groupBy("CLM_ID").agg(
        _first_in_order(F.col("BENE_ID")).alias("BENE_ID"),
        F.min("from_date").alias("CLAIM_FROM_DATE"),
        F.max("thru_date").alias("CLAIM_THRU_DATE"),
        _first_in_order(F.col("payment")).alias("CLAIM_PAYMENT_AMOUNT"),
        _first_in_order(F.col("charge")).alias("CLAIM_TOTAL_CHARGE_AMOUNT"),
        _first_in_order(F.col("provider")).alias("PRIMARY_PROVIDER_ID"),
        _first_in_order(F.col("procedure")).alias("PRIMARY_PROCEDURE_CODE"),
        _first_in_order(F.col("diagnosis")).alias("PRIMARY_DIAGNOSIS_CODE"),
        F.count(F.lit(1)).alias("LINE_COUNT"),
        F.size(F.collect_set("provider")).cast("long").alias("UNIQUE_PROVIDER_COUNT"),
        F.size(F.collect_set("procedure")).cast("long").alias("UNIQUE_PROCEDURE_COUNT"),
        *[F.sum(t).alias(t) for t in FIRST_SEEN_LINE_AMOUNTS],
    )
    return grouped.select(
        F.when(F.col("CLM_ID").isNotNull(), F.concat(F.lit(ctype + "-"), F.col("CLM_ID"))).alias("CLAIM_KEY"),
        F.lit(ctype).alias("CLAIM_TYPE"),
        F.col("CLM_ID").alias("CLAIM_ID"),
        "BENE_ID", "CLAIM_FROM_DATE", "CLAIM_THRU_DATE", "CLAIM_PAYMENT_AMOUNT", "CLAIM_TOTAL_CHARGE_AMOUNT",
        "PRIMARY_PROVIDER_ID", "PRIMARY_PROCEDURE_CODE", "PRIMARY_DIAGNOSIS_CODE", "LINE_COUNT",
        "UNIQUE_PROVIDER_COUNT", "UNIQUE_PROCEDURE_COUNT", *FIRST_SEEN_LINE_AMOUNTS,
        F.year("CLAIM_FROM_DATE").alias("CLAIM_YEAR"),
        (F.datediff("CLAIM_THRU_DATE", "CLAIM_FROM_DATE") + 1).alias("SERVICE_DAYS"),
        F.lit(OPERATIONS_PROVENANCE).alias("DATA_PROVENANCE"),
    )


def header_audit(line_counts: DataFrame, headers: DataFrame) -> DataFrame:
    """Per claim type, headers reconciled with the cleaned lines they came from.

    ``line_counts`` has ``claim_type, source_lines``.
    """
    per_type = headers.groupBy(F.lower("CLAIM_TYPE").alias("claim_type")).agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.count_distinct("CLAIM_KEY").alias("unique_claim_keys"),
        F.count_if(F.col("CLAIM_KEY").isNull()).alias("null_keys"),
        F.sum("LINE_COUNT").alias("summed_line_count"),
        F.min("CLAIM_FROM_DATE").alias("min_from_date"),
        F.max("CLAIM_THRU_DATE").alias("max_thru_date"),
        F.sum("CLAIM_PAYMENT_AMOUNT").cast("decimal(38,2)").alias("total_payment"),
    )
    joined = line_counts.join(per_type, "claim_type", "left")
    zero = F.lit(0).cast("long")
    keys_incl_null = F.coalesce("unique_claim_keys", zero) + F.when(F.col("null_keys") > 0, 1).otherwise(0)
    return joined.select(
        "claim_type",
        F.col("source_lines").cast("long").alias("source_lines"),
        F.coalesce("header_rows", zero).alias("header_rows"),
        F.coalesce("unique_claim_keys", zero).alias("unique_claim_keys"),
        F.coalesce("summed_line_count", zero).alias("summed_line_count"),
        "min_from_date", "max_thru_date", "total_payment",
        ((F.coalesce("summed_line_count", zero) == F.col("source_lines"))
         & (F.coalesce("header_rows", zero) == keys_incl_null)).alias("passed"),
    )


# ---------------------------------------------------------------- enrolment

def beneficiary_history(enrolment: DataFrame) -> DataFrame:
    """Stacked enrolment rows, normalised, with ``BENEFICIARY_YEAR`` from the file name."""
    year = F.regexp_extract(F.col("_source_file"), r"([0-9]{4})", 1)
    return normalize_all(enrolment).withColumn(
        "BENEFICIARY_YEAR", F.when(year != "", year.cast("int")))


def enrolment_keys(history: DataFrame) -> DataFrame:
    """Distinct non-null (member, year) keys."""
    return history.select("BENE_ID", "BENEFICIARY_YEAR").dropna().distinct()


def beneficiary_audit(history: DataFrame) -> DataFrame:
    """Per enrolment year: rows, rows without member id, rows in repeated member-year keys."""
    rows = history.dropDuplicates()
    key_counts = (rows.filter(F.col("BENE_ID").isNotNull()).groupBy("BENE_ID", "BENEFICIARY_YEAR")
                  .agg(F.count(F.lit(1)).alias("n")))
    repeated = (key_counts.filter(F.col("n") > 1).groupBy("BENEFICIARY_YEAR")
                .agg(F.sum("n").alias("duplicate_key_rows")))
    per_year = rows.groupBy("BENEFICIARY_YEAR").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("BENE_ID").isNull()).alias("missing_bene_id"))
    return per_year.join(repeated, "BENEFICIARY_YEAR", "left").select(
        F.col("BENEFICIARY_YEAR").alias("beneficiary_year"), "rows", "missing_bene_id",
        F.coalesce("duplicate_key_rows", F.lit(0)).cast("long").alias("duplicate_key_rows"))


# ---------------------------------------------------------------- dataset rules

CRITICAL = "Critical"
WARNING = "Warning"


def line_column_of(df: DataFrame) -> str | None:
    return next((c for c in LINE_COLUMNS if c in df.columns), None)


def duplicate_keys(rows: DataFrame, dataset: str, parts: list[Column]) -> DataFrame:
    """Every row of a repeated key, with the key text and its row count.

    Keys are compared part by part, so a part that holds the separator can't
    make two keys equal. Counting is a partial aggregate on the key; the rows of repeated keys
    are then found by a join (broadcast when the repeated keys are few).
    """
    texts = [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    keyed = rows.select(F.to_json(F.array(*texts)).alias("_key"), F.concat_ws("|", *texts).alias("key_value"))
    counts = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("key_count")).filter(F.col("key_count") > 1)
    return keyed.join(counts, "_key").select(F.lit(dataset).alias("dataset"), "key_value", "key_count")


def rule_checks(lines: DataFrame, dataset: str, keys: DataFrame) -> DataFrame:
    """The nine dataset rules for one claim type's cleaned lines.

    One aggregate computes the row-level rules; the repeated line keys and the
    member-year match are two more aggregates/joins. Output: one row per check.
    """
    cols = lines.columns
    from_text = coalesce_present(cols, ["CLM_FROM_DT"])
    thru_text = coalesce_present(cols, ["CLM_THRU_DT"])
    from_date = lenient_date(from_text)
    thru_date = lenient_date(thru_text)
    payment = lenient_money(coalesce_present(cols, ["CLM_PMT_AMT"]))
    bene = coalesce_present(cols, ["BENE_ID"])
    stats = lines.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(bene.isNull()).alias("MISSING_BENE_ID"),
        F.count_if(coalesce_present(cols, ["CLM_ID"]).isNull()).alias("MISSING_CLM_ID"),
        F.count_if(from_text.isNotNull() & from_date.isNull()).alias("INVALID_FROM_DATE"),
        F.count_if(thru_text.isNotNull() & thru_date.isNull()).alias("INVALID_THROUGH_DATE"),
        F.count_if(from_date > thru_date).alias("CLAIM_DATE_ORDER"),
        F.count_if(payment < 0).alias("NEGATIVE_PAYMENT_AMOUNT"),
    )
    line_col = line_column_of(lines)
    if line_col:
        dup = (lines.groupBy("CLM_ID", line_col).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
               .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("DUPLICATE_CLAIM_LINE_KEY")))
    else:
        dup = None
    member_year = lines.select(bene.alias("BENE_ID"), F.year(from_date).alias("BENEFICIARY_YEAR")).dropna()
    unmatched = member_year.join(keys, ["BENE_ID", "BENEFICIARY_YEAR"], "left_anti")
    match_stats = member_year.agg(F.count(F.lit(1)).alias("checked")).crossJoin(
        unmatched.agg(F.count(F.lit(1)).alias("UNMATCHED_BENEFICIARY_YEAR")))
    key_stats = keys.agg(F.count(F.lit(1)).alias("enrolment_keys"),
                         (F.count(F.lit(1)) - F.count_distinct("BENE_ID", "BENEFICIARY_YEAR"))
                         .alias("DUPLICATE_BENEFICIARY_YEAR_KEY"))
    row = stats.crossJoin(match_stats).crossJoin(key_stats)
    if dup is not None:
        row = row.crossJoin(dup)
    checks = [
        ("MISSING_BENE_ID", "total", CRITICAL),
        ("MISSING_CLM_ID", "total", CRITICAL),
        ("INVALID_FROM_DATE", "total", CRITICAL),
        ("INVALID_THROUGH_DATE", "total", CRITICAL),
        ("CLAIM_DATE_ORDER", "total", CRITICAL),
        ("NEGATIVE_PAYMENT_AMOUNT", "total", WARNING),
    ]
    if dup is not None:
        checks.append(("DUPLICATE_CLAIM_LINE_KEY", "total", CRITICAL))
    checks += [("UNMATCHED_BENEFICIARY_YEAR", "checked", WARNING),
               ("DUPLICATE_BENEFICIARY_YEAR_KEY", "enrolment_keys", CRITICAL)]
    stacked = F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("failed_rows"),
                 F.col(total).cast("long").alias("total_rows"), F.lit(sev).alias("severity"),
                 F.lit(i).alias("check_order"))
        for i, (name, total, sev) in enumerate(checks)]))
    out = row.select(stacked)
    pct = F.coalesce(percent(F.col("failed_rows"), F.col("total_rows"), 4, 9), F.lit(0))
    return out.select(
        F.lit(dataset).alias("dataset"), "check_name", "failed_rows", "total_rows",
        pct.cast("decimal(9,4)").alias("failed_percentage"), "severity",
        F.when(F.col("failed_rows") == 0, "PASS").when(F.col("severity") == CRITICAL, "FAIL")
        .otherwise("WARNING").alias("status"),
        "check_order",
    )


def unmatched_member_year(lines: DataFrame, claim_type: str, keys: DataFrame) -> DataFrame:
    """Lines with member and parseable start date, and those without an enrolment key."""
    cols = lines.columns
    member_year = lines.select(coalesce_present(cols, ["BENE_ID"]).alias("BENE_ID"),
                               F.year(lenient_date(coalesce_present(cols, ["CLM_FROM_DT"]))).alias("BENEFICIARY_YEAR")
                               ).dropna()
    marked = member_year.join(keys.withColumn("_enrolled", F.lit(True)), ["BENE_ID", "BENEFICIARY_YEAR"], "left")
    return marked.agg(F.count(F.lit(1)).alias("checked_lines"),
                      F.count_if(F.col("_enrolled").isNull()).alias("unmatched_lines")
                      ).select(F.lit(claim_type).alias("claim_type"), "checked_lines", "unmatched_lines")


def cleaning_audit(raw: DataFrame, dataset: str) -> DataFrame:
    """Rows before and after exact deduplication, missing cells and ids, for one raw table."""
    norm = normalize_all(raw)
    cols = source_columns(norm)
    missing = " + ".join(f"CASE WHEN {quoted(c)} IS NULL THEN 1 ELSE 0 END" for c in cols)
    before = norm.agg(F.count(F.lit(1)).alias("raw_rows"), F.expr(f"sum({missing})").cast("long").alias("missing_cells"))
    deduped = norm.select(*cols).dropDuplicates()
    after = deduped.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(coalesce_present(cols, ["BENE_ID"]).isNull()).alias("missing_bene_id"),
        F.count_if(coalesce_present(cols, ["CLM_ID"]).isNull()).alias("missing_clm_id"))
    n = len(cols)
    pct = F.coalesce(percent(F.col("missing_cells"), F.col("raw_rows") * F.lit(n), 4, 9), F.lit(0))
    return before.crossJoin(after).select(
        F.lit(dataset).alias("dataset"), "raw_rows", "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
        F.lit(n).alias("column_count"), F.coalesce("missing_cells", F.lit(0)).cast("long").alias("missing_cells"),
        pct.cast("decimal(9,4)").alias("missing_percentage"), "missing_bene_id", "missing_clm_id")


CLAIM_DATASETS = CLAIM_TYPES
