"""Raw claim-line deliveries and the Bronze header contract.

A delivery is one table per claim type whose every column is text exactly as
delivered. Deliveries arrive as Parquet (``<dir>/<name>.parquet``) or as
pipe-delimited text with a header; both are read without type inference.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import compile_wide_rows

CLAIM_TYPES = ("carrier", "inpatient", "outpatient")

# Default delivery table of each claim type.
RAW_TABLES = {
    "carrier": "carrier_lines",
    "inpatient": "inpatient_lines",
    "outpatient": "outpatient_lines",
}

# Columns every delivery must carry, plus the line-number column of its type.
REQUIRED_COLUMNS = ("BENE_ID", "CLM_ID", "CLM_FROM_DT", "CLM_THRU_DT", "CLM_PMT_AMT")
CARRIER_LINE_COLUMN = "LINE_NUM"
INSTITUTIONAL_LINE_COLUMN = "CLM_LINE_NUM"

HEADER_NAME = re.compile(r"^[A-Z][A-Z0-9_]*$")


class HeaderContractError(ValueError):
    """A delivery's header breaks the column-name contract."""


def line_number_column(claim_type: str) -> str:
    check_claim_type(claim_type)
    return CARRIER_LINE_COLUMN if claim_type == "carrier" else INSTITUTIONAL_LINE_COLUMN


def check_claim_type(claim_type: str) -> str:
    if claim_type not in CLAIM_TYPES:
        raise ValueError(f"unknown claim type {claim_type!r}; expected one of {', '.join(CLAIM_TYPES)}")
    return claim_type


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    compile_wide_rows(spark)
    return spark.read.parquet(table_path(data_dir, name))


def needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether a text delivery must be read file by file, because some line is not a row of its own.

    An odd number of quotes in a line means that a value runs on into the next line.
    Lines of nothing but blanks are rows that must be refused, which a reader of single lines skips.
    """
    odd_lines = "length(value) % 2 <> length(replace(value, '\"', '')) % 2 OR value RLIKE '^[\\\\x00-\\\\x20]+$'"
    return not spark.read.text(path, lineSep="\n").filter(odd_lines).isEmpty()


def read_delivery(spark: SparkSession, path: str, fmt: str = "parquet", whole_files: bool = True) -> DataFrame:
    """Read one delivery as all-text columns.

    ``fmt='csv'`` reads pipe-delimited UTF-8 text with a header; no type is ever
    inferred. Values in quotes may hold separators, doubled quotes and line
    breaks, so every file is read by one task, unless ``whole_files`` is false
    because ``needs_whole_files`` is; then large files are read in parts. A row
    with too many or too few fields, or a stray quote, fails the reading of the
    whole delivery. Lines end in a line feed, or in a carriage return and a line
    feed; with the latter, one return at the end of a value in the last column
    can't be told from the line's and is dropped.
    """
    compile_wide_rows(spark)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = (spark.read.option("header", True).option("sep", "|")
              .option("encoding", "UTF-8").option("mode", "FAILFAST").option("inferSchema", False)
              .option("multiLine", whole_files).option("lineSep", "\n").option("quote", '"').option("escape", '"').option("maxColumns", 100_000)
              .option("unescapedQuoteHandling", "RAISE_ERROR").option("enforceSchema", False).csv(path))
        last = df.columns[-1]
        if last.endswith("\r"):  # lines end in \r\n; quoted values keep theirs
            df = df.withColumn(last, F.regexp_replace(F.col(f"`{last}`"), "\r$", "")).withColumnRenamed(last, last[:-1])
    else:
        raise ValueError(f"unsupported delivery format {fmt!r}")
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def conform_header(df: DataFrame, claim_type: str) -> DataFrame:
    """Apply the header contract: trimmed upper-case unique names, required columns.

    Raises ``HeaderContractError`` naming every problem before anything is
    written.
    """
    check_claim_type(claim_type)
    renamed = [c.lstrip("\ufeff").strip().upper() for c in df.columns]
    problems = []
    bad = [c for c in renamed if not HEADER_NAME.match(c)]
    if bad:
        problems.append(f"invalid column names: {', '.join(bad)}")
    repeated = sorted({c for c in renamed if renamed.count(c) > 1})
    if repeated:
        problems.append(f"repeated column names: {', '.join(repeated)}")
    required = list(REQUIRED_COLUMNS) + [line_number_column(claim_type)]
    missing = [c for c in required if c not in renamed]
    if missing:
        problems.append(f"missing required columns: {', '.join(missing)}")
    if problems:
        raise HeaderContractError(f"{claim_type} delivery: " + "; ".join(problems))
    return df.select([F.col(f"`{old}`").alias(new) for old, new in zip(df.columns, renamed)])


def to_bronze(df: DataFrame, claim_type: str, source_file: str, source_sha256: str | None) -> DataFrame:
    """Bronze rows: every source column as text plus file lineage and load time."""
    conformed = conform_header(df, claim_type)
    return conformed.select(
        *[F.col(c) for c in conformed.columns],
        F.lit(source_file).alias("_source_file"),
        F.lit(source_sha256).cast("string").alias("_source_sha256"),
        F.current_timestamp().alias("_ingested_at"),
    )


def source_columns(df: DataFrame) -> list[str]:
    """Source columns of a layer: everything not starting with ``_`` (lineage)."""
    return [c for c in df.columns if not c.startswith("_")]
