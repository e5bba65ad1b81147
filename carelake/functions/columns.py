"""Scalar column expressions: normalisation, parsing, money and hashing.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" once trimmed, compared in upper case.
NULL_TOKENS = ("", "NULL", "NA", "N/A", "NONE")

# Strict date layouts of the claim files, tried in this order.
STRICT_DATE_FORMATS = ("dd-MMM-yyyy", "yyyy-MM-dd")
# Lenient layouts accepted on the operations path, tried in this order.
LENIENT_DATE_FORMATS = ("dd-MMM-yyyy", "yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd")

# Source money text: optional sign, digits, at most two decimals.
MONEY_PATTERN = "^[+-]?[0-9]+([.][0-9]{1,2})?$"

MONEY = "decimal(18,2)"


def normalized(name: str) -> Column:
    """Trim spaces (not tabs or no-break spaces); null tokens in any case become null."""
    trimmed = F.trim(F.col(name))
    token = (F.length(trimmed) <= max(len(t) for t in NULL_TOKENS)) & F.upper(trimmed).isin(*NULL_TOKENS)
    return F.when(token, F.lit(None).cast("string")).otherwise(trimmed).alias(name)


def quoted(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def normalized_sql(name: str) -> str:
    """SQL text of ``normalized``: one expression string per column.

    Wide tables are normalised with one ``selectExpr`` call instead of building
    dozens of Column objects per column on the Python side.
    """
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    longest = max(len(t) for t in NULL_TOKENS)
    c = quoted(name)
    return (f"CASE WHEN length(trim({c})) <= {longest} AND upper(trim({c})) IN ({tokens}) "
            f"THEN CAST(NULL AS STRING) ELSE trim({c}) END AS {c}")


def first_present_sql(columns: Iterable[str], candidates: Iterable[str]) -> str:
    """SQL text of ``coalesce_present``."""
    present = set(columns)
    found = [quoted(c) for c in candidates if c in present]
    if not found:
        return "CAST(NULL AS STRING)"
    return found[0] if len(found) == 1 else f"coalesce({', '.join(found)})"


def strict_date_sql(text: str) -> str:
    """SQL text of ``strict_date`` over an expression.

    Only a text of the first layout has a hyphen in third place, so each text is parsed
    once; a failed attempt costs many times as much as a successful one.
    """
    day_first, year_first = STRICT_DATE_FORMATS
    return (f"CASE WHEN substr({text}, 3, 1) = '-' THEN try_to_date({text}, '{day_first}') "
            f"ELSE try_to_date({text}, '{year_first}') END")


def strict_money_sql(text: str) -> str:
    """SQL text of ``strict_money`` over an expression."""
    return f"CASE WHEN {text} RLIKE '{MONEY_PATTERN}' THEN try_cast({text} AS {MONEY}) END"


def coalesce_present(columns: Iterable[str], candidates: Iterable[str]) -> Column:
    """First non-null among the candidates that exist; a null string if none exists."""
    present = set(columns)
    found = [F.col(name) for name in candidates if name in present]
    if not found:
        return F.lit(None).cast("string")
    return F.coalesce(*found) if len(found) > 1 else found[0]


def _first_date(column: Column, formats: Iterable[str]) -> Column:
    return F.coalesce(*[F.try_to_date(column, fmt) for fmt in formats])


def strict_date(column: Column) -> Column:
    """``DD-MON-YYYY`` (month in any case) or ``YYYY-MM-DD``; anything else is null."""
    return _first_date(column, STRICT_DATE_FORMATS)


def lenient_date(column: Column) -> Column:
    """Also accepts ``YYYY/MM/DD`` and ``YYYYMMDD``; impossible dates are null."""
    return _first_date(column, LENIENT_DATE_FORMATS)


def strict_money(column: Column) -> Column:
    """Accept only plain decimal text with up to two decimals that fits; never round."""
    return F.when(column.rlike(MONEY_PATTERN), column.try_cast(MONEY))


def lenient_money(column: Column) -> Column:
    """Any signed decimal number, exponent allowed, rounded half-up to cents; else null."""
    return column.try_cast(MONEY)


def r2(column: Column) -> Column:
    """Round half-up to cents and keep the money type."""
    return F.round(column, 2).cast(MONEY)


def md5_bucket(column: Column) -> Column:
    """Integer value of the first eight hex digits of the MD5 of the UTF-8 text."""
    return F.conv(F.substring(F.md5(column), 1, 8), 16, 10).cast("long")


def percent(part: Column, whole: Column, scale: int = 2, precision: int = 8) -> Column:
    """``100 * part / whole`` rounded half-up once, exactly; null when the whole is zero or null.

    Counts or money: both sides must have at most two decimals.
    """
    part_units, whole_units = ((x.cast("decimal(34,2)") * F.lit(100)).cast("decimal(38,0)") for x in (part, whole))
    signed = F.when(whole < 0, -part_units).otherwise(part_units)
    return exact_mean(signed * F.lit(100), F.abs(whole_units), scale).cast(f"decimal({precision},{scale})")


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """``total / count`` rounded half-up (away from zero) to ``scale`` decimals, exactly.

    ``total`` must have at most ``scale`` decimals. Works on integer units:
    ``(2|u| + n) // (2n)`` with the floor taken by subtracting the remainder,
    so no intermediate rounding can tip a value lying just below a half unit.
    Null when the count is 0 or the total null.
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = F.abs(units) * F.lit(2) + n
    denominator = n * F.lit(2)
    magnitude = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    return F.when((count > 0) & total.isNotNull(),
                  (F.signum(units).cast("decimal(38,0)") * magnitude) / F.lit(10 ** scale)
                  ).cast(f"decimal(38,{scale})")


def mean_to_cents(total: Column, count: Column) -> Column:
    """``exact_mean`` to cents."""
    return exact_mean(total, count, 2)


def date_key(column: Column) -> Column:
    """``yyyyMMdd`` of a date as an integer."""
    return (F.year(column) * 10000 + F.month(column) * 100 + F.dayofmonth(column)).cast("int")
