"""Column expressions shared by the operators (all JVM-side built-ins)."""

from carelake.functions.columns import (
    NULL_TOKENS,
    coalesce_present,
    date_key,
    lenient_date,
    lenient_money,
    md5_bucket,
    normalized,
    percent,
    r2,
    strict_date,
    strict_money,
)

__all__ = [
    "NULL_TOKENS",
    "coalesce_present",
    "date_key",
    "lenient_date",
    "lenient_money",
    "md5_bucket",
    "normalized",
    "percent",
    "r2",
    "strict_date",
    "strict_money",
]
