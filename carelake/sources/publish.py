"""Publish exported Gold tables to a relational warehouse over JDBC, all or nothing.

Spark commits JDBC writes per partition, so the tables are first written to
staging tables (``<name>_staging``), verified by reading them back (row counts
and payment totals against the export), and only then swapped in by one
transaction on the database side. Dimensions are published before facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.gold import GOLD_TABLES

PUBLISH_ORDER = ("dim_date", "dim_provider", "fact_claim", "monthly_claims", "provider_claims")
BATCH_SIZE = 5000


class PublishError(RuntimeError):
    """The export or the staged copy does not verify; nothing was swapped in."""


def _measures(df: DataFrame) -> tuple[int, object]:
    has_payment = "CLAIM_PAYMENT_AMOUNT" in df.columns
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 (F.sum("CLAIM_PAYMENT_AMOUNT") if has_payment else F.lit(None)).alias("p")).first()
    return row["n"], row["p"]


def publish_gold(spark: SparkSession, export_dir: str, url: str, properties: dict[str, str],
                 swap_sql: str | None = None) -> dict[str, int]:
    """Stage, verify and swap the five exported Gold tables; return published row counts.

    ``swap_sql`` is the database's own statement that replaces the live tables
    with their staging copies in one transaction (run through the JDBC driver).
    """
    tables = {name: spark.read.parquet(f"{export_dir.rstrip('/')}/{name}") for name in GOLD_TABLES}
    for name, df in tables.items():
        bad = [c for c in df.columns if not c.replace("_", "").isalnum()]
        if bad:
            raise PublishError(f"{name} has column names unsafe for a database: {bad}")
        if df.isEmpty():
            raise PublishError(f"refusing to publish the empty export {name}")
    expected = {name: _measures(df) for name, df in tables.items()}
    for name in PUBLISH_ORDER:
        (tables[name].write.mode("overwrite").option("batchsize", BATCH_SIZE)
         .jdbc(url, f"{name}_staging", properties=properties))
    for name in PUBLISH_ORDER:
        staged = spark.read.jdbc(url, f"{name}_staging", properties=properties)
        if _measures(staged) != expected[name]:
            raise PublishError(f"{name}_staging does not match the export; live tables unchanged")
    if swap_sql:
        jvm = spark.sparkContext._jvm
        conn = jvm.java.sql.DriverManager.getConnection(url, properties.get("user"), properties.get("password"))
        try:
            conn.setAutoCommit(False)
            conn.createStatement().execute(swap_sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()
    return {name: expected[name][0] for name in PUBLISH_ORDER}
