"""Warehouse load: staging, insert-only dimensions, the claim fact and star assertions.

Tables are Parquet folders under a warehouse root. Each load writes new
folders and then appends one row per table to a commit log in a single write;
readers take the last committed folder of each table. A step that fails its
check never reaches the commit log, so the previous content stays current.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import star
from carelake.sources.lake import path_exists, write_parquet

COMMIT_SCHEMA = "table_name string, location string, committed_at timestamp, seq long"

# Constraints the star fact declares; the load fails only on these. Date order
# is reported for the star fact but is declared on the Gold fact alone.
DECLARED_RULES = {
    "fact_claim": {"KEY_NOT_NULL", "KEY_UNIQUE", "FROM_NOT_AFTER_THRU", "LINE_COUNT_POSITIVE"},
    "Claim": {"KEY_NOT_NULL", "KEY_UNIQUE", "AMOUNT_HIERARCHY", "NON_NEGATIVE_AMOUNTS"},
}


class Warehouse:
    """A folder of star tables with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"

    def _log_rows(self) -> list:
        if not path_exists(self.spark, self.log):
            return []
        return sorted(self.spark.read.parquet(self.log).collect(), key=lambda r: r["seq"])

    def current(self) -> dict[str, str]:
        """Committed folder of every table (a few rows per load)."""
        latest = {}
        for row in self._log_rows():
            latest[row["table_name"]] = row["location"]
        return latest

    def read(self, table: str, current: dict[str, str] | None = None) -> DataFrame | None:
        """The committed content of a table (``current`` is a snapshot of the log, read if absent)."""
        location = (current if current is not None else self.current()).get(table)
        return self.spark.read.parquet(location) if location else None

    def stage(self, table: str, df: DataFrame) -> str:
        """Write a new, not yet visible, version of a table."""
        path = f"{self.root}/{table}/v-{uuid.uuid4().hex[:12]}"
        write_parquet(df, path)
        return path

    def commit(self, locations: dict[str, str]) -> None:
        """Make the staged folders current, all of them in one appended file."""
        rows = self._log_rows()
        seq = (rows[-1]["seq"] + 1) if rows else 0
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = [(t, loc, now, seq + i) for i, (t, loc) in enumerate(locations.items())]
        self.spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log)


def load_staging(wh: Warehouse, ops: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Replace staging with the operations rows; commit only if reconciliation matches."""
    if ops.isEmpty():
        raise star.LoadError("refusing to load an empty operations table")
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    path = wh.stage("staging", star.to_staging(ops, loaded_at))
    written = wh.spark.read.parquet(path)
    checks = star.reconcile_staging(ops, written).collect()
    failed = [r["measure"] for r in checks if not r["matched"]]
    source = {r["measure"]: r["source_value"] for r in checks}
    if failed or source["null_or_empty_keys"] or source["rows"] != source["distinct_keys"]:
        raise star.LoadError(f"staging does not reconcile ({', '.join(failed) or 'source keys'}); not committed")
    wh.commit({"staging": path})
    return written


def load_dimensions(wh: Warehouse, staging: DataFrame) -> dict[str, DataFrame]:
    """Insert-only load of the seven dimensions, committed together."""
    snapshot = wh.current()
    existing = {t: wh.read(t, snapshot) for t in ("Date", "Beneficiary", "Plan", "Provider", "DenialReason",
                                                  "ClaimStatus", "Policy")}
    built = {"Date": star.date_dimension(staging, existing["Date"])}
    for name in star.INSERT_DIMENSIONS:
        built[name] = star.insert_dimension(staging, existing[name], name)
    built["ClaimStatus"] = star.status_dimension(staging, existing["ClaimStatus"])
    paths = {}
    for name in ("Date", "Beneficiary", "Plan", "Provider", "DenialReason", "ClaimStatus"):
        paths[name] = wh.stage(name, built[name])
    members = wh.spark.read.parquet(paths["Beneficiary"])
    plans = wh.spark.read.parquet(paths["Plan"])
    paths["Policy"] = wh.stage("Policy", star.policy_dimension(staging, existing["Policy"], members, plans))
    wh.commit(paths)
    return {name: wh.spark.read.parquet(p) for name, p in paths.items()}


def load_fact(wh: Warehouse, staging: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Full reload of the claim fact; fails (previous fact kept) if any staging row is lost."""
    path = wh.stage("Claim", star.fact_claim(staging, dims))
    fact = wh.spark.read.parquet(path)
    expected, got = staging.count(), fact.count()
    if expected != got:
        raise star.LoadError(f"fact load resolved {got} of {expected} staging rows; not committed")
    wh.commit({"Claim": path})
    return fact


def star_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """All committed star tables (and staging), from one read of the commit log."""
    snapshot = wh.current()
    tables = {t: wh.read(t, snapshot) for t in (*star.STAR_TABLES, "staging")}
    missing = [t for t, df in tables.items() if df is None and t != "staging"]
    if missing:
        raise star.LoadError("warehouse lacks " + ", ".join(missing))
    return tables


def assert_star(wh: Warehouse, gold_fact: DataFrame | None = None) -> None:
    """Raise on any reconciliation, referential or constraint violation."""
    tables = star_tables(wh)
    staging = tables["staging"]
    problems = star.reconcile_fact(staging, tables["Claim"]).limit(5).collect()
    if problems:
        raise star.LoadError(f"fact does not reconcile with staging: {problems}")
    broken = [r["rule"] for r in star.referential_integrity(tables["Claim"], tables).collect() if not r["passed"]]
    if broken:
        raise star.LoadError("referential integrity broken: " + ", ".join(broken))
    if gold_fact is not None:
        bad = [f"{r['table_name']}.{r['rule']}" for r in
               star.table_constraints(gold_fact, tables["Claim"]).collect()
               if r["violations"] and r["rule"] in DECLARED_RULES[r["table_name"]]]
        if bad:
            raise star.LoadError("constraints violated: " + ", ".join(bad))


def load_warehouse(spark: SparkSession, ops: DataFrame, root: str, gold_fact: DataFrame | None = None) -> Warehouse:
    """Staging, then dimensions, then the fact, then the assertions."""
    wh = Warehouse(spark, root)
    staging = load_staging(wh, ops)
    dims = load_dimensions(wh, staging)
    load_fact(wh, staging, dims)
    assert_star(wh, gold_fact)
    return wh


def star_row_counts(wh: Warehouse) -> DataFrame:
    """Rows of every star table."""
    tables = star_tables(wh)
    parts = [tables[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in star.STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs over a data folder

def load_operations_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload staging from the claim operations table, committed only after reconciliation."""
    from carelake.plans.adjudication_jobs import operations_frame
    from carelake.session import new_run_dir

    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    staged = load_staging(wh, operations_frame(spark, data_dir))
    return staged.select("CLAIM_KEY", "BILLED_AMOUNT", "APPROVED_AMOUNT", "PAID_AMOUNT", "LoadedAt")


def reconcile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of the operations table against the staging table loaded from it."""
    from carelake.plans.adjudication_jobs import operations_frame
    from carelake.session import new_run_dir

    ops = operations_frame(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    staged = load_staging(wh, ops)
    return star.reconcile_staging(ops, staged)
