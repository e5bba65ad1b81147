"""Lake layers on plain Parquet: write, read back, and a run table.

There is no transaction log. A table is rewritten whole into a folder that is
not being read, and the run table (append-only rows) records which folder is
current. Readers take the last successful entry, so a failed or interrupted
write never becomes visible.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace the data and schema at ``path`` (a folder this job owns)."""
    df.write.mode("overwrite").parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a written table, optionally only the wanted columns that exist."""
    df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*[c for c in columns if c in df.columns])
    return df


def roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it read back (cuts lineage at a shared folder)."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("event", T.StringType(), False),
    T.StructField("source", T.StringType(), True),
    T.StructField("digest", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("detail", T.StringType(), True),
    T.StructField("recorded_at", T.TimestampType(), False),
    T.StructField("seq", T.LongType(), False),
])


class RunTable:
    """Append-only record of refresh runs: started, source steps, finished."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._seq = None
        self._rows: list | None = None

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def rows(self) -> list:
        """All events in order (a handful of rows per run), read once; own appends are added."""
        if self._rows is None:
            self._rows = (sorted((r.asDict() for r in self.spark.read.parquet(self.path).collect()),
                                 key=lambda r: r["seq"]) if self.exists() else [])
        return self._rows

    def append(self, run_id: str, event: str, source: str | None = None, digest: str | None = None,
               location: str | None = None, detail: str | None = None) -> None:
        if self._seq is None:
            current = self.rows()
            self._seq = (current[-1]["seq"] + 1) if current else 0
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(run_id, event, source, digest, location, detail, now, self._seq)]
        self._seq += 1
        self.spark.createDataFrame(row, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        self.rows().append(dict(zip(RUN_SCHEMA.fieldNames(), row[0])))

    @staticmethod
    def new_run_id() -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def first_row(df: DataFrame):
    """The single row of a one-row result (a verdict or a total)."""
    rows = df.limit(2).collect()
    return rows[0] if rows else None


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def lit_null(type_name: str):
    return F.lit(None).cast(type_name)
