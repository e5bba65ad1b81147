"""Shared helpers: input tables, tables written between steps, tokenizer files, Arrow batches."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import new_run_dir


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time; a batch of long texts would not fit beside another otherwise."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: an executor lost later costs a reread, no recomputation.
    """
    spark = df.sparkSession
    small_batches(spark)
    path = f"{new_run_dir(spark, label)}/{label}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """The frame with a column of row numbers that are the same whenever it is evaluated.

    ``monotonically_increasing_id`` alone follows the splits of a scan, which
    depend on the cores present when it is planned. Rows of a Parquet table are
    numbered by file, in order of path, and place in the file. Any other frame
    is written together with its numbers.
    """
    plan = df._jdf.queryExecution().analyzed()
    repeatable = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):  # these neither repeat nor combine rows
        plan = plan.children().head()
    if repeatable and plan.nodeName() == "LogicalRelation":
        try:
            source = df.metadataColumn("_metadata")
            placed = df.select("*", source["file_path"].alias("__file"), source["row_index"].alias("__place"))
        except AnalysisException:  # a format without places of rows
            pass
        else:
            paths = sorted(r[0] for r in placed.select("__file").distinct().collect())
            files = df.sparkSession.createDataFrame([(p, k << 40) for k, p in enumerate(paths)], "__file string, __before long")
            number = F.coalesce(F.col("__before") + F.col("__place"), F.lit(0))  # never null, so all joins can share one shuffle
            return placed.join(F.broadcast(files), "__file").withColumn(name, number).drop("__file", "__place", "__before")
    return written(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def texts_of(column: pa.Array) -> list[str]:
    """Python strings of a text column; null becomes the empty text."""
    return [x or "" for x in column.to_pylist()]


def end_to_end(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column laid end to end, and the limits of its rows (null: empty)."""
    values = column.cast(pa.binary()).fill_null(b"")
    limits = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[limits[0]:limits[-1]]
    return data, limits - limits[0]


def give_back_memory() -> None:
    """Return unused memory to the system: Python workers live on, and what they hold is missing elsewhere."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``max_bytes`` of text each."""
    _, limits = end_to_end(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(limits, limits[at] + max_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
    give_back_memory()
