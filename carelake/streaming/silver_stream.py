"""Continuous Bronze-to-Silver ingestion with quarantine.

Delivery files landing in a folder are read as a stream, normalised and
fingerprinted, and exact repeats are dropped by streaming deduplication on the
row fingerprint. The dedup state lives in the checkpoint, so a repeat that
arrives in a much later batch (or after a restart) is still dropped. Each
micro-batch is written by ``foreachBatch`` into a folder named after its batch
id with overwrite semantics, so a batch replayed after a failure replaces its
own output instead of adding to it: every line is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.cleaning import derive_line_fields, normalize_strings, row_fingerprint, silver_view
from carelake.sources.raw import check_claim_type, source_columns

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def silver_stream(raw_stream: DataFrame, claim_type: str) -> DataFrame:
    """Streaming Silver lines: normalise, drop exact repeats (stateful), derive fields."""
    check_claim_type(claim_type)
    norm = normalize_strings(raw_stream)
    fingerprinted = norm.withColumn("_fingerprint", row_fingerprint(source_columns(norm)))
    unique = fingerprinted.dropDuplicates(["_fingerprint"]).drop("_fingerprint")
    return derive_line_fields(unique, claim_type)


def _writer(silver_path: str, quarantine_path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        try:
            lines.write.mode("overwrite").parquet(f"{silver_path}/batch={batch_id}")
            (silver_view(lines).filter(F.size("_errors") > 0)
             .select("CLAIM_TYPE", "CLAIM_KEY", "LINE_NUMBER", "_row_hash", "_errors")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}"))
        finally:
            lines.unpersist()
    return write_batch


def run_silver_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, claim_type: str,
                      silver_path: str, quarantine_path: str, checkpoint_path: str,
                      files_per_batch: int | None = None) -> None:
    """Process every delivery file currently in ``landing_dir`` and stop.

    Run it again (same checkpoint) when more files arrive; progress and the
    dedup state resume from the checkpoint. Uses the RocksDB state store
    unless the session names another provider.
    """
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = silver_stream(reader.parquet(landing_dir), claim_type)
    query = (lines.writeStream.foreachBatch(_writer(silver_path, quarantine_path))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()


def read_stream_output(spark: SparkSession, path: str) -> DataFrame:
    """Everything the stream has written so far (all batches)."""
    return spark.read.option("basePath", path).parquet(path).drop("batch")
