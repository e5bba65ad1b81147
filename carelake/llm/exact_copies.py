"""Exact copies of texts, with the frequent ones settled where they are read.

Every text is named by the SHA-256 of its normalised form. Spark's
frequent-items sketch keeps Misra-Gries counters and proposes the digests that
may hold more than a ten-thousandth of all rows. Their true counts and winners
are computed and broadcast, so rows of such groups meet their winner without a
shuffle. All other digests are shuffled; none of their groups can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import numbered, table, written

FREQUENT = 10_000  # a text is frequent if it has more than one row in so many; there are fewer than that
BUCKETS = 64  # sketches, each over the digests of its bucket
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Winner, group size and digest of every document.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, digest AS text_sha256
FROM (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
      FROM documents)
WINDOW same AS (PARTITION BY digest)
"""


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def frequent_texts(digests: DataFrame) -> DataFrame:
    """``digest, best, size`` of every digest found to have more than one row in ``FREQUENT``."""
    name = F.xxhash64("digest")
    proposed = (digests.groupBy(F.pmod(name, F.lit(BUCKETS)).alias("bucket"))
                .agg(F.call_function("approx_top_k", name, F.lit(512), F.lit(8192)).alias("found"))
                .select(F.explode("found.item").alias("name")))
    least = digests.count() // FREQUENT
    return (digests.withColumn("name", name).join(F.broadcast(proposed), "name", "left_semi")  # at most 64 x 512 names
            .groupBy("digest").agg(F.max(F.struct("key", "row")).alias("best"), F.count("*").alias("size"))
            .where((F.col("size") > least) & (F.col("size") > 1)))


def exact_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """One row per document: key, ``keep`` (the key that stays), ``size`` of its group, ``kept`` and ``digest``.

    Texts are equal if they are identical once A-Z are in lower case; null
    counts as empty. The row with the largest key stays. Of rows with equal keys
    and texts exactly one is kept, and rows without a key stay only where no
    equal text has one. ``row`` names a column of lasting row numbers that
    is returned too; other columns are ignored.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    digests = written(documents.select(F.col(key).alias("key"), F.sha2(lower_ascii(F.col(text)), 256).alias("digest"),
                                       number.alias("row")), "text-digests")
    frequent = written(frequent_texts(digests), "frequent-texts")
    settled = digests.join(F.broadcast(frequent), "digest", "left")  # fewer than FREQUENT rows
    group = Window.partitionBy("digest")
    rest = (settled.where(F.col("size").isNull())
            .withColumn("best", F.max(F.struct("key", "row")).over(group)).withColumn("size", F.count("*").over(group)))
    return settled.where(F.col("size").isNotNull()).unionByName(rest).select(
        F.col("key").alias(key), F.col("best.key").alias("keep"), "size", (F.col("row") == F.col("best.row")).alias("kept"),
        "digest", *([F.col("row").alias(row)] if row else []))


def without_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row of every text, all their columns as they were."""
    rows = numbered(documents, "__row")
    kept = exact_copies(rows, key, text, row="__row").where("kept").select("__row")
    return rows.join(kept, "__row", "left_semi").select(*documents.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document, with the size and digest of its group."""
    return exact_copies(table(spark, data_dir, "documents")).select(
        "doc_id", F.col("keep").alias("keep_id"), F.col("size").alias("group_size"), "kept", F.col("digest").alias("text_sha256"))
