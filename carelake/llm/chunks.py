"""Document fingerprints from content-defined chunks.

A gear hash of the last bytes decides where a chunk ends, so an edit moves only
the limits near it. Limits are normalised: before the wanted size a stricter
mask applies, after it a looser one, which keeps sizes close together. The set
of chunk digests, each weighted by its length, is the document's fingerprint;
two fingerprints are compared by how much of the smaller one the other contains.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import slices, table, texts_of

SMALLEST, WANTED, LARGEST = 32, 64, 256  # bytes of a chunk
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF0000000)  # 7 and 4 bits, taken where all 32 bytes have a say


def _gears() -> np.ndarray:
    """One scrambled 32-bit number per byte value."""
    x = (np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)).astype(np.uint32)


_GEARS = _gears()
Chunks = dict[bytes, int]


def chunk_sets(texts: list[bytes]) -> list[Chunks]:
    """Digest and length of the different chunks of every text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    gear = _GEARS[data]
    for step in (1, 2, 4, 8, 16):  # afterwards each value covers the 32 bytes up to its place
        gear[step:] += gear[:-step] << np.uint32(step)
    loose = np.flatnonzero((gear & LOOSE) == 0)
    strict = loose[(gear[loose] & STRICT) == 0].tolist()
    loose = loose.tolist()
    strict.append(len(data) + LARGEST)
    loose.append(len(data) + LARGEST)
    digest, out, base = xxhash.xxh3_64_digest, [], 0
    for text in texts:
        found: Chunks = {}
        at, end = base, base + len(text)
        while at < end:
            cut = strict[bisect_left(strict, at + SMALLEST - 1)] + 1
            if cut > at + WANTED:
                cut = min(loose[bisect_left(loose, at + WANTED - 1)] + 1, at + LARGEST)
            cut = min(cut, end)
            found[digest(text[at - base:cut - base])] = cut - at
            at = cut
        out.append(found)
        base = end
    return out


def fingerprint(chunks: Chunks) -> str:
    """Digests in ascending order, each with its length in two bytes, as base64."""
    return base64.b64encode(b"".join(d + n.to_bytes(2, "little") for d, n in sorted(chunks.items()))).decode()


def containment(one: Chunks, other: Chunks) -> float:
    """Share of the smaller fingerprint's length that both have; 1 for two empty ones, 0 if one is empty."""
    least = min(sum(one.values()), sum(other.values()))
    if not least:
        return float(not one and not other)
    if len(other) < len(one):
        one, other = other, one
    return min(1.0, sum(n for d, n in one.items() if d in other) / least)


def _next_in_order(rows: DataFrame, parts: int) -> DataFrame:
    """Deal rows to ranges of descending keys, each with the row that follows its last one as a guest.

    Only the ranges' limits and largest keys come to the driver. Columns: key,
    text, ``range`` and ``guest``. A null key counts as the smallest one.
    """
    place = F.coalesce(F.col("key").cast("long"), F.lit(-(1 << 63)))
    limits = np.unique(np.array(rows.select(place.alias("p")).stat.approxQuantile(
        "p", [k / parts for k in range(1, parts)], 0.2 / parts) if parts > 1 else [], np.float64))

    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(len(limits) - np.searchsorted(limits, keys.to_numpy(zero_copy_only=False).astype(np.float64)), pa.int32())

    dealt = rows.withColumn("place", place).withColumn("range", F.arrow_udf(range_of, "int")("place"))
    first = sorted((r["range"], r["place"]) for r in dealt.groupBy("range").agg(F.max("place").alias("place")).collect())
    before = {place: first[k - 1][0] for k, (_, place) in enumerate(first)}  # the first range follows the last one

    def seats(keys: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array([[r] if k not in before else [r, -1 - before[k]]
                         for k, r in zip(keys.to_pylist(), ranges.to_pylist())], pa.list_(pa.int32()))

    seat: Column = F.explode(F.arrow_udf(seats, "array<int>")("place", "range"))
    dealt = dealt.select("key", "text", "place", seat.alias("seat"))
    return (dealt.select("key", "text", "place", F.when(F.col("seat") < 0, -1 - F.col("seat")).otherwise(F.col("seat")).alias("range"),
                         (F.col("seat") < 0).alias("guest"))
            .repartition(parts, "range").sortWithinPartitions("range", "guest", F.desc("place"), "text"))


def edited_fingerprints(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and the same text with its second half taken from the next one.

    The next text is that of the next smaller integer key; after the smallest
    comes the largest. Null texts are empty, a null key is the smallest key, and
    rows of equal keys follow each other in the order of their texts. Other
    columns are ignored. Columns: key, ``n_chars`` (code points),
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next`` (containment, 0 to 1).
    """
    spark = texts.sparkSession
    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = _next_in_order(rows, int(spark.conf.get("spark.sql.shuffle.partitions")))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None  # the row that waits for its next one: key, text, chunks, range, guest
        for whole in batches:
            for batch in slices(whole, "text", 2_000_000):
                values = texts_of(batch.column("text"))
                own = chunk_sets([v.encode("utf-8", "replace") for v in values])
                queue = [last] * (last is not None) + list(zip(
                    batch.column("key").to_pylist(), values, own, batch.column("range").to_pylist(),
                    batch.column("guest").to_pylist()))
                last = queue[-1]
                pairs = [(a, b) for a, b in zip(queue, queue[1:]) if a[3] == b[3] and not a[4]]
                edited = [(a[1][:len(a[1]) - len(a[1]) // 2] + b[1][:len(a[1]) // 2]).encode("utf-8", "replace")
                          for a, b in pairs]
                after = chunk_sets(edited)
                yield pa.RecordBatch.from_arrays([
                    pa.array([a[0] for a, _ in pairs], batch.column("key").type),
                    pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(e).hexdigest() for e in edited], pa.string()),
                    pa.array([fingerprint(a[2]) for a, _ in pairs], pa.string()),
                    pa.array([fingerprint(c) for c in after], pa.string()),
                    pa.array([containment(a[2], c) for (a, _), c in zip(pairs, after)], pa.float64()),
                    pa.array([containment(a[2], b[2]) for a, b in pairs], pa.float64()),
                ], ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return ordered.select("key", "text", "range", "guest").mapInArrow(
        run, f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double").withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk fingerprints of every document and of its edited text, with their likeness."""
    return edited_fingerprints(table(spark, data_dir, "documents"))
