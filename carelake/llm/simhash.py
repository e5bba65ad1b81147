"""Near-duplicate documents by SimHash, found with the generalised pigeonhole principle.

The 64 bits are grouped into partitions of correlated bits. If the partitions'
thresholds t add up so that the sum of (t + 1) is the distance limit plus one,
two fingerprints within the limit agree in at least one partition up to its
threshold. Dynamic programming spends the thresholds where the fewest probes
and candidates are expected. Every fingerprint then probes the partition values
within its thresholds, and candidates are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import table, written
from carelake.llm.components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """SimHash of one text: a bit is set if it is set in over half the shingles' hashes."""
    words = text.lower().split()  # of bytes: only A-Z changes, only ASCII white space separates
    if not words:
        return 0
    line, n = b" ".join(words), words_per_shingle
    if len(words) <= n:
        hashes = [xxhash.xxh64_intdigest(line, SEED)]
    else:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        begins = ends - sizes
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], SEED) for a, b in zip(begins[:len(words) - n + 1].tolist(), ends[n - 1:].tolist())]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.array(hashes[at:at + 65_536], "<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, key: str, text: str, words_per_shingle: int) -> DataFrame:
    """``key`` and ``print`` (64 bits as a signed long) of every row; a null text counts as empty."""
    rows = texts.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", words_per_shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             ["key", "print"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, print long")


@dataclass(frozen=True)
class Partition:
    """Some bits of the fingerprint and the distance up to which their values are probed (-1: not at all)."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """All changes of up to ``threshold`` bits."""
        return [_signed(sum(1 << b for b in some)) for n in range(self.threshold + 1) for some in combinations(self.bits, n)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each two bits are set together in them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column("print").to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
            together += bits.T @ bits
            n += len(bits)
        pair = np.arange(BITS * BITS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(np.append(together.ravel(), n).astype(np.int64))],
                                         ["pair", "n"])

    rows = prints.select("print").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    sums = np.zeros(BITS * BITS + 1)
    for r in rows:  # 4097 numbers, whatever the input
        sums[r.pair] = r.n
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def plan_partitions(n: int, together: np.ndarray, limit: int) -> list[Partition]:
    """Group correlated bits and allot thresholds so that few probes and candidates are expected per fingerprint."""
    share = together / max(n, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    correlation = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    differ = 2 * ones * (1 - ones)
    best: tuple[float, list[Partition]] | None = None
    for parts in range(1, limit + 2):
        groups, free = [], set(range(BITS))
        for k in range(parts):
            group = [max(free, key=lambda b: correlation[b, sorted(free)].sum())]
            free.discard(group[0])
            while len(group) < (BITS + k) // parts and free:
                closest = max(sorted(free), key=lambda b: correlation[b, group].sum())
                group.append(closest)
                free.discard(closest)
            groups.append(tuple(sorted(group)))
        costs = []
        for group in groups:
            distance = np.array([1.0])  # of this group's bits in two fingerprints
            for b in group:
                distance = np.convolve(distance, [1 - differ[b], differ[b]])
            costs.append([0.0, *(sum(comb(len(group), d) for d in range(t + 1)) + n * distance[:t + 1].sum()
                                 for t in range(limit + 1))])
        table_: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of (t + 1) so far
        for cost in costs:
            table_ = {total: min((table_[total - s][0] + cost[s], [*table_[total - s][1], s - 1])
                                 for s in range(total + 1) if total - s in table_ and s < len(cost))
                      for total in range(limit + 2) if any(total - s in table_ for s in range(total + 1))}
        cost, thresholds = table_[limit + 1]
        if best is None or cost < best[0]:
            best = cost, [Partition(g, t) for g, t in zip(groups, thresholds)]
    return best[1]


def links(prints: DataFrame, partitions: list[Partition], limit: int) -> DataFrame:
    """Pairs (a, b) of different fingerprints, a < b, that differ in at most ``limit`` bits."""
    used = [(k, p) for k, p in enumerate(partitions) if p.threshold >= 0]
    value = F.col("print")
    own = F.explode(F.array(*(F.struct(F.lit(k).alias("part"), value.bitwiseAND(F.lit(p.mask)).alias("value"))
                              for k, p in used)))

    def near_values(k: int, p: Partition) -> Column:
        return F.transform(F.lit(p.flips()).cast("array<long>"), lambda flip: F.struct(
            F.lit(k).alias("part"), value.bitwiseXOR(flip).bitwiseAND(F.lit(p.mask)).alias("value")))

    near = F.explode(F.concat(*(near_values(k, p) for k, p in used)))
    stored = prints.select(F.col("print").alias("b"), own.alias("at")).select("b", "at.part", "at.value")
    probes = prints.select(F.col("print").alias("a"), near.alias("at")).select("a", "at.part", "at.value")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= limit)
    return probes.join(stored, ["part", "value"]).where(close).select("a", "b").distinct()


def near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3,
                    limit: int = 3) -> DataFrame:
    """Key, ``print`` and ``component_id`` of every row.

    ``component_id`` is the smallest key that can be reached over fingerprints
    at most ``limit`` bits apart, the row's own included. Null and empty texts
    have fingerprint zero and are linked like any other. Rows with a null key
    get their component's smallest key, or null if it has none. Equal
    fingerprints are linked once, however many rows share them. Other columns
    are ignored.
    """
    rows = written(fingerprints(texts, key, text, words_per_shingle), "fingerprints")
    prints = written(rows.groupBy("print").agg(F.min("key").alias("key")), "distinct-fingerprints")
    partitions = plan_partitions(*bit_statistics(prints), limit)
    found = connected_components(links(prints, partitions, limit))
    rooted = prints.join(found.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "key", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    named = written(rooted.join(smallest, "root").select("print", "component_id"), "components")
    return rows.join(named, "print").select(F.col("key").alias(key), "print", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
