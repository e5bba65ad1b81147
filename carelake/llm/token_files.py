"""Token-id files: canonical length-limited Huffman codes in independent blocks.

The files are a Parquet folder, one row per block of whole documents, so they
can be written and read on any store that Spark reaches. A block has the codes
of its ids as one bit string and the bit offset of every 128th id; decoding can
begin at any of these checkpoints, and all of them are decoded side by side.
The code lengths are derived from the counts of ids in all documents and lie
beside the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.byte_tokens import byte_tokens
from carelake.llm.common import slices, table, written
from carelake.session import new_run_dir

LONGEST_CODE = 20
CHECKPOINT = 128  # ids between two bit offsets
BLOCK = 65_536  # ids after which a block is closed


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge); 0 for ids that don't occur."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        weights = np.concatenate([single, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(single))  # which of the sorted items are single ids
        weights = weights[order]
        packages = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(1)
    chosen = 2 * len(used) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:chosen].sum())
        lengths[used[:singles]] += 1
        chosen = 2 * (chosen - singles)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Canonical codes: shorter first, then by id; and the table that decodes them."""

    lengths: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> "Codebook":
        codes, used = np.zeros(len(lengths), np.uint64), np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        steps = np.left_shift(1, LONGEST_CODE - lengths[order])
        begins = np.concatenate([[0], np.cumsum(steps)[:-1]]) if len(order) else np.zeros(0, np.int64)
        codes[order] = begins >> (LONGEST_CODE - lengths[order])
        return cls(lengths, codes)

    def decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for every possible next ``LONGEST_CODE`` bits."""
        used = np.flatnonzero(self.lengths)
        order = used[np.lexsort((used, self.lengths[used]))]
        repeats = np.left_shift(1, LONGEST_CODE - self.lengths[order])
        ids, bits = np.zeros(1 << LONGEST_CODE, np.uint32), np.ones(1 << LONGEST_CODE, np.int64)
        filled = int(repeats.sum())
        ids[:filled] = np.repeat(order, repeats)
        bits[:filled] = np.repeat(self.lengths[order], repeats)
        return ids, bits

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bit string of some ids and its checkpoints (little-endian unsigned 32-bit bit offsets)."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        at = ends - bits
        shifted = self.codes[ids] << (64 - bits - (at & 31)).astype(np.uint64)
        word, size = at >> 5, int(ends[-1] >> 5) + 2 if len(ids) else 0
        words = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), size)
        words += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        packed = words.astype(">u4").tobytes()[:(int(ends[-1]) + 7) // 8 if len(ids) else 0]
        return packed, at[::CHECKPOINT].astype("<u4").tobytes()


def decode(blocks: list[tuple[bytes, bytes, int]], decoding: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Ids of several blocks (bit string, checkpoints, number of ids), all checkpoints in step."""
    names, bits = decoding
    data = np.frombuffer(b"".join(b[0] for b in blocks) + bytes(LONGEST_CODE * CHECKPOINT // 8 + 8), np.uint8)
    windows = np.ndarray(len(data) - 3, ">u4", buffer=data, strides=(1,))
    bases = np.cumsum([0, *(8 * len(b[0]) for b in blocks)])[:-1]
    at = np.concatenate([np.frombuffer(b[1], "<u4").astype(np.int64) + base for b, base in zip(blocks, bases)])
    out = np.empty((len(at), CHECKPOINT), np.uint32)
    last = 8 * (len(data) - 4)
    for step in range(CHECKPOINT):
        window = windows[at >> 3].astype(np.int64)
        index = (window >> (32 - LONGEST_CODE - (at & 7))) & ((1 << LONGEST_CODE) - 1)
        out[:, step] = names[index]
        at = np.minimum(at + bits[index], last)
    lanes = np.cumsum([0, *(len(b[1]) // 4 for b in blocks)])
    return [out[lanes[k]:lanes[k + 1]].ravel()[:b[2]] for k, b in enumerate(blocks)]


def write_token_files(texts: DataFrame, path: str, key: str = "doc_id", text: str = "text", end_id: int = 0,
                      tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Encode every text, end it with ``end_id`` and write all ids in ascending order of the keys.

    Null texts are empty and have the end id alone; rows with a null key come
    first; rows with equal keys keep no particular order. Other columns are
    ignored. ``path`` gets the folders ``blocks`` and ``codebook``.
    """
    spark = texts.sparkSession
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = byte_tokens(tokenizer, folder), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in slices(whole, "text", 4_000_000):
                found, own = encoder.encode(batch.column("text"))
                ids = np.insert(found, own[1:], end_id).astype("<u4")
                own += np.arange(len(own))
                sizes, limits = np.diff(own), before + own
                before = int(limits[-1])
                # the ids' four bytes lie in planes of their own, which compress well
                bytes_of = ids.view(np.uint8).reshape(-1, 4)
                planes = [bytes_of[a:b].T.tobytes() for a, b in zip(own[:-1].tolist(), own[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array([part] * len(planes), pa.int32()), pa.array(limits[:-1]),
                     pa.array(sizes), pa.array(planes, pa.binary())], ["key", "part", "before", "size", "planes"])

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    tokens = written(ordered.mapInArrow(encode, f"key {kind}, part int, before long, size long, planes binary"),
                     "token-ids")

    def ids_of(column: pa.Array) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint32), *(
            np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view("<u4").ravel()
            for x in column.to_pylist())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(ids_of(batch.column("planes")), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    # the vocabulary bounds these rows, and the number of parts the next ones
    counted = tokens.select("planes").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in counted), default=0) + 1, np.int64)
    for r in counted:
        counts[r.id] = r.n
    book = Codebook.of(code_lengths(counts))
    parts = sorted((r.part, r.size) for r in tokens.groupBy("part").agg(F.sum("size").alias("size")).collect())
    starts = dict(zip([p for p, _ in parts], np.cumsum([0, *(n for _, n in parts)]).tolist()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, size = (batch.column(c).to_numpy() for c in ("part", "size"))
            before = batch.column("before").to_numpy()
            at, rows_out = 0, []
            while at < len(batch):
                to = at + 1
                while to < len(batch) and part[to] == part[at] and before[to] - before[at] < BLOCK:
                    to += 1
                bits, offsets = book.encode(ids_of(batch.column("planes").slice(at, to - at)))
                rows_out.append((starts[int(part[at])] + int(before[at]), batch.column("key").slice(at, to - at).to_pylist(),
                                 size[at:to].tolist(), offsets, bits))
                at = to
            if rows_out:
                start, keys, sizes, offsets, bits = zip(*rows_out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(start, pa.int64()), pa.array(keys, pa.list_(batch.column("key").type)),
                     pa.array(sizes, pa.list_(pa.int64())), pa.array(offsets, pa.binary()), pa.array(bits, pa.binary())],
                    ["start", "keys", "sizes", "checkpoints", "codes"])

    tokens.mapInArrow(blocks, f"start long, keys array<{kind}>, sizes array<long>, checkpoints binary, codes binary"
                      ).write.parquet(f"{path}/blocks")
    used = np.flatnonzero(book.lengths)
    spark.createDataFrame([(int(i), int(book.lengths[i])) for i in used], "id long, bits int"
                          ).coalesce(1).write.parquet(f"{path}/codebook")
    return path


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document in the files."""
    stored = spark.read.parquet(f"{path}/blocks")
    lengths = {r.id: r.bits for r in spark.read.parquet(f"{path}/codebook").collect()}
    sizes_of_codes = np.zeros(max(lengths, default=0) + 1, np.int64)
    sizes_of_codes[list(lengths)] = list(lengths.values())
    kind = stored.schema["keys"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoding = Codebook.of(sizes_of_codes).decoding_table()
        for whole in batches:
            for batch in slices(whole, "codes", 1_000_000):
                sizes = batch.column("sizes").to_pylist()
                ids = np.concatenate(decode(list(zip(batch.column("codes").to_pylist(),
                                                     batch.column("checkpoints").to_pylist(), map(sum, sizes))), decoding))
                flat = np.array([n for s in sizes for n in s], np.int64)
                limits = np.concatenate([[0], np.cumsum(flat)])
                start = np.concatenate([b + np.cumsum([0, *s[:-1]]) for b, s in zip(batch.column("start").to_pylist(), sizes)])
                raw = pa.py_buffer(ids.astype("<u4").tobytes())
                values = pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer((4 * limits).astype(np.int32)), raw])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys").flatten(), pa.array(start.astype(np.int64)), pa.array(flat), values],
                    ["key", "start", "n_tokens", "ids"])

    return stored.mapInArrow(read, f"key {kind}, start long, n_tokens long, ids binary").withColumnRenamed("key", key)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids as token files, read them back, and list each document's place and checksum."""
    path = write_token_files(table(spark, data_dir, "documents"), new_run_dir(spark, "token-files"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
