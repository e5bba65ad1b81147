"""Packing of examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens. The
next example is the one whose demands have the largest dot product with the
room that is left, so the scarcer a resource, the less of it is asked for. When
nothing fits whole, an example is cut to fill the gap.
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
from carelake.llm.common import slices, small_batches, table

POOL = 1024  # examples that compete for the room of a sequence
SLICE = 1_000_000  # bytes of text encoded at a time; what that needs besides is many times as large


@dataclass(frozen=True)
class Limits:
    """Room of one sequence."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class Packer:
    """Places examples in sequences; ``demand`` has one row per waiting example."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, 1, limits.loss_tokens], np.int64)
        self.segments = limits.segments
        self.start: list[int] = []  # per waiting example: tokens already placed,
        self.silent: list[int] = []  # where its loss-bearing tokens begin,
        self.size: list[int] = []  # and its length
        self.name: list[object] = []

    def add(self, name: object, size: int, silent: int = 0) -> None:
        """Let an example of ``size`` tokens wait; the first ``silent`` ones bear no loss."""
        self.name.append(name)
        self.start.append(0)
        self.silent.append(silent)
        self.size.append(size)

    def sequences(self, least: int) -> Iterator[list[tuple[object, int, int]]]:
        """Filled sequences as (name, start, length), until fewer than ``least`` examples wait."""
        start, silent, size = (np.array(x, np.int64) for x in (self.start, self.silent, self.size))
        waiting = np.ones(len(size), bool)
        left = len(size)
        tokens = size - start
        loss = size - np.maximum(silent, start)
        share = 1 / np.maximum(self.limits, 1)
        while left and left >= least:
            room, segments, placed = self.limits.copy(), self.segments, []
            while room[0] and segments and left:
                fits = waiting & (tokens <= room[0]) & (loss <= room[2])
                if segments == 1 and room[0] > 1:
                    fits &= tokens == room[0]  # the last segment is cut to fill the sequence, if one is long enough
                if fits.any():
                    score = tokens * (room[0] * share[0] ** 2) + loss * (room[2] * share[2] ** 2)
                    at = int(np.argmax(np.where(fits, score, -1.0)))
                    length = int(tokens[at])
                else:
                    at = int(np.argmax(np.where(waiting, tokens, -1)))
                    quiet = max(0, int(silent[at] - start[at]))
                    length = int(min(tokens[at], room[0], quiet + room[2]))
                    if not length:
                        break
                placed.append((self.name[at], int(start[at]), length))
                used = max(0, int(start[at]) + length - max(int(silent[at]), int(start[at])))
                room -= (length, 0, used)
                segments -= 1
                start[at] += length
                tokens[at] -= length
                loss[at] -= used
                if not tokens[at]:
                    waiting[at] = False
                    left -= 1
            yield placed
        keep = np.flatnonzero(waiting).tolist()
        self.name = [self.name[k] for k in keep]
        self.start, self.silent, self.size = start[keep].tolist(), silent[keep].tolist(), size[keep].tolist()


def pack(examples: DataFrame, key: str = "doc_id", text: str = "text", prompt: str | None = None,
         limits: Limits = Limits(), end_id: int = 1, tokenizer: str = "byte_bpe_50k.json",
         folder: str | None = None) -> DataFrame:
    """Pack every row's tokens into sequences; one output row per piece of an example.

    An example is the ids of ``prompt`` (if given; they bear no loss), of
    ``text``, and the end id; null texts are empty. Each id lies in exactly one
    piece. Columns: key, ``start`` (the example's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every task packs its own
    rows, without a shuffle, and leaves at most one sequence short for want of
    tokens. Keys may be null or repeated; other columns are ignored.
    """
    small_batches(examples.sparkSession)
    rows = examples.select(F.col(key).alias("key"), F.col(text).alias("text"),
                           (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"))
    end = np.array([end_id], "<u4").tobytes()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, number = byte_tokens(tokenizer, folder), Packer(limits), 0
        first = TaskContext.get().partitionId() << 36

        def filled(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal number
            out: list[tuple] = []
            for sequence in packer.sequences(least):
                offset = 0
                for (name, ids), start, length in sequence:
                    out.append((name, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                                first + number, offset))
                    offset += length
                number += 1
            if out:
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], key_type), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                     pa.array(columns[3], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[4:])],
                    ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for whole in batches:
            key_type = whole.column("key").type
            for batch in slices(whole, "text", SLICE):
                (asked, upto), (ids, ends) = (encoder.encode(batch.column(c)) for c in ("prompt", "text"))
                for k, name in enumerate(batch.column("key").to_pylist()):
                    before = asked[upto[k]:upto[k + 1]].tobytes()
                    example = before + ids[ends[k]:ends[k + 1]].tobytes() + end
                    packer.add((name, example), len(example) // 4, len(before) // 4)
                    if len(packer.name) == 2 * POOL:
                        yield from filled(POOL)
        if packer.name:
            yield from filled(1)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(place, f"key {kind}, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long").withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    return pack(table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
