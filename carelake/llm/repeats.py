"""Removal of byte strings that occur more than once in a corpus.

Windows of the given length are compared through their bucket names (see
``bucket_names``). Equal windows have an anchor of equal name at the same
offset, so only runs of windows whose anchor occurs again can hold a repeat:

1. Every document is described by its runs. Equal runs are summed up; those that
   occur more than once are repeats as a whole, however many copies there are.
2. What is left are different runs around the same anchor, which may share some
   windows. One run of each kind is refined into parts of eight neighbouring
   windows, in step with the anchor. A part is named by the text that all its
   windows have in common: if that occurs once, none of them is a repeat; if all
   parts of that name are equal, all are.
3. The few parts that are still undecided are refined into single windows.

Buckets are only ever counted, never gathered, so a string that a large share
of all documents have needs no more memory or time than any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.bucket_names import all_windows, refine, window_runs
from carelake.llm.common import end_to_end, numbered, slices, table, written

STEPS = (8, 1)  # windows of a part, step by step
CHUNK = 500_000  # bytes of text handled at a time
BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f"))
WIDE_BLANK = re.compile("|".join("\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000").encode())


def _runs(rows: DataFrame, length: int) -> DataFrame:
    """The runs of all rows; ``run`` names the text that a run covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", CHUNK):
                found = window_runs(*end_to_end(batch.column("text")), length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(found["doc"])), pa.array(found["start"].astype(np.int64)),
                     pa.array(found["windows"].astype(np.int32)), pa.array(found["ahead"].astype(np.int32)),
                     pa.array(found["anchor"]), _run_names(found["first"], found["last"], found["windows"])],
                    ["row", "start", "windows", "ahead", "anchor", "run"])

    return rows.select("row", "text").mapInArrow(
        run, "row long, start long, windows int, ahead int, anchor long, run long")


def _run_names(first: np.ndarray, last: np.ndarray, windows: np.ndarray) -> pa.Array:
    """Names of the texts that runs cover, from their first and last windows and their number."""
    name = refine(refine(first.view(np.uint64), last.view(np.uint64)), windows.astype(np.uint64))
    return pa.array(name.view(np.int64))


def _parts(texts: DataFrame, runs: DataFrame, length: int, size: int) -> DataFrame:
    """Cut runs into parts of up to ``size`` windows, at multiples of ``size`` bytes from the anchor.

    ``core`` names the text that all windows of a whole part would have in
    common, ``run`` the text that the part covers.
    """
    lists = runs.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "ahead")).alias("runs"))
    joined = texts.join(lists, "row").select("row", "key", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", CHUNK):
                yield refined(batch)

    def refined(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, limits = end_to_end(batch.column("text"))
        lists_ = batch.column("runs")
        document = np.repeat(np.arange(len(batch)), lists_.value_lengths().to_numpy())
        start, windows, ahead = (lists_.flatten().field(c).to_numpy().astype(np.int64) for c in ("start", "windows", "ahead"))
        begin, raw = limits[document] + start, data.tobytes()
        pieces = np.frombuffer(b"".join([raw[a:b] for a, b in zip(begin.tolist(), (begin + windows + length - 1).tolist())]), np.uint8)
        piece_at = np.cumsum(windows + length - 1) - (windows + length - 1)
        owner = np.repeat(np.arange(len(windows)), windows)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        part = (ahead[owner] - place) // size
        fresh = np.ones(len(owner), bool)
        fresh[1:] = (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
        heads = np.flatnonzero(fresh)
        counts = np.diff(np.append(heads, len(owner)))
        own, first = owner[heads], place[heads]
        names = all_windows(pieces, length)
        at = piece_at[own] + first
        cores = names[at] if size == 1 else all_windows(pieces, length - size + 1)[piece_at[own] + ahead[own] - size * part[heads]]
        return pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(document[own])), pa.array(start[own] + first), pa.array(counts.astype(np.int32)),
             pa.array((ahead[own] - first).astype(np.int32)), pa.array(cores), _run_names(names[at], names[at + counts - 1], counts)],
            ["row", "start", "windows", "ahead", "core", "run"])

    return joined.mapInArrow(cut, "row long, start long, windows int, ahead int, core long, run long")


def _short_passages(rows: DataFrame, words: int, length: int) -> DataFrame:
    """All strings of ``words`` whole words that take less than ``length`` bytes; ``name`` names their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", CHUNK):
                yield passages(batch)

    def passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, limits = end_to_end(batch.column("text"))
        raw = data.tobytes()
        solid = ~BLANK[np.frombuffer(WIDE_BLANK.sub(lambda blank: b" " * len(blank[0]), raw), np.uint8)]
        edge = np.zeros(len(raw) + 1, bool)  # between two bytes: a word begins or ends here
        edge[1:-1] = solid[1:] != solid[:-1]
        edge[limits] = True
        begins, ends = np.flatnonzero(edge[:-1] & solid), np.flatnonzero(edge[1:] & solid) + 1
        begins, ends = begins[:max(0, len(begins) - words + 1)], ends[words - 1:]
        document = np.searchsorted(limits, begins, "right") - 1
        short = (ends <= limits[document + 1]) & (ends - begins < length)
        begins, ends, document = begins[short], ends[short], document[short]
        names = [xxhash.xxh64_intdigest(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
        return pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(document)), pa.array(begins - limits[document]),
             pa.array((ends - begins).astype(np.int32)), pa.array(np.array(names, np.uint64).view(np.int64))],
            ["row", "start", "size", "name"])

    return rows.select("row", "text").mapInArrow(run, "row long, start long, size int, name long")


def _cut(text: bytes, repeats: list[dict], whole_characters: bool) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed, and the number of removed stretches."""
    kept, at, removed, spans = [], 0, 0, 0
    merged: list[list[int]] = []
    for begin, end in sorted((r["start"], r["start"] + r["size"]) for r in repeats):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    for begin, end in merged:
        while whole_characters and begin < end and text[begin] & 0xC0 == 0x80:
            begin += 1
        while whole_characters and begin < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if begin < end:
            kept.append(text[at:begin])
            at, removed, spans = end, removed + end - begin, spans + 1
    return b"".join([*kept, text[at:]]), removed, spans


def remove_repeats(texts: DataFrame, text: str = "text", length: int = 200, whole_characters: bool = False,
                   words: int | None = None) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Strings are compared within texts, never across their limits, and on the
    input, not on what is left; all occurrences go. Null texts are empty.
    Columns: ``row`` (a struct of all input columns but the text), ``kept``
    (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed stretches).
    With ``whole_characters``, a character that a stretch would cut in two stays.
    With ``words``, strings of that many whole words (between white space) that
    occur more than once go as well, however short they are.
    """
    if length < 64:
        raise ValueError("strings of under 64 bytes are too short for the anchors")
    others = [F.col(c) for c in texts.columns if c != text]
    rows = numbered(texts, "__row").select(F.col("__row").alias("row"), F.struct(*others).alias("key"),
                                           F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    runs = written(_runs(rows, length), "window-runs")
    # counts of anchors are written, too: Spark splits a frequent key only where it joins two tables, not their aggregates
    again = written(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    runs = written(runs.join(again, "anchor"), "runs-with-repeated-anchors")
    kinds = written(runs.groupBy("run").agg(  # not by anchor: a frequent one is split over tasks
        F.min("anchor").alias("anchor"), F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows", "ahead")).alias("at")), "run-kinds")
    repeats = runs.join(kinds.where("copies > 1").select("run"), "run").select("row", "start", "windows")
    several = written(kinds.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors-of-several-runs")
    unclear = kinds.join(several, "anchor").select("at.*")
    for size in STEPS:
        parts = _parts(rows, unclear, length, size)
        cores = parts.groupBy("core").agg(F.count("*").alias("n"), F.min("run").alias("low"), F.max("run").alias("high"))
        met = parts.join(cores.where("n > 1"), "core")
        repeats = repeats.union(met.where("low = high").select("row", "start", "windows"))
        unclear = met.where("low <> high").select("row", "start", "windows", "ahead")
    repeats = repeats.select("row", "start", (F.col("windows") + (length - 1)).alias("size"))
    if words:
        short = written(_short_passages(rows, words, length), "short-passages")
        again = written(short.groupBy("name").count().where("count > 1").select("name"), "repeated-short-passages")
        repeats = repeats.union(short.join(again, "name").select("row", "start", "size"))
    lists = repeats.groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("repeats"))
    joined = rows.join(lists, "row", "left").select("row", "key", "text", "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("text").to_pylist()
            done = [_cut(v, r or [], whole_characters) for v, r in zip(values, batch.column("repeats").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([d[0] for d in done], pa.binary()), pa.array([len(v) for v in values], pa.int64()),
                 pa.array([d[1] for d in done], pa.int64()), pa.array([d[2] for d in done], pa.int64())],
                ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(cut, T.StructType([
        T.StructField("row", rows.schema["key"].dataType), T.StructField("kept", T.BinaryType()),
        *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))]))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document recurs elsewhere in strings of 200 bytes, and a checksum of the rest."""
    return remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
