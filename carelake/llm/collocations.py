"""Phrases whose words occur together more often than apart.

Phrases are counted by direct addressing: the words of a chunk of text are
numbered by falling frequency, pairs of numbers are divided into square tiles,
and well-filled tiles are counted in dense arrays, all others as sorted
coordinates. Frequent pairs are then numbered by frequency in turn and counted
together with the word that follows them, and so on up to the longest phrase.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import table, written

CHUNK = 8_000_000  # bytes of text counted together
TILE = 512  # words on each side of a tile
RANKED_PARTS = 32
FILTER_BITS = 1 << 26  # 8 MB, whatever the number of phrases

WORD, SPACE, END = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = SPACE
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = END
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LONG_PARTS = re.compile(rb"(?s).{0,%d}(?:[.,;:!?\n-\r]|\Z)|[^.,;:!?\n-\r]+" % CHUNK)  # no phrase crosses their ends

# The strongest phrases of two and three words per language.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, list_filter(string_split_regex(piece, '[\x20\x09]+'), lambda w: w <> '') AS w FROM pieces
), places AS (
    SELECT lang, w, size, unnest(range(1, len(w) - size + 2)) AS p FROM words, (VALUES (1), (2), (3)) AS sizes(size)
), counts AS (
    SELECT lang, size, w[p:p + size - 1] AS words, CAST(count(*) AS HUGEINT) AS n FROM places GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE size > 1 AND n >= 10
), cuts AS (
    SELECT c.lang, c.words, c.n AS a, l.n AS l, r.n AS r, 1000000 * c.n * c.n // (l.n * r.n) AS score,
           row_number() OVER (PARTITION BY c.lang, c.words ORDER BY 1000000 * c.n * c.n // (l.n * r.n), k) AS place
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) AS c
    JOIN counts AS l ON l.lang = c.lang AND l.words = c.words[1:k]
    JOIN counts AS r ON r.lang = c.lang AND r.words = c.words[k + 1:]
), held AS (
    SELECT lang, words, max(n) AS n FROM (
        SELECT lang, n, unnest([words[1:2], words[2:3]]) AS words FROM candidates WHERE size = 3) GROUP BY ALL
), ranked AS (
    SELECT c.lang, row_number() OVER (PARTITION BY c.lang ORDER BY score DESC, a DESC, array_to_string(c.words, ' ')) AS rank,
           array_to_string(c.words, ' ') AS phrase, a, l, r, score
    FROM cuts AS c LEFT JOIN held AS h ON h.lang = c.lang AND h.words = c.words
    WHERE place = 1 AND coalesce(100 * h.n < 50 * a, true)
)
SELECT lang, rank, phrase, CAST(a AS BIGINT) AS a, CAST(l AS BIGINT) AS l, CAST(r AS BIGINT) AS r,
       CAST((SELECT sum(n) FROM counts AS c WHERE c.lang = ranked.lang AND size = 1) AS BIGINT) AS n, CAST(score AS BIGINT) AS score
FROM ranked WHERE rank <= 2000
"""


def tile_counts(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs; ``right`` numbers are below ``width``."""
    across = -(-width // TILE)
    tile = left // TILE * across + right // TILE
    names, where, sizes = np.unique(tile, return_inverse=True, return_counts=True)
    full = np.flatnonzero(sizes >= TILE * TILE // 4)  # so dense arrays take no more room than the pairs in them
    slots = np.full(len(names), -1)
    slots[full] = np.arange(len(full))
    slot = slots[where]
    dense = slot >= 0
    cells = np.bincount((slot[dense] * TILE + left[dense] % TILE) * TILE + right[dense] % TILE)
    found = np.flatnonzero(cells)
    tiles = names[full][found // (TILE * TILE)] if len(found) else found
    codes, counts = np.unique(left[~dense] * width + right[~dense], return_counts=True)
    return (np.concatenate([tiles // across * TILE + found // TILE % TILE, codes // width]),
            np.concatenate([tiles % across * TILE + found % TILE, codes % width]),
            np.concatenate([cells[found], counts]))


def by_frequency(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids numbered by falling frequency, and the old id of each number."""
    old = np.argsort(-np.bincount(ids, minlength=size), kind="stable")
    new = np.empty(size, np.int64)
    new[old] = np.arange(size)
    return new[ids], old


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number and piece of every word, and the words by number, the most frequent first."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    kinds = KINDS[data]
    edges = np.flatnonzero(np.diff(kinds == WORD, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    limits = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
        None, pa.py_buffer(limits), pa.py_buffer(data[kinds == WORD])]).dictionary_encode()
    ids, old = by_frequency(words.indices.to_numpy(zero_copy_only=False), len(words.dictionary))
    return ids, np.cumsum(kinds == END, dtype=np.int64)[starts], words.dictionary.take(pa.array(old))


def phrase_bits(names: np.ndarray, group: bytes) -> np.ndarray:
    """A place in the filter for phrases; ``names`` has one row of word hashes per phrase."""
    total = np.full(len(names), xxhash.xxh64_intdigest(group), np.uint64)
    for column in names.T:
        total = (total ^ column) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return (total % np.uint64(FILTER_BITS)).astype(np.int64)


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def phrases_of(text: bytes, group: bytes, size: int, frequent: np.ndarray | None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Phrases of ``size`` words with their counts; with ``size`` 2 also words and, as size 0, their total.

    Longer phrases are left out if the filter ``frequent`` lacks the phrase of
    one word less at their start or end.
    """
    ids, pieces, words = words_of(text)
    if not len(ids):
        return
    if size == 2:
        yield 0, pa.array([b""], pa.large_binary()), np.array([len(ids)])
        yield 1, words, np.bincount(ids)
    if len(ids) < size:
        return
    whole = pieces[size - 1:] == pieces[:len(pieces) - size + 1]
    if size > 2:
        own = hashes(words.to_pylist())[ids]
        places = phrase_bits(np.lib.stride_tricks.sliding_window_view(own, size - 1), group)
        known = (frequent[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
        whole &= known[:-1] & known[1:]
    at = np.flatnonzero(whole)
    if not len(at):
        return
    heads, spelled = ids[at], words
    for later in range(1, size):
        following = ids[at + later]
        if later < size - 1:
            codes, heads = np.unique(heads * len(words) + following, return_inverse=True)
            heads, old = by_frequency(heads, len(codes))
            codes = codes[old]
            spelled = pc.binary_join_element_wise(spelled.take(pa.array(codes // len(words))),
                                                  words.take(pa.array(codes % len(words))), pa.scalar(b" ", pa.large_binary()))
        else:
            first, last, counts = tile_counts(heads, following, len(words))
            yield size, pc.binary_join_element_wise(spelled.take(pa.array(first)), words.take(pa.array(last)),
                                                    pa.scalar(b" ", pa.large_binary())), counts


def phrase_counts(texts: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``grp, size, phrase, n`` over all texts, each phrase once per group."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = defaultdict(list)
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for group, parts in waiting.items():
                for words, phrases, counts in phrases_of(b"\n".join(parts), group.encode(), size, frequent):
                    for at in range(0, len(counts), 200_000):
                        n = counts[at:at + 200_000]
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(group, len(n)), pa.repeat(pa.scalar(words, pa.int32()), len(n)),
                             phrases.slice(at, len(n)).cast(pa.binary()), pa.array(n, pa.int64())], ["grp", "size", "phrase", "n"])
            waiting.clear()
            pa.default_memory_pool().release_unused()

        for batch in batches:
            for group, text in zip(batch.column("grp").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                for part in [text] if len(text) <= CHUNK else LONG_PARTS.findall(text):
                    waiting[group].append(part)
                    held += len(part)
                    if held >= CHUNK:
                        yield from counted()
                        held = 0
        yield from counted()

    return (texts.mapInArrow(count, "grp string, size int, phrase binary, n long")
            .groupBy("grp", "size", "phrase").agg(F.sum("n").alias("n")))


def filter_of(phrases: DataFrame) -> np.ndarray:
    """A fixed number of bits with those of all phrases set; others may be set too, which only costs time."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = np.array(batch.column("grp").to_pylist(), object)
            split = [p.split(b" ") for p in batch.column("phrase").to_pylist()]
            names = hashes([w for p in split for w in p]).reshape(len(split), -1) if split else np.zeros((0, 1), np.uint64)
            for group in set(groups):
                yield pa.RecordBatch.from_arrays([pa.array(phrase_bits(names[groups == group], group.encode()) + 1)], ["place"])

    blocks = (phrases.select("grp", "phrase").mapInArrow(places, "place long")
              .groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())  # at most 8 MB
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for block in blocks:
        bits[(block.block - 1) * len(block.bits):block.block * len(block.bits)] = np.frombuffer(block.bits, np.uint8)
    return bits


def collocations(documents: DataFrame, group: str = "lang", text: str = "text", longest: int = 3, least: int = 10,
                 inside: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of every group.

    Texts are split into pieces at punctuation and line ends and into words at
    spaces and tabs, A-Z in lower case; null texts are empty, a null group is
    ``und``. A phrase needs ``least`` occurrences. With ``a`` of them, ``l`` of its
    first words and ``r`` of the rest, it scores ``1000000 * a * a / (l * r)``,
    rounded down, at the cut where that is lowest. It goes if a longer phrase
    that holds it has at least ``inside`` percent of its occurrences. Columns: group, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the group), ``score``.
    """
    texts = documents.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grp"),
                             F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = written(phrase_counts(texts, 2).where((F.col("size") == 0) | (F.col("n") >= least)), "phrases-2")
    counts = found.where("size > 0")
    for size in range(3, longest + 1):
        frequent = filter_of(counts.where(F.col("size") == size - 1))
        counts = counts.unionByName(written(phrase_counts(texts, size, frequent).where(F.col("n") >= least), f"phrases-{size}"))
    counts = counts.withColumn("phrase", F.col("phrase").cast("string"))
    candidates = counts.where("size > 1").select("grp", "size", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("grp", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
                    part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")))
    first, rest = (counts.select("grp", F.col("phrase").alias(c), F.col("n").alias(n)) for c, n in (("first", "l"), ("rest", "r")))
    exact = [F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")]
    scored = (cuts.join(first, ["grp", "first"]).join(rest, ["grp", "rest"])
              .withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * exact[0] * exact[0])
              .withColumn("under", exact[1] * exact[2]).withColumn("score", F.expr("over div under"))
              .groupBy("grp", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")))

    holders = (candidates.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
               .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
               .groupBy("grp", part(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("a").alias("held")))
    kept = (scored.join(holders, ["grp", "phrase"], "left")
            .where(F.col("held").isNull() | (F.col("held") * 100 < F.col("cut.a") * inside)))
    order = (F.desc("cut.score"), F.desc("cut.a"), "phrase")
    part_rank, rank = (F.row_number().over(Window.partitionBy("grp", *parts).orderBy(*order))
                       for parts in ([F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))], []))
    return (kept.withColumn("rank", part_rank).where(F.col("rank") <= best)  # so no task ranks more than RANKED_PARTS times best
            .withColumn("rank", rank).where(F.col("rank") <= best)
            .join(found.where("size = 0").select("grp", F.col("n").alias("total")), "grp")
            .select(F.col("grp").alias(group), "rank", "phrase", "cut.a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two and three words in every language."""
    return collocations(table(spark, data_dir, "documents"))
