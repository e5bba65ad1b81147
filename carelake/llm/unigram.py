"""Subword encoding by the most likely split, and decoding back to text.

The pieces of a vocabulary file lie in a double-array trie over their UTF-8
bytes. A word's best split is found by Viterbi search over the pieces' log
probabilities; characters without a piece become one byte piece per UTF-8 byte.
A mark stands for each space, and one more is put before the text.

A vocabulary made by merging stores the order of its merges where probabilities
belong. They are therefore estimated from how often each piece occurs in all the
texts at hand, split by the merges.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import end_to_end, slices, table, texts_of, tokenizer_file

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
SHORT_WORD = 40  # characters; longer words are split one by one
TOGETHER = 20_000  # short words split at a time
SLICE = 4_000_000  # bytes of text handled at a time
TRIES = 64  # places tried for a state with one child; fewer for more children
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class DoubleArray:
    """Trie in two arrays: the child of state s by byte b is base[s] + b, if check there names s.

    The arrays hold plain 32-bit numbers, as every worker keeps a trie of its own.
    """

    def __init__(self, keys: dict[bytes, int]):
        self.base, self.check, self.value = array("i", [0]), array("i", [-1]), array("i", [-1])
        names = sorted(keys)
        free = behind = 1  # the first gap, and the first place behind all states
        queue = [(0, 0, len(names), 0)]  # state, its keys from-to, depth
        while queue:
            state, low, high, depth = queue.pop()
            if len(names[low]) == depth:
                self.value[state] = keys[names[low]]
                low += 1
            if low == high:
                continue
            groups, at = [], low
            while at < high:
                to, byte = at, names[at][depth]
                while to < high and names[to][depth] == byte:
                    to += 1
                groups.append((byte, at, to))
                at = to
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            # a few tries near the first gap, else behind all states, where there is always room
            first = max(1, free - groups[0][0])
            base = next((s for s in range(first, first + TRIES // len(groups) ** 2 + 1) if all(
                s + b >= len(self.check) or self.check[s + b] < 0 for b, _, _ in groups)), max(1, behind - groups[0][0]))
            behind = max(behind, base + groups[-1][0] + 1)
            grow = base + 256 - len(self.check)
            if grow > 0:
                for column, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                    column.extend(array("i", [empty]) * grow)
            self.base[state] = base
            for byte, at, to in groups:
                self.check[base + byte] = state
                queue.append((base + byte, at, to, depth + 1))


def words_of(text: str) -> list[str]:
    """Words of a normalised text without the mark before each; further marks stay with the word they precede."""
    if SPACE * 2 in text:
        return [word[1:] for word in _WORDS.findall(text)]
    return text.split(SPACE)[1:]


class Unigram:
    """Encodes and decodes with the pieces of one vocabulary file, scored by their counts."""

    def __init__(self, path: str, counts: np.ndarray):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.scores = np.log((counts + 0.5) / (counts.sum() + 0.5 * size)).tolist()
        plain = [i for i in range(size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in plain):
            raise ValueError("the vocabulary has pieces that reach over a space; words can't be split by themselves")
        if model.normalize("a") != SPACE + "a":
            raise ValueError("the vocabulary puts no mark before a text")
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids) if model.is_byte(i)}
        self.unknown = min(self.scores[i] for i in plain) - UNKNOWN_PENALTY
        self.trie = DoubleArray({self.pieces[i].encode(): i for i in plain})
        self.longest = max(len(self.pieces[i].encode()) for i in plain)
        self.columns = [np.frombuffer(c, np.int32) for c in (self.trie.base, self.trie.check, self.trie.value)] + [
            np.array(self.scores), np.array(self.byte_ids)]

    def split(self, word: str) -> list[int]:
        """Ids of the best split of a word; of equal ones, the one whose last pieces begin first."""
        text = word.encode("utf-8", "replace")
        size = len(text)
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        best = [float("-inf")] * (size + 1)  # score of the best split up to here, start and id of its last piece
        best[0] = 0.0
        begin, last = [0] * (size + 1), [-1] * (size + 1)
        at = 0
        while at < size:
            lead, so_far = text[at], best[at]
            char_end = at + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            state, end, whole_char = 0, at, False
            for byte in text[at:at + self.longest]:
                child = base[state] + byte
                if check[child] != state:
                    break
                state = child
                end += 1
                piece = value[state]
                if piece >= 0:
                    score = so_far + scores[piece]
                    if score > best[end]:
                        best[end], begin[end], last[end] = score, at, piece
                    if end == char_end:
                        whole_char = True
            if not whole_char and so_far + self.unknown > best[char_end]:
                best[char_end], begin[char_end], last[char_end] = so_far + self.unknown, at, -1
            at = char_end
        ids, end = [], size
        while end:
            start, piece = begin[end], last[end]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[start:end])]
            end = start
        return ids[::-1]

    def split_together(self, words: list[str]) -> list[bytes]:
        """Ids of the best splits of many short words, each step of the search taken in all of them at once."""
        base, check, value, scores, byte_ids = self.columns
        data, limits = end_to_end(pa.array(words, pa.string()))
        best = np.full(len(data), -np.inf)  # score of the best split up to and with this byte, start and id of its last piece
        begin, last = np.zeros(len(data), np.int64), np.full(len(data), -1)

        def improve(end: np.ndarray, start: np.ndarray, piece: np.ndarray | int, score: np.ndarray) -> None:
            better = score > best[end]
            at = end[better]
            best[at], begin[at], last[at] = score[better], start[better], piece[better] if isinstance(piece, np.ndarray) else piece

        for offset in range(int(np.diff(limits).max(initial=0))):
            inside = limits[:-1] + offset < limits[1:]
            start, stop = limits[:-1][inside] + offset, limits[1:][inside]
            lead = data[start]
            whole = (lead & 0xC0) != 0x80  # pieces begin with whole characters
            start, stop, lead = start[whole], stop[whole], lead[whole]
            so_far = best[start - 1] if offset else np.zeros(len(start))
            char_size = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
            known_char = np.zeros(len(start), bool)
            going, state = np.arange(len(start)), np.zeros(len(start), np.int64)
            for depth in range(self.longest):
                more = start[going] + depth < stop[going]
                going, state = going[more], state[more]
                child = base[state] + data[start[going] + depth]
                more = check[child] == state
                going, state = going[more], child[more]
                if not len(going):
                    break
                ends = value[state] >= 0
                those, piece = going[ends], value[state[ends]]
                improve(start[those] + depth, start[those], piece, so_far[those] + scores[piece])
                known_char[those[char_size[those] == depth + 1]] = True
            rest = ~known_char
            improve((start + char_size - 1)[rest], start[rest], -1, so_far[rest] + self.unknown)
        ids = np.full(len(data), -1)  # of the piece that begins at a byte
        filled = limits[1:] > limits[:-1]
        first, end = limits[:-1][filled], limits[1:][filled] - 1
        while len(end):
            start, piece = begin[end], last[end]
            ids[start] = piece
            for k in range(4):
                single = (start + k)[(piece < 0) & (start + k <= end)]
                ids[single] = byte_ids[data[single]]
            more = start > first
            first, end = first[more], start[more] - 1
        used = ids >= 0
        raw, cuts = ids[used].astype("<u4").tobytes(), (4 * np.append(0, np.cumsum(used))[limits]).tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of every text; each different word is split once."""
        lines = [words_of(text) for text in self.model.normalize(texts)] if texts else []
        different = set().union(*lines)
        short = sorted((word for word in different if len(word) < SHORT_WORD), key=len)
        ids = {}
        for at in range(0, len(short), TOGETHER):
            block = short[at:at + TOGETHER]
            ids.update(zip(block, self.split_together([SPACE + word for word in block])))
        for word in different.difference(short):
            ids[word] = np.array(self.split(SPACE + word), "<u4").tobytes()
        return [b"".join(map(ids.__getitem__, line)) for line in lines]

    def decode(self, ids: bytes) -> str:
        """Text of some ids; byte pieces are joined to characters, invalid bytes become U+FFFD."""
        out = b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return out.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")

    @functools.cached_property
    def _bytes(self) -> list[bytes]:
        return [bytes([self.byte_of[i]]) if i in self.byte_of else p.encode() for i, p in enumerate(self.pieces)]


@functools.lru_cache(maxsize=1)
def _unigram(path: str, counts: bytes) -> Unigram:
    return Unigram(path, np.frombuffer(counts, np.int64))


def piece_counts(texts: DataFrame, text: str = "text", model: str = "piece_bpe_32k.model", folder: str | None = None) -> np.ndarray:
    """How often every piece occurs in all texts when the vocabulary's merges split them; one count per id."""
    from sentencepiece import SentencePieceProcessor

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_file=tokenizer_file(model, folder))
        mark, totals = [library.piece_to_id(SPACE)], np.zeros(library.vocab_size(), np.int64)
        for whole in batches:
            for batch in slices(whole, "text", SLICE):
                words = Counter()
                for line in library.normalize(texts_of(batch.column("text"))):
                    words.update(words_of(line))
                ids = [found or mark for found in library.encode(list(words), num_threads=1)] if words else []
                times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(x) for x in ids])
                np.add.at(totals, np.fromiter((i for x in ids for i in x), np.int64, len(times)), times)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["piece", "n"])

    found = texts.select(F.col(text).alias("text")).mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = np.zeros(SentencePieceProcessor(model_file=tokenizer_file(model, folder)).vocab_size(), np.int64)
    for piece, n in found.collect():  # at most one row per piece of the vocabulary
        counts[piece] = n
    return counts


def encode_pieces(texts: DataFrame, key: str = "doc_id", text: str = "text", model: str = "piece_bpe_32k.model",
                  folder: str | None = None) -> DataFrame:
    """Key, ``n_pieces``, ``ids`` and ``decoded`` (the text made of the ids again) of every row.

    A null text counts as empty and has no ids. The decoded text equals the
    original, but for the vocabulary's own space mark, which comes back as a
    space. Keys may be null or repeated; other columns are ignored. The texts are
    read twice, first to count pieces.
    """
    counts = piece_counts(texts, text, model, folder).tobytes()
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _unigram(tokenizer_file(model, folder), counts)
        for whole in batches:
            for batch in slices(whole, "text", SLICE):
                ids = codec.encode(texts_of(batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([codec.decode(x) for x in ids], pa.string())], ["key", "n_pieces", "ids", "decoded"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_pieces long, ids binary, decoded string").withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: number of pieces, checksums of the ids and of the decoded text."""
    return encode_pieces(table(spark, data_dir, "documents")).select(
        "doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), F.sha2("decoded", 256).alias("decoded_sha256"))
