"""Token counts by byte-pair merging, without producing ids.

Each word is a linked list of symbols with a heap of its adjacent pairs. The
pair of lowest rank is merged until no pair of the vocabulary is left. The
count is the number of initial symbols less the number of merges; characters
outside the vocabulary count as one symbol per UTF-8 byte.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import table, texts_of, tokenizer_file

SPACE = "▁"  # the vocabulary's mark for a space
KNOWN_WORDS = 1_000_000
LONGEST_WORD = 40
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def count_merged(word: str, ranks: dict[str, float]) -> int:
    """Number of pieces that merging leaves of one word."""
    size = len(word)
    count = sum(1 if c in ranks else len(c.encode("utf-8", "replace")) for c in word)
    if size < 2:
        return count
    symbols: list[str] = list(word)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], at, 2) for at in range(size - 1) if (pair := word[at:at + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, length = heapq.heappop(heap)
        right = after[left]
        if not symbols[left] or right >= size or len(symbols[left]) + len(symbols[right]) != length:
            continue  # one of the two was merged with another neighbour meanwhile
        symbols[left] += symbols[right]
        symbols[right] = ""
        count -= 1
        after[left] = follower = after[right]
        if follower < size:
            before[follower] = left
            pair = symbols[left] + symbols[follower]
            if pair in ranks:
                heapq.heappush(heap, (ranks[pair], left, len(pair)))
        if (leader := before[left]) >= 0:
            pair = symbols[leader] + symbols[left]
            if pair in ranks:
                heapq.heappush(heap, (ranks[pair], leader, len(pair)))
    return count


class MergeCounter:
    """Counts the pieces of whole texts under one byte-pair vocabulary file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.vocab_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            raise ValueError("the vocabulary has pieces that reach over a space; words can't be merged by themselves")
        self.known: dict[str, int] = {}  # count of the space mark and a word

    def _learn(self, words: set[str]) -> None:
        for word in words:
            self.known[word] = count_merged(SPACE + word, self.ranks)

    def count(self, texts: list[str]) -> list[int]:
        """Pieces of every text; no begin, end or other special pieces."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        out = []
        for text in self.model.normalize(texts) if texts else []:
            if not text:
                out.append(0)
            elif SPACE * 2 in text or text[0] != SPACE:
                out.append(sum(count_merged(word, self.ranks) for word in _WORDS.findall(text)))
            else:
                words = text[1:].split(SPACE)
                new = set(words).difference(self.known)
                self._learn({w for w in new if len(w) <= LONGEST_WORD})
                long = {w: count_merged(SPACE + w, self.ranks) for w in new if len(w) > LONGEST_WORD}
                out.append(sum([long[w] if w in long else self.known[w] for w in words]) if long
                           else sum(map(self.known.__getitem__, words)))
        return out


@functools.lru_cache(maxsize=2)
def _counter(name: str, folder: str | None) -> MergeCounter:
    return MergeCounter(tokenizer_file(name, folder))


def count_tokens(texts: DataFrame, key: str = "doc_id", text: str = "text", model: str = "piece_bpe_32k.model",
                 folder: str | None = None) -> DataFrame:
    """Key, UTF-8 bytes and tokens of every row; one output row per input row.

    A null text counts as empty (0 bytes, 0 tokens). Keys may be null or
    repeated. Other columns are ignored.
    """
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model, folder)
        for batch in batches:
            values = texts_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([len(v.encode("utf-8", "replace")) for v in values], pa.int64()),
                 pa.array(counter.count(values), pa.int64())], ["key", "n_bytes", "n_tokens"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, data_dir: str, context: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    return (count_tokens(table(spark, data_dir, "documents"))
            .withColumn("over_limit", F.col("n_tokens") > context))
