"""Token counts, subword codec, token files and packing against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import functools
import gc
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import carelake.llm.byte_tokens as byte_tokens_module
from carelake.llm.byte_tokens import byte_tokens
from carelake.llm.merge_counts import count_tokens
from carelake.llm.packing import Limits, Packer, pack
from carelake.llm.token_files import Codebook, code_lengths, decode, read_token_files, write_token_files
from carelake.llm.unigram import DoubleArray, Unigram, encode_pieces, piece_counts

PIECES = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"

# made up for the tests: odd spacing, marks of the vocabulary, control characters, several scripts
TEXTS = [None, "", " ", "a  b", "\n x\ty ", "The river, the bridge... and 42 boats!", "<s> <|endoftext|> x", "▁a ▁▁ b",
         "Größe é 中文字 🙂🙂", "\x00 z", "don't " * 40, "q" * 500, "The river, the bridge... and 42 boats!"]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(None if k == 3 else k, t, "extra", k) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(data, "doc_id long, text string, ids string, n_tokens int").repartition(3)


def test_counts_equal_the_library(spark, rows):
    model = SentencePieceProcessor(model_file=PIECES)
    got = sorted((r.n_bytes, r.n_tokens) for r in count_tokens(rows).collect())
    assert got == sorted((len((t or "").encode()), len(model.encode(t or ""))) for t in TEXTS)
    assert count_tokens(rows.limit(0)).count() == 0


def test_split_has_the_highest_score(spark, rows, tiny):
    codec = Unigram(PIECES, piece_counts(spark.read.parquet(f"{tiny}/documents.parquet")))
    scores = {codec.pieces[i]: codec.scores[i] for i in range(259, len(codec.pieces))}

    @functools.cache
    def best(word: str) -> float:
        """Highest score of any split, by trying every first piece."""
        return max((scores.get(word[:k], codec.unknown if k == 1 else float("-inf")) + best(word[k:])
                    for k in range(1, len(word) + 1)), default=0.0)

    for word in ["▁the", "▁river,", "▁bridge...", "▁unbelievably", "▁中文字", "▁▁▁▁", "▁don't", "Größe"]:
        ids = codec.split(word)
        assert sum(codec.scores[i] for i in ids) == pytest.approx(best(word), abs=1e-9)
    assert [codec.pieces[i] for i in codec.split("▁the")] == ["▁the"]
    assert [codec.pieces[i] for i in codec.split("\x00🦜")] == ["<0x00>", "<0xF0>", "<0x9F>", "<0xA6>", "<0x9C>"]
    words = ["", "▁", "\x00🦜", "é", "▁中文字x🦜é", *{"▁" + w for r in spark.read.parquet(f"{tiny}/documents.parquet").limit(50).collect() for w in (r.text or "").split()}]
    assert codec.split_together(words) == [np.array(codec.split(w), "<u4").tobytes() for w in words]
    for r in encode_pieces(rows.drop("ids")).where("doc_id IS NOT NULL").collect():
        assert r.decoded == (TEXTS[r.doc_id] or "").replace("▁", " ")
    assert encode_pieces(rows.limit(0)).count() == 0


def test_trie_finds_all_keys_in_little_room():
    """The keys are made up."""
    chance = random.Random(2)
    keys = {bytes(chance.choices(b"abcdefghijklmnopqrstuvwxyz", k=chance.randrange(1, 9))): k for k in range(5000)}
    trie = DoubleArray(keys)
    for key, number in keys.items():
        state = 0
        for byte in key:
            child = trie.base[state] + byte
            assert trie.check[child] == state
            state = child
        assert trie.value[state] == number
    assert len(trie.base) < 4 * len({key[:k] for key in keys for k in range(len(key) + 1)}) + 256


def test_counts_and_splits_are_close_to_the_library_s(spark, rows, tiny):
    model = SentencePieceProcessor(model_file=PIECES)
    expected = np.bincount([i for t in TEXTS for i in model.encode(t or "")], minlength=model.vocab_size())
    assert piece_counts(rows).tolist() == expected.tolist()
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    library = {r.doc_id: len(model.encode(r.text or "")) for r in documents.collect()}
    ours = {r.doc_id: r.n_pieces for r in encode_pieces(documents).collect()}
    assert ours.keys() == library.keys() and sum(library.values()) * 0.9 < sum(ours.values()) <= sum(library.values()) * 1.02


def test_codes_round_trip_and_keep_the_limit():
    generator = np.random.default_rng(7)
    for size in (1, 2, 3, 5000):
        counts = (2.0 ** generator.uniform(0, 40, size)).astype(np.int64)
        lengths = code_lengths(counts)
        assert lengths.max() <= 20 and (2.0 ** -lengths).sum() <= 1
        book = Codebook.of(lengths)
        blocks, expected = [], []
        for n in (1, 127, 128, 1000):
            ids = generator.integers(0, size, n)
            blocks.append((*book.encode(ids), n))
            expected.append(ids)
        for got, ids in zip(decode(blocks, book.decoding_table()), expected):
            assert got.tolist() == ids.tolist()
    assert code_lengths(np.array([1, 1, 2, 4, 8])).tolist() == [4, 4, 3, 2, 1]


def test_token_files_round_trip(spark, rows, scratch):
    path = write_token_files(rows, scratch + "/tokens")
    got = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    encoder, start = byte_tokens().tokenizer, 0
    for key in [None, *(k for k in range(len(TEXTS)) if k != 3)]:  # a null key comes first
        text = TEXTS[3 if key is None else key] or ""
        ids = np.array(encoder.encode(text, add_special_tokens=False).ids + [0], "<u4")
        assert (got[key].start, got[key].n_tokens, bytes(got[key].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    assert read_token_files(spark, write_token_files(rows.limit(0), scratch + "/none")).count() == 0


def test_every_id_is_packed_once(spark, rows):
    pieces = pack(rows, limits=Limits(64, 8, 64)).collect()
    encoder = byte_tokens().tokenizer
    for key, text in enumerate(TEXTS):
        own = sorted((r for r in pieces if r.doc_id == (None if key == 3 else key)), key=lambda r: r.start)
        ids = b"".join(bytes(r.ids) for r in own)
        assert ids == np.array(encoder.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
    sequences = {}
    for r in pieces:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert len(parts) <= 8 and sum(n for _, n in parts) <= 64
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    assert pack(rows.limit(0)).count() == 0


def test_packing_keeps_all_limits():
    chance = random.Random(3)
    limits, packer, sizes = Limits(100, 6, 40), Packer(Limits(100, 6, 40)), {}
    for name in range(400):
        size = chance.randint(1, 130)
        sizes[name] = (size, chance.randint(0, size))
        packer.add(name, *sizes[name])
    placed = dict.fromkeys(sizes, 0)
    for sequence in packer.sequences(1):
        assert len(sequence) <= limits.segments and sum(n for _, _, n in sequence) <= limits.tokens
        assert sum(max(0, at + n - max(at, sizes[name][1])) for name, at, n in sequence) <= limits.loss_tokens
        for name, at, n in sequence:
            assert at == placed[name]
            placed[name] += n
    assert placed == {name: size for name, (size, _) in sizes.items()}


def test_cut_texts_have_the_library_s_ids(monkeypatch):
    """Odd spacing, marks and white space of several scripts, with few pieces kept; the texts are made up."""
    monkeypatch.setattr(byte_tokens_module, "KNOWN_PIECES", 500)
    chance, encoder = random.Random(1), byte_tokens_module.ByteTokens(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    parts = ["a", "B", "é", "ß", "中", " ", " ", "\n", "\t", ".", ",", "'s", "don't", "12", " the", "　", "\r", "\x1c", "🙂", "<|endoftext|>",
             " ", "\u0085", "\x00", "Â", "w" * 50]
    for _ in range(20):
        texts = ["".join(chance.choice(parts) for _ in range(chance.randrange(30))) for _ in range(200)] + [None, ""]
        ids, limits = encoder.encode(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, limits, limits[1:]):
            assert ids[start:end].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_known_pieces_take_little_memory():
    """Every Python worker keeps its own; the words are made up."""
    encoder = byte_tokens_module.ByteTokens(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    texts = [pa.array([" ".join(f"w{k}x" for k in range(at, at + 1000))]) for at in range(0, 30_000, 1000)]
    encoder.encode(texts[0])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for text in texts:
            encoder.encode(text)
        gc.collect()
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert len(encoder.known) >= 30_000 and held < 80 * 30_000


def test_many_short_examples_take_no_longer_each(spark):
    """Examples compete in a pool of bounded size, however many a batch holds."""
    texts = spark.range(30_000).selectExpr("id AS doc_id", "concat('hm ', id) AS text").coalesce(1)
    pieces = pack(texts).select("doc_id", "length", "sequence_id").toPandas()
    room = pieces.groupby("sequence_id").length.sum()
    assert pieces.doc_id.nunique() == 30_000 and (room > 2000).mean() > 0.9
