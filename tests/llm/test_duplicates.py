"""Repeated strings, near-duplicates, chunk fingerprints and nearest vectors against brute force."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import common, nearest
from carelake.llm.chunks import edited_fingerprints
from carelake.llm.nearest import top_products
from carelake.llm.repeats import remove_repeats
from carelake.llm.simhash import bit_statistics, fingerprint, links, near_duplicates, plan_partitions


def _texts() -> list[str | None]:
    """Made-up documents with shared passages, whole copies, a periodic one and multi-byte characters."""
    chance = random.Random(11)
    words = ["".join(chance.choice("abcdeéou ") for _ in range(chance.randint(2, 9))) for _ in range(300)]
    fresh = lambda n: " ".join(chance.choice(words) for _ in range(n))
    passage, line = fresh(60), fresh(12)
    out = [fresh(chance.randint(1, 200)) for _ in range(30)]
    out += [fresh(20) + passage[k:] + fresh(25) for k in range(12)] + [fresh(40) + line + fresh(40) for _ in range(12)]
    return [*out, *out[:4], out[0], "ab" * 400, "x" * 199, "x" * 201, passage[:205], "", None]


@pytest.fixture()
def changing_splits(spark, monkeypatch):
    """Scans are split anew after every written table, as when executors come and go."""
    setting, new_run_dir, sizes = "spark.sql.files.maxPartitionBytes", common.new_run_dir, iter(range(3_000, 10**6, 2_000))

    def other_splits(*args):
        spark.conf.set(setting, next(sizes))
        return new_run_dir(*args)

    monkeypatch.setattr(common, "new_run_dir", other_splits)
    yield
    spark.conf.unset(setting)


def _stored(spark, scratch: str, texts: list[str | None]):
    """The texts as documents in two files of many row groups."""
    for part in (0, 1):
        ids = list(range(part, len(texts), 2))
        rows = pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array([texts[k] for k in ids], pa.string()),
                         "n_chars": pa.array([len(texts[k] or "") for k in ids], pa.int64())})
        pq.write_table(rows, f"{scratch}/part-{part}.parquet", row_group_size=3)
    return spark.read.parquet(scratch)


def _without_repeats(texts: list[bytes], length: int) -> list[tuple[bytes, int, int]]:
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\x01" * length
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((bytes(b for b, g in zip(t, gone) if not g), sum(gone), spans))
    return out


@pytest.mark.parametrize("length", [200, 77])
def test_repeats_equal_brute_force(spark, length):
    texts = _texts()
    rows = spark.createDataFrame([(k, t, 1, "s") for k, t in enumerate(texts)], "id int, text string, row int, start string")
    rows = spark.createDataFrame(rows.repartition(4).collect(), rows.schema)
    got = {r["row"]["id"]: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(rows, length=length).collect()}
    assert [got[k] for k in range(len(texts))] == _without_repeats([(t or "").encode() for t in texts], length)
    assert remove_repeats(rows.limit(0)).count() == 0
    for r in remove_repeats(rows, length=length, whole_characters=True).collect():
        assert bytes(r.kept).decode()[:0] == ""  # cuts no character in two


def test_components_equal_brute_force(spark):
    chance = random.Random(5)
    words = [str(chance.random())[2:8] for _ in range(400)]
    texts: list[str | None] = [None, "", "  \n", "One two", "ONE two"]
    for _ in range(12):
        base = [chance.choice(words) for _ in range(150)]
        for _ in range(8):
            texts.append(" ".join(base))
            base[chance.randrange(150)] = chance.choice(words)
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id int, text string, print int")
    prints = [fingerprint((t or "").encode(), 3) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.component_id for r in near_duplicates(rows).collect()}
    assert got == {k: min(j for j, g in enumerate(group) if g == group[k]) for k in range(len(texts))}
    assert near_duplicates(rows.limit(0)).count() == 0


def test_one_of_each_group_stays_however_scans_are_split(spark, scratch, changing_splits):
    chance = random.Random(8)
    texts = [" ".join(str(chance.random()) for _ in range(40)) for _ in range(60)]
    docs = _stored(spark, scratch, texts + texts[:20])
    for given in (docs, docs.where("doc_id >= 0").repartition(3)):
        left = corpus_pipeline.keep_one_of_near_duplicates(spark, given, "")
        assert sorted(r.text for r in left.collect()) == sorted(texts)


def test_repeats_are_cut_however_scans_are_split(spark, scratch, changing_splits):
    texts = _texts()
    left = remove_repeats(_stored(spark, scratch, texts))
    got = {r["row"]["doc_id"]: (bytes(r.kept), r.n_removed, r.n_spans) for r in left.collect()}
    assert [got[k] for k in range(len(texts))] == _without_repeats([(t or "").encode() for t in texts], 200)


def test_short_passages_of_many_words_are_cut(spark):
    passage, fifty = " ".join(f"{k % 7}{'é' if k == 9 else 'a'}" for k in range(51)), "b " * 3 + " ".join(str(k) for k in range(47))
    texts = [f"one\u00a0{passage} two", f"{passage}\nthree", f"x {fifty} y", f"z {fifty} w", "", None, "c " * 50, "four"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()}
    assert len(passage.encode()) < 200
    assert left == dict(enumerate(["one\u00a0 two", "\nthree", *texts[2:5], "", *texts[6:]]))


def test_row_numbers_are_unique_and_lasting(spark, scratch, changing_splits):
    docs = _stored(spark, scratch, [str(k) * 300 for k in range(50)])
    for given in (docs, docs.select("doc_id"), docs.select("doc_id", F.explode(F.array(F.lit(1), F.lit(2)))), docs.union(docs)):
        rows = common.numbered(given, "number")
        first = sorted(map(tuple, rows.select("number", "doc_id").collect()))
        common.new_run_dir(spark, "unused")
        assert sorted(map(tuple, rows.select("number", "doc_id").collect())) == first
        assert rows.columns == [*given.columns, "number"] and len({n for n, _ in first}) == given.count()


@pytest.mark.parametrize("assumed", [10, 10**7, 10**11])
def test_any_plan_finds_every_link(spark, assumed):
    chance = random.Random(assumed)
    values = {chance.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for bits in (1, 2, 3, 4):
            values.add(v ^ sum(1 << b for b in chance.sample(range(64), bits)))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in signed], "print long")
    n, together = bit_statistics(prints)
    plan = plan_partitions(assumed, together * (assumed / n), 3)
    assert sum(p.threshold + 1 for p in plan) == 4 and sorted(b for p in plan for b in p.bits) == list(range(64))
    expected = {(a, b) for k, b in enumerate(signed) for a in signed[:k] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {(r.a, r.b) for r in links(prints, plan, 3).collect()} == expected


def test_fingerprints_of_edited_texts(spark):
    texts = [t for t in _texts() if t is None or len(t) != 800]
    rows = spark.createDataFrame([(3 * k - 20, t, "c") for k, t in enumerate(texts)], "doc_id long, text string, range string")
    got = {r.doc_id: r for r in edited_fingerprints(rows.repartition(3)).collect()}
    assert len(got) == len(texts)
    same = {}
    for k, text in enumerate(texts):
        own, after, r = text or "", texts[k - 1] or "", got[3 * k - 20]
        edited = own[:len(own) - len(own) // 2] + after[:len(own) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert same.setdefault(own, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and (r.near_next == 1 if own == after else True)
    long = [r for k, r in ((k, got[3 * k - 20]) for k in range(30)) if r.n_chars > 600]
    assert sum(r.near_edited for r in long) / len(long) > 0.35 > 0.05 > sum(r.near_next for r in long) / len(long)
    assert edited_fingerprints(rows.limit(1)).first().near_next == 1  # the only text follows itself
    assert edited_fingerprints(rows.limit(0)).count() == 0


def test_best_products_equal_brute_force(spark):
    chance = random.Random(2)
    vectors = {k: [chance.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(chance.choice([4, 5]))] for k in range(60)}
    odd = {100: None, 101: [0.5, None, 0.5], 102: [float("nan")] * 4, 103: [float("inf")] * 4, 104: []}
    rows = spark.createDataFrame([(k, v, 1) for k, v in (vectors | odd).items()], "vec_id long, embedding array<float>, score int")
    expected = []
    vectors[104] = []
    for q in (0, 20, 40):
        scores = sorted((-sum(int(1024 * a) * int(1024 * b) for a, b in zip(vectors[q], v)), k) for k, v in vectors.items() if k != q)
        expected += [(q, rank + 1, k, -s) for rank, (s, k) in enumerate(scores[:10])]
    got = top_products(rows.where("vec_id % 20 = 0 AND vec_id < 60"), rows)
    assert sorted(map(tuple, got.collect())) == expected
    assert top_products(rows.limit(0), rows).count() == 0 and top_products(rows, rows.limit(0)).count() == 0


def test_equal_query_keys_have_results_of_their_own(spark):
    rows = spark.createDataFrame([(k, [float(k), 1.0]) for k in (1, 1, 2, 3, 4, 5)], "vec_id long, embedding array<float>")
    got = top_products(rows.where("vec_id = 1"), rows, k=3).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(1, 5), (1, 5), (2, 4), (2, 4), (3, 3), (3, 3)]


def test_large_components_have_exact_scores(spark, monkeypatch):
    """Components of very different size, with queries in several blocks, against Python's integers."""
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 4)
    chance, sizes = random.Random(6), [1.0, 70_000.0, 1e6, 1e6, 3e12]
    vectors = {k: [chance.uniform(-1, 1) * chance.choice(sizes[:2 + k % 4]) for _ in range(6)] for k in range(60)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {k: [math.floor(1024 * x) for x in v] for k, v in vectors.items()}
    expected = set()
    for query in range(0, 60, 5):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], whole[k])), k) for k in whole if k != query)
        expected |= {(query, rank, k, max(-2 ** 63, min(2 ** 63 - 1, -s))) for rank, (s, k) in enumerate(scores[:3], 1)}
    assert {tuple(r) for r in top_products(rows.where("vec_id % 5 = 0"), rows, k=3).collect()} == expected
