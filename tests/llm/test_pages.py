"""WARC archives by exact round trip, language identification by held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import random
from urllib.parse import unquote

from pyspark.sql import functions as F

from carelake.llm import warc
from carelake.llm.language import fit_text_model, host_of, identify


def test_archives_round_trip_in_small_ranges(spark, scratch):
    chance = random.Random(1)
    # made-up pages; some hold the gzip magic, some are empty or equal
    pages = [(k, f"http://h{k % 3}.example/\r\n{k}" if k % 5 else None,
              chance.choice([None, "", "same", "\x1f\x8b\x08 é" * 50, "".join(map(chr, chance.choices(range(1, 999), k=3000)))]))
             for k in range(60)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    path = warc.write_warc(rows.repartition(3), scratch + "/warc")
    first: dict[bytes, int] = {}
    for size in (997, 1 << 25):
        got = {r.record_id: r for r in warc.read_warc(spark, path, size).collect()}
        assert len(got) == len(pages)
        for key, _, html in pages:
            payload = (html or "").encode()
            r, own = got[f"<urn:page:{key}>"], first.setdefault(payload, key)
            assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert r.payload_bytes == len(payload)
            if own == key:
                assert r.record_type == "response" and bytes(r.payload) == payload
            else:
                assert r.record_type == "revisit" and r.refers_to == f"<urn:page:{own}>" and r.payload is None
    assert warc.member(b"x" * (1 << 24))[-1] == 0


def test_archives_keep_pages_with_very_long_urls(spark, scratch):
    url = "http://h.example/" + "é" * 40_000  # made up
    pages = spark.createDataFrame([(1, url, "one"), (2, "http://h.example/", "two")], "page_id long, url string, html string")
    got = {r.record_id: r for r in warc.read_warc(spark, warc.write_warc(pages, scratch + "/warc")).collect()}
    assert {k: bytes(r.payload) for k, r in got.items()} == {"<urn:page:1>": b"one", "<urn:page:2>": b"two"}
    assert unquote(got["<urn:page:1>"].url) == url


def test_language_of_held_out_texts(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").where("lang IS NOT NULL AND length(text) > 30")
    seen, held_out = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    found = identify(held_out, fit_text_model(seen), F.col("text")).collect()
    assert sum(r.language == r.lang for r in found) >= 0.97 * len(found)


def test_other_evidence_decides_short_texts(spark):
    # made-up words of two languages
    labelled = spark.createDataFrame([("alba bela cora " * 9, "aa"), ("zuzk wyxz kwyz " * 9, "zz")] * 3, "text string, lang string")
    rows = [(k, "alba bela", "aa", "http://x.site.aa/") for k in range(40)] + [(50 + k, "zuzk wyxz", "ZZ-x", "http://y.site.zz/") for k in range(40)]
    rows += [(100, "12", "zz", "http://y.site.zz/1"), (101, "12", None, "http://x.site.aa"), (102, None, "aa", None), (103, "", None, "?")]
    pages = spark.createDataFrame(rows, "id long, text string, language string, url string")
    found = {r.id: r for r in identify(pages, fit_text_model(labelled), F.col("text"), F.col("language"), host_of(F.col("url"))).collect()}
    assert [found[k].language for k in (0, 50, 100, 101, 102, 103)] == ["aa", "zz", "zz", "aa", "und", "und"]
    assert identify(pages, fit_text_model(labelled.limit(0)), F.col("text")).where("language <> 'und'").count() == 0
    assert identify(pages.limit(0), fit_text_model(labelled), F.col("text")).count() == 0
