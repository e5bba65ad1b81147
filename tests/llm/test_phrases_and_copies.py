"""Collocations and exact copies compared with SQL and by hand; all texts are made up."""

import os

import duckdb
import numpy as np
import pytest

from carelake.llm import collocations, exact_copies

TEXTS = [(1, "New York, new york! New\tYork is new", "en"), (2, None, None), (3, "", "en"), (4, "ÄB äb Äb ÄB", "de"),
         (5, "new york is new", None), (6, "a b c a b c. a b c; a b\nc a", "en"), (7, "new york is new", None)]


def view(frame_or_path):
    con = duckdb.connect()
    if isinstance(frame_or_path, str):
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{frame_or_path}/documents.parquet')")
    else:
        documents = frame_or_path.toPandas()  # read by name in the next line
        con.execute("CREATE TABLE documents AS SELECT * FROM documents")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(exact_copies.document_copies, exact_copies.EXACT_COPIES_SQL),
                                      (collocations.document_collocations, collocations.COLLOCATIONS_SQL)])
def test_whole_tables_match_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert sorted(tuple(r) for r in job(spark, path).collect()) == sorted(view(path).execute(sql).fetchall())


def test_frequent_texts_are_settled_without_a_shuffle_of_their_rows(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'Hot', concat('t', id % 1000)) AS text")
    got = sorted(tuple(r) for r in exact_copies.exact_copies(rows).collect())
    con = view(rows)
    assert got == sorted(con.execute(exact_copies.EXACT_COPIES_SQL).fetchall())


def test_one_of_equal_rows_stays_with_its_columns(spark):
    rows = spark.createDataFrame([(1, "Ab", 5), (1, "aB", 6), (None, "AB", 7), (None, None, 8), (None, "", 9), (2, "É", 1), (3, "é", 1)],
                                 "doc_id long, text string, digest int")
    kept = exact_copies.without_copies(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept.collect()) == [(0, ""), (1, "ab"), (2, "é"), (3, "é")]
    assert exact_copies.exact_copies(rows.limit(0)).count() == 0


def test_longer_phrases_with_small_numbers(spark):
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string, lang string")
    got = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in collocations.collocations(rows, longest=4, least=2).collect()}
    assert got[("und", "new york is new")] == (2, 4, 2, 8, 500_000)
    assert ("und", "york is") not in got and ("de", "Äb") not in got
    assert got[("en", "a b c")] == (3, 4, 4, 21, 562_500)
    assert collocations.collocations(rows.limit(0)).count() == 0


def test_tiles_equal_plain_counts():
    pick = np.random.default_rng(3)
    left, right = (np.minimum(pick.geometric(0.004, 400_000), 3000) - 1 for _ in range(2))
    first, last, counts = collocations.tile_counts(left, right, 3000)
    codes, expected = np.unique(left * 3000 + right, return_counts=True)
    order = np.argsort(first * 3000 + last)
    assert (np.diff((first * 3000 + last)[order]) > 0).all()
    assert np.array_equal((first * 3000 + last)[order], codes) and np.array_equal(counts[order], expected)


def test_very_long_texts_are_cut_between_pieces():
    text = b"a b c. " * 1_500_000 + b"d" * (collocations.CHUNK + 5) + b"\n e"
    parts = collocations.LONG_PARTS.findall(text)
    assert b"".join(parts) == text and len(parts) > 2
    assert all(a[-1:] in b".\n" or b[:1] in b".\n" for a, b in zip(parts, parts[1:]) if b)
