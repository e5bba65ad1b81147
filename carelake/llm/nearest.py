"""Exact highest inner products, one term at a time.

Every vector component is a term with a posting list of the vectors that have
it. A query's components scatter their weighted postings into one dense array
of scores per block of vectors; the best of each block are selected by
partitioning and merged over all blocks.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import table, written

QUERY_BLOCK = 4096  # queries sent to all tasks at once
VECTOR_BLOCK = 8192  # vectors scored together
LARGEST_SCORE = 10 ** 38 - 1


def quantised(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Key and components ``scale * x``; vectors that are null or hold null, NaN or infinite parts go."""
    parts = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.col("parts").isNotNull() & F.forall("parts", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col(key).alias("key"), parts.alias("parts")).where(usable & F.col("key").isNotNull())
            .select("key", F.transform("parts", lambda x: x * F.lit(float(scale))).alias("weights")))


def _whole(weights: np.ndarray) -> np.ndarray:
    """Weights rounded down to 64-bit integers, or to Python's if one is larger."""
    weights = np.floor(weights)
    if np.abs(weights).max(initial=0) < 2.0 ** 62:
        return weights.astype(np.int64)
    return np.array([int(w) for w in weights.ravel().tolist()], object).reshape(weights.shape)


def _postings(weights: pa.ListArray) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """For every term the rows that have it and their weights."""
    flat, limits = weights.flatten().to_numpy(zero_copy_only=False), weights.offsets.to_numpy().astype(np.int64)
    sizes, flat = np.diff(limits), _whole(flat.astype(np.float64))
    terms = np.arange(len(flat)) - np.repeat(limits[:-1] - limits[0], sizes)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    kept = flat != 0
    terms, rows, flat = terms[kept], rows[kept], flat[kept]
    order = np.argsort(terms, kind="stable")
    cuts = np.searchsorted(terms[order], np.arange(int(sizes.max(initial=0)) + 1))
    return [(rows[order[a:b]], flat[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])], len(sizes)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                 scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query row.

    A query isn't compared with vectors of its own key. Ties go to the smaller
    key. Vectors that are null or hold null or non-finite parts, and rows
    without a key, take no part; missing components count as zero. Repeated keys
    count as vectors of their own, and as queries with ``k`` results each. Scores
    are exact whatever the size of the components; those over 64 bits are ranked
    by up to 38 digits and shown as the nearest 64-bit integer. Columns: ``query_id``, ``rank``, key, ``score``.
    """
    asked, stored = quantised(queries, key, vector, scale), quantised(vectors, key, vector, scale)
    best, before = None, 0  # queries of earlier blocks
    parts = -(-asked.count() // QUERY_BLOCK)
    for part in range(parts):  # about QUERY_BLOCK queries each, however many there are
        block = asked.where(F.pmod(F.xxhash64("key", "weights"), F.lit(parts)) == part).collect()
        if not block:
            continue
        names = np.array([r.key for r in block], np.int64)
        weights = np.zeros((len(block), max(len(r.weights) for r in block)))
        for at, r in enumerate(block):
            weights[at, :len(r.weights)] = r.weights
        weights = _whole(weights)

        def score(batches: Iterator[pa.RecordBatch], names=names, weights=weights, before=before) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, len(whole), VECTOR_BLOCK):
                    batch = whole.slice(at, VECTOR_BLOCK)
                    own = batch.column("key").to_numpy().astype(np.int64)
                    order = np.argsort(own, kind="stable")
                    postings, size = _postings(batch.column("weights"))
                    largest = max((int(np.abs(values).max(initial=0)) for _, values in postings), default=0) * len(postings)
                    out: list[tuple] = []
                    for number, (query, name) in enumerate(zip(weights, names.tolist()), before):
                        exact = np.int64 if int(np.abs(query).max(initial=0)) * largest < 1 << 63 else object  # Python's integers never overflow
                        scores, query = np.zeros(size, exact), query.astype(exact)
                        for term in np.flatnonzero(query[:len(postings)]).tolist():
                            rows, values = postings[term][0], postings[term][1].astype(exact, copy=False)
                            if len(rows) == size:
                                scores += query[term] * values
                            else:
                                scores[rows] += query[term] * values
                        scores, others = scores[order], own[order]
                        if len(found := np.flatnonzero(others != name)) == 0:
                            continue
                        scores, others = scores[found], others[found]
                        if len(scores) > k:
                            least = np.partition(scores, len(scores) - k)[len(scores) - k]
                            above = np.flatnonzero(scores > least)
                            chosen = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
                            scores, others = scores[chosen], others[chosen]
                        if exact is object:
                            scores = pa.array([decimal.Decimal(max(-LARGEST_SCORE, min(LARGEST_SCORE, s))) for s in scores.tolist()],
                                              pa.decimal128(38, 0))
                        else:
                            scores = pa.array(scores).cast(pa.decimal128(38, 0))
                        out.append((np.full(len(scores), number), np.full(len(scores), name), others, scores))
                    if out:
                        *numbers, scores = zip(*out)
                        yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(c)) for c in numbers), pa.concat_arrays(scores)],
                                                         ["query", "query_id", "key", "score"])

        found = stored.mapInArrow(score, "query long, query_id long, key long, score decimal(38,0)")
        if parts > 1:
            found = written(found, "block-winners")  # so the driver holds one block of queries at a time
        best = found if best is None else best.unionByName(found)
        before += len(block)
    if best is None:
        best = stored.select(*(F.lit(0).cast("long").alias(c) for c in ("query", "query_id")), F.col("key").cast("long"),
                             F.lit(0).cast("decimal(38,0)").alias("score")).where(F.lit(False))
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return (best.withColumn("rank", ranked).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("key").alias(key),
                    F.greatest(F.least("score", F.lit(2 ** 63 - 1)), F.lit(-2 ** 63)).cast("long").alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring other vectors for every hundredth embedding."""
    embeddings = table(spark, data_dir, "embeddings")
    return top_products(embeddings.where(F.col("vec_id") % 100 == 0), embeddings)
