"""Language identification by Bayesian fusion of evidence.

The likelihood of the text under each language is joined with what the page
declares, the suffix of its address, and a prior for its host. The last three
are learnt from all rows: first every row is judged by its text alone, then the
judgements are summed per declared language, suffix, host and domain. A host's
prior leans on its domain's, and that on the share of each language in all rows,
the more so the fewer rows there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import end_to_end, slices, table, written

SAMPLE = 2000  # labelled texts that the text model is fitted on, at most
JUDGED_BYTES = 500_000  # of short texts judged together
STRETCH = 50_000  # strings looked up at a time, however long a text is
BUCKETS = 1 << 16  # of hashed three-byte strings
EVIDENCE_BYTES = 300.0  # neighbouring strings depend on each other: longer texts weigh like this many bytes
LEAN = 10.0  # rows' worth of trust in the wider group
UNKNOWN = "und"


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood of hashed three-byte strings by language, and the least mean likelihood of real text."""

    languages: list[str]
    logs: np.ndarray  # one row per bucket
    least: float

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean log-likelihood of each text under each language, and its number of bytes."""
        means, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        at = 0
        for part in slices(pa.RecordBatch.from_arrays([texts.cast(pa.binary())], ["text"]), "text", JUDGED_BYTES):
            data, limits = _folded(part.column("text").cast(pa.string()))
            begins, ends = limits[:-1], np.maximum(limits[1:] - 2, limits[:-1])  # strings that lie in one text
            sums = np.zeros((len(part), len(self.languages)))
            for low in range(0, len(data), STRETCH):
                high = min(low + STRETCH, len(data))
                so_far = np.zeros((high - low + 1, len(self.languages)))
                np.cumsum(self.logs[_buckets(data[low:high + 2])[:high - low]], axis=0, out=so_far[1:])
                met = slice(np.searchsorted(ends, low, "right"), np.searchsorted(begins, high))
                sums[met] += so_far[np.clip(ends[met], low, high) - low] - so_far[np.clip(begins[met], low, high) - low]
            to = at + len(part)
            sizes[at:to] = ends - begins
            means[at:to] = sums / np.maximum(ends - begins, 1)[:, None]
            at = to
        return means, sizes


def _folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return end_to_end(pa.array([(t or "").lower() for t in texts.to_pylist()], pa.string()))


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each place on."""
    wide = np.append(data, [0, 0]).astype(np.uint32)
    mixed = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(2654435761)
    return mixed >> np.uint32(16)


def fit_text_model(labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = SAMPLE) -> TextModel:
    """Fit the text likelihoods on at most ``sample`` different labelled texts: those with the smallest hashes.

    Rows without a text or a label are left out. Without any labelled row there
    are no languages, and every text is then of unknown language.
    """
    labelled = (labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(text).alias("hash"))
                .where("text <> '' AND language IS NOT NULL"))
    hashes = [r.hash for r in labelled.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    rows = labelled.where(F.col("hash") <= max(hashes, default=0)).groupBy("hash").agg(
        F.min("language").alias("language"), F.min("text").alias("text")).collect()
    names = sorted({r.language for r in rows})
    counts = np.full((BUCKETS, len(names)), 0.1)
    texts = {name: pa.array([r.text for r in rows if r.language == name], pa.string()) for name in names}
    for k, name in enumerate(names):
        counts[:, k] += np.bincount(_buckets(_folded(texts[name])[0]), minlength=BUCKETS)
    logs = np.log(counts / counts.sum(0)) if names else np.zeros((BUCKETS, 0))
    # well below the typical text, towards strings that no language has
    typical = np.median(np.concatenate([TextModel(names, logs, 0).judge(texts[n])[0][:, k] for k, n in enumerate(names)])) if names else 0
    return TextModel(names, logs, float(0.3 * typical + 0.7 * np.log(0.1 / counts.sum(0).max())) if names else 0.0)


def host_of(url: Column) -> Column:
    """Host name of an address, in lower case."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))


def identify(rows: DataFrame, model: TextModel, text: Column, declared: Column | None = None,
             host: Column | None = None) -> DataFrame:
    """Add ``language`` and ``language_probability`` to every row; columns of these names are replaced.

    The language is ``und`` for a text that is null, empty or much less likely
    than real text under every language. Evidence that is null or empty says
    nothing. A declared language such as ``de-AT`` counts as ``de``. The address
    suffix and the domain are the last one and two parts of the host.
    """
    if not model.languages:
        return rows.withColumn("language", F.lit(UNKNOWN)).withColumn("language_probability", F.lit(0.0))
    size = len(model.languages)

    def judge(texts: pa.Array) -> pa.Array:
        means, sizes = model.judge(texts)
        logs = means * np.minimum(sizes, EVIDENCE_BYTES)[:, None] / 3
        logs -= logs.max(axis=1, initial=-np.inf, keepdims=True)
        real = (sizes > 0) & (means.max(axis=1, initial=-np.inf) > model.least) | (sizes == 0) & np.array(
            [n == 0 and bool((t.as_py() or "").strip()) for t, n in zip(texts, sizes)], bool)
        flat = np.concatenate([logs, real[:, None]], axis=1).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * (size + 1)), pa.array(flat))

    none = F.lit(None).cast("string")
    host = none if host is None else host
    kinds = {"declared": none if declared is None else F.lower(F.regexp_extract(declared, "^[ ]*([A-Za-z]+)", 1)),
             "suffix": F.when(F.contains(host, F.lit(".")), F.substring_index(host, ".", -1)),
             "domain": F.substring_index(host, ".", -2), "host": host}
    own = {kind: f"__evidence_{kind}" for kind in ("text", *kinds)}
    seen = rows.withColumns({own["text"]: F.arrow_udf(judge, "array<double>")(text),
                             **{own[k]: F.when(v != "", v) for k, v in kinds.items()}})

    def shares(logs: Column) -> Column:
        odds = F.transform(logs, F.exp)
        total = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
        return F.transform(odds, lambda x: x / total)

    logs = F.slice(own["text"], 1, size)
    votes = (seen.where(F.element_at(own["text"], -1) > 0)
             .select(shares(logs).alias("p"), F.explode(F.array(
                 F.struct(F.lit("all").alias("kind"), F.lit("all").alias("value")),
                 *(F.struct(F.lit(k).alias("kind"), F.col(own[k]).alias("value")) for k in kinds))).alias("of"))
             .where("of.value IS NOT NULL").groupBy("of.kind", "of.value")
             .agg(F.array(*(F.sum(F.get("p", F.lit(k))) for k in range(size))).alias("n")))
    votes = written(votes, "language-votes")
    everything = votes.where("kind = 'all'").first()
    total = np.array(everything["n"] if everything else [0.0] * size) + 1
    overall = F.lit((total / total.sum()).tolist()).cast("array<double>")

    def leaning(counts: Column, wider: Column) -> Column:
        n = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.coalesce(F.zip_with(counts, wider, lambda c, w: (c + LEAN * w) / (n + LEAN)), wider)

    for kind in kinds:
        seen = seen.join(votes.where(F.col("kind") == kind).select(F.col("value").alias(own[kind]), F.col("n").alias(f"{own[kind]}_n")),
                         own[kind], "left")
    prior = leaning(F.col(f"{own['host']}_n"), leaning(F.col(f"{own['domain']}_n"), overall))
    fused = F.zip_with(logs, prior, lambda a, b: a + F.log(b))
    for kind in ("declared", "suffix"):
        gain = F.zip_with(leaning(F.col(f"{own[kind]}_n"), overall), overall, lambda a, b: F.log(a / b))
        fused = F.zip_with(fused, gain, lambda a, b: a + b)
    out = seen.withColumn("__posterior", shares(fused))
    best = F.array_max("__posterior")
    known = F.element_at(own["text"], -1) > 0
    names = F.lit(model.languages)
    out = out.withColumns({
        "language": F.when(known, F.get(names, F.array_position("__posterior", best).cast("int") - 1)).otherwise(UNKNOWN),
        "language_probability": F.when(known, best).otherwise(0.0)})
    return out.select(*[c for c in rows.columns if c not in ("language", "language_probability")],
                      "language", "language_probability")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its visible text, its markup's declaration, its address and its host."""
    pages = table(spark, data_dir, "pages")
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " "), "<[^>]*>", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    found = identify(pages, fit_text_model(table(spark, data_dir, "documents")), visible, declared, host_of(F.col("url")))
    return found.select("page_id", "language", "language_probability", F.when(declared != "", declared).alias("declared"))
