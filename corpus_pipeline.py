"""From raw documents to packed training sequences, one written table per stage.

Texts of no known language go, one document of every group of near-duplicates
stays, long strings that recur across documents are cut out, and the rest is
packed. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import numbered, table, written
from carelake.llm.language import UNKNOWN, fit_text_model, identify
from carelake.llm.packing import pack
from carelake.llm.repeats import remove_repeats
from carelake.llm.simhash import near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a text, with one unlike every language, or where all evidence leaves the language open.

    The evidence is the text, the declared language and the languages of the source's other documents.
    """
    found = identify(docs, fit_text_model(docs), F.col("text"), F.col("lang"), F.col("source"))
    return found.where((F.col("language") != UNKNOWN) & (F.col("language_probability") >= 0.5)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group whose fingerprints are linked, whatever its id."""
    rows = numbered(docs, "__row")
    groups = near_duplicates(rows, key="__row", words_per_shingle=3, limit=3)
    return rows.join(groups.where("__row = component_id").select("__row"), "__row", "left_semi").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes and more, or of over 50 words, that occur more than once; whole characters stay whole.

    No copy of such a string stays. A document left empty is kept, as an end token alone once packed.
    """
    left = remove_repeats(docs, length=200, whole_characters=True, words=51)
    text = F.col("kept").cast("string")
    return left.select("row.*", text.alias("text"), F.char_length(text).cast("long").alias("__chars")).withColumn(
        "n_chars", F.col("__chars")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048; one row per piece, with its ids."""
    return pack(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated-string removal", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the result is the written table of the last one."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
