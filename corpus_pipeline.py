"""From raw documents to packed training sequences.

Language identification, near-duplicate removal, removal of repeated passages,
benchmark decontamination and packing, in this order.  Every stage is a function
(spark, docs, folder) -> DataFrame; its result is written as Parquet and read
again as the documents of the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtrail.llm import decontamination, language_id, near_duplicates, packing, repeated_passages
from cashtrail.llm.tables import stored

#: Passages of more than this many words that an earlier document has are removed.
PASSAGE_WORDS = 50


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars brought up to date, if there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def language_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are far from every known language or have no letters."""
    found = language_id.identify(docs, language_id.fit(docs))
    return found.where("not rejected").select(*docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies, and one row of each that repeats."""
    if not docs.groupBy("doc_id", F.xxhash64("text")).count().where("count > 1").isEmpty():
        docs = stored(docs.dropDuplicates(["doc_id", "text"]))
    dropped = near_duplicates.near_duplicates(docs, shingle=5, percent=80).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def passage_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove long passages that earlier documents have; documents left without a word go."""
    found = repeated_passages.remove_repeated_passages(docs, window=PASSAGE_WORDS)
    return _measured(found.where("n_removed = 0 or n_removed < n_words").select(*docs.columns))


def benchmark_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove benchmark passages, and documents that mostly consist of them."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _measured(decontamination.remove_benchmark_passages(docs, benchmark).select(*docs.columns))


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", language_stage),
    ("near-duplicate removal", near_duplicate_stage),
    ("repeated passages", passage_stage),
    ("benchmark decontamination", benchmark_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
