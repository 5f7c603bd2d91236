"""Corpus queries: each reads its tables from a folder of Parquet files and returns the full result.

Wide results (texts, spans, archives) come from the operators; the queries here
derive short digests from them, so that runs can be compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtrail.llm import (
    decontamination, fingerprints, language_id, licenses, likelihood, main_text, near_duplicates, packing, repeated_passages,
    resampling, toxicity, warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a language."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language_id.held_out("doc_id", 4, 2))
    model = language_id.fit(docs.where("not held_out"))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all pages, read back from the archives they were written to."""
    target = warc.archive_folder(spark)
    archives = warc.write_archives(_table(spark, folder, "pages"), target)
    return warc.read_archives(archives, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    found = licenses.license_notices(_table(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited version."""
    return fingerprints.compared_fingerprints(_table(spark, folder, "documents"))


def _word_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each text's words joined by one space."""
    for batch in batches:
        keys = [hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "n_removed")), pa.array(keys)],
                                         names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document loses because earlier documents hold the same 13-word windows."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs, window=13).mapInArrow(
        _word_digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: 85 % of three-word shingles in common."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", language_id.held_out("doc_id", 5, 0))
    model = toxicity.fit(docs.where("not held_out"), _table(spark, folder, "labels"))
    return toxicity.score(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark windows of ten words in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.octet_length("hits").cast("long").alias("n_words"),
        F.length(F.translate(F.decode("hits", "ISO-8859-1"), "\0", "")).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", language_id.held_out("doc_id", 10, 0))
    return likelihood.log_likelihood(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much they resemble the benchmark's texts, with the weight of each."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
