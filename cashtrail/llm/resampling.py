"""Choosing documents that resemble a target collection, by importance resampling.

Every run of words falls into a bucket.  A bucket that the target fills more often
than the documents do has a positive gain, and a document weighs as much as the mean
gain of its runs.  Fixed noise for each document turns "the highest scores" into a
draw without replacement: documents come in proportion to their weight, and
repeated calls draw the same ones.

Words are found with Arrow's string kernels and numbered per slice of text, so every
different run of a slice is hashed only once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtrail.llm.tables import slices, stored
from cashtrail.operators.ordering import global_positions

#: What parts words once A-Z are in lower case: all of ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_runs(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the text that each belongs to, and its CRC-32 (words joined by one space)."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), pattern=BETWEEN)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    full = pc.greater(pc.binary_length(words), 0)
    encoded, text = words.filter(full).dictionary_encode(), text.filter(full).to_numpy()
    word = encoded.indices.to_numpy().astype(np.int64)
    known = [w.encode() for w in encoded.dictionary.to_pylist()]
    run, crc = word, np.array([zlib.crc32(w) for w in known], np.int64)
    yield text, crc[run]
    for size in range(2, longest + 1):
        # A run of this size is a shorter one and the next word; -1 marks those that would cross into another text.
        pair = run[:-1] * len(known) + word[size - 1:]
        inside = (text[:len(pair)] == text[size - 1:]) & (run[:-1] >= 0)
        found, number = np.unique(pair[inside], return_inverse=True)
        crc = np.array([zlib.crc32(b" " + known[b], crc[a]) for a, b in zip(*(x.tolist() for x in np.divmod(found, max(1, len(known)))),
                                                                           strict=True)], np.int64)
        run = np.full(len(pair), -1)
        run[inside] = number
        yield text[:len(pair)][inside], crc[number]


def bucket_counts(texts: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket; tasks send one number a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for _, crc in word_runs(part.column("text"), longest):
                    total += np.bincount(crc % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the two shares of each bucket, one run added to every bucket, rounded down."""
    s, t, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets))))
                     for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and the id alone (null: as an empty id)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` % of the documents so that their word runs resemble those of ``target``.

    Returns one row per row of ``docs``: doc_id, n_features (its runs of 1 to
    ``longest`` words), weight (mean gain of its runs, rounded down; 0 without runs),
    score (weight plus noise) and rank (1, 2, 3, ... among those drawn, else null).
    Only documents of ``least_words`` words or more are drawn, and the percentage is
    of their number, rounded down.  Equal scores go by doc_id, null ids first; null
    texts count as empty.  Other columns of both tables are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                total, count, words = np.zeros((3, part.num_rows), np.int64)
                for size, (text, crc) in enumerate(word_runs(part.column("text"), longest), 1):
                    before = np.concatenate([[0], np.cumsum(gains[crc % buckets])])
                    edge = np.searchsorted(text, np.arange(part.num_rows + 1))
                    total += np.diff(before[edge])
                    count += np.diff(edge)
                    if size == 1:
                        words = np.diff(edge)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in (count, total // np.maximum(count, 1), words))],
                    names=["doc_id", "n_features", "weight", "n_words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long, n_words long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = global_positions(scored.where(eligible), [F.desc("score"), F.asc("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~eligible), allowMissingColumns=True).drop("n_words")
