"""BM25 neighbours of seed documents, sought in the whole corpus.

The corpus is read in shards, each with an inverted index of its own, and every
seed is looked up in every shard.  Word frequencies and the usual length are
those of all documents, so scores from different shards compare.  Seeds are
kept as a table in the shared folder, from which tasks read a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtrail.llm.tables import slices, stored
from cashtrail.llm.words import UNSPACED, split_words

#: Text bytes and documents of one shard; seeds that are looked up at once.
SHARD_BYTES, SHARD_DOCS, SEEDS = 16_000_000, 10_000, 128
#: Seeds whose rarer words are added up at once; their postings then stay in the processor's cache.
TOGETHER = 16
K1, B = 1.2, 0.75
#: Words that more than this share of a shard's documents have are multiplied as a dense matrix.
FREQUENT = 0.06
#: Scores of one document may differ by less than this from shard to shard.
ROUNDED = 0.01


def postings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct words (word, text, occurrences), sorted by word, and the number of words of every text."""
    words = split_words(column, UNSPACED, lower=True)
    order = np.argsort(words.code.view(np.int64), kind="stable")  # texts of a word stay in order
    word, text = words.code.view(np.int64)[order], words.text_of().astype(np.int32)[order]
    first = np.flatnonzero(_changes(word) | _changes(text))
    return word[first], text[first], np.diff(first, append=len(word)).astype(np.int32), np.diff(words.first)


def _changes(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before, and for the first."""
    out = np.ones(len(values), bool)
    out[1:] = values[1:] != values[:-1]
    return out


class Shard:
    """Inverted index of a run of documents; ``doc[start[w]:start[w + 1]]`` have the word ``word[w]``."""

    def __init__(self, ids: list[pa.Array], parts: list[tuple[np.ndarray, ...]]):
        self.ids = pa.concat_arrays(ids)
        before = np.cumsum([0, *(len(p[3]) for p in parts)], dtype=np.int32)
        code = np.concatenate([p[0] for p in parts])
        order = np.argsort(code, kind="stable")
        self.doc = np.concatenate([p[1] + n for p, n in zip(parts, before)])[order]
        self.often = np.concatenate([p[2] for p in parts])[order]
        self.length = np.concatenate([p[3] for p in parts])
        code = code[order]
        start = np.flatnonzero(_changes(code))
        self.word, self.start = code[start], np.append(start, len(code))

    def prepare(self, mean: float) -> None:
        """Weigh the postings by BM25 and spread those of frequent words into a matrix."""
        norm = (K1 * (1 - B + B * self.length / mean)).astype(np.float32)
        self.weight = self.often.astype(np.float32) * np.float32(K1 + 1) / (self.often.astype(np.float32) + norm[self.doc])
        self.size = np.diff(self.start)
        self.frequent = self.size > FREQUENT * len(self.ids)
        self.slot = np.cumsum(self.frequent) - 1
        chosen = np.repeat(self.frequent, self.size)
        self.matrix = np.zeros((self.frequent.sum(), len(self.ids)), np.float32)
        self.matrix[np.repeat(self.slot, self.size)[chosen], self.doc[chosen]] = self.weight[chosen]

    def scores(self, seed: np.ndarray, word: np.ndarray, idf: np.ndarray, seeds: int) -> np.ndarray:
        """Score of every document for each of some seeds, given as (seed, word, idf), one entry per distinct word, in the order of seeds."""
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        known = self.word[at] == word
        seed, at, idf = seed[known], at[known], idf[known]
        frequent, n = self.frequent[at], len(self.ids)
        asked = np.zeros((seeds, len(self.matrix)), np.float32)
        asked[seed[frequent], self.slot[at[frequent]]] = idf[frequent]
        seed, at, idf = seed[~frequent], at[~frequent], idf[~frequent]
        size, start, score = self.size[at], self.start[at], np.empty((seeds, n))
        for row in range(0, seeds, TOGETHER):
            part = slice(*np.searchsorted(seed, (row, row + TOGETHER)))
            often, rows = size[part], score[row:row + TOGETHER]
            places = np.repeat(start[part] - np.cumsum(often) + often, often)
            places += np.arange(len(places))
            weight = np.repeat(idf[part], often) * self.weight[places]
            rows[:] = np.bincount(np.repeat((seed[part] - row) * n, often) + self.doc[places], weight, rows.size).reshape(rows.shape)
        score += asked @ self.matrix
        return np.round(score, 3, out=score)  # equal texts get equal scores in all shards


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    ids, parts, held, rows = [], [], 0, 0
    for batch in batches:
        for part in slices(batch, "text"):
            ids.append(part.column("doc_id"))
            parts.append(postings(part.column("text")))
            held, rows = held + part.column("text").nbytes, rows + part.num_rows
            if held >= SHARD_BYTES or rows >= SHARD_DOCS:
                shard = Shard(ids, parts)
                ids, parts, held, rows = [], [], 0, 0
                yield shard
                del shard
    if rows:
        yield Shard(ids, parts)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per word; the row without a word has the number of all words, repeats included."""
    for shard in _shards(batches):
        word = pa.concat_arrays([pa.array(shard.word), pa.nulls(1, pa.int64())])
        yield pa.RecordBatch.from_arrays([word, pa.array(np.append(np.diff(shard.start), shard.length.sum()))], names=["word", "n"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            word, doc, _, _ = postings(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(doc)), pa.array(word)], names=["seed", "word"])


def _blocks(files: list[str]) -> Iterator[pa.RecordBatch]:
    for file in files:
        store, path = pa.fs.FileSystem.from_uri(file)
        with store.open_input_file(path) as stream:
            yield from pq.ParquetFile(stream).iter_batches(SEEDS)


def _best(score: np.ndarray, ids: np.ndarray, most: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's best positive scores that reach ``least``; of equal ones, those with smaller ids."""
    n = score.shape[1]
    if n > most:
        least = np.maximum(least, np.partition(score, n - most, axis=1)[:, n - most])
    row, column = np.nonzero((score >= least[:, None]) & (score > 0))
    order = np.lexsort((ids[column], -score[row, column], row))
    row, column = row[order], column[order]
    chosen = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[chosen], column[chosen]


def _look_up(files: list[str], mean: float, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            if not len(shard.word):
                continue
            shard.prepare(mean)
            ids = shard.ids.to_numpy()
            for block in _blocks(files):
                words, seeds = block.column("words"), block.column("seed").to_numpy()
                entries = words.flatten()
                row = np.repeat(np.arange(len(seeds)), pc.list_value_length(words).to_numpy())
                score = shard.scores(row, entries.field("word").to_numpy(), entries.field("idf").to_numpy(), len(seeds))
                score[seeds[:, None] == ids] = 0  # a seed is no neighbour of its own
                row, column = _best(score, ids, most, block.column("least").to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(seeds[row]), pa.array(ids[column]), pa.array(score[row, column])],
                                                 names=["seed", "doc_id", "score"])
    return run


def nearest(docs: DataFrame, seeds: DataFrame, most: int) -> DataFrame:
    """(seed, doc_id, score, rank): the ``most`` best BM25 neighbours in ``docs`` of every document of ``seeds``.

    Both have doc_id and text; seeds are rows of ``docs``.  Every distinct word
    of a seed counts.  Of equal scores, smaller ids come first.  Rows without an
    id are left out, texts without words have no neighbours, and seeds that
    share an id are looked up as one.

    Seeds are first looked up in a part of the documents.  The last of the neighbours found there sets
    the score that others must reach, so few of each shard's best need to be compared with each other.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    seeds = seeds.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    known = stored(docs.mapInArrow(_frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, count = known.where("word is null").agg(F.sum("n")).first()[0] or 0, docs.count()
    idf = F.log1p((count - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = seeds.mapInArrow(_words, "seed long, word long").join(known.select("word", idf.alias("idf")), "word")
    asked = stored(asked.groupBy("seed").agg(F.collect_set(F.struct("word", "idf")).alias("words"), F.lit(0.0).alias("least")))

    def found(part: DataFrame, asked: DataFrame) -> DataFrame:
        best = part.mapInArrow(_look_up(asked.inputFiles(), total / max(1, count), most), "seed long, doc_id long, score double")
        rank = F.row_number().over(Window.partitionBy("seed").orderBy(F.desc("score"), "doc_id"))
        return best.withColumn("rank", rank).where(F.col("rank") <= most)

    parts = ceil((1 + count / SHARD_DOCS) ** 0.5)
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) % parts == 0).coalesce(parts)
    reached = found(some, asked).where(F.col("rank") == most).select("seed", (F.col("score") - ROUNDED).alias("reached"))
    asked = asked.join(reached, "seed", "left").select("seed", "words", F.coalesce("reached", "least").alias("least"))
    return found(docs, stored(asked))
