"""Packing of documents into training windows with related texts side by side.

One document in fifty is a seed.  It is looked up in a BM25 index of the whole
corpus, and its unused neighbours, best first, follow it and fill its window.
Documents that are no seed's neighbours are dealt into shards by their lexical
make-up, and the index of each shard finds which of them go together.  The last
document of a window is cut where the window ends, and its rest opens the next,
so only the end of a task's last window stays unfilled.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cashtrail.llm.neighbours import K1, B, nearest
from cashtrail.llm.tables import slices, stored
from cashtrail.llm.words import ALNUM, UNSPACED, Words, mixed, split_words

#: Text bytes of one shard, and of one task.
SHARD, TASK = 2_000_000, 16_000_000
#: Entries of the word cache.
CACHE = 3_000_000
#: One document in this many is a seed, which asks for so many neighbours.
SEED_EVERY, NEIGHBOURS = 50, 16


class WordTokenizer:
    """Token ids of texts, put together from those of their words, which are kept in a cache.

    Right for tokenizers that fold case and drop white space, never join what it
    parts, and have a special token; it parts new words when many are encoded at once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark_id, mark = min(self.tokenizer.get_added_tokens_decoder().items())
        self.mark = mark.content
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: Special tokens stand for themselves only as they are written; in other letters they are text.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that close a run of letters or signs
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._clear()

    def _clear(self) -> None:
        self.code = np.zeros(0, np.uint64)  # sorted word hashes
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where their ids stand
        self.flat = np.zeros(0, np.uint32)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _sizes(self, words: list[str], ids: np.ndarray) -> np.ndarray | None:
        """Ids per word, told from closing tokens; none if these don't add up."""
        runs = np.array([1 if w.isalpha() else 2 for w in words])
        at = np.flatnonzero(self.ends[ids])
        return np.diff(at[np.cumsum(runs) - 1], prepend=-1) if len(at) == runs.sum() else None

    def _add(self, codes: np.ndarray, words: list[str]) -> None:
        """Put new words into the cache: plain ones (letters, with a comma or stop at most) joined by spaces."""
        simple = np.array([w.isalpha() or w[-1] in ",." and w[:-1].isalpha() for w in words]) & self.ends.any()
        order = np.argsort(~simple, kind="stable")
        codes, words, found, sizes = codes[order], [words[i] for i in order], [self.flat], []
        borders = [*range(0, simple.sum(), 2000), *range(simple.sum(), len(words), 2000), len(words)]
        for a, b in zip(borders, borders[1:]):
            part = words[a:b]
            if a < simple.sum() and (size := self._sizes(part, ids := self._encode(" ".join(part)))) is not None:
                sizes += size.tolist()
                found.append(ids)
            elif any(self.mark in w for w in part):
                ids = [self._encode(w) for w in part]
                sizes += map(len, ids)
                found += ids
            else:
                ids = self._encode(f" {self.mark} ".join([*part, ""]))
                sizes += (np.diff(np.flatnonzero(ids == self.mark_id), prepend=-1) - 1).tolist()
                found.append(ids[ids != self.mark_id])
        size = np.array(sizes, np.int64)
        first = len(self.flat) + np.cumsum(size) - size
        self.flat = np.concatenate(found)
        order = np.argsort(codes)
        at = np.searchsorted(self.code, codes[order])
        self.first, self.size = np.insert(self.first, at, first[order]), np.insert(self.size, at, size[order])
        self.code = np.insert(self.code, at, codes[order])

    def written_otherwise(self, texts: pa.Array) -> dict[int, np.ndarray]:
        """Ids of those texts that have a special token in other letters, such as capitals."""
        found = {}
        signs = os.path.commonprefix([re.match(r"[^a-zA-Z]*", t)[0] for t in self.special])  # the same in small letters and capitals
        for i in np.flatnonzero(pc.match_substring(texts.fill_null(""), signs)).tolist():
            text = texts[i].as_py()
            if any(text.lower().count(t) > text.count(t) for t in self.special):
                found[i] = self._encode(text)
        return found

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins."""
        code, example, back = np.unique(words.code, return_index=True, return_inverse=True)
        new = ~np.isin(code, self.code, assume_unique=True)
        if len(self.code) + new.sum() > CACHE:
            self._clear()
            new[:] = True
        if new.any():
            self._add(code[new], [words.data[words.start[i]:words.end[i]].tobytes().decode() for i in example[new].tolist()])
        word = np.searchsorted(self.code, code)[back]
        size = self.size[word]
        at = np.cumsum(size) - size
        flat = self.flat[np.repeat(self.first[word] - at, size) + np.arange(size.sum())]
        return flat, np.append(at, len(flat))[words.first]


@cache
def tokenizer_from(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, so that its cache stays warm."""
    return WordTokenizer(path)


class Index:
    """BM25 over the words of a shard's documents."""

    def __init__(self, codes: np.ndarray, doc: np.ndarray, sizes: np.ndarray):
        n = len(sizes)
        self.unused = np.ones(n, bool)
        word, number = np.unique(codes, return_inverse=True)
        pair, often = np.unique(number * n + doc, return_counts=True)
        self.number, self.doc = pair // n, pair % n
        df = np.bincount(self.number, minlength=len(word))
        self.start = np.concatenate([[0], np.cumsum(df)])
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * sizes / max(1, sizes.mean()))
        self.weight = idf[self.number] * often * (K1 + 1) / (often + norm[self.doc])
        shared = np.flatnonzero(df[self.number] > 1)
        shared = shared[np.argsort(self.doc[shared], kind="stable")]
        self.query = np.split(self.number[shared], np.searchsorted(self.doc[shared], np.arange(1, n)))

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents that share words with the seed, best first."""
        first = self.start[self.query[seed]]
        size = self.start[self.query[seed] + 1] - first
        places = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        score = np.bincount(self.doc[places], self.weight[places], len(self.unused))
        found = np.flatnonzero(self.unused & (score > 0))
        return found[np.argsort(-score[found], kind="stable")]


def reading_order(index: Index) -> Iterator[tuple[int, bool]]:
    """Documents in the order in which they fill windows; the receiver sends True when a window is full."""
    seed = 0
    while True:
        rest = np.flatnonzero(index.unused[seed:])
        if not len(rest):
            return
        seed += rest[0]
        index.unused[seed] = False
        yield seed
        last = seed
        while True:
            full = False
            for other in index.neighbours(last).tolist():
                index.unused[other] = False
                last = other
                if full := (yield other):
                    break
            if not full:
                break  # no neighbour left: the next seed goes on filling


def _pack(path: str, window: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sequence, offset = tokenizer_from(path), TaskContext.get().partitionId() << 33, 0
        for batch, placed in _shards(batches):
            words = split_words(batch.column("text"), UNSPACED, lower=True)
            (ids, first), names, rows = tokens.ids(words), batch.column("doc_id").to_pylist(), []
            apart = tokens.written_otherwise(batch.column("text"))
            order = (i for i in range(batch.num_rows)) if placed else reading_order(
                Index(words.code, words.text_of(), np.diff(words.first)))
            full = None
            while True:
                try:
                    i = order.send(full)
                except StopIteration:
                    break
                own, at, full = np.append(apart.get(i, ids[first[i]:first[i + 1]]), np.uint32(end)).astype("<u4"), 0, False
                while at < len(own):
                    piece = own[at:at + window - offset]
                    rows.append((names[i], at, len(piece), zlib.crc32(piece.tobytes()), len(own), sequence, offset))
                    at, offset = at + len(piece), offset + len(piece)
                    if offset == window:
                        sequence, offset, full = sequence + 1, 0, True
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=[
                "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return run


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Documents a shard at a time, and whether their order is settled; those with a seed come first."""
    for batch in batches:
        settled = batch.num_rows - batch.column("seed").null_count
        for part, placed in ((batch.slice(0, settled), True), (batch.slice(settled), False)):
            for shard in slices(part, "text", SHARD):
                yield shard, placed


def _lexical_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hash among a text's longer words: texts with words in common often share it."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), ALNUM, lower=True)
            code = np.where(words.end - words.start >= 6, words.code >> np.uint64(1), np.uint64(2**63 - 1))
            key = np.full(part.num_rows, 2**63 - 1, np.uint64)
            some = np.diff(words.first) > 0
            if some.any():
                key[some] = np.minimum.reduceat(code, words.first[:-1][some])
            # documents with a seed stand before all others, those of one seed together
            seed = part.column("seed").fill_null(0).to_numpy()
            placed = part.column("seed").is_valid().to_numpy(zero_copy_only=False)
            key = np.where(placed, -1 - (mixed(seed.view(np.uint64)) >> np.uint64(1)).astype(np.int64), key.astype(np.int64))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "text", "seed", "rank")), pa.array(key)],
                                             names=["doc_id", "text", "seed", "rank", "key"])


def places(docs: DataFrame) -> DataFrame:
    """(doc_id, seed, rank) of all seeds and their neighbours; a neighbour of several seeds goes where it ranks best."""
    is_seed = F.pmod("doc_id", F.lit(SEED_EVERY)) == 0
    seeds = docs.where(is_seed)
    best = nearest(docs, seeds, NEIGHBOURS).where(~is_seed).groupBy("doc_id").agg(
        F.min(F.struct("rank", (-F.col("score")).alias("least"), "seed")).alias("best"))
    return best.select("doc_id", "best.seed", "best.rank").unionByName(
        seeds.select("doc_id", F.col("doc_id").alias("seed"), F.lit(0).alias("rank")).distinct())


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end: int = 1) -> DataFrame:
    """Pieces of all documents (doc_id, text) in sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor has; each
    document is followed by the token ``end``.  Columns: doc_id, start (ids of
    the document before the piece), length, ids_crc32 (of the ids as little-endian
    32-bit numbers), doc_tokens, sequence_id and offset in the sequence.  Null
    texts are empty documents of one token; rows that share an id stay apart.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keyed = docs.join(stored(places(docs)), "doc_id", "left").mapInArrow(
        _lexical_key, "doc_id long, text string, seed long, rank int, key long")
    dealt = keyed.repartitionByRange(1 + size // TASK, "key", "doc_id").sortWithinPartitions("key", "seed", "rank", "doc_id")
    return dealt.select("doc_id", "text", "seed").mapInArrow(
        _pack(tokenizer, window, end), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long")
