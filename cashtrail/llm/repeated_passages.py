"""Passages that earlier documents already contain, found from difference-cover anchors.

A window of L words is repeated if it also starts in a document with a smaller
id.  Hashing every window of the corpus would be the costly part, so short
anchors are looked at first: windows of L - P + 1 words at positions whose
remainder modulo the period P lies in a difference cover.  For any two
remainders, the cover has an offset that brings both into it, so two equal
windows always share an anchor at the same place inside.  Only windows around
anchors that occur elsewhere too are then hashed in full and compared.

Documents are held in stored blocks of a few megabytes.  A block asks about its
distinct hashes, sorted and cut by hash range; a task per range answers with one
bit (or one id) per hash, in the order asked.  A passage in a third of all
documents costs one entry per block, and no text is paired with another.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cashtrail.llm.tables import groups, slices, stored
from cashtrail.llm.words import UNSPACED, covered, kept_text, mixed, split_words, window_codes, window_starts

#: Period and its smallest difference cover.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Text bytes of a block, about, and hashes that one range holds.
BLOCK = 2_000_000
RANGE = 2_000_000
_ROW = "block long, kind int, cut int, keys binary, ids binary"
_NO_ID = np.iinfo(np.int64).max


def period_for(window: int) -> int:
    """The largest known period that leaves anchors of at least half a window."""
    return max(p for p in COVERS if window - p + 1 >= window / 2)


class _Block:
    """Hashes of a block's anchors and windows, the same each time they are worked out."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self.window, self.period = window, period_for(window)
        self.words = split_words(batch.column("text"), UNSPACED, lower=False)
        ids = batch.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        self.doc = self.words.text_of()
        self.id = ids[self.doc]
        size = window - self.period + 1
        place = np.arange(len(self.doc)) - self.words.first[self.doc]
        fits = window_starts(self.words, size)
        self.anchors = np.flatnonzero(fits & np.isin(place[:len(fits)] % self.period, COVERS[self.period]))
        self.codes = window_codes(self.words.code, size)[self.anchors]

    def asked_anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct anchors, and which of them two documents of this block have."""
        order = np.lexsort((self.id[self.anchors], self.codes))
        codes, ids = self.codes[order], self.id[self.anchors][order]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(codes)) - 1 if len(first) else first
        return codes[first], ids[first] != ids[last]

    def windows(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of windows with an anchor that other documents have too."""
        known, _ = self.asked_anchors()
        met = np.zeros(len(self.doc) + 1, np.int64)
        met[self.anchors + 1] = shared[np.searchsorted(known, self.codes)]
        met = np.cumsum(met)
        fits = window_starts(self.words, self.window)
        at = np.flatnonzero(fits)
        at = at[met[at + self.period] > met[at]]
        # the second hash makes chance meetings of unlike windows as rare as with anchor and window together
        return at, mixed(window_codes(self.words.code, self.window)[at] + np.uint64(1))

    def asked_windows(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct hashes of those windows with the least id of this block that has each."""
        at, codes = self.windows(shared)
        order = np.lexsort((self.id[at], codes))
        codes, ids = codes[order], self.id[at][order]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
        return codes[first], ids[first]


def _cut(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Borders of the hash ranges within sorted keys."""
    borders = [min(2**64 - 1, i * 2**64 // ranges) for i in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(borders, np.uint64)), [len(keys)]]).astype(int)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      names=["block", "kind", "cut", "keys", "ids"])


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(body: bytes) -> pa.RecordBatch:
    return next(iter(pa.ipc.open_stream(body)))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", BLOCK):
            yield _batch([(secrets.randbits(62), 0, 0, _packed(part), None)])


def _ask_anchors(window: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch.column("block").to_pylist(), batch.column("keys"), strict=True):
                keys, many = _Block(_unpacked(body.as_py()), window).asked_anchors()
                at = _cut(keys, ranges)
                for i, (a, b) in enumerate(zip(at, at[1:])):
                    if b > a:
                        yield _batch([(name, 1, i, keys[a:b].tobytes(), np.packbits(many[a:b]).tobytes())])
    return run


def _answer_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each hash asked: does more than one document have it?"""
    for (cut,), group in groups(batches, "cut"):
        keys = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("keys")]
        many = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8))[:len(k)] for x, k in
                zip(group.column("ids"), keys, strict=True)]
        everything = np.concatenate(keys)
        order = np.argsort(everything, kind="stable")
        ranked = everything[order]
        same = ranked[1:] == ranked[:-1]
        shared = np.zeros(len(order), bool)
        shared[order] = np.append(same, False) | np.append(False, same)
        shared |= np.concatenate(many).astype(bool)
        at = 0
        for name, k in zip(group.column("block").to_pylist(), keys, strict=True):
            yield _batch([(name, 1, cut, np.packbits(shared[at:at + len(k)]).tobytes(), len(k).to_bytes(8, "little"))])
            at += len(k)


def _answer_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each hash asked: the least id that has it, if that is outside the block that asks."""
    for (cut,), group in groups(batches, "cut"):
        keys = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("keys")]
        ids = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in group.column("ids")])
        everything = np.concatenate(keys)
        order = np.lexsort((ids, everything))
        ranked = everything[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        least = np.empty(len(ids), np.int64)
        least[order] = np.repeat(ids[order][first], np.diff(np.append(first, len(ids))))
        other, at = least < ids, 0
        for name, k in zip(group.column("block").to_pylist(), keys, strict=True):
            mine = other[at:at + len(k)]
            yield _batch([(name, 2, cut, np.packbits(mine).tobytes() + len(k).to_bytes(8, "little"),
                           least[at:at + len(k)][mine].tobytes())])
            at += len(k)


def _answered(group: pa.Table, kind: int) -> list[tuple[bytes, bytes]]:
    rows = group.filter(pc.equal(group.column("kind"), kind)).sort_by("cut")
    return list(zip(rows.column("keys").to_pylist(), rows.column("ids").to_pylist(), strict=True))


def _opened(group: pa.Table, window: int) -> tuple[pa.RecordBatch, _Block, np.ndarray]:
    """A block with the answers about its anchors."""
    batch = _unpacked(_answered(group, 0)[0][0])
    bits = [np.unpackbits(np.frombuffer(b, np.uint8))[:int.from_bytes(n, "little")] for b, n in _answered(group, 1)]
    return batch, _Block(batch, window), np.concatenate([*bits, np.zeros(0, np.uint8)]).astype(bool)


def _ask_windows(window: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (name,), group in groups(batches, "block"):
            _, block, shared = _opened(group, window)
            keys, ids = block.asked_windows(shared)
            at = _cut(keys, ranges)
            for i, (a, b) in enumerate(zip(at, at[1:])):
                if b > a:
                    yield _batch([(name, 2, i, keys[a:b].tobytes(), ids[a:b].tobytes())])
    return run


def _remove(window: int, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groups(batches, "block"):
            batch, block, shared = _opened(group, window)
            known, own = block.asked_windows(shared)
            least, at = own.copy(), 0
            for bits, ids in _answered(group, 2):
                n = int.from_bytes(bits[-8:], "little")
                other = np.unpackbits(np.frombuffer(bits[:-8], np.uint8))[:n].astype(bool)
                least[at:at + n][other] = np.frombuffer(ids, np.int64)
                at += n
            starts, codes = block.windows(shared)
            repeated = starts[least[np.searchsorted(known, codes)] < block.id[starts]]
            gone = covered(repeated, window, len(block.doc))
            removed = np.bincount(block.doc[gone], minlength=batch.num_rows)
            texts = batch.column("text").to_pylist()
            for i in np.flatnonzero(removed):
                texts[i] = kept_text(block.words, i, ~gone)
            out = {c: batch.column(c) for c in columns} | {
                "text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(block.words.first), pa.int64()),
                "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the words that windows of earlier documents cover, plus n_words and n_removed.

    Every word inside a window of ``window`` words that also starts in a
    document with a smaller doc_id goes; windows are judged on the texts given.
    Texts that lose words have one space between those kept; all others stay as
    they are, null ones included.  Rows with a null doc_id come after all
    others.  Columns named n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    kinds = StructType([f for f in docs.schema.fields]).add("n_words", LongType()).add("n_removed", LongType())
    blocks = stored(docs.mapInArrow(_to_blocks, _ROW))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + int(size / 6 * len(COVERS[period_for(window)]) / period_for(window) / RANGE)

    def by_range(df: DataFrame) -> DataFrame:
        return df.repartition(ranges, "cut").sortWithinPartitions("cut")

    def by_block(df: DataFrame) -> DataFrame:
        return df.repartition("block").sortWithinPartitions("block")

    first = stored(by_range(blocks.mapInArrow(_ask_anchors(window, ranges), _ROW)).mapInArrow(_answer_anchors, _ROW))
    known = blocks.unionByName(first)
    second = stored(by_range(by_block(known).mapInArrow(_ask_windows(window, ranges), _ROW)).mapInArrow(_answer_windows, _ROW))
    return by_block(known.unionByName(second)).mapInArrow(_remove(window, docs.columns), kinds)
