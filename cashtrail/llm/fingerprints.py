"""Fingerprints from locally consistent parsing.

A text is cut into short phrases, every phrase gets a name, and the row of names
is cut again, up to one name for the whole text.  Where to cut is decided by
deterministic coin tossing: each symbol is compared with the one before it, and
the lowest bit in which they differ gives a small label; a few rounds leave
labels from 0 to 5, and phrases begin at their local minima.  Cuts so depend on
a few neighbours only, and equal passages get equal names inside, wherever they
stand.  The fingerprint is a sketch of the set of names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.llm.tables import groups
from cashtrail.llm.words import mixed

#: Bins of a sketch, and the value of one without names; 32 bits keep the least names of very long texts apart.
BINS, EMPTY = 128, 0xFFFFFFFF
#: Names of this level and above count; phrases of level 2 have about nine characters.
LEVEL = 2
#: Bytes of text that meet in one task at a time, and characters parsed at once.
BUCKET, AT_ONCE = 8_000_000, 500_000
_LOWEST = np.array([0, *((i & -i).bit_length() - 1 for i in range(1, 256))], np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _before(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol before each; before the first of a text, one that differs in the lowest bit."""
    out = np.empty_like(x)
    out[1:] = x[:-1]
    out[first] = x[first] ^ x.dtype.type(1)
    return out


def _starts(doc: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))


def _parsed(x: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of a row of symbols, and their texts."""
    begins = np.append(True, (x[1:] != x[:-1]) | (doc[1:] != doc[:-1]))  # equal neighbours become one symbol
    at = np.flatnonzero(begins)
    if len(at) < len(x):
        run = np.diff(np.append(at, len(x))).astype(np.uint64)
        x, doc = np.where(run > 1, mixed(x[at] + run * _STEP), x[at]), doc[at]
    first = _starts(doc)
    differ = x ^ _before(x, first)
    low = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1))
    label = (2 * low + ((x >> low.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)).astype(np.uint8)
    for _ in range(3):
        low = _LOWEST[label ^ _before(label, first)]
        label = 2 * low + ((label >> low) & 1)
    cut = np.zeros(len(x), bool)
    cut[1:-1] = (label[1:-1] < label[:-2]) & (label[1:-1] < label[2:])
    cut[np.append(first[1:] - 1, len(x) - 1)] = False  # no phrase of a single last symbol
    second = first + 1
    cut[second[second < len(x)]] = False
    cut[first] = True
    at = np.flatnonzero(cut)
    place = np.arange(len(x), dtype=np.uint64) - np.repeat(at, np.diff(np.append(at, len(x)))).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(x + place * _STEP), at)), doc[at]


def _sketches(texts: list[str]) -> np.ndarray:
    """A row of bins for each text: the least value of the names that fall into each."""
    out = np.full(len(texts) * BINS, EMPTY, np.uint32)
    sizes = [len(t) for t in texts]
    x = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    doc, level = np.repeat(np.arange(len(texts)), sizes), 0
    x = mixed(x + _STEP)
    while len(x):
        x, doc = _parsed(x, doc)
        level += 1
        alone = np.bincount(doc, minlength=len(texts))[doc] == 1
        use = alone | (level >= LEVEL)
        names = x[use]
        value = (names & np.uint64(EMPTY)).astype(np.uint32)
        np.minimum.at(out, doc[use] * BINS + (names >> np.uint64(57)).astype(np.int64), np.minimum(value, EMPTY - 1))
        x, doc = x[~alone], doc[~alone]
    return out.reshape(len(texts), BINS)


def sketches(texts: list[str]) -> np.ndarray:
    """Sketches of many texts, a bounded number of characters at a time."""
    parts, start, held = [], 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t) > AT_ONCE:
            parts.append(_sketches(texts[start:i]))
            start, held = i, 0
        held += len(t)
    return np.concatenate([*parts, _sketches(texts[start:])])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common names of the sketches in each row; 1 for two empty texts."""
    used = (a != EMPTY) | (b != EMPTY)
    n = used.sum(axis=1)
    return np.where(n == 0, 1.0, (used & (a == b)).sum(axis=1) / np.maximum(n, 1))


def _hex(x: np.ndarray) -> pa.Array:
    data = x.astype(">u4").tobytes().hex()
    return pa.array([data[i:i + 8 * BINS] for i in range(0, len(data), 8 * BINS)], pa.string())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for _, group in groups(batches, "bucket"):
        n = group.num_rows - sum(group.column("copy").to_pylist())
        texts = [t or "" for t in group.column("text").to_pylist()]
        following, texts = texts[1:n + 1], texts[:n]
        edited = [t[:len(t) - len(t) // 2] + f[:len(t) // 2] for t, f in zip(texts, following, strict=True)]
        own, changed = sketches([*texts, following[-1]]), sketches(edited)
        yield pa.RecordBatch.from_arrays(
            [group.column("doc_id").combine_chunks()[:n], pa.array([len(t) for t in texts], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), _hex(own[:-1]), _hex(changed),
             pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:]))],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compared_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document (doc_id, text) and of an edited version of it, with their likeness.

    In the edited text the last half is replaced by the beginning of the next
    document in descending order of doc_id (after the last: the first), as many
    characters or all it has.  Null texts are empty; rows with a null id come
    last; rows that share an id follow in the order of their texts.

    Texts move once, into buckets of neighbouring ids; each bucket also gets the
    first document of the bucket after it.
    """
    lowest = -(2**63)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("id"))
    size, top = docs.agg(F.sum(F.octet_length("text")), F.max("id")).first()
    buckets = 1 + (size or 0) // BUCKET
    shares = [i / buckets for i in range(1, buckets)] or [0.5]
    heads = docs.agg(F.percentile_approx("id", shares, max(10_000, 20 * buckets))).first()[0] or []
    borders = np.unique(np.array([*(heads if buckets > 1 else []), *([] if top is None else [top])], np.int64))

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        """A document's bucket and, if it is the bucket's first, the bucket before."""
        at = np.searchsorted(borders, ids.to_numpy())
        return pd.Series([[a, (a + 1) % len(borders)] if borders[a] == i else [a] for a, i in zip(at, ids, strict=True)])

    dealt = docs.select("*", F.posexplode(places("id")).alias("copy", "bucket"))
    ordered = dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket", "copy", F.desc("id"), "text")
    return ordered.select("bucket", "copy", "doc_id", "text").mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")
