"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard on full shingle sets.

1. Every document becomes the set of its word shingles.  Documents with equal
   sets form a class, whose smallest id stands for it from then on.
2. A set's signature needs two permutations only: a hash puts each shingle on a
   ring, and one fixed permutation of the ring, shifted by 0, 1, 2 ... places,
   gives all coordinates.  A shingle's values for all shifts lie side by side.
3. Classes that agree in a whole band of coordinates may be near copies.  The
   connected parts of that graph are the groups worth a closer look.
4. Each group meets in one task, which finds its true links on the full sets.
   It never lists all pairs: members already reached need no further test.  A
   group too large for one task is cut into blocks, and every two blocks meet.

Null ids keep their row, with no component.  Rows that share an id count as one
document, so their components merge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.llm.graph import components
from cashtrail.llm.tables import groups, slices, stored
from cashtrail.llm.words import UNSPACED, split_words, utf8, window_codes

RING = 1 << 20
COORDINATES = 320
#: Shingles that one task compares at a time; larger groups are cut into blocks of half that.
TASK_SHINGLES = 4_000_000


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; all words as one shingle if there are fewer."""
    words = split_words(column, UNSPACED, lower=True)
    codes, out = window_codes(words.code, size), []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(codes[a:b - size + 1]))
        else:
            out.append(window_codes(words.code[a:b], b - a) if b > a else codes[:0])
    return out


def rows_per_band(similarity: float, coordinates: int = COORDINATES, missed: float = 1e-6) -> int:
    """The most rows a band can have while a pair at the limit is missed at most so often."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (coordinates // r) <= missed]
    return max(fits, default=1)


def _ring() -> np.ndarray:
    order = np.random.default_rng(5).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:COORDINATES]]), COORDINATES)


def signature(shingles: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Minimum over the set for every shift of the ring's permutation."""
    places = (shingles >> np.uint64(44)).astype(np.int64)
    parts = [ring[places[i:i + 4096]].min(axis=0) for i in range(0, len(places), 4096)]
    return np.minimum.reduce(parts)


def _signatures(size: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring, salt = _ring(), np.random.default_rng(9).integers(1, 2**63, rows, dtype=np.uint64) | np.uint64(1)
        bands = COORDINATES // rows
        number = np.arange(bands, dtype=np.uint64) << np.uint64(40)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                found = []
                for s in sets:
                    if len(s):
                        at = signature(s, ring)[:bands * rows].reshape(bands, rows).astype(np.uint64)
                        at = ((at + number[:, None]) * salt).sum(axis=1)
                        found.append((at ^ (at >> np.uint64(29))).view(np.int64))
                    else:
                        found.append(np.zeros(0, np.int64))
                lengths = np.cumsum([0, *map(len, found)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(found)))],
                    names=["doc_id", "n_shingles", "set_key", "bands"])
    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the least set it is connected with by links.

    A link needs 100 * intersection >= percent * union.  Starting from the set
    that shares most with the others, each member reached is compared with
    those not reached yet, so a dense group is done after few comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    flat = flat.astype(np.int32)
    root = np.arange(len(sets))
    weight = np.add.reduceat(np.bincount(flat)[flat], starts[:-1]) / sizes
    left = np.argsort(-weight, kind="stable")  # not reached yet
    marked = np.zeros(len(values), bool)

    def gathered(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = sizes[members]
        at = np.concatenate([[0], np.cumsum(n)[:-1]])
        return np.concatenate([flat[starts[m]:starts[m + 1]] for m in members]), at

    while len(left):
        member, left = left[0], left[1:]
        reached, queue = [member], [member]
        if len(left):
            pool, at = gathered(left)
        alive = np.ones(len(left), bool)
        while queue and alive.any():
            x = queue.pop()
            own = flat[starts[x]:starts[x + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[pool], at, dtype=np.int64)
            marked[own] = False
            hit = alive & (100 * common >= percent * (sizes[left] + sizes[x] - common))
            if hit.any():
                new = left[hit].tolist()
                reached += new
                queue += new
                alive &= ~hit
                if alive.sum() * 2 < len(left):  # those reached no longer cost anything
                    left = left[alive]
                    alive = np.ones(len(left), bool)
                    if len(left):
                        pool, at = gathered(left)
        left = left[alive]
        root[reached] = min(reached)
    return root


def _links(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groups(batches, "part", "tile"):
            group = group.sort_by("doc_id")
            ids = group.column("doc_id").to_numpy()
            parts = (part for batch in group.to_batches() for part in slices(batch, "text"))
            sets = [s for part in parts for s in shingle_sets(part.column("text"), size)]
            some = np.array([len(s) > 0 for s in sets])  # rows that share an id with others may have no words
            ids, root = ids[some], linked([s for s in sets if len(s)], percent)
            other = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[root[other]])], names=["a", "b"])
    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document of ``docs`` (doc_id, text).

    Documents are linked when 100 * intersection >= percent * union of their
    shingle sets; ``component_id`` is the smallest id reachable over links, and
    one document of each component is kept.  A text without words has no
    shingles and links with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(docs.mapInArrow(_signatures(shingle, rows_per_band(percent / 100)),
                                    "doc_id long, n_shingles long, set_key binary, bands array<long>"))
    classes = signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"), F.max("n_shingles").alias("n"))
    classes = stored(classes)
    banded = classes.select(F.col("first_id").alias("a"), F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("most")).where("b < most").drop("most")
    parts = components(banded.join(least, "band").select("a", "b"))
    parts = parts.unionByName(parts.select(F.col("root").alias("node"), "root").distinct())

    members = classes.groupBy(F.col("first_id").alias("node")).agg(F.sum("n").alias("n")).join(parts, "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n") / F.lit(TASK_SHINGLES)).alias("k"))
    blocks = blocks.withColumn("k", F.when(F.col("k") > 1, 2 * F.col("k")).otherwise(1))
    tiled = members.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("node"), "k")).select(
        F.col("node").alias("doc_id"), F.col("root").alias("part"), F.explode(F.when(F.col("k") == 1, F.array(F.lit("0"))).otherwise(
            F.transform(F.sequence(F.lit(0), F.col("k") - 1), lambda i: F.concat_ws(
                "-", F.least(i, "own"), F.greatest(i, "own"))))).alias("tile"))
    pairs = docs.join(tiled, "doc_id").select("part", "tile", "doc_id", "text")
    links = pairs.repartition("part", "tile").sortWithinPartitions("part", "tile").mapInArrow(
        _links(shingle, percent), "a long, b long")
    found = components(links)

    named = classes.select("set_key", "first_id").join(found, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("root", "first_id").alias("component_id"))
    return signed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept"))
