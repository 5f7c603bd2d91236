"""Prefix tree of conversations: which beginnings they share, and what sharing saves.

Conversations are sorted by their turns and cut into shards.  A shard's tree is a run
of balanced parentheses in the order of the rows.  A tree of least excesses finds the
parenthesis that closes each node, so every subtree is a range: members, leaves and
savings come from cumulative sums.  Only the first and the last path of a shard may go on
in another one.  Those few nodes, the spines, are merged by the hash of their path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtrail.llm.tables import stored

#: Turns in a shard.
SHARD = 100_000
#: ``key`` is set for nodes of a spine alone; ``side`` is 0 on the first path, 1 on the last.  For other nodes ``side`` is set if
#: their parent is on a spine.
_NODE = ("shard int, side int, depth long, key binary, parent binary, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, size long, ends string")


def close_places(bits: np.ndarray) -> np.ndarray:
    """For each opening parenthesis (1) in a balanced run: where it closes."""
    excess = np.cumsum(2 * bits.astype(np.int64) - 1)
    levels = [np.append(excess, np.full((1 << len(excess).bit_length()) - len(excess), len(excess) + 1))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).min(axis=1))
    at = np.flatnonzero(bits)
    sought = excess[at] - 1
    at, height = at + 1, np.full(len(at), -1)
    for k, least in enumerate(levels):  # up, past the blocks that never fall so low
        open_ = np.flatnonzero(height < 0)
        right = open_[(at[open_] & 1 == 1) | (k == len(levels) - 1)]
        low = least[at[right]] <= sought[right]
        height[right[low]] = k
        at[right[~low]] += 1
        at[height < 0] >>= 1
    for k in range(len(levels) - 1, 0, -1):  # and down to the first place in the block found
        inside = np.flatnonzero(height == k)
        at[inside] <<= 1
        at[inside[levels[k - 1][at[inside]] > sought[inside]]] += 1
        height[inside] -= 1
    return at


def _least(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Smallest value in each of the ranges, none of them empty."""
    out, power, rows = np.empty(len(start), values.dtype), np.log2(stop - start).astype(np.int64), values
    for k in range(int(power.max(initial=-1)) + 1):
        this = power == k
        out[this] = np.minimum(rows[start[this]], rows[stop[this] - (1 << k)])
        rows = np.minimum(rows[:-(1 << k)], rows[1 << k:]) if len(rows) > 1 << k else rows
    return out


def _path_digests(keys: list[bytes]) -> list[bytes]:
    """Digest of every beginning of a path, the empty one included."""
    digest = hashlib.md5(usedforsecurity=False)
    out = [digest.digest()]
    for key in keys:
        digest.update(key)
        out.append(digest.digest())
    return out


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the sorted conversations of one partition."""
    table = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.RecordBatch.from_pylist([], pa.schema([]))])
    if not table.num_rows:
        return
    ids = table.column("conv_id").to_numpy()
    path, sizes = (table.column(c).combine_chunks() for c in ("path", "sizes"))
    length = pc.list_value_length(path).to_numpy()
    start = np.cumsum(length) - length
    turns = pc.list_flatten(path)
    turn = turns.dictionary_encode().indices.to_numpy()
    size = pc.list_flatten(sizes).to_numpy()

    # How many turns each conversation has in common with the one before it.
    row = np.repeat(np.arange(len(ids)), length)
    place = np.arange(len(turn)) - start[row]
    before = np.where((row > 0) & (place < length[row - 1]), start[row - 1] + place, 0)
    other = (row == 0) | (place >= length[row - 1]) | (turn[before] != turn)
    common = length.copy()
    np.minimum.at(common, row[other], place[other])
    common[0] = 0

    new = np.flatnonzero(place >= common[row])  # turns that open a node; node 0 is the root
    depth = np.append(0, place[new] + 1)
    size = np.append(0, size[new])
    end = np.cumsum(length - common)  # node where each conversation ends
    closes = np.append(np.append(0, length[:-1]) - common, length[-1] + 1)
    bits = np.repeat(np.tile([0, 1], len(ids) + 1), np.stack([closes, np.append(length - common, 0)], 1).ravel())
    bits = np.append(1, bits).astype(np.int8)
    opened = np.flatnonzero(bits)
    node = np.arange(len(opened))
    stop = node + (close_places(bits) - opened + 1) // 2  # first node after each subtree

    by_depth = np.lexsort((node, depth))
    order = depth[by_depth] * len(node) + node[by_depth]
    parent = by_depth[np.searchsorted(order, (depth - 1) * len(node) + node) - 1]
    first, last = np.searchsorted(end, node), np.searchsorted(end, stop)
    members, least = last - first, _least(ids, first, last)

    sides = []
    for at in (0, len(ids) - 1):  # a node is on the path of a row if the row ends in its subtree
        sides.append(np.flatnonzero((first <= at) & (at < last)))
    spine = np.zeros(len(node), np.int64)
    spine[sides[1]] = 2
    spine[sides[0]] = 1
    inner = spine == 0
    leaf = np.append(0, np.cumsum((bits[opened + 1] == 0) & inner))
    saved = np.append(0, np.cumsum(np.where(inner, (members - 1) * size, 0)))
    children = np.bincount(parent[1:][inner[1:]], minlength=len(node))
    leaves, savings = leaf[stop] - leaf[node], saved[stop] - saved[node]
    finish = np.searchsorted(end, node, "right")
    nothing = hashlib.sha256().hexdigest()
    text = ids.astype(str).tolist()

    shard, schema = TaskContext.get().partitionId(), pa.schema([
        ("shard", pa.int32()), ("side", pa.int32()), ("depth", pa.int64()), ("key", pa.binary()), ("parent", pa.binary()),
        *((c, pa.int64()) for c in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "size")),
        ("ends", pa.string())])
    for side, found in enumerate(sides):
        a = start[0 if side == 0 else -1]
        keys = _path_digests(turns[a:a + len(found) - 1].to_pylist())
        own = (spine[found] == side + 1).tolist()  # nodes on both paths count on the first
        yield pa.RecordBatch.from_pylist([
            {"shard": shard, "side": side, "depth": d, "key": keys[d], "parent": keys[d - 1] if d else None, "conv_id": int(least[v]),
             "size": int(size[v])} | ({
                 "n_convs": int(members[v]), "n_children": int(children[v]), "n_leaves": int(leaves[v]), "saved_tokens": int(savings[v]),
                 "ends": ",".join(text[first[v]:finish[v]]) or None} if mine else {})
            for d, (v, mine) in enumerate(zip(found.tolist(), own, strict=True))], schema)
    v = np.flatnonzero(inner)
    above = spine[parent[v]]
    ends = [hashlib.sha256(",".join(text[a:b]).encode()).hexdigest() if b > a else nothing
            for a, b in zip(first[v].tolist(), finish[v].tolist(), strict=True)]
    empty = pa.nulls(len(v), pa.binary())
    yield pa.RecordBatch.from_arrays([
        pa.array(np.full(len(v), shard), pa.int32()), pa.array(above - 1, pa.int32(), mask=above == 0), pa.array(depth[v]), empty, empty,
        pa.array(least[v]), pa.array(least[parent[v]], mask=above > 0),
        *(pa.array(x[v], pa.int64()) for x in (members, children, leaves, savings, size)), pa.array(ends, pa.string())], schema=schema)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come in order, one shard's part after another."""
    key = digest = None
    for batch in batches:
        out = []
        for this, ends in zip(*(batch.column(c).to_pylist() for c in ("key", "ends")), strict=True):
            if this != key:
                out += [(key, digest.hexdigest())] if digest else []
                key, digest = this, hashlib.sha256(ends.encode())
            else:
                digest.update(f",{ends}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in out], pa.binary()), pa.array([d for _, d in out], pa.string())],
                                         names=["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])


def _merged_spines(spine: DataFrame) -> DataFrame:
    """One row for each node on a spine, with what all shards have of it."""
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = spine.groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("size").alias("size"),
        F.min(F.struct("shard", "side")).alias("owner"), *(F.sum(c).alias(c) for c in sums))
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("more"))
    nodes = stored(nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more"))
    # What a node adds to those above it is summed up along one path that it is on.
    own = nodes.select("key", "owner", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    up = Window.partitionBy("shard", "side").orderBy(F.desc("depth"))
    mine = F.struct("shard", "side") == F.col("owner")
    added = spine.select("key", "shard", "side", "depth").join(own, "key").select(
        "key", *(F.sum(F.when(mine, F.col(c)).otherwise(0)).over(up).alias(c) for c in ("leaf", "saved")))
    added = added.groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    ends = spine.where("ends is not null").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    ends = ends.mapInArrow(_end_digests, "key binary, ends_sha256 string")
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(added, "key").join(ends, "key", "left").join(above, "parent", "left").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, shard_turns: int = SHARD) -> DataFrame:
    """All nodes of the prefix tree of conversations (rows conv_id, turn, role, text).

    A node of depth d stands for one sequence of first d turns, each a role and a text;
    conversations that begin with it are its members.  Returns conv_id (smallest
    member), depth, parent_conv_id (smallest member of the parent; null for the root),
    n_convs (members), n_children, n_leaves (childless nodes in the subtree, itself included),
    saved_tokens (UTF-8 bytes of text that members need not repeat, over the subtree) and
    ends_sha256 (of the ids, in order and comma-joined, of members that end here).

    Turns go by ``turn``, null first, then by role and text.  Null roles and texts count as
    empty, repeated rows as repeated turns; rows without a conv_id are left out.  ``ids``
    names conversations that have no turns as well.  Without conversations there are no rows.
    The hashes of a conversation's turns are held in one task, its texts are not.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text)
    keyed = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.row_number().over(order).alias("place"), F.unhex(F.md5(F.concat_ws("\n", F.octet_length(role).cast("string"), role, text))).alias("key"),
        F.octet_length(text).cast("long").alias("size")).alias("turn"))
    paths = keyed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    if ids is not None:
        paths = ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(paths, "conv_id", "full")
    paths = stored(paths.select("conv_id", *(F.coalesce(F.col(f"turns.{c}"), F.array()).alias(n) for c, n in (("key", "path"), ("size", "sizes")))))
    shards = 1 + (paths.agg(F.sum(F.size("path"))).first()[0] or 0) // shard_turns
    nodes = stored(paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_shard, _NODE))
    spine, inner = nodes.where("key is not null"), nodes.where("key is null").withColumnRenamed("ends", "ends_sha256")
    merged = stored(_merged_spines(spine))
    columns = [c for c in merged.columns if c != "key"]
    above = spine.select("key", "shard", "side", (F.col("depth") + 1).alias("depth")).join(
        merged.select("key", F.col("conv_id").alias("above")), "key").drop("key")
    hanging = inner.where("side is not null").join(above, ["shard", "side", "depth"]).withColumn("parent_conv_id", F.col("above"))
    return merged.select(columns).unionByName(inner.where("side is null").select(columns)).unionByName(hanging.select(columns))
