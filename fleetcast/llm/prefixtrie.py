"""Prefix trie of conversations: which ones begin alike, and what sharing saves.

A node stands for a sequence of first turns; its members are the conversations that begin
with it.  Turns are coded by digests, so texts are read once and never move.  The
conversations' paths of codes are sorted into range shards, also the many members of one
path.  Each shard numbers its codes by a dictionary and builds a ternary search tree,
balanced by inserting the median path first; one pass from the leaves up accumulates
members, leaves and savings.

Only nodes on a shard's first or last path can reach into other shards.  Everything
that a shard knows of them adds up: it is told the last path of the shard before and takes
off what both have counted.  So the border nodes, at most two paths for each shard, are
merged by one aggregate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.storage import stored

DIGEST, SIZE = 32, 8  #: hexadecimal digits of a turn's digest and of its text's length
CODE = DIGEST + SIZE

#: Merged border nodes up to this number are broadcast.
MAX_BROADCAST_NODES = 100_000

NOTHING = hashlib.sha256(b"").hexdigest()

NODE_SCHEMA = (
    "shard int, key binary, parent_key binary, conv_id long, parent_conv_id long, depth long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends string"
)


def coded_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, the codes of its turns in order, for every conversation."""
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, DIGEST)
    code = F.concat(digest, F.lpad(F.hex(F.length(text).cast("long")), SIZE, "0"))
    coded = turns.where("conv_id is not null").select("conv_id", "turn", code.alias("code"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "code")))
    paths = coded.groupBy("conv_id").agg(F.array_join(F.transform(ordered, lambda t: t["code"]), "").alias("path"))
    everyone = conversations.where("conv_id is not null").select("conv_id").distinct()
    return everyone.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit("")).alias("path"))


def _middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the median of every stretch before the rest of it."""
    stretches = [(0, n)]
    while stretches:
        low, high = stretches.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += [(low, middle), (middle + 1, high)]


class TernaryTree:
    """A trie whose siblings form binary search trees; node 0 is the root, parents come before children."""

    def __init__(self) -> None:
        self.code, self.less, self.more, self.down = [-1], [0], [0], [0]
        self.parent, self.depth = [0], [0]

    def _new(self, code: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.less, 0), (self.more, 0), (self.down, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, path: list[int]) -> int:
        """The node of ``path``, made if need be."""
        at = 0
        for code in path:
            links, link = self.down, at
            while (node := links[link]) and self.code[node] != code:
                links, link = (self.less if code < self.code[node] else self.more), node
            at = node or self._new(code, at)
            links[link] = at
        return at


def _codes(path: str) -> list[str]:
    return [path[i : i + CODE] for i in range(0, len(path), CODE)]


def shard_nodes(paths: np.ndarray, ids: np.ndarray, before: str | None) -> dict[str, list]:
    """The nodes of one shard, from its sorted ``paths`` and their conversations' ``ids``.

    ``before`` is the last path of the shard before.  Border nodes carry a ``key`` and the
    ids that end there; the others the digest of these ids.
    """
    starts = np.flatnonzero(np.append(True, paths[1:] != paths[:-1]))
    stops = np.append(starts[1:], len(paths))
    split = [_codes(p) for p in paths[starts]]
    dictionary = {code: i for i, code in enumerate(sorted({c for p in split for c in p}))}
    sizes = [0, *(int(code[DIGEST:], 16) for code in dictionary)]
    tree, end_of = TernaryTree(), [0] * len(split)
    for k in _middle_first(len(split)):
        end_of[k] = tree.insert([dictionary[c] for c in split[k]])

    count = len(tree.code)
    size = [sizes[c + 1] for c in tree.code]
    members, children, leaves, saved = [0] * count, [0] * count, [0] * count, [0] * count
    first, ends = [None] * count, [""] * count
    for node, low, high in zip(end_of, starts, stops, strict=True):
        members[node], first[node] = int(high - low), int(ids[low])
        ends[node] = ",".join(map(str, ids[low:high].tolist()))
    for node in range(count - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * size[node]
        if node:
            up = tree.parent[node]
            members[up] += members[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])

    # Border nodes: all on the way to the first and the last path.
    keys: list[bytes | None] = [None] * count
    for k in (0, -1):
        way = [end_of[k]]
        while way[-1]:
            way.append(tree.parent[way[-1]])
        digest = hashlib.sha256()
        for node, code in zip(reversed(way), ["", *split[k]], strict=True):
            digest.update(code.encode())
            keys[node] = digest.copy().digest()
        if k == 0 and before is not None:
            _take_off_shared(way[::-1], split[0], _codes(before), size, children, leaves, saved)

    up = [None, *tree.parent[1:]]
    return {
        "key": keys,
        "parent_key": [None if p is None else keys[p] for p in up],
        "conv_id": first,
        "parent_conv_id": [None if p is None else first[p] for p in up],
        "depth": tree.depth,
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends": [e if key else hashlib.sha256(e.encode()).hexdigest() for e, key in zip(ends, keys, strict=True)],
    }


def _take_off_shared(way: list[int], path: list[str], before: list[str], size: list, children: list, leaves: list, saved: list) -> None:
    """Correct the nodes that the shard before has too, so that the values of both add up.

    Each shared node was counted as a child twice, and its first member saves nothing only
    once.  A last path that this shard repeats or continues was no leaf, or is counted here.
    """
    shared = 0
    while shared < min(len(path), len(before)) and path[shared] == before[shared]:
        shared += 1
    below = 0
    for depth in range(shared, -1, -1):
        node = way[depth]
        below += size[node]
        saved[node] += below
        children[node] -= depth < shared
        leaves[node] -= shared == len(before)


def _ends_digests(border: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256`` of border nodes, whose ids pass by shard after shard."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = lambda key, running: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([running.hexdigest()])], names=["key", "ends_sha256"])
        current, running = None, None
        for batch in batches:
            for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if key != current:
                    if current is not None:
                        yield made(current, running)
                    current, running = key, hashlib.sha256()
                else:
                    running.update(b",")
                running.update(ends.encode())
        if current is not None:
            yield made(current, running)

    chunks = border.where("ends != ''").select("key", "shard", "ends")
    return chunks.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(digest, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by number, null
    first, equal numbers by digest.  Missing roles and texts are empty, rows without a
    ``conv_id`` belong to no conversation.  ``conversations`` lists the ``conv_id`` of all
    conversations, where some have no turns.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree), ``saved_tokens``
    (characters of texts that members need not repeat, over the subtree) and
    ``ends_sha256``, a digest of the members that end there, as ascending decimal ids
    joined by commas.  A conversation's path of codes is one value, 40 bytes a turn; a
    shard's distinct paths must fit in memory, so ``shards`` (by default the shuffle
    partitions) grow with the data.
    """
    spark = turns.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = coded_paths(turns, turns if conversations is None else conversations)
    ranged = paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id())
    ranged = stored(ranged, "conversation-paths")
    last = ranged.groupBy("shard").agg(F.max("path").alias("last"))  # one row a shard
    before = last.select("shard", F.lag("last").over(Window.orderBy("shard")).alias("path")).where("path is not null")
    told = ranged.withColumn("before", F.lit(False)).unionByName(before.select(F.lit(0).cast("long").alias("conv_id"), "path", "shard", F.lit(True).alias("before")))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows.loc[rows["before"], "path"]
        own = rows[~rows["before"]].sort_values(["path", "conv_id"])
        nodes = shard_nodes(own["path"].to_numpy(dtype=object), own["conv_id"].to_numpy(), known.iloc[0] if len(known) else None)
        made = pd.DataFrame({k: pd.Series(v, dtype="Int64" if k == "parent_conv_id" else None) for k, v in nodes.items()})
        made.insert(0, "shard", int(rows["shard"].iloc[0]))
        return made

    nodes = stored(told.groupBy("shard").applyInPandas(build, NODE_SCHEMA), "trie-nodes")
    border = nodes.where("key is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = border.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    merged = stored(merged.join(_ends_digests(border), "key", "left").fillna(NOTHING, ["ends_sha256"]), "border-nodes")

    # Parents on the border know their smallest member only now.
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_conv_id"))
    parents = F.broadcast(parents) if parents.count() <= MAX_BROADCAST_NODES else parents
    inner = nodes.where("key is null").withColumnRenamed("ends", "ends_sha256")
    merged = merged.withColumn("parent_conv_id", F.lit(None).cast("long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = inner.select("parent_key", *columns).unionByName(merged.select("parent_key", *columns))
    below = every.where("parent_key is not null").join(parents, "parent_key", "left")
    below = below.withColumn("parent_conv_id", F.col("merged_conv_id"))
    return every.where("parent_key is null").select(columns).unionByName(below.select(columns))
