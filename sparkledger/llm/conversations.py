"""A trie of conversations: which ones begin with the same turns.

Conversations are dealt by id to shards, and every shard is indexed vertically:
each turn at each position has a bitset of the conversations that have it there.
A node's children are the intersections of its bitset with the bitsets of the
next turns, found depth first; counting bits gives the node's conversations.

Nodes of the shards that stand for the same turns are then added up.  What holds
for whole subtrees follows from the smallest member of each node: a conversation
is the smallest member of all nodes from some depth on to its end, so the trie
falls into one chain of nodes per conversation, and sums are handed from chain
to chain instead of from node to node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkledger.llm.storage import stored

#: Conversations whose bits are kept together, and turns after which a shard is full all the same.
SHARD = 4096
MOST_TURNS = 1 << 18

_NODE = "node binary, parent binary, depth long, n_convs long, conv_id long, n_chars long"
_NAMES = [column.split()[0] for column in _NODE.split(", ")]
_ROOT = bytes(16)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, turn_key, n_chars``: turns counted from 0, with a hash of role and text.

    Turns without a number come first; equal numbers go by role and text.  A
    null role or text counts as empty.  Rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role, text)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    # The length before the role tells where it ends.
    key = F.unhex(F.md5(F.concat(F.length("role"), F.lit(" "), "role", "text").cast("binary")))
    return turns.select(
        "conv_id", (F.row_number().over(order) - 1).alias("place"), key.alias("turn_key"),
        F.length("text").cast("long").alias("n_chars"),
    )


def _bits(members: int) -> Iterator[int]:
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


def shard_nodes(convs: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """Nodes of one shard: ``_NODE`` and the ids that end there, as text.

    ``convs`` holds ids in ascending order, each with its turns (key, length).
    """
    index: dict[tuple[int, bytes], int] = {}
    ends: dict[int, int] = {}
    for k, (_, turns) in enumerate(convs):
        for at in enumerate(key for key, _ in turns):
            index[at] = index.get(at, 0) | 1 << k
        ends[len(turns)] = ends.get(len(turns), 0) | 1 << k
    todo = [(_ROOT, None, 0, (1 << len(convs)) - 1, 0)]
    while todo:
        node, parent, depth, members, chars = todo.pop()
        ended = members & ends.get(depth, 0)
        first = (members & -members).bit_length() - 1
        ids = ",".join(str(convs[k][0]) for k in _bits(ended))
        yield node, parent, depth, members.bit_count(), convs[first][0], chars, ids
        left = members ^ ended
        while left:
            key, length = convs[(left & -left).bit_length() - 1][1][depth]
            child = members & index[depth, key]
            name = hashlib.blake2b(node + key, digest_size=16).digest()
            todo.append((name, node, depth + 1, child, length))
            left &= ~child


def _nodes_by_shard(turns: DataFrame) -> DataFrame:
    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convs: list[tuple[int, list]] = []
        held = 0
        for batch in batches:
            for conv, place, key, chars in zip(*(column.to_pylist() for column in batch.columns)):
                if not convs or convs[-1][0] != conv:
                    if len(convs) == SHARD or held > MOST_TURNS:
                        yield from rows(convs)
                        convs, held = [], 0
                    convs.append((conv, []))
                if place is not None:
                    convs[-1][1].append((key, chars))
                    held += 1
        if convs:
            yield from rows(convs)

    def rows(convs: list) -> Iterator[pa.RecordBatch]:
        found = list(shard_nodes(convs))
        for start in range(0, len(found), 50_000):
            columns = zip(*found[start : start + 50_000])
            kinds = (pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], [*_NAMES, "ends"])

    # One task reads whole conversations, in the order of their ids.
    ordered = turns.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "place", "turn_key", "n_chars").mapInArrow(shard, f"{_NODE}, ends string")


def _merged(nodes: DataFrame) -> DataFrame:
    """Each node once, with the hash of all ids that end there.

    A node's rows come in the order of their smallest member.  As each shard
    holds a range of ids, this is the order of all ids, and they are hashed as
    they pass.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, ended = None, hashlib.sha256(), False
        for batch in batches:
            done = []
            for *row, ends in zip(*(column.to_pylist() for column in batch.columns)):
                if now and now[0] == row[0]:
                    now[3] += row[3]
                else:
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest, ended = row, hashlib.sha256(), False
                if ends:
                    digest.update(("," * ended + ends).encode())
                    ended = True
            yield from table(done)
        if now:
            yield from table([(*now, digest.hexdigest())])

    def table(rows: list) -> Iterator[pa.RecordBatch]:
        if rows:
            kinds = (pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.string())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, [*_NAMES, "ends_sha256"])

    together = nodes.repartition("node").sortWithinPartitions("node", "conv_id")
    return together.mapInArrow(merge, f"{_NODE}, ends_sha256 string")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``conv_id, depth`` with the leaves and saved tokens of all nodes from there on.

    Adds up each chain and hands its sum to the node it hangs from, until the
    sums of all chains have reached the root.
    """
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    chains = nodes.where("parent_conv_id IS NULL OR parent_conv_id <> conv_id").select(
        "conv_id", F.col("parent_conv_id").alias("above"), (F.col("depth") - 1).alias("hangs_at")
    )
    own = nodes.select("conv_id", "depth", "leaves", "saved")
    parts = [own]
    moving = own.groupBy("conv_id").agg(*sums)
    while True:
        up = moving.join(chains, "conv_id").where("above IS NOT NULL")
        up = up.groupBy(F.col("above").alias("conv_id"), F.col("hangs_at").alias("depth")).agg(*sums)
        up = stored(up, "subtree-sums")
        if up.isEmpty():
            break
        parts.append(up)
        moving = up.groupBy("conv_id").agg(*sums)
    placed = reduce(DataFrame.unionByName, parts).groupBy("conv_id", "depth").agg(*sums)
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    return placed.select("conv_id", "depth", *[F.sum(c).over(below).alias(c) for c in ("leaves", "saved")])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of all conversations in ``turns`` (as from ``ordered_turns``), a row per node.

    A node stands for a sequence of first turns; the root stands for none.
    ``conv_id``, its smallest member, and ``depth`` name a node, and
    ``parent_conv_id`` with one depth less its parent.  ``n_convs`` counts its
    members, ``n_children`` and ``n_leaves`` the nodes right below it and the
    childless ones in its subtree.  ``saved_tokens`` adds up, over the subtree,
    the characters of each node's last text for every member but one: what a
    cache of shared beginnings saves.  ``ends_sha256`` is the hash of the ids
    that end there, joined by commas.

    A conversation without a turn is a row with a null ``place``; it ends at the
    root.  Without any conversation, there is no node.  One conversation is read
    by one task.
    """
    merged = stored(_merged(_nodes_by_shard(turns)), "trie-nodes")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = merged.join(above, "parent", "left").join(children, "node", "left").fillna(0, ["n_children"])
    nodes = nodes.withColumns({
        "leaves": (F.col("n_children") == 0).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("n_chars"),
    })
    nodes = stored(nodes.drop("node", "parent"), "trie-nodes")
    return nodes.drop("leaves", "saved").join(_subtree_sums(nodes), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), "ends_sha256",
    )
