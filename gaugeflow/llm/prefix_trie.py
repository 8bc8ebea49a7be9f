"""The trie of shared beginnings of conversations, with sums over its subtrees.

Conversations are taken in shards of some thousands, in the order of their ids. A shard's index holds,
for every turn at every place, the conversations with it as a bitset. The trie is walked depth first: a
node's members, intersected with the bitset of a turn that comes next, are those of a child. A bit count
gives its size.

Nodes of different shards are the same if the hashes of all turns down to them are. Each shard sends a
node once, so one beginning that most conversations share weighs as many rows as there are shards. Sums
over subtrees take no step for each level: every node counts in the shard of its smallest member, where
all nodes above it are known too.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.shipping import ship
from gaugeflow.llm.storage import saved

#: Conversations and turns in a shard at most. A longer conversation is a shard of its own.
CONVERSATIONS, TURNS = 4096, 1 << 16

_LOCAL = {"shard": "long", "place": "long", "above": "long", "size": "long", "node": "binary",
          "parent": "binary", "depth": "long", "n": "long", "least": "long", "bytes": "long", "ends": "string"}


class Turn(NamedTuple):
    """A turn's hash and the bytes of its text."""

    digest: bytes
    bytes: int


def turn_of(role: str | None, text: str | None) -> Turn:
    """A turn. A missing role or text is the same as an empty one."""
    who, what = (role or "").encode(), (text or "").encode()
    return Turn(hashlib.blake2b(b"%d:%b%b" % (len(who), who, what), digest_size=16).digest(), len(what))


def shard_nodes(conversations: list[tuple[int, list[Turn]]]) -> list[tuple]:
    """Nodes of some conversations depth first, in the columns of ``_LOCAL`` but for the shard."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for k, (_, turns) in enumerate(conversations):
        ended[len(turns)] |= 1 << k
        for depth, turn in enumerate(turns):
            postings[depth, turn.digest] |= 1 << k

    def ids(members: int) -> Iterator[int]:
        while members:
            low = members & -members
            yield conversations[low.bit_length() - 1][0]
            members ^= low

    nodes: list[tuple] = []
    ready = [((1 << len(conversations)) - 1, 0, None, b"", None, 0)]
    while ready:
        members, depth, above, node, parent, size = ready.pop()
        here, ends = len(nodes), members & ended[depth]
        nodes.append((above, node, parent, depth, members.bit_count(), next(ids(members)), size,
                      ",".join(map(str, ids(ends))) or None))
        rest = members ^ ends
        while rest:
            turn = conversations[(rest & -rest).bit_length() - 1][1][depth]
            child = rest & postings[depth, turn.digest]
            key = hashlib.blake2b(node + turn.digest, digest_size=16).digest()
            ready.append((child, depth + 1, here, key, node, turn.bytes))
            rest ^= child
    below = [1] * len(nodes)
    for k in range(len(nodes) - 1, 0, -1):
        below[nodes[k][0]] += below[k]
    return [(k, node[0], below[k], *node[1:]) for k, node in enumerate(nodes)]


def _sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard, from turns in the order of conversations."""
    from pyspark import TaskContext
    shard = TaskContext.get().partitionId() << 32
    schema = pa.schema([(c, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind])
                        for c, kind in _LOCAL.items()])

    def result(conversations: list[tuple[int, list[Turn]]]) -> pa.RecordBatch:
        nodes = shard_nodes(conversations)
        columns = [[shard] * len(nodes), *zip(*nodes)]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, schema.types)], schema=schema)

    open_: list[tuple[int, list[Turn]]] = []
    count = 0
    for batch in batches:
        for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not open_ or open_[-1][0] != conversation:
                if len(open_) >= CONVERSATIONS or count >= TURNS:
                    yield result(open_)
                    open_, count, shard = [], 0, shard + 1
                open_.append((conversation, []))
            if place is not None:
                open_[-1][1].append(turn_of(role, text))
                count += 1
    if open_:
        yield result(open_)


def _subtree_sums(nodes: pa.Table) -> pa.Table:
    """Sums over the subtrees of a shard, of what its nodes with the smallest member stand for."""
    nodes = nodes.sort_by("place")
    least, conv_id, size = (nodes[c].to_numpy() for c in ("least", "conv_id", "size"))
    own, place = least == conv_id, np.arange(len(size))

    def below(values: np.ndarray) -> pa.Array:
        running = np.append(0, np.cumsum(np.where(own, values, 0)))
        return pa.array(running[place + size] - running[place])

    saved_bytes = (nodes["n_convs"].to_numpy() - 1) * nodes["bytes"].to_numpy()
    above = nodes["above"].combine_chunks()
    return pa.table({
        **{c: nodes[c] for c in ("node", "conv_id", "depth", "n_convs", "n_children")},
        "parent_conv_id": nodes["conv_id"].combine_chunks().take(above),
        "n_leaves": below(nodes["n_children"].to_numpy() == 0), "saved_bytes": below(saved_bytes)})


def prefix_trie(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of ``turns``, and the conversations that end at each.

    ``turns`` has ``conv_id`` (an integer), ``place``, ``role`` and ``text``, and may have more columns. A
    conversation's turns are in the order of ``place``; places may have gaps, and turns with the same place
    are in the order of their role and text. A row without a place is no turn: it says that the
    conversation exists, if only without turns. Rows without ``conv_id`` belong to none and are left out.

    The first result has a row for each distinct beginning: ``node`` (its key), ``conv_id`` (the smallest
    with it), ``depth`` (its turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_bytes``. The latter is what the texts in its subtree would save if each were kept once.
    The second has ``node``, ``shard`` and ``ends``: ids of conversations with no further turn, ascending, with
    commas. A node's rows follow each other in the order of ``shard``. No turns give no nodes.
    """
    ship(turns.sparkSession)
    columns = [F.col("conv_id").cast("long"), "place", "role", "text"]
    sorted_turns = (turns.where("conv_id is not null").select(*columns).repartitionByRange("conv_id")
                    .sortWithinPartitions("conv_id", "place", "role", "text"))
    local = saved(sorted_turns.mapInArrow(_sharded, ", ".join(f"{c} {kind}" for c, kind in _LOCAL.items())))
    nodes = local.groupBy("node").agg(
        F.min("least").alias("conv_id"), F.max("depth").alias("depth"), F.sum("n").alias("n_convs"),
        F.max("parent").alias("parent"))
    nodes = saved(nodes)
    children = nodes.where("parent is not null").groupBy("parent").count().toDF("node", "n_children")
    facts = nodes.drop("parent").join(children, "node", "left").fillna(0, "n_children")
    placed = local.select("shard", "place", "above", "size", "node", "least", "bytes").join(facts, "node")
    sums = placed.groupBy("shard").applyInArrow(
        _subtree_sums, "node binary, conv_id long, depth long, n_convs long, n_children long, "
                       "parent_conv_id long, n_leaves long, saved_bytes long")
    same = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children")
    found = sums.groupBy("node").agg(*(F.max(c).alias(c) for c in same), *(
        F.sum(c).alias(c) for c in ("n_leaves", "saved_bytes")))
    return found, local.where("ends is not null").select("node", "shard", "ends")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ends.encode())
        yield _digest_batch(done)
    if node is not None:
        yield _digest_batch([(node, digest.hexdigest())])


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.binary()),
                                       pa.array([x[1] for x in rows], pa.string())], names=["node", "digest"])


def trie_report(turns: DataFrame) -> DataFrame:
    """Nodes of :func:`prefix_trie`, each with a SHA-256 digest of the ids that end there.

    A node's ids pass through one task, shard by shard, and are never held together.
    """
    nodes, ends = prefix_trie(turns)
    parts = ends.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends")
    digests = parts.mapInArrow(_digests, "node binary, digest string")
    none = hashlib.sha256().hexdigest()
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("digest", F.lit(none)).alias("ends_sha256"))
