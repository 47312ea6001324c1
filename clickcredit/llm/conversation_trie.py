"""What conversations share from their beginning on: a trie of turns with figures per node.

A node is a distinct sequence of first turns, known by a digest chained over its turns.
Conversations are sorted by their digests, so that each subtree is one run of rows, and the
sorted rows are cut into shards wherever the load asks for it, also in the middle of a common
beginning. A shard enumerates its nodes, gives each a slot in a minimal perfect hash table,
adds up counts in flat arrays and passes them on from node to parent, deepest nodes first.

Only nodes on the first and the last conversation of a shard can go on in other shards. They
are few, two paths a shard, and a second table made of them alone completes them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.session import checkpoint_root

ROOT, NOWHERE = bytes(16), b"\xff" * 16
DIGEST = np.dtype("V16")
#: Ids of up to 2 ** ID_BITS conversations become one text before they meet the others of their node.
ID_BITS = 10
NODE = "node binary, parent binary, above long, depth long, bytes long, first long, n long, children long, leaves long, saved long, ends string, open boolean"
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class SlotTable:
    """A minimal perfect hash of distinct 16-byte keys: each has a slot below their number.

    Keys that share their place in a level with others move on to the next level. The place
    of a key among those that stay is its slot. The key kept in each slot tells strangers.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys, placed, left = [], np.empty(len(keys), DIGEST), 0, keys
        while len(left):
            at = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            slots = placed + np.cumsum(alone) - 1
            self.levels.append((alone, slots))
            stays = alone[at]
            self.keys[slots[at[stays]]] = left[stays]
            placed, left = placed + int(stays.sum()), left[~stays]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        halves = np.ascontiguousarray(keys).view(np.uint64).reshape(-1, 2)
        mixed = (halves[:, 0] ^ (halves[:, 1] >> np.uint64(level % 64)) ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for those that the table doesn't have."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, slots) in enumerate(self.levels):
            at = self._places(keys[left], level, len(alone))
            stays = alone[at]
            found[left[stays]] = slots[at[stays]]
            left = left[~stays]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


def pass_up(nodes: dict[str, np.ndarray], parent: np.ndarray, closed: np.ndarray) -> None:
    """Complete the closed nodes, deepest first, and add each to its parent's figures.

    The figures are `children`, and `leaves` and `saved` of the subtree. A node without
    children is a leaf, and saves its last text for all of its conversations but one.
    """
    order = np.flatnonzero(closed)
    order = order[np.argsort(-nodes["depth"][order], kind="stable")]
    for at in np.split(order, np.flatnonzero(np.diff(nodes["depth"][order])) + 1) if len(order) else ():
        nodes["leaves"][at] += nodes["children"][at] == 0
        nodes["saved"][at] += (nodes["n"][at] - 1) * nodes["bytes"][at]
        at = at[parent[at] >= 0]
        for name, values in (("children", 1), ("leaves", nodes["leaves"][at]), ("saved", nodes["saved"][at])):
            np.add.at(nodes[name], parent[at], values)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of (conv_id, turn, role, text), all numbers long.

    conv_id: the smallest of the node's conversations, those that begin with its turns.
    depth: its number of turns; the root has none. parent_conv_id: its parent's conv_id.
    n_convs, n_children: its conversations and direct children. n_leaves: nodes without
    children in its subtree, itself included. saved_tokens: bytes of text that need not be
    processed again when the subtree's shared beginnings are reused. ends_sha256: digest of
    the ids of the conversations that end here, ascending, with commas between.

    Turns are ordered by number, null first, and by a hash of their content where they share
    one. Null roles and texts are empty. `conversations` (conv_id) names conversations that
    may have no turns; these count at the root. Rows without a conv_id are left out. Empty
    tables give an empty result; other columns are ignored.

    A conversation's digests, 16 bytes a turn, must fit into a task; its texts, the
    conversations of a node and the trie need not.
    """
    checkpoint_root(turns.sparkSession)
    nodes = _paths(turns, conversations).mapInPandas(_shard_nodes, NODE).checkpoint()
    shared = (
        nodes.where("open")
        .groupBy("node", "parent", "depth", "bytes")
        .agg(F.min("first").alias("first"), *(F.sum(x).alias(x) for x in ("n", "children", "leaves", "saved")), F.max("ends").alias("ends"))
        .withColumn("open", F.lit(False))
        .groupBy("open")
        .applyInPandas(_shared_nodes, NODE)  # two paths a shard at most
        .checkpoint()
    )
    completed = shared.select(F.col("node").alias("parent"), F.col("first").alias("completed"))
    every = nodes.where("not open").unionByName(shared).join(F.broadcast(completed), "parent", "left")
    ends = F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256))
    return every.select("first", "depth", F.coalesce("completed", "above"), "n", "children", "leaves", "saved", ends).toDF(*RESULT)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Conversations sorted by path, up to 2 ** ID_BITS of the same path to a row.

    `path` has the digest of every beginning, one after the other, and so sorts each
    beginning right before all that continues it.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    content = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    turn = F.struct("turn", F.unhex(F.substring(content, 1, 32)).alias("content"), F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)

    def longer(path: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat(F.substring(path, -16, 16), turn["content"]), 256)
        return F.concat(path, F.unhex(F.substring(digest, 1, 32)))

    each = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return (
        each.select("conv_id", F.aggregate("turns", F.lit(b""), longer).alias("path"), F.col("turns.bytes").alias("bytes"))
        .groupBy("path", "bytes", F.shiftright("conv_id", ID_BITS).alias("block"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("path", "bytes", "block", F.get("ids", F.lit(0)).alias("first"), F.size("ids").alias("n"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
        .repartitionByRange("path")
        .sortWithinPartitions("path", "block")
    )


def _shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of a shard. Those that can go on in other shards are open, with what is known here."""
    paths, sizes, first, n, ends, digest = [], [], [], [], [], None
    for batch in batches:
        for path, own_sizes, id_, count, ids in zip(batch["path"], batch["bytes"], batch["first"], batch["n"], batch["ids"]):
            if not paths or path != paths[-1]:
                if digest:
                    ends.append(digest.hexdigest())
                digest = hashlib.sha256(ids.encode())
                paths.append(path)
                sizes.append(np.asarray(own_sizes, np.int64))
                first.append(id_)
                n.append(count)
            else:
                digest.update(b"," + ids.encode())
                n[-1] += count
    if not paths:
        return
    ends.append(digest.hexdigest())

    length = np.array([len(path) // 16 + 1 for path in paths])  # with the root
    begin = np.cumsum(length) - length
    owner = np.repeat(np.arange(len(paths)), length)
    depth = np.arange(len(owner)) - begin[owner]
    every = np.frombuffer(b"".join(ROOT + path for path in paths), DIGEST)
    size = np.concatenate([x for own in sizes for x in ([0], own)]).astype(np.int64)
    # Sorted paths that share a node follow each other.
    above = np.where((owner > 0) & (depth < length[owner - 1]), begin[owner - 1] + depth, -1)
    new = np.flatnonzero((above < 0) | (every[above] != every))
    table = SlotTable(every[new])
    slot = table.slots(every)

    made = {name: np.zeros(len(new), np.int64) for name in ("depth", "bytes", "first", "n", "children", "leaves", "saved")}
    parent, came = np.full(len(new), -1), slot[new]
    parent[came] = np.where(depth[new] > 0, slot[new - 1], -1)
    made["depth"][came], made["bytes"][came] = depth[new], size[new]
    made["first"][:] = np.iinfo(np.int64).max
    np.minimum.at(made["first"], slot, np.array(first, np.int64)[owner])
    np.add.at(made["n"], slot, np.array(n, np.int64)[owner])
    ended = np.full(len(new), None, object)
    ended[slot[begin + length - 1]] = ends
    is_open = np.zeros(len(new), bool)
    is_open[slot[np.isin(owner, [0, len(paths) - 1])]] = True
    pass_up(made, parent, ~is_open)
    yield _rows(table.keys, parent, made, ended, is_open)


def _shared_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    keys = np.frombuffer(b"".join(rows["node"]), DIGEST)
    table = SlotTable(keys)
    rows = rows.iloc[np.argsort(table.slots(keys))]
    parent = table.slots(np.frombuffer(b"".join(x or NOWHERE for x in rows["parent"]), DIGEST))
    made = {name: rows[name].to_numpy(np.int64, copy=True) for name in ("depth", "bytes", "first", "n", "children", "leaves", "saved")}
    pass_up(made, parent, np.ones(len(rows), bool))
    return _rows(table.keys, parent, made, rows["ends"].to_numpy(), np.zeros(len(rows), bool))


def _rows(keys: np.ndarray, parent: np.ndarray, made: dict[str, np.ndarray], ends: np.ndarray, is_open: np.ndarray) -> pd.DataFrame:
    names = [key.tobytes() for key in keys]
    above = pd.Series(made["first"][parent], dtype="Int64").mask(parent < 0)
    return pd.DataFrame({"node": names, "parent": [names[k] if k >= 0 else None for k in parent.tolist()], "above": above, **made, "ends": ends, "open": is_open})
