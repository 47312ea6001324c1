"""Compare items that share a hashed key, in blocks of bounded size.

Similarity joins hash each item to several keys and compare the items under each key. One
key can hold a large share of all items, and similar items meet under many keys. So

* keys with the same members are compared once,
* the members of a large key are dealt into chunks, and each pair of chunks is one block,
* a pair counts only under the smallest key that both items have, and
* a block returns a row per linked item, with its number of links and the smallest item
  that it hangs together with, never a row per pair.

Items are distinct; `node` is their binary id, and `weight` says how many rows are equal
to the item. `keys` holds an item's 64-bit keys, in the same order for all items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 512
LINKS = "node binary, links long, other binary"
#: (members, rows of the left chunk, rows of the right chunk) -> linked pairs as two arrays.
Compare = Callable[[pd.DataFrame, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def block_members(entries: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(node, key) of distinct items -> (node, key, low, high, chunk), a row per block.

    `entries` is read twice, so it should come from a stored table.
    """
    sizes = (
        entries.groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("node")).alias("a"),
            F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("b"),
        )
        .where("n > 1")
    )
    kept = sizes.groupBy("n", "a", "b").agg(F.min("key").alias("key")).select("key", "n")
    chunks = F.ceil(F.col("n") / block_rows)
    return (
        entries.join(kept, "key")
        .withColumn("chunk", F.pmod(F.xxhash64(F.lit(2), "node"), chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        .select("node", "key", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk")
    )


def link_blocks(members: DataFrame, compare: Compare) -> DataFrame:
    """Compare the members of every block; they also carry `weight`, `keys` and what `compare` reads."""
    block = ["key", "low", "high"]

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for members in _whole_blocks(batches, block):
            if len(out := _tally(members, compare)):
                yield out

    return members.repartition(*block).sortWithinPartitions(*block).mapInPandas(linked, LINKS)


def _whole_blocks(batches: Iterator[pd.DataFrame], block: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches cut where the block changes; a block may go over several batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        at = batch[block].to_numpy()
        cuts = [0, *(np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1), len(batch)]
        if rest and (rest[-1][block].iloc[-1].to_numpy() != at[0]).any():
            yield pd.concat(rest)
            rest = []
        parts = [batch.iloc[a:b] for a, b in zip(cuts, cuts[1:])]
        for part in parts[:-1]:
            yield pd.concat([*rest, part])
            rest = []
        rest.append(parts[-1])
    if rest:
        yield pd.concat(rest)


def _tally(members: pd.DataFrame, compare: Compare) -> pd.DataFrame:
    members = members.drop_duplicates("node").sort_values("node", ignore_index=True)
    chunk = members["chunk"].to_numpy()
    low, high = members["low"].iloc[0], members["high"].iloc[0]
    i, j = compare(members, np.flatnonzero(chunk == low), np.flatnonzero(chunk == high))
    if low == high:
        i, j = i[i < j], j[i < j]
    size, weight = len(members), members["weight"].to_numpy(np.float64)
    keys = np.stack(members["keys"].to_list())
    links = np.zeros(size)
    for a in range(0, len(i), 100_000):
        x, y = i[a : a + 100_000], j[a : a + 100_000]
        first = np.where(keys[x] == keys[y], keys[x], np.iinfo(np.int64).max).min(axis=1)
        x, y = x[first == members["key"].iloc[0]], y[first == members["key"].iloc[0]]
        links += np.bincount(x, weight[y], size) + np.bincount(y, weight[x], size)
    root = np.arange(size)
    while len(i):
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            break
    has = np.unique(np.concatenate([i, j]))
    nodes = members["node"].to_numpy()
    return pd.DataFrame({"node": nodes[has], "links": links[has].astype(np.int64), "other": nodes[root[has]]})
