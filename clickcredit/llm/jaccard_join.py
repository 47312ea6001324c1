"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; documents that agree in a whole band become
candidates, and every candidate is compared on full n-gram sets, so no link is wrong. The
number of bands follows from the recall asked for at the similarity threshold itself; more
similar documents are found more surely.

Documents with equal n-gram sets are one class and take part once, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.blocks import block_members, link_blocks
from clickcredit.llm.components import components
from clickcredit.llm.words import mixed, ngram_hashes, word_hashes
from clickcredit.session import checkpoint_root

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 160


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows a band): the longest bands that reach the recall with so many hashes.

    Longer bands bring fewer false candidates. A pair of the given similarity agrees in one
    band of r rows with probability similarity ** r.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows))) if similarity < 1 else 1
        if bands * rows <= max_hashes:
            best = bands, rows
    if not best:
        raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall} at {similarity}")
    return best


def near_duplicates(
    docs: DataFrame, ngram: int = NGRAM, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """One row per document: doc_id, text_key, class_id, n_links, kept.

    `n_links` counts the other documents of at least the similarity, copies included;
    `class_id` is the smallest doc_id reachable over links, and `kept` marks the documents
    that have it. `text_key` is xxhash64 of the text, which tells apart documents that share
    a doc_id. Documents without words (null, empty or mere punctuation) have no n-grams:
    they link with nothing, keep their own doc_id as class_id, and are kept. A null doc_id
    loses to any other. An empty table gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    bands, rows = choose_bands(similarity, recall)
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = source.mapInPandas(
        _sketcher(ngram, bands, rows), "doc_id long, text_key long, node binary, keys array<long>"
    ).checkpoint()
    nodes = (
        sketches.where("node is not null")
        .groupBy("node")
        .agg(
            F.count("*").alias("weight"),
            F.min("doc_id").alias("first_id"),
            F.min(F.struct("doc_id", "text_key")).alias("sample"),
            F.first("keys").alias("keys"),
        )
        .checkpoint()
    )
    entries = nodes.select("node", F.explode("keys").alias("key"))
    members = block_members(entries).join(nodes.select("node", "weight", "sample", "keys"), "node")
    texts = source.select(F.struct("doc_id", "text_key").alias("sample"), "text")
    links = link_blocks(members.join(texts, "sample").drop("sample"), _comparer(ngram, similarity)).checkpoint()

    found = components(links.select("node", "other"))
    stars = found.union(found.select(F.col("component").alias("node"), "component").distinct())
    smallest = (
        stars.join(nodes.select("node", "first_id"), "node").groupBy("component").agg(F.min("first_id").alias("class_id"))
    )
    reached = stars.join(smallest, "component").drop("component")
    known = (
        nodes.select("node", "weight", "first_id")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(reached, "node", "left")
        .select(
            "node",
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("class_id", "first_id").alias("class_id"),
        )
    )
    return (
        sketches.drop("keys")
        .join(known, "node", "left")
        .select(
            "doc_id",
            "text_key",
            F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents, with all columns, of which one of each group of near duplicates stays."""
    kept = near_duplicates(docs, **options).where("kept").select("doc_id", "text_key").distinct()
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(kept["doc_id"]) & (keyed["__text_key"] == kept["text_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__text_key"]).drop("__text_key")


def _sketcher(ngram: int, bands: int, rows: int):
    random = np.random.default_rng(7)
    flips = random.integers(0, 2**64, bands * rows, np.uint64)[:, None]
    factors = random.integers(0, 2**63, bands * rows, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    salts = mixed(np.arange(1, bands + 1, dtype=np.uint64))

    def sketch(text: str | None) -> tuple[bytes | None, np.ndarray | None]:
        grams = np.unique(ngram_hashes(word_hashes(text), ngram))
        if not len(grams):
            return None, None
        least = np.full(bands * rows, np.iinfo(np.uint64).max)
        for a in range(0, len(grams), 1024):
            np.minimum(least, ((grams[a : a + 1024] ^ flips) * factors).min(axis=1), out=least)
        keys = salts.copy()
        for column in least.reshape(bands, rows).T:
            keys = mixed(keys + column)
        return xxhash.xxh3_128_digest(grams.tobytes()), keys.view(np.int64)

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [sketch(text) for text in batch["text"]]
            yield batch[["doc_id", "text_key"]].assign(node=[x[0] for x in made], keys=[x[1] for x in made])

    return sketches


def _comparer(ngram: int, similarity: float):
    def compare(members: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs whose n-gram sets have the similarity, by a product of membership matrices."""
        sets = [np.unique(ngram_hashes(word_hashes(text), ngram)) for text in members["text"]]
        sizes = np.array([len(x) for x in sets])
        grams, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        shared = counts[at] > 1  # an n-gram of one member alone adds nothing
        column = (np.cumsum(counts > 1) - 1)[at[shared]]
        owner = owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(left), len(right)), np.float32)
        step = 4096
        for a in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            x, y = np.searchsorted(column, [a, a + step])
            part = np.zeros((len(sets), step), np.float32)
            part[owner[x:y], column[x:y] - a] = 1
            common += part[left] @ part[right].T
        i, j = np.nonzero(common >= similarity * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-6)
        return left[i], right[j]

    return compare
