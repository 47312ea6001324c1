"""Near-duplicate embeddings by binary codes with stored correction factors.

A random isometry turns each vector, and the signs of what it turns into are its code.
With the stored inner product of the turned vector and its own code, a code gives an
unbiased estimate of the cosine to any other vector, with a known spread. A pair whose
estimate lies further below the threshold than the confidence bound is dropped; all others
are computed again from the vectors in double precision, so no link is wrong.

Runs of code bits also serve as the keys under which vectors meet. Their length grows with
the logarithm of the number of vectors, which keeps the chance company under a key small,
and their number follows from the recall asked for at the threshold itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.blocks import block_members, link_blocks
from clickcredit.llm.components import components
from clickcredit.llm.words import mixed
from clickcredit.session import checkpoint_root

COSINE = 0.9
RECALL = 0.99
CHANCE_COMPANY = 32
#: Standard deviations of the estimate's error that the confidence bound allows.
DEVIATIONS = 5.0


def choose_runs(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """(runs, bits a run): unrelated vectors share a run with about CHANCE_COMPANY others."""
    bits = max(4, math.ceil(math.log2(max(1, vectors) / CHANCE_COMPANY)))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree))) if agree < 1 else 1, bits


@lru_cache(maxsize=8)
def isometry(size: int, bits: int) -> np.ndarray:
    """(bits, size): stacked random rotations, scaled so that lengths stay as they are."""
    random = np.random.default_rng(11)
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(math.ceil(bits / size))]
    return (np.concatenate(turns) / math.sqrt(len(turns))).astype(np.float32)


def encode(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors -> sign codes (rows of booleans) and their correction factors."""
    turned = vectors.astype(np.float32) @ isometry(vectors.shape[1], bits).T
    return turned > 0, np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])


def estimates(codes: np.ndarray, factors: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of coded vectors (rows) to unit vectors (columns), and the spread of each row."""
    bits = codes.shape[1]
    turned = vectors.astype(np.float32) @ isometry(vectors.shape[1], bits).T
    signs = np.where(codes, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(bits))
    spread = np.sqrt(np.maximum(0, 1 - factors**2) / (factors**2 * max(1, min(bits, vectors.shape[1]) - 1)))
    return (signs @ turned.T) / factors[:, None], spread


def embedding_links(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """One row per row of (vec_id, embedding): vec_id, n_links, component_id, kept.

    `n_links` counts the other vectors found with at least the cosine, `component_id` is the
    smallest vec_id reachable over links, the vector itself included, and `kept` marks the
    vectors that have it. Equal vectors are compared once and all count. Vectors that are
    null, empty or zero, or hold null or non-finite parts, link with nothing; so do vectors
    of different lengths. A null vec_id loses to any other. An empty table gives an empty
    result; other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    runs, run_bits = choose_runs(vectors.count(), cosine, recall)
    coded = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .mapInPandas(
            _coder(runs, run_bits),
            "vec_id long, node binary, keys array<long>, code binary, factor double, embedding array<double>",
        )
        .checkpoint()
    )
    nodes = (
        coded.where("node is not null")
        .groupBy("node")
        .agg(
            F.count("*").alias("weight"),
            F.min("vec_id").alias("first_id"),
            *(F.first(x).alias(x) for x in ("keys", "code", "factor", "embedding")),
        )
        .checkpoint()
    )
    members = block_members(nodes.select("node", F.explode("keys").alias("key")))
    links = link_blocks(members.join(nodes.drop("first_id"), "node"), _comparer(cosine)).checkpoint()
    found = components(links.select("node", "other"))
    stars = found.union(found.select(F.col("component").alias("node"), "component").distinct())
    firsts = nodes.select("node", "first_id")
    smallest = stars.join(firsts, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = (
        nodes.select("node", "weight", "first_id")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(stars.join(smallest, "component").drop("component"), "node", "left")
        .select(
            "node",
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    return (
        coded.select("vec_id", "node")
        .join(known, "node", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit length in double precision; scaled by the largest part first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _coder(runs: int, run_bits: int):
    powers = np.uint64(1) << np.arange(run_bits, dtype=np.uint64)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["vec_id"]].assign(node=None, keys=None, code=None, factor=None, embedding=None)
            by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
            for at, vector in enumerate(batch["embedding"]):
                vector = np.asarray([] if vector is None else vector, np.float64)
                if len(vector) and np.isfinite(vector).all() and vector.any():
                    by_size.setdefault(len(vector), []).append((at, vector + 0.0))
            parts = [out.drop(index=out.index[[at for group in by_size.values() for at, _ in group]])]
            for size, group in by_size.items():
                vectors = np.stack([x for _, x in group])
                codes, factors = encode(_unit(vectors), runs * run_bits)
                bits = codes[:, : runs * run_bits].reshape(len(group), runs, run_bits)
                salts = np.arange(runs, dtype=np.uint64) * np.uint64(1_000_003) + np.uint64(size)
                keys = mixed(mixed(salts) + (bits * powers).sum(axis=2, dtype=np.uint64)).view(np.int64)
                parts.append(
                    pd.DataFrame(
                        {
                            "vec_id": batch["vec_id"].iloc[[at for at, _ in group]].to_numpy(),
                            "node": [xxhash.xxh3_128_digest(x.tobytes()) for x in vectors],
                            "keys": list(keys),
                            "code": [x.tobytes() for x in np.packbits(codes, axis=1)],
                            "factor": factors.astype(np.float64),
                            "embedding": list(vectors),
                        }
                    )
                )
            yield from (part for part in parts if len(part))

    return code


def _comparer(cosine: float):
    def compare(members: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = _unit(np.stack(members["embedding"].to_list()))
        codes = np.unpackbits(np.stack([np.frombuffer(x, np.uint8) for x in members["code"]]), axis=1).astype(bool)
        width = codes.shape[1] // vectors.shape[1] * vectors.shape[1]
        guess, spread = estimates(codes[left, :width], members["factor"].to_numpy()[left], vectors[right])
        i, j = np.nonzero(guess + DEVIATIONS * spread[:, None] >= cosine)
        i, j = left[i], right[j]
        linked = np.zeros(len(i), bool)
        for a in range(0, len(i), 100_000):
            x, y = i[a : a + 100_000], j[a : a + 100_000]
            linked[a : a + 100_000] = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= cosine
        return i[linked], j[linked]

    return compare
