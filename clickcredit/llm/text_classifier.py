"""Logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

A text's features are its distinct words and word pairs, hashed to 2 ** BITS slots. Runs of
other characters count as words, a word in capitals is preceded by a marker, and a word
that repeats the one before it makes the same pair whatever the word is, so that shouting,
symbol noise and repetition show in any language. The L1 part of the update leaves most
weights at zero. A score is the logistic function of a sparse dot product.

Training reads a bounded sample of the labelled rows (`max_rows`), in one task that holds
only their slot numbers; scoring reads every text whole.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.words import MULTIPLIER, WordHashes, mixed

BITS = 18
MAX_ROWS = 8_000
PASSES = 4
#: Learning rate, its smoothing, and the L1 and L2 strengths of the update.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.3, 0.1
CAPITALS, AGAIN, ALWAYS = 1, 2, 3
_PARTS = re.compile(r"\w+|[^\w\s]+")
_packed = struct.Struct("=Q").pack


class _PieceCodes(WordHashes):
    """Remembers the packed codes of the words, symbol runs and markers in a piece."""

    def __missing__(self, piece: str) -> bytes:
        self.make_room()
        packed = b""
        for part in (piece,) if piece.isalnum() else _PARTS.findall(piece):
            if len(part) > 1 and part.isupper():
                packed += _packed(CAPITALS)
            packed += _packed(xxhash.xxh64_intdigest(part.lower()))
        self[piece] = packed
        return packed


_known = _PieceCodes()


def slots(text: str | None) -> np.ndarray:
    """The distinct feature slots of a text; one slot is common to all texts."""
    codes = np.frombuffer(b"".join(map(_known.__getitem__, (text or "").split())), np.uint64)
    pairs = codes[:-1] * MULTIPLIER + codes[1:]
    pairs[codes[:-1] == codes[1:]] = AGAIN
    features = mixed(np.concatenate([[np.uint64(ALWAYS)], codes, pairs])) >> np.uint64(64 - BITS)
    return np.unique(features).astype(np.int32)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """The texts of labelled documents, with the other columns of `labels`.

    Beyond `max_rows`, labels are chosen by a hash of doc_id before they meet the documents,
    so they are few enough to broadcast and no text is shuffled.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), *labels.columns).limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")


def train(labelled: DataFrame, labels: list[str], max_rows: int = MAX_ROWS, l1: float = L1) -> np.ndarray:
    """Weights (a row per label column) from (text, labels...), each label being 0 or 1.

    Rows beyond `max_rows` are thinned out by a hash of the text. Rows with a null label
    are left out; without any row all weights are zero, and every score is 0.5. A higher `l1`
    ignores more of the rare features, which helps where a few words decide.
    """
    labelled = labelled.dropna(subset=labels).select("text", *(F.col(x).cast("double").alias(x) for x in labels))
    share = min(1.0, 0.95 * max_rows / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("text", *labels), F.lit(1_000_000)) < int(share * 1_000_000))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"slots": [slots(x).tobytes() for x in batch["text"]], "y": list(batch[labels].to_numpy())})

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("slots", ignore_index=True)
        order = np.random.default_rng(5)
        x, y = [np.frombuffer(v, np.int32) for v in rows["slots"]], np.stack(rows["y"].to_list())
        z, n = np.zeros((2, 1 << BITS, len(labels)))
        for _ in range(PASSES):
            for k in order.permutation(len(x)):
                at = x[k]
                before, squares = z[at], n[at]
                weights = _weights(before, squares, l1)
                slope = _logistic(weights.sum(axis=0)) - y[k]
                more = squares + slope**2
                z[at] = before + slope - (np.sqrt(more) - np.sqrt(squares)) / ALPHA * weights
                n[at] = more
        weights = _weights(z, n, l1)
        slot, label = np.nonzero(weights)
        return pd.DataFrame({"label": label, "slot": slot, "weight": weights[slot, label]})

    found = (
        sample.mapInPandas(features, "slots binary, y array<double>")
        .withColumn("learner", F.lit(0))
        .groupBy("learner")
        .applyInPandas(learn, "label int, slot int, weight double")
        .toPandas()
    )
    weights = np.zeros((len(labels), 1 << BITS), np.float32)
    weights[found["label"], found["slot"]] = found["weight"]
    return weights


def _weights(z: np.ndarray, n: np.ndarray, l1: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scores(texts: pd.Series, weights: np.ndarray) -> np.ndarray:
    """(texts, labels): the probability of each label."""
    sums = [weights[:, slots(text)].sum(axis=1, dtype=np.float64) for text in texts]
    return _logistic(np.array(sums).reshape(len(texts), len(weights)))


def score(text: Column, weights: np.ndarray) -> Column:
    """The probability of the first label for each text; null and empty texts get one too."""

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(scores(texts, weights[:1])[:, 0])

    return probability(text)
