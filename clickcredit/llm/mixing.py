"""Mix documents so that domains reach their target shares of all tokens.

Documents belong to domains softly. A classifier learnt from labelled texts gives each
document a probability of each domain. A domain that must not slip through can have a
threshold, from which on a document belongs to it wholly. Each document gets a rate: how often it should
occur in the mix on average. Rates start at one and are fitted by projected gradient steps
on the squared distance between expected and wanted tokens of each domain, kept between
zero and `max_rate`.

A step depends on a document's probabilities and a few numbers common to all, so the state
of the fit is the short list of steps, and each one costs an aggregate over a narrow table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.text_classifier import MAX_ROWS, scores, train
from clickcredit.session import checkpoint_root

MAX_RATE = 4.0
#: The fit ends this near to the targets, or where a step along the gradient brings less than this part of the distance.
CLOSE, LEAST_GAIN = 1e-4, 0.02
#: L1 strength of the classifier: a few words can mark a domain, among many that occur by chance.
L1 = 8.0


def domain_shares(
    docs: DataFrame, labelled: DataFrame, domains: list[str], thresholds: dict[str, float] | None = None, max_rows: int = MAX_ROWS
) -> DataFrame:
    """doc_id, text_key, tokens (words) and `shares`, the probability of each domain.

    `labelled` has (text, domain); rows of other domains count against all of these. A
    document whose probability of a domain reaches the domain's threshold has share 1 of it;
    of several such domains the last in `thresholds` wins.
    """
    indicators = [(F.col("domain") == name).cast("int").alias(f"d{k}") for k, name in enumerate(domains)]
    weights = train(labelled.select("text", *indicators), [f"d{k}" for k in range(len(domains))], max_rows, L1)
    decisive = [(domains.index(name), least) for name, least in (thresholds or {}).items()]

    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            odds = scores(batch["text"], weights)
            soft = odds / odds.sum(axis=1, keepdims=True)
            shares = soft.copy()
            for k, least in decisive:
                shares[soft[:, k] >= least] = np.eye(len(domains))[k]
            tokens = [len((text or "").split()) for text in batch["text"]]
            yield batch[["doc_id", "text_key"]].assign(tokens=tokens, shares=list(shares))

    source = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return source.mapInPandas(share, "doc_id long, text_key long, tokens long, shares array<double>")


def rate_after(steps: list[np.ndarray], max_rate: float) -> Column:
    """A document's rate after these steps."""
    rate = F.lit(1.0)
    for step in steps:
        change = sum((F.get("shares", F.lit(k)) * float(x) for k, x in enumerate(step)), F.lit(0.0))
        rate = F.least(F.greatest(rate + change, F.lit(0.0)), F.lit(float(max_rate)))
    return rate


def fit_steps(shares: DataFrame, targets: np.ndarray, max_rate: float = MAX_RATE) -> list[np.ndarray]:
    """The steps that bring the expected tokens of each domain to the targets' shares of all tokens.

    The squares of what domains miss count in proportion to the domains' own tokens, so that small
    domains are fitted as fast as large ones. A step first supposes that no more rates reach
    their bounds, which mostly leads there at once. Where that brings no gain, the step follows
    the gradient, first a long way and then so short that it can't miss a gain. When that gains
    less than LEAST_GAIN of the distance, the mix is about as near as the rates allow.
    """
    size, steps = len(targets), []
    p = [F.get("shares", F.lit(k)) for k in range(size)]

    def measured(steps: list[np.ndarray]) -> tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distance, and by domain the missing share; how shares go together, of free rates and of all; the domains' scales."""
        rate = F.col("rate")
        free = F.when((rate > 0) & (rate < max_rate), F.col("tokens")).otherwise(0)
        sums = [F.sum(F.col("tokens") * rate * x) for x in p] + [F.sum(w * x * y) for w in (free, F.col("tokens")) for x in p for y in p]
        found = shares.withColumn("rate", rate_after(steps, max_rate)).agg(F.sum("tokens"), *sums).first()
        total, *sums = (float(x or 0) for x in found)
        sums = np.array(sums) / max(1.0, total)
        missing = (targets if total else 0 * targets) - sums[:size]
        free, every = sums[size:].reshape(2, size, size)
        scale = 1 / np.sqrt(np.maximum(every.sum(axis=1), 1e-6))
        return float(np.linalg.norm(missing * scale)), missing, free, every, scale

    distance, missing, free, every, scale = measured(steps)
    while distance >= CLOSE:
        direct = np.linalg.solve(free + np.eye(size) * max(1e-9, 1e-3 * np.trace(free) / size), missing)
        short = missing * scale**2 / np.linalg.eigvalsh(every * np.outer(scale, scale))[-1]
        for step, gain in ((direct, CLOSE), (8 * short, LEAST_GAIN), (short, LEAST_GAIN)):
            found = measured([*steps, step])
            if found[0] < distance * (1 - gain):
                break
        else:
            break
        steps, (distance, missing, free, every, scale) = [*steps, step], found
    return steps


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], max_rate: float = MAX_RATE, thresholds: dict[str, float] | None = None
) -> DataFrame:
    """One row per document: doc_id, text_key, tokens, domain, rate, copies.

    `targets` gives each domain's wanted share of the tokens; the total stays as it is. The
    mix comes as near as the rates allow where no rates reach it. `thresholds` names domains
    that a document belongs to wholly from some probability on. `domain` is the likeliest
    one, and `copies` a whole number with the rate as its mean, drawn from a hash of the
    document, so that repeated rows get the same. Null and empty texts have no tokens and a
    rate like any other text. An empty table gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    domains = list(targets)
    shares = domain_shares(docs, labelled, domains, thresholds).checkpoint()
    wanted = np.array([targets[x] for x in domains], float)
    steps = fit_steps(shares, wanted / wanted.sum(), max_rate)
    chance = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(1 << 30)) / float(1 << 30)
    best = F.array_position("shares", F.array_max("shares")).cast("int") - 1
    return shares.withColumn("rate", rate_after(steps, max_rate)).select(
        "doc_id",
        "text_key",
        "tokens",
        F.get(F.array(*map(F.lit, domains)), best).alias("domain"),
        "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )


def mix(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], max_rate: float = MAX_RATE, thresholds: dict[str, float] | None = None
) -> DataFrame:
    """The mix itself: each document, with all columns, as often as it has copies."""
    rates = mixing_rates(docs, labelled, targets, max_rate, thresholds).where("copies > 0")
    rates = rates.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("copies").alias("__copies")).distinct()
    same = docs["doc_id"].eqNullSafe(rates["__id"]) & (F.xxhash64(docs["text"]) == rates["__key"])
    return docs.join(rates, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)
