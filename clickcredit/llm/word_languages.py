"""The language of every word, also where a text switches between languages.

A linear-chain conditional random field labels the words of a text. The score of a word for a
language is a sum of learned weights: of its letter n-grams, of those at its ends (its
affixes, as the edge of a word counts as a letter), and of the word itself (the lexicon).
Learned transitions say how likely the next word is to stay in the language. The
forward-backward algorithm turns both into probabilities that take all other words of the text
into account.

Labelled texts are in one language each. For training they are cut into phrases, and phrases
of all languages follow each other at random, so that the transitions see switches.

A word is a run of letters. Everything works on flat arrays of many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18
NGRAMS = (2, 3, 4)
#: Texts that train the field, over all languages; the most frequent languages are learned.
MAX_ROWS, MAX_LANGUAGES = 2_000, 64
PASSES, STEPS, RATE, DECAY = 3, 40, 0.3, 1e-6
PHRASE = (4, 60)
#: Characters that are worked on together, in whole texts and words.
SLICE = 200_000
UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and its small form if that is one character."""
    every = list(map(chr, range(0x110000)))
    small = [x if len(x) == 1 else every[k] for k, x in enumerate(map(str.lower, every))]
    return np.fromiter(map(str.isalpha, every), bool, len(every)), np.fromiter(map(ord, small), np.uint32, len(every))


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letters of the texts in one row, 0 elsewhere; where words start and end in it, and each text."""
    is_letter, small = _letters()
    codes = np.frombuffer("".join(f"\n{text}\n" for text in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = np.where(is_letter[codes], small[codes], 0).astype(np.uint64)
    edges = np.flatnonzero(np.diff(letters != 0)) + 1
    begin = np.cumsum([0, *(len(text) + 2 for text in texts)])[:-1] + 1
    return letters, edges[::2], edges[1::2], begin


def _slot(codes: np.ndarray) -> np.ndarray:
    return ((codes * _MIX) >> np.uint64(64 - BITS)).astype(np.int32)


def features(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature slots at every place of `letters`, by n-gram size, and each word's own slot.

    The n-grams of a word begin from the place before it to its last letter. Slot 0 is for
    n-grams that would run into the next word.
    """
    padded, codes, inside, grams = np.append(letters, np.zeros(max(NGRAMS), np.uint64)), letters, True, []
    for n in range(2, max(NGRAMS) + 1):
        following = padded[n - 1 : n - 1 + len(letters)]
        codes = codes * _MIX + following + np.uint64(1)
        if n in NGRAMS:
            grams.append(np.where(inside, _slot(codes ^ (codes >> np.uint64(29))), 0))
        inside = inside & (following != 0)
    if not len(starts):
        return np.array(grams), np.zeros(0, np.int32)
    powers = np.cumprod(np.full(int((ends - starts).max()), _MIX))
    place = np.arange(len(letters)) - np.repeat(np.append(0, starts), np.diff(starts, prepend=0, append=len(letters)))
    whole = np.add.reduceat(np.where(letters != 0, letters * powers[np.minimum(place, len(powers) - 1)], 0), starts)
    return np.array(grams), _slot(whole ^ (whole >> np.uint64(31)))


def word_scores(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """(words, languages): sums of the weights of each word's features."""
    scores, first = np.zeros((len(starts), weights.shape[1]), np.float32), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE)))
        a, b = starts[first] - 1, ends[last - 1] + 1
        begin, end = starts[first:last] - a, ends[first:last] - a
        grams, own = features(letters[a:b], begin, end)
        at = np.take(weights, grams[0], axis=0)
        for x in grams[1:]:
            at += np.take(weights, x, axis=0)
        bounds = np.stack([begin - 1, end], axis=1).ravel()
        scores[first:last] = np.add.reduceat(at, bounds)[::2] + weights[own]
        first = last
    return scores


def probabilities(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward: (words, languages) probabilities, and what each word can come from and lead to.

    `first` marks words that begin a text, where any language is as likely. All texts form one
    chain, which is cut into blocks. What a block does to any state before it is a small
    matrix, so all blocks advance together, and only these matrices are gone through in order.
    """
    size, labels = scores.shape
    steps = max(1, int(np.sqrt(size)))
    blocks = -(-size // steps)
    emit = np.ones((blocks * steps, labels))
    emit[:size] = np.exp(scores - scores.max(axis=1, keepdims=True))
    emit = np.ascontiguousarray(emit.reshape(blocks, steps, labels).swapaxes(0, 1))
    begins = np.append(np.flatnonzero(first), np.arange(size, blocks * steps))
    begins = begins[np.argsort(begins % steps, kind="stable")]
    resets = np.split(begins // steps, np.searchsorted(begins % steps, np.arange(1, steps)))
    go = np.exp(transitions)

    through = np.tile(np.eye(labels), (blocks, 1))  # labels rows a block
    for k in range(steps):
        moved = (through @ go).reshape(blocks, labels, labels)
        moved[resets[k]] = through.reshape(moved.shape)[resets[k]].mean(axis=2, keepdims=True)
        moved *= emit[k][:, None]
        through = (moved / moved.sum(axis=(1, 2), keepdims=True)).reshape(-1, labels)
    through = through.reshape(blocks, labels, labels)
    before, after = np.empty((2, blocks, labels))
    state = np.full(labels, 1 / labels)
    for b in range(blocks):
        before[b] = state
        state = state @ through[b]
        state = state / state.sum()
    state = np.ones(labels)
    for b in reversed(range(blocks)):
        after[b] = state
        state = through[b] @ state
        state = state / state.sum()

    came, forward, comes = np.empty((3, steps, blocks, labels))
    both = np.empty((blocks, steps, labels))
    for k in range(steps):
        came[k] = before
        before = before @ go
        before[resets[k]] = came[k, resets[k]] = 1 / labels
        before *= emit[k]
        before /= before.sum(axis=1, keepdims=True)
        forward[k] = before
    for k in reversed(range(steps)):
        both[:, k] = forward[k] * after
        comes[k] = after * emit[k]
        after = comes[k] @ go.T
        after[resets[k]] = comes[k, resets[k]].mean(axis=1, keepdims=True)
        after /= after.sum(axis=1, keepdims=True)
    inside = lambda x: x.swapaxes(0, 1).reshape(-1, labels)[:size]
    both = both.reshape(-1, labels)[:size]
    return both / both.sum(axis=1, keepdims=True), inside(came), inside(comes)


def expected_moves(came: np.ndarray, comes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """How often each language is expected to follow each, after the first word."""
    go, came, comes = np.exp(transitions), came[1:], comes[1:]
    return go * ((came / ((came @ go) * comes).sum(axis=1, keepdims=True)).T @ comes)


def learn(texts: list[str], labels: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights (slots, languages) and transitions from texts and the number of their language."""
    weights, transitions = np.zeros((1 << BITS, count), np.float32), np.zeros((count, count))
    letters, starts, ends, begin = words_of(texts)
    if not len(starts):
        return weights, transitions
    grams, own = features(letters, starts, ends)
    language = labels[np.searchsorted(begin, starts, side="right") - 1]
    draw = np.random.default_rng(3)
    cuts = np.cumsum(draw.integers(*PHRASE, size=len(starts) // PHRASE[0] + 1))
    # A phrase that spans two texts still has each word's own language.
    phrases = np.split(np.arange(len(starts)), cuts[cuts < len(starts)])
    seen, seen_go = np.full(weights.shape, 1e-3, np.float32), np.full(transitions.shape, 1e-3)
    steps = min(STEPS, len(phrases))
    for _ in range(PASSES):
        order = draw.permutation(len(phrases))
        for part in np.array_split(order, steps):
            words = np.concatenate([phrases[k] for k in part])
            size = ends[words] - starts[words] + 1
            word = np.repeat(np.arange(len(words)), size)
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + starts[words][word] - 1
            slots, word = np.concatenate([*grams[:, place], own[words]]), np.concatenate([word] * len(grams) + [np.arange(len(words))])
            score = np.stack([np.bincount(word, weights[slots, k], len(words)) for k in range(count)], axis=1)
            found, came, comes = probabilities(score, transitions, np.arange(len(words)) == 0)
            moves = expected_moves(came, comes, transitions)
            found[np.arange(len(words)), language[words]] -= 1
            slope = np.stack([np.bincount(slots, found[word, k], 1 << BITS) for k in range(count)], axis=1) / len(words)
            slope[0] = 0
            slope += DECAY * weights
            seen += slope**2
            weights -= (RATE * slope / np.sqrt(seen)).astype(np.float32)
            np.subtract.at(moves, (language[words[:-1]], language[words[1:]]), 1)
            seen_go += (moves / len(words)) ** 2
            transitions -= RATE * moves / len(words) / np.sqrt(seen_go)
    return weights, transitions


def train(labelled: DataFrame, max_rows: int = MAX_ROWS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, weights and transitions from (text, lang).

    About `max_rows` texts are used, as many of each of the MAX_LANGUAGES most frequent
    languages, chosen by a hash and learned from in one task. Rows with a null are left out.
    """
    labelled = labelled.select("text", "lang").dropna()
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).toPandas()
    names = sorted(counts["lang"])
    if not names:
        return [], np.zeros((1 << BITS, 0), np.float32), np.zeros((0, 0))
    share = dict(zip(counts["lang"], max_rows / len(names) / counts["count"]))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.create_map(*(F.lit(x) for name in names for x in (name, float(share[name]))))
    sample = labelled.where(chance < F.coalesce(F.try_element_at(wanted, F.col("lang")), F.lit(0.0)))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["lang", "text"], ignore_index=True)
        weights, transitions = learn(list(rows["text"]), rows["lang"].map(names.index).to_numpy(), len(names))
        return pd.DataFrame({"weights": [weights.tobytes()], "transitions": [transitions.tobytes()]})

    found = sample.withColumn("learner", F.lit(0)).groupBy("learner").applyInPandas(fit, "weights binary, transitions binary").first()
    if found is None:
        return [], np.zeros((1 << BITS, 0), np.float32), np.zeros((0, 0))
    weights = np.frombuffer(found["weights"], np.float32).reshape(-1, len(names))
    return names, weights, np.frombuffer(found["transitions"], float).reshape(-1, len(names))


def label_words(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """One row per document: doc_id, lang, score, runs.

    `runs` has (lang, start, end) of each stretch of words in one language, in characters, the
    end exclusive. `lang` is the language with the most words, by probability, and `score` its
    share. Null texts and those without a letter are 'und', with score 0 and no runs; so is
    every text if the model knows no language. Other columns are ignored.
    """
    names, weights, transitions = model
    kind = docs.schema["doc_id"].dataType.simpleString()

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            part = np.cumsum([len(text) for text in texts]) // SLICE
            for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
                rows = _labelled([texts[k] for k in at], names, weights, transitions)
                yield pd.DataFrame(rows, columns=["lang", "score", "runs"]).assign(doc_id=batch["doc_id"].to_numpy()[at])

    schema = f"doc_id {kind}, lang string, score double, runs array<struct<lang string, start int, end int>>"
    return docs.select("doc_id", "text").mapInPandas(label, schema)


def _labelled(texts: list[str], names: list[str], weights: np.ndarray, transitions: np.ndarray) -> list[tuple]:
    rows = [(UNKNOWN, 0.0, [])] * len(texts)
    letters, starts, ends, begin = words_of(texts)
    if not len(starts) or not names:
        return rows
    text = np.searchsorted(begin, starts, side="right") - 1
    first = np.diff(text, prepend=-1) != 0
    found, *_ = probabilities(word_scores(letters, starts, ends, weights), transitions, first)
    best = found.argmax(axis=1)
    run = np.flatnonzero(first | (np.diff(best, prepend=-1) != 0))
    run_end = ends[np.append(run[1:], len(starts)) - 1]
    cut = np.append(np.searchsorted(run, np.flatnonzero(first)), len(run))
    shares = np.add.reduceat(found, np.flatnonzero(first)) / np.diff(np.append(np.flatnonzero(first), len(starts)))[:, None]
    for k, (own, share) in enumerate(zip(text[first].tolist(), shares)):
        each = slice(cut[k], cut[k + 1])
        places = zip(best[run[each]].tolist(), (starts[run[each]] - begin[own]).tolist(), (run_end[each] - begin[own]).tolist())
        rows[own] = names[share.argmax()], min(1.0, float(share.max())), [{"lang": names[x], "start": a, "end": b} for x, a, b in places]
    return rows
