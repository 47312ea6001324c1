"""Words of a text as 64-bit hashes, and hashes of word n-grams, for use inside tasks.

A word is a piece between white space, lower-cased, without everything that is no letter
or digit; pieces without any are skipped. A text of fewer than n words has one n-gram that
holds all of its words; a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PieceMemory(dict):
    """What a process has worked out for pieces of text, `limit` of them at most.

    Python workers live on from one stage of a job to the next, and stages remember different
    things. So that these don't add up, a process keeps one memory at a time: the one that
    learns empties the one that learnt before it.
    """

    learning: PieceMemory | None = None

    def __init__(self, limit: int):
        super().__init__()
        self.limit = limit

    def make_room(self, pieces: int = 1) -> bool:
        """Get ready to learn so many pieces; whether this memory had to forget its own for them."""
        if PieceMemory.learning is not self:
            if PieceMemory.learning is not None:
                PieceMemory.learning.clear()
            PieceMemory.learning = self
        if full := len(self) + pieces > self.limit:
            self.clear()
        return full


class WordHashes(PieceMemory):
    """Remembers each distinct piece's hash; starts afresh when it holds `limit` pieces."""

    def __init__(self, limit: int = 400_000):
        super().__init__(limit)

    def __missing__(self, piece: str) -> int:
        self.make_room()
        word = "".join(filter(str.isalnum, piece)).lower()
        self[piece] = code = (xxhash.xxh64_intdigest(word) or 1) if word else 0
        return code


_known = WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of every word of the text, in order."""
    pieces = (text or "").split()
    codes = np.fromiter(map(_known.__getitem__, pieces), np.uint64, len(pieces))
    return codes[codes != 0]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit code over all of its bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * MULTIPLIER
    return codes ^ (codes >> np.uint64(29))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of n words, in order."""
    n = min(n, len(words))
    if not n:
        return words
    last = len(words) - n + 1
    codes = words[:last].copy()
    for k in range(1, n):
        codes = codes * MULTIPLIER + words[k : last + k]
    return mixed(codes)
