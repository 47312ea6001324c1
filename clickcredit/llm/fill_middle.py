"""Fill-in-the-middle training texts: the middle of a text moves behind its surroundings.

A text is cut into units, runs of ASCII letters or single other characters, so that no word
is split. Units are counted on the UTF-8 bytes. Where readers need positions in characters,
a sparse index of the characters of several bytes converts them: it holds where these stand
and how many bytes more than one each has taken so far. Plain ASCII between them is arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents so many stay plain, and of 100 others so many have the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class WideCharacters:
    """The characters of several bytes in a UTF-8 text: their byte positions and excess bytes."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))
        before = np.concatenate([[0], self.excess[:-1]]) if len(self.at) else self.excess
        self.characters = self.at - before

    def to_characters(self, cut: np.ndarray) -> np.ndarray:
        """Byte positions between characters -> how many characters stand before them."""
        return cut - self._excess(np.searchsorted(self.at, cut))

    def to_bytes(self, cut: np.ndarray) -> np.ndarray:
        """Numbers of characters -> the bytes that they take."""
        return cut + self._excess(np.searchsorted(self.characters, cut))

    def _excess(self, wide: np.ndarray) -> np.ndarray:
        return np.where(wide > 0, self.excess[wide - 1], 0) if len(self.at) else np.zeros_like(wide)


def unit_starts(data: np.ndarray) -> np.ndarray:
    """The first byte of every unit of a UTF-8 text, and the end of the text."""
    letter = _LETTERS[data]
    starts = (data & 0xC0) != 0x80  # all but the later bytes of a character
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.append(np.flatnonzero(starts), len(data))


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the document and the seed alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars, output.

    Two cuts, drawn for each document from its id, make a prefix, a middle and a suffix, any
    of which can be empty. `form` is 'psm' (prefix, suffix, middle), 'spm' (suffix first) or
    'plain', with the text as it is and no counts. Empty and null texts, and those that hold
    a marker themselves, stay plain, so `restored` can always rebuild the text. Rows without
    a doc_id draw alike, and so do rows that share one. An empty table gives an empty result;
    other columns are ignored.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_cut(text, draw, plain, suffix_first) for text, *draw in zip(batch["text"], *(batch[f"draw{k}"] for k in range(4)))]
            made = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"}).assign(doc_id=batch["doc_id"].to_numpy())

    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws(F.col("doc_id"), seed))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.mapInPandas(cut, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def _cut(text: str, draw: list[int], plain: int, suffix_first: int) -> tuple:
    data = text.encode()
    flat = np.frombuffer(data, np.uint8)
    starts = unit_starts(flat)
    n = len(starts) - 1
    if not n or draw[2] % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = sorted(int(x) % (n + 1) for x in draw[:2])
    a, b = int(starts[first]), int(starts[second])
    before, inside = WideCharacters(flat).to_characters(np.array([a, b])).tolist()
    prefix, middle, suffix = (part.decode() for part in (data[:a], data[a:b], data[b:]))
    if draw[3] % 100 < suffix_first:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return n, form, before, inside - before, "".join(parts)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    part = lambda k: F.get(parts, F.lit(k))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)
