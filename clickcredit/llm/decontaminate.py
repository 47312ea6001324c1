"""Find passages of benchmark items in training documents, edited copies included.

Seeds are three words of an item that follow each other, or that have one word between them,
so a copy with every third word changed still has some. A document's seeds pass a fixed-size
bit map first, and those that pass join the items' seeds, so the cost of a document does not
depend on the number of items. Stock phrases find nothing: of each item's seeds, the few that
stand in the most documents are left out. They are always fewer than a match has in common
with its item, so this loses no copy, however many documents share it. What is found is aligned
with its item word by word (Smith-Waterman), which tolerates changed, missing and added words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.llm.words import MULTIPLIER, mixed, word_hashes
from clickcredit.session import checkpoint_root

NGRAM = 3
#: Places of a seed's words.
SHAPES = [(0, 1, 2), (0, 1, 3), (0, 2, 3)]
#: The share of an item's seeds that are left out as stock phrases, and their greatest number.
STOCK, MOST_STOCK = 0.1, 10
MIN_SCORE = 0.5
#: An alignment must be worth so many matched words, or the whole item.
MIN_WORDS = 8
#: One worth so many matched words is a match, however small a share of a long item it is.
EXCERPT = 20
MAP_BITS = 24
#: What a changed, missing or added word costs; a matched one brings 1.
PENALTY = 0.5


def alignment(passage: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """The best local alignment's share of the item's words, less penalties, and where it ends."""
    slope = PENALTY * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        step = np.maximum(row - PENALTY, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1, -PENALTY))
        row = np.maximum.accumulate(step + slope) - slope
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best / len(item), end


def seeds(words: np.ndarray) -> list[np.ndarray]:
    """For each shape, the hash of the seed at every place where it fits."""
    found = []
    for number, shape in enumerate(SHAPES):
        size, code = max(0, len(words) - shape[-1]), np.uint64(number)
        for place in shape:
            code = code * MULTIPLIER + words[place : place + size]
        found.append(mixed(code))
    return found


def benchmark_matches(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, excerpt: int = EXCERPT) -> DataFrame:
    """One row per document and item found in it: doc_id, text_key, item_id, score, last_word.

    An item is found where an alignment's score reaches `min_score`, or where it is worth
    `excerpt` matched words, which of a long item can be a smaller share.
    `score` is 1 for a whole copy, whatever its case, punctuation and line breaks. `last_word`
    counts the document's words up to the end of the best alignment. `text_key` is xxhash64
    of the text. Items of fewer than NGRAM words are too short to be recognised and match
    nothing, as do null and empty texts; repeated rows count once. An empty table on either
    side gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    tests = items.select("item_id", "text").mapInPandas(_item_words, "item_id long, grams array<long>, item binary").checkpoint()
    every = tests.select("item_id", F.explode("grams").alias("gram")).distinct()
    longest = tests.agg(F.max(F.octet_length("item"))).first()[0] or 0
    slot = F.shiftrightunsigned("gram", 64 - MAP_BITS)
    bits = (
        every.select(F.shiftright(slot, 6).cast("int").alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - MAP_BITS}) & 63 as int))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()  # 2 ** (MAP_BITS - 6) rows at most
    )
    seen = np.zeros(1 << MAP_BITS - 6, np.int64)
    seen[bits["at"]] = bits["bits"]

    passages = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        .mapInPandas(_passages(seen, longest // 8), "doc_id long, text_key long, first long, grams array<long>, words binary")
        .withColumn("passage", F.monotonically_increasing_id())
        .checkpoint()
    )
    held = passages.select("passage", F.explode("grams").alias("gram"))
    common = Window.partitionBy("item_id").orderBy(F.desc("n"), "gram")
    number = F.count("*").over(Window.partitionBy("item_id"))
    rare = (
        every.join(held.groupBy("gram").agg(F.count("*").alias("n")), "gram", "left")
        .select("item_id", "gram", F.row_number().over(common).alias("rank"), F.least(number * STOCK, F.lit(MOST_STOCK)).alias("stock"))
        .where("rank > stock")
    )
    pairs = held.join(rare, "gram").select("passage", "item_id").distinct()

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for words, item in zip(batch["words"], batch["item"]):
                words, item = np.frombuffer(words, np.uint64), np.frombuffer(item, np.uint64)
                least = min(1.0, max(min_score, MIN_WORDS / len(item)), excerpt / len(item))
                # An alignment is worth at most the item's words that the passage holds.
                possible = np.isin(item, words).sum() / len(item) >= least
                score, end = alignment(words, item) if possible else (0.0, 0)
                found.append((score, end, score >= least))
            scores, ends, enough = map(np.array, zip(*found)) if found else ([], [], np.zeros(0, bool))
            out = batch[["doc_id", "text_key", "item_id"]].assign(score=scores, last_word=batch["first"] + ends)
            yield out[enough]

    return (
        pairs.join(passages.drop("grams"), "passage")
        .join(tests.drop("grams"), "item_id")
        .mapInPandas(align, "doc_id long, text_key long, item_id long, score double, last_word long")
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max(F.struct("score", "last_word")).alias("best"))
        .select("doc_id", "text_key", "item_id", "best.*")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, excerpt: int = EXCERPT) -> DataFrame:
    """The documents, with all columns, that hold no passage of an item."""
    found = benchmark_matches(docs, items, min_score, excerpt).select("doc_id", "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_key"])
    return docs.join(found, same, "left_anti")


def _item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [word_hashes(text) for text in batch["text"]]
        long = [len(x) >= NGRAM for x in words]
        words = [x for x in words if len(x) >= NGRAM]
        grams = [np.unique(np.concatenate(seeds(x))).view(np.int64) for x in words]
        if words:
            yield batch.loc[long, ["item_id"]].assign(grams=grams, item=[x.tobytes() for x in words])


def _on_map(seen: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slot = (codes >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return (seen[slot >> 6] >> (slot & 63)) & 1


def _passages(seen: np.ndarray, margin: int):
    """Stretches of text around seeds on the map, with room for the longest item on both sides."""

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
                words = word_hashes(text)
                if len(words) < NGRAM:
                    continue
                found = [(at, codes[at]) for codes in seeds(words) for at in [np.flatnonzero(_on_map(seen, codes))]]
                at, codes = map(np.concatenate, zip(*found))
                order = np.argsort(at, kind="stable")
                at, codes = at[order], codes[order]
                cuts = np.flatnonzero(np.diff(at) > margin) + 1
                for part, own in zip(np.split(at, cuts), np.split(codes, cuts)) if len(at) else ():
                    first = max(0, part[0] - margin)
                    region = words[first : part[-1] + NGRAM + 1 + margin]
                    rows.append((doc_id, text_key, first, np.unique(own).view(np.int64), region.tobytes()))
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "text_key", "first", "grams", "words"])

    return passages
