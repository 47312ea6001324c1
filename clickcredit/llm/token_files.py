"""Token-id files: documents as word-aligned packed ids, in doc_id order.

A file is a Parquet table with a row per document:

* `start`: ids of the documents before it in the same file.
* `words`: little-endian 64-bit words. The top four bits are a selector that says how many
  ids the other 60 bits hold, and how wide each is, the first id lowest.
* `offsets`: the first word of every block of BLOCK ids. No word spans two blocks, so each
  block can be decoded alone.
* `escapes`: ids too wide for 60 bits. A word with selector 0 holds an index into them.

Decoding handles all words of one selector at once.
"""

from __future__ import annotations

import gc
import os
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.words import PieceMemory

BLOCK = 4096
#: Bytes of text, or of packed ids, that a task works on at a time.
PART_BYTES = 4_000_000
#: Ids per word by selector; selector 0 is the escape, 1 is free. Each id gets 60 // count bits.
COUNTS = np.array([1, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
FILE_ROWS = "doc_id long, start long, n_tokens long, words binary, offsets array<int>, escapes array<decimal(20,0)>"


def pack(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and the ends of their blocks -> words, the first word of each block, escaped ids."""
    wide = ids.astype(np.uint64) >> np.uint64(60) != 0
    firsts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
    room = np.minimum(np.repeat(ends, ends - firsts) - np.arange(len(ids)), 60).astype(np.int8)
    # What fits more ids to a word also fits fewer and wider ones, so each fit lowers the selector by one.
    selector = np.full(len(ids), 15, np.int8)
    largest, ahead, count = ids.max(initial=0), ids, 1  # ahead: the largest of the `count` ids from each one on
    for s in range(14, 1, -1):
        more, limit = int(COUNTS[s]) - count, 1 << 60 // int(COUNTS[s])
        count += more
        if len(ids) < count:
            break
        ahead = np.maximum(ahead[:-more], ahead[more:])
        fits = room[: len(ahead)] >= count
        if largest >= limit:
            fits &= ahead < ids.dtype.type(limit)
        selector[: len(ahead)] -= fits
    selector[wide] = 0
    steps = COUNTS[selector]
    begins = np.zeros(len(ids), bool)
    at, stop = firsts, ends
    while len(at):  # a word further in all blocks at once
        begins[at] = True
        at = at + steps[at]
        inside = at < stop
        at, stop = at[inside], stop[inside]
    starts = np.flatnonzero(begins)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        at = np.flatnonzero(chosen == s)
        if s == 0:
            words[at] = np.arange(len(at), dtype=np.uint64)
            continue
        for k in range(int(COUNTS[s])):
            words[at] |= ids[starts[at] + k].astype(np.uint64) << np.uint64(k * (60 // int(COUNTS[s])))
    return words, np.searchsorted(starts, firsts), ids[wide]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of one or more blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    first = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for s in np.unique(selector):
        at = np.flatnonzero(selector == s)
        count, width = int(COUNTS[s]), 60 // max(1, int(COUNTS[s]))
        own, to = words[at], first[at]
        for k in range(count):
            ids[to + k] = (own >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
        if s == 0:
            ids[to] = escapes[ids[to].astype(np.int64)]
    return ids


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Rows of these sizes in a row, cut into parts of about PART_BYTES."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PART_BYTES)) + 1
    return map(slice, [0, *cuts.tolist()], [*cuts.tolist(), len(sizes)])


class PieceIds(PieceMemory):
    """Ids of pieces between blanks, packed as 32-bit integers.

    The tokenizer never joins text over a blank, so a document's ids are those of its
    pieces in a row, and a piece is encoded once for as long as it is remembered. Most new
    pieces are a Latin word and perhaps marks. Such words, in lower case like all text for
    this tokenizer, skip its normalization; they are encoded many at a time and told apart
    by the ids that end a word. When full, it forgets all but the pieces at hand.

    A piece takes about 200 bytes.
    """

    LATIN = re.compile(r"[a-zß-öø-ÿ]{1,64}")
    TOGETHER = 100

    def __init__(self, path: str, limit: int = 1_000_000):
        super().__init__(limit)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[code for piece, code in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        pieces = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = pieces.flatten().dictionary_encode()
        distinct, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        found = list(map(self.get, distinct))
        new = [piece for piece, ids in zip(distinct, found) if ids is None]
        if new:
            if self.make_room(len(new)):
                self.update((piece, ids) for piece, ids in zip(distinct, found) if ids is not None)
            self._learn(new)
            found = list(map(self.get, distinct))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool, begins, sizes = np.frombuffer(b"".join(found), "<u4"), (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = pool[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())])])

    def _learn(self, new: list[str]) -> None:
        lower = [piece.lower() for piece in new]
        words = [piece.rstrip(string.punctuation) for piece in lower]
        latin = [self.LATIN.fullmatch(word) is not None for word in words]
        marks = [piece[len(word) :] for piece, word in zip(lower, words)]
        self._encode_words([word for word in set(compress(words, latin)) if word not in self])
        self._encode_each([mark for mark in set(compress(marks, latin)) if mark not in self])
        self._encode_each([piece for piece, plain in zip(new, latin) if not plain])
        for piece, word, mark in compress(zip(new, words, marks), latin):
            self[piece] = self[word] + self[mark] if mark else self[word]

    def _encode_each(self, pieces: list[str]) -> None:
        for piece, code in zip(pieces, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)):
            self[piece] = np.array(code.ids, "<u4").tobytes()

    def _encode_words(self, words: list[str]) -> None:
        groups = [words[a : a + self.TOGETHER] for a in range(0, len(words), self.TOGETHER)]
        for group, code in zip(groups, self.plain.encode_batch_fast([" ".join(x) for x in groups], add_special_tokens=False)):
            ids = np.array(code.ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            packed = ids.tobytes()
            for word, a, b in zip(group, [0, *(4 * ends[:-1]).tolist()], (4 * ends).tolist()):
                self[word] = packed[a:b]


@lru_cache(maxsize=2)
def piece_ids(path: str) -> PieceIds:
    made = PieceIds(path)
    gc.freeze()  # else each collection walks through all remembered pieces
    return made


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, add `end_id`, and write the documents to `path` in doc_id order.

    The tokenizer file must be one that drops white space, and be readable on all machines.
    Null texts are empty and have the end id alone. Documents without a doc_id come first;
    those that share one are ordered by text length. An empty table gives an empty one.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, start = piece_ids(tokenizer), 0
        for batch in batches:
            texts = pa.array(batch["text"], pa.large_string(), from_pandas=True)
            for part in _parts(pc.fill_null(pc.binary_length(texts), 0).to_numpy()):
                ids, sizes = known.encode(texts[part])
                rows = _file_rows(batch["doc_id"].iloc[part], np.insert(ids, np.cumsum(sizes), end_id), sizes + 1, start)
                start += int(rows["n_tokens"].sum())
                yield rows

    order = ["doc_id", "size", "text"]
    (
        docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
        .repartitionByRange("doc_id", "size")
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
        .mapInPandas(encode, FILE_ROWS)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def _file_rows(doc_ids: pd.Series, flat: np.ndarray, sizes: np.ndarray, start: int) -> pd.DataFrame:
    doc_ends = np.cumsum(sizes)
    ends = np.unique(np.concatenate([np.arange(a, b, BLOCK)[1:] for a, b in zip(doc_ends - sizes, doc_ends)] + [doc_ends]))
    words, firsts, escapes = pack(flat, ends)
    block = np.searchsorted(ends, doc_ends - sizes, side="right")
    cuts = np.append(firsts[block], len(words))
    wide = np.searchsorted(np.flatnonzero(flat.astype(np.uint64) >> np.uint64(60)), np.append(doc_ends - sizes, len(flat)))
    rows = []
    for k in range(len(sizes)):
        own = words[cuts[k] : cuts[k + 1]].copy()
        if wide[k]:
            own[own >> np.uint64(60) == 0] -= np.uint64(wide[k])
        last = block[k + 1] if k + 1 < len(sizes) else len(ends)
        rows.append((own.astype("<u8").tobytes(), firsts[block[k] : last] - cuts[k], [int(x) for x in escapes[wide[k] : wide[k + 1]]]))
    words, offsets, escaped = zip(*rows)
    starts = start + doc_ends - sizes
    return pd.DataFrame(
        {"doc_id": doc_ids.to_numpy(), "start": starts, "n_tokens": sizes, "words": words, "offsets": offsets, "escapes": escaped}
    )


def _unpack_rows(words: pd.Series, escapes: pd.Series) -> np.ndarray:
    """The ids of several documents in a row."""
    flat, wide = np.frombuffer(b"".join(words), "<u8"), escapes.map(len).to_numpy()
    if wide.any():  # each document counts its escapes from 0
        before = np.repeat(np.cumsum(wide) - wide, words.map(len) // 8).astype(np.uint64)
        flat = np.where(flat >> np.uint64(60) == 0, flat + before, flat)
    return unpack(flat, np.array([int(x) for own in escapes for x in own], np.uint64))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it, over all files; `ids_crc32` is the
    checksum of the decoded ids as little-endian 32-bit integers.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = []
            for part in _parts(batch["words"].map(len).to_numpy()):
                ids = memoryview(_unpack_rows(batch["words"].iloc[part], batch["escapes"].iloc[part]).astype("<u4"))
                ends = np.cumsum(batch["n_tokens"].iloc[part]).tolist()
                sums += [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)]
            yield batch[["doc_id", "start", "n_tokens", "file"]].assign(ids_crc32=sums)

    stored = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_path"))
    files = stored.groupBy("file").agg(
        F.sum("n_tokens").alias("ids"), F.min("start").alias("first_start"), F.min("doc_id").alias("first_id")
    )
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = files.select("file", (F.coalesce(F.sum("ids").over(before), F.lit(0)) - F.col("first_start")).alias("before"))
    return (
        stored.select("doc_id", "start", "n_tokens", "words", "escapes", "file")
        .mapInPandas(decode, "doc_id long, start long, n_tokens long, file string, ids_crc32 long")
        .join(files, "file")
        .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
    )
