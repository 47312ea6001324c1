"""Drop lines that many documents share, such as notices, menus and licences."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 40
MIN_DOCS = 5
BLANKS = " \t\n\v\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What two lines must share to count as equal: all but outer blanks and the case of A to Z."""
    return F.translate(F.trim(line, F.lit(BLANKS)), CAPITALS, SMALL)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped, text (without the dropped lines).

    A line whose key has `min_chars` characters or more and is found in `min_docs` documents
    or more stays only in the largest doc_id that holds it, each time it stands there. The
    other lines keep their order. Null and empty texts are one empty line. Rows without a
    doc_id count as one document together, and rows that share a doc_id as one. An empty
    table gives an empty result; other columns are ignored.

    Keys are compared as 128 hashed bits. Only hashes and positions are shuffled by key, a
    document's lines count once each before that, and the texts meet their positions last.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    lines = (
        source.select("doc_id", "text_key", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc_id", "text_key", "position", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_key", "position", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    )
    shared = (
        lines.select("a", "b", "doc_id")
        .distinct()
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .drop("n")
    )
    dropped = (
        lines.join(shared, ["a", "b"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"))
        .agg(F.collect_set("position").alias("positions"))
    )

    @F.pandas_udf("string")
    def without(texts: pd.Series, positions: pd.Series) -> pd.Series:
        def cut(text: str, at) -> str:
            if at is None:
                return text
            at = set(at)
            return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in at)

        return pd.Series([cut(text, at) for text, at in zip(texts, positions)], dtype=object)

    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))
    return source.join(dropped, same, "left").select(
        "doc_id",
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.when(F.col("positions").isNull(), 0).otherwise(F.size("positions")).cast("long").alias("n_dropped"),
        without("text", "positions").alias("text"),
    )
