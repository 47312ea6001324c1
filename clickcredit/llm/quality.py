"""Quality of documents, learnt from labelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.text_classifier import MAX_ROWS, labelled_texts, score, train

THRESHOLD = 0.3
FOLDS = 5


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is in the fold that is kept from training; a null doc_id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def quality_weights(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS):
    """Weights learnt from the labelled documents outside the held-out fold.

    A doc_id that is labelled twice counts with each of its labels; null ids and labels are
    left out.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality").dropna()
    return train(labelled_texts(docs, known, max_rows), ["quality"], max_rows)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from the threshold on) of every document.

    Only the text decides the score. Null and empty texts are scored alike. An empty table
    gives an empty result; without labels every score is 0.5.
    """
    weights = quality_weights(docs, labels)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), weights).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all columns, whose score reaches the threshold."""
    return docs.where(score(F.col("text"), quality_weights(docs, labels)) >= threshold)
