"""A training corpus from raw documents: good, distinct, clean of benchmarks, mixed and encoded.

Each stage takes a session, the documents that its predecessor kept and the folder with the
other tables, and returns the documents that stay, with their columns. The last one returns
the content of the token files instead. `run` writes each stage's result as Parquet and
reads it again, so a lost machine costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.llm.decontaminate import drop_contaminated
from clickcredit.llm.jaccard_join import drop_near_duplicates
from clickcredit.llm.mixing import mix
from clickcredit.llm.quality import keep_good
from clickcredit.llm.queries import DOMAINS, THRESHOLDS, domain_examples, table, tokens_of
from clickcredit.session import scratch_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the wanted domain shares ask for."""
    return mix(docs, domain_examples(spark, sf_dir), DOMAINS, thresholds=THRESHOLDS)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token-id files of the documents: a row per document of what they hold."""
    return tokens_of(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in the folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
