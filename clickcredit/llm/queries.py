"""The training-data operators over a folder of tables, with production parameters.

Each function takes a session and the folder that holds `documents`, `embeddings`, `labels`
and `benchmark` as `<name>.parquet`, and returns one row per document, vector or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.decontaminate import benchmark_matches
from clickcredit.llm.embedding_links import embedding_links
from clickcredit.llm.fill_middle import fill_in_middle, restored
from clickcredit.llm.hilbert_shards import hilbert_shards
from clickcredit.llm.jaccard_join import near_duplicates
from clickcredit.llm.line_dedup import drop_shared_lines
from clickcredit.llm.mixing import mixing_rates
from clickcredit.llm.quality import score_quality
from clickcredit.llm.secrets import BASE, KINDS, find_secrets, joined_spans
from clickcredit.llm.text_classifier import labelled_texts
from clickcredit.llm.token_files import read_token_files, write_token_files
from clickcredit.llm.word_languages import label_words, train
from clickcredit.session import scratch_dir

SHARDS = 8
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: Wanted shares of all tokens.
DOMAINS = {"clean": 0.99, "junk": 0.005, "toxic": 0.005}
#: Toxic text must not pass as clean, so a document counts as toxic well before that is likeliest.
THRESHOLDS = {"toxic": 0.15}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in shards of equal row counts along a curve through source, language and length."""
    rows = table(spark, folder, "documents").select(
        "doc_id",
        "source",
        "lang",
        "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    sharded = hilbert_shards(rows, ["source", "lang", "n_chars"], ["doc_id", "text_crc32"], SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the score of the alignment."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_key")


def domain_examples(spark: SparkSession, folder: str) -> DataFrame:
    """A bounded sample of labelled texts with their domain: toxic, junk (of low quality) or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").otherwise("clean")
    labels = table(spark, folder, "labels").dropna().select("doc_id", domain.alias("domain"))
    return labelled_texts(table(spark, folder, "documents"), labels)


def mix_domains(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix with the wanted shares of clean, junk and toxic text."""
    return mixing_rates(table(spark, folder, "documents"), domain_examples(spark, folder), DOMAINS, thresholds=THRESHOLDS).drop("text_key")


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings and the groups that they form."""
    return embedding_links(table(spark, folder, "embeddings"))


def encode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token-id files, and what reading the files back gives for each of them."""
    return tokens_of(table(spark, folder, "documents"))


def tokens_of(docs: DataFrame) -> DataFrame:
    path = scratch_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return read_token_files(docs.sparkSession, path)


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learnt from those labelled outside the held-out fold."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of each document, and a digest of what is left without shared lines."""
    kept = drop_shared_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by kind, and where they stand."""
    spans = F.col("spans")
    number = {kind: k for k, (kind, *_) in enumerate(KINDS)}

    def count(kind: str) -> F.Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == number[kind])).cast("long").alias(f"n_{kind}")

    base = joined_spans(F.filter(spans, lambda s: ~s["weak"]))
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", *map(count, BASE), F.sha2(base, 256).alias("base_sha256"), joined_spans(spans).alias("spans")
    )


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: the class of each and its number of links."""
    return near_duplicates(table(spark, folder, "documents")).drop("text_key")


def label_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learnt from three of four documents with a known one."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = label_words(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as fill-in-the-middle texts: digests of these, and of the texts restored from them."""
    made = fill_in_middle(table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
