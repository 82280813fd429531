"""The operators with production settings, each as a job over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (class_model, contamination, language, licenses, packing,
                         quality_rules, resampling, simhash, target_sampling, token_counts, url_filter)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _share(of: int):
    """A fixed number from 0 to ``of`` - 1 for each document, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the fixed and the label-calibrated quality rules keep."""
    judged = quality_rules.apply_quality_rules(_table(spark, folder, "documents"),
                                               _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "stratum")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash of 4-word shingles within 4 bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  tokenizer_file("word_bpe_49k.json"), capacity=2048)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts.token_counts(_table(spark, folder, "documents"),
                                       tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_share(4) == 2, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"),
                                                 "lang_pred", "score")


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a resampling towards good, harmless text keeps, with their weights."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten or more words in a row of a benchmark item."""
    found = contamination.contamination(_table(spark, folder, "documents"),
                                        _table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_share(5) == 1, F.lit(False))
    scored = class_model.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, with the share of each notice's words that is there."""
    return licenses.scan_licenses(_table(spark, folder, "documents"), coverage=0.9)


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble the benchmark's."""
    return target_sampling.resample_to_target(_table(spark, folder, "documents"),
                                              _table(spark, folder, "benchmark"), percent=10)


#: Hosts and paths of known standing; the longest that fits decides.
URL_RULES = """
    allow org/
    block example.org/es/
    block example.org/en/1
    allow com/fr/
    block com/de/"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, judged by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), url_filter.parse_rules(URL_RULES))
