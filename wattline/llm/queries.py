"""Jobs over the ``documents``, ``benchmark`` and ``pages`` tables of a folder.

Each one takes ``(spark, folder)`` and reads every row and whole text.  The
tokenizer jobs find their vocabulary in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from . import (decontamination, exact_dedup, language_id, line_dedup, lm_scoring, manifest, near_dedup, packing, pii, secrets,
               term_divergence, token_counts, web_archive)

VOCABULARY = "word_bpe_49k.json"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out() -> F.Column:
    """A quarter of all ids, never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items found inside documents."""
    return decontamination.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def secrets_by_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document; a document counts as a repository, its source as the owner."""
    return secrets.find_secrets(_read(spark, folder, "documents"), repository="doc_id", owner="source")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned without the held-out quarter."""
    docs = _read(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(~held_out()))
    found = language_id.predict_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of each document under the word-pair counts of the whole corpus."""
    return lm_scoring.score_documents(_read(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document."""
    return pii.find_personal_data(_read(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document."""
    return near_dedup.near_duplicates(_read(spark, folder, "documents"))


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, with a store of counts made for this run."""
    return token_counts.count_tokens(_read(spark, folder, "documents"), run_folder(spark, "token_counts"), tokenizer_path())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages that stand elsewhere."""
    return line_dedup.remove_repeated_lines(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in training sequences of 2048 tokens."""
    return packing.pack_sequences(_read(spark, folder, "documents"), tokenizer_path())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of each document."""
    return exact_dedup.mark_duplicates(_read(spark, folder, "documents"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of each document against the manifest of all; a fifth of them are
    checked as received by a reader that lower-cases A to Z."""
    damaged = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    text = F.when(damaged, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    return manifest.prove_rows(_read(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], {"text": text})


def web_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all pages, from archives written for this run."""
    pages, archives = _read(spark, folder, "pages"), run_folder(spark, "web_archive")
    web_archive.write_archives(pages, archives)
    return web_archive.capture_histories(spark, archives, pages.schema["page_id"].dataType.simpleString())


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the terms of each source differ from its language and from other sources."""
    return term_divergence.source_divergence(_read(spark, folder, "documents"))
