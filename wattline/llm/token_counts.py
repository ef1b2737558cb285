"""Token counts through a store of counts keyed by content.

Counting tokens is the slow part, and corpora hold the same text many times,
within one run and from one run to the next.  Counts are therefore stored under
the digest of the normalised text and the version of the tokenizer; a run
encodes only texts without a stored count and appends those counts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import tokenizer_version, word_tokenizer
from .words import prepare, slices

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"


def normalised_text(text) -> F.Column:
    """Text with each run of white space as one blank and null as empty.  The
    tokenizer drops white space, so this leaves its tokens as they are."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\r]{2,}|[\t\n\r]", " ")


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Digest and count of every text stored for this tokenizer version."""
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
            .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))


def _first_of_task(batches):
    """Leave out texts whose digest this task has already passed on, so a text
    copied over and over is sent once by each task."""
    seen: set = set()
    for batch in batches:
        new = []
        for i, digest in enumerate(batch.column("digest").to_pylist()):
            if digest not in seen:
                seen.add(digest)
                new.append(i)
        if new:
            yield batch.take(pa.array(new))


def count_misses(missing: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """Counts for the texts of ``missing`` (digest, text), each distinct digest once."""
    def encode(batches):
        encoder = word_tokenizer(tokenizer_path)
        for part in slices(_first_of_task(batches)):
            n = encoder.counts(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("digest"), pa.array([version] * part.num_rows), pa.array(n, pa.int64())],
                names=["digest", "tokenizer", "n_tokens"])

    once = missing.mapInArrow(_first_of_task, "digest string, text string")
    return once.repartition("digest").mapInArrow(encode, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, cache: str, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    ``cache`` is a folder of Parquet files on shared storage; it is made when
    missing.  A null text counts as empty: no bytes, no tokens.  Repeated rows
    and repeated or null ids give one result row each.
    """
    spark = docs.sparkSession
    prepare(spark)
    version = tokenizer_version(tokenizer_path)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    text = normalised_text(F.col(text_col))
    keyed = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text"))
    missing = keyed.join(stored_counts(spark, cache, version), "digest", "left_anti")
    count_misses(missing, tokenizer_path, version).write.mode("append").parquet(cache)
    rows = docs.select(F.col(id_col), F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_bytes"),
                       F.sha2(text, 256).alias("digest"))
    return rows.join(stored_counts(spark, cache, version), "digest").select(
        id_col, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
