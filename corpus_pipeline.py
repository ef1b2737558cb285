"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written and read again before the next one.  All but the last return the columns
of ``docs``, whatever the names of further ones.  An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import decontamination, language_id, line_dedup, near_dedup, packing
from wattline.llm.queries import tokenizer_path
from wattline.operators.joins import broadcast_if_small
from wattline.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those that fit none of the labelled languages.

    A null text has no letters.  Without any label there is nothing to compare
    with, and only texts without letters go.
    """
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict_languages(docs.select("text", F.struct("*").alias("doc")), model)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") >= model.least_score)).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated passages; documents with nothing else, such as copies, go.

    A null text stays, and so does an empty one.  Rows equal in id and text lose
    the same lines.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = line_dedup.remove_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    cut = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    size = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": size}
    return cut.select(*[columns.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def _placed(docs: DataFrame) -> DataFrame:
    """Whole rows with id and text hash as one key, since ids may repeat or be null."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("place"), "text", F.struct("*").alias("doc"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest id of each near-duplicate class (null
    before all others), and of repeated rows one.

    A null text, and one without words, has no copies.  Few rows go or repeat, so
    their keys travel to the texts, not the texts to the keys.
    """
    placed = _placed(docs)
    rows = near_dedup.near_duplicates(placed, id_col="place").groupBy(F.col("doc_id").alias("place")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n"))
    other = materialize(rows.where("n > 1 or not kept").select("place", "kept"), "near_copies")
    left = placed.join(broadcast_if_small(other), "place", "left_anti")
    repeated = other.where("kept")
    if not repeated.isEmpty():
        left = left.unionAll(placed.join(broadcast_if_small(repeated.select("place")), "place", "left_semi").dropDuplicates(["place"]))
    return left.select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Null and empty texts hold none, items of a few words are no evidence, and an
    empty benchmark drops nothing.
    """
    placed = _placed(docs)
    leaks = decontamination.find_leaks(placed, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="place")
    leaks = broadcast_if_small(leaks.select(F.col("doc_id").alias("place")).distinct(), derived=True)
    return placed.join(leaks, "place", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens; a null text is empty,
    and repeated rows are packed each."""
    return packing.pack_sequences(docs, tokenizer_path())


STAGES = [
    ("languages", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
