"""Exact duplicates, with the most frequent texts settled before the shuffle.

A text copied into a third of all rows would send a third of all rows to one
task.  Misra-Gries counters find such texts in one pass with bounded memory;
their groups are counted exactly, and the few winners are broadcast, so their
rows never move.  All other texts meet in an ordinary shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .words import prepare

# Counters of each task, and the most texts whose winners are broadcast.
COUNTERS = 2_000


def _ascii_lower_digests(id_col: str):
    def digests(batches):
        task, row = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            digest = [hashlib.sha256(x.lower()).digest() for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(digest, pa.binary()),
                 pa.array(np.arange(task + row, task + row + len(texts)))], names=["id", "digest", "row"])
            row += len(texts)
    return digests


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them every one that holds more than
    about ``2 / counters`` of all rows (Misra-Gries, merged over tasks)."""
    def count(batches):
        held: dict[bytes, int] = {}
        for batch in batches:
            for x in batch.column("digest").value_counts():
                key = x["values"].as_py()
                held[key] = held.get(key, 0) + x["counts"].as_py()
            if len(held) > counters:
                # Take the next-largest count off all counters; those at zero go.
                off = sorted(held.values(), reverse=True)[counters]
                held = {k: n - off for k, n in held.items() if n > off}
        repeated = {k: n for k, n in held.items() if n > 1}
        if repeated:
            yield pa.RecordBatch.from_arrays([pa.array(list(repeated), pa.binary()), pa.array(list(repeated.values()), pa.int64())],
                                             names=["digest", "n"])

    found = rows.select("digest").mapInArrow(count, "digest binary, n long")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def mark_duplicates(docs: DataFrame, counters: int = COUNTERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty.  Of equal texts the row with the largest id stays (a null id is the
    smallest); of repeated rows with that id, one stays.
    """
    prepare(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = materialize(texts.mapInArrow(_ascii_lower_digests(id_col), f"id {kind}, digest binary, row long"), "text_digests")
    frequent = materialize(frequent_digests(rows, counters), "frequent_digests")
    place = F.struct("id", "row")

    hot = rows.join(F.broadcast(frequent), "digest", "left_semi")
    winners = hot.groupBy("digest").agg(F.max(place).alias("best"), F.count("*").alias("group_size"))
    settled = hot.join(F.broadcast(winners), "digest")

    group = Window.partitionBy("digest")
    rest = rows.join(F.broadcast(frequent), "digest", "left_anti").select(
        "digest", "id", "row", F.max(place).over(group).alias("best"), F.count("*").over(group).alias("group_size"))
    return settled.select(*rest.columns).unionAll(rest).select(
        F.col("id").alias("doc_id"), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
