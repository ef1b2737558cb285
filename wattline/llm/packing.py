"""Packing documents into training sequences of fixed length, best-two-fit.

Only the lengths decide which pieces share a sequence, and there are at most
``limit`` different lengths.  So the packing is planned on the histogram of
lengths: a *pattern* is a list of lengths that share a sequence, with the number
of sequences filled that way.  Every piece then finds its place from its length
and its rank among the pieces of that length.  The plan stays small whatever
the number of documents, and no task ever holds more than its own share.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .tokens import word_tokenizer
from .words import prepare, slices

# UTF-8 bytes of text encoded at a time: token ids and their places take over twenty times as much memory.
SLICE_BYTES = 1_000_000
PIECES = ("doc_id {id}, piece int, start long, length long, ids_crc32 long, task int, nth long")


class Plan(NamedTuple):
    """Places by length and rank: ranks from ``rank`` on of ``length`` go to the
    sequences from ``sequence`` on, at ``offset``; sorted by length and rank."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int


def _largest_up_to(left: np.ndarray) -> np.ndarray:
    """For each gap, the largest length still unpacked that fits it (0: none)."""
    lengths = np.arange(len(left))
    return np.maximum.accumulate(np.where(left > 0, lengths, 0))


def _pattern(left: np.ndarray, limit: int) -> list[int]:
    """Lengths for the next sequence.  Filled greedily from the largest piece;
    then the smallest piece makes way for two that fill its gap more tightly."""
    left = left.copy()
    chosen: list[int] = []
    gap = limit
    fits = _largest_up_to(left)
    while gap > 0 and fits[gap]:
        size = int(fits[gap])
        take = min(int(left[size]), gap // size)
        chosen += [size] * take
        left[size] -= take
        gap -= take * size
        if not left[size]:
            fits = _largest_up_to(left)
    if gap and chosen:
        room = gap + chosen[-1]
        first = np.arange(1, room)
        first = first[(left[first] > 0) & (first * 2 >= room - first)]
        second = fits[np.minimum(room - first, first)]
        second = np.where((second == first) & (left[first] < 2), fits[first - 1], second)
        pair = np.where(second > 0, first + second, 0)
        if len(pair) and pair.max() > chosen[-1]:
            best = int(pair.argmax())
            chosen[-1:] = [int(first[best]), int(second[best])]
    return chosen


def plan_packing(counts: np.ndarray, limit: int) -> Plan:
    """Plan for ``counts[n]`` pieces of each length ``n`` (1 to ``limit``).

    A pattern is used as often as its lengths last, so each one uses up a length
    or leaves less of it than the pattern needs, and the number of patterns
    depends on ``limit``, not on the number of pieces."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    used = np.zeros_like(left)
    rows, sequence = [], 0
    while left.any():
        lengths = _pattern(left, limit)
        sizes, needs = np.unique(lengths, return_counts=True)
        times = int((left[sizes] // needs).min())
        offset = 0
        for n in lengths:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            left[n] -= times
            offset += n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Plan(*table.T, sequence)


def cut_documents(docs: DataFrame, tokenizer_path: str, limit: int, end_id: int,
                  id_col: str, text_col: str) -> DataFrame:
    """Tokens of each document with ``end_id`` after them, cut every ``limit``
    tokens.  ``task`` and ``nth`` number the pieces of a length within a task."""
    def cut(batches):
        encoder, task = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(limit + 1, np.int64)
        for part in slices(batches, limit=SLICE_BYTES):
            bounds, ids = encoder.ids(part.column("text"))
            n = np.diff(bounds) + 1
            pieces = -(-n // limit)
            doc = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * limit
            length = np.minimum(n[doc] - start, limit)
            whole = np.insert(ids, bounds[1:], end_id).astype("<u4")
            at = (np.cumsum(n) - n)[doc] + start
            crc = np.fromiter((zlib.crc32(whole[a:a + k]) for a, k in zip(at, length)), np.int64, len(doc))
            order = np.argsort(length, kind="stable")
            in_order = length[order]
            fresh = np.r_[True, in_order[1:] != in_order[:-1]]
            nth = np.empty(len(doc), np.int64)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(doc)), 0))
            nth[order] = np.arange(len(doc)) - run + seen[in_order]
            seen += np.bincount(length, minlength=limit + 1)
            yield pa.RecordBatch.from_arrays(
                [part.column(id_col).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                 pa.array(np.full(len(doc), task, np.int32)), pa.array(nth, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, PIECES.format(id=docs.schema[id_col].dataType.simpleString()))


def pack_sequences(docs: DataFrame, tokenizer_path: str, limit: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document and its place in a sequence:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and ``end_id``; only one longer than ``limit``
    is cut.  A null or empty text is ``end_id`` alone.  Repeated rows and null
    ids are packed like any other; an empty table gives no rows.
    """
    prepare(docs.sparkSession)
    pieces = materialize(cut_documents(docs, tokenizer_path, limit, end_id, id_col, text_col), "token_pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    counts = np.zeros(limit + 1, np.int64)
    # One row for each length, at most ``limit``.
    for length, n in pieces.groupBy("length").agg(F.count("*")).collect():
        counts[length] = n
    plan = plan_packing(counts, limit)
    span = int(counts.max()) + 1
    first = plan.length * span + plan.rank

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = np.searchsorted(first, length * span + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(plan.sequence[slot] + rank - plan.rank[slot]), pa.array(plan.offset[slot])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("rank"))
    schema = PIECES.format(id=docs.schema[id_col].dataType.simpleString()).split(", task")[0]
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
