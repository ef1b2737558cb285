"""Stupid-backoff language-model scores, computed as joins.

The model is nothing but a count table over the whole corpus: a word scores the
count of the pair it forms with the word before it divided by that word's count,
or, when the pair isn't known, a fixed share of its own frequency.

The table is partitioned by hash.  Documents are taken in slices of some
megabytes; a slice sends each of its distinct words and pairs once to the
partition that counts it, however many of its documents hold it, and gets the
corpus-wide count back.  Scores are then summed per document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .words import hashed_words, mixed, prepare, slices

BACKOFF = 0.4
# Pairs seen less often are not part of the model.
LEAST_COUNT = 2
# UTF-8 bytes of text in a slice, and for each partition of the count table.
SLICE_BYTES = 4_000_000
PARTITION_BYTES = 6_000_000


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones: the high bytes
    of small numbers are zeros in a row, which compress to nothing."""
    return numbers.view("u1").reshape(-1, numbers.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _code(batches):
    """Each slice as one row: its distinct words, and its texts as their codes."""
    task = TaskContext.get().partitionId() << 33
    for number, part in enumerate(slices(batches, limit=SLICE_BYTES)):
        bounds, hashes = hashed_words(part.column("text"))
        words, codes = np.unique(hashes, return_inverse=True)
        ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("doc_id"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([task + number]), ids, pa.array([len(codes)]), pa.array([pack(np.diff(bounds).astype("<u4"))]),
             pa.array([pack(codes.astype("<u4"))]), pa.array([pack(np.diff(words, prepend=np.uint64(0)))])],
            names=["slice", "ids", "n_words", "lengths", "codes", "words"])


class Grams:
    """Words and neighbouring pairs of a slice.  ``keys`` are the hashes of the
    distinct ones in rising order; ``word`` and ``pair`` are the places therein of
    each word of the text, and of its pair with the word before it."""

    def __init__(self, lengths: bytes, codes: bytes, words: bytes):
        self.lengths = unpack(lengths, "<u4").astype(np.int64)
        codes, words = unpack(codes, "<u4").astype(np.int64), np.cumsum(unpack(words, "<u8"), dtype=np.uint64)
        # The first word of a text has no word before it.
        starts = (np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]
        self.follows = np.ones(len(codes), bool)
        self.follows[starts] = False
        self.before = np.r_[codes[:1], codes[:-1]]
        pairs, pair = np.unique(self.before << 32 | codes, return_inverse=True)
        of_pairs = mixed(mixed(words[pairs >> 32]) + words[pairs & 0xFFFFFFFF])
        self.keys, place = np.unique(np.concatenate([words, of_pairs]), return_inverse=True)
        self.word, self.pair = place[codes], place[len(words) + pair]
        self.before = place[self.before]

    def counts(self) -> np.ndarray:
        size = len(self.keys)
        return np.bincount(self.word, minlength=size) + np.bincount(self.pair[self.follows], minlength=size)


def _ask(partitions: int):
    """Distinct words and pairs of a slice with their counts, a row for each partition."""
    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                grams = Grams(row["lengths"], row["codes"], row["words"])
                part = ((grams.keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)
                found, first = np.unique(part, return_index=True)
                keys, counts = np.split(grams.keys, first[1:]), np.split(grams.counts(), first[1:])
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array([row["slice"]] * len(found)),
                         pa.array([pack(np.diff(k, prepend=np.uint64(0))) for k in keys]),
                         pa.array([pack(n.astype("<u4")) for n in counts])], names=["part", "slice", "keys", "n"])
    return ask


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """Count table of one partition, joined to what each slice asked for."""
    asked = [np.cumsum(unpack(x, "<u8"), dtype=np.uint64) for x in rows["keys"]]
    _, place = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(place, weights=np.concatenate([unpack(x, "<u4") for x in rows["n"]])).astype("<i8")
    answers = np.split(total[place], np.cumsum([len(x) for x in asked])[:-1])
    return pd.DataFrame({"slice": rows["slice"], "part": rows["part"], "counts": [pack(x) for x in answers]})


def _score(total: int, backoff: float, least_count: int):
    def score(batches):
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                grams = Grams(row["lengths"], row["codes"], row["words"])
                answers = sorted(row["answers"] or [], key=lambda x: x["part"])
                counts = np.concatenate([np.zeros(0, "<i8"), *[unpack(x["counts"], "<i8") for x in answers]])
                known = grams.follows & (counts[grams.pair] >= least_count)
                logs = np.log(np.maximum(counts, 1))
                each = np.where(known, logs[grams.pair] - logs[grams.before], logs[grams.word] + np.log(backoff / total))
                n = len(grams.lengths)
                text = np.repeat(np.arange(n), grams.lengths)
                empty = grams.lengths == 0
                means = [np.bincount(text, x, n) / np.maximum(grams.lengths, 1) for x in (each, known)]
                yield pa.RecordBatch.from_arrays([batch.column("ids").slice(i, 1).flatten(), *[pa.array(x, mask=empty) for x in means]],
                                                 names=["doc_id", "mean_log_score", "known_pairs"])
    return score


def score_documents(docs: DataFrame, backoff: float = BACKOFF, least_count: int = LEAST_COUNT,
                    partition_bytes: int = PARTITION_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``mean_log_score`` (natural
    logarithm, over the words of the text) and ``known_pairs``, the share of
    words scored by their pair.  Words are compared without case and surrounding
    punctuation.  A null text or one without words has null scores; repeated rows
    and repeated or null ids are scored and counted like any other.
    """
    prepare(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    coded = materialize(texts.mapInArrow(
        _code, f"slice long, ids array<{kind}>, n_words long, lengths binary, codes binary, words binary"), "coded_slices")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    total = coded.agg(F.sum("n_words")).first()[0] or 1

    asked = coded.select("slice", "lengths", "codes", "words").mapInArrow(
        _ask(1 + size // partition_bytes), "part long, slice long, keys binary, n binary")
    answers = asked.groupBy("part").applyInPandas(_count, "slice long, part long, counts binary")
    answers = answers.groupBy("slice").agg(F.collect_list(F.struct("part", "counts")).alias("answers"))
    return coded.join(answers, "slice", "left").select("ids", "lengths", "codes", "words", "answers").mapInArrow(
        _score(total, backoff, least_count), f"doc_id {kind}, mean_log_score double, known_pairs double")
