"""Near-duplicate documents with ProbMinHash signatures.

A document is a weighted set of word shingles, weighted by how often each one
occurs.  Every shingle gets a stream of random arrival times, faster for a
higher weight, and each register keeps the shingle that arrives first; two
documents agree in a register with the probability Jaccard similarity.
Documents that agree in a whole band of registers become candidates and are
compared on their full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, temporary_tables
from .components import connected_components
from .words import hashed_words, mixed, prepare, ranges, slices, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
# 16 bands of 4 registers miss a pair of similarity 0.8 once in 4,600 times.
BANDS, BAND_SIZE = 16, 4
# Documents of a bucket that one task compares with each other.
BLOCK = 1_500


def signature(shingles: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The first shingle to arrive at each register, for distinct 64-bit
    shingles.  Arrivals are drawn a few at a time; a shingle stops as soon as its
    next one would come after every register is taken."""
    first = np.full(registers, np.inf)
    winner = np.zeros(registers, np.uint64)
    time = np.zeros(len(shingles))
    drawn = 0
    while len(shingles):
        k = 1 + 3 * registers // len(shingles)
        step = np.arange(drawn + 1, drawn + k + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mixed(shingles[:, None] + step)
        gaps = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        arrival = time[:, None] + np.cumsum(gaps, axis=1) / weights[:, None]
        register = (mixed(random) % np.uint64(registers)).astype(np.int64)
        early = arrival < first[register]
        at, when = register[early], arrival[early]
        order = np.lexsort((when, at))
        at, when = at[order], when[order]
        own = np.repeat(shingles, k).reshape(-1, k)[early][order]
        new = np.r_[True, at[1:] != at[:-1]][:len(at)]
        first[at[new]], winner[at[new]] = when[new], own[new]
        going = arrival[:, -1] < first.max()
        shingles, weights, time = shingles[going], weights[going], arrival[going, -1]
        drawn += k
    return winner


def _describe(bands: int, band_size: int, width: int, names: list[str]):
    """Signature bands, the set of shingles and its hash for each text."""
    band = np.arange(1, bands + 1, dtype=np.uint64)

    def describe(batches):
        task, row = TaskContext.get().partitionId() << 33, 0
        for part in slices(batches):
            bounds, hashes = hashed_words(part.column("text"))
            keys, sets, whole = [], [], []
            for a, b in zip(bounds, bounds[1:]):
                if a == b:
                    keys.append(None), sets.append(b""), whole.append(None)
                    continue
                found, times = np.unique(window_hashes(hashes[a:b], min(width, b - a)), return_counts=True)
                registers = signature(found, times.astype(float), bands * band_size).reshape(bands, band_size)
                keys.append(window_hashes(np.column_stack([registers, band]).ravel(), band_size + 1)[::band_size + 1].view(np.int64))
                sets.append(np.unique((found >> np.uint64(32)).astype("<u4")).tobytes())
                whole.append(int(np.bitwise_xor.reduce(mixed(found)).view(np.int64)))
            rows = pa.array(np.arange(task + row, task + row + part.num_rows))
            row += part.num_rows
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), rows, pa.array(whole, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
                names=names)
    return describe


def similar_links(sets: list[np.ndarray], least: float) -> Iterator[tuple[int, int]]:
    """Links that connect all sets connected by a Jaccard similarity of ``least``
    or more.  Each set is compared with those not reached yet, so a group of
    copies is linked in a few passes rather than pair by pair."""
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    known, codes = np.unique(np.concatenate(sets), return_inverse=True)
    rest = np.arange(len(sets))
    while len(rest):
        seed, rest = rest[0], rest[1:]
        ahead = [seed]
        while ahead and len(rest):
            x = ahead.pop()
            own = np.zeros(len(known), np.int64)
            own[codes[starts[x]:starts[x] + sizes[x]]] = 1
            n = sizes[rest]
            shared = np.add.reduceat(own[codes[ranges(starts[rest], n)]], np.cumsum(n) - n)
            near = shared >= least * (sizes[x] + n - shared) - 1e-9
            for y in rest[near]:
                yield int(seed), int(y)
            ahead += rest[near].tolist()
            rest = rest[~near]


def _compare(least: float):
    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        rows = bucket["row"].to_numpy()
        links = list(similar_links([np.frombuffer(x, "<u4") for x in bucket["shingles"]], least))
        return pd.DataFrame({"a": [rows[a] for a, _ in links], "b": [rows[b] for _, b in links]}, dtype="int64")
    return compare


def near_links(distinct: DataFrame, sets: DataFrame, least: float, block: int) -> DataFrame:
    """Verified links between texts (``row, bands``) that share a band.

    Buckets with the same members are compared once.  A bucket of more than
    ``block`` texts is cut into blocks, and each pair of blocks is compared in a
    task of its own, so no link is lost and no task holds a whole hot bucket.
    """
    banded = materialize(distinct.select("row", F.explode("bands").alias("key")), "bands")
    members = F.sum(F.xxhash64("row").cast("decimal(38,0)"))
    buckets = banded.groupBy("key").agg(F.count("*").alias("n"), F.min("row").alias("low"), F.max("row").alias("high"), members.alias("sum"))
    buckets = buckets.where("n > 1").groupBy("n", "low", "high", "sum").agg(F.min("key").alias("key")).select(
        "key", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    cells = banded.join(buckets, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("row", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return cells.join(sets, "row").groupBy("key", "i", "j").applyInPandas(_compare(least), "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE, bands: int = BANDS,
                    band_size: int = BAND_SIZE, block: int = BLOCK, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, class_size, kept``.

    Texts whose sets of ``shingle``-word runs have a Jaccard similarity of
    ``similarity`` or more belong to a class, as do those linked through others.
    ``class_id`` is the smallest id of the class, whose row is ``kept``.  Words
    are compared without case and surrounding punctuation; a text shorter than a
    shingle is one shingle.  A null text or one without words is a class of its own.
    """
    prepare(docs.sparkSession)
    names = ["id", "row", "whole", "bands", "shingles"]
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, row long, whole long, bands array<long>, shingles binary"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with temporary_tables(docs.sparkSession):
        rows = materialize(texts.mapInArrow(_describe(bands, band_size, shingle, names), schema), "signatures")
        same = materialize(rows.where("whole is not null").groupBy("whole").agg(F.min("row").alias("row")), "distinct_texts")
        distinct = rows.select("row", "bands").join(same.select("row"), "row")
        classes = connected_components(near_links(distinct, rows.select("row", "shingles"), similarity, block))
        of_text = same.join(classes, same["row"] == classes["node"], "left").select(
            "whole", F.coalesce("component", "row").alias("class"))
        placed = rows.select("id", "row", "whole").join(of_text, "whole", "left").select(
            "id", "row", F.coalesce("class", "row").alias("class"))
        placed = materialize(placed, "near_classes", keep=True)
    first = placed.groupBy("class").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"), F.count("*").alias("class_size"))
    return placed.join(first, "class").select(F.col("id").alias("doc_id"), F.col("first.id").alias("class_id"), "class_size",
                                              (F.col("row") == F.col("first.row")).alias("kept"))
