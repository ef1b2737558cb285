"""Benchmark passages inside training documents, up to a few changed words.

With at most ``k`` wrong words, one of ``k + 1`` pieces of a test item must stand
in the document unchanged (the pigeonhole principle).  So each document is
searched for exact pieces, all at once by hash, and only around a hit is the edit
distance computed, with Myers' bit-parallel algorithm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import hashed_words, prepare, slices, window_hashes

# Share of an item's words that may be wrong, and test items searched for in one pass.
ERROR_RATE = 0.15
BLOCK_ITEMS = 20_000
# Items of fewer words stand in ordinary prose by chance and are no evidence of a leak.
LEAST_WORDS = 8


def myers_distance(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any run inside ``text``, and where that run ends."""
    m = len(pattern)
    where: dict[int, int] = {}
    for i, x in enumerate(pattern.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best, end = m, 0
    for j, x in enumerate(text.tolist(), 1):
        eq = where.get(x, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        more, less = down | ~(diagonal | up) & full, up & diagonal
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(diagonal | more) & full, more & diagonal
        if score < best:
            best, end = score, j
    return best, end


class Pieces:
    """The pieces of a block of test items, looked up by length and hash."""

    def __init__(self, ids: list, texts: list, error_rate: float, least_words: int):
        bounds, hashes = hashed_words(pa.array(texts, pa.string()))
        self.items = {}
        by_length: dict[int, list] = {}
        for item, a, b in zip(ids, bounds, bounds[1:]):
            words = hashes[a:b]
            if len(words) < max(least_words, 1):
                continue
            budget = int(len(words) * error_rate)
            number = len(self.items)
            self.items[number] = (item, words, budget)
            cuts = np.linspace(0, len(words), budget + 2).astype(int)
            for start, end in zip(cuts, cuts[1:]):
                by_length.setdefault(int(end - start), []).append((window_hashes(words[start:end], end - start)[0], number, int(start)))
        self.tables = {}
        for length, found in by_length.items():
            found.sort()
            keys = np.array([x[0] for x in found], np.uint64)
            likely = np.zeros(1 << 20, bool)
            likely[keys >> np.uint64(44)] = True
            self.tables[length] = likely, keys, found

    def hits(self, words: np.ndarray):
        """``(place, item number)``: where items may start, by exact pieces."""
        for length, (likely, keys, found) in self.tables.items():
            windows = window_hashes(words, length)
            at = np.flatnonzero(likely[windows >> np.uint64(44)])
            first, last = (np.searchsorted(keys, windows[at], side) for side in ("left", "right"))
            for place, a, b in zip(at[last > first], first[last > first], last[last > first]):
                for _, number, start in found[a:b]:
                    yield int(place) - start, number


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, block_items: int = BLOCK_ITEMS,
               least_words: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row for each document and test item that it holds:
    ``doc_id, item_id, distance, n_words, first_word``.

    Words are compared without case and surrounding punctuation.  An item may
    differ in ``error_rate`` of its words, rounded down; items of fewer than
    ``least_words`` words, and texts without words, match nothing.  A row of ``docs`` gives an item once, at its best place.
    Test items are taken ``block_items`` at a time, so what is sent to the
    executors stays bounded however large the benchmark is.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = (f"doc_id {docs.schema[id_col].dataType.simpleString()}, item_id "
              f"{benchmark.schema[item_col].dataType.simpleString()}, distance int, n_words int, first_word int")
    items = benchmark.select(item_col, "text").where(F.col("text").isNotNull()).distinct()
    blocks = -(-items.count() // block_items)
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        sent = spark.sparkContext.broadcast((held[item_col].tolist(), held["text"].tolist()))
        found = rows.mapInArrow(_search(sent, error_rate, least_words), schema)
        result = found if blocks == 1 else result.unionAll(found)
    return result


def _search(sent, error_rate: float, least_words: int):
    def search(batches):
        pieces = Pieces(*sent.value, error_rate, least_words)
        for part in slices(batches):
            bounds, hashes = hashed_words(part.column("text"))
            best: dict[tuple, tuple] = {}
            tried = set()
            for place, number in pieces.hits(hashes):
                item, words, budget = pieces.items[number]
                # A hit that begins before a text or runs over its end belongs to the text of its middle word.
                doc = int(np.searchsorted(bounds, min(max(place + len(words) // 2, 0), len(hashes) - 1), "right")) - 1
                for d in {doc, int(np.searchsorted(bounds, min(max(place, 0), len(hashes) - 1), "right")) - 1,
                          int(np.searchsorted(bounds, min(max(place + len(words) - 1, 0), len(hashes) - 1), "right")) - 1}:
                    if (place, number, d) in tried:
                        continue
                    tried.add((place, number, d))
                    a, b = max(place - budget, bounds[d]), min(place + len(words) + budget, bounds[d + 1])
                    distance, end = myers_distance(words, hashes[a:b])
                    if distance <= budget and distance < best.get((d, number), (budget + 1,))[0]:
                        best[d, number] = distance, len(words), int(max(a + end - len(words), bounds[d]) - bounds[d])
            if best:
                of, numbers = zip(*best)
                rest = list(zip(*best.values()))
                names = ["doc_id", "item_id", "distance", "n_words", "first_word"]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of)), pa.array([pieces.items[n][0] for n in numbers]),
                     *[pa.array(x, pa.int32()) for x in rest]], names=names)
    return search
