"""Words of text batches as integer codes, for vectorised work inside tasks.

Splitting and numbering run in Arrow, so later steps touch each distinct word
of a batch once and each occurrence only as a number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ..session import ship_package

# UTF-8 bytes of text handled at a time inside a task.
SLICE_BYTES = 8_000_000
BATCH_BYTES = "8m"
PUNCTUATION = ".,;:!?\"'()[]{}<>|*_#-"


def prepare(spark: SparkSession) -> None:
    """Make this package known to the executors, and bound the bytes of text
    that Spark hands to a Python worker at once: rows may be very long."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


class Words(NamedTuple):
    """``codes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``, as
    positions in ``distinct``."""

    bounds: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space; a null text has none.  Leading and
    trailing white space gives empty words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = lists.flatten().dictionary_encode()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return Words(bounds - bounds[0], encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bounds, hashes)``: a 64-bit hash for each word, lower-cased and
    without surrounding punctuation; words that are only punctuation are left out."""
    words = split_words(texts)
    plain = pc.utf8_trim(pc.utf8_lower(words.distinct), characters=PUNCTUATION)
    hashes = pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False)
    filled = pc.greater(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)
    keep = filled[words.codes]
    before = np.concatenate([[0], np.cumsum(keep)])
    return before[words.bounds], hashes[words.codes[keep]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring words (one per start)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(width):
        out = (out + hashes[j:j + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return mixed(out)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
