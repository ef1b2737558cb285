"""How far the vocabulary of each source departs from its language and from the other sources.

Terms are counted per language and source.  Thousands of terms share the same
pair of counts, and all of them differ by the same amount, so differences are
worked out once per cell of equal counts: cells are ranked by how many terms the
better ones hold, and only those that reach the top are expanded into terms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import materialize
from .words import prepare, slices, split_words

# Documents of a language that a kept term stands in, at least.
LEAST_DOCUMENTS = 30
# Occurrences added to every count, and the whole that shares are parts of.
ADDED = 5
WHOLE = 1_000_000_000
TOP_TERMS = 50
COUNTS = ["lang", "source", "term", "n", "documents"]

# A byte that ends a term becomes a blank, and A to Z lower case; all bytes of
# letters outside ASCII stay.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def _terms(texts: pa.Array) -> pa.Array:
    """``texts`` with terms in lower case between blanks."""
    _, offsets, data = texts.buffers()
    plain = PLAIN[np.frombuffer(data, np.uint8)] if data else np.empty(0, np.uint8)
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(plain)], offset=texts.offset)


def _count(batches):
    """Occurrences and documents of each term by group, slice by slice.  The
    empty term, with no occurrence, stands for the group itself."""
    for part in slices(batches):
        words = split_words(_terms(part.column("text")))
        groups = list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist()))
        known = {g: i for i, g in enumerate(dict.fromkeys(groups))}
        langs, sources = (pa.array(x, pa.string()) for x in zip(*known))
        none = pa.array(np.zeros(len(known), np.int64))
        yield pa.RecordBatch.from_arrays([langs, sources, pa.array([""] * len(known)), none, none], COUNTS)

        # Sort the words once, by text; the rest works on distinct words of a text.
        n = max(len(words.distinct), 1)
        text = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
        found, times = np.unique(text * n + words.codes, return_counts=True)
        group = np.array([known[g] for g in groups])
        places, cell = np.unique(group[found // n] * n + found % n, return_inverse=True)
        at, term = pa.array(places // n), words.distinct.take(pa.array(places % n)).cast(pa.string())
        count, documents = np.bincount(cell, times, len(places)).astype(np.int64), np.bincount(cell, minlength=len(places))
        rows = pa.RecordBatch.from_arrays([langs.take(at), sources.take(at), term, pa.array(count), pa.array(documents)], COUNTS)
        yield rows.filter(pc.greater(pc.binary_length(term), 0))


def _share(count: str, total: str) -> Column:
    """The share of a term in ``total`` occurrences, smoothed over ``terms`` kept
    terms, as a whole number from 1; exact for counts of any size."""
    return F.expr(f"1 + ((cast({count} + {ADDED} as decimal(19, 0)) * {WHOLE}BD) div cast({total} + {ADDED} * terms as decimal(20, 0)))")


def _ranked(rows: DataFrame, part: str, top: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def top_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that each source uses more than its language, by the difference of shares."""
    keys = ["lang", "source", "n", "lang_n"]
    cells = kept.groupBy(*keys).agg(F.count("*").alias("size")).join(groups, ["lang", "source"])
    cells = cells.withColumn("value", _share("n", "total") - _share("lang_n", "lang_total")).where("value > 0")
    cells = materialize(cells.select(*keys, "size", "value"), "count_cells")
    # Cells of equal value are one rank.  Each holds a term at least, so the best ``top`` values are enough.
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size"))
    values = values.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    better = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("better", better).where(F.col("better") < top).select("lang", "source", "value")
    chosen = broadcast_if_small(cells.join(values, ["lang", "source", "value"]).select(*keys, "value"), derived=True)
    return _ranked(kept.join(chosen, keys).withColumnRenamed("term", "item"), "term", top)


def source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of shares between each source and each other one of its language.

    Only terms that both use are met pair by pair.  All others follow from each
    source's own counts: a sum as if no term were shared, put right by the shared ones.
    """
    one = groups.select("lang", F.col("source").alias("a"), F.col("total").alias("total_a"), "terms")
    two = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    pairs = materialize(one.join(two, "lang").where("a <> b"), "source_pairs")
    apart = lambda a, b: F.abs(_share(a, "total_a") - _share(b, "total_b"))
    neither = apart("0", "0")

    left = kept.select("lang", "term", F.col("source").alias("a"), F.col("n").alias("n_a"))
    right = kept.select("lang", "term", F.col("source").alias("b"), F.col("n").alias("n_b"))
    shared = left.join(right, ["lang", "term"]).where("a < b").groupBy("lang", "a", "b", "n_a", "n_b").agg(F.count("*").alias("size"))
    shared = shared.join(pairs, ["lang", "a", "b"]).select(
        "lang", "a", "b", (F.col("size") * (apart("n_a", "n_b") - apart("n_a", "0") - apart("0", "n_b") + neither)).alias("value"))
    shared = shared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    shared = shared.unionAll(shared.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))

    own = left.groupBy("lang", "a", "n_a").agg(F.count("*").alias("size")).join(pairs, ["lang", "a"]).select(
        "lang", "a", "b", (F.col("size") * (apart("n_a", "0") - neither)).alias("value"))
    own = own.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    own = own.unionAll(own.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))

    # Without kept terms there is no share, and the sum is 0.
    base = pairs.select("lang", "a", "b", F.when(F.col("terms") > 0, F.col("terms") * neither).otherwise(0).alias("value"))
    sums = base.unionAll(own).unionAll(shared).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    return _ranked(sums.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value"), "pair")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source within each language.

    A term is a run of letters, all characters outside ASCII included, in lower
    case for A to Z.  A language keeps the terms of ``least_documents`` of its
    documents.  ``part`` is ``pair`` for the distance to every other source of
    the language, and ``term`` for the ``top`` terms that the source uses more than
    the language does.  Null texts, languages and sources count as empty ones; a
    repeated row counts again.  Ties are ranked by the bytes of ``item``.  An
    empty table gives no rows, a source alone in its language no pairs.
    """
    prepare(docs.sparkSession)
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                           for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = filled.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    counts = materialize(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term_counts")
    vocabulary = counts.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
    kept = materialize(counts.drop("documents").join(vocabulary.drop("documents"), ["lang", "term"]), "kept_terms")

    # The groups and their totals: one row for each source of a language.
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = materialize(groups.fillna(0, ["total", "lang_total", "terms"]), "term_groups")
    return source_pairs(kept, groups).unionAll(top_terms(kept, groups, top))
