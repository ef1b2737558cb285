"""Spans of regular-expression matches, found with SQL functions only.

Spark returns the matches of a pattern but not where they are.  The pieces
between the matches, from ``split`` with the same pattern, give the positions:
each match starts after all earlier pieces and matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spans sort by their fields in this order.
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"
NO_SPANS = f"cast(array() as array<{SPAN}>)"


def find_spans(text: str, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in column ``text`` (not
    null) as an array of spans; positions count code points, ends are exclusive.
    ``rank`` orders kinds that start at the same place."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    pieces = F.zip_with(F.slice(F.split(F.col(text), pattern, -1), 1, F.size(matches)), matches,
                        lambda gap, value: F.struct(F.length(gap).alias("gap"), F.length(value).alias("size")))

    def add(done, x):
        begin = done["at"] + x["gap"]
        return F.struct((begin + x["size"]).alias("at"), F.concat(done["starts"], begin, F.lit(",")).alias("starts"))

    # The starts are gathered in a string: growing an array copies every element at each step.
    starts = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")), add,
                         lambda done: F.slice(F.split(done["starts"], ","), 1, F.size(matches)))
    spans = F.zip_with(starts, matches, lambda start, value: F.struct(
        start.cast("int").alias("start"), F.lit(rank).alias("rank"), (start.cast("int") + F.length(value)).alias("end"),
        F.lit(kind).alias("kind"), value.alias("value")))
    return F.when(F.col(text).rlike(pattern), spans).otherwise(F.expr(NO_SPANS))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then rank, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps(spans: Column, start: Column, end: Column) -> Column:
    """Whether any span shares a character with ``start`` to ``end``."""
    return F.exists(spans, lambda s: (s["start"] < end) & (s["end"] > start))
