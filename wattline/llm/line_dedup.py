"""Removal of repeated passages, in SQL functions only.

Fixed blocks of lines would stop matching as soon as one line is inserted above
them.  Here the text itself chooses what is looked up, so the same passage gives
the same pieces wherever it stands:

- chunks: a line ends a chunk when a rolling hash over it and the lines before it
  meets a condition; a chunk of a single line is taken with the chunk beside it;
- runs: from each line, and up to each line, the fewest lines that hold 50 words.
  Together they cover every repeated passage of 50 words or more to its last line.

A piece found anywhere else before is removed once its bytes have been compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Lines that the rolling hash covers, and one in how many lines ends a chunk.
WINDOW = 2
MEAN_LINES = 4
LEAST_LINES = 2
# Words from which a repeated passage goes whatever its lines.
LEAST_WORDS = 50


def _with(value, body):
    """``body(value)``, with the value computed once and not for each element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _piece(first, last):
    """First line and number of lines as one number: arrays of numbers are compared by hash."""
    return F.shiftleft(first.cast("long"), 32) + last - first + 1


def _first(piece):
    return F.shiftright(piece, 32).cast("int")


def _size(piece):
    return piece.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")


def _chunks(hashes, window: int, mean_lines: int, least_lines: int):
    """Chunks of ``least_lines`` or more, and each smaller one with either neighbour."""
    last = F.size(hashes) - 1
    ends = F.filter(F.transform(hashes, lambda h, i: F.when(
        (i == last) | (F.pmod(F.xxhash64(*[F.get(hashes, i - back) for back in range(window)]), F.lit(mean_lines)) == 0), i)),
        lambda i: i.isNotNull())

    def pieces(ends):
        start = lambda k: F.coalesce(F.get(ends, k - 1) + 1, F.lit(0))
        small = lambda k: F.get(ends, k) - start(k) + 1 < least_lines
        return F.concat(F.transform(ends, lambda end, k: F.when(~small(k), _piece(start(k), end))),
                        F.transform(ends, lambda end, k: F.when((k > 0) & (small(k) | small(k - 1)), _piece(start(k - 1), end))))
    return _with(ends, pieces)


def _runs(lines, words: int):
    """The fewest lines with ``words`` words from each line on, and up to each line."""
    line_of_word = F.flatten(F.transform(lines, lambda line, i: F.array_repeat(
        i, F.least(F.regexp_count(line, F.lit(r"\S++")), F.lit(words)))))
    return _with(line_of_word, lambda at: F.concat(
        F.transform(at, lambda line, w: F.when(~line.eqNullSafe(F.get(at, w - 1)), _piece(line, F.get(at, w + words - 1)))),
        F.transform(at, lambda line, w: F.when(~line.eqNullSafe(F.get(at, w + 1)), _piece(F.get(at, w - words + 1), line)))))


def _hashed_pieces(lines: str, window: int, mean_lines: int, least_lines: int, least_words: int):
    """The distinct pieces of a text, each with the hash of its lines."""
    return _with(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: F.transform(
        F.array_compact(F.array_distinct(F.concat(_chunks(hashes, window, mean_lines, least_lines), _runs(F.col(lines), least_words)))),
        lambda p: F.struct(p.alias("piece"), F.xxhash64(F.slice(hashes, _first(p) + 1, _size(p))).alias("hash"))))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW, mean_lines: int = MEAN_LINES, least_lines: int = LEAST_LINES,
                          least_words: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of the text, and ``n_removed``, the lines taken.

    Every passage of whole lines with ``least_words`` words or more goes, also a
    single line; of shorter ones go the chunks of ``least_lines`` lines or more.
    Of the places of a piece, the one in the smallest id stays, and there the
    first; where pieces overlap, every line still stays in one place at least.
    Rows equal in id and text count as one text and keep the same lines.  A null
    text stays null.  A text with nothing but repeated passages becomes
    empty.  Should different pieces share a hash, all of them stay.
    """
    names = docs.columns
    place = ["id", "version"]
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                       F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1).alias("lines"))
    pieces = rows.select(*place, F.explode(_hashed_pieces("lines", window, mean_lines, least_lines, least_words)).alias("p"))

    # Hashes alone find the texts that may share a piece; only those are taken further.
    pieces = materialize(pieces.select(*place, "p.piece", "p.hash"), "line_pieces")
    repeated = pieces.groupBy("hash").agg(F.count("*").alias("places")).where("places > 1").select("hash")
    pieces = materialize(pieces.join(repeated, "hash"), "repeated_pieces")
    suspects = pieces.groupBy(*place).agg(F.collect_set(F.struct("piece", "hash")).alias("pieces"))
    texts = docs.select(F.struct(*names).alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    same = texts["id"].eqNullSafe(suspects["id"]) & (texts["version"] == suspects["version"])
    marked = materialize(texts.join(suspects, same, "left").select("doc", texts["id"], texts["version"], "pieces"), "line_suspects")

    split = marked.where(F.col("pieces").isNotNull()).withColumn("lines", F.split(F.coalesce(F.col(f"doc.{text_col}"), F.lit("")), "\n", -1))
    compared = split.select(*place, F.explode(F.transform("pieces", lambda p: F.struct(
        p["piece"].alias("piece"), p["hash"].alias("hash"),
        F.array_join(F.slice("lines", _first(p["piece"]) + 1, _size(p["piece"])), "\n").alias("bytes")))).alias("p")).select(*place, "p.*")
    # Grouping by the piece itself compares the bytes.
    spot = F.struct(*place, "piece")
    by_bytes = compared.groupBy("hash", "bytes").agg(F.min(spot).alias("keep"))
    keeps = by_bytes.groupBy("hash").agg(F.count("*").alias("texts"), F.min("keep").alias("keep")).where("texts = 1")
    removed = pieces.join(keeps, "hash").where(~spot.eqNullSafe(F.col("keep"))).groupBy(*place).agg(F.collect_set("piece").alias("removed"))

    same = split["id"].eqNullSafe(removed["id"]) & (split["version"] == removed["version"])
    taken = F.flatten(F.transform("removed", lambda p: F.sequence(_first(p), _first(p) + _size(p) - 1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce(taken, F.array().cast("array<int>")))
    cut = split.join(removed, same, "left").select("doc", "lines", left.alias("left"))
    cut = cut.select("doc", F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n").alias("left"),
                     (F.size("lines") - F.size("left")).cast("long").alias("n_removed"))
    whole = marked.where(F.col("pieces").isNull()).select("doc", F.col(f"doc.{text_col}").alias("left"), F.lit(0).cast("long").alias("n_removed"))
    return whole.unionAll(cut).select(
        *[F.col("left").alias(text_col) if c == text_col else F.col(f"doc.`{c}`") for c in names], "n_removed")
