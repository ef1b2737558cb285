"""Version resolution for feeds that resend readings.

A raw feed may hold exact repeats, corrections (the same key resent later with
another value) and late rows.  The current value of a key is the row with the
greatest arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Most combinations of text values that are sent to every task.
MAX_NAMES = 100_000


def latest_versions(df: DataFrame, keys: list[str], version: str = "received_at") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    An aggregate with ``max_by`` rather than a ranking window: copies and
    superseded versions collapse before the shuffle.  Columns of fixed width are
    taken one by one, which Spark aggregates by hash; a string or nested column
    needs a sort, so callers should leave out those they don't use.  Rows equal
    in the key and the version are copies, so any of them may win.
    """
    others = [c for c in df.columns if c not in keys]
    if not any(df.schema[c].dataType.typeName() in ("string", "binary", "array", "map", "struct") for c in others):
        return df.groupBy(*keys).agg(*[F.max_by(c, version).alias(c) for c in others]).select(*df.columns)
    packed = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col(version)).alias("_latest"))
    return packed.select(*[F.col(k) for k in keys],
                         *[F.col(f"_latest.{c}").alias(c) for c in others]).select(*df.columns)


def text_columns(df: DataFrame, keys: list[str]) -> list[str]:
    return [f.name for f in df.schema if f.dataType.typeName() == "string" and f.name not in keys]


class CodedTexts:
    """Repeating text columns of ``df`` as one number.

    Versions with texts can only be resolved by sorting, which is slow and spills;
    numbers are aggregated by hash.  ``rows`` is the number of rows of ``df``.
    Without text columns, with too many values, or if two of them share a number,
    the columns stay as they are.
    """

    def __init__(self, df: DataFrame, keys: list[str]):
        self.columns = df.columns
        self.texts = text_columns(df, keys)
        self.code = F.xxhash64(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in self.texts]).alias("_code")
        names = df.groupBy(*self.texts).agg(F.count(F.lit(1)).alias("_rows"))
        self.names = materialize(names.select(self.code, *self.texts, "_rows") if self.texts else names, "text_values")
        found = self.names.agg(F.sum("_rows"), F.count(F.lit(1)), F.count_distinct("_code") if self.texts else F.lit(0)).first()
        self.rows = found[0] or 0
        self.used = bool(self.texts) and found[1] == found[2] <= MAX_NAMES

    def encode(self, df: DataFrame) -> DataFrame:
        return df.select(*[c for c in df.columns if c not in self.texts], self.code) if self.used else df

    def decode(self, df: DataFrame) -> DataFrame:
        """``df`` with the texts back, in the first columns' order, and its further columns after them."""
        if self.used:
            df = df.join(F.broadcast(self.names.drop("_rows")), "_code").drop("_code")
        return df.select(*self.columns, *[c for c in df.columns if c not in self.columns])


def latest_of_many(df: DataFrame, keys: list[str], version: str = "received_at") -> DataFrame:
    """``latest_versions`` for large tables with texts: reads the texts once more,
    but sorts nothing."""
    texts = CodedTexts(df, keys)
    return texts.decode(latest_versions(texts.encode(df), keys, version))


def version_counts(df: DataFrame, keys: list[str], version: str = "received_at") -> DataFrame:
    """Number of distinct arrival times per key."""
    return df.groupBy(*keys).agg(F.count_distinct(version).alias("n_versions"))
