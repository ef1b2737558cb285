"""Pearson correlations over pairwise-complete rows, computed as mergeable
regression moments so that every group aggregates partially before the
shuffle and a constant column gives null instead of a division error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null, pearson


def pairwise_correlations(df: DataFrame, group_cols: list[str], cols: list[str]) -> DataFrame:
    """Per group and ordered pair (col_a, col_b), diagonal included: r and n.

    Each unordered pair is computed once: rows are expanded into one
    (pair, x, y) row per pair and aggregated by (group, pair); the result is
    mirrored.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    # Each row becomes one row per pair through an exploded pair index that
    # picks two entries of the row's value array; names are attached after
    # the aggregate, so the expanded rows stay narrow.
    vals = df.select(*group_cols, F.array(*[nan_to_null(c) for c in cols]).alias("_x"))
    ia = F.array(*[F.lit(i + 1) for i, _ in pairs])
    ib = F.array(*[F.lit(j + 1) for _, j in pairs])
    long = vals.select(*group_cols, "_x", F.posexplode(ia).alias("_k", "_ia")).select(
        *group_cols, "_ia", F.element_at(ib, F.col("_k") + 1).alias("_ib"),
        F.element_at("_x", F.col("_ia")).alias("x"), F.element_at("_x", F.element_at(ib, F.col("_k") + 1)).alias("y"))
    agg = long.groupBy(*group_cols, "_ia", "_ib").agg(pearson("x", "y").alias("r"), F.regr_count("y", "x").alias("n"))
    names = F.array(*[F.lit(c) for c in cols])
    g = agg.select(*group_cols, F.element_at(names, F.col("_ia")).alias("col_a"),
                   F.element_at(names, F.col("_ib")).alias("col_b"), "r", "n")
    same = F.struct(F.col("col_a").alias("a"), F.col("col_b").alias("b"))
    swapped = F.struct(F.col("col_b").alias("a"), F.col("col_a").alias("b"))
    both = F.when(F.col("col_a") == F.col("col_b"), F.array(same)).otherwise(F.array(same, swapped))
    return g.select(*group_cols, F.explode(both).alias("p"), "r", "n").select(
        *group_cols, F.col("p.a").alias("col_a"), F.col("p.b").alias("col_b"), "r", "n")
