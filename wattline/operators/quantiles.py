"""Exact quantiles that never gather a whole group into one task.

The quantile at probability p of n values is the linear interpolation between
the order statistics at ranks floor(p * (n - 1)) and the next one (ranks from
0), the rule pandas and NumPy use by default.

A group of billions of values cannot be sorted in one task, so the exact
order statistics are found by bracketing:

1. one aggregate computes n and, from a mergeable quantile sketch
   (``percentile_approx``), a narrow value interval around each target rank;
2. one pass over the values, with every bracket of the group attached as
   columns, counts the values below and up to each bracket; this verifies
   that the target ranks lie inside (otherwise the bracket is widened to the
   whole group: the sketch is off by at most n / accuracy ranks and the bracket
   spans three times that, so this takes a group of fewer than ``accuracy`` values);
3. the values inside a bracket (about 6 / accuracy of each group) are counted
   per distinct value, and the two order statistics are read off the running
   count, so ties never pile up in one task.

The brackets are written once and read by both passes: a sketch computed anew
may merge in another order and give other brackets.  They are one row per group
and are broadcast after a count, so the values themselves never move by group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .joins import broadcast_if_small

DEFAULT_ACCURACY = 10000


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                    names: list[str] | None = None, accuracy: int = DEFAULT_ACCURACY,
                    materialized: bool = False) -> DataFrame:
    """Per group: ``n`` (non-null count) and one column per probability.

    ``df`` must already hold no NaN in ``value_col`` (nulls are skipped).
    With ``materialized`` the caller has already written ``df`` to storage,
    so it is read as it is instead of being written again.
    """
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    k = len(probs)
    # The projected values feed three passes below; writing them once keeps
    # the upstream work (scans, version resolution) from running three times.
    vals = df.select(*group_cols, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    if not materialized:
        vals = materialize(vals, "quantile_input")
    delta = 3.0 / accuracy
    bracket_probs = []
    for p in probs:
        bracket_probs += [max(0.0, p - delta), min(1.0, p + delta)]
    stats = vals.groupBy(*group_cols).agg(
        F.count("_v").alias("n"), F.percentile_approx("_v", bracket_probs, accuracy).alias("_br"))
    cols = {}
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        cols[f"_rlo{i}"] = F.floor(pos).cast("long")
        cols[f"_rhi{i}"] = F.least(F.floor(pos).cast("long") + 1, F.col("n") - 1)
        cols[f"_frac{i}"] = pos - F.floor(pos)
        cols[f"_lo{i}"] = F.col("_br")[2 * i]
        cols[f"_hi{i}"] = F.col("_br")[2 * i + 1]
    targets = materialize(stats.withColumns(cols).drop("_br"), "quantile_brackets")
    # One row per value; every bracket of its group travels as columns.
    joined = vals.join(broadcast_if_small(targets), on=group_cols)
    checks = joined.groupBy(*group_cols).agg(
        *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_below{i}") for i in range(k)],
        *[F.count_if(F.col("_v") <= F.col(f"_hi{i}")).alias(f"_upto{i}") for i in range(k)])
    t = targets.join(checks, on=group_cols)
    fixed = {}
    for i in range(k):
        ok = (F.col(f"_below{i}") <= F.col(f"_rlo{i}")) & (F.col(f"_upto{i}") > F.col(f"_rhi{i}"))
        fixed[f"_lo{i}"] = F.when(ok, F.col(f"_lo{i}"))
        fixed[f"_hi{i}"] = F.when(ok, F.col(f"_hi{i}"))
        fixed[f"_off{i}"] = F.when(ok, F.col(f"_below{i}")).otherwise(F.lit(0))
    t = t.withColumns(fixed).drop(*[f"_below{i}" for i in range(k)], *[f"_upto{i}" for i in range(k)])
    t = materialize(t, "quantile_ranks")
    # Each value is expanded only into the brackets that contain it.
    inside = []
    for i in range(k):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        hit = (lo.isNull() | (F.col("_v") >= lo)) & (hi.isNull() | (F.col("_v") <= hi))
        inside.append(F.when(hit, F.struct(F.lit(i).alias("pi"), F.col(f"_off{i}").alias("off"),
                                           F.col(f"_rlo{i}").alias("rlo"), F.col(f"_rhi{i}").alias("rhi"),
                                           F.col(f"_frac{i}").alias("frac"))))
    cand = vals.join(broadcast_if_small(t), on=group_cols).select(
        *group_cols, "n", "_v", F.explode(F.filter(F.array(*inside), lambda e: e.isNotNull())).alias("c"))
    cand = cand.select(*group_cols, "n", "_v", "c.*").groupBy(
        *group_cols, "n", "pi", "off", "rlo", "rhi", "frac", "_v").agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*group_cols, "pi").orderBy("_v")
    # Each distinct value holds the ranks from _first up to, but not including, _next.
    ranked = cand.withColumn("_next", F.sum("_copies").over(w) + F.col("off")).withColumn(
        "_first", F.col("_next") - F.col("_copies"))
    holds = lambda rank: (F.col(rank) >= F.col("_first")) & (F.col(rank) < F.col("_next"))
    per_p = ranked.where(holds("rlo") | holds("rhi")).groupBy(*group_cols, "n", "pi").agg(
        F.first("frac").alias("frac"),
        F.max(F.when(holds("rlo"), F.col("_v"))).alias("v_lo"),
        F.max(F.when(holds("rhi"), F.col("_v"))).alias("v_hi"))
    per_p = per_p.withColumn("q", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac"))
    return per_p.groupBy(*group_cols, "n").agg(
        *[F.max(F.when(F.col("pi") == i, F.col("q"))).alias(nm) for i, nm in enumerate(names)])
