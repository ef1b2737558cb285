"""Per-series window operators.

Every operator partitions by the series keys and orders by time, so a series
is processed in one task after one shuffle by key, and several operators over
the same window share that shuffle and sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: list[str], order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def row_lags(df: DataFrame, keys: list[str], order: str, value: str, lags: list[int],
             prefix: str = "lag_") -> DataFrame:
    """The value k rows earlier in the same series (null at the start)."""
    w = series_window(keys, order)
    return df.withColumns({f"{prefix}{k}": F.lag(value, k).over(w) for k in lags})


def calendar_lags(df: DataFrame, keys: list[str], date_col: str, value: str,
                  days: dict[str, int]) -> DataFrame:
    """The value exactly k calendar days earlier, null across a gap.

    A range frame over the day number picks the single row k days back, so no
    self-join is needed.
    """
    d = F.unix_date(F.col(date_col))
    cols = {}
    for name, k in days.items():
        w = Window.partitionBy(*keys).orderBy(d).rangeBetween(-k, -k)
        cols[name] = F.max(value).over(w)
    return df.withColumns(cols)


def rolling(df: DataFrame, keys: list[str], order: str, value: str, n: int, names: dict[str, str],
            include_current: bool = True, min_count: int | None = None) -> DataFrame:
    """Trailing statistics over ``n`` rows.

    ``names`` maps 'mean' / 'std' / 'min' / 'max' to output columns.  With
    ``min_count`` None every statistic requires all n rows present and
    non-null; otherwise it requires at least ``min_count`` non-null values
    (std always needs two).
    """
    base = series_window(keys, order)
    w = base.rowsBetween(1 - n, 0) if include_current else base.rowsBetween(-n, -1)
    v = F.col(value)
    cnt = F.count(v).over(w)
    full = cnt == n if min_count is None else cnt >= min_count
    stats = {"mean": F.avg(v).over(w), "std": F.stddev_samp(v).over(w),
             "min": F.min(v).over(w), "max": F.max(v).over(w)}
    out = {}
    for stat, name in names.items():
        cond = full if stat != "std" or min_count is None else (cnt >= F.greatest(F.lit(2), F.lit(min_count)))
        out[name] = F.when(cond, stats[stat])
    return df.withColumns(out)


def _block_size(q: float, cap: int = 256) -> int:
    """Rows per block such that q^-(block - 1) stays far below the double range."""
    return max(1, min(cap, int(600.0 / -math.log(q)))) if q < 1 else cap


def geometric_sum(df: DataFrame, keys: list[str], order: str, idx: Column, value: Column, q: float,
                  out: str) -> DataFrame:
    """W_t = sum over j <= t of q^(t - j) * v_j (null v skipped), for an
    integer index ``idx`` (from 1) that grows along ``order`` in each series.

    Exact and linear in the series length: the index is cut into blocks;
    inside a block a running sum with weights q^-(j - start) (bounded, since
    a block is short) gives the local part, and the totals of earlier blocks
    are carried with weights q^(distance) >= 0 powers, which can only
    underflow towards their true, negligible value.
    """
    b_size = _block_size(q)
    qq = F.lit(float(q))
    df = df.withColumn("_gi", idx).withColumn("_gb", F.floor((F.col("_gi") - 1) / b_size))
    rel = F.col("_gi") - (F.col("_gb") * b_size + 1)
    in_block = Window.partitionBy(*keys, "_gb").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_gp", F.coalesce(F.sum(F.when(value.isNotNull(), value * F.pow(qq, -rel.cast("double"))))
                                         .over(in_block), F.lit(0.0)))
    ordered = Window.partitionBy(*keys).orderBy(order)
    first_of_idx = F.coalesce(F.lag("_gi").over(ordered) != F.col("_gi"), F.lit(True))
    is_final = first_of_idx & (rel == b_size - 1)
    df = df.withColumn("_gf", F.when(is_final, F.struct(F.col("_gb").alias("b"),
                                                        (F.pow(qq, float(b_size - 1)) * F.col("_gp")).alias("t"))))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, 0)
    carries = F.collect_list("_gf").over(earlier)
    carry = F.aggregate(carries, F.lit(0.0), lambda acc, e: acc + F.when(
        e["b"] < F.col("_gb"), F.pow(qq, ((F.col("_gb") - e["b"] - 1) * b_size + 1).cast("double")) * e["t"])
        .otherwise(F.lit(0.0)))
    df = df.withColumn(out, F.pow(qq, rel.cast("double")) * (F.col("_gp") + carry))
    return df.drop("_gi", "_gb", "_gp", "_gf")


def ewma_adjusted(df: DataFrame, keys: list[str], order: str, value: str,
                  alphas: dict[str, float]) -> DataFrame:
    """sum((1-a)^i x[t-i]) / sum((1-a)^i) over earlier-or-current non-null rows,
    i counted in rows; null before the first value.  Both sums are exact
    geometric sums over the row index (see ``geometric_sum``)."""
    df = df.withColumn("_pos", F.row_number().over(series_window(keys, order)))
    x = F.col(value)
    for name, a in alphas.items():
        q = 1.0 - a
        df = geometric_sum(df, keys, order, F.col("_pos"), x, q, "_num")
        df = geometric_sum(df, keys, order, F.col("_pos"), F.when(x.isNotNull(), F.lit(1.0)), q, "_den")
        df = df.withColumn(name, F.when(F.col("_den") > 0, F.col("_num") / F.col("_den"))).drop("_num", "_den")
    return df.drop("_pos")


def ewma_recursive(df: DataFrame, keys: list[str], order: str, value: str,
                   alphas: dict[str, float]) -> DataFrame:
    """e = first non-null value, then e = a*x + (1-a)*e at each non-null value;
    null rows carry e forward; null before the first value.

    Over the k-th non-null value (k from 1) the recursion unrolls to
    e = a * W + (1-a)^k * x_first, with W the geometric sum of the values
    indexed by k, so it is computed exactly without a sequential fold.
    """
    w_run = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_k", F.count(value).over(w_run)) \
           .withColumn("_x0", F.first(value, ignorenulls=True).over(w_run))
    for name, a in alphas.items():
        q = 1.0 - a
        df = geometric_sum(df, keys, order, F.col("_k"), F.col(value), q, "_w")
        df = df.withColumn(name, F.when(F.col("_k") > 0, F.lit(a) * F.col("_w")
                                        + F.pow(F.lit(q), F.col("_k").cast("double")) * F.col("_x0"))).drop("_w")
    return df.drop("_k", "_x0")


def forward_fill(value: str, keys: list[str], order: str) -> Column:
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(value, ignorenulls=True).over(w)


def backward_fill(value: str, keys: list[str], order: str) -> Column:
    """Earliest non-null value at or after the row, as a running window over the
    reversed order (a frame ending at the last row would cost quadratic time)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(value, ignorenulls=True).over(w)


def interpolate_linear(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                       out_both: str | None = None) -> DataFrame:
    """Linear fill by row position between the nearest non-null rows.

    Trailing nulls take the last value; leading nulls stay null in ``out`` and
    take the first value in ``out_both``.
    """
    df = df.withColumn("_pos", F.row_number().over(series_window(keys, order)))
    pt = F.when(F.col(value).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(value).alias("x")))
    fwd = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_prev", F.last(pt, ignorenulls=True).over(fwd)) \
           .withColumn("_next", F.last(pt, ignorenulls=True).over(bwd))
    prev, nxt = F.col("_prev"), F.col("_next")
    # NumPy interp arithmetic (slope times offset plus start), as pandas uses.
    slope = F.try_divide(nxt["x"] - prev["x"], (nxt["p"] - prev["p"]).cast("double"))
    interp = slope * (F.col("_pos") - prev["p"]).cast("double") + prev["x"]
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(prev.isNotNull() & nxt.isNotNull(), interp)
              .when(prev.isNotNull(), prev["x"]))
    df = df.withColumn(out, filled)
    if out_both:
        df = df.withColumn(out_both, F.coalesce(F.col(out), nxt["x"]))
    return df.drop("_pos", "_prev", "_next")
