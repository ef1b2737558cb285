"""Partitioning for grouped model fits.

The rows feeding a grouped pandas function are often small while each group
costs seconds of CPU; adaptive execution would then coalesce the shuffle into
a few partitions and fit the groups nearly one after another.  An explicit
hash repartition by the group key into the cluster's parallelism keeps one
task per slot; adaptive execution does not coalesce a repartition whose
number is given, and the grouped function reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_groups(df: DataFrame, *keys: str, large: bool = False) -> DataFrame:
    """Deal the rows to tasks by group.  With ``large`` the number of tasks is at least
    the session's number of shuffle partitions, so that a task can sort its rows in memory."""
    n = max(2 * df.sparkSession.sparkContext.defaultParallelism, 1)
    if large:
        n = max(n, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)
