"""Size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, derived: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size.

    With ``derived`` (a small table computed from a large one, such as
    per-segment fences) the table is first written once to the shared folder,
    so counting it does not run its upstream work a second time.

    The rows are counted up to the limit (the count stops there); a table
    within it is broadcast, so the large side is never shuffled; a larger
    one is left to the planner, which then shuffles both sides (sort-merge)
    or picks a broadcast itself at run time when the statistics allow.
    """
    if derived:
        from ..session import materialize
        df = materialize(df, "broadcast_side")
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
