"""Broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root

# Rows above which a derived lookup table is joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialize ``df``, count it, and mark it for broadcast only when within ``max_rows``.

    For derived tables the planner has no size estimate, so a hint is only
    given after the rows are counted; beyond the bound the join shuffles.
    The table is checkpointed to the shared checkpoint folder (computed
    once, nothing held in executor memory across micro-batches).
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
