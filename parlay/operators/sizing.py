"""Join helpers that only broadcast what is known to be small.

``join_small`` leaves the strategy to adaptive query execution: the lookup
side is shuffled once, its real size is measured, and AQE turns the join
into a broadcast only when that size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``. Beyond it the join stays
a shuffle join, so a lookup that grows with the data never has to fit in
one executor's memory.

``broadcast_bounded`` is for lookups whose row count has a bound fixed by
the job's parameters (a handful of anchors, one row per horizon, a
dictionary of a few hundred entries); the bound is checked before the hint
is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlay.session import checkpointed

# Largest number of rows a parameter-bounded lookup may have to be broadcast.
BROADCAST_ROW_BOUND = 1_000_000


def join_small(df: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a lookup whose size is not known in advance (AQE picks the strategy)."""
    return df.join(small, on, how)


def join_measured(df: DataFrame, small: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left join with a lookup that is computed and counted first.

    Up to ``BROADCAST_ROW_BOUND`` rows it is broadcast, so ``df`` keeps its
    partitioning; a larger one is shuffled.
    """
    small = checkpointed(small)
    return df.join(broadcast_bounded(small, small.count()), on, "left")


def broadcast_bounded(small: DataFrame, bound_rows: int) -> DataFrame:
    """Broadcast hint for a lookup of at most ``bound_rows`` rows by construction."""
    if bound_rows > BROADCAST_ROW_BOUND:
        return small
    return F.broadcast(small)
