"""Keep one record per key, chosen by an ordering.

Implemented as a grouped maximum or minimum over a struct of the row, which
Spark aggregates partially on the map side before the shuffle: a key seen many
times (refetched bars, matches in several histories) costs one buffer per key
and partition, not a sort of all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def keep_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  latest: bool = True, break_ties: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the greatest (``latest``) or least ``order`` tuple.

    With ``break_ties`` rows equal on ``order`` are further ordered by their
    remaining columns (missing values lowest), so the kept row never depends
    on how the input happens to be partitioned or ordered.
    """
    rank_cols = list(order)
    if break_ties:
        rank_cols += [f.name for f in df.schema.fields
                      if f.name not in rank_cols and f.name not in keys and _orderable(f.dataType)]
    rank = F.struct(*[F.col(c) for c in rank_cols])
    rest = [c for c in df.columns if c not in keys and c not in rank_cols]
    if rest or not break_ties:
        record = F.struct(*[F.col(c) for c in df.columns if c not in keys])
        pick = F.max_by(record, rank) if latest else F.min_by(record, rank)
    else:
        pick = F.max(rank) if latest else F.min(rank)
    # Keys come from the grouping, so that a later filter on them applies before it.
    return df.groupBy(*keys).agg(pick.alias("__kept")).select(
        *[F.col(c) if c in keys else F.col("__kept")[c].alias(c) for c in df.columns])
