"""Positive-quantile edges and bucket targets.

Edges are the i/K quantiles (i = 1..K-1) of the finite positive values of a
target, linearly interpolated between order statistics at zero-based
position (n - 1) i / K. A value's bucket is 0 when it is <= 0, otherwise
min(K, 1 + number of edges <= value); non-finite values get -1.

The exact edges never gather a target's values into one task, and shuffle
only few of them. A quantile sketch gives two bounds around each wanted
rank, and a count of the values below each bound tells the exact rank at
which the values between them start. These values are range-partitioned
(with a deterministic hash as tie-breaker, so a value repeated a third of
the time still spreads over many partitions), each partition's count gives
the rank at which it starts, and only the partitions holding the wanted
ranks are sorted to read the order statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlay.functions.numbers import finite
from parlay.operators.sizing import broadcast_bounded, join_measured
from parlay.session import checkpointed

#: Error of the sketch's ranks, as a share of all values, and how far from a wanted rank its bounds are put.
SKETCH_ERROR, MARGIN = 1e-4, 1e-3


def _values(df: DataFrame, group_cols: Sequence[str], value_col: str, tiebreak_cols: Sequence[str],
            positive_only: bool) -> DataFrame:
    x = F.col(value_col)
    keep = finite(x) & (x > 0) if positive_only else finite(x)
    return df.where(keep).select(
        *group_cols, x.cast("double").alias("__x"),
        F.xxhash64(*[F.col(c) for c in tiebreak_cols]).alias("__salt"))


def _lerp(lo: Column, hi: Column, t: Column) -> Column:
    # Linear interpolation as NumPy computes it (from the nearer end).
    diff = hi - lo
    return F.when(t >= 0.5, hi - diff * (F.lit(1.0) - t)).otherwise(lo + diff * t)


def exact_quantile_edges(df: DataFrame, group_cols: Sequence[str], value_col: str, k: int,
                         tiebreak_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Exact positive-quantile edges per group: columns ``group_cols``, edge_index, edge.

    The i/K quantiles (i = 1..K-1) of the finite values > 0.
    """
    if k < 2:
        return df.sparkSession.createDataFrame([], ", ".join(
            [f"{g} {df.schema[g].dataType.simpleString()}" for g in group_cols]
            + ["edge_index int", "edge double"]))
    return exact_quantiles(df, group_cols, value_col, [i / k for i in range(1, k)], tiebreak_cols,
                           positive_only=True, partitions=partitions)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float],
                    tiebreak_cols: Sequence[str], positive_only: bool = False,
                    partitions: int | None = None) -> DataFrame:
    """Exact quantiles of the finite values per group: ``group_cols``, edge_index (1-based), edge.

    Quantile p sits at zero-based position (n - 1) p, interpolated linearly
    between the two order statistics around it (so p = 0.5 is the median,
    the mean of the middle two when n is even).

    ``tiebreak_cols`` should identify a row (together with the group) so the
    range partitioning spreads repeated values and is the same on a retry.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = _values(df, group_cols, value_col, tiebreak_cols, positive_only)
    targets = _bounded_ranks(values, group_cols, probs)
    keys = [*group_cols, "edge_index"]
    bounds = broadcast_bounded(targets.select(*keys, "least", "most"), targets.count())
    near = checkpointed(values.join(bounds, list(group_cols)).where(F.col("__x").between(F.col("least"), F.col("most")))
                        .select(*keys, "__x", "__salt"))
    # Fix the partition ids: both uses below must see the same assignment.
    ranged = checkpointed(near.repartitionByRange(n_parts, *keys, "__x", "__salt")
                          .withColumn("__pid", F.spark_partition_id()))

    by_pid = Window.partitionBy(*keys).orderBy("__pid")
    sizes = ranged.groupBy(*keys, "__pid").agg(F.count(F.lit(1)).alias("__c"))
    sizes = sizes.withColumn("__start", F.sum("__c").over(by_pid) - F.col("__c"))
    wanted = targets.select(*keys, "__below", F.explode(F.array_distinct(F.array("__lo", "__hi"))).alias("__rank")
                            ).withColumn("__near", F.col("__rank") - F.col("__below"))
    located = (wanted.join(sizes, keys)
               .where((F.col("__near") >= F.col("__start")) & (F.col("__near") < F.col("__start") + F.col("__c")))
               .select(*keys, "__pid", "__rank", (F.col("__near") - F.col("__start") + 1).alias("__local")))
    bound = 2 * max(1, len(probs)) * max(1, n_parts)
    parts_needed = located.select(*keys, "__pid").distinct()
    candidates = ranged.join(broadcast_bounded(parts_needed, bound * 1000), [*keys, "__pid"], "left_semi")
    local_rank = F.row_number().over(Window.partitionBy(*keys, "__pid").orderBy("__x", "__salt"))
    picked = (candidates.withColumn("__local", local_rank)
              .join(located, [*keys, "__pid", "__local"]).select(*keys, "__rank", "__x"))
    lo = picked.select(*keys, F.col("__rank").alias("__lo"), F.col("__x").alias("__vlo"))
    hi = picked.select(*keys, F.col("__rank").alias("__hi"), F.col("__x").alias("__vhi"))
    return (targets.join(lo, [*keys, "__lo"]).join(hi, [*keys, "__hi"])
            .select(*keys, _lerp(F.col("__vlo"), F.col("__vhi"), F.col("__t")).alias("edge")))


def _bounded_ranks(values: DataFrame, group_cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """The two order statistics around each quantile, and bounds between which both lie.

    One row per group and quantile: edge_index, ``__lo`` and ``__hi`` (zero-based ranks), ``__t`` (where
    between them the quantile lies), least and most (the bounds) and ``__below`` (number of values below
    the bounds). A quantile that the sketch did not enclose is looked for among all values.
    """
    around = [min(1.0, max(0.0, p + side * MARGIN)) for p in probs for side in (-1, 1)]
    sketch = values.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.percentile_approx("__x", around, round(1 / SKETCH_ERROR)).alias("__around"))
    x, bound = F.col("__x"), [F.get("__around", F.lit(at)) for at in range(len(around))]
    counts = join_measured(values, sketch, list(group_cols)).groupBy(*group_cols, "__n", "__around").agg(
        *[F.count_if(x < bound[at] if at % 2 == 0 else x <= bound[at]).alias(f"__c{at}") for at in range(len(around))])
    each = F.array(*[F.struct(
        F.lit(i + 1).alias("edge_index"), ((F.col("__n") - 1) * F.lit(float(p))).alias("__pos"),
        bound[2 * i].alias("least"), bound[2 * i + 1].alias("most"),
        F.col(f"__c{2 * i}").alias("__below"), F.col(f"__c{2 * i + 1}").alias("__upto")) for i, p in enumerate(probs)])
    ranks = counts.select(*group_cols, F.inline(each)).withColumns({"__lo": F.floor("__pos"), "__hi": F.ceil("__pos")})
    enclosed = (F.col("__below") <= F.col("__lo")) & (F.col("__hi") < F.col("__upto"))
    return checkpointed(ranks.select(
        *group_cols, "edge_index", "__lo", "__hi", (F.col("__pos") - F.col("__lo")).alias("__t"),
        F.when(enclosed, F.col("least")).otherwise(F.lit(float("-inf"))).alias("least"),
        F.when(enclosed, F.col("most")).otherwise(F.lit(float("inf"))).alias("most"),
        F.when(enclosed, F.col("__below")).otherwise(F.lit(0)).alias("__below")))


def approx_quantile_edges(df: DataFrame, group_cols: Sequence[str], value_col: str, k: int,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate edges from a mergeable quantile sketch (bounded memory per group).

    Each returned edge's rank lies within n / accuracy of the exact one.
    """
    x = F.col(value_col)
    probs = [i / k for i in range(1, k)]
    if not probs:
        return approx_quantile_edges(df.limit(0), group_cols, value_col, 2).limit(0)
    sketch = (df.where(finite(x) & (x > 0))
              .groupBy(*group_cols)
              .agg(F.percentile_approx(x.cast("double"), probs, accuracy).alias("__edges")))
    return sketch.select(*group_cols, F.posexplode("__edges").alias("__i", "edge")).select(
        *group_cols, (F.col("__i") + 1).cast("int").alias("edge_index"), "edge")


def collect_edges(edges: DataFrame, group_col: str) -> dict:
    """Edges of each group as a sorted list (small: K - 1 values per group)."""
    out: dict = {}
    for row in edges.select(group_col, "edge_index", "edge").collect():
        out.setdefault(row[0], []).append((row[1], row[2]))
    return {g: [e for _, e in sorted(v)] for g, v in out.items()}


def bucket_id(value, edges: Sequence[float], k: int) -> Column:
    """Bucket of a value given its edges: -1 non-finite, 0 for <= 0, else 1..K."""
    x = F.col(value) if isinstance(value, str) else value
    reached = sum(((F.lit(float(e)) <= x).cast("int") for e in edges), F.lit(1))
    pos = F.least(F.lit(k), reached)
    return (F.when(~finite(x), F.lit(-1)).when(x <= 0, F.lit(0)).otherwise(pos)).cast("smallint")


def bucket_columns(value, name: str, edges: Sequence[float], k: int) -> dict[str, Column]:
    """``TARGET_TYPE_<name>``, ``TARGET_CLASS_<name>`` and K + 1 indicator columns."""
    b = bucket_id(value, edges, k)
    label = (F.when(b == 0, F.lit("LTE_0"))
             .when(b > 0, F.concat(F.lit("POS_Q"), F.lpad(b.cast("string"), 2, "0"))))
    cols = {f"TARGET_TYPE_{name}": b, f"TARGET_CLASS_{name}": label}
    for i in range(k + 1):
        cols[f"TARGET_BUCKET_{name}_{i:02d}"] = (b == i).cast("tinyint")
    return cols
