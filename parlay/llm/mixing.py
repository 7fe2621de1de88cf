"""Mixing sources to target weights by weighted fair queueing.

Every source gets a share of the mix by weight, but at most ``most`` times its own words; what a
small source cannot fill goes to the others by weight. The documents of a source are shuffled by a
hash of their id. A document's virtual finish time is the source's running total of words, divided
by the source's target: all sources reach time 1 together, when the mix has its whole budget. A
source that must repeat runs through its documents again, after time ``source_size / target``.

Running totals are sums over slices of a source, then within each slice, so a source that holds
most of the corpus is spread over many tasks.

Defined results: null text counts 0 words; a document without words takes no part; null is a
source of its own and sorts last; rows that repeat an id are separate documents; an empty table
gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlay.operators.sizing import broadcast_bounded
from parlay.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Words of the mix and most words taken of a source, both as multiples of the words there are.
SHARE, MOST = 1.5, 2
#: Documents of a source whose running total one task computes, on average.
SLICE_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST) -> DataFrame:
    """One row per source: source, source_size, n_docs and the words it should give (target).

    Takes ``source`` and ``size`` for each document. With the sources ordered by size per weight,
    the level of words per weight is the highest that any of them gives as the first one not
    capped, because the words filled are a concave function of that level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    sources = (sizes.groupBy("source")
               .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.row_number().over(by_name) - 1) % len(weights) + 1))
               .withColumn("cap", F.col("source_size") * most))
    budget = min(share, most) * F.sum("source_size").over(every)
    filled = F.sum("cap").over(by_cap) - F.col("cap")
    open_weight = F.sum("weight").over(every) - F.sum("weight").over(by_cap) + F.col("weight")
    return (sources.withColumn("level", (budget - filled) / open_weight)
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_size", "n_docs",
                    F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def schedule(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
             **shares) -> DataFrame:
    """Add size, source_size, target, running (the source's words up to and with this document) and
    copies (times the mix takes the document). Columns of these names are replaced.

    The last document of a source before the end of the mix counts if over half of it fits, so a
    source misses its target by half a document at most.
    """
    sized = docs.withColumn("size", word_count(F.col(text)))
    targets = source_targets(sized.select(F.col(source).alias("source"), "size"), **shares).transform(checkpointed)
    n_sources = targets.count()
    totals = targets.select(F.struct("source_size", "target", "n_docs").alias("__of"),
                            F.col("source").alias("__source"))
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_column)), 1)
    n_slices = F.ceil(F.col("__of.n_docs") / SLICE_ROWS)
    placed = (sized.join(broadcast_bounded(totals, n_sources), F.col(source).eqNullSafe(F.col("__source")))
              .withColumn("__place", place)
              .withColumn("__slice", F.floor(F.col("__place") / 2.0**63 * n_slices)))

    before = Window.partitionBy("__source").orderBy("__slice")
    slices = (placed.groupBy("__source", "__slice").agg(F.sum("size").alias("__words"))
              .select(F.col("__source").alias("__s"), F.col("__slice").alias("__k"),
                      (F.sum("__words").over(before) - F.col("__words")).alias("__before"))).transform(checkpointed)
    within = (Window.partitionBy("__source", "__slice").orderBy("__place", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    running = F.sum("size").over(within) + F.col("__before")
    taken_from = F.col("running") - F.col("size") / 2
    passes = F.ceil((F.col("target") - taken_from) / F.col("source_size"))
    return (placed.join(broadcast_bounded(slices, slices.count()),
                        F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__slice") == F.col("__k")))
            .withColumns({"running": running, "source_size": F.col("__of.source_size"),
                          "target": F.col("__of.target")})
            .withColumn("copies", F.when(F.col("size") > 0, F.greatest(passes, F.lit(0))).otherwise(0).cast("int"))
            .drop("__of", "__source", "__place", "__slice", "__s", "__k", "__before"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns alone, sorted by
    virtual finish time over all partitions."""
    columns = [F.col(f"`{name}`") for name in docs.columns]
    kept = F.struct(*columns).alias("__doc")
    renamed = {"id_column": "__doc." + options.pop("id_column", "doc_id"),
               "text": "__doc." + options.pop("text", "text"), "source": "__doc." + options.pop("source", "source")}
    return (schedule(docs.select(kept), **renamed, **options).where("copies > 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .withColumn("finish", (F.col("pass") * F.col("source_size") + F.col("running")) / F.col("target"))
            .orderBy("finish").select("__doc.*"))
