"""Candidate name matches and a decisions table of corrections.

``containment_candidates`` finds, for each unknown name, the known names that
contain its first token. "Contains" is a substring test, which a plain join
cannot express; comparing every pair would grow with the product of the two
sides. Instead every suffix of every known name is listed (linear in the
total length of the names), keyed by its first one, two or three characters,
and each token is joined on its own prefix of that length. A suffix that
starts with the token is exactly an occurrence of the token, so the equi-join
followed by ``startswith`` is exact, and its work grows with the number of
real matches rather than with all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_CHARS = 3


def first_token(name) -> "F.Column":
    c = F.col(name) if isinstance(name, str) else name
    return F.get(F.split(F.trim(c), r"\s+"), 0)


def containment_candidates(unknown: DataFrame, unknown_col: str, known: DataFrame, known_col: str) -> DataFrame:
    """(unknown, known) pairs where the known name contains the unknown's first token."""
    tokens = (unknown.select(F.col(unknown_col).alias("unknown_name"), first_token(unknown_col).alias("__tok"))
              .where(F.length("__tok") > 0)
              .withColumn("__klen", F.least(F.length("__tok"), F.lit(KEY_CHARS)))
              .withColumn("__key", F.substring("__tok", 1, KEY_CHARS)))
    names = known.select(F.col(known_col).alias("known_name")).where(F.length("known_name") > 0).distinct()
    suffixes = names.select(
        "known_name",
        F.explode(F.sequence(F.lit(1), F.length("known_name"))).alias("__start"),
    ).withColumn("__suffix", F.expr("substring(known_name, __start)"))
    keyed = suffixes.select(
        "known_name", "__suffix",
        F.explode(F.sequence(F.lit(1), F.least(F.length("__suffix"), F.lit(KEY_CHARS)))).alias("__klen"),
    ).withColumn("__key", F.expr("substring(__suffix, 1, __klen)"))
    joined = tokens.join(keyed, ["__klen", "__key"]).where(F.col("__suffix").startswith(F.col("__tok")))
    return joined.select("unknown_name", "known_name").distinct()


def decide_from_candidates(unknown: DataFrame, candidates: DataFrame) -> DataFrame:
    """A decisions table: rename an unknown name with exactly one candidate, keep the others.

    Columns: name, action (``rename``, ``delete`` or ``keep``), replacement.
    Callers may supply their own table with ``delete`` rows.
    """
    counts = candidates.groupBy("unknown_name").agg(
        F.count(F.lit(1)).alias("__n"), F.min("known_name").alias("__only"))
    names = unknown.select("unknown_name").distinct().join(counts, "unknown_name", "left")
    one = F.coalesce(F.col("__n"), F.lit(0)) == 1
    return names.select(F.col("unknown_name").alias("name"),
                        F.when(one, F.lit("rename")).otherwise(F.lit("keep")).alias("action"),
                        F.when(one, F.col("__only")).alias("replacement"))


def apply_decisions(df: DataFrame, decisions: DataFrame, name_cols: Sequence[str]) -> DataFrame:
    """Rename or delete names on every side: a row naming a deleted player goes,
    renamed names are replaced, kept names stay."""
    d = decisions.where(F.col("action").isin("rename", "delete"))
    out = df
    for i, c in enumerate(name_cols):
        side = d.select(F.col("name").alias(f"__n{i}"), F.col("action").alias(f"__a{i}"),
                        F.col("replacement").alias(f"__r{i}"))
        out = out.join(side, F.col(c) == F.col(f"__n{i}"), "left")
    drop_row = None
    for i, _ in enumerate(name_cols):
        cond = F.coalesce(F.col(f"__a{i}") == "delete", F.lit(False))
        drop_row = cond if drop_row is None else drop_row | cond
    out = out.where(~drop_row)
    renamed = {c: F.when(F.col(f"__a{i}") == "rename", F.col(f"__r{i}")).otherwise(F.col(c))
               for i, c in enumerate(name_cols)}
    out = out.withColumns(renamed)
    return out.drop(*[f"__{p}{i}" for i in range(len(name_cols)) for p in "nar"])


def apply_alias_table(df: DataFrame, aliases: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Trim and uppercase each field, then replace whole values found in a caller's alias table.

    ``aliases`` has columns field, raw, canonical (raw compared trimmed and
    uppercased). Values without an alias are kept.
    """
    table = aliases.select(F.col("field").alias("__f"), F.upper(F.trim("raw")).alias("__raw"),
                           F.col("canonical").alias("__canon")).dropDuplicates(["__f", "__raw"])
    out = df
    for field in fields:
        one = table.where(F.col("__f") == field).drop("__f")
        cleaned = F.upper(F.trim(F.col(field)))
        out = (out.withColumn(field, cleaned)
               .join(one, F.col(field) == F.col("__raw"), "left")
               .withColumn(field, F.coalesce(F.col("__canon"), F.col(field)))
               .drop("__raw", "__canon"))
    return out
