"""The column grammar: role prefixes and their order.

Columns are ordered ``LABEL_``, ``FEATURE_``, ``TARGET_``, ``IS_``,
``CATEGORY_``, ``SERIES_``, keeping their order within a prefix. Columns
outside the grammar are dropped unless ``strict`` asks for an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

GRAMMAR_PREFIXES = ["LABEL_", "FEATURE_", "TARGET_", "IS_", "CATEGORY_", "SERIES_"]


def grammar_columns(columns: list[str]) -> list[str]:
    """Grammar columns in prefix order, stable within a prefix."""
    ordered = []
    for prefix in GRAMMAR_PREFIXES:
        ordered.extend(c for c in columns if c.startswith(prefix))
    return ordered


def finalize_grammar(df: DataFrame, strict: bool = False) -> DataFrame:
    """Select the grammar columns in prefix order."""
    keep = grammar_columns(df.columns)
    if strict:
        extra = [c for c in df.columns if c not in keep]
        if extra:
            raise ValueError(f"columns outside the grammar: {extra}")
    return df.select(*keep)


def alphabetical_within_prefix(df: DataFrame) -> DataFrame:
    """Grammar order with columns sorted alphabetically inside each prefix."""
    keep = []
    for prefix in GRAMMAR_PREFIXES:
        keep.extend(sorted(c for c in df.columns if c.startswith(prefix)))
    return df.select(*keep)
