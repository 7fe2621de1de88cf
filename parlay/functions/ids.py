"""Stable 64-bit series ids.

A series id is the 8-byte BLAKE2b digest (personalization ``seriesid``) of
the name's UTF-8 bytes, read as a little-endian unsigned integer and stored
as ``decimal(20,0)``. The id depends only on the name, so it is the same in
every run, on every machine and in every table.

Spark has no BLAKE2b, so the digest is a vectorized pandas UDF. To keep
Python off the hot path it runs once per *distinct* name, and the ids are
joined back on the name (see :func:`with_series_ids`).
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlay.operators.sizing import join_small

ID_TYPE = "decimal(20,0)"


def blake2b_hex(name: str) -> str:
    """Little-endian hex of the 8-byte BLAKE2b digest of ``name``."""
    digest = hashlib.blake2b(name.encode("utf-8"), digest_size=8, person=b"seriesid").digest()
    return digest[::-1].hex()


def series_id_int(name: str) -> int:
    """The id of one name as a Python int (for tests and small lookups)."""
    return int(blake2b_hex(name), 16)


@F.pandas_udf(T.StringType())
def _blake2b_hex_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda v: None if v is None else blake2b_hex(v))


def series_id(name) -> Column:
    """Id of a name column; blank or null names give null."""
    c = F.col(name) if isinstance(name, str) else name
    hexed = _blake2b_hex_udf(c)
    return F.when(F.length(F.trim(c)) > 0, F.conv(hexed, 16, 10).cast(ID_TYPE))


def with_series_ids(df: DataFrame, name_col: str, id_col: str, names: DataFrame | None = None) -> DataFrame:
    """Add ``id_col`` = series id of ``name_col``, hashing each distinct name once.

    The distinct names are far fewer than the rows; their ids are joined
    back on the name (adaptive execution broadcasts the lookup when it is
    small, otherwise it stays a shuffle join). ``names`` may supply the
    candidate names from a cheaper source (a one-column scan of the raw
    table) so the rows' own plan is not run a second time just to list them;
    extra names are harmless.
    """
    source = names if names is not None else df.select(F.col(name_col))
    distinct = source.select(F.col(source.columns[0]).alias("__name")).where(F.col("__name").isNotNull()).distinct()
    ids = distinct.select("__name", series_id("__name").alias(id_col))
    return join_small(df, ids, F.col(name_col) == F.col("__name"), "left").drop("__name")
