"""Bounds on the text that a task holds at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters of text that a task holds as Python strings at once, but for a longer single text.
SLICE_CHARS = 1_000_000
#: What Spark hands to a Python worker at once, unless the session has its own setting.
BATCH_BYTES, BATCH_SETTING = "4m", "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session whose Arrow batches are bounded by bytes and not by rows alone, as texts can be long."""
    conf = docs.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return docs


def slices(column: pa.Array, chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts of a column in order, in lists of bounded total length; null reads as empty."""
    held, total = [], 0
    for item in column:
        text = item.as_py() or ""
        held.append(text)
        total += len(text)
        if total >= chars:
            yield held
            held, total = [], 0
    if held:
        yield held
