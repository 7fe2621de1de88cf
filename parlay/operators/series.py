"""Per-series time steps: previous-row changes, forward returns, pivots on date.

Every offset counts rows, not calendar days. All lags and leads of one
series use the same window specification, so Spark plans them as a single
exchange, sort and window pass. After the keyed deduplication a series has
at most one row per date, so a series partition is bounded by its calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlay.functions.numbers import log_ratio
from parlay.functions.text import column_token


def series_window(series_col: str, date_col: str = "LABEL_DATE") -> Window:
    """Rows of one series in date order (a date occurs once per series)."""
    return Window.partitionBy(series_col).orderBy(date_col)


def previous_row_change(df: DataFrame, series_col: str, value_col: str, out_col: str,
                        date_col: str = "LABEL_DATE") -> DataFrame:
    """``out_col`` = ln(value / previous row's value) within the series."""
    w = series_window(series_col, date_col)
    return df.withColumn(out_col, log_ratio(F.col(value_col), F.lag(value_col).over(w)))


def pivot_on_date(long: DataFrame, series_col: str, value_col: str, series: Sequence[str],
                  name_of, date_col: str = "LABEL_DATE") -> DataFrame:
    """One row per date with ``name_of(s)`` and ``name_of(s)_SQUARED`` per series.

    Rows of series other than ``series`` are ignored, but their dates kept. This is the N-way outer
    join on date expressed as a pivot: a row's cost does not grow with the number of series.
    """
    series = list(series)
    wide = long.select(date_col).distinct()
    if series:
        pivoted = long.groupBy(date_col).pivot(series_col, series).agg(F.max(value_col))
        wide = pivoted.toDF(date_col, *[name_of(s) for s in series])
    squares = {f"{name_of(s)}_SQUARED": F.col(name_of(s)) * F.col(name_of(s)) for s in series}
    ordered = [date_col]
    for s in series:
        ordered += [name_of(s), f"{name_of(s)}_SQUARED"]
    return wide.withColumns(squares).select(*ordered)


def anchor_column(symbol: str) -> str:
    return f"FEATURE_ANCHOR_{column_token(symbol)}_LOG_RETURN"


def macro_column(series_id: str) -> str:
    return f"FEATURE_FRED_{column_token(series_id)}_LOG_RETURN"
