"""Team form over earlier matches: exponentially weighted averages, rest days
and match counts.

Every step needs a team's rows together, ordered by (date, match), so the
table is exchanged once on the team and sorted within it.

The exponentially weighted mean of a row uses only the team's strictly
earlier non-null values x1..xm (oldest first): sum(b^(m-i) xi) / sum(b^(m-i))
with b = 1 - 2 / (span + 1), null when m = 0. Nulls do not age older values,
and a row whose own value is null still gets a result.

That mean is a recursion over the whole history, which a window function
could only reach by gathering every earlier value for every row. Here the
sorted rows stream through Arrow batches instead: each batch is averaged at
once, and the team's mean and weight so far are carried into the next one.
A history of any length costs one pass and the memory of one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_OF_GROUP = "__row_of_group"


def _prior_means(columns: Sequence[str], spans: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """Batches of sorted rows, numbered within their group, with the means before each row added."""

    def add_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(len(columns))
        carried = {suffix: (none, none) for suffix in spans}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            starts = batch.column(ROW_OF_GROUP).to_numpy() == 1
            group = np.cumsum(starts)  # 0: the group that the last batch ended in
            values = pd.DataFrame({i: batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False)
                                   for i, c in enumerate(columns)})
            seen = values.notna().groupby(group).cumsum().to_numpy()
            out = batch.drop_columns([ROW_OF_GROUP])
            for suffix, span in spans.items():
                decay = 1.0 - 2.0 / (span + 1.0)
                mean, weight = carried[suffix]
                new = values.groupby(group).ewm(span=span, ignore_na=True).mean().to_numpy()
                new_weight = (1.0 - decay ** seen) / (1.0 - decay)
                old_weight = np.where(group[:, None] == 0, weight * decay ** seen, 0.0)
                total = new_weight + old_weight
                weighted = np.where(seen > 0, new, 0.0) * new_weight + mean * old_weight
                upto = np.divide(weighted, total, out=np.full_like(total, np.nan), where=total > 0)
                before = np.vstack([np.where(weight > 0, mean, np.nan), upto[:-1]])
                before[starts] = np.nan
                carried[suffix] = (np.where(total[-1] > 0, upto[-1], 0.0), total[-1])
                for i, c in enumerate(columns):
                    out = out.append_column(f"{c}_EWM_{suffix}", pa.array(before[:, i], from_pandas=True))
            yield out

    return add_means


def add_prior_ewm(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                  columns: Sequence[str], short_span: int = 6, long_span: int = 16) -> DataFrame:
    """Add ``<c>_EWM_S`` and ``<c>_EWM_L`` for every column ``c``, from earlier rows only.

    NaN counts as a missing value. Null group values form one group.
    """
    if short_span >= long_span:
        raise ValueError("the short span must be less than the long span")
    if not columns:
        return df
    spans = {"S": short_span, "L": long_span}
    ordered = Window.partitionBy(*group_cols).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    added = [T.StructField(f"{c}_EWM_{suffix}", T.DoubleType()) for suffix in spans for c in columns]
    # The row number's window leaves each group's rows together and in order.
    return (df.withColumn(ROW_OF_GROUP, F.row_number().over(ordered))
            .mapInArrow(_prior_means(list(columns), spans), T.StructType(df.schema.fields + added)))


def add_rest_days_and_counts(df: DataFrame, team_col: str, date_col: str, tie_col: str,
                             season_col: str | None) -> DataFrame:
    """Days since the team's previous row and the zero-based count within its season.

    Rows without a date sort after all dated rows of the team.
    """
    order = [F.col(date_col).asc_nulls_last(), F.col(tie_col).asc_nulls_last()]
    w = Window.partitionBy(team_col).orderBy(*order)
    cols = {"FEATURE_DAYS_SINCE_LAST_MATCH": F.datediff(F.col(date_col), F.lag(date_col).over(w))}
    if season_col:
        ws = Window.partitionBy(team_col, season_col).orderBy(*order)
        cols["FEATURE_SEASON_MATCH_COUNT"] = (F.row_number().over(ws) - 1).cast("int")
    return df.withColumns(cols)
