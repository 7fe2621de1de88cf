"""Table profiles: row, non-null and distinct counts per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: rows, non-null values and exact distinct non-null values.

    Every column is counted on its own, by value and then in total, so a task reads one column and never holds a
    copy of its rows for each of them. Structs are compared as whole values.
    """
    def counts(name: str) -> DataFrame:
        values = df.groupBy(F.col(f"`{name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = F.col("value").isNotNull()
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                          F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("non_null"),
                          F.count_if(known).alias("distinct_values")).select(
            F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "rows", "non_null", "distinct_values")

    return reduce(DataFrame.unionByName, [counts(name) for name in df.columns])
