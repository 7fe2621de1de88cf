"""Narrowest storage types for numeric columns, from one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_RANGES = [("tinyint", -(2 ** 7), 2 ** 7 - 1), ("smallint", -(2 ** 15), 2 ** 15 - 1),
               ("int", -(2 ** 31), 2 ** 31 - 1)]


def narrowest_types(df: DataFrame) -> DataFrame:
    """Per numeric column: its type, range, and the narrowest type that holds it.

    Booleans become ``tinyint``; integer columns, and float columns whose
    values are all whole and present, become the smallest integer type that
    holds their range; other floats (with a fraction, a null or a NaN) become
    ``float``. Decimals keep their type unless all values are whole, present
    and within 64 bits, so long ids never lose digits. Every statistic comes from a single ``agg`` over the table.
    """
    numeric = [f for f in df.schema.fields
               if isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    aggs = []
    for f in numeric:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BooleanType):
            c = c.cast("tinyint")
        x = c.cast("double")
        aggs += [F.min(x).alias(f"{f.name}__min"), F.max(x).alias(f"{f.name}__max"),
                 F.count_if(c.isNull() | F.isnan(x)).alias(f"{f.name}__missing"),
                 F.coalesce(F.bool_and(F.when(~F.isnan(x), x == F.floor(x))), F.lit(True)).alias(f"{f.name}__whole")]
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "column_name string, current_type string, min_value double, max_value double, compact_type string")
    stats = df.agg(*aggs)
    rows = []
    for f in numeric:
        integral = isinstance(f.dataType, (T.IntegralType, T.BooleanType))
        whole = F.col(f"{f.name}__whole") & (F.col(f"{f.name}__missing") == 0)
        lo, hi = F.col(f"{f.name}__min"), F.col(f"{f.name}__max")
        fits = None
        for name, a, b in _INT_RANGES:
            cond = lo.isNull() | ((lo >= a) & (hi <= b))
            fits = F.when(cond, F.lit(name)) if fits is None else fits.when(cond, F.lit(name))
        # As doubles, the bounds of bigint round up to powers of two.
        fits = fits.when((lo >= -(2.0 ** 63)) & (hi < 2.0 ** 63), F.lit("bigint"))
        if integral:
            compact = fits
        elif isinstance(f.dataType, T.DecimalType):
            own = F.lit(f.dataType.simpleString())
            compact = F.when(whole, F.coalesce(fits, own)).otherwise(own)
        else:
            compact = F.when(whole, F.coalesce(fits, F.lit("double"))).otherwise(F.lit("float"))
        rows.append(F.struct(F.lit(f.name).alias("column_name"),
                             F.lit(f.dataType.simpleString()).alias("current_type"),
                             lo.alias("min_value"), hi.alias("max_value"), compact.alias("compact_type")))
    return stats.select(F.inline(F.array(*rows)))
