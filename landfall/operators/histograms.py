"""Exact order statistics from value counts.

A histogram has the columns ``*keys, <value_col>, count``. Aggregating first makes the cost after the scan depend
on the number of distinct values rather than the number of rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each key's cumulative count in ascending value order (``reached``) and its total count (``total``)."""
    window = Window.partitionBy(*keys)
    cumulative = window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return histogram.withColumns(
        {
            "reached": F.sum("count").over(cumulative),
            "total": F.sum("count").over(window),
        }
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate ``add_cumulative_counts`` output to the smallest value with a cumulative share >= ``fraction``."""
    return F.min(when(col("reached") >= col("total") * fraction, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate ``add_cumulative_counts`` output to the median, averaging the two middle values for even counts."""
    upper = F.min(when(col("reached") * 2 > col("total"), col(value_col)))
    return (quantile(value_col, 0.5) + upper) / 2
