"""Cube aggregation with exact distinct counts, without shuffling the table once per grouping set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    sort_array,
    struct,
    transform,
    when,
)

from landfall.operators.skew import preaggregate_skewed_keys


def cube_with_distinct(
    df: DataFrame, dimensions: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``rolled_up, *dimensions, row_count, distinct_values`` for every subset of ``dimensions``.

    ``rolled_up`` is Spark's grouping ID. Designed for a high-cardinality ``value_col``: one shuffle co-locates the
    rows of each value, which makes the distinct count additive. A row contributes 1 to each grouping set whose
    dimensions distinguish it from all preceding rows with that value. Only values with more rows than there are
    grouping sets fall back to ``count_distinct``, since comparing their rows would cost more than expanding them
    into every grouping set.
    """

    def build_diff_mask(other_row: Column) -> Column:
        return sum(
            when(other_row[name].eqNullSafe(col(name)), 0).otherwise(1 << bit)
            for bit, name in enumerate(reversed(dimensions))
        )

    window = Window.partitionBy(value_col).orderBy(*dimensions)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_rare = col("_occurrences").between(1, 2 ** len(dimensions))
    diff_masks = sort_array(array_distinct(transform("_earlier", build_diff_mask)))
    return (
        preaggregate_skewed_keys(df.select(*dimensions, value_col), value_col)
        .withColumn("_occurrences", count(value_col).over(full_window))
        .withColumn(
            "_earlier",
            collect_list(when(is_rare, struct(*dimensions))).over(preceding_window),
        )
        .withColumns(
            {
                "_differences": when(is_rare, diff_masks),
                "_scattered": when(~is_rare, col(value_col)),
            }
        )
        .groupBy(*dimensions, "_differences", "_scattered")
        .agg(F.sum("copies").alias("row_count"), count("*").alias("_values"))
        .cube(*dimensions)
        .agg(
            expr("int(grouping_id())").alias("rolled_up"),
            F.sum("row_count").alias("row_count"),
            expr(
                "sum(IF(forall(_differences, bits -> bits & ~grouping_id() <> 0), _values, 0))"
            ).alias("_added"),
            count_distinct("_scattered").alias("_counted"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "row_count",
            expr("_added + _counted").alias("distinct_values")
        )
    )
