"""Data profiling: completeness, value frequencies, duplicates and row previews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    map_from_entries,
    struct,
)

from landfall.functions.values import quoted, to_sql_literal
from landfall.operators.identity import assign_ordered_ids
from landfall.operators.stacking import union_with_source


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count`` for each table, including empty ones."""
    return union_with_source(
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()},
        "table_name",
    )


def profile_completeness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count non-null values per column in one pass, returning ``*by, column_name, total_rows, present_rows``."""
    counts_sql = ", ".join(
        f"({to_sql_literal(name)} AS column_name, count(*) AS total_rows, count({quoted(name)}) AS present_rows)"
        for name in df.columns
        if name not in by
    )
    return (
        df.groupBy(*by)
        .agg(expr(f"array({counts_sql})").alias("_counts"))
        .select(*by, inline("_counts"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, value, row_count`` for the non-null values in ``columns``, which must share a type."""
    values = df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return values.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each value's rank (``position``) within its column, most frequent first.

    A column may have as many distinct values as rows, so ranking uses a distributed sort instead of a window.
    """
    ranked = assign_ordered_ids(
        value_counts(df, columns),
        ["column_name", desc("row_count"), "value"],
        name="rank",
    )
    min_ranks = ranked.groupBy("column_name").agg(F.min("rank").alias("start"))
    min_rank_by_column = min_ranks.agg(
        map_from_entries(collect_list(struct("column_name", "start")))
    ).scalar()
    position = col("rank") - min_rank_by_column[col("column_name")] + 1
    return ranked.select(
        "column_name", "value", "row_count", position.alias("position")
    )


def occurrence_histogram(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return the number of distinct non-null values (``output_col``) at each frequency (``occurrences``)."""
    counts = value_counts(df, [column])
    return counts.groupBy(col("row_count").alias("occurrences")).agg(
        count("*").alias(output_col)
    )


def distinct_with_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``. Duplicates are combined before the shuffle.

    String columns come first in the grouping key. This places their lengths and offsets next to the row's null
    bitmap, forming a repeating byte sequence that compresses better in the shuffle than if they were interleaved
    with numeric fields.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    other_cols = [name for name in df.columns if name not in string_cols]
    counts = df.groupBy(*map(quoted, string_cols + other_cols)).agg(
        count("*").alias("copies")
    )
    return counts.select(*map(quoted, df.columns), "copies")


def first_rows(df: DataFrame, key_cols: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``key_cols``, nulls last. The other columns break ties deterministically."""
    sort_cols = [*key_cols, *(name for name in df.columns if name not in key_cols)]
    return df.orderBy(*(asc_nulls_last(quoted(name)) for name in sort_cols)).limit(
        limit
    )
