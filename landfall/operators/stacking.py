"""Union helpers for combining several DataFrames into one report."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column that identifies each row's source."""
    labeled_dfs = (
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union DataFrames and sum the non-key columns by ``keys``, using 0 where a DataFrame lacks a key.

    This replaces a chain of null-safe full outer joins with a single aggregation.
    """
    unioned_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in unioned_df.columns
        if name not in keys
    )
    return unioned_df.groupBy(*keys).agg(*sums)
