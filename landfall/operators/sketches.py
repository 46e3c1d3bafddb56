"""Approximate table statistics computed in one pass with bounded memory.

Sketches are merged in two stages so that no single task has to merge a sketch from every input split.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    to_json,
)

from landfall.functions.values import quoted, to_sql_literal

# 2**14 registers: at most 16 KB per sketch, for a standard error below 1%.
HLL_BITS = 14

_SPLITS_PER_MERGE = 512


def _group_by_splits(rows: DataFrame) -> GroupedData:
    return rows.withColumn(
        "_splits", expr(f"spark_partition_id() DIV {_SPLITS_PER_MERGE}")
    ).groupBy("_splits")


def estimate_column_cardinalities(rows: DataFrame) -> DataFrame:
    """Return the exact non-null count (``present_rows``) and approximate ``distinct_values`` per ``column_name``."""
    # HLL sketches accept only integers and non-empty strings, so hash every value first.
    quoted_names = {name: quoted(name) for name in rows.columns}
    hashes = rows.selectExpr(
        *(
            f"IF({col} IS NULL, NULL, xxhash64({col})) AS {col}"
            for col in quoted_names.values()
        )
    )
    summaries_sql = ", ".join(
        f"""({to_sql_literal(name)} AS column_name, count({column}) AS present_rows,
        hll_sketch_agg({column}, {HLL_BITS}) AS sketch)"""
        for name, column in quoted_names.items()
    )
    partial = (
        _group_by_splits(hashes)
        .agg(expr(f"array({summaries_sql})").alias("all"))
        .select(inline("all"))
    )
    column_names_df = rows.sparkSession.range(1).select(
        explode(lit(rows.columns)).alias("column_name")
    )
    return (
        partial.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            coalesce(F.sum("present_rows"), lit(0)).alias("present_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_values"),
        )
    )


def find_frequent_combinations(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return combinations of ``columns`` found in at least ``min_share`` of rows, with an estimated ``row_count``.

    The frequent-items sketch never underestimates, so there are no false negatives. It is sized to overestimate by
    at most a tenth of the threshold.
    """
    max_items_tracked = math.ceil(35 / min_share)
    top_k = math.ceil(2 / min_share)
    items = rows.select(to_json(struct(*columns)).alias("item"))
    partial = _group_by_splits(items).agg(
        expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would fail on zero sketches.
    merged = partial.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged.selectExpr("total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") / F.col("total") >= min_share)
        .select(
            from_json("item", rows.select(*columns).schema).alias("item"),
            F.col("count").alias("row_count"),
        )
        .select("item.*", "row_count")
    )
