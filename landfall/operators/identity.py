"""Consecutive ID generation without a global window.

A row's ID is derived from the row count of preceding Parquet files plus its index within its own file. Both depend
only on persisted data, so a retried task assigns exactly the same IDs.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, spark_partition_id

from landfall.runtime.scratch import materialize

_MAX_BROADCAST_BYTES = 32 * 2**20


def _compute_file_offsets(scan_df: DataFrame, file_order: Column) -> DataFrame:
    """Compute each file's starting row offset, ordering files by ``file_order`` and then by path.

    Collects one row per file to the driver, comparable to the file listing already needed to plan the scan. The
    result gets a broadcast hint only if it is small enough.
    """
    sizes = scan_df.groupBy("_file").agg(
        count("*").alias("size"), F.min(file_order).alias("rank")
    )
    sizes = sizes.toArrow().sort_by([("rank", "ascending"), ("_file", "ascending")])
    offsets = pc.subtract(pc.cumulative_sum(sizes["size"]), sizes["size"])
    offsets_df = scan_df.sparkSession.createDataFrame(
        sizes.select(["_file"]).append_column("_offset", offsets)
    )
    return broadcast(offsets_df) if sizes.nbytes <= _MAX_BROADCAST_BYTES else offsets_df


def _assign_ids_from_offsets(
    scan_df: DataFrame, first: int, name: str, file_order: Column
) -> DataFrame:
    df = scan_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    if len(scan_df.inputFiles()) > 1:
        df = df.join(_compute_file_offsets(df, file_order), "_file")
    else:
        df = df.withColumn("_offset", lit(0))
    return df.select(expr(f"_offset + _index + {first:d}").alias(name), "*").drop(
        "_file", "_index", "_offset"
    )


def assign_ids_to_scan(
    scan_df: DataFrame, first: int = 1, name: str = "id"
) -> DataFrame:
    """Prepend an ID column starting at ``first`` to a Parquet scan, without shuffling or copying its rows.

    ``scan_df`` may prune columns and partitions but must not otherwise filter rows; use ``assign_ids`` for any
    other input.
    """
    return _assign_ids_from_offsets(scan_df, first, name, file_order=lit(0))


def assign_ids(rows: DataFrame, first: int = 1, name: str = "id") -> DataFrame:
    """Prepend an ID column starting at ``first`` to any DataFrame, in no particular order."""
    return assign_ids_to_scan(materialize(rows), first, name)


def assign_ordered_ids(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    first: int = 1,
    name: str = "id",
    ranges: int | None = None,
) -> DataFrame:
    """Prepend an ID column starting at ``first`` and increasing in ``order_by`` order. Ties get consecutive IDs.

    ``ranges`` sets the number of range partitions, balanced by row count; by default, Spark sizes them by bytes.
    """
    # Use the source partition as the last key so that a large group of ties is split across range partitions.
    tagged = rows.withColumn("_source", spark_partition_id())
    keys = [*order_by, "_source"]
    partitioned = (
        tagged.repartitionByRange(ranges, *keys)
        if ranges
        else tagged.repartitionByRange(*keys)
    )
    ordered = (
        partitioned.drop("_source")
        .withColumn("_range", spark_partition_id())
        .sortWithinPartitions(*order_by)
    )
    return _assign_ids_from_offsets(
        materialize(ordered), first, name, file_order=col("_range")
    ).drop("_range")
