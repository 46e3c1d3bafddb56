"""Trace fact table rows back to their source files without a dedicated lineage column.

Each file is allocated whole blocks of ids, and a record's id is the file's ``first_id`` plus its offset in the file.
This keeps ids deterministic across reruns and lets row counts be aggregated by block before any join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence

from landfall.operators.identity import assign_ordered_ids
from landfall.warehouse.model import FACT
from landfall.warehouse.spec import ID
from landfall.warehouse.store import Warehouse

_ID_BLOCK_SIZE = 4096


def id_block(id_expr: str = ID) -> Column:
    """Return the block number of the id given by the SQL expression ``id_expr``."""
    return expr(f"({id_expr} - {FACT.first_id}) DIV {_ID_BLOCK_SIZE} AS block")


def allocate_ids(warehouse: Warehouse, files_df: DataFrame, next_id: int) -> DataFrame:
    """Reserve ids at or above ``next_id`` for each file's ``records`` and add ``first_id`` (null for empty files)."""
    first_block = -((FACT.first_id - next_id) // _ID_BLOCK_SIZE)
    non_empty_df = files_df.filter("records > 0")
    parts_df = non_empty_df.selectExpr(
        "file_id", f"explode(sequence(0, (records - 1) DIV {_ID_BLOCK_SIZE})) AS part"
    )
    warehouse.reserve_ids(
        FACT, (first_block + parts_df.count()) * _ID_BLOCK_SIZE + FACT.first_id
    )
    blocks_df = assign_ordered_ids(parts_df, ["file_id", "part"], first_block, "block")
    first_ids_df = blocks_df.filter("part = 0").selectExpr(
        "file_id", f"block * {_ID_BLOCK_SIZE} + {FACT.first_id} AS first_id"
    )
    return files_df.join(first_ids_df, "file_id", "left")


def with_ids(records_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Filter to records from the files in ``files_df`` and assign each the id ``first_id + record``."""
    joined_df = records_df.join(files_df.select("file_id", "first_id"), "file_id")
    return joined_df.withColumn(ID, col("first_id") + col("record")).drop(
        "first_id", "record"
    )


def get_allocated_blocks(files_df: DataFrame) -> DataFrame:
    """Return ``file_id, block`` for every id block allocated to the files in ``files_df``."""
    blocks = sequence(id_block("first_id"), id_block("first_id + records - 1"))
    return files_df.select("file_id", explode(blocks).alias("block"))


def loaded_rows(fact_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return ``file_id, loaded_rows`` for each file in ``files_df`` that has rows in the fact table."""
    counts_df = fact_df.select(id_block()).groupBy("block").count()
    return (
        counts_df.join(get_allocated_blocks(files_df), "block")
        .groupBy("file_id")
        .agg(F.sum("count").alias("loaded_rows"))
    )
