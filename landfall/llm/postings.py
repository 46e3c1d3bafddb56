"""Partitioning of inverted index posting lists into groups of bounded size, preserving all candidate pairs.

A posting is a row with its list's ``key`` and a ``member``, both bigint. Keys are hashes; a collision merges two
lists, which adds candidates but never drops any.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from landfall.runtime.scratch import Materializer


class Refinement(NamedTuple):
    """A strategy to ``divide`` lists of more than ``max_list`` postings so that every matching pair still shares a list."""

    divide: Callable[[DataFrame], DataFrame]
    max_list: int


def filter_shared_lists(
    postings: DataFrame, keep: Materializer, having: str = "true"
) -> DataFrame:
    """Add each list's ``size``, dropping singleton lists and those that fail the aggregate predicate ``having``.

    Sizes are materialized before the join so that Spark can broadcast them if small, or otherwise split a skewed
    list across tasks, which it cannot do in a join that reads directly from an aggregation.
    """
    list_stats = postings.groupBy("key").agg(
        count("*").alias("size"), expr(having).alias("wanted")
    )
    return postings.join(
        keep(list_stats.filter("size > 1 AND wanted").drop("wanted")), "key"
    )


def split_oversized_lists(
    postings: DataFrame, refinements: Iterable[Refinement], keep: Materializer
) -> DataFrame:
    """Apply each refinement in order to the lists whose ``size`` still exceeds its ``max_list``."""
    within_limit, postings = [], keep(postings)
    for divide, max_list in refinements:
        oversized = postings.filter(col("size") > max_list)
        if oversized.isEmpty():
            break
        within_limit.append(postings.filter(col("size") <= max_list))
        postings = keep(divide(oversized.drop("size")))
    return reduce(DataFrame.unionByName, within_limit, postings)


def deal_tiles(postings: DataFrame, block_size: int, *sort_cols: str) -> DataFrame:
    """Repartition postings so that every pair in a list shares a ``tile`` of at most about ``2 * block_size`` rows.

    Each list is hashed into blocks, and each pair of blocks forms a tile that any task can process. Rows are sorted by
    tile, then by ``sort_cols``. ``side`` is 0 or 1 for the two blocks of a tile, and 2 in a single-block tile.
    """
    n_blocks = ceil(col("size") / block_size)
    block_pairs = postings.withColumn(
        "own", pmod(xxhash64("member"), n_blocks)
    ).withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    tiled = block_pairs.withColumns(
        {
            "tile": xxhash64(
                "key", "size", least("own", "other"), greatest("own", "other")
            ),
            "side": expr(
                "CASE WHEN own < other THEN 0Y WHEN own > other THEN 1Y ELSE 2Y END"
            ),
        }
    )
    return (
        tiled.drop("key", "size", "own", "other")
        .repartition("tile")
        .sortWithinPartitions("tile", *sort_cols)
    )
