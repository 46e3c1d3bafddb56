"""Duplicate key detection, orphan key detection and deduplication."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from landfall.functions.values import row_hash
from landfall.operators.profile import distinct_with_counts, value_counts
from landfall.operators.stacking import union_with_source


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of distinct rows (``variants``).

    Only the key and a 64-bit row hash are shuffled. Hash collisions matter only between rows with the same key.
    """
    return (
        distinct_with_counts(df.select(*key_cols, row_hash(*df.columns).alias("_hash")))
        .groupBy(*key_cols)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("variants"))
        .filter("row_count > 1")
    )


def anti_join_aggregate(aggregated: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows of ``aggregated`` with no match in ``lookup``, joining on all lookup columns.

    The outer join is deliberate. Spark would push an anti join below the aggregation, where it would process every
    source row and be skewed by hot keys.
    """
    flagged = lookup.distinct().withColumn("_listed", lit(True))
    return (
        aggregated.join(flagged, lookup.columns, "left")
        .filter("_listed IS NULL")
        .select(*aggregated.columns)
    )


def orphan_codes(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``column_name, value, row_count`` for codes missing from their lookup table, compared as strings.

    ``lookups`` maps columns of ``df`` to single-column tables. The input is scanned once and aggregated before the
    join, so frequent codes do not cause skew.
    """
    code_counts = value_counts(
        df.select(*(col(name).cast("string") for name in lookups)), list(lookups)
    )
    valid_codes = {
        name: codes.toDF("value").select(col("value").cast("string"))
        for name, codes in lookups.items()
    }
    return anti_join_aggregate(
        code_counts, union_with_source(valid_codes, "column_name")
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols`` with nulls lowest.

    The remaining columns break ties, so the result is independent of row order and duplicates. Partial aggregation
    reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *version_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(struct(*version_cols, *other_cols)).alias("_newest")
    )
    return latest.select(*key_cols, "_newest.*").select(*df.columns)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step, so it would send every duplicate of a row to the same task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
