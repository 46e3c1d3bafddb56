"""Exact-size stratified sampling without sorting or shuffling entire strata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    lit,
    log2,
    row_number,
    signum,
    struct,
    xxhash64,
)

from landfall.operators.histograms import add_cumulative_counts
from landfall.runtime.scratch import materialize


def stratified_sample(
    scan_df: DataFrame, strata: Sequence[str], inverse_rate: int, seed: int
) -> DataFrame:
    """Sample ``ceil(n / inverse_rate)`` of the n rows in each stratum of a Parquet scan, without replacement.

    Each row is hashed on the seed, its stratum and its file position, so duplicates are sampled independently and
    a retried task selects the same rows. The rows with the lowest hashes are selected.

    The first pass counts hashes in buckets that narrow toward the expected cutoff. The second accepts all buckets
    below the actual cutoff and ranks only the boundary bucket, whose row count is about the square root of the
    stratum's sample size.
    """
    position = ("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    distance = col("_lot") / 2.0**64 + 0.5 - 1 / inverse_rate
    bucket = coalesce(
        signum(distance) * (ceil(log2(F.abs(distance))) + 1100), lit(0)
    ).cast("int")
    hashed = scan_df.withColumn(
        "_lot", xxhash64(lit(seed), *strata, *position)
    ).withColumn("_band", bucket)

    bucket_counts = add_cumulative_counts(
        hashed.groupBy(*strata, "_band").count(), strata, "_band"
    )
    rows_needed = expr(
        f"(total + {inverse_rate - 1}) DIV {inverse_rate} - (reached - count)"
    )
    cutoffs = materialize(
        bucket_counts.filter(rows_needed.between(1, col("count"))).select(
            struct(*strata).alias("_stratum"),
            col("_band").alias("_last_band"),
            rows_needed.alias("_places"),
        )
    )

    candidates = hashed.join(
        cutoffs, [col(name).eqNullSafe(col("_stratum")[name]) for name in strata]
    )
    candidates = materialize(candidates.filter("_band <= _last_band").drop("_stratum"))
    boundary = candidates.filter("_band = _last_band").withColumn(
        "_place", row_number().over(Window.partitionBy(*strata).orderBy("_lot"))
    )
    sampled = candidates.filter("_band < _last_band").unionByName(
        boundary.filter("_place <= _places").drop("_place")
    )
    return sampled.select(*scan_df.columns)
