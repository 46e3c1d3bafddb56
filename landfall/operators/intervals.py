"""Temporal joins: as-of joins and point-in-interval range joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, log2, struct


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Left-join each row to the latest version of its key where ``since <= at``.

    Rows and versions are unioned and sorted by time per key, so each row matches at most one version. Each key is
    a single window partition, so pre-aggregate large tables by key and time.
    """
    version_cols = [name for name in versions.columns if name != key]
    changes = versions.dropna(subset=[key, since]).select(
        key, col(since).alias(at), struct(*version_cols).alias("_version")
    )
    is_left = col("_version").isNull()
    window = (
        Window.partitionBy(key)
        .orderBy(at, is_left)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(changes, allowMissingColumns=True)
        .withColumn("_in_force", F.last("_version", ignorenulls=True).over(window))
        .filter(is_left)
        .select(*df.columns, "_in_force.*")
    )


def range_join_points(
    intervals: DataFrame, first: str, last: str, points: DataFrame, point_col: str
) -> DataFrame:
    """Match each interval to the 32-bit integer points from ``first`` to ``last`` inclusive, using an equi-join.

    Points are assigned to bins of size 1, 4, 16 and so on. Each interval uses the smallest bin size that is at least
    its length, so it joins on only one or two bins regardless of how long it is.
    """
    length = col(last).cast("bigint") - col(first) + 1
    binned_intervals = (
        intervals.filter(length > 0)
        .withColumn("_bits", (ceil(log2(length) / 2) * 2).cast("int"))
        .withColumn(
            "_bin",
            expr(
                f"explode(sequence(bigint({first}) >> _bits, bigint({last}) >> _bits))"
            ),
        )
    )
    binned_points = points.withColumn(
        "_bits", expr("explode(sequence(0, 34, 2))")
    ).withColumn("_bin", expr(f"bigint({point_col}) >> _bits"))
    return (
        binned_intervals.join(binned_points, ["_bits", "_bin"])
        .filter(col(point_col).between(col(first), col(last)))
        .drop("_bits", "_bin")
    )
