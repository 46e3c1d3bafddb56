"""Lookup joins that enrich a large table without changing its row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def deduplicate_lookup(
    lookup: DataFrame, code: str = "code", label: str = "label"
) -> DataFrame:
    """Return one ``code, label`` row per code, keeping the first label in code point order."""
    return lookup.groupBy(col(code).alias("code")).agg(F.min(label).alias("label"))


def attach_label(
    rows: DataFrame, column: str, labels: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with the label for ``column``, or null. ``labels`` comes from ``deduplicate_lookup``.

    No join hint is used: Spark broadcasts the lookup table when its files are below the session's threshold. Above
    that, skew join optimization applies only if the lookup table has its own shuffle. Joining on a derived copy of
    the code prevents Spark from reusing the aggregation's shuffle.
    """
    labels = labels.select(
        when(col("label").isNotNull(), col("code")).alias("_code"),
        col("label").alias(name),
    )
    return rows.join(labels, col(column) == col("_code"), "left").drop("_code")


def attach_listed_code(
    rows: DataFrame, column: str, labels: DataFrame, name: str, other: str
) -> DataFrame:
    """Copy ``column`` to column ``name``, replacing non-null codes that have no label in ``labels`` with ``other``."""
    is_unmatched = col(column).isNotNull() & col("_label").isNull()
    return (
        attach_label(rows, column, labels, "_label")
        .withColumn(name, when(is_unmatched, other).otherwise(col(column)))
        .drop("_label")
    )
