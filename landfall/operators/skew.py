"""Skew mitigation for window functions over hot partition keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from landfall.functions.values import quoted

# A hot key is detectable once it fills 1/16 of an average partition, and few other keys then share its hash bucket.
_SLOTS_PER_PARTITION = 16


def preaggregate_skewed_keys(df: DataFrame, key: str) -> DataFrame:
    """Collapse duplicate rows only where ``key`` is skewed. ``copies`` counts the input rows behind each output row.

    Aggregating every row would shuffle the whole table, for little gain when duplicates are rare. Instead, a first
    scan counts rows per hash bucket of the key, and only buckets over twice the average size are shuffled.
    Those need a separate scan, so ``df`` is read two or three times and must be deterministic.
    """
    num_buckets = _SLOTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(F.hash(key), lit(num_buckets))
    bucket_counts = df.groupBy(bucket.alias("slot")).count()
    avg_count = bucket_counts.agg(F.sum("count") / num_buckets).scalar()
    is_skewed = bucket.isin(
        [
            row.slot
            for row in bucket_counts.filter(col("count") > 2 * avg_count).collect()
        ]
    )
    aggregated = (
        df.filter(is_skewed)
        .groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("copies"))
    )
    return df.filter(~is_skewed).withColumn("copies", lit(1)).unionByName(aggregated)
