"""Shared ingestion helpers for listing delivered files, repartitioning scans and writing landed output."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from landfall.runtime.writing import write_parquet

Paths = str | list[str]
"""One or more file paths, directories or glob patterns."""


def _normalize_uri(path_col: str) -> Column:
    """Normalize URIs that have no host, which Spark renders with either one slash or three."""
    return replace(col(path_col), lit(":///"), lit(":/"))


def file_id(path_col: str) -> Column:
    """Hash a file's normalized URI into an ID that is stable across runs."""
    return xxhash64(_normalize_uri(path_col)).alias("file_id")


def as_deliveries(files: DataFrame) -> DataFrame:
    """Convert a listing from Spark's binary file source to ``file_id, file_name, received_at, path, size``."""
    encoded_name = replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    return files.select(
        file_id("path"),
        url_decode(encoded_name).alias("file_name"),
        col("modificationTime").alias("received_at"),
        "path",
        coalesce("length", lit(0)).alias("size"),
        *files.drop("path", "modificationTime", "length").columns,
    )


def select_file_metadata(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns ``as_deliveries`` needs. Files are only opened if ``extra_cols`` includes ``content``."""
    return df.select(
        _normalize_uri("_metadata.file_path").alias("path"),
        "modificationTime",
        "length",
        *extra_cols,
    )


def scan_files(spark: SparkSession, paths: Paths) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def read_delivered_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List files of any size as deliveries. Empty files, which scans skip, are included with a null ``received_at``."""
    files = scan_files(spark, paths)
    listed_paths = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    return as_deliveries(
        listed_paths.select(_normalize_uri("path").alias("path")).join(
            select_file_metadata(files).distinct(), "path", "left"
        )
    )


def repartition_if_few_splits(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` if there are too few input splits to use all cores for decoding.

    Large inputs already have enough splits and are not shuffled.
    """
    min_partitions = 2 * df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= min_partitions else df.repartition(*keys)


def write_by_part(df: DataFrame, partition_expr: Column, path: str) -> None:
    """Write one partition under ``path`` per value of ``partition_expr``, decoding the input only once.

    Overwrites existing output. Reads of ``path`` that filter on the ``part`` column benefit from partition pruning.
    """
    write_parquet(df.withColumn("part", partition_expr), path, partition_by=["part"])
