"""Read text files of any size as numbered lines, using multiple tasks per file."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from landfall.runtime.scratch import materialize
from landfall.sources.landing import Paths, file_id, read_delivered_files


def numbered_lines(spark: SparkSession, paths: Paths, header: bytes = b"") -> DataFrame:
    """Return ``file_id, line_number, content, has_header`` for every line in the given files, directories or globs.

    Line numbers start at 1. The LF or CRLF terminator, optional on the last line, is stripped; all other bytes are
    preserved. An empty file yields one empty line. ``has_header`` is true if the file's first line equals ``header``.

    A first pass counts the lines in each file split so that the second pass can number them without a shuffle.
    """
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        file_id("_metadata.file_path"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_size").alias("size"),
        monotonically_increasing_id().alias("place"),
        col("value").cast("binary").alias("content"),
    )
    split_stats = lines.groupBy("file_id", "split", "size").agg(
        count("*").alias("lines"),
        F.sum(length("content") + 1).alias("bytes"),
        F.min("place").alias("first"),
        F.min(when(col("content") == header, col("place"))).alias("bare_header"),
        F.min(when(col("content") == header + b"\r", col("place"))).alias(
            "header_with_return"
        ),
    )
    # Spark's reader does not expose a byte order mark (BOM) or a missing final LF, so infer both from the file size.
    file_window = Window.partitionBy("file_id")
    running_window = Window.partitionBy("file_id").orderBy("split")
    size_diff = col("size") - F.sum("bytes").over(file_window)
    num_terminated_lines = F.sum("lines").over(file_window) - size_diff.isin(
        -1, 2
    ).cast("int")
    starts_with_header = expr(
        "first <=> bare_header OR first <=> header_with_return AND ended_lines > 0"
    )
    splits = split_stats.withColumns(
        {"marked": size_diff.isin(2, 3), "ended_lines": num_terminated_lines}
    ).select(
        "file_id",
        "split",
        "marked",
        "ended_lines",
        (F.sum("lines").over(running_window) - col("lines") - col("first") + 1).alias(
            "shift"
        ),
        (first(starts_with_header).over(running_window) & ~col("marked")).alias(
            "has_header"
        ),
    )

    ends_with_crlf = "line_number <= ended_lines AND substring(content, -1) = X'0D'"
    numbered_df = (
        lines.join(materialize(splits), ["file_id", "split"])
        .withColumn("line_number", col("place") + col("shift"))
        .withColumn(
            "content",
            expr(f"substring(content, 1, length(content) - int({ends_with_crlf}))"),
        )
        .withColumn(
            "content",
            expr("IF(marked AND line_number = 1, X'EFBBBF' || content, content)"),
        )
        .select("file_id", "line_number", "content", "has_header")
    )
    empty_files = read_delivered_files(spark, paths).filter("size = 0")
    return numbered_df.union(
        empty_files.select("file_id", lit(1), lit(b""), lit(False))
    )
