"""Ingest a batch of files by path and return an ingestion receipt for each file."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from landfall.functions.values import quoted
from landfall.operators.stacking import union_with_source, union_and_sum
from landfall.runtime.session import run_in_parallel
from landfall.sources.delimited import land_feed_from_disk
from landfall.sources.feeds import FEEDS
from landfall.sources.landing import Paths, read_delivered_files
from landfall.sources.sas import land_sas

SAS_FEED = "sas"
_TEXT_FEEDS = {feed.name: feed for feed in FEEDS}
FEED_NAMES = (SAS_FEED, *_TEXT_FEEDS)


def _receipt_metrics(df: DataFrame) -> DataFrame:
    """Compute the per-row metrics that are summed into each file's receipt."""
    dtypes = {quoted(name): dtype for name, dtype in df.drop("file_id").dtypes}
    non_null_count = " + ".join(f"int({column} IS NOT NULL)" for column in dtypes)
    length = " + ".join(
        f"nvl(length({column}), 0L)"
        for column, dtype in dtypes.items()
        if dtype == "string"
    )
    return df.selectExpr(
        "file_id",
        "1 AS landed_rows",
        f"{non_null_count} AS filled_cells",
        f"{length} AS text_length",
    )


def _land_feed(
    spark: SparkSession, feed: str, paths: Paths, landing_dir: str
) -> DataFrame:
    files = read_delivered_files(spark, paths)
    if feed == SAS_FEED:
        landing = land_sas(files, landing_dir)
        failure_status = "unreadable"
        rows = landing.records
        errors = landing.receipts.selectExpr(
            "file_id", "0 AS rejected_lines", "int(problem IS NOT NULL) AS failed"
        )
    else:
        landing = land_feed_from_disk(spark, paths, _TEXT_FEEDS[feed], landing_dir)
        failure_status = "bad_header"
        rows = landing.rows
        errors = landing.rejected.selectExpr(
            "file_id",
            "int(line_number > 1) AS rejected_lines",
            "int(line_number = 1) AS failed",
        )
    counts = union_and_sum(["file_id"], _receipt_metrics(rows), errors)
    status = when(col("failed") > 0, failure_status).otherwise("landed").alias("status")
    totals = (
        coalesce(name, lit(0)).alias(name)
        for name in counts.drop("file_id", "failed").columns
    )
    return files.join(counts, "file_id", "left").select(
        "file_id", "file_name", col("size").alias("size_bytes"), status, *totals
    )


def land_files(
    spark: SparkSession, feed_paths: Mapping[str, Paths], landing_dir: str
) -> DataFrame:
    """Ingest each feed's files into ``<landing_dir>/<feed>``, overwriting its previous output.

    ``feed_paths`` maps a subset of ``FEED_NAMES`` to paths. Files of any size are read directly from storage. A bad
    file does not block the others; it is quarantined with its error, as are rejected lines. Returns one receipt per
    file, computed from the written output: ``feed, file_id, file_name, size_bytes``, ``status`` (``landed``,
    ``unreadable`` or ``bad_header``), ``landed_rows``, ``filled_cells``, ``text_length`` and ``rejected_lines``.
    """
    if not feed_paths or feed_paths.keys() - FEED_NAMES:
        raise ValueError(
            f"Name the files of at least one of these feeds, and of no other: {', '.join(FEED_NAMES)}"
        )
    actions = (
        partial(_land_feed, spark, feed, paths, f"{landing_dir}/{feed}")
        for feed, paths in feed_paths.items()
    )
    return union_with_source(
        dict(zip(feed_paths, run_in_parallel(spark, *actions))), "feed"
    )
