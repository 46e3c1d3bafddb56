"""Append newly delivered arrivals to an output directory with exactly-once semantics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from landfall.cleaning.arrivals import cleaned
from landfall.functions.values import row_digest
from landfall.operators.keys import deduplicate_within_batches
from landfall.sources.tables import read_source
from landfall.streaming.inbox import Inbox, replay
from landfall.warehouse.model import MONTH_COLUMNS

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _append_to_file_sink(
    inbox: Inbox, df: DataFrame, default_conf: Mapping[str, str] | None = None
) -> DataFrame:
    """Append the stream to a Parquet file sink and return the sink's contents.

    The sink logs each batch's committed files, so readers never see files from a failed attempt.
    """
    path = inbox.output("arrivals")
    inbox.drain(df.writeStream.format("parquet").option("path", path), default_conf)
    return inbox.spark.read.schema(df.schema).parquet(path)


def publish_new_arrivals(inbox: Inbox) -> DataFrame:
    """Clean the new files and append all their rows."""
    return _append_to_file_sink(inbox, cleaned(inbox.read("arrivals")))


def publish_first_copies(inbox: Inbox) -> DataFrame:
    """Clean the new files and append their rows, deduplicated across all batches.

    A duplicate can arrive at any time, so state cannot be evicted by a watermark. Because state grows with the
    data, it holds row digests, stored off-heap in RocksDB with changelog checkpointing. Prefixing the key with
    the month improves locality for the active entries.
    """
    arrivals_df = deduplicate_within_batches(cleaned(inbox.read("arrivals")))
    deduped_df = arrivals_df.withColumn(
        "digest", row_digest(*arrivals_df.columns)
    ).dropDuplicates([*MONTH_COLUMNS, "digest"])
    return _append_to_file_sink(inbox, deduped_df.drop("digest"), _ROCKSDB_STATE_CONF)


def stream_clean_arrivals(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the landed arrivals into a directory of cleaned rows, processing each file exactly once."""
    return replay(
        read_source(spark, source_dir, "arrivals"),
        publish_new_arrivals,
        job_dir,
        idle_run=True,
    )


def stream_distinct_arrivals(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the landed arrivals into a directory of cleaned, deduplicated rows."""
    return replay(
        read_source(spark, source_dir, "arrivals"), publish_first_copies, job_dir
    )
