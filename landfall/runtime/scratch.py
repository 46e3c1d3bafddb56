"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from landfall.runtime.files import Folder
from landfall.runtime.session import is_local, session_defaults
from landfall.runtime.writing import materialize_parquet

_MAX_BUCKETS = 100_000
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

Materializer = Callable[[DataFrame], DataFrame]
"""Computes a DataFrame once and returns a scan of the stored result."""


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return spark.sparkContext.getCheckpointDir()


@cache
def _session_folder(spark: SparkSession) -> Folder:
    return Folder(spark, _get_checkpoint_dir(spark)).create_transient(
        f"landfall-{uuid4().hex}"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return f"{_session_folder(spark).path}/{prefix}-{uuid4().hex[:16]}"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes delete their shuffle files on completion instead of at garbage collection."""
    return session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read the result back.

    Besides truncating lineage, this gives the planner accurate size statistics: a join then broadcasts the result
    only if it is below ``spark.sql.autoBroadcastJoinThreshold``, and can otherwise split skewed partitions.
    """
    with shuffle_cleanup(rows.sparkSession):
        return materialize_parquet(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a scoped ``materialize`` function for large intermediate results, which are deleted on context exit."""
    with _session_folder(spark).temporary(f"work-{uuid4().hex[:16]}") as folder:

        def materialize_in_workspace(rows: DataFrame) -> DataFrame:
            with shuffle_cleanup(spark):
                return materialize_parquet(
                    rows, f"{folder.path}/{uuid4().hex[:16]}", compression="zstd"
                )

        yield materialize_in_workspace


@dataclass(frozen=True)
class IndexedRows:
    """Materialized ``rows``, each with a unique row ID (``address``) and a ``shard`` derived from it."""

    rows: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Join on ``address``, shuffling only ``requests``, regardless of its size, and never the stored rows."""
        sharded_requests = requests.withColumn("shard", _shard_from_address())
        return self.rows.join(
            sharded_requests.hint("shuffle_hash"), ["shard", "address"]
        ).drop("shard")


def _shard_from_address() -> Column:
    """Extract the partition ID from the ``monotonically_increasing_id`` value in ``address``."""
    return shiftright("address", 33)


@contextmanager
def addressed(rows: DataFrame) -> Iterator[IndexedRows]:
    """Index wide rows and store them in a table bucketed by source partition ID, dropping it on context exit."""
    spark = rows.sparkSession
    table_name = f"landfall_rows_{uuid4().hex[:16]}"
    indexed = rows.withColumn("address", monotonically_increasing_id()).withColumn(
        "shard", _shard_from_address()
    )
    num_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS)
    writer = indexed.write.bucketBy(num_buckets, "shard").option("compression", "zstd")
    with _session_folder(spark).temporary(table_name) as folder, session_defaults(
        spark, _BUCKETED_JOIN_CONF
    ):
        with shuffle_cleanup(spark):
            writer.saveAsTable(table_name, "parquet", path=folder.uri())
        try:
            yield IndexedRows(spark.table(table_name))
        finally:
            spark.sql(f"DROP TABLE {table_name}")
