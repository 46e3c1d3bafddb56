"""Read a directory of incoming files as a checkpointed stream."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from landfall.runtime.files import Folder
from landfall.runtime.scratch import scratch_path
from landfall.runtime.session import is_local, session_defaults
from landfall.runtime.writing import write_parquet
from landfall.sources.landing import as_deliveries, write_by_part, select_file_metadata
from landfall.sources.tables import SCHEMAS, ddl


@dataclass(frozen=True)
class Inbox:
    """A file source at ``path``. ``job_dir`` stores one job's checkpoint and output, which must be kept together."""

    spark: SparkSession
    path: str
    job_dir: str
    files_per_batch: int = 10_000

    def output(self, name: str) -> str:
        return f"{self.job_dir}/{name}"

    def _reader(self, schema: str) -> DataStreamReader:
        # By default, Spark skips files more than a week older than the newest, such as a late-arriving copy.
        return self.spark.readStream.schema(schema).options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )

    def read(self, table_name: str) -> DataFrame:
        """Stream Parquet files with the declared schema of the raw table ``table_name``."""
        return self._reader(ddl(SCHEMAS[table_name])).parquet(self.path)

    def read_bare_files(self) -> DataFrame:
        """Stream files of any format as a delivery table. Each path is read once, so redeliver to a new subdirectory."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return as_deliveries(
            select_file_metadata(
                self._reader(schema).format("binaryFile").load(self.path)
            )
        )

    def drain(
        self, writer: DataStreamWriter, conf_defaults: Mapping[str, str] | None = None
    ) -> None:
        """Process all available new files, then stop. ``conf_defaults`` apply to this query only."""
        conf_defaults = dict(conf_defaults or {})
        if is_local(self.spark):
            # State partitions are never coalesced, and Spark's default of 200 has no benefit in local mode.
            conf_defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with session_defaults(self.spark, conf_defaults):
            query = (
                writer.option("checkpointLocation", self.output("checkpoint"))
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


StreamJob = Callable[[Inbox], DataFrame]
"""A job that processes all new files in an inbox and returns its current output."""


def replay(
    history_df: DataFrame,
    job: StreamJob,
    job_dir: str | None = None,
    idle_run: bool = False,
) -> DataFrame:
    """Backfill a new job from a Parquet scan, delivering the data in two parts with a restart in between.

    Deliver later files to ``<job_dir>/inbox``. Without ``job_dir``, this is a trial run in a scratch directory.
    If ``idle_run`` is set, the job runs once more with no new files, simulating a scheduled run.
    """
    spark = history_df.sparkSession
    job_dir = job_dir or scratch_path(spark, "stream")
    inbox = Inbox(spark, f"{job_dir}/inbox", job_dir)
    staging_dir = Folder(spark, inbox.output("history"))
    inbox_dir = Folder(spark, inbox.path)
    if inbox_dir.names():
        raise FileExistsError(f"The job in {job_dir} has already been started")
    write_by_part(
        history_df,
        pmod(xxhash64("_metadata.file_name", "_metadata.row_index"), 2),
        staging_dir.path,
    )
    for partition in ("part=0", "part=1"):
        if not staging_dir.has(partition):
            write_parquet(history_df.limit(0), (staging_dir / partition).path)
        (staging_dir / partition).move_to(inbox_dir / partition.replace("=", "-"))
        output_df = job(inbox)
    return job(inbox) if idle_run else output_df
