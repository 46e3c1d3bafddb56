"""Streaming counts of open stays that are corrected when records are refiled.

A streaming aggregation cannot retract rows it has already counted. Instead, each batch logs the filings that
became current and converts them to deltas: +1 for the new version and -1 for the version it replaces.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from landfall.cleaning.arrivals import cleaned
from landfall.functions.values import all_not_null
from landfall.runtime.files import Folder
from landfall.runtime.scratch import workspace
from landfall.runtime.writing import materialize_parquet
from landfall.sources.tables import read_source
from landfall.streaming.inbox import Inbox, replay
from landfall.warehouse.model import FILING_ORDER, MONTH_COLUMNS, RECORD_KEY, STAGING
from landfall.warehouse.partitions import VersionedTable, list_partition_folders
from landfall.warehouse.spec import Field, TableSpec
from landfall.warehouse.versions import SummaryTable

# Partition each month into cicid ranges of about four million; values past the last range fall into that range.
_KEY_RANGE_SQL = "int(least(greatest(shiftright(cicid, 22), 0), 1023))"
_FIELDS = {field.name: field for field in STAGING.fields}
_VERSION_FIELDS_DDL = ", ".join(
    f"{name}: {_FIELDS[name].type}" for name in FILING_ORDER
)
_VERSIONS_SPEC = TableSpec(
    name="versions",
    fields=(
        *map(_FIELDS.get, RECORD_KEY),
        Field("version", f"struct<{_VERSION_FIELDS_DDL}>"),
        Field("key_range", "int"),
    ),
    partitioned_by=(*MONTH_COLUMNS, "key_range"),
)


def _newest(versions_df: DataFrame) -> DataFrame:
    latest_df = versions_df.groupBy(*RECORD_KEY).agg(F.max("version").alias("version"))
    return latest_df.withColumn("key_range", expr(_KEY_RANGE_SQL))


class _VersionLog:
    """A compacted table with one version per record, plus a changelog compacted every ``compact_every`` batches.

    The changelog rotates through a fixed set of directories.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int):
        folder = Folder(spark, root)
        if not folder.has("compact_every"):
            folder.write("compact_every", str(compact_every))
        self._spark = spark
        self._root = root
        self._compact_every = int(folder.read("compact_every"))
        self._compacted = VersionedTable(spark, f"{root}/compacted", _VERSIONS_SPEC)

    def _recent(self, num_batches: int) -> DataFrame:
        paths = [f"{self._root}/recent/{offset}" for offset in range(num_batches)]
        return (
            self._spark.read.schema(_VERSIONS_SPEC.ddl).parquet(*paths)
            if paths
            else _VERSIONS_SPEC.no_rows(self._spark)
        )

    def before(self, batch: int, incoming_df: DataFrame) -> DataFrame:
        """Return the versions logged by earlier batches, compacting the log first if it is due.

        The result covers at least the partitions of ``incoming_df`` and excludes failed attempts at this batch.
        """
        cycle, offset = divmod(batch, self._compact_every)
        if self._compacted.version() < cycle:
            recent_df = self._recent(self._compact_every)
            affected = list_partition_folders(recent_df, _VERSIONS_SPEC.partitioned_by)
            self._compacted.replace(
                affected, _newest(self._compacted.read(affected).unionByName(recent_df))
            )
        partitions = (
            list_partition_folders(incoming_df, _VERSIONS_SPEC.partitioned_by)
            if cycle
            else []
        )
        return self._compacted.read(partitions).unionByName(self._recent(offset))

    def add(self, batch: int, changes_df: DataFrame) -> DataFrame:
        """Write a batch's changes to the log and return a DataFrame that reads them back."""
        return materialize_parquet(
            changes_df, f"{self._root}/recent/{batch % self._compact_every}"
        )


def _detect_changes(incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return incoming versions newer than all logged ones, with the previous version, if any, in ``replaced``."""
    keys = list(RECORD_KEY)
    matched_df = history_df.join(incoming_df, keys, "left_semi")
    joined_df = incoming_df.join(
        matched_df.groupBy(keys).agg(F.max("version").alias("replaced")), keys, "left"
    )
    return joined_df.filter("replaced IS NULL OR version > replaced")


def _compute_count_deltas(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.selectExpr(
            "inline(array((version AS filing, 1 AS sign), (replaced AS filing, -1 AS sign)))"
        )
        .filter("filing IS NOT NULL")
        .groupBy("filing.i94addr")
        .agg(
            F.sum("sign").alias("records"),
            expr("sum(IF(filing.depdate IS NULL, sign, 0))").alias("open_stays"),
        )
    )


def _apply_batch(
    log: _VersionLog, counts: SummaryTable, filings: DataFrame, batch: int
) -> None:
    with workspace(filings.sparkSession) as materialize:
        # Materializing gives Spark size statistics, so it broadcasts a small batch instead of shuffling the log.
        incoming_df = materialize(
            _newest(filings.withColumn("version", struct(*FILING_ORDER)))
        )
        changes_df = log.add(
            batch, _detect_changes(incoming_df, log.before(batch, incoming_df))
        )
    counts.add(batch, _compute_count_deltas(changes_df), ["i94addr"])


def track_open_stays(inbox: Inbox, compact_every: int = 8) -> DataFrame:
    """Maintain per-state counts of current records and of those with no departure date.

    The log is compacted to one version per record every ``compact_every`` batches. The interval is fixed by the
    job's first run.
    """
    log = _VersionLog(inbox.spark, inbox.output("versions"), compact_every)
    counts = SummaryTable(inbox.spark, inbox.output("summary"))
    filings = (
        cleaned(inbox.read("arrivals"))
        .filter(all_not_null(*RECORD_KEY))
        .select(*RECORD_KEY, *FILING_ORDER)
    )
    inbox.drain(filings.writeStream.foreachBatch(partial(_apply_batch, log, counts)))
    return counts.read().filter("records > 0").drop("last_run")


def stream_open_stays(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the landed arrivals into per-state counts of records and open stays."""
    arrivals_df = read_source(spark, source_dir, "arrivals")
    return replay(
        arrivals_df.select(*RECORD_KEY, *FILING_ORDER), track_open_stays, job_dir
    )
