"""Incrementally load SAS files into the regular fact table as they are delivered.

A ledger stores each file's receipt and allocated ID range. Each micro-batch deletes the fact rows of the files it
supersedes, plus those of its own files if it is a retry, and then appends its rows. Only month partitions containing
those IDs are rewritten; usually there are none and the batch is a plain append.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from landfall.cleaning.arrivals import cleaned
from landfall.operators.stacking import union_and_sum
from landfall.plans.deliveries import land_delivery, landing_path
from landfall.plans.dimensions import extend_time_dimension
from landfall.plans.loading import next_id
from landfall.runtime.files import Folder
from landfall.runtime.scratch import materialize, workspace
from landfall.runtime.session import run_in_parallel
from landfall.runtime.writing import write_parquet
from landfall.sources.sas import get_latest_receipts, read_landing
from landfall.sources.tables import read_source
from landfall.streaming.inbox import Inbox, replay
from landfall.warehouse.constraints import is_rejected, get_rejected_rows
from landfall.warehouse.lineage import (
    allocate_ids,
    get_allocated_blocks,
    id_block,
    loaded_rows,
    with_ids,
)
from landfall.warehouse.model import FACT, MONTH_COLUMNS
from landfall.warehouse.partitions import partition_folder, list_partition_folders
from landfall.warehouse.spec import ID
from landfall.warehouse.store import Warehouse

# Retained rows are staged here before a partition rewrite. The list of months is written last and cleared on commit.
_REWRITE = "_rewrite"
_ROWS = "rows"
_MONTHS = "months"


def _read_ledger(warehouse: Warehouse) -> DataFrame:
    """Read the receipts of all delivered files, each with its ``first_id`` and the ``batch`` that ingested it."""
    return warehouse.spark.read.parquet(warehouse.path("receipts"))


def _register_batch(warehouse: Warehouse, files: DataFrame, batch: int) -> None:
    """Land a batch and record it in the ledger, allocating IDs above any already stored or allocated."""
    receipts = land_delivery(warehouse, files, f"stream-{batch}").receipts
    ledger_entries = allocate_ids(warehouse, receipts, next_id(warehouse, FACT))
    write_parquet(ledger_entries, warehouse.batch_path(batch, "receipts"))


def _commit_rewrite(warehouse: Warehouse) -> None:
    """Commit any staged partition rewrite to the fact table. An interrupted commit can be retried without data loss."""
    staging_dir = warehouse.root / _REWRITE
    if staging_dir.has(_MONTHS) and (months := staging_dir.read(_MONTHS).split()):
        warehouse.replace_partitions(
            FACT, months, warehouse.spark.read.parquet(warehouse.path(_REWRITE, _ROWS))
        )
        staging_dir.write(_MONTHS)


def _delete_file_rows(warehouse: Warehouse, files: DataFrame) -> None:
    """Delete the fact rows loaded from ``files``, which are given as ledger entries."""
    min_id, max_id = files.selectExpr(
        "min(first_id)", "max(first_id + records)"
    ).first()
    if min_id is None:
        return
    fact_df = warehouse.read(FACT).select("*", id_block())
    id_blocks = materialize(get_allocated_blocks(files))
    # The ID range filter is pushed down to Parquet, whose statistics let the scan skip files from other loads.
    months = list_partition_folders(
        fact_df.filter(col(ID).between(min_id, max_id)).join(
            id_blocks, "block", "left_semi"
        ),
        MONTH_COLUMNS,
    )
    if months:
        retained_df = fact_df.filter(partition_folder(MONTH_COLUMNS).isin(months)).join(
            id_blocks, "block", "left_anti"
        )
        write_parquet(retained_df, warehouse.path(_REWRITE, _ROWS))
        (warehouse.root / _REWRITE).write(_MONTHS, " ".join(months))
        _commit_rewrite(warehouse)


def load_batch(warehouse: Warehouse, files: DataFrame, batch: int) -> None:
    """Idempotently load a micro-batch of files and delete the rows of the files they supersede.

    Batch loads may run between micro-batches, but not between an interrupted micro-batch and its retry.
    """
    _commit_rewrite(warehouse)
    is_retry = Folder(warehouse.spark, warehouse.batch_path(batch, "receipts")).has(
        "_SUCCESS"
    )
    if not is_retry:
        _register_batch(warehouse, files, batch)
    ledger = _read_ledger(warehouse)
    is_current_batch = col("batch") == batch

    with workspace(warehouse.spark) as materialize_temp:
        incoming_files = materialize_temp(
            get_latest_receipts(ledger).filter(is_current_batch)
        )
        superseded_files = get_latest_receipts(ledger.filter(~is_current_batch)).join(
            incoming_files, "file_name", "left_semi"
        )
        _delete_file_rows(
            warehouse,
            materialize_temp(
                superseded_files.unionByName(incoming_files)
                if is_retry
                else superseded_files
            ),
        )

        landed_df = read_landing(
            warehouse.spark, landing_path(warehouse, f"stream-{batch}")
        ).numbered
        arrivals = with_ids(cleaned(landed_df, "file_id", "record"), incoming_files)
        valid_df = arrivals.filter(~is_rejected(FACT))
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.append(FACT, valid_df),
            lambda: warehouse.set_aside(
                FACT, str(batch), get_rejected_rows(arrivals.drop(ID), FACT)
            ),
            lambda: extend_time_dimension(warehouse, valid_df),
        )


def delivery_report(warehouse: Warehouse) -> DataFrame:
    """Report each file name's delivery count, latest readable file, and that file's loaded and rejected row counts."""
    ledger = _read_ledger(warehouse)
    row_counts = union_and_sum(
        ["file_id"],
        loaded_rows(warehouse.read(FACT), ledger),
        warehouse.refused(FACT).selectExpr("file_id", "1 AS rejected_rows"),
    )
    return (
        ledger.groupBy("file_name")
        .agg(count("*").alias("deliveries"))
        .join(get_latest_receipts(ledger), "file_name", "left")
        .join(row_counts, "file_id", "left")
        .select("file_name", "deliveries", "file_id", "loaded_rows", "rejected_rows")
        .fillna(0, ["loaded_rows", "rejected_rows"])
    )


def load_new_deliveries(inbox: Inbox, bare_files: bool = False) -> DataFrame:
    """Load new files into the warehouse in the job directory and report on all deliveries to date.

    The inbox receives Parquet tables of deliveries or, if ``bare_files`` is set, raw SAS files.
    """
    files = inbox.read_bare_files() if bare_files else inbox.read("arrival_files")
    warehouse = Warehouse(inbox.spark, inbox.output("warehouse"))
    inbox.drain(files.writeStream.foreachBatch(partial(load_batch, warehouse)))
    return delivery_report(warehouse)


def stream_warehouse_load(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the delivered SAS files into a warehouse, and report on each file name."""
    return replay(
        read_source(spark, source_dir, "arrival_files"), load_new_deliveries, job_dir
    )
