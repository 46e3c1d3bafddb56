"""Incrementally refresh derived tables from new filings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from landfall.cleaning.arrivals import read_cleaned_arrivals
from landfall.operators.keys import get_latest_per_key
from landfall.runtime.scratch import scratch_path, workspace
from landfall.runtime.session import run_in_parallel
from landfall.warehouse.constraints import get_valid_rows, get_rejected_rows
from landfall.warehouse.model import (
    CURRENT_ARRIVALS,
    FILING_ORDER,
    MONTH_COLUMNS,
    RECORD_KEY,
)
from landfall.warehouse.partitions import VersionedTable, list_partition_folders
from landfall.warehouse.store import Warehouse, WarehouseTarget, open_warehouse
from landfall.warehouse.versions import SummaryTable


def current_arrivals(warehouse: Warehouse) -> VersionedTable:
    """Return the table that holds the current version of each record."""
    return VersionedTable(
        warehouse.spark, warehouse.path(CURRENT_ARRIVALS.name), CURRENT_ARRIVALS
    )


def upsert_rows(
    existing_df: DataFrame, filings_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Upsert filings into the existing rows, keeping the latest record per key.

    ``keys_df`` holds the filings' keys. Existing rows with other keys skip deduplication and are returned unchanged.
    """
    join_keys = list(RECORD_KEY)
    candidates_df = existing_df.join(keys_df, join_keys, "left_semi").unionByName(
        filings_df
    )
    return existing_df.join(keys_df, join_keys, "left_anti").unionByName(
        get_latest_per_key(candidates_df, join_keys, FILING_ORDER)
    )


def merge_filings(warehouse: Warehouse, filings_df: DataFrame, batch: str) -> None:
    """Upsert cleaned filings into the current arrivals table, quarantining those with an incomplete key.

    Only the affected month partitions are read, and their new versions are written alongside the old ones,
    so an interrupted merge loses no data. Batches are idempotent and may be applied in any order.
    """
    table = current_arrivals(warehouse)
    valid_df = get_valid_rows(filings_df, CURRENT_ARRIVALS)

    def merge() -> None:
        with workspace(warehouse.spark) as persist:
            # Materializing the keys tells Spark their size, so it broadcasts them when the batch is small.
            keys_df = persist(valid_df.select(*RECORD_KEY).distinct())
            partitions = list_partition_folders(keys_df, MONTH_COLUMNS)
            table.replace(
                partitions, upsert_rows(table.read(partitions), valid_df, keys_df)
            )

    rejected_df = get_rejected_rows(filings_df, CURRENT_ARRIVALS)
    run_in_parallel(
        warehouse.spark,
        merge,
        lambda: warehouse.set_aside(CURRENT_ARRIVALS, batch, rejected_df),
    )


def add_to_dashboard(
    dashboard: SummaryTable, run_number: int, filings_df: DataFrame
) -> None:
    """Add new filings to the counts per arrival date and state, with no cutoff for late-arriving data."""
    keys = ["start_time", "i94addr"]
    grouped = filings_df.filter("start_time IS NOT NULL").groupBy(*keys)
    dashboard.add(
        run_number,
        grouped.agg(count("*").alias("arrivals"), count("depdate").alias("departed")),
        keys,
    )


def _filed_before(cutoff_date: str) -> Column:
    return col("dtadfile").isNotNull() & (col("dtadfile") < cutoff_date)


def upsert_refiled_arrivals(
    spark: SparkSession,
    source_dir: str,
    target: WarehouseTarget = None,
    recent_from: str = "20160101",
) -> DataFrame:
    """Upsert historical filings, then recent ones, and return the current version of every record."""
    warehouse = open_warehouse(spark, target)
    filings_df = read_cleaned_arrivals(spark, source_dir)
    merge_filings(
        warehouse, filings_df.filter(_filed_before(recent_from)), batch="history"
    )
    merge_filings(
        warehouse, filings_df.filter(~_filed_before(recent_from)), batch="recent"
    )
    return current_arrivals(warehouse).read().select(*RECORD_KEY, *FILING_ORDER)


def refresh_daily_dashboard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    filing_day: str = "20161230",
) -> DataFrame:
    """Refresh the dashboard in three incremental runs (the backlog, ``filing_day``, the rest) and return it."""
    dashboard = SummaryTable(spark, output_dir or scratch_path(spark, "dashboard"))
    filings_df = read_cleaned_arrivals(spark, source_dir)
    is_backlog = _filed_before(filing_day)
    is_filing_day = col("dtadfile").eqNullSafe(filing_day)
    for run_number, is_new in enumerate(
        (is_backlog, is_filing_day, ~is_backlog & ~is_filing_day), start=1
    ):
        add_to_dashboard(dashboard, run_number, filings_df.filter(is_new))
    return dashboard.read()
