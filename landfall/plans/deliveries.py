"""Load delivered SAS files by append, all-or-nothing per-file load or monthly partition overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from landfall.cleaning.arrivals import cleaned, read_cleaned_arrivals
from landfall.operators.stacking import union_and_sum
from landfall.plans.arrivals import (
    append_to_fact,
    publish_and_stage,
    replace_fact_months,
    stage_cleaned_arrivals,
)
from landfall.plans.dimensions import extend_time_dimension, rebuild_time
from landfall.plans.loading import next_id
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_in_parallel
from landfall.runtime.writing import materialize_parquet
from landfall.sources.sas import SasLanding, land_sas, get_latest_records
from landfall.sources.tables import read_source
from landfall.warehouse.constraints import is_rejected, reasons
from landfall.warehouse.gates import assert_tables_loaded
from landfall.warehouse.lineage import allocate_ids, loaded_rows, with_ids
from landfall.warehouse.model import FACT, MONTH_COLUMNS, STAGING, TIME
from landfall.warehouse.spec import ID
from landfall.warehouse.store import Warehouse, WarehouseTarget, open_warehouse

# Default batch name for a delivery's landed files and rejected rows.
DELIVERY = "delivery"


def landing_path(warehouse: Warehouse, batch: str) -> str:
    """Return the path of a batch's raw records and file receipts."""
    return warehouse.batch_path(batch, "landed", "arrivals")


def land_delivery(
    warehouse: Warehouse, files_df: DataFrame, batch: str = DELIVERY
) -> SasLanding:
    """Write a delivery's raw records to the landing area, recording the error for each unreadable file."""
    return land_sas(files_df, landing_path(warehouse, batch))


def append_delivery(
    warehouse: Warehouse, landing: SasLanding, batch: str = DELIVERY
) -> None:
    """Append a delivery's valid records to the fact table, update the time dimension and check both tables."""
    publish_and_stage(warehouse, cleaned(get_latest_records(landing)), batch)
    _, is_time_empty = run_in_parallel(
        warehouse.spark, lambda: append_to_fact(warehouse), warehouse.read(TIME).isEmpty
    )
    if is_time_empty:
        rebuild_time(warehouse)
    else:
        # Existing and staged dates together cover the fact table, so there is no need to scan it.
        extend_time_dimension(warehouse, warehouse.read(STAGING))
    assert_tables_loaded(warehouse, FACT, TIME)


def replace_delivered_months(
    warehouse: Warehouse, landing: SasLanding, batch: str = DELIVERY
) -> DataFrame:
    """Overwrite the month partitions a delivery covers and report the outcome for every month in the fact table."""
    publish_and_stage(warehouse, cleaned(get_latest_records(landing)), batch)
    existing_df = warehouse.read(FACT).selectExpr(*MONTH_COLUMNS, "1L AS rows_before")
    staged_df = warehouse.read(STAGING).selectExpr(*MONTH_COLUMNS, "1L AS delivered")
    before_df = materialize(union_and_sum(MONTH_COLUMNS, existing_df, staged_df))

    replace_fact_months(warehouse)
    rebuild_time(warehouse)

    daily_counts_df = warehouse.read(FACT).groupBy(*MONTH_COLUMNS, "start_time").count()
    after_df = daily_counts_df.selectExpr(
        *MONTH_COLUMNS, "count AS rows_after", "1L AS arrival_days"
    )
    action_expr = "CASE WHEN delivered = 0 THEN 'kept' WHEN rows_before = 0 THEN 'added' ELSE 'replaced' END AS action"
    monthly_counts_df = union_and_sum(MONTH_COLUMNS, before_df, after_df)
    return monthly_counts_df.selectExpr(
        *MONTH_COLUMNS, action_expr, "rows_before", "rows_after", "arrival_days"
    )


def _validate_files(arrivals_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Return one validation result per file.

    The columns are ``file_id``, ``status``, ``cleaned_rows``, ``bad_rows``, ``why`` (the failure reason) and
    ``records`` (the number of IDs to allocate).
    """
    violation = when(is_rejected(STAGING), reasons(STAGING))
    violation_counts_df = arrivals_df.groupBy(
        "file_id", violation.alias("breach")
    ).count()
    bad_rows = when(col("breach").isNotNull(), col("count")).otherwise(0)
    file_stats_df = violation_counts_df.groupBy("file_id").agg(
        F.sum("count").alias("cleaned_rows"),
        F.sum(bad_rows).alias("bad_rows"),
        max_by("breach", struct(bad_rows, "breach")).alias("breach"),
    )
    return (
        receipts_df.join(file_stats_df, "file_id", "left")
        .fillna(0, ["cleaned_rows", "bad_rows"])
        .selectExpr(
            "file_id",
            """CASE WHEN problem IS NOT NULL THEN 'unreadable' WHEN bad_rows > 0 THEN 'rolled_back'
            ELSE 'committed' END AS status""",
            "cleaned_rows",
            "bad_rows",
            "coalesce(problem, breach) AS why",
            "IF(bad_rows = 0, records, 0) AS records",
        )
    )


def copy_whole_files(
    warehouse: Warehouse, landing: SasLanding, batch: str = DELIVERY
) -> DataFrame:
    """Append only the files in which every record is valid, and return a per-file report.

    All files are validated before anything is written, so no rollback is needed and a single write handles
    any number of files. The validation results and each file's ID range are persisted under ``verdicts``.
    """
    arrivals_df = cleaned(landing.numbered, "file_id", "record")
    first_id = next_id(warehouse, FACT)
    file_status_df = allocate_ids(
        warehouse, materialize(_validate_files(arrivals_df, landing.receipts)), first_id
    )
    file_status_df = materialize_parquet(
        file_status_df, warehouse.batch_path(batch, "verdicts")
    )
    valid_df = with_ids(arrivals_df, file_status_df.filter("status = 'committed'"))
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.append(FACT, valid_df),
        lambda: extend_time_dimension(warehouse, valid_df),
    )

    loaded_counts_df = loaded_rows(
        warehouse.read(FACT).filter(col(ID) >= first_id), file_status_df
    )
    return (
        file_status_df.drop("why", "records", "first_id")
        .join(loaded_counts_df, "file_id", "left")
        .fillna(0, ["loaded_rows"])
    )


def load_history_and_land(warehouse: Warehouse, source_dir: str) -> SasLanding:
    """Load the fact table from the landed arrivals in ``source_dir`` and land its delivered SAS files in parallel."""

    def load_history() -> None:
        stage_cleaned_arrivals(
            warehouse, read_cleaned_arrivals(warehouse.spark, source_dir)
        )
        replace_fact_months(warehouse)

    files_df = read_source(warehouse.spark, source_dir, "arrival_files")
    _, landing = run_in_parallel(
        warehouse.spark, load_history, lambda: land_delivery(warehouse, files_df)
    )
    return landing


def load_sas_deliveries(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Land, clean, publish, stage and append the delivered SAS files, and return the fact table."""
    warehouse = open_warehouse(spark, target)
    append_delivery(
        warehouse,
        land_delivery(warehouse, read_source(spark, source_dir, "arrival_files")),
    )
    return warehouse.read(FACT)


def copy_files_all_or_nothing(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Load each delivered SAS file into the fact table completely or not at all, and return each file's status."""
    warehouse = open_warehouse(spark, target)
    return copy_whole_files(
        warehouse,
        land_delivery(warehouse, read_source(spark, source_dir, "arrival_files")),
    )


def refresh_fact_months(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Load the fact table from the landed arrivals, then overwrite the months covered by the delivered SAS files."""
    warehouse = open_warehouse(spark, target)
    return replace_delivered_months(
        warehouse, load_history_and_land(warehouse, source_dir)
    )
